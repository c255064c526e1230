"""Exact duplicates by deterministic block naming, in DataFrame functions only.

Each text is cut into blocks of fixed size. The distinct blocks are sorted and
numbered; then adjacent numbers are paired and the distinct pairs numbered in
turn, until each text has one number. Two texts have the same number at the
same level exactly if they are equal, so nothing rests on a hash being free of
collisions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorshed.llm.filters import marked, unused
from motorshed.llm.storage import materialise

#: Characters of a block. Most texts are one block; a text of a million characters takes eight levels of pairs.
BLOCK_CHARS = 4096


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _numbered(keys: DataFrame, address: str, content: list[str], name: str) -> DataFrame:
    """Number the distinct ``content`` of ``keys``: one row per address and content, with its ``variants`` at that address.

    Rows are sorted within their partition before they are numbered, so a task
    that runs again gives the same numbers.
    """
    distinct = keys.groupBy(address, *content).agg(F.lit(1).alias("one")).drop("one")
    return distinct.sortWithinPartitions(address, *content).withColumn(name, F.monotonically_increasing_id())


def name_blocks(texts: DataFrame, text: str, block_chars: int, address: Callable[..., Column]) -> DataFrame:
    """Name every distinct block of the column ``text``.

    Returns (address, block, name). The address is a hash that stands for the
    block in later joins, so that the text itself is shuffled only once. Where
    several blocks share an address, each has a row with its text; otherwise
    ``block`` is null and the address alone finds the name.
    """
    blocks = texts.select(F.explode(cut(F.col(text), block_chars)).alias("block"))
    named = _numbered(blocks.withColumn("address", address("block")), "address", ["block"], "name")
    # One row per address: nearly all have one block, whose text is needed no more.
    single = materialise(named.groupBy("address").agg(F.count("*").alias("variants"), F.min("name").alias("name")))
    names = single.filter("variants = 1").select("address", F.lit(None).cast("string").alias("block"), "name")
    shared = single.filter("variants > 1").select("address")
    if shared.isEmpty():
        return names
    clashing = blocks.withColumn("address", address("block")).join(shared, "address", "left_semi")
    # Numbers below zero: these never meet those of the single blocks.
    apart = _numbered(clashing, "address", ["block"], "name").withColumn("name", -1 - F.col("name"))
    return names.unionByName(materialise(apart))


def cut(text: Column, block_chars: int) -> Column:
    """The blocks of a text in order; an empty text is one empty block."""
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{block_chars}}}|^$"), F.lit(0))


def exact_duplicates(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    block_chars: int = BLOCK_CHARS,
    address: Callable[..., Column] = F.xxhash64,
) -> DataFrame:
    """Group the documents whose texts are equal but for the kind and length of white space.

    Returns one row per row of ``documents``: the id, ``keep_id`` (smallest id
    of the group), ``group_size`` (rows in the group), ``kept`` (true for one
    row of each group) and ``text_sha256`` (of the normalised text).

    A null text equals an empty one. A row without an id stands behind all
    rows with one; in a group without any id, ``keep_id`` is null and one row is
    kept. Of rows that repeat id and text, one is kept. Other columns of
    ``documents`` are not read. An empty table gives an empty result.
    """
    texts = documents.select(F.col(doc_id).alias("id"), normalised(F.col(text)).alias("text"))
    names = name_blocks(texts, "text", block_chars, address)
    clashes = not names.filter("block is not null").isEmpty()
    pieces = cut(F.col("text"), block_chars)
    rows = materialise(
        texts.select(
            "id",
            F.sha2(F.col("text"), 256).alias("text_sha256"),
            F.transform(pieces, lambda b: F.struct(address(b).alias("address"), (b if clashes else F.lit(None).cast("string")).alias("block"))).alias("blocks"),
        ).withColumn("row", F.monotonically_increasing_id())
    )
    parts = rows.select("row", F.size("blocks").alias("n"), F.posexplode("blocks").alias("at", "part"))
    parts = parts.select("row", "n", "at", "part.address", "part.block")
    named = parts.join(names.filter("block is null").drop("block"), "address").select("row", "n", "at", "name")
    if clashes:
        named = named.unionByName(parts.join(names.filter("block is not null"), ["address", "block"]).select("row", "n", "at", "name"))
    identities = _pair_up(named, rows)
    return _groups(rows.join(identities, "row"), doc_id)


def _pair_up(named: DataFrame, rows: DataFrame) -> DataFrame:
    """Name adjacent pairs level by level; returns (row, level, name) for each row once it has one name."""
    longest = rows.agg(F.max(F.size("blocks"))).first()[0] or 1
    done = named.filter("n = 1").select("row", F.lit(0).alias("level"), "name")
    side = lambda k: F.max(F.when(F.col("at") % 2 == k, F.col("name")))
    level, width = 0, 1
    while width < longest:
        level, width = level + 1, width * 2
        pairs = (
            named.filter(F.col("n") > width // 2)
            .groupBy("row", "n", F.expr("at div 2").alias("at"))
            .agg(side(0).alias("left"), side(1).alias("right"))
            # An odd last name goes on alone: its right side stays null, which no name equals.
            .withColumn("alone", F.col("right").isNull())
            .fillna(0, ["right"])
        )
        pairs = materialise(pairs)
        numbers = materialise(_numbered(pairs, "left", ["right", "alone"], "name"))
        named = pairs.join(numbers, ["left", "right", "alone"]).select("row", "n", "at", "name")
        done = done.unionByName(named.filter(F.col("n") <= width).select("row", F.lit(level).alias("level"), "name"))
    return done


def _groups(identified: DataFrame, doc_id: str) -> DataFrame:
    """Size and smallest id of each group, given back to its rows."""
    identified = materialise(identified.select("row", "id", "text_sha256", "level", "name"))
    sizes = identified.groupBy("level", "name").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"),
    )
    return identified.join(sizes, ["level", "name"]).select(
        F.col("id").alias(doc_id),
        F.col("first.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``documents`` that ``exact_duplicates`` keeps, with all their columns unchanged."""
    own = lambda identity, digest: F.sha2(F.concat_ws(":", F.coalesce(identity.cast("string"), F.lit("none")), digest), 256)
    found = exact_duplicates(documents, doc_id, text).groupBy(own(F.col(doc_id), F.col("text_sha256")).alias("own")).agg(F.count("*").alias("n"), F.count_if("kept").alias("kept"))
    # Most rows are alone and stay where they are; only those that may have a copy are shuffled.
    copied = materialise(found.filter("n > 1 or kept = 0").select("own", F.xxhash64("own").alias("hash"), (F.col("kept") > 0).alias("stays")))
    key, place, flag = (unused(documents, name) for name in ("row_key", "row_hash", "row_copied"))
    keyed = documents.withColumn(key, own(F.col(doc_id), F.sha2(normalised(F.col(text)), 256))).withColumn(place, F.xxhash64(key))
    told = marked(keyed, place, copied.select("hash"), flag)
    gone = copied.filter("not stays").select(F.col("own").alias(key))
    twice = copied.filter("stays").select(F.col("own").alias(key))
    shuffled = told.filter(flag).join(gone, key, "left_anti")
    once = shuffled.join(twice, key, "left_semi").dropDuplicates([key]).unionByName(shuffled.join(twice, key, "left_anti"))
    return told.filter(~F.col(flag)).unionByName(once).select(*documents.columns)

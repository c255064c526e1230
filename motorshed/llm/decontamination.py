"""Benchmark passages in training texts, found by winnowed fingerprints.

Of each window of consecutive words only the smallest k-gram hash is kept, so
neighbouring windows mostly share one fingerprint. A window that a document has in
common with a benchmark item has the same smallest k-gram in both, so none can be
missed. Where a fingerprint meets its like, the match is extended word by word to
both sides, and counts if it is as long as a window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorshed.llm.filters import filter_of, passes, unused, without
from motorshed.llm.hashing import PUNCTUATION, Words, chunks, distinct, hash_runs, hash_words
from motorshed.llm.storage import materialise

#: Words of a window, the shortest shared passage that counts, and words of a fingerprint's k-gram.
WINDOW_WORDS, GRAM_WORDS = 10, 5

#: Parts that the documents of one fingerprint are dealt to, since a passage may stand in a third of them.
PARTS = 16

#: What stands for words before and after a text; it differs between the two sides, so that it never matches.
OUTSIDE_ITEM, OUTSIDE_DOCUMENT = np.uint64(1), np.uint64(2)

PRINTS = "array<struct<print:long,words:int,at:int,around:array<long>>>"


def fingerprints(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the smallest k-gram of any window of ``length`` words begins, and its hash; of equal ones in a window the first counts."""
    windows = len(words.hashes) - length + 1
    if windows <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    grams = hash_runs(words.hashes, min(GRAM_WORDS, length))
    smallest, after = grams[:windows].copy(), np.zeros(windows, dtype=np.int64)
    for k in range(1, len(grams) - windows + 1):
        less = grams[k : k + windows] < smallest
        smallest[less], after[less] = grams[k : k + windows][less], k
    owner = words.text_of_word()
    whole = np.flatnonzero(owner[:windows] == owner[length - 1 :])
    places = distinct(whole + after[whole])
    return places, grams[places]


def surroundings(words: Words, places: np.ndarray, length: int, outside: np.uint64) -> np.ndarray:
    """The words of all windows that a k-gram at each place can be in, one row for each place."""
    around = places[:, None] + np.arange(min(GRAM_WORDS, length) - length, length)
    text = np.searchsorted(words.bounds, places, side="right") - 1
    inside = (around >= words.bounds[text][:, None]) & (around < words.bounds[text + 1][:, None])
    return np.where(inside, words.hashes[np.where(inside, around, 0)], outside) if len(places) else np.zeros(around.shape, dtype=np.uint64)


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(rows.ravel().view(np.int64)))


def _item_prints(window_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each item's fingerprints; an item of fewer words than a window is one window."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            for i in range(batch.num_rows):
                words = hash_words(batch["text"].slice(i, 1), PUNCTUATION)
                length = min(window_words, len(words.hashes))
                if length:
                    places, prints = fingerprints(words, length)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.repeat(batch["item"][i], len(prints)),
                            pa.array(prints.view(np.int64)),
                            pa.repeat(pa.scalar(length, pa.int32()), len(prints)),
                            _lists(surroundings(words, places, length, OUTSIDE_ITEM)),
                        ],
                        ["item", "print", "words", "wanted"],
                    )

    return find


def _document_prints(bits: Broadcast, lengths: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's word count and those of its fingerprints that pass the filter."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words = hash_words(batch["text"], PUNCTUATION)
            parts, texts = [], []
            for length in lengths:
                places, prints = fingerprints(words, length)
                passed = passes(bits.value, prints)
                places, prints = places[passed], prints[passed]
                text = np.searchsorted(words.bounds, places, side="right") - 1
                fields = {
                    "print": pa.array(prints.view(np.int64)),
                    "words": pa.array(np.full(len(places), length), pa.int32()),
                    "at": pa.array(places - words.bounds[text], pa.int32()),
                    "around": _lists(surroundings(words, places, length, OUTSIDE_DOCUMENT)),
                }
                parts.append(pa.StructArray.from_arrays(list(fields.values()), list(fields)))
                texts.append(text)
            if parts:
                text = np.concatenate(texts)
                order = np.argsort(text, kind="stable")
                found = pa.ListArray.from_arrays(pa.array(np.searchsorted(text[order], np.arange(batch.num_rows + 1)), pa.int32()), pa.concat_arrays(parts).take(pa.array(order)))
            else:
                found = pa.nulls(batch.num_rows, pa.list_(pa.struct([("print", pa.int64()), ("words", pa.int32()), ("at", pa.int32()), ("around", pa.list_(pa.int64()))])))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.diff(words.bounds), pa.int64()), found], ["id", "n_words", "prints"])

    return find


def _equal_words(equal: Column) -> Column:
    """How many words are equal before the first that is not."""
    other = F.array_position(equal, False)
    return F.when(other > 0, other - 1).otherwise(F.size(equal)).cast("int")


def join_spans(spans: pa.Array) -> pa.Array:
    """The sorted spans of each row, with those joined that touch or overlap."""
    text = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    flat = spans.flatten()
    # Each row's places are moved beyond those of the row before.
    begins, ends = (flat.field(name).to_numpy().astype(np.int64) + (text << 32) for name in ("start", "end"))
    first = np.ones(len(text), dtype=bool)
    reach = np.maximum.accumulate(ends) if len(ends) else ends
    first[1:] = (begins[1:] > reach[:-1]) | (text[1:] != text[:-1])
    last = np.roll(first, -1)
    place = lambda x: pa.array(x & 0xFFFFFFFF, pa.int32())
    offsets = np.searchsorted(text[first], np.arange(len(spans) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([place(begins[first]), place(reach[last])], ["start", "end"]))


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Find every run of ``window_words`` words that a document shares with a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, lower-cased
    (A-Z). An item with fewer words than a window is one window; one without words,
    or null, is none. Returns one row per row of ``documents``: the id, ``n_words``,
    ``n_hit`` (words inside any shared run), ``items`` (ids of the items as sorted
    strings; an item without an id hits words but is not listed) and ``spans`` (the
    shared runs, overlapping ones joined, as word numbers from 0, end exclusive).

    A null text has no words. Repeated rows and rows without an id each get
    their own result. Either table may be empty. Other columns are not read.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    items = items.mapInArrow(_item_prints(window_words), "item string, print long, words int, wanted array<long>").distinct()
    lengths = [row[0] for row in items.select("words").distinct().collect()]
    bits = documents.sparkSession.sparkContext.broadcast(filter_of(items, "print"))
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    rows = texts.mapInArrow(_document_prints(bits, lengths), f"id {kind}, n_words long, prints {PRINTS}")
    rows = materialise(rows.withColumn("row", F.monotonically_increasing_id()))

    prints = rows.select("row", F.inline("prints")).withColumn("part", (F.col("row") % PARTS).cast("int"))
    dealt = items.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    before = F.col("words") - F.least("words", F.lit(GRAM_WORDS))
    met = prints.join(dealt, ["print", "words", "part"]).withColumn("equal", F.zip_with("around", "wanted", lambda x, y: x == y))
    met = met.withColumn("back", _equal_words(F.reverse(F.slice("equal", 1, before)))).withColumn("on", _equal_words(F.slice("equal", before + 1, F.col("words"))))
    shared = met.filter((F.col("on") >= F.least("words", F.lit(GRAM_WORDS))) & (F.col("back") + F.col("on") >= F.col("words")))
    spans = F.array_sort(F.collect_set(F.struct((F.col("at") - F.col("back")).alias("start"), (F.col("at") + F.col("on")).alias("end"))))
    hits = shared.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"), spans.alias("spans"))
    kind = "array<struct<start:int,end:int>>"
    hits = hits.select("row", "items", F.arrow_udf(join_spans, kind)("spans").alias("spans"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    joined = rows.drop("prints").join(hits, "row", "left").withColumn("spans", F.coalesce("spans", F.array().cast(kind)))
    return joined.select(F.col("id").alias(doc_id), "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"), "spans")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The rows of ``documents`` whose id has no text that shares a run with ``benchmark``, with all columns unchanged.

    Rows without an id cannot be told apart and stay.
    """
    found = benchmark_overlap(documents, benchmark, doc_id, item_id, text)
    hit = materialise(found.filter(F.col("n_hit") > 0).filter(F.col(doc_id).isNotNull()).select(F.xxhash64(doc_id)))
    key = unused(documents, "id_hash")
    return without(documents.withColumn(key, F.when(F.col(doc_id).isNotNull(), F.xxhash64(doc_id))), key, hit).select(*documents.columns)

"""Code lengths of texts by prediction by partial matching (PPM).

A trie holds how often each byte followed each context of up to ``ORDER`` bytes in
the training texts. A byte is predicted from the longest context in which it was
seen; each longer context that lacks it costs an escape (method D), and what
that context would have offered is excluded from the shorter ones. Contexts reach
across words, so the order of the words counts; any white space between two
words is one space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorshed.llm.hashing import Words, chunks, hash_words
from motorshed.llm.storage import stored

#: Bytes of the longest context.
ORDER = 6

#: The most frequent words and contexts (at most so many) whose values every task gets; the values of all others are joined.
SHARED_WORDS, SHARED_CONTEXTS = 2**20, 2**21

#: The key of the mark that ends each text.
END_KEY = 0

SPACE, END = 0x20, 0x00

#: Bytes of text handled at once; each takes up to a hundred bytes of memory meanwhile.
TEXT_BYTES = 500_000

#: Counts that a task holds before it adds up those of equal keys; it sends them on if more than two thirds are left.
HELD_COUNTS = 1_500_000


def text_symbols(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of each text, a space after each word and the end mark, with the context before: as one number each, and the text it is in."""
    lengths, texts = words.ends - words.starts, len(words.bounds) - 1
    before = np.concatenate([[0], np.cumsum(lengths + 1)])
    starts = before[words.bounds] + np.arange(texts + 1) * (ORDER + 1)
    flat = np.full(int(starts[-1]), SPACE, dtype=np.uint8)
    flat[(starts[:-1, None] + np.arange(ORDER - 1)).ravel()] = 0
    flat[starts[1:] - 1] = END
    owner = words.text_of_word()
    place = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    flat[np.repeat(before[:-1] + owner * (ORDER + 1) + ORDER, lengths) + place] = words.data[np.repeat(words.starts, lengths) + place]
    # The eight bytes up to each place as one number, of which the last ones are kept.
    padded = np.append(np.zeros(8, dtype=np.uint8), flat)
    grams = np.ndarray(len(flat), dtype=">i8", buffer=padded, offset=1, strides=(1,)).astype(np.int64) & ((1 << (8 * ORDER + 8)) - 1)
    real = np.ones(len(flat), dtype=bool)
    real[(starts[:-1, None] + np.arange(ORDER)).ravel()] = False
    return grams[real], np.repeat(np.arange(texts), np.diff(starts) - ORDER)


def _counted(keys: np.ndarray, learn: np.ndarray) -> pa.RecordBatch:
    """The distinct keys, with their number in training texts; one that others have too may stand twice."""
    known, times = np.unique(keys[learn], return_counts=True)
    others = np.unique(keys[~learn])
    return pa.RecordBatch.from_arrays([pa.array(np.append(known, others)), pa.array(np.append(times, np.zeros(len(others), dtype=np.int64)))], ["key", "n"])


def _added(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """One count for each key."""
    if not counts:
        return []
    total = pa.Table.from_batches(counts).group_by("key", use_threads=False).aggregate([("n", "sum")])
    pa.default_memory_pool().release_unused()
    return total.select(["key", "n_sum"]).rename_columns(["key", "n"]).to_batches(max_chunksize=100_000)


def word_tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The key of each word and of the end mark after each text, and the text it is in."""
    texts = len(words.bounds) - 1
    return np.insert(words.hashes.view(np.int64), words.bounds[1:], END_KEY), np.repeat(np.arange(texts), np.diff(words.bounds) + 1)


def _count(symbols: Callable[[Words], tuple[np.ndarray, np.ndarray]], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in chunks(batches, "text", TEXT_BYTES):
        keys, owner = symbols(hash_words(batch["text"]))
        held.append(_counted(keys, batch["learn"].to_numpy(zero_copy_only=False)[owner]))
        if sum(counts.num_rows for counts in held) > HELD_COUNTS:
            held = _added(held)
            if sum(counts.num_rows for counts in held) > HELD_COUNTS * 2 // 3:
                yield from held
                held = []
    yield from _added(held)


def predict(grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The log10 chance of the last byte of each gram after the bytes before it.

    ``grams`` are all that share their last two context bytes, with their
    training ``counts``; ``pairs[a, b]`` counts b after a in all of the corpus.
    """
    nodes = []
    for length in range(order, 1, -1):
        keys, at = np.unique(grams & ((1 << (8 * length + 8)) - 1), return_inverse=True)
        nodes.append((keys, at, np.bincount(at, weights=counts)))
    for found, mask in ((pairs, 0xFFFF), (pairs.sum(axis=0)[None, :], 0xFF)):
        keys = np.arange(found.size)
        nodes.append((keys, grams & mask, found.ravel().astype(float)))
    chance, open_ = np.zeros(len(grams)), np.ones(len(grams), dtype=bool)
    gone, kinds_gone = np.zeros(len(grams)), np.zeros(len(grams))
    for level, (keys, at, times) in enumerate(nodes):
        contexts, own = np.unique(keys >> 8, return_inverse=True)
        total, kinds = np.bincount(own, weights=times), np.bincount(own, weights=times > 0)
        left, new = total[own][at] - gone, kinds[own][at] - kinds_gone
        seen = open_ & (times[at] > 0)
        chance[seen] += np.log10((times[at][seen] - 0.5) / left[seen])
        open_ &= ~seen
        escaped = open_ & (new > 0)
        chance[escaped] += np.log10(new[escaped] / left[escaped] / 2)
        if level + 1 < len(nodes):
            # What this context has seen is no longer on offer in the next shorter one.
            shorter, _, there = nodes[level + 1]
            width = 8 * (order - level)
            offered = there[np.searchsorted(shorter, keys & ((1 << width) - 1))] * (times > 0)
            gone, kinds_gone = np.bincount(own, weights=offered)[own][at], kinds[own][at]
        else:
            chance[open_] -= np.log10(max(1, 256 - kinds[0]))
    return chance


def _predict(pairs: Broadcast, group: pa.Table) -> pa.Table:
    counts = group["n"].to_numpy()
    return pa.table({"key": group["key"], "n": counts, "score": predict(group["key"].to_numpy(), counts, pairs.value)})


class Shared:
    """Values of the most frequent keys, found by two hashes or, for the few keys without a slot, by search.

    It travels as a small Parquet file, since each executor keeps a copy on disk.
    """

    SLOT_BITS = 22
    FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)

    def __init__(self, table: pa.Table) -> None:
        sink = pa.BufferOutputStream()
        split = {f.name: "BYTE_STREAM_SPLIT" for f in table.schema if pa.types.is_floating(f.type)}
        pq.write_table(table.sort_by("key"), sink, compression="zstd", use_dictionary=False, column_encoding={"key": "DELTA_BINARY_PACKED"} | split)
        self.packed = sink.getvalue().to_pybytes()

    @cached_property
    def table(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """The keys in order and their values, with one more row for what is not found."""
        names = pq.read_schema(pa.BufferReader(self.packed)).names
        # One column at a time, as each is held twice meanwhile.
        keys, *values = (np.append(pq.read_table(pa.BufferReader(self.packed), columns=[name], use_threads=False)[name].to_numpy(), np.int8(0)) for name in names)
        pa.default_memory_pool().release_unused()
        return keys, values

    @cached_property
    def slots(self) -> tuple[list[np.ndarray], np.ndarray]:
        """For each hash the key in each slot, and the keys that found none."""
        keys, tables = self.table[0], []
        left = np.arange(len(keys) - 1)
        for factor in self.FACTORS:
            places = np.full(2**self.SLOT_BITS, -1, dtype=np.int32)
            slots = self._slots(keys[left], factor)
            places[slots] = left
            tables.append(places)
            left = left[places[slots] != left]
        return tables, left

    def _slots(self, keys: np.ndarray, factor: int) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(factor)) >> np.uint64(64 - self.SLOT_BITS)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key is, and whether it is here."""
        (known, _), (tables, left) = self.table, self.slots
        at = tables[0][self._slots(keys, self.FACTORS[0])]
        here = (at >= 0) & (known[at] == keys)
        for places, factor in zip(tables[1:], self.FACTORS[1:], strict=True):
            open_ = np.flatnonzero(~here)
            found = places[self._slots(keys[open_], factor)]
            at[open_], here[open_] = found, (found >= 0) & (known[found] == keys[open_])
        if len(left):
            open_ = np.flatnonzero(~here)
            found = left[np.minimum(np.searchsorted(known[left], keys[open_]), len(left) - 1)]
            at[open_], here[open_] = found, known[found] == keys[open_]
        return at, here

    def sums(self, keys: np.ndarray, owner: np.ndarray, owners: int) -> tuple[list[np.ndarray], pa.Array]:
        """For each owner the values of its keys, added up, and a list of the keys that are not here."""
        at, here = self._find(keys)
        at[~here] = -1
        sums = [np.bincount(owner, weights=column[at], minlength=owners) for column in self.table[1]]
        keys, owner = keys[~here], owner[~here]
        # A key that an owner has several times is joined once.
        order = np.lexsort((keys, owner))
        keys, owner = keys[order], owner[order]
        first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])])[: len(keys)])
        times = np.diff(np.append(first, len(keys)))
        ends = np.searchsorted(owner[first], np.arange(owners + 1))
        rest = pa.StructArray.from_arrays([pa.array(keys[first]), pa.array(times)], ["key", "times"])
        return sums, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rest)


def _share(table: DataFrame, values: list[str], limit: int) -> tuple[Broadcast, DataFrame]:
    """The values of the most frequent keys for every task, and the table of all other keys."""
    sizes = table.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    fit = int((np.cumsum(sizes["count"].to_numpy()) <= limit).sum())
    often = F.col("n") >= (sizes["n"][fit - 1].as_py() if fit else 2**63 - 1)
    shared = Shared(table.filter(often).select("key", *values).toArrow())
    return table.sparkSession.sparkContext.broadcast(shared), table.filter(~often).select("key", *values)


def _with_rest(rows: DataFrame, rest: str, table: DataFrame, values: list[str]) -> DataFrame:
    """Add to each row's sums the values of the keys that were not shared."""
    found = rows.select("row", F.inline(rest)).join(table, "key")
    found = found.groupBy("row").agg(*(F.sum(F.col("times") * F.col(v)).alias(f"more_{v}") for v in values))
    joined = rows.drop(rest).join(found, "row", "left")
    return joined.withColumns({v: F.col(v) + F.coalesce(f"more_{v}", F.lit(0.0)) for v in values}).drop(*(f"more_{v}" for v in values))


VALUES = ["known", "base_score"]


def _score_texts(known: Broadcast, trie: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text", TEXT_BYTES):
        words, n = hash_words(batch["text"]), batch.num_rows
        keys, owner = word_tokens(words)
        sums, rest = known.value.sums(keys, owner, n)
        grams, place = text_symbols(words)
        (score,), rest_grams = trie.value.sums(grams, place, n)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["learn"], pa.array(np.bincount(owner, minlength=n)), *map(pa.array, sums), pa.array(score), rest, rest_grams],
            ["id", "learn", "n_tokens", *VALUES, "score", "rest", "rest_grams"],
        )


def code_lengths(documents: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model of the texts for which ``learn`` is true.

    Tokens are the words (lower-cased A-Z, parted by white space) and one end
    mark for each text. Returns one row per row of ``documents``: the id,
    ``learn``, ``n_tokens``, ``n_known`` (tokens that training texts have),
    ``train_tokens`` (all their tokens), ``base_score`` (log10 chance by single
    token counts with one added to each) and ``score`` (log10 chance of the text's bytes by
    PPM; its negative is the code length in decimal digits).

    A null text counts as empty and is only its end mark. Repeated rows count
    and are scored each; a null ``learn`` is false. Other columns are not read. An empty table gives an
    empty result.
    """
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    words = texts.mapInArrow(partial(_count, word_tokens), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    words = stored(words)
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count_if(F.col("n") > 0).alias("kinds")).first()

    grams = texts.select("text", "learn").mapInArrow(partial(_count, text_symbols), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    grams = stored(grams)
    pairs = np.zeros(65536)
    found = grams.groupBy(F.expr("key & 65535").alias("pair")).agg(F.sum("n").alias("n")).toArrow()
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    trie: Callable[[pa.Table], pa.Table] = partial(_predict, documents.sparkSession.sparkContext.broadcast(pairs.reshape(256, 256)))
    grams = stored(grams.groupBy(F.expr("shiftright(key, 8) & 65535")).applyInArrow(lambda group: trie(group), "key long, n long, score double"))

    base = F.log10((F.col("n") + 1) / F.lit(float(size["tokens"] + size["kinds"] + 1)))
    scored = stored(words.select("key", "n", (F.col("n") > 0).cast("byte").alias("known"), base.alias("base_score")))

    kind = texts.schema["id"].dataType.simpleString()
    keys = "array<struct<key:long,times:long>>"
    shape = f"id {kind}, learn boolean, n_tokens long, known double, base_score double, score double, rest {keys}, rest_grams {keys}"
    (known, other_words), (chances, other_grams) = _share(scored, VALUES, SHARED_WORDS), _share(grams, ["score"], SHARED_CONTEXTS)
    rows = texts.mapInArrow(partial(_score_texts, known, chances), shape)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()))
    rows = _with_rest(_with_rest(rows, "rest_grams", other_grams, ["score"]), "rest", other_words, VALUES)
    return rows.select(
        F.col("id").alias(doc_id), "learn", "n_tokens", F.round("known").cast("long").alias("n_known"), F.lit(size["tokens"]).cast("long").alias("train_tokens"), "base_score", "score"
    )

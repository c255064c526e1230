"""Repeated byte strings, found by sorting suffixes.

Suffixes are dealt to buckets by the leading bytes at an anchor that their own
first bytes choose, so equal strings meet wherever they stand. Splitters come
from a sample. Suffixes overlap, so they travel in compressed blocks. Each bucket sorts its suffixes by a multikey quicksort, eight
bytes at a time, which leaves out every suffix as soon as it is alone. Equal
strings never lie on both sides of a splitter. Where an anchor is too frequent for a
bucket, its suffixes are spread over all tasks and compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorshed.llm.filters import marked
from motorshed.llm.hashing import BYTE_VALUES, chunks, mix, utf8
from motorshed.llm.storage import materialise

#: Bytes of the shortest string that counts as repeated, and of an anchor.
LENGTH, ANCHOR = 50, 16

#: Bytes of text whose suffixes one bucket sorts.
BUCKET_BYTES = 4_000_000

#: Bytes of text whose suffixes are packed at once; the more, the better they compress.
PACKED_BYTES = 8_000_000

#: Bytes of text, or suffixes, of which all hashes or sort keys are held at once.
WINDOW = 1_000_000

#: Documents (about so many), and anchors of each, from which splitters are sampled; splitters at most.
SAMPLE_ROWS, SAMPLE_ANCHORS, SPLITTERS = 4000, 100, 50_000

#: An anchor is frequent if, by the sample, its suffixes would fill so many buckets.
FREQUENT = 8

#: Tasks over which the copies of one frequent string are spread.
SALTS = 16


def leading(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts as they do."""
    return sum(data[at + k].astype(np.uint64) << np.uint64(56 - 8 * k) for k in range(8))


def stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive suffixes with the same anchor: the first, how many, and where an anchor stands.

    The anchor of a suffix is the string of ``ANCHOR`` bytes with the smallest
    hash within its first ``LENGTH`` bytes. Suffixes shorter than that are left
    out. A run ends where a window of ``WINDOW`` suffixes does, so that memory
    does not grow with the texts.
    """
    found = [(np.zeros(0, dtype=np.int64),) * 3]
    for begin in range(0, len(data) - LENGTH + 1, WINDOW):
        window = data[begin : begin + WINDOW + LENGTH - 1]
        first, count, anchor = _stretches(window, np.clip(bounds - begin, 0, len(window)))
        found.append((first + begin, count, anchor + begin))
    first, count, anchor = map(np.concatenate, zip(*found, strict=True))
    return first, count, anchor


def _stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, width = BYTE_VALUES[data], 1
    while width < ANCHOR:
        hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + hashes[width:]
        width *= 2
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    # The last six bits say where a hash stands, as no window is longer than 64 places.
    hashes = hashes & ~np.uint64(63) | np.arange(len(hashes), dtype=np.uint64) & np.uint64(63)
    least, width, size = hashes, 1, LENGTH - ANCHOR + 1
    while width * 2 <= size:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[: len(data) - LENGTH + 1], least[size - width :])
    starts = np.arange(len(least))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(least)]
    whole = starts + LENGTH <= bounds[text + 1]
    new = whole.copy()
    new[1:] &= (least[1:] >> np.uint64(6) != least[:-1] >> np.uint64(6)) | ~whole[:-1] | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    ends = np.flatnonzero(whole & ~np.append(whole[1:] & ~new[1:], False)) + 1
    return first, ends - first, first + ((least[first] & np.uint64(63)).astype(np.int64) - first & 63)


def equal_before(data: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which suffixes begin with ``LENGTH`` bytes that a suffix with a smaller id begins with, too."""
    group, left = np.zeros(len(starts), dtype=np.int64), np.arange(len(starts))
    for depth in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        keys = leading(data, starts[left] + depth)
        if depth:
            # Groups whose next bytes are all equal are in order.
            mixed = np.zeros(group[-1] + 1, dtype=bool)
            mixed[group[1:][(keys[1:] != keys[:-1]) & (group[1:] == group[:-1])]] = True
            some, order = np.flatnonzero(mixed[group]), np.arange(len(left))
            order[some] = some[np.lexsort((keys[some], group[some]))]
        else:
            order = np.argsort(keys, kind="stable")
        left, keys, group = left[order], keys[order], group[order]
        new = np.ones(len(left), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new) - 1
        # A suffix that differs from all others is done.
        tied = np.bincount(group, minlength=1)[group] > 1
        left, group = left[tied], group[tied]
        if not len(left):
            break
    found = np.zeros(len(starts), dtype=bool)
    if len(left):
        smallest = np.minimum.reduceat(ids[left], np.flatnonzero(np.append(True, group[1:] != group[:-1])))
        found[left] = ids[left] > smallest[np.unique(group, return_inverse=True)[1]]
    return found


def _may_repeat(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the ascending ``starts`` where ``LENGTH`` bytes begin that may stand here again, and a number for each that is the same for equal bytes."""
    slots = np.empty(len(starts), dtype=np.int32)
    for begin in range(0, len(data), WINDOW):
        some = slice(*np.searchsorted(starts, (begin, begin + WINDOW)))
        at, total = starts[some] - begin, np.zeros(some.stop - some.start, dtype=np.uint64)
        hashes, width = BYTE_VALUES[data[begin : begin + WINDOW + LENGTH]], 1
        while width <= LENGTH:
            if LENGTH & width:
                total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[at]
                at += width
            hashes, width = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + hashes[width:], width * 2
        slots[some] = mix(total) >> np.uint64(40)
    # Of the strings in one slot, only the last one finds itself there.
    last, shared, places = np.zeros(2**24, dtype=np.int32), np.zeros(2**24, dtype=bool), np.arange(len(starts), dtype=np.int32)
    last[slots] = places
    shared[slots[last[slots] != places]] = True
    again = shared[slots]
    return starts[again], slots[again]


def _runs(rows: np.ndarray, tags: np.ndarray, starts: np.ndarray) -> pa.Table:
    """The bytes that repeated suffixes cover, consecutive ones joined."""
    order = np.lexsort((starts, tags, rows))
    rows, tags, starts = rows[order], tags[order], starts[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (tags[1:] != tags[:-1]) | (starts[1:] > starts[:-1] + 1)
    last = np.append(new[1:], True)[: len(rows)]
    return pa.table({"id": rows[new], "tag": tags[new], "begin": starts[new], "end": starts[last] + LENGTH})


def _leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in batch["text"]:
            data, bounds = utf8(pa.array([text.as_py()]))
            anchor = stretches(data, bounds)[2]
            chosen = anchor[:: len(anchor) // SAMPLE_ANCHORS + 1]
            yield pa.RecordBatch.from_arrays([pa.array(leading(data, chosen).view(np.int64))], ["lead"])


def _strings(data: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of some strings one after another."""
    return data[np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def _frequent(splitters: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffixes at frequent anchors, one by one."""
    for batch in chunks(batches, "text"):
        data, bounds = utf8(batch["text"])
        first, count, anchor = stretches(data, bounds)
        often = np.isin(leading(data, anchor), splitters.value[1])
        first, count = first[often], count[often]
        first = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        text = np.searchsorted(bounds, first, side="right") - 1
        for begin in range(0, len(first), 50_000):
            some = slice(begin, begin + 50_000)
            held = _strings(data, first[some], np.full(len(first[some]), LENGTH))
            strings = pa.FixedSizeBinaryArray.from_buffers(pa.binary(LENGTH), len(held) // LENGTH, [None, pa.py_buffer(held)]).cast(pa.binary())
            own = pa.array(text[some])
            start = pa.array((first[some] - bounds[text[some]]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["id"].take(own), batch["tag"].take(own), start, strings], ["id", "tag", "start", "suffixes"])


def _packed(splitters: Broadcast, parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All other suffixes: for each bucket a block of compressed stretches, and numbers that say where they stand."""
    edges, frequent = splitters.value
    codec = pa.Codec("zstd", 3)
    for batch in chunks(batches, "text", PACKED_BYTES):
        data, bounds = utf8(batch["text"])
        first, count, anchor = stretches(data, bounds)
        lead = leading(data, anchor)
        rare = np.flatnonzero(~np.isin(lead, frequent))
        bucket = np.searchsorted(edges, lead[rare], side="right") * parts + (mix(leading(data, anchor[rare] + 8)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        rare, bucket = rare[order], bucket[order]
        text = np.searchsorted(bounds, first[rare], side="right") - 1
        ids, tags = (batch[c].to_numpy()[text] for c in ("id", "tag"))
        numbers = np.stack([ids, tags, first[rare] - bounds[text], count[rare], anchor[rare] - first[rare]])
        edge = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
        for begin, end in pairwise([*edge.tolist(), len(bucket)]):
            some = rare[begin:end]
            held = _strings(data, first[some], count[some] + LENGTH - 1)
            # Steps from number to number, and all their first bytes together, then all second ones, compress best.
            steps = np.diff(numbers[:, begin:end], axis=1, prepend=0).reshape(-1, 1).view(np.uint8).T
            row = [[int(bucket[begin])], [len(some)], [codec.compress(steps.tobytes(), asbytes=True)], [codec.compress(held.tobytes(), asbytes=True)]]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, (pa.int64(), pa.int32(), pa.binary(), pa.binary()), strict=True)], ["bucket", "n", "numbers", "suffixes"])


def _unpacked(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of all blocks, and their ids, tags, starts, counts and anchors."""
    codec, numbers, strings = pa.Codec("zstd"), [], []
    for block in group.to_pylist():
        steps = np.frombuffer(codec.decompress(block["numbers"], 40 * block["n"]), dtype=np.uint8).reshape(8, -1).T
        numbers.append(np.cumsum(np.ascontiguousarray(steps).view(np.int64).reshape(5, -1), axis=1))
        size = int((numbers[-1][3] + LENGTH - 1).sum())
        strings.append(np.frombuffer(codec.decompress(block["suffixes"], size), dtype=np.uint8))
    return np.concatenate(strings), np.concatenate(numbers, axis=1)


def _sort_bucket(group: pa.Table) -> pa.Table:
    data, numbers = _unpacked(group)
    sizes = numbers[3] + LENGTH - 1
    first = np.cumsum(sizes) - sizes
    # Where an anchor surely stands only once, no suffix repeats.
    at = first + numbers[4]
    slots = (mix(leading(data, at) + mix(leading(data, at + 8))) >> np.uint64(42)).astype(np.int64)
    again = np.bincount(slots, minlength=1)[slots] > 1
    data, (ids, tags, begins, count, _) = data[np.repeat(again, sizes)], numbers[:, again]
    first = np.cumsum(sizes[again]) - sizes[again]
    starts = np.repeat(first - np.cumsum(count) + count, count)
    starts += np.arange(len(starts))
    starts, slots = _may_repeat(data, starts)
    # Equal strings share a slot, so each part of the slots is sorted by itself.
    parts, found = len(starts) // WINDOW + 1, [starts[:0]]
    for part in range(parts):
        some = starts[slots % parts == part]
        found.append(some[equal_before(data, some, ids[np.searchsorted(first, some, side="right") - 1])])
    starts = np.concatenate(found)
    stretch = np.searchsorted(first, starts, side="right") - 1
    return _runs(ids[stretch], tags[stretch], begins[stretch] + starts - first[stretch])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's bytes outside its spans."""
    for batch in chunks(batches, "text"):
        data, bounds = utf8(batch["text"])
        removed, spans, kept = [], [], []
        for i, places in enumerate(batch["places"].to_pylist()):
            steps = np.zeros(bounds[i + 1] - bounds[i] + 1, dtype=np.int64)
            for span in places or ():
                steps[span["begin"]] += 1
                steps[span["end"]] -= 1
            gone = np.cumsum(steps)[:-1] > 0
            removed.append(int(gone.sum()))
            spans.append(int((gone & ~np.append(False, gone[:-1])[: len(gone)]).sum()))
            kept.append(data[bounds[i] : bounds[i + 1]][~gone].tobytes())
        arrays = [batch["id"], pa.array(np.diff(bounds)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_bytes(texts: DataFrame, bucket_bytes: int = BUCKET_BYTES, frequent: int = FREQUENT) -> DataFrame:
    """The spans ``id, tag, begin, end`` of ``texts`` (id, tag, text) that also begin in a text with a smaller id; they may overlap."""
    total, rows = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    buckets = total // bucket_bytes + 1
    sample = texts.filter(F.pmod(F.xxhash64("id", "tag"), F.lit(2**40)) <= 2**40 * SAMPLE_ROWS // max(1, rows)).select("text")
    leads = np.sort(sample.mapInArrow(_leads, "lead long").toArrow()["lead"].to_numpy().view(np.uint64))
    known, times = np.unique(leads, return_counts=True)
    often = known[times * buckets > frequent * max(1, len(leads))]
    edges = np.unique(leads[np.linspace(0, len(leads) - 1, min(buckets, SPLITTERS) + 1).astype(int)[1:-1]]) if len(leads) else leads
    splitters = texts.sparkSession.sparkContext.broadcast((edges, often))
    blocks = texts.mapInArrow(partial(_packed, splitters, buckets // SPLITTERS + 1), "bucket long, n int, numbers binary, suffixes binary")
    found = blocks.groupBy("bucket").applyInArrow(lambda group: _sort_bucket(group), "id long, tag long, begin long, end long")
    if not len(often):
        return found
    single = texts.mapInArrow(partial(_frequent, splitters), "id long, tag long, start int, suffixes binary")
    firsts = single.groupBy("suffixes").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    firsts = firsts.select("suffixes", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = single.withColumn("salt", F.pmod(F.xxhash64("id", "start"), F.lit(SALTS)).cast("int"))
    later = salted.join(firsts, ["suffixes", "salt"]).filter("id > first")
    return found.unionByName(later.select("id", "tag", F.col("start").cast("long").alias("begin"), (F.col("start") + LENGTH).cast("long").alias("end")))


def cut_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES, frequent: int = FREQUENT) -> DataFrame:
    """Remove from every text the bytes that repeat ``LENGTH`` bytes or more of a document with a smaller id.

    Texts are taken as UTF-8 and strings are judged on the texts as given, not on
    what is left of them. Returns one row per row of ``documents``: the id,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the bytes
    left, which may begin or end within a character).

    A null text counts as empty. A row without an id keeps its text and takes
    none from others. Texts that share an id do not count as repeats of each other.
    An empty table gives an empty result. Other columns are not read.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    repeated = materialise(rows.groupBy("id").count().filter("count > 1").select(F.xxhash64("id")))
    rows = marked(rows.withColumn("hash", F.xxhash64("id")), "hash", repeated, "shared")
    rows = rows.withColumn("tag", F.when(F.col("shared"), F.xxhash64("text")).otherwise(F.lit(0).cast("long"))).drop("shared")
    spans = repeated_bytes(rows.filter("id is not null").select("id", "tag", "text"), bucket_bytes, frequent)
    places = materialise(spans.groupBy("id", "tag").agg(F.collect_list(F.struct("begin", "end")).alias("places")))
    # Texts without repeats are not shuffled.
    told = marked(rows, "hash", places.select(F.xxhash64("id")), "touched")
    touched = told.filter("touched").join(places, ["id", "tag"], "left").select("id", "text", "places")
    whole = told.filter("not touched").select("id", "text", F.lit(None).cast("array<struct<begin:long,end:long>>").alias("places"))
    found = touched.unionByName(whole).mapInArrow(_cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return found.withColumnRenamed("id", doc_id)

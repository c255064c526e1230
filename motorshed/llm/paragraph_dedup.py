"""Passages that repeat across documents, by MinHash banding of paragraphs.

A paragraph is a stretch of words that begins where the words themselves say:
of each window of possible beginnings, the one with the smallest hash. So a
passage is cut into the same paragraphs wherever it stands, within lines too,
and one that is as long as a paragraph and a window has at least one.
Paragraphs that begin alike, or whose MinHash values agree in a band, are compared
by their exact edit distance in words, and chains of similar ones form a
component. Of each component the paragraph in the document of smallest id stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorshed.llm.components import connected_components
from motorshed.llm.filters import filter_of, passes, unused
from motorshed.llm.hashing import Words, chunks, hash_runs, hash_words, mix, utf8, weights
from motorshed.llm.near_dedup import SIMILAR_PERCENT, meetings
from motorshed.llm.storage import materialise

#: Words of a paragraph, and possible beginnings of which one is taken: every shared run of 44 words has a paragraph.
PARAGRAPH_WORDS, BEGINNINGS = 25, 20

#: Two paragraphs meet if they have a run of this many words at the same place: the first run, or that of smallest hash in a band.
RUN_WORDS = 4

#: Bands of one MinHash value each, for paragraphs that do not begin alike.
BANDS = 2

#: Paragraphs of small buckets that are compared in one group, on average.
GROUP_ROWS = 40_000

#: Paragraphs of one bucket that are compared in one group; a larger bucket is dealt into parts, and each two parts meet.
BUCKET_ROWS = 20_000

#: Paragraphs of a bucket that are compared with all others before rare words decide which ones are.
CENTRES = 8


def _slide(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The smallest or largest value of each window, in steps that double its width."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = choose(values[:-step], values[step:])
        done += step
    return values


def paragraph_starts(words: Words, length: int = PARAGRAPH_WORDS, beginnings: int = BEGINNINGS) -> np.ndarray:
    """The first word of each paragraph; no paragraph leaves its text."""
    whole = length + beginnings - 1
    if len(words.hashes) < whole:
        return np.zeros(0, dtype=np.int64)
    # Where words repeat many beginnings are alike; what follows them decides, or each would begin a paragraph.
    order = hash_runs(words.hashes, 2)[: len(words.hashes) - length + 1] & ~np.uint64(2**24 - 1) | hash_runs(words.hashes, length) >> np.uint64(40)
    smallest = _slide(order, beginnings, np.minimum)
    owner = words.text_of_word()
    # A window that reaches into the next text chooses nothing.
    smallest = np.where(owner[: len(smallest)] == owner[whole - 1 :], smallest, np.uint64(0))
    around = np.concatenate([np.zeros(beginnings - 1, np.uint64), smallest, np.zeros(beginnings - 1, np.uint64)])
    return np.flatnonzero(_slide(around, beginnings, np.maximum) == order)


def _paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's paragraphs: first word, place in characters, and a key that stands for the words."""
    for batch in chunks(batches, "text"):
        words = hash_words(batch["text"])
        starts = paragraph_starts(words)
        owner = np.searchsorted(words.bounds, starts, side="right") - 1
        keys = hash_runs(words.hashes, PARAGRAPH_WORDS)[starts]
        # Characters before each byte: all bytes but those that continue one.
        before = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        ends = words.ends[starts + PARAGRAPH_WORDS - 1] if len(starts) else starts
        begin, end = (before[x] - before[utf8(batch["text"])[1][owner]] for x in (words.starts[starts], ends))
        yield pa.RecordBatch.from_arrays(
            [batch["id"].take(pa.array(owner)), *(pa.array(x, pa.int32()) for x in (starts - words.bounds[owner], begin, end)), pa.array(keys.view(np.int64))],
            ["id", "at", "begin", "end", "key"],
        )


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The buckets in which each paragraph meets others, once a batch."""
    for batch in chunks(batches, "text"):
        words = hash_words(batch["text"])
        starts = paragraph_starts(words)
        keys, first = np.unique(hash_runs(words.hashes, PARAGRAPH_WORDS)[starts], return_index=True)
        runs = hash_runs(words.hashes, RUN_WORDS)[starts[first][:, None] + np.arange(PARAGRAPH_WORDS - RUN_WORDS + 1)] if len(starts) else np.zeros((0, 1), np.uint64)
        # The place tells copies from paragraphs that merely overlap.
        places = [np.zeros(len(keys), np.int64), *(mix(runs ^ seed).argmin(axis=1) for seed in weights(BANDS, seed=6))]
        for n, at in enumerate(places):
            new = np.all([at != other for other in places[:n]], axis=0) if n else np.ones(len(keys), dtype=bool)
            buckets = mix(runs[np.flatnonzero(new), at[new]] + at[new].astype(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (buckets, keys[new])], ["bucket", "node"])


def _spelled(bits: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the paragraphs that pass the filter, each once a batch."""
    for batch in chunks(batches, "text"):
        words = hash_words(batch["text"])
        starts = paragraph_starts(words)
        keys, first = np.unique(hash_runs(words.hashes, PARAGRAPH_WORDS)[starts].view(np.int64), return_index=True)
        chosen = np.flatnonzero(passes(bits.value, keys))
        held = words.hashes[starts[first[chosen]][:, None] + np.arange(PARAGRAPH_WORDS)].view(np.int64)
        ends = np.arange(len(chosen) + 1, dtype=np.int32) * PARAGRAPH_WORDS
        yield pa.RecordBatch.from_arrays([pa.array(keys[chosen]), pa.ListArray.from_arrays(pa.array(ends), pa.array(held.ravel()))], ["node", "words"])


def edit_distances(a: np.ndarray, b: np.ndarray, most: int | None = None) -> np.ndarray:
    """For each row, how many words must be changed, added or left out to turn ``a`` into ``b``, both of one length.

    Distances up to ``most`` are exact, others may come out larger than they are.
    """
    length = a.shape[1]
    # Each word added needs one left out, so none moves further from its place than half of all edits.
    reach = length if most is None else min(length, most // 2)
    a, b = np.ascontiguousarray(a.T), np.pad(b.T, ((reach, reach), (0, 0)))
    places = np.arange(2 * reach + 1, dtype=np.int16)[:, None]
    far = np.int16(2 * length + 1)
    row = np.repeat(np.where(places < reach, far, places - reach), a.shape[1], axis=1)
    for i in range(length):
        best = row + (b[i : i + 2 * reach + 1] != a[i])
        best[:-1] = np.minimum(best[:-1], row[1:] + 1)
        row = np.minimum.accumulate(best - places) + places
    return row[reach]


def _star_links(meetings: np.ndarray, labels: np.ndarray, words: np.ndarray, most: int, centres: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of similar rows that join what ``labels`` keep apart, the labels after that, and the rows of meetings that need more ``centres``.

    ``meetings`` is sorted. In each round one row of every meeting is its centre
    and is compared with all rows not yet joined to it, until all rows outside
    the meeting's largest group have been centres.
    """
    rows, length = np.arange(len(meetings)), words.shape[1]
    # Equal words of a meeting have one number, so that common words are counted by looking them up.
    spelled = _numbered(meetings, words)
    central = np.zeros(spelled.size, dtype=bool)
    waiting, links, rounds = np.ones(len(rows), dtype=bool), [np.zeros((0, 2), dtype=np.int64)], 0
    while len(rows):
        first = np.flatnonzero(np.append(True, meetings[rows[1:]] != meetings[rows[:-1]]))
        sizes = np.diff(np.append(first, len(rows)))
        own = labels[rows]
        largest = np.maximum.reduceat(np.bincount(own)[own] * len(labels) + own, first) % len(labels)
        outside = waiting[rows] & (own != np.repeat(largest, sizes))
        centre = np.minimum.reduceat(np.where(outside, rows, len(labels)), first)
        # A meeting without a row left to compare is done.
        going = centre < len(labels)
        rows, centre = rows[np.repeat(going, sizes)], np.repeat(centre[going], sizes[going])
        if rounds == centres:
            break
        rounds += 1
        waiting[centre] = False
        apart = labels[rows] != labels[centre]
        others, centre = rows[apart], centre[apart]
        central[spelled[centre]] = True
        near = central[spelled[others]].sum(axis=1) >= length - most
        central[spelled[centre]] = False
        others, centre = others[near], centre[near]
        alike = edit_distances(words[centre], words[others], most) <= most
        joined, one = np.unique(labels[others[alike]], return_index=True)
        pairs = np.stack([centre[alike][one], others[alike][one]], axis=1)
        links.append(pairs)
        if len(joined):
            renamed = np.arange(len(labels))
            renamed[joined] = labels[pairs[:, 0]]
            labels = renamed[labels]
    return np.concatenate(links), labels, rows


def _numbered(meetings: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A number for each word, the same for equal words of one meeting only."""
    return np.unique(mix(words.view(np.uint64)) + mix(meetings)[:, None], return_inverse=True)[1].reshape(words.shape)


def rare_meetings(meetings: np.ndarray, words: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Smaller meetings in which all rows still meet that up to ``most`` edits turn into each other: (meeting, row), sorted.

    Such rows have all but ``most`` words in common, so they share one of the
    ``most + 1`` words of each that are rarest in their meeting.
    """
    spelled = _numbered(meetings, words)
    ranks = np.bincount(spelled.ravel(), minlength=1)[spelled] * spelled.size + spelled
    rare = np.partition(ranks, most, axis=1)[:, : most + 1] % spelled.size
    # A word that a row has twice counts once.
    word, row = np.divmod(np.unique(rare * len(words) + np.arange(len(words))[:, None]), len(words))
    several = np.bincount(word)[word] > 1
    word, row = word[several], row[several]
    # Of meetings with the same rows one is enough.
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])[: len(word)])
    who = np.add.reduceat(mix(row + 1), first) if len(first) else first
    chosen = np.zeros(len(first), dtype=bool)
    chosen[np.unique(who, return_index=True)[1]] = True
    chosen = np.repeat(chosen, np.diff(np.append(first, len(word))))
    return word[chosen], row[chosen]


def similar_links(meetings: np.ndarray, words: np.ndarray, percent: int = SIMILAR_PERCENT) -> np.ndarray:
    """Pairs of rows that join all rows which any chain of similar ones within a meeting joins; ``meetings`` is sorted.

    Meetings of many unlike rows go on as smaller ones, by their rare words, so
    that not every row is compared with all others.
    """
    length = words.shape[1]
    most = (100 - percent) * length // 100
    links, labels, rows = _star_links(meetings, np.arange(len(meetings)), words, most, CENTRES if most < length else None)
    if not len(rows):
        return links
    smaller, at = rare_meetings(meetings[rows], words[rows], most)
    at = rows[at]
    # Rows that are joined already begin with one label in each smaller meeting.
    _, first, own = np.unique(smaller * len(labels) + labels[at], return_index=True, return_inverse=True)
    more = _star_links(smaller.astype(np.uint64), first[own], words[at], most)[0]
    return np.concatenate([links, at[more]])


def _compare(group: pa.Table) -> pa.Table:
    """The links of many buckets; most have few paragraphs, too few for a group of their own."""
    group = group.sort_by([("bucket", "ascending"), ("part", "ascending")])
    meetings = mix(group["bucket"].to_numpy().view(np.uint64)) + group["part"].to_numpy().astype(np.uint64)
    words = group["words"].combine_chunks().flatten().to_numpy().reshape(-1, PARAGRAPH_WORDS)
    nodes = group["node"].to_numpy()
    a, b = similar_links(meetings, words).T
    return pa.table({"a": nodes[a], "b": nodes[b]})


def _similar(texts: DataFrame) -> DataFrame:
    """The component of each paragraph that resembles another one: (key, component)."""
    # Dealt once by bucket, so that telling apart the few shared buckets needs no further shuffle.
    members = texts.select("text").mapInArrow(_buckets, "bucket long, node long").repartition("bucket").distinct()
    shared = members.withColumn("n", F.count("*").over(Window.partitionBy("bucket"))).filter("n > 1").drop("n")
    candidates = materialise(meetings(materialise(shared), BUCKET_ROWS))
    bits = texts.sparkSession.sparkContext.broadcast(filter_of(candidates, "node"))
    spelled = texts.select("text").mapInArrow(partial(_spelled, bits), "node long, words array<long>")
    spelled = spelled.join(candidates.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
    groups = candidates.count() // GROUP_ROWS + 1
    links = candidates.join(spelled, "node").groupBy(F.pmod(F.xxhash64("bucket", "part"), F.lit(groups))).applyInArrow(lambda group: _compare(group), "a long, b long")
    return connected_components(links).withColumnRenamed("node", "key")


def repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find passages that several documents have, exactly or nearly.

    Every run of 44 words or more that two documents share is found, a run of 25 to 43
    words if a paragraph happens to lie in it. Up to 19 words at either end of a run
    may be left out. Words are lower-cased (A-Z) and parted by white space.

    Returns one row for each passage in each document: the id, ``begin`` and
    ``end`` (in characters, end exclusive), ``n_words``, ``kept`` (whether it is where
    the passage stays) and ``source_ids`` (the ids where its paragraphs stay, sorted).

    Documents without such a passage have no row, so null and empty texts have
    none. Rows that repeat an id count as one document; rows without an id
    are left out. Other columns are not read. An empty table gives an empty result.
    """
    texts = documents.filter(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    paragraphs = texts.mapInArrow(_paragraphs, f"id {kind}, at int, begin int, end int, key long")
    similar = _similar(texts)
    places = paragraphs.select("id", "at", "begin", "end", "key").join(similar, "key", "left").withColumn("component", F.coalesce("component", "key")).drop("key")
    sources = places.groupBy("component").agg(F.min("id").alias("source"), F.max("id").alias("last")).filter("source < last")
    repeated = places.join(sources.drop("last"), "component")
    # A paragraph that begins before the ones before it end belongs to their passage.
    earlier = Window.partitionBy("id").orderBy("at", "begin", "component")
    reach = F.max("at").over(earlier.rowsBetween(Window.unboundedPreceding, -1)) + PARAGRAPH_WORDS
    runs = repeated.withColumn("new", F.coalesce(F.col("at") > reach, F.lit(True)).cast("int")).withColumn("run", F.sum("new").over(earlier))
    passages = runs.groupBy("id", "run").agg(
        F.min("begin").alias("begin"),
        F.max("end").alias("end"),
        (F.max("at") - F.min("at") + PARAGRAPH_WORDS).cast("long").alias("n_words"),
        F.array_sort(F.collect_set("source")).alias("source_ids"),
    )
    return passages.select(F.col("id").alias(doc_id), "begin", "end", "n_words", (F.col("source_ids") == F.array("id")).alias("kept"), "source_ids")


def drop_repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with each repeated passage cut out of the texts where it does not stay; rows and other columns are unchanged."""
    # Texts that share an id are told apart, so that none is cut at the places of another.
    own = F.when(F.col(doc_id).isNotNull(), F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("copy")))
    found = repeated_passages(documents.select(own.alias("own"), F.col(text).alias("text")), "own", "text").filter("not kept")
    key, places = unused(documents, "cut_own"), unused(documents, "cut_places")
    cuts = found.groupBy(F.col("own").alias(key)).agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias(places))
    joined = documents.join(cuts, own == F.col(key), "left")
    # What stands between the end of one cut and the beginning of the next stays.
    ends = F.concat(F.array(F.lit(0)), F.col(f"{places}.end"))
    begins = F.concat(F.col(f"{places}.begin"), F.array(F.char_length(text)))
    left = F.array_join(F.zip_with(ends, begins, lambda a, b: F.substring(F.col(text), a + 1, F.greatest(b - a, F.lit(0)))), "")
    return joined.withColumn(text, F.when(F.col(places).isNull(), F.col(text)).otherwise(left)).select(*documents.columns)

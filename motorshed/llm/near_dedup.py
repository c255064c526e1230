"""Near duplicates by one-permutation MinHash, banded buckets and star-shaped links."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorshed.llm.components import connected_components
from motorshed.llm.filters import marked, unused, without
from motorshed.llm.hashing import chunks, hash_words, mix, shingle_sets, weights
from motorshed.llm.storage import materialise

#: Words of a shingle, and the similarity in percent from which two documents are linked.
SHINGLE_WORDS, SIMILAR_PERCENT = 5, 75

#: Bins of a signature and bins of a band: at a similarity of 0.75, all 32 bands miss a pair in 5 of a million cases.
BINS, BAND_BINS = 128, 4

#: Sets compared in one task. A larger bucket is dealt into parts, and each two parts meet in a task of their own.
GROUP_SETS = 1000


@cache
def _probes(bins: int, tries: int) -> np.ndarray:
    """For each bin the bins to borrow from while it is empty, in order."""
    return (mix(np.arange(1, bins * tries + 1, dtype=np.uint64)) % np.uint64(bins)).astype(np.int64).reshape(bins, tries)


def signature(shingles: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One-permutation MinHash of sorted, evenly spread hashes.

    The hash range is cut into equal bins, each holding its smallest hash. An
    empty bin borrows from the first filled one in an order of its own
    (optimal densification), so equal bins stay as likely as the similarity.
    """
    width = np.uint64(2**64 // bins)
    edges = np.arange(bins, dtype=np.uint64) * width
    values = shingles[np.minimum(np.searchsorted(shingles, edges), len(shingles) - 1)]
    filled = values // width == np.arange(bins, dtype=np.uint64)
    most = 16 * bins
    for tries in (32, most):
        empty = np.flatnonzero(~filled)
        if not len(empty):
            break
        probes = _probes(bins, most)[empty, :tries]
        found = filled[probes]
        first = found.argmax(axis=1)
        lender = probes[np.arange(len(empty)), first]
        hit = found[np.arange(len(empty)), first]
        if tries == most:
            # One case in nine million: any lender will do.
            lender, hit = np.where(hit, lender, np.flatnonzero(filled)[0]), hit | True
        values[empty[hit]] = values[lender[hit]]
        if hit.all():
            break
    return values


def band_keys(signatures: np.ndarray, band_bins: int = BAND_BINS) -> np.ndarray:
    """One key for each band of each signature (one a row); two documents share it if all the band's bins agree."""
    rows = signatures.reshape(len(signatures), -1, band_bins)
    return mix((rows * weights(band_bins, seed=3)).sum(axis=2, dtype=np.uint64))


def set_keys(shingles: np.ndarray) -> tuple[int, int]:
    """Two numbers that only equal sets share."""
    return int(mix(shingles).sum().view(np.int64)), int(mix(~shingles).sum().view(np.int64))


def _profile(shingle_words: int, bins: int, band_bins: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found = list(shingle_sets(hash_words(batch["text"]), shingle_words))
            filled = np.array([len(s) > 0 for s in found], dtype=bool)
            keys = np.zeros((2, len(found)), dtype=np.int64)
            bands = np.empty(0, dtype=np.int64)
            if filled.any():
                keys[:, filled] = np.array([set_keys(s) for s in found if len(s)]).T
                bands = band_keys(np.array([signature(s, bins) for s in found if len(s)]), band_bins).view(np.int64)
            ends = np.concatenate([[0], np.cumsum(filled)]) * (bins // band_bins)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["place"], pa.array([len(s) for s in found], pa.int64()), pa.array(keys[0]), pa.array(keys[1]), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands.ravel()))],
                ["id", "place", "n_shingles", "key_a", "key_b", "bands"],
            )

    return profile


def _sets(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found = shingle_sets(hash_words(batch["text"]), shingle_words)
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))], ["node", "shingles"])

    return sets


def star_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets which any chain of similar ones joins, as stars around few centres.

    One set after another is a centre and is compared with all others, until
    all sets outside the largest group have been centres. So each pair from
    different groups has been compared, while pairs within a group are spared.
    """
    sizes = np.array([len(s) for s in sets])
    _, members = np.unique(np.concatenate(sets), return_inverse=True)
    offsets = np.cumsum(sizes) - sizes
    labels, waiting, links = np.arange(len(sets)), np.ones(len(sets), dtype=bool), []
    while True:
        outside = np.flatnonzero(waiting & (labels != np.bincount(labels).argmax()))
        if not len(outside):
            return links
        centre = int(outside[0])
        waiting[centre] = False
        own = np.zeros(int(members.max()) + 1, dtype=np.int64)
        own[members[offsets[centre] : offsets[centre] + sizes[centre]]] = 1
        shared = np.add.reduceat(own[members], offsets)
        alike = (100 * shared >= percent * (sizes + sizes[centre] - shared)) & (labels != labels[centre])
        for label in np.unique(labels[alike]):
            links.append((centre, int(np.flatnonzero(alike & (labels == label))[0])))
            labels[labels == label] = labels[centre]


def verify(percent: int) -> Callable[[pa.Table], pa.Table]:
    def verify(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        column = group["shingles"].combine_chunks()
        values, offsets = column.flatten().to_numpy(), np.cumsum([0, *column.value_lengths().to_pylist()])
        links = star_links([values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)], percent)
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": nodes[a], "b": nodes[b]})

    return verify


def bucket_meetings(classes: DataFrame, group_sets: int) -> DataFrame:
    """Which sets meet in which task: (bucket, part, node), one row for each set and meeting."""
    return meetings(classes.select("node", F.posexplode("bands").alias("band", "value")).select("node", F.xxhash64("band", "value").alias("bucket")), group_sets)


def meetings(members: DataFrame, group_sets: int) -> DataFrame:
    """As ``bucket_meetings``, for sets whose buckets are known: (node, bucket)."""
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("who"), F.min("node").alias("low"), F.max("node").alias("high"))
    buckets = buckets.filter("low < high")
    # Similar sets share many bands: of buckets with the same members one is enough.
    buckets = buckets.groupBy("n", "who").agg(F.min("bucket").alias("bucket"))
    parts = F.ceil(F.col("n") / group_sets).cast("int")
    own = F.pmod(F.xxhash64("node", "bucket"), parts).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda k: F.least(k, own) * parts + F.greatest(k, own))
    return members.join(buckets, "bucket").select("bucket", "node", F.explode(pairs).alias("part"))


def _groups(texts: DataFrame, shingle_words: int, similar_percent: int, group_sets: int, bins: int, band_bins: int) -> DataFrame:
    """The group of each row of ``texts`` (id, text, place): (id, place, n_shingles, first), the last being the group's first id and place."""
    kind = texts.schema["id"].dataType.simpleString()
    shape = f"id {kind}, place long, n_shingles long, key_a long, key_b long, bands array<long>"
    profile = materialise(texts.mapInArrow(_profile(shingle_words, bins, band_bins), shape))

    # Documents with equal sets are one node from here on, however many there are.
    filled = profile.filter("n_shingles > 0 and id is not null")
    classes = filled.groupBy("key_a", "key_b").agg(F.min(F.struct("id", "place")).alias("first"), F.any_value("bands").alias("bands"))
    classes = materialise(classes.withColumn("node", F.monotonically_increasing_id()))
    candidates = materialise(bucket_meetings(classes, group_sets))

    # Texts without a candidate stay where they are.
    wanted = materialise(candidates.select("node").distinct().join(classes, "node").select("node", F.col("first.id").alias("id"), F.col("first.place").alias("place")))
    needed = marked(texts, "place", wanted.select("place"), "needed").filter("needed").join(wanted, ["id", "place"]).dropDuplicates(["node"])
    sets = needed.select("node", "text").mapInArrow(_sets(shingle_words), "node long, shingles array<long>")
    links = candidates.join(sets, "node").groupBy("bucket", "part").applyInArrow(verify(similar_percent), "a long, b long")

    joined = materialise(classes.join(connected_components(links), "node", "left").select("key_a", "key_b", "first", F.coalesce("component", "node").alias("component")))
    smallest = joined.groupBy("component").agg(F.min("first").alias("group"))
    groups = joined.join(smallest, "component").select("key_a", "key_b", "group")
    linked = filled.drop("bands").join(groups, ["key_a", "key_b"]).select("id", "place", "n_shingles", F.col("group").alias("first"))
    alone = profile.filter("n_shingles = 0 or id is null").select("id", "place", "n_shingles", F.struct("id", "place").alias("first"))
    return linked.unionByName(alone)


#: Tells apart texts that share an id.
PLACE = "place"


def _placed(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    return documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.xxhash64(doc_id, text).alias(PLACE))


def near_duplicates(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similar_percent: int = SIMILAR_PERCENT,
    group_sets: int = GROUP_SETS,
    bins: int = BINS,
    band_bins: int = BAND_BINS,
) -> DataFrame:
    """Group the documents that a chain of near duplicates joins.

    Two documents are linked if their sets of word shingles have at least
    ``similar_percent`` of their union in common; this is confirmed on the full
    sets of all pairs that share a band. Returns one row per row of
    ``documents``: the id, ``n_shingles``, ``component_id`` (smallest id of the
    group) and ``kept`` (whether that is the row's own id).

    Words are lower-cased (A-Z) and parted by white space. A text without words, or
    null, has no shingles and is alone. A row without an id is alone too, with
    a null ``component_id``, and is kept. Texts that share an id are grouped each
    by itself. Ids may be of any type that has an order. Other columns are not read. An
    empty table gives an empty result.
    """
    groups = _groups(_placed(documents, doc_id, text), shingle_words, similar_percent, group_sets, bins, band_bins)
    first = F.col("first.id")
    return groups.select(F.col("id").alias(doc_id), "n_shingles", first.alias("component_id"), F.col("id").eqNullSafe(first).alias("kept"))


def drop_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates (that with the smallest id), with all columns unchanged.

    Rows without an id or without words stay. Rows are told apart by id and
    text together, so a text stays even if its id is also that of another
    group's copy; rows equal in both stay or go together.
    """
    groups = _groups(_placed(documents, doc_id, text), SHINGLE_WORDS, SIMILAR_PERCENT, GROUP_SETS, BINS, BAND_BINS)
    dropped = materialise(groups.filter("place != first.place").select("place"))
    place = unused(documents, PLACE)
    return without(documents.withColumn(place, F.xxhash64(doc_id, text)), place, dropped).select(*documents.columns)

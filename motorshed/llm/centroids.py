"""Centroid clustering of whole-number vectors, with exact distances at the price of a few coefficients.

Vectors and centroids go through the Walsh-Hadamard transform, which keeps
distances up to a constant factor and puts what is coarse about a vector first.
Squared differences of coefficients are added up from coarse to fine; a centroid
whose sum so far exceeds the whole distance to another one is given up. Those
left are compared on all coefficients, so the nearest is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorshed.llm.storage import materialise

#: Components of a vector, a power of two.
SIZE = 64

#: Components are multiplied by this and rounded down.
SCALE = 64

#: Centroids, and how often they move.
CLUSTERS, ROUNDS = 16, 3

#: Below this size of a scaled component, all sums fit 64 bits.
LARGEST = 2**24

#: Coefficients looked at before each chance to give up centroids.
STEPS = (0, 4, 16, 32, SIZE)


def walsh_hadamard(vectors: np.ndarray) -> np.ndarray:
    """The transform of each row, coarse coefficients first: the first 2**k tell the sums of 2**k equal stretches."""
    size = vectors.shape[1]
    found = vectors.astype(np.int64)
    width = size // 2
    while width:
        halves = found.reshape(len(found), -1, 2, width)
        found = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(len(found), size)
        width //= 2
    bits = size.bit_length() - 1
    return found[:, [int(f"{i:0{bits}b}"[::-1], 2) if bits else 0 for i in range(size)]]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of equally near ones) and its squared distance, from transforms of both."""
    square = lambda rows, others, begin, end: ((vectors[rows, begin:end] - centroids[others, begin:end]) ** 2).sum(axis=-1)
    every, size = np.arange(len(vectors)), vectors.shape[1]
    coarse = square(every[:, None], np.arange(len(centroids))[None, :], 0, STEPS[1])
    leader = coarse.argmin(axis=1)
    limit = coarse[every, leader] + square(every, leader, STEPS[1], size)
    rows, others = np.nonzero(coarse <= limit[:, None])
    so_far = coarse[rows, others]
    for begin, end in zip(STEPS[1:-1], STEPS[2:], strict=True):
        so_far = so_far + square(rows, others, begin, end)
        left = so_far <= limit[rows]
        rows, others, so_far = rows[left], others[left], so_far[left]
    order = np.lexsort((others, so_far, rows))
    first = order[np.searchsorted(rows[order], every)]
    return others[first], so_far[first] // size


def _scaled(vectors: pa.Array) -> np.ndarray:
    values = np.floor(SCALE * pa.concat_arrays([vectors.flatten()]).to_numpy(zero_copy_only=False).astype(np.float64))
    if len(values) and np.abs(values).max() >= LARGEST:
        raise ValueError(f"a vector has a component of {LARGEST // SCALE} or more; exact distances would not fit 64 bits")
    return values.astype(np.int64).reshape(-1, SIZE)


def _sums(centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each component over the vectors nearest to each centroid, and their number."""
    there = walsh_hadamard(centroids)
    sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
    for batch in batches:
        vectors = _scaled(batch["vector"])
        cluster, _ = nearest(walsh_hadamard(vectors), there)
        np.add.at(sums, cluster, vectors)
        counts += np.bincount(cluster, minlength=len(centroids))
    cluster, component = np.indices(sums.shape).reshape(2, -1)
    yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(component), pa.array(sums.ravel()), pa.array(np.repeat(counts, SIZE))], ["cluster", "component", "total", "n"])


def _assign(centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    there = walsh_hadamard(centroids)
    for batch in batches:
        cluster, distance = nearest(walsh_hadamard(_scaled(batch["vector"])), there)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])


def cluster_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to centroids that move ``rounds`` times; returns the assignment and the final centroids.

    Components are multiplied by ``SCALE`` and rounded down. The first centroids
    are the vectors whose ids have the smallest SHA-256. Each round gives every
    vector to the nearest centroid (the lower number of equally near ones) and
    moves each centroid to the mean of its vectors, rounded down; one
    without vectors stays. The assignment has the id, ``cluster`` and ``distance`` (squared).

    Vectors that are null, have another number of components than ``SIZE`` or
    a component that is null or not finite are left out. Repeated rows count
    each. A vector without an id is assigned but never starts a centroid. With
    fewer vectors than ``clusters`` there are fewer centroids; an empty table
    gives an empty result. A component of ``LARGEST / SCALE`` or more stops the
    job. Other columns are not read.
    """
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.filter((F.size(vector) == SIZE) & whole).select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    digest = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    starts = kept.filter("id is not null").orderBy(digest, "vector").limit(clusters).select("vector").toArrow()
    centroids = _scaled(starts["vector"].combine_chunks()) if starts.num_rows else np.zeros((1, SIZE), dtype=np.int64)
    for _ in range(rounds):
        sums = kept.select("vector").mapInArrow(partial(_sums, centroids), "cluster long, component long, total long, n long")
        sums = sums.groupBy("cluster", "component").agg(F.sum("total"), F.sum("n"))
        centroids = centroids.copy()
        for cluster, component, total, n in sums.collect():
            if n:
                centroids[cluster, component] = total // n
    shape = f"id {kept.schema['id'].dataType.simpleString()}, cluster int, distance long"
    return materialise(kept.mapInArrow(partial(_assign, centroids), shape)).withColumnRenamed("id", vec_id), centroids

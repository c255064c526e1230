"""Trips between zones that meet the trip ends of every zone.

The matrix of travel times stays distributed, one row per home zone. Only one
number per zone travels between the rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Times from here on mean that there is no path.
NO_PATH = 99999

#: How far, in relation to its jobs, the commuters of a zone may be off, and rounds until the job gives up.
TOLERANCE, MAX_ROUNDS = 1e-6, 1000


def _departures(row: np.ndarray, workers: float, factors: np.ndarray, decay: float) -> np.ndarray:
    """The workers of one zone spread over all zones by ``factors`` and travel time."""
    there = np.flatnonzero(~np.isnan(row) & (row != 0) & (row < NO_PATH) & (factors > 0))
    trips = np.zeros(len(factors))
    if not len(there):
        raise ValueError("workers and jobs can't be met: a zone with workers has no path to any job")
    # Counted from the nearest zone, so that far ones do not all vanish.
    pull = factors[there] * np.exp(-decay * (row[there] - row[there].min()))
    trips[there] = workers * pull / pull.sum()
    return trips


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[int, float, np.ndarray]]:
    for zone, workers, cells in zip(batch["orig"].to_pylist(), batch["workers"].to_pylist(), batch["cells"], strict=True):
        yield zone, workers, cells.values.cast(pa.float64()).to_numpy(zero_copy_only=False)


def _arrivals(factors: np.ndarray, decay: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(factors))
    for batch in batches:
        for _, workers, row in _rows(batch):
            total += _departures(row, workers, factors, decay)
    yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["row_offset", "commuters"])


def _trips(factors: np.ndarray, decay: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for zone, workers, row in _rows(batch):
            trips = _departures(row, workers, factors, decay)
            there = np.flatnonzero(~np.isnan(row) & (row != 0) & (row < NO_PATH) & (factors > 0))
            yield pa.RecordBatch.from_arrays([pa.array([zone] * len(there), pa.int64()), pa.array(there.astype(np.int32)), pa.array(trips[there])], ["orig", "row_offset", "commuters"])


def distribute_trips(homes: DataFrame, jobs: np.ndarray, decay: float, tolerance: float = TOLERANCE, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Spread the workers of each home zone over work zones: ``orig, row_offset, commuters``.

    ``homes`` has a row per zone with workers: ``orig``, ``workers`` and its
    matrix row ``cells`` of travel times; ``jobs`` are those at each position of
    such a row. Trips fall by ``exp(-decay * time)`` and sum to the workers of
    each home zone and, within ``tolerance``, to the jobs of each work zone,
    once all jobs are scaled to the number of workers. Raises when that cannot be met.
    """
    workers = homes.agg(F.coalesce(F.sum("workers"), F.lit(0)).cast("double")).first()[0]
    if workers and not jobs.sum():
        raise ValueError("workers and jobs can't be met: there are workers but no jobs")
    jobs = jobs * (workers / jobs.sum() if workers else 0)
    factors = jobs.copy()
    for _ in range(max_rounds if workers else 0):
        arrivals = np.zeros(len(jobs))
        found = homes.mapInArrow(partial(_arrivals, factors, decay), "row_offset int, commuters double").groupBy("row_offset").agg(F.sum("commuters"))
        for offset, commuters in found.collect():
            arrivals[offset] = commuters
        wanted = jobs > 0
        if not arrivals[wanted].all():
            raise ValueError("workers and jobs can't be met: a zone with jobs has no path from any worker")
        if np.abs(arrivals[wanted] / jobs[wanted] - 1).max() <= tolerance:
            break
        factors[wanted] *= jobs[wanted] / arrivals[wanted]
    else:
        if workers:
            raise ValueError(f"workers and jobs can't be met: commuters are still off after {max_rounds} rounds")
    return homes.mapInArrow(partial(_trips, factors, decay), "orig long, row_offset int, commuters double")

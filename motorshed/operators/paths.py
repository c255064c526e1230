"""Fastest ways over other zones, by products of matrix blocks in which times add up and the least counts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorshed.operators.joins import small_side
from motorshed.sources.sinks import cut_lineage

#: Zones along one side of a block.
BLOCK_ZONES = 256

BLOCKS = "period string, i int, j int, cells array<double>, nearer boolean"


def _block(side: int) -> Callable[[pa.Table], pa.Table]:
    """All times of one block as a full matrix; a zone reaches itself at once."""

    def block(group: pa.Table) -> pa.Table:
        period, i, j = (group[c][0].as_py() for c in ("period", "i", "j"))
        cells = np.full((side, side), np.inf)
        np.minimum.at(cells, (group["row"].to_numpy(), group["column"].to_numpy()), group["time"].to_numpy())
        return _table(period, i, j, cells, True)

    return block


def _table(period: str, i: int, j: int, cells: np.ndarray, nearer: bool) -> pa.Table:
    return pa.table({"period": [period], "i": pa.array([i], pa.int32()), "j": pa.array([j], pa.int32()), "cells": pa.array([cells.ravel()], pa.list_(pa.float64())), "nearer": [nearer]})


def _product(side: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def product(left: pa.Table, right: pa.Table) -> pa.Table:
        matrices = lambda table: {k: cells.values.to_numpy().reshape(side, side) for k, cells in zip(table["k"].to_pylist(), table["cells"], strict=True)}
        first, second = matrices(left), matrices(right)
        if not left.num_rows or not right.num_rows:
            return _table("", 0, 0, np.zeros(0), False).slice(0, 0)
        period, i, j = (left[c][0].as_py() for c in ("period", "i", "j"))
        before = first.get(j, np.full((side, side), np.inf))
        least = before.copy()
        for k in first.keys() & second.keys():
            for row, times in enumerate(first[k]):
                np.minimum(least[row], (times[:, None] + second[k]).min(axis=0), out=least[row])
        return _table(period, i, j, least, bool((least < before * (1 - 1e-12)).any()))

    return product


def _cells(side: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for period, i, j, block in zip(*(batch[c].to_pylist() for c in ("period", "i", "j")), batch["cells"], strict=True):
                times = block.values.to_numpy()
                known = np.flatnonzero(np.isfinite(times))
                ends = [pa.array((at + side * own).astype(np.int32)) for at, own in zip(np.divmod(known, side), (i, j), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([period] * len(known), pa.string()), *ends, pa.array(times[known])], ["period", "row_offset", "column_offset", "time"])

    return cells


def fastest_ways(times: DataFrame, index: DataFrame, block_zones: int = BLOCK_ZONES) -> DataFrame:
    """The least sum of ``times`` along any chain of zones: ``period, orig, dest, time``, 0 from a zone to itself.

    ``times`` has non-negative times ``period, orig, dest, time`` and ``index``
    each zone's position ``taz, row_offset``. Each round joins two ways to one,
    so the number of rounds grows with the logarithm of the longest chain.
    Pairs that no chain connects are left out.
    """
    ends = {}
    for end, block, at in (("orig", "i", "row"), ("dest", "j", "column")):
        position = F.col("row_offset")
        ends[end] = small_side(index.select(F.col("taz").alias(end), F.expr(f"row_offset div {block_zones}").cast("int").alias(block), (position % block_zones).alias(at)))
    itself = times.select("period").distinct().join(small_side(index.select("taz")), how="cross").select("period", F.col("taz").alias("orig"), F.col("taz").alias("dest"), F.lit(0.0).alias("time"))
    placed = times.select("period", "orig", "dest", "time").unionByName(itself).join(ends["orig"], "orig").join(ends["dest"], "dest")
    ways = cut_lineage(placed.groupBy("period", "i", "j").applyInArrow(_block(block_zones), BLOCKS))
    zones = index.count()
    every = F.explode(F.sequence(F.lit(0), F.lit(max(0, ceil(zones / block_zones) - 1))))
    for _ in range(ceil(log2(max(2, zones)))):
        left = ways.select("period", "i", F.col("j").alias("k"), "cells", every.alias("j"))
        right = ways.select("period", F.col("i").alias("k"), "j", "cells", every.alias("i"))
        keys = ("period", "i", "j")
        ways = cut_lineage(left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_product(block_zones), BLOCKS))
        if ways.where("nearer").isEmpty():
            break
    found = ways.select("period", "i", "j", "cells").mapInArrow(_cells(block_zones), "period string, row_offset int, column_offset int, time double")
    dests = small_side(index.select(F.col("taz").alias("dest"), F.col("row_offset").alias("column_offset")))
    return found.join(small_side(index.select(F.col("taz").alias("orig"), "row_offset")), "row_offset").join(dests, "column_offset").select("period", "orig", "dest", "time")

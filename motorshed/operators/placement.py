"""Whole households dealt to the zones of their block, so that counts per zone and vehicle class add up."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorshed.operators.joins import join_dimension

#: Parts in which the households of one block and class are ranked, so that a hot block takes many tasks.
RANK_BINS = 256


def rounded_table(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Whole numbers near ``counts`` times ``shares``: a row per count, which it adds up to, and a column per share.

    Every cell and every column sum is the exact value rounded up or down.
    Cells that are not whole yet are changed along a chain of them, in turn up
    and down, until one more is whole.
    """
    cells = np.outer(counts, shares / shares.sum())
    while (open_ := np.abs(cells - np.round(cells)) > 1e-6).any():
        chain = _chain(open_)
        rows, columns = np.array(chain).T
        up = np.arange(len(chain)) % 2 == 0
        values = cells[rows, columns]
        room = np.where(up, np.ceil(values) - values, values - np.floor(values)).min()
        cells[rows, columns] = values + np.where(up, room, -room)
    return np.round(cells).astype(np.int64)


def _chain(open_: np.ndarray) -> list[tuple[int, int]]:
    """Open cells, each two neighbours in one row or column in turn: a ring, or a chain between columns with one open cell."""
    columns = np.flatnonzero(open_.any(axis=0))
    at, along_row = int(columns[np.argmin(open_[:, columns].sum(axis=0))]), False
    seen, chain = {}, []
    while (along_row, at) not in seen:
        seen[along_row, at] = len(chain)
        line = open_[at] if along_row else open_[:, at]
        cells = [(at, int(other)) if along_row else (int(other), at) for other in np.flatnonzero(line)]
        onward = [cell for cell in cells if cell not in chain[-1:]]
        if not onward:
            return chain
        chain.append(onward[0])
        at, along_row = onward[0][1 if along_row else 0], not along_row
    return chain[seen[along_row, at] :]


def _bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each class of each block, up to which rank its households go to which zone."""
    for batch in batches:
        out = {"block_id": [], "vehicle_class": [], "zones": []}
        for block, classes, pieces in zip(*(batch[c].to_pylist() for c in ("block_id", "classes", "pieces")), strict=True):
            classes, pieces = sorted((c["vehicle_class"], c["n"]) for c in classes), sorted((p["taz"], p["share"]) for p in pieces)
            cells = rounded_table(np.array([n for _, n in classes]), np.array([share for _, share in pieces]))
            for (name, _), ends in zip(classes, np.cumsum(cells, axis=1).tolist(), strict=True):
                out["block_id"].append(block)
                out["vehicle_class"].append(name)
                out["zones"].append([{"taz": taz, "end": end} for (taz, _), end in zip(pieces, ends, strict=True)])
        yield pa.RecordBatch.from_pydict(out, pa.schema([("block_id", pa.int64()), ("vehicle_class", pa.int32()), ("zones", pa.list_(pa.struct([("taz", pa.int64()), ("end", pa.int64())])))]))


def place_in_zones(households: DataFrame, block_split: DataFrame) -> DataFrame:
    """Give each household (``hid, block_id, vehicles``, one row each) one zone ``taz`` of its block, or null if none has a share.

    A zone gets its share of the block's households, rounded up or down, and
    its share of each vehicle class (0, 1, 2, 3 or more) likewise. Within a class
    the order of a hash of ``hid`` decides, so the result depends on neither
    the order of the rows nor the run. Blocks without a row in the crosswalk drop.
    """
    pieces = block_split.where("area_fct > 0").select("block_id", "taz", F.col("area_fct").alias("share")).distinct()
    blocks = block_split.select("block_id").distinct().join(
        pieces.groupBy("block_id").agg(F.collect_list(F.struct("taz", "share")).alias("pieces")), "block_id", "left"
    )
    classed = households.withColumn("vehicle_class", F.least("vehicles", F.lit(3)).cast("int"))
    split = F.coalesce(F.size("pieces"), F.lit(0)) > 1
    whole = blocks.where(~split).select("block_id", F.get("pieces", F.lit(0))["taz"].alias("taz"))
    undivided = join_dimension(classed, whole, "block_id", size_of=block_split).drop("vehicle_class")

    divided = blocks.where(split)
    classed = join_dimension(classed, divided.select("block_id"), "block_id", "left_semi", size_of=block_split)
    spot = F.xxhash64("hid")
    classed = classed.withColumn("bin", F.pmod(spot, F.lit(RANK_BINS)))
    counts = classed.groupBy("block_id", "vehicle_class", "bin").agg(F.count("*").alias("n"))
    before = Window.partitionBy("block_id", "vehicle_class").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("block_id", "vehicle_class", "bin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    totals = counts.groupBy("block_id", "vehicle_class").agg(F.sum("n").alias("n")).groupBy("block_id").agg(F.collect_list(F.struct("vehicle_class", "n")).alias("classes"))
    shape = "block_id long, vehicle_class int, zones array<struct<taz:long,end:long>>"
    bounds = totals.join(divided, "block_id").select("block_id", "classes", "pieces").mapInArrow(_bounds, shape)
    place = F.row_number().over(Window.partitionBy("block_id", "vehicle_class", "bin").orderBy(spot, "hid"))
    ranked = classed.withColumn("place", place).join(starts.join(bounds, ["block_id", "vehicle_class"]), ["block_id", "vehicle_class", "bin"])
    zone = F.get(F.filter("zones", lambda z: z["end"] >= F.col("start") + F.col("place")), F.lit(0))["taz"]
    return ranked.select(*households.columns, zone.alias("taz")).unionByName(undivided)

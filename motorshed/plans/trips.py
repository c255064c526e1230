"""Jobs about travel between home and work zones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorshed.defaults import AUTO_CORE, COMMUTE_DECAY
from motorshed.operators import accessibility as acc
from motorshed.operators import households as hh
from motorshed.operators.balancing import distribute_trips
from motorshed.operators.joins import join_dimension, small_side
from motorshed.operators.partitioning import spread
from motorshed.plans.context import JobContext
from motorshed.plans.features import employment


def distribute_commute_trips(spark: SparkSession, data_root: str, decay: float = COMMUTE_DECAY) -> DataFrame:
    """Commuters between each home and work zone, written as the job's ``commuters`` table.

    They meet the workers and the jobs of every zone (jobs scaled to the number of
    workers) and fall with auto travel time by ``decay`` per minute. Missing or
    negative workers and jobs count as 0. The job stops when no trips meet both.
    """
    ctx = JobContext(spark, data_root, "distribute_commute_trips")
    t = ctx.tables
    some = lambda c: F.greatest(F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(0.0))
    heads = hh.household_heads(t.synth_persons, ("block_id", "workers"))
    blocks = heads.groupBy("block_id").agg(F.sum(some("workers")).alias("workers"))
    zones = join_dimension(blocks, t.block_taz_whole.select("block_id", "taz"), "block_id").groupBy("taz").agg(F.sum("workers").alias("workers"))
    index = t.zone_skim_index.select("row_offset", F.col("taz").alias("orig"))
    rows = spread(t.skim_matrix_rows.where(F.col("core") == AUTO_CORE).select("row_offset", "cells")).join(small_side(index), "row_offset")
    homes = rows.join(zones.withColumnRenamed("taz", "orig"), "orig").where("workers > 0").select("orig", "workers", "cells")
    # A zone with workers but without a matrix row would lose them.
    placed = ctx.write(homes, "home_zones")
    lost = index.join(zones.withColumnRenamed("taz", "orig").where("workers > 0"), "orig").join(placed.select("orig"), "orig", "left_anti")
    if not lost.isEmpty():
        raise ValueError("workers and jobs can't be met: a zone with workers has no travel times")
    # One number per zone of the exported matrices.
    emp = acc.zone_employment(t.zone_skim_index, employment(t)).join(t.zone_skim_index, "taz").select("row_offset", some("emp")).collect()
    jobs = np.zeros(1 + max((offset for offset, _ in emp), default=-1))
    for offset, n in emp:
        jobs[offset] = n
    trips = distribute_trips(placed, jobs, decay)
    dests = small_side(t.zone_skim_index.select("row_offset", F.col("taz").alias("dest")))
    return ctx.write(trips.join(dests, "row_offset").select("orig", "dest", "commuters"), "commuters")

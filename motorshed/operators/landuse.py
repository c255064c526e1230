"""Zone activity density, job-population balance and block-group intersection density."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorshed.defaults import JOBS_PER_RESIDENT, STATE_FIPS
from motorshed.functions.landuse import (
    activity_density,
    four_way_density,
    intersection_density,
    job_pop_balance,
)
from motorshed.operators.joins import join_dimension, small_side
from motorshed.operators.summary import exact_sum


def apportion_households(heads: DataFrame, block_split: DataFrame) -> DataFrame:
    """One row per household head and zone piece of its block, with ``hh_pop = persons * area_fct``.

    Heads whose block is not in the crosswalk drop out.
    """
    pieces = block_split.select("block_id", "taz", "area_fct")
    return join_dimension(heads.select("hid", "block_id", "persons"), pieces, "block_id").select(
        "hid",
        "block_id",
        "taz",
        "area_fct",
        "persons",
        (F.col("persons") * F.col("area_fct")).alias("hh_pop"),
    )


def zone_population(heads: DataFrame, block_split: DataFrame) -> DataFrame:
    """Household population per crosswalk zone, each household's size apportioned over its block's pieces.

    Persons are summed per block before the crosswalk join, so the person
    table leaves its scan as at most one partial row per block and task, and a
    block holding a large share of all households costs no more than any
    other. A zone reached only by households of unknown size gets 0.
    """
    per_block = heads.groupBy("block_id").agg(F.sum("persons").alias("block_persons"))
    pieces = block_split.select("block_id", "taz", "area_fct")
    apportioned = join_dimension(per_block, pieces, "block_id").select(
        "taz", (F.col("block_persons") * F.col("area_fct")).alias("hh_pop")
    )
    return apportioned.groupBy("taz").agg(F.coalesce(F.sum("hh_pop"), F.lit(0.0)).alias("hh_pop"))


def join_zone_inputs(hh_pop: DataFrame, gq_pop: DataFrame, emp: DataFrame, land_area: DataFrame) -> DataFrame:
    """``taz, hh_pop, gq_pop, emp, land_area`` for zones present in all four tables."""
    out = hh_pop.select("taz", "hh_pop")
    for side in (gq_pop, emp, land_area):
        out = out.join(small_side(side), "taz")
    return out.select("taz", "hh_pop", "gq_pop", "emp", "land_area")


def zone_activity(zone_inputs: DataFrame, jobs_per_resident: float = JOBS_PER_RESIDENT) -> DataFrame:
    """``taz, actden, jobpop`` from the joined zone inputs."""
    hh, gq, emp, area = (F.col(c) for c in ("hh_pop", "gq_pop", "emp", "land_area"))
    return zone_inputs.select(
        "taz",
        activity_density(hh, gq, emp, area).alias("actden"),
        job_pop_balance(emp, hh, gq, jobs_per_resident).alias("jobpop"),
    )


def blockgroup_intersections(smart_location: DataFrame, state: int = STATE_FIPS) -> DataFrame:
    """``blockgroup_id, intden, pct4way`` for the block groups of one state.

    Values are summed as stored, sentinels included; a null term gives a null result.
    """
    c = {n: F.col(n) for n in ("d3bao", "d3bmm3", "d3bmm4", "d3bpo3", "d3bpo4")}
    return smart_location.where(F.col("sfips") == F.lit(state)).select(
        F.col("geoid10").alias("blockgroup_id"),
        intersection_density(c["d3bao"], c["d3bmm3"], c["d3bmm4"], c["d3bpo3"], c["d3bpo4"]).alias("intden"),
        four_way_density(c["d3bmm4"], c["d3bpo4"]).alias("pct4way"),
    )


def split_share_audit(block_split: DataFrame) -> DataFrame:
    """``block_id, pieces, share_sum, missing_shares`` for blocks whose shares do not add up to 1.

    The sum is exact (decimal) and reported as a double; a block with a
    missing share is always listed.
    """
    exact = exact_sum("area_fct")
    per_block = block_split.groupBy("block_id").agg(
        F.count(F.lit(1)).alias("pieces"),
        exact.alias("exact_sum"),
        (F.count(F.lit(1)) - F.count("area_fct")).alias("missing_shares"),
    )
    off = (F.col("missing_shares") > 0) | F.col("exact_sum").isNull() | (F.col("exact_sum") != F.lit(1))
    return per_block.where(off).select(
        "block_id",
        F.col("pieces").cast("bigint"),
        F.col("exact_sum").cast("double").alias("share_sum"),
        F.col("missing_shares").cast("bigint"),
    )

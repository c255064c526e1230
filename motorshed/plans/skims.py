"""Skim jobs: region zones, the region cut of the statewide skims and the composite skims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorshed.defaults import AM, AUTO_CORE, PM, REGION, TRANSIT_CORE
from motorshed.operators import skims as sk
from motorshed.operators.joins import declare_bound
from motorshed.operators.paths import fastest_ways
from motorshed.plans.context import JobContext
from motorshed.sources.sinks import write_skim


def select_region_zones(spark: SparkSession, data_root: str, region: str = REGION) -> DataFrame:
    """Zones of the modelled planning region (exact label match)."""
    return sk.select_zones(JobContext(spark, data_root, "select_region_zones").tables.taz_zones, region)


def subset_auto_skim_to_region(spark: SparkSession, data_root: str, region: str = REGION) -> DataFrame:
    """Statewide auto skim rows with both ends in the region, copied unchanged."""
    t = JobContext(spark, data_root, "subset_auto_skim_to_region").tables
    cells = t.auto_skim.select("orig", "dest", "period", "cong_time")
    return sk.subset_od(cells, sk.select_zones(t.taz_zones, region))


def build_auto_skim(spark: SparkSession, data_root: str, region: str = REGION) -> DataFrame:
    """Composite region auto skim, written as the job's ``auto_skim`` table."""
    ctx = JobContext(spark, data_root, "build_auto_skim")
    od = sk.build_auto_skim(ctx.tables.taz_zones, ctx.tables.auto_skim, region)
    return write_skim(od, ctx.output_path("auto_skim"), mode="overwrite")


def build_auto_skim_propagate_missing(spark: SparkSession, data_root: str, region: str = REGION) -> DataFrame:
    """Composite region auto skim where a time missing in either period makes the mean missing."""
    t = JobContext(spark, data_root, "build_auto_skim_propagate_missing").tables
    return sk.build_auto_skim(t.taz_zones, t.auto_skim, region, propagate_missing=True)


def build_transit_skim(spark: SparkSession, data_root: str, region: str = REGION) -> DataFrame:
    """Composite region transit skim, written as the job's ``transit_skim`` table."""
    ctx = JobContext(spark, data_root, "build_transit_skim")
    od = sk.build_transit_skim(ctx.tables.taz_zones, ctx.tables.transit_skim, region)
    return write_skim(od, ctx.output_path("transit_skim"), mode="overwrite")


def write_composite_skims(ctx: JobContext, region: str = REGION) -> tuple[DataFrame, DataFrame]:
    """Build and write both region composite skims with their period times; return them as written."""
    t = ctx.tables
    auto = write_skim(
        sk.build_auto_skim(t.taz_zones, t.auto_skim, region), ctx.output_path("auto_skim"), mode="overwrite"
    )
    transit = write_skim(
        sk.build_transit_skim(t.taz_zones, t.transit_skim, region), ctx.output_path("transit_skim"), mode="overwrite"
    )
    return auto, transit


def export_skims(spark: SparkSession, data_root: str, region: str = REGION) -> DataFrame:
    """The skim export job: writes both composite skims and returns ``mode, orig, dest, time``."""
    auto, transit = write_composite_skims(JobContext(spark, data_root, "export_skims"), region)
    return sk.composite_times(auto, transit)


def export_skim_matrices(spark: SparkSession, data_root: str, region: str = REGION) -> DataFrame:
    """Both composite skims as full matrices, written as ``skim_matrix_rows`` beside their ``zone_skim_index``."""
    ctx = JobContext(spark, data_root, "export_skim_matrices")
    t = ctx.tables
    zones = sk.select_zones(t.taz_zones, region)
    index = declare_bound(ctx.write(sk.zone_index(zones), "zone_skim_index"), t.taz_zones)
    auto = sk.build_auto_skim(t.taz_zones, t.auto_skim, region)
    transit = sk.build_transit_skim(t.taz_zones, t.transit_skim, region)
    cores = {"auto": AUTO_CORE, "transit": TRANSIT_CORE}
    return ctx.write(sk.od_to_matrix(sk.composite_times(auto, transit), index, cores), "skim_matrix_rows")


def fill_skim_gaps(spark: SparkSession, data_root: str, region: str = REGION) -> DataFrame:
    """Auto times between all region zones, missing ones filled by the fastest way over other zones.

    Written as the job's ``auto_skim`` table, which the accessibility step reads
    like a composite auto skim.
    """
    ctx = JobContext(spark, data_root, "fill_skim_gaps")
    t = ctx.tables
    known = t.auto_skim.where((F.col("cong_time") > 0) & ~F.isnan("cong_time") & F.col("period").isin(AM, PM))
    region_zones = sk.select_zones(t.taz_zones, region)
    ends = [known.select(F.col(c).alias("taz")) for c in ("orig", "dest")]
    index = ctx.write(sk.zone_index(ends[0].union(ends[1]).distinct()), "zones_on_the_way")
    ways = fastest_ways(known.withColumnRenamed("cong_time", "time"), index)
    return ctx.write(sk.fill_gaps(known, region_zones, ways), "auto_skim")


def matrix_rows_to_od(spark: SparkSession, data_root: str) -> DataFrame:
    """Exported dense matrix rows as a long table labelled with zone ids."""
    t = JobContext(spark, data_root, "matrix_rows_to_od").tables
    return sk.matrix_to_od(t.skim_matrix_rows, t.zone_skim_index)


def skim_pair_coverage(spark: SparkSession, data_root: str, region: str = REGION) -> DataFrame:
    """Region pairs present in AM only, PM only or both, per mode."""
    t = JobContext(spark, data_root, "skim_pair_coverage").tables
    return sk.pair_coverage(t.taz_zones, t.auto_skim, t.transit_skim, region)

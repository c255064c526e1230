"""Preprocessing jobs: job accessibility, activity density, intersection density and the model input."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorshed.defaults import AUTO_CORE, AUTO_THRESHOLDS, INCOME_BREAKS, STATE_FIPS, TRANSIT_CORE, TRANSIT_THRESHOLDS
from motorshed.operators import accessibility as acc
from motorshed.operators import households as hh
from motorshed.operators import landuse as lu
from motorshed.operators import skims as sk
from motorshed.operators.joins import declare_bound, join_dimension, small_side
from motorshed.plans.context import JobContext
from motorshed.sources.tables import (
    TableSet,
    employment_by_zone,
    group_quarters_by_zone,
    land_area_by_zone,
)


def employment(t: TableSet) -> DataFrame:
    """``(taz, emp)`` read by position from the employment file."""
    return employment_by_zone(t.taz_employment)


def accessibility_table(
    t: TableSet,
    measures: Sequence[acc.Measure] | None = None,
    direction: str = acc.INBOUND,
    missing_as_zero: bool = False,
) -> DataFrame:
    """Job accessibility per zone of the exported skim matrices; fails if a zone's jobs are listed twice.

    One row per index zone, so its size is bounded by the index.
    """
    access = acc.matrix_accessibility(
        t.skim_matrix_rows, t.zone_skim_index, employment(t), measures, direction, missing_as_zero
    )
    return declare_bound(access, t.zone_skim_index)


def zone_inputs_table(t: TableSet) -> DataFrame:
    """Household population, group quarters, jobs and land area of zones present in all four."""
    heads = hh.household_heads(t.synth_persons, ("hid", "block_id", "persons"))
    return lu.join_zone_inputs(
        lu.zone_population(heads, t.block_taz_split),
        group_quarters_by_zone(t.taz_group_quarters),
        employment_by_zone(t.taz_employment),
        land_area_by_zone(t.taz_land_area),
    )


def activity_table(t: TableSet) -> DataFrame:
    """Activity density and job-population balance per zone (at most one row per land-area row)."""
    return declare_bound(lu.zone_activity(zone_inputs_table(t)), t.taz_land_area)


def intersections_table(t: TableSet, state: int = STATE_FIPS) -> DataFrame:
    """Intersection density per block group of the modelled state (at most one row per Smart Location row)."""
    return declare_bound(lu.blockgroup_intersections(t.smart_location, state), t.smart_location)


def model_input_table(
    t: TableSet,
    access: DataFrame,
    activity: DataFrame,
    intersections: DataFrame,
    placeholders: bool = True,
    income_breaks: Sequence[float] = INCOME_BREAKS,
) -> DataFrame:
    """One model-input row per household head of an accessibility zone, plus placeholders."""
    heads = hh.household_heads(t.synth_persons)
    return hh.assemble_inputs(
        heads, t.block_taz_whole, intersections, access, activity, placeholders, income_breaks=income_breaks
    )


@dataclass
class Features:
    """The preprocessing tables as written: the three feature tables and the model input."""

    access: DataFrame
    activity: DataFrame
    intersections: DataFrame
    model_input: DataFrame


def write_feature_tables(
    ctx: JobContext, access: DataFrame | None = None, zones: DataFrame | None = None, state: int = STATE_FIPS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the accessibility, activity density and intersection density tables; return them as written.

    ``access`` replaces the accessibility from the exported matrices (the
    all-steps run passes the one from its freshly built skims); it has at most
    one row for each of ``zones``, by default those of the exported matrices.
    """
    t = ctx.tables
    access = accessibility_table(t) if access is None else access
    zones = t.zone_skim_index if zones is None else zones
    # The tables as written keep the size bounds of the tables they were built from.
    access = declare_bound(ctx.write(access, "accessibility"), zones)
    activity = declare_bound(ctx.write(activity_table(t), "activity_density"), t.taz_land_area)
    intersections = declare_bound(ctx.write(intersections_table(t, state), "intersection_density"), t.smart_location)
    return access, activity, intersections


def write_features(
    ctx: JobContext,
    access: DataFrame | None = None,
    zones: DataFrame | None = None,
    state: int = STATE_FIPS,
    income_breaks: Sequence[float] = INCOME_BREAKS,
) -> Features:
    """The preprocessing job: write the three feature tables, then the model input built from them."""
    access, activity, intersections = write_feature_tables(ctx, access, zones, state)
    inputs = model_input_table(ctx.tables, access, activity, intersections, income_breaks=income_breaks)
    model_input = ctx.write(inputs, "model_input")
    return Features(access, activity, intersections, model_input)


# Jobs over a folder of input tables.


def zone_employment(spark: SparkSession, data_root: str) -> DataFrame:
    """Employment of each zone of the exported skim matrices, aligned by zone id."""
    t = JobContext(spark, data_root, "zone_employment").tables
    return acc.zone_employment(t.zone_skim_index, employment_by_zone(t.taz_employment))


def regional_employment_total(spark: SparkSession, data_root: str) -> DataFrame:
    """Total jobs over the skim zones, with the count of zones lacking employment."""
    t = JobContext(spark, data_root, "regional_employment_total").tables
    return acc.regional_employment(acc.zone_employment(t.zone_skim_index, employment_by_zone(t.taz_employment)))


def employment_accessibility(spark: SparkSession, data_root: str) -> DataFrame:
    """Job accessibility from the exported matrices, written as the job's ``accessibility`` table."""
    ctx = JobContext(spark, data_root, "employment_accessibility")
    return ctx.write(accessibility_table(ctx.tables), "accessibility")


def employment_accessibility_outbound(spark: SparkSession, data_root: str) -> DataFrame:
    """Job accessibility summed from each zone outward."""
    t = JobContext(spark, data_root, "employment_accessibility_outbound").tables
    return accessibility_table(t, direction=acc.OUTBOUND)


def employment_accessibility_missing_as_zero(spark: SparkSession, data_root: str) -> DataFrame:
    """Job accessibility where zones lacking employment count as zero jobs."""
    t = JobContext(spark, data_root, "employment_accessibility_missing_as_zero").tables
    return accessibility_table(t, missing_as_zero=True)


def employment_accessibility_custom_thresholds(
    spark: SparkSession,
    data_root: str,
    auto_thresholds: Sequence[float] = (15, 20, 45),
    transit_thresholds: Sequence[float] = (45, 60),
) -> DataFrame:
    """Job accessibility at chosen thresholds, one share column per mode and threshold."""
    t = JobContext(spark, data_root, "employment_accessibility_custom_thresholds").tables
    return accessibility_table(t, acc.threshold_measures(auto_thresholds, transit_thresholds, AUTO_CORE, TRANSIT_CORE))


def accessibility_threshold_profile(spark: SparkSession, data_root: str, max_minutes: int = 60) -> DataFrame:
    """Share of regional jobs reaching each skim zone within every whole minute up to ``max_minutes``, by mode."""
    t = JobContext(spark, data_root, "accessibility_threshold_profile").tables
    return acc.accessibility_profile(t.skim_matrix_rows, t.zone_skim_index, employment(t), max_minutes)


def built_skim_accessibility(
    t: TableSet,
    auto: DataFrame,
    transit: DataFrame,
    region_zones: DataFrame,
    auto_thresholds: Sequence[float] = AUTO_THRESHOLDS,
    transit_thresholds: Sequence[float] = TRANSIT_THRESHOLDS,
) -> DataFrame:
    """Job accessibility per region zone from the composite region skims."""
    measures = acc.threshold_measures(auto_thresholds, transit_thresholds, "auto", "transit")
    access = acc.od_accessibility(sk.composite_times(auto, transit), region_zones, employment(t), measures)
    return declare_bound(access, region_zones)


def accessibility_from_built_skims(spark: SparkSession, data_root: str) -> DataFrame:
    """Job accessibility per region zone from freshly built composite skims."""
    t = JobContext(spark, data_root, "accessibility_from_built_skims").tables
    auto = sk.build_auto_skim(t.taz_zones, t.auto_skim)
    transit = sk.build_transit_skim(t.taz_zones, t.transit_skim)
    return built_skim_accessibility(t, auto, transit, sk.select_zones(t.taz_zones))


def apportion_households(spark: SparkSession, data_root: str) -> DataFrame:
    """Each household head fanned out to the zone pieces of its block."""
    t = JobContext(spark, data_root, "apportion_households").tables
    heads = hh.household_heads(t.synth_persons, ("hid", "block_id", "persons"))
    return lu.apportion_households(heads, t.block_taz_split)


def zone_household_population(spark: SparkSession, data_root: str) -> DataFrame:
    """Household population per zone, apportioned over block pieces."""
    t = JobContext(spark, data_root, "zone_household_population").tables
    heads = hh.household_heads(t.synth_persons, ("hid", "block_id", "persons"))
    return lu.zone_population(heads, t.block_taz_split)


def zone_land_use_inputs(spark: SparkSession, data_root: str) -> DataFrame:
    """Zone inputs of activity density side by side, for zones present in all four."""
    return zone_inputs_table(JobContext(spark, data_root, "zone_land_use_inputs").tables)


def zone_activity_density(spark: SparkSession, data_root: str) -> DataFrame:
    """Activity density per zone, written as the job's ``activity_density`` table."""
    ctx = JobContext(spark, data_root, "zone_activity_density")
    return ctx.write(activity_table(ctx.tables), "activity_density")


def blockgroup_intersection_density(spark: SparkSession, data_root: str) -> DataFrame:
    """Intersection density per block group, written as the job's ``intersection_density`` table."""
    ctx = JobContext(spark, data_root, "blockgroup_intersection_density")
    return ctx.write(intersections_table(ctx.tables), "intersection_density")


def zone_model_features(spark: SparkSession, data_root: str) -> DataFrame:
    """Accessibility shares, activity density and job-population balance per skim zone."""
    t = JobContext(spark, data_root, "zone_model_features").tables
    activity = activity_table(t)
    return accessibility_table(t).join(activity, "taz", "left")


def household_heads(spark: SparkSession, data_root: str) -> DataFrame:
    """Household-head rows of the person file with the model's household fields."""
    return hh.household_heads(JobContext(spark, data_root, "household_heads").tables.synth_persons)


def clean_households(spark: SparkSession, data_root: str) -> DataFrame:
    """The person file repaired to one marked row per household, written as the job's ``households`` table.

    A model run reads that table in place of the person file when its path is
    given as ``households``.
    """
    ctx = JobContext(spark, data_root, "clean_households")
    return ctx.write(hh.clean_households(ctx.tables.synth_persons), "households")


def household_zone_assignment(spark: SparkSession, data_root: str) -> DataFrame:
    """Each household head with its whole-block zone, or null."""
    t = JobContext(spark, data_root, "household_zone_assignment").tables
    heads = hh.household_heads(t.synth_persons, ("hid", "block_id"))
    return hh.assign_zone(heads, t.block_taz_whole)


def household_flags(spark: SparkSession, data_root: str) -> DataFrame:
    """Size, worker and income flags per household head row."""
    t = JobContext(spark, data_root, "household_flags").tables
    flagged = hh.with_household_flags(hh.household_heads(t.synth_persons, ("hid", "persons", "workers", "hh_inc")))
    return flagged.drop("persons", "workers", "hh_inc")


def generate_model_inputs(spark: SparkSession, data_root: str) -> DataFrame:
    """The preprocessing job: writes the feature tables and returns the model input as written."""
    return write_features(JobContext(spark, data_root, "generate_model_inputs")).model_input


def unscored_households(spark: SparkSession, data_root: str) -> DataFrame:
    """Household heads that yield no household result, with the first reason that applies.

    Reasons, in order: ``no_zone`` (block not in the whole-block crosswalk),
    ``outside_skim`` (none of the block's zones is a skim zone) and
    ``no_split`` (block not in the split crosswalk). The reasons are found
    per block, so the person table joins two block-sized tables.
    """
    t = JobContext(spark, data_root, "unscored_households").tables
    skim_zones = t.zone_skim_index.select("taz").distinct().withColumn("skim", F.lit(True))
    whole = t.block_taz_whole.select("block_id", "taz").join(small_side(skim_zones), "taz", "left")
    zoned = whole.groupBy("block_id").agg(F.max(F.coalesce("skim", F.lit(False))).alias("in_skim"))
    split = t.block_taz_split.select("block_id").distinct().withColumn("split", F.lit(True))
    heads = hh.household_heads(t.synth_persons, ("hid", "block_id"))
    # One status row per block: bounded by the crosswalk each comes from.
    zoned = declare_bound(zoned, t.block_taz_whole)
    split = declare_bound(split, t.block_taz_split)
    with_zone = join_dimension(heads, zoned, "block_id", "left")
    status = join_dimension(with_zone, split, "block_id", "left")
    reason = (
        F.when(F.col("in_skim").isNull(), "no_zone")
        .when(~F.col("in_skim"), "outside_skim")
        .when(F.col("split").isNull(), "no_split")
    )
    return status.select("hid", "block_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def block_split_share_audit(spark: SparkSession, data_root: str) -> DataFrame:
    """Blocks of the split crosswalk whose area shares do not sum to exactly 1, or that have a missing share.

    Shares are summed exactly (at their shortest decimal form), so a block
    whose pieces are off by 0.0001 is listed and one that adds up is not.
    """
    t = JobContext(spark, data_root, "block_split_share_audit").tables
    return lu.split_share_audit(t.block_taz_split)

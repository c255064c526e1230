"""Model application jobs: scoring, the household split and totals by geography."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorshed.defaults import (
    AUTO_THRESHOLDS,
    INCOME_BREAKS,
    INCOME_FLAGS,
    REGION,
    SHIPPED_COEFFICIENTS,
    SIZE_FLAGS,
    STATE_FIPS,
    TRANSIT_CORE,
    TRANSIT_THRESHOLDS,
    VEHICLE_FLAGS,
    WORKER_FLAGS,
)
from motorshed.functions.model import ModelSpec, linear_predictor, require_terms, shipped_spec
from motorshed.operators import accessibility as acc
from motorshed.operators import households as hh
from motorshed.operators import scoring as sc
from motorshed.operators import skims as sk
from motorshed.operators import summary as su
from motorshed.operators.joins import declare_bound, join_dimension
from motorshed.plans import features as fe
from motorshed.plans import skims as sj
from motorshed.plans.context import JobContext
from motorshed.sources.tables import TableSet


HOUSEHOLD_FLAGS = SIZE_FLAGS + WORKER_FLAGS + INCOME_FLAGS

EXAMPLE_SPEC = ModelSpec.of(
    [("const", 0.25), ("hhsize_cat1", 0.4), ("employed_cat0", 0.3), ("dum_income", -0.35), ("pctemp30t", -0.5)]
)


def model_inputs(t: TableSet, placeholders: bool = True) -> DataFrame:
    """The model input built lazily from the input tables (nothing written)."""
    return fe.model_input_table(
        t, fe.accessibility_table(t), fe.activity_table(t), fe.intersections_table(t), placeholders
    )


@dataclass(frozen=True)
class Settings:
    """What a user may set for a model run; the defaults are the shipped values.

    ``scorer`` (a function of the zero-filled model input that adds the
    columns ``vehicle_fields``) replaces the count model of ``spec``. The last
    vehicle field stands for its number or more. ``households`` is the path of a
    table read in place of the person file; with ``csv`` all tables are
    written as CSV.
    """

    spec: ModelSpec = field(default_factory=shipped_spec)
    scorer: sc.Scorer | None = None
    vehicle_fields: Sequence[str] = VEHICLE_FLAGS
    auto_thresholds: Sequence[float] = AUTO_THRESHOLDS
    transit_thresholds: Sequence[float] = TRANSIT_THRESHOLDS
    region: str = REGION
    state: int = STATE_FIPS
    income_breaks: Sequence[float] = INCOME_BREAKS
    households: str | None = None
    csv: bool = False


def apply_model(
    ctx: JobContext,
    model_input: DataFrame,
    spec: ModelSpec | None = None,
    scorer: sc.Scorer | None = None,
    vehicle_fields: Sequence[str] = VEHICLE_FLAGS,
    totals: Callable[[DataFrame, str, Sequence[str]], DataFrame] | None = None,
) -> DataFrame:
    """Score, split and total: writes the household results, then the zone totals ordered by zone.

    The model terms are checked against the input's columns before anything
    is scored. A ``scorer`` (a function of the zero-filled model input that
    adds ``vehicles`` and the vehicle class flags) replaces the count model.
    ``totals`` adds up the weighted fields by zone, by default exactly and then
    rounded. Returns the zone totals as written.
    """
    totals = totals or (su.flag_totals_by if scorer is None else su.totals_by)
    if scorer is None:
        spec = spec or shipped_spec()
        require_terms(spec, model_input.columns)
        scored = sc.score_households(model_input, spec, vehicle_fields)
    else:
        scored = sc.score_custom_model(model_input, scorer)
    fields = [*HOUSEHOLD_FLAGS, *vehicle_fields]
    results = ctx.write(su.split_households(scored, ctx.tables.block_taz_split, fields=fields), "household_results")
    return ctx.write(su.ordered_by_key(totals(results, "taz", fields), "taz"), "zone_totals")


def check_model_terms(spark: SparkSession, data_root: str) -> DataFrame:
    """Each term of the shipped spec with its column and whether the model input has it."""
    t = JobContext(spark, data_root, "check_model_terms").tables
    return sc.model_terms(spark, shipped_spec(), model_inputs(t).columns)


def score_household_vehicles(spark: SparkSession, data_root: str) -> DataFrame:
    """Predicted vehicles and vehicle-class flags per model-input row."""
    t = JobContext(spark, data_root, "score_household_vehicles").tables
    return sc.score_households(model_inputs(t), shipped_spec())


def score_user_spec(spark: SparkSession, data_root: str, spec: ModelSpec | None = None) -> DataFrame:
    """Scores from a user-supplied coefficient list whose first term is the constant.

    The default spec is an example: a constant and four household and zone terms.
    """
    spec = spec or EXAMPLE_SPEC
    t = JobContext(spark, data_root, "score_user_spec").tables
    scored = sc.score_households(model_inputs(t), spec)
    return scored.select("hid", "block_id", "taz", "log_veh", "vehicles", *VEHICLE_FLAGS)


def household_vehicle_results(spark: SparkSession, data_root: str) -> DataFrame:
    """Scored households split over their block pieces, written after the split."""
    ctx = JobContext(spark, data_root, "household_vehicle_results")
    scored = sc.score_households(model_inputs(ctx.tables), shipped_spec())
    return ctx.write(su.split_households(scored, ctx.tables.block_taz_split), "household_results")


def apply_vehicle_model(spark: SparkSession, data_root: str, settings: Settings | None = None) -> DataFrame:
    """Preprocess, then score, split and total the class flags by zone; every stage is written."""
    s = settings or Settings()
    ctx = _context(spark, data_root, "apply_vehicle_model", settings)
    measures = acc.threshold_measures(s.auto_thresholds, s.transit_thresholds)
    access = fe.accessibility_table(ctx.tables, measures)
    inputs = fe.write_features(ctx, access, state=s.state, income_breaks=s.income_breaks).model_input
    return apply_model(ctx, inputs, s.spec, s.scorer, s.vehicle_fields)


def _context(spark: SparkSession, data_root: str, job: str, settings: Settings | None) -> JobContext:
    """Runs with settings of their own write to a folder of their own."""
    if settings is None:
        return JobContext(spark, data_root, job)
    return JobContext(spark, data_root, job, repr(settings), settings.households, settings.csv)


def run_all_steps(spark: SparkSession, data_root: str, settings: Settings | None = None) -> DataFrame:
    """From raw zones and period skims to zone totals: skims, features, model input, results, totals.

    Accessibility comes from the freshly built composite region skims, and
    placeholder rows from region zones without households.
    """
    s = settings or Settings()
    ctx = _context(spark, data_root, "run_all_steps", settings)
    auto, transit = sj.write_composite_skims(ctx, s.region)
    zones = sk.select_zones(ctx.tables.taz_zones, s.region)
    access = fe.built_skim_accessibility(ctx.tables, auto, transit, zones, s.auto_thresholds, s.transit_thresholds)
    inputs = fe.write_features(ctx, access, zones, s.state, s.income_breaks).model_input
    return apply_model(ctx, inputs, s.spec, s.scorer, s.vehicle_fields)


#: An example of a model of the user's own: fewer terms, other thresholds, and a class for 4 or more vehicles.
USER_SETTINGS = Settings(
    spec=ModelSpec.of(
        [
            ("base", 0.5),
            ("single", -0.5),
            ("large", 0.6),
            ("no_worker", -0.4),
            ("many_workers", 0.5),
            ("low_income", -0.5),
            ("density", -0.01),
            ("transit_jobs", -0.8),
        ],
        {
            "single": "hhsize_cat1",
            "large": "hhsize_cat5",
            "no_worker": "employed_cat0",
            "many_workers": "employed_cat3",
            "low_income": "dum_income",
            "density": "actden",
            "transit_jobs": "pctemp60t",
        },
    ),
    vehicle_fields=("hh_veh0", "hh_veh1", "hh_veh2", "hh_veh3", "hh_veh4p"),
    auto_thresholds=(20, 45),
    transit_thresholds=(60,),
    csv=True,
)


def run_user_model(spark: SparkSession, data_root: str, settings: Settings = USER_SETTINGS) -> DataFrame:
    """All steps with the user's own model: zone totals of its vehicle classes; every table is written as CSV."""
    return run_all_steps(spark, data_root, settings).select("taz", *settings.vehicle_fields)


def expected_vehicle_totals(spark: SparkSession, data_root: str) -> DataFrame:
    """Zone totals of the chances to own 0, 1, 2 and 3 or more vehicles, and of the mean number of vehicles.

    As ``apply_vehicle_model`` with another scorer; nothing is rounded.
    """
    ctx = JobContext(spark, data_root, "expected_vehicle_totals")
    fields = ("vehicles", *VEHICLE_FLAGS)
    totals = apply_model(ctx, fe.write_features(ctx).model_input, scorer=sc.ownership_chances, vehicle_fields=fields, totals=su.sums_by)
    return totals.select("taz", *fields)


def zone_household_crosstab(spark: SparkSession, data_root: str) -> DataFrame:
    """Weighted households per zone by size, worker, income and vehicle class."""
    t = JobContext(spark, data_root, "zone_household_crosstab").tables
    scored = sc.score_households(model_inputs(t, placeholders=False), shipped_spec())
    return su.cross_classify(scored, t.block_taz_split)


def compare_transit_scenario(spark: SparkSession, data_root: str, time_factor: float = 0.75) -> DataFrame:
    """Transit job accessibility and expected vehicles per zone, today and with transit times scaled by ``time_factor``.

    Both runs share one pass over the households. Vehicles are sums of the
    mean count, neither rounded nor split over blocks.
    """
    t = JobContext(spark, data_root, "compare_transit_scenario").tables
    faster = t.skim_matrix_rows.where(F.col("core") == TRANSIT_CORE).withColumn(
        "cells", F.transform("cells", lambda x: x * time_factor)
    )
    measures = acc.threshold_measures(())
    share = measures[0].name
    scenario = acc.matrix_accessibility(faster, t.zone_skim_index, fe.employment(t), measures)
    base = fe.accessibility_table(t, measures)
    access = base.join(scenario.select("taz", F.col(share).alias("scenario_share")), "taz")
    access = declare_bound(access, t.zone_skim_index)
    inputs = fe.model_input_table(t, access, fe.activity_table(t), fe.intersections_table(t), placeholders=False)
    terms = EXAMPLE_SPEC.coefficients
    changed = ModelSpec.of(terms, {name: "scenario_share" if name == share else name for name, _ in terms})
    vehicles = lambda spec: F.sum(F.exp(linear_predictor(spec)))
    totals = sc.fill_missing(inputs).groupBy("taz").agg(
        F.count("*").alias("households"), vehicles(EXAMPLE_SPEC).alias("base_vehicles"), vehicles(changed).alias("scenario_vehicles")
    )
    return totals.join(access, "taz").select(
        "taz",
        "households",
        F.col(share).alias(f"base_{share}"),
        F.col("scenario_share").alias(f"scenario_{share}"),
        "base_vehicles",
        "scenario_vehicles",
    )


def _results(t: TableSet, zone_from: str = su.HOUSEHOLD_ZONE) -> DataFrame:
    scored = sc.score_households(model_inputs(t), shipped_spec())
    return su.split_households(scored, t.block_taz_split, zone_from)


def zone_vehicle_totals_crosswalk_zone(spark: SparkSession, data_root: str) -> DataFrame:
    """Zone totals that credit each block piece to the zone it lies in."""
    t = JobContext(spark, data_root, "zone_vehicle_totals_crosswalk_zone").tables
    return su.flag_totals_by(_results(t, su.CROSSWALK_ZONE), "taz")


def vehicle_totals_by_blockgroup(spark: SparkSession, data_root: str) -> DataFrame:
    """Vehicle and household-class totals per census block group."""
    t = JobContext(spark, data_root, "vehicle_totals_by_blockgroup").tables
    return su.flag_totals_by(_results(t), "blockgroup_id")


def household_only_vehicle_totals(spark: SparkSession, data_root: str) -> DataFrame:
    """Zone totals of 0, 1, 2 and 3+ vehicle households from household terms only.

    A quick estimate without skims or land-use features: the constant and the
    eight household terms of the shipped spec. Households without a zone drop.
    """
    t = JobContext(spark, data_root, "household_only_vehicle_totals").tables
    households = hh.assign_zone(hh.household_heads(t.synth_persons), t.block_taz_whole)
    households = hh.with_household_flags(households.where(F.col("taz").isNotNull()))
    spec = ModelSpec.of(SHIPPED_COEFFICIENTS[:9])
    scored = sc.score_households(households, spec)
    results = su.split_households(scored, t.block_taz_split)
    return su.flag_totals_by(results, "taz", VEHICLE_FLAGS)


def regional_vehicle_distribution(spark: SparkSession, data_root: str) -> DataFrame:
    """Region-wide count and share of scored households owning 0, 1, 2 and 3+ vehicles; always four rows."""
    t = JobContext(spark, data_root, "regional_vehicle_distribution").tables
    scored = sc.score_households(model_inputs(t, placeholders=False), shipped_spec())
    classes = [("0", F.col("vehicles") == 0), ("1", F.col("vehicles") == 1), ("2", F.col("vehicles") == 2),
               ("3+", F.col("vehicles") >= 3)]
    counts = scored.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.coalesce(F.sum(F.when(cond, 1)), F.lit(0)).cast("bigint").alias(f"c{i}") for i, (_, cond) in enumerate(classes)],
    )
    rows = ", ".join(f"'{name}', c{i}" for i, (name, _) in enumerate(classes))
    return counts.selectExpr(f"stack({len(classes)}, {rows}) AS (vehicle_class, households)", "n").select(
        "vehicle_class",
        "households",
        F.try_divide(F.col("households").cast("double"), F.when(F.col("n") > 0, F.col("n"))).alias("share"),
    )


def vehicle_ownership(t: TableSet, spec: ModelSpec | None = None) -> DataFrame:
    """The whole model as one lazy plan, from raw tables to zone totals (nothing written)."""
    spec = spec or shipped_spec()
    access = fe.built_skim_accessibility(
        t, sk.build_auto_skim(t.taz_zones, t.auto_skim), sk.build_transit_skim(t.taz_zones, t.transit_skim),
        sk.select_zones(t.taz_zones),
    )
    inputs = fe.model_input_table(t, access, fe.activity_table(t), fe.intersections_table(t))
    require_terms(spec, inputs.columns)
    scored = sc.score_households(inputs, spec)
    return su.flag_totals_by(su.split_households(scored, t.block_taz_split), "taz")


def zone_vehicle_ownership_rates(spark: SparkSession, data_root: str) -> DataFrame:
    """Weighted households, vehicles, vehicles per household and zero-vehicle share per zone.

    From the household results: each piece counts ``area_fct`` households
    owning ``vehicles * area_fct`` vehicles, in the household's zone. Sums
    are exact; the two rates are null for a zone whose weights sum to 0.
    """
    t = JobContext(spark, data_root, "zone_vehicle_ownership_rates").tables
    return su.ownership_rates(_results(t), "taz")


def vehicle_totals_by_county(spark: SparkSession, data_root: str) -> DataFrame:
    """Vehicle and household-class totals per county, summed exactly from the household results.

    Each household piece is credited to the county of its household's zone
    (``taz_zones.county_fips``); rounding is applied to the county sums, not
    to zone totals. Zones without a county or missing from the zone layer
    are left out.
    """
    t = JobContext(spark, data_root, "vehicle_totals_by_county").tables
    counties = t.taz_zones.select("taz", "county_fips")
    results = join_dimension(_results(t), counties, "taz", "left")
    return su.flag_totals_by(results, "county_fips")

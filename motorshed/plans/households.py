"""Jobs about single households: survey weights, placement in zones, fairness of access and changes between person files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorshed.defaults import INCOME_FLAGS, SIZE_FLAGS, VEHICLE_FLAGS, WORKER_FLAGS
from motorshed.functions.model import shipped_spec
from motorshed.operators import households as hh
from motorshed.operators.calibration import weights_by_class
from motorshed.operators.equity import spread_of_access
from motorshed.operators.placement import place_in_zones
from motorshed.operators.scoring import score_households
from motorshed.plans import features as fe
from motorshed.plans.context import JobContext
from motorshed.plans.model import apply_model, model_inputs


def expand_vehicle_survey(spark: SparkSession, data_root: str) -> DataFrame:
    """The vehicles that surveyed households reported, and the weight with which each stands for all households.

    The weights meet the number of households per county, size, worker and
    income class. Writes ``household_weights`` and, by county,
    ``county_vehicles`` with weighted households, vehicles and their ratio.
    """
    ctx = JobContext(spark, data_root, "expand_vehicle_survey")
    families = {"size_class": SIZE_FLAGS, "worker_class": WORKER_FLAGS, "income_class": INCOME_FLAGS}
    named = {name: F.coalesce(*[F.when(F.col(c) == 1, F.lit(c)) for c in flags]) for name, flags in families.items()}
    households = hh.with_household_flags(hh.clean_households(ctx.tables.synth_persons)).withColumns(named)
    reported = ctx.tables.household_vehicle_survey.where("vehicles >= 0").groupBy("hid").agg(F.collect_list("vehicles").alias("reported"))
    # Joined while the households still lie by hid, so that they are not shuffled again.
    households = households.select("hid", F.expr("blockgroup_id div 10000000").alias("county"), *families).join(reported, "hid", "left")
    households = ctx.write(households, "classed_households")
    surveyed = households.withColumn("vehicles", F.explode("reported")).drop("reported")
    weighted = ctx.write(weights_by_class(households, surveyed, ("county", *families)), "household_weights")
    total, vehicles = F.sum("weight"), F.sum(F.col("weight") * F.col("vehicles"))
    by_county = weighted.groupBy("county").agg(total.alias("households"), vehicles.alias("vehicles"), (vehicles / total).alias("vehicles_per_household"))
    ctx.write(by_county, "county_vehicles")
    return weighted.select("hid", "vehicles", "weight")


def place_households(spark: SparkSession, data_root: str) -> DataFrame:
    """Every scored household of the cleaned person file, whole in one zone of its block; written as ``placed_households``.

    A block with several whole-block zones takes the vehicles of the lowest
    one that has a skim.
    """
    cleaned = JobContext(spark, data_root, "place_households")
    cleaned.write(hh.clean_households(cleaned.tables.synth_persons), "households")
    ctx = JobContext(spark, data_root, "place_households", households=cleaned.output_path("households"))
    t = ctx.tables
    access, activity, intersections = fe.write_feature_tables(ctx)
    zones = t.block_taz_whole.join(access.select("taz"), "taz", "left_semi").groupBy("block_id").agg(F.min("taz").alias("taz"))
    inputs = hh.assemble_inputs(hh.household_heads(t.synth_persons), zones, intersections, access, activity, placeholders=False)
    # Scoring fills missing numbers; the household's own ones stay as they are.
    own = ("persons", "workers", "hh_inc")
    scored = score_households(inputs.withColumn("own", F.struct(*own)), shipped_spec()).select("hid", "block_id", "own", "vehicles")
    placed = place_in_zones(ctx.write(scored, "scored_households"), t.block_taz_split)
    return ctx.write(placed.select("hid", "own.*", "vehicles", "taz"), "placed_households")


def job_access_equity(spark: SparkSession, data_root: str) -> DataFrame:
    """How evenly job access within 30 minutes is spread over households, by mode and by income and vehicle class."""
    t = JobContext(spark, data_root, "job_access_equity").tables
    scored = score_households(model_inputs(t, placeholders=False), shipped_spec())
    return spread_of_access(scored, {"auto": "pctemp30a", "transit": "pctemp30t"}, (*INCOME_FLAGS, *VEHICLE_FLAGS))


def compare_person_files(spark: SparkSession, data_root: str, old: str, new: str) -> DataFrame:
    """What changes per zone when the person file ``old`` is replaced by ``new``: households, and totals per vehicle class.

    The model is applied to both files, each with its own features. A household
    is ``added`` to a zone, ``removed`` from it, or ``changed`` if its head rows differ. The
    new run's tables are written as those of ``apply_vehicle_model`` are.
    """
    runs = {}
    for name, path in (("old", old), ("new", new)):
        ctx = JobContext(spark, data_root, "compare_person_files", f"{name}|{path}", path)
        totals = apply_model(ctx, fe.write_features(ctx).model_input)
        heads = hh.household_heads(ctx.tables.synth_persons)
        rows = heads.groupBy("hid").agg(F.array_sort(F.collect_set(F.struct(*heads.columns))).alias(f"{name}_rows"))
        there = spark.read.parquet(ctx.output_path("household_results")).select("hid", "taz").distinct()
        runs[name] = totals.select("taz", *[F.col(c).alias(c.replace("hh_", f"{name}_")) for c in VEHICLE_FLAGS]), there.join(rows, "hid")
    households = runs["old"][1].join(runs["new"][1], ["hid", "taz"], "full")
    before, after = F.col("old_rows"), F.col("new_rows")
    moves = households.groupBy("taz").agg(
        F.count_if(before.isNull()).alias("added"), F.count_if(after.isNull()).alias("removed"), F.count_if(before != after).alias("changed")
    )
    zones = runs["old"][0].join(runs["new"][0], "taz", "full").join(moves, "taz", "left").na.fill(0)
    totals = [c.replace("hh_", f"{name}_") for name in runs for c in VEHICLE_FLAGS]
    return zones.select("taz", "added", "removed", "changed", *totals)

"""Jobs that fit the vehicle-ownership model to a household survey and check how well models predict it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorshed.defaults import SHIPPED_COEFFICIENTS, VEHICLE_FLAGS
from motorshed.functions.model import ModelSpec, linear_predictor, shipped_spec
from motorshed.operators.calibration import zone_factors
from motorshed.operators.choice import class_chances, fit_ordered_choice
from motorshed.operators.estimation import accuracy, fit_count_model, standard_errors, surveyed_households
from motorshed.operators.scoring import ownership_chances
from motorshed.operators.summary import ordered_by_key, sums_by
from motorshed.plans.context import JobContext
from motorshed.plans.features import write_features
from motorshed.plans.model import apply_model, model_inputs

CONSTANT, *TERMS = [name for name, _ in SHIPPED_COEFFICIENTS]


def _surveyed(ctx: JobContext) -> DataFrame:
    """The surveyed model-input rows, written once since the fit reads them many times."""
    rows = surveyed_households(model_inputs(ctx.tables, placeholders=False), ctx.tables.household_vehicle_survey)
    return ctx.write(rows.select("hid", "taz", "observed", "holdout", *TERMS), "surveyed_households")


def _fit(surveyed: DataFrame) -> ModelSpec:
    return fit_count_model(surveyed.where("holdout = 0"), TERMS, CONSTANT)


def estimate_vehicle_model(spark: SparkSession, data_root: str) -> DataFrame:
    """Coefficients of the count model fitted to surveyed vehicles, written as the job's ``model_spec`` table."""
    ctx = JobContext(spark, data_root, "estimate_vehicle_model")
    rows = [(i, term, value) for i, (term, value) in enumerate(_fit(_surveyed(ctx)).coefficients, start=1)]
    return ctx.write(spark.createDataFrame(rows, "ord int, term string, coefficient double").coalesce(1), "model_spec")


def read_spec(table: DataFrame) -> ModelSpec:
    """The spec of a table of coefficients (``ord, term, coefficient``), as ``estimate_vehicle_model`` writes it."""
    return ModelSpec.of([(r["term"], r["coefficient"]) for r in table.orderBy("ord").collect()])


def validate_vehicle_model(spark: SparkSession, data_root: str) -> DataFrame:
    """Accuracy of the shipped and of the fitted model on the surveyed households held out of the fit."""
    surveyed = _surveyed(JobContext(spark, data_root, "validate_vehicle_model"))
    return accuracy(surveyed.where(F.col("holdout") == 1), {"shipped": shipped_spec(), "estimated": _fit(surveyed)})


def vehicle_model_standard_errors(spark: SparkSession, data_root: str) -> DataFrame:
    """How sure each fitted coefficient is: its standard error and its ratio to it, null for a term that never varied."""
    ctx = JobContext(spark, data_root, "vehicle_model_standard_errors")
    surveyed = _surveyed(ctx).where("holdout = 0")
    spec = fit_count_model(surveyed, TERMS, CONSTANT)
    errors = standard_errors(surveyed, spec)
    rows = [(i, term, value, errors.get(term)) for i, (term, value) in enumerate(spec.coefficients, start=1)]
    found = spark.createDataFrame(rows, "ord int, term string, coefficient double, std_error double").coalesce(1)
    return found.withColumn("z_value", F.try_divide("coefficient", "std_error"))


def read_choice_model(table: DataFrame) -> tuple[list[float], dict[str, float]]:
    """Cut points and coefficients as ``run_ordered_choice_model`` writes them."""
    rows = table.orderBy("ord").collect()
    return [r["value"] for r in rows if r["kind"] == "cut point"], {r["term"]: r["value"] for r in rows if r["kind"] == "coefficient"}


def run_ordered_choice_model(spark: SparkSession, data_root: str) -> DataFrame:
    """Zone totals of the chances of 0, 1, 2 and 3 or more vehicles, from an ordered-choice model fitted to the survey.

    Writes the fitted ``choice_model`` (see ``read_choice_model``), then all
    tables of a model application. An infinite activity density counts as missing.
    """
    ctx = JobContext(spark, data_root, "run_ordered_choice_model")
    inputs = write_features(ctx).model_input
    households = surveyed_households(inputs.where("hid is not null"), ctx.tables.household_vehicle_survey).where("holdout = 0")
    cuts, coefficients = fit_ordered_choice(ctx.write(households.select("observed", *TERMS), "surveyed_households"), TERMS)
    rows = [("cut point", str(k), value) for k, value in enumerate(cuts)] + [("coefficient", term, value) for term, value in coefficients.items()]
    numbered = [(i, *row) for i, row in enumerate(rows, start=1)]
    model = ctx.write(spark.createDataFrame(numbered, "ord int, kind string, term string, value double").coalesce(1), "choice_model")
    finite = inputs.withColumn("actden", F.when(F.abs("actden") < float("inf"), F.col("actden")))
    totals = apply_model(ctx, finite, scorer=class_chances(*read_choice_model(model), VEHICLE_FLAGS), totals=sums_by)
    return totals.select("taz", *VEHICLE_FLAGS)


def calibrate_vehicle_totals(spark: SparkSession, data_root: str) -> DataFrame:
    """Expected vehicles per zone, adjusted to what surveyed households reported.

    A zone follows its own survey the more, the more vehicles were reported there
    and the more zones differ beyond chance. Writes ``zone_factors`` for
    later runs and ``calibrated_totals``, ordered by zone.
    """
    ctx = JobContext(spark, data_root, "calibrate_vehicle_totals")
    expected = apply_model(ctx, write_features(ctx).model_input, scorer=ownership_chances, vehicle_fields=("vehicles", *VEHICLE_FLAGS), totals=sums_by)
    surveyed = _surveyed(ctx).where("holdout = 0").groupBy("taz").agg(
        F.count("*").alias("surveyed"), F.sum("observed").alias("seen"), F.sum(F.exp(linear_predictor(shipped_spec()))).alias("told")
    )
    zones = ctx.write(expected.select("taz").join(surveyed, "taz", "full").na.fill(0), "surveyed_zones")
    factors = ctx.write(zone_factors(zones), "zone_factors")
    calibrated = expected.select("taz", "vehicles").join(factors, "taz").select("taz", "surveyed", "factor", (F.col("factor") * F.col("vehicles")).alias("vehicles"))
    return ctx.write(ordered_by_key(calibrated, "taz"), "calibrated_totals")

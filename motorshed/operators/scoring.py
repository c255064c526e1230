"""Scoring the vehicle-ownership count model."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorshed.defaults import VEHICLE_FLAGS
from motorshed.functions.flags import vehicle_flags
from motorshed.functions.model import ModelSpec, check_terms, linear_predictor, poisson_count, require_terms, shipped_spec

Scorer = Callable[[DataFrame], DataFrame]


def fill_missing(df: DataFrame) -> DataFrame:
    """Every missing numeric value, keys included, becomes 0 (NaN too); text is left alone."""
    return df.na.fill(0)


def model_terms(spark: SparkSession, spec: ModelSpec, columns: Sequence[str]) -> DataFrame:
    """One row per checked term: ``ord, term, column_name, coefficient, present``."""
    rows = [(t.ord, t.term, t.column_name, t.coefficient, ok) for t, ok in check_terms(spec, columns)]
    return spark.createDataFrame(
        rows, "ord int, term string, column_name string, coefficient double, present boolean"
    )


def score_poisson(
    inputs: DataFrame,
    spec: ModelSpec,
    vehicle_names: Sequence[str] = VEHICLE_FLAGS,
) -> DataFrame:
    """Add ``log_veh``, ``vehicles`` and the vehicle class flags to zero-filled inputs.

    Raises before building the plan when a term has no column.
    """
    require_terms(spec, inputs.columns)
    scored = inputs.withColumn("log_veh", linear_predictor(spec)).withColumn(
        "vehicles", poisson_count(F.col("log_veh"))
    )
    return scored.withColumns(vehicle_flags(F.col("vehicles"), vehicle_names))


def score_households(
    inputs: DataFrame,
    spec: ModelSpec,
    vehicle_names: Sequence[str] = VEHICLE_FLAGS,
) -> DataFrame:
    """Zero-fill the model input and score it: every input column plus the predictions."""
    return score_poisson(fill_missing(inputs), spec, vehicle_names)


def score_custom_model(inputs: DataFrame, scorer: Scorer) -> DataFrame:
    """Apply a user's scorer to the zero-filled model input.

    The scorer adds at least ``vehicles`` and the vehicle class flags; the
    split and totals downstream do not depend on how they were predicted.
    """
    return fill_missing(inputs).transform(scorer)


def ownership_chances(inputs: DataFrame, spec: ModelSpec | None = None) -> DataFrame:
    """A scorer that keeps the spread of the count: the chances of 0, 1, 2 and 3 or more vehicles.

    ``vehicles`` is the mean of a Poisson count; the vehicle class columns are
    chances that add up to 1.
    """
    spec = spec or shipped_spec()
    require_terms(spec, inputs.columns)
    mean = F.col("vehicles")
    # Beyond this mean the chance of so few vehicles is too small for a double.
    few = lambda term: F.when(mean > 700, F.lit(0.0)).otherwise(F.exp(-mean) * term)
    chances = dict(zip(VEHICLE_FLAGS, (few(F.lit(1.0)), few(mean), few(mean * mean / 2)), strict=False))
    scored = inputs.withColumn("vehicles", F.exp(linear_predictor(spec))).withColumns(chances)
    most = F.greatest(F.lit(0.0), 1 - sum((F.col(c) for c in chances), F.lit(0.0)))
    return scored.withColumn(VEHICLE_FLAGS[3], most)

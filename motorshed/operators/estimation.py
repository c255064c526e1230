"""Fitting the count model to observed vehicles, and judging a model against them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from motorshed.functions.model import ModelSpec, linear_predictor
from motorshed.operators.scoring import fill_missing


def surveyed_households(inputs: DataFrame, survey: DataFrame) -> DataFrame:
    """Zero-filled model-input rows of households that reported a number of vehicles, with ``observed`` and ``holdout``.

    Rows with an infinite activity density are left out.
    """
    reported = survey.where("vehicles >= 0").select("hid", F.col("vehicles").cast("double").alias("observed"), "holdout")
    finite = F.col("actden").isNull() | (F.abs("actden") < float("inf"))
    return fill_missing(inputs.where(finite)).join(reported, "hid")


def fit_count_model(surveyed: DataFrame, terms: Sequence[str], constant: str = "intercept") -> ModelSpec:
    """The Poisson count model of greatest likelihood for ``observed``, with a log mean linear in ``terms``.

    A term with a single value in all rows gets 0. Without rows, all
    coefficients are 0.
    """
    ranges = surveyed.agg(F.count("*").alias("n"), *[(F.min(c) < F.max(c)).alias(c) for c in terms]).first()
    varied = [c for c in terms if ranges[c]]
    found = {constant: 0.0}
    if ranges["n"] and not varied:
        mean = F.greatest(F.avg("observed"), F.lit(1e-9))
        found[constant] = surveyed.agg(F.log(mean)).first()[0]
    elif varied:
        rows = VectorAssembler(inputCols=varied, outputCol="terms").transform(surveyed).select("terms", "observed")
        model = GeneralizedLinearRegression(
            family="poisson", link="log", featuresCol="terms", labelCol="observed", maxIter=100, tol=1e-9
        ).fit(rows)
        found |= {constant: model.intercept} | dict(zip(varied, map(float, model.coefficients), strict=True))
    return ModelSpec.of([(c, found.get(c, 0.0)) for c in (constant, *terms)])


def standard_errors(surveyed: DataFrame, spec: ModelSpec) -> dict[str, float]:
    """The standard error of each coefficient of a fitted count model, by term, households being independent.

    Rows of one household (``hid``) count as one observation. Terms with a
    single value in all rows have no error and are left out.
    """
    constant, *terms = [name for name, _ in spec.coefficients]
    ranges = surveyed.agg(F.count("*").alias("n"), *[(F.min(c) < F.max(c)).alias(c) for c in terms]).first()
    if not ranges["n"]:
        return {}
    varied = [c for c in terms if ranges[c]]
    own = [F.lit(1.0), *[F.col(c).cast("double") for c in varied]]
    mean, places = F.exp(linear_predictor(spec)), range(len(own))
    pairs = [(i, j) for i in places for j in places if i <= j]

    def matrix(sums: Row) -> np.ndarray:
        found = np.zeros((len(own), len(own)))
        for (i, j), value in zip(pairs, sums, strict=True):
            found[i, j] = found[j, i] = value
        return found

    information = matrix(surveyed.agg(*[F.sum(mean * own[i] * own[j]) for i, j in pairs]).first())
    scores = surveyed.groupBy("hid").agg(*[F.sum((F.col("observed") - mean) * x).alias(f"u{i}") for i, x in enumerate(own)])
    spread = matrix(scores.agg(*[F.sum(F.col(f"u{i}") * F.col(f"u{j}")) for i, j in pairs]).first())
    # In units in which each term weighs alike, the inverse is accurate.
    unit = 1 / np.sqrt(np.diag(information))
    inverse = np.linalg.pinv(information * np.outer(unit, unit), hermitian=True) * np.outer(unit, unit)
    errors = np.sqrt(np.diag(inverse @ spread @ inverse))
    return dict(zip([constant, *varied], errors.tolist(), strict=True))


def accuracy(surveyed: DataFrame, models: dict[str, ModelSpec]) -> DataFrame:
    """One row per model: how near its expected vehicles come to the observed ones, over the same rows.

    ``class_accuracy`` is the share of rows where both, rounded half to even,
    are in the same class of 0, 1, 2 and 3 or more. Without rows ``households``
    is 0 and the figures are null.
    """
    group = lambda vehicles: F.least(F.bround(vehicles, 0), F.lit(3.0))
    figures = []
    for name, spec in models.items():
        expected = F.exp(linear_predictor(spec))
        same = F.avg((group(expected) == group(F.col("observed"))).cast("double"))
        figures.append(
            F.struct(
                F.lit(name).alias("model"),
                F.count("*").alias("households"),
                F.avg("observed").alias("mean_observed"),
                F.avg(expected).alias("mean_expected"),
                F.avg(F.abs(F.col("observed") - expected)).alias("mean_abs_error"),
                same.alias("class_accuracy"),
            )
        )
    return surveyed.agg(F.array(*figures).alias("models")).select(F.inline("models"))

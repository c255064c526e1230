"""An ordered-choice model of vehicle classes: fitting it to observed vehicles, and the chances it gives."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorshed.operators.scoring import Scorer

#: Newton steps until the fit gives up, and the gain in log likelihood from which on it is done.
MAX_STEPS, ENOUGH = 100, 1e-10


def _share(x: np.ndarray) -> np.ndarray:
    """The logistic function without overflow."""
    small = np.exp(-np.abs(x))
    return np.where(x >= 0, 1, small) / (1 + small)


def _sums(values: np.ndarray, classes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Log likelihood, gradient and curvature at ``values`` (cut points, then coefficients), added up over the rows."""
    cuts, size = classes - 1, len(values)
    total = np.zeros(1 + size + size * size)
    for batch in batches:
        terms = np.stack([batch[c].cast(pa.float64()).to_numpy() for c in batch.schema.names[1:]], axis=1) if size > cuts else np.zeros((batch.num_rows, 0))
        observed = np.minimum(batch["observed"].to_numpy(), cuts).astype(int)
        score, every = terms @ values[cuts:], np.arange(len(observed))
        ends = np.concatenate([[-np.inf], values[:cuts], [np.inf]])
        low, high = ends[observed] - score, ends[observed + 1] - score
        # Of two chances near 1 the difference is taken from the other end.
        flip = low > 0
        chance = np.maximum(_share(np.where(flip, -low, high)) - _share(np.where(flip, -high, low)), 1e-300)
        design = np.zeros((2, len(observed), size))
        design[:, :, cuts:] = -terms
        for side, at in ((0, observed - 1), (1, observed)):
            inside = (at >= 0) & (at < cuts)
            design[side, every[inside], at[inside]] = 1
        slopes, bends = [], []
        for end, sign in ((low, -1), (high, 1)):
            below = _share(end)
            slope = below * _share(-end)
            slopes.append(sign * slope / chance)
            bends.append(sign * slope * (1 - 2 * below) / chance)
        gradient = slopes[0] @ design[0] + slopes[1] @ design[1]
        weighed = slopes[0][:, None] * design[0] + slopes[1][:, None] * design[1]
        curvature = sum((d * b[:, None]).T @ d for d, b in zip(design, bends, strict=True)) - weighed.T @ weighed
        total += np.concatenate([[np.log(chance).sum()], gradient, curvature.ravel()])
    yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["at", "value"])


def fit_ordered_choice(surveyed: DataFrame, terms: Sequence[str], classes: int = 4) -> tuple[list[float], dict[str, float]]:
    """The cut points and coefficients of greatest likelihood for the class of ``observed`` vehicles.

    The chance of class k or lower is the logistic function of cut point k
    less the sum of coefficient times term; the last class stands for its
    number or more. A term with a single value in all rows gets 0. Each
    Newton step adds up one table of sums over the rows.
    """
    spread = surveyed.agg(F.count("*").alias("n"), *[F.stddev_pop(c).alias(c) for c in terms], *[(F.min(c) < F.max(c)).alias(f"varied_{c}") for c in terms]).first()
    varied = [c for c in terms if spread[f"varied_{c}"]]
    # In units of its spread each term weighs alike, which keeps the steps accurate.
    rows = surveyed.select("observed", *[(F.col(c) / spread[c]).alias(c) for c in varied])
    counts = dict(surveyed.groupBy(F.least("observed", F.lit(classes - 1)).cast("int")).count().collect())
    reached = (np.cumsum([counts.get(k, 0) for k in range(classes - 1)]) + np.arange(1, classes)) / (spread["n"] + classes)
    values = np.concatenate([np.log(reached / (1 - reached)), np.zeros(len(varied))])

    def at(values: np.ndarray) -> np.ndarray:
        found = rows.mapInArrow(partial(_sums, values, classes), "at int, value double").groupBy("at").agg(F.sum("value"))
        return np.array([value for _, value in sorted(found.collect())])

    here = at(values)
    for _ in range(MAX_STEPS if spread["n"] else 0):
        gradient, curvature = here[1 : 1 + len(values)], here[1 + len(values) :].reshape(len(values), -1)
        step = np.linalg.lstsq(-curvature, gradient, rcond=1e-12)[0]
        # A step that goes too far is halved.
        for _ in range(30):
            ordered = (np.diff((values + step)[: classes - 1]) > 0).all()
            there = at(values + step) if ordered else here
            if ordered and there[0] >= here[0] - abs(here[0]) * 1e-14:
                break
            step /= 2
        else:
            break
        gain, values, here = there[0] - here[0], values + step, there
        if gain <= ENOUGH * abs(here[0]) and np.abs(step).max() < 1e-7:
            break
    found = {c: float(v) / spread[c] for c, v in zip(varied, values[classes - 1 :], strict=True)}
    return values[: classes - 1].tolist(), {c: found.get(c, 0.0) for c in terms}


def class_chances(cuts: Sequence[float], coefficients: dict[str, float], names: Sequence[str]) -> Scorer:
    """A scorer that adds the chance of each vehicle class as the columns ``names``, which add up to 1."""
    score = sum((F.col(c) * v for c, v in coefficients.items()), F.lit(0.0))
    up_to: list[Column] = [1 / (1 + F.exp(score - cut)) for cut in cuts]
    chances = [high - low for low, high in zip([F.lit(0.0), *up_to], [*up_to, F.lit(1.0)], strict=True)]
    return lambda inputs: inputs.withColumns(dict(zip(names, chances, strict=True)))

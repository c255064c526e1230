"""Adjusting a model to a survey: cautious zone factors, and weights that meet known class counts."""

from __future__ import annotations

from collections.abc import Sequence
from math import exp, lgamma, log, log1p

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorshed.operators.joins import small_side


def _rising(a: float, n: float) -> float:
    """The log of gamma(a + n) / gamma(a) / a**n, accurate for large ``a``."""
    if a < 100:
        return lgamma(a + n) - lgamma(a) - n * log(a)
    tail = lambda x: 1 / (12 * x) - 1 / (360 * x**3)
    return (a + n - 0.5) * log1p(n / a) - n + tail(a + n) - tail(a)


def likeliest_evenness(seen: Sequence[float], told: Sequence[float]) -> float:
    """The number a under which the counts ``seen`` are likeliest, each a Poisson count around g * told.

    The g of each zone is drawn from a gamma distribution with mean 1 and variance
    1 / a. Infinite if the counts are likeliest without any such spread.
    """
    pairs = [(s, t) for s, t in zip(seen, told, strict=True) if t > 0]

    def gain(log_a: float) -> float:
        """The log likelihood beyond that of an infinite a."""
        a = exp(log_a)
        return sum(_rising(a, s) - (a + s) * log1p(t / a) + t for s, t in pairs)

    # The likelihood can have several peaks, so the best of a fine grid is refined.
    grid = np.linspace(-25, 35, 1201)
    gains = [gain(x) for x in grid]
    best = int(np.argmax(gains))
    if not pairs or gains[best] <= 1e-9 or best == len(grid) - 1:
        return float("inf")
    low, high = grid[max(0, best - 1)], grid[best + 1]
    ratio = (5**0.5 - 1) / 2
    while high - low > 1e-10:
        left, right = high - ratio * (high - low), low + ratio * (high - low)
        low, high = (low, right) if gain(left) >= gain(right) else (left, high)
    return exp((low + high) / 2)


def zone_factors(zones: DataFrame) -> DataFrame:
    """``taz, surveyed, factor`` from the ``seen`` and ``told`` vehicles of each zone's ``surveyed`` households.

    ``factor`` lies between the region's ratio of seen to told vehicles and the
    zone's own. Without any told vehicles it is 1.
    """
    # One row per zone.
    rows = zones.select("seen", "told").where("told > 0").collect()
    told = sum(t for _, t in rows)
    ratio = sum(s for s, _ in rows) / told if told else 1.0
    a = likeliest_evenness([s for s, _ in rows], [ratio * t for _, t in rows]) if ratio else float("inf")
    factor = F.lit(ratio) if a == float("inf") else ratio * (a + F.col("seen")) / (a + ratio * F.col("told"))
    return zones.select("taz", F.col("surveyed").cast("long").alias("surveyed"), factor.alias("factor"))


def weights_by_class(households: DataFrame, sample: DataFrame, classes: Sequence[str], tolerance: float = 1e-8, max_rounds: int = 10_000) -> DataFrame:
    """Add to ``sample`` the column ``weight`` under which it has as many households in every class as ``households``.

    ``classes`` are the columns that class a household. A weight is the product
    of one positive factor for each of its classes. Households in a class that
    the sample lacks are left out. Raises when no weights meet all counts. Only
    counts per combination of classes are balanced, so the work after the first pass
    does not grow with the households. A null is a class of its own.
    """
    own = sample.groupBy(*classes).count()
    for c in classes:
        there = own.select(F.col(c).alias("there")).distinct()
        households = households.join(small_side(there), F.col(c).eqNullSafe(F.col("there")), "left_semi")
    groups = [(tuple(row)[:-1], row["count"]) for row in own.collect()]
    wanted = {(c, row[0]): row[1] for c in classes for row in households.groupBy(c).count().collect()}
    sizes = np.array([n for _, n in groups], dtype=float)
    weights = np.ones(len(groups))
    names = [np.unique([str(key[k]) for key, _ in groups], return_inverse=True) for k in range(len(classes))]
    targets = []
    for k, (values, at) in enumerate(names):
        found = np.zeros(len(values))
        for place, (key, _) in zip(at, groups, strict=True):
            found[place] = wanted.get((classes[k], key[k]), 0)
        targets.append(found)
    for _ in range(max_rounds if groups else 0):
        off = 0.0
        for (values, at), target in zip(names, targets, strict=True):
            ratio = target / np.bincount(at, weights=weights * sizes, minlength=len(values))
            off = max(off, float(np.abs(ratio - 1).max()))
            weights *= ratio[at]
        if off <= tolerance:
            break
        if not weights.all():
            raise ValueError("no weights meet all class counts: a class of the sample has no households")
    else:
        if groups:
            raise ValueError(f"no weights meet all class counts: they are still off after {max_rounds} rounds")
    shape = sample.select(*classes).schema.add("weight", "double")
    table = sample.sparkSession.createDataFrame([(*key, float(w)) for (key, _), w in zip(groups, weights, strict=True)], shape)
    table = table.withColumnsRenamed({c: f"_{c}" for c in classes})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in classes]
    return sample.join(small_side(table), same).drop(*(f"_{c}" for c in classes))

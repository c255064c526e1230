"""How evenly a good is spread over households."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def spread_of_access(households: DataFrame, modes: dict[str, str], flags: Sequence[str]) -> DataFrame:
    """Mean, median and Gini coefficient of each mode's access, for all households and for those with each flag set.

    ``modes`` names the access column of each mode. Access is a property of the
    zone, so households are counted per distinct access first and only these counts
    are ranked. One row per ``mode`` and ``household_group``, also for a group without households.
    """
    counts = households.groupBy(*modes.values(), *flags).agg(F.count("*").alias("n"))
    groups = F.array(F.lit("all"), *[F.when(F.col(c) == 1, F.lit(c)) for c in flags])
    cells = counts.select("n", F.explode(F.array(*[F.struct(F.lit(m).alias("mode"), F.col(c).alias("access")) for m, c in modes.items()])).alias("own"), groups.alias("groups"))
    keys = ("mode", "household_group")
    cells = cells.select("n", "own.*", F.explode("groups").alias("household_group")).where("household_group is not null")
    cells = cells.groupBy(*keys, "access").agg(F.sum("n").alias("n"))
    below = Window.partitionBy(*keys).orderBy("access").rowsBetween(Window.unboundedPreceding, -1)
    own = F.col("n") * F.col("access")
    ranked = cells.withColumns(
        {
            "fewer": F.coalesce(F.sum("n").over(below), F.lit(0)),
            "less": F.coalesce(F.sum(own).over(below), F.lit(0.0)),
            "all": F.sum("n").over(Window.partitionBy(*keys)),
        }
    )
    households_, total = F.sum("n"), F.sum(own)
    found = ranked.groupBy(*keys).agg(
        households_.alias("households"),
        (total / households_).alias("mean_access"),
        F.min(F.when(2 * (F.col("fewer") + F.col("n")) >= F.col("all"), F.col("access"))).alias("median_access"),
        F.try_divide(F.sum(F.col("n") * (F.col("access") * F.col("fewer") - F.col("less"))), households_ * total).alias("gini"),
    )
    names = [(m, g) for m in modes for g in ("all", *flags)]
    every = households.sparkSession.createDataFrame(names, "mode string, household_group string")
    return every.join(found, list(keys), "left").na.fill(0, ["households"])

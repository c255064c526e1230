"""Household results split over block pieces, and their totals by geography."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorshed.defaults import INCOME_FLAGS, SIZE_FLAGS, SPLIT_WEIGHT, TOTAL_FLAGS, VEHICLE_FLAGS, WORKER_FLAGS
from motorshed.operators.joins import declare_bound, join_dimension

HOUSEHOLD_ZONE = "household"
CROSSWALK_ZONE = "crosswalk"

# Decimal types that hold a value at its shortest decimal form, so that sums
# are exact and rounding cannot depend on summation order. A share leaves room
# for its product with the number of households that have it.
EXACT_VALUE = "decimal(38,24)"
EXACT_SHARE = "decimal(26,24)"
HOUSEHOLD_COUNT = "decimal(11,0)"


def exact(c: str, kind: str = EXACT_VALUE) -> F.Column:
    """The value at its shortest decimal form; one that does not fit ``kind`` stops the job."""
    value = F.col(c).try_cast(kind)
    fits = F.col(c).isNull() | value.cast("double").eqNullSafe(F.col(c))
    return F.when(fits, value).otherwise(F.raise_error(F.lit(f"{c} has more digits than {kind} holds")).cast(kind))


def weight_flags(df: DataFrame, fields: Sequence[str] = TOTAL_FLAGS, weight: str = SPLIT_WEIGHT) -> DataFrame:
    """Multiply each of ``fields`` by the split weight; other columns stay unweighted."""
    return df.withColumns({c: F.col(c) * F.col(weight) for c in fields})


def split_households(
    scored: DataFrame,
    block_split: DataFrame,
    zone_from: str = HOUSEHOLD_ZONE,
    fields: Sequence[str] = TOTAL_FLAGS,
    weight: str = SPLIT_WEIGHT,
) -> DataFrame:
    """One row per scored household and piece of its block, flags weighted by the piece's share.

    With ``zone_from="household"`` every piece keeps the household's
    whole-block zone; with ``"crosswalk"`` it takes the zone of the piece.
    Rows whose block is not in the crosswalk, placeholders included, drop.
    """
    if zone_from == HOUSEHOLD_ZONE:
        pieces = block_split.select("block_id", weight)
        joined = join_dimension(scored, pieces, "block_id")
    elif zone_from == CROSSWALK_ZONE:
        pieces = block_split.select("block_id", F.col("taz").alias("_piece_taz"), weight)
        joined = join_dimension(scored, pieces, "block_id").withColumn("taz", F.col("_piece_taz")).drop("_piece_taz")
    else:
        raise ValueError(f"zone_from must be {HOUSEHOLD_ZONE!r} or {CROSSWALK_ZONE!r}")
    return weight_flags(joined.select(*scored.columns, weight), fields, weight)


def exact_sum(c: str) -> F.Column:
    """Exact sum of a weighted flag: each value is taken at its shortest decimal form."""
    return F.sum(exact(c))


def share_counts(
    results: DataFrame, key: str, fields: Sequence[str] = TOTAL_FLAGS, weight: str = SPLIT_WEIGHT
) -> DataFrame:
    """Per ``key`` and share of a block: how many split household rows have each weighted flag set.

    Rows with a null key drop. Blocks have few shares, so the counts are far
    fewer than the households and the exact arithmetic is left to them.
    """
    flags = [F.count_if(F.col(c) != 0).alias(c) for c in fields]
    return results.where(F.col(key).isNotNull()).groupBy(key, weight).agg(*flags)


def totals_of(counts: DataFrame, key: str, fields: Sequence[str] = TOTAL_FLAGS, weight: str = SPLIT_WEIGHT) -> DataFrame:
    """Per ``key``: the counts of ``share_counts`` times their shares, summed exactly and rounded half to even, as doubles."""
    total = lambda c: F.sum(exact(weight, EXACT_SHARE) * F.col(c).cast(HOUSEHOLD_COUNT))
    return counts.groupBy(key).agg(*[F.coalesce(F.bround(total(c), 0), F.lit(0)).cast("double").alias(c) for c in fields])


def flag_totals_by(df: DataFrame, key: str, fields: Sequence[str] = TOTAL_FLAGS, weight: str = SPLIT_WEIGHT) -> DataFrame:
    """Per ``key``: each weighted flag of split households summed exactly and rounded half to even to a whole number, as a double.

    ``fields`` hold 0 or the row's ``weight``. Columns are rounded separately,
    so class totals need not add up. Rows with a null key drop. Both aggregations
    are partial per task before the shuffle.
    """
    return totals_of(share_counts(df, key, fields, weight), key, fields, weight)


def totals_by(df: DataFrame, key: str, fields: Sequence[str] = TOTAL_FLAGS) -> DataFrame:
    """As ``flag_totals_by`` for fields of any value, such as those of a scorer that the user plugs in."""
    totals = [F.coalesce(F.bround(exact_sum(c), 0), F.lit(0)).cast("double").alias(c) for c in fields]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*totals)


def sums_by(df: DataFrame, key: str, fields: Sequence[str] = TOTAL_FLAGS) -> DataFrame:
    """Per ``key``: plain sums of ``fields``, not rounded; a missing value adds nothing."""
    sums = [F.coalesce(F.sum(c), F.lit(0.0)).cast("double").alias(c) for c in fields]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*sums)


def cross_classify(scored: DataFrame, block_split: DataFrame, weight: str = SPLIT_WEIGHT) -> DataFrame:
    """Weighted ``households`` per zone and combination of size, worker, income and vehicle class.

    A class is the name of the flag that is set, or ``none``. Households are
    counted per block before the crosswalk join, and a household keeps its
    zone whatever pieces its block has, so each block needs only the sum of
    its shares. Households whose block is not in the crosswalk drop.
    """
    families = {"size_class": SIZE_FLAGS, "worker_class": WORKER_FLAGS, "income_class": INCOME_FLAGS, "vehicle_class": VEHICLE_FLAGS}
    named = {
        name: F.coalesce(*[F.when(F.col(c) == 1, F.lit(c)) for c in flags], F.lit("none")) for name, flags in families.items()
    }
    counts = scored.withColumns(named).groupBy("taz", "block_id", *families).agg(F.count("*").alias("n"))
    shares = block_split.groupBy("block_id").agg(F.coalesce(exact_sum(weight), F.lit(0)).cast(EXACT_SHARE).alias("share"))
    joined = join_dimension(counts, declare_bound(shares, block_split), "block_id")
    weighted = F.sum(F.col("n").cast(HOUSEHOLD_COUNT) * F.col("share")).cast("double")
    return joined.groupBy("taz", *families).agg(weighted.alias("households"))


def ordered_by_key(totals: DataFrame, key: str) -> DataFrame:
    """Totals in one partition sorted by ``key``, to be written as one ordered file.

    Totals hold one row per zone or block group, a number bounded by
    geography rather than by the data, so one task sorts them without the
    sampling pass of a range-partitioned sort. The totals themselves are still
    merged in parallel before that task reads them.
    """
    return totals.repartition(1).sortWithinPartitions(key)


def ownership_rates(results: DataFrame, key: str = "taz", weight: str = SPLIT_WEIGHT) -> DataFrame:
    """Per ``key``: weighted ``households``, ``vehicles``, ``vehicles_per_household`` and ``zero_vehicle_share``.

    ``results`` are split household rows whose ``hh_veh0`` is already weighted
    and whose ``vehicles`` is not. All sums are exact decimals.
    """
    groups = results.where(F.col(key).isNotNull()).groupBy(key, weight)
    counts = groups.agg(F.count("*").alias("n"), F.sum("vehicles").alias("owned"), F.count_if(F.col("hh_veh0") != 0).alias("without"))
    total = lambda c: F.sum(exact(weight, EXACT_SHARE) * F.col(c).cast(HOUSEHOLD_COUNT))
    sums = counts.groupBy(key).agg(total("n").alias("households"), total("owned").alias("vehicles"), total("without").alias("zero_vehicle"))
    households = F.when(F.col("households") != 0, F.col("households").cast("double"))
    return sums.select(
        key,
        F.col("households").cast("double").alias("households"),
        F.col("vehicles").cast("double").alias("vehicles"),
        (F.col("vehicles").cast("double") / households).alias("vehicles_per_household"),
        (F.col("zero_vehicle").cast("double") / households).alias("zero_vehicle_share"),
    )

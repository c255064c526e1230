"""Household rows of the model input: heads, zones, flags and attached features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorshed.defaults import HOUSEHOLD_FIELDS, INCOME_BREAKS
from motorshed.functions.flags import household_flags
from motorshed.operators.joins import join_dimension
from motorshed.operators.partitioning import spread

ACCESS_COLUMNS = ("pctemp10a", "pctemp30a", "pctemp30t")
BLOCKGROUP_COLUMNS = ("intden", "pct4way")
ZONE_COLUMNS = ("actden", "jobpop")


def household_heads(persons: DataFrame, fields: Sequence[str] = HOUSEHOLD_FIELDS) -> DataFrame:
    """Person rows of member number 1, carrying the household fields.

    Not a de-duplication: a repeated row or a second head gives another
    household row, and a household without member 1 gives none.
    """
    return persons.where(F.col("person_num") == 1).select(*fields)


def assign_zone(heads: DataFrame, block_zone: DataFrame) -> DataFrame:
    """Each head with the zone of its block from the whole-block crosswalk, or null.

    A block listed twice repeats its households.
    """
    joined = join_dimension(heads, block_zone.select("block_id", "taz"), "block_id", "left")
    return joined.select(*heads.columns, "taz")


def clean_households(persons: DataFrame) -> DataFrame:
    """One row per household of the person file, in the form of a head row.

    Rows that repeat a person count once. The head is the member with the
    lowest number, number 1 before all others, then the lowest person id; the
    household fields are the head's. ``members`` counts the persons and
    ``issue`` says where the file had ``no_head`` or ``several_heads``.
    """
    fields = [c for c in HOUSEHOLD_FIELDS if c != "hid"]
    # Dealt by household once, whole rows need no sorting before the shuffle and no second shuffle after it.
    people = persons.select("hid", "person_id", "person_num", *fields).repartition("hid").groupBy("hid", "person_id").agg(F.min(F.struct("person_num", *fields)).alias("own"))
    first = F.col("own.person_num") == 1
    households = people.groupBy("hid").agg(
        F.min_by("own", F.struct(~first, F.col("own.person_num"), F.col("person_id"))).alias("head"),
        F.count("*").alias("members"),
        F.count_if(first).alias("heads"),
    )
    issue = F.when(F.col("heads") == 0, "no_head").when(F.col("heads") > 1, "several_heads")
    return households.select(
        "hid", F.lit(1).cast("bigint").alias("person_num"), *[f"head.{c}" for c in fields], "members", issue.alias("issue")
    )


def with_household_flags(households: DataFrame, income_breaks: Sequence[float] = INCOME_BREAKS) -> DataFrame:
    """Add the size, worker and income flags computed from each row alone."""
    flags = household_flags(F.col("persons"), F.col("workers"), F.col("hh_inc"), income_breaks=income_breaks)
    return households.withColumns(flags)


def attach_blockgroup(households: DataFrame, intersections: DataFrame) -> DataFrame:
    """Add ``intden`` and ``pct4way`` by block group, null when unmatched.

    Like the zone tables below it is broadcast when its size is known to be
    small (a caller can declare its bound, see ``declare_bound``), else joined
    with salted keys.
    """
    cols = intersections.select("blockgroup_id", *BLOCKGROUP_COLUMNS)
    return join_dimension(households, cols, "blockgroup_id", "left", size_of=intersections)


def attach_zone_features(households: DataFrame, activity: DataFrame) -> DataFrame:
    """Add ``actden`` and ``jobpop`` by zone, null when unmatched.

    The zone table is usually an aggregate: declare its bound rather than
    have it counted (counting runs its plan).
    """
    return join_dimension(households, activity.select("taz", *ZONE_COLUMNS), "taz", "left", size_of=activity)


def attach_accessibility(
    households: DataFrame,
    access: DataFrame,
    placeholders: bool = True,
    access_columns: Sequence[str] = ACCESS_COLUMNS,
    used_zones: DataFrame | None = None,
) -> DataFrame:
    """Keep households of accessibility zones and add their shares.

    With ``placeholders``, each accessibility zone that has no household adds
    one row with the zone and its shares and every other column null. The
    households are joined to the zone table as the build side (broadcast, or
    salted when it is too large), and the empty zones are found from the
    distinct household zones, so the household table is not shuffled on its
    (possibly skewed) zone alone. ``used_zones`` may name those zones where
    they are known at less cost.
    """
    shares = access.select("taz", *access_columns)
    matched = join_dimension(households, shares, "taz", "inner", size_of=access)
    if not placeholders:
        return matched
    used = (households if used_zones is None else used_zones).select("taz").where(F.col("taz").isNotNull()).distinct()
    empty = shares.join(used, "taz", "left_anti")
    return matched.unionByName(empty, allowMissingColumns=True).select(*matched.columns)


def assemble_inputs(
    heads: DataFrame,
    block_zone: DataFrame,
    intersections: DataFrame,
    access: DataFrame,
    activity: DataFrame,
    placeholders: bool = True,
    placeholder_zone_features: bool = False,
    income_breaks: Sequence[float] = INCOME_BREAKS,
) -> DataFrame:
    """The model input: one row per household head and whole-block zone, with flags and features.

    Columns: the household fields, ``taz``, the 14 flags, ``intden``,
    ``pct4way``, the accessibility shares, ``actden`` and ``jobpop``.
    Households outside the accessibility zones drop; each accessibility zone
    without households adds a placeholder row (see ``attach_accessibility``)
    whose other columns are null. With ``placeholder_zone_features`` the
    zone's ``actden`` and ``jobpop`` are attached after the placeholders are
    added, so placeholders carry them too.
    """
    households = assign_zone(heads if heads.isStreaming else spread(heads), block_zone)
    households = with_household_flags(households, income_breaks)
    order = households.columns
    households = attach_blockgroup(households, intersections)
    if not placeholder_zone_features:
        households = attach_zone_features(households, activity)
    else:
        households = households.withColumns({c: F.lit(None).cast("double") for c in ZONE_COLUMNS})
    households = households.select(*order, *BLOCKGROUP_COLUMNS, *ZONE_COLUMNS)
    shares = [c for c in access.columns if c != "taz"]
    # Blocks are few beside households, so the zones in use are found from them.
    used = assign_zone(heads.select("block_id").distinct(), block_zone).select("taz") if placeholders else None
    with_access = attach_accessibility(households, access, placeholders, shares, used)
    if placeholder_zone_features:
        with_access = attach_zone_features(with_access.drop(*ZONE_COLUMNS), activity)
    return with_access.select(*order, *BLOCKGROUP_COLUMNS, *shares, *ZONE_COLUMNS)

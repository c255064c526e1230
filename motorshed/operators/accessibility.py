"""Job accessibility: the share of regional jobs that can reach each zone within a time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorshed.defaults import AUTO_CORE, AUTO_THRESHOLDS, TRANSIT_CORE, TRANSIT_THRESHOLDS
from motorshed.functions.travel import reachable
from motorshed.operators.joins import small_side
from motorshed.operators.partitioning import spread

INBOUND = "inbound"
OUTBOUND = "outbound"


@dataclass(frozen=True)
class Measure:
    """One accessibility share: jobs reachable within ``threshold`` minutes on ``source``."""

    name: str
    source: str
    threshold: float


def threshold_measures(
    auto_thresholds: Sequence[float] = AUTO_THRESHOLDS,
    transit_thresholds: Sequence[float] = TRANSIT_THRESHOLDS,
    auto_source: str = AUTO_CORE,
    transit_source: str = TRANSIT_CORE,
) -> list[Measure]:
    """Measures ``pctemp{T}a`` on the auto source and ``pctemp{T}t`` on the transit source, in order."""
    return [Measure(f"pctemp{t:g}a", auto_source, t) for t in auto_thresholds] + [
        Measure(f"pctemp{t:g}t", transit_source, t) for t in transit_thresholds
    ]


def zone_employment(zones: DataFrame, employment: DataFrame) -> DataFrame:
    """``(taz, emp)`` for every zone of ``zones``; jobs of other zones drop out, a zone without a row gets null."""
    return zones.select("taz").join(small_side(employment.select("taz", "emp")), "taz", "left")


def regional_employment(zone_emp: DataFrame, missing_as_zero: bool = False) -> DataFrame:
    """One row: ``skim_zones``, ``zones_without_emp`` and ``total_emp``.

    A single zone without employment blanks the total unless ``missing_as_zero``.
    """
    n = F.count(F.lit(1))
    known = F.count("emp")
    total = F.sum("emp") if missing_as_zero else F.when(known == n, F.sum("emp"))
    return zone_emp.agg(
        n.cast("bigint").alias("skim_zones"),
        (n - known).cast("bigint").alias("zones_without_emp"),
        total.cast("double").alias("total_emp"),
    )


def regional_total(zone_emp: DataFrame, missing_as_zero: bool = False, employment: DataFrame | None = None) -> Column:
    """The regional job total as a scalar subquery of the plan.

    With ``employment``, the plan raises when that table repeats a zone id;
    the check runs inside the same query, not as a separate job.
    """
    total = regional_employment(zone_emp, missing_as_zero).select("total_emp").scalar()
    if employment is None:
        return total
    repeats = employment.groupBy("taz").count().agg(F.max("count")).scalar()
    return F.when(repeats > 1, F.raise_error(F.lit("the employment table repeats a zone id"))).otherwise(total)


def _shares(sums: DataFrame, zones: DataFrame, on: str, measures: Sequence[Measure], total: Column) -> DataFrame:
    """Divide reachable jobs by the regional total; a zone reached by nothing gets 0."""
    return zones.join(sums, on, "left").select(
        "taz",
        *[
            F.try_divide(F.coalesce(F.col(m.name), F.lit(0.0)), F.when(total != 0, total)).alias(m.name)
            for m in measures
        ],
    )


def _sums(cells: DataFrame, by: str, measures: Sequence[Measure], source: str, weight: str) -> DataFrame:
    """Reachable jobs per ``by`` and measure, all thresholds in one pass.

    Cells beyond the largest threshold are dropped first, so they never reach the shuffle.
    """
    longest = max(m.threshold for m in measures)
    kept = cells.where(reachable(F.col("time"), longest))
    return kept.groupBy(by).agg(
        *[
            F.sum(F.when((F.col(source) == m.source) & (F.col("time") <= m.threshold), F.col(weight))).alias(m.name)
            for m in measures
        ]
    )


def matrix_accessibility(
    rows: DataFrame,
    index: DataFrame,
    employment: DataFrame,
    measures: Sequence[Measure] | None = None,
    direction: str = INBOUND,
    missing_as_zero: bool = False,
    unique_zones: bool = True,
) -> DataFrame:
    """Accessibility shares per index zone from dense matrix rows ``(core, row_offset, cells)``.

    Inbound (the default): a zone's share sums the jobs of the origins whose
    time to it is within the threshold. Outbound sums the jobs of the
    destinations reachable from it. The denominator is the regional total of
    ``regional_employment``; shares are null when it is null or 0. With
    ``unique_zones`` the plan fails when ``employment`` repeats a zone id.
    """
    measures = list(measures or threshold_measures())
    total = regional_total(zone_employment(index, employment), missing_as_zero, employment if unique_zones else None)
    jobs = small_side(employment.select("taz", "emp"))
    cores = sorted({m.source for m in measures})
    rows = spread(rows.where(F.col("core").isin(*cores)))
    if direction == INBOUND:
        # Each matrix row is one origin: attach its jobs once, before exploding.
        origins = small_side(index.select("row_offset", "taz"))
        cells = rows.join(origins, "row_offset").join(jobs, "taz", "left").select(
            "core", "emp", F.posexplode("cells").alias("pos", "time")
        )
        sums = _sums(cells, "pos", measures, "core", "emp").withColumnRenamed("pos", "row_offset")
    elif direction == OUTBOUND:
        cells = rows.select("core", "row_offset", F.posexplode("cells").alias("pos", "time"))
        dests = small_side(index.select(F.col("row_offset").alias("pos"), "taz"))
        reachable_cells = cells.where(reachable(F.col("time"), max(m.threshold for m in measures)))
        weighted = reachable_cells.join(dests, "pos").join(jobs, "taz", "left")
        sums = _sums(weighted, "row_offset", measures, "core", "emp")
    else:
        raise ValueError(f"direction must be {INBOUND!r} or {OUTBOUND!r}")
    return _shares(sums, index.select("taz", "row_offset"), "row_offset", measures, total)


def od_accessibility(
    cells: DataFrame,
    zones: DataFrame,
    employment: DataFrame,
    measures: Sequence[Measure],
    direction: str = INBOUND,
    missing_as_zero: bool = False,
    unique_zones: bool = True,
) -> DataFrame:
    """Accessibility shares per zone of ``zones`` from a long table ``mode, orig, dest, time``.

    The measures' sources name values of ``mode``; a pair with no cell is
    unreachable. Direction and null rules are those of ``matrix_accessibility``.
    """
    zone_emp = zone_employment(zones, employment)
    total = regional_total(zone_emp, missing_as_zero, employment if unique_zones else None)
    if direction == INBOUND:
        weight_on, group_on = "orig", "dest"
    elif direction == OUTBOUND:
        weight_on, group_on = "dest", "orig"
    else:
        raise ValueError(f"direction must be {INBOUND!r} or {OUTBOUND!r}")
    ids = small_side(zones.select(F.col("taz").alias(weight_on)).distinct())
    jobs = small_side(employment.select(F.col("taz").alias(weight_on), "emp"))
    weighted = cells.join(ids, weight_on).join(jobs, weight_on, "left")
    sums = _sums(weighted, group_on, measures, "mode", "emp").withColumnRenamed(group_on, "taz")
    return _shares(sums, zones.select("taz"), "taz", measures, total)


def accessibility_profile(
    rows: DataFrame,
    index: DataFrame,
    employment: DataFrame,
    max_minutes: int = 60,
    sources: Sequence[tuple[str, str]] = (("auto", AUTO_CORE), ("transit", TRANSIT_CORE)),
    missing_as_zero: bool = False,
) -> DataFrame:
    """Share of regional jobs that can reach each index zone within every whole minute up to ``max_minutes``.

    Returns ``taz, mode, minutes, share``, one row per zone, mode and minute
    from 1. The share at ``T`` minutes equals the inbound accessibility share
    at threshold ``T``: reachability, denominator and null rules are those of
    ``matrix_accessibility``. Jobs are summed once per destination, mode and
    minute bucket, then accumulated over the minutes of each zone (at most
    ``max_minutes`` rows per window partition).
    """
    total = regional_total(zone_employment(index, employment), missing_as_zero, employment)
    mode = F.lit(None).cast("string")
    for name, core in reversed(list(sources)):
        mode = F.when(F.col("core") == core, F.lit(name)).otherwise(mode)
    cores = [core for _, core in sources]
    origins = small_side(index.select("row_offset", "taz"))
    jobs = small_side(employment.select("taz", "emp"))
    cells = (
        spread(rows.where(F.col("core").isin(*cores)))
        .join(origins, "row_offset")
        .join(jobs, "taz", "left")
        .select(mode.alias("mode"), "emp", F.posexplode("cells").alias("pos", "time"))
        .where(reachable(F.col("time"), max_minutes))
    )
    minute = F.greatest(F.ceil(F.col("time")), F.lit(1)).cast("int")
    steps = cells.groupBy(F.col("pos").alias("row_offset"), "mode", minute.alias("minutes")).agg(
        F.sum("emp").alias("jobs")
    )
    grid = index.select(
        "taz",
        "row_offset",
        F.explode(F.array(*[F.lit(name) for name, _ in sources])).alias("mode"),
    ).select("taz", "row_offset", "mode", F.explode(F.sequence(F.lit(1), F.lit(max_minutes))).alias("minutes"))
    upto = Window.partitionBy("taz", "mode").orderBy("minutes").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.sum(F.coalesce(F.col("jobs"), F.lit(0.0))).over(upto)
    return grid.join(steps, ["row_offset", "mode", "minutes"], "left").select(
        "taz", "mode", "minutes", F.try_divide(reached, F.when(total != 0, total)).alias("share")
    )

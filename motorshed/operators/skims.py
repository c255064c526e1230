"""Region skims: zone selection, region cut, period alignment and matrix rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorshed.defaults import AM, PM, REGION
from motorshed.functions.travel import average_auto_time, average_transit_time
from motorshed.operators.joins import small_side


def select_zones(zones: DataFrame, region: str = REGION) -> DataFrame:
    """Zones whose region label equals ``region`` exactly (case and spaces matter)."""
    return zones.where(F.col("rpa") == F.lit(region)).select("taz", "rpa")


def subset_od(od: DataFrame, zones: DataFrame, orig: str = "orig", dest: str = "dest") -> DataFrame:
    """Cells whose origin and destination are both among ``zones``.

    Two semi joins against the zone ids; the zone table is broadcast when its
    size allows, so the skim is filtered where it is read.
    """
    ids = small_side(zones.select(F.col("taz")))
    kept = od.join(ids.withColumnRenamed("taz", orig), orig, "left_semi").join(
        ids.withColumnRenamed("taz", dest), dest, "left_semi"
    )
    return kept.select(*od.columns)


def align_periods(
    od: DataFrame,
    values: Sequence[str],
    periods: Sequence[str] = (AM, PM),
    period_col: str = "period",
    presence: bool = False,
) -> DataFrame:
    """One row per ``(orig, dest)`` present in any period, with each period's values side by side.

    Column ``<period>_<value>`` (lower case) holds the value of that period's
    row, null when the row is absent or its value null. With ``presence``,
    boolean ``in_<period>`` columns tell whether the period had a row at all.
    A single aggregation on the pair key replaces a full outer join of the
    periods, so each period table is scanned once and shuffled once.
    """
    od = od.where(F.col(period_col).isin(*periods))
    aggs = []
    for p in periods:
        in_p = F.col(period_col) == F.lit(p)
        aggs += [F.max(F.when(in_p, F.col(v))).alias(f"{p.lower()}_{v}") for v in values]
        if presence:
            aggs.append(F.max(in_p).alias(f"in_{p.lower()}"))
    return od.groupBy("orig", "dest").agg(*aggs)


def build_auto_skim(
    zones: DataFrame,
    auto_skim: DataFrame,
    region: str = REGION,
    propagate_missing: bool = False,
) -> DataFrame:
    """Composite region auto skim: ``orig, dest, am_cong_time, pm_cong_time, cong_time``.

    ``cong_time`` is the mean of the two periods, a missing period counting as
    0 unless ``propagate_missing`` is set.
    """
    cells = subset_od(auto_skim.select("orig", "dest", "period", "cong_time"), select_zones(zones, region))
    wide = align_periods(cells, ["cong_time"])
    return wide.select(
        "orig",
        "dest",
        "am_cong_time",
        "pm_cong_time",
        average_auto_time(F.col("am_cong_time"), F.col("pm_cong_time"), propagate_missing).alias("cong_time"),
    )


def build_transit_skim(
    zones: DataFrame,
    transit_skim: DataFrame,
    region: str = REGION,
    propagate_missing: bool = False,
) -> DataFrame:
    """Composite region transit skim: ``orig, dest, am_ivtt, am_ovtt, pm_ivtt, pm_ovtt, total_time``.

    ``total_time`` adds the four period times and halves the sum.
    """
    cells = subset_od(
        transit_skim.select("orig", "dest", "period", "total_ivtt", "total_ovtt"), select_zones(zones, region)
    )
    wide = align_periods(cells, ["total_ivtt", "total_ovtt"])
    cols = {
        "am_ivtt": F.col("am_total_ivtt"),
        "am_ovtt": F.col("am_total_ovtt"),
        "pm_ivtt": F.col("pm_total_ivtt"),
        "pm_ovtt": F.col("pm_total_ovtt"),
    }
    return wide.select(
        "orig",
        "dest",
        *[c.alias(n) for n, c in cols.items()],
        average_transit_time(*cols.values(), propagate_missing=propagate_missing).alias("total_time"),
    )


def fill_gaps(auto_skim: DataFrame, zones: DataFrame, ways: DataFrame, periods: Sequence[str] = (AM, PM)) -> DataFrame:
    """Every ordered pair of ``zones`` with its time per period, gaps filled where a way exists, and their mean.

    ``auto_skim`` holds known times only and ``ways`` the fastest ways over
    other zones (``period, orig, dest, time``). A known time stays even where a
    way over other zones is faster. A gap within a zone gets half the least
    time to another zone. ``<period>_filled`` marks filled gaps; ``cong_time``
    is the mean of both times, or the only one.
    """
    known = auto_skim.select("period", "orig", "dest", F.col("cong_time").alias("known"), F.lit(None).cast("double").alias("way"))
    between = ways.where("orig != dest").select("period", "orig", "dest", F.lit(None).cast("double").alias("known"), F.col("time").alias("way"))
    nearest = auto_skim.where("orig != dest").groupBy("period", "orig").agg((F.min("cong_time") / 2).alias("way"))
    within = nearest.select("period", "orig", F.col("orig").alias("dest"), F.lit(None).cast("double").alias("known"), "way")
    ids = zones.agg(F.collect_set("taz")).scalar()
    pairs = zones.select("taz").distinct().select(F.lit(None).cast("string").alias("period"), F.col("taz").alias("orig"), F.explode(ids).alias("dest"), F.lit(None).cast("double").alias("known"), F.lit(None).cast("double").alias("way"))
    cells = subset_od(known.unionByName(between).unionByName(within), zones).unionByName(pairs)
    of = lambda p, c: F.min(F.when(F.col("period") == p, F.col(c)))
    found = cells.groupBy("orig", "dest").agg(*[of(p, c).alias(f"{p.lower()}_{c}") for p in periods for c in ("known", "way")])
    times = [F.coalesce(f"{p.lower()}_known", f"{p.lower()}_way") for p in periods]
    filled = [(F.col(f"{p.lower()}_known").isNull() & F.col(f"{p.lower()}_way").isNotNull()).alias(f"{p.lower()}_filled") for p in periods]
    mean = F.coalesce((times[0] + times[1]) / 2, *times).alias("cong_time")
    return found.select("orig", "dest", *[t.alias(f"{p.lower()}_cong_time") for t, p in zip(times, periods, strict=True)], mean, *filled)


def composite_times(auto: DataFrame, transit: DataFrame) -> DataFrame:
    """Both composite skims as one long table ``mode, orig, dest, time``."""
    return auto.select(F.lit("auto").alias("mode"), "orig", "dest", F.col("cong_time").alias("time")).unionByName(
        transit.select(F.lit("transit").alias("mode"), "orig", "dest", F.col("total_time").alias("time"))
    )


def pair_coverage(zones: DataFrame, auto_skim: DataFrame, transit_skim: DataFrame, region: str = REGION) -> DataFrame:
    """Region pairs present in AM only, PM only or both, per mode: always six rows.

    A pair is present in a period when a row exists, whatever its times.
    """
    region_zones = select_zones(zones, region)
    present = []
    for mode, skim in (("auto", auto_skim), ("transit", transit_skim)):
        cells = subset_od(skim.select("orig", "dest", "period"), region_zones)
        present.append(align_periods(cells, [], presence=True).select(F.lit(mode).alias("mode"), "in_am", "in_pm"))
    both = present[0].unionByName(present[1])

    def count_when(mode: str, cond) -> F.Column:
        return F.coalesce(F.sum(F.when((F.col("mode") == mode) & cond, 1)), F.lit(0)).cast("bigint")

    am_only = F.col("in_am") & ~F.col("in_pm")
    pm_only = ~F.col("in_am") & F.col("in_pm")
    in_both = F.col("in_am") & F.col("in_pm")
    counts = both.agg(
        *[
            count_when(mode, cond).alias(f"{mode}_{name}")
            for mode in ("auto", "transit")
            for name, cond in (("am_only", am_only), ("pm_only", pm_only), ("both", in_both))
        ]
    )
    rows = ", ".join(
        f"'{mode}', '{name}', {mode}_{name}"
        for mode in ("auto", "transit")
        for name in ("am_only", "pm_only", "both")
    )
    return counts.selectExpr(f"stack(6, {rows}) AS (mode, coverage, pairs)")


def matrix_to_od(rows: DataFrame, index: DataFrame, cells: str = "cells") -> DataFrame:
    """Dense matrix rows ``(core, row_offset, cells)`` as a long table ``core, orig, dest, time``.

    Position ``j`` of a row's cells is the time to the zone whose offset is
    ``j``. Null cells stay null; offsets without an index entry give nothing.
    Rows are labelled with their origin before they are exploded.
    """
    origins = small_side(index.select("row_offset", F.col("taz").alias("orig")))
    dests = small_side(index.select(F.col("row_offset").alias("pos"), F.col("taz").alias("dest")))
    exploded = rows.join(origins, "row_offset").select(
        "core", "orig", F.posexplode(cells).alias("pos", "time")
    )
    return exploded.join(dests, "pos").select("core", "orig", "dest", "time")


def zone_index(zones: DataFrame) -> DataFrame:
    """``taz`` and ``row_offset``: each zone's position from 0 in order of id.

    One list of all zones, as long as one matrix row.
    """
    ordered = zones.agg(F.array_sort(F.collect_set("taz")).alias("ids"))
    return ordered.select(F.posexplode("ids").alias("row_offset", "taz")).select("taz", "row_offset")


def od_to_matrix(cells: DataFrame, index: DataFrame, sources: Mapping[str, str]) -> DataFrame:
    """Full matrices ``core, row_offset, taz, cells`` from a long table ``mode, orig, dest, time``.

    ``sources`` names the core of each mode. Every index zone has a row of
    as many cells as there are zones; a pair that is not in the table is null.
    """
    size = index.agg(F.count("*").cast("int")).scalar()
    cores = F.explode(F.array(*[F.lit(c) for c in sources.values()]))
    empty = index.select(cores.alias("core"), "row_offset", F.explode(F.sequence(F.lit(0), size - 1)).alias("at"), F.lit(None).cast("double").alias("time"))
    core = F.create_map(*[F.lit(x) for pair in sources.items() for x in pair])[F.col("mode")]
    placed = cells.join(small_side(index.withColumnsRenamed({"taz": "orig"})), "orig").join(
        small_side(index.withColumnsRenamed({"taz": "dest", "row_offset": "at"})), "dest"
    )
    full = placed.select(core.alias("core"), "row_offset", "at", "time").unionByName(empty)
    full = full.groupBy("core", "row_offset", "at").agg(F.max("time").alias("time"))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("at", "time"))), lambda x: x["time"])
    rows = full.groupBy("core", "row_offset").agg(ordered.alias("cells"))
    return rows.join(small_side(index), "row_offset").select("core", "row_offset", "taz", "cells")

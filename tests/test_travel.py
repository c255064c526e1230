"""Filled skims and commute trips against plain matrix loops."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import tables_dir
from motorshed.operators.balancing import distribute_trips
from motorshed.operators.paths import fastest_ways
from motorshed.plans import features, skims, trips


def plain_ways(times: np.ndarray) -> np.ndarray:
    best = times.copy()
    np.fill_diagonal(best, 0)
    for k in range(len(best)):
        best = np.minimum(best, best[:, k, None] + best[None, k, :])
    return best


def test_ways_over_several_blocks(spark):
    chosen = np.random.default_rng(2)
    times = np.where(chosen.random((23, 23)) < 0.12, chosen.integers(1, 50, (23, 23)), np.inf)
    rows = [("AM", int(i), int(j), float(times[i, j])) for i, j in np.argwhere(np.isfinite(times))]
    index = spark.createDataFrame([(i, i) for i in range(23)], "taz long, row_offset int")
    found = fastest_ways(spark.createDataFrame(rows, "period string, orig long, dest long, time double"), index, 5).collect()
    best = plain_ways(times)
    assert {(r.orig, r.dest): r.time for r in found} == {(i, j): best[i, j] for i, j in np.argwhere(np.isfinite(best)).tolist()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filled_skim(spark, folder):
    root = tables_dir(folder)
    found = {(r.orig, r.dest): r for r in skims.fill_skim_gaps(spark, root).collect()}
    region = [r.taz for r in skims.select_region_zones(spark, root).collect()]
    assert set(found) == {(i, j) for i in region for j in region}
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/auto_skim.parquet").select("period", "orig", "dest", "cong_time").collect()]
    zones = sorted({z for _, i, j, _ in rows for z in (i, j)} | set(region))
    at = {z: k for k, z in enumerate(zones)}
    expected = {}
    for period in ("AM", "PM"):
        times = np.full((len(zones), len(zones)), np.inf)
        for p, i, j, t in rows:
            if p == period and t and t > 0:
                times[at[i], at[j]] = t
        ways, apart = plain_ways(times), times.copy()
        np.fill_diagonal(apart, np.inf)
        np.fill_diagonal(ways, apart.min(axis=1) / 2)
        expected[period] = (times, np.where(np.isfinite(times), times, ways))
    filled = 0
    for (i, j), r in found.items():
        own = []
        for period, time, mark in (("AM", r.am_cong_time, r.am_filled), ("PM", r.pm_cong_time, r.pm_filled)):
            known, full = (m[at[i], at[j]] for m in expected[period])
            assert time == (pytest.approx(full, rel=1e-12) if np.isfinite(full) else None)
            assert mark == (not np.isfinite(known) and np.isfinite(full))
            own += [time] if time is not None else []
            filled += mark
        assert r.cong_time == (pytest.approx(sum(own) / len(own)) if own else None)
    assert filled > 0


def test_commuters_meet_workers_and_jobs(spark):
    root = tables_dir("odd")
    found = trips.distribute_commute_trips(spark, root).toPandas()
    zones = features.household_zone_assignment(spark, root).select("taz").distinct()
    heads = spark.read.parquet(f"{root}/synth_persons.parquet").where("person_num = 1").selectExpr("block_id", "greatest(coalesce(workers, 0), 0) AS workers")
    whole = spark.read.parquet(f"{root}/block_taz_whole.parquet")
    workers = heads.join(whole, "block_id").join(zones, "taz").groupBy("taz").sum("workers").toPandas().set_index("taz").iloc[:, 0]
    jobs = features.zone_employment(spark, root).toPandas().set_index("taz").emp.fillna(0).clip(lower=0)
    workers = workers[workers.index.isin(jobs.index) & (workers > 0)]
    jobs = jobs[jobs > 0] * workers.sum() / jobs.sum()
    assert found.groupby("orig").commuters.sum().to_dict() == pytest.approx(workers.to_dict(), rel=1e-4)
    assert found.groupby("dest").commuters.sum().to_dict() == pytest.approx(jobs.to_dict(), rel=1e-4)
    # What is left after travel time is a product of a home and a work factor.
    times = skims.matrix_rows_to_od(spark, root).where("core = 'CongTime'").toPandas()
    pull = found.merge(times, on=["orig", "dest"]).assign(x=lambda d: np.log(d.commuters) + 0.1 * d.time).pivot(index="orig", columns="dest", values="x")
    square = pull.sub(pull.iloc[:, 0], axis=0)
    assert np.nanmax((square - square.iloc[0]).abs().to_numpy()) < 1e-6


def test_trip_ends_that_cannot_be_met_stop_the_job(spark):
    homes = lambda rows: spark.createDataFrame(rows, "orig long, workers double, cells array<double>")
    found = distribute_trips(homes([(1, 30.0, [1.0, 5.0]), (2, 10.0, [5.0, None])]), np.array([5.0, 5.0]), 0.1).collect()
    assert {(r.orig, r.row_offset): round(r.commuters, 3) for r in found} == {(1, 0): 10, (1, 1): 20, (2, 0): 10}
    for rows, jobs in (([(1, 3.0, [1.0, 0.0])], [1.0, 1.0]), ([(1, 3.0, [99999.0, None])], [1.0, 1.0]), ([(1, 3.0, [1.0, 1.0])], [0.0, 0.0]), ([(1, 30.0, [1.0, None]), (2, 10.0, [1.0, 1.0])], [1.0, 3.0])):
        with pytest.raises(Exception, match="can't be met"):
            distribute_trips(homes(rows), np.array(jobs), 0.1, max_rounds=30).collect()

"""Jobs that fit, calibrate and weight by the household survey, and jobs about single households, against plain definitions."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import lgamma, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import spark_rows, tables_dir
from motorshed.defaults import VEHICLE_FLAGS
from motorshed.operators.calibration import likeliest_evenness, weights_by_class
from motorshed.operators.choice import fit_ordered_choice
from motorshed.operators.placement import place_in_zones, rounded_table
from motorshed.plans import estimation, features, households, model
from motorshed.plans.context import JobContext


def log_likelihood(cuts, coefficients, terms, observed):
    score = terms @ coefficients
    share = lambda x: 1 / (1 + np.exp(-x))
    ends = [-np.inf, *cuts, np.inf]
    return sum(log(share(ends[k + 1] - s) - share(ends[k] - s)) for k, s in zip(np.minimum(observed, len(cuts)), score, strict=True))


def test_ordered_choice_is_likeliest(spark):
    chosen = np.random.default_rng(1)
    terms = np.column_stack([chosen.normal(0, 100, 800), chosen.integers(0, 2, 800), np.full(800, 7.0)])
    noise = chosen.logistic(size=800)
    observed = np.searchsorted([-1, 0.5, 2], terms[:, 0] * 0.01 - terms[:, 1] + noise)
    rows = [(float(k), *map(float, row)) for k, row in zip(observed, terms, strict=True)]
    cuts, found = fit_ordered_choice(spark.createDataFrame(rows, "observed double, a double, b double, c double"), ["a", "b", "c"])
    assert found["c"] == 0 and cuts == sorted(cuts)
    best = np.array([*cuts, *found.values()])
    here = log_likelihood(best[:3], best[3:], terms, observed)
    for k, size in enumerate([1, 1, 1, 0.01, 1]):
        for step in (-1e-3, 1e-3):
            moved = best.copy()
            moved[k] += step * size
            assert log_likelihood(moved[:3], moved[3:], terms, observed) < here


def test_choice_model_totals_add_up_to_the_shares(spark):
    root = tables_dir("sf0.01")
    found = {r.taz: r for r in estimation.run_ordered_choice_model(spark, root).collect()}
    results = spark.read.parquet(JobContext(spark, root, "run_ordered_choice_model").output_path("household_results"))
    assert set(found) == {r.taz for r in model.apply_vehicle_model(spark, root).collect()}
    for r in results.groupBy("taz").agg(F.sum("area_fct").alias("n")).collect():
        assert sum(found[r.taz][c] for c in VEHICLE_FLAGS) == pytest.approx(r.n)


def test_standard_errors_equal_plain_matrices(spark):
    root = tables_dir("sf0.01")
    found = estimation.vehicle_model_standard_errors(spark, root).orderBy("ord").toPandas()
    rows = spark.read.parquet(JobContext(spark, root, "vehicle_model_standard_errors").output_path("surveyed_households")).where("holdout = 0").toPandas()
    terms = [c for c in estimation.TERMS if rows[c].nunique() > 1]
    x = np.column_stack([np.ones(len(rows)), rows[terms].to_numpy(float)])
    coefficients = found.set_index("term").coefficient[[estimation.CONSTANT, *terms]].to_numpy()
    mean = np.exp(x @ coefficients)
    sums = np.array([((rows.observed - mean).to_numpy()[at, None] * x[at]).sum(axis=0) for at in rows.groupby("hid").indices.values()])
    inverse = np.linalg.inv((x * mean[:, None]).T @ x)
    errors = dict(zip([estimation.CONSTANT, *terms], np.sqrt(np.diag(inverse @ (sums.T @ sums) @ inverse)), strict=True))
    for r in found.itertuples():
        assert (r.std_error == pytest.approx(errors[r.term], rel=1e-5) and r.z_value == pytest.approx(r.coefficient / r.std_error)) if r.term in errors else np.isnan(r.std_error)


def test_evenness_is_likeliest():
    seen, told = [3, 30, 12, 9, 0, 55], [10.0, 12, 14, 9, 8, 30]

    def plain(a):
        return sum(lgamma(a + s) - lgamma(a) + a * log(a / (a + t)) + s * log(t / (a + t)) for s, t in zip(seen, told, strict=True))

    best = likeliest_evenness(seen, told)
    assert all(plain(best) >= plain(best * f) for f in (0.5, 0.99, 1.01, 2))
    assert likeliest_evenness([10, 12, 14], [10.0, 12, 14]) == float("inf") == likeliest_evenness([], [])


def test_calibrated_vehicles(spark):
    root = tables_dir("sf0.01")
    found = spark_rows(estimation.calibrate_vehicle_totals(spark, root))
    assert [r[0] for r in found] == sorted(r[0] for r in found)
    expected = {r.taz: r.vehicles for r in model.expected_vehicle_totals(spark, root).collect()}
    assert {taz: factor * expected[taz] for taz, _, factor, _ in found} == pytest.approx({taz: vehicles for taz, _, _, vehicles in found})
    zones = spark.read.parquet(JobContext(spark, root, "calibrate_vehicle_totals").output_path("surveyed_zones")).toPandas().set_index("taz")
    ratio = zones.seen.sum() / zones.told.sum()
    for taz, surveyed, factor, _ in found:
        own = zones.loc[taz]
        assert surveyed == own.surveyed and (not surveyed or min(ratio, own.seen / own.told) - 1e-9 <= factor <= max(ratio, own.seen / own.told) + 1e-9)


def test_survey_weights_meet_all_classes(spark):
    root = tables_dir("odd")
    weights = {r.hid: r.weight for r in households.expand_vehicle_survey(spark, root).collect()}
    flagged = features.clean_households(spark, root)
    flagged = flagged.join(spark.read.parquet(JobContext(spark, root, "expand_vehicle_survey").output_path("classed_households")), "hid")
    rows = [(r.hid, (r.blockgroup_id // 10**7, r.size_class, r.worker_class, r.income_class)) for r in flagged.collect()]
    there = [{own[k] for hid, own in rows if hid in weights} for k in range(4)]
    counts, sums, factors = Counter(), defaultdict(float), defaultdict(set)
    for hid, own in rows:
        if all(c in t for c, t in zip(own, there, strict=True)):
            counts.update(enumerate(own))
        if hid in weights:
            factors[own].add(weights[hid])
            for key in enumerate(own):
                sums[key] += weights[hid]
    assert weights and min(weights.values()) > 0 and all(len(w) == 1 for w in factors.values())
    assert dict(sums) == pytest.approx(dict(counts), rel=1e-4)


def test_counts_that_no_weights_meet(spark):
    people = spark.createDataFrame([(1, 1), (1, 2), (2, 2)] * 3, "a int, b int")
    sample = spark.createDataFrame([(1, 1), (2, 2)], "a int, b int")
    with pytest.raises(ValueError, match="no weights"):
        weights_by_class(people, sample, ("a", "b"), max_rounds=50)
    assert weights_by_class(people, sample.limit(0), ("a", "b")).isEmpty()


def test_rounded_tables_stay_near_in_all_sums():
    chosen = np.random.default_rng(0)
    for _ in range(300):
        counts, shares = chosen.integers(1, 40, chosen.integers(1, 5)), chosen.choice([0.1, 0.25, 0.3, 0.4137, 0.5863], chosen.integers(1, 7))
        found, exact = rounded_table(counts, shares), np.outer(counts, shares / shares.sum())
        assert (found.sum(axis=1) == counts).all() and np.abs(found - exact).max() < 1 and np.abs(found.sum(axis=0) - exact.sum(axis=0)).max() < 1


def test_households_are_placed_whole(spark):
    chosen = np.random.default_rng(3)
    rows = [(i, int(chosen.integers(1, 5)), int(chosen.integers(0, 6))) for i in range(900)]
    people = spark.createDataFrame(rows, "hid long, block_id long, vehicles long")
    split = spark.createDataFrame([(1, 10, 0.2), (1, 11, 0.3), (1, 12, 0.4), (2, 10, 1.0), (2, 13, 0.0), (3, 10, None)], "block_id long, taz long, area_fct double")
    found = spark_rows(place_in_zones(people, split))
    assert sorted(found) == sorted(spark_rows(place_in_zones(people.orderBy(F.desc("hid")).repartition(7), split)))
    assert sorted(r[:3] for r in found) == sorted(r for r in rows if r[1] != 4)
    assert {(b, z) for _, b, _, z in found if b > 1} == {(2, 10), (3, None)}
    for least in (range(6), [0], [1], [2], [3, 4, 5]):
        own = Counter(z for _, b, v, z in found if b == 1 and v in least)
        assert all(abs(own[z] - own.total() * share / 0.9) < 1 + 1e-9 for z, share in ((10, 0.2), (11, 0.3), (12, 0.4)))


def test_placed_households_have_their_own_values(spark):
    root = tables_dir("odd")
    found = households.place_households(spark, root)
    cleaned = features.clean_households(spark, root)
    assert found.select("hid").distinct().count() == found.count() > 0
    assert found.select("hid", "persons", "workers", "hh_inc").exceptAll(cleaned.select("hid", "persons", "workers", "hh_inc")).isEmpty()
    zones = spark.read.parquet(f"{root}/block_taz_split.parquet").where("area_fct > 0").select("block_id", "taz")
    assert found.join(cleaned.select("hid", "block_id"), "hid").join(zones, ["block_id", "taz"], "left_anti").where("taz is not null").isEmpty()


def test_access_equity_equals_all_pairs(spark):
    root = tables_dir("sf0.001")
    found = {(r.mode, r.household_group): r for r in households.job_access_equity(spark, root).collect()}
    rows = model.score_household_vehicles(spark, root).where("block_id != 0").toPandas()
    assert len(found) == 18
    for (mode, group), r in found.items():
        own = np.sort(rows[rows[group] == 1 if group != "all" else rows.hid == rows.hid][{"auto": "pctemp30a", "transit": "pctemp30t"}[mode]].to_numpy())
        assert r.households == len(own)
        if len(own):
            gini = np.abs(own[:, None] - own).mean() / own.mean() / 2 if own.mean() else None
            assert (r.mean_access, r.median_access, r.gini) == (pytest.approx(own.mean()), own[(len(own) - 1) // 2], gini if gini is None else pytest.approx(gini, abs=1e-12))
        else:
            assert r.mean_access is r.median_access is r.gini is None

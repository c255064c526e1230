"""The worked example: both accessibility directions, both zone choices and the placeholder row."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from motorshed.operators import summary as su
from motorshed.plans import features, model
from motorshed.plans.context import JobContext

import worked_example


@pytest.fixture(scope="module")
def example(spark):
    return worked_example.write_tables(spark, tempfile.mkdtemp(prefix="worked-example-", dir="/tmp"))


def _by_key(df, key="taz"):
    return {r[key]: r for r in df.collect()}


def _shares(rows):
    return [v for z in (10, 20, 30) for v in rows[z][1:]]


def test_inbound_accessibility(spark, example):
    rows = _by_key(features.employment_accessibility(spark, example))
    assert _shares(rows) == pytest.approx([0.1, 1.0, 0.0, 0.1, 0.1, 0.7, 0.9, 0.9, 0.3])


def test_outbound_accessibility(spark, example):
    rows = _by_key(features.employment_accessibility_outbound(spark, example))
    assert _shares(rows) == pytest.approx([0.4, 0.4, 0.3, 0.6, 0.7, 0.6, 0.6, 0.7, 0.3])


def test_accessibility_from_built_skims_equals_the_matrices(spark, example):
    # The example's AM and PM auto times are equal, so the composite is the
    # matrix itself; the transit total halves AM plus PM in-vehicle times.
    rows = _by_key(features.accessibility_from_built_skims(spark, example))
    assert _shares(rows) == pytest.approx([0.1, 1.0, 0.0, 0.1, 0.1, 0.7, 0.9, 0.9, 0.3])


def test_population_density_and_balance(spark, example):
    pop = _by_key(features.zone_household_population(spark, example))
    assert {z: r.hh_pop for z, r in pop.items()} == pytest.approx({10: 1.5, 20: 15.5})
    act = _by_key(features.zone_activity_density(spark, example))
    assert set(act) == {10, 20}
    assert act[10].actden == pytest.approx(0.1015)
    assert act[20].actden == pytest.approx(65.1)
    assert act[10].jobpop == pytest.approx(0.005982054, abs=1e-9)
    assert act[20].jobpop == pytest.approx(0.033431662, abs=1e-9)


def test_intersections(spark, example):
    rows = _by_key(features.blockgroup_intersection_density(spark, example), "blockgroup_id")
    assert {k: (r.intden, r.pct4way) for k, r in rows.items()} == {1: (15.0, 8.0), 2: (150.0, 80.0)}


def test_scores_and_placeholder(spark, example):
    rows = _by_key(model.score_household_vehicles(spark, example), "hid")
    assert 5 not in rows  # its block has no zone
    expected = {
        1: (10, 0.945449045, 3),
        2: (10, 0.448089045, 2),
        3: (20, -0.917162, 0),
        4: (20, 0.077138, 1),
        6: (20, -0.641962, 1),
        0: (30, -0.091755, 1),
    }
    assert set(rows) == set(expected)
    for hid, (taz, log_veh, vehicles) in expected.items():
        assert rows[hid].taz == taz
        assert rows[hid].log_veh == pytest.approx(log_veh, abs=1e-9)
        assert rows[hid].vehicles == vehicles
    assert rows[0].block_id == 0


def test_zone_totals_household_zone(spark, example):
    rows = _by_key(model.apply_vehicle_model(spark, example))
    veh = {z: tuple(r[c] for c in ("hh_veh0", "hh_veh1", "hh_veh2", "hh_veh3p")) for z, r in rows.items()}
    assert veh == {10: (0.0, 0.0, 1.0, 1.0), 20: (1.0, 2.0, 0.0, 0.0)}


def test_zone_totals_crosswalk_zone(spark, example):
    rows = _by_key(model.zone_vehicle_totals_crosswalk_zone(spark, example))
    veh = {z: tuple(r[c] for c in ("hh_veh0", "hh_veh1", "hh_veh2", "hh_veh3p")) for z, r in rows.items()}
    # Half a two-vehicle and half a three-vehicle household in each zone round to 0.
    assert veh == {10: (0.0, 0.0, 0.0, 0.0), 20: (1.0, 2.0, 0.0, 0.0)}


def test_placeholders_can_carry_zone_features(spark, example):
    ctx = JobContext(spark, example, "placeholder_features")
    t = ctx.tables
    access, activity = features.accessibility_table(t), features.activity_table(t)
    intersections = features.intersections_table(t)
    from motorshed.operators.households import assemble_inputs, household_heads

    plain = assemble_inputs(household_heads(t.synth_persons), t.block_taz_whole, intersections, access, activity)
    carried = assemble_inputs(
        household_heads(t.synth_persons), t.block_taz_whole, intersections, access, activity,
        placeholder_zone_features=True,
    )
    assert plain.columns == carried.columns
    assert sorted(map(tuple, plain.fillna(-1).collect())) == sorted(map(tuple, carried.fillna(-1).collect()))
    assert carried.where(F.col("hid").isNull()).select("taz").collect()[0].taz == 30


def test_split_weights_sum_to_the_block(spark, example):
    results = model.household_vehicle_results(spark, example)
    weights = {r.hid: r.w for r in results.groupBy("hid").agg(F.sum(su.SPLIT_WEIGHT).alias("w")).collect()}
    assert weights == {1: 1.0, 2: 1.0, 3: 1.0, 4: 1.0, 6: 1.0}


def test_a_custom_scorer_feeds_the_split_and_totals(spark, example):
    from motorshed.plans.model import apply_model

    def one_vehicle_per_worker(df):
        vehicles = F.least(F.col("workers"), F.lit(3)).cast("long")
        return df.withColumn("vehicles", vehicles).withColumns(
            {f"hh_veh{k}": (vehicles == k).cast("int") for k in ("0", "1", "2")} | {"hh_veh3p": (vehicles >= 3).cast("int")}
        )

    ctx = JobContext(spark, example, "custom_scorer")
    inputs = features.write_features(ctx).model_input
    rows = _by_key(apply_model(ctx, inputs, scorer=one_vehicle_per_worker))
    # Zone 10 holds households 1 (no worker) and 2 (one worker); zone 20 holds 3, 4 and 6 (3+, 2, 3+ workers).
    assert tuple(rows[10][c] for c in ("hh_veh0", "hh_veh1", "hh_veh2", "hh_veh3p")) == (1.0, 1.0, 0.0, 0.0)
    assert tuple(rows[20][c] for c in ("hh_veh0", "hh_veh1", "hh_veh2", "hh_veh3p")) == (0.0, 0.0, 1.0, 2.0)


def test_threshold_profile_agrees_with_the_shares(spark, example):
    profile = {(r.taz, r.mode, r.minutes): r.share for r in features.accessibility_threshold_profile(spark, example).collect()}
    assert len(profile) == 3 * 2 * 60
    shares = _by_key(features.employment_accessibility(spark, example))
    for z in (10, 20, 30):
        assert profile[(z, "auto", 10)] == pytest.approx(shares[z].pctemp10a)
        assert profile[(z, "auto", 30)] == pytest.approx(shares[z].pctemp30a)
        assert profile[(z, "transit", 30)] == pytest.approx(shares[z].pctemp30t)
        auto = [profile[(z, "auto", m)] for m in range(1, 61)]
        assert auto == sorted(auto)

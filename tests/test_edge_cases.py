"""Edge cases of each step, on small tables made up for the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from motorshed.defaults import SIZE_FLAGS, VEHICLE_FLAGS
from motorshed.functions.flags import household_flags
from motorshed.functions.model import ModelSpec, ModelSpecError, linear_predictor, poisson_count, shipped_spec
from motorshed.operators import accessibility as acc
from motorshed.operators import landuse as lu
from motorshed.operators import scoring as sc
from motorshed.operators import summary as su

INDEX = [(10, 0), (20, 1)]
# Matrix rows: origin offset, times to zones 10 and 20.
CELLS = [("CongTime", 0, [5.0, None]), ("CongTime", 1, [-3.0, 0.0]), ("TotalTime", 0, [99999.0, 2.0]),
         ("TotalTime", 1, [1.0, 1.0])]


def _matrix(spark):
    rows = spark.createDataFrame(CELLS, "core string, row_offset int, cells array<double>")
    index = spark.createDataFrame(INDEX, "taz bigint, row_offset int")
    return rows, index


def _emp(spark, rows):
    return spark.createDataFrame(rows, "taz bigint, emp double")


def _shares(df):
    return {r.taz: (r.pctemp10a, r.pctemp30a, r.pctemp30t) for r in df.collect()}


def test_null_and_negative_times(spark):
    rows, index = _matrix(spark)
    out = _shares(acc.matrix_accessibility(rows, index, _emp(spark, [(10, 1.0), (20, 3.0)])))
    # Zone 10 is reached from itself (5) and from zone 20 (-3, negative counts);
    # zone 20 from nothing by auto (null and 0), and by transit from both.
    assert out[10][:2] == (1.0, 1.0)
    assert out[20][:2] == (0.0, 0.0)
    assert out[10][2] == pytest.approx(0.75)  # 99999 is not reachable
    assert out[20][2] == pytest.approx(1.0)


def test_zone_without_employment_blanks_shares(spark):
    rows, index = _matrix(spark)
    emp = _emp(spark, [(10, 1.0)])
    assert set(_shares(acc.matrix_accessibility(rows, index, emp)).values()) == {(None, None, None)}
    total = acc.regional_employment(acc.zone_employment(index, emp)).collect()[0]
    assert (total.skim_zones, total.zones_without_emp, total.total_emp) == (2, 1, None)
    counted = _shares(acc.matrix_accessibility(rows, index, emp, missing_as_zero=True))
    assert counted[10][0] == 1.0 and counted[20][2] == 1.0


def test_zero_total_employment_gives_null_shares(spark):
    rows, index = _matrix(spark)
    out = _shares(acc.matrix_accessibility(rows, index, _emp(spark, [(10, 0.0), (20, 0.0)])))
    assert set(out.values()) == {(None, None, None)}


def test_repeated_employment_zone_fails(spark):
    rows, index = _matrix(spark)
    emp = _emp(spark, [(10, 1.0), (20, 3.0), (20, 4.0)])
    with pytest.raises(PySparkException):
        acc.matrix_accessibility(rows, index, emp).collect()


def test_shares_never_fall_as_the_threshold_rises(spark):
    rows, index = _matrix(spark)
    measures = acc.threshold_measures([1, 5, 10, 100000], [1, 100000])
    df = acc.matrix_accessibility(rows, index, _emp(spark, [(10, 1.0), (20, 3.0)]), measures)
    for r in df.collect():
        auto = [r[m.name] for m in measures[:4]]
        assert auto == sorted(auto) and all(0 <= v <= 1 for v in auto)


def test_inbound_equals_outbound_on_the_transposed_skim(spark):
    rows, index = _matrix(spark)
    transposed_cells = []
    for core in ("CongTime", "TotalTime"):
        m = [c for k, _, c in sorted((k, o, c) for k, o, c in CELLS if k == core)]
        transposed_cells += [(core, j, [m[i][j] for i in range(2)]) for j in range(2)]
    transposed = spark.createDataFrame(transposed_cells, "core string, row_offset int, cells array<double>")
    emp = _emp(spark, [(10, 1.0), (20, 3.0)])
    inbound = _shares(acc.matrix_accessibility(rows, index, emp))
    outbound = _shares(acc.matrix_accessibility(transposed, index, emp, direction=acc.OUTBOUND))
    assert inbound == outbound


def _zone_inputs(spark, rows):
    return spark.createDataFrame(rows, "taz bigint, hh_pop double, gq_pop double, emp double, land_area double")


def test_zero_land_area_and_empty_zones(spark):
    df = lu.zone_activity(
        _zone_inputs(spark, [(1, 10.0, 0.0, 5.0, 0.0), (2, 0.0, 0.0, 0.0, 0.0), (3, 0.0, 0.0, 0.0, 2.0),
                             (4, None, 1.0, 1.0, 1.0)])
    ).collect()
    got = {r.taz: (r.actden, r.jobpop) for r in df}
    assert math.isinf(got[1][0]) and got[1][0] > 0
    assert got[2] == (None, 0.0)
    assert got[3] == (0.0, 0.0)
    assert got[4] == (None, None)


def test_infinite_density_predicts_no_vehicles(spark):
    df = spark.createDataFrame([(float("inf"),)], "actden double")
    spec = ModelSpec.of([("intercept", 1.0), ("actden", -0.00597)])
    out = sc.score_poisson(df, spec).collect()[0]
    assert out.log_veh == float("-inf") and out.vehicles == 0 and out.hh_veh0 == 1


def test_null_street_network_term(spark):
    sld = spark.createDataFrame(
        [(1, 25, 1.0, None, 1.0, 1.0, 1.0), (2, 33, 1.0, 1.0, 1.0, 1.0, 1.0)],
        "geoid10 bigint, sfips int, d3bao double, d3bmm3 double, d3bmm4 double, d3bpo3 double, d3bpo4 double",
    )
    rows = lu.blockgroup_intersections(sld).collect()
    assert [(r.blockgroup_id, r.intden, r.pct4way) for r in rows] == [(1, None, 2.0)]
    assert sc.fill_missing(lu.blockgroup_intersections(sld)).collect()[0].intden == 0.0


def test_income_and_size_flags(spark):
    rows = [(6, 0, -1.0), (None, None, None), (5, 3, 9999999.0), (1, 7, 35000.0), (2, -1, 0.0)]
    df = spark.createDataFrame(rows, "persons bigint, workers bigint, hh_inc double")
    out = df.select(*[c.alias(n) for n, c in household_flags(F.col("persons"), F.col("workers"), F.col("hh_inc")).items()])
    got = [r.asDict() for r in out.collect()]
    assert [g["dum_income"] for g in got] == [1, 0, 0, 0, 1]
    assert [[g[f"hhinc_cat{i}"] for i in range(1, 5)] for g in got] == [
        [0, 0, 0, 0], [0, 0, 0, 0], [0, 0, 0, 0], [0, 1, 0, 0], [1, 0, 0, 0]]
    assert got[0]["hhsize_cat5"] == 1 and got[0]["employed_cat0"] == 1
    assert sum(got[1][f] for f in SIZE_FLAGS) == 0
    assert got[3]["employed_cat3"] == 1
    assert sum(got[4][f"employed_cat{i}"] for i in range(4)) == 0


def test_nan_size_sets_no_flag(spark):
    df = spark.createDataFrame([(float("nan"),)], "persons double")
    out = df.select(*[c.alias(n) for n, c in household_flags(F.col("persons"), F.lit(1), F.lit(1.0)).items()])
    assert sum(out.collect()[0][f] for f in SIZE_FLAGS) == 0


def test_totals_round_half_to_even(spark):
    df = spark.createDataFrame(
        [(1, 0.25), (1, 0.25), (2, 0.75), (2, 0.75), (3, 1.25), (3, 1.25)], "taz bigint, hh_veh0 double"
    )
    got = {r.taz: r.hh_veh0 for r in su.totals_by(df, "taz", ["hh_veh0"]).collect()}
    assert got == {1: 0.0, 2: 2.0, 3: 2.0}


def test_field_maps(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    identity = ModelSpec.of([("k", 0.5), ("a", 1.0), ("b", 2.0)])
    assert df.select(linear_predictor(identity)).collect()[0][0] == 5.5
    mapped = ModelSpec.of([("k", 0.5), ("x", 1.0)], {"x": "b"})
    assert df.select(linear_predictor(mapped)).collect()[0][0] == 2.5
    with pytest.raises(ModelSpecError):
        ModelSpec.of([("k", 0.5), ("x", 1.0), ("y", 1.0)], {"x": "b"}).terms()
    with pytest.raises(ModelSpecError):
        sc.score_poisson(df, ModelSpec.of([("k", 0.5), ("c", 1.0)]))


def test_first_term_is_the_constant_whatever_its_name(spark):
    df = spark.createDataFrame([(1.0,)], "intercept double")
    spec = ModelSpec.of([("const", 0.25), ("intercept", 1.0)])
    assert df.select(linear_predictor(spec)).collect()[0][0] == 1.25


def test_overflowing_prediction_fails(spark):
    df = spark.createDataFrame([(1000.0,)], "log_veh double")
    with pytest.raises(PySparkException):
        df.select(poisson_count(F.col("log_veh"))).collect()


def test_term_check_lists_missing_columns(spark):
    spec = shipped_spec()
    terms = sc.model_terms(spark, spec, ["hhsize_cat1", "actden"]).collect()
    assert [t.ord for t in terms] == list(range(2, 16))
    assert {t.term for t in terms if t.present} == {"hhsize_cat1", "actden"}


def test_vehicle_flags_are_top_coded(spark):
    df = spark.createDataFrame([(float(math.log(4.2)),)], "log_veh double")
    spec = ModelSpec.of([("c", 0.0), ("log_veh", 1.0)])
    out = sc.score_poisson(df, spec).collect()[0]
    assert out.vehicles == 4 and [out[f] for f in VEHICLE_FLAGS] == [0, 0, 0, 1]


def test_apportioning_conserves_population(spark):
    heads = spark.createDataFrame([(1, 7, 3), (2, 7, 4), (3, 8, 2), (4, 9, None)], "hid bigint, block_id bigint, persons bigint")
    split = spark.createDataFrame([(7, 1, 0.25), (7, 2, 0.75), (8, 2, 1.0), (9, 3, 1.0)],
                                  "block_id bigint, taz bigint, area_fct double")
    pop = {r.taz: r.hh_pop for r in lu.zone_population(heads, split).collect()}
    assert pop == {1: 1.75, 2: 5.25 + 2.0, 3: 0.0}
    assert sum(pop.values()) == 9.0


def test_overflowing_prediction_fails_without_ansi(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        for value in (1000.0, float("nan")):
            df = spark.createDataFrame([(value,)], "log_veh double")
            with pytest.raises(PySparkException):
                df.select(poisson_count(F.col("log_veh"))).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)

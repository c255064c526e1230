"""Weighted totals to the last digit, and inputs that lack a column."""

from __future__ import annotations

import pytest

from motorshed.operators.summary import flag_totals_by, totals_by
from motorshed.sources.tables import TableSet


def test_shares_of_a_sixth_add_up_to_exactly_a_half(spark):
    rows = [(1, 0.1666666666666667), (1, 0.1666666666666667), (1, 0.1666666666666666)]
    totals = totals_by(spark.createDataFrame(rows, "taz long, hh_veh0 double"), "taz", ["hh_veh0"])
    assert [tuple(r) for r in totals.collect()] == [(1, 0.0)]


def test_a_weight_with_too_many_digits_stops_the_job(spark):
    rows = spark.createDataFrame([(1, 1.2345678901234567e-9)], "taz long, hh_veh0 double")
    with pytest.raises(Exception, match="more digits"):
        totals_by(rows, "taz", ["hh_veh0"]).collect()


def test_a_missing_input_column_is_named(spark, tmp_path):
    spark.createDataFrame([(1, 2)], "block_id long, zone long").write.parquet(str(tmp_path / "block_taz_whole.parquet"))
    with pytest.raises(ValueError, match="block_taz_whole lacks the columns taz"):
        TableSet(spark, str(tmp_path)).table("block_taz_whole")


def test_tiny_shares_count_and_shares_are_multiplied_once(spark):
    share = 0.00001 / 3
    rows = [(1, share, share)] * 300_000 + [(1, 0.0, share), (1, 0.5, 0.5), (2, None, None), (None, 0.5, 0.5)]
    results = spark.createDataFrame(rows, "taz long, hh_veh0 double, area_fct double")
    assert sorted(tuple(r) for r in flag_totals_by(results, "taz", ["hh_veh0"]).collect()) == [(1, 2.0), (2, 0.0)]
    assert sorted(tuple(r) for r in totals_by(results, "taz", ["hh_veh0"]).collect()) == [(1, 2.0), (2, 0.0)]

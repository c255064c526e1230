"""Every job against the SQL that states its result, on two table sets.

The small set holds clean data; the odd set adds nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from motorshed.plans.catalog import JOBS, result_sql

from conftest import assert_same_rows, spark_rows, tables_dir

SQL = result_sql()
CHECKED = sorted(name for name in JOBS if name in SQL)


# These are tested by what their results must satisfy.
WITHOUT_SQL = {
    "calibrate_vehicle_totals",
    "check_model_terms",
    "compare_transit_scenario",
    "distribute_commute_trips",
    "estimate_vehicle_model",
    "expand_vehicle_survey",
    "export_skim_matrices",
    "fill_skim_gaps",
    "job_access_equity",
    "place_households",
    "run_ordered_choice_model",
    "run_user_model",
    "validate_vehicle_model",
    "vehicle_model_standard_errors",
}


def test_all_other_jobs_have_sql():
    assert set(JOBS) - set(SQL) == WITHOUT_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql(spark, duck, name, folder):
    root = tables_dir(folder)
    df = JOBS[name](spark, root)
    expected = duck(root).sql(SQL[name])
    assert df.columns == expected.columns
    assert_same_rows(spark_rows(df), expected.fetchall(), df.columns)

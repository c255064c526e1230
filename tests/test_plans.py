"""Plan properties: no Python in the hot path, one skim scan, partition-independent and broadcast-free results."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from motorshed.operators import accessibility as acc
from motorshed.operators.households import clean_households
from motorshed.operators.joins import broadcast_limit
from motorshed.plans import features, model
from motorshed.plans.catalog import JOBS, result_sql
from motorshed.plans.context import JobContext

from conftest import assert_same_rows, spark_rows, tables_dir


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scoring_plan_has_no_python(spark):
    plan = _plan(model.score_household_vehicles(spark, tables_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_persons_are_shuffled_once_to_clean_their_households(spark):
    persons = spark.createDataFrame([(7, 1, 2, 10, 100, 2, 1, 5.0), (7, 1, 2, 10, 100, 2, 1, 5.0), (7, 2, 1, 11, 101, 2, 0, 6.0)], "hid long, person_id long, person_num long, blockgroup_id long, block_id long, persons long, workers long, hh_inc double")
    cleaned = clean_households(persons)
    assert cleaned._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in cleaned.collect()] == [(7, 1, 11, 101, 2, 0, 6.0, 2, None)]


def test_one_matrix_scan_for_any_number_of_thresholds(spark):
    t = JobContext(spark, tables_dir("sf0.01"), "plan_check").tables
    measures = acc.threshold_measures([5, 10, 15, 20, 30, 45, 60], [15, 30, 45, 60])
    df = features.accessibility_table(t, measures)
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "skim_matrix_rows.parquet" in line and "Location" in line]
    assert len(scans) == 1


def test_person_scan_reads_only_needed_columns_and_pushes_the_head_filter(spark):
    plan = _plan(features.household_heads(spark, tables_dir("sf0.01")))
    assert "EqualTo(person_num,1)" in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "person_num" in line][0]
    assert "exported_at" not in read and "age" not in read


def test_totals_do_not_depend_on_partitioning(spark):
    root = tables_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = sorted(spark_rows(model.zone_vehicle_totals_crosswalk_zone(spark, root)))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = sorted(spark_rows(model.zone_vehicle_totals_crosswalk_zone(spark, root)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == seventeen


@pytest.mark.parametrize(
    "name", ["generate_model_inputs", "household_vehicle_results", "unscored_households", "build_auto_skim"]
)
def test_jobs_without_broadcasts_match(spark, duck, name):
    root = tables_dir("odd")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        with broadcast_limit(None):
            df = JOBS[name](spark, root)
            assert "BroadcastHashJoin" not in _plan(df)
            rows = spark_rows(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert_same_rows(rows, duck(root).sql(result_sql()[name]).fetchall(), df.columns)


def test_hot_block_is_summed_before_the_crosswalk_join(spark):
    plan = _plan(features.zone_household_population(spark, tables_dir("sf0.01")))
    # Heads are aggregated by block (partial and final) before the join with the crosswalk.
    details = plan.split("\n\n")
    by_block = [d for d in details if "HashAggregate" in d.splitlines()[0] and "Keys [1]: [block_id" in d]
    assert len(by_block) == 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_the_plain_join(spark, how):
    from pyspark.sql import functions as F

    from motorshed.operators.joins import salted_join

    # Made-up rows: key 1 holds most of the fact rows, key 9 has no dimension row.
    fact = spark.range(3000).select(
        F.when(F.col("id") % 10 < 7, 1).when(F.col("id") % 10 < 9, 2).otherwise(9).cast("bigint").alias("k"),
        (F.col("id") % 50).alias("v"),
    ).unionByName(spark.createDataFrame([(None, 1), (1, 1)], "k bigint, v bigint"))
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k bigint, d string")
    plain = sorted(map(tuple, fact.join(dim, ["k"], how).collect()), key=str)
    salted = sorted(map(tuple, salted_join(fact, dim, ["k"], how, 8).collect()), key=str)
    assert plain == salted


def test_unbroadcast_household_joins_are_salted(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        with broadcast_limit(None):
            plan = _plan(features.household_zone_assignment(spark, tables_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "xxhash64" in plan and "explode" in plan and "BroadcastHashJoin" not in plan

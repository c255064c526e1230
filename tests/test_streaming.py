"""Streaming jobs: files arriving in two waves, with a stop and restart in between."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from motorshed.plans.catalog import result_sql
from motorshed.plans.model import apply_vehicle_model, score_household_vehicles
from motorshed.streaming.households import stream_household_scoring, stream_zone_vehicle_totals

from conftest import assert_same_rows, spark_rows, tables_dir

SQL = result_sql()


def _split_persons(spark, root: str) -> tuple[str, list[str]]:
    """Copy the person table into three files by household id, to be delivered in waves."""
    persons = spark.read.parquet(f"{root}/synth_persons.parquet")
    staging = tempfile.mkdtemp(prefix="persons-staging-", dir="/tmp")
    parts = []
    for i in range(3):
        path = f"{staging}/part{i}"
        persons.where(F.pmod(F.col("hid"), F.lit(3)) == i).coalesce(1).write.parquet(path)
        parts.append(path)
    return tempfile.mkdtemp(prefix="persons-arriving-", dir="/tmp"), parts


def _deliver(spark, part: str, inbox: str) -> None:
    spark.read.parquet(part).coalesce(1).write.mode("append").parquet(inbox)


def test_household_scores_survive_a_restart(spark, duck):
    root = tables_dir("sf0.01")
    inbox, parts = _split_persons(spark, root)
    _deliver(spark, parts[0], inbox)
    first = stream_household_scoring(spark, root, inbox).count()
    assert 0 < first
    _deliver(spark, parts[1], inbox)
    _deliver(spark, parts[2], inbox)
    # One file per micro-batch: the two new files arrive in two batches.
    again = stream_household_scoring(spark, root, inbox, max_files_per_trigger=1)
    expected = duck(root).sql(SQL["stream_household_scoring"]).fetchall()
    assert_same_rows(spark_rows(again), expected)
    # A run with nothing new leaves the table as it is.
    assert stream_household_scoring(spark, root, inbox).count() == len(expected)


def test_zone_totals_survive_a_restart(spark, duck):
    root = tables_dir("sf0.01")
    inbox, parts = _split_persons(spark, root)
    _deliver(spark, parts[0], inbox)
    partial = stream_zone_vehicle_totals(spark, root, inbox)
    assert partial.count() > 0
    _deliver(spark, parts[1], inbox)
    stream_zone_vehicle_totals(spark, root, inbox)
    _deliver(spark, parts[2], inbox)
    final = stream_zone_vehicle_totals(spark, root, inbox)
    expected = duck(root).sql(SQL["apply_vehicle_model"]).fetchall()
    assert_same_rows(spark_rows(final), expected)


def test_stream_scores_on_odd_rows(spark, duck):
    root = tables_dir("odd")
    got = stream_household_scoring(spark, root)
    expected = duck(root).sql(SQL["stream_household_scoring"]).fetchall()
    assert_same_rows(spark_rows(got), expected, got.columns)
    totals = stream_zone_vehicle_totals(spark, root)
    assert_same_rows(spark_rows(totals), duck(root).sql(SQL["apply_vehicle_model"]).fetchall(), totals.columns)


def test_a_replaced_person_table_is_scored_anew(spark, tmp_path):
    root = tables_dir("sf0.001")
    for path in Path(root).glob("*.parquet"):
        (tmp_path / path.name).symlink_to(path)
    persons = spark.read.parquet(f"{root}/synth_persons.parquet")
    (tmp_path / "synth_persons.parquet").unlink()
    for share in (2, 3):
        persons.where(F.pmod("hid", F.lit(share)) == 0).write.mode("overwrite").parquet(str(tmp_path / "synth_persons.parquet"))
        scored = score_household_vehicles(spark, str(tmp_path)).where("block_id != 0")
        assert stream_household_scoring(spark, str(tmp_path)).count() == scored.count() > 0
        assert_same_rows(spark_rows(stream_zone_vehicle_totals(spark, str(tmp_path))), spark_rows(apply_vehicle_model(spark, str(tmp_path))))

"""Readers and writers round-trip through fresh folders."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from motorshed.sources.files import read_csv, read_csv_columns, read_csv_positional
from motorshed.sources.sinks import run_folder, shared_root, write_csv, write_skim, write_table
from motorshed.sources.tables import TableSet, employment_by_zone

from conftest import tables_dir


def _folder() -> str:
    return tempfile.mkdtemp(prefix="sources-", dir="/tmp")


def test_csv_round_trip_keeps_infinities(spark):
    df = spark.createDataFrame([(1, 2.5), (2, float("inf")), (3, None)], "taz bigint, actden double")
    path = f"{_folder()}/activity"
    write_csv(df, path)
    back = read_csv(spark, path, "taz bigint, actden double")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == [(1, 2.5), (2, float("inf")), (3, None)]
    with pytest.raises(Exception):
        write_csv(df, path)
    write_csv(df.where("taz = 1"), path, mode="overwrite")
    assert read_csv(spark, path).count() == 1


def test_csv_columns_by_name_and_position(spark):
    df = spark.createDataFrame([(7, 100.0, 3.0), (8, 50.0, 1.0)], "ID bigint, Tot_Emp double, Srv_Emp double")
    path = f"{_folder()}/emp"
    write_csv(df, path)
    named = read_csv_columns(spark, path, ["ID", "Srv_Emp"], where=F.col("ID") == 8)
    assert [tuple(r) for r in named.collect()] == [(8, 1.0)]
    positional = read_csv_positional(spark, path, ["taz", "emp"], ["bigint", "double"])
    assert positional.columns == ["taz", "emp"]
    assert sorted(map(tuple, positional.collect())) == [(7, 100.0), (8, 50.0)]


def test_parquet_table_and_skim_round_trip(spark):
    od = spark.createDataFrame([(1, 2, 3.0, None, 1.5)], "orig bigint, dest bigint, am double, pm double, t double")
    folder = _folder()
    assert write_skim(od, f"{folder}/skim").collect() == od.collect()
    assert write_table(od.limit(0), f"{folder}/skim", mode="overwrite").count() == 0


def test_employment_is_bound_by_position(spark):
    t = TableSet(spark, tables_dir("sf0.01"))
    emp = employment_by_zone(t.taz_employment)
    assert emp.columns == ["taz", "emp"]
    first_two = t.taz_employment.columns[:2]
    assert emp.count() == t.taz_employment.select(*first_two).count()


def test_run_folders_are_stable_and_distinct(spark):
    root = shared_root(spark)
    a = run_folder(spark, "job", "/data/a")
    assert a == run_folder(spark, "job", "/data/a/") and a.startswith(root)
    assert a != run_folder(spark, "job", "/data/b") != run_folder(spark, "other", "/data/a")

"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from motorshed.__main__ import main
from motorshed.plans.catalog import JOBS

from conftest import tables_dir


def test_list_names_every_job(spark, capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_run_writes_the_result(spark):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/zones"
    assert main(["select_region_zones", tables_dir("sf0.001"), "--out", out, "--format", "csv"]) == 0
    written = spark.read.option("header", True).csv(out)
    assert written.columns == ["taz", "rpa"]
    assert written.count() == JOBS["select_region_zones"](spark, tables_dir("sf0.001")).count()

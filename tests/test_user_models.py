"""Runs with the user's own model, inputs and scenarios, checked by what their results must satisfy."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows, tables_dir
from motorshed.defaults import SHIPPED_COEFFICIENTS
from motorshed.functions.model import linear_predictor
from motorshed.operators import households as hh
from motorshed.plans import estimation, features, model, skims
from motorshed.plans.context import JobContext
from motorshed.sources.tables import TableSet

USER_TABLES = (
    "taz_zones", "auto_skim", "transit_skim", "synth_persons", "block_taz_whole", "block_taz_split", "smart_location",
    "taz_employment", "taz_group_quarters", "taz_land_area", "zone_skim_index",
)


@pytest.fixture(scope="module")
def root():
    return tables_dir("sf0.001")


def test_csv_inputs_give_the_same_totals(spark, root, tmp_path):
    for name in USER_TABLES:
        duckdb.sql(f"COPY (FROM '{root}/{name}.parquet') TO '{tmp_path}/{name}.csv' (HEADER)")
    expected = spark_rows(model.run_user_model(spark, root))
    found = spark_rows(model.run_user_model(spark, str(tmp_path)))
    assert len(expected) > 1 and found == expected
    assert [r[0] for r in found] == sorted(r[0] for r in found)


def test_csv_without_a_column_stops_the_job(spark, tmp_path):
    (tmp_path / "block_taz_whole.csv").write_text("block_id\n1\n")
    with pytest.raises(ValueError, match="lacks the columns taz"):
        TableSet(spark, str(tmp_path)).block_taz_whole


def test_households_are_settled_and_marked(spark):
    rows = [(1, 10, 1, 3), (1, 10, 1, 3), (1, 11, 2, 9), (2, 21, 3, 5), (2, 20, 2, 4), (3, 31, 1, 7), (3, 30, 1, None)]
    persons = spark.createDataFrame(rows, "hid long, person_id long, person_num long, persons long")
    persons = persons.selectExpr("*", "1L AS blockgroup_id", "2L AS block_id", "0L AS workers", "1.5D AS hh_inc")
    found = hh.clean_households(persons).select("hid", "person_num", "persons", "members", "issue")
    assert_same_rows(spark_rows(found), [(1, 1, 3, 2, None), (2, 1, 4, 2, "no_head"), (3, 1, None, 2, "several_heads")])


def test_a_run_reads_cleaned_households(spark, root):
    features.clean_households(spark, root)
    path = JobContext(spark, root, "clean_households").output_path("households")
    totals = model.apply_vehicle_model(spark, root, model.Settings(households=path))
    assert totals.count() == model.apply_vehicle_model(spark, root).count()


def test_exported_matrices_give_the_accessibility_of_the_built_skims(spark, root):
    rows = skims.export_skim_matrices(spark, root)
    zones = skims.select_region_zones(spark, root).count()
    assert rows.count() == 2 * zones and rows.where(F.size("cells") != zones).isEmpty()
    out = JobContext(spark, root, "export_skim_matrices")
    exported = {name: out.output_path(name) for name in ("skim_matrix_rows", "zone_skim_index")}
    found = features.accessibility_table(TableSet(spark, root, exported))
    assert_same_rows(spark_rows(found), spark_rows(features.accessibility_from_built_skims(spark, root)))


def test_faster_transit_reaches_more_jobs_and_needs_fewer_vehicles(spark, root):
    found = model.compare_transit_scenario(spark, root)
    scored = model.score_user_spec(spark, root).where("block_id != 0").groupBy("taz")
    base = scored.agg(F.count("*"), F.sum(F.exp("log_veh")))
    assert_same_rows(spark_rows(found.select("taz", "households", "base_vehicles")), spark_rows(base))
    assert found.where("scenario_pctemp30t < base_pctemp30t or scenario_vehicles > base_vehicles + 1e-9").isEmpty()


def test_estimated_model_meets_the_conditions_of_greatest_likelihood(spark):
    root = tables_dir("sf0.01")
    spec = estimation.read_spec(estimation.estimate_vehicle_model(spark, root))
    assert [name for name, _ in spec.coefficients] == [name for name, _ in SHIPPED_COEFFICIENTS]
    surveyed = spark.read.parquet(JobContext(spark, root, "estimate_vehicle_model").output_path("surveyed_households"))
    missed = F.col("observed") - F.exp(linear_predictor(spec))
    sums = surveyed.where("holdout = 0").agg(F.sum(missed), *[F.sum(missed * F.col(t)) / F.sum(F.abs(t)) for t in estimation.TERMS])
    assert all(x is None or abs(x) < 1e-3 for x in sums.first())


def test_validation_judges_both_models_on_the_same_rows(spark):
    shipped, estimated = estimation.validate_vehicle_model(spark, tables_dir("sf0.01")).orderBy(F.desc("model")).collect()
    assert (shipped.model, estimated.model) == ("shipped", "estimated")
    assert shipped.households == estimated.households > 0 and shipped.mean_observed == estimated.mean_observed
    assert estimated.mean_abs_error < shipped.mean_abs_error

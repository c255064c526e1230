"""Every job returns its columns in order, with their types, whatever the data."""

from __future__ import annotations

import pytest

from motorshed.plans.catalog import JOBS

from conftest import tables_dir

EXPECTED = {
    "calibrate_vehicle_totals": "taz bigint, surveyed bigint, factor double, vehicles double",
    "distribute_commute_trips": "orig bigint, dest bigint, commuters double",
    "expand_vehicle_survey": "hid bigint, vehicles int, weight double",
    "fill_skim_gaps": (
        "orig bigint, dest bigint, am_cong_time double, pm_cong_time double, cong_time double, "
        "am_filled boolean, pm_filled boolean"
    ),
    "job_access_equity": (
        "mode string, household_group string, households bigint, mean_access double, "
        "median_access double, gini double"
    ),
    "place_households": "hid bigint, persons bigint, workers bigint, hh_inc double, vehicles bigint, taz bigint",
    "run_ordered_choice_model": "taz bigint, hh_veh0 double, hh_veh1 double, hh_veh2 double, hh_veh3p double",
    "vehicle_model_standard_errors": "ord int, term string, coefficient double, std_error double, z_value double",
    "accessibility_from_built_skims": "taz bigint, pctemp10a double, pctemp30a double, pctemp30t double",
    "apply_vehicle_model": (
        "taz bigint, hhsize_cat1 double, hhsize_cat2 double, hhsize_cat3 double, hhsize_cat4 "
        "double, hhsize_cat5 double, employed_cat0 double, employed_cat1 double, employed_cat2 "
        "double, employed_cat3 double, hhinc_cat1 double, hhinc_cat2 double, hhinc_cat3 double, "
        "hhinc_cat4 double, hh_veh0 double, hh_veh1 double, hh_veh2 double, hh_veh3p double"
    ),
    "apportion_households": (
        "hid bigint, block_id bigint, taz bigint, area_fct double, persons bigint, hh_pop double"
    ),
    "blockgroup_intersection_density": "blockgroup_id bigint, intden double, pct4way double",
    "build_auto_skim": "orig bigint, dest bigint, am_cong_time double, pm_cong_time double, cong_time double",
    "build_auto_skim_propagate_missing": (
        "orig bigint, dest bigint, am_cong_time double, pm_cong_time double, cong_time double"
    ),
    "build_transit_skim": (
        "orig bigint, dest bigint, am_ivtt double, am_ovtt double, pm_ivtt double, pm_ovtt double, "
        "total_time double"
    ),
    "check_model_terms": "ord int, term string, column_name string, coefficient double, present boolean",
    "employment_accessibility": "taz bigint, pctemp10a double, pctemp30a double, pctemp30t double",
    "employment_accessibility_custom_thresholds": (
        "taz bigint, pctemp15a double, pctemp20a double, pctemp45a double, pctemp45t double, "
        "pctemp60t double"
    ),
    "employment_accessibility_missing_as_zero": (
        "taz bigint, pctemp10a double, pctemp30a double, pctemp30t double"
    ),
    "employment_accessibility_outbound": "taz bigint, pctemp10a double, pctemp30a double, pctemp30t double",
    "export_skims": "mode string, orig bigint, dest bigint, time double",
    "generate_model_inputs": (
        "hid bigint, blockgroup_id bigint, block_id bigint, persons bigint, workers bigint, hh_inc "
        "double, taz bigint, hhsize_cat1 int, hhsize_cat2 int, hhsize_cat3 int, hhsize_cat4 int, "
        "hhsize_cat5 int, employed_cat0 int, employed_cat1 int, employed_cat2 int, employed_cat3 "
        "int, dum_income int, hhinc_cat1 int, hhinc_cat2 int, hhinc_cat3 int, hhinc_cat4 int, "
        "intden double, pct4way double, pctemp10a double, pctemp30a double, pctemp30t double, "
        "actden double, jobpop double"
    ),
    "household_flags": (
        "hid bigint, hhsize_cat1 int, hhsize_cat2 int, hhsize_cat3 int, hhsize_cat4 int, "
        "hhsize_cat5 int, employed_cat0 int, employed_cat1 int, employed_cat2 int, employed_cat3 "
        "int, dum_income int, hhinc_cat1 int, hhinc_cat2 int, hhinc_cat3 int, hhinc_cat4 int"
    ),
    "household_heads": (
        "hid bigint, blockgroup_id bigint, block_id bigint, persons bigint, workers bigint, hh_inc "
        "double"
    ),
    "household_only_vehicle_totals": (
        "taz bigint, hh_veh0 double, hh_veh1 double, hh_veh2 double, hh_veh3p double"
    ),
    "household_vehicle_results": (
        "hid bigint, blockgroup_id bigint, block_id bigint, persons bigint, workers bigint, hh_inc "
        "double, taz bigint, hhsize_cat1 double, hhsize_cat2 double, hhsize_cat3 double, "
        "hhsize_cat4 double, hhsize_cat5 double, employed_cat0 double, employed_cat1 double, "
        "employed_cat2 double, employed_cat3 double, dum_income int, hhinc_cat1 double, hhinc_cat2 "
        "double, hhinc_cat3 double, hhinc_cat4 double, intden double, pct4way double, pctemp10a "
        "double, pctemp30a double, pctemp30t double, actden double, jobpop double, log_veh double, "
        "vehicles bigint, hh_veh0 double, hh_veh1 double, hh_veh2 double, hh_veh3p double, area_fct "
        "double"
    ),
    "household_zone_assignment": "hid bigint, block_id bigint, taz bigint",
    "matrix_rows_to_od": "core string, orig bigint, dest bigint, time double",
    "regional_employment_total": "skim_zones bigint, zones_without_emp bigint, total_emp double",
    "regional_vehicle_distribution": "vehicle_class string, households bigint, share double",
    "run_all_steps": (
        "taz bigint, hhsize_cat1 double, hhsize_cat2 double, hhsize_cat3 double, hhsize_cat4 "
        "double, hhsize_cat5 double, employed_cat0 double, employed_cat1 double, employed_cat2 "
        "double, employed_cat3 double, hhinc_cat1 double, hhinc_cat2 double, hhinc_cat3 double, "
        "hhinc_cat4 double, hh_veh0 double, hh_veh1 double, hh_veh2 double, hh_veh3p double"
    ),
    "score_household_vehicles": (
        "hid bigint, blockgroup_id bigint, block_id bigint, persons bigint, workers bigint, hh_inc "
        "double, taz bigint, hhsize_cat1 int, hhsize_cat2 int, hhsize_cat3 int, hhsize_cat4 int, "
        "hhsize_cat5 int, employed_cat0 int, employed_cat1 int, employed_cat2 int, employed_cat3 "
        "int, dum_income int, hhinc_cat1 int, hhinc_cat2 int, hhinc_cat3 int, hhinc_cat4 int, "
        "intden double, pct4way double, pctemp10a double, pctemp30a double, pctemp30t double, "
        "actden double, jobpop double, log_veh double, vehicles bigint, hh_veh0 int, hh_veh1 int, "
        "hh_veh2 int, hh_veh3p int"
    ),
    "score_user_spec": (
        "hid bigint, block_id bigint, taz bigint, log_veh double, vehicles bigint, hh_veh0 int, "
        "hh_veh1 int, hh_veh2 int, hh_veh3p int"
    ),
    "select_region_zones": "taz bigint, rpa string",
    "skim_pair_coverage": "mode string, coverage string, pairs bigint",
    "stream_household_scoring": (
        "hid bigint, block_id bigint, taz bigint, log_veh double, vehicles bigint, hh_veh0 int, "
        "hh_veh1 int, hh_veh2 int, hh_veh3p int"
    ),
    "stream_zone_vehicle_totals": (
        "taz bigint, hhsize_cat1 double, hhsize_cat2 double, hhsize_cat3 double, hhsize_cat4 "
        "double, hhsize_cat5 double, employed_cat0 double, employed_cat1 double, employed_cat2 "
        "double, employed_cat3 double, hhinc_cat1 double, hhinc_cat2 double, hhinc_cat3 double, "
        "hhinc_cat4 double, hh_veh0 double, hh_veh1 double, hh_veh2 double, hh_veh3p double"
    ),
    "subset_auto_skim_to_region": "orig bigint, dest bigint, period string, cong_time double",
    "unscored_households": "hid bigint, block_id bigint, reason string",
    "vehicle_totals_by_blockgroup": (
        "blockgroup_id bigint, hhsize_cat1 double, hhsize_cat2 double, hhsize_cat3 double, "
        "hhsize_cat4 double, hhsize_cat5 double, employed_cat0 double, employed_cat1 double, "
        "employed_cat2 double, employed_cat3 double, hhinc_cat1 double, hhinc_cat2 double, "
        "hhinc_cat3 double, hhinc_cat4 double, hh_veh0 double, hh_veh1 double, hh_veh2 double, "
        "hh_veh3p double"
    ),
    "zone_activity_density": "taz bigint, actden double, jobpop double",
    "zone_employment": "taz bigint, emp double",
    "zone_household_population": "taz bigint, hh_pop double",
    "zone_land_use_inputs": "taz bigint, hh_pop double, gq_pop double, emp double, land_area double",
    "zone_model_features": (
        "taz bigint, pctemp10a double, pctemp30a double, pctemp30t double, actden double, jobpop "
        "double"
    ),
    "zone_vehicle_totals_crosswalk_zone": (
        "taz bigint, hhsize_cat1 double, hhsize_cat2 double, hhsize_cat3 double, hhsize_cat4 "
        "double, hhsize_cat5 double, employed_cat0 double, employed_cat1 double, employed_cat2 "
        "double, employed_cat3 double, hhinc_cat1 double, hhinc_cat2 double, hhinc_cat3 double, "
        "hhinc_cat4 double, hh_veh0 double, hh_veh1 double, hh_veh2 double, hh_veh3p double"
    ),
    "vehicle_totals_by_county": (
        "county_fips int, hhsize_cat1 double, hhsize_cat2 double, hhsize_cat3 double, hhsize_cat4 double, "
        "hhsize_cat5 double, employed_cat0 double, employed_cat1 double, employed_cat2 double, employed_cat3 double, "
        "hhinc_cat1 double, hhinc_cat2 double, hhinc_cat3 double, hhinc_cat4 double, hh_veh0 double, hh_veh1 double, "
        "hh_veh2 double, hh_veh3p double"
    ),
    "accessibility_threshold_profile": "taz bigint, mode string, minutes int, share double",
    "block_split_share_audit": "block_id bigint, pieces bigint, share_sum double, missing_shares bigint",
    "zone_vehicle_ownership_rates": (
        "taz bigint, households double, vehicles double, vehicles_per_household double, "
        "zero_vehicle_share double"
    ),
    "clean_households": (
        "hid bigint, person_num bigint, blockgroup_id bigint, block_id bigint, persons bigint, workers bigint, "
        "hh_inc double, members bigint, issue string"
    ),
    "compare_transit_scenario": (
        "taz bigint, households bigint, base_pctemp30t double, scenario_pctemp30t double, base_vehicles double, "
        "scenario_vehicles double"
    ),
    "estimate_vehicle_model": "ord int, term string, coefficient double",
    "expected_vehicle_totals": (
        "taz bigint, vehicles double, hh_veh0 double, hh_veh1 double, hh_veh2 double, hh_veh3p double"
    ),
    "export_skim_matrices": "core string, row_offset int, taz bigint, cells array<double>",
    "run_user_model": (
        "taz bigint, hh_veh0 double, hh_veh1 double, hh_veh2 double, hh_veh3 double, hh_veh4p double"
    ),
    "validate_vehicle_model": (
        "model string, households bigint, mean_observed double, mean_expected double, mean_abs_error double, "
        "class_accuracy double"
    ),
    "zone_household_crosstab": (
        "taz bigint, size_class string, worker_class string, income_class string, vehicle_class string, "
        "households double"
    ),
}


def test_every_job_has_a_schema():
    assert set(EXPECTED) == set(JOBS)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_schema(spark, name):
    df = JOBS[name](spark, tables_dir("sf0.001"))
    want = [tuple(c.strip().rsplit(" ", 1)) for c in EXPECTED[name].split(",")]
    assert df.dtypes == want

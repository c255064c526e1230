"""Every job by name, with the SQL that states its result where one exists."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from motorshed.plans import estimation, features, features_sql, households, model, model_sql, skims, skims_sql, trips
from motorshed.streaming import households as streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "select_region_zones": skims.select_region_zones,
    "subset_auto_skim_to_region": skims.subset_auto_skim_to_region,
    "build_auto_skim": skims.build_auto_skim,
    "build_auto_skim_propagate_missing": skims.build_auto_skim_propagate_missing,
    "build_transit_skim": skims.build_transit_skim,
    "export_skims": skims.export_skims,
    "matrix_rows_to_od": skims.matrix_rows_to_od,
    "skim_pair_coverage": skims.skim_pair_coverage,
    "zone_employment": features.zone_employment,
    "regional_employment_total": features.regional_employment_total,
    "employment_accessibility": features.employment_accessibility,
    "employment_accessibility_outbound": features.employment_accessibility_outbound,
    "employment_accessibility_missing_as_zero": features.employment_accessibility_missing_as_zero,
    "employment_accessibility_custom_thresholds": features.employment_accessibility_custom_thresholds,
    "accessibility_from_built_skims": features.accessibility_from_built_skims,
    "accessibility_threshold_profile": features.accessibility_threshold_profile,
    "apportion_households": features.apportion_households,
    "zone_household_population": features.zone_household_population,
    "zone_land_use_inputs": features.zone_land_use_inputs,
    "zone_activity_density": features.zone_activity_density,
    "blockgroup_intersection_density": features.blockgroup_intersection_density,
    "zone_model_features": features.zone_model_features,
    "household_heads": features.household_heads,
    "household_zone_assignment": features.household_zone_assignment,
    "household_flags": features.household_flags,
    "generate_model_inputs": features.generate_model_inputs,
    "unscored_households": features.unscored_households,
    "block_split_share_audit": features.block_split_share_audit,
    "check_model_terms": model.check_model_terms,
    "score_household_vehicles": model.score_household_vehicles,
    "score_user_spec": model.score_user_spec,
    "household_vehicle_results": model.household_vehicle_results,
    "apply_vehicle_model": model.apply_vehicle_model,
    "run_all_steps": model.run_all_steps,
    "zone_vehicle_totals_crosswalk_zone": model.zone_vehicle_totals_crosswalk_zone,
    "vehicle_totals_by_blockgroup": model.vehicle_totals_by_blockgroup,
    "household_only_vehicle_totals": model.household_only_vehicle_totals,
    "regional_vehicle_distribution": model.regional_vehicle_distribution,
    "zone_vehicle_ownership_rates": model.zone_vehicle_ownership_rates,
    "vehicle_totals_by_county": model.vehicle_totals_by_county,
    "export_skim_matrices": skims.export_skim_matrices,
    "clean_households": features.clean_households,
    "run_user_model": model.run_user_model,
    "expected_vehicle_totals": model.expected_vehicle_totals,
    "zone_household_crosstab": model.zone_household_crosstab,
    "compare_transit_scenario": model.compare_transit_scenario,
    "estimate_vehicle_model": estimation.estimate_vehicle_model,
    "validate_vehicle_model": estimation.validate_vehicle_model,
    "vehicle_model_standard_errors": estimation.vehicle_model_standard_errors,
    "run_ordered_choice_model": estimation.run_ordered_choice_model,
    "calibrate_vehicle_totals": estimation.calibrate_vehicle_totals,
    "distribute_commute_trips": trips.distribute_commute_trips,
    "fill_skim_gaps": skims.fill_skim_gaps,
    "expand_vehicle_survey": households.expand_vehicle_survey,
    "place_households": households.place_households,
    "job_access_equity": households.job_access_equity,
    "stream_household_scoring": streams.stream_household_scoring,
    "stream_zone_vehicle_totals": streams.stream_zone_vehicle_totals,
}


def result_sql() -> dict[str, str]:
    """SQL stating each job's result, keyed by job name, for jobs whose result SQL can state."""
    out = {}
    for module in (skims_sql, features_sql, model_sql):
        for name in dir(module):
            if name.endswith("_SQL"):
                out[name[: -len("_SQL")].lower()] = getattr(module, name)
    return out

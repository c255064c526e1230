"""SQL stating the results of the model application jobs (DuckDB dialect)."""

from __future__ import annotations

from motorshed.defaults import INCOME_FLAGS, SHIPPED_COEFFICIENTS, SIZE_FLAGS, TOTAL_FLAGS, VEHICLE_FLAGS, WORKER_FLAGS
from motorshed.plans.features_sql import (
    BUILT_ACCESS_CTES,
    FLAG_COLUMNS,
    MODEL_INPUT_COLUMNS,
    MODEL_INPUT_CTES,
    ZONED_CTES,
    model_input_ctes,
)
from motorshed.plans.sql import with_ctes

VEHICLE_COLUMNS = """
CASE WHEN vehicles = 0 THEN 1 ELSE 0 END AS hh_veh0,
CASE WHEN vehicles = 1 THEN 1 ELSE 0 END AS hh_veh1,
CASE WHEN vehicles = 2 THEN 1 ELSE 0 END AS hh_veh2,
CASE WHEN vehicles >= 3 THEN 1 ELSE 0 END AS hh_veh3p
"""


def _predictor(coefficients) -> str:
    (_, constant), *terms = coefficients
    return f"CAST({constant!r} AS DOUBLE)" + "".join(f" + {name} * CAST({value!r} AS DOUBLE)" for name, value in terms)


def scored_ctes(inputs: str, input_ctes, columns, coefficients=SHIPPED_COEFFICIENTS, prefix: str = ""):
    """CTEs ending in ``{prefix}scored``: zero-filled ``inputs`` with log_veh, vehicles and the vehicle flags."""
    filled = ", ".join(f"coalesce({c}, 0) AS {c}" for c in columns)
    return input_ctes + [
        (f"{prefix}filled", f"SELECT {filled} FROM {inputs}"),
        (f"{prefix}predicted", f"SELECT *, {_predictor(coefficients)} AS log_veh FROM {prefix}filled"),
        (
            f"{prefix}counted",
            f"SELECT *, CAST(round_even(exp(log_veh), 0) AS BIGINT) AS vehicles FROM {prefix}predicted",
        ),
        (f"{prefix}scored", f"SELECT *, {VEHICLE_COLUMNS} FROM {prefix}counted"),
    ]


SCORED_CTES = scored_ctes("model_input", MODEL_INPUT_CTES, MODEL_INPUT_COLUMNS)

SCORED_COLUMNS = MODEL_INPUT_COLUMNS + ["log_veh", "vehicles"] + list(VEHICLE_FLAGS)


def results_ctes(scored_ctes_, crosswalk_zone: bool = False):
    """CTEs ending in ``results``: scored rows split over block pieces with weighted flags."""
    cols = []
    for c in SCORED_COLUMNS:
        if c in TOTAL_FLAGS:
            cols.append(f"s.{c} * b.area_fct AS {c}")
        elif c == "taz" and crosswalk_zone:
            cols.append("b.taz AS taz")
        else:
            cols.append(f"s.{c}")
    return scored_ctes_ + [
        (
            "results",
            f"SELECT {', '.join(cols)}, b.area_fct FROM scored s JOIN block_taz_split b ON b.block_id = s.block_id",
        )
    ]


def totals_sql(ctes, key: str, fields=TOTAL_FLAGS, source: str = "results") -> str:
    sums = ", ".join(
        f"CAST(round_even(sum(CAST(CAST({c} AS VARCHAR) AS DECIMAL(28,20))), 0) AS DOUBLE) AS {c}" for c in fields
    )
    return with_ctes(ctes, f"SELECT {key}, {sums} FROM {source} WHERE {key} IS NOT NULL GROUP BY {key}")


RESULTS_CTES = results_ctes(SCORED_CTES)

SCORE_HOUSEHOLD_VEHICLES_SQL = with_ctes(SCORED_CTES, f"SELECT {', '.join(SCORED_COLUMNS)} FROM scored")

HOUSEHOLD_VEHICLE_RESULTS_SQL = with_ctes(RESULTS_CTES, "SELECT * FROM results")

APPLY_VEHICLE_MODEL_SQL = totals_sql(RESULTS_CTES, "taz")

ZONE_VEHICLE_TOTALS_CROSSWALK_ZONE_SQL = totals_sql(results_ctes(SCORED_CTES, crosswalk_zone=True), "taz")

VEHICLE_TOTALS_BY_BLOCKGROUP_SQL = totals_sql(RESULTS_CTES, "blockgroup_id")

RUN_ALL_STEPS_SQL = totals_sql(
    results_ctes(scored_ctes("model_input", model_input_ctes("built_access", BUILT_ACCESS_CTES), MODEL_INPUT_COLUMNS)),
    "taz",
)

SCORE_USER_SPEC_SQL = with_ctes(
    scored_ctes(
        "model_input",
        MODEL_INPUT_CTES,
        MODEL_INPUT_COLUMNS,
        [("const", 0.25), ("hhsize_cat1", 0.4), ("employed_cat0", 0.3), ("dum_income", -0.35), ("pctemp30t", -0.5)],
    ),
    "SELECT hid, block_id, taz, log_veh, vehicles, hh_veh0, hh_veh1, hh_veh2, hh_veh3p FROM scored",
)

_HOUSEHOLD_ONLY_COLUMNS = ["hid", "blockgroup_id", "block_id", "persons", "workers", "hh_inc", "taz"] + [
    "hhsize_cat1", "hhsize_cat2", "hhsize_cat3", "hhsize_cat4", "hhsize_cat5",
    "employed_cat0", "employed_cat1", "employed_cat2", "employed_cat3",
    "dum_income", "hhinc_cat1", "hhinc_cat2", "hhinc_cat3", "hhinc_cat4",
]

HOUSEHOLD_ONLY_VEHICLE_TOTALS_SQL = with_ctes(
    scored_ctes(
        "zoned_flags",
        ZONED_CTES + [("zoned_flags", f"SELECT *, {FLAG_COLUMNS} FROM zoned WHERE taz IS NOT NULL")],
        _HOUSEHOLD_ONLY_COLUMNS,
        SHIPPED_COEFFICIENTS[:9],
    )
    + [
        (
            "results",
            "SELECT s.taz, " + ", ".join(f"s.{c} * b.area_fct AS {c}" for c in VEHICLE_FLAGS)
            + " FROM scored s JOIN block_taz_split b ON b.block_id = s.block_id",
        )
    ],
    "SELECT taz, "
    + ", ".join(f"CAST(round_even(sum(CAST(CAST({c} AS VARCHAR) AS DECIMAL(28,20))), 0) AS DOUBLE) AS {c}" for c in VEHICLE_FLAGS)
    + " FROM results GROUP BY taz",
)

# Household rows only: placeholder rows of zones without households are left out.
HOUSEHOLD_SCORES_CTES = scored_ctes("matched", MODEL_INPUT_CTES, MODEL_INPUT_COLUMNS)

REGIONAL_VEHICLE_DISTRIBUTION_SQL = with_ctes(
    HOUSEHOLD_SCORES_CTES
    + [
        (
            "classed",
            "SELECT CASE WHEN vehicles >= 3 THEN '3+' ELSE CAST(vehicles AS VARCHAR) END AS vehicle_class FROM scored",
        ),
        ("classes", "SELECT * FROM (VALUES ('0'), ('1'), ('2'), ('3+')) v(vehicle_class)"),
        ("n", "SELECT count(*) AS n FROM classed"),
    ],
    """
SELECT k.vehicle_class, CAST(count(c.vehicle_class) AS BIGINT) AS households,
       CASE WHEN any_value(n.n) > 0 THEN count(c.vehicle_class) / any_value(n.n) END AS share
FROM classes k LEFT JOIN classed c ON c.vehicle_class = k.vehicle_class CROSS JOIN n
GROUP BY k.vehicle_class
""",
)

STREAM_HOUSEHOLD_SCORING_SQL = with_ctes(
    HOUSEHOLD_SCORES_CTES,
    "SELECT hid, block_id, taz, log_veh, vehicles, hh_veh0, hh_veh1, hh_veh2, hh_veh3p FROM scored",
)

STREAM_ZONE_VEHICLE_TOTALS_SQL = APPLY_VEHICLE_MODEL_SQL

ZONE_VEHICLE_OWNERSHIP_RATES_SQL = with_ctes(
    RESULTS_CTES
    + [
        (
            "rate_sums",
            """
SELECT taz, sum(CAST(CAST(area_fct AS VARCHAR) AS DECIMAL(28,20))) AS households,
       sum(CAST(CAST(area_fct AS VARCHAR) AS DECIMAL(28,20)) * vehicles) AS vehicles,
       sum(CAST(CAST(hh_veh0 AS VARCHAR) AS DECIMAL(28,20))) AS zero_vehicle
FROM results WHERE taz IS NOT NULL GROUP BY taz
""",
        )
    ],
    """
SELECT taz, CAST(households AS DOUBLE) AS households, CAST(vehicles AS DOUBLE) AS vehicles,
       CASE WHEN households <> 0 THEN CAST(vehicles AS DOUBLE) / CAST(households AS DOUBLE) END AS vehicles_per_household,
       CASE WHEN households <> 0 THEN CAST(zero_vehicle AS DOUBLE) / CAST(households AS DOUBLE) END AS zero_vehicle_share
FROM rate_sums
""",
)

VEHICLE_TOTALS_BY_COUNTY_SQL = totals_sql(
    RESULTS_CTES
    + [("county_results", "SELECT r.*, z.county_fips FROM results r LEFT JOIN taz_zones z ON z.taz = r.taz")],
    "county_fips",
    source="county_results",
)


def _class_name(flags) -> str:
    return "CASE " + " ".join(f"WHEN {c} = 1 THEN '{c}'" for c in flags) + " ELSE 'none' END"


ZONE_HOUSEHOLD_CROSSTAB_SQL = with_ctes(
    SCORED_CTES,
    f"""
SELECT taz, {_class_name(SIZE_FLAGS)} AS size_class, {_class_name(WORKER_FLAGS)} AS worker_class,
  {_class_name(INCOME_FLAGS)} AS income_class, {_class_name(VEHICLE_FLAGS)} AS vehicle_class,
  coalesce(sum(area_fct), 0) AS households
FROM (SELECT s.*, b.area_fct FROM scored s JOIN block_taz_split b USING (block_id))
GROUP BY ALL
""",
)

EXPECTED_VEHICLE_TOTALS_SQL = with_ctes(
    SCORED_CTES,
    """
SELECT taz, coalesce(sum(area_fct * m), 0) AS vehicles, coalesce(sum(area_fct * exp(-m)), 0) AS hh_veh0,
  coalesce(sum(area_fct * exp(-m) * m), 0) AS hh_veh1, coalesce(sum(area_fct * exp(-m) * m * m / 2), 0) AS hh_veh2,
  coalesce(sum(area_fct * (1 - exp(-m) * (1 + m + m * m / 2))), 0) AS hh_veh3p
FROM (SELECT s.taz, exp(s.log_veh) AS m, b.area_fct FROM scored s JOIN block_taz_split b USING (block_id))
GROUP BY taz
""",
)

"""SQL stating the results of the preprocessing jobs (DuckDB dialect)."""

from __future__ import annotations

from motorshed.plans.skims_sql import COMPOSITE_TIMES_CTES, MATRIX_OD_CTES, REGION_CTES
from motorshed.plans.sql import with_ctes


def _reach(t: str, limit: float) -> str:
    return f"{t} IS NOT NULL AND {t} <> 0 AND {t} <= {limit}"


def _access_select(zones: str, sums: str, names: list[str], total: str = "acc_total") -> str:
    shares = ", ".join(
        f"CASE WHEN t.total <> 0 THEN coalesce(s.{n}, 0) / t.total END AS {n}" for n in names
    )
    return f"SELECT z.taz, {shares} FROM {zones} z LEFT JOIN {sums} s ON s.taz = z.taz CROSS JOIN {total} t"


def _matrix_access(measures: list[tuple[str, str, float]], outbound: bool = False, missing_as_zero: bool = False) -> str:
    weight_on, group_on = ("dest", "orig") if outbound else ("orig", "dest")
    sums = ", ".join(
        f"sum(CASE WHEN c.core = '{core}' AND {_reach('c.time', t)} THEN e.emp END) AS {n}"
        for n, core, t in measures
    )
    total = "sum(emp)" if missing_as_zero else "CASE WHEN count(emp) = count(*) THEN sum(emp) END"
    return with_ctes(
        ZONE_EMPLOYMENT_CTES
        + MATRIX_OD_CTES
        + [
            ("acc_total", f"SELECT {total} AS total FROM zone_emp"),
            (
                "acc_sums",
                f"SELECT c.{group_on} AS taz, {sums} FROM matrix_od c "
                f"JOIN zone_emp e ON e.taz = c.{weight_on} GROUP BY c.{group_on}",
            ),
        ],
        _access_select("zone_skim_index", "acc_sums", [n for n, _, _ in measures]),
    )


SHIPPED_MATRIX_MEASURES = [("pctemp10a", "CongTime", 10), ("pctemp30a", "CongTime", 30), ("pctemp30t", "TotalTime", 30)]

ZONE_EMPLOYMENT_CTES = [
    (
        "zone_emp",
        "SELECT i.taz, e.tot_emp AS emp FROM zone_skim_index i LEFT JOIN taz_employment e ON e.taz = i.taz",
    ),
]

ZONE_EMPLOYMENT_SQL = with_ctes(ZONE_EMPLOYMENT_CTES, "SELECT taz, emp FROM zone_emp")

REGIONAL_EMPLOYMENT_TOTAL_SQL = with_ctes(
    ZONE_EMPLOYMENT_CTES,
    """
SELECT CAST(count(*) AS BIGINT) AS skim_zones, CAST(count(*) - count(emp) AS BIGINT) AS zones_without_emp,
       CASE WHEN count(emp) = count(*) THEN sum(emp) END AS total_emp
FROM zone_emp
""",
)

EMPLOYMENT_ACCESSIBILITY_SQL = _matrix_access(SHIPPED_MATRIX_MEASURES)
EMPLOYMENT_ACCESSIBILITY_OUTBOUND_SQL = _matrix_access(SHIPPED_MATRIX_MEASURES, outbound=True)
EMPLOYMENT_ACCESSIBILITY_MISSING_AS_ZERO_SQL = _matrix_access(SHIPPED_MATRIX_MEASURES, missing_as_zero=True)
EMPLOYMENT_ACCESSIBILITY_CUSTOM_THRESHOLDS_SQL = _matrix_access(
    [
        ("pctemp15a", "CongTime", 15),
        ("pctemp20a", "CongTime", 20),
        ("pctemp45a", "CongTime", 45),
        ("pctemp45t", "TotalTime", 45),
        ("pctemp60t", "TotalTime", 60),
    ]
)

ACCESS_CTES = ZONE_EMPLOYMENT_CTES + MATRIX_OD_CTES + [
    ("acc_total", "SELECT CASE WHEN count(emp) = count(*) THEN sum(emp) END AS total FROM zone_emp"),
    (
        "acc_sums",
        "SELECT c.dest AS taz, "
        + ", ".join(
            f"sum(CASE WHEN c.core = '{core}' AND {_reach('c.time', t)} THEN e.emp END) AS {n}"
            for n, core, t in SHIPPED_MATRIX_MEASURES
        )
        + " FROM matrix_od c JOIN zone_emp e ON e.taz = c.orig GROUP BY c.dest",
    ),
    ("access", _access_select("zone_skim_index", "acc_sums", [n for n, _, _ in SHIPPED_MATRIX_MEASURES])),
]

BUILT_ACCESS_CTES = COMPOSITE_TIMES_CTES + [
    ("region_emp", "SELECT r.taz, e.tot_emp AS emp FROM region r LEFT JOIN taz_employment e ON e.taz = r.taz"),
    ("built_total", "SELECT CASE WHEN count(emp) = count(*) THEN sum(emp) END AS total FROM region_emp"),
    (
        "built_sums",
        "SELECT c.dest AS taz, "
        + ", ".join(
            f"sum(CASE WHEN c.mode = '{mode}' AND {_reach('c.time', t)} THEN e.emp END) AS {n}"
            for n, mode, t in [("pctemp10a", "auto", 10), ("pctemp30a", "auto", 30), ("pctemp30t", "transit", 30)]
        )
        + " FROM composite_times c JOIN region_emp e ON e.taz = c.orig GROUP BY c.dest",
    ),
    ("built_access", _access_select("region", "built_sums", ["pctemp10a", "pctemp30a", "pctemp30t"], "built_total")),
]

ACCESSIBILITY_FROM_BUILT_SKIMS_SQL = with_ctes(BUILT_ACCESS_CTES, "SELECT * FROM built_access")

HEADS_CTES = [
    (
        "heads",
        "SELECT hid, blockgroup_id, block_id, persons, workers, hh_inc FROM synth_persons WHERE person_num = 1",
    ),
]

APPORTION_CTES = HEADS_CTES + [
    (
        "apportioned",
        """
SELECT h.hid, s.block_id, s.taz, s.area_fct, h.persons, h.persons * s.area_fct AS hh_pop
FROM heads h JOIN block_taz_split s ON s.block_id = h.block_id
""",
    ),
]

ZONE_POPULATION_CTES = APPORTION_CTES + [
    ("zone_pop", "SELECT taz, coalesce(sum(hh_pop), 0) AS hh_pop FROM apportioned GROUP BY taz"),
]

LAND_USE_CTES = ZONE_POPULATION_CTES + [
    (
        "land_use",
        """
SELECT p.taz, p.hh_pop, g.gq_pop, e.tot_emp AS emp, a.land_area
FROM zone_pop p
JOIN taz_group_quarters g ON g.taz = p.taz
JOIN taz_employment e ON e.taz = p.taz
JOIN taz_land_area a ON a.taz = p.taz
""",
    ),
]

ACTIVITY_CTES = LAND_USE_CTES + [
    (
        "activity",
        """
SELECT taz,
       CASE WHEN land_area = 0 THEN
              CASE WHEN hh_pop + gq_pop + emp > 0 THEN CAST('inf' AS DOUBLE)
                   WHEN hh_pop + gq_pop + emp < 0 THEN CAST('-inf' AS DOUBLE) END
            ELSE ((hh_pop + gq_pop + emp) / 1000) / land_area END AS actden,
       CASE WHEN emp = 0 AND hh_pop = 0 AND gq_pop = 0 THEN 0.0e0
            ELSE 1 - abs(emp - 0.2e0 * (hh_pop + gq_pop)) / (emp + 0.2e0 * (hh_pop + gq_pop)) END AS jobpop
FROM land_use
""",
    ),
]

INTERSECTION_CTES = [
    (
        "intersections",
        """
SELECT geoid10 AS blockgroup_id, d3bao + d3bmm3 + d3bmm4 + d3bpo3 + d3bpo4 AS intden, d3bmm4 + d3bpo4 AS pct4way
FROM smart_location WHERE sfips = 25
""",
    ),
]

ZONED_CTES = HEADS_CTES + [
    (
        "zoned",
        "SELECT h.*, w.taz FROM heads h LEFT JOIN block_taz_whole w ON w.block_id = h.block_id",
    ),
]

FLAG_COLUMNS = """
CASE WHEN persons = 1 THEN 1 ELSE 0 END AS hhsize_cat1,
CASE WHEN persons = 2 THEN 1 ELSE 0 END AS hhsize_cat2,
CASE WHEN persons = 3 THEN 1 ELSE 0 END AS hhsize_cat3,
CASE WHEN persons = 4 THEN 1 ELSE 0 END AS hhsize_cat4,
CASE WHEN persons >= 5 THEN 1 ELSE 0 END AS hhsize_cat5,
CASE WHEN workers = 0 THEN 1 ELSE 0 END AS employed_cat0,
CASE WHEN workers = 1 THEN 1 ELSE 0 END AS employed_cat1,
CASE WHEN workers = 2 THEN 1 ELSE 0 END AS employed_cat2,
CASE WHEN workers >= 3 THEN 1 ELSE 0 END AS employed_cat3,
CASE WHEN hh_inc < 35000 THEN 1 ELSE 0 END AS dum_income,
CASE WHEN hh_inc >= 0 AND hh_inc < 35000 THEN 1 ELSE 0 END AS hhinc_cat1,
CASE WHEN hh_inc >= 35000 AND hh_inc < 75000 THEN 1 ELSE 0 END AS hhinc_cat2,
CASE WHEN hh_inc >= 75000 AND hh_inc < 125000 THEN 1 ELSE 0 END AS hhinc_cat3,
CASE WHEN hh_inc >= 125000 AND hh_inc < 9999999 THEN 1 ELSE 0 END AS hhinc_cat4
"""

FLAG_NAMES = [
    "hhsize_cat1", "hhsize_cat2", "hhsize_cat3", "hhsize_cat4", "hhsize_cat5",
    "employed_cat0", "employed_cat1", "employed_cat2", "employed_cat3",
    "dum_income", "hhinc_cat1", "hhinc_cat2", "hhinc_cat3", "hhinc_cat4",
]

MODEL_INPUT_COLUMNS = (
    ["hid", "blockgroup_id", "block_id", "persons", "workers", "hh_inc", "taz"]
    + FLAG_NAMES
    + ["intden", "pct4way", "pctemp10a", "pctemp30a", "pctemp30t", "actden", "jobpop"]
)


def model_input_ctes(access: str, access_ctes: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """CTEs ending in ``model_input`` for households attached to accessibility table ``access``."""
    hh_cols = ", ".join(f"hh.{c}" for c in MODEL_INPUT_COLUMNS if not c.startswith("pctemp"))
    ph_cols = ", ".join(
        f"x.{c}" if c == "taz" or c.startswith("pctemp") else f"NULL AS {c}" for c in MODEL_INPUT_COLUMNS
    )
    cols = ", ".join(MODEL_INPUT_COLUMNS)
    return (
        access_ctes
        + ACTIVITY_CTES
        + INTERSECTION_CTES
        + ZONED_CTES
        + [
            ("flagged", f"SELECT *, {FLAG_COLUMNS} FROM zoned"),
            (
                "hh",
                """
SELECT f.*, i.intden, i.pct4way, a.actden, a.jobpop
FROM flagged f
LEFT JOIN intersections i ON i.blockgroup_id = f.blockgroup_id
LEFT JOIN activity a ON a.taz = f.taz
""",
            ),
            (
                "matched",
                f"SELECT {hh_cols}, x.pctemp10a, x.pctemp30a, x.pctemp30t FROM hh JOIN {access} x ON x.taz = hh.taz",
            ),
            (
                "placeholders",
                f"SELECT {ph_cols} FROM {access} x "
                "WHERE NOT EXISTS (SELECT 1 FROM hh WHERE hh.taz = x.taz)",
            ),
            (
                "model_input",
                f"SELECT {cols} FROM matched UNION ALL SELECT {cols} FROM placeholders",
            ),
        ]
    )


MODEL_INPUT_CTES = model_input_ctes("access", ACCESS_CTES)

APPORTION_HOUSEHOLDS_SQL = with_ctes(APPORTION_CTES, "SELECT * FROM apportioned")
ZONE_HOUSEHOLD_POPULATION_SQL = with_ctes(ZONE_POPULATION_CTES, "SELECT * FROM zone_pop")
ZONE_LAND_USE_INPUTS_SQL = with_ctes(LAND_USE_CTES, "SELECT * FROM land_use")
ZONE_ACTIVITY_DENSITY_SQL = with_ctes(ACTIVITY_CTES, "SELECT * FROM activity")
BLOCKGROUP_INTERSECTION_DENSITY_SQL = with_ctes(INTERSECTION_CTES, "SELECT * FROM intersections")
HOUSEHOLD_HEADS_SQL = with_ctes(HEADS_CTES, "SELECT * FROM heads")
HOUSEHOLD_ZONE_ASSIGNMENT_SQL = with_ctes(ZONED_CTES, "SELECT hid, block_id, taz FROM zoned")
HOUSEHOLD_FLAGS_SQL = with_ctes(HEADS_CTES, f"SELECT hid, {FLAG_COLUMNS} FROM heads")
ZONE_MODEL_FEATURES_SQL = with_ctes(
    ACCESS_CTES + ACTIVITY_CTES,
    "SELECT x.*, a.actden, a.jobpop FROM access x LEFT JOIN activity a ON a.taz = x.taz",
)
GENERATE_MODEL_INPUTS_SQL = with_ctes(MODEL_INPUT_CTES, "SELECT * FROM model_input")

UNSCORED_HOUSEHOLDS_SQL = with_ctes(
    HEADS_CTES
    + [
        (
            "reasons",
            """
SELECT h.hid, h.block_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM block_taz_whole w WHERE w.block_id = h.block_id) THEN 'no_zone'
            WHEN NOT EXISTS (SELECT 1 FROM block_taz_whole w JOIN zone_skim_index i ON i.taz = w.taz
                             WHERE w.block_id = h.block_id) THEN 'outside_skim'
            WHEN NOT EXISTS (SELECT 1 FROM block_taz_split s WHERE s.block_id = h.block_id) THEN 'no_split'
       END AS reason
FROM heads h
""",
        )
    ],
    "SELECT * FROM reasons WHERE reason IS NOT NULL",
)

__all__ = [n for n in dir() if n.endswith("_SQL")] + ["REGION_CTES"]

BLOCK_SPLIT_SHARE_AUDIT_SQL = """
SELECT block_id, CAST(count(*) AS BIGINT) AS pieces,
       CAST(sum(CAST(CAST(area_fct AS VARCHAR) AS DECIMAL(28,20))) AS DOUBLE) AS share_sum,
       CAST(count(*) - count(area_fct) AS BIGINT) AS missing_shares
FROM block_taz_split
GROUP BY block_id
HAVING count(*) > count(area_fct) OR sum(CAST(CAST(area_fct AS VARCHAR) AS DECIMAL(28,20))) IS NULL
    OR sum(CAST(CAST(area_fct AS VARCHAR) AS DECIMAL(28,20))) <> 1
"""

ACCESSIBILITY_THRESHOLD_PROFILE_SQL = with_ctes(
    ZONE_EMPLOYMENT_CTES
    + MATRIX_OD_CTES
    + [
        ("acc_total", "SELECT CASE WHEN count(emp) = count(*) THEN sum(emp) END AS total FROM zone_emp"),
        (
            "profile_cells",
            """
SELECT CASE c.core WHEN 'CongTime' THEN 'auto' WHEN 'TotalTime' THEN 'transit' END AS mode, c.dest AS taz,
       CAST(greatest(ceil(c.time), 1) AS INTEGER) AS minutes, e.emp
FROM matrix_od c JOIN zone_emp e ON e.taz = c.orig
WHERE c.core IN ('CongTime', 'TotalTime') AND c.time IS NOT NULL AND c.time <> 0 AND c.time <= 60
""",
        ),
        ("profile_steps", "SELECT taz, mode, minutes, sum(emp) AS jobs FROM profile_cells GROUP BY taz, mode, minutes"),
        (
            "profile_grid",
            "SELECT i.taz, m.mode, CAST(g.minutes AS INTEGER) AS minutes FROM zone_skim_index i, "
            "(VALUES ('auto'), ('transit')) m(mode), generate_series(1, 60) g(minutes)",
        ),
    ],
    """
SELECT g.taz, g.mode, g.minutes,
       CASE WHEN t.total <> 0 THEN
            sum(coalesce(s.jobs, 0)) OVER (PARTITION BY g.taz, g.mode ORDER BY g.minutes
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / t.total END AS share
FROM profile_grid g
LEFT JOIN profile_steps s ON s.taz = g.taz AND s.mode = g.mode AND s.minutes = g.minutes
CROSS JOIN acc_total t
""",
)

CLEAN_HOUSEHOLDS_SQL = """
WITH people AS (SELECT DISTINCT ON (person_id) * FROM synth_persons),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hid ORDER BY (person_num = 1) DESC, person_num, person_id) AS place,
    count(*) OVER (PARTITION BY hid) AS members,
    count(*) FILTER (person_num = 1) OVER (PARTITION BY hid) AS heads
  FROM people
)
SELECT hid, CAST(1 AS BIGINT) AS person_num, blockgroup_id, block_id, persons, workers, hh_inc, members,
  CASE WHEN heads = 0 THEN 'no_head' WHEN heads > 1 THEN 'several_heads' END AS issue
FROM ranked WHERE place = 1
"""

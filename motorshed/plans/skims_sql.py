"""SQL stating the results of the skim jobs (DuckDB dialect)."""

from __future__ import annotations

from motorshed.plans.sql import with_ctes

REGION_CTES = [
    ("region", "SELECT taz, rpa FROM taz_zones WHERE rpa = 'CORE'"),
]

AUTO_PERIOD_CTES = REGION_CTES + [
    (
        "auto_am",
        "SELECT orig, dest, cong_time FROM auto_skim WHERE period = 'AM' "
        "AND orig IN (SELECT taz FROM region) AND dest IN (SELECT taz FROM region)",
    ),
    (
        "auto_pm",
        "SELECT orig, dest, cong_time FROM auto_skim WHERE period = 'PM' "
        "AND orig IN (SELECT taz FROM region) AND dest IN (SELECT taz FROM region)",
    ),
]

_AUTO_WIDE = """
SELECT coalesce(a.orig, p.orig) AS orig, coalesce(a.dest, p.dest) AS dest,
       a.cong_time AS am_cong_time, p.cong_time AS pm_cong_time
FROM auto_am a FULL OUTER JOIN auto_pm p ON a.orig = p.orig AND a.dest = p.dest
"""

AUTO_SKIM_CTES = AUTO_PERIOD_CTES + [
    ("auto_wide", _AUTO_WIDE),
    (
        "built_auto",
        "SELECT orig, dest, am_cong_time, pm_cong_time, "
        "(coalesce(am_cong_time, 0) + coalesce(pm_cong_time, 0)) / 2 AS cong_time FROM auto_wide",
    ),
]

TRANSIT_SKIM_CTES = REGION_CTES + [
    (
        "transit_am",
        "SELECT orig, dest, total_ivtt, total_ovtt FROM transit_skim WHERE period = 'AM' "
        "AND orig IN (SELECT taz FROM region) AND dest IN (SELECT taz FROM region)",
    ),
    (
        "transit_pm",
        "SELECT orig, dest, total_ivtt, total_ovtt FROM transit_skim WHERE period = 'PM' "
        "AND orig IN (SELECT taz FROM region) AND dest IN (SELECT taz FROM region)",
    ),
    (
        "built_transit",
        """
SELECT coalesce(a.orig, p.orig) AS orig, coalesce(a.dest, p.dest) AS dest,
       a.total_ivtt AS am_ivtt, a.total_ovtt AS am_ovtt, p.total_ivtt AS pm_ivtt, p.total_ovtt AS pm_ovtt,
       (coalesce(a.total_ivtt, 0) + coalesce(a.total_ovtt, 0) + coalesce(p.total_ivtt, 0)
        + coalesce(p.total_ovtt, 0)) / 2 AS total_time
FROM transit_am a FULL OUTER JOIN transit_pm p ON a.orig = p.orig AND a.dest = p.dest
""",
    ),
]

COMPOSITE_TIMES_CTES = AUTO_SKIM_CTES + TRANSIT_SKIM_CTES + [
    (
        "composite_times",
        "SELECT 'auto' AS mode, orig, dest, cong_time AS time FROM built_auto "
        "UNION ALL SELECT 'transit', orig, dest, total_time FROM built_transit",
    ),
]

MATRIX_OD_CTES = [
    (
        "matrix_cells",
        "SELECT core, row_offset, unnest(cells) AS time, unnest(range(len(cells))) AS pos FROM skim_matrix_rows",
    ),
    (
        "matrix_od",
        """
SELECT c.core, o.taz AS orig, d.taz AS dest, c.time
FROM matrix_cells c
JOIN zone_skim_index o ON o.row_offset = c.row_offset
JOIN zone_skim_index d ON d.row_offset = c.pos
""",
    ),
]

SELECT_REGION_ZONES_SQL = with_ctes(REGION_CTES, "SELECT taz, rpa FROM region")

SUBSET_AUTO_SKIM_TO_REGION_SQL = with_ctes(
    REGION_CTES,
    "SELECT orig, dest, period, cong_time FROM auto_skim "
    "WHERE orig IN (SELECT taz FROM region) AND dest IN (SELECT taz FROM region)",
)

BUILD_AUTO_SKIM_SQL = with_ctes(AUTO_SKIM_CTES, "SELECT * FROM built_auto")

BUILD_AUTO_SKIM_PROPAGATE_MISSING_SQL = with_ctes(
    AUTO_PERIOD_CTES + [("auto_wide", _AUTO_WIDE)],
    "SELECT orig, dest, am_cong_time, pm_cong_time, (am_cong_time + pm_cong_time) / 2 AS cong_time FROM auto_wide",
)

BUILD_TRANSIT_SKIM_SQL = with_ctes(TRANSIT_SKIM_CTES, "SELECT * FROM built_transit")

EXPORT_SKIMS_SQL = with_ctes(COMPOSITE_TIMES_CTES, "SELECT * FROM composite_times")

MATRIX_ROWS_TO_OD_SQL = with_ctes(MATRIX_OD_CTES, "SELECT * FROM matrix_od")

SKIM_PAIR_COVERAGE_SQL = with_ctes(
    AUTO_PERIOD_CTES
    + TRANSIT_SKIM_CTES
    + [
        (
            "presence",
            """
SELECT 'auto' AS mode, a.orig IS NOT NULL AS in_am, p.orig IS NOT NULL AS in_pm
FROM auto_am a FULL OUTER JOIN auto_pm p ON a.orig = p.orig AND a.dest = p.dest
UNION ALL
SELECT 'transit', a.orig IS NOT NULL, p.orig IS NOT NULL
FROM transit_am a FULL OUTER JOIN transit_pm p ON a.orig = p.orig AND a.dest = p.dest
""",
        ),
        (
            "labelled",
            """
SELECT mode, CASE WHEN in_am AND in_pm THEN 'both' WHEN in_am THEN 'am_only' ELSE 'pm_only' END AS coverage
FROM presence
""",
        ),
        (
            "grid",
            "SELECT * FROM (VALUES ('auto'), ('transit')) m(mode), "
            "(VALUES ('am_only'), ('pm_only'), ('both')) c(coverage)",
        ),
    ],
    """
SELECT g.mode, g.coverage, CAST(count(l.mode) AS BIGINT) AS pairs
FROM grid g LEFT JOIN labelled l ON l.mode = g.mode AND l.coverage = g.coverage
GROUP BY g.mode, g.coverage
""",
)

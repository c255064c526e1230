"""A three-zone worked example written as input tables.

Every value here is made up for the tests: three zones, seven person rows
and three block groups, small enough to work out the expected results by hand.
"""

from __future__ import annotations

import datetime as dt

from motorshed.sources.tables import INPUT_SCHEMAS

ZONES = [10, 20, 30]
EMPLOYMENT = {10: 100.0, 20: 300.0, 30: 600.0}
GROUP_QUARTERS = {10: 0.0, 20: 10.0, 30: 0.0}
LAND_AREA = {10: 1.0, 20: 0.005, 30: 2.0}

# Rows are origins; columns are the times to zones 10, 20 and 30.
AUTO_TIMES = [[5.0, 10.0, 40.0], [25.0, 0.0, 8.0], [30.0, 31.0, 4.0]]
TRANSIT_TIMES = [[0.0, 30.0, 0.0], [45.0, 0.0, 20.0], [0.0, 28.0, 0.0]]

# hid, person_num, blockgroup_id, block_id, persons, workers, hh_inc
PERSONS = [
    (1, 1, 1, 11, 1, 0, 50000.0),
    (2, 1, 1, 11, 2, 1, 35000.0),
    (2, 2, 1, 11, 2, 1, 35000.0),
    (3, 1, 2, 21, 6, 4, 20000.0),
    (4, 1, 2, 21, 3, 2, 125000.0),
    (5, 1, 3, 31, 4, 3, -500.0),
    (6, 1, 2, 21, 5, 3, 9999999.0),
]
BLOCK_ZONE = [(11, 10), (21, 20)]
BLOCK_SPLIT = [(11, 10, 0.5), (11, 20, 0.5), (21, 20, 1.0)]
# sfips, geoid10, d3bao, d3bmm3, d3bmm4, d3bpo3, d3bpo4
SMART_LOCATION = [(25, 1, 1.0, 2.0, 3.0, 4.0, 5.0), (25, 2, 10.0, 20.0, 30.0, 40.0, 50.0), (33, 3, 9.0, 9.0, 9.0, 9.0, 9.0)]


def write_tables(spark, folder: str) -> str:
    """Write the example as the model's input tables under ``folder``."""
    stamp = dt.datetime(2020, 4, 1, tzinfo=dt.timezone.utc)
    rows = {
        "taz_zones": [(z, "CORE", f"zone {z}", 25) for z in ZONES],
        "zone_skim_index": [(z, i) for i, z in enumerate(ZONES)],
        "skim_matrix_rows": [("CongTime", i, r) for i, r in enumerate(AUTO_TIMES)]
        + [("TotalTime", i, r) for i, r in enumerate(TRANSIT_TIMES)],
        "auto_skim": [
            (o, d, p, AUTO_TIMES[i][j]) for p in ("AM", "PM") for i, o in enumerate(ZONES) for j, d in enumerate(ZONES)
        ],
        "transit_skim": [
            (o, d, p, TRANSIT_TIMES[i][j], 0.0)
            for p in ("AM", "PM")
            for i, o in enumerate(ZONES)
            for j, d in enumerate(ZONES)
        ],
        "block_taz_whole": BLOCK_ZONE,
        "block_taz_split": BLOCK_SPLIT,
        "smart_location": [(g, s, None, None, a, b, c, d, e) for s, g, a, b, c, d, e in SMART_LOCATION],
        "synth_persons": [
            (k, h, n, 40, 1, 0, bg, b, p, w, inc, stamp) for k, (h, n, bg, b, p, w, inc) in enumerate(PERSONS)
        ],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, INPUT_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    positional = {
        "taz_employment": ("ID long, Tot_Emp double", EMPLOYMENT),
        "taz_group_quarters": ("zone long, gq double", GROUP_QUARTERS),
        "taz_land_area": ("zone long, sq_miles double", LAND_AREA),
    }
    for name, (schema, values) in positional.items():
        spark.createDataFrame(sorted(values.items()), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder

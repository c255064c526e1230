"""Accessibility against a brute-force reading of its definition, on random small matrices.

The matrices and job counts are random values made up by the test.
"""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from motorshed.operators import accessibility as acc
from motorshed.plans.catalog import result_sql
from motorshed.plans.model import vehicle_ownership
from motorshed.sources.tables import TableSet

from conftest import assert_same_rows, spark_rows, tables_dir

TIMES = st.one_of(st.none(), st.just(0.0), st.just(99999.0), st.floats(-5, 60, allow_nan=False))


@st.composite
def matrices(draw):
    n = draw(st.integers(1, 4))
    zones = draw(st.lists(st.integers(1, 10**6), min_size=n, max_size=n, unique=True))
    auto = [[draw(TIMES) for _ in range(n)] for _ in range(n)]
    transit = [[draw(TIMES) for _ in range(n)] for _ in range(n)]
    emp = [draw(st.one_of(st.none(), st.floats(0, 1000, allow_nan=False))) for _ in range(n)]
    return zones, auto, transit, emp


def _brute(zones, auto, transit, emp, outbound, missing_as_zero):
    known = [e for e in emp if e is not None]
    if missing_as_zero:
        total = sum(known) if known else None
    else:
        total = sum(emp) if len(known) == len(emp) else None

    def reach(t, limit):
        return t is not None and t != 0 and t <= limit

    out = {}
    n = len(zones)
    for j in range(n):
        shares = []
        for matrix, limit in ((auto, 10), (auto, 30), (transit, 30)):
            s = 0.0
            for i in range(n):
                t = matrix[j][i] if outbound else matrix[i][j]
                w = emp[i]
                if reach(t, limit) and w is not None:
                    s += w
            shares.append(None if not total else s / total)
        out[zones[j]] = tuple(shares)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(matrices(), st.booleans(), st.booleans())
def test_matrix_accessibility_matches_its_definition(spark, m, outbound, missing_as_zero):
    zones, auto, transit, emp = m
    rows = [("CongTime", i, auto[i]) for i in range(len(zones))] + [
        ("TotalTime", i, transit[i]) for i in range(len(zones))
    ]
    df_rows = spark.createDataFrame(rows, "core string, row_offset int, cells array<double>")
    index = spark.createDataFrame([(z, i) for i, z in enumerate(zones)], "taz bigint, row_offset int")
    employment = spark.createDataFrame(list(zip(zones, emp)), "taz bigint, emp double")
    direction = acc.OUTBOUND if outbound else acc.INBOUND
    got = {
        r.taz: (r.pctemp10a, r.pctemp30a, r.pctemp30t)
        for r in acc.matrix_accessibility(df_rows, index, employment, None, direction, missing_as_zero).collect()
    }
    want = _brute(zones, auto, transit, emp, outbound, missing_as_zero)
    assert set(got) == set(want)
    for z in want:
        for g, w in zip(got[z], want[z]):
            assert (g is None and w is None) or math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-12)
            if g is not None:
                assert 0 <= g <= 1 + 1e-12
        if got[z][0] is not None:
            assert got[z][0] <= got[z][1] + 1e-12


def test_whole_model_as_one_plan_matches_the_all_steps_job(spark, duck):
    root = tables_dir("sf0.01")
    df = vehicle_ownership(TableSet(spark, root))
    assert_same_rows(spark_rows(df), duck(root).sql(result_sql()["run_all_steps"]).fetchall())

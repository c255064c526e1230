"""Zone and block-group land-use measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from motorshed.defaults import JOBS_PER_RESIDENT


def activity_density(hh_pop: Column, gq_pop: Column, emp: Column, land_area: Column) -> Column:
    """Thousands of residents and jobs per unit of land area.

    A zero land area gives +infinity for positive activity, -infinity for
    negative activity and null for none, as floating-point division would;
    the branch keeps ANSI mode from raising.
    """
    activity = (hh_pop + gq_pop + emp) / F.lit(1000.0)
    inf = F.lit(float("inf"))
    on_zero_area = (
        F.when(activity > 0, inf).when(activity < 0, -inf).otherwise(F.lit(None).cast("double"))
    )
    return F.when(land_area == 0, on_zero_area).otherwise(activity / land_area)


def job_pop_balance(
    emp: Column, hh_pop: Column, gq_pop: Column, jobs_per_resident: float = JOBS_PER_RESIDENT
) -> Column:
    """Balance of jobs against a target share of residents, 1 when they match.

    With ``p = jobs_per_resident * (hh_pop + gq_pop)`` the value is
    ``1 - |emp - p| / (emp + p)``, and 0 when jobs and both populations are 0.
    """
    target = F.lit(float(jobs_per_resident)) * (hh_pop + gq_pop)
    all_zero = (emp == 0) & (hh_pop == 0) & (gq_pop == 0)
    return F.when(all_zero, F.lit(0.0)).otherwise(
        F.lit(1.0) - F.try_divide(F.abs(emp - target), emp + target)
    )


def intersection_density(d3bao: Column, d3bmm3: Column, d3bmm4: Column, d3bpo3: Column, d3bpo4: Column) -> Column:
    """Total intersections per square mile over the five street-network classes; null if any is null."""
    return d3bao + d3bmm3 + d3bmm4 + d3bpo3 + d3bpo4


def four_way_density(d3bmm4: Column, d3bpo4: Column) -> Column:
    """Four-way intersections per square mile (a sum, not a percentage)."""
    return d3bmm4 + d3bpo4

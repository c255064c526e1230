"""Travel-time expressions for composite skims and reachability."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def reachable(time: Column, threshold: float) -> Column:
    """True when a trip of ``time`` minutes counts as within ``threshold``.

    Zero means "no path" and a missing time is unreachable; negative times
    count, and the diagonal is not treated specially. The result is never null.
    """
    return F.coalesce((time != 0) & (time <= F.lit(threshold)), F.lit(False))


def half_sum(*times: Column, propagate_missing: bool = False) -> Column:
    """Half the sum of ``times``.

    By default a missing operand counts as 0, so a pair known in one period
    gets half of that period's time. With ``propagate_missing`` any missing
    operand makes the result missing.
    """
    terms = list(times) if propagate_missing else [F.coalesce(t, F.lit(0.0)) for t in times]
    return reduce(lambda a, b: a + b, terms) / F.lit(2.0)


def average_auto_time(am: Column, pm: Column, propagate_missing: bool = False) -> Column:
    """Composite congested auto time: the mean of the AM and PM times."""
    return half_sum(am, pm, propagate_missing=propagate_missing)


def average_transit_time(
    am_ivtt: Column,
    am_ovtt: Column,
    pm_ivtt: Column,
    pm_ovtt: Column,
    propagate_missing: bool = False,
) -> Column:
    """Composite transit time: the two period totals (in- plus out-of-vehicle) added and halved."""
    return half_sum(am_ivtt, am_ovtt, pm_ivtt, pm_ovtt, propagate_missing=propagate_missing)

"""Household category flags computed from a row's own values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from motorshed.defaults import (
    INCOME_BREAKS,
    INCOME_FLAGS,
    LOW_INCOME_CUT,
    SIZE_FLAGS,
    VEHICLE_FLAGS,
    WORKER_FLAGS,
)


def _indicator(condition: Column) -> Column:
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def top_coded_flags(value: Column, names: Sequence[str], start: int) -> dict[str, Column]:
    """One-hot flags for ``start, start+1, ...``; the last flag takes every larger value.

    Each flag is a 0/1 integer; a null or NaN value sets none of them (in
    Spark NaN compares above every number, so the top flag needs the guard).
    """
    flags = {}
    for i, name in enumerate(names):
        level = start + i
        if i == len(names) - 1:
            condition = (value >= level) & ~F.isnan(value.cast("double"))
        else:
            condition = value == level
        flags[name] = _indicator(condition)
    return flags


def size_flags(persons: Column, names: Sequence[str] = SIZE_FLAGS) -> dict[str, Column]:
    """Household size flags: 1, 2, 3, 4 and 5 or more persons."""
    return top_coded_flags(persons, names, start=1)


def worker_flags(workers: Column, names: Sequence[str] = WORKER_FLAGS) -> dict[str, Column]:
    """Worker flags: 0, 1, 2 and 3 or more workers."""
    return top_coded_flags(workers, names, start=0)


def vehicle_flags(vehicles: Column, names: Sequence[str] = VEHICLE_FLAGS) -> dict[str, Column]:
    """Vehicle class flags: 0, 1, 2 and 3 or more vehicles."""
    return top_coded_flags(vehicles, names, start=0)


def low_income_flag(hh_inc: Column, cut: float = LOW_INCOME_CUT) -> Column:
    """1 when income is below ``cut``; a missing income gives 0."""
    return _indicator(hh_inc < F.lit(cut))


def income_flags(
    hh_inc: Column, names: Sequence[str] = INCOME_FLAGS, breaks: Sequence[float] = INCOME_BREAKS
) -> dict[str, Column]:
    """Half-open income bands ``[lo, hi)``; the first band starts at 0.

    Negative, missing or top-coded incomes (at or above the last break) fall in no band.
    """
    if len(names) != len(breaks):
        raise ValueError("income flags and breaks must have the same length")
    flags = {}
    low = 0
    for name, high in zip(names, breaks):
        flags[name] = _indicator((hh_inc >= F.lit(low)) & (hh_inc < F.lit(high)))
        low = high
    return flags


def household_flags(
    persons: Column,
    workers: Column,
    hh_inc: Column,
    size_names: Sequence[str] = SIZE_FLAGS,
    worker_names: Sequence[str] = WORKER_FLAGS,
    income_names: Sequence[str] = INCOME_FLAGS,
    income_breaks: Sequence[float] = INCOME_BREAKS,
    low_income_cut: float = LOW_INCOME_CUT,
) -> dict[str, Column]:
    """All size, worker and income flags, in model-input column order."""
    flags = {}
    flags.update(size_flags(persons, size_names))
    flags.update(worker_flags(workers, worker_names))
    flags["dum_income"] = low_income_flag(hh_inc, low_income_cut)
    flags.update(income_flags(hh_inc, income_names, income_breaks))
    return flags

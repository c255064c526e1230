"""Joins against dimension tables whose size is checked before broadcasting.

A dimension is broadcast only when its row count is known to be within a
bound. Counts come from the active ``SizeCatalog`` (the row counts of a job's
dimension tables, each counted once when first needed) or, outside a job,
from counting the table itself. Beyond the bound the join is shuffled with
salted keys, so that one key holding a large share of the fact rows is
spread over many tasks.
"""

from __future__ import annotations

import posixpath
import weakref
from collections.abc import Callable, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorshed.defaults import BROADCAST_MAX_ROWS, SALT_BUCKETS


class SizeCatalog:
    """Row counts of named tables, each counted once, the first time a join needs it.

    A dimension derived from one catalogued table by projection, filter,
    distinct or aggregation has at most that table's rows, so its bound is
    the count of the table whose files it reads. The dimensions given to the
    joins of this package are all of that kind; a table that explodes or
    joins rows must be counted itself (``max_rows`` with no catalog entry).
    """

    def __init__(self, open_table: Callable[[str], DataFrame], paths: Mapping[str, str]):
        self._open = open_table
        self._paths = {name: _local_part(p) for name, p in paths.items()}
        self._rows: dict[str, int] = {}

    def _table_of(self, file: str) -> str | None:
        f = _local_part(file)
        for name, p in self._paths.items():
            if f == p or f.startswith(p + "/"):
                return name
        return None

    def bound(self, dim: DataFrame) -> int | None:
        """Row bound of ``dim`` if every file it reads belongs to one catalogued table."""
        names = {self._table_of(f) for f in dim.inputFiles()}
        if len(names) != 1 or None in names:
            return None
        (name,) = names
        if name not in self._rows:
            self._rows[name] = self._open(name).count()
        return self._rows[name]


def _local_part(path: str) -> str:
    """The path of a file URI without scheme and authority, normalised."""
    return posixpath.normpath(urlparse(path).path or path)


_active: ContextVar[SizeCatalog | None] = ContextVar("motorshed_size_catalog", default=None)
_limit: ContextVar[int | None] = ContextVar("motorshed_broadcast_rows", default=BROADCAST_MAX_ROWS)

# Marks a ``max_rows`` argument left to the current limit (see ``broadcast_limit``).
CURRENT_LIMIT = object()

# Tables whose row count is bounded by another table's (see ``declare_bound``).
_declared: weakref.WeakKeyDictionary[DataFrame, DataFrame] = weakref.WeakKeyDictionary()


@contextmanager
def broadcast_limit(max_rows: int | None):
    """Within the block, broadcast dimensions of at most ``max_rows`` rows (``None``: never)."""
    token = _limit.set(max_rows)
    try:
        yield
    finally:
        _limit.reset(token)


def use_catalog(catalog: SizeCatalog | None) -> None:
    """Make ``catalog`` the source of row bounds for the joins planned from now on in this context."""
    _active.set(catalog)


def fits_broadcast(dim: DataFrame, max_rows: int | None | object = CURRENT_LIMIT) -> bool:
    """Whether ``dim`` is known to hold at most ``max_rows`` rows (by default the current limit)."""
    if max_rows is CURRENT_LIMIT:
        max_rows = _limit.get()
    if max_rows is None:
        return False
    if dim in _declared:
        return fits_broadcast(_declared[dim], max_rows)
    catalog = _active.get()
    bound = catalog.bound(dim) if catalog is not None else None
    if bound is not None:
        return bound <= max_rows
    return dim.limit(max_rows + 1).count() <= max_rows


def small_side(dim: DataFrame, max_rows: int | None | object = CURRENT_LIMIT) -> DataFrame:
    """``dim`` with a broadcast hint when its row count is known to be within ``max_rows``.

    Beyond the bound the table is returned unhinted: the planner shuffles both
    sides and adaptive execution splits skewed partitions of the large side.
    """
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim


def declare_bound(dim: DataFrame, bound: DataFrame) -> DataFrame:
    """Record that ``dim`` has at most as many rows as ``bound`` and return ``dim``.

    For a table built by aggregation, such as one row per zone of a zone
    file, the bound is the file it is keyed on: checking it costs a lookup in
    the job's size catalog instead of running the aggregation twice.
    """
    _declared[dim] = bound
    return dim


def salted_join(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str, buckets: int) -> DataFrame:
    """Shuffle join that spreads every key of ``fact`` over ``buckets`` tasks.

    Each fact row gets a salt from a hash of its own columns (deterministic,
    so a retried task sees the same rows), and the dimension is copied once
    per salt value. Every fact row still meets every dimension row of its
    key, so inner, left, semi and anti joins keep their meaning.
    """
    salt = "_motorshed_salt"
    salted_fact = fact.withColumn(salt, F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in fact.columns]), F.lit(buckets)))
    copies = dim.withColumn(salt, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(buckets - 1).cast("bigint"))))
    return salted_fact.join(copies, [*on, salt], how).drop(salt)


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    size_of: DataFrame | None = None,
    max_rows: int | None | object = CURRENT_LIMIT,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join a large ``fact`` table to a dimension ``dim``: broadcast when small, else salted.

    ``how`` must keep ``fact`` as the streamed side: inner, left, left_semi or
    left_anti. The size check applies to ``size_of`` (the table ``dim`` was
    projected from, when that is the one with a known bound) or to ``dim``.
    A dimension beyond the bound is joined with ``salted_join`` so that a hot
    key cannot pile up in one task; ``salt_buckets=1`` leaves skew to
    adaptive execution.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "leftsemi", "left_anti", "leftanti"):
        raise ValueError(f"join type {how!r} cannot broadcast the dimension side")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dim if size_of is None else size_of, max_rows):
        return fact.join(F.broadcast(dim), keys, how)
    if salt_buckets > 1:
        return salted_join(fact, dim, keys, how, salt_buckets)
    return fact.join(dim, keys, how)

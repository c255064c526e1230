"""A bit table of fixed size that spares most rows a join with few keys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the table. More keys only let more rows pass; the join that follows is exact.
FILTER_BITS = 2**25


def _packed(keys: DataFrame, key: str) -> DataFrame:
    """The table as rows of 64 bits, ``at`` and ``bits``, in which the slot of each 64-bit key is set."""
    slots = keys.select(F.pmod(key, F.lit(FILTER_BITS)).alias("slot"))
    return slots.groupBy(F.expr("slot div 64").alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))


def filter_of(keys: DataFrame, key: str) -> np.ndarray:
    """The table, as 64-bit words, in which the slot of each 64-bit key is set."""
    found = _packed(keys, key).toArrow()
    bits = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def unused(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def marked(rows: DataFrame, key: str, keys: DataFrame, flag: str) -> DataFrame:
    """``rows`` with the column ``flag``: false where ``key`` is surely none of ``keys`` (a table with one 64-bit column).

    Only the bit table is sent to the tasks, so its fixed size bounds what is broadcast.
    """
    at, bits = unused(rows, "bits_at"), unused(rows, "bits")
    table = _packed(keys, keys.columns[0]).withColumnsRenamed({"at": at, "bits": bits})
    slot = F.pmod(key, F.lit(FILTER_BITS))
    found = rows.join(F.broadcast(table), F.floor(slot / 64) == F.col(at), "left")
    return found.withColumn(flag, F.coalesce(F.col(bits).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))) != 0, F.lit(False))).drop(at, bits)


def without(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` is none of ``keys`` (a written table with one 64-bit column); only those that may be are shuffled."""
    flag = unused(rows, "may_be")
    told = marked(rows, key, keys, flag)
    apart = keys.select(F.col(keys.columns[0]).alias(key)).distinct()
    return told.filter(~F.col(flag)).drop(flag).unionByName(told.filter(flag).drop(flag).join(apart, key, "left_anti").select(*rows.columns))


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the slot of each key is set."""
    slots = keys.view(np.uint64) % np.uint64(FILTER_BITS)
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)

"""Keeping every core busy when an input arrives in fewer splits than the cluster has cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """``df`` repartitioned round-robin when it has fewer partitions than the default parallelism.

    Used for inputs whose rows fan out, such as dense matrix rows that explode
    into one cell per zone: a table stored as one row group is read by a
    single task, and every stage that follows it without a shuffle inherits
    that task. On a cluster a large table has far more splits than there are
    cores, so this adds no shuffle there. Call it on a scan, before any join or
    aggregation: counting the partitions of a plan with a shuffle runs that shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df

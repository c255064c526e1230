"""Delimited-text readers for inputs delivered as CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from motorshed.sources.tables import by_position


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All columns of a headed CSV file or folder.

    With a DDL ``schema`` no inference pass is made; Spark binds an explicit
    schema by position, so list the columns in file order. Text ``inf`` and
    ``-inf`` are read as infinities.
    """
    reader = spark.read.option("header", True).option("positiveInf", "inf").option("negativeInf", "-inf")
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_columns(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    where: Column | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Named columns of a CSV file, optionally filtered; Catalyst prunes the rest."""
    df = read_csv(spark, path, schema).select(*columns)
    return df if where is None else df.where(where)


def read_csv_positional(
    spark: SparkSession, path: str, names: Sequence[str], types: Sequence[str]
) -> DataFrame:
    """The first columns of a CSV file by position, whatever their headers."""
    return by_position(read_csv(spark, path), names, types)

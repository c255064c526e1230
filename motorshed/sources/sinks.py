"""Writers for the job outputs and the shared folder they live in."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from motorshed import __version__


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Job outputs and streaming checkpoints are written below it so that they
    outlive any one executor. Raises when the session names none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str, data_root: str) -> str:
    """Output folder of ``job`` over the inputs under ``data_root``.

    The folder is stable for the same inputs and package version, so a rerun
    replaces the tables (and resumes the stream checkpoints) of an earlier
    run, while distinct inputs or versions never share output.
    """
    key = hashlib.sha1(f"{__version__}|{data_root.rstrip('/')}".encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/motorshed/{job}/{key}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it from the shared folder from then on, as loops need it."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the written table.

    An existing table at ``path`` is an error unless ``mode="overwrite"``
    (the jobs replace their own tables this way). Reading the table back
    cuts the lineage, so later steps restart from it rather than
    recomputing the plan after a lost executor.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as headed CSV part files and return the written table; ``mode="overwrite"`` replaces an existing folder."""
    df.write.mode(mode).option("header", True).option("escape", '"').csv(path)
    return df.sparkSession.read.schema(df.schema).option("header", True).option("escape", '"').csv(path)


def write_skim(od: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Store a composite skim with its source period times, one column per core."""
    return write_table(od, path, mode)

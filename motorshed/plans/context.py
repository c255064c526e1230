"""What a job needs: its input tables and the folder it writes to."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from motorshed.operators.joins import SizeCatalog, use_catalog
from motorshed.sources.sinks import run_folder, write_csv, write_table
from motorshed.sources.tables import DIMENSION_TABLES, TableSet


@dataclass
class JobContext:
    """Input tables under ``data_root`` and the output folder of one job over them.

    ``variant`` tells apart runs of the same job over the same tables that
    read some input from elsewhere (such as a folder of arriving files).
    ``households`` names a table of households, such as ``clean_households``
    writes, that is read in place of the person file. With ``csv`` the job's
    tables are written as CSV.
    """

    spark: SparkSession
    data_root: str
    job: str
    variant: str = ""
    households: str | None = None
    csv: bool = False

    def __post_init__(self) -> None:
        self.tables = TableSet(self.spark, self.data_root, {"synth_persons": self.households} if self.households else None)
        self.out = run_folder(self.spark, self.job, self.data_root + ("|" + self.variant if self.variant else ""))
        # Row counts of the dimension tables bound the broadcasts of this job.
        use_catalog(SizeCatalog(self.tables.table, {n: self.tables.path(n) for n in DIMENSION_TABLES}))

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write table ``name`` of this job, replacing an earlier run's, and return it as written.

        The job's folder belongs to the job (see ``run_folder``), so only
        tables this job wrote are ever replaced.
        """
        write = write_csv if self.csv else write_table
        return write(df, f"{self.out}/{name}", mode="overwrite")

    def output_path(self, name: str) -> str:
        return f"{self.out}/{name}"

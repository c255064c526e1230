"""Input tables of the model and the readers that bind their columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Names of the input tables, each stored as ``<root>/<name>.parquet`` or ``<root>/<name>.csv``.
INPUT_TABLES = (
    "taz_zones",
    "zone_skim_index",
    "skim_matrix_rows",
    "auto_skim",
    "transit_skim",
    "block_taz_whole",
    "block_taz_split",
    "taz_employment",
    "taz_group_quarters",
    "taz_land_area",
    "smart_location",
    "synth_persons",
    "household_vehicle_survey",
)


# Zone-, block- and block-group-level tables, bounded by geography rather than
# by the size of the population or the skims.
DIMENSION_TABLES = (
    "taz_zones",
    "zone_skim_index",
    "block_taz_whole",
    "block_taz_split",
    "taz_employment",
    "taz_group_quarters",
    "taz_land_area",
    "smart_location",
)


# Declared schemas of the tables whose columns are bound by name; reading
# with a schema skips inference. The zone files bound by position
# (employment, group quarters, land area) are read with their own headers.
INPUT_SCHEMAS = {
    "taz_zones": "taz bigint, rpa string, taz_name string, county_fips int",
    "zone_skim_index": "taz bigint, row_offset int",
    "skim_matrix_rows": "core string, row_offset int, cells array<double>",
    "auto_skim": "orig bigint, dest bigint, period string, cong_time double",
    "transit_skim": "orig bigint, dest bigint, period string, total_ivtt double, total_ovtt double",
    "block_taz_whole": "block_id bigint, taz bigint",
    "block_taz_split": "block_id bigint, taz bigint, area_fct double",
    "smart_location": (
        "geoid10 bigint, sfips int, cbsa_name string, d3b double, d3bao double, d3bmm3 double, "
        "d3bmm4 double, d3bpo3 double, d3bpo4 double"
    ),
    "synth_persons": (
        "person_id bigint, hid bigint, person_num bigint, age int, sex int, worker int, "
        "blockgroup_id bigint, block_id bigint, persons bigint, workers bigint, hh_inc double, "
        "exported_at timestamp"
    ),
    "household_vehicle_survey": "hid bigint, vehicles int, holdout int",
}

# Person columns that no step of the model reads, so a table of households may lack them.
OPTIONAL_COLUMNS = {"synth_persons": ("person_id", "age", "sex", "worker", "exported_at")}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class TableSet:
    """Lazily opened input tables under one root folder.

    ``tables.synth_persons`` returns the DataFrame of ``<root>/synth_persons.parquet``
    or, where there is none, of the headed CSV file ``<root>/synth_persons.csv``;
    each table is opened once per set. Opening is lazy, so column pruning and
    filters still reach the Parquet scan. ``replaced`` maps table names to
    Parquet tables that are read in their place. A table that lacks a column
    stops the job.
    """

    def __init__(self, spark: SparkSession, root: str, replaced: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.replaced = dict(replaced or {})
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            try:
                found = self.spark.read.parquet(self.path(name))
                if name in INPUT_SCHEMAS:
                    found = self.spark.read.schema(", ".join(_declared(name, found.columns))).parquet(self.path(name))
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND" or name in self.replaced:
                    raise
                found = self._csv(name)
            self._opened[name] = found
        return self._opened[name]

    def _csv(self, name: str) -> DataFrame:
        reader = self.spark.read.option("header", True).option("escape", '"')
        path = f"{self.root.rstrip('/')}/{name}.csv"
        if name not in INPUT_SCHEMAS:
            return reader.option("inferSchema", True).csv(path)
        # Read as text first: a schema given to the reader would bind columns by position.
        text = reader.csv(path)
        fields = [field.split() for field in _declared(name, text.columns)]
        return text.select(*[_parsed(F.col(c), kind).alias(c) for c, kind in fields])

    def path(self, name: str) -> str:
        return self.replaced.get(name) or table_path(self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_TABLES:
            raise AttributeError(name)
        return self.table(name)


def _declared(name: str, found: Sequence[str]) -> list[str]:
    """The declared fields of a table that it has; a missing one that the model reads is an error."""
    fields = INPUT_SCHEMAS[name].split(", ")
    missing = [c for c in (f.split()[0] for f in fields) if c not in found]
    if lacking := [c for c in missing if c not in OPTIONAL_COLUMNS.get(name, ())]:
        # A declared column that the file lacks would read as null.
        raise ValueError(f"table {name} lacks the columns {', '.join(lacking)}; it has {', '.join(found)}")
    return [f for f in fields if f.split()[0] not in missing]


def _parsed(text: Column, kind: str) -> Column:
    """A CSV value as ``kind``; whole numbers may be written with a decimal point, arrays as JSON."""
    if kind.startswith("array"):
        return F.from_json(text, kind)
    return (text.cast("decimal(38,6)") if kind in ("int", "bigint") else text).cast(kind)


def by_position(df: DataFrame, names: Sequence[str], types: Sequence[str]) -> DataFrame:
    """Bind the first ``len(names)`` columns by position, whatever their headers, and cast them."""
    if len(df.columns) < len(names):
        raise ValueError(f"expected at least {len(names)} columns, found {df.columns}")
    return df.select(
        *[F.col(f"`{src}`").cast(t).alias(dst) for src, dst, t in zip(df.columns, names, types)]
    )


def zone_values(df: DataFrame, value_name: str) -> DataFrame:
    """A zone file read by position: first column the zone id, second the value."""
    return by_position(df, ("taz", value_name), ("bigint", "double"))


def employment_by_zone(taz_employment: DataFrame) -> DataFrame:
    """``(taz, emp)`` from the first two columns of the employment file."""
    return zone_values(taz_employment, "emp")


def group_quarters_by_zone(taz_group_quarters: DataFrame) -> DataFrame:
    """``(taz, gq_pop)`` from the first two columns of the group-quarters file."""
    return zone_values(taz_group_quarters, "gq_pop")


def land_area_by_zone(taz_land_area: DataFrame) -> DataFrame:
    """``(taz, land_area)`` from the first two columns of the land-area file."""
    return zone_values(taz_land_area, "land_area")

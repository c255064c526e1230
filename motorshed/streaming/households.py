"""Streaming household scoring and running zone totals.

Person files arriving in a folder are read as a stream; the crosswalks and
the zone and block-group feature tables are static. Every arriving head row
is assigned, scored and, for the totals, split over its block's pieces. The
checkpoint under the session's shared folder records which files and which
aggregation state each micro-batch saw, so a restart after a stop neither
loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motorshed.defaults import TOTAL_FLAGS, VEHICLE_FLAGS
from motorshed.functions.model import ModelSpec, require_terms, shipped_spec
from motorshed.operators import households as hh
from motorshed.operators import scoring as sc
from motorshed.operators import summary as su
from motorshed.plans.context import JobContext
from motorshed.plans.features import write_feature_tables
from motorshed.sources.tables import INPUT_SCHEMAS, TableSet

SCORE_COLUMNS = ("hid", "block_id", "taz", "log_veh", "vehicles", *VEHICLE_FLAGS)


def person_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Person rows of the Parquet files at ``path`` (a folder, or one file) as a stream in arrival order.

    New files landing in the folder are picked up by later micro-batches.
    """
    static = spark.read.schema(INPUT_SCHEMAS["synth_persons"]).parquet(path)
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = static.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").rsplit("/", 1)[-1]):
        folder, name = files[0].rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def content_key(spark: SparkSession, path: str) -> str:
    """A text that changes when a file at ``path`` is added, removed or replaced; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    own = F.xxhash64("path", "length", "modificationTime")
    return str(tuple(files.agg(F.count("*"), F.bit_xor(own)).first()))


def scored_households(
    persons: DataFrame,
    tables: TableSet,
    access: DataFrame,
    activity: DataFrame,
    intersections: DataFrame,
    spec: ModelSpec | None = None,
) -> DataFrame:
    """Scored head rows of ``persons`` (batch or stream); rows without a skim zone give nothing."""
    spec = spec or shipped_spec()
    inputs = hh.assemble_inputs(
        hh.household_heads(persons), tables.block_taz_whole, intersections, access, activity, placeholders=False
    )
    require_terms(spec, inputs.columns)
    return sc.score_households(inputs, spec)


def start_household_scoring(
    scores: DataFrame, sink: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Append scored rows to the Parquet table at ``sink``; the file sink commits each batch once."""
    writer = scores.select(*SCORE_COLUMNS).writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
    return writer.start(sink)


def running_share_counts(scores: DataFrame, block_split: DataFrame) -> DataFrame:
    """Per zone and block share, how many households so far have each of the 17 flags.

    The state holds whole numbers; shares are applied and sums rounded each
    time the totals are written, never to increments.
    """
    return su.share_counts(su.split_households(scores, block_split), "taz")


def start_zone_totals(
    counts: DataFrame, table: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Keep the Parquet table at ``table`` equal to the totals of the current ``counts``, one row per zone.

    Each micro-batch emits the complete counts (bounded by the crosswalk) and
    replaces the table; replaying a batch after a restart writes the same rows
    again.
    """

    def replace(batch: DataFrame, _batch_id: int) -> None:
        su.ordered_by_key(su.totals_of(batch, "taz"), "taz").write.mode("overwrite").parquet(table)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(replace)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
    return writer.start()


def _stream_context(
    spark: SparkSession, data_root: str, job: str, persons_path: str | None, max_files_per_trigger: int | None
):
    # Files arriving in a folder belong to one stream; a replaced person table starts a new one.
    table = TableSet(spark, data_root).path("synth_persons")
    ctx = JobContext(spark, data_root, job, persons_path or content_key(spark, table))
    access, activity, intersections = write_feature_tables(ctx)
    persons = person_stream(spark, persons_path or ctx.tables.path("synth_persons"), max_files_per_trigger)
    return ctx, scored_households(persons, ctx.tables, access, activity, intersections)


def stream_household_scoring(
    spark: SparkSession, data_root: str, persons_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Score person rows as a stream until caught up; returns the household score table.

    Persons come from ``persons_path`` (a folder that files arrive in) or
    else the person table under ``data_root``. Running again resumes from
    the checkpoint and scores only files that arrived since.
    ``max_files_per_trigger`` caps the files of one micro-batch.
    """
    ctx, scores = _stream_context(spark, data_root, "stream_household_scoring", persons_path, max_files_per_trigger)
    sink = ctx.output_path("household_scores")
    start_household_scoring(scores, sink, ctx.output_path("checkpoints/household_scores")).awaitTermination()
    return spark.read.parquet(sink)


def stream_zone_vehicle_totals(
    spark: SparkSession, data_root: str, persons_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep zone totals current over the person stream until caught up; returns the totals table."""
    ctx, scores = _stream_context(spark, data_root, "stream_zone_vehicle_totals", persons_path, max_files_per_trigger)
    table = ctx.output_path("zone_totals")
    counts = running_share_counts(scores, ctx.tables.block_taz_split)
    start_zone_totals(counts, table, ctx.output_path("checkpoints/zone_totals")).awaitTermination()
    return spark.read.parquet(table).select("taz", *TOTAL_FLAGS)

"""Streaming ingest of event files as they land.

The file source hands each new file to exactly one micro-batch (progress is in
the checkpoint; a path seen once is never read again, even if rewritten).  Each
micro-batch is a static DataFrame in ``foreachBatch``, where a file's lines are
validated, and accepted or rejected whole.

Replaying a micro-batch after a failure must neither duplicate nor lose rows.
Each batch has its own folder in every lake partition, named after the files
it reads, and a replay replaces that folder whatever an earlier attempt left.
Files that another batch already brought, as after a lost checkpoint, are left out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourtally.functions.eventtime import utc_day, utc_hour
from hourtally.operators.events import UNIT, event_file_lines
from hourtally.operators.rollup import rollup_rows
from hourtally.schemas import LAKE_COLUMNS, LAKE_PARTITIONS, LAKE_SCHEMA
from hourtally.sinks.stage import export_rollup
from hourtally.sources.lines import parse_lines
from hourtally.sources.tables import path_exists

SOURCE_FILE = "_source_file"
BATCH = "file_batch"
STREAM_LAKE_SCHEMA = T.StructType(
    [f for f in LAKE_SCHEMA.fields if f.name not in LAKE_PARTITIONS]
    + [T.StructField(SOURCE_FILE, T.StringType())]
    + [f for f in LAKE_SCHEMA.fields if f.name in LAKE_PARTITIONS]
    + [T.StructField(BATCH, T.StringType())]
)
QUARANTINE_SCHEMA = "object_key string, line_no int, event_origin string, reason string, body string"
REJECTED_SCHEMA = "object_key string, event_origin string, folder_day string, lines bigint, invalid_lines bigint, first_bad_line int, reason string"


@dataclass
class StreamTargets:
    """Where a stream writes: its own lake root, quarantine, rejected-file report, rollup stage."""

    lake_root: str | None = None
    quarantine_root: str | None = None
    rejected_root: str | None = None
    rollup_stage_root: str | None = None


def event_file_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under landing_root/{folder}/{origin}/{day}/ as text lines, oldest first, however old they are."""
    reader = spark.readStream.format("text").option("latestFirst", "false").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Day folders are listed as wholes: with files as paths, Spark would list each file by itself, and several times.
    return reader.load(landing_root.rstrip("/") + "/*/*/*").select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("written_at"),
    )


def landed_key(landing_root: str) -> Column:
    """The object key of a line's file: its ``file_path`` below the landing root.

    Plain text steps, since every line passes here.
    """
    root = landing_root.rstrip("/").split(":", 1)[-1] + "/"
    raw = F.col("file_path")
    path = F.when(raw.contains("%"), F.url_decode(F.regexp_replace(raw, r"\+", "%2B"))).otherwise(raw)
    at = F.instr(path, root)
    return F.when(at > 0, F.substr(path, at + F.lit(len(root)))).otherwise(path)


def placed_lines(batch: DataFrame, landing_root: str) -> DataFrame:
    """(object_key, position, body) of one micro-batch.

    A gzipped file is read in order by one task, so the positions of its lines
    follow each other, and a line's number is its distance from the file's first.
    """
    return batch.select(landed_key(landing_root).alias("object_key"), F.monotonically_increasing_id().alias("position"), "body")


def _append_new(df: DataFrame, root: str, key_cols: list[str], partition_cols: list[str] | None = None) -> None:
    """Append rows whose key is not yet in the table at ``root`` (replay-safe append)."""
    spark = df.sparkSession
    if path_exists(spark, root):
        existing = spark.read.parquet(root).select(*key_cols).distinct()
        df = df.join(existing, key_cols, "left_anti")
    writer = df.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(root)


def process_event_batch(batch: DataFrame, origins: DataFrame, landing_root: str, targets: StreamTargets) -> None:
    """Validate one micro-batch of event files and write it to the configured targets."""
    spark = batch.sparkSession
    lines = placed_lines(batch, landing_root)
    # Only the lake needs the events' payloads, and only broken lines are kept as text.
    parsed = parse_lines(event_file_lines(lines, origins), payload=targets.lake_root is not None)
    parsed = parsed.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body"))).cache()
    try:
        first = F.min(F.when(F.col("reason").isNotNull(), F.struct("position", "reason")))
        per_file = parsed.groupBy("object_key", *UNIT).agg(
            F.count(F.lit(1)).alias("lines"), F.count("reason").alias("invalid_lines"), first.alias("first"),
            F.min("position").alias("start"),
        )
        line_no = (F.col("position") - F.col("start") + 1).cast("int")
        refused = per_file.where(F.col("invalid_lines") > 0).select(
            "object_key", *UNIT, "lines", "invalid_lines", "start", "first.position", "first.reason"
        )
        rejected = refused.select(
            "object_key", *UNIT, "lines", "invalid_lines", line_no.alias("first_bad_line"), "reason"
        )
        if targets.rejected_root:
            _append_new(rejected, targets.rejected_root, ["object_key"])
        if targets.quarantine_root:
            bad = parsed.where(F.col("reason").isNotNull()).join(refused.select("object_key", "start"), "object_key").select(
                "object_key", line_no.alias("line_no"), "event_origin", "reason", "body"
            )
            _append_new(bad, targets.quarantine_root, ["object_key", "line_no"])
        if targets.lake_root is None:
            return
        accepted = parsed.join(rejected.select("object_key"), "object_key", "left_anti").where(
            F.col("occurred_at").isNotNull()
        )
        files = per_file.agg(F.lower(F.hex(F.bit_xor(F.xxhash64("object_key"))))).first()[0]
        rows = (
            accepted.withColumn("occurred_at_date_utc", utc_day("occurred_at"))
            .withColumn("occurred_at_hour_utc", utc_hour("occurred_at"))
            .withColumn(SOURCE_FILE, F.col("object_key"))
            .withColumn(BATCH, F.lit(files))
            .select(*[f.name for f in STREAM_LAKE_SCHEMA.fields])
        )
        touched = [r.asDict() for r in rows.select(*LAKE_PARTITIONS).distinct().collect()]
        if touched:
            days = sorted({t["occurred_at_date_utc"] for t in touched})
            if path_exists(spark, targets.lake_root):
                done = (
                    spark.read.schema(STREAM_LAKE_SCHEMA).parquet(targets.lake_root)
                    .where(F.col("occurred_at_date_utc").isin(days) & (F.col(BATCH) != files))
                    .select(SOURCE_FILE, *LAKE_PARTITIONS).distinct()
                )
                fresh = rows.join(done, [SOURCE_FILE, *LAKE_PARTITIONS], "left_anti")
            else:
                fresh = rows
            (
                fresh.hint("rebalance", *LAKE_PARTITIONS).write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic").partitionBy(*LAKE_PARTITIONS, BATCH)
                .parquet(targets.lake_root)
            )
            if targets.rollup_stage_root:
                slices = spark.createDataFrame(
                    [(t["occurred_at_hour_utc"], t["event_origin"]) for t in touched],
                    "occurred_at_hour_utc string, event_origin string",
                ).distinct()
                lake = read_stream_lake(spark, targets.lake_root).where(F.col("occurred_at_date_utc").isin(days))
                lake = lake.join(F.broadcast(slices), ["occurred_at_hour_utc", "event_origin"], "left_semi")
                export_rollup(spark, rollup_rows(lake), targets.rollup_stage_root, slices=slices)
    finally:
        parsed.unpersist()


def read_stream_lake(spark: SparkSession, lake_root: str) -> DataFrame:
    """The streamed lake's nine columns (its source-file and batch columns are for replays only)."""
    if not path_exists(spark, lake_root):
        return spark.createDataFrame([], LAKE_SCHEMA)
    return spark.read.schema(STREAM_LAKE_SCHEMA).parquet(lake_root).select(*LAKE_COLUMNS)


def read_rejected_files(spark: SparkSession, rejected_root: str) -> DataFrame:
    """The files that a stream rejected whole, each with its counts and its first invalid line and that line's fault."""
    if not path_exists(spark, rejected_root):
        return spark.createDataFrame([], REJECTED_SCHEMA)
    return spark.read.schema(REJECTED_SCHEMA).parquet(rejected_root)


def run_event_stream(spark: SparkSession, landing_root: str, origins: DataFrame, checkpoint: str,
                     targets: StreamTargets, available_now: bool = True, max_files_per_trigger: int | None = None,
                     processing_time: str | None = None):
    """Start the file stream with ``process_event_batch``; with ``available_now`` run until caught up."""
    origins = origins.select("origin", "listing_prefix").cache()
    stream = event_file_stream(spark, landing_root, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, _batch_id: process_event_batch(df, origins, landing_root, targets)
    )
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=processing_time or "1 minute").start()


def hourly_counts_stream(spark: SparkSession, landing_root: str, origins: DataFrame,
                         watermark: str = "24 hours") -> DataFrame:
    """Streaming counts per one-hour UTC window, origin and event type.

    A stateful streaming aggregation: the watermark on event time bounds the
    state, and events later than the watermark are dropped.  Lines are checked
    one by one here (a stream of lines cannot see a whole file); invalid lines
    and lines without a time are not counted.  Events stamped later than their
    file was written count in their own hour, but do not move the watermark: one
    wrong clock would otherwise drop everyone's on-time events.
    """
    raw = event_file_stream(spark, landing_root)
    lines = raw.select(landed_key(landing_root).alias("object_key"), F.lit(0).alias("line_no"), "body", "written_at")
    parsed = parse_lines(event_file_lines(lines, origins.select("origin", "listing_prefix")), payload=False)
    events = parsed.where(F.col("reason").isNull())
    ahead = F.col("occurred_at") > F.col("written_at")
    return (
        events.where(~ahead).withWatermark("occurred_at", watermark).union(events.where(ahead))
        .groupBy(F.window("occurred_at", "1 hour"), "event_origin", "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            utc_hour(F.col("window.start")).alias("occurred_at_hour_utc"),
            "event_origin",
            "event_type",
            "events",
        )
    )

"""Keeping the table of unaggregated events equal to the lake.

A ledger remembers which files every lake partition had when it was loaded.  A partition whose
files have changed since is read again and replaces that partition of the table, so rewritten
partitions never count twice.  File paths stay on the executors: changed partitions are read
through the lake's folder, with all others pruned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourtally.operators.loading import read_footers
from hourtally.schemas import EVENTS_RAW_TABLE, LAKE_COLUMNS, LAKE_PARTITIONS, LAKE_SCHEMA
from hourtally.sinks.tables import clear_partitions, ensure_table, overwrite_partitions
from hourtally.sources.listing import list_objects
from hourtally.sources.stage import decoded_file_path
from hourtally.sources.tables import path_exists

LEDGER_SCHEMA = ", ".join(f"{c} string" for c in LAKE_PARTITIONS) + ", file string, version long, status string, file_rows long, load_time timestamp"
#: Parquet types that lake columns may have, by column.
_TYPES = {"a_unique_identifier": "int32", "another_id": "int32", "occurred_at": "timestamp.*"}


def lake_files(spark: SparkSession, lake_root: str) -> DataFrame:
    """The lake's data files: partition columns, file (path below the lake), version, file_path."""
    listed = list_objects(spark, lake_root).where(F.col("object_key").endswith(".parquet"))

    def value(name: str):
        text = F.regexp_extract("object_key", f"(^|/){name}=([^/]*)/", 2)
        return F.url_decode(F.regexp_replace(text, r"\+", "%2B")).alias(name)

    version = F.xxhash64("object_key", "size_bytes", "last_modified")
    return listed.select(*(value(c) for c in LAKE_PARTITIONS), F.col("object_key").alias("file"), version.alias("version"), "file_path")


def _last_load(spark: SparkSession, ledger_root: str) -> DataFrame:
    """What the ledger last noted for each partition, one row per file; emptied partitions have one without a file."""
    if not path_exists(spark, ledger_root):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    newest = F.max("load_time").over(Window.partitionBy(*LAKE_PARTITIONS))
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_root).withColumn("newest", newest).where("load_time = newest").drop("newest")


def _contents(files: DataFrame, name: str) -> DataFrame:
    return files.where("file is not null").groupBy(*LAKE_PARTITIONS).agg(F.struct(F.count("*"), F.bit_xor("version")).alias(name))


def _damaged(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The files that cannot be read whole as lake data: file_path, file_rows (null for these), readable.

    A file is good if its footer opens, its columns have the lake's types, and
    as many rows come back as the footer tells when every column is decoded.
    """
    wrong = F.lit(False)
    for field in LAKE_SCHEMA.fields:
        if field.name not in LAKE_PARTITIONS:
            kind = _TYPES.get(field.name, "(large_)?string")
            wrong |= F.col("layout").rlike(f"(?i)(^|,){field.name}:") & ~F.col("layout").rlike(f"(?i)(^|,){field.name}:{kind}(,|$)")
    return read_footers(files).select("file_path", "footer_rows", (F.col("readable") & ~F.coalesce(wrong, F.lit(True))).alias("readable"))


def load_events_raw(spark: SparkSession, lake_root: str, ledger_root: str, table: str = EVENTS_RAW_TABLE,
                    location: str | None = None) -> DataFrame:
    """Bring the table up to date with the lake; report every lake file.

    Afterwards the table holds one row per row of every readable lake file, with
    the lake's nine columns, matched by name whatever their case.  Files that
    cannot be read are skipped whole.  Report: the partition, file, status
    ('loaded', 'seen_before' or 'skipped'), file_rows (null if skipped) and
    rows_loaded (of files loaded now).  The table is written before the ledger,
    so a stopped load is repeated by the next one.
    """
    ensure_table(spark, table, LAKE_SCHEMA, LAKE_PARTITIONS, location)
    parts = list(LAKE_PARTITIONS)
    files, before = lake_files(spark, lake_root).cache(), _last_load(spark, ledger_root).cache()
    both = _contents(files, "now").join(_contents(before, "then"), parts, "full")
    changed = both.where(~F.col("now").eqNullSafe(F.col("then"))).select(*parts, F.col("now").isNull().alias("gone")).cache()
    present = F.broadcast(changed.where("not gone").select(*parts))  # partitions, not files

    new_files = files.join(present, parts, "left_semi")
    footers = _damaged(files, new_files).cache()
    unreadable = footers.where("not readable").select("file_path")
    checked = _changed_rows(spark, lake_root, present).join(unreadable, "file_path", "left_anti")
    decoded = checked.groupBy("file_path").agg(F.count("*").alias("rows_read"), F.bit_xor(F.xxhash64(*LAKE_COLUMNS)).alias("sum"))
    all_read = (F.col("rows_read") == F.col("footer_rows")) & F.col("sum").isNotNull()
    whole = footers.join(decoded, "file_path", "left").withColumn(
        "good", F.col("readable") & F.coalesce(all_read, F.col("footer_rows") == 0))
    judged = new_files.join(whole.select("file_path", "good", "footer_rows"), "file_path").cache()

    good_rows = _changed_rows(spark, lake_root, present).join(judged.where("not good").select("file_path"), "file_path", "left_anti")
    written = overwrite_partitions(good_rows.hint("rebalance", *parts), table, parts)
    done = {tuple(p[c] for c in parts) for p in written["partitions"]}
    clear_partitions(spark, table, [p for p in (r.asDict() for r in changed.select(*parts).collect()) if tuple(p.values()) not in done])

    stamp = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    old = before.where("status <> 'skipped'").select("file", "version", F.lit(True).alias("old"))
    report = judged.join(old, ["file", "version"], "left").select(
        *parts, "file", "version",
        F.when(~F.col("good"), "skipped").when(F.col("old"), "seen_before").otherwise("loaded").alias("status"),
        F.when(F.col("good"), F.col("footer_rows")).alias("file_rows"), stamp.alias("load_time"))
    nothing = [F.lit(None).cast(kind) for kind in ("string", "long", "string", "long")]
    gone = changed.where("gone").select(*parts, *nothing, stamp)
    report.union(gone).write.mode("append").parquet(ledger_root)
    for df in (files, before, changed, footers, judged):
        df.unpersist()

    status = F.when((F.col("status") == "loaded") & (F.col("load_time") < stamp), "seen_before").otherwise(F.col("status"))
    return _last_load(spark, ledger_root).where("file is not null").withColumn("status", status).select(
        *parts, "file", "status", "file_rows", F.when(F.col("status") == "loaded", F.col("file_rows")).otherwise(0).alias("rows_loaded"))


def _changed_rows(spark: SparkSession, lake_root: str, partitions: DataFrame) -> DataFrame:
    """The lake's rows in the given partitions with their file; pages that cannot be read end a file early."""
    if not path_exists(spark, lake_root):
        return spark.createDataFrame([], LAKE_SCHEMA).withColumn("file_path", F.lit(""))
    rows = spark.read.schema(LAKE_SCHEMA).option("ignoreCorruptFiles", "true").parquet(lake_root)
    return rows.select(*LAKE_COLUMNS, decoded_file_path().alias("file_path")).join(partitions, list(LAKE_PARTITIONS), "left_semi")

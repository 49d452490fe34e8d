"""Event files as lines: (object_key, line_no, body).

The lines table is the shared input of validation, ingest and every audit.  It
comes from reading gzipped newline-delimited JSON files as text; gzip files do
not split, so one file is read in order by one task and its line numbers are
a row number over the read position.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourtally.functions.eventtime import parse_event_time
from hourtally.functions.once import computed_once
from hourtally.functions.payload import invalid_reason, json_payload, parse_body
from hourtally.schemas import LINES_SCHEMA
from hourtally.sources.tables import path_exists


def read_event_lines(spark: SparkSession, paths: str | Sequence[str], root: str | None = None) -> DataFrame:
    """Read event files as text, one row per line with its 1-based number.

    ``object_key`` is the file path relative to ``root`` when given, else the
    full path.  Missing paths read as no lines: an empty or absent folder is a
    normal, empty input.
    """
    plist = [p for p in ([paths] if isinstance(paths, str) else list(paths)) if path_exists(spark, p)]
    if not plist:
        return spark.createDataFrame([], LINES_SCHEMA)
    raw = (
        spark.read.option("recursiveFileLookup", "true").text(plist)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("value").alias("body"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    w = Window.partitionBy("file_path").orderBy("_pos")
    key = F.col("file_path")
    if root is not None:
        key = F.regexp_replace(key, r"^.*?" + re.escape(root.rstrip("/").split(":", 1)[-1]) + "/", "")
    return raw.select(key.alias("object_key"), F.row_number().over(w).cast("int").alias("line_no"), "body")


def spread_lines(lines: DataFrame) -> DataFrame:
    """Spread lines over all cores when the input has fewer splits than cores.

    Parsing is the CPU-heavy step.  A small input stored in a few large row
    groups would otherwise be parsed by a few tasks; it is then redistributed
    round-robin.  With many input splits, the normal case for large inputs,
    the lines are returned unchanged and nothing is shuffled.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def parse_lines(lines: DataFrame, payload: bool = True) -> DataFrame:
    """Add the parsed event columns and ``reason`` (NULL for a valid line).

    Columns added: the six event values (ids as int, ``occurred_at`` as an
    instant, ``raw`` as JSON text) and ``reason``.  The body is parsed once and
    every check is evaluated once per line, whatever filters follow.  Without ``payload`` only the checked
    keys and the event type are extracted (``source`` and ``raw`` are NULL), for
    passes that only need validity, ids, type or time.
    """
    p = F.col("_p")
    staged = lines.withColumn("_p", parse_body("body", payload)).withColumn("_t", parse_event_time(p["occurred_at"]))
    reason = invalid_reason("body", p, F.col("_t")).alias("reason")
    checked = staged.select(*lines.columns, computed_once(F.struct(reason, F.col("_t").alias("time"), p.alias("values"))).alias("_c"))
    ok, p = F.col("_c.reason").isNull(), F.col("_c.values")
    return checked.select(
        *lines.columns,
        "_c.reason",
        F.when(ok, p["a_unique_identifier"].try_cast("int")).alias("a_unique_identifier"),
        F.when(ok, p["another_id"].try_cast("int")).alias("another_id"),
        F.when(ok, p["event_type"]).alias("event_type"),
        F.when(ok, F.col("_c.time")).alias("occurred_at"),
        (F.when(ok, p["source"]) if payload else F.lit(None).cast("string")).alias("source"),
        (F.when(ok, json_payload(p["raw"], F.col("body"))) if payload else F.lit(None).cast("string")).alias("raw"),
    )


def strict_events(lines: DataFrame) -> DataFrame:
    """Six event columns plus object_key; raises on the first invalid line.

    The failure is raised while the rows are produced, so an action on the
    result fails instead of returning partial rows.
    """
    parsed = parse_lines(lines)
    guard = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(F.format_string("invalid event line %s:%d (%s)", "object_key", "line_no", "reason")),
    )
    # A filter is never pruned away, so even a row count validates every line.
    return parsed.where(guard.isNull()).select(
        "a_unique_identifier", "another_id", "event_type", "occurred_at", "source", "raw", "object_key",
    )


def read_events_json(spark: SparkSession, paths: str | Sequence[str], root: str | None = None) -> DataFrame:
    """Read gzipped NDJSON event files as the six declared columns, failing on bad input."""
    return strict_events(read_event_lines(spark, paths, root))

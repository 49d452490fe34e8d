"""Object listings as file manifests (one row per object, contents never read)."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourtally.functions.keys import folder_day, folder_prefix
from hourtally.functions.once import computed_once
from hourtally.schemas import DEFAULT_LISTING_ROOT, DEFAULT_ORIGINS
from hourtally.sources.tables import path_exists


def origins_frame(spark: SparkSession, origins: Sequence[str] = DEFAULT_ORIGINS,
                  listing_root: str = DEFAULT_LISTING_ROOT) -> DataFrame:
    """The configured origins as a table (origin, position, listing_prefix)."""
    rows = [(o, i, f"{listing_root}{o}/") for i, o in enumerate(origins)]
    return spark.createDataFrame(rows, "origin string, position int, listing_prefix string")


def configured_origins(origins: DataFrame) -> DataFrame:
    """(listing_prefix, event_origin) of each configured origin.

    The origin table is configuration of a fixed handful of rows, so joins
    against it are broadcast.
    """
    return F.broadcast(origins.select("listing_prefix", F.col("origin").alias("event_origin")))


def attach_origin_folder(df: DataFrame, origins: DataFrame, key: str = "object_key") -> DataFrame:
    """Keep rows whose key lies directly in a configured origin's valid day folder.

    Adds ``event_origin`` (from the folder, not from the event) and ``folder_day``.
    Keys elsewhere, such as other top-level folders, are dropped.
    """
    folder = F.struct(folder_prefix(key).alias("listing_prefix"), folder_day(key).alias("folder_day"))
    tagged = df.select("*", computed_once(folder).alias("_folder")).select(*df.columns, "_folder.*")
    return (
        tagged.join(configured_origins(origins), "listing_prefix", "inner")
        .where(F.col("folder_day").isNotNull())
        .drop("listing_prefix")
    )


def is_event_file(key, size) -> F.Column:
    k = F.col(key) if isinstance(key, str) else key
    s = F.col(size) if isinstance(size, str) else size
    return k.endswith(".json.gz") & (s > 0)


def source_file_manifest(listing: DataFrame, origins: DataFrame) -> DataFrame:
    """Every listed object under a configured origin's day folders, with no suffix filter."""
    return attach_origin_folder(listing, origins).select(
        "object_key",
        "event_origin",
        "folder_day",
        "size_bytes",
        "last_modified",
        is_event_file("object_key", "size_bytes").alias("is_event_file"),
    )


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """List a storage folder recursively like an object listing: key, size, modified.

    Uses the binary-file source with only metadata columns selected, so no file
    content is read.  Keys are relative to ``root``.
    """
    base = root.rstrip("/") + "/"
    if not path_exists(spark, base):
        return spark.createDataFrame([], "object_key string, size_bytes bigint, last_modified timestamp, file_path string")
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
        .select("path", "length", "modificationTime")
    )
    rel = F.regexp_replace(F.col("path"), r"^.*?" + re.escape(base.split(":", 1)[-1].lstrip("/")), "")
    return files.select(
        rel.alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
        F.col("path").alias("file_path"),
    )

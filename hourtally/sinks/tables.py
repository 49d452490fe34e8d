"""Partitioned Parquet tables in the session catalog, replaced partition by partition.

Writes use dynamic partition overwrite: only partitions that receive rows are
replaced, all others keep their files.  A requested partition that receives no
rows is cleared with a static ``INSERT OVERWRITE ... PARTITION (...)`` of an
empty query, which lets Spark's own commit protocol remove its files.
"""

from __future__ import annotations

import hashlib
from urllib.parse import unquote
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourtally.sources.tables import path_exists


def table_name_for(prefix: str, location: str) -> str:
    """A stable catalog name for the table stored at ``location``."""
    return f"{prefix}_{hashlib.sha1(location.encode()).hexdigest()[:16]}"


def _quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, partition_cols: Sequence[str],
                 location: str | None = None) -> str:
    """CREATE TABLE IF NOT EXISTS with the given schema, partitioned as given.

    The table itself declares dynamic partition overwrite, so an overwrite
    replaces only the partitions it writes whatever the session setting is.
    When the table is first registered over a location that already holds
    data, its partition folders are recovered into the catalog.
    """
    existed = spark.catalog.tableExists(name)
    cols = ", ".join(f"{_quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(_quote_ident(c) for c in partition_cols)
    loc = f" LOCATION {sql_string(location)}" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"OPTIONS ('partitionOverwriteMode' 'dynamic') PARTITIONED BY ({parts}){loc}"
    )
    if not existed and location and path_exists(spark, location):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def overwrite_partitions(df: DataFrame, name: str, partition_cols: Sequence[str] = ()) -> dict:
    """Replace exactly the partitions that ``df`` has rows for.

    With ``partition_cols`` the write also observes which partitions it wrote
    (an observed metric gathered during the same job, bounded by the number of
    partitions, not rows) and how many rows; returned as
    ``{"partitions": [dict, ...], "rows": n}``.  Files that a stopped run left in
    such a partition are replaced too, whether or not the catalog knows them.
    """
    cols = df.sparkSession.table(name).columns
    out = df.select(*cols)
    if not partition_cols:
        out.write.insertInto(name, overwrite=True)
        return {}
    obs = Observation(f"written-{name}")
    out = out.observe(obs, F.collect_set(F.struct(*partition_cols)).alias("parts"), F.count(F.lit(1)).alias("rows"))
    out.write.insertInto(name, overwrite=True)
    got = obs.get
    return {"partitions": [r.asDict() for r in got["parts"]], "rows": got["rows"]}


def table_partitions(spark: SparkSession, name: str, prefix: Mapping[str, str] | None = None) -> list[dict]:
    """The table's partitions from the catalog (metadata only, no file is read).

    ``prefix`` fixes leading partition columns, so the catalog returns only
    partitions below them (one day of a lake instead of all its years).
    """
    spec = ""
    if prefix:
        spec = " PARTITION (" + ", ".join(f"{_quote_ident(k)} = {sql_string(v)}" for k, v in prefix.items()) + ")"
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {name}{spec}").collect():
        spec = {}
        for part in row[0].split("/"):
            key, value = part.split("=", 1)
            spec[unquote(key)] = None if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value)
        out.append(spec)
    return out


def clear_partitions(spark: SparkSession, name: str, specs: Iterable[Mapping[str, str]]) -> int:
    """Empty each fully specified partition; returns how many were cleared."""
    table = spark.table(name)
    specs = list(specs)
    if not specs:
        return 0
    part_cols = set(specs[0].keys())
    data_fields = [f for f in table.schema.fields if f.name not in part_cols]
    select_list = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {_quote_ident(f.name)}" for f in data_fields
    )
    for spec in specs:
        part = ", ".join(f"{_quote_ident(k)} = {sql_string(v)}" for k, v in spec.items())
        spark.sql(f"INSERT OVERWRITE {name} PARTITION ({part}) SELECT {select_list} WHERE false")
    return len(specs)

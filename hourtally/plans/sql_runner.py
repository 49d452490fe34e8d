"""Running SQL text or a SQL file with named values and identifier parameters.

Values are bound with Spark's named parameter markers (``:name``); tables and
columns chosen at run time use ``IDENTIFIER(:name)``.  Nothing is spliced into
the text, so values cannot change the statement.  The result is a lazy
DataFrame.
"""

from __future__ import annotations

from importlib import resources
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def read_sql_file(spark: SparkSession, path: str) -> str:
    """The text of a SQL file on any Hadoop-readable path."""
    return spark.read.text(path, wholetext=True).first()[0]


def packaged_sql(name: str) -> str:
    """The text of a SQL file shipped with this package (``plans/sql/{name}.sql``)."""
    return resources.files("hourtally.plans").joinpath("sql", f"{name}.sql").read_text()


def run_sql(spark: SparkSession, text_or_path: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run SQL text, or the file it names when it ends in '.sql', with named arguments."""
    text = read_sql_file(spark, text_or_path) if text_or_path.strip().endswith(".sql") else text_or_path
    return spark.sql(text, args=args or {})

"""Keeping Spark from computing an expensive value again."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(value: Column) -> Column:
    """The value as a column of its own, one output row per input row; for ``select``.

    Spark moves a filter below a projection and repeats the projected expressions
    in it, once per mention.  A parsed line would then be parsed many times.
    Filters on the output of ``explode`` stay above it and read the value.
    """
    return F.explode(F.array(value))

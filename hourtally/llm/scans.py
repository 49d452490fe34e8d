"""Sums along the order of a whole table, without bringing a key's rows into one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourtally.llm.components import saved


def in_order(rows: DataFrame, order: Sequence[str | Column], keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of the rows, sorted over all partitions; ``part`` numbers the partitions in order."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(ordered.select(*keep, F.spark_partition_id().alias("part")))


def _within(keys: np.ndarray, values: np.ndarray, last: tuple[int, np.ndarray] | None) -> np.ndarray:
    """Running totals of the rows of ``values`` among equal, adjacent keys; ``last`` is the row before."""
    totals = np.cumsum(values, axis=0)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    before = np.where((starts == 0)[:, None], 0, totals[starts - 1])
    if last is not None and last[0] == keys[0]:
        before[0] -= last[1]
    return totals - np.repeat(before, np.diff(np.append(starts, len(keys))), axis=0)


def running_sums(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Adds the arrays ``before`` and ``after``: totals of the columns up to each row, without and with it.

    ``rows`` come from ``in_order``; the totals start anew with every value of ``key``, a
    column of longs that comes first in that order.  Totals wrap at 64 bits.  The driver sees
    one row for each partition.
    """
    columns = list(columns)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, tuple[int, np.ndarray]]]:
        last = None
        for batch in batches:
            if len(batch):
                keys, values = batch[key].to_numpy(np.int64), batch[columns].to_numpy(np.int64)
                after = _within(keys, values, last)
                last = int(keys[-1]), after[-1]
                yield batch, values, after, last

    def summary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = last = None
        for batch, _, _, last in sums(batches):
            first = first or (int(batch["part"].iloc[0]), int(batch[key].iloc[0]))
        if first:
            yield pd.DataFrame({"part": [first[0]], "first": [first[1]], "last": [last[0]], "total": [last[1]]})

    carried: dict[int, tuple[int, np.ndarray]] = {}
    last = None
    parts = rows.select("part", key, *(c for c in columns if c != key)).mapInPandas(summary, "part int, first long, last long, total array<long>")
    for part in sorted(parts.collect(), key=lambda r: r.part):
        total = np.array(part.total, np.int64)
        if last is not None:
            carried[part.part] = last
            if part.first == part.last == last[0]:
                total = total + last[1]
        last = part.last, total

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = None
        for batch, values, after, _ in sums(batches):
            start = start or (int(batch[key].iloc[0]), carried.get(int(batch["part"].iloc[0])))
            if start[1] and start[1][0] == start[0]:
                after = after + np.where((batch[key].to_numpy(np.int64) == start[0])[:, None], start[1][1], 0)
            yield batch.assign(before=list(after - values), after=list(after))

    kind = T.ArrayType(T.LongType())
    return rows.mapInPandas(add, T.StructType([*rows.schema.fields, T.StructField("before", kind), T.StructField("after", kind)]))

"""Places of the elements of one long linked list that lies scattered over a cluster."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.llm.components import saved

_CHAINED = "item long, head long, offset long, next long, length long"


def _chain(rows: pd.DataFrame) -> pd.DataFrame:
    """Joins what follows on each other among these segments (item, next, length).

    Gives each segment its chain's first one and the distance from there; the last one of a
    chain also tells what follows the chain (``next``) and the chain's ``length``.
    """
    rows = rows.sort_values("item", ignore_index=True)
    items, lengths = rows["item"].to_numpy(np.int64), rows["length"].to_numpy(np.int64)
    following = rows["next"].fillna(-1).to_numpy(np.int64)
    at = np.minimum(np.searchsorted(items, following), len(items) - 1)
    inside = items[at] == following
    back, offset = np.arange(len(items)), np.zeros(len(items), np.int64)
    back[at[inside]], offset[at[inside]] = np.flatnonzero(inside), lengths[inside]
    while (back[back] != back).any():
        offset, back = offset + offset[back], back[back]
    return pd.DataFrame({
        "item": items, "head": items[back], "offset": offset, "next": rows["next"].where(~inside).astype("Int64"),
        "length": pd.Series(offset + lengths).where(~inside).astype("Int64"),
    })


def list_places(links: DataFrame, block: int = 4096, few: int = 10_000) -> DataFrame:
    """For the links (item, next) of one list: the place of every item (item, place), from 0.

    Items are distinct longs from 0 on with few gaps; the last one's ``next`` is null.  First,
    stretches of the list within ``block`` neighbouring numbers are joined.  Then, in rounds,
    every segment that draws 0 takes in the next one if that draws 1, which leaves three
    quarters of them; the last ``few`` are put in order at once.  Going back through the
    rounds, each segment gets its place from the one that took it in.
    """
    joined = links.select("item", F.col("next").cast("long").alias("next"), F.lit(1).cast("long").alias("length"), F.floor(F.col("item") / block).alias("block"))
    stretches = saved(joined.groupBy("block").applyInPandas(_chain, _CHAINED))
    segments = stretches.where("length is not null").select(F.col("head").alias("item"), "next", "length")
    taken = []
    while segments.count() > few:
        draw = lambda name: F.xxhash64(F.col(name), F.lit(len(taken))) % 2 == 0
        takes = F.coalesce(draw("item") & ~draw("next") & F.col("next").isNotNull(), F.lit(False))
        takers = segments.where(takes).select(F.col("next").alias("item"), F.col("item").alias("into"), F.col("length").alias("offset"))
        left = saved(segments.where(~takes).join(takers, "item", "left"))
        taken.append(left.where("into is not null"))
        segments = left.select(F.coalesce("into", "item").alias("item"), "next", (F.col("length") + F.coalesce("offset", F.lit(0))).alias("length"))
    places = segments.withColumn("all", F.lit(0)).groupBy("all").applyInPandas(_chain, _CHAINED).select("item", F.col("offset").alias("place"))
    for own in reversed(taken):
        places = saved(places)
        known = places.select(F.col("item").alias("into"), "place")
        places = places.union(own.join(known, "into").select("item", F.col("place") + F.col("offset")))
    heads = places.select(F.col("item").alias("head"), "place")
    return stretches.join(heads, "head").select("item", (F.col("place") + F.col("offset")).alias("place"))

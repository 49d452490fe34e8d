"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.llm.components import connected_components, saved

#: Single precision decides all pairs but those this close to the threshold.
_DOUBT = 1e-4
_ROWS = 1024
#: Vectors for each centre that k-means learns, at least.
_LEARNT_ROWS = 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def spherical_kmeans(unit: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Centres of unit length; fewer than ``cells`` if there are fewer vectors."""
    centres = unit[:: max(1, len(unit) // cells)][:cells].copy()
    for _ in range(rounds):
        home = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, unit)
        norms = np.linalg.norm(sums, axis=1)
        centres[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
    return np.unique(centres, axis=0)


def _reach(unit: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and all cells in which a vector may lie that is similar enough to it.

    A partner in another cell lies beyond the plane halfway to that cell's centre, so the
    vector's angle to the plane is at most the angle of the threshold.
    """
    near = unit @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 0))  # right to 1e-7 for centres that nearly coincide
    return home, near[np.arange(len(unit)), home][:, None] - near <= math.sqrt(1 - threshold**2) * apart + 1e-7


def _block_links(threshold: float):
    """Compares the two sides of a pair of blocks; gives each linked vector its links and smallest partner."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        same = rows["one"].iloc[0] == rows["other"].iloc[0]
        left = rows if same else rows[rows["side"] == 0]
        right = rows if same else rows[rows["side"] == 1]
        empty = pd.DataFrame({"node": [], "links": [], "centre": []}, dtype="int64")
        if left.empty or right.empty:
            return empty
        a, b = (np.stack(side["unit"].to_list()) for side in (left, right))
        ids_a, ids_b = left["node"].to_numpy(), right["node"].to_numpy()
        b32, found = b.astype(np.float32), []
        for at in range(0, len(a), _ROWS):
            cosine = a[at : at + _ROWS].astype(np.float32) @ b32.T
            linked = cosine >= threshold + _DOUBT
            i, j = np.nonzero((cosine >= threshold - _DOUBT) & ~linked)
            linked[i, j] = np.einsum("ij,ij->i", a[at + i], b[j]) >= threshold
            if same:
                linked[np.arange(len(cosine)), at + np.arange(len(cosine))] = False
            found.append(linked)
        linked = np.concatenate(found)
        rows_on, columns_on = linked.any(axis=1), linked.any(axis=0)
        linked, ids_a, ids_b = linked[rows_on][:, columns_on], ids_a[rows_on], ids_b[columns_on]
        if not len(ids_a):
            return empty
        n_a = linked @ right["copies"].to_numpy()[columns_on]
        n_b = left["copies"].to_numpy()[rows_on] @ linked
        low_a, low_b, far = ids_a.copy(), ids_b.copy(), np.iinfo(np.int64).max
        while True:  # the smallest number that each vector reaches within the two blocks
            new_a = np.minimum(low_a, np.where(linked, low_b, far).min(axis=1))
            new_b = np.minimum(low_b, np.where(linked, new_a[:, None], far).min(axis=0))
            if (new_a == low_a).all() and (new_b == low_b).all():
                break
            low_a, low_b = new_a, new_b
        first = pd.DataFrame({"node": ids_a, "links": n_a, "centre": low_a})
        return first if same else pd.concat([first, pd.DataFrame({"node": ids_b, "links": n_b, "centre": low_b})])

    return compare


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", threshold: float = 0.9,
                           block_rows: int = 4096, sample_rows: int = 20_000) -> DataFrame:
    """One row per vector: id, n_links, component_id (smallest linked id, itself included), kept.

    Vectors link if their cosine, in double precision, is at least ``threshold``; no pair is
    missed.  Equal vectors are compared once and counted for each copy.  Vectors that are
    null, zero, or hold null or non-finite numbers link with nothing; so do vectors of
    different lengths.  Rows without an id are left out; rows that share an id but not the
    vector have links of their own.  Other columns, whatever their names, are ignored.

    A cell holds about ``block_rows`` vectors, or four times the square root of all vectors
    where that is more: then finding a vector's cell costs no more than comparing within it.
    k-means learns from ``sample_rows`` vectors, or 20 for each cell where that is more.
    Cells are dealt into blocks of about ``block_rows`` vectors, and one task compares two
    blocks, so that a crowded cell becomes many tasks of bounded size.
    """
    value = F.col(vector).cast("array<double>")
    norm = F.sqrt(F.aggregate(value, F.lit(0.0), lambda s, x: s + x * x))
    rows = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), value.alias("v"), norm.alias("norm"))
    usable = F.coalesce((F.col("norm") > 0) & (F.col("norm") < float("inf")), F.lit(False))
    keyed = saved(rows.select("id", F.when(usable, F.transform("v", lambda x: x / F.col("norm"))).alias("unit"),
                              F.when(usable, F.sha2(F.col("v").cast("string"), 256)).alias("key")))
    distinct = keyed.where("key is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("unit").alias("unit"))
    # Numbers in the order of the ids: a component's smallest number is that of its smallest id.
    distinct = saved(distinct.orderBy("id", "key").withColumn("node", F.monotonically_increasing_id()))
    linked = _distinct_links(distinct, threshold, block_rows, sample_rows)
    components = connected_components(linked.select(F.col("node").alias("a"), F.col("centre").alias("b")))
    smallest = distinct.select(F.col("node").alias("component"), F.col("id").alias("component_id"))
    totals = linked.groupBy("node").agg(F.sum("links").alias("links"))
    groups = distinct.join(totals, "node", "left").join(components.join(smallest, "component"), "node", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    found = keyed.select("id", "key").join(groups, "key", "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), (F.col("id") == component).alias("kept"))


def _distinct_links(distinct: DataFrame, threshold: float, block_rows: int, sample_rows: int) -> DataFrame:
    """(node, links, centre) for every distinct vector that links within a pair of blocks."""
    sizes = {r["size"]: r["n"] for r in distinct.groupBy(F.size("unit").alias("size")).agg(F.count("*").alias("n")).collect()}
    schema, parts = "node long, links long, centre long", []
    for size, n in sizes.items():
        own = distinct.where(F.size("unit") == size)
        wanted = math.ceil(n / max(block_rows, 4 * math.sqrt(n)))
        sample = own.orderBy(F.xxhash64("key")).limit(max(sample_rows, _LEARNT_ROWS * wanted)).select("unit").toPandas()
        centres = spherical_kmeans(np.stack(sample["unit"].to_list()), wanted)
        homes = F.pandas_udf(lambda u, c=centres: pd.Series((np.stack(u.to_list()) @ c.T).argmax(axis=1)), "int")
        cells = own.groupBy(homes("unit").alias("cell")).count().collect()  # one row for each centre
        blocks = np.ones(len(centres), np.int64)
        for row in cells:
            blocks[row["cell"]] = math.ceil(row["count"] / block_rows)
        pairs = own.mapInPandas(_deal(centres, blocks, threshold), "one int, other int, side int, node long, copies long, unit array<double>")
        parts.append(pairs.groupBy("one", "other").applyInPandas(_block_links(threshold), schema))
    if not parts:
        return distinct.sparkSession.createDataFrame([], schema)
    linked = parts[0]
    for part in parts[1:]:
        linked = linked.union(part)
    return saved(linked)


def _deal(centres: np.ndarray, blocks: np.ndarray, threshold: float):
    """Sends each vector to every pair of its own block and a block where a similar vector may lie."""
    first = np.concatenate(([0], np.cumsum(blocks)[:-1]))
    cell_of_block = np.repeat(np.arange(len(blocks)), blocks)

    def deal(batches):
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at : at + 1000]
                home, reach = _reach(np.stack(rows["unit"].to_list()), centres, threshold)
                mixed = rows["node"].to_numpy().astype(np.uint64) * _MIX >> np.uint64(32)
                own = first[home] + mixed.astype(np.int64) % blocks[home]
                row, other = np.nonzero(reach[:, cell_of_block])
                mine = own[row]
                yield pd.DataFrame({
                    "one": np.minimum(mine, other), "other": np.maximum(mine, other), "side": (mine > other).astype(np.int32),
                    "node": rows["node"].to_numpy()[row], "copies": rows["copies"].to_numpy()[row], "unit": rows["unit"].to_numpy()[row],
                })

    return deal

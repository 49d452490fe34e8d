"""Exact duplicates looked up in a minimal perfect hash over the digests seen before.

The history of distinct digests is dealt into shards.  Each shard is one row that holds a
minimal perfect hash and, by slot, the full digest, the id of the winning row and the
number of rows.  A lookup compares all bytes of the digest, so a text that the history
lacks is never taken for a repeat.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourtally.llm.components import saved

_DIGEST = 32
#: Rows for each shard of the index, which one task holds at once.
SHARD_ROWS = 250_000
INDEX_SCHEMA = "shard int, sizes array<int>, bits binary, digests binary, winners binary, counts binary"
GROUP_SCHEMA = "digest binary, keep_id long, group_size long"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z as a-z, as hex; a null text counts as empty."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(folded, 256)


class PerfectHash:
    """Levels of bit arrays: a key owns the first bit that no other key of its level falls on."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *(int(level.sum()) for level in levels)])

    @staticmethod
    def _spot(words: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (words[:, 0] + np.uint64(level) * (words[:, 1] | np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, words: np.ndarray) -> PerfectHash:
        """``words``: for each distinct key, two 64-bit numbers taken from it."""
        levels = []
        while len(words):
            spot = cls._spot(words, len(levels), 2 * len(words))
            alone = np.bincount(spot, minlength=2 * len(words)) == 1
            levels.append(alone)
            words = words[~alone[spot]]
        return cls(levels)

    def slots(self, words: np.ndarray) -> np.ndarray:
        """The slot of each key; a foreign key gets any slot, or -1."""
        found, rest = np.full(len(words), -1), np.arange(len(words))
        for number, level in enumerate(self.levels):
            spot = self._spot(words[rest], number, len(level))
            hit = level[spot]
            found[rest[hit]] = self.before[number] + np.cumsum(level)[spot[hit]] - 1
            rest = rest[~hit]
        return found


def _words(digests: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(digests[:, :16]).view("<u8")


def _matrix(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint8).reshape(-1, _DIGEST)


def _index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    digests = _matrix(rows["digest"])
    table = PerfectHash.build(_words(digests))
    order = np.argsort(table.slots(_words(digests)))
    return pd.DataFrame({
        "shard": rows["shard"].iloc[:1].to_numpy(),
        "sizes": [[len(level) for level in table.levels]],
        "bits": [np.packbits(np.concatenate(table.levels)).tobytes()],
        "digests": [digests[order].tobytes()],
        "winners": [rows["keep_id"].to_numpy("<i8")[order].tobytes()],
        "counts": [rows["group_size"].to_numpy("<i8")[order].tobytes()],
    })


def _look_up(rows: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """The shard's groups once the new ones are in: hits join their slot, the rest stand on their own."""
    new = rows[["digest", "keep_id", "group_size"]]
    if index.empty:
        return new
    shard = index.iloc[0]
    levels = np.split(np.unpackbits(np.frombuffer(shard["bits"], np.uint8), count=sum(shard["sizes"])).astype(bool),
                      np.cumsum(shard["sizes"])[:-1])
    known = np.frombuffer(shard["digests"], np.uint8).reshape(-1, _DIGEST)
    winners, counts = (np.frombuffer(shard[c], "<i8").copy() for c in ("winners", "counts"))
    missing = new.iloc[:0]
    if len(new):
        digests = _matrix(new["digest"])
        slot = PerfectHash(levels).slots(_words(digests))
        member = (slot >= 0) & (known[slot] == digests).all(axis=1)
        np.maximum.at(winners, slot[member], new["keep_id"].to_numpy()[member])
        np.add.at(counts, slot[member], new["group_size"].to_numpy()[member])
        missing = new[~member]
    old = pd.DataFrame({"digest": [row.tobytes() for row in known], "keep_id": winners, "group_size": counts})
    return pd.concat([old, missing]) if len(missing) else old


def _groups(digests: DataFrame, shards: int) -> DataFrame:
    """One row per distinct digest.  Copies are counted before the shuffle, so a frequent text is a few rows there."""
    shard = F.pmod(F.conv(F.substring("hex", 57, 8), 16, 10).cast("long"), F.lit(shards)).cast("int")
    return (
        digests.groupBy("hex").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(shard.alias("shard"), F.unhex("hex").alias("digest"), "keep_id", "group_size")
    )


def digest_index(history: DataFrame, shards: int) -> DataFrame:
    """The index of a history of rows (id, hex): one row per shard, to be written and used again."""
    return _groups(history, shards).groupBy("shard").applyInPandas(_index_shard, INDEX_SCHEMA)


def merge_into_index(index: DataFrame, arrivals: DataFrame, shards: int) -> DataFrame:
    """Groups (digest, keep_id, group_size) of the history and the ``arrivals`` (id, hex) together."""
    pairs = _groups(arrivals, shards).groupBy("shard").cogroup(index.groupBy("shard"))
    return pairs.applyInPandas(_look_up, GROUP_SCHEMA)


def exact_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shards: int | None = None) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are identical once A-Z count as a-z; of equal texts the row
    with the largest id stays.  A stable half of the documents serves as the history, the
    other half arrives.  Null texts count as empty; rows without an id are left out.
    Other columns, whatever their names, are ignored.  ``shards``: parts of the index, by
    default one for every ``SHARD_ROWS`` documents and one for each shuffle partition.
    """
    digests = saved(
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("id"), text_digest(F.col(text)).alias("hex"))
    )
    shards = shards or math.ceil(digests.count() / SHARD_ROWS) + int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    earlier = F.xxhash64("id") < 0
    groups = merge_into_index(digest_index(digests.where(earlier), shards), digests.where(~earlier), shards)
    found = groups.select(F.lower(F.hex("digest")).alias("hex"), "keep_id", "group_size")
    return digests.join(found, "hex").select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"),
        F.col("hex").alias("text_sha256"),
    )

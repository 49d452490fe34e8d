"""SimHash near-duplicates found with covering locality-sensitive hashing.

A structured family of 2^(r+1) - 1 bit masks guarantees that two fingerprints which
differ in at most r bits agree on all bits of at least one mask (Pagh, 2016), so the
candidate tables miss no pair.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.llm.components import connected_components, saved

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_BITS = 64
_CHUNK = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text as a signed integer.

    A-Z count as a-z.  Bit i is set if it is set in over half of the hashes of all
    shingles, repeats included.  Shorter texts are one shingle; texts without words give 0.
    """
    words = _WORD.findall((text or b"").lower())
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    shingles = max(len(words) - shingle_words + 1, 1)
    first, last = starts[:shingles].tolist(), ends[-shingles:].tolist()
    votes = np.zeros(_BITS, np.int64)
    for at in range(0, shingles, _CHUNK):
        spans = zip(first[at : at + _CHUNK], last[at : at + _CHUNK], strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > shingles, bitorder="little").view("<i8")[0])


def covering_masks(max_bits: int) -> list[int]:
    """Masks of which every set of ``max_bits`` bit positions is left out by at least one.

    Position i belongs to group i mod (2^(r+1) - 1) + 1; mask v holds the positions whose
    group shares an odd number of bits with v.
    """
    groups = (1 << (max_bits + 1)) - 1
    group = [i % groups + 1 for i in range(_BITS)]
    return [sum(1 << i for i in range(_BITS) if (group[i] & v).bit_count() % 2) for v in range(1, groups + 1)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _halfway_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` of each other, for rows (bits, node).

    Fingerprints meet in a table if they agree on its mask.  In a table that others share,
    each names the values halfway to a partner; two that name the same value differ in at
    most ``max_bits`` bits.  So a crowded bucket gives a few rows per member, never its pairs.
    """
    spark, masks = prints.sparkSession, covering_masks(max_bits)
    tables = F.explode(F.array(*[
        F.struct(F.lit(t).alias("table"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("bucket"))
        for t, m in enumerate(masks)
    ]))
    entries = prints.select("bits", "node", tables.alias("t")).select("bits", "node", "t.*")
    shared = entries.groupBy("table", "bucket").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    flips = [
        (t, _signed(sum(1 << i for i in chosen)))
        for t, m in enumerate(masks)
        for size in range(max_bits // 2 + 1)
        for chosen in combinations([i for i in range(_BITS) if not m >> i & 1], size)
    ]
    flip = F.broadcast(spark.createDataFrame(flips, "table int, flip long"))  # fixed by max_bits, not by the data
    halfway = (
        entries.join(shared, ["table", "bucket"], "left_semi").join(flip, "table")
        .select("node", F.col("bits").bitwiseXOR(F.col("flip")).alias("halfway")).distinct()
    )
    hubs = halfway.groupBy("halfway").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    return halfway.join(hubs, "halfway").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = 3,
                   max_bits: int = 2, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: id, fingerprint (16 hex digits), component_id (smallest linked id, itself included).

    The columns named in ``also`` come along.

    Documents link if their fingerprints differ in at most ``max_bits`` bits, an even number.
    Null and empty texts have fingerprint zero and link like any others.  Rows without an id
    are left out, as no group can name them; repeated ids each keep their row.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    hashed = F.pandas_udf(lambda s: pd.Series([fingerprint(t, shingle_words) for t in s], dtype="int64"), "long")
    prints = saved(
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("id"), hashed(F.col(text).cast("binary")).alias("bits"), *also)
    )
    distinct = prints.groupBy("bits").agg(F.min("id").alias("node"))
    components = connected_components(_halfway_links(distinct, max_bits))
    groups = distinct.join(components, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "bits").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id", *also
    )

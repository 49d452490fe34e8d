"""Passages that repeat across documents, found with fixed-block anchors.

Each document is cut into blocks of seven words, side by side.  Wherever another document
holds a passage of 13 words from it, one of these blocks lies inside, at any offset; so
every run of seven words in the corpus is looked up among the blocks.  Around the hits the
passages are then extended: all 13-word windows there are compared, and the words of every
window that an earlier document holds too are removed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.llm.batches import in_parts

#: Runs of words by shard.  Rows without keys hold what their batch has already settled.
_DEALT = "shard int, keys binary, docs binary, places binary"
#: Finds on their way to their documents, packed by shards that the documents pick.
_FOUND = "shard int, docs binary, places binary"
#: Documents whose runs a task holds at once.
BATCH_ROWS = 2500
#: Text for each shard, whose runs one task holds at once.
SHARD_BYTES = 16 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _rolling(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words."""
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for at in range(size if len(runs) else 0):
        runs = runs * _MIX + each[at : at + len(runs)]
    runs = (runs ^ (runs >> np.uint64(32))) * _MIX
    return runs ^ (runs >> np.uint64(29))


def _origin(text: bytes) -> np.uint32:
    """Where a text's places start to count, modulo 2**32.

    Places found in another text of the same id then lie beyond this text's end, but for a
    chance of its number of words in 2**32.
    """
    return np.uint32(xxhash.xxh32_intdigest(text))


def _short(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(32)).astype("<u4")


def _equal_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal keys together; where each group starts in it, and its size."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]))
    return order, starts, np.diff(np.append(starts, len(keys)))


def _split(by: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct values of ``by``, and for each column its bytes at each of them."""
    order = np.argsort(by, kind="stable")
    own, starts = np.unique(by[order], return_index=True)
    return own, *([part.tobytes() for part in np.split(c[order], starts[1:])] if len(own) else [] for c in columns)


def _deal(keys: np.ndarray, docs: np.ndarray, places: np.ndarray, shards: int) -> pd.DataFrame:
    """Open runs, to the shard of their key."""
    shard = (keys % np.uint64(shards)).astype(np.int32)
    short = _short(keys) if places.dtype == np.uint8 else keys
    return pd.DataFrame(dict(zip(("shard", "keys", "docs", "places"), _split(shard, short, docs, places), strict=True)))


def _by_document_shard(docs: np.ndarray, places: np.ndarray, shards: int) -> pd.DataFrame:
    """Finds, to a shard that their document picks; frequent passages spread out over all of them."""
    shard = ((docs.astype(np.uint64) * _MIX >> np.uint64(32)) % np.uint64(shards)).astype(np.int32)
    return pd.DataFrame(dict(zip(("shard", "docs", "places"), _split(shard, docs, places), strict=True)))


def _gather(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per document with all that was found for it."""
    docs, places = np.frombuffer(b"".join(rows["docs"]), "<i8"), np.frombuffer(b"".join(rows["places"]), "<u4")
    return pd.DataFrame(dict(zip(("id", "places"), _split(docs, places), strict=True)))


def _meet(kind: str, place_kind: str, shards: int, chosen: Callable[..., np.ndarray]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Brings equal runs of a shard together and gives those that ``chosen`` picks.

    Of blocks and probes it gives the keys, of windows the places.
    """

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        is_open = rows["keys"].map(len) > 0
        table, settled = rows[is_open], rows[~is_open]
        keys, docs, places = (np.frombuffer(b"".join(table[c]), t) for c, t in (("keys", kind), ("docs", "<i8"), ("places", place_kind)))
        order, starts, sizes = _equal_runs(keys)
        hit = order[chosen(docs[order], places[order], starts, sizes)] if len(keys) else order
        hit.sort()
        docs = np.append(docs[hit], np.frombuffer(b"".join(settled["docs"]), "<i8"))
        places = np.append((keys if place_kind == "<u1" else places)[hit], np.frombuffer(b"".join(settled["places"]), "<u4"))
        return _by_document_shard(docs, places, shards)

    return meet


def _anchored(docs, marks, starts, sizes):
    """Runs that several documents hold, at least one of them as a block."""
    several = np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts)
    return np.repeat(several & (np.maximum.reduceat(marks, starts) > 0), sizes)


def _seen_before(docs, places, starts, sizes):
    return docs > np.repeat(np.minimum.reduceat(docs, starts), sizes)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text", window: int = 13,
                             shards: int | None = None) -> DataFrame:
    """One row per document: id, n_words, n_removed, kept_sha256 (of the kept words, joined by single spaces).

    A word goes if some window of ``window`` words around it also starts in a document with a
    smaller id; windows are judged on the texts as they came.  Null texts have no words.
    Rows without an id lose nothing and take nothing from others.  Repeated rows are treated
    alike; rows that share an id but not the text are judged one by one.  Other columns,
    whatever their names, are ignored.  ``shards``: parts into which all runs are dealt, by
    default one for every ``SHARD_BYTES`` of text and one for each shuffle partition.  Each batch of
    documents settles its own repeats first and sends one of them on, so that a passage that
    very many documents hold brings few rows to its shard.
    """
    block = (window + 1) // 2
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    if not shards:
        size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        shards = math.ceil(size / SHARD_BYTES) + int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def probes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches, BATCH_ROWS):
            runs = [_rolling(t.split(), block) for t in batch["text"]]
            marks = np.concatenate([(np.arange(len(r)) % block == 0).astype(np.uint8) for r in runs])
            keys, docs = np.concatenate(runs), np.repeat(batch["id"].to_numpy(np.int64), [len(r) for r in runs])
            order, starts, sizes = _equal_runs(keys)
            if not len(keys):
                continue
            several = np.minimum.reduceat(docs[order], starts) < np.maximum.reduceat(docs[order], starts)
            marks[order[starts]] = np.maximum.reduceat(marks[order], starts)
            first, settled = np.sort(order[starts]), np.sort(order[np.repeat(several, sizes)])
            yield _deal(keys[first], docs[first], marks[first], shards)
            yield _by_document_shard(docs[settled], _short(keys[settled]), shards).assign(keys=b"")

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches, BATCH_ROWS):
            batch = batch[batch["places"].notna()]
            runs, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)]
            for body, hits in zip(batch["text"], batch["places"], strict=True):
                words = body.split()
                own = _rolling(words, window)
                edges = np.zeros(len(own) + window, np.int64)  # each hit opens the windows that hold it
                at = np.flatnonzero(np.isin(_short(_rolling(words, block)), np.frombuffer(hits, "<u4")))
                np.add.at(edges, np.minimum(np.maximum(at - (window - block), 0), len(own)), 1)
                np.add.at(edges, np.minimum(at + 1, len(own)), -1)
                near = np.flatnonzero(np.cumsum(edges)[: len(own)] > 0)
                places.append(near.astype(np.uint32) + _origin(body))
                runs.append(own[near])
            docs = np.repeat(batch["id"].to_numpy(np.int64), [len(r) for r in runs[1:]])
            keys, place = np.concatenate(runs), np.concatenate(places).astype("<u4")
            order, starts, sizes = _equal_runs(keys)
            if not len(keys):
                continue
            later = np.zeros(len(keys), bool)
            later[order] = _seen_before(docs[order], place, starts, sizes)
            yield _deal(keys[~later], docs[~later], place[~later], shards)
            yield _by_document_shard(docs[later], place[later], shards).assign(keys=b"")

    def strip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches, BATCH_ROWS):
            out = []
            for doc, body, found in batch[["id", "text", "places"]].itertuples(index=False):
                words = body.split()
                edges = np.zeros(len(words) + 1, np.int64)
                at = np.frombuffer(found or b"", "<u4") - _origin(body)
                at = at[at < max(len(words) - window + 1, 0)].astype(np.int64)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + window, -1)
                keep = np.cumsum(edges)[:-1] == 0
                kept = b" ".join(w for w, k in zip(words, keep, strict=True) if k) if len(at) else b" ".join(words)
                out.append((doc, len(words), int(len(words) - keep.sum()), hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(out, columns=["id", "n_words", "n_removed", "kept_sha256"]).astype({"id": "Int64"})

    def by_document(dealt: DataFrame, kind: str, place_kind: str, chosen: Callable[..., np.ndarray]) -> DataFrame:
        """The texts with what was found for each, or null; both calls read one shuffle of the texts."""
        found = dealt.groupBy("shard").applyInPandas(_meet(kind, place_kind, shards, chosen), _FOUND)
        found = found.groupBy("shard").applyInPandas(_gather, "id long, places binary")
        return rows.join(found.hint("shuffle_hash"), "id", "left")

    anchored = by_document(rows.where("id is not null").mapInPandas(probes, _DEALT), "<u4", "<u1", _anchored)
    # A task that runs again must form the same batches, since other tasks may have read its first output.
    anchored = anchored.sortWithinPartitions("id", "text")
    repeated = by_document(anchored.mapInPandas(windows, _DEALT), "<u8", "<u4", _seen_before)
    kept = repeated.mapInPandas(strip, "id long, n_words long, n_removed long, kept_sha256 string")
    return kept.withColumnRenamed("id", id_col)

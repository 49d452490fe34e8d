"""Fixed-width token matrices for training, packed best-fit-decreasing."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MATRIX_SCHEMA = ("sequence_id long, token_ids binary, n_tokens int, cumulative_lengths array<int>, "
                 "position_resets array<int>, doc_ids array<long>, doc_starts array<long>")


@lru_cache(maxsize=2)
def byte_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class CapacityTree:
    """A segment tree over free space: which is the smallest free space of at least n that some bin has?"""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.bins = [0] * (2 * self.leaves)  # bins below each node

    def add(self, space: int, bins: int) -> None:
        node = space + self.leaves
        while node:
            self.bins[node] += bins
            node >>= 1

    def at_least(self, space: int) -> int | None:
        node = space + self.leaves
        while not self.bins[node]:
            while node & 1:  # a right child: everything larger lies beyond the parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.bins[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """The numbers of the pieces in each bin, longest pieces placed first."""
    tree, by_space, bins = CapacityTree(capacity), [[] for _ in range(capacity + 1)], []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        space = tree.at_least(length)
        if space is None:
            space, own = capacity, []
            bins.append(own)
        else:
            own = by_space[space].pop()
            tree.add(space, -1)
        own.append(piece)
        by_space[space - length].append(own)
        tree.add(space - length, 1)
    return bins


def token_matrix(docs: DataFrame, ranks: str | None = None, id_col: str = "doc_id", text: str = "text",
                 width: int = 4096, end_id: int = 50256, window_tokens: int = 1 << 23) -> DataFrame:
    """One row per training sequence of ``width`` token ids.

    ``token_ids`` holds them as little-endian unsigned 16-bit numbers, filled up with
    ``end_id``.  Segment i spans ``cumulative_lengths[i]`` to ``[i + 1]``; positions count from
    zero again at each of ``position_resets``.  A segment is a document's tokens (null text:
    none) and ``end_id``, from ``doc_starts`` on: longer documents are cut, nothing is lost.
    Each task packs about ``window_tokens`` tokens at a time, which bounds its memory.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, made = byte_encoding(path), TaskContext.get().partitionId() << 40
        pieces, held = [], 0
        for batch in batches:
            for doc, body in zip(batch["id"], batch["text"], strict=True):
                ids = np.array([*encoding.encode_ordinary(body), end_id], "<u2")
                pieces += [(doc, at, ids[at : at + width]) for at in range(0, len(ids), width)]
                held += len(ids)
                if held >= window_tokens:
                    yield _rows(pieces, width, end_id, made)
                    made, pieces, held = made + len(pieces), [], 0
        if pieces:
            yield _rows(pieces, width, end_id, made)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInPandas(pack, MATRIX_SCHEMA)


def _rows(pieces: list[tuple[int, int, np.ndarray]], width: int, end_id: int, first: int) -> pd.DataFrame:
    rows = []
    for number, own in enumerate(best_fit_decreasing(np.array([len(p[2]) for p in pieces]), width)):
        line, ends = np.full(width, end_id, "<u2"), np.cumsum([0, *(len(pieces[p][2]) for p in own)], dtype=np.int32)
        line[: ends[-1]] = np.concatenate([pieces[p][2] for p in own])
        docs = [None if pd.isna(pieces[p][0]) else int(pieces[p][0]) for p in own]
        rows.append((first + number, line.tobytes(), int(ends[-1]), ends, ends[:-1], docs, [pieces[p][1] for p in own]))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in MATRIX_SCHEMA.split(", ")])


def document_tokens(matrix: DataFrame) -> DataFrame:
    """The segments back from a matrix: doc_id, start and the token ids, for reading single documents."""
    part = F.expr("""transform(doc_ids, (d, i) -> struct(d as doc_id, doc_starts[i] as start,
        substring(token_ids, 2 * cumulative_lengths[i] + 1, 2 * (cumulative_lengths[i + 1] - cumulative_lengths[i])) as ids))""")
    return matrix.select(F.explode(part).alias("s")).select("s.*")

"""Best-fit packing of documents into training sequences with a bounded number of open bins."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.llm.word_tokens import word_tokenizer

PIECE_SCHEMA = "piece int, start long, length long, ids binary, sequence_id long, offset long"


class OpenBins:
    """Bins that still take pieces, found by their free space in a bitset.

    A piece goes to the open bin that it fills best.  If none takes it, a new bin opens;
    beyond ``most`` open bins the fullest one closes.
    """

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = 0  # bit s is set if an open bin has s free places
        self.open = self.made = 0

    def _take(self, space: int) -> int:
        bin_ = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return bin_

    def place(self, length: int) -> tuple[int, int]:
        """The bin and the offset there for a piece of 1 to ``capacity`` tokens."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            bin_ = self._take(space)
        else:
            space, bin_ = self.capacity, self.made
            self.made += 1
        left = space - length
        if left:
            if self.open == self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space[left].append(bin_)
            self.spaces |= 1 << left
            self.open += 1
        return bin_, self.capacity - space


def pack_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text: str = "text",
                   capacity: int = 4096, end_id: int = 1, open_bins: int = 4096) -> DataFrame:
    """One row per piece: id, piece, start, length, ids, sequence_id, offset.

    ``ids`` are the piece's tokens as little-endian unsigned 32-bit numbers; a sequence is
    the ``ids`` of its pieces in the order of their offsets.
    A document's tokens are those of its whole text (null: none) and ``end_id``.  Only
    documents longer than ``capacity`` are cut, into pieces of that length and a rest.
    Each task packs what it reads, longest pieces of a batch first, and numbers its
    sequences apart from other tasks'.  ``tokenizer`` is a file; its default lies in
    TOKENIZER_DIR.  Rows without an id are packed like others.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins, first = OpenBins(capacity, open_bins), TaskContext.get().partitionId() << 40
        for batch in batches:
            pieces = []
            for doc, ids in zip(batch["id"], word_tokenizer(path).encode_batch(batch["text"].tolist()), strict=True):
                ids += end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    pieces.append((doc, n, at // 4, len(part) // 4, part))
            pieces.sort(key=lambda p: -p[3])
            rows = []
            for piece in pieces:
                bin_, offset = bins.place(piece[3])
                rows.append((*piece, first + bin_, offset))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(pack, f"id {kind}, {PIECE_SCHEMA}").withColumnRenamed("id", id_col)

"""SentencePiece encoding and decoding as a max-plus scan over chunks.

A text's best segmentation maximises the sum of its pieces' scores.  A giant text is cut
into chunks; each gives a matrix with the best score for every way in which pieces may
straddle its two ends.  These matrices combine associatively, which settles how pieces lie
across all cuts, and each chunk is then traced back on its own.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hourtally.llm.batches import in_parts
from hourtally.llm.components import saved

SPACE = "▁"
_SEGMENT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_FURTHER_SPACE = re.compile(f"(?<={SPACE}){SPACE}")
ENCODED_SCHEMA = "chunk int, ids array<int>, restored boolean"
#: The score of what is no piece but begins one.
_NEVER = float("-inf")


class PieceModel:
    """The pieces of a model file of merges; characters without a piece become bytes.

    Such a file scores a piece with its negative merge rank.  By Zipf's law a piece of rank r
    gets a probability in proportion to 1 / (r + 1); its score is the logarithm in whole
    thousandths, so that sums are exact in any order.
    Spaces count as letters of the piece after them, as pieces hold them only in front.
    """

    def __init__(self, path: str, max_words: int = 400_000):
        model = SentencePieceProcessor(model_file=path)
        self.text = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.first_byte = next(i for i in range(len(self.text)) if model.is_byte(i))
        plain = [i for i in range(len(self.text)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        if any(SPACE in self.text[i].lstrip(SPACE) for i in plain):
            raise ValueError("pieces with inner spaces are not supported")
        self.ids = {self.text[i]: i for i in plain}
        self.width = max(map(len, self.ids))
        self.scores: dict[str, float] = {p[:n]: _NEVER for p in self.ids for n in range(1, len(p))}
        weights = [1 / (1 - model.get_score(i)) for i in plain]
        total = sum(weights)
        self.scores.update((self.text[i], float(round(1000 * math.log(w / total)))) for i, w in zip(plain, weights, strict=True))
        self.unknown = min(s for s in self.scores.values() if s > _NEVER) - 10_000
        self.letters = _Letters(self.scores, self.ids)
        self.bytes_of = [t.replace(SPACE, " ").encode() for t in self.text]
        self.bytes_of[self.first_byte : self.first_byte + 256] = [bytes([b]) for b in range(256)]
        self.cut_lines = not any("\n" in piece for piece in self.ids)
        self.words: dict[str, bytes] = {}
        self.max_words = max_words

    def _paths(self, text: str, start: int, stop: int) -> tuple[list[float], list[int]]:
        """For pieces that begin from ``start`` on and before ``stop``: the best score up to each place, and the place before."""
        size, width, score_of = len(text), self.width, self.scores.get
        best, back = [_NEVER] * (size + 1), [0] * (size + 1)
        best[start] = 0.0
        for i in range(start, stop):
            so_far = best[i]
            for j in range(i + 1, min(i + width, size) + 1):
                score = score_of(text[i:j])
                if score is None:
                    break
                if so_far + score > best[j]:
                    best[j], back[j] = so_far + score, i
            if so_far + self.unknown > best[i + 1]:
                best[i + 1], back[i + 1] = so_far + self.unknown, i
        return best, back

    def _trace(self, text: str, back: list[int], start: int, end: int) -> list[int]:
        ids: list[int] = []
        while end > start:
            piece = text[back[end] : end]
            own = self.ids.get(piece)
            ids += [own] if own is not None else [self.first_byte + b for b in reversed(piece.encode())]
            end = back[end]
        return ids[::-1]

    def best_ids(self, text: str) -> bytes:
        return np.array(self._trace(text, self._paths(text, 0, len(text))[1], 0, len(text)), "<u4").tobytes()

    def best_ids_of_all(self, words: list[str]) -> list[bytes]:
        """What ``best_ids`` gives for each word, worked out for all words of one length together."""
        found: list[bytes] = [b""] * len(words)
        by_length: dict[int, list[int]] = {}
        for n, word in enumerate(words):
            by_length.setdefault(len(word), []).append(n)
        for size, at in by_length.items():
            same = [words[n] for n in at]
            every = map(self.best_ids, same) if len(same) < 2 * size else self._best_ids_of_equal_length(same, size)
            for n, ids in zip(at, every, strict=True):
                found[n] = ids
        return found

    def _best_ids_of_equal_length(self, words: list[str], size: int) -> list[bytes]:
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, size).T.astype(np.int64)
        best = np.full((size + 1, len(words)), _NEVER)
        back, piece = np.zeros(best.shape, np.int32), np.full(best.shape, -1, np.int32)
        best[0] = 0.0
        for i in range(size):
            alive, node = np.arange(len(words)), np.zeros(len(words), np.int64)
            for j in range(i + 1, min(i + self.width, size) + 1):
                known, node = self.letters.follow(node, letters[j - 1, alive])
                alive = alive[known]
                if not len(alive):
                    break
                score = best[i, alive] + self.letters.scores[node]
                better = score > best[j, alive]
                at = alive[better]
                best[j, at], back[j, at], piece[j, at] = score[better], i, self.letters.ids[node[better]]
            at = np.flatnonzero(best[i] + self.unknown > best[i + 1])
            best[i + 1, at], back[i + 1, at], piece[i + 1, at] = best[i, at] + self.unknown, i, -1
        column, end = np.arange(len(words)), np.full(len(words), size)
        ids, plain = np.full((len(words), size), -1, "<i4"), np.ones(len(words), bool)
        for step in range(size - 1, -1, -1):
            ids[:, step] = np.where(end > 0, piece[end, column], -1)
            plain &= (end == 0) | (ids[:, step] >= 0)
            end = np.where(end > 0, back[end, column], 0)
        used = ids >= 0
        stops, flat = 4 * np.cumsum(used.sum(axis=1)), ids[used].tobytes()
        return [
            flat[start:stop] if whole else self.best_ids(word)  # letters without a piece become several bytes
            for word, whole, start, stop in zip(words, plain.tolist(), [0, *stops[:-1].tolist()], stops.tolist(), strict=True)
        ]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """What ``encode`` gives for each text; each distinct word is looked up once, and new ones are worked out together."""
        if len(self.words) > self.max_words:
            self.words.clear()
        heads, spaces, rests = zip(*(self._apart(t).partition(SPACE) for t in texts), strict=True)
        split = pc.split_pattern(pa.array([r if s else None for s, r in zip(spaces, rests, strict=True)], pa.large_string()), SPACE)
        coded = split.flatten().dictionary_encode()
        distinct, code = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        new = [w for w in distinct if w not in self.words]
        self.words.update(zip(new, self.best_ids_of_all([self._spelled(w) for w in new]), strict=True))
        found = [self.words[w] for w in distinct]
        size = np.array([len(ids) // 4 for ids in found], np.int64)
        first, count = (np.cumsum(size) - size)[code], size[code]
        end = np.cumsum(count)
        ids = np.frombuffer(b"".join(found), "<i4")[np.repeat(first - end + count, count) + np.arange(count.sum())]
        words = np.cumsum(pc.fill_null(pc.list_value_length(split), 0).to_numpy())
        rest_ids = np.split(ids, np.concatenate([[0], end])[words[:-1]])
        return [np.concatenate([np.frombuffer(self.best_ids(h), "<i4"), r]) if h else r for h, r in zip(heads, rest_ids, strict=True)]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, or of a chunk between two places where pieces end; spaces are SPACE here."""
        return self.encode_all([text])[0]

    def _apart(self, text: str) -> str:
        """The text with one SPACE before each word; further spaces of a run are plain and belong to the word behind them.

        If no piece holds a line break, pieces end there too, and a word begins with the break.
        """
        if SPACE * 2 in text:
            text = _FURTHER_SPACE.sub(" ", text)
        return text.replace("\n", SPACE + "\n") if self.cut_lines else text

    def _spelled(self, word: str) -> str:
        """A word that ``_apart`` set apart, as it stands in the text."""
        return word if self.cut_lines and word.startswith("\n") else SPACE + word.replace(" ", SPACE)

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Best scores for a chunk of ``size`` characters, with a few of the next chunk behind them.

        Entry [i, j]: its first i characters belong to a piece from before, and its last
        piece takes j characters of the next chunk.
        """
        matrix = np.full((self.width, self.width), -np.inf)
        for i in range(min(self.width, size + 1)):
            best = self._paths(text, i, size)[0]
            for j in range(min(self.width, len(text) - size + 1)):
                matrix[i, j] = best[size + j]
        return matrix

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids, with plain spaces."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


class _Letters:
    """The tree of all beginnings of pieces, letter by letter, as sorted arrays."""

    def __init__(self, scores: dict[str, float], ids: dict[str, int]):
        node = {start: n for n, start in enumerate(["", *scores])}
        steps = sorted((node[start[:-1]] << 21 | ord(start[-1]), node[start]) for start in scores)
        self.steps, self.to = (np.array(column, np.int64) for column in zip(*steps, strict=True))
        self.scores = np.array([_NEVER, *scores.values()])
        self.ids = np.array([-1, *(ids.get(start, -1) for start in scores)], np.int32)

    def follow(self, node: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which nodes have such a letter next, and where it leads from those."""
        step = node << 21 | letter
        at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
        known = self.steps[at] == step
        return known, self.to[at[known]]


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The max-plus products of two stacks of matrices; associative."""
    return np.stack([(a[:, :, None] + b[None]).max(axis=1) for a, b in zip(left, right, strict=True)])


def prefix_products(stack: np.ndarray) -> np.ndarray:
    """The product of each matrix with all before it, in a logarithmic number of rounds."""
    if len(stack) == 1:
        return stack
    pairs = prefix_products(combine(stack[:-1:2], stack[1::2]))
    out = stack.copy()
    out[1::2] = pairs[: len(stack) // 2]
    if len(stack) > 2:
        out[2::2] = combine(out[1:-1:2], stack[2::2])
    return out


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """How many characters of each chunk belong to the piece before it, on the best path through the text."""
    rows = rows.sort_values("chunk")
    width = int(len(rows["matrix"].iloc[0]) // 8) ** 0.5
    stack = np.stack([np.frombuffer(m).reshape(int(width), -1) for m in rows["matrix"]])
    reached, taken = prefix_products(stack)[:, 0, :], [0]
    for n in range(len(stack) - 1, 0, -1):
        taken.append(int((reached[n - 1] + stack[n][:, taken[-1]]).argmax()))
    after = taken[::-1]
    return pd.DataFrame({"row": rows["row"], "chunk": rows["chunk"], "before": [0, *after[:-1]], "after": after})


def encode_pieces(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text: str = "text",
                  chunk_chars: int = 32_768) -> DataFrame:
    """One row per document chunk: id, chunk (from 0), ids, restored (whether they decode to just that text).

    The ids of a document's chunks in turn are those of its whole text, behind the leading
    space that the model format puts before every text; null and empty texts have no ids.
    Texts of fewer than ``chunk_chars`` characters are one chunk and stay in their task; a
    chunk must be at least as long as the longest piece.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    if chunk_chars < piece_model(path).width:
        raise ValueError("chunk_chars is less than the longest piece")
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), body.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = piece_model(path)
        for batch in in_parts(batches, 1000):
            ids = own.encode_all([t and SPACE + t.replace(" ", SPACE) for t in batch["text"]])
            same = [own.decode(i.tolist()) == (t and " " + t) for i, t in zip(ids, batch["text"], strict=True)]
            yield pd.DataFrame({"id": batch["id"], "chunk": np.int32(0), "ids": ids, "restored": same})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ahead = piece_model(path).width - 1
        for batch in batches:
            for row, doc, t in batch.itertuples(index=False):
                t = SPACE + t.replace(" ", SPACE)
                for n, at in enumerate(range(0, len(t), chunk_chars)):
                    part = t[at : at + chunk_chars + ahead]
                    yield pd.DataFrame({"row": [row], "id": [doc], "chunk": [n], "size": [min(chunk_chars, len(part))], "text": [part]})

    def transfers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrices = [_chunk_matrix(piece_model(path), t, n).tobytes() for t, n in zip(batch["text"], batch["size"], strict=True)]
            yield batch[["row", "chunk"]].assign(matrix=matrices)

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches, 50):
            own = piece_model(path)
            spans = [t[i:j] for t, i, j in zip(batch["text"], batch["before"], batch["size"] + batch["after"], strict=True)]
            ids = own.encode_all(spans)
            same = [own.decode(i.tolist()) == t.replace(SPACE, " ") for i, t in zip(ids, spans, strict=True)]
            yield batch[["id", "chunk"]].assign(ids=ids, restored=same)

    short = rows.where(F.length("text") < chunk_chars).mapInPandas(whole, f"id {kind}, {ENCODED_SCHEMA}")
    long = rows.where(F.length("text") >= chunk_chars).select(F.monotonically_increasing_id().alias("row"), "id", "text")
    chunks = saved(long.mapInPandas(cut, f"row long, id {kind}, chunk int, size int, text string").repartition("row", "chunk"))
    matrices = chunks.select("row", "chunk", "size", "text").mapInPandas(transfers, "row long, chunk int, matrix binary")
    settled = matrices.groupBy("row").applyInPandas(_settle, "row long, chunk int, before int, after int")
    traced = chunks.join(settled, ["row", "chunk"]).mapInPandas(trace, f"id {kind}, {ENCODED_SCHEMA}")
    return short.unionByName(traced).withColumnRenamed("id", id_col)


def _chunk_matrix(model: PieceModel, text: str, size: int) -> np.ndarray:
    """The chunk's transfer matrix, up to a constant.

    No piece spans a word's start, so only the outer words need every way in and out; the
    words between them add the same to all entries and are left out.
    """
    starts = [m.start() for m in _SEGMENT.finditer(text) if 0 < m.start() <= size]
    if not starts:
        return model.transfer(text, size)
    first, last = starts[0], starts[-1]
    return model.transfer(text[:first], first)[:, :1] + model.transfer(text[last:], size - last)[:1]


def decode_pieces(encoded: DataFrame, model: str | None = None, ids: str = "ids", into: str = "text") -> DataFrame:
    """Adds the text of each row's ids.  A document's chunks in turn give its text behind one leading space."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decode = F.pandas_udf(lambda rows: pd.Series([piece_model(path).decode(r.tolist()) for r in rows], dtype="object"), "string")
    return encoded.withColumn(into, decode(F.col(ids)))

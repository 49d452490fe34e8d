"""Spelling variants: words one edit apart, found by comparing dense blocks of words.

Two words one edit apart share their first or their last half, so words meet under these
halves.  Under each, padded matrices of code points are compared block by block: if what two
words have in common at the front and at the end together reaches the longer length minus
one, a single inserted, deleted or replaced code point tells them apart.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.llm.components import saved

#: A-Z, a-z and the Latin letters from U+00C0 to U+00FF by their code points; all else parts words.
_LETTERS = bytes(n if chr(n).isascii() and chr(n).isalpha() or n >= 0xC0 else 32 for n in range(256)).lower()
#: Distinct words that a task counts before it passes them on.
_HELD_WORDS = 200_000
#: Rows of one side of a dense comparison.
_TILE = 256
#: Rows that a task gets on average.
_SHARD_ROWS = 40_000
_NEAR = "word string, n_near long, near string, near_n long"


def word_counts(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """The corpus's words (word, n): runs of Latin letters, with A-Z as a-z, of enough code points and occurrences.

    All rows count, repeated ones too; null texts hold no words.  Other columns do not matter.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()

        def counted() -> pd.DataFrame:
            own = [(word.decode("latin-1"), n) for word, n in seen.items() if len(word) >= min_length]
            return pd.DataFrame(own, columns=["word", "n"])

        for batch in batches:
            for body in batch["text"]:
                seen.update(body.encode("latin-1", "replace").translate(_LETTERS).split())
                if len(seen) > _HELD_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    texts = docs.where(F.col(text).isNotNull()).select(F.col(text).alias("text"))
    counts = texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For every row of ``left`` and of ``right``: how many columns they have in common before the first difference."""
    run = np.ones((len(left), len(right)), bool)
    total = np.zeros(run.shape, np.min_scalar_type(left.shape[1] * 2))
    for a, b in zip(left.T, right.T, strict=True):
        run &= a[:, None] == b
        if not run.any():
            break
        total += run
    return total


def _points(words: np.ndarray, width: int) -> np.ndarray:
    """The words' code points, one row each, padded with zeros."""
    points = np.array(words, f"<U{width}").view("<u4").reshape(len(words), width)
    return np.ascontiguousarray(points.astype(np.min_scalar_type(points.max(initial=0))))


def _links(words: np.ndarray, key: np.ndarray, tail: np.ndarray, part: np.ndarray, short: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows one edit apart under equal keys, the shorter word being ``short`` long; rows come in the order of keys."""
    long = np.fromiter(map(len, words), np.int64, len(words)) > short
    front = _points(words, short + 1)
    back = _points(np.array([w[::-1] for w in words], object), short + 1)
    front, back = front[:, :short], back[:, :short]
    for at in range(0, len(words), _TILE):
        rows = slice(at, at + _TILE)
        end = np.searchsorted(key, key[rows][-1], "right")
        for other in range(at, end, _TILE):
            cols = slice(other, min(other + _TILE, end))
            before, after = _common(front[rows], front[cols]), _common(back[rows], back[cols])
            one_long = long[rows, None] | long[cols]
            near = (before + after >= short - 1 + one_long) & (key[rows, None] == key[cols]) & ~(long[rows, None] & long[cols])
            near &= np.where(tail[rows, None], before < short // 2, before >= short // 2)  # each link counts under one key only
            near &= (part[rows, None] != part[cols]) | (part[cols] < 0)
            i, j = np.nonzero(np.triu(near, 1) if other == at else near)
            if len(i):
                yield i + at, j + other


def _near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word of a shard: how many near words it meets there, and the most frequent of them."""
    rows = rows.sort_values(["short", "key"], ignore_index=True)
    words, n, short = rows["word"].to_numpy(object), rows["n"].to_numpy(), rows["short"].to_numpy()
    place = np.empty(len(rows), np.int64)  # by falling n, then by word
    by_place = rows.sort_values(["n", "word"], ascending=[False, True]).index.to_numpy()
    place[by_place] = np.arange(len(rows))
    found, best = np.zeros(len(rows), np.int64), np.full(len(rows), len(rows))
    edges = np.append(np.flatnonzero(np.diff(short, prepend=-1)), len(rows))
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        own = [rows[c].to_numpy()[start:end] for c in ("key", "tail", "part")]
        for i, j in _links(words[start:end], *own, int(short[start])):
            for a, b in ((i + start, j + start), (j + start, i + start)):
                np.add.at(found, a, 1)
                np.minimum.at(best, a, place[b])
    hit = np.flatnonzero(found)
    near = by_place[best[hit]]
    return pd.DataFrame({"word": words[hit], "n_near": found[hit], "near": words[near], "near_n": n[near]})


def _meetings(words: DataFrame, largest: int) -> DataFrame:
    """Each word under the keys where its near words meet it.

    A key is a half of the shorter word of a pair.  Where more than ``largest`` words share a
    key, they are dealt into parts, and each two parts meet under a key of their own.
    """
    size = F.length("word")
    halves = [F.struct(short.alias("short"), F.lit(tail).alias("tail"), half.alias("half"))
              for short in (size, size - 1)
              for tail, half in ((False, F.substring("word", F.lit(1), F.floor(short / 2))), (True, F.right("word", F.floor(short / 2))))]
    keys = words.select("word", "n", F.explode(F.array(*halves)).alias("at")).where("at.short > 0").select("word", "n", "at.*")
    crowded = keys.groupBy("short", "tail", "half").agg(F.ceil(F.count("*") / largest).alias("parts")).where("parts > 1")
    own = F.pmod(F.xxhash64("word"), "parts")
    either = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda o: F.struct(F.least(o, own).alias("a"), F.greatest(o, own).alias("b")))
    split = keys.join(crowded, ["short", "tail", "half"], "left").select(
        "*", own.alias("own"), F.explode_outer(either).alias("pair"))
    # A part is compared with itself where it meets itself; -1 stands for all words that are compared with each other.
    part = F.when(F.col("pair.a") < F.col("pair.b"), F.col("own")).otherwise(-1)
    return split.select("word", "n", "short", "tail", part.alias("part"), F.xxhash64("short", "tail", "half", "pair").alias("key"))


def spelling_variants(words: DataFrame, ratio: int = 2, largest: int = 4096) -> DataFrame:
    """One row per word of ``words`` (word, n): word, form, root, n, n_near, form_n.

    Near words differ by exactly one inserted, deleted or replaced code point; ``n_near``
    counts them.  ``form`` is the most frequent near word (of equally frequent ones the first
    by code points) if it is at least ``ratio`` (2 or more) times as frequent, else null.
    ``root`` is where following the forms ends.  Counts of repeated words are added up; null
    and empty words are left out, null counts are 0.
    """
    words = saved(words.where("word <> ''").groupBy("word").agg(F.sum(F.coalesce("n", F.lit(0))).cast("long").alias("n")))
    total, most = words.agg(F.count("*"), F.max("n")).first()
    shards = max(1, 4 * total // _SHARD_ROWS)
    dealt = _meetings(words, largest).withColumn("shard", F.pmod("key", F.lit(shards)))
    near = dealt.groupBy("shard").applyInPandas(_near_words, _NEAR)
    best = F.min(F.struct((-F.col("near_n")).alias("low"), "near"))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.low")
    is_form = F.coalesce((form_n >= ratio * F.col("n")) & (form_n > 0), F.lit(False))
    forms = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, form_n).alias("form_n"),
    ))
    # Counts at least double from form to form, so the longest way has log2(most) steps; each round doubles the steps.
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(int(most or 0).bit_length().bit_length()):
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = saved(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return forms.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Quality classifier: a sparse ensemble of readable rules over text statistics.

Shallow boosted trees propose conjunctions of thresholds, a lasso-penalised logistic
regression keeps the few that matter, and the kept rules become one Spark column
expression, so that scoring a corpus needs no model files on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "log_words", "word_length", "distinct_words", "echoed_words", "worst_echo", "upper", "digits", "symbols",
    "worst_symbols", "exclamations", "bars", "stops", "wide", "words_per_line", "longest_word",
)
_SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
_SEGMENT = 50


def _byte_classes() -> np.ndarray:
    """0 other, 1 upper case, 2 digit, 3 symbol, 4 exclamation mark, 5 bar, 6 full stop or comma, 7 not ASCII."""
    kind = np.zeros(256, np.uint8)
    kind[ord("A") : ord("Z") + 1] = 1
    kind[ord("0") : ord("9") + 1] = 2
    kind[list(_SYMBOLS)] = 3
    kind[ord("!")] = 4
    kind[ord("|")] = 5
    kind[list(b".,")] = 6
    kind[128:] = 7
    return kind


_CLASS = _byte_classes()


def text_statistics(text: bytes | None) -> tuple[float, ...]:
    """The statistics of one whole text, in the order of STATISTICS; a null text counts as empty."""
    text = text or b""
    words = text.split()
    n, size = len(words), max(len(text), 1)
    if not n:
        return (0.0,) * len(STATISTICS)
    shares = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=8) / size
    echo = np.fromiter(map(bytes.__eq__, words[1:], words), np.float64, n - 1) if n > 1 else np.zeros(1)
    marked = np.fromiter((w[-1] in _SYMBOLS for w in words), np.float64, n)
    return (
        float(np.log1p(n)), (size - n) / n, len(set(words)) / n, float(echo.mean()), _worst(echo), *map(float, shares[1:4]),
        _worst(marked), *map(float, shares[4:8]), n / (text.count(b"\n") + 1), float(max(map(len, words))),
    )


def _worst(flags: np.ndarray) -> float:
    """The highest share of flagged words in any segment of the text."""
    starts = np.arange(0, len(flags), _SEGMENT)
    sizes = np.minimum(len(flags) - starts, _SEGMENT)
    return float((np.add.reduceat(flags, starts) / np.maximum(sizes, _SEGMENT // 2)).max())


def with_statistics(docs: DataFrame, text: str, into: str) -> DataFrame:
    """Adds the struct column ``into`` with the statistics of ``text``."""

    @F.pandas_udf(", ".join(f"{s} double" for s in STATISTICS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=list(STATISTICS), dtype="float64")

    return docs.withColumn(into, measure(F.col(text).cast("binary")))


@dataclass(frozen=True)
class Rule:
    """Holds where every ``(statistic, threshold, above)`` holds: value > threshold if above, else <=."""

    conditions: tuple[tuple[str, float, bool], ...]
    weight: float


@dataclass(frozen=True)
class RuleModel:
    intercept: float
    rules: tuple[Rule, ...]

    def score(self, statistics: Column) -> Column:
        """The probability of a good text, from a struct column of statistics."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            holds = F.lit(True)
            for name, threshold, above in rule.conditions:
                value = statistics[name]
                holds = holds & ((value > threshold) if above else (value <= threshold))
            total = total + F.when(holds, F.lit(rule.weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, penalty: float = 0.001) -> RuleModel:
    """Fits the ensemble on statistics ``x`` (rows in the order of STATISTICS) and labels ``y`` of 0 and 1.

    Without rows the model answers one half; with one class only, that class's smoothed share.
    """
    base = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(base / (1 - base)))
    if len(y) == 0 or y.min() == y.max():
        return RuleModel(start, ())
    paths = sorted(_tree_paths(x, y.astype(np.float64), start, trees, depth))
    columns = np.stack([_holds(x, p) for p in paths], axis=1).astype(np.float64)
    weights, intercept = _lasso_logistic(columns, y.astype(np.float64), start, penalty)
    rules = [
        Rule(tuple((STATISTICS[f], t, above) for f, t, above in p), float(w))
        for p, w in zip(paths, weights, strict=True) if w
    ]
    return RuleModel(intercept, tuple(rules))


Path = tuple[tuple[int, float, bool], ...]


def _holds(x: np.ndarray, path: Path) -> np.ndarray:
    held = np.ones(len(x), bool)
    for feature, threshold, above in path:
        held &= (x[:, feature] > threshold) == above
    return held


def _tree_paths(x: np.ndarray, y: np.ndarray, start: float, trees: int, depth: int) -> set[Path]:
    """Every path from the root to a node of gradient-boosted trees over quantile bins."""
    cuts = [np.unique(np.quantile(column, np.linspace(0.01, 0.99, 48))) for column in x.T]
    bins = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T, strict=True)])
    logit, paths = np.full(len(y), start), set()

    def grow(rows: np.ndarray, path: Path, gradient: np.ndarray, hessian: np.ndarray) -> None:
        total_g, total_h = gradient[rows].sum(), hessian[rows].sum()
        best = (1e-6, -1, -1)
        for f, own in enumerate(bins) if len(path) < depth else ():
            g = np.cumsum(np.bincount(own[rows], gradient[rows], len(cuts[f]) + 1))[:-1]
            h = np.cumsum(np.bincount(own[rows], hessian[rows], len(cuts[f]) + 1))[:-1]
            gain = g**2 / (h + 1) + (total_g - g) ** 2 / (total_h - h + 1) - total_g**2 / (total_h + 1)
            gain[(h < 1) | (total_h - h < 1)] = 0
            at = int(gain.argmax()) if len(gain) else 0
            if len(gain) and gain[at] > best[0]:
                best = (float(gain[at]), f, at)
        if path:
            paths.add(tuple(sorted(path)))
        if best[1] < 0:
            logit[rows] += 0.3 * total_g / (total_h + 1)
            return
        _, f, at = best
        left = bins[f][rows] <= at
        for above, part in ((False, rows[left]), (True, rows[~left])):
            grow(part, (*path, (f, float(cuts[f][at]), above)), gradient, hessian)

    for _ in range(trees):
        p = 1 / (1 + np.exp(-logit))
        grow(np.arange(len(y)), (), y - p, np.maximum(p * (1 - p), 1e-6))
    return paths


def _lasso_logistic(x: np.ndarray, y: np.ndarray, start: float, penalty: float, steps: int = 600) -> tuple[np.ndarray, float]:
    """Accelerated proximal gradient descent; the intercept carries no penalty."""
    x1 = np.hstack([x, np.ones((len(x), 1))])
    vector = np.ones(x1.shape[1])
    for _ in range(20):
        vector = x1.T @ (x1 @ vector)
        vector /= np.linalg.norm(vector)
    step = 4 * len(y) / max(float(vector @ (x1.T @ (x1 @ vector))), 1e-9)
    w = ahead = np.append(np.zeros(x.shape[1]), start)
    t = 1.0
    for _ in range(steps):
        moved = ahead - step * (x1.T @ (1 / (1 + np.exp(-(x1 @ ahead))) - y)) / len(y)
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - step * penalty, 0)
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        w, ahead = moved, moved + (before - 1) / t * (moved - w)
    return w[:-1], float(w[-1])


def fit_on_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "quality",
                  max_rows: int = 20_000) -> RuleModel:
    """Fits the model on at most ``max_rows`` labelled documents, taken in the order of their ids' hashes.

    Labels other than 0 and 1, labels without a document and rows without an id are not used.
    """
    sample = (
        labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("_id"), F.col(label).alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    )
    # At most max_rows pairs of numbers, so the broadcast stays small at any corpus size.
    chosen = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(sample), "_id")
    rows = with_statistics(chosen, "_text", "_s").select("_id", "_label", "_s.*").orderBy("_id").toPandas()
    return fit_rules(rows[list(STATISTICS)].to_numpy(np.float64), rows["_label"].to_numpy(np.int64))


def score_quality(docs: DataFrame, model: RuleModel, text: str = "text", into: str = "score") -> DataFrame:
    """Adds the score (0 to 1, higher is better) of each whole text; null and empty texts are scored as empty."""
    scored = with_statistics(docs, text, "_statistics")
    return scored.withColumn(into, model.score(F.col("_statistics"))).drop("_statistics")

"""Masked pseudo-likelihood: how well both sides of every word predict it.

A small network in numpy looks at the words before and after a place and gives a
probability to the word there.  Each task trains a copy on what it reads; the copies are
averaged in a few rounds over the whole corpus, and every place is masked in one of them.
A document's score is the sum of its words' conditional log-probabilities.  The most
frequent words have outputs of their own; the others share outputs by a hash, and each has
its output's probability times its own share of that output's words in the corpus.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.llm.components import saved

CLASSES = 64
VOCABULARY = CLASSES * CLASSES
#: The last outputs are shared by all but the most frequent words.
SHARED = 1024
FREQUENT = VOCABULARY - SHARED
#: Stands for the places beyond a text's ends.
EDGE = VOCABULARY
#: Places that the network learns from at once.
_LESSON = 4096
OFFSETS = (-2, -1, 1, 2)
WIDTH = 24
_STEP = 1 << 14
_SHAPES = {
    "context": (len(OFFSETS), VOCABULARY + 1, WIDTH),
    "to_class": (WIDTH + 1, CLASSES),
    "to_word": (CLASSES, WIDTH + 1, CLASSES),
}


class WordNumbers(dict):
    """The number of every word: its own for frequent words, a shared one for all others."""

    def __missing__(self, word: bytes) -> int:
        return FREQUENT + crc32(word) % SHARED


def new_network(seed: int = 7) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    return {name: rng.normal(0, 0.1, shape).astype(np.float32) for name, shape in _SHAPES.items()}


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max()
    np.exp(logits, out=logits)
    logits /= logits @ np.ones((CLASSES, 1), np.float32) + np.float32(1e-30)
    return logits


class Predictions:
    """The network's answers for some places of a stream of word numbers.

    Word w is word w // 64 of class w % 64, so that a probability takes two short softmaxes.
    The places are held in the order of their words' classes, so that each class is one slice.
    """

    def __init__(self, net: dict[str, np.ndarray], words: np.ndarray, places: np.ndarray):
        kind = (words[places] % CLASSES).astype(np.uint8)
        self.order = np.argsort(kind, kind="stable")
        places, self.kind, self.rows = places[self.order], kind[self.order], np.arange(len(places))
        self.net, self.around, self.inner = net, [words[places + o] for o in OFFSETS], words[places] // CLASSES
        self.hidden = np.ones((len(places), WIDTH + 1), np.float32)
        np.tanh(sum(table.take(w, axis=0) for table, w in zip(net["context"], self.around, strict=True)), out=self.hidden[:, :WIDTH])
        self.p_class = _softmax(self.hidden @ net["to_class"])
        cuts = np.searchsorted(self.kind, np.arange(CLASSES + 1)).tolist()
        self.groups = [(c, slice(i, j)) for c, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False)) if i < j]
        self.p_inner = np.empty((len(places), CLASSES), np.float32)
        for c, own in self.groups:
            np.matmul(self.hidden[own], net["to_word"][c], out=self.p_inner[own])
        _softmax(self.p_inner)

    def log_probability(self) -> np.ndarray:
        total = np.empty(len(self.rows), np.float32)
        total[self.order] = np.log(self.p_class[self.rows, self.kind] + 1e-12) + np.log(self.p_inner[self.rows, self.inner] + 1e-12)
        return total

    def learn(self, seen: dict[str, np.ndarray], rate: float) -> None:
        """One step of Adagrad; ``seen`` keeps the squared gradients."""
        n = len(self.rows)
        self.p_class[self.rows, self.kind] -= 1
        self.p_inner[self.rows, self.inner] -= 1
        back = self.p_class @ self.net["to_class"].T
        _adagrad(self.net["to_class"], seen["to_class"], self.hidden.T @ self.p_class / n, rate)
        to_word = np.zeros_like(self.net["to_word"])
        for c, own in self.groups:
            back[own] += self.p_inner[own] @ self.net["to_word"][c].T
            np.matmul(self.hidden[own].T, self.p_inner[own], out=to_word[c])
        _adagrad(self.net["to_word"], seen["to_word"], to_word / n, rate)
        back = (back * (1 - self.hidden**2)).T[:WIDTH].astype(np.float64, order="C") / n
        for table, squares, words in zip(self.net["context"], seen["context"], self.around, strict=True):
            own, gradient = _sums(words, back)
            squares[own] = total = squares[own] + gradient**2
            table[own] -= rate * gradient / np.sqrt(total + 1e-10)


def _sums(words: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words, and for each one the sums of its places in every column."""
    present = np.zeros(VOCABULARY + 1, bool)
    present[words] = True
    own, at = np.flatnonzero(present), (np.cumsum(present) - 1)[words]
    return own, np.array([np.bincount(at, column) for column in columns], np.float32).T.copy()


def _adagrad(weights: np.ndarray, squares: np.ndarray, gradient: np.ndarray, rate: float) -> None:
    squares += gradient**2
    weights -= rate * gradient / np.sqrt(squares + 1e-10)


def _stream(texts: pd.Series, numbers: Callable[[list[bytes]], Iterable[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' word numbers with edges between them, the places of the words, and each text's count."""
    edge, parts, counts = np.full(2, EDGE, np.int32), [np.full(2, EDGE, np.int32)], []
    for text in texts:
        words = text.lower().split()
        counts.append(len(words))
        parts += [np.fromiter(numbers(words), np.int32, len(words)), edge]
    words = np.concatenate(parts)
    return words, np.flatnonzero(words != EDGE), np.array(counts)


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """How often each word (column ``word``, binary) occurs in all documents (column ``n``)."""

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own: Counter[bytes] = Counter()
            for body in batch["text"]:
                own.update(body.lower().split())
            yield pd.DataFrame({"word": list(own), "n": list(own.values())})

    return saved(docs.select(text).mapInPandas(tally, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))


def number_words(counts: DataFrame) -> tuple[WordNumbers, np.ndarray]:
    """The words' numbers, and for each number how many words of the corpus share it (1 where none do)."""
    # Frequencies by power of two give a floor, so that only a small multiple of the vocabulary is ever sorted.
    power, floor, found = F.floor(F.log2("n")), 0, 0
    powers = counts.groupBy(power.alias("power")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    for row in sorted(powers, reverse=True):
        floor, found = row["power"], found + row["words"]
        if found >= FREQUENT:
            break
    top = counts.where(power >= floor).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    sharing = np.zeros(EDGE + 1)
    for row in counts.groupBy((F.crc32("word") % SHARED).alias("output")).agg(F.sum("n").alias("n")).collect():
        sharing[FREQUENT + row["output"]] = row["n"]
    for row in top:
        sharing[FREQUENT + crc32(row["word"]) % SHARED] -= row["n"]
    return WordNumbers((bytes(row["word"]), i) for i, row in enumerate(top)), np.maximum(sharing, 1)


def train(docs: DataFrame, vocabulary: WordNumbers, rounds: int = 2, rate: float = 0.1) -> dict[str, np.ndarray]:
    """Trains on every word of every document (column ``text``, binary) and returns the averaged network, of fixed size.

    Each round masks its own part of the places: with two rounds, every other word.
    """
    net = new_network()

    def fit(number: int, start: dict[str, np.ndarray]):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            task = TaskContext.get().partitionId()
            rng, own = np.random.default_rng((number, task)), {k: v.copy() for k, v in start.items()}
            seen, learnt = {k: np.zeros_like(v) for k, v in own.items()}, 0
            for batch in batches:
                words, places, _ = _stream(batch["text"], partial(map, vocabulary.__getitem__))
                words = words.astype(np.uint16)  # which sorts faster
                chosen = places[number::rounds].copy()
                rng.shuffle(chosen)
                for at in range(0, len(chosen), _LESSON):
                    Predictions(own, words, chosen[at : at + _LESSON]).learn(seen, rate)
                learnt += len(chosen)
            if learnt:
                flat = np.concatenate([own[name].ravel() for name in _SHAPES])
                parts = [flat[at : at + _STEP].tobytes() for at in range(0, len(flat), _STEP)]
                yield pd.DataFrame({"part": range(len(parts)), "branch": task % 64, "weight": float(learnt), "numbers": parts})

        return run

    for number in range(rounds):
        copies = docs.mapInPandas(fit(number, net), "part int, branch int, weight double, numbers binary")
        branches = copies.groupBy("part", "branch").applyInPandas(_average, copies.schema)
        rows = branches.groupBy("part").applyInPandas(_average, copies.schema).orderBy("part").collect()
        if not rows:
            break
        flat = np.frombuffer(b"".join(row["numbers"] for row in rows), np.float32)
        ends = np.cumsum([0, *(int(np.prod(s)) for s in _SHAPES.values())])
        net = {name: flat[i:j].reshape(_SHAPES[name]) for name, i, j in zip(_SHAPES, ends, ends[1:], strict=False)}
    return net


def _average(rows: pd.DataFrame) -> pd.DataFrame:
    weights = rows["weight"].to_numpy()
    total = np.zeros(len(rows["numbers"].iloc[0]) // 4)
    for weight, numbers in zip(weights, rows["numbers"], strict=True):
        total += weight * np.frombuffer(numbers, np.float32)
    mean = (total / weights.sum()).astype(np.float32).tobytes()
    return rows.iloc[:1].assign(weight=weights.sum(), numbers=[mean])


def score_documents(docs: DataFrame, id_col: str = "doc_id", text: str = "text", rounds: int = 2) -> DataFrame:
    """One row per document: id, n_words, log_probability (sum over all words) and its mean per word.

    Word counts and network come from all documents, repeated rows included.  Null and empty
    texts have no words, a sum of zero and a null mean.  Other columns, whatever their names,
    are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    counts = count_words(rows, "text")
    vocabulary, sharing = number_words(counts)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((vocabulary, np.log(sharing), train(rows.select("text"), vocabulary, rounds)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, log_sharing, net = shared.value
        for number, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
            numbers = defaultdict(count(EDGE + 1).__next__, known)  # each rare word of the batch gets the next number
            exact, places, sizes = _stream(batch["text"], partial(map, numbers.__getitem__))
            fresh = list(numbers)[len(known) :]
            output = np.append(np.arange(EDGE + 1), [known[word] for word in fresh]).astype(np.uint16)
            words = output[exact]
            parts = [Predictions(net, words, places[at : at + _STEP]).log_probability() for at in range(0, len(places), _STEP)]
            upto = np.append(0.0, np.cumsum(np.concatenate([np.zeros(0), *parts]) - log_sharing[words[places]]))
            ends = np.cumsum(sizes)
            rare = [(own[own > EDGE] - EDGE - 1).astype("<u4").tobytes() for own in np.split(exact[places], ends)[:-1]]
            yield pd.DataFrame({
                "batch": number, "id": batch["id"], "n_words": sizes, "log_probability": upto[ends] - upto[ends - sizes],
                "rare": rare, "words": [fresh, *[None] * (len(batch) - 1)],
            })

    def add_rare(scored: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        shares = np.zeros(len(found))
        shares[found["place"].to_numpy(np.int64)] = np.log(found["n"].to_numpy(np.float64))
        own = [shares[np.frombuffer(places, "<u4")].sum() for places in scored["rare"]]
        return scored[["id", "n_words"]].assign(log_probability=scored["log_probability"] + own)

    result = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, log_probability double"
    # The words of a batch are listed once, in its first row; the documents name them by their place there.
    scored = saved(rows.mapInPandas(score, f"batch long, {result}, rare binary, words array<binary>"))
    listed = scored.select(F.col("batch").alias("of"), F.posexplode("words").alias("place", "word"))
    found = listed.join(counts, "word").select("of", "place", "n")
    scored = scored.drop("words").groupBy("batch").cogroup(found.groupBy("of")).applyInPandas(add_rare, result)
    mean = F.when(F.col("n_words") > 0, F.col("log_probability") / F.col("n_words"))
    return scored.withColumn("mean_log_probability", mean).withColumnRenamed("id", id_col)

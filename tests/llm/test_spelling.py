"""Spelling variants against a plain comparison of all words."""

import random

import pytest

from hourtally.llm.spelling import spelling_variants, word_counts


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(n):
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f is not None and n[f] >= max(1, 2 * n[w]) else None for w, f in form.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("largest", [3, 4096])
def test_variants(spark, largest):
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 7))): rng.choice([1, 2, 4, 8, 9, 40]) for _ in range(500)}
    words |= {"x" * 3000: 3, "x" * 3001: 7, "日本語": 2, "日本": 4, "aaaaaaaa": 0}
    rows = [(w, k) for w, k in words.items() if k != 40] + [(w, 20) for w, k in words.items() if k == 40] * 2 + [(None, 5), ("", 5), ("aaaaaaaa", None)]
    found = spelling_variants(spark.createDataFrame(rows, "word string, n int"), largest=largest).collect()
    assert {tuple(r) for r in found} == plain(words) and len(found) == len(words)


def test_words_of_texts(spark):
    texts = ["Straße straße STRAße, it's", None, "", "ÀÉ×÷éa ÀÉ×÷éa日ÀÉ×÷éa-lines\nLines lines4lines", "short", "straße" * 1000]
    table = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    assert {tuple(r) for r in word_counts(table).collect()} == {("straße", 3), ("ÀÉ×÷éa", 3), ("lines", 4)}


def test_no_words(spark):
    nothing = spark.createDataFrame([], "text string")
    assert spelling_variants(word_counts(nothing)).count() == 0

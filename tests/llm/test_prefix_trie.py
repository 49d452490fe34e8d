"""The trie of conversation beginnings against a plain one, and its parts."""

import random
from collections import defaultdict

import numpy as np
import pytest

from hourtally.llm.list_ranking import list_places
from hourtally.llm.prefix_trie import prefix_trie
from hourtally.llm.scans import in_order, running_sums


def plain_trie(turns, more=()):
    rows = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            rows[conv].append((turn is not None, turn or 0, role or "", text or ""))
    rows = {c: [r[2:] for r in sorted(own)] for c, own in rows.items()} | {c: [] for c in more if c not in rows}
    members, ends = defaultdict(list), {}
    for c, own in rows.items():
        for d in range(len(own) + 1):
            members[tuple(own[:d])].append(c)
        ends[c] = (min(members[tuple(own)]), len(own))
    ends = {c: (min(members[tuple(own)]), len(own)) for c, own in rows.items()}
    nodes = set()
    for at, convs in members.items():
        below = [m for m in members if m[: len(at)] == at]
        children = [m for m in below if len(m) == len(at) + 1]
        leaves = sum(not any(len(m) == len(b) + 1 and m[: len(b)] == b for m in below) for b in below)
        saving = sum((len(members[b]) - 1) * len(b[-1][1]) for b in below if b)
        nodes.add((min(convs), len(at), min(members[at[:-1]]) if at else None, len(convs), len(children), leaves, saving))
    return nodes, ends


@pytest.mark.parametrize("block, few", [(8, 60), (4096, 10_000)])
def test_trie(spark, block, few):
    # Made-up chat turns.
    rng = random.Random(4)
    turns = [(c, t, rng.choice(["user", "bot"]), rng.choice(["a", "bb", "é日c"])) for c in range(60) for t in range(rng.randint(1, 6))]
    turns += [(70, None, "user", "first"), (70, 0, None, None), (70, 0, "", ""), (71, 5, "user", "a"), (71, 5, "user", "a"), (None, 1, "user", "lost"), (72, 1, "us", "era")]
    turns += [(80, t, "user", "long") for t in range(90)] + [(81, t, "user", "long") for t in range(70)]
    table = spark.createDataFrame([(*t, 1, "x") for t in turns], "conv_id int, turn long, role string, text string, node int, place string").repartition(5)
    more = spark.createDataFrame([(3,), (99,), (None,)], "conv_id long")
    nodes, ends = prefix_trie(table, more, block, few)
    want, want_ends = plain_trie(turns, [3, 99])
    found = nodes.collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert {r.member: (r.conv_id, r.depth) for r in ends.collect()} == want_ends


def test_no_conversations(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert (nodes.count(), ends.count()) == (0, 0)


def test_places_in_a_shuffled_list(spark):
    order = random.Random(1).sample(range(700), 700)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None], strict=True)), "item long, next long")
    assert {r.item: r.place for r in list_places(links, block=30, few=20).collect()} == {item: n for n, item in enumerate(order)}


def test_running_sums_across_partitions(spark):
    rng = np.random.default_rng(3)
    rows = [(int(k), n, int(v)) for n, (k, v) in enumerate(zip(np.sort(rng.choice([1, 1, 1, 1, 2, 5, 6], 900)), rng.integers(-(2**62), 2**62, 900), strict=True))]
    ordered = in_order(spark.createDataFrame(rows, "key long, n long, value long").repartition(7), ["key", "n"], ["key", "n", "value"])
    got = {r.n: (r.before[0], r.after[0]) for r in running_sums(ordered, "key", ["value"]).collect()}
    wrap, totals = lambda x: (x + 2**63) % 2**64 - 2**63, defaultdict(int)
    for key, n, value in rows:
        before, totals[key] = totals[key], totals[key] + value
        assert got[n] == (wrap(before), wrap(totals[key]))

"""Each corpus operator against a plain restatement of it, on small made-up rows."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from hourtally.llm.components import connected_components
from hourtally.llm.exact import PerfectHash, exact_duplicate_groups
from hourtally.llm.packing import OpenBins, pack_documents
from hourtally.llm.passages import remove_repeated_passages
from hourtally.llm.pseudo_likelihood import EDGE, FREQUENT, SHARED, Predictions, new_network, score_documents
from hourtally.llm.quality import fit_on_sample, score_quality
from hourtally.llm.secret_scan import redact_secrets, secret_report
from hourtally.llm.simhash import covering_masks, simhash_groups
from hourtally.llm.token_matrix import best_fit_decreasing, byte_encoding, document_tokens, token_matrix
from hourtally.llm.unigram import SPACE, PieceModel, combine, decode_pieces, encode_pieces, prefix_products
from hourtally.llm.vector_dedup import near_duplicate_vectors

FOLDER = os.environ["TOKENIZER_DIR"]
RNG = random.Random(5)
WORDS = [a + b for a in ("mar", "sel", "ton", "vi", "kro") for b in ("da", "lin", "os", "u", "ette")]
PROSE = [" ".join(RNG.choices(WORDS, k=RNG.randint(5, 400))) for _ in range(30)]
# Made-up credentials.
SECRET = 'api_key = "' + "q7Zp" * 6 + '" and AKIA' + "Q7" * 8
TEXTS = [
    *PROSE, PROSE[0], PROSE[0].upper(), PROSE[1] + " osda", None, "", " \n\t ", "a", "é😀 " * 50, SECRET, "😀 " + SECRET,
    "token: short", "0123456789abcdef" * 2, "x" * 5000, PROSE[2] * 60, "<|endoftext|> J̌ Σ.", "two  spaces  here ", "lines\nand \n\n more\n",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns whose names the operators use inside."""
    rows = [(n, t, "s%d" % (n % 3), len(t or ""), 7, "x", n) for n, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int, id int, hex string, row long").repartition(3)


def fold(text):
    return (text or "").encode().lower()


def test_exact_groups(docs):
    groups = defaultdict(list)
    for n, t in enumerate(TEXTS):
        groups[fold(t)].append(n)
    want = {(n, max(g), len(g), n == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for n in g}
    assert {tuple(r) for r in exact_duplicate_groups(docs, shards=3).collect()} == want


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype("<u8")
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(5000))


def test_covering_masks_leave_out_every_pair_of_bits():
    masks = covering_masks(2)
    assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i in range(64) for j in range(64))


def test_simhash_groups(docs):
    prints = []
    for t in TEXTS:
        words = fold(t).split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(prints))]
    want = {(n, f"{p:016x}", group[n]) for n, p in enumerate(prints)}
    assert {tuple(r) for r in simhash_groups(docs).collect()} == want


def test_components_of_a_long_chain(spark):
    links = [(n, n + 1) for n in range(1, 60)] + [(100, 101), (101, 101), (102, 100)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 1 for n in range(2, 61)} | {101: 100, 102: 100}


def test_packing_keeps_every_token(docs):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    want = set()
    for n, t in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        want |= {(n, i, i * 64, len(p), p.tobytes()) for i, p in enumerate(np.split(ids, range(64, len(ids), 64)))}
    rows = pack_documents(docs, f"{FOLDER}/word_bpe_49k.json", capacity=64).collect()
    assert {(*tuple(r)[:4], bytes(r.ids)) for r in rows} == want and len(rows) == len(want)
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        ends = np.cumsum([0, *(length for _, length in sorted(own))])
        assert [o for o, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 64


def test_fullest_bin_closes_first():
    bins = OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 8, 4, 3)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


def test_token_matrix_round_trip(docs):
    encoding, parts = byte_encoding(f"{FOLDER}/byte_bpe_50k.tiktoken"), defaultdict(list)
    matrix = token_matrix(docs, f"{FOLDER}/byte_bpe_50k.tiktoken", width=128, window_tokens=3000)
    for r in document_tokens(matrix).collect():
        parts[r.doc_id].append((r.start, bytes(r.ids)))
    for n, t in enumerate(TEXTS):
        ids = np.frombuffer(b"".join(p for _, p in sorted(parts[n])), "<u2").tolist()
        assert encoding.decode(ids[:-1]) == (t or "") and ids[-1] == 50256


def test_best_fit_decreasing_fills_bins():
    lengths = np.array([7, 3, 6, 4, 5, 5, 10])
    assert sorted(sorted(lengths[own].tolist()) for own in best_fit_decreasing(lengths, 10)) == [[3, 7], [4, 6], [5, 5], [10]]


@pytest.mark.parametrize("chunk", [16, 50, 100_000])
def test_pieces_do_not_depend_on_chunks(docs, chunk):
    path, parts = f"{FOLDER}/piece_bpe_32k.model", defaultdict(list)
    model = PieceModel(path)
    for r in decode_pieces(encode_pieces(docs, path, chunk_chars=chunk), path, into="back").collect():
        parts[r.doc_id].append((r.chunk, r.ids, r.back))
        assert r.restored or SPACE in (TEXTS[r.doc_id] or "")
    total = lambda ids: sum(model.scores.get(model.text[i], 0) for i in ids)
    for n, t in enumerate(TEXTS):
        ids = [i for _, own, _ in sorted(parts[n]) for i in own]
        whole = model.encode(SPACE + t.replace(" ", SPACE)).tolist() if t else []
        assert model.decode(ids) == (" " + t if t else "") and total(ids) == total(whole) and len(parts[n]) >= 1


def test_prefix_products():
    stack = np.random.default_rng(2).integers(-9, 0, (7, 3, 3)).astype(float)
    want = [stack[0]]
    for matrix in stack[1:]:
        want.append(combine(want[-1][None], matrix[None])[0])
    assert (prefix_products(stack) == np.stack(want)).all()


def test_repeated_passages_go(spark):
    rng = random.Random(11)
    shared = [[rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(n)] for n in (12, 13, 14, 30, 60)]
    texts = [None, "", "few words"]
    for _ in range(60):
        parts = [[rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(rng.randrange(25))] for _ in range(4)]
        texts.append(" \n".join(" ".join(p) for own in parts for p in (own, rng.choice(shared)[rng.randrange(3) :])))
    first, want = {}, {}
    for n, t in enumerate(texts):
        words = (t or "").split()
        spans = [tuple(words[i : i + 13]) for i in range(len(words) - 12)]
        gone = {i + j for i, s in enumerate(spans) if first.get(s, n) < n for j in range(13)}
        for s in spans:
            first.setdefault(s, n)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want[n] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert {r.doc_id: tuple(r)[1:] for r in remove_repeated_passages(data, shards=5).collect()} == want
    # A second text under an id that has one already, once longer and once shorter than that.
    more = [(40, "few words"), (50, " ".join(f"new{n}" for n in range(5000)))]
    both = data.union(spark.createDataFrame(more, data.schema))
    found = {(r.doc_id, *tuple(r)[1:]) for r in remove_repeated_passages(both, shards=5).collect()}
    alone = {(n, len(t.split()), 0, hashlib.sha256(t.encode()).hexdigest()) for n, t in more}
    assert found == {(n, *w) for n, w in want.items()} | alone
    assert sum(w[1] for w in want.values()) > 1000


def test_secrets(docs):
    rows = {r.doc_id: r for r in secret_report(docs).collect()}
    assert len(rows) == len(TEXTS)
    n = TEXTS.index(SECRET)
    assert (rows[n].n_assign, rows[n].n_access, rows[n].n_hex) == (1, 1, 0)
    assert rows[n].spans == "assign:0:35,access:41:61" and rows[n + 1].spans == "assign:2:37,access:43:63"
    assert rows[n].base_sha256 == hashlib.sha256(rows[n].spans.encode()).hexdigest()
    assert rows[n + 2].spans == "" and rows[n + 3].n_hex == 1
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert clean[n + 1] == '😀 [SECRET]" and [SECRET]'
    assert all(clean[i] == t for i, t in enumerate(TEXTS) if i not in (n, n + 1, n + 3) and not rows[i].spans)


def test_only_strings_of_few_owners_are_added(spark):
    # made-up tokens: one that every owner copies, one of a single owner
    copied, own = "zz19" * 6, "yy28" * 6
    rows = [(n, f"see {copied} here", f"s{n}") for n in range(4)] + [(9, f"see {own} here", "s9")]
    found = {r.doc_id: r.spans for r in secret_report(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {0: "", 1: "", 2: "", 3: "", 9: "owned:4:28"}


def test_ordinary_long_strings_stay(spark):
    # made-up keys in the last two
    plain = ["see https://example.org/archive/2024/annual-report-summary for more", "in /usr/local/lib/python3/site-packages/module2", "No. SN-2024-000123-AB-77-XY",
             "covid19-update-for-all-members", "at https://files.example.com/d/1aB2c3D4e5F6g7H8i9J0k1L2 now", "id 550e8400-e29b-41d4-a716-446655440000"]
    keys = ["x Zk3vQ9pL2mX7cR4tB8nW end", "x wJa1rXUt/nFEMI7K+bPxRfi9CY end"]
    table = spark.createDataFrame([(n, t, f"s{n}") for n, t in enumerate(plain + keys)], "doc_id long, text string, source string")
    assert [r.text for r in redact_secrets(table).orderBy("doc_id").collect()] == [*plain, "x [SECRET] end", "x [SECRET] end"]


def test_strings_in_very_many_repositories_are_copied(spark):
    # made-up tokens that all documents of a single owner share
    text = "see " + "zz19" * 6 + " and AKIA" + "Q7" * 8
    table = spark.createDataFrame([(n, text, "s0") for n in range(12)], "doc_id long, text string, source string")
    assert {(r.spans, r.n_owned, r.n_copied) for r in secret_report(table).collect()} == {("access:33:53", 0, 1)}
    assert {r.text for r in redact_secrets(table).collect()} == {"see " + "zz19" * 6 + " and [SECRET]"}


def test_quality_rules_tell_noise_from_prose(spark):
    rng = random.Random(8)
    rows = []
    for n in range(400):
        words = rng.choices(WORDS, k=rng.randint(20, 200))
        rows.append((n, " ".join(words) + "." if n % 2 else " ".join(w + "$$$" for w in words), n % 2))
    data = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_on_sample(data, data.select("doc_id", "quality").where("doc_id < 200"))
    scored = score_quality(data, model).where("doc_id >= 200").collect()
    assert all((r.score >= 0.7) == bool(r.quality) for r in scored) and 0 < len(model.rules) < 60


def test_language_scores_prefer_the_learnt_order(spark):
    rng, follows = random.Random(3), {w: WORDS[(7 * n + 3) % len(WORDS)] for n, w in enumerate(WORDS)}
    rows = []
    for n in range(300):
        chain = [rng.choice(WORDS)]
        while len(chain) < 80:
            chain.append(follows[chain[-1]])
        rows.append((n, " ".join(chain if n % 10 else rng.sample(chain, 80))))
    scores = {r.doc_id: r for r in score_documents(spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")).collect()}
    ordered = np.mean([scores[n].mean_log_probability for n in range(300) if n % 10])
    assert ordered > np.mean([scores[n].mean_log_probability for n in range(0, 300, 10)]) + 0.5
    assert (scores[900].n_words, scores[900].log_probability, scores[900].mean_log_probability) == (0, 0, None)


def test_places_scored_together_keep_their_order():
    words = np.concatenate([[EDGE, EDGE], np.random.default_rng(5).integers(0, EDGE, 50), [EDGE, EDGE]]).astype(np.uint16)
    net, places = new_network(), np.arange(2, 52)
    alone = [Predictions(net, words, places[n : n + 1]).log_probability()[0] for n in range(50)]
    assert Predictions(net, words, places).log_probability() == pytest.approx(alone, abs=1e-4)


def test_every_rare_word_has_its_own_probability(spark):
    # Made-up words: most fill the vocabulary; two rarer ones that share an output stand in equal surroundings.
    common = " ".join(f"w{n}" for n in range(FREQUENT))
    seldom, once = [w for w in (f"rare{n}" for n in range(9999)) if zlib.crc32(w.encode()) % SHARED == 5][:2]
    rows = [(n, common) for n in range(5)] + [(10, f"w1 w2 {seldom} w3 w4"), (11, f"w1 w2 {once} w3 w4"), (12, f"{seldom} {seldom}")]
    scores = {r.doc_id: r.log_probability for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert scores[10] - scores[11] == pytest.approx(np.log(3), abs=1e-4)


def test_the_probabilities_of_all_words_at_a_place_sum_to_one(spark):
    # Texts of one made-up word each: all stand in the same surroundings, and every output has words.
    words = [f"w{n}" for n in range(14_000)]
    assert len({zlib.crc32(w.encode()) % SHARED for w in words[FREQUENT:]}) == SHARED
    texts = [*words, *(w for w in words[:FREQUENT] for _ in range(2))]
    scores = score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("doc_id < 14000")
    assert sum(np.exp(r.log_probability) for r in scores.collect()) == pytest.approx(1, abs=1e-3)


def test_rare_words_depend_on_their_surroundings(spark):
    # Made-up words, too many to be frequent ones; each rare word always stands between the same two.
    rng = random.Random(3)
    common = " ".join(f"w{n}" for n in range(FREQUENT))
    pairs = [("left", "one1 two2"), ("right", "three3 four4")]
    sides = {"left": "sinister", "right": "dexter"}
    rows = [(n, common) for n in range(200)]
    rows += [(1000 + n, " ".join(f"{around} {sides[side]} {around}" for side, around in rng.choices(pairs, k=30))) for n in range(6)]
    rows += [(1, "one1 two2 sinister one1 two2"), (2, "one1 two2 dexter one1 two2")]
    table = spark.createDataFrame([(n + 5000 if n < 3 and len(t) > 99 else n, t) for n, t in rows], "doc_id long, text string")
    scores = {r.doc_id: r.log_probability for r in score_documents(table.coalesce(1)).collect()}
    assert scores[1] > scores[2] + 0.5


@pytest.mark.parametrize("block_rows", [7, 4096])
def test_vector_groups(spark, block_rows):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(20, 8))
    vectors = [*base, *(base[:8] + rng.normal(0, 0.12, (8, 8))), *(base[:8] + rng.normal(0, 0.12, (8, 8))), base[0], 2 * base[0]]
    rows = [(n, [float(x) for x in v]) for n, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0, 2.0]]
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    group = np.arange(len(unit))
    for _ in group:
        group = np.minimum(group, np.where(linked, group, 10**6).min(axis=1))
    want = {n: (int(linked[n].sum()), int(group[n]), bool(group[n] == n)) for n in range(len(unit))}
    want |= {500 + n: (0, 500 + n, True) for n in range(len(odd))}
    table = spark.createDataFrame(rows + [(500 + n, v) for n, v in enumerate(odd)], "vec_id long, embedding array<double>")
    found = near_duplicate_vectors(table, block_rows=block_rows).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == want and linked.any()


def test_vectors_that_share_an_id_keep_their_own_links(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.1, 1.0]), (3, [-1.0, 0.0]), (3, [-1.0, 0.0])]
    table = spark.createDataFrame([(*r, "x", 5) for r in rows], "vec_id long, embedding array<double>, key string, node int")
    found = sorted(tuple(r) for r in near_duplicate_vectors(table).collect())
    assert found == [(1, 0, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (3, 1, 3, True)]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    operators = (exact_duplicate_groups, simhash_groups, pack_documents, token_matrix, encode_pieces, secret_report, redact_secrets, score_documents,
                 remove_repeated_passages)
    assert [op(none).count() for op in operators] == [0] * len(operators)
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    model = fit_on_sample(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in score_quality(docs, model).collect()} == {0.5}


def test_repeated_rows_and_missing_ids(docs):
    odd = docs.union(docs.where("doc_id < 3")).union(docs.where("doc_id = 4").selectExpr("null", "text", "source", "n_chars", "id", "hex", "row"))
    named = len(TEXTS) + 3
    assert [op(odd).count() for op in (exact_duplicate_groups, simhash_groups)] == [named] * 2
    others = (secret_report, redact_secrets, score_documents, remove_repeated_passages)
    assert [op(odd).count() for op in others] == [named + 1] * 4
    assert encode_pieces(odd).where("chunk = 0").count() == named + 1

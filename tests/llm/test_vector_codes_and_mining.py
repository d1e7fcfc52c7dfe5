"""Vector codes, hard negatives and toxicity scores against plain statements of what they return."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideline.llm.gated_network import Features, Network
from tideline.llm.hard_negatives import hard_negatives, scores, subset_sums
from tideline.llm.toxicity import WINDOW, score_toxicity, windows
from tideline.llm.trie_codes import Codebooks, compress, decode, encode, nearest, train
from tideline.llm.vectors import whole_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, code int"
ODD = [None, [], [float("nan")] * 16, [None] * 16, [float("inf")] + [0.0] * 15, [1.0] * 15]


def _vectors(n: int, seed: int = 1) -> list[tuple]:
    rng = np.random.default_rng(seed)
    # Coarse components make equal beginnings, ties and repeated vectors.
    found = np.round(rng.standard_normal((n, 16)) * 2) / 8
    found[n // 2:n // 2 + 5] = found[0]
    return [(int(i), v.tolist(), None if i % 11 == 3 else int(rng.integers(4)), 0) for i, v in enumerate(found)]


def _plain_codes(rows: list[tuple], positions: int, entries: int, rounds: int) -> tuple[dict, list]:
    vectors = {i: [math.floor(64 * x) for x in v] for i, v, *_ in rows}
    width = 16 // positions
    parts = {i: [v[p * width:(p + 1) * width] for p in range(positions)] for i, v in vectors.items()}
    books = [[parts[i][p] for i in sorted(parts)[:entries]] for p in range(positions)]

    def choose(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = {}
            for i in parts:
                held.setdefault(choose(parts[i][p], book)[1], []).append(parts[i][p])
            books[p] = [[sum(c) // len(held[k]) for c in zip(*held[k], strict=True)] if k in held else e for k, e in enumerate(book)]
    return {i: [choose(parts[i][p], books[p]) for p in range(positions)] for i in parts}, books


def test_codes_match_plain_statement(spark):
    rows = _vectors(300)
    df = spark.createDataFrame(rows + [(1000 + i, v, 1, 0) for i, v in enumerate(ODD)], SCHEMA).repartition(3)
    got = {r["vec_id"]: r for r in compress(df, scale=64, positions=4, entries=5, rounds=3).collect()}
    want, books = _plain_codes(rows, 4, 5, 3)
    assert got.keys() == want.keys()
    assert all(got[i]["code"] == "".join(f"{k:02x}" for _, k in w) and got[i]["error"] == sum(d for d, _ in w) for i, w in want.items())
    labels = {i: label for i, _, label, _ in rows}
    assert all(r["label_error"] == sum(got[j]["error"] for j in got if labels[j] == labels[i]) for i, r in got.items())
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r["codebooks_sha256"] for r in got.values()} == {hashlib.sha256(text.encode()).hexdigest()}


def test_codes_of_few_and_no_vectors(spark):
    assert compress(spark.createDataFrame([], SCHEMA)).count() == 0
    one = compress(spark.createDataFrame([(5, [0.5] * 9, None, 1)], SCHEMA)).first()
    assert (one["code"], one["error"], one["label_error"]) == ("00" * 8, 0, 0)


def test_code_of_an_entry_decodes_to_it(spark):
    df = spark.createDataFrame([(i, [float(i), i * 2.0, 1.0], 1, 0) for i in range(4)], SCHEMA)
    vectors = whole_vectors(df, F.col("embedding"), 1, 1 << 20)
    books = train(vectors, "vec_id", positions=2, entries=4)
    assert {r["vec_id"]: decode(r["code"], books) for r in encode(vectors, books).collect()} == {i: [i, 2 * i, 1] for i in range(4)}
    assert isinstance(books, Codebooks)


def test_trie_gives_nearest_entries_in_any_order():
    rng = np.random.default_rng(4)
    parts, entries = rng.integers(-3, 4, (500, 5)), rng.integers(-3, 4, (7, 5))
    distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
    for order in (np.arange(500), np.lexsort(parts.T[::-1])):
        choice, distance = nearest(parts[order], entries)
        assert (choice == distances[order].argmin(axis=1)).all() and (distance == distances[order].min(axis=1)).all()


@pytest.mark.parametrize("largest", [1, 200, 1 << 19])
def test_looked_up_scores_are_inner_products(largest):
    rng = np.random.default_rng(largest)
    anchors, others = rng.integers(-largest, largest + 1, (9, 13)), rng.integers(-largest, largest + 1, (70, 13))
    assert (scores(subset_sums(anchors), others) == others @ anchors.T).all()
    assert scores(subset_sums(anchors), others[:0]).shape == (0, 9)


def test_hard_negatives_match_plain_statement(spark):
    rows = _vectors(400, seed=2)
    df = spark.createDataFrame(rows + rows[:30] + [(1000 + i, v, 1, 0) for i, v in enumerate(ODD)], SCHEMA).repartition(3)
    got = sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 20 == 0, scale=64, positives=3, negatives=4).collect()))
    known = {i: ([math.floor(64 * x) for x in v], label) for i, v, label, _ in rows if label is not None}
    want = []
    for a in [i for i in known if i % 20 == 0]:
        score = {i: sum(x * y for x, y in zip(known[a][0], v, strict=True)) for i, (v, _) in known.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if known[i][1] == known[a][1]][:3]:
            fit = [i for i in ranked if known[i][1] != known[a][1] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            want += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fit[:4])]
    assert got == sorted(want) and len(got) > 50
    assert hard_negatives(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert hard_negatives(df, F.lit(False)).count() == 0


def test_network_gradients_match_differences():
    network, rng = Network(7, 4, 3, dtype=np.float64), np.random.default_rng(0)
    for value in network.p.values():
        value[...] = rng.standard_normal(value.shape) / 2
    features, words = Features(np.array([0, 1, 2, 3, 4, 5, 6, 1]), np.array([2, 1, 0, 3, 2])), np.array([[0, 1], [2, 3], [4, -1], [1, -1]])

    def loss() -> float:
        return float((network.forward(network.inputs(features.mean(network.p["features"])), words) ** 2).sum() / 2)

    keep: list = []
    means = features.mean(network.p["features"])
    slope = network.forward(network.inputs(means), words, keep)
    for name, (rows, grad) in network.backward(features, means, words, keep, slope).items():
        value, full = network.p[name], np.zeros_like(network.p[name])
        full[rows] = grad
        for at in np.ndindex(value.shape):
            kept = value[at]
            value[at] = kept + 1e-6
            above = loss()
            value[at] = kept - 1e-6
            below = loss()
            value[at] = kept
            assert full[at] == pytest.approx((above - below) / 2e-6, abs=1e-6)


def test_windows_cover_every_word():
    for n in (0, 1, WINDOW, WINDOW + 1, 5 * WINDOW + 3):
        starts = windows(n)
        assert set(range(n)) <= {s + k for s in starts for k in range(WINDOW)} and (n < WINDOW or starts[-1] == n - WINDOW)


def test_toxicity_is_found_anywhere_in_a_text(spark):
    rng = np.random.default_rng(8)
    plain = [f"{a}{b}" for a in "bdfgklmn" for b in ("ala", "eno", "iru", "osi", "umo")]
    # Made-up insults: a stem with changing endings.
    bad = [f"zwark{e}" for e in ("", "s", "ish", "ling")]

    def text(n: int, toxic: bool) -> str:
        words = rng.choice(plain, n).tolist()
        if toxic:
            words[int(rng.integers(n))] = str(rng.choice(bad))
        return " ".join(words)

    rows = [(i, text(int(rng.integers(5, 150)), i % 3 == 0), int(i % 3 == 0), "x") for i in range(450)]
    long = " ".join([text(3000, False), "zwarkling", text(2000, False)])
    odd = [(1000, None), (1001, ""), (1002, "... !!"), (1003, long), (1004, text(5000, False)), (1005, "z" * 100_000), (1006, "Zwarkest, you!")]
    docs = spark.createDataFrame([(i, t, s) for i, t, _, s in rows] + [(i, t, "x") for i, t in odd], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y, _ in rows] + [(1003, None), (1004, 7)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in score_toxicity(docs, labels, F.col("doc_id") % 5 == 0).collect()}
    held = [(got[i]["predicted"], y) for i, _, y, _ in rows if i % 5 == 0]
    assert len(got) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 and r["held_out"] == (i % 5 == 0) for i, r in got.items())
    assert sum(p == y for p, y in held) >= 0.95 * len(held)
    assert got[1003]["predicted"] == 1 and got[1004]["predicted"] == 0 and got[1006]["predicted"] == 1
    assert got[1000]["score"] == got[1001]["score"] == got[1002]["score"]


def test_toxicity_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r["score"] for r in score_toxicity(docs, none, F.lit(False)).collect()} == {0.0}
    assert {r["score"] for r in score_toxicity(docs, spark.createDataFrame([(1, 1)], "doc_id long, toxic int"), F.lit(False)).collect()} == {1.0}
    assert score_toxicity(docs.limit(0), none, F.lit(False)).count() == 0

"""Corpus operators against brute force on small tables that the tests build.

All texts here are made up for the tests.
"""

import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideline.llm import chosen_path, fuzzy_lines, quality_rules
from tideline.llm.binary_packing import binary_lengths, cut, encoder, number_sequences
from tideline.llm.fuzzy_lines import drop_repeated_lines
from tideline.llm.maxent_lm import score_texts
from tideline.llm.rank_merge_counts import count_tokens

VOCABULARY = f"{os.environ.get('TOKENIZER_DIR', '')}/byte_bpe_50k.json"
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary files")
ODD = [None, "", "  \n\t ", "one", "One two", "a  b   c \n ", "x" * 3000, "é ß 日本 🎉 \x0b y", "<|endoftext|> in  <|endoftext|>", "it's 12's   z"]


def prose(rng, words):
    return " ".join(rng.choice(["river", "gauge", "Rain", "level,", "flood", "station", "rose", "fell.", "by", "two", "metres", "overnight"])
                    + str(rng.randrange(60)) for _ in range(words))


def corpus(seed=5):
    """Prose with exact and near copies of many sizes, and odd rows."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randrange(1, 120)) for _ in range(120)]
    for base in list(texts[:25]):
        for _ in range(rng.randrange(1, 6)):
            words = base.split(" ")
            words[rng.randrange(len(words))] = "changed"
            texts.append(rng.choice([base, base.upper(), " ".join(words), base + " more words here"]))
    return [*ODD, *texts, *ODD]


@pytest.fixture(scope="module")
def texts():
    return corpus()


def table(spark, texts):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string").repartition(3)


def components_of(n, links):
    least = list(range(n))

    def find(i):
        while least[i] != i:
            i = least[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        least[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


@pytest.mark.parametrize("node", [400, 2])  # two: every larger node must branch to the last level
def test_near_duplicates_match_all_pairs(spark, texts, node, monkeypatch):
    monkeypatch.setattr(chosen_path, "NODE", node)
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else ({tuple(w)} if w else set()))
    links = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = components_of(len(sets), links)
    got = {r["doc_id"]: r for r in chosen_path.near_duplicates(table(spark, texts), width=4, recall=0.99999).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == want
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())


def test_repeated_lines_leave_their_first_place(spark):
    rng = random.Random(2)
    shared = prose(rng, 60)
    near = shared.replace(" ", "  ", 1).rsplit(" ", 1)[0] + " end"
    docs = ["first line is only here once\n" + shared, shared + "\nshort one\n" + prose(rng, 20), near, None, "", "short one\nshort one", "short one"]
    got = {r["doc_id"]: r for r in drop_repeated_lines(table(spark, docs)).collect()}
    assert got[0]["text"] == docs[0] and got[0]["n_dropped_lines"] == 0
    assert got[1]["text"] == docs[1].split("\n", 1)[1] and got[1]["n_dropped_lines"] == 1
    assert got[2]["text"] == "" and got[2]["n_dropped_lines"] == 1
    assert [got[i]["text"] for i in (3, 4, 5, 6)] == docs[3:]


@pytest.mark.parametrize("crowd", [64, 4])
def test_similar_lines_meet_in_one_band_of_all_lines(spark, monkeypatch, crowd):
    # Besides its own bands, each line is in one that all lines share: most pairs don't hold its first line.
    signatures = fuzzy_lines._signatures
    own = [] if crowd == 64 else [F.col("bands")]
    monkeypatch.setattr(fuzzy_lines, "_signatures", lambda lines: signatures(lines).withColumn("bands", F.concat(F.array(F.lit(1).cast("long")), *own)))
    monkeypatch.setattr(fuzzy_lines, "CROWD", crowd)
    rng = random.Random(8)
    lines = [prose(rng, 30) for _ in range(12)]
    got = {r["doc_id"]: r["n_dropped_lines"] for r in drop_repeated_lines(table(spark, lines + [x + " end" for x in lines])).collect()}
    assert got == {i: int(i >= 12) for i in range(24)}


def test_a_crowded_band_loses_no_pair(spark, monkeypatch):
    # All lines are in one band and have no other, so each pair must be found among the whole crowd.
    signatures = fuzzy_lines._signatures
    monkeypatch.setattr(fuzzy_lines, "_signatures", lambda lines: signatures(lines).withColumn("bands", F.array(F.lit(1).cast("long"))))
    rng = random.Random(9)
    lines = [prose(rng, 30) for _ in range(60)]
    got = {r["doc_id"]: r["n_dropped_lines"] for r in drop_repeated_lines(table(spark, lines + [x + " end" for x in lines])).collect()}
    assert got == {i: int(i >= 60) for i in range(120)}


def test_similar_lines_are_those_that_all_pairs_find(spark):
    """Templates with changed words, so that many pairs lie near the threshold: at most one removal in 20 is missed, none is added."""
    rng = random.Random(12)
    frames = [prose(rng, 25).split(" ") for _ in range(25)]
    lines = []
    for _ in range(400):
        words = list(rng.choice(frames))
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = prose(rng, 1)
        lines.append(" ".join(words))
    sets = [{x.lower()[i:i + 5] for i in range(len(x) - 4)} for x in lines]
    first = list(range(len(lines)))

    def root(i):
        while first[i] != i:
            i = first[i]
        return i

    for i, j in itertools.combinations(range(len(lines)), 2):
        if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            low, high = sorted((root(i), root(j)))
            first[high] = low
    want = {i for i in range(len(lines)) if root(i) != i}
    got = {r["doc_id"] for r in drop_repeated_lines(table(spark, lines)).filter("n_dropped_lines = 1").collect()}
    assert len(want) > 100 and got <= want and len(got) >= 0.95 * len(want)


def test_one_changed_character_leaves_a_line_a_repeat(spark):
    rng = random.Random(3)
    lines = [prose(rng, 12) for _ in range(40)]
    changed = [x[:40] + "#" + x[41:] for x in lines]
    got = drop_repeated_lines(table(spark, lines + changed)).filter("n_dropped_lines = 1 and doc_id >= 40").count()
    assert got == 40


def test_every_character_of_a_line_counts(spark):
    # Made-up addresses and sentences.
    start = "Download the full report at https://example.com/files/"
    unspaced = "河川の水位は昨夜の大雨で二メートル上昇しました"
    docs = [start + "2019-budget.pdf", start + "people/anna-lee-and-others.html", unspaced, unspaced, "短い行", "短い行"]
    got = {r["doc_id"]: r["n_dropped_lines"] for r in drop_repeated_lines(table(spark, docs)).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 1, 4: 0, 5: 0}


def test_rule_counts_match_plain_python(spark):
    rng = random.Random(4)
    lines = [prose(rng, 9) for _ in range(6)]
    docs = [*ODD, *["\n".join(rng.choice([*lines, " ", "## $ x"]) for _ in range(rng.randrange(1, 12))) for _ in range(60)], "a " * 40]
    words = quality_rules.words_of(F.col("text"))
    rows = table(spark, docs).select("doc_id", quality_rules.count_repeated_words(words).alias("repeated"), quality_rules.count_word_chars(words).alias("chars"),
                                     quality_rules.count_symbols(F.col("text")).alias("symbols"), quality_rules.count_duplicate_lines(F.col("text")).alias("lines")).collect()
    space = " \t\n\x0b\x0c\r"
    for r in rows:
        text = docs[r["doc_id"]] or ""
        own = [w for w in text.translate(dict.fromkeys(map(ord, space), " ")).split(" ") if w]
        places = defaultdict(list)
        for i in range(len(own) - 7):
            places[tuple(own[i:i + 8])].append(i)
        covered = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
        full = [x for x in text.split("\n") if x.strip(space)]
        assert (r["repeated"], r["chars"], r["symbols"], r["lines"]) == (
            len(covered), sum(map(len, own)), sum(text.count(c) for c in "#*$%&|<>"), len(full) - len(set(full)))


def test_cascade_keeps_what_no_rule_rejects(spark):
    rng = random.Random(6)
    docs = [prose(rng, 40), prose(rng, 5), None, " ".join(w + "$$" for w in prose(rng, 40).split()), "\n".join([prose(rng, 20)] * 4)]
    frame = table(spark, docs)
    got = {r["doc_id"]: r["rejected_by"] for r in quality_rules.cascade(frame, quality_rules.default_rules(F.col("text"))).collect()}
    assert got == {0: None, 1: "too_short", 2: "too_short", 3: "symbols", 4: "repetitive"}
    assert quality_rules.cascade(frame.limit(0), quality_rules.default_rules(F.col("text"))).count() == 0


@needs_vocabulary
def test_token_counts_match_the_library(spark, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(table(spark, texts), VOCABULARY).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


@needs_vocabulary
def test_packed_pieces_join_to_the_documents(spark, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    rows = number_sequences(cut(table(spark, texts), VOCABULARY, longest=64)).collect()
    joined = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: r["start"]):
        assert len(joined[r["doc_id"]]) == 4 * r["start"] and len(r["ids"]) == 4 * r["length"]
        joined[r["doc_id"]] += bytes(r["ids"])
    assert joined == {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for i, t in enumerate(texts)}
    ordered = sorted(rows, key=lambda r: r["sequence_id"])
    assert [r["sequence_id"] for r in ordered] == list(range(len(rows)))
    assert [r["length"] for r in ordered] == sorted((r["length"] for r in rows), reverse=True)


def test_binary_lengths():
    assert binary_lengths(0, 8) == [] and binary_lengths(8, 8) == [8] and binary_lengths(23, 8) == [8, 8, 4, 2, 1]


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    # Made-up texts in which each word depends on the one before it.
    rng, docs = random.Random(9), []
    for _ in range(400):
        word, words = 0, []
        for _ in range(rng.randrange(5, 60)):
            word = (3 * word + rng.randrange(3)) % 30
            words.append(f"w{word}")
        docs.append(" ".join(words))
    docs += ODD
    got = score_texts(table(spark, docs), F.col("doc_id") % 5 == 2).collect()
    counts = Counter(w for i, t in enumerate(docs) if i % 5 != 2 for w in [*(t or "").encode().lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    assert len(got) == len(docs)
    for r in got:
        own = [*(docs[r["doc_id"]] or "").encode().lower().split(), None]
        assert r["n_tokens"] == len(own) and r["n_known"] == sum(counts[w] > 0 for w in own) and r["train_tokens"] == total
        assert r["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
    held = [r for r in got if r["held_out"] and r["doc_id"] < 400]
    assert sum(r["score"] for r in held) > 0.9 * sum(r["base_score"] for r in held)


def test_crc_of_packed_ids_is_the_usual_one(spark):
    assert spark.range(1).select(F.crc32(F.lit(bytearray(b"ab")))).first()[0] == zlib.crc32(b"ab")


@needs_vocabulary
def test_very_long_white_space_is_encoded_as_the_library_does():
    from tokenizers import Tokenizer

    encode, library = encoder(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 2_000_000, " " * 150_000):
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids

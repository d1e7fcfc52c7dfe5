"""Sharding, mixing, near vectors and URL verdicts on small tables that the tests build."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideline.llm.cap_filters import near_vectors
from tideline.llm.components import components
from tideline.llm.source_mixing import leaf_budgets, mix
from tideline.llm.stratified_shards import interleave
from tideline.llm.url_filter import Rule, judge, split_name, word_cost


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_shards_hold_the_mixture(spark):
    sources = ["hot"] * 600 + ["b"] * 250 + [None] * 120 + ["rare"] * 3
    df = spark.createDataFrame([(i % 900, s, 1) for i, s in enumerate(sources)], "id long, source string, slot int")
    rows = interleave(df, F.col("source"), [F.col("id")], 7).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == len(sources) and set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in range(7):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sizes[shard]))
    for source in ("hot", "b", None):
        each = Counter(r["shard"] for r in rows if r["source"] == source)
        assert max(each.values()) - min(each.values()) <= 3
    assert interleave(df.limit(0), F.col("source"), [F.col("id")], 7).count() == 0


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("x", "small", 10.0), ("x", "large", 1000.0), ("y", "other", 1000.0)], "_l0 string, _l1 string, _tokens double")
    got = {r["_l1"]: r["_budget"] for r in leaf_budgets(leaves, 2, [{}, {}], 400.0, 1).collect()}
    assert got == pytest.approx({"small": 10.0, "large": 190.0, "other": 200.0})
    got = {r["_l1"]: r["_budget"] for r in leaf_budgets(leaves, 2, [{"y": 3.0}, {}], 1900.0, 1).collect()}
    assert got == pytest.approx({"small": 10.0, "large": 890.0, "other": 1000.0})


def test_mixture_takes_whole_epochs_and_a_prefix(spark):
    rows = [(i, "few" if i < 20 else "many", 10) for i in range(220)]
    df = spark.createDataFrame(rows, "id long, source string, n int")
    got = mix(df, [F.col("source")], [{}], F.col("n"), [F.col("id")], budget=1000, max_epochs=3).collect()
    copies = Counter((r["source"], r["id"]) for r in got)
    assert sum(r["n"] for r in got if r["source"] == "few") == 500
    assert set(copies[("few", i)] for i in range(20)) == {2, 3}
    assert sum(r["n"] for r in got if r["source"] == "many") == 500
    assert mix(df.limit(0), [F.col("source")], [{}], F.col("n"), [F.col("id")]).count() == 0


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((60, 16))
    rows = [*base, *(base[:20] + 0.05 * rng.standard_normal((20, 16))), *(3 * base[:5]), *base[:7], *(base[0] + 0.02 * rng.standard_normal((30, 16)))]
    vectors = [list(map(float, v)) for v in rows] + [None, [], [0.0] * 16, [1.0] * 15, [float("nan")] * 16, [None] * 16, [float("inf")] + [0.0] * 15]
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()}
    units = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    assert [got[i]["n_links"] for i in range(len(rows))] == near.sum(axis=1).tolist()
    least = np.arange(len(rows))
    for _ in rows:
        least = np.minimum(least, np.where(near, least, len(rows)).min(axis=1))
    assert [got[i]["component_id"] for i in range(len(rows))] == least.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(len(rows), len(vectors)))


def test_names_split_into_known_words():
    cost = word_cost({"cheap": 5, "pills": 5, "online": 5, "on": 9, "line": 2})
    assert split_name("cheappillsonline", cost) == ["cheap", "pills", "online"]
    assert split_name("", cost) == []


def test_url_rules_come_before_the_model(spark):
    # Made-up addresses.
    urls = ["https://A.example.NET/en/1?x", "http://b.example.net/fr/1", "http://example.org/fr/2#top", "http://cheappillsnow.example.org/en/1",
            "http://quiet-garden.example.org/en/1", None, "no address", "ftp://x.example.com/de/9", "http://notexample.com/de/"] + ["http://garden.example.org/en/5"] * 30
    rules = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/")]
    got = {r["id"]: r for r in judge(spark.createDataFrame(list(enumerate(urls)), "id long, url string"), rules).collect()}
    assert [(got[i]["rule"], got[i]["verdict"]) for i in range(9)] == [
        ("example.net/en/", "allow"), ("net/", "block"), ("org/fr/", "allow"), (None, "block"), (None, "allow"), (None, "allow"), (None, "allow"),
        ("example.com/de/", "block"), (None, "allow")]
    assert (got[0]["host"], got[0]["path"], got[5]["host"], got[6]["path"]) == ("a.example.net", "/en/1", "", "")

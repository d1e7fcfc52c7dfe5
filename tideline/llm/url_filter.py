"""URL verdicts from the words hidden in host names.

Names such as ``cheappillsonline`` are split into their likeliest words under a unigram model
(Viterbi), and a multinomial naive Bayes model scores the words of host and path. The unigram
model is counted from the URLs' own separated words plus a seed list; the Bayes model is
trained on all given URLs, taking those whose host has a seed word for examples of unwanted
ones. Listed rules come before the model.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

#: Words that mark a host as gambling, adult, drug-sale, tracking or link-farm material.
SEEDS = ("ads adult bet bets betting bonus casino cheap escort farm free jackpot loan loans lottery nude pills poker porn "
         "sex slots spam track tracker viagra warez win xxx").split()
#: Ordinary words that hosts are often joined from, so that splits have something to choose.
COMMON = "blog book city daily data east forum garden guide health home house journal library music new news north online photo school science shop south sport store the travel web west wiki world".split()
#: Most words kept in the unigram and Bayes models; rarer words share one smoothed value.
VOCABULARY = 200_000
LONGEST = 24


class Rule(NamedTuple):
    verdict: str
    rule: str  # host, a slash, and the start of the path


def host_of(url: Column) -> Column:
    """Lower-case host after the first ``://``; empty for a null URL or one without it."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that holds for a URL, as a struct of verdict and rule, or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for rule in sorted(rules, key=lambda r: len(r.rule)):
        name, _, start = rule.rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.rule).alias("rule"))).otherwise(found)
    return found


def split_name(name: str, cost: Callable[[str], float]) -> list[str]:
    """The split of ``name`` into words of least total cost; ``cost`` is a negative log probability."""
    best, cut = [0.0], [0]
    for end in range(1, len(name) + 1):
        total, start = min((best[i] + cost(name[i:end]), i) for i in range(max(0, end - LONGEST), end))
        best.append(total)
        cut.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[cut[end] : end])
        end = cut[end]
    return words[::-1]


def word_cost(counts: dict[str, int]) -> Callable[[str], float]:
    """Costs from word counts; an unknown word costs ten times more for each letter."""
    total = sum(counts.values()) + 1
    known = {w: -math.log(n / total) for w, n in counts.items()}
    return lambda word: known.get(word) or math.log(total) + 2.3 * len(word)


def _pieces(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda x: F.length(x) > 1)


def _tokens(urls: DataFrame, cost: Callable[[str], float]) -> DataFrame:
    """Add ``words``: the host's names split into words, marked by ``@``, and the path's words."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, list[str]] = {}
        for frame in frames:
            words = []
            for host, path in zip(frame["host"], frame["path"], strict=True):
                if host not in known:
                    if len(known) > VOCABULARY:
                        known.clear()
                    # The last name is the registry's, as "com" is.
                    names = re.findall(r"[^\W\d_]+", host.rpartition(".")[0])
                    known[host] = ["@" + w for name in names for w in split_name(name, cost)]
                words.append(known[host] + re.findall(r"[^\W\d_]{2,}", path.lower()))
            yield frame.assign(words=words)

    return urls.mapInPandas(run, StructType([*urls.schema, StructField("words", ArrayType(StringType()))]))


def judge(urls: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict (``allow`` or ``block``) to each row.

    Where no rule holds, the verdict is the model's; a URL without a host is allowed. Columns
    of these names are replaced. The models keep the ``VOCABULARY`` most frequent words, which
    bounds what each task is sent; counts are taken over all rows.
    """
    spark = urls.sparkSession
    parts = urls.drop("host", "path", "rule", "verdict", "words", "score").withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url)))
    slim = parts.select("host", "path")
    top = lambda words: words.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad")).orderBy(F.desc("n"), "word").limit(VOCABULARY).collect()
    # Only names with a hyphen tell where words end; others may be joined from several.
    names = _pieces(F.array_join(F.filter(F.split("host", r"\."), lambda x: x.contains("-")), "."))
    counts = {r["word"]: 1 + int(math.log2(r["n"])) for r in top(slim.select(F.explode(F.concat(names, _pieces(F.col("path")))).alias("word"), F.lit(0).alias("bad")))}
    usual = max(counts.values(), default=1)
    cost = word_cost(counts | dict.fromkeys([*COMMON, *SEEDS], 3 * usual))

    marks = F.array(*[F.lit("@" + w) for w in SEEDS])
    tokens = _tokens(slim, cost).withColumn("bad", F.arrays_overlap("words", marks).cast("long"))
    total = tokens.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).first()
    rows = top(tokens.select(F.explode("words").alias("word"), "bad"))
    bad, good = sum(r["bad"] for r in rows), sum(r["n"] - r["bad"] for r in rows)
    size = len(rows) + 1
    weight = {r["word"]: math.log((r["bad"] + 1) / (bad + size)) - math.log((r["n"] - r["bad"] + 1) / (good + size)) for r in rows}
    prior = math.log((total["bad"] + 1) / (total["n"] - total["bad"] + 1))
    sent = spark.sparkContext.broadcast(weight)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(score=[prior + sum(sent.value.get(w, 0.0) for w in words) for words in frame["words"]]).drop(columns="words")

    scored = _tokens(parts, cost).mapInPandas(score, StructType([*parts.schema, StructField("score", DoubleType())]))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    return (scored.withColumn("_found", found).withColumn("rule", F.col("_found.rule"))
            .withColumn("verdict", F.coalesce("_found.verdict", F.when((F.col("score") > 0) & (F.col("host") != ""), "block").otherwise("allow")))
            .drop("_found"))

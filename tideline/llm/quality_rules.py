"""Quality rules as a short-circuit cascade.

Each rule says when a text is rejected. On a small sample the rules are timed and their
rejection rates taken; the cascade then tries them in order of rejections per unit of
cost, and a text that one rule rejects is never put to the later ones. The order changes
only the speed: a document is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The text's words, runs without ASCII white space, as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")


def count_symbols(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long")


def count_word_chars(words: Column) -> Column:
    """Code points in words."""
    return F.length(F.array_join(words, "")).cast("long")


def count_duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def _shifted(array: Column, by: int) -> Column:
    return F.slice(array, by + 1, F.greatest(F.size(array) - by, F.lit(0)))


def count_repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found twice or more in the text.

    Window hashes come from hashes of one, two and four words, joined pairwise. A text whose
    hashes are all distinct is done; the others sort (hash, position) and compare neighbours,
    so the cost stays near the text's length however often it repeats itself.
    """
    joined = lambda width: lambda h: F.zip_with(h, _shifted(h, width), lambda a, b: F.xxhash64(a, b))
    hashes = _let(_let(_let(F.transform(words, lambda w: F.xxhash64(w)), joined(1)), joined(2)), joined(4))
    windows = _let(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))))

    def starts(w: Column) -> Column:
        placed = F.array_sort(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = lambda p: F.zip_with(p, _shifted(p, 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
        return F.array_sort(F.array_distinct(F.flatten(F.filter(_let(placed, twins), lambda x: x.isNotNull()))))

    def covered(s: Column) -> Column:
        # Each window adds its eight words, or only those before the next window's start.
        steps = F.zip_with(s, _shifted(s, 1), lambda a, b: F.least(F.lit(WINDOW), b - a))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    repeats = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _let(starts(w), covered)).otherwise(F.lit(0).cast("long"))
    return _let(windows, repeats)


def default_rules(text: Column) -> dict[str, Column]:
    """Rules that ordinary prose passes: under 20 words, symbols strewn among the words,
    shouting, or over 30 % of the words in repeated passages. A null text has no words."""
    text = F.coalesce(text, F.lit(""))
    n_words = F.regexp_count(text, F.lit(r"[^ \t-\r]+"))
    return {
        "too_short": n_words < 20,
        "symbols": 10 * count_symbols(text) > n_words,
        "shouting": 2 * F.regexp_count(text, F.lit("!")) > n_words,
        "repetitive": _let(words_of(text), lambda w: 100 * count_repeated_words(w) > 30 * F.size(w)),
    }


def order_rules(df: DataFrame, rules: Mapping[str, Column], sample_rows: int = 500) -> list[str]:
    """Names of the rules, most rejections per second of work first.

    The first ``sample_rows`` rows are the sample; rules that tie keep their given order.
    """
    sample = df.limit(sample_rows).persist()
    rows = max(sample.count(), 1)
    worth = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sample.filter(rejects).count()
        worth[name] = rejected / rows / max(time.perf_counter() - began, 1e-6)
    sample.unpersist()
    return sorted(rules, key=lambda name: -worth[name])


def cascade(df: DataFrame, rules: Mapping[str, Column], sample_rows: int = 500) -> DataFrame:
    """Add ``rejected_by``: the first rule of the cascade that rejects the row, or null.

    A rule that gives null doesn't reject. An empty table stays empty, and with no rules
    nothing is rejected.
    """
    verdict = F.lit(None).cast("string")
    for name in reversed(order_rules(df, rules, sample_rows) if rules else []):
        verdict = F.when(rules[name], F.lit(name)).otherwise(verdict)
    return df.withColumn("rejected_by", verdict)

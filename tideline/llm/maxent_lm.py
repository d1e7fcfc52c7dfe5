"""A hashed maximum-entropy language model that scores whole texts.

The next token's probability is that of its class given the words before it, times its own
within the class. Frequent words have a class each; all others fall into classes by their
last letters, which tell languages and word kinds apart. Classes come from a softmax over
hashed features: the last word, the one before it, and both together.

Every task trains on its own documents with mini-batch gradient steps from the same start,
and the weights are averaged, by a shuffle on the feature, in proportion to the tokens seen.
Words are known by 64-bit hashes. The most frequent are sent to all tasks in a table of
bounded size; the counts of all others are joined to the texts that use them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.chunks import slices
from tideline.llm.scratch import Scratch
from tideline.llm.words import hashes_and_endings, mix

#: Words with a class of their own, classes of other words, and rows of hashed features.
FREQUENT, ENDINGS, FEATURES = 47, 16, 1 << 14
CLASSES = 1 + FREQUENT + ENDINGS
#: Most words whose counts are sent to every task.
SENT = 1 << 18
BATCH = 2048
#: The token that closes a text; no word hashes to it but by chance.
END = np.uint64(0x1D)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes with each row's end token, where rows begin, and the tokens' ending classes."""
    words, at, endings = hashes_and_endings(column)
    counts = np.diff(at)
    starts = np.r_[0, np.cumsum(counts + 1)]
    tokens, kinds = np.full(starts[-1], END, np.uint64), np.zeros(starts[-1], np.int64)
    inner = np.ones(starts[-1], bool)
    inner[starts[1:] - 1] = False
    tokens[inner] = words
    kinds[inner] = 1 + FREQUENT + (mix(endings) % np.uint64(ENDINGS)).astype(np.int64)
    return tokens, starts, kinds


def _features(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Rows of the weight table for each token: last word, the one before, both; a text opens with END."""
    last, skip = np.roll(tokens, 1), np.roll(tokens, 2)
    last[starts[:-1]] = END
    skip[starts[:-1]] = END
    second = starts[:-1] + 1
    skip[second[second < starts[1:]]] = END
    size = np.uint64(FEATURES)
    return np.stack([mix(last) % size, mix(skip ^ np.uint64(1 << 40)) % size, mix(mix(last) + skip) % size], axis=1).astype(np.int64)


def _class_of(tokens: np.ndarray, kinds: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Classes: 0 for the end, then the frequent words in order of hash, then the endings."""
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
        kinds = np.where(frequent[place] == tokens, 1 + place, kinds)
    return np.where(tokens == END, 0, kinds)


def _log_softmax(weights: np.ndarray, bias: np.ndarray, features: np.ndarray) -> np.ndarray:
    scores = weights[features[:, 0]] + weights[features[:, 1]] + weights[features[:, 2]] + bias
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _step(weights: np.ndarray, squares: np.ndarray, bias: np.ndarray, features: np.ndarray, classes: np.ndarray, rate: float) -> None:
    """One adaptive gradient step on the log likelihood of a batch."""
    slope = -np.exp(_log_softmax(weights, bias, features))
    slope[np.arange(len(classes)), classes] += 1
    rows = features.ravel()
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    total = np.add.reduceat(slope[order // features.shape[1]], first, axis=0)
    rows = rows[first]
    squares[rows] += (total * total).mean(axis=1)
    weights[rows] += rate * total / np.sqrt(squares[rows] + 1e-6)[:, None]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, kind, n) of every distinct token of the ``text`` column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            tokens, _, kinds = _tokens(batch.column("text"))
            words, first, n = np.unique(tokens, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(kinds[first]), pa.array(n)], names=["word", "kind", "n"])

    return docs.select("text").mapInArrow(run, "word long, kind long, n long").groupBy("word").agg(F.min("kind").alias("kind"), F.sum("n").alias("n"))


def train(docs: DataFrame, frequent: np.ndarray, bias: np.ndarray, rate: float) -> np.ndarray:
    """The weight table, averaged over tasks. What moves is one slim row for each feature and task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, squares = np.zeros((FEATURES, CLASSES), np.float32), np.zeros(FEATURES, np.float32)
        seen = np.zeros(FEATURES, np.int64)
        for batch in slices(batches, "text"):
            tokens, starts, kinds = _tokens(batch.column("text"))
            features, classes = _features(tokens, starts), _class_of(tokens, kinds, frequent)
            seen += np.bincount(features.ravel(), minlength=FEATURES)
            for i in range(0, len(tokens), BATCH):
                _step(weights, squares, bias, features[i : i + BATCH], classes[i : i + BATCH], rate)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used]), pa.array([w.tobytes() for w in weights[used]], pa.binary())],
                                         names=["feature", "seen", "weights"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros((FEATURES, CLASSES)), np.zeros(FEATURES)
        for batch in batches:
            rows, n = batch.column("feature").to_numpy(), batch.column("seen").to_numpy()
            values = np.frombuffer(b"".join(batch.column("weights").to_pylist()), np.float32).reshape(-1, CLASSES)
            np.add.at(total, rows, values * n[:, None])
            np.add.at(seen, rows, n)
        used = np.flatnonzero(seen)
        mean = (total[used] / seen[used][:, None]).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([w.tobytes() for w in mean], pa.binary())], names=["feature", "weights"])

    parts = docs.select("text").mapInArrow(run, "feature long, seen long, weights binary")
    weights = np.zeros((FEATURES, CLASSES), np.float32)
    for row in parts.repartition("feature").mapInArrow(average, "feature long, weights binary").collect():
        weights[row["feature"]] = np.frombuffer(row["weights"], np.float32)
    return weights


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", rate: float = 0.1) -> DataFrame:
    """One row for each document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from all texts for which ``held_out`` isn't true and scores all. ``score`` and
    ``base_score`` are log10 probabilities of the whole text with its end, under this model and
    under single-token counts with one added to each. A null text is an empty one and has only
    the end. A word unseen in training has the probability of one more unseen word in its class.
    Without any training text both scores come from a vocabulary of nothing, and the base is 0.
    """
    scratch, spark = Scratch(docs.sparkSession, "scores"), docs.sparkSession
    own = docs.select(F.col(doc_id).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    learned = own.filter("not held_out")
    counts = scratch.table(count_words(learned))
    top = counts.orderBy(F.desc("n"), "word").limit(SENT).toPandas()
    known = np.ascontiguousarray(top["word"].to_numpy(np.int64)).view(np.uint64)
    ends = known == END
    frequent = np.sort(known[~ends][:FREQUENT])
    order = np.argsort(known)
    known, numbers = known[order], top["n"].to_numpy(np.int64)[order]

    # Tokens and distinct tokens of each class, over all words.
    tallies = counts.withColumn("kind", F.when(F.col("word").isin([int(x) for x in frequent.view(np.int64)]), F.lit(-1)).otherwise(F.col("kind")))
    tallies = {r["kind"]: (r["n"], r["v"]) for r in tallies.groupBy("kind").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()}
    total, distinct = (sum(t[i] for t in tallies.values()) for i in (0, 1))
    kinds = np.arange(1 + FREQUENT, CLASSES)
    room = np.array([sum(tallies.get(k, (0, 0))) + 1 for k in kinds], float)
    prior = np.ones(CLASSES)
    prior[0] += tallies.get(0, (0, 0))[0]
    prior[1 : 1 + len(frequent)] += numbers[np.searchsorted(known, frequent)]
    prior[kinds] += [tallies.get(k, (0, 0))[0] for k in kinds]
    bias = np.log(prior / prior.sum()).astype(np.float32)
    sent = spark.sparkContext.broadcast((train(learned, frequent, bias, rate), known, numbers))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, known, numbers = sent.value
        for batch in slices(batches, "text"):
            tokens, starts, kinds = _tokens(batch.column("text"))
            features, classes = _features(tokens, starts), _class_of(tokens, kinds, frequent)
            value = np.concatenate([_log_softmax(weights, bias, features[i : i + BATCH])[np.arange(len(c)), c]
                                    for i in range(0, len(tokens), BATCH) for c in [classes[i : i + BATCH]]] or [np.zeros(0)]).astype(float) / np.log(10)
            n = np.zeros(len(tokens), np.int64)
            if len(known):
                place = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                n = np.where(known[place] == tokens, numbers[place], 0)
            # Words that weren't sent count as unseen here; what their counts add is joined later.
            other = classes > FREQUENT
            value[other] += np.log10((n[other] + 1) / room[classes[other] - 1 - FREQUENT])
            sums = lambda x: np.add.reduceat(x, starts[:-1]) if len(starts) > 1 else np.zeros(0, x.dtype)
            missing = n == 0
            ends = np.r_[0, np.cumsum(missing)][starts].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), pa.array(np.diff(starts)), pa.array(sums((n > 0).astype(np.int64))),
                 pa.array(sums(np.log10(n + 1.0))), pa.array(sums(value)), pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens[missing].view(np.int64)))],
                names=["id", "held_out", "n_tokens", "n_known", "base", "score", "rare"])

    kind = own.schema["id"].dataType.simpleString()
    scored = own.mapInArrow(run, f"id {kind}, held_out boolean, n_tokens long, n_known long, base double, score double, rare array<long>")
    scored = scratch.table(scored.withColumn("row", F.monotonically_increasing_id()))
    more = scored.limit(0).select("row", F.lit(0).cast("long").alias("more_known"), F.lit(0.0).alias("more"))
    if distinct > SENT:
        fewest = int(numbers.min())
        last = int(top["word"].iloc[-1])
        rare = counts.filter((F.col("n") < fewest) | ((F.col("n") == fewest) & (F.col("word") > last)))
        more = (scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times")).join(rare, "word")
                .groupBy("row").agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more")))
    each = float(np.log10(total + distinct + 1))
    added = F.coalesce("more", F.lit(0.0))
    return (scored.drop("rare").join(more, "row", "left")
            .select(F.col("id").alias(doc_id), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
                    F.lit(int(total)).cast("long").alias("train_tokens"), (F.col("base") + added - F.col("n_tokens") * each).alias("base_score"), (F.col("score") + added).alias("score")))

"""Scores texts for toxicity with a small recurrent network trained on labelled ones.

A text is read in overlapping windows, all of it, and is as toxic as its worst window. In
training, too, a text's worst window stands for it: for a toxic text the window that gives it
away, for a clean one the window most easily mistaken. The words' character runs are inputs
beside the words, so an unseen form of a known word still counts.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.chunks import slices
from tideline.llm.gated_network import Adam, Features, Network

#: Letters and digits; what is longer than a word can be is read in pieces.
LONGEST = 32
_WORD = re.compile(rf"[^\W_]{{1,{LONGEST}}}")
#: Words of a window, and from one window's start to the next.
WINDOW, STRIDE = 64, 48
#: Training steps in which a window drawn by chance stands for its text, before the model can tell the worst.
BY_CHANCE = 50
#: Windows scored at once.
BATCH = 1024
#: Words whose inputs are kept between texts; beyond it they are worked out anew, which costs only time.
KEPT = 300_000


def _beginnings(words: list[str], seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word's first 1, 2, ... letters (0 from its end on), and of the whole word."""
    letters = np.array(words, dtype=f"U{LONGEST}").view(np.uint32).reshape(len(words), LONGEST)
    hashes, whole = np.zeros((len(words), LONGEST), np.uint64), np.full(len(words), seed, np.uint64)
    for k in range(LONGEST):
        goes_on = letters[:, k] > 0
        whole = np.where(goes_on, (whole ^ letters[:, k]) * np.uint64(0x9E3779B97F4A7C15), whole)
        whole ^= np.where(goes_on, whole >> np.uint64(29), np.uint64(0))
        hashes[:, k] = np.where(goes_on, whole, 0)
    return hashes, whole


def character_runs(words: list[str]) -> np.ndarray:
    """Each word's features: hashes of itself, its first 3 to 8 and its last 3 to 6 letters; 0 where it has fewer."""
    ahead, whole = _beginnings(words, 1)
    back, _ = _beginnings([w[::-1] for w in words], 2)
    return np.concatenate([whole[:, None] ^ np.uint64(3), ahead[:, 2:8], back[:, 2:6]], axis=1)


def windows(n: int) -> list[int]:
    """Starts of the windows that cover ``n`` words; the last one ends with the text."""
    return [0] if n <= WINDOW else [*range(0, n - WINDOW, STRIDE), n - WINDOW]


def _grid(words: np.ndarray, starts: list[int]) -> np.ndarray:
    """Window x place; -1 beyond a short text's end."""
    if len(words) < WINDOW:
        return np.concatenate([words, np.full(WINDOW - len(words), -1, np.int64)])[None]
    return np.lib.stride_tricks.sliding_window_view(words, WINDOW)[starts]


@dataclass(frozen=True)
class Model:
    """A trained network and its features' hashes, sorted; without a network ``share`` is every text's score."""

    share: float
    runs: np.ndarray
    network: Network | None


def _known(found: np.ndarray, runs: np.ndarray) -> Features:
    """Words' features as places in ``runs``, without those that aren't there."""
    place = np.searchsorted(runs, found).clip(max=len(runs) - 1)
    there = runs[place] == found
    return Features(place[there], there.sum(axis=1))


class Scorer:
    """Scores of texts under a model."""

    def __init__(self, model: Model):
        self.model = model
        if model.network:
            self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.means = np.zeros((0, self.model.network.p["features"].shape[1]), np.float32)

    def _words(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The texts as numbers of their distinct words, and these words' inputs."""
        if len(self.numbers) > KEPT:
            self._forget()
        known, spelled = self.numbers, [_WORD.findall((t or "").lower()) for t in texts]
        distinct = list(set().union(*spelled))
        unseen = [w for w in distinct if w not in known]
        known.update(zip(unseen, range(len(known), len(known) + len(unseen)), strict=True))
        features = _known(character_runs(unseen), self.model.runs)
        self.means = np.concatenate([self.means, features.mean(self.model.network.p["features"])])
        place = dict(zip(distinct, range(len(distinct)), strict=True))
        inputs = self.model.network.inputs(self.means[[known[w] for w in distinct]])
        return [np.fromiter(map(place.__getitem__, words), np.int64, len(words)) for words in spelled], inputs

    def worst(self, texts: list[str | None]) -> np.ndarray:
        """The highest number that the network gives a window of each text."""
        out = np.full(len(texts), -np.inf, np.float32)
        held, owners, n = [], [], 0
        numbered, inputs = self._words(texts)

        def score() -> None:
            nonlocal held, owners, n
            if held:
                np.maximum.at(out, np.concatenate(owners), self.model.network.forward(inputs, np.concatenate(held).T))
            held, owners, n = [], [], 0

        for i, words in enumerate(numbered):
            starts = windows(len(words))
            for k in range(0, len(starts), BATCH):
                grid = _grid(words, starts[k:k + BATCH])
                held.append(grid)
                owners.append(np.full(len(grid), i))
                n += len(grid)
                if n >= BATCH:
                    score()
        score()
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        if self.model.network is None:
            return np.full(len(texts), self.model.share)
        return 1 / (1 + np.exp(-self.worst(texts).astype(np.float64)))


def _local(features: Features, network: Network, words: np.ndarray) -> tuple[Features, np.ndarray, np.ndarray]:
    """Features and means of the words that occur, and ``words`` as numbers among these."""
    used, here = np.unique(words, return_inverse=True)
    known = features.take(used[used >= 0])
    return known, known.mean(network.p["features"]), here.reshape(words.shape) - int(used[0] < 0)


def fit(texts: list[str | None], toxic: list[int], epochs: int = 25, steps: int = 400, batch: int = 64, rate: float = 0.01, rare: int = 5,
        most_windows: int = 64, seed: int = 5) -> Model:
    """Train a model. Features that occur fewer than ``rare`` times, each word once a text, are left out.

    A text is used ``epochs`` times, fewer where that would take more than ``steps`` steps.
    Of a text with more than ``most_windows`` windows as many are drawn anew each time.
    """
    truth = np.array(toxic, np.float32)
    share = float(truth.mean()) if len(truth) else 0.0
    spelled = [_WORD.findall((t or "").lower()) for t in texts]
    texts_with = Counter(w for words in spelled for w in set(words))
    distinct = sorted(texts_with)
    found = character_runs(distinct)
    runs, which = np.unique(found, return_inverse=True)
    times = np.bincount(which.ravel(), np.repeat([texts_with[w] for w in distinct], found.shape[1]))
    runs = runs[(times >= rare) & (runs > 0)]
    if not 0 < share < 1 or not len(runs):
        return Model(share, runs, None)
    features = _known(found, runs)
    place = {w: i for i, w in enumerate(distinct)}
    numbered = [np.array([place[w] for w in words], np.int64) for words in spelled]
    network = Network(len(runs), seed=seed)
    network.p["bias"][0] = np.log(share / (1 - share))
    steps = min(steps, -(-epochs * len(texts) // batch))
    adam, rng, order = Adam(network, rate), np.random.default_rng(seed), np.array([], np.int64)
    for step in range(steps):
        adam.rate = rate * (1 - step / steps)
        if len(order) < batch:
            order = np.concatenate([order, rng.permutation(len(texts))])
        some, order = order[:batch], order[batch:]
        grids = []
        for i in some:
            starts = windows(len(numbered[i]))
            drawn = starts if len(starts) <= most_windows else rng.choice(starts, most_windows, replace=False).tolist()
            grids.append(_grid(numbered[i], drawn if step >= BY_CHANCE else [int(rng.choice(drawn))]))
        words = np.concatenate(grids)
        if step >= BY_CHANCE:
            _, means, here = _local(features, network, words)
            inputs = network.inputs(means)
            given = np.concatenate([network.forward(inputs, here[k:k + BATCH].T) for k in range(0, len(here), BATCH)])
            ends = np.cumsum([len(g) for g in grids])
            words = words[[end - len(g) + int(given[end - len(g):end].argmax()) for end, g in zip(ends, grids, strict=True)]]
        known, means, here = _local(features, network, words)
        keep: list = []
        given = network.forward(network.inputs(means), here.T, keep)
        slope = (1 / (1 + np.exp(-given)) - truth[some]) / len(some)
        adam.step(network.backward(known, means, here.T, keep, slope.astype(np.float32)))
    return Model(share, runs, network)


def train(texts: DataFrame, labels: DataFrame, most: int = 12_000) -> bytes:
    """A model, pickled, learned in one task from texts (id, text) and labels (id, toxic).

    At most ``most`` labels are used, a fixed random choice by id, a third of them toxic at most.
    """
    known = labels.filter("toxic in (0, 1)").select("id", F.col("toxic").cast("int").alias("toxic")).join(texts.select("id").distinct(), "id", "left_semi")
    order = F.xxhash64("id", F.lit(17)), F.col("id"), F.col("toxic")
    # Ids are chosen first, so that only the texts of the choice move.
    chosen = (known.filter("toxic = 1").orderBy(*order).limit(most // 3)
              .union(known.filter("toxic = 0").orderBy(*order).limit(most - most // 3)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for batch in batches:
            texts += batch.column("text").to_pylist()
            toxic += batch.column("toxic").to_pylist()
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(texts, toxic))], pa.binary())], names=["model"])

    one = texts.join(F.broadcast(chosen), "id").repartition(1).sortWithinPartitions(F.xxhash64("id", "text"), "toxic")
    found = one.select("text", "toxic").mapInArrow(run, "model binary").first()
    return bytes(found["model"]) if found else pickle.dumps(fit([], []))


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text",
                   toxic: str = "toxic", most: int = 12_000) -> DataFrame:
    """One row for each document: doc_id, held_out, score and predicted.

    ``score`` runs from 0 to 1 and ``predicted`` is 1 from 0.5 on. The model learns from the
    ``labels`` (doc_id, toxic) of documents for which ``held_out`` isn't true, from at most
    ``most`` of them; labels that are neither 0 nor 1 are left out. Without labels of both
    kinds each score is the share of toxic ones, 0 without any. A null text is an empty one,
    and all texts without words have one score.
    """
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    marks = labels.select(F.col(doc_id).alias("id"), F.col(toxic).alias("toxic"))
    model = train(slim.filter("not held_out").select(F.col("doc_id").alias("id"), "text"), marks, most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(pickle.loads(model))
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(scorer.scores(batch.column("text").to_pylist()))],
                                             names=["doc_id", "held_out", "score"])

    kind = slim.schema["doc_id"].dataType.simpleString()
    scored = slim.mapInArrow(run, f"doc_id {kind}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

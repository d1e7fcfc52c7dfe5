"""Hard negatives: for an anchor and a vector of its label, the closest vectors of other labels.

Every anchor is scored exactly against every vector, in blocks, by table look-ups in place of
products. Components are whole numbers. For each group of eight dimensions an anchor has a
table of the sums of all 256 subsets of its components. One bit of a candidate's eight
components is a byte, which picks such a subset: the score is the sum of the looked-up values
over groups, doubled from bit to bit.

A cell brings a block of anchors and a block of candidates together. Only each anchor's best
few of a cell leave it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.scratch import Scratch
from tideline.llm.vectors import matrix, whole_vectors

#: Anchors and candidates of a cell, about.
ANCHORS, CANDIDATES = 1024, 32_768
#: Candidates scored at once within a cell.
STEP = 2048
#: Scaled components are held within this bound, so that scores and their ranks fit 64 bits.
LARGEST = 1 << 19


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions the sums of all subsets of each anchor's components.

    The result is group x subset x anchor; bit k of a subset's number stands for dimension k.
    """
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    groups = padded.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for k in range(8):
        sums[:, 1 << k:2 << k] = sums[:, :1 << k] + groups[:, k, None]
    return sums


def scores(sums: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products, candidate x anchor, by look-ups in the anchors' subset sums."""
    bits = int(max(candidates.max(initial=0), -1 - candidates.min(initial=0))).bit_length()
    padded = np.pad(candidates, ((0, 0), (0, 8 * len(sums) - candidates.shape[1])))
    total = np.zeros((len(candidates), sums.shape[2]), sums.dtype)
    found = np.empty_like(total)
    # The first bit is the sign's: in two's complement it counts negatively.
    for bit in range(bits, -1, -1):
        plane = np.packbits((padded >> bit & 1).astype(np.uint8), axis=1, bitorder="little")
        total <<= 1
        for group, subsets in enumerate(plane.T):
            np.take(sums[group], subsets, axis=0, out=found)
            if bit == bits:
                total -= found
            else:
                total += found
    return total


def _number_type(a: np.ndarray, b: np.ndarray) -> type:
    """32-bit numbers where no score of these vectors passes them."""
    most = a.shape[1] * int(np.abs(a).max(initial=1)) * int(np.abs(b).max(initial=1))
    return np.int32 if 2 * most < 1 << 31 else np.int64


def _candidates(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, labels, vectors) by ascending id, one row for each id."""
    ids, labels, vectors = table.column("id").to_numpy(), table.column("label").to_numpy(), matrix(table.column("vector"))
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.concatenate([[True], ids[order][1:] != ids[order][:-1]])]
    return ids[order], labels[order], vectors[order]


def _ranked(scored: np.ndarray, usable: np.ndarray) -> np.ndarray:
    """For each anchor its candidates' ranks, ascending: the score, then the place from behind.

    The largest rank is the highest score with the smallest id. What isn't usable comes first.
    """
    n = len(scored)
    ranks = scored.T.astype(np.int64) * n + np.arange(n - 1, -1, -1)
    ranks[~usable.T] = np.iinfo(np.int64).min
    ranks.sort(axis=1)
    return ranks


def _best_positives(most: int):
    """The ``most`` closest other vectors of each anchor's label within a cell."""
    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and candidates.num_rows:
            a_ids, a_labels, a_vectors = _candidates(anchors)
            ids, labels, vectors = _candidates(candidates)
            kind = _number_type(a_vectors, vectors)
            for label in np.unique(a_labels):
                mine, theirs = np.flatnonzero(a_labels == label), np.flatnonzero(labels == label)
                sums = subset_sums(a_vectors[mine].astype(kind))
                for start in range(0, len(theirs), STEP):
                    some = theirs[start:start + STEP]
                    ranks = _ranked(scores(sums, vectors[some]), ids[some, None] != a_ids[None, mine])[:, -most:]
                    row, at = np.nonzero(ranks > np.iinfo(np.int64).min)
                    score, behind = np.divmod(ranks[row, at], len(some))
                    found.append((a_ids[mine][row], ids[some][len(some) - 1 - behind], score))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    return run


def _best_negatives(most: int, low: int, high: int):
    """For each anchor and positive the ``most`` closest vectors of other labels within a cell
    whose score is between ``low`` and ``high`` percent of the positive's."""
    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and candidates.num_rows:
            a_ids, a_labels, a_vectors = _candidates(anchors)
            positives = dict(zip(anchors.column("id").to_pylist(), anchors.column("positives").to_pylist(), strict=True))
            ids, labels, vectors = _candidates(candidates)
            sums = subset_sums(a_vectors.astype(_number_type(a_vectors, vectors)))
            for start in range(0, len(ids), STEP):
                some = slice(start, start + STEP)
                n = len(ids[some])
                ranks = _ranked(scores(sums, vectors[some]), (labels[some, None] != a_labels[None]) & (ids[some, None] != a_ids[None]))
                for anchor, ranked in zip(a_ids.tolist(), ranks, strict=True):
                    for positive in positives[anchor]:
                        score = positive["positive_score"]
                        least, greatest = -(-low * score // 100), high * score // 100
                        first, end = np.searchsorted(ranked, [least * n, (greatest + 1) * n])
                        near = ranked[max(first, end - most):end]
                        if len(near):
                            same = np.full(len(near), anchor), np.full(len(near), positive["positive_id"]), np.full(len(near), score)
                            found.append((*same, ids[some][n - 1 - near % n], near // n))
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return run


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)] if found else [np.array([], np.int64)] * len(names)
    return pa.table(dict(zip(names, columns, strict=True)))


def _first(df: DataFrame, group: list[str], score: str, vec_id: str, most: int) -> DataFrame:
    """The ``most`` rows of each group with the highest scores, ranked from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), vec_id)
    return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(df: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                   scale: int = 256, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Scores are inner products of the vectors times ``scale``, rounded down. Each anchor gets
    its closest ``positives`` other vectors of its label, and for each of them its closest
    ``negatives`` vectors of other labels that score ``low`` to ``high`` percent of the
    positive. Ties go to the smaller vec_id; where there are fewer, all are taken, and an
    anchor or positive without any has no row.

    Rows without a label or with an unusable vector (see ``whole_vectors``) take no part. Of
    rows that repeat a vec_id one takes part, that with the smallest label and vector.
    ``is_anchor`` is a condition on the columns of ``df``; anchors should be a small share, as
    each is compared with all rows. Labels are whole numbers.
    """
    spark = df.sparkSession
    scratch = Scratch(spark, "hard-negatives")
    slim = df.filter(F.col(label).isNotNull()).select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                                                      F.coalesce(is_anchor, F.lit(False)).alias("asks"), F.col(vector).alias("_vector"))
    rows = scratch.table(whole_vectors(slim, F.col("_vector"), scale, LARGEST).drop("_vector"))
    anchors = scratch.table(rows.filter("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.*"))
    n, asking = rows.count(), anchors.count()
    # Small tables are cut finer, so that all cores have work.
    size = min(CANDIDATES, max(STEP, math.ceil(n / (2 * spark.sparkContext.defaultParallelism))))
    chunks, blocks = max(1, math.ceil(n / size)), max(1, math.ceil(asking / ANCHORS))

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    candidates = (rows.select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk"))
                  .withColumn("block", numbers(blocks)).groupBy("chunk", "block"))

    def against_all(asked: DataFrame, work, schema: str) -> DataFrame:
        placed = asked.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")).withColumn("chunk", numbers(chunks))
        return placed.groupBy("chunk", "block").cogroup(candidates).applyInArrow(work, schema)

    near = against_all(anchors, _best_positives(positives), "anchor_id long, positive_id long, positive_score long")
    chosen = (_first(near, ["anchor_id"], "positive_score", "positive_id", positives)
              .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    asked = scratch.table(anchors.join(chosen, "id"))
    found = against_all(asked, _best_negatives(negatives, low, high),
                        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return (_first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))

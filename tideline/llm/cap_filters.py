"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector passes it if it points close enough that way. Filter
directions come from random product codes: after a random rotation a vector is cut into
blocks, each block has a small codebook of directions, and every choice of one codeword per
block is a filter. A vector's filters are found by list decoding: partial sums of block
scores are extended only while the best remaining codewords can still reach the cap.
Vectors that share a filter are compared, and links are kept by their exact cosine.

Vectors that are exactly alike stand for one another, so copies cost one vector. A bucket
reports only as many links as join its members, not all its pairs. Every link lies within a
component, so links are counted once the components are known, tile by tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.components import components
from tideline.llm.scratch import Scratch

BLOCKS = 4
#: Vectors of one bucket that are compared at once with as many others.
TILE = 512


class ProductCodes:
    """Independent product codes of filter directions for vectors of one dimension.

    A block's codewords are the two directions of each axis after a random rotation. They
    cover all directions evenly, so no vector is left with few filters by bad luck. The cap is
    set so that a vector exceeds about ``share`` filters of each code.
    """

    def __init__(self, dimension: int, codes: int, share: float, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.cuts = np.linspace(0, dimension, min(BLOCKS, dimension) + 1).astype(int)
        self.codes, self.words = codes, 2 * int(np.diff(self.cuts).max())
        self.rotations = [np.linalg.qr(rng.standard_normal((dimension, dimension)))[0] for _ in range(codes)]
        self.filters_each = self.words ** (len(self.cuts) - 1)
        filters = float(np.prod(2.0 * np.diff(self.cuts)))
        self.cap = NormalDist().inv_cdf(1 - min(share / filters, 0.5))

    def filters(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, filter) for every filter that a unit vector exceeds."""
        rows, names = [], []
        for code, rotation in enumerate(self.rotations):
            # A whole filter scores a unit vector as one normal number would.
            blocks = [(vectors @ rotation)[:, a:b] * np.sqrt(b - a) for a, b in zip(self.cuts[:-1], self.cuts[1:], strict=True)]
            scores = [np.concatenate([x, -x], axis=1) for x in blocks]
            best = np.cumsum([s.max(axis=1) for s in scores[::-1]], axis=0)[::-1]
            row, name, total = np.arange(len(vectors)), np.full(len(vectors), code, np.int64), np.zeros(len(vectors))
            for k, score in enumerate(scores):
                reach = best[k + 1][row] if k + 1 < len(scores) else 0.0
                grown = total[:, None] + score[row]
                at, word = np.nonzero(grown >= (self.cap - reach)[:, None] if k + 1 < len(scores) else grown >= self.cap)
                row, name, total = row[at], name[at] * self.words + word, grown[at, word]
            rows.append(row)
            names.append(name)
        return np.concatenate(rows), np.concatenate(names)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of a list column as rows of doubles."""
    return np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(column), -1)


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign(vectors: DataFrame, codes: ProductCodes) -> DataFrame:
    """(id, bucket) for every filter that a vector exceeds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                row, name = codes.filters(_units(_matrix(batch.column("vector"))))
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)), pa.array(name)], names=["id", "bucket"])

    return vectors.mapInArrow(run, "id long, bucket long")


def _joining(near: np.ndarray, ids: np.ndarray) -> list[tuple[int, int]]:
    """Links that join whatever the matrix of near pairs joins: a tree for each component."""
    left, links = near.any(axis=1), []
    while left.any():
        front = [int(np.argmax(left))]
        left[front[0]] = False
        while front:
            k = front.pop()
            new = np.flatnonzero(near[k] & left)
            left[new] = False
            links += [(int(ids[k]), int(ids[j])) for j in new]
            front += new.tolist()
    return links


def _tiles(members: DataFrame, group: str) -> DataFrame:
    """Cells (cell, side, id) that bring each two members of a group together once.

    A group is dealt to tiles; a cell is a tile by itself (side 2) or two tiles (sides 0 and 1).
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    tiled = members.join(sizes, group).withColumn("tile", F.pmod(F.xxhash64("id", F.lit(5)), F.col("tiles")))
    side = F.when(F.col("tile") == F.col("other"), 2).when(F.col("tile") < F.col("other"), 0).otherwise(1)
    return (tiled.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
            .select(F.xxhash64(group, F.least("tile", "other"), F.greatest("tile", "other")).alias("cell"), side.alias("side"), "id"))


def _compare(cells: DataFrame, vectors: DataFrame, least: float, count: bool) -> DataFrame:
    """For each cell links (a, b) that join its near vectors, or with ``count`` each vector a's linked weight b."""
    def done(held: list[tuple]) -> pa.RecordBatch:
        found = []
        if len(held) > 1:
            _, sides, ids, weights, vectors = map(np.array, zip(*held, strict=True))
            units = _units(vectors.astype(np.float64))
            near = units @ units.T >= least
            np.fill_diagonal(near, False)
            if sides[0] != 2:
                near &= sides[:, None] != sides[None, :]
            found = [(int(a), int(b)) for a, b in zip(ids, near @ weights, strict=True) if b] if count else _joining(near, ids)
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in range(4)), _matrix(batch.column("vector")), strict=True)
            for row in rows:
                if held and row[0] != held[0][0]:
                    yield done(held)
                    held = []
                held.append(row)
        yield done(held)

    full = cells.join(vectors, "id").select("cell", "side", "id", "weight", "vector")
    return full.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def near_vectors(df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", least: float = 0.9,
                 codes: int = 16, share: float = 20.0) -> DataFrame:
    """One row for each vector: vec_id, n_links, component_id and kept.

    Links join vectors whose cosine, in double precision, is at least ``least``; ``n_links``
    counts the other vectors linked directly and ``component_id`` is the smallest vec_id
    reachable. Vectors that are null, zero, of another dimension than most, or hold null or
    non-finite components link with nothing. Of isolated pairs at a cosine of just 0.9 in 64
    dimensions the filters find 99 %, of closer ones more, and in larger groups any path of
    found links is enough. More ``codes`` find more. Rows that repeat a vec_id stay separate.
    """
    scratch = Scratch(df.sparkSession, "near-vectors")
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))
    # Adding zero makes the two signs of zero one.
    kind = df.schema[vector].dataType.elementType
    rows = scratch.table(df.select(F.col(vec_id).alias("vec_id"), F.when(usable, F.transform(value, lambda x: (x + F.lit(0)).cast(kind))).alias("vector")))
    common = rows.filter("vector is not null").groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    dimension = common["d"] if common else 1
    usable_rows = rows.filter(F.size("vector") == dimension)
    # Copies are one vector, named by a hash of its components and the smallest vec_id among them.
    same = scratch.table(usable_rows.groupBy("vector").agg(F.count(F.lit(1)).alias("weight"), F.min("vec_id").alias("least"))
                         .withColumn("id", F.xxhash64("vector")))
    product = ProductCodes(dimension, codes, share)
    members = scratch.table(_assign(same.select("id", "vector"), product))
    vectors = same.select("id", "weight", "vector")
    # The first two codes join nearly all that belongs together; of the others only buckets
    # that hold more than one component can add a link.
    early = F.col("bucket") < 2 * product.filters_each
    first = scratch.table(_compare(_tiles(members.filter(early), "bucket"), vectors, least, False))
    joined = (members.filter(~early).join(components(first), "id", "left").withColumn("component", F.coalesce("component", "id")))
    open_ = joined.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high").select("bucket")
    links = scratch.table(first.union(_compare(_tiles(joined.join(open_, "bucket").select("bucket", "id"), "bucket"), vectors, least, False)))
    scratch.drop(members)

    groups = scratch.table(components(links))
    counts = _compare(_tiles(groups, "component"), vectors, least, True).groupBy(F.col("a").alias("id")).agg(F.sum("b").alias("others"))
    named = scratch.table(same.join(counts, "id", "left").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
                          .withColumn("n_links", F.coalesce("others", F.lit(0)) + F.col("weight") - 1))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    answer = named.join(smallest, "component").select("id", "n_links", "component_id")
    placed = rows.withColumn("id", F.when(F.size("vector") == dimension, F.xxhash64("vector"))).join(answer, "id", "left")
    component = F.coalesce("component_id", "vec_id")
    return placed.select(F.col("vec_id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                         component.eqNullSafe(F.col("vec_id")).alias("kept"))

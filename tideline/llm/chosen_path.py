"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Random trees branch the documents: at each node
a document follows the branch named by its minwise shingle under that node's hash function,
and at one node in four a second one, so a pair at the threshold is expected to stay together
on one branch. Small nodes are compared exhaustively on the full sets; large ones branch on.
Independent trees bring the chance that a pair never meets under ``1 - recall``; that is
for a pair at the threshold that must share nodes down to the last level, and nearly all
pairs meet in small nodes on the first.

Documents with equal sets are joined up front, so groups of copies cost one set. The first
tree's nodes are compared before any other, large ones in blocks that all hold one member in
common, which joins most of what belongs together. From then on only nodes that hold more than
one component are compared or branch on, as no other can add a link. Of those that stay large
to the last level, the members outside the largest component are compared with all, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.chunks import slices
from tideline.llm.components import components
from tideline.llm.scratch import Scratch
from tideline.llm.words import mix, shingle_sets

LEVELS = 3
#: Most documents compared exhaustively at once.
NODE = 400
#: Bits of the map that picks the rows whose full sets are needed: one megabyte.
BITS = 1 << 23


def trees_for(recall: float, similarity: float) -> int:
    """Trees needed for a pair at the threshold that must stay together on every level."""
    missed = 0.0
    for _ in range(LEVELS):
        met = similarity * (1 - missed)
        missed = (1 - met) * (1 - met / 4)
    return math.ceil(math.log(1 - recall) / math.log(missed))


def _minwise(sets: np.ndarray, at: np.ndarray, functions: int) -> np.ndarray:
    """Minwise shingle of each set under each function; an empty set gets zeros."""
    seeds = mix(np.arange(1, functions + 1, dtype=np.uint64))
    out = np.zeros((len(at) - 1, functions), np.uint64)
    full = np.flatnonzero(np.diff(at))
    if len(full):
        for k, seed in enumerate(seeds):
            out[full, k] = np.minimum.reduceat((sets ^ seed) * (seed | np.uint64(1)), at[full])
    return out


def _describe(docs: DataFrame, width: int, trees: int) -> DataFrame:
    """Each row's id and key with its set's size, 128-bit fingerprint and minwise shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets, at = shingle_sets(batch.column("text"), width)
            tokens = _minwise(sets, at, trees * LEVELS * 2)
            total = np.r_[np.uint64(0), np.cumsum(mix(sets))], np.r_[np.uint64(0), np.cumsum(mix(~sets))]
            prints = np.stack([t[at[1:]] - t[at[:-1]] for t in total], axis=1)
            flat = pa.array(tokens.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("key"), pa.array(np.diff(at)), pa.array([p.tobytes() for p in prints], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, tokens.size + 1, tokens.shape[1]), pa.int32()), flat)],
                names=["id", "key", "size", "set_id", "tokens"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, key long, size long, set_id binary, tokens array<long>")


def _branch(members: DataFrame, level: int) -> DataFrame:
    """Members (tree, key, component, node) of the next level's nodes, from rows that have ``tokens`` too."""
    first = (F.col("tree") * LEVELS + level) * 2
    name = lambda slot: F.xxhash64("node", F.lit(slot), F.col("tokens")[first + slot])
    second = F.when(F.pmod(F.xxhash64("node"), F.lit(4)) == 0, F.array(name(1))).otherwise(F.array().cast("array<long>"))
    return members.select("tree", "key", "component", F.explode(F.concat(F.array(name(0)), second)).alias("node"))


def _with_company(members: DataFrame, last: bool) -> DataFrame:
    """Members of nodes that hold others too, with the node's size ``n``.

    Nodes that will be compared and have the same members as another are left out but for the first.
    """
    compared = F.lit(True) if last else F.col("n") <= NODE
    nodes = (members.groupBy("tree", "node").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("key").cast("decimal(38,0)")).alias("s"))
             .filter("n > 1").groupBy("n", "s", F.when(~compared, F.col("node")).alias("own")).agg(F.min(F.struct("tree", "node")).alias("first")))
    return members.join(nodes.select("first.node", "n"), "node")


def _links(keys: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets of one node: no pair in different components is left out.

    ``groups`` holds the components known before. Each set in turn is compared at once with
    all sets that aren't in its component yet.
    """
    keys, which = np.unique(keys, return_index=True)
    group = groups[which]
    sizes = np.array([len(sets[i]) for i in which])
    flat, owner = np.concatenate([sets[i] for i in which]), np.repeat(np.arange(len(keys)), sizes)
    at, found = np.r_[0, np.cumsum(sizes)], []
    for k in range(len(keys) - 1):
        others = group != group[k]
        others[:k] = False
        others &= 100 * np.minimum(sizes, sizes[k]) >= percent * np.maximum(sizes, sizes[k])
        if not others.any():
            continue
        mine = flat[at[k] : at[k + 1]]
        open_ = others[owner]
        values = flat[open_]
        place = np.minimum(np.searchsorted(mine, values), len(mine) - 1)
        shared = np.bincount(owner[open_][mine[place] == values], minlength=len(keys))
        for j in np.flatnonzero(others & (100 * shared >= percent * (sizes + sizes[k] - shared))):
            found.append((keys[k], keys[j]))
            group[group == group[j]] = group[k]
    return found


def _compare(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) found within each cell; ``cells`` has (cell, key, component) with few rows a cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, keys, groups, own = None, [], [], []

        def done() -> pa.RecordBatch:
            links = _links(np.array(keys), np.array(groups), own, percent) if len(keys) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

        for batch in batches:
            for name, key, group, data in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if name != cell:
                    yield done()
                    cell, keys, groups, own = name, [], [], []
                keys.append(key)
                groups.append(group)
                own.append(np.frombuffer(data, np.uint64))
        yield done()

    full = cells.join(sets, "key").select("cell", "key", "component", "shingles")
    return full.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def _sets(docs: DataFrame, asked: DataFrame, width: int) -> DataFrame:
    """(key, shingles) of the rows ``asked`` for by key; ``shingles`` holds ascending 64-bit numbers.

    A bitmap of fixed size leaves out most other rows before anything moves between tasks;
    those that it lets through by chance go in the join.
    """
    bit = F.pmod("key", F.lit(BITS))
    words = asked.groupBy(F.floor(bit / 32).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int"))).alias("bits")).collect()
    bitmap = np.zeros(BITS // 32, np.uint32)
    bitmap[[w["word"] for w in words]] = [w["bits"] for w in words]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            at = batch.column("key").to_numpy() % BITS
            batch = batch.filter(pa.array((bitmap[at // 32] >> (at % 32).astype(np.uint32) & 1).astype(bool)))
            sets, at = shingle_sets(batch.column("text"), width)
            data = [sets[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(data, pa.binary())], names=["key", "shingles"])

    return docs.select("key", "text").mapInArrow(run, "key long, shingles binary").join(asked, "key").dropDuplicates(["key"])


def _blocks(members: DataFrame) -> DataFrame:
    """Cells of one tree's nodes: a small node is one, a large one is dealt to blocks that share its first member."""
    count = F.ceil(F.col("n") / NODE)
    dealt = members.withColumn("block", F.pmod(F.xxhash64("key"), count))
    lead = members.filter(F.col("n") > NODE).groupBy("node", "n").agg(F.min("key").alias("key"))
    spread = lead.select("node", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)).alias("block"), "key")
    return dealt.select("node", "block", "key").union(spread).select(F.xxhash64("node", "block").alias("cell"), "key", F.col("key").alias("component"))


def _strips(members: DataFrame) -> DataFrame:
    """Cells in which the members outside a node's largest component meet all of its members."""
    main = members.groupBy("node", "component").count().groupBy("node").agg(F.max_by("component", F.struct("count", "component")).alias("main"), (F.sum("count") - F.max("count")).alias("apart"))
    dealt = (members.join(main, "node").withColumn("blocks", F.ceil(F.col("n") / NODE)).withColumn("strips", F.ceil(F.col("apart") / NODE)))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    strip, block = F.pmod(F.xxhash64("key", F.lit(1)), F.col("strips")), F.pmod(F.xxhash64("key"), F.col("blocks"))
    left = dealt.filter("component != main").select("node", strip.alias("strip"), every("blocks").alias("block"), "key", "component")
    right = dealt.select("node", every("strips").alias("strip"), block.alias("block"), "key", "component")
    return left.union(right).select(F.xxhash64("node", "strip", "block").alias("cell"), "key", "component")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80,
                    recall: float = 0.99) -> DataFrame:
    """One row for each document: doc_id, n_shingles, component_id and kept.

    Documents whose sets share at least ``percent`` % of their union are linked; links are
    confirmed on the full sets. ``component_id`` is the smallest doc_id reachable by links and
    ``kept`` tells whether it is the row's own. A text of fewer than ``width`` words is one
    shingle; a null text or one without words is linked with nothing. Rows that repeat a
    doc_id stay separate rows; a null doc_id has a component and is kept only where its
    component has no other.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    trees = trees_for(recall, percent / 100)
    own = docs.select(F.col(doc_id).alias("id"), F.xxhash64(doc_id, F.lit(0), text).alias("key"), F.col(text).alias("text"))
    rows = scratch.table(_describe(own, width, trees))
    distinct = scratch.table(rows.filter("size > 0").groupBy("set_id").agg(F.min("key").alias("key"), F.first("tokens").alias("tokens"), F.min("id").alias("least")))

    roots = distinct.select("key", "tokens", F.col("key").alias("component"), F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    branched = scratch.table(_branch(roots.withColumn("node", F.xxhash64("tree")), 0))
    members = scratch.table(_with_company(branched, False))
    scratch.drop(branched)
    full = scratch.buckets(_sets(own, members.select("key").distinct(), width), "key")
    first = scratch.table(_compare(_blocks(members.filter("tree = 0")), full, percent))
    joined = components(first).withColumnRenamed("id", "key")
    members = members.drop("component").join(joined, "key", "left").withColumn("component", F.coalesce("component", "key"))

    cells = []
    for level in range(1, LEVELS + 1):
        members = scratch.table(members)
        several = members.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high").select("node")
        members = scratch.table(members.join(several, "node"))
        small, large = members.filter(F.col("n") <= NODE), members.filter(F.col("n") > NODE)
        cells.append((small if level > 1 else small.filter("tree > 0")).select(F.col("node").alias("cell"), "key", "component"))
        if large.isEmpty():
            break
        if level == LEVELS:
            cells.append(_strips(large))
        else:
            branched = scratch.table(_branch(large.join(distinct.select("key", "tokens"), "key"), level))
            members = _with_company(branched, level + 1 == LEVELS)
    links = scratch.table(first.union(_compare(reduce(DataFrame.union, cells), full, percent)))
    scratch.drop(full)

    named = distinct.select("set_id", "key", "least").join(components(links).withColumnRenamed("id", "key"), "key", "left")
    named = scratch.table(named.withColumn("component", F.coalesce("component", "key")))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    found = rows.join(named.join(least, "component").select("set_id", "component_id"), "set_id", "left")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(doc_id), F.col("size").alias("n_shingles"), component.alias("component_id"),
                        component.eqNullSafe(F.col("id")).alias("kept"))

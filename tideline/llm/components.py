"""Connected components of a graph held in a table, by repeated star contraction.

Each round hangs every node's larger neighbours, and then the node itself, on the smallest
node it knows. Trees get flat in a number of rounds near the logarithm of the component's
size, and no round moves more rows than there are edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.scratch import Scratch


def _hang(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Edges (node, smaller neighbour) after one contraction."""
    near = edges if larger_only is False else edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = near.groupBy("node").agg(F.min("low").alias("_least")).withColumn("_least", F.least("_least", "node"))
    joined = near.join(least, "node")
    if larger_only:
        moved = joined.filter(F.col("low") > F.col("node")).select(F.col("low").alias("node"), F.col("_least").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("node"), F.col("_least").alias("low")).union(least.select("node", F.col("_least").alias("low")))
    return moved.filter(F.col("node") > F.col("low")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Edges (a, b) to rows (id, component): each node with an edge to another, and the smallest
    node of its component. Nulls, loops and repeated edges add nothing."""
    scratch = Scratch(edges.sparkSession, "components")
    pairs = edges.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    now, seen = scratch.table(pairs), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        after = scratch.table(_hang(_hang(now, True), False))
        scratch.drop(now)
        now, seen = after, state
    smallest = now.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return now.select(F.col("node").alias("id"), F.col("low").alias("component")).union(smallest)

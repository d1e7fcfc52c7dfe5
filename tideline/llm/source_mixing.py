"""Documents drawn so that a tree of sources meets its target weights.

The token budget flows from the root down, level by level, in proportion to the weights.
No branch can give more than its tokens times ``max_epochs``; what it can't give goes to
its siblings, and only what they can't give either goes to other branches. Each leaf then
gives whole epochs of its documents and a prefix of one more epoch in seeded random order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.scratch import Scratch


def _weight(level: Column, weights: Mapping[str, float]) -> Column:
    """Weight of a branch by its name; 1 for one that isn't named."""
    known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None
    return F.lit(1.0) if known is None else F.coalesce(F.element_at(known, level), F.lit(1.0))


def _share_out(children: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``_budget`` among its rows by ``_weight``, none above its ``_most``.

    Children in order of most / weight fill up first: child i is full if it can't take its
    share of what the earlier ones left. The others split the rest by weight.
    """
    group = Window.partitionBy(*parent)
    ratio = F.when(F.col("_weight") > 0, F.col("_most") / F.col("_weight")).otherwise(F.lit(float("inf")))
    line = group.orderBy("_ratio", "_name")
    full = F.col("_ratio") * F.col("_later") <= F.col("_budget") - F.col("_earlier")
    unfilled = lambda c: F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col(c))).over(group)
    taken = F.sum(F.when(F.col("_full"), F.col("_most")).otherwise(0.0)).over(group)
    return (children.withColumn("_ratio", ratio)
            .withColumn("_earlier", F.coalesce(F.sum("_most").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("_later", F.sum("_weight").over(line.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("_full", (F.col("_weight") > 0) & full)
            .withColumn("_rest", F.greatest(F.col("_budget") - taken, F.lit(0.0))).withColumn("_sum", unfilled("_weight"))
            .withColumn("_budget", F.when(F.col("_full"), F.col("_most"))
                        .when(F.col("_sum") > 0, F.col("_rest") * F.col("_weight") / F.col("_sum")).otherwise(0.0))
            .drop("_ratio", "_earlier", "_later", "_full", "_rest", "_sum"))


def leaf_budgets(leaves: DataFrame, depth: int, weights: Sequence[Mapping[str, float]], budget: float, max_epochs: int) -> DataFrame:
    """Give each leaf (columns ``_l0`` .. and ``_tokens``) its ``_budget`` in tokens."""
    levels = [f"_l{i}" for i in range(depth)]
    above = None
    for i in range(depth):
        path = levels[: i + 1]
        here = (leaves.groupBy(*path).agg((F.sum("_tokens") * F.lit(float(max_epochs))).alias("_most"))
                .withColumn("_weight", _weight(F.col(levels[i]), weights[i])).withColumn("_name", F.col(levels[i])))
        here = here.withColumn("_budget", F.lit(float(budget))) if above is None else here.join(above, path[:-1])
        above = _share_out(here, path[:-1]).select(*path, "_budget")
    return leaves.join(above, levels)


def mix(df: DataFrame, levels: Sequence[Column], weights: Sequence[Mapping[str, float]], tokens: Column,
        key: Sequence[Column], budget: float | None = None, max_epochs: int = 4, seed: int = 29) -> DataFrame:
    """Draw documents until the budget is spent; ``epoch`` numbers the copies of a document from 0.

    ``levels`` lead from the root to the leaf, ``weights`` holds a mapping of names to weights
    for each of them. ``budget`` is in units of ``tokens``, by default all tokens there are.
    A leaf's prefix ends before the document that would pass its budget. A null level is a
    branch named ''. Rows equal in ``key`` are drawn together. Null tokens count as 0; such
    rows come with the prefix they lie in. An empty table gives an empty result, and a column
    named epoch is replaced.

    Texts don't move between tasks: the prefix of a leaf is a threshold on a hash of the key,
    found on a slim table, and the table of leaves has one row for each leaf.
    """
    scratch = Scratch(df.sparkSession, "mixing")
    names = [f"_l{i}" for i in range(len(levels))]
    placed = df.withColumns({n: F.coalesce(c.cast("string"), F.lit("")) for n, c in zip(names, levels, strict=True)}
                            | {"_key": F.xxhash64(F.lit(seed), *[F.coalesce(k.cast("string"), F.lit("\0")) for k in key])})
    slim = scratch.table(placed.select(*names, "_key", F.coalesce(tokens, F.lit(0)).cast("double").alias("_tokens")))
    sizes = slim.groupBy(*names).agg(F.sum("_tokens").alias("_tokens"))
    if budget is None:
        budget = sizes.agg(F.sum("_tokens")).first()[0] or 0.0
    epochs = F.when(F.col("_tokens") > 0, F.least(F.floor(F.col("_budget") / F.col("_tokens") + 1e-9), F.lit(max_epochs))).otherwise(0)
    leaves = scratch.table(leaf_budgets(sizes, len(names), weights, budget, max_epochs)
                           .withColumn("_whole", epochs.cast("int"))
                           .withColumn("_left", F.col("_budget") - F.col("_whole") * F.col("_tokens")).drop("_tokens", "_budget"))

    # The last epoch's order: buckets of the hash first, then single rows of the bucket where the budget ends.
    last = slim.join(leaves, names).withColumn("_order", F.xxhash64("_whole", "_key")).withColumn("_bucket", F.shiftright("_order", 52))
    upto = Window.partitionBy(*names).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    ends = (last.groupBy(*names, "_bucket", "_left").agg(F.sum("_tokens").alias("_n")).withColumn("_sum", F.sum("_n").over(upto))
            .filter(F.col("_sum") > F.col("_left")).groupBy(*names)
            .agg(F.min("_bucket").alias("_bucket"), F.min(F.struct("_bucket", (F.col("_sum") - F.col("_n")).alias("b")))["b"].alias("_before")))
    within = Window.partitionBy(*names).orderBy("_order").rangeBetween(Window.unboundedPreceding, 0)
    first_out = (last.join(ends, [*names, "_bucket"]).withColumn("_sum", F.col("_before") + F.sum("_tokens").over(within))
                 .filter(F.col("_sum") > F.col("_left")).groupBy(*names).agg(F.min("_order").alias("_stop")))
    plan = scratch.table(leaves.join(first_out, names, "left").select(*names, "_whole", "_stop"))
    scratch.drop(slim, leaves)

    partly = F.col("_stop").isNull() | (F.xxhash64("_whole", "_key") < F.col("_stop"))
    copies = F.least(F.col("_whole") + F.when(partly, 1).otherwise(0), F.lit(max_epochs))
    return (placed.join(plan, names).withColumn("_copies", copies).filter("_copies > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
            .select(*[c for c in df.columns if c != "epoch"], "epoch"))

"""Ordered per-series computations that stay parallel when one series is huge.

A plain ``Window.partitionBy(station).orderBy(ts)`` sends a whole station to one
task, so a station holding a third of all rows would serialise the job.  These
helpers split every series of more than ``BUCKET_ROWS`` rows into buckets that
follow its order and hold about equally many rows, and window within
``(series, bucket)``.  Most series are one bucket.  What crosses a bucket edge is
settled on a small side table:

* the first and last ``depth`` rows of every bucket (the "edge" rows) are
  windowed per series to give exact lags for the first rows of each bucket, and
  the bucket sizes give running offsets for positions;
* per-bucket last/first non-null values give carried-in values for fills.

The side tables hold only series of several buckets, so they are small and are sent
to every task: each helper moves and sorts the rows once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
SEQ_BLOCK = 65_536

#: Rows of a bucket, roughly: few enough for one task, many enough that edges hardly count.
BUCKET_ROWS = 20_000
#: Most buckets of a series (a power of two); a series of more than BUCKETS * BUCKET_ROWS rows has larger ones.
BUCKETS = 256
#: Most split series whose cuts are sent to every task (20 MB); beyond it they are joined by a shuffle.
SENT_SERIES = 10_000
#: Most rows of a side table that is sent to every task.
SENT_ROWS = 100_000
#: Rows that a task sorts in memory; larger tables are dealt to more tasks than a shuffle has by default.
TASK_ROWS = 400_000

_BK = "_bk"


def time_bucket(ts_col: str, seconds: int = HOUR_SECONDS) -> Column:
    """Bucket id of a timestamp; preserves order."""
    return F.floor(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(ts_col).cast("timestamp_ntz")) / F.lit(seconds * 1_000_000)).cast("long")


def seq_bucket(seq_col: str, block: int = SEQ_BLOCK) -> Column:
    return F.floor(F.col(seq_col) / F.lit(block)).cast("long")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def sent(table: DataFrame) -> DataFrame:
    """``table``, computed at once and sent to every task if it has at most ``SENT_ROWS`` rows.

    A join with it then leaves the other side's rows where they are. Spark's own estimate
    of an aggregate grows with the table below it, however few groups there are."""
    found = table.limit(SENT_ROWS + 1).toArrow()
    return table if found.num_rows > SENT_ROWS else F.broadcast(table.sparkSession.createDataFrame(found, table.schema))


def dealt(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df``, which has about ``rows`` rows, with equal keys together for a window over them.

    A shuffle has a fixed number of partitions by default, so their size grows with the
    table until sorts no longer fit in memory and write all rows to disk."""
    parts = math.ceil(rows / TASK_ROWS)
    return df.repartition(parts, *keys) if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def with_buckets(df: DataFrame, by: Sequence[str], fine: Column) -> DataFrame:
    """Add the bucket of each row: ``fine``, a number that follows the series' order, cut
    at quantiles of the series' rows, one bucket for every ``BUCKET_ROWS`` of them.

    However unevenly a series' rows lie in time, a bucket holds about as many as any
    other; only rows of one ``fine`` value always stay together.  The rows are counted
    at once, so ``df`` should be a written table or a light step after one.  A series that
    is not split lies in bucket -1.  The rows of a large table come dealt by bucket.
    """
    d = df.withColumn("_fine", fine)
    ranks = [i / BUCKETS for i in range(1, BUCKETS)]
    counted = d.groupBy(*by).agg(F.ceil(F.count(F.lit(1)) / BUCKET_ROWS).alias("_parts"), F.percentile_approx("_fine", ranks, 20 * BUCKETS).alias("_at"))
    parts = F.least(F.col("_parts"), F.lit(BUCKETS))
    cuts = F.transform(F.sequence(F.lit(1).cast("long"), parts - 1), lambda i: F.get("_at", F.floor(i * BUCKETS / parts) - 1))
    split = counted.filter("_parts > 1").select(*by, cuts.alias("_cuts"))
    found = split.limit(SENT_SERIES + 1).toArrow()
    if not found.num_rows:
        return dealt(df, by, df.count()).withColumn(_BK, F.lit(-1).cast("long"))
    if found.num_rows <= SENT_SERIES:
        split = F.broadcast(df.sparkSession.createDataFrame(found, split.schema))
    # The number of cuts before a row, by halving: cuts beyond the last are null and never passed.
    steps = F.array(*[F.lit(BUCKETS >> i) for i in range(1, BUCKETS.bit_length())])
    bucket = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get("_cuts", at + step - 1) < F.col("_fine"), step).otherwise(0))
    placed = _null_safe_join(d, split, by).withColumn(_BK, F.when(F.col("_cuts").isNull(), -1).otherwise(bucket).cast("long")).drop("_fine", "_cuts")
    return dealt(placed, [*by, _BK], df.count())


def with_neighbors(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    bucket: Column | None,
    values: dict[str, Column] | None = None,
    depth: int = 0,
    position: bool = False,
) -> DataFrame:
    """Add lags ``{name}_lag{k}`` (k = 1..depth) of each value, and optionally
    ``_pos`` (0-based position in the series) and ``_n`` (series length).

    ``order`` must sort rows uniquely within a series and ``bucket`` must be a
    non-decreasing function of ``order``.  Without a ``bucket``, ``df`` comes from
    :func:`with_buckets`, and its buckets stay for later steps.
    """
    values = values or {}
    by = list(by)
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    d = df if bucket is None else with_buckets(df, by, bucket)
    w = Window.partitionBy(*by, _BK).orderBy(*order_cols)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = [F.lag(v, k).over(w).alias(f"_ll_{n}_{k}") for n, v in values.items() for k in range(1, depth + 1)]
    d = d.select("*", F.row_number().over(w).alias("_rn"), F.count(F.lit(1)).over(whole).alias("_cnt"), *local)

    edge_depth = max(depth, 1)
    # A series in one bucket has no rows elsewhere to look at.
    edge = d.filter(F.col(_BK) >= 0).filter((F.col("_rn") <= edge_depth) | (F.col("_rn") > F.col("_cnt") - edge_depth)).select(
        *by, _BK, *order, "_rn", "_cnt", *[v.alias(f"_v_{n}") for n, v in values.items()])
    we = Window.partitionBy(*by).orderBy(*order_cols)
    before = we.rowsBetween(Window.unboundedPreceding, -1)
    everything = we.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_of_bucket = F.when(F.col("_rn") == 1, F.col("_cnt")).otherwise(0)
    heads = edge.select(
        *by, _BK, "_rn",
        F.coalesce(F.sum(first_of_bucket).over(before), F.lit(0)).alias("_off"),
        F.sum(first_of_bucket).over(everything).alias("_tot"),
        *[F.lag(f"_v_{n}", k).over(we).alias(f"_el_{n}_{k}") for n in values for k in range(1, depth + 1)],
    ).filter(F.col("_rn") <= edge_depth)
    fixes = heads.groupBy(*by, _BK).agg(
        F.first(F.when(F.col("_rn") == 1, F.col("_off")), ignorenulls=True).alias("_off"),
        F.first("_tot").alias("_tot"),
        *[F.first(F.when(F.col("_rn") == r, F.col(f"_el_{n}_{k}")), ignorenulls=True).alias(f"_fx_{n}_{k}_{r}")
          for n in values for k in range(1, depth + 1) for r in range(1, k + 1)],
    )
    out = _null_safe_join(d, F.broadcast(fixes), by + [_BK])
    for n in values:
        for k in range(1, depth + 1):
            expr = F.col(f"_ll_{n}_{k}")
            for r in range(k, 0, -1):
                expr = F.when((F.col(_BK) >= 0) & (F.col("_rn") == r), F.col(f"_fx_{n}_{k}_{r}")).otherwise(expr)
            out = out.withColumn(f"{n}_lag{k}", expr)
    if position:
        out = out.withColumn("_pos", (F.coalesce("_off", F.lit(0)) + F.col("_rn") - 1).cast("long")).withColumn("_n", F.coalesce("_tot", "_cnt").cast("long"))
    drop = [c for c in out.columns if c.startswith(("_ll_", "_fx_")) or c in ("_rn", "_cnt", "_off", "_tot")]
    return out.drop(*drop, *([] if bucket is None else [_BK]))


def with_fills(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    values: dict[str, Column],
    forward: bool = True,
    backward: bool = False,
) -> DataFrame:
    """For each value add ``{name}_prev`` (last non-null at or before the row) and/or
    ``{name}_next`` (first non-null at or after the row) within the series.

    ``bucket`` must not decrease along ``order`` and bound the rows that share a value of it,
    as ``seq_bucket`` does: each value is a bucket.  Only series of several buckets, which a
    first pass finds, have values to carry from one to the next."""
    by = list(by)
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    d = df.withColumn(_BK, bucket)
    for name, expr in values.items():
        d = d.withColumn(f"_v_{name}", expr)
    plain = d
    d = dealt(plain, [*by, _BK], df.count())
    w = Window.partitionBy(*by, _BK).orderBy(*order_cols)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    after = w.rowsBetween(0, Window.unboundedFollowing)
    local = []
    for n in values:
        if forward:
            local.append(F.last(f"_v_{n}", ignorenulls=True).over(upto).alias(f"_lf_{n}"))
        if backward:
            local.append(F.first(f"_v_{n}", ignorenulls=True).over(after).alias(f"_lb_{n}"))
    d = d.select("*", *local)

    key = F.struct(*order)
    several = plain.groupBy(*by).agg(F.min(_BK).alias("_lo"), F.max(_BK).alias("_hi")).filter("_lo < _hi").select(*by)
    summary = _null_safe_join(plain, sent(several), by, "left_semi").groupBy(*by, _BK).agg(
        *[F.max_by(f"_v_{n}", F.when(F.col(f"_v_{n}").isNotNull(), key)).alias(f"_last_{n}") for n in values],
        *[F.min_by(f"_v_{n}", F.when(F.col(f"_v_{n}").isNotNull(), key)).alias(f"_first_{n}") for n in values],
    )
    wb = Window.partitionBy(*by).orderBy(_BK)
    carried = []
    for n in values:
        if forward:
            carried.append(F.last(f"_last_{n}", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_cf_{n}"))
        if backward:
            carried.append(F.first(f"_first_{n}", ignorenulls=True).over(wb.rowsBetween(1, Window.unboundedFollowing)).alias(f"_cb_{n}"))
    carry = summary.select(*by, _BK, *carried)
    out = _null_safe_join(d, sent(carry), by + [_BK])
    for n in values:
        if forward:
            out = out.withColumn(f"{n}_prev", F.coalesce(F.col(f"_lf_{n}"), F.col(f"_cf_{n}")))
        if backward:
            out = out.withColumn(f"{n}_next", F.coalesce(F.col(f"_lb_{n}"), F.col(f"_cb_{n}")))
    drop = [c for c in out.columns if c.startswith(("_lf_", "_lb_", "_cf_", "_cb_", "_v_")) or c == _BK]
    return out.drop(*drop)


def with_global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Adds ``name``: the 1-based position of each row in the total order ``order``
    (which must order rows uniquely), without sending all rows to one task.

    The rows are range-partitioned by the sort, each row gets its partition and an
    increasing id within it, and the sorted rows are checkpointed so every later use
    sees the same partitions.  A table with one row per partition (its size and
    first id) gives running offsets; it is as small as the partition count, so it
    is broadcast.
    """
    from tideline.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).select("*", F.spark_partition_id().alias("_part"),
                                         F.monotonically_increasing_id().alias("_mono")).checkpoint()
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_sz"), F.min("_mono").alias("_start"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_start", F.coalesce(F.sum("_sz").over(before), F.lit(0)).alias("_off"))
    ranked = ordered.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.col("_off") + F.col("_mono") - F.col("_start") + 1).cast("long")).drop(
        "_part", "_mono", "_start", "_off")

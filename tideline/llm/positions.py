"""Exact positions in a sorted order without sorting any group in one task.

Rows are dealt to buckets that follow the order, the buckets are counted, and a row's
position is the number of rows in earlier buckets plus its place within its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, group: str | None, bucket: Column, order: list[Column],
                  position: str, total: str) -> DataFrame:
    """Add the 0-based ``position`` of each row in its group and the group's row count ``total``.

    ``bucket`` must not decrease along ``order`` and should have a bounded number of
    values (a few thousand) that share the rows out evenly. ``group`` must not be null.
    ``df`` is read twice, so it should be a written table.
    """
    keys = [group] if group else []
    dealt = df.withColumn("_bucket", bucket)
    counts = dealt.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                            F.sum("_n").over(whole).alias(total))
    place = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order))
    return (dealt.withColumn("_place", place).join(offsets, [*keys, "_bucket"])
            .withColumn(position, F.col("_before") + F.col("_place") - 1)
            .drop("_bucket", "_place", "_before"))

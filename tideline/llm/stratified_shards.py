"""Shards that all hold the corpus's mixture of sources.

Rows of each source are put in a seeded random order and get a fractional rank in
(0, 1). Sorting all rows by that rank interleaves the sources in proportion to their
sizes, and equal cuts of the sequence give shards whose row counts differ by at most one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.positions import with_position
from tideline.llm.scratch import Scratch

BUCKETS = 4096


def interleave(df: DataFrame, stratum: Column, key: list[Column], shards: int, seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 within a shard).

    ``key`` identifies a row; rows equal in all of it are interchangeable. A null stratum
    is a stratum of its own, null keys count as values, and an empty table gives an empty
    result. Every column of ``df`` moves with its row, so leave texts out and join the
    answer back where they aren't needed. Columns named shard or slot are replaced, and names that
    start with ``_mix`` are taken.
    """
    scratch = Scratch(df.sparkSession, "shards")
    shuffled = scratch.table(
        df.withColumn("_mix_stratum", F.coalesce(F.concat(F.lit("="), stratum.cast("string")), F.lit("")))
        .withColumn("_mix_order", F.xxhash64(F.lit(seed), *[F.coalesce(k.cast("string"), F.lit("\0")) for k in key])))
    # The top twelve bits of the hash, as a number that grows with it.
    ranked = scratch.table(with_position(shuffled, "_mix_stratum", F.shiftright("_mix_order", 52),
                                         [F.col("_mix_order")], "_mix_rank", "_mix_size"))
    scratch.drop(shuffled)
    ranked = ranked.withColumn("_mix_share", (2 * F.col("_mix_rank") + 1) / (2 * F.col("_mix_size")))
    placed = with_position(ranked, None, F.floor(F.col("_mix_share") * BUCKETS),
                           [F.col("_mix_share"), F.xxhash64("_mix_stratum"), F.col("_mix_stratum")], "_mix_at", "_mix_rows")
    # Row i lies in shard floor(i * shards / rows), which begins at ceil(shard * rows / shards).
    shard = F.expr(f"(_mix_at * {shards}) div _mix_rows")
    first = F.expr(f"(shard * _mix_rows + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_mix_at") - first)
            .drop(*[c for c in placed.columns if c.startswith("_mix")]))

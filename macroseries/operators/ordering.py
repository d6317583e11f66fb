"""Global order with row positions, without funnelling rows into one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition.  Instead the frame is range-partitioned by a distributed sort,
each row gets ``monotonically_increasing_id()`` (partition index in the high
bits, row index within the partition in the low bits), and the
materialized result is checkpointed so the ids are stable.  The per-partition
row counts (one row per partition, a size bounded by the partition count)
give each partition its offset, which is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroseries.session import shared_dir

_LOW_BITS = (1 << 33) - 1


def with_position(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """``df`` sorted by ``order`` with a 1-based position column in front."""
    shared_dir(df.sparkSession)
    ranked = df.sort(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    parts = (ranked.select(F.shiftright("_mid", 33).alias("_part"))
             .groupBy("_part").agg(F.count(F.lit(1)).alias("_n")))
    offsets = parts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.fillna(0, ["_offset"])
    cols = [c for c in df.columns]
    return (
        ranked.withColumn("_part", F.shiftright("_mid", 33))
        .join(F.broadcast(offsets), "_part")
        .select((F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).alias(pos_col),
                *cols)
    )


def top_rows(df: DataFrame, order: Sequence[Column], n: int, pos_col: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order`` with positions 1..n (a top-k, no full sort)."""
    head = df.sort(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(pos_col),
                       *df.columns)

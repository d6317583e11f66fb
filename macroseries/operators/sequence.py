"""The previous row of an ordered sequence, without one task per sequence.

``lag`` over ``Window.partitionBy(key)`` holds a whole key in one task.
When a key can hold a large share of all rows (a feed polled many times a
day for years), the order is cut into day buckets: the lag is taken inside
each (key, day), and the first row of a day takes the last row of the
previous non-empty day, found by a lag over per-day summaries.  Every
window then holds either one key's rows of one day, or one row per
calendar day of one key, both bounded by the calendar rather than by data
volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_row(df: DataFrame, key: Sequence[str], time_col: str, tiebreak: Sequence[str],
                 carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for every ``c`` in ``carry``: the values of the row
    just before in (time_col, *tiebreak) order within ``key``; NULL for the
    first row.  Rows must be unique in (key, time_col, tiebreak).
    """
    key, tiebreak, carry = list(key), list(tiebreak), list(carry)
    order = [time_col, *tiebreak]
    dated = df.withColumn("_day", F.to_date(F.col(time_col)))
    in_day = Window.partitionBy(*key, "_day").orderBy(*order)
    lagged = dated.withColumns({f"{prefix}{c}": F.lag(c).over(in_day) for c in carry})
    lagged = lagged.withColumn("_first_of_day", F.row_number().over(in_day) == 1)

    last_of_day = dated.groupBy(*key, "_day").agg(
        F.max(F.struct(*order, *[F.col(c).alias(f"_c_{c}") for c in carry])).alias("_last"))
    by_day = Window.partitionBy(*key).orderBy("_day")
    carried = last_of_day.select(
        *key, "_day",
        *[F.lag(F.col("_last")[f"_c_{c}"]).over(by_day).alias(f"_d_{c}") for c in carry])

    joined = lagged.join(carried, [*key, "_day"], "left")
    return joined.withColumns({
        f"{prefix}{c}": F.when(F.col("_first_of_day"), F.col(f"_d_{c}"))
        .otherwise(F.col(f"{prefix}{c}")) for c in carry
    }).drop("_day", "_first_of_day", *[f"_d_{c}" for c in carry])

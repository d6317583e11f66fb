"""The current value of every observation in an append-only history.

History keeps every loaded row: revisions, re-appended blocks and exact
copies.  Most analytics want one value per series and date, the one known
last.  "Last" is the latest ``vintage_date`` (rows without a vintage are
oldest), then the latest ``loaded_at``, then the largest value (NULL lowest,
NaN highest).

The rule is one aggregate, ``max(struct(vintage_date, loaded_at, value))``
grouped by (series_id, date).  Spark orders a struct field by field with
NULL lowest and NaN above every number, which is exactly the rule.  The
grouping key includes the date, so even a series holding a third of all
rows spreads over many tasks, and a partial aggregate runs before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroseries.functions.parse import is_missing


def current_values(history: DataFrame) -> DataFrame:
    """One row per (series_id, date) with a non-NULL date.

    Columns: series_id, date, value, vintage_date, loaded_at of the winning row.
    """
    latest = F.max(F.struct("vintage_date", "loaded_at", "value")).alias("cur")
    return (
        history.where(F.col("date").isNotNull())
        .groupBy("series_id", "date")
        .agg(latest)
        .select("series_id", "date",
                F.col("cur.value").alias("value"),
                F.col("cur.vintage_date").alias("vintage_date"),
                F.col("cur.loaded_at").alias("loaded_at"))
    )


def knots(history: DataFrame) -> DataFrame:
    """Current values that are usable: NULL, NaN and 0.0 mean missing.

    Columns: series_id, date, value.  One row per (series_id, date).
    """
    cur = current_values(history)
    return cur.where(~is_missing(F.col("value"))).select("series_id", "date", "value")

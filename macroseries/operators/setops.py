"""Set operations on observation rows.

``except_distinct`` is the heart of an incremental load: the distinct rows
of a snapshot that history does not already hold.  It is one aggregate over
both sides: rows are grouped by their values, and a group without a row of
history is new.  Repeated rows collapse before the only shuffle, and a series
that holds a large share of the rows spreads over its dates and values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def except_distinct(left: DataFrame, right: DataFrame,
                    cols: Sequence[str] = ("series_id", "date", "value")) -> DataFrame:
    """Distinct rows of ``left`` with no equal row in ``right`` (NULL equals NULL).

    Deleted rows (in ``right`` only) are not reported.  NaN equals NaN.
    """
    both = left.select(*cols, F.lit(False).alias("_held")).unionAll(right.select(*cols, F.lit(True).alias("_held")))
    return both.groupBy(*cols).agg(F.max("_held").alias("_held")).where(~F.col("_held")).drop("_held")


def union_all(first: DataFrame, second: DataFrame,
              cols: Sequence[str] = ("series_id", "date", "value")) -> DataFrame:
    """Concatenate two frames by column name, keeping every duplicate."""
    return first.select(*cols).unionByName(second.select(*cols))

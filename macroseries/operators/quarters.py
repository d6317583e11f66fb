"""Quarterly figures as daily values that average to them exactly.

Interpolation through the figures does not return them when its days are
averaged.  Here the days of each quarter have the published figure as their
mean, and among all such daily values those are taken that change least from
day to day (by the sum of squares).

The solution is known up to one number for each pair of neighbouring figures,
the change from the last day of a quarter to the next day: within a quarter the
daily change runs in a straight line from one of these to the next, and over
quarters without a figure it stays the same.  The numbers solve a tridiagonal
system of one row per pair, so only the figures of a series are gathered; its
days are column expressions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changes_between(days: np.ndarray, gaps: np.ndarray, figures: np.ndarray) -> np.ndarray:
    """The daily change at each border between neighbouring figures.

    ``days`` are the lengths of the quarters and ``gaps`` the days without a
    figure between one quarter and the next.
    """
    n = days.astype(float)
    # How far a quarter's mean lies from its nearer and farther end for a change of one at a border.
    far = (n * n - 1) / (6 * n)
    near = (n - 1) / 2 - far
    diagonal = near[:-1] + gaps + 1 + near[1:]
    beside = far[1:-1]
    rhs = np.diff(figures)
    for i in range(1, len(rhs)):
        share = beside[i - 1] / diagonal[i - 1]
        diagonal[i] -= share * beside[i - 1]
        rhs[i] -= share * rhs[i - 1]
    for i in range(len(rhs) - 1, -1, -1):
        rhs[i] = (rhs[i] - (beside[i] * rhs[i + 1] if i + 1 < len(rhs) else 0.0)) / diagonal[i]
    return rhs


def daily_with_quarter_means(figures: DataFrame) -> DataFrame:
    """Daily values whose mean over each quarter is the quarter's figure.

    Takes usable values by (series_id, date), where date is the first day of a
    quarter; other dates take no part.  Returns series_id, date and value for
    every day from the first to the last quarter with a figure.
    """
    figures = figures.where(F.col("date") == F.trunc("date", "quarter"))
    days = F.datediff(F.add_months("date", 3), "date")
    figures = figures.select("series_id", "date", "value", days.alias("days"), F.unix_date("date").alias("at"))

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        n, at, y = (rows[c].to_numpy() for c in ("days", "at", "value"))
        gaps = at[1:] - at[:-1] - n[:-1]
        border = np.concatenate([[0.0], changes_between(n, gaps, y), [0.0]])
        before, after = border[:-1], border[1:]
        first = y - before * (n - 1) / 2 - (after - before) * (n * n - 1) / (6 * n)
        return rows[["series_id", "date", "days"]].assign(first=first, before=before, after=after, length=np.append(n[:-1] + gaps, n[-1]))

    solved = figures.groupBy("series_id").applyInPandas(
        solve, "series_id string, date date, days int, first double, before double, after double, length int")
    day = solved.select("*", F.explode(F.sequence(F.lit(0), F.col("length") - 1)).alias("i"))
    inside = F.least("i", F.col("days") - 1)
    bent = F.expr("(after - before) / (2 * days)") * inside * (inside + 1)
    value = F.col("first") + F.col("before") * inside + bent + F.col("after") * (F.col("i") - inside)
    return day.select("series_id", F.date_add("date", F.col("i")).alias("date"), value.alias("value"))

"""Fill gaps of a series by what lies before and after them.

The series is taken as a level that wanders from day to day and is observed with
noise.  A forward pass (the Kalman filter) carries the level into each gap, a
backward pass corrects it by what follows.  How much of the movement is noise is
chosen per series by likelihood, so a jumpy series is averaged over more values
than a calm one.  Each filled value comes with its standard error.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroseries.functions.parse import without_missing
from macroseries.operators.current import current_values

#: Tried variances of a day's movement, in terms of the noise.
MOVEMENTS = 10.0 ** np.arange(-4, 4)
#: Uncertainty of the level before anything was observed, in the same terms.
UNKNOWN = 1e7


def _forward(t: np.ndarray, y: np.ndarray, movement: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Level, its variance before and after each value, and the misfit, for every movement at once."""
    seen = ~np.isnan(y)
    level, before, after = (np.empty((len(t), len(movement))) for _ in range(3))
    m, p = np.full(len(movement), y[seen][0]), np.full(len(movement), UNKNOWN)
    squares, logs = np.zeros(len(movement)), np.zeros(len(movement))
    for i, (days, value, known) in enumerate(zip(np.diff(t, prepend=t[0]).tolist(), y.tolist(), seen.tolist())):
        before[i] = p = p + movement * days
        if known:
            total, miss = p + 1, value - m
            m, p = m + p / total * miss, p / total
            squares, logs = squares + miss * miss / total, logs + np.log(total)
        level[i], after[i] = m, p
    n = seen.sum()
    return level, before, after, np.stack([squares / n, n * np.log(np.maximum(squares / n, 1e-300)) + logs])


def smoothed(t: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The level on every day of ``t`` and its standard error; ``y`` is NaN where nothing was observed."""
    best = int(_forward(t, y, MOVEMENTS)[3][1].argmin())
    level, before, after, fit = _forward(t, y, MOVEMENTS[best : best + 1])
    level, before, after = level[:, 0], before[:, 0], after[:, 0]
    for i in range(len(t) - 2, -1, -1):
        share = after[i] / before[i + 1]
        level[i] += share * (level[i + 1] - level[i])
        after[i] += share * share * (after[i + 1] - before[i + 1])
    return level, np.sqrt(after * fit[0, 0])


def fill_gaps(history: DataFrame) -> DataFrame:
    """One row per (series_id, date) of history, with missing values filled.

    Observed values stay as they are.  A series without any usable value keeps
    its NULLs.  Columns: series_id, date, value, filled, and error, the standard
    error of a filled value.
    """
    rows = current_values(history).select("series_id", "date", F.unix_date("date").cast("double").alias("t"), without_missing("value").alias("value"))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("t")
        y = rows["value"].to_numpy(dtype=float)
        gap, error = np.isnan(y), np.full(len(y), np.nan)
        if gap.any() and not gap.all():
            level, spread = smoothed(rows["t"].to_numpy(), y)
            y, error = np.where(gap, level, y), np.where(gap, spread, np.nan)
        out = rows[["series_id", "date"]].assign(value=y, filled=gap, error=error)
        return out.astype({"value": object, "error": object}).where(out.notna(), None)

    return rows.groupBy("series_id").applyInPandas(fill, "series_id string, date date, value double, filled boolean, error double")

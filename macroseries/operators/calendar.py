"""Calendar work on current values: daily grids, periods, gaps and coverage.

Inputs hold one row per (series_id, date) (see ``operators.current``).
Windows partitioned by series therefore hold at most one row per calendar
day of the series' span, a bound set by the calendar and not by how much
data arrives, so they stay small however many files repeat a series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroseries.functions.parse import is_missing

DAILY = "Daily, Close"
MONTHLY = "Monthly"
QUARTERLY = "Quarterly"

# A Monday, the origin for counting weekdays.
_MONDAY = "1970-01-05"


def _series_window():
    return Window.partitionBy("series_id").orderBy("date")


def weekdays_before(d) -> Column:
    """Number of weekdays (Monday to Friday) from the origin up to, not including, ``d``."""
    n = F.datediff(F.col(d) if isinstance(d, str) else d, F.lit(_MONDAY).cast("date"))
    weeks = F.floor(n / 7)
    rest = n - weeks * 7
    return (weeks * 5 + F.least(rest, F.lit(5))).cast("bigint")


def is_weekday(d) -> Column:
    return ~F.dayofweek(d).isin(1, 7)


def fill_calendar(rows: DataFrame, value_cols: tuple[str, ...] = ("value",)) -> DataFrame:
    """Every calendar day from each series' first to last row.

    Days without a row get NULL in ``value_cols``; ``observed`` tells
    whether the day had a row.  Each row emits itself and the empty days up
    to the next row, so no grid needs to be joined back.
    """
    nxt = F.lead("date").over(_series_window())
    spans = rows.withColumn("_to", F.coalesce(F.date_sub(nxt, 1), F.col("date")))
    days = spans.select("series_id", F.col("date").alias("_d0"), *value_cols,
                        F.explode(F.sequence("date", "_to")).alias("date"))
    observed = F.col("date") == F.col("_d0")
    return days.select("series_id", "date",
                       *[F.when(observed, F.col(c)).alias(c) for c in value_cols],
                       observed.alias("observed"))


def resample_daily(current: DataFrame) -> DataFrame:
    """Current values on a calendar-day grid; missing days and missing values are NULL."""
    usable = current.select("series_id", "date",
                            F.when(~is_missing(F.col("value")), F.col("value")).alias("value"))
    return fill_calendar(usable).select("series_id", "date", "value")


def impute_mean(current: DataFrame) -> DataFrame:
    """Replace missing current values with the mean of the series' usable values."""
    usable = F.when(~is_missing(F.col("value")), F.col("value"))
    mean = F.avg(usable).over(Window.partitionBy("series_id"))
    missing = is_missing(F.col("value"))
    return current.select("series_id", "date",
                          F.when(missing, mean).otherwise(F.col("value")).alias("value"),
                          missing.alias("imputed"))


def repair_daily(current: DataFrame) -> DataFrame:
    """Daily grid with every missing day filled by the series mean (``imputed`` true)."""
    usable = current.select("series_id", "date",
                            F.when(~is_missing(F.col("value")), F.col("value")).alias("value"))
    grid = fill_calendar(usable)
    mean = F.avg("value").over(Window.partitionBy("series_id"))
    missing = F.col("value").isNull()
    return grid.select("series_id", "date",
                       F.when(missing, mean).otherwise(F.col("value")).alias("value"),
                       missing.alias("imputed"))


def downsample_mean(knots: DataFrame, unit: str = "month") -> DataFrame:
    """Mean of usable values per series and period (``month``, ``week``, ``quarter``...)."""
    period = F.date_trunc(unit, "date").cast("date").alias("period")
    return (knots.groupBy("series_id", period)
            .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n_obs")))


def downsample_close(knots: DataFrame, unit: str = "week") -> DataFrame:
    """The close of each period: the value on its latest observed date.

    Weeks run Monday to Sunday.
    """
    start = F.date_trunc(unit, "date").cast("date").alias("week_start")
    last = F.max(F.struct("date", "value")).alias("_c")
    return (knots.groupBy("series_id", start).agg(last)
            .select("series_id", "week_start", F.col("_c.date").alias("close_date"),
                    F.col("_c.value").alias("value")))


def weekday_gaps(knots: DataFrame) -> DataFrame:
    """Maximal runs of weekdays without a usable value inside each series.

    Weekend values neither start nor end a run, but the first and last
    usable date bound the search.
    """
    w_all = Window.partitionBy("series_id")
    bounded = knots.withColumns({"_first": F.min("date").over(w_all), "_last": F.max("date").over(w_all)})
    breakers = bounded.where(is_weekday("date") | (F.col("date") == F.col("_first"))
                             | (F.col("date") == F.col("_last")))
    nxt = breakers.withColumn("_next", F.lead("date").over(_series_window())).where(F.col("_next").isNotNull())
    start = F.date_add("date", 1)
    end = F.date_sub("_next", 1)
    gap_start = (F.when(F.dayofweek(start) == 7, F.date_add(start, 2))
                 .when(F.dayofweek(start) == 1, F.date_add(start, 1)).otherwise(start))
    gap_end = (F.when(F.dayofweek(end) == 7, F.date_sub(end, 1))
               .when(F.dayofweek(end) == 1, F.date_sub(end, 2)).otherwise(end))
    n = weekdays_before(F.col("_next")) - weekdays_before(start)
    return (nxt.withColumn("n_weekdays", n.cast("int")).where(F.col("n_weekdays") > 0)
            .select("series_id", gap_start.alias("gap_start"), gap_end.alias("gap_end"), "n_weekdays"))


def fits_frequency(frequency: Column, d: Column) -> Column:
    """Whether date ``d`` is on the calendar of a series of ``frequency``."""
    return (F.when(frequency == DAILY, is_weekday(d))
            .when(frequency == MONTHLY, F.dayofmonth(d) == 1)
            .when(frequency == QUARTERLY, (F.dayofmonth(d) == 1) & F.month(d).isin(1, 4, 7, 10))
            .otherwise(F.lit(False)))


def expected_dates(frequency: Column, first: Column, last: Column) -> Column:
    """How many dates of the frequency's calendar lie in [first, last]."""
    def month_idx(d):
        return F.year(d) * 12 + F.month(d)

    def quarter_idx(d):
        return F.year(d) * 4 + F.floor((F.month(d) - 1) / 3)

    n = (F.when(frequency == DAILY, weekdays_before(F.date_add(last, 1)) - weekdays_before(first))
         .when(frequency == MONTHLY, month_idx(last) - month_idx(first)
               + F.when(F.dayofmonth(first) == 1, 1).otherwise(0))
         .when(frequency == QUARTERLY, quarter_idx(last) - quarter_idx(first)
               + F.when(fits_frequency(F.lit(QUARTERLY), first), 1).otherwise(0))
         .otherwise(F.lit(0)))
    return F.coalesce(n, F.lit(0)).cast("bigint")


def coverage(catalog: DataFrame, knots: DataFrame) -> DataFrame:
    """Per catalog series: usable span, observations, expected and missing dates."""
    freq = catalog.select("series_id", "frequency")
    joined = knots.join(freq, "series_id")
    stats = joined.groupBy("series_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_obs"),
        F.sum(fits_frequency(F.col("frequency"), F.col("date")).cast("bigint")).alias("_on_calendar"))
    out = freq.join(stats, "series_id", "left")
    n_expected = expected_dates(F.col("frequency"), F.col("first_date"), F.col("last_date"))
    return out.select(
        "series_id", "first_date", "last_date",
        F.coalesce(F.col("n_obs"), F.lit(0)).cast("bigint").alias("n_obs"),
        n_expected.alias("n_expected"),
        (n_expected - F.coalesce(F.col("_on_calendar"), F.lit(0))).cast("bigint").alias("n_missing"))

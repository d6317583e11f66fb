"""Jobs that repair, align, downsample, interpolate and forecast series.

All of them start from the current value of every (series_id, date) of
history (``operators.current``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.operators import calendar as cal
from macroseries.operators import forecast as fc
from macroseries.operators import interpolate as ip
from macroseries.operators.current import current_values, knots
from macroseries.operators.seasons import seasonally_adjusted
from macroseries.operators.smoother import fill_gaps
from macroseries.operators.trends import forecast_last_run, rolling_errors, trend_runs
from macroseries.plans.history import CURRENT_SQL
from macroseries.plans.tables import write_parquet
from macroseries.session import run_folder, shared_dir
from macroseries.sources.tables import read_table

_DAILY_KNOTS = """
daily AS (SELECT k.* FROM knots k JOIN series_catalog c ON k.series_id = c.series_id
          WHERE c.frequency = 'Daily, Close')"""
_DAYS = "CAST(unnest(generate_series({lo}, {hi}, INTERVAL 1 DAY)) AS DATE)"
# Weekdays from Monday 1970-01-05 up to, not including, a date.
_WEEKDAY_INDEX = "(5 * floor(({d} - DATE '1970-01-05') / 7) + least(({d} - DATE '1970-01-05') % 7, 5))"

RESAMPLE_DAILY_SQL = f"""
WITH {CURRENT_SQL},
span AS (SELECT series_id, min(date) AS lo, max(date) AS hi FROM current GROUP BY 1),
grid AS (SELECT series_id, {_DAYS.format(lo='lo', hi='hi')} AS date FROM span)
SELECT g.series_id, g.date, k.value FROM grid g LEFT JOIN knots k USING (series_id, date)"""
IMPUTE_MEAN_SQL = f"""
WITH {CURRENT_SQL},
m AS (SELECT series_id, avg(value) AS mean FROM knots GROUP BY 1)
SELECT c.series_id, c.date,
  CASE WHEN c.value IS NULL OR isnan(c.value) OR c.value = 0 THEN m.mean ELSE c.value END AS value,
  (c.value IS NULL OR isnan(c.value) OR c.value = 0) AS imputed
FROM current c LEFT JOIN m USING (series_id)"""
DAILY_REPAIR_SQL = f"""
WITH {CURRENT_SQL},
span AS (SELECT c.series_id, min(c.date) AS lo, max(c.date) AS hi FROM current c
         JOIN series_catalog s ON c.series_id = s.series_id WHERE s.frequency = 'Daily, Close' GROUP BY 1),
grid AS (SELECT series_id, {_DAYS.format(lo='lo', hi='hi')} AS date FROM span),
m AS (SELECT series_id, avg(value) AS mean FROM knots GROUP BY 1)
SELECT g.series_id, g.date, coalesce(k.value, m.mean) AS value, k.value IS NULL AS imputed
FROM grid g LEFT JOIN knots k USING (series_id, date) LEFT JOIN m USING (series_id)"""
MONTHLY_AVERAGE_SQL = f"""
WITH {CURRENT_SQL}, {_DAILY_KNOTS}
SELECT series_id, CAST(date_trunc('month', date) AS DATE) AS period, avg(value) AS value,
       count(*) AS n_obs FROM daily GROUP BY 1, 2"""
WEEKLY_CLOSE_SQL = f"""
WITH {CURRENT_SQL}, {_DAILY_KNOTS}
SELECT series_id, CAST(date_trunc('week', date) AS DATE) AS week_start, max(date) AS close_date,
       arg_max(value, date) AS value FROM daily GROUP BY 1, 2"""
WEEKDAY_GAPS_SQL = f"""
WITH {CURRENT_SQL}, {_DAILY_KNOTS},
span AS (SELECT series_id, min(date) AS lo, max(date) AS hi FROM daily GROUP BY 1),
days AS (SELECT series_id, {_DAYS.format(lo='lo', hi='hi')} AS day FROM span),
empty AS (SELECT d.series_id, d.day FROM days d LEFT JOIN daily k ON k.series_id = d.series_id
          AND k.date = d.day WHERE k.date IS NULL AND isodow(d.day) <= 5),
runs AS (SELECT *, {_WEEKDAY_INDEX.format(d='day')}
                   - row_number() OVER (PARTITION BY series_id ORDER BY day) AS grp FROM empty)
SELECT series_id, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS n_weekdays
FROM runs GROUP BY series_id, grp"""
SERIES_COVERAGE_SQL = f"""
WITH {CURRENT_SQL},
span AS (SELECT c.series_id, c.frequency, min(k.date) AS lo, max(k.date) AS hi, count(k.date) AS n_obs
         FROM series_catalog c LEFT JOIN knots k ON c.series_id = k.series_id GROUP BY 1, 2),
days AS (SELECT series_id, frequency, {_DAYS.format(lo='lo', hi='hi')} AS day FROM span
         WHERE lo IS NOT NULL),
exp AS (SELECT * FROM days WHERE
          (frequency = 'Daily, Close' AND isodow(day) <= 5)
          OR (frequency = 'Monthly' AND day(day) = 1)
          OR (frequency = 'Quarterly' AND day(day) = 1 AND month(day) IN (1, 4, 7, 10))),
cnt AS (SELECT e.series_id, count(*) AS n_expected, count(*) FILTER (WHERE k.date IS NULL) AS n_missing
        FROM exp e LEFT JOIN knots k ON k.series_id = e.series_id AND k.date = e.day GROUP BY 1)
SELECT s.series_id, s.lo AS first_date, s.hi AS last_date, s.n_obs,
       coalesce(cnt.n_expected, 0) AS n_expected, coalesce(cnt.n_missing, 0) AS n_missing
FROM span s LEFT JOIN cnt USING (series_id)"""
_SEGMENTS = """
seg AS (SELECT series_id, date AS d0, value AS v0,
          lead(date) OVER w AS d1, lead(value) OVER w AS v1,
          lag(date) OVER w AS p2, lag(value) OVER w AS pv2,
          lead(date, 2) OVER w AS n2, lead(value, 2) OVER w AS nv2
        FROM knots WINDOW w AS (PARTITION BY series_id ORDER BY date)),
days AS (SELECT seg.*, CAST(unnest(generate_series(d0, coalesce(d1 - 1, d0), INTERVAL 1 DAY)) AS DATE)
           AS date FROM seg)"""
INTERP_LINEAR_SQL = f"""
WITH {CURRENT_SQL}, {_SEGMENTS}
SELECT series_id, date,
  CASE WHEN date = d0 THEN v0 ELSE v0 + (v1 - v0) * (date - d0) / (d1 - d0) END AS value,
  date = d0 AS is_knot
FROM days"""
INTERP_KNN_SQL = f"""
WITH {CURRENT_SQL}, {_SEGMENTS},
c AS (SELECT *, list_sort(list_filter([
          {{'dist': abs(date - d0), 'd': d0, 'v': v0}}, {{'dist': abs(date - p2), 'd': p2, 'v': pv2}},
          {{'dist': abs(date - d1), 'd': d1, 'v': v1}}, {{'dist': abs(date - n2), 'd': n2, 'v': nv2}}],
        lambda x: x.d IS NOT NULL)) AS cands FROM days)
SELECT series_id, date,
  CASE WHEN date = d0 THEN v0
       WHEN len(cands) = 1 THEN cands[1].v
       ELSE (cands[1].v + cands[2].v) / 2 END AS value,
  date = d0 AS is_knot
FROM c"""
FORECAST_TREND_SQL = f"""
WITH {CURRENT_SQL},
t AS (SELECT *, CAST(date - min(date) OVER (PARTITION BY series_id) AS DOUBLE) AS t FROM knots),
fit AS (SELECT series_id, regr_slope(value, t) AS b, regr_intercept(value, t) AS a,
               min(date) AS first, max(date) AS last, count(*) AS n FROM t GROUP BY 1)
SELECT series_id, CAST(last + CAST(h AS INTEGER) AS DATE) AS date, CAST(h AS INTEGER) AS horizon,
       a + b * CAST((last + CAST(h AS INTEGER)) - first AS DOUBLE) AS value
FROM fit, generate_series(1, 30) g(h) WHERE n >= 2"""
SERIES_FORECAST_JOB_SQL = f"""
WITH {CURRENT_SQL},
active AS (SELECT k.* FROM knots k SEMI JOIN series_catalog c ON k.series_id = c.series_id AND c.active),
t AS (SELECT *, CAST(date - min(date) OVER (PARTITION BY series_id) AS DOUBLE) AS t FROM active),
fit AS (SELECT series_id, regr_slope(value, t) AS b, regr_intercept(value, t) AS a,
               min(date) AS first, max(date) AS last, count(*) AS n FROM t GROUP BY 1)
SELECT series_id, CAST(last + CAST(h AS INTEGER) AS DATE) AS date, CAST(h AS INTEGER) AS horizon,
       a + b * CAST((last + CAST(h AS INTEGER)) - first AS DOUBLE) AS value
FROM fit, generate_series(1, 30) g(h) WHERE n >= 2"""
FORECAST_BACKTEST_SQL = f"""
WITH {CURRENT_SQL},
t AS (SELECT *, CAST(date - min(date) OVER (PARTITION BY series_id) AS DOUBLE) AS t FROM knots),
s AS (SELECT *, row_number() OVER w0 AS i,
        CAST(count(*) OVER w AS DOUBLE) AS n, sum(t) OVER w AS st, sum(value) OVER w AS sy,
        sum(t * t) OVER w AS stt, sum(t * value) OVER w AS sty
      FROM t WINDOW w0 AS (PARTITION BY series_id ORDER BY date),
                    w AS (PARTITION BY series_id ORDER BY date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
f AS (SELECT *, (n * sty - st * sy) / (n * stt - st * st) AS b FROM s WHERE i > 10),
e AS (SELECT series_id, (sy - b * st) / n + b * t - value AS err, value FROM f)
SELECT series_id, count(*) AS n, avg(abs(err)) AS mae, avg(abs(err) / abs(value)) AS mape
FROM e GROUP BY 1"""


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_catalog")


def _knots(spark: SparkSession, data_dir: str) -> DataFrame:
    return knots(_history(spark, data_dir))


def _daily_only(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows of daily series only; applied to history before any aggregation
    so the shuffles carry only the series a job needs."""
    daily = catalog.where(F.col("frequency") == cal.DAILY).select("series_id")
    return df.join(daily, "series_id", "left_semi")


def resample_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series on a calendar-day grid, NULL where nothing usable was observed."""
    return cal.resample_daily(current_values(_history(spark, data_dir)))


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing current values replaced by the series mean."""
    return cal.impute_mean(current_values(_history(spark, data_dir)).select("series_id", "date", "value"))


def repair_daily_table(history: DataFrame, catalog: DataFrame, location: str) -> DataFrame:
    """Write every daily series on a full calendar with gaps filled by its mean."""
    current = current_values(_daily_only(history, catalog))
    write_parquet(cal.repair_daily(current.select("series_id", "date", "value")), location)
    return history.sparkSession.read.parquet(location)


def daily_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily series put on every calendar day with missing days imputed, written as a table."""
    return repair_daily_table(_history(spark, data_dir), _catalog(spark, data_dir),
                              run_folder(spark, "daily_repaired"))


def downsample_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly average of each daily series."""
    k = knots(_daily_only(_history(spark, data_dir), _catalog(spark, data_dir)))
    return cal.downsample_mean(k, "month")


def downsample_weekly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly close (last observed value, Monday-to-Sunday weeks) of each daily series."""
    k = knots(_daily_only(_history(spark, data_dir), _catalog(spark, data_dir)))
    return cal.downsample_close(k, "week")


def weekday_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of weekdays without a usable value inside each daily series."""
    return cal.weekday_gaps(knots(_daily_only(_history(spark, data_dir), _catalog(spark, data_dir))))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed span, observations and missing expected dates per catalog series."""
    return cal.coverage(_catalog(spark, data_dir), _knots(spark, data_dir))


def interp_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series filled to calendar days by linear interpolation."""
    return ip.interp_linear(_knots(spark, data_dir))


def interp_knn(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Every series filled to calendar days by the mean of the k nearest knots."""
    return ip.interp_knn(_knots(spark, data_dir), k)


def interp_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series filled to calendar days by a natural cubic spline."""
    return ip.interp_spline(_knots(spark, data_dir))


def interp_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series filled by the mean of linear, nearest-knot and spline values."""
    return ip.interp_ensemble(_knots(spark, data_dir))


def interp_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-knot-out errors of the four interpolation methods per series."""
    return ip.holdout_errors(_knots(spark, data_dir))


def forecast_trend(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Linear-trend forecast of every series, ``horizon`` days ahead."""
    return fc.forecast_trend(_knots(spark, data_dir), horizon)


def forecast_seasonal(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Trend plus yearly seasonality forecast, ``horizon`` days ahead."""
    return fc.forecast_seasonal(_knots(spark, data_dir), horizon)


def forecast_with_range(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Forecast from the recent trend of every series, with its 80% range."""
    return fc.forecast_drift(_knots(spark, data_dir), horizon)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-origin errors of the trend forecast per series."""
    return fc.backtest_trend(_knots(spark, data_dir))


def write_forecasts(forecasts: DataFrame, location: str) -> DataFrame:
    """Write forecasts partitioned by series, replacing only the series forecast now."""
    (forecasts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("series_id").parquet(location))
    return forecasts.sparkSession.read.schema(forecasts.schema).parquet(location).select("series_id", "date", "horizon", "value")


def series_forecast_job(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Trend forecasts of every active series, written to the forecast table."""
    catalog = _catalog(spark, data_dir).where(F.col("active")).select("series_id")
    k = knots(_history(spark, data_dir).join(catalog, "series_id", "left_semi"))
    return write_forecasts(fc.forecast_trend(k, horizon), run_folder(spark, "forecasts"))


def trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runs of months in which each series kept one trend, with its line in the first and last month."""
    return trend_runs(_knots(spark, data_dir))


def trend_break_forecast(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Forecast of every series along its last trend, with the errors that this and two plainer forecasts made in the past year."""
    shared_dir(spark)
    knots = _knots(spark, data_dir).checkpoint()  # read by every forecast
    return forecast_last_run(knots, horizon).join(rolling_errors(knots, horizon=horizon), "series_id", "left")


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and quarterly series without their yearly pattern."""
    return seasonally_adjusted(_knots(spark, data_dir), _catalog(spark, data_dir))


def gap_fill_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """History with missing values filled from what lies before and after them, and how sure that is."""
    return fill_gaps(_history(spark, data_dir))

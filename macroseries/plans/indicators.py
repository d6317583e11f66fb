"""Market-to-GDP indicator jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.operators import forecast as fc
from macroseries.operators import indicators as ind
from macroseries.operators.current import knots
from macroseries.operators.formulas import formula_values
from macroseries.operators.quarters import daily_with_quarter_means
from macroseries.plans.history import CURRENT_SQL
from macroseries.plans.tables import write_parquet
from macroseries.session import run_folder, shared_dir
from macroseries.sources.tables import read_table

_PAIRS = """
pairs AS (SELECT m.region, m.series_id AS market_id, g.series_id AS gdp_id
          FROM series_catalog m JOIN series_catalog g ON m.region = g.region
          WHERE m.kind = 'equity_index' AND g.kind = 'gdp'),
market AS (SELECT p.region, k.date, k.value AS market_value FROM knots k JOIN pairs p ON k.series_id = p.market_id),
gdp AS (SELECT p.region, k.date, k.value FROM knots k JOIN pairs p ON k.series_id = p.gdp_id)"""
_DAILY_RATIO = """
seg AS (SELECT region, date AS d0, value AS v0, lead(date) OVER w AS d1, lead(value) OVER w AS v1
        FROM gdp WINDOW w AS (PARTITION BY region ORDER BY date)),
daily AS (SELECT *, CAST(unnest(generate_series(d0, coalesce(d1 - 1, d0), INTERVAL 1 DAY)) AS DATE) AS date
          FROM seg),
g AS (SELECT region, date,
        CASE WHEN date = d0 THEN v0 ELSE v0 + (v1 - v0) * (date - d0) / (d1 - d0) END AS gdp_value
      FROM daily),
ratio AS (SELECT m.region, m.date, m.market_value, g.gdp_value,
                 CASE WHEN g.gdp_value <> 0 THEN m.market_value / g.gdp_value END AS ratio
          FROM market m JOIN g ON m.region = g.region AND m.date = g.date)"""
MARKET_TO_GDP_RATIO_SQL = f"WITH {CURRENT_SQL}, {_PAIRS}, {_DAILY_RATIO} SELECT * FROM ratio"
MARKET_TO_GDP_QUARTERLY_SQL = f"""
WITH {CURRENT_SQL}, {_PAIRS}
SELECT g.region, g.date AS quarter, avg(m.market_value) AS market_avg, count(*) AS n_days,
       g.value AS gdp_value, CASE WHEN g.value <> 0 THEN avg(m.market_value) / g.value END AS ratio
FROM gdp g JOIN market m ON m.region = g.region AND m.date >= g.date
 AND m.date < g.date + INTERVAL 3 MONTH
GROUP BY g.region, g.date, g.value"""
MARKET_TO_GDP_POINT_IN_TIME_SQL = f"""
WITH {CURRENT_SQL}, {_PAIRS},
gh AS (SELECT p.region, o.date, o.vintage_date, o.loaded_at, o.value FROM observations o
       JOIN pairs p ON o.series_id = p.gdp_id
       WHERE o.date IS NOT NULL AND o.vintage_date IS NOT NULL AND o.value IS NOT NULL
         AND NOT isnan(o.value) AND o.value <> 0),
best AS (
  SELECT m.region, m.date, m.market_value,
         arg_max(gh.date, (gh.date, gh.vintage_date, gh.loaded_at, gh.value)) AS gdp_date,
         arg_max(gh.value, (gh.date, gh.vintage_date, gh.loaded_at, gh.value)) AS gdp_value
  FROM market m JOIN gh ON gh.region = m.region AND gh.vintage_date <= m.date
  GROUP BY m.region, m.date, m.market_value)
SELECT region, date, market_value, gdp_date, gdp_value, market_value / gdp_value AS ratio FROM best"""

GDP_GROWTH_SQL = f"""
WITH {CURRENT_SQL},
g AS (SELECT c.region, k.series_id, k.date, k.value FROM knots k
      JOIN series_catalog c ON k.series_id = c.series_id WHERE c.kind = 'gdp')
SELECT g.region, g.series_id, g.date, g.value, g.value / q.value - 1 AS qoq,
       pow(g.value / q.value - 1 + 1, 4) - 1 AS qoq_annualized, g.value / y.value - 1 AS yoy
FROM g LEFT JOIN g q ON q.series_id = g.series_id AND q.date + INTERVAL 3 MONTH = g.date
       LEFT JOIN g y ON y.series_id = g.series_id AND y.date + INTERVAL 12 MONTH = g.date"""
YIELD_POLICY_SPREAD_SQL = f"""
WITH {CURRENT_SQL},
k AS (SELECT c.region, c.kind, k.date, k.value FROM knots k JOIN series_catalog c
      ON k.series_id = c.series_id)
SELECT b.region, b.date, b.value AS bond_yield, p.value AS policy_rate, b.value - p.value AS spread
FROM k b JOIN k p ON b.region = p.region AND b.date = p.date
WHERE b.kind = 'bond_yield' AND p.kind = 'policy_rate'"""

INDICATOR_FORECAST_SQL = f"""
WITH {CURRENT_SQL}, {_PAIRS}, {_DAILY_RATIO},
k AS (SELECT region, date, ratio AS value FROM ratio WHERE ratio IS NOT NULL AND NOT isnan(ratio)),
t AS (SELECT *, CAST(date - min(date) OVER (PARTITION BY region) AS DOUBLE) AS t FROM k),
fit AS (SELECT region, regr_slope(value, t) AS b, regr_intercept(value, t) AS a,
               min(date) AS first, max(date) AS last, count(*) AS n FROM t GROUP BY 1)
SELECT region, CAST(last + CAST(h AS INTEGER) AS DATE) AS date, CAST(h AS INTEGER) AS horizon,
       a + b * CAST((last + CAST(h AS INTEGER)) - first AS DOUBLE) AS value
FROM fit, generate_series(1, 30) g(h) WHERE n >= 2"""

INDICATOR_BACKTEST_SQL = f"""
WITH {CURRENT_SQL}, {_PAIRS}, {_DAILY_RATIO},
k AS (SELECT region, date, ratio AS value FROM ratio WHERE ratio IS NOT NULL AND NOT isnan(ratio)),
t AS (SELECT *, CAST(date - min(date) OVER (PARTITION BY region) AS DOUBLE) AS t FROM k),
s AS (SELECT *, row_number() OVER w0 AS i,
        CAST(count(*) OVER w AS DOUBLE) AS n, sum(t) OVER w AS st, sum(value) OVER w AS sy,
        sum(t * t) OVER w AS stt, sum(t * value) OVER w AS sty
      FROM t WINDOW w0 AS (PARTITION BY region ORDER BY date),
                    w AS (PARTITION BY region ORDER BY date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
f AS (SELECT *, (n * sty - st * sy) / (n * stt - st * st) AS b FROM s WHERE i > 10),
e AS (SELECT region, (sy - b * st) / n + b * t - value AS err, value FROM f)
SELECT region, count(*) AS n, avg(abs(err)) AS mae, avg(abs(err) / abs(value)) AS mape
FROM e GROUP BY 1"""

_CHOSEN = """
chosen AS (SELECT region, kind, min(series_id) AS series_id FROM series_catalog GROUP BY 1, 2),
k AS (SELECT c.region, c.kind, k.date, k.value FROM knots k JOIN chosen c ON k.series_id = c.series_id)"""
REGION_DAILY_PANEL_SQL = f"""
WITH {CURRENT_SQL}, {_CHOSEN},
seg AS (SELECT *, lead(date) OVER w AS d1, lead(value) OVER w AS v1
        FROM k WINDOW w AS (PARTITION BY region, kind ORDER BY date)),
days AS (SELECT *, CAST(unnest(generate_series(date, coalesce(d1 - 1, date), INTERVAL 1 DAY)) AS DATE) AS d FROM seg),
v AS (SELECT region, kind, d, CASE WHEN d = date THEN value ELSE value + (v1 - value) * (d - date) / (d1 - date) END AS v
      FROM days)
SELECT region, d, {", ".join(f"max(v) FILTER (WHERE kind = '{kind}')" for kind in ind.PANEL_KINDS)}
FROM v GROUP BY 1, 2"""
RECESSION_PERIODS_SQL = f"""
WITH {CURRENT_SQL}, {_CHOSEN},
g AS (SELECT region, date, value FROM k WHERE kind = 'gdp' AND day(date) = 1 AND month(date) IN (1, 4, 7, 10)),
f AS (SELECT g.region, g.date, g.value, b.value AS before FROM g JOIN g b
      ON g.region = b.region AND b.date + INTERVAL 3 MONTH = g.date AND g.value < b.value),
first AS (SELECT * FROM f ANTI JOIN f p ON f.region = p.region AND p.date + INTERVAL 3 MONTH = f.date),
last AS (SELECT * FROM f ANTI JOIN f n ON f.region = n.region AND n.date - INTERVAL 3 MONTH = f.date),
r AS (SELECT a.region, a.date AS d0, min(b.date) AS d1, any_value(a.before) AS before, arg_min(b.value, b.date) AS final
      FROM first a JOIN last b ON a.region = b.region AND b.date >= a.date GROUP BY 1, 2)
SELECT region, d0, d1, CAST(date_diff('month', d0, d1) / 3 + 1 AS INTEGER), final / before - 1,
  (SELECT min(value) FROM k WHERE kind = 'equity_index' AND k.region = r.region AND date >= d0 AND date < d1 + INTERVAL 3 MONTH)
  / (SELECT arg_max(value, date) FROM k WHERE kind = 'equity_index' AND k.region = r.region AND date < d0) - 1
FROM r WHERE d1 > d0"""


#: Indicators that are defined by a formula over the catalog's kinds of series.
FORMULAS = {
    "real_yield": "bond_yield - pc1(price_index)",
    "misery": "unemployment + pc1(price_index)",
    "policy_gap": "policy_rate - (1 + 1.5 * pc1(price_index))",
    "market_lead": "pc1(equity_index) - pc1(gdp)",
}
_PIVOT = ", ".join(f"max(v) FILTER (WHERE kind = '{kind}') AS {kind}" for kind in ind.PANEL_KINDS)
FORMULA_SERIES_SQL = f"""
WITH {CURRENT_SQL}, {_CHOSEN},
p AS (SELECT unit, region, period, {_PIVOT} FROM (
        SELECT unit, region, kind, CAST(date_trunc(unit, date) AS DATE) AS period, avg(value) AS v
        FROM k, (VALUES ('month'), ('quarter')) u(unit) GROUP BY ALL) GROUP BY ALL),
c AS (SELECT p.*, 100 * (p.price_index / b.price_index - 1) AS inflation,
             100 * (p.equity_index / b.equity_index - 1) - 100 * (p.gdp / b.gdp - 1) AS lead
      FROM p LEFT JOIN p b ON p.unit = b.unit AND p.region = b.region AND p.period = b.period + INTERVAL 12 MONTH),
f AS (SELECT 'real_yield' AS name, region, period, bond_yield - inflation AS value FROM c WHERE unit = 'month'
      UNION ALL SELECT 'misery', region, period, unemployment + inflation FROM c WHERE unit = 'month'
      UNION ALL SELECT 'policy_gap', region, period, policy_rate - (1 + 1.5 * inflation) FROM c WHERE unit = 'month'
      UNION ALL SELECT 'market_lead', region, period, lead FROM c WHERE unit = 'quarter')
SELECT * FROM f WHERE value IS NOT NULL"""
INDICATOR_VINTAGES_SQL = """
WITH chosen AS (SELECT region, kind, min(series_id) AS series_id FROM series_catalog GROUP BY 1, 2),
v AS (SELECT c.region, c.kind, o.date, o.vintage_date AS a, o.value FROM observations o JOIN chosen c ON o.series_id = c.series_id
      WHERE o.date IS NOT NULL AND o.vintage_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY o.series_id, o.date, o.vintage_date
                                 ORDER BY o.loaded_at DESC NULLS LAST, o.value DESC NULLS LAST) = 1),
i AS (SELECT *, coalesce(lead(a) OVER (PARTITION BY region, kind, date ORDER BY a) - 1, DATE '9999-01-01') AS b FROM v),
s AS (SELECT * FROM i WHERE value IS NOT NULL AND NOT isnan(value) AND value <> 0),
o AS (SELECT m.region, m.date, greatest(m.a, g.a) AS a, least(m.b, g.b) AS b, m.value AS mv, g.value AS gv
      FROM s m JOIN s g ON m.region = g.region AND g.date = CAST(date_trunc('quarter', m.date) AS DATE) AND m.a <= g.b AND g.a <= m.b
      WHERE m.kind = 'equity_index' AND g.kind = 'gdp'),
n AS (SELECT *, coalesce(lag({'b': b + 1, 'm': mv, 'g': gv}) OVER w <> {'b': a, 'm': mv, 'g': gv}, true) AS new
      FROM o WINDOW w AS (PARTITION BY region, date ORDER BY a)),
r AS (SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY region, date ORDER BY a) AS run FROM n)
SELECT region, date, min(a), nullif(max(b), DATE '9999-01-01'), mv, gv, mv / gv FROM r GROUP BY region, date, run, mv, gv"""
MARKET_VALUATION_SQL = f"""
WITH {CURRENT_SQL}, {_CHOSEN},
g AS (SELECT c.region, o.vintage_date, (o.date, o.vintage_date, o.loaded_at, o.value) AS best, o.value
      FROM observations o JOIN chosen c ON o.series_id = c.series_id
      WHERE c.kind = 'gdp' AND o.date IS NOT NULL AND o.value IS NOT NULL AND NOT isnan(o.value) AND o.value <> 0),
r AS (SELECT k.region, k.date, any_value(k.value) / arg_max(g.value, g.best) AS ratio
      FROM k JOIN g ON k.region = g.region AND g.vintage_date <= k.date WHERE k.kind = 'equity_index' GROUP BY 1, 2),
n AS (SELECT a.region, a.date, a.ratio, count(b.date) AS n, count(*) FILTER (WHERE b.ratio < a.ratio) AS below
      FROM r a LEFT JOIN r b ON a.region = b.region AND b.date < a.date GROUP BY 1, 2, 3)
SELECT region, date, ratio, n, below, 100.0 * below / nullif(n, 0) FROM n"""


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_catalog")


def _paired_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(catalog, paired history, paired knots), each materialized once.

    Every indicator reads the catalog pairs and the market and GDP knots in
    several branches; the catalog has one row per series and the paired
    inputs hold only two series per region, so checkpointing them keeps the
    branches from re-reading and re-aggregating all of history.
    """
    shared_dir(spark)
    catalog = _catalog(spark, data_dir).checkpoint()
    history = ind.paired_history(_history(spark, data_dir), catalog).checkpoint()
    return catalog, history, knots(history).checkpoint()


def indicator_table(history: DataFrame, catalog: DataFrame, location: str,
                    method: str = "linear") -> DataFrame:
    """Write the daily market-to-GDP indicator, partitioned by region with one file each."""
    ratio = ind.daily_ratio(knots(ind.paired_history(history, catalog)), catalog, method)
    write_parquet(ratio.repartition("region"), location, partition_by=("region",), sort_within=("date",))
    return history.sparkSession.read.schema(ratio.schema).parquet(location).select(
        "region", "date", "market_value", "gdp_value", "ratio")


def market_to_gdp_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily market index over linearly interpolated GDP per region, written as a table."""
    catalog, history, _ = _paired_inputs(spark, data_dir)
    return indicator_table(history, catalog, run_folder(spark, "market_to_gdp"))


def market_to_gdp_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily market index over spline-interpolated GDP per region."""
    catalog, _, paired_knots = _paired_inputs(spark, data_dir)
    return ind.daily_ratio(paired_knots, catalog, "spline")


def market_to_gdp_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-average market index over each quarter's GDP per region."""
    catalog, _, paired_knots = _paired_inputs(spark, data_dir)
    return ind.quarterly_ratio(paired_knots, catalog)


def market_to_gdp_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market index over the GDP figure published by each day, per region."""
    catalog, history, paired_knots = _paired_inputs(spark, data_dir)
    return ind.point_in_time_ratio(paired_knots, history, catalog)


def _kinds_history(spark: SparkSession, data_dir: str, kinds: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    catalog = _catalog(spark, data_dir)
    ids = catalog.where(F.col("kind").isin(*kinds)).select("series_id")
    return _history(spark, data_dir).join(ids, "series_id", "left_semi"), catalog


def gdp_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-on-quarter (also annualized) and year-on-year growth of every GDP series."""
    history, catalog = _kinds_history(spark, data_dir, (ind.GDP_KIND,))
    return ind.gdp_growth(knots(history), catalog)


def yield_policy_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ten-year yield minus policy rate per region."""
    history, catalog = _kinds_history(spark, data_dir, ("bond_yield", "policy_rate"))
    return ind.yield_policy_spread(knots(history), catalog)


def _ratio_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily indicator as one observation series per region."""
    catalog, _, paired_knots = _paired_inputs(spark, data_dir)
    ratio = ind.daily_ratio(paired_knots, catalog)
    return ratio.where(F.col("ratio").isNotNull() & ~F.isnan("ratio")).select(
        F.col("region").alias("series_id"), "date", F.col("ratio").alias("value"))


def indicator_forecast(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Least-squares trend forecast of each region's daily market-to-GDP ratio."""
    return fc.forecast_trend(_ratio_series(spark, data_dir), horizon).withColumnRenamed("series_id", "region")


def indicator_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-origin errors of the indicator's trend forecast per region."""
    return fc.backtest_trend(_ratio_series(spark, data_dir)).withColumnRenamed("series_id", "region")


def region_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every indicator of a region for every calendar day, written as a table in order of region and date."""
    panel = ind.daily_panel(_history(spark, data_dir), _catalog(spark, data_dir))
    folder = run_folder(spark, "region_panel")
    write_parquet(panel.repartitionByRange("region", "date"), folder, sort_within=("region", "date"))
    return spark.read.schema(panel.schema).parquet(folder)


def recession_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's recessions, with how far GDP and the market fell."""
    return ind.recessions(_history(spark, data_dir), _catalog(spark, data_dir))


def formula_series(spark: SparkSession, data_dir: str, formulas: dict[str, str] = FORMULAS) -> DataFrame:
    """Indicators defined by formulas over kinds of series, by region and month or quarter."""
    return formula_values(_history(spark, data_dir), _catalog(spark, data_dir), formulas)


def gdp_daily_quarter_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every GDP series as daily values whose mean over each quarter is the published figure."""
    history, _ = _kinds_history(spark, data_dir, (ind.GDP_KIND,))
    return daily_with_quarter_means(knots(history))


def indicator_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market-to-GDP ratio as it stood on any past day, written as a table of valid-time ranges."""
    versions = ind.ratio_vintages(_history(spark, data_dir), _catalog(spark, data_dir))
    folder = run_folder(spark, "ratio_vintages")
    write_parquet(versions, folder, sort_within=("region", "date", "known_from"))
    return spark.read.schema(versions.schema).parquet(folder)


def market_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day how dear the market was compared with all that was known before, written as a table."""
    catalog, history, paired_knots = _paired_inputs(spark, data_dir)
    ranked = ind.valuation(paired_knots, history, catalog)
    folder = run_folder(spark, "market_valuation")
    write_parquet(ranked, folder, sort_within=("region", "date"))
    return spark.read.schema(ranked.schema).parquet(folder)

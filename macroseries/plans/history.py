"""Jobs that read, inspect and repair the history table.

Each public job takes a session and the folder holding the tables and
returns a DataFrame.  The ``*_SQL`` constants state the same results in
DuckDB SQL over tables registered under their names; the tests compare
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.operators import history as hist
from macroseries.operators.clean import fill_zero, project
from macroseries.operators.current import current_values, knots
from macroseries.operators.ordering import top_rows, with_position
from macroseries.operators.vintages import vintage_as_of
from macroseries.plans.tables import create_table, replace_location, write_parquet
from macroseries.session import run_folder
from macroseries.sources.tables import SCHEMAS, read_table

# Current value per (series_id, date): the latest vintage (NULL oldest), then
# latest load, then largest value (NULL lowest, NaN highest).
CURRENT_SQL = """
current AS (
  SELECT series_id, date, value, vintage_date, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, date
      ORDER BY vintage_date DESC NULLS LAST, loaded_at DESC NULLS LAST,
               value DESC NULLS LAST) AS rn
    FROM observations WHERE date IS NOT NULL) WHERE rn = 1),
knots AS (
  SELECT series_id, date, value FROM current
  WHERE value IS NOT NULL AND NOT isnan(value) AND value <> 0)
"""

HISTORY_SCAN_SQL = "SELECT series_id, date, value, vintage_date, loaded_at FROM observations"
COLUMN_PROJECT_SQL = "SELECT series_id, date, value FROM observations"
ZERO_FILL_SQL = """
SELECT series_id, date,
       CASE WHEN value IS NULL OR isnan(value) THEN 0.0 ELSE value END AS value,
       vintage_date, loaded_at FROM observations"""
_HISTORY_ORDER = ("date ASC NULLS FIRST, series_id, value ASC NULLS FIRST, "
                  "vintage_date ASC NULLS FIRST, loaded_at")
HISTORY_SORT_SQL = f"""
SELECT row_number() OVER (ORDER BY {_HISTORY_ORDER}) AS pos,
       series_id, date, value, vintage_date, loaded_at FROM observations"""
HISTORY_PREVIEW_SQL = HISTORY_SORT_SQL + " ORDER BY pos LIMIT 20"
LOOKBACK_WINDOW_SQL = """
SELECT o.series_id, o.date, o.value, o.vintage_date, o.loaded_at
FROM observations o LEFT JOIN series_catalog c ON o.series_id = c.series_id
WHERE o.date BETWEEN DATE '2024-12-31' - CAST(coalesce(c.lookback_days, 21900) AS INTEGER)
                 AND DATE '2024-12-31'"""
DUPLICATE_AUDIT_SQL = """
WITH d5 AS (SELECT DISTINCT series_id, date, value, vintage_date, loaded_at FROM observations),
     d4 AS (SELECT DISTINCT series_id, date, value, vintage_date FROM observations),
     a AS (SELECT series_id, count(*) AS n FROM observations GROUP BY 1),
     b AS (SELECT series_id, count(*) AS n FROM d5 GROUP BY 1),
     c AS (SELECT series_id, count(*) AS n FROM d4 GROUP BY 1)
SELECT a.series_id, a.n AS n_rows, a.n - b.n AS n_exact_copies, b.n - c.n AS n_reappended
FROM a JOIN b USING (series_id) JOIN c USING (series_id)"""
DEDUPE_REPAIR_SQL = """
SELECT series_id, date, value, vintage_date, min(loaded_at) AS loaded_at
FROM observations WHERE date IS NOT NULL GROUP BY series_id, date, value, vintage_date"""
COMPACT_BY_YEAR_SQL = """
SELECT DISTINCT series_id, date, value, vintage_date, loaded_at, CAST(year(date) AS INTEGER) AS year
FROM observations WHERE date IS NOT NULL"""
LATEST_VALUE_SQL = f"""
WITH {CURRENT_SQL}
SELECT series_id, date, value FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date DESC) AS rn FROM knots)
WHERE rn = 1"""
VINTAGE_AS_OF_SQL = """
SELECT series_id, date, vintage_date, value FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, date
    ORDER BY vintage_date DESC, loaded_at DESC, value DESC NULLS LAST) AS rn
  FROM observations
  WHERE date IS NOT NULL AND vintage_date IS NOT NULL AND vintage_date <= DATE '2023-06-30')
WHERE rn = 1"""


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def history_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole history table as stored."""
    return _history(spark, data_dir)


def column_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """History reduced to series_id, date and value; every row kept."""
    return project(_history(spark, data_dir))


def zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """History with NULL and NaN values stored as 0.0, as every insert does."""
    return fill_zero(_history(spark, data_dir))


def history_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """All history rows in date order with their 1-based position."""
    return with_position(_history(spark, data_dir), hist.history_order())


def history_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` history rows in date order, for inspection."""
    return top_rows(_history(spark, data_dir), hist.history_order(), n)


def lookback_window(spark: SparkSession, data_dir: str, as_of: str = "2024-12-31",
                    default_days: int = 21900) -> DataFrame:
    """History inside each series' feed look-back window ending on ``as_of``."""
    catalog = read_table(spark, data_dir, "series_catalog").select("series_id", "lookback_days")
    joined = _history(spark, data_dir).join(catalog, "series_id", "left")
    days = F.coalesce(F.col("lookback_days"), F.lit(default_days))
    return hist.lookback_filter(joined, as_of, days).select(*hist.HISTORY_COLUMNS)


def history_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: rows, exact copies and re-appended copies in history."""
    return hist.duplicate_audit(_history(spark, data_dir))


def repair_history(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Rewrite a history table without copies and switch the table to it.

    The repaired rows are written to ``location`` first; the table is
    pointed there only once the write has succeeded, so a failed run leaves
    the old table intact.
    """
    repaired = hist.dedupe_history(spark.table(table))
    write_parquet(repaired, location)
    replace_location(spark, table, location)
    return spark.table(table)


def history_dedupe_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """History without copies: one row per series, date, value and vintage."""
    folder = run_folder(spark, "history_repair")
    name = "history_" + folder.rsplit("-", 1)[-1]
    create_table(spark, name, SCHEMAS["observations"], f"{folder}/v1")
    _history(spark, data_dir).write.insertInto(name)
    return repair_history(spark, name, f"{folder}/v2")


#: Each year of compacted history is written by at most so many tasks, one file each.
FILES_PER_YEAR = 16


def compact_by_year(history: DataFrame, location: str) -> DataFrame:
    """Write distinct dated history partitioned by year, files sorted by series and date."""
    rows = hist.distinct_with_year(history)
    part = F.pmod(F.xxhash64("series_id"), F.lit(FILES_PER_YEAR))
    write_parquet(rows.repartition("year", part), location,
                  partition_by=("year",), sort_within=("series_id", "date"))
    spark = history.sparkSession
    return spark.read.schema(rows.schema).parquet(location).select(*hist.HISTORY_COLUMNS, F.col("year").cast("int"))


def history_compact_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rewritten into a year-partitioned layout without exact copies."""
    return compact_by_year(_history(spark, data_dir), run_folder(spark, "history_by_year"))


def latest_value_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent usable value of each series and its date."""
    k = knots(_history(spark, data_dir))
    latest = k.groupBy("series_id").agg(F.max_by(F.struct("date", "value"), "date").alias("l"))
    return latest.select("series_id", F.col("l.date").alias("date"), F.col("l.value").alias("value"))


def vintage_as_of_query(spark: SparkSession, data_dir: str, as_of: str = "2023-06-30") -> DataFrame:
    """Every series as it was known on ``as_of``."""
    return vintage_as_of(_history(spark, data_dir), as_of)


def current_value_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current value of every series and date (helper view)."""
    return current_values(_history(spark, data_dir))

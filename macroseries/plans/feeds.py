"""Jobs over the request log and the raw rows of landed feed files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.operators import feeds as fd
from macroseries.operators.clean import cast_lenient, dedupe, provider_rename, split_quarantine
from macroseries.operators.current import knots
from macroseries.plans.load import load_cycle
from macroseries.plans.tables import write_parquet
from macroseries.session import run_folder
from macroseries.sources import feeds as src
from macroseries.sources.tables import read_table

# Strict parsing in DuckDB: a real yyyy-MM-dd date, a plain decimal.
SQL_DATE = ("CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
            "THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END")
SQL_READABLE = r"coalesce(regexp_full_match(value, '\s*-?[0-9]+(\.[0-9]+)?\s*'), false)"
SQL_VALUE = (f"CASE WHEN {SQL_READABLE} "
             r"THEN CAST(regexp_extract(value, '-?[0-9]+(\.[0-9]+)?') AS DOUBLE) END")
SQL_STATUS = """CASE WHEN f.http_status IS NULL THEN 'timeout'
     WHEN f.http_status <> 200 THEN 'http_error'
     WHEN f.file_name IS NULL THEN 'missing'
     WHEN f.first_line IS NULL OR c.series_id IS NULL
          OR f.first_line <> c.date_header || ',' || c.value_header THEN 'bad_header'
     ELSE 'ok' END"""

RAW_SCAN_SQL = "SELECT series_id, file_name, line_no, date, value FROM raw_observations"
LENIENT_CAST_SQL = f"""
SELECT fetch_id, line_no, series_id, {SQL_DATE} AS date, {SQL_VALUE} AS value FROM raw_observations"""
DATE_VALUE_DEDUPE_SQL = f"""
SELECT DISTINCT series_id, {SQL_DATE} AS date, {SQL_VALUE} AS value FROM raw_observations"""
PROVIDER_RENAME_SQL = """
SELECT r.series_id, r.date, r.value FROM raw_observations r
LEFT JOIN series_catalog c ON r.series_id = c.series_id
WHERE NOT coalesce(r.date = c.date_header AND r.value = c.value_header, false)"""
FEED_CHECK_SQL = f"""
SELECT f.fetch_id, f.series_id, f.run_date, {SQL_STATUS} AS status
FROM fetch_log f LEFT JOIN series_catalog c ON f.series_id = c.series_id"""
FETCH_STATUS_SUMMARY_SQL = f"""
SELECT run_date, status, count(*) AS n FROM ({FEED_CHECK_SQL}) GROUP BY 1, 2"""
RUN_OUTCOME_SQL = f"""
WITH s AS (SELECT f.*, {SQL_STATUS} AS status
           FROM fetch_log f LEFT JOIN series_catalog c ON f.series_id = c.series_id)
SELECT series_id, run_date, count(*) AS n_requests,
       sum(CASE WHEN status = 'ok' THEN 1 ELSE 0 END) AS n_good,
       sum(CASE WHEN status = 'ok' THEN 1 ELSE 0 END) > 0 AS succeeded,
       arg_max_null(http_status, (requested_at, fetch_id)) AS last_status
FROM s GROUP BY 1, 2"""
STALE_FEEDS_SQL = f"""
WITH s AS (SELECT f.*, {SQL_STATUS} AS status
           FROM fetch_log f LEFT JOIN series_catalog c ON f.series_id = c.series_id),
     r AS (SELECT max(run_date) AS last_run FROM fetch_log),
     g AS (SELECT series_id, max(run_date) AS last_good_run FROM s WHERE status = 'ok' GROUP BY 1)
SELECT c.series_id, g.last_good_run, CAST(r.last_run - g.last_good_run AS INTEGER) AS days_stale
FROM series_catalog c CROSS JOIN r LEFT JOIN g ON c.series_id = g.series_id
WHERE c.active AND (g.last_good_run IS NULL OR g.last_good_run < r.last_run - 7)"""
LATE_ARRIVALS_SQL = """
SELECT fetch_id, series_id, run_date, requested_at, arrived_at,
       epoch_us(arrived_at - requested_at) / 3600000000.0 AS delay_hours
FROM fetch_log WHERE arrived_at > requested_at + INTERVAL 24 HOUR"""
HEADER_CHECK_SQL = """
WITH s AS (
  SELECT fetch_id, series_id,
    CASE WHEN strpos(first_line, ',') > 0 THEN substr(first_line, 1, strpos(first_line, ',') - 1)
         ELSE first_line END AS date_header_seen,
    CASE WHEN strpos(first_line, ',') > 0 THEN substr(first_line, strpos(first_line, ',') + 1) END
      AS value_header_seen
  FROM fetch_log WHERE starts_with(content_type, 'text/csv') AND first_line IS NOT NULL)
SELECT s.fetch_id, s.series_id, s.date_header_seen, s.value_header_seen,
       coalesce(s.date_header_seen = c.date_header AND s.value_header_seen = c.value_header, false)
         AS matches
FROM s LEFT JOIN series_catalog c ON s.series_id = c.series_id"""
MISSING_CENSUS_SQL = f"""
WITH r AS (SELECT r.*, coalesce(r.value = c.missing_token, false) AS tok
           FROM raw_observations r LEFT JOIN series_catalog c ON r.series_id = c.series_id)
SELECT series_id, count(*) AS n_rows,
  sum(CASE WHEN {SQL_DATE} IS NULL THEN 1 ELSE 0 END) AS n_bad_date,
  sum(CASE WHEN tok THEN 1 ELSE 0 END) AS n_token,
  sum(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_null,
  sum(CASE WHEN value IS NOT NULL AND NOT tok AND NOT {SQL_READABLE} THEN 1 ELSE 0 END) AS n_unreadable,
  sum(CASE WHEN {SQL_READABLE} AND {SQL_VALUE} = 0 THEN 1 ELSE 0 END) AS n_zero
FROM r GROUP BY series_id"""
QUARANTINE_SQL = f"""
SELECT fetch_id, series_id, line_no, date, value, reason FROM (
  SELECT r.*, CASE WHEN {SQL_DATE} IS NULL THEN 'bad_date'
    WHEN r.value IS NOT NULL AND NOT coalesce(r.value = c.missing_token, false)
         AND NOT {SQL_READABLE} THEN 'bad_value' END AS reason
  FROM raw_observations r LEFT JOIN series_catalog c ON r.series_id = c.series_id)
WHERE reason IS NOT NULL"""
FREQUENCY_CONFORMANCE_SQL = f"""
WITH t AS (SELECT r.fetch_id, r.line_no, r.series_id, {SQL_DATE} AS date, c.frequency
           FROM raw_observations r JOIN series_catalog c ON r.series_id = c.series_id)
SELECT * FROM t WHERE date IS NOT NULL AND (
  (frequency = 'Daily, Close' AND isodow(date) >= 6)
  OR (frequency = 'Monthly' AND day(date) <> 1)
  OR (frequency = 'Quarterly' AND (day(date) <> 1 OR month(date) NOT IN (1, 4, 7, 10))))"""
HEAVY_SERIES_SQL = """
WITH c AS (SELECT series_id, count(*) AS approx_rows FROM raw_observations GROUP BY 1)
SELECT series_id, approx_rows FROM c WHERE approx_rows >= 0.05 * (SELECT sum(approx_rows) FROM c)"""
SNAPSHOT_LAND_SQL = """
WITH l AS (SELECT series_id, arg_max(fetch_id, (arrived_at, fetch_id)) AS fetch_id
           FROM raw_observations GROUP BY 1)
SELECT r.series_id, r.fetch_id, r.file_name, r.line_no, r.date, r.value
FROM raw_observations r JOIN l ON r.series_id = l.series_id AND r.fetch_id = l.fetch_id"""
SNAPSHOT_CHANGES_SQL = f"""
WITH files AS (
  SELECT series_id, fetch_id, lag(fetch_id) OVER (PARTITION BY series_id ORDER BY arrived_at, fetch_id)
         AS prev_fetch_id
  FROM (SELECT series_id, fetch_id, max(arrived_at) AS arrived_at FROM raw_observations GROUP BY 1, 2)),
typed AS (SELECT series_id, fetch_id, line_no, {SQL_DATE} AS date, {SQL_VALUE} AS value
          FROM raw_observations),
fd AS (SELECT series_id, fetch_id, date, value FROM (
         SELECT *, row_number() OVER (PARTITION BY series_id, fetch_id, date
                                      ORDER BY line_no DESC, value DESC NULLS LAST) AS rn
         FROM typed WHERE date IS NOT NULL) WHERE rn = 1),
cur AS (SELECT f.series_id, f.fetch_id, d.date, d.value
        FROM files f JOIN fd d ON d.series_id = f.series_id AND d.fetch_id = f.fetch_id),
prev AS (SELECT f.series_id, f.fetch_id, d.date, d.value
         FROM files f JOIN fd d ON d.series_id = f.series_id AND d.fetch_id = f.prev_fetch_id),
cmp AS (
  SELECT coalesce(c.series_id, p.series_id) AS series_id, coalesce(c.fetch_id, p.fetch_id) AS fetch_id,
    count(*) FILTER (WHERE p.date IS NULL) AS n_added,
    count(*) FILTER (WHERE c.date IS NULL) AS n_removed,
    count(*) FILTER (WHERE c.date IS NOT NULL AND p.date IS NOT NULL
                     AND c.value IS DISTINCT FROM p.value) AS n_changed,
    count(*) FILTER (WHERE c.date IS NOT NULL AND p.date IS NOT NULL
                     AND c.value IS NOT DISTINCT FROM p.value) AS n_same
  FROM cur c FULL JOIN prev p ON c.series_id = p.series_id AND c.fetch_id = p.fetch_id
                             AND c.date = p.date
  GROUP BY 1, 2)
SELECT f.fetch_id, f.series_id, f.prev_fetch_id, coalesce(n_added, 0) AS n_added,
       coalesce(n_removed, 0) AS n_removed, coalesce(n_changed, 0) AS n_changed,
       coalesce(n_same, 0) AS n_same
FROM files f LEFT JOIN cmp ON f.series_id = cmp.series_id AND f.fetch_id = cmp.fetch_id"""


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_observations")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_catalog")


def _fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_log")


def raw_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed rows exactly as stored, every field text."""
    return _raw(spark, data_dir).select("series_id", "file_name", "line_no", "date", "value")


def lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows typed; text that cannot be read becomes NULL."""
    return cast_lenient(_raw(spark, data_dir))


def date_value_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed (series, date, value) of the raw snapshot."""
    return dedupe(cast_lenient(_raw(spark, data_dir)))


def provider_rename_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows under our column names, header lines repeated in files removed."""
    return provider_rename(_raw(spark, data_dir), _catalog(spark, data_dir))


def feed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status of every feed request."""
    labelled = fd.label_requests(_fetch_log(spark, data_dir), _catalog(spark, data_dir))
    return labelled.select("fetch_id", "series_id", "run_date", "status")


def fetch_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per run date and status."""
    return fd.status_summary(fd.label_requests(_fetch_log(spark, data_dir), _catalog(spark, data_dir)))


def run_outcome_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each series' run finally got a good file, and how many tries it took."""
    return fd.run_outcomes(fd.label_requests(_fetch_log(spark, data_dir), _catalog(spark, data_dir)))


def stale_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active series without a good file in the last week of the log."""
    catalog = _catalog(spark, data_dir)
    return fd.stale_feeds(fd.label_requests(_fetch_log(spark, data_dir), catalog), catalog)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that landed more than a day after their request."""
    return fd.late_arrivals(_fetch_log(spark, data_dir))


def header_mapping_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header names of each landed CSV against the catalog."""
    return fd.header_check(_fetch_log(spark, data_dir), _catalog(spark, data_dir))


def missing_value_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series counts of unusable raw rows by kind."""
    return fd.missing_census(_raw(spark, data_dir), _catalog(spark, data_dir))


def frequency_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose date does not fit the series' frequency."""
    return fd.nonconforming_dates(_raw(spark, data_dir), _catalog(spark, data_dir))


def quarantine_and_load(raw: DataFrame, catalog: DataFrame, history: str, staging: str, location: str) -> DataFrame:
    """Write bad raw rows to ``location``/quarantine and load the others into
    the history table; return the quarantine table."""
    bad, good = split_quarantine(raw, catalog)
    write_parquet(bad, f"{location}/quarantine")
    load_cycle(raw.sparkSession, good, history, staging, location)
    return raw.sparkSession.read.schema(bad.schema).parquet(f"{location}/quarantine")


def bad_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that cannot be loaded, with the reason."""
    folder = run_folder(spark, "quarantine")
    tag = folder.rsplit("-", 1)[-1]
    return quarantine_and_load(_raw(spark, data_dir), _catalog(spark, data_dir),
                               f"quarantine_history_{tag}", f"quarantine_staging_{tag}", folder)


def land_snapshots(raw: DataFrame, location: str) -> DataFrame:
    """Keep only the latest file of each series under ``location``.

    The store is partitioned by series.  A series is rewritten only when
    its latest file is newer than the landed one; other partitions are left
    untouched (dynamic partition overwrite).
    """
    spark = raw.sparkSession
    latest = fd.latest_files(raw)
    try:
        landed = (spark.read.schema(raw.schema).parquet(location)
                  .groupBy("series_id").agg(F.max(F.struct("arrived_at", "fetch_id")).alias("_old")))
        newer = latest.join(landed, "series_id", "left").where(
            F.col("_old").isNull() | (F.struct("arrived_at", "fetch_id") > F.col("_old")))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        newer = latest
    rows = raw.join(newer.select("series_id", "fetch_id"), ["series_id", "fetch_id"], "left_semi")
    (rows.select("fetch_id", "file_name", "line_no", "date", "value", "arrived_at", "series_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("series_id").parquet(location))
    return spark.read.schema(raw.schema).parquet(location).select(
        "series_id", "fetch_id", "file_name", "line_no", "date", "value")


def snapshot_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest landed file of every series, kept in partitioned storage."""
    return land_snapshots(_raw(spark, data_dir), run_folder(spark, "snapshots"))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file compared with the previous file of its series."""
    return fd.snapshot_changes(_raw(spark, data_dir))


def approx_distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct valid dates per series in the raw feed."""
    return fd.approx_distinct_dates(_raw(spark, data_dir))


def approx_heavy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series holding at least 5% of all raw rows."""
    return fd.heavy_series(_raw(spark, data_dir), 0.05)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of each series' current values."""
    return fd.approx_quantiles(knots(read_table(spark, data_dir, "observations")))


def feed_fetch(spark: SparkSession, data_dir: str, as_of: str = "2024-12-31",
               timeout: float = 5.0) -> DataFrame:
    """Download every active catalog series' CSV for a run on ``as_of``.

    One row per series: the requested address, HTTP status, body or error.
    """
    return src.feed_fetch(src.manifest(_catalog(spark, data_dir), as_of), timeout)

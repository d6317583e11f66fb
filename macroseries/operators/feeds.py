"""Feed health and raw-file inspection.

Inputs are the request log (one row per feed request) and the raw rows of
landed files (one row per CSV body line, all text).  The catalog is one row
per series; joins against it are left to the planner, which broadcasts it
when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macroseries.functions.parse import decimal_value, is_readable_decimal, iso_date, without_missing
from macroseries.functions.status import request_status
from macroseries.operators.current import current_values
from macroseries.operators.ordering import with_position
from macroseries.operators.sequence import previous_row
from macroseries.session import shared_dir

# Bounds the list of bucket numbers that is broadcast to find the latest files.
FILE_BUCKETS = 1 << 18


def _with_headers(fetch_log: DataFrame, catalog: DataFrame) -> DataFrame:
    headers = catalog.select("series_id", "date_header", "value_header")
    return fetch_log.join(headers, "series_id", "left")


def label_requests(fetch_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every request with its status: ok, missing, bad_header, http_error, timeout."""
    return _with_headers(fetch_log, catalog).withColumn("status", request_status())


def status_summary(labelled: DataFrame) -> DataFrame:
    """Requests per run date and status."""
    return labelled.groupBy("run_date", "status").agg(F.count(F.lit(1)).alias("n"))


def run_outcomes(labelled: DataFrame) -> DataFrame:
    """Per series and run date: requests, good requests, success, last HTTP status."""
    last = F.max_by("http_status", F.struct("requested_at", "fetch_id"))
    good = (F.col("status") == "ok").cast("bigint")
    return (labelled.groupBy("series_id", "run_date")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.sum(good).alias("n_good"),
                 last.alias("last_status"))
            .select("series_id", "run_date", "n_requests", "n_good",
                    (F.col("n_good") > 0).alias("succeeded"), "last_status"))


def stale_feeds(labelled: DataFrame, catalog: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Active series whose last good request is older than ``max_age_days``
    at the last run date of the log, or that never had one."""
    last_run = labelled.agg(F.max("run_date")).scalar()
    last_good = (labelled.where(F.col("status") == "ok")
                 .groupBy("series_id").agg(F.max("run_date").alias("last_good_run")))
    active = catalog.where(F.col("active")).select("series_id")
    joined = active.join(last_good, "series_id", "left")
    stale = F.col("last_good_run").isNull() | (
        F.col("last_good_run") < F.date_sub(last_run, max_age_days))
    return joined.where(stale).select(
        "series_id", "last_good_run",
        F.datediff(last_run, "last_good_run").cast("int").alias("days_stale"))


def late_arrivals(fetch_log: DataFrame, max_delay_hours: int = 24) -> DataFrame:
    """Files that landed more than ``max_delay_hours`` after the request."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("requested_at"), F.col("arrived_at"))
    return (fetch_log.where(F.col("arrived_at").isNotNull())
            .withColumn("_delay_us", delay_us)
            .where(F.col("_delay_us") > F.lit(max_delay_hours * 3_600_000_000))
            .select("fetch_id", "series_id", "run_date", "requested_at", "arrived_at",
                    (F.col("_delay_us") / F.lit(3_600_000_000.0)).alias("delay_hours")))


def header_check(fetch_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Header names seen in each landed CSV against the catalog's names."""
    csv = fetch_log.where(F.col("content_type").startswith("text/csv") & F.col("first_line").isNotNull())
    comma = F.instr("first_line", ",")
    seen = csv.select(
        "fetch_id", "series_id",
        F.when(comma > 0, F.expr("substring(first_line, 1, instr(first_line, ',') - 1)"))
        .otherwise(F.col("first_line")).alias("date_header_seen"),
        F.when(comma > 0, F.expr("substring(first_line, instr(first_line, ',') + 1)"))
        .alias("value_header_seen"))
    joined = seen.join(catalog.select("series_id", "date_header", "value_header"), "series_id", "left")
    matches = F.coalesce((F.col("date_header_seen") == F.col("date_header"))
                         & (F.col("value_header_seen") == F.col("value_header")), F.lit(False))
    return joined.select("fetch_id", "series_id", "date_header_seen", "value_header_seen",
                         matches.alias("matches"))


def missing_census(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per series: rows with bad dates, missing tokens, NULLs, unreadable values, zeros."""
    joined = raw.join(catalog.select("series_id", "missing_token"), "series_id", "left")
    value = F.col("value")
    token = F.coalesce(value == F.col("missing_token"), F.lit(False))
    readable = is_readable_decimal(value)

    def count_if(cond):
        return F.sum(cond.cast("bigint"))

    return joined.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(iso_date("date").isNull()).alias("n_bad_date"),
        count_if(token).alias("n_token"),
        count_if(value.isNull()).alias("n_null"),
        count_if(value.isNotNull() & ~token & ~readable).alias("n_unreadable"),
        count_if(readable & (decimal_value(value) == 0)).alias("n_zero"),
    )


def nonconforming_dates(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid raw dates that cannot belong to the series' frequency."""
    typed = raw.select("fetch_id", "line_no", "series_id", iso_date("date").alias("date"))
    joined = typed.where(F.col("date").isNotNull()).join(
        catalog.select("series_id", "frequency"), "series_id")
    day = F.dayofmonth("date")
    bad = (
        ((F.col("frequency") == "Daily, Close") & F.dayofweek("date").isin(1, 7))
        | ((F.col("frequency") == "Monthly") & (day != 1))
        | ((F.col("frequency") == "Quarterly") & ((day != 1) | ~F.month("date").isin(1, 4, 7, 10)))
    )
    return joined.where(bad).select("fetch_id", "line_no", "series_id", "date", "frequency")


def latest_files(raw: DataFrame) -> DataFrame:
    """Per series, its latest landed file: greatest arrived_at, then fetch_id."""
    best = raw.groupBy("series_id").agg(F.max(F.struct("arrived_at", "fetch_id")).alias("_f"))
    return best.select("series_id", F.col("_f.fetch_id").alias("fetch_id"),
                       F.col("_f.arrived_at").alias("arrived_at"))


def latest_snapshot_rows(raw: DataFrame) -> DataFrame:
    """Every raw row of each series' latest file.

    Most rows belong to older files and are dropped before the join shuffles
    them: each file falls into one of ``FILE_BUCKETS`` by its hash, and only
    buckets with a latest file are read further.  What is broadcast for this
    is a list of bucket numbers, which stays small for any number of files.
    """
    file = ["series_id", "fetch_id"]
    bucket = F.pmod(F.xxhash64(*file), F.lit(FILE_BUCKETS)).alias("_bucket")
    latest = latest_files(raw).select(*file).where(F.col("series_id").isNotNull() & F.col("fetch_id").isNotNull())
    likely = raw.select("*", bucket).join(F.broadcast(latest.select(bucket).distinct()), "_bucket", "left_semi").drop("_bucket")
    return likely.join(latest, file, "left_semi")


def file_dates(raw: DataFrame) -> DataFrame:
    """Per file and valid date, the value of the row with the greatest line
    number (a repeated line number keeps the larger value, NULL lowest).

    The rows of a file go to one task, so a join by file that follows does
    not shuffle them again.
    """
    typed = raw.select("series_id", "fetch_id", "line_no", iso_date("date").alias("date"),
                       decimal_value("value").alias("value"))
    return (typed.where(F.col("date").isNotNull()).repartition("series_id", "fetch_id")
            .groupBy("series_id", "fetch_id", "date")
            .agg(F.max(F.struct("line_no", "value")).alias("_last"))
            .select("series_id", "fetch_id", "date", F.col("_last.value").alias("value")))


def snapshot_changes(raw: DataFrame) -> DataFrame:
    """Each landed file against the previous file of its series.

    Counts dates added, removed, changed and unchanged (NULL equals NULL).
    Files are ordered by their latest arrival, then by fetch id, and numbered
    in that order.  The rows of a date are put in the order of their files, so
    a value's counterpart in the previous file is the row before it.  Dates
    without one were added; dates of the previous file that found none in this
    one were removed, and their number is a difference of counts.
    """
    shared_dir(raw.sparkSession)
    file, counterpart = ["series_id", "fetch_id"], Window.partitionBy("series_id", "date").orderBy("_file")
    files = raw.groupBy(*file).agg(F.max("arrived_at").alias("_arrived"))
    files = previous_row(files, ["series_id"], "_arrived", ["fetch_id"], ["fetch_id"])
    files = with_position(files, [F.col("series_id"), F.col("_arrived"), F.col("fetch_id")], "_file")
    # Of its file, a row takes only the number along to the rows of its date.
    dates = file_dates(raw).join(files.select(*file, "_file"), file).select("series_id", "date", "_file", "value")
    in_both = F.lag("_file").over(counterpart) == F.col("_file") - 1
    same = F.col("value").eqNullSafe(F.lag("value").over(counterpart))
    counts = dates.select("_file", in_both.alias("_both"), same.alias("_same")).groupBy("_file").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_both").alias("_both"), F.count_if(F.col("_both") & F.col("_same")).alias("n_same"))
    counts = files.join(counts, "_file", "left").fillna(0, ["_n", "_both", "n_same"]).checkpoint()
    before = counts.select("series_id", F.col("fetch_id").alias("prev_fetch_id"), F.col("_n").alias("_before"))
    return counts.join(before, ["series_id", "prev_fetch_id"], "left").select(
        "fetch_id", "series_id", "prev_fetch_id", (F.col("_n") - F.col("_both")).alias("n_added"),
        (F.coalesce("_before", F.lit(0)) - F.col("_both")).alias("n_removed"),
        (F.col("_both") - F.col("n_same")).alias("n_changed"), "n_same")


def approx_distinct_dates(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct valid dates per series (HyperLogLog++, relative
    standard deviation ``rsd``); series without a valid date are absent."""
    d = raw.select("series_id", iso_date("date").alias("date")).where(F.col("date").isNotNull())
    return d.groupBy("series_id").agg(F.approx_count_distinct("date", rsd).cast("bigint").alias("n_dates"))


def heavy_series(raw: DataFrame, share: float = 0.05) -> DataFrame:
    """Series holding at least ``share`` of all raw rows, with their row counts.

    Counting per series is one partial-then-final aggregate whose output has
    one row per series, so the counts are exact at the cost of an
    approximation; the total comes from those counts, not a second scan.
    """
    counts = raw.groupBy("series_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows")).scalar()
    return (counts.where(F.col("approx_rows") >= F.lit(share) * total)
            .select("series_id", F.col("approx_rows").cast("bigint")))


def approx_quantiles(values: DataFrame, probs=(0.01, 0.5, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of each series' values (rank error at most
    n / accuracy); columns p01, p50, p99 for the default probabilities."""
    q = F.percentile_approx("value", list(probs), accuracy)
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    agg = values.groupBy("series_id").agg(q.alias("_q"))
    return agg.select("series_id", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def reconcile(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Differences between each series' latest file and history, over the file's dates.

    ``not_loaded``: only the file has the date.  ``withdrawn``: only history
    has it.  ``revised``: the values differ; a missing value equals a missing
    one.  Rows without a real date don't count, also for which file is the
    latest.  Columns: series_id, date, finding, feed_value, history_value.
    """
    shared_dir(raw.sparkSession)
    rows = raw.select("series_id", "fetch_id", "arrived_at", "line_no", iso_date("date").alias("date"),
                      without_missing(decimal_value("value")).alias("value")).where(F.col("date").isNotNull())
    feed = (latest_snapshot_rows(rows).groupBy("series_id", "date")
            .agg(F.max(F.struct("line_no", "value")).alias("_last"))
            .select("series_id", "date", F.col("_last.value").alias("feed_value"), F.lit(True).alias("_fed")))
    # The dates of one file per series: materialized once, as they are read by two joins.
    feed = feed.checkpoint()
    spans = feed.groupBy("series_id").agg(F.min("date").alias("_from"), F.max("date").alias("_to"))
    covered = history.join(spans, "series_id").where(F.col("date").between(F.col("_from"), F.col("_to")))
    held = current_values(covered).select("series_id", "date", without_missing("value").alias("history_value"),
                                          F.lit(True).alias("_held"))
    finding = (F.when(F.col("_held").isNull(), "not_loaded").when(F.col("_fed").isNull(), "withdrawn")
               .when(~F.col("feed_value").eqNullSafe(F.col("history_value")), "revised"))
    return (feed.join(held, ["series_id", "date"], "full").withColumn("finding", finding)
            .where(F.col("finding").isNotNull()).select("series_id", "date", "finding", "feed_value", "history_value"))

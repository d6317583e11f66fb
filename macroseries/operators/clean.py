"""Projection, renaming, typing and filling of feed rows.

A feed file is headed CSV whose header names differ per provider.  Rows are
kept as text until they are typed here; typing never fails (see
``macroseries.functions.parse``), and a row that cannot be typed is either
dropped, kept with NULL, or set aside with a reason.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroseries.functions.parse import decimal_value, is_readable_decimal, iso_date

OBSERVATION_COLUMNS = ("series_id", "date", "value")


def project(df: DataFrame, cols: Sequence[str] = OBSERVATION_COLUMNS) -> DataFrame:
    """Keep the given columns in the given order."""
    return df.select(*cols)


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Map a provider's column names to ours, e.g. {"DATE": "date"}."""
    return df.withColumnsRenamed(dict(mapping))


def cast_lenient(raw: DataFrame, keep: Sequence[str] = ("fetch_id", "line_no", "series_id")) -> DataFrame:
    """Type raw text: date as DATE, value as DOUBLE, unreadable text as NULL.

    Every input row gives one output row.
    """
    return raw.select(*keep, iso_date("date").alias("date"), decimal_value("value").alias("value"))


def fill_zero(df: DataFrame, cols: Sequence[str] = ("value",)) -> DataFrame:
    """Replace NULL and NaN in the given columns with 0.0; other columns untouched."""
    return df.withColumns({
        c: F.when(F.col(c).isNull() | F.isnan(c), F.lit(0.0)).otherwise(F.col(c)) for c in cols
    })


def clean_rows(raw: DataFrame, fill: float | None = 0.0, extra: Sequence[str] = ()) -> DataFrame:
    """Typed feed rows ready to load.

    Rows whose date is not a real yyyy-MM-dd date are dropped (this drops
    repeated header lines and HTML pages).  The value is parsed leniently;
    with ``fill`` set, a missing value becomes that number, as history
    stores it.  Columns: series_id, date, value, then ``extra``.
    """
    typed = raw.select("series_id", iso_date("date").alias("date"),
                       decimal_value("value").alias("value"), *extra)
    typed = typed.where(F.col("date").isNotNull())
    if fill is not None:
        typed = typed.withColumn("value", F.coalesce(F.col("value"), F.lit(float(fill))))
    return typed


def dedupe(df: DataFrame, cols: Sequence[str] = OBSERVATION_COLUMNS) -> DataFrame:
    """One row per distinct value of ``cols`` (NULL equal to NULL)."""
    return df.select(*cols).dropDuplicates()


def provider_rename(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw rows under our column names, without header lines repeated in files.

    A repeated header line has the series' own date header in the date
    field and its value header in the value field.  Rows of series unknown
    to the catalog are kept.  The catalog side is one row per series and is
    broadcast by the planner when small.
    """
    headers = catalog.select("series_id", "date_header", "value_header")
    joined = raw.join(headers, "series_id", "left")
    is_header = (F.col("date") == F.col("date_header")) & (F.col("value") == F.col("value_header"))
    return joined.where(~F.coalesce(is_header, F.lit(False))).select("series_id", "date", "value")


def quarantine_reason(missing_token: str = "missing_token"):
    """Why a raw row cannot be loaded, or NULL for a loadable row.

    ``bad_date``: the date is not a real yyyy-MM-dd date.  ``bad_value``: the
    value is present, is not the series' missing-value token and is not a
    plain decimal.
    """
    value = F.col("value")
    token_hit = F.coalesce(value == F.col(missing_token), F.lit(False))
    return (
        F.when(iso_date("date").isNull(), F.lit("bad_date"))
        .when(value.isNotNull() & ~token_hit & ~is_readable_decimal(value), F.lit("bad_value"))
    )


def split_quarantine(raw: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bad rows with a reason, loadable rows) of a raw feed.

    Both sides keep the stored texts unchanged.
    """
    tokens = catalog.select("series_id", "missing_token")
    labelled = raw.join(tokens, "series_id", "left").withColumn("reason", quarantine_reason())
    bad = labelled.where(F.col("reason").isNotNull()).select(
        "fetch_id", "series_id", "line_no", "date", "value", "reason")
    good = labelled.where(F.col("reason").isNull()).drop("missing_token", "reason")
    return bad, good

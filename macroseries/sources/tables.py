"""Fixed schemas and readers for the tables the jobs work on.

Tables are read with a declared schema rather than an inferred one, so a
file with a drifting column type fails loudly at the scan and the plan never
depends on sampling.  Only the columns a query selects are read: Parquet
scans prune columns and receive pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _TS = T.StringType(), T.DateType(), T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    # One row per series: what the provider calls it and how its feed looks.
    "series_catalog": T.StructType([
        T.StructField("series_id", _S), T.StructField("title", _S),
        T.StructField("kind", _S), T.StructField("frequency", _S),
        T.StructField("region", _S), T.StructField("units", _S),
        T.StructField("date_header", _S), T.StructField("value_header", _S),
        T.StructField("missing_token", _S), T.StructField("feed_url", _S),
        T.StructField("lookback_days", T.IntegerType()), T.StructField("first_date", _D),
        T.StructField("decimals", T.IntegerType()), T.StructField("active", T.BooleanType()),
    ]),
    # One row per feed request.
    "fetch_log": T.StructType([
        T.StructField("fetch_id", T.LongType()), T.StructField("series_id", _S),
        T.StructField("run_date", _D), T.StructField("requested_at", _TS),
        T.StructField("request_url", _S), T.StructField("window_start", _D),
        T.StructField("window_end", _D), T.StructField("vintage_date", _D),
        T.StructField("http_status", T.IntegerType()), T.StructField("content_type", _S),
        T.StructField("first_line", _S), T.StructField("n_bytes", T.LongType()),
        T.StructField("file_name", _S), T.StructField("arrived_at", _TS),
    ]),
    # One row per body line of a landed CSV file; every field as text.
    "raw_observations": T.StructType([
        T.StructField("fetch_id", T.LongType()), T.StructField("series_id", _S),
        T.StructField("line_no", T.IntegerType()), T.StructField("date", _S),
        T.StructField("value", _S), T.StructField("file_name", _S),
        T.StructField("arrived_at", _TS),
    ]),
    # The typed history table (append-only, no key).
    "observations": T.StructType([
        T.StructField("series_id", _S), T.StructField("date", _D),
        T.StructField("value", T.DoubleType()), T.StructField("vintage_date", _D),
        T.StructField("loaded_at", _TS),
    ]),
    # Base currency and its space-separated list of quote currencies.
    "fx_pairs": T.StructType([T.StructField("base", _S), T.StructField("with_pairs", _S)]),
    # Rate records: one base, many quotes, as published by one provider.
    "fx_rates": T.StructType([
        T.StructField("base", _S),
        T.StructField("rates", T.ArrayType(T.StructType([
            T.StructField("quote", _S), T.StructField("rate", T.DoubleType())]))),
        T.StructField("last_update", _D), T.StructField("provider", _S),
        T.StructField("received_at", _TS),
    ]),
}

HISTORY_SCHEMA = T.StructType([
    T.StructField("series_id", _S), T.StructField("date", _D),
    T.StructField("value", T.DoubleType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Where a table lives inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def table_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored Parquet table as it is (``SELECT *``)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)

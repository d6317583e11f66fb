"""Readers for currency files: a semicolon pair list and JSON-lines rates.

The pair list is headed CSV with ``;`` as separator and a space-separated
list of quote currencies per base.  Rate files are JSON lines whose
``rates`` field is an object from quote code to rate; it is read with a
fixed map schema (inference would turn every quote into a sparse struct
field) and converted to the array-of-entries shape the operators use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAIRS_CSV_SCHEMA = T.StructType([T.StructField("base", T.StringType()),
                                 T.StructField("with_pairs", T.StringType())])
RATES_JSON_SCHEMA = T.StructType([
    T.StructField("base", T.StringType()),
    T.StructField("rates", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("last_update", T.DateType()),
    T.StructField("provider", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])


def pair_list_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``base;with_pairs`` file as (base, with_pairs) text."""
    return spark.read.schema(PAIRS_CSV_SCHEMA).option("header", True).option("sep", ";").csv(path)


def nested_rates_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines rate records into (base, rates array, last_update, provider, received_at)."""
    raw = spark.read.schema(RATES_JSON_SCHEMA).json(path)
    entries = F.transform(F.map_entries("rates"),
                          lambda e: F.struct(e["key"].alias("quote"), e["value"].alias("rate")))
    return raw.select("base", entries.alias("rates"), "last_update", "provider", "received_at")

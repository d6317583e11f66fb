"""Catalog tables the jobs write: create, append, empty, replace.

Tables are Parquet tables in the session catalog with an explicit location
in shared storage.  Appends go by column position (``insertInto``), as a
provider-named frame is loaded into our columns.  Plain Parquet has no
transactions, so the jobs keep history append-only, write a replacement to
a new location before pointing the table at it, and allow one writer per
table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                 partitioned_by: tuple[str, ...] = (), fmt: str = "parquet") -> None:
    """Create a table at ``location`` if the name is not taken.

    ``fmt`` is ``parquet`` (the default) or ``csv`` for comma-delimited
    text tables as older pipelines keep them.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported table format: {fmt}")
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_check_name(name)} ({_ddl(schema)}) "
              f"USING {fmt}{parts} LOCATION '{location}'")


def table_append(df: DataFrame, name: str) -> None:
    """Append rows by column position."""
    df.write.insertInto(_check_name(name), overwrite=False)


def staging_reset(spark: SparkSession, name: str) -> None:
    """Empty a staging table by overwriting it with no rows.

    Dropping an external table would leave its files behind for the next
    create to pick up, so the rows are removed by an empty overwrite.
    """
    schema = spark.table(_check_name(name)).schema
    spark.createDataFrame([], schema).write.insertInto(name, overwrite=True)


def replace_location(spark: SparkSession, name: str, location: str) -> None:
    """Point a table at a completely written new location."""
    spark.sql(f"ALTER TABLE {_check_name(name)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: tuple[str, ...] = (), sort_within: tuple[str, ...] = ()) -> None:
    """Write a frame as Parquet, optionally partitioned and sorted in files."""
    if sort_within:
        df = df.sortWithinPartitions(*partition_by, *sort_within)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)

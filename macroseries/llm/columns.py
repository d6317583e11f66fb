"""Result columns beside whatever columns documents bring along."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def unused_name(documents: DataFrame, name: str) -> str:
    """The name, with underscores before it if the documents have such a column."""
    taken = {c.lower() for c in documents.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_new_column(documents: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column; refuse to replace one."""
    if unused_name(documents, name) != name:
        raise ValueError(f"the documents have a column {name!r} already")
    return documents.withColumn(name, value)

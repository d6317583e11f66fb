"""Connected components of large edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.session import run_folder


def stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared folder and read them back, which cuts the lineage."""
    folder = run_folder(spark, name)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node.

    ``edges`` has long columns ``a`` and ``b``; direction and repeats do not
    matter.  Returns ``node`` and ``root`` for every node that has an edge to
    another one.  Alternates two steps until nothing changes: hang the larger
    neighbours of every node on its smallest one, then the smaller ones too.
    Both steps aggregate before the shuffle, so a node with very many edges is
    never gathered in one place; the number of rounds grows with the logarithm
    of the longest chain.
    """
    edges = edges.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct()
    edges, before = stored(spark, edges, "edges"), None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("root"))
        hung = large.join(lowest, "a")
        small = hung.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b")).unionAll(lowest.select("a", F.col("root").alias("b")))
        edges = stored(spark, small.distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now

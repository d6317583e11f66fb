"""Deal documents into shards of near equal size, copies of a text together.

Longest-processing-time scheduling: units that must stay together are sorted by
size, and each goes to the shard with the least load so far, found with a heap.
A group of equal texts is a unit of its own once it holds more than its share
of a shard; the many smaller groups are tied into bundles first.  So the list
that is scheduled has a fixed greatest length whatever the number of documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.llm.graph import stored

SHARDS = 24
#: Bytes that a document takes in a shard besides its text.
HEADER_BYTES = 8
#: Bundles per shard.  A group larger than this part of a shard is scheduled by itself.
PARTS_PER_SHARD = 256
#: Documents are numbered within pieces of at most this many rows (a power of two).
PIECE_ROWS = 1 << 16


def longest_first(sizes: list[int], shards: int) -> list[int]:
    """The shard of each unit: the largest unit first, each to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    out = [0] * len(sizes)
    for unit in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + sizes[unit], shard))
        out[unit] = shard
    return out


def schedule(spark: SparkSession, documents: DataFrame, shards: int) -> tuple[DataFrame, DataFrame]:
    """The shard of each large group (``text_hash``, ``own``) and of each bundle (``bundle``, ``shared``).

    ``documents`` has ``text_hash`` and ``size``.  At most ``PARTS_PER_SHARD``
    groups per shard can be large, and there are as many bundles.
    """
    parts = shards * PARTS_PER_SHARD
    groups = documents.groupBy("text_hash").agg(F.sum("size").alias("size"))
    total = documents.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    large = F.col("size").cast("decimal(38,0)") * parts > total
    unit = F.when(large, F.col("text_hash")), F.when(~large, F.pmod("text_hash", F.lit(parts)))
    units = groups.groupBy(unit[0].alias("text_hash"), unit[1].alias("bundle")).agg(F.sum("size").alias("size")).collect()
    units.sort(key=lambda u: (u.text_hash is None, u.text_hash, u.bundle))
    dealt = list(zip(units, longest_first([u.size for u in units], shards)))
    own = spark.createDataFrame([(u.text_hash, s) for u, s in dealt if u.text_hash is not None], "text_hash long, own int")
    shared = spark.createDataFrame([(u.bundle, s) for u, s in dealt if u.text_hash is None], "bundle long, shared int")
    return own, shared


def deal_documents(spark: SparkSession, documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give every document a shard and a place in it.

    Takes ``doc_id`` and ``text``; other columns are left out.  Returns for
    every row ``doc_id``, ``size`` (bytes of the text and its header),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (its place in the shard,
    without gaps from 0).  A null text counts as an empty one.  Rows with equal
    texts, repeated rows included, are in one shard.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    columns = F.col("doc_id").cast("long"), (F.octet_length(text) + HEADER_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
    rows = stored(spark, documents.select(*columns, F.monotonically_increasing_id().alias("place")), "sized")

    own, shared = schedule(spark, rows, shards)
    rows = rows.withColumn("bundle", F.pmod("text_hash", F.lit(shards * PARTS_PER_SHARD)))
    rows = rows.join(F.broadcast(own), "text_hash", "left").join(F.broadcast(shared), "bundle", "left")
    rows = rows.select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"), "place", F.floor(F.col("place") / PIECE_ROWS).alias("piece"))

    earlier = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("shard", "piece").count().select("shard", "piece", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("place")) - 1
    return rows.withColumn("inside", inside).join(before, ["shard", "piece"]).select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("inside")).alias("slot"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document, with shards of near equal size in bytes."""
    dealt = deal_documents(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

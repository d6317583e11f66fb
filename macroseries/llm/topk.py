"""Exact top-k search by inner product, reading sorted lists without random access.

Every dimension is a list of the vectors in order of its component.  A query
reads its lists from the end where its weight makes scores large.  What has
been read gives each vector a lower and an upper bound of its score: a
component not read yet lies between the list's far end and the value at which
reading stands.  Vectors whose upper bound is below the k-th lower bound are
out.  Reading stops once few are left, whose scores are then completed.

Queries and vectors are dealt out in blocks, and a task takes one block of
each, so its memory is fixed; only the best k of each pair of blocks go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 64
BEST = 20
VECTOR_BLOCK = 8192
QUERY_BLOCK = 1024
QUERY_STEP = 8
#: Equal steps in which the lists are read; after the last one the bounds are the scores.
STEPS = 20
#: Vectors that tell whether a look at all bounds is worth while.
PROBE = 256
#: Reading stops once this share of the vectors is left: their scores then cost less than reading on.
LEFT = 0.25


def _kth(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest value of every row."""
    k = max(1, min(k, scores.shape[1]))
    return np.sort(scores, axis=1)[:, -k] if scores.dtype == object else np.partition(scores, -k, axis=1)[:, -k]


def best_scores(queries: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query (by its place) the vectors that can be among its k best, with their exact scores.

    All lists are read on by a step at a time.  A few vectors tell how many are
    likely to be left for a query at this step; only then are the bounds of
    all vectors looked at, and these decide.
    """
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else object
    if kind is object:
        queries, vectors = (np.array([[int(x) for x in row] for row in m], dtype=object).reshape(m.shape) for m in (queries, vectors))
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    n = len(vectors)
    lists, few = np.sort(vectors, axis=0), vectors[:: max(1, n // PROBE)]
    weights = np.concatenate([np.maximum(queries, 0), np.minimum(queries, 0)], axis=1)
    enough_left = max(k, n * LEFT)
    open_ = np.arange(len(queries))
    for step in range(1, STEPS + 1):
        at = min(n - 1, n * step // STEPS)
        high, low = lists[n - 1 - at], lists[at]  # where reading from the top and from the bottom stands

        def bounds(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            least = np.concatenate([np.where(some >= high, some, lists[0]), np.where(some <= low, some, lists[-1])], axis=1)
            return least.T, np.concatenate([np.maximum(some, high), np.minimum(some, low)], axis=1).T

        least, most = (weights[open_] @ bound for bound in bounds(few))
        likely = (most >= _kth(least, -(-k * len(few) // n))[:, None]).mean(axis=1) * n <= enough_left
        ready = open_ if step == STEPS or n <= k else open_[likely]
        if not len(ready):
            continue
        lower, upper = bounds(vectors)
        done = []
        for first in range(0, len(ready), QUERY_STEP):
            some = ready[first : first + QUERY_STEP]
            can_be = weights[some] @ upper >= _kth(weights[some] @ lower, k)[:, None]
            for i, can in zip(some, map(np.flatnonzero, can_be)):
                if len(can) <= enough_left or step == STEPS:
                    done.append(i)
                    yield i, can, vectors[can] @ queries[i]
        open_ = np.setdiff1d(open_, done)
        if not len(open_):
            return


def _packed(rows: DataFrame, block: str, width: int) -> DataFrame:
    """One row per block: its ids and its components, padded with 0 to the same width."""

    def pack(own: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((len(own), width))
        for i, v in enumerate(own["embedding"]):
            table[i, : len(v)] = np.floor(SCALE * np.asarray(v, dtype=np.float64))
        small = np.abs(table).max(initial=0) < 2**15
        return pd.DataFrame({block: own[block].iloc[:1], "ids": [own["vec_id"].to_numpy().tobytes()], "table": [table.astype(np.int16 if small else np.float64).tobytes()]})

    return rows.groupBy(block).applyInPandas(pack, f"{block} int, ids binary, table binary")


def top_inner_products(vectors: DataFrame, every: int = 20, k: int = BEST) -> DataFrame:
    """The k best other vectors for every vector whose id is divisible by ``every``.

    Takes ``vec_id`` and ``embedding``.  Components x become floor(64 * x), the
    score is their integer inner product, and ties go to the smaller id.
    Rows with a null id, a null vector or a null or non-finite component take
    no part.  Of rows with the same id the one with the smallest vector
    counts.  Shorter vectors are filled up with 0.  Scores beyond the range of
    a long are set to its ends.
    """
    value = F.col("embedding").cast("array<double>")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), value.alias("embedding")).where("vec_id is not null and embedding is not null").where(usable)
    rows = rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    n, width = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = max(1, width or 0)
    blocks, query_blocks = -(-n // VECTOR_BLOCK) or 1, -(-n // (QUERY_BLOCK * every)) or 1
    deal = lambda into: F.pmod(F.xxhash64("vec_id"), F.lit(into)).cast("int")
    held = _packed(rows.withColumn("part", deal(blocks)), "part", width)
    asked = _packed(rows.where(F.col("vec_id") % every == 0).withColumn("query_part", deal(query_blocks)), "query_part", width)
    held = held.withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    pairs = held.join(asked.withColumnsRenamed({"ids": "query_ids", "table": "query_table"}), "query_part")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = lambda data, ids: np.frombuffer(data, np.int16 if len(data) == 2 * width * len(ids) else np.float64).reshape(len(ids), width)
        for batch in batches:
            for ids, own, query_ids, query_own in zip(*(c.to_pylist() for c in batch.columns)):
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                found = []
                for i, at, score in best_scores(table(query_own, query_ids), table(own, ids), k + 1):
                    query = query_ids[i]
                    other = ids[at] != query
                    at, score = ids[at][other], score[other]
                    order = np.lexsort((at, -score))[:k] if score.dtype != object else np.array(sorted(range(len(at)), key=lambda i: (-score[i], at[i]))[:k], dtype=np.int64)
                    found.append((np.full(len(order), query), at[order], np.array([max(-(2**63), min(2**63 - 1, int(x))) for x in score[order]], dtype=np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "vec_id", "score"])

    found = pairs.select("part", "query_part", "ids", "table", "query_ids", "query_table").repartition(max(1, blocks * query_blocks), "part", "query_part").drop("part", "query_part").mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector against all others."""
    return top_inner_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))

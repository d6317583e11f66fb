"""Remove passages that an earlier document already holds.

Every window of a fixed number of consecutive words gets a Rabin-Karp hash.
Windows are counted over the whole corpus; a document loses each word that
lies in a window which a document with a smaller id holds too, so overlapping
windows merge into maximal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.llm.exchange import SENT_BYTES, seen_in_smaller_id, shared_hashes, unpack
from macroseries.llm.words import PLAIN, windows, words

WINDOW_WORDS = 13


def covered(n: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which of n places lie in one of the intervals [start, start + width)."""
    steps = np.zeros(n + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + width, n), -1)
    return np.cumsum(steps[:n]) > 0


def remove_repeated_passages(documents: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Documents without the words of windows that start in a document of smaller id.

    Takes ``doc_id`` and ``text``; other columns are left out.  Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the remaining words
    joined by one space) for every row.  A null text has no words.  Rows
    without an id keep all their words and remove none from others; rows that
    share an id do not count as each other's repeats.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def hashed(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for found in words(column, PLAIN, SENT_BYTES):
            h, at = windows(found, width)
            yield h, found.text[at]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeated = batch.column(2)
            for found in words(batch.column(1), PLAIN):
                h, at = windows(found, width)
                bounds, rows = found.bounds(), []
                edges = np.searchsorted(at, bounds)
                data = found.data.tobytes()
                for k in range(found.last_text - found.first_text):
                    lo, hi = int(bounds[k]), int(bounds[k + 1])
                    cut = np.zeros(hi - lo, dtype=bool)
                    if (told := repeated[found.first_text + k].as_py()) is not None:
                        own = slice(edges[k], edges[k + 1])
                        cut = covered(hi - lo, at[own][np.isin(h[own], unpack(told))] - lo, width)
                    left = b""
                    if hi > lo:
                        own_words = data[found.start[lo] : found.end[hi - 1]].split()
                        left = b" ".join([w for w, c in zip(own_words, cut.tolist()) if not c] if cut.any() else own_words)
                    rows.append((hi - lo, int(cut.sum()), left))
                ids = batch.column(0).slice(found.first_text, len(rows))
                n, gone, left = zip(*rows)
                yield pa.RecordBatch.from_arrays([ids, pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    repeated = shared_hashes(documents, hashed, seen_in_smaller_id)
    joined = documents.join(repeated, documents.doc_id == repeated.owner, "left").select("doc_id", "text", "hashes")
    return joined.mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many words repeat an earlier document and a digest of what is left."""
    kept = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

"""Phrases whose words occur together far more often than apart.

Counting follows prefix-free parsing.  Every text is cut where its content says
so, at runs of words whose hash falls on a fixed value, into chunks that overlap
by such a run.  Copied texts and passages give the same chunks, so the corpus
becomes a dictionary of distinct chunks and how often each occurs.  N-grams are
counted inside distinct chunks only, weighted by these frequencies; the one that
starts in an overlap counts for the chunk that begins there.

Hashes of the n-grams are counted first, packed, which finds those that can be
frequent.  Only these are then written out as text and counted exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.llm.exchange import BUCKETS_PER_PARTITION, pack, unpack
from macroseries.llm.graph import stored
from macroseries.llm.words import Words, byte_table, rolling, words

LONGEST = 4
LEAST_COUNT = 30
BEST = 2000
#: A phrase is dropped if a longer one around it has at least this share of its occurrences.
SHARE_PERCENT = 80
SCORE_SCALE = 2_000_000
#: One run of words in so many ends a chunk.
PERIOD = 32
#: Distinct chunks that are counted together (as a power of two).
BLOCK_BITS = 15
#: Bits of a hash that the first count leaves out; phrases that it confuses are told apart by the second.
DROPPED_BITS = np.uint64(16)
PARSED_BYTES = 4 << 20
UNKNOWN = "und"

#: Between these a text falls into pieces, which no phrase crosses.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_WORDS = byte_table(b" \t" + PIECE_ENDS, True)
_TEXT = np.arange(256, dtype=np.uint8)
_TEXT[65:91] += 32
_TEXT[9] = 32
_TEXT[np.frombuffer(PIECE_ENDS, dtype=np.uint8)] = 10


def chunks(found: Words, overlap: int, period: int = PERIOD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each chunk, first word of the next one, and the end of the chunk with its overlap."""
    n = len(found.hashes)
    if not n:
        return (np.zeros(0, dtype=np.int64),) * 3
    first = np.append(True, found.text[1:] != found.text[:-1])
    h = rolling(found.hashes, overlap)
    first[: len(h)] |= (h % np.uint64(period) == 0) & (found.text[: len(h)] == found.text[overlap - 1 :])
    begin = np.flatnonzero(first)
    after = np.append(begin[1:], n)
    goes_on = np.append(found.text[begin[1:]] == found.text[begin[:-1]], False)
    return begin, after, after + overlap * goes_on


def chunk_dictionary(documents: DataFrame, overlap: int) -> DataFrame:
    """The distinct chunks of each language: ``lang``, ``chunk``, ``own`` (words before the next chunk) and ``times``.

    In a chunk A-Z are lower-cased, a space separates words and a line feed pieces.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch.column(1), _WORDS, PARSED_BYTES):
                begin, after, stop = chunks(found, overlap)
                text = _TEXT[found.data].tobytes()
                cut = [text[a:b] for a, b in zip(found.start[begin].tolist(), found.end[stop - 1].tolist())]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(found.text[begin])), pa.array(cut, pa.binary()).cast(pa.string()), pa.array(after - begin, pa.int64())], ["lang", "chunk", "own"])

    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("string"))
    return texts.mapInArrow(parse, "lang string, chunk string, own long").groupBy("lang", "chunk", "own").agg(F.count("*").alias("times"))


def _ngrams(lang: pa.Array, chunk: pa.Array, own: np.ndarray, longest: int) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray]]:
    """Slice by slice its words, and of every n-gram that counts for its chunk the hash, the first word and the length."""
    lang = lang.dictionary_encode()
    code = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in lang.dictionary.to_pylist()], dtype=np.uint64)[lang.indices.to_numpy()]
    for found in words(chunk, _WORDS, PARSED_BYTES):
        piece = np.cumsum(found.data == 10)[found.start] if len(found.start) else found.start
        counts = np.arange(len(found.text)) - found.bounds()[found.text - found.first_text] < own[found.text]
        hashes, starts, lengths = [], [], []
        for k in range(1, longest + 1):
            h = rolling(found.hashes, k)
            m = len(h)
            at = np.flatnonzero(counts[:m] & (found.text[:m] == found.text[k - 1 :]) & (piece[:m] == piece[k - 1 :])) if m else np.zeros(0, np.int64)
            hashes.append(h[at] ^ code[found.text[at]])
            starts.append(at)
            lengths.append(np.full(len(at), k))
        yield found, np.concatenate(hashes), np.concatenate(starts), np.concatenate(lengths)


def _summed(hashes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, the place of one occurrence of each, and the sums of their weights."""
    order = np.argsort(hashes)
    first = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1])) if len(order) else order
    return hashes[order[first]], order[first], np.add.reduceat(weights[order], first) if len(order) else weights


def frequent_phrases(spark: SparkSession, dictionary: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """Phrases of up to ``longest`` words (``lang``, ``phrase``) that occur at least ``least`` times (``n``).

    ``dictionary`` is a stored result of ``chunk_dictionary`` with a ``block``
    for each row.  Counts are exact as long as no two n-grams of one block and
    language have the same 64-bit hash.
    """
    n = max(8, BUCKETS_PER_PARTITION * dictionary.rdd.getNumPartitions())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, []

        def packed() -> pa.RecordBatch:
            h, _, weights = _summed(*(np.concatenate(x) for x in zip(*held)))
            bucket = ((h >> (np.uint64(32) - DROPPED_BITS)) * np.uint64(n)) >> np.uint64(32)
            cuts = np.searchsorted(bucket, np.arange(n + 1, dtype=np.uint64))
            rows = [(k, block, pack(h[cuts[k] : cuts[k + 1]]), pack(weights[cuts[k] : cuts[k + 1]], False)) for k in np.flatnonzero(np.diff(cuts)).tolist()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))], ["bucket", "block", "hashes", "weights"])

        for batch in batches:
            blocks = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist(), len(blocks)]
            for a, b in zip(edges[:-1], edges[1:]):
                if a == b:
                    continue
                if blocks[a] != block:
                    if held:
                        yield packed()
                    block, held = int(blocks[a]), []
                some = batch.slice(a, b - a)
                times = some.column(4).to_numpy()
                for found, h, at, _ in _ngrams(some.column(1), some.column(2), some.column(3).to_numpy(), longest):
                    h, _, weights = _summed(h >> DROPPED_BITS, times[found.text[at]])
                    held.append((h, weights))
        if held:
            yield packed()

    def often(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = [unpack(x) for x in rows["hashes"]]
        weights = np.concatenate([unpack(x, np.int64, False) for x in rows["weights"]])
        distinct, _, sums = _summed(np.concatenate(hashes), weights)
        wanted = distinct[sums >= least]
        told = [x[np.isin(x, wanted, assume_unique=True)] for x in hashes]
        return pd.DataFrame([(b, pack(x)) for b, x in zip(rows["block"], told) if len(x)], columns=["block", "hashes"])

    def write_out(_, chunk_rows: pa.Table, told: pa.Table) -> pa.Table:
        rows = []
        if len(told) and len(chunk_rows):
            wanted = np.unique(np.concatenate([unpack(x) for x in told["hashes"].to_pylist()]))
            chunk_rows = chunk_rows.combine_chunks()
            langs, texts, own, times = (chunk_rows[c].combine_chunks() for c in ("lang", "chunk", "own", "times"))
            names, times = langs.to_pylist(), times.to_numpy()
            for found, h, at, length in _ngrams(langs, texts, own.to_numpy(), longest):
                known = np.isin(h >> DROPPED_BITS, wanted)
                h, at, length = h[known], at[known], length[known]
                _, one, weights = _summed(h, times[found.text[at]])
                at, text = at[one], found.data.tobytes()
                ends = found.end[at + length[one] - 1].tolist()
                phrase = [b" ".join(text[a:b].split()) for a, b in zip(found.start[at].tolist(), ends)]
                rows += zip([names[t] for t in found.text[at].tolist()], phrase, weights.tolist())
        columns = zip(*rows) if rows else ([], [], [])
        lang, phrase, n = (pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.binary(), pa.int64())))
        return pa.table([lang, phrase.cast(pa.string()), n], ["lang", "phrase", "n"])

    counted = dictionary.select("block", "lang", "chunk", "own", "times").mapInArrow(count, "bucket int, block long, hashes binary, weights binary")
    told = counted.groupBy("bucket").applyInPandas(often, "block long, hashes binary")
    texts = dictionary.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(write_out, "lang string, phrase string, n long")
    return texts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _parts(first: str, length: str) -> F.Column:
    """Some of the words of ``w`` as a phrase."""
    return F.array_join(F.slice("w", F.expr(first), F.expr(length)), " ")


def collocations(spark: SparkSession, documents: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The best phrases of two to ``longest`` words of each language.

    Takes ``lang`` and ``text``; other columns are left out.  A null language is
    ``und``, a null text is empty, repeated rows count each time.  A phrase that
    occurs ``a`` times, at least ``least``, is cut in two where its parts, with
    ``l`` and ``r`` occurrences, speak most against it; its score is
    ``2000000 * a / (l + r)``, rounded down.  A phrase that mostly occurs inside
    a longer one is dropped.  Returns the ``best`` phrases per language by score,
    then by count, then by text: ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (words of the language) and ``score``.
    """
    block = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)
    dictionary = stored(spark, chunk_dictionary(documents, longest - 1).withColumn("block", block), "chunks")
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    counts = stored(spark, frequent_phrases(spark, dictionary, longest, least), "phrases")

    found = counts.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w")).where(F.size("w") > 1)
    cut = found.select("lang", "phrase", "a", "w", F.explode(F.expr("sequence(1, size(w) - 1)")).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", _parts("1", "k").alias("first"), _parts("k + 1", "size(w) - k").alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr(f"cast({SCORE_SCALE} * cast(a as decimal(20,0)) as decimal(38,0)) div (l + r)").alias("score")
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    inner = found.where("size(w) > 2").select("lang", "a", "w", F.explode(F.expr("sequence(2, size(w) - 1)")).alias("k"))
    inner = inner.select("lang", "a", "w", "k", F.explode(F.expr("sequence(1, size(w) - k + 1)")).alias("at")).select("lang", "a", _parts("at", "k").alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.expr(f"around is null or 100 * around < {SHARE_PERCENT} * a"))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    return collocations(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))

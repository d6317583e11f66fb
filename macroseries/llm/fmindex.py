"""Take benchmark passages out of training documents with an FM-index per shard.

The phrases to find are all windows of ten consecutive words of every
benchmark item, or the whole item if it is shorter.  Each shard of documents
becomes a text over the benchmark's vocabulary.  Runs of words that are too
short to hold a phrase are left out: a word that no phrase has ends a run, so
nothing that could match is lost.  The shard's index answers all phrases at
once by backward search; the places of the matches come from a sample of
suffix positions; overlapping matches merge into spans.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.llm.columns import with_new_column
from macroseries.llm.graph import stored
from macroseries.llm.words import ALNUM_LOWER, words

PHRASE_WORDS = 10
#: The phrases go to every task; a benchmark with more bytes of text is gone through in parts of about this size.
PART_BYTES = 64 << 20
SAMPLE_EVERY = 16


class WaveletMatrix:
    """Counts of any symbol before any position, in one step per bit of a symbol."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, ones.dtype)).astype(np.uint8), bitorder="little").view("<u8")
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1])
            zeros = len(ones) - int(ones.sum())
            self.levels.append((bit, packed, before, zeros))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        start = np.zeros(len(at), dtype=np.int64)
        for bit, packed, before, zeros in self.levels:
            ones = [before[x >> 6] + np.bitwise_count(packed[x >> 6] & ((np.uint64(1) << (x & 63).astype(np.uint64)) - np.uint64(1))) for x in (start, at)]
            right = ((symbol >> bit) & 1).astype(bool)
            start = np.where(right, zeros + ones[0], start - ones[0])
            at = np.where(right, zeros + ones[1], at - ones[1])
        return at - start


def suffix_order(symbols: np.ndarray, to_end: np.ndarray) -> np.ndarray:
    """Suffixes in order of their symbols up to the next 0, equal ones by position.

    ``to_end`` has the distance from each position to the next 0.
    """
    rank, k, longest = symbols.astype(np.int64), 1, int(to_end.max(initial=0))
    while True:
        order = np.argsort(rank, kind="stable")
        new = np.append(False, rank[order][1:] != rank[order][:-1])
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(new) + 1
        if k > longest or new[1:].all():
            return order
        after = np.zeros_like(rank)
        inside = np.flatnonzero(to_end >= k)
        after[inside] = rank[inside + k]
        rank = rank * (len(rank) + 2) + after
        k *= 2


class FMIndex:
    """Index of a text of symbols 1 to ``top``, in which 0 ends every run."""

    def __init__(self, symbols: np.ndarray, top: int):
        ends = np.flatnonzero(symbols == 0)
        place = np.arange(len(symbols))
        to_end = ends[np.searchsorted(ends, place)] - place
        order = suffix_order(symbols, to_end)
        self.last = symbols[order - 1]  # the symbol in front of each suffix
        self.tree = WaveletMatrix(self.last, max(1, int(top).bit_length()))
        self.first = np.append(0, np.cumsum(np.bincount(symbols, minlength=top + 1)))
        sampled = np.flatnonzero((order % SAMPLE_EVERY == 0) | (self.last == 0))
        self.sampled, self.position = sampled, order[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase; rows are phrases, padded with 0 in front."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.last), dtype=np.int64)
        for c in range(phrases.shape[1] - 1, -1, -1):
            left = np.flatnonzero((phrases[:, c] > 0) & (low < high))
            symbol = phrases[left, c].astype(np.int64)
            low[left], high[left] = (self.first[symbol] + self.tree.rank(symbol, x[left]) for x in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back until a sampled one."""
        out, left, steps = np.empty(len(rows), dtype=np.int64), np.arange(len(rows)), 0
        while len(left):
            k = np.minimum(np.searchsorted(self.sampled, rows), len(self.sampled) - 1)
            known = self.sampled[k] == rows
            out[left[known]] = self.position[k[known]] + steps
            left, rows, steps = left[~known], rows[~known], steps + 1
            symbol = self.last[rows].astype(np.int64)
            rows = self.first[symbol] + self.tree.rank(symbol, rows)
        return out


class Phrases:
    """All distinct phrases of a benchmark, over a vocabulary of word hashes."""

    def __init__(self, item_ids: list[str], texts: pa.Array, width: int):
        rows, items = [np.zeros((0, width), dtype=np.uint64)], [np.zeros(0, np.int64)]
        for found in words(texts, ALNUM_LOWER):
            bounds = found.bounds()
            for k in range(len(bounds) - 1):
                own = found.hashes[bounds[k] : bounds[k + 1]]
                if 0 < len(own) < width:
                    own = np.append(np.zeros(width - len(own), dtype=np.uint64), own)
                if len(own):
                    rows.append(np.lib.stride_tricks.sliding_window_view(own, width))
                    items.append(np.full(len(rows[-1]), found.first_text + k))
        table, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        self.vocabulary = np.unique(table[table > 0])
        self.table = np.where(table > 0, np.searchsorted(self.vocabulary, table) + 1, 0).astype(np.int32)
        self.sizes = (self.table > 0).sum(axis=1)
        pairs = np.unique(np.stack([which.ravel(), np.concatenate(items)]), axis=1)
        self.item, self.of_phrase = pairs[1], np.searchsorted(pairs[0], np.arange(len(table) + 1))
        self.item_ids = item_ids

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary numbers of words, 0 for words that no phrase has."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), dtype=np.int32)
        k = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[k] == hashes, k + 1, 0).astype(np.int32)

    def matches(self, symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and phrase of every occurrence in a shard."""
        if not symbols.any():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        edge = np.append(True, (text[1:] != text[:-1]) | (symbols[1:] == 0) | (symbols[:-1] == 0))
        begin = np.flatnonzero(edge)
        size = np.diff(np.append(begin, len(symbols)))
        held = (symbols[begin] > 0) & (size >= self.sizes.min())
        begin, size = begin[held], size[held]
        if not len(begin):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.append(0, np.cumsum(size + 1))
        source = np.arange(at[-1]) + np.repeat(begin - at[:-1], size + 1)
        packed = symbols[np.minimum(source, len(symbols) - 1)]
        packed[at[1:] - 1] = 0
        index = FMIndex(packed, len(self.vocabulary))
        low, high = index.search(self.table)
        times = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(low)), times)
        rows = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
        return source[index.locate(rows)], phrase


def with_benchmark_passages(documents: DataFrame, benchmark: DataFrame, width: int = PHRASE_WORDS, column: str = "found") -> DataFrame:
    """Mark and remove the words of documents that repeat a benchmark phrase.

    ``documents`` has ``text``, ``benchmark`` ``item_id`` and ``text``.  Words
    are runs of letters, digits and non-ASCII characters, A-Z in lower case.
    Adds to every row ``column``, a struct of ``n_words``, ``n_hit`` (words
    inside a phrase), ``items`` (sorted ids of the items whose phrases occur),
    ``clean`` (the text without the hit words and what lies between them; null
    stays null) and ``hits`` (first word and end of each hit span).  Texts
    without words, in either table, match nothing.  ``documents`` must not have
    a column of that name.  A large benchmark takes several passes over the
    documents, which are written to the shared folder in between.
    """
    spark = documents.sparkSession
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, -(-size // PART_BYTES))
    result = "n_words long, n_hit long, items array<string>, clean string, hits array<int>"

    def search(phrases: Broadcast) -> Callable[..., Column]:
        @F.arrow_udf(result)
        def passages(texts: pa.Array, hits: pa.Array, found: pa.Array) -> pa.Array:
            return search_shard(phrases.value, texts, hits, found)

        return passages

    documents = with_new_column(documents, column, F.lit(None).cast(f"struct<{', '.join(f.replace(' ', ':', 1) for f in result.split(', '))}>"))
    for part in range(parts):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        phrases = spark.sparkContext.broadcast(Phrases(table.column(0).to_pylist(), table.column(1), width))
        documents = documents.withColumn(column, search(phrases)(F.col("text").cast("string"), f"{column}.hits", f"{column}.items"))
        if part + 1 < parts:
            documents = stored(spark, documents, "passages")
    return documents


def search_shard(known: Phrases, texts: pa.Array, hits: pa.Array, found_items: pa.Array) -> pa.StructArray:
    """Index one shard of texts, look up all phrases in it and add what was found to earlier hits and items."""
    symbols, text = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    for found in words(texts, ALNUM_LOWER):
        symbols.append(known.symbols(found.hashes))
        text.append(found.text.astype(np.int32))
    symbols, text = np.concatenate(symbols), np.concatenate(text)
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    start, phrase = known.matches(symbols, text)
    steps = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(steps, start, 1)
    np.add.at(steps, start + known.sizes[phrase], -1)
    before = {k: hits[k].as_py() for k in np.flatnonzero(hits.is_valid().to_numpy(zero_copy_only=False)).tolist()}
    for k, spans in before.items():
        np.add.at(steps, bounds[k] + np.array(spans[::2], dtype=np.int64), 1)
        np.add.at(steps, bounds[k] + np.array(spans[1::2], dtype=np.int64), -1)
    hit = np.append(0, np.cumsum(np.cumsum(steps[:-1]) > 0))
    n_hit = hit[bounds[1:]] - hit[bounds[:-1]]
    items, spans, clean = [[]] * len(texts), [None] * len(texts), texts
    if n_hit.any():
        clean = texts.to_pylist()
        seen = np.unique(np.stack([text[start], phrase]), axis=1)
        edges = np.searchsorted(seen[0], np.arange(len(texts) + 1))
        for k in np.flatnonzero(n_hit).tolist():
            own = {i for p in seen[1][edges[k] : edges[k + 1]] for i in known.item[known.of_phrase[p] : known.of_phrase[p + 1]].tolist()}
            items[k] = sorted({known.item_ids[i] for i in own if known.item_ids[i] is not None} | set(found_items[k].as_py() or () if k in before else ()))
            inside = np.diff(hit[bounds[k] : bounds[k + 1] + 1], prepend=hit[bounds[k]], append=hit[bounds[k + 1]])
            spans[k] = np.flatnonzero(np.diff(inside)).tolist()
            clean[k] = _without(texts.slice(k, 1), spans[k])
        clean = pa.array(clean, pa.string())
    columns = [pa.array(np.diff(bounds)), pa.array(n_hit), pa.array(items, pa.list_(pa.string())), clean, pa.array(spans, pa.list_(pa.int32()))]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_hit", "items", "clean", "hits"])


def _without(text: pa.Array, spans: list[int]) -> str:
    """A text without its spans of hit words."""
    found = next(words(text, ALNUM_LOWER))
    data, at, left = found.data.tobytes(), 0, []
    for a, b in zip(found.start[spans[::2]], found.end[np.array(spans[1::2]) - 1]):
        left.append(data[at:a])
        at = b
    return b"".join([*left, data[at:]]).decode()


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many words repeat benchmark phrases and a digest of the items they are from."""
    documents, benchmark = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    found = with_benchmark_passages(documents.select("doc_id", "text"), benchmark).select("doc_id", "found.*")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))

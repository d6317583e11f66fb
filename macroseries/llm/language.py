"""Language of texts by a linear-chain conditional random field over their words.

Each word has a score per language from its affixes and inner byte n-grams
(hashed into a table of weights) and, for frequent words, from a lexicon.
Learned transitions tie neighbouring words together, so that a text may switch
language and a doubtful word follows its neighbours.  Forward-backward gives
each word its probabilities; a text gets the language with the largest sum.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.llm.columns import with_new_column
from macroseries.llm.words import ALNUM_LOWER, Words, words

UNKNOWN = "und"
#: The model learns from about this many documents of each language, and from this much of each.
SAMPLE_DOCUMENTS = 200
SAMPLE_CHARACTERS = 3000
GRAMS = (2, 3, 4)
TABLE_BITS = 16
LEXICON_TIMES = 3
CHAIN_WORDS = 256
#: Chains of a long text that are scored together.
PART_CHAINS = 256
SLICE_BYTES = 1 << 20
_LETTER = re.compile(r"[^\W\d_]")


def gram_buckets(folded: np.ndarray, n: int) -> np.ndarray:
    """The weight table row of the n-gram at each byte."""
    code = np.zeros(max(0, len(folded) - n + 1), dtype=np.uint32)
    for i in range(n):
        code = (code << np.uint32(8)) | folded[i : i + len(code)]
    return (code * np.uint32(0x9E3779B1) + np.uint32(n)) * np.uint32(0x85EBCA6B) >> np.uint32(32 - TABLE_BITS)


def gram_range(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word the range of its n-grams, which take in one separator on either side."""
    return found.start - 1, np.maximum(found.start - 1, found.end + 2 - n)


@dataclass
class Model:
    """Weights: n-gram tables, lexicon, transitions (all per language)."""

    languages: list[str]
    grams: np.ndarray
    lexicon: np.ndarray
    word_weights: np.ndarray
    transitions: np.ndarray

    def lexicon_rows(self, hashes: np.ndarray) -> np.ndarray:
        """Rows of the lexicon; the last one is for words it lacks."""
        if not len(self.lexicon):
            return np.zeros(len(hashes), dtype=np.int64)
        k = np.minimum(np.searchsorted(self.lexicon, hashes), len(self.lexicon) - 1)
        return np.where(self.lexicon[k] == hashes, k, len(self.lexicon))

    def scores(self, found: Words) -> np.ndarray:
        """A score per word and language."""
        folded = ALNUM_LOWER[found.data]
        out = self.word_weights[self.lexicon_rows(found.hashes)].astype(np.float64)
        for table, n in zip(self.grams, GRAMS):
            rows = gram_buckets(folded, n)
            first, last = gram_range(found, n)
            for k in range(len(self.languages)):
                sums = np.append(0.0, np.cumsum(table[:, k][rows], dtype=np.float64))
                out[:, k] += sums[np.minimum(last, len(rows))] - sums[np.minimum(first, len(rows))]
        return out

    def marginals(self, scores: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over chains (chain, word, language): word probabilities and expected transitions."""
        local = np.exp(scores - scores.max(axis=2, keepdims=True))
        step = np.exp(self.transitions)
        forward, backward = np.empty_like(local), np.ones_like(local)
        state = np.ones_like(local[:, 0])
        for t in range(local.shape[1]):
            state = (state @ step if t else state) * local[:, t]
            state /= state.sum(axis=1, keepdims=True)
            forward[:, t] = state
        for t in range(local.shape[1] - 2, -1, -1):
            state = (backward[:, t + 1] * local[:, t + 1]) @ step.T
            state /= state.sum(axis=1, keepdims=True)
            backward[:, t] = np.where(used[:, t + 1, None], state, 1.0)
        chance = forward * backward
        pairs = forward[:, :-1, :, None] * step * (local * backward)[:, 1:, None, :]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        return chance / chance.sum(axis=2, keepdims=True), (pairs * used[:, 1:, None, None]).sum(axis=(0, 1))


def learn(texts: list[str], labels: list[str], seed: int = 1, rounds: int = 60, chains: int = 64) -> Model:
    """Fit the field to labelled texts.

    Chains switch between stretches of texts in different languages, which
    teaches the transitions.  Steps are sized per weight (Adagrad).
    """
    languages = sorted(set(labels))
    if not languages:
        return Model([], *[np.zeros(0)] * 4)
    column = pa.array([f"\n{t}\n" for t in texts], pa.large_string())
    found = next(words(column, ALNUM_LOWER, 1 << 30))
    frequent, times = np.unique(found.hashes, return_counts=True)
    frequent = frequent[times >= LEXICON_TIMES]
    n = len(languages)
    model = Model(languages, np.zeros((len(GRAMS), 1 << TABLE_BITS, n), np.float32), frequent, np.zeros((len(frequent) + 1, n), np.float32), np.zeros((n, n)))
    folded, rng = ALNUM_LOWER[found.data], np.random.default_rng(seed)
    grams = [(gram_buckets(folded, g), *gram_range(found, g)) for g in GRAMS]
    lexicon, bounds = model.lexicon_rows(found.hashes), found.bounds()
    sizes = np.diff(bounds)
    by_language = [[k for k in np.flatnonzero(sizes) if labels[k] == name] for name in languages]
    squares = [np.full_like(x, 1e-3) for x in (*model.grams, model.word_weights, model.transitions)]
    weights = [*model.grams, model.word_weights, model.transitions]
    present = [k for k in range(n) if by_language[k]]
    for _ in range(rounds if present else 0):
        at = np.zeros((chains, CHAIN_WORDS), dtype=np.int64)
        truth = np.zeros((chains, CHAIN_WORDS), dtype=np.int64)
        for c in range(chains):
            t = 0
            while t < CHAIN_WORDS:
                k = rng.choice(present)
                text = by_language[k][rng.integers(len(by_language[k]))]
                start = rng.integers(sizes[text])
                size = min(int(rng.integers(3, 120)), int(sizes[text] - start), CHAIN_WORDS - t)
                at[c, t : t + size] = bounds[text] + start + np.arange(size)
                truth[c, t : t + size] = k
                t += size
        flat = at.ravel()
        scores, used_rows = model.word_weights[lexicon[flat]].astype(np.float64), []
        for table, (rows, first, last) in zip(model.grams, grams):
            size = last[flat] - first[flat]
            word = np.repeat(np.arange(len(flat)), size)
            own = rows[np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first[flat], size)]
            used_rows.append((word, own))
            for k in range(n):
                scores[:, k] += np.bincount(word, table[own, k], len(flat))
        chance, pairs = model.marginals(scores.reshape(chains, CHAIN_WORDS, n), np.ones((chains, CHAIN_WORDS), dtype=bool))
        miss = (np.eye(n)[truth] - chance).reshape(-1, n)
        seen = np.zeros((n, n))
        np.add.at(seen, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
        slopes = [np.stack([np.bincount(own, miss[word, k], 1 << TABLE_BITS) for k in range(n)], axis=1) for word, own in used_rows]
        slopes += [np.stack([np.bincount(lexicon[flat], miss[:, k], len(frequent) + 1) for k in range(n)], axis=1), seen - pairs]
        slopes[-2][-1] = 0  # words outside the lexicon have no weight of their own
        for weight, square, slope in zip(weights, squares, slopes):
            square += slope * slope
            weight += 0.1 * slope / np.sqrt(square)
    return model


def parts(found: Words, most: int = PART_CHAINS * CHAIN_WORDS) -> Iterator[Words]:
    """A slice of texts, or whole chains of a text that is longer than a slice."""
    if found.last_text - found.first_text > 1:
        most = max(most, len(found.hashes))
    for at in range(0, len(found.hashes), most):
        own = slice(at, at + most)
        start, end = found.start[own], found.end[own]
        lo, hi = max(int(start[0]) - 1, 0), int(end[-1]) + 1
        yield Words(found.data[lo:hi], found.hashes[own], found.text[own], start - lo, end - lo, found.first_text, found.last_text)


def predict(model: Model, texts: pa.Array) -> pa.StructArray:
    """Language and score of each text, which must begin and end with white space."""
    n = len(model.languages)
    total = np.zeros((len(texts), max(n, 1)))
    slices = words(texts, ALNUM_LOWER, SLICE_BYTES) if n else ()
    for found in (part for found in slices for part in parts(found)):
        scores = model.scores(found)
        bounds = found.bounds()
        place = np.arange(len(found.text)) - bounds[found.text - found.first_text]
        chain = np.cumsum((place % CHAIN_WORDS) == 0) - 1
        table = np.zeros((chain[-1] + 1, CHAIN_WORDS, n))
        used = np.zeros(table.shape[:2], dtype=bool)
        table[chain, place % CHAIN_WORDS], used[chain, place % CHAIN_WORDS] = scores, True
        for first in range(0, len(table), 1024):
            part = slice(first, first + 1024)
            table[part] = model.marginals(table[part], used[part])[0]
        chance = table[chain, place % CHAIN_WORDS]
        for k in range(n):
            total[:, k] += np.bincount(found.text, chance[:, k], len(texts))
    names, scores = [], []
    for text, own in zip(texts, total):
        known = n and text.is_valid and own.sum() > 0 and _LETTER.search(text.as_py())
        names.append(model.languages[int(own.argmax())] if known else UNKNOWN)
        scores.append(min(1.0, float(own.max() / own.sum())) if known else 0.0)
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])


def held_out() -> F.Column:
    """Whether a document is kept from learning: a quarter of all ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_languages(documents: DataFrame) -> Model:
    """Fit a model to a bounded sample of the labelled documents that are not held out.

    Of a long text it sees a piece from anywhere, as its start may be a menu or
    a licence in another language.  Rows that share an id (or have none) and a
    text count once.
    """
    labelled = documents.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    document = F.xxhash64("doc_id", "text")
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.approx_count_distinct(document).alias("n")).collect()}
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(SAMPLE_DOCUMENTS / n)) for lang, n in counts.items()], F.lit(0.0))
    drawn = labelled.where(F.pmod(document, F.lit(1_000_000)) < share * 1_000_000)
    start = F.pmod(F.hash("text"), F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1) + 1
    pieces = drawn.select(document.alias("document"), F.substring("text", start, SAMPLE_CHARACTERS).alias("piece"), "lang").distinct()
    rows = sorted(pieces.select("piece", "lang").collect())
    return learn([r[0] for r in rows], [r[1] for r in rows])


def with_language(documents: DataFrame, model: Model, column: str = "language") -> DataFrame:
    """Add ``column`` (a struct of ``lang`` and ``score``) to every row of a frame with ``text``, which must not have one of that name.

    A null text or one without a letter has the language ``und`` and the score
    0, and so has every text if the model has seen no labelled one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def language(texts: pa.Array) -> pa.Array:
        return predict(shared.value, texts)

    language = language.asNondeterministic()  # else Spark runs it once more for a filter on its result
    return with_new_column(documents, column, language(F.concat(F.lit("\n"), F.col("text").cast("string"), F.lit("\n"))))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside the held-out quarter."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = with_language(documents.select("doc_id", "text"), learn_languages(documents))
    return found.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")

"""Groups of near-duplicate documents by MinHash with tensored tables.

A document is the set of its five-word shingles.  Equal sets are put together
first.  For the rest, ``2 * HALVES`` short keys of ``HALF_ROWS`` minimum
hashes each are computed; a table key joins one key of the first half with one
of the second, so HALVES * HALVES tables need only ``2 * HALVES * HALF_ROWS``
minimum hashes.  With the values below, two documents at the threshold of 0.85
share a table key with a probability of 0.9999.

Documents that share a table key and agree in half of their minimum hashes
belong to one family.  Each document of a table's bucket is held against the
bucket's first one.  Those close to it need no further look, as whatever is
similar to them is likely alike to the first one too; only the others are
compared among each other.  So a bucket of copies costs its size, not the
square of it, and documents that share a few common phrases do not grow
together into one family.

Within a family every pair is compared on the full sets, in blocks of bounded
size; a block reports only what it takes to connect its documents, not its
pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.llm.exchange import pack, unpack
from macroseries.llm.graph import components, stored
from macroseries.llm.words import PLAIN_LOWER, Words, mix, windows, words

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
HALVES = 8
HALF_ROWS = 2
#: Of the 32 minimum hashes, how many must agree before two documents belong to a family (a similarity of about 0.5).
FAMILY_MATCHES = 16
#: From so many on (a similarity of about 0.8), documents similar to one of the two are in the other's family as well.
CLOSE_MATCHES = 26
BLOCK_DOCUMENTS = 400
_SEEDS = mix(np.arange(1, 2 * HALVES * HALF_ROWS + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)) | np.uint64(1)


def shingle_sets(found: Words, width: int) -> list[np.ndarray]:
    """Per text of a slice, the sorted distinct hashes of its shingles.

    A text of fewer words than a shingle has one for its whole sequence; a
    text without words has none.
    """
    h, at = windows(found, width)
    bounds = found.bounds()
    edges = np.searchsorted(at, bounds)
    out = []
    for k in range(len(bounds) - 1):
        n = bounds[k + 1] - bounds[k]
        if n >= width:
            out.append(np.unique(h[edges[k] : edges[k + 1]]))
        else:
            code = np.uint64(n)
            for x in found.hashes[bounds[k] : bounds[k + 1], None]:
                code = mix(x ^ code)
            out.append(np.atleast_1d(code)[: int(n > 0)].astype(np.uint64))
    return out


def set_code(shingles: np.ndarray) -> int:
    """One number for a set of shingles."""
    sums = np.array([shingles.sum(dtype=np.uint64), len(shingles)], dtype=np.uint64)
    return int(mix(mix(sums[:1]) + mix(shingles).sum(dtype=np.uint64) + sums[1:]).view(np.int64)[0])


def sketches(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Per document (``doc_id``, ``text``, ``text_hash``) its set's size and code, and 32 minimum hashes (null for an empty set)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch.column(1), PLAIN_LOWER):
                sets = shingle_sets(found, width)
                sizes = np.array([len(x) for x in sets])
                filled = np.flatnonzero(sizes)
                lows = np.zeros((len(sets), len(_SEEDS)), dtype=np.uint32)
                if len(filled):
                    everything = np.concatenate(sets)
                    starts = np.append(0, np.cumsum(sizes[filled])[:-1])
                    for i, seed in enumerate(_SEEDS):
                        lows[filled, i] = np.minimum.reduceat(((everything ^ (seed >> np.uint64(7))) * seed) >> np.uint64(32), starts)
                signature = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * len(_SEEDS), pa.int32()), pa.array(lows.view(np.int32).ravel()))
                codes = pa.array([set_code(x) if len(x) else None for x in sets], pa.int64())
                ids, hashes = (batch.column(i).slice(found.first_text, len(sets)) for i in (0, 2))
                yield pa.RecordBatch.from_arrays([ids, hashes, pa.array(sizes, pa.int64()), codes, signature.cast(pa.list_(pa.int32()))], ["doc_id", "text_hash", "n_shingles", "code", "signature"])

    return documents.mapInArrow(sketch, "doc_id long, text_hash long, n_shingles long, code long, signature array<int>")


def table_keys() -> F.Column:
    """The tensored table keys of a signature."""
    half = HALVES * HALF_ROWS
    part = lambda i, at: F.xxhash64(F.lit(i), *[F.element_at("signature", at + i * HALF_ROWS + r + 1) for r in range(HALF_ROWS)])
    halves = F.array(*[part(i, 0) for i in range(HALVES)]), F.array(*[part(i, half) for i in range(HALVES)])
    return F.flatten(F.transform(halves[0], lambda x: F.transform(halves[1], lambda y: F.xxhash64(x, y))))


def first_connected(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first one that it is connected with."""
    n = len(near)
    np.fill_diagonal(near, True)
    label = np.arange(n)
    while True:
        lower = np.where(near, label, n).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def similar_sets(packed: list[bytes], percent: int) -> np.ndarray:
    """Which of the packed sets share at least ``percent`` per cent of their union."""
    sets = [unpack(s) for s in packed]
    n, sizes = len(sets), np.array([len(x) for x in sets], dtype=np.int64)
    _, where, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[where]
    row = np.repeat(np.arange(n), sizes)
    shared = column >= 0
    row, column = row[shared], column[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((n, n))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (at, at + 4096))
        held = np.zeros((n, min(4096, int(column[b - 1]) + 1 - at)), dtype=np.float32)
        held[row[a:b], column[a:b] - at] = 1
        both += held @ held.T
    return 100 * both >= percent * (sizes[:, None] + sizes - both)


def alike_signatures(signatures: list[list[int]]) -> np.ndarray:
    """Which of the signatures belong to one family."""
    signed = np.array(signatures, dtype=np.int32)
    matches = np.zeros((len(signed), len(signed)), dtype=np.uint8)
    for column in signed.T:
        matches += column[:, None] == column
    return matches >= FAMILY_MATCHES


def in_blocks(members: DataFrame, group: str, *keep: str) -> DataFrame:
    """Units of bounded size in which any two members of a group (``code``) meet: ``unit`` and ``keep``."""
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("blocks")).where("blocks > 0")
    block = F.pmod(F.xxhash64("code"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks") == 1, F.array(F.lit("0"))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != F.col("block")), lambda k: F.concat_ws(" ", F.least(k, F.col("block")), F.greatest(k, F.col("block")))))
    placed = members.join(sizes, group).withColumn("block", block)
    return placed.select(F.transform(pairs, lambda p: F.concat_ws(" ", group, p)).alias("units"), *keep)


def connecting_links(members: DataFrame, near: Callable[[list], np.ndarray]) -> DataFrame:
    """Links (``a``, ``b``) that connect what is near in each unit.

    ``members`` has ``unit`` (string), ``code`` and what ``near`` compares.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, codes, items = None, [], []

        def links() -> Iterator[pa.RecordBatch]:
            if len(items) > 1:
                a = np.array(codes)
                b = a[first_connected(near(items))]
                yield pa.RecordBatch.from_arrays([pa.array(a[a != b], pa.int64()), pa.array(b[a != b], pa.int64())], ["a", "b"])

        for batch in batches:
            for u, c, s in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if u != unit:
                    yield from links()
                    unit, codes, items = u, [], []
                codes.append(c)
                items.append(s)
        yield from links()

    return members.repartition("unit").sortWithinPartitions("unit").mapInArrow(compare, "a long, b long")


def family_edges(spark: SparkSession, sets: DataFrame) -> DataFrame:
    """Links that connect the sets of each family; ``sets`` has ``code`` and ``signature``."""
    keys = sets.select("code", F.explode(table_keys()).alias("key"))
    centres = keys.groupBy("key").agg(F.min("code").alias("centre"), F.max("code").alias("other")).where("centre <> other")
    shared = keys.join(centres.select("key", "centre"), "key").where("code <> centre")
    met = stored(spark, shared.groupBy("code", "centre").agg(F.collect_list("key").alias("keys")), "met")
    signed = sets.select("code", "signature")
    agree = F.size(F.filter(F.zip_with("signature", "theirs", lambda x, y: x == y), lambda x: x))
    held = met.join(signed, "code").join(signed.toDF("centre", "theirs"), "centre").withColumn("matches", agree)
    apart = lambda c: F.when(F.col("matches") < CLOSE_MATCHES, F.col(c)).alias(c)
    held = stored(spark, held.select("code", "centre", "matches", apart("keys"), apart("signature")), "held")

    others = held.select("code", "signature", F.explode("keys").alias("key"))
    several = others.groupBy("key").count().where("count > 1").select("key")
    units = in_blocks(others.join(several, "key"), "key", "code", "signature")
    among = connecting_links(units.select(F.explode("units").alias("unit"), "code", "signature"), alike_signatures)
    return held.where(F.col("matches") >= FAMILY_MATCHES).select(F.col("code").alias("a"), F.col("centre").alias("b")).unionAll(among)


def text_hash() -> F.Column:
    """Tells texts under one id apart."""
    return F.xxhash64(F.col("text").cast("string"))


def grouped_documents(spark: SparkSession, documents: DataFrame, percent: int = SIMILARITY_PERCENT, width: int = SHINGLE_WORDS) -> DataFrame:
    """Find the first document of the group of near duplicates of every row.

    Takes ``doc_id`` and ``text``.  Two documents are linked when their shingle
    sets share at least ``percent`` per cent of their union.  Returns for every
    row ``doc_id``, ``text_hash``, ``n_shingles`` and ``first``: ``doc_id`` and
    ``text_hash`` of the document with the smallest id reachable over links.
    Documents without words are linked with nothing.  Rows that share an id and
    a text are one document and get the same answer; a row without an id links
    nothing and has no first document.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), text_hash().alias("text_hash"))
    docs = stored(spark, sketches(documents, width), "sketches")
    sets = docs.where("code is not null and doc_id is not null").groupBy("code").agg(F.min(F.struct("doc_id", "text_hash", "signature")).alias("one")).select("code", "one.*")

    families = components(spark, family_edges(spark, sets))
    families = families.unionAll(families.select(F.col("root").alias("node"), "root").distinct())
    placed = in_blocks(families.withColumnRenamed("node", "code"), "root", "code")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch.column(0), PLAIN_LOWER):
                packed = [pack(x) if len(x) and set_code(x) == c else None for x, c in zip(shingle_sets(found, width), batch.column(1).slice(found.first_text).to_pylist())]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(found.first_text, len(packed)), batch.column(2).slice(found.first_text, len(packed)), pa.array(packed, pa.binary())], ["code", "units", "shingles"])

    wanted = placed.join(sets.select("code", "doc_id", "text_hash"), "code")
    texts = documents.join(wanted, ["doc_id", "text_hash"]).select("text", "code", "units")
    members = texts.mapInArrow(sets_of, "code long, units array<string>, shingles binary").where("shingles is not null")
    links = connecting_links(members.select(F.explode("units").alias("unit"), "code", "shingles"), lambda packed: similar_sets(packed, percent))

    roots = components(spark, links)
    named = sets.select("code", "doc_id", "text_hash").join(roots.withColumnRenamed("node", "code"), "code", "left").withColumn("root", F.coalesce("root", "code"))
    smallest = named.groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    of_set = named.join(smallest, "root").select("code", "first")
    first = F.when(F.col("doc_id").isNotNull(), F.coalesce("first", F.struct("doc_id", "text_hash")))
    return docs.join(of_set, "code", "left").select("doc_id", "text_hash", "n_shingles", first.alias("first"))


def near_duplicate_groups(spark: SparkSession, documents: DataFrame, percent: int = SIMILARITY_PERCENT, width: int = SHINGLE_WORDS) -> DataFrame:
    """Put every document into its group of near duplicates.

    Returns for every row ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id of its group) and ``kept`` (whether the row has that id).  A row
    without an id has no component and stays.
    """
    component = F.col("first.doc_id")
    found = grouped_documents(spark, documents, percent, width)
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and which one of each group stays."""
    return near_duplicate_groups(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))

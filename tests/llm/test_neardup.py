"""Near-duplicate groups against all pairs compared directly."""

from __future__ import annotations

import numpy as np
from oracles import SCHEMA, lower_ascii, made_up_documents, plain_words

from macroseries.llm.graph import components
from macroseries.llm.exchange import pack
from macroseries.llm.neardup import family_edges, first_connected, near_duplicate_groups, near_duplicates, similar_sets, sketches, text_hash


def expected(rows, percent=85):
    sets = {}
    for d, text, *_ in rows:
        w = plain_words(lower_ascii(text))
        sets[d] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(sets[d]), find(d), find(d) == d) for d in sets}


def test_equals_all_pairs(spark, tmp_path):
    rows = made_up_documents(seed=4)
    base = [f"word{i}" for i in range(300)]
    for k in range(25):  # a chain: each text is near the next, far ends are not alike
        rows.append((1000 + k, " ".join(base[4 * k : 4 * k + 120]), "en", "made", 0))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark, str(tmp_path)).collect()}
    want = expected(rows)
    assert got == want
    assert sum(not x[2] for x in want.values()) > 25


def test_large_family_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("macroseries.llm.neardup.BLOCK_DOCUMENTS", 7)
    rng = np.random.default_rng(3)
    base = [f"word{i}" for i in range(200)]
    rows = []
    for k in range(40):
        w = list(base)
        for at in rng.choice(200, rng.integers(1, 9), replace=False):
            w[at] = f"new{rng.integers(10**9)}"
        rows.append((k, " ".join(w), "en", "made", 0))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected(rows)


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (2, "A b c d e f"), (2, "A b c d e f"), (4, None), (5, " ")], "doc_id long, text string")
    got = sorted(near_duplicate_groups(spark, df).collect(), key=lambda r: (r.doc_id or 0, r.n_shingles))
    assert [tuple(r) for r in got] == [(None, 2, None, True), (2, 2, 2, True), (2, 2, 2, True), (3, 2, 2, False), (4, 0, 4, True), (5, 0, 5, True)]
    assert near_duplicate_groups(spark, df.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).selectExpr("id + 1 a", "id b").unionAll(spark.createDataFrame([(100, 102), (102, 101), (7, 7)], "a long, b long"))
    got = {r.node: r.root for r in components(spark, edges).collect()}
    assert got == {k: 0 for k in range(1, 61)} | {101: 100, 102: 100}


def test_linked_counts_whole_sets():
    sets = [np.arange(100, dtype=np.uint64), np.arange(8, 100, dtype=np.uint64), np.arange(50, dtype=np.uint64)]
    assert first_connected(similar_sets([pack(s) for s in sets], 85)).tolist() == [0, 0, 2]


def test_common_phrases_do_not_make_a_family(spark):
    """Texts of 40 phrases out of 400: any two share some, copies with a change share nearly all."""
    rng = np.random.default_rng(6)
    phrase = lambda k: " ".join(f"w{k}x{i}" for i in range(6))
    texts = [[phrase(k) for k in rng.choice(400, 40, replace=False)] for _ in range(2500)]
    texts += [[*t[:-1], "a new end"] for t in texts[:50]]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    sets = sketches(docs.withColumn("text_hash", text_hash())).select("code", "signature").checkpoint()
    edges = family_edges(spark, sets).collect()
    assert 50 <= len({frozenset((e.a, e.b)) for e in edges}) <= 60

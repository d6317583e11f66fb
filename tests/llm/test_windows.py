"""Passage removal against a plain version."""

from __future__ import annotations

from oracles import SCHEMA, made_up_documents, plain_words, sha

from macroseries.llm.windows import remove_repeated_passages, repeated_passages


def expected(rows, width=13):
    first: dict[tuple, int] = {}
    for d, text, *_ in rows:
        w = plain_words(text)
        for i in range(len(w) - width + 1):
            key = tuple(w[i : i + width])
            first[key] = min(first.get(key, d), d)
    out = {}
    for d, text, *_ in rows:
        w = plain_words(text)
        gone = set()
        for i in range(len(w) - width + 1):
            if first[tuple(w[i : i + width])] < d:
                gone.update(range(i, i + width))
        out[d] = (len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def test_equals_plain_version(spark, tmp_path):
    rows = made_up_documents()
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages(spark, str(tmp_path)).collect()}
    assert got == expected(rows)
    assert sum(x[1] for x in got.values()) > 500


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(20))
    df = spark.createDataFrame([(None, text, 1), (5, text, 2), (5, text, 3), (7, text, 4), (8, None, 5)], "doc_id long, text string, owner int")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeated_passages(df).collect())
    assert got == [(0, 20, 0), (5, 20, 0), (5, 20, 0), (7, 20, 20), (8, 0, 0)]
    assert remove_repeated_passages(df.limit(0)).collect() == []

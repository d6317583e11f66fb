"""Removal of repeated bytes against a plain version."""

from __future__ import annotations

import random
from collections import Counter

from oracles import SCHEMA, made_up_documents, sha

from macroseries.llm.suffixes import remove_repeated_bytes, repeated_bytes


def expected(texts, length=200):
    data = [(t or "").encode() for t in texts]
    times = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    out = []
    for b in data:
        gone = bytearray(len(b) + 1)
        for i in range(len(b) - length + 1):
            if times[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i in range(len(b)) if gone[i] and (i == 0 or not gone[i - 1]))
        out.append((len(b), sum(gone), runs, sha(bytes(x for x, g in zip(b, gone) if not g))))
    return out


def test_equals_plain_version(spark, tmp_path):
    rng = random.Random(5)
    rows = made_up_documents(seed=2)
    passage = "".join(rng.choice("abcdefé \n\0") for _ in range(900))
    for k in range(40):  # made-up texts that share parts of one passage, some just long enough
        a = rng.randrange(500)
        n = rng.choice([198, 199, 200, 201, 250, 400])
        rows.append((500 + k, "".join(rng.choice("xyz") for _ in range(rng.randrange(300))) + passage[a : a + n] + rng.choice(["", "q" * 50]), "en", "made", 0))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in repeated_bytes(spark, str(tmp_path)).collect()}
    want = dict(zip([r[0] for r in rows], expected([r[1] for r in rows])))
    assert got == want
    assert len({x[2] for x in want.values()}) > 2


def test_odd_rows(spark):
    text = "".join(chr(97 + (i * i) % 23) + str(i) for i in range(100))
    df = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text[1:]), (3, None), (4, "z")], "doc_id long, text string")
    got = sorted(tuple(r)[:4] for r in remove_repeated_bytes(df).fillna(0, ["doc_id"]).collect())
    n = len(text)
    assert got == [(0, n, n, 1), (1, n, n, 1), (1, n, n, 1), (2, n - 1, n - 1, 1), (3, 0, 0, 0), (4, 1, 0, 0)]
    assert remove_repeated_bytes(df.limit(0)).collect() == []

"""Benchmark passages in documents against direct comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from oracles import SCHEMA, lower_ascii, made_up_documents, sha

from macroseries.llm import fmindex
from macroseries.llm.fmindex import FMIndex, benchmark_passages, with_benchmark_passages


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def expected(rows, items, width=10):
    phrases = {}
    for i, text in items:
        w = split(text)
        for k in range(max(1, len(w) - width + 1) if w else 0):
            phrases.setdefault(tuple(w[k : k + width]), set()).add(i)
    out = {}
    for d, text, *_ in rows:
        w, hit, seen = split(text), set(), set()
        for n in {len(p) for p in phrases}:
            for k in range(len(w) - n + 1):
                if (p := tuple(w[k : k + n])) in phrases:
                    hit.update(range(k, k + n))
                    seen |= phrases[p]
        out[d] = (len(w), len(hit), len(seen), sha(",".join(sorted(seen))), bool(hit))
    return out


@pytest.mark.parametrize("part", [1 << 26, 900])
def test_equals_direct_comparison(spark, tmp_path, monkeypatch, part):
    monkeypatch.setattr(fmindex, "PART_BYTES", part)
    rng = random.Random(3)
    rows = made_up_documents(seed=6)
    items = [(f"item{k}", " ".join(split(rows[k][1])[5:40])) for k in range(12)]
    items += [("short", "one two three"), ("one", "onlyword"), ("none", "... !"), ("null", None), ("copy", items[2][1]), ("item10", "B, a; É")]
    for k in range(20):
        passage = rng.choice(items[:14])[1] or ""
        rows.append((700 + k, "Before. " + passage.upper().replace(" ", rng.choice([", ", "\n", " "])) + " after onlyWord", "en", "made", 0))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in benchmark_passages(spark, str(tmp_path)).collect()}
    assert got == expected(rows, items)


def test_clean_text_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "Keep this: one TWO, three! And é this."), (None, None), (2, "")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one two three"), (None, "and É")], "item_id string, text string")
    found = lambda d, i: [tuple(r.found)[:4] for r in with_benchmark_passages(d, i).orderBy("doc_id").collect()]
    assert found(docs, items) == [(0, 0, [], None), (8, 3, ["a"], "Keep this: ! And é this."), (0, 0, [], "")]
    assert [r[1] for r in found(docs, items.limit(0))] == [0, 0, 0]
    assert found(docs.limit(0), items) == []
    with pytest.raises(ValueError, match="'found'"):
        with_benchmark_passages(docs.withColumn("found", docs.text), items)


def test_index_finds_every_place():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 4, 3000).astype(np.int32)
    text[-1] = 0
    index = FMIndex(text, 3)
    for phrase in ([1], [2, 1], [3, 3, 1], [1, 2, 3, 1], [2] * 6):
        low, high = index.search(np.array([[0] * (6 - len(phrase)) + phrase]))
        want = [i for i in range(3000) if text[i : i + len(phrase)].tolist() == phrase]
        assert sorted(index.locate(np.arange(low[0], high[0])).tolist()) == want

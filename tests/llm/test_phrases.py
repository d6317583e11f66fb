"""Collocations against counts over every n-gram of every text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from oracles import SCHEMA, lower_ascii, made_up_documents

from macroseries.llm import phrases
from macroseries.llm.phrases import chunks, collocations
from macroseries.llm.words import words


def expected(rows, longest=4, least=30, best=2000):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", lower_ascii(text)):
            w = re.findall(r"[^ \t]+", piece)
            n[lang] += len(w)
            f.update((lang, *w[i : i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    around = defaultdict(int)
    for (lang, *w), a in found.items():
        for k in range(2, len(w)):
            for i in range(len(w) - k + 1):
                around[(lang, *w[i : i + k])] = max(around[(lang, *w[i : i + k])], a)
    ranked = defaultdict(list)
    for p, a in found.items():
        if 100 * around[p] >= 80 * a and around[p]:
            continue
        lang, *w = p
        parts = [(f[(lang, *w[:k])], f[(lang, *w[k:])]) for k in range(1, len(w))]
        score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
        ranked[lang].append((-score, -a, " ".join(w).encode(), left, right))
    return sorted((lang, k + 1, p.decode(), -a, x, y, n[lang], -s) for lang, own in ranked.items() for k, (s, a, p, x, y) in enumerate(sorted(own)[:best]))


def made_up_texts(seed=3):
    """Made-up texts over a small vocabulary, with copies and long passages."""
    rng = random.Random(seed)
    said = ["New York", "the", "of the", "é ü", "as far as I know", "a", "b", "\tc", "x" * 40]
    text = lambda n: "".join(rng.choice(said) + rng.choice([" ", " ", "  ", "\t", ", ", ". ", "\n"]) for _ in range(n))
    rows = [(rng.choice(["en", "en", "en", "de", None]), text(rng.choice([3, 30, 90]))) for _ in range(150)]
    rows += [("en", rows[0][1])] * 40 + [("de", "la " * 700), ("en", None), ("en", ""), ("en", " ., "), (None, "one")]
    return rows


@pytest.mark.parametrize("bits, longest, least, best", [(13, 4, 30, 2000), (3, 4, 5, 20), (3, 3, 2, 9)])
def test_equals_plain_counting(spark, monkeypatch, bits, longest, least, best):
    monkeypatch.setattr(phrases, "BLOCK_BITS", bits)
    rows = made_up_texts()
    frame = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 chunk", "2 own", "'z' phrase")
    found = collocations(spark, frame, longest, least, best)
    assert sorted(map(tuple, found.collect())) == expected(rows, longest, least, best)


def test_corpus_of_odd_texts(spark):
    rows = made_up_documents()
    found = collocations(spark, spark.createDataFrame(rows, SCHEMA), least=4)
    assert sorted(map(tuple, found.collect())) == expected([(r[2], r[1]) for r in rows], least=4)
    assert collocations(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_chunks_depend_on_content_and_hold_every_ngram_once():
    rng = random.Random(2)
    passage = " ".join(str(rng.randrange(1000)) for _ in range(400))
    texts = ["some words before " + passage, passage + " and after", "a b", "", "word"]
    found = next(words(pa.array(texts), phrases._WORDS, 1 << 20))
    begin, after, stop = chunks(found, 3)
    assert (np.append(begin, len(found.text))[1:] == after).all() and (stop <= len(found.text)).all()
    assert ((stop == after) | (stop == after + 3)).all() and (found.text[begin] == found.text[stop - 1]).all()
    data = found.data.tobytes()
    cut = [data[found.start[a] : found.end[b - 1]] for a, b in zip(begin, stop)]
    assert max(Counter(cut).values()) == 2 and len(cut) - len(set(cut)) >= 5

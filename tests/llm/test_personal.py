"""Personal data against the plain patterns; all numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from oracles import SCHEMA, made_up_documents, sha

from macroseries.llm import personal

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def expected(text):
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    out = [("email", m) for m in EMAIL.finditer(text)]
    out += [("ip", m) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    out += [("card", m) for m in CARD.finditer(text) if 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    out += [("phone", m) for m in PHONE.finditer(text) if 10 <= len(digits(m[0])) <= 15]
    return sorted([(k, m.start(), m.end()) for k, m in out], key=lambda s: (s[1], personal.KINDS.index(s[0])))


def test_fixed_patterns_equal_plain_ones():
    rng = random.Random(1)
    for _ in range(4000):
        text = "".join(rng.choice(["1", "2", "23", ".", ".", "@", "a", "b.c", "+", "-", " ", "(", ")", "é", "4111111111111111", "+1 (555) 010-1234", "10.0.0.1", "x@y.z"]) for _ in range(rng.randint(1, 16)))
        assert personal.fixed_patterns(text) == expected(text), text


@pytest.fixture(scope="module")
def weights():
    return personal.learn()


def test_field_finds_unseen_spans(weights):
    right = told = true = 0
    for text, spans in personal.made_up_sentences(random.Random(99), 300):
        got = personal.added_spans(text, [], weights)
        right, told, true = right + len({*got} & {*spans}), told + len(got), true + len(spans)
    assert right / told > 0.93 and right / true > 0.9, (right, told, true)


def test_chances_sum_over_all_divisions(weights):
    text = "call 555-010-1234"
    found = personal.Candidates(text, 0, len(text))
    chance = personal.span_chances(found, weights)
    covered = sum(chance[k].sum() for k, (i, j) in enumerate(found.spans) if i <= 1 < j)
    assert 0.5 < covered <= 1 + 1e-9 and np.isfinite(chance).all()


def test_documents_and_odd_rows(spark, tmp_path):
    rows = made_up_documents() + [(800, "Write to a.b@mail.example, or 10.0.0.300, 10.0.0.3. Call +1 (555) 010-1234", "en", "made", 0), (801, "é (555) 010-1234 ok", "en", "made", 0), (802, "7" * 20_000, "en", "made", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in personal.personal_data(spark, str(tmp_path)).collect()}
    listed = lambda spans: ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
    for d, text, *_ in rows:
        if d != 802:
            assert got[d].base_sha256 == sha(listed(expected(text or "")))
    assert tuple(got[800])[1:5] == (1, 1, 0, 1) and got[801].spans == "phone:2:16"
    df = spark.createDataFrame([(None,), ("mail a@b.example now",)], "text string")
    assert sorted(r.personal.redacted or "" for r in personal.with_personal_data(df).collect()) == ["", "mail [email] now"]


def test_long_stretches_are_searched_in_pieces(weights, monkeypatch):
    """Invented numbers without a gap: pieces of any length give the spans of the whole stretch."""
    rng = random.Random(7)
    number = lambda: rng.choice(["(555) 010-1234", "555-010-9876", "12", "3.5", "77 1234", "x@y.example", "10.0.0.7", "2021-03-04", "9" * rng.randint(1, 30)])
    for n in (30, 300):
        text = " ".join(number() for _ in range(n))
        base = personal.fixed_patterns(text)
        monkeypatch.setattr(personal, "PIECE_CHARACTERS", 1 << 30)
        whole = personal.added_spans(text, base, weights)
        assert len(whole) > n / 10
        for size in (900, 2500):
            monkeypatch.setattr(personal, "PIECE_CHARACTERS", size)
            assert personal.added_spans(text, base, weights) == whole


def test_memory_does_not_grow_with_a_text_of_numbers(weights):
    import tracemalloc

    rng = random.Random(8)
    text = " ".join(str(rng.randrange(10**4)) for _ in range(20_000))
    tracemalloc.start()
    personal.added_spans(text, personal.fixed_patterns(text), weights)
    assert tracemalloc.get_traced_memory()[1] < 20 << 20
    tracemalloc.stop()

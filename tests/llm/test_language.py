"""Language of documents: held-out accuracy, code-switched text, odd rows."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from macroseries.llm.language import Model, document_languages, learn, learn_languages, predict, with_language


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in document_languages(spark, folder).collect() if r.held_out and truth[r.doc_id]]
    right = np.mean([truth[r.doc_id] == r.lang_pred for r in rows])
    assert len(rows) > 150 and right > 0.97, right


def test_words_of_switched_text():
    texts = ["the cat and the other thing with this"] * 5 + ["der hund und die katze nicht mit einer"] * 5
    model = learn(texts, ["en"] * 5 + ["de"] * 5, rounds=20)
    got = predict(model, pa.array(["\nthe thing\n", "\nund die katze\n", "\nthe cat with und die katze nicht\n"])).to_pylist()
    assert [x["lang"] for x in got[:2]] == ["en", "de"]
    assert 0.5 <= got[2]["score"] < got[1]["score"] <= 1


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(0)
    model = Model(["a", "b"], *[np.zeros(0)] * 3, rng.normal(size=(2, 2)))
    scores = rng.normal(size=(1, 5, 2))
    weight = {}
    for path in np.ndindex(*[2] * 5):
        weight[path] = np.exp(sum(scores[0, t, y] for t, y in enumerate(path)) + sum(model.transitions[a, b] for a, b in zip(path, path[1:])))
    total = sum(weight.values())
    chance, pairs = model.marginals(scores, np.ones((1, 5), dtype=bool))
    for t in range(5):
        assert np.isclose(chance[0, t, 1], sum(w for p, w in weight.items() if p[t]) / total)
    assert np.isclose(pairs[0, 1], sum(w * sum(a == 0 and b == 1 for a, b in zip(p, p[1:])) for p, w in weight.items()) / total)


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, "ab cd", "x"), (2, None, "x"), (3, "", None), (4, "12 ... 34", "y"), (None, "ab", None), (5, "zz yy", "y"), (5, "zz yy", "y")], "doc_id long, text string, lang string")
    got = [(r.doc_id, r.language.lang == "und") for r in with_language(df, learn_languages(df)).collect()]
    assert got == [(1, False), (2, True), (3, True), (4, True), (None, False), (5, False), (5, False)]
    empty = df.limit(0)
    assert with_language(empty, learn_languages(empty)).collect() == []
    assert {r.language.lang for r in with_language(df, learn_languages(empty)).collect()} == {"und"}


def test_learns_from_the_whole_length_of_texts(spark):
    menu = "home search contact login " * 150
    body = {"en": "the cat and the other thing with this ", "de": "der hund und die katze nicht mit einer "}
    rows = [(k, menu + f"{k} " + body[lang] * 2000, lang) for k in range(30) for lang in body]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    got = predict(model, pa.array([f"\n{x}\n" for x in body.values()])).to_pylist()
    assert [x["lang"] for x in got] == list(body) and min(x["score"] for x in got) > 0.9


def test_sample_stays_bounded_without_ids(spark, monkeypatch):
    monkeypatch.setattr("macroseries.llm.language.learn", lambda texts, labels: labels)
    rows = [(None, f"text {k}", "en") for k in range(1500)] + [(None, "always the same", "de")] * 1500
    labels = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert 120 < labels.count("en") < 280 and labels.count("de") == 1


def test_parts_of_a_long_text_give_the_same_answer(monkeypatch):
    body = ["the cat and the other thing with this ", "der hund und die katze nicht mit einer "]
    model = learn([b * 5 for b in body], ["en", "de"], rounds=20)
    texts = pa.array([f"\n{body[0] * 300}{body[1] * 700}\n", "\nthe cat\n", f"\n{body[0] * 900}\n"])
    whole = predict(model, texts).to_pylist()
    monkeypatch.setattr("macroseries.llm.language.SLICE_BYTES", 100)
    monkeypatch.setattr("macroseries.llm.language.parts.__defaults__", (512,))
    for a, b in zip(whole, predict(model, texts).to_pylist()):
        assert a["lang"] == b["lang"] and np.isclose(a["score"], b["score"])
    assert [x["lang"] for x in whole] == ["de", "en", "en"]

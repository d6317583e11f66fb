"""The corpus pipeline on small made-up documents."""

from __future__ import annotations

import os
import random
import zlib

from oracles import SCHEMA, made_up_documents, sha

import corpus_pipeline


def test_stages(spark, tmp_path):
    filler = made_up_documents(seed=12, n=30)[:30]
    passage = " ".join(f"question{i}" for i in range(14))
    text = " ".join(f"plain{i}" for i in range(60))
    rows = [(k, f"unique{k} words{k} here{k} " + (t or "x"), lang, s, n) for k, t, lang, s, n in filler]
    rows += [(100, text, "en", "a", 1), (101, text + " more", "en", "a", 1), (102, "12 34 ...", None, "a", 1), (103, None, "en", "a", 0),
             (104, f"Before it. {passage} after it.", None, "a", 1), (105, "Mail to someone@mail.example today.", "en", "a", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {100, 104, 105} <= got.keys() and not {101, 102, 103} & got.keys()
    assert got[104].decoded_sha256 == sha("Before it.  after it.") and got[105].decoded_sha256 == sha("Mail to [email] today.")
    assert got[100].decoded_sha256 == sha(text) and len(got[100].ids) == got[100].n_tokens


def test_stages_take_odd_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            out = stage(spark, table, folder)
            assert out.columns == docs.columns or "ids" in out.columns
            assert (out.count() > 0) == (table is docs)


def test_copies_from_four_fifths_up_are_dropped(spark):
    words = [f"plain{i}" for i in range(100)]
    changed = lambda *at: " ".join("new" if i in at else w for i, w in enumerate(words))
    rows = [(1, changed(), "en", "a", 1), (2, changed(30, 60), "en", "a", 1), (3, changed(20, 45, 70), "en", "a", 1)]  # 86 of 106 and 81 of 111 shingles shared with the first
    got = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(r.doc_id for r in got) == [1, 3]


def test_documents_stay_when_no_language_is_known(spark):
    rows = [(1, "Some plain words", None, "a", 1), (2, "中文", None, "a", 1), (3, "12 34 ...", None, "a", 1), (4, None, None, "a", 0), (5, "", None, "a", 0)]
    held_out = next(k for k in range(10, 99) if zlib.crc32(str(k).encode()) % 4 == 2)
    for extra in ([], [(held_out, "More words", "en", "a", 1)]):
        got = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows + extra, SCHEMA), "").collect()
        assert sorted((r.doc_id, r.lang) for r in got) == [(1, None), (2, None)] + [(r[0], r[2]) for r in extra]


def test_rows_that_share_an_id(spark):
    text = lambda name, end="": " ".join(f"{name}{i}" for i in range(60)) + end
    rows = [(1, text("a")), (2, text("a", " more")), (2, text("b")), (3, text("c")), (3, text("c")), (4, text("d")), (4, text("d", " more")), (None, text("e")), (None, text("e")), (None, text("f"))]
    docs = spark.createDataFrame([(k, t, "en", "a", 1) for k, t in rows], SCHEMA)
    got = [(r.doc_id, r.text[0]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=lambda x: x[1]) == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (None, "e"), (None, "f")]


def test_columns_of_any_name_are_kept(spark, tmp_path):
    names = ["language", "Found", "personal", "text_hash", "hits"]
    rows = [(k, f"Some {w} words to keep", "en", "a", 1, *names) for k, w in enumerate(["first", "second", "third"])]
    docs = spark.createDataFrame(rows, SCHEMA + "".join(f", {n} string" for n in names))
    spark.createDataFrame([("q", "another text")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted(tuple(r)[5:] for r in docs.collect()) == [tuple(names)] * 3


def test_token_ids_carry_the_language_of_the_text(spark, tmp_path):
    rng = random.Random(4)
    common = {"en": "the house stands with three windows and that which they thought would be there".split(),
              "de": "das haus steht mit drei fenstern und nicht weil sie dachten es würde dort sein".split()}
    # Made-up sentences; the last document of either language has no label or a wrong one.
    rows = [(k, " ".join(rng.choices(common[lang], k=60)), lang, "a", 1) for k, lang in enumerate(["en", "de"] * 30)]
    rows[-2], rows[-1] = (*rows[-2][:2], None, "a", 1), (*rows[-1][:2], "en", "a", 1)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", "another text")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r.lang for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got == {k: ["en", "de"][k % 2] for k in range(60)}

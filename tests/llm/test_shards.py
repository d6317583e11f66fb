"""Sharding: equal texts together, near equal sizes, slots without gaps."""

from __future__ import annotations

import zlib
from collections import defaultdict

from oracles import SCHEMA, made_up_documents

from macroseries.llm import shards
from macroseries.llm.shards import deal_documents, longest_first, sharded_documents


def check(found, texts, n):
    """What holds for any dealing into n shards; returns the load of each."""
    assert sorted(r.doc_id for r in found) == sorted(d for d, _ in texts)
    of_text, slots, loads = defaultdict(set), defaultdict(list), [0] * n
    by_id = dict(texts)
    for r in found:
        data = (by_id[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        of_text[data].add(r.shard)
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
    assert all(len(s) == 1 for s in of_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return loads


def test_the_least_loaded_shard_gets_the_next_largest_unit():
    assert longest_first([3, 9, 4, 8, 5], 2) == [0, 0, 0, 1, 1]
    assert longest_first([], 3) == []
    assert longest_first([7, 7, 7], 3) == [0, 1, 2]


def test_odd_rows(spark):
    rows = made_up_documents(n=200)
    found = deal_documents(spark, spark.createDataFrame(rows, SCHEMA).withColumnsRenamed({"lang": "shard", "source": "size"}), 5).collect()
    loads = check(found, [(r[0], r[1]) for r in rows], 5)
    assert max(loads) - min(loads) <= max(r.size for r in found)


def test_bundles_and_pieces_keep_the_sizes_near_equal(spark, monkeypatch):
    monkeypatch.setattr(shards, "PARTS_PER_SHARD", 16)
    monkeypatch.setattr(shards, "PIECE_ROWS", 64)
    rows = [(k, f"text number {k % 2500} " + "x" * (k % 37)) for k in range(5000)] + [(5000 + k, "copy " * 40) for k in range(200)]
    loads = check(deal_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), 4).collect(), rows, 4)
    assert max(loads) <= 1.02 * min(loads)


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    rows = [(None, "a"), (None, "a"), (1, "a"), (1, "a"), (2, None), (3, "")]
    found = deal_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert len({r.shard for r in found if r.size == 9}) == 1 and len({r.shard for r in found if r.size == 8}) == 1
    assert sorted((r.shard, r.slot) for r in found if r.size == 9) == [(r.shard, k) for k, r in enumerate(x for x in found if x.size == 9)]
    assert deal_documents(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_the_job_has_its_columns(spark, tmp_path):
    spark.createDataFrame(made_up_documents(), SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = sharded_documents(spark, str(tmp_path))
    assert dict(found.dtypes) == {"doc_id": "bigint", "size": "bigint", "text_crc32": "bigint", "law": "string", "shard": "int", "slot": "bigint", "grown_shard": "int"}
    assert {r.law for r in found.collect()} == {"bytes"}

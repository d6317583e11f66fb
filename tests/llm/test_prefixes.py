"""The trie of conversations against a plain one built turn by turn."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from oracles import sha

from macroseries.llm import prefixes
from macroseries.llm.prefixes import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def expected(rows, conv_ids=()):
    turns = {c: [] for c in conv_ids}
    for c, turn, role, text in rows:
        if c is not None:
            turns.setdefault(c, []).append((turn is not None, turn, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c, own in turns.items():
        path = tuple(t[2:] for t in sorted(own, key=lambda t: (t[0], t[1] or 0, t[2:])))
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
        ends[path].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = []

    def walk(node):
        below = [walk(x) for x in children[node]]
        leaves = sum(x[0] for x in below) or 1
        saved = sum(x[1] for x in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below), leaves, saved, sha(",".join(map(str, sorted(ends[node]))))))
        return leaves, saved

    if members:
        walk(())
    return sorted(out)


def made_up_conversations(n=60, longest=21, seed=4):
    """Made-up chat turns; many conversations begin alike, some are copies."""
    rng = random.Random(seed)
    said = [("user", "hé"), ("assistant", "well, yes"), ("user", None), (None, "no"), ("user", "why")]
    rows = []
    for c in range(n):
        for turn in range(rng.choice([1, 2, 3, 5, longest])):
            rows.append((c * 3, turn, *said[0 if rng.random() < 0.7 else rng.randrange(5)]))
    rows += [(1000 + k, t, *said[t % 5]) for k in range(9) for t in range(6)]
    return rows


@pytest.mark.parametrize("block, bits", [(prefixes.BLOCK, prefixes.RUN_BITS), (4, 2)])
def test_equals_a_trie_built_turn_by_turn(spark, monkeypatch, block, bits):
    monkeypatch.setattr(prefixes, "BLOCK", block)
    monkeypatch.setattr(prefixes, "RUN_BITS", bits)
    rows = made_up_conversations()
    random.Random(1).shuffle(rows)
    found = prefix_trie(spark, spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 depth", "2 block", "3 owner"))
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_odd_rows_and_conversations_without_turns(spark):
    rows = [(5, None, "user", "b"), (5, None, "user", "a"), (5, 1, None, None), (5, 1, None, None), (6, 1, "user", "a"), (6, 2, "user", "b"), (None, 1, "user", "x"), (-3, -700, "user", "a"), (-3, 900, "user", "b")]
    ids = [(7,), (8,), (5,), (None,)]
    found = prefix_trie(spark, spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(ids, "conv_id long"))
    assert sorted(map(tuple, found.collect())) == expected(rows, (7, 8, 5))


def test_without_conversations(spark):
    assert prefix_trie(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    assert [tuple(r)[:4] for r in prefix_trie(spark, spark.createDataFrame([], SCHEMA), spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()] == [(2, 0, None, 2)]

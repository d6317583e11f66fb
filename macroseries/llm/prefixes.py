"""A prefix trie of conversations, for reusing what conversations begin with.

The trie is built after the recursion of van Emde Boas: sequences of turns are
cut at half depth, the cut prefixes get names, the upper trie and the forests
below it are built by themselves, each in the same way, and then the totals of
the forests are grafted upward.  All parts of one height are worked on at the
same time, so the number of steps grows with the logarithm of the longest
conversation.

The name of a prefix combines hashes of its turns and their places, so a part
can be named without waiting for the parts above it.  Afterwards a node goes by
the smallest conversation that runs through it and by its depth, and of equal
conversations only the smallest one is kept for grafting.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.llm.graph import stored

#: Turns of a conversation that are numbered or named together; longer conversations are spread over tasks.
BLOCK = 256
#: Characters of a text that order turns of the same number; texts that agree so far are ordered by hash.
ORDER_CHARACTERS = 32
#: Members of a node are listed in runs that span this many bits of the id.
RUN_BITS = 12
_NODE = ["depth", "name1", "name2"]


def _running(rows: DataFrame, order: list, values: list[str], total, join) -> DataFrame:
    """Running totals of columns over each conversation, found for each of its blocks first.

    ``total`` is the aggregate and ``join`` puts two totals together.
    """
    inside = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*[total(v).alias(v) for v in values])
    before = blocks.select("conv_id", "block", *[F.coalesce(total(v).over(earlier), F.lit(0)).alias(f"{v}_before") for v in values])
    rows = rows.withColumns({v: total(v).over(inside) for v in values}).join(before, ["conv_id", "block"])
    return rows.withColumns({v: join(F.col(v), F.col(f"{v}_before")) for v in values})


def named_prefixes(conversations: DataFrame) -> DataFrame:
    """Per turn its ``depth`` (from 1), the name of the prefix that it ends, and its length in characters."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), F.substring(text, 1, ORDER_CHARACTERS).alias("head"),
        F.xxhash64(role, text).alias("hash1"), F.xxhash64(text, F.lit(1), role).alias("hash2"), F.length(text).cast("long").alias("chars"))
    turns = turns.withColumns({"depth": F.lit(1).cast("long"), "block": F.floor(F.col("turn") / BLOCK)}).fillna({"block": -(1 << 62)})
    order = [F.asc_nulls_first("turn"), "role", "head", "hash1", "hash2"]
    turns = _running(turns, order, ["depth"], F.sum, lambda a, b: a + b).select("conv_id", "depth", "hash1", "hash2", "chars")
    placed = turns.select("conv_id", "depth", "chars", F.floor(F.col("depth") / BLOCK).alias("block"), F.xxhash64("depth", "hash1").alias("name1"), F.xxhash64("hash2", "depth").alias("name2"))
    return _running(placed, ["depth"], ["name1", "name2"], F.bit_xor, lambda a, b: a.bitwiseXOR(b)).select("conv_id", *_NODE, "chars")


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    The ids come in sorted runs and pass through the digest one run after the
    other, so a node may have any number of them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [*_NODE, "ends_sha256"])

        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if key == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield table(done)
        if node is not None:
            yield table([(*node, state.hexdigest())])

    runs = ends.groupBy(*_NODE, F.shiftright("conv_id", RUN_BITS).alias("run")).agg(F.concat_ws(",", F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))).alias("ids"))
    ordered = runs.repartition(*_NODE).sortWithinPartitions(*_NODE, "run").select(*_NODE, "ids")
    return ordered.mapInArrow(digest, "depth long, name1 long, name2 long, ends_sha256 string")


def graft_totals(spark: SparkSession, nodes: DataFrame, paths: DataFrame, totals: list[str]) -> DataFrame:
    """Sum columns of ``nodes`` over the subtree of each node.

    ``nodes`` has ``conv_id``, ``depth`` and the columns; ``paths`` tells for
    each distinct conversation and depth the ``owner``, the conversation that
    the node there goes by.  In each round the tries of one height are done;
    every forest below one adds its roots' totals to the nodes above them.
    """
    height, span = nodes.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0], 1
    nodes = nodes.select("conv_id", "depth", *totals)
    while span <= height:
        roots = nodes.where(F.col("depth") % (2 * span) == span).select("conv_id", F.expr(f"depth div {span} - 1").alias("part"), *totals)
        above = paths.withColumn("part", F.expr(f"depth div {span}")).join(roots, ["conv_id", "part"]).select(F.col("owner").alias("conv_id"), "depth", *totals)
        nodes = stored(spark, nodes.unionAll(above).groupBy("conv_id", "depth").agg(*[F.sum(t).alias(t) for t in totals]), "grafted")
        span *= 2
    return nodes


def prefix_trie(spark: SparkSession, conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """The trie of all distinct beginnings of conversations.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out.  Turns are ordered by number, a missing one first; turns of the same
    number by role and text.  A null role or text is empty; rows without
    ``conv_id`` take no part.  Repeated rows are turns of their own.
    ``conv_ids`` names further conversations, which may have no turns at all.

    Returns a row for every distinct sequence of first turns, the empty one (the
    root) included: ``conv_id`` (the smallest conversation that begins so),
    ``depth`` (its turns), ``parent_conv_id``, ``n_convs`` (conversations that
    begin so), ``n_children``, ``n_leaves`` (nodes without children in the
    subtree), ``saved_tokens`` (characters that need no second reading if every
    node of the subtree is read once) and ``ends_sha256`` (of the conversations
    that end here).  Without conversations there is no root either.
    """
    turns = named_prefixes(conversations)
    everyone = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null")
    everyone = (everyone if conv_ids is None else everyone.unionAll(conv_ids.select(F.col("conv_id").cast("long")).where("conv_id is not null"))).distinct()
    zero = F.lit(0).cast("long")
    members = stored(spark, turns.unionAll(everyone.select("conv_id", *[zero.alias(c) for c in (*_NODE, "chars")])), "prefixes")

    nodes = stored(spark, members.groupBy(*_NODE).agg(F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.max("chars").alias("chars")), "nodes")
    ends = members.groupBy("conv_id").agg(F.max(F.struct(*_NODE)).alias("end")).select("conv_id", "end.*")
    distinct = ends.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id")).select("conv_id")
    paths = members.join(distinct, "conv_id").join(nodes.select(*_NODE, "owner"), _NODE).select("conv_id", "depth", "owner")
    paths = stored(spark, paths, "paths")

    parents = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("owner").alias("parent_conv_id"))
    nodes = nodes.withColumnRenamed("owner", "conv_id").join(parents, ["conv_id", "depth"], "left")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["conv_id", "depth"], "left").fillna({"n_children": 0})
    nodes = nodes.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("chars")})
    nodes = stored(spark, nodes, "nodes")

    totals = graft_totals(spark, nodes, paths, ["n_leaves", "saved_tokens"])
    nodes = nodes.drop("n_leaves", "saved_tokens").join(totals, ["conv_id", "depth"]).join(member_digests(ends), _NODE, "left")
    nobody = hashlib.sha256().hexdigest()
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"))

"""The trie of all conversations' shared beginnings, with totals over every subtree.

A node is a distinct sequence of turns that some conversation begins with. Totals come from tree contraction: in each
phase all unary chains are compressed by pointer jumping and all leaves are raked into their parents, each a join over
the nodes that are left, until none is. The phases are then undone from the last to the first to give the compressed
nodes their totals. A trie of n leaves takes at most about log2(n) phases, however deep it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.llm.rows import checkpointed, written

# Conversations without an id count as one with this id.
NO_ID = -(2**63)
# Conversation ids that one row of ``ended_conversations`` lists at most.
LISTED = 50_000
_U = np.uint64
# Two odd multipliers, so that a beginning's two 64-bit hashes agree by chance only once in about 2**126.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_MASK = 2**64 - 1


def number_turns(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``conv``, ``depth`` (1 for a conversation's first turn), ``role``, ``text`` and two hashes each of the turns up
    to this one (``a``, ``b``) and before it (``before_a``, ``before_b``; 0 for none).

    Turns are ordered by ``turn`` (nulls first), then role and text; a null role or text is empty. Rows are sorted over
    all partitions, and each partition starts from what the ones before it hold of its first conversation, so a
    conversation of any length is spread over tasks.
    """
    spark = turns.sparkSession
    rows = turns.select(
        F.coalesce(F.col(conversation).cast("long"), F.lit(NO_ID)).alias("conv"), F.col(turn).alias("turn"),
        *(F.coalesce(c, F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))),
    )
    order = ["conv", F.col("turn").asc_nulls_first(), "role", "text"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    hashes = [F.xxhash64(F.lit(seed), "role", "text").alias(f"turn_{seed}") for seed in (1, 2)]
    # The borders between partitions must stay where they are for the second pass.
    ordered = checkpointed(ordered.select("conv", "role", "text", *hashes))

    def prefixes(batch: pa.RecordBatch, before: tuple[int, int, np.ndarray]):
        """Depths and hashes of a batch's rows; ``before`` is the last row's conversation, depth and hashes."""
        conv, rows = batch["conv"].to_numpy(), np.arange(batch.num_rows)
        hashes = np.stack([batch[name].to_numpy().view(_U) for name in ("turn_1", "turn_2")])
        starts = np.append(conv[:1] != before[0], conv[1:] != conv[:-1])
        first = np.maximum.accumulate(np.where(starts, rows, 0))
        goes_on = (first == 0) & ~starts[0]
        powers, inverse = (
            np.stack([np.cumprod(np.append(_U(1), np.full(len(rows), pow(base, sign, 2**64), _U)), dtype=_U) for base in _BASES])
            for sign in (1, -1)
        )
        sums = np.cumsum(np.insert(hashes * inverse[:, :-1], 0, 0, axis=1), axis=1, dtype=_U)
        found = (sums[:, 1:] - sums[:, first]) * powers[:, :-1] + goes_on * before[2][:, None] * powers[:, 1:]
        return conv, rows - first + 1 + goes_on * before[1], found

    nothing = (None, 0, np.zeros(2, _U))

    def last_of(batches: Iterable[pa.RecordBatch]):
        before, whole = nothing, None
        for batch in batches:
            if batch.num_rows:
                conv, depth, found = prefixes(batch, before)
                whole = conv[0] if whole is None else whole
                before = int(conv[-1]), int(depth[-1]), found[:, -1]
        if whole is not None:
            row = TaskContext.get().partitionId(), int(whole), before[0], before[1], *(int(h) for h in before[2].view(np.int64))
            yield pa.RecordBatch.from_pylist([dict(zip(("part", "first", "last", "depth", "a", "b"), row, strict=True))])

    thin = ordered.select("conv", "turn_1", "turn_2")
    # One row per partition comes to the driver.
    borders = sorted(thin.mapInArrow(last_of, "part long, first long, last long, depth long, a long, b long").collect())
    starts, before = {}, nothing
    for part, first, last, depth, *own in borders:
        starts[part] = before
        hashes = np.array(own, np.int64).view(_U)
        if first == last == before[0]:
            powers = np.array([pow(base, depth, 2**64) for base in _BASES], _U)
            depth, hashes = depth + before[1], hashes + before[2] * powers
        before = last, depth, hashes
    shared = spark.sparkContext.broadcast(starts)

    def number(batches: Iterable[pa.RecordBatch]):
        before = shared.value.get(TaskContext.get().partitionId(), nothing)
        for batch in batches:
            if batch.num_rows:
                conv, depth, found = prefixes(batch, before)
                earlier = np.concatenate([before[2][:, None], found[:, :-1]], axis=1) * (depth > 1)
                before = int(conv[-1]), int(depth[-1]), found[:, -1]
                yield pa.RecordBatch.from_arrays(
                    [batch["conv"], pa.array(depth), batch["role"], batch["text"], *(pa.array(h.view(np.int64)) for h in (*found, *earlier))],
                    names=["conv", "depth", "role", "text", "a", "b", "before_a", "before_b"],
                )

    return ordered.mapInArrow(number, "conv long, depth long, role string, text string, a long, b long, before_a long, before_b long")


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sums of ``values`` over its subtree, for every row of ``tree`` (``node``, ``parent``, values).

    ``parent`` is null for roots. Nodes are unique and not null; their type may be any that can be compared.
    """
    spark, phases = tree.sparkSession, []
    left = written(spark, tree.select("node", "parent", *values), "trie-left")
    while True:
        children = left.where("parent IS NOT NULL").groupBy("parent").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("child"))
        children = written(spark, children, "trie-children")
        state = (
            left.join(children.withColumnRenamed("parent", "node"), "node", "left")
            .join(children.select("parent", F.col("n").alias("siblings")), "parent", "left")
            .select("node", "parent", "child", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("siblings", F.lit(0)).alias("siblings"), *values)
        )
        state = written(spark, state, "trie-state")
        chains = compressed(state.where("n = 1"), values)

        # A chain hangs its end on its own parent and gives it what the chain held.
        tops = state.where("n = 1 AND siblings != 1").select("node", F.col("parent").alias("above"), F.lit(True).alias("chained"))
        tops = chains.join(tops, "node").select(F.col("end").alias("node"), "above", "chained", *(F.col(v).alias(f"chain_{v}") for v in values))
        ends = state.where("n != 1").join(tops, "node", "left").select(
            "node", "n", F.when(F.col("chained"), F.col("above")).otherwise(F.col("parent")).alias("parent"), *values,
            *((F.coalesce(f"chain_{v}", F.lit(0)) + F.when(F.col("n") == 0, F.col(v)).otherwise(0)).alias(f"given_{v}") for v in values),
        )
        ends = written(spark, ends, "trie-ends")
        phases.append((ends.where("n = 0").select("node", *values), chains))

        given = ends.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(*(F.sum(f"given_{v}").alias(f"given_{v}") for v in values))
        left = ends.where("n > 1").select("node", "parent", *values).join(given, "node", "left")
        left = left.select("node", "parent", *((F.col(v) + F.coalesce(f"given_{v}", F.lit(0))).alias(v) for v in values))
        left = written(spark, left, "trie-left")
        if left.isEmpty():
            break

    totals = None
    for leaves, chains in reversed(phases):
        known = leaves if totals is None else totals.union(leaves)
        below = known.select(F.col("node").alias("end"), *(F.col(v).alias(f"below_{v}") for v in values))
        expanded = chains.join(below, "end").select("node", *((F.col(v) + F.col(f"below_{v}")).alias(v) for v in values))
        totals = written(spark, known.union(expanded), "trie-totals")
    return totals


def compressed(chains: DataFrame, values: list[str]) -> DataFrame:
    """For each node with one child: the first node below it that has none or several (``end``) and the sums of
    ``values`` from the node to just above that end. Every round doubles the distance that all nodes look ahead.
    """
    spark = chains.sparkSession
    ahead = chains.select("node", F.col("child").alias("end"), F.lit(False).alias("done"), *values)
    while True:
        ahead = written(spark, ahead, "trie-chains")
        moving = ahead.where("NOT done")
        if moving.isEmpty():
            return ahead.drop("done")
        further = ahead.select(
            F.col("node").alias("end"), F.col("end").alias("next"), F.col("done").alias("next_done"), *(F.col(v).alias(f"next_{v}") for v in values)
        )
        jumped = moving.join(further, "end", "left").select(
            "node", F.coalesce("next", "end").alias("end"), F.coalesce("next_done", F.lit(True)).alias("done"),
            *((F.col(v) + F.coalesce(f"next_{v}", F.lit(0))).alias(v) for v in values),
        )
        ahead = ahead.where("done").union(jumped)


def conversation_trie(numbered: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of ``number_turns``'s conversations: its nodes, and where every conversation ends.

    ``conversations`` adds conversations that may have no turns, by the ids in its first column; null is an id of its
    own. A node is named by its ``depth`` and by the smallest id of the conversations that begin with its
    turns, ``conv_id``. Nodes have ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes in its subtree, itself included) and ``saved_characters``: what storing each shared turn once saves
    in its subtree. The second result has ``conv``, and ``conv_id`` and ``depth`` of the node that holds exactly its
    turns. Without conversations both are empty. Beginnings are told apart by two 64-bit hashes.
    """
    spark = numbered.sparkSession
    everyone = numbered.where("depth = 1").select("conv")
    if conversations is not None:
        given = F.col(conversations.columns[0]).cast("long")
        everyone = everyone.union(conversations.select(F.coalesce(given, F.lit(NO_ID)))).distinct()
    turns = numbered.select("conv", "depth", "a", "b", "before_a", "before_b", F.length("text").cast("long").alias("size"))
    # Every conversation begins with no turns: the root.
    roots = everyone.selectExpr("conv", "0L AS depth", "0L AS a", "0L AS b", "NULL AS before_a", "NULL AS before_b", "0L AS size")
    turns = written(spark, turns.union(roots), "trie-turns")

    held = turns.groupBy("depth", "a", "b").agg(
        F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *(F.first(c).alias(c) for c in ("before_a", "before_b", "size")),
    )
    held = written(spark, held, "trie-nodes")
    above = held.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("before_a"), F.col("b").alias("before_b"), F.col("conv_id").alias("parent_conv_id"))
    nodes = held.join(above, ["depth", "before_a", "before_b"], "left").select(
        F.struct("conv_id", "depth").alias("node"),
        F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))).alias("parent"),
        "n_convs", ((F.col("n_convs") - 1) * F.col("size")).alias("saved_characters"),
    )
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
    nodes = written(spark, nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")), "trie-nodes")

    values = ["n_leaves", "saved_characters"]
    totals = subtree_sums(nodes, values)
    named = nodes.drop(*values).join(totals, "node").select(
        given_id("node.conv_id").alias("conv_id"), "node.depth", given_id("parent.conv_id").alias("parent_conv_id"), "n_convs", "n_children", *values
    )
    last = turns.groupBy("conv").agg(F.max(F.struct("depth", "a", "b")).alias("last")).select("conv", "last.*")
    ends = last.join(held.select("depth", "a", "b", "conv_id"), ["depth", "a", "b"])
    return named, ends.select(given_id("conv").alias("conv"), given_id("conv_id").alias("conv_id"), "depth")


def given_id(column: str) -> Column:
    return F.when(F.col(column) != NO_ID, F.col(column))


def ended_conversations(ends: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``convs``: the conversations that end at each node, in ascending order (null first).

    A node at which very many end has several rows, whose order is that of ``convs[0]``; none lists more than
    ``LISTED``, so no task holds them all.
    """
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "depth", "conv")]
    ordered = ends.select("conv_id", "depth", "conv").repartitionByRange(*order).sortWithinPartitions(*order)

    def lists(batches: Iterable[pa.RecordBatch]):
        node, convs = None, []
        for batch in batches:
            rows = []
            for *at, conv in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if at != node or len(convs) == LISTED:
                    if convs:
                        rows.append((*node, convs))
                    node, convs = at, []
                convs.append(conv)
            yield listed(rows)
        if convs:
            yield listed([(*node, convs)])

    def listed(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        types = pa.int64(), pa.int64(), pa.list_(pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["conv_id", "depth", "convs"])

    return ordered.mapInArrow(lists, "conv_id long, depth long, convs array<long>")


def digest_ends(ends: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` and ``ends_sha256``: the digest of the comma-joined ids of the conversations that end at
    each node. The lists of a node are read one after the other, since a digest has to be.
    """
    rows = ended_conversations(ends).withColumn("first", F.get("convs", F.lit(0)))
    rows = rows.select("conv_id", "depth", "first", F.array_join(F.col("convs").cast("array<string>"), ",", "").alias("ids"))
    rows = rows.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", F.col("first").asc_nulls_first())

    def digests(batches: Iterable[pa.RecordBatch]):
        node, digest = None, None
        for batch in batches:
            done = []
            for *at, ids in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "ids")), strict=True):
                if at == node:
                    digest.update(b",")
                else:
                    done += [(*node, digest.hexdigest())] if digest else []
                    node, digest = at, hashlib.sha256()
                digest.update(ids.encode())
            yield named(done)
        if digest:
            yield named([(*node, digest.hexdigest())])

    def named(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], names=["conv_id", "depth", "ends_sha256"]
        )

    return rows.mapInArrow(digests, "conv_id long, depth long, ends_sha256 string")

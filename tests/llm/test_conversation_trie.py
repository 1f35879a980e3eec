"""The conversation trie against a direct version on made-up chats."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from plateflow.llm import conversation_trie as trie


def direct_trie(chats: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Nodes with their totals and digests, from each conversation's turns in order."""
    members, ended = defaultdict(list), defaultdict(list)
    for conv in sorted(chats):
        for depth in range(len(chats[conv]) + 1):
            members[tuple(chats[conv][:depth])].append(conv)
        ended[tuple(chats[conv])].append(conv)
    children, totals = defaultdict(int), defaultdict(lambda: [0, 0])
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            totals[node[:depth]][0] += not children[node]
            totals[node[:depth]][1] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return sorted(
        (
            convs[0], len(node), members[node[:-1]][0] if node else -1, len(convs), children[node], *totals[node],
            hashlib.sha256(",".join(map(str, ended[node])).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def found_trie(numbered, ids=None):
    nodes, ends = trie.conversation_trie(numbered, ids)
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in trie.digest_ends(ends).collect()}
    return sorted(
        (
            r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves,
            r.saved_characters, digests.get((r.conv_id, r.depth), hashlib.sha256().hexdigest()),
        )
        for r in nodes.collect()
    )


@pytest.mark.parametrize("listed", [50_000, 3])
def test_trie_equals_direct_version(spark, monkeypatch, listed):
    # Made-up chats with common beginnings, whole copies, one chat that is very long, and null roles and texts.
    monkeypatch.setattr(trie, "LISTED", listed)
    pick = random.Random(1)
    chats: dict[int, list] = {}
    for conv in range(150):
        start = list(chats[pick.randrange(conv)]) if conv and pick.random() < 0.8 else []
        start = start[: pick.randrange(len(start) + 1)] if pick.random() < 0.7 else start
        chats[conv] = start + [(pick.choice(["user", "", "bot"]), pick.choice(["", "é", "hi", "hello"])) for _ in range(pick.randrange(4))]
    chats[150] = chats[7] + [("user", str(i % 3)) for i in range(300)]
    chats[151] = chats[150][:200]
    rows = [(conv, i or None, role or None, text or None, "mine") for conv, turns in chats.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(8)
    ids = spark.createDataFrame([(conv,) for conv in chats], "conv_id long")
    assert found_trie(trie.number_turns(table), ids) == direct_trie(chats)


def test_ties_nulls_and_no_rows(spark):
    rows = [(None, 1, "user", "b"), (None, 1, "user", "a"), (3, None, "user", "a"), (3, 1, "user", "b"), (3, 1, "user", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes, ends = trie.conversation_trie(trie.number_turns(table))
    # The chat without an id begins like the other, so it names their common beginnings.
    assert sorted((r.depth, r.conv_id or 0, r.n_convs) for r in nodes.collect()) == [(0, 0, 2), (1, 0, 2), (2, 0, 2), (3, 3, 1)]
    assert sorted((r.conv or 0, r.depth) for r in ends.collect()) == [(0, 2), (3, 3)]
    nodes, ends = trie.conversation_trie(trie.number_turns(table.limit(0)))
    assert nodes.count() == ends.count() == trie.digest_ends(ends).count() == 0

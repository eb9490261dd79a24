"""The trie of shared conversation beginnings against a brute-force walk over every prefix."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from wayline.llm import conversation_trie
from wayline.llm.conversation_trie import conversation_nodes

TURNS = "conv_id long, turn long, role string, text string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Rows of ``conversation_nodes`` from each conversation's (role, text) turns in order."""
    members = collections.defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    saved, leaves, children = collections.Counter(), collections.Counter(), collections.Counter()
    for node in members:
        children[node[:-1]] += bool(node)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
            leaves[node[:depth]] += children[node] == 0
    rows = set()
    for node, convs in members.items():
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), children[node], leaves[node], saved[node], digest))
    return rows


# Made-up chat turns.
SAID = ["hello there", "hello there friend", "", "what is the time", "ok"]


@pytest.mark.parametrize("run", [2, 4096])
def test_nodes_match_brute_force(spark, monkeypatch, run):
    monkeypatch.setattr(conversation_trie, "RUN", run)
    rng = random.Random(run)
    conversations = {}
    for conv in range(150):
        base = conversations.get(rng.randrange(conv) if conv else -1, [])
        own = [(rng.choice(["user", "assistant"]), rng.choice(SAID)) for _ in range(rng.randrange(6))]
        conversations[conv] = base[: rng.randrange(len(base) + 1)] + own
    conversations |= {200 + i: conversations[7] for i in range(40)} | {300: [("user", "long chat")] * 60}
    rows = [(c, i, r or None, t or None) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "no conversation")]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None, 3]], "conv_id long")
    found = conversation_nodes(spark.createDataFrame(rows, TURNS), ids).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_force(conversations)


def test_turns_without_place_and_repeated_rows(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 2, "user", "b"), (1, 2, "user", "a"), (2, 0, "", "")]
    expected = brute_force({1: [("", ""), ("user", "a"), ("user", "b"), ("user", "b")], 2: [("", "")]})
    assert set(map(tuple, conversation_nodes(spark.createDataFrame(rows, TURNS)).collect())) == expected


def test_tables_without_turns(spark):
    empty = spark.createDataFrame([], TURNS)
    assert conversation_nodes(empty).collect() == []
    only_ids = conversation_nodes(empty, spark.createDataFrame([(5,), (4,)], "conv_id long")).collect()
    assert set(map(tuple, only_ids)) == brute_force({5: [], 4: []})

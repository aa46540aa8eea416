"""The tree of conversations against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from hearth.llm.conversation_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))

    def below(node):
        found, stack = [], [node]
        while stack:
            found.append(stack.pop())
            stack += children[found[-1]]
        return found

    out = set()
    for node in list(members):
        tree = below(node)
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in tree if n)
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                 sum(not children[n] for n in tree), saved, hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def compare(spark, conversations, shard_turns):
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in conversation_trie(spark.createDataFrame(rows, TURNS), ids, shard_turns).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(conversations)


@pytest.mark.parametrize("shard_turns", [40, 100_000])
def test_shared_openings(spark, shard_turns):
    """Made-up turns; many short shards put most nodes on a border."""
    rng = random.Random(1)
    said = [("user", "hello there"), ("assistant", "hello there"), ("user", "a\tb c d"), ("user", "")]
    conversations = {c: [said[min(int(rng.expovariate(1)), 3)] for _ in range(rng.randint(0, 6))] for c in range(150)}
    long = [("user", f"turn {i}") for i in range(70)]
    conversations |= {200: long, 201: long[:33], 202: long[:50] + said, 203: long, 204: long[:16], 205: long[:32]}
    conversations |= {c: said[:2] for c in range(300, 400)}
    compare(spark, conversations, shard_turns)


def test_only_turnless_conversations(spark):
    compare(spark, {5: [], 3: []}, 10)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (2, 0, "user", "first"), (2, 1, "", ""), (None, 1, "user", "x"),
            (3, 1, "user", "x"), (3, 1, "user", "x")]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "'z' as shard", "1 as depth", "2 as keys")
    found = {(r.conv_id, r.depth): r for r in conversation_trie(turns).collect()}
    assert set(found) == {(1, 0), (1, 1), (1, 2), (3, 1), (3, 2)}
    assert found[1, 2].n_convs == 2 and found[1, 0].saved_tokens == 1 and found[1, 0].n_leaves == 2
    assert conversation_trie(turns.limit(0)).count() == 0

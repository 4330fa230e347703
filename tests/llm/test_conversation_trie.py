"""The prefix trie against plain Python. Chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from hrledger.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, shard long"


def trie_of(conversations):
    nodes, children = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(c)
    for path in nodes:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, rows = {}, {}, []
    for path in sorted(nodes, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + ((len(nodes[path]) - 1) * len(path[-1][1]) if path else 0)
        ends = ",".join(str(c) for c in nodes[path] if len(conversations[c]) == len(path))
        parent = min(nodes[path[:-1]]) if path else None
        rows.append((min(nodes[path]), len(path), parent, len(nodes[path]), len(children[path]), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard", [conversation_trie.SHARD_CONVERSATIONS, 3])
def test_matches_plain_python(spark, monkeypatch, shard):
    """Also when conversations that begin alike lie in many shards."""
    monkeypatch.setattr(conversation_trie, "SHARD_CONVERSATIONS", shard)
    draw = random.Random(3)
    turns = [("user", "hi"), ("assistant", "hello 😀"), ("user", ""), ("", "hi"), ("userhi", ""), ("user", "long " * 4000)]
    conversations = {2**60 + 7 * k if k % 9 else -k: [draw.choice(turns[: 2 + k % 5]) for _ in range(draw.randrange(6))] for k in range(60)}
    conversations |= {1000 + k: [turns[0], turns[1], turns[0]] for k in range(40)} | {5: [turns[5]] * 30}
    rows = [(c, None if k == 0 else k, role or None, text or None, "extra", 1) for c, held in conversations.items() for k, (role, text) in enumerate(held)]
    draw.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "no id", "extra", 1)], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    assert sorted(map(tuple, conversation_trie.prefix_trie(table, ids).collect()), key=str) == trie_of(conversations)


def test_without_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.prefix_trie(empty).count() == 0
    only = spark.createDataFrame([(4,)], "conv_id long")
    assert [tuple(r) for r in conversation_trie.prefix_trie(empty, only).collect()] == trie_of({4: []})

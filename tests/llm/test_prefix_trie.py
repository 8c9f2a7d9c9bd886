"""The trie built by halves against one that lists every prefix of every conversation."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from gridweather.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, base int"


def plain_trie(conversations):
    """conversations: id -> list of (role, text)"""
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
        ends[tuple(turns)].append(conv)
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        childless = [b for b in below if not any(o[:-1] == b for o in below if o)]
        saved = sum((len(members[b]) - 1) * len(b[-1][1].encode()) for b in below if b)
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                     len(childless), saved, sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("longest", [1, 6, 19])
def test_trie_equals_all_prefixes(spark, longest):
    rng = random.Random(longest)
    conversations = {}
    for conv in range(60):
        start = conversations[rng.randrange(conv)] if conv and rng.random() < 0.7 else []
        turns = start[:rng.randrange(longest + 1)]
        while len(turns) < longest and rng.random() < 0.7:
            turns = [*turns, (rng.choice(["user", ""]), rng.choice(["", "é", "hello", "a" * 50_000]))]
        conversations[conv] = turns
    conversations |= {100 + i: conversations[59] for i in range(20)}
    rows = [(conv, None if at == 0 else at, role or None, text or None, "x", 1)
            for conv, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "lost", "x", 1)]
    got = prefix_trie(spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA).repartition(3),
                      spark.createDataFrame([(conv,) for conv in conversations], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=repr) == plain_trie(conversations)


def test_without_conversations_there_is_no_node(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(nothing).count() == 0
    silent = prefix_trie(nothing, spark.createDataFrame([(7,)], "conv_id long")).first()
    assert tuple(silent)[:7] == (7, 0, None, 1, 0, 1, 0)
    assert silent.ends_sha256 == sha256(b"7").hexdigest()

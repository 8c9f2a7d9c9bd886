"""Mixing: targets, the flow between overlapping sources, and the documents taken."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridweather.llm.mixing import mix, route_words, source_targets

SCHEMA = "doc_id long, size long, sources array<string>, key string, stop long"


def test_targets_stop_at_what_sources_can_give():
    assert source_targets({"a": 100, "b": 100, None: 100}, (5, 2, 1), 1.5, 2) == {
        "a": 200.0, "b": pytest.approx(250 * 2 / 3), None: pytest.approx(250 / 3)}
    assert source_targets({"a": 10}, share=3) == {"a": 20.0}
    assert source_targets({}) == {}


def least_cost(capacity, members, quotas, most_uses):
    """Most words routed and their least cost, by trying every split of small integers."""
    best = {tuple(quotas.values()): 0}
    names = list(quotas)
    for key, size in capacity.items():
        after = {}
        for left, cost in best.items():
            states = {(left, 0)}
            for source in members[key]:
                i = names.index(source)
                states = {((*room[:i], room[i] - n, *room[i + 1:]), used + n) for room, used in states
                          for n in range(min(room[i], most_uses * size - used) + 1)}
            for room, used in states:
                more = cost + sum(max(0, used - size * use) for use in range(1, most_uses))
                after[room] = min(after.get(room, more), more)
        best = after
    return min((sum(room), cost) for room, cost in best.items())


def test_flow_repeats_as_little_as_possible():
    rng = random.Random(2)
    for _ in range(40):
        sources = ["a", "b", None][:rng.randint(1, 3)]
        members = {str(i): rng.sample(sources, rng.randint(1, len(sources))) for i in range(3)}
        capacity = {key: rng.randint(0, 3) for key in members}
        quotas = {source: rng.randint(0, 5) for source in sources}
        flow = route_words(capacity, members, quotas, 2)
        missing = sum(quotas[s] - sum(flow[k][s] for k in flow) for s in sources)
        used = {key: sum(flow[key].values()) for key in flow}
        assert all(used[key] <= 2 * capacity[key] for key in used)
        assert (missing, sum(max(0, used[key] - capacity[key]) for key in used)) == least_cost(
            capacity, members, quotas, 2)


def test_taken_words_meet_the_targets_whatever_the_partitions(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([None, 0, 7, 50, 9000]), rng.choice(
        [["a"], ["a"], ["a"], ["b", "a", "b"], ["c"], [None], ["c", None], [], None]), "x", 3) for i in range(400)]
    rows += [rows[3]] * 5
    documents = spark.createDataFrame(rows, SCHEMA)
    got = [mix(documents.repartition(parts), F.col("size"), F.col("sources")).collect() for parts in (1, 7)]
    assert sorted(map(repr, got[0])) == sorted(map(repr, got[1]))
    assert len(got[0]) == len(rows)
    taken, targets, sizes = defaultdict(int), {}, defaultdict(int)
    for _, size, sources, *_ in rows:
        for source in set(sources or []):
            sizes[source] += size or 0
    for row in got[0]:
        assert row.taken == sum(share.taken for share in row.shares) <= 2 * row.size
        for share in row.shares:
            taken[share.source] += share.taken
            targets[share.source] = share.target
            assert share.source_size == sizes[share.source]
    assert targets == source_targets(sizes)
    assert all(abs(taken[source] - targets[source]) <= 1 for source in targets)
    assert mix(documents.limit(0), F.col("size"), F.col("sources")).count() == 0

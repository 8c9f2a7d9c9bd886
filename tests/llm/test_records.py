"""Operators on chats, captures, edits and vectors, on small made-up rows."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from gridweather.llm import chat, neighbour_graph, revisits, token_counts

EVENTS = "conv_id long, seq long, message long, role string, kind string, text string"


def test_event_log_folds_and_reads_back(spark):
    control = "</s>[INST] &lt; <|end|>\n"  # made-up text that imitates control strings
    events = [
        (1, 1, 1, "user", "delta", "Helo"), (1, 2, 1, "user", "edit", "Hello"),
        (1, 3, 2, "assistant", "delta", "wrong"), (1, 4, 2, "assistant", "regenerate", ""),
        (1, 5, 2, "assistant", "delta", "é"), (1, 6, 2, "assistant", None, control),
        (1, 6, 2, "assistant", None, control),  # delivered twice
        (2, 1, 1, None, "delta", None), (3, 1, 1, "assistant", "delta", control),
    ]
    formatted = chat.format_chats(spark.createDataFrame(random.Random(1).sample(events, len(events)), EVENTS))
    got = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "Hello"), ("assistant", "é" + control)]
    assert got[1].loss_texts == ["é" + control] and got[3].loss_texts == [control]
    assert [tuple(t) for t in got[2].turns] == [("", "")] and got[2].loss_texts == []
    assert chat.format_chats(spark.createDataFrame([], EVENTS)).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda d, h=0: dt.datetime(2024, 1, d, h)
    url, same = "https://www.a.example/x/?b=2&a=1#top", "http://A.example:80/x?a=1&b=2"
    rows = [
        (1, url, day(1), 200, {"ETag": '"v1"', "Content-Type": "text/html", "Age": "1"}, "first"),
        (2, same, day(2), 304, {"etag": 'W/"v1"', "content-type": "none", "age": "2"}, None),
        (3, url, day(3), 200, {"ETag": '"v2"'}, "second"),
        (4, same, day(3), 304, {"ETag": '"v1"'}, None),        # not later than the second response
        (5, same, day(3, 1), 304, {"ETag": '"v1"'}, None),
        (6, "http://b.example/", day(5), 304, None, None),
        (7, None, None, 304, {}, None),
    ]
    schema = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string"
    got = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {i: (r.outcome, r.refers_to, r.body) for i, r in got.items()} == {
        2: ("resolved", 1, "first"), 4: ("resolved", 1, "first"), 5: ("validator_mismatch", None, None),
        6: ("no_earlier_response", None, None), 7: ("no_earlier_response", None, None)}
    assert got[2].headers == {"etag": 'W/"v1"', "content-type": "text/html", "age": "2"}
    assert revisits.resolve_revisits(spark.createDataFrame([], schema)).count() == 0


@pytest.fixture(scope="module")
def ranks():
    return token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))


def test_edited_counts_equal_a_full_count(ranks):
    count, rng = token_counts._counter(ranks), random.Random(3)
    pieces = ["word", " ", "  ", "\n", "it's", "12", "é", "...", " a", "\t", "\x1c"]
    for _ in range(60):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(400)))
        parts = token_counts.leaves(text)
        tree = token_counts.TokenTree(parts, [count(p) for p in parts], count)
        assert tree.tokens == count(text)
        for _ in range(5):
            a = rng.randrange(len(text) + 5)
            b, new = a + rng.randrange(30), "".join(rng.choice(pieces) for _ in range(rng.randrange(4)))
            tree.edit(a, b, new)
            text = text[:a] + new + text[b:]
            assert "".join(tree.parts) == text and tree.tokens == count(text)


def test_edits_of_missing_texts(spark, ranks):
    rows = spark.createDataFrame(
        [(1, None, [(0, 0, "new text")]), (2, "kept", None), (3, "", [(None, 1, "x")])],
        "doc_id long, text string, edits array<struct<start:int,stop:int,text:string>>")
    got = token_counts.apply_edits(token_counts.count_tokens(rows, ranks), ranks).collect()
    assert {r.doc_id: (r.text, r.n_tokens) for r in got} == {1: ("new text", 2), 2: ("kept", 1), 3: ("", 0)}


def test_edits_go_on_from_the_last_tree(spark, ranks):
    count = token_counts._counter(ranks)
    rows = spark.createDataFrame([(1, "some words " * 500), (2, ""), (3, None)], "doc_id long, text string")
    edits = lambda start, text: F.array(F.struct(F.lit(start).alias("start"), F.lit(start).alias("stop"),
                                                 F.lit(text).alias("text"))).alias("edits")
    long = "and a very long addition " * 3000
    once = token_counts.apply_edits(
        token_counts.count_tokens(rows, ranks).select("*", edits(700, long)), ranks)
    twice = token_counts.apply_edits(once.select("doc_id", "text", "tree", edits(40000, "x")), ranks).collect()
    for r in twice:
        before = {1: "some words " * 500}.get(r.doc_id, "")
        text = before[:700] + long + before[700:]
        assert r.text == text[:40000] + "x" + text[40000:]
        assert (r.n_tokens_before, r.n_tokens) == (count(text), count(r.text))
        assert r.n_encoded_chars <= 2 * token_counts.LONGEST_LEAF
        assert sum(r.tree.leaf_chars) == len(r.text) and sum(r.tree.leaf_tokens) == r.n_tokens
    assert rows.limit(0).transform(lambda none: token_counts.count_tokens(none, ranks)).count() == 0


def test_neighbours_of_few_vectors_are_exact(spark):
    rng = random.Random(2)
    rows = [(i, [float(rng.randrange(-3, 4)) for _ in range(3)]) for i in range(60)]
    rows += [(100 + i, [1.0, 1.0, 1.0]) for i in range(30)]
    odd = [(200, None), (201, [0.0] * 3), (202, [float("nan"), 1.0, 1.0]), (203, [None, 1.0, 1.0])]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, vector array<float>")
    got = neighbour_graph.nearest_neighbours(vectors, F.col("vec_id") % 10 == 0).collect()
    used = [(i, v) for i, v in rows if any(v)]
    want = {}
    for i, v in used:
        if i % 10 == 0:
            near = sorted((sum((a - b) ** 2 for a, b in zip(v, w)) ** 0.5, j) for j, w in used if j != i)
            want |= {(i, k + 1): hit for k, hit in enumerate(near[:10])}
    assert {(r.query_id, r["rank"]): (r.score, r.vec_id) for r in got} == want

"""Operators on documents against plain Python versions, on small made-up texts."""

import itertools
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridweather.llm import decontaminate, jaccard_join, language_model, lines, packing, quality

SCHEMA = "doc_id long, text string, source string, place int"


def _texts():
    """Made-up words with copies, near copies, shared passages, and empty and missing texts."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéß") for _ in range(5)) for _ in range(400)]
    said = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = said(60), said(40)
    texts = [said(rng.randint(1, 90)) for _ in range(25)]
    texts += [base, base, base.upper().replace("É", "é")]
    for i in range(12):
        copy = base.split()
        for _ in range(i // 4 + 1):
            copy[rng.randrange(len(copy))] = f"new{i}"
        texts.append(" ".join(copy))
    texts += [f"{said(30)}\n{passage} page {i}\n{said(20)}" for i in range(4)]
    return [*texts, passage, "", None, "  \n\n ", "one", "ONE", "one two three", base + " " + said(3000)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    # a column whose name operators use inside must not disturb them
    return spark.createDataFrame([(i, t, f"s{i % 3}", 7) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return (text or "").encode().lower().split()


def _near_groups(texts):
    """Set size and least linked id of every text, by comparing all pairs."""
    sets = {i: {tuple(w[j:j + 5]) for j in range(max(len(w) - 4, 1))} if (w := _words(t)) else set()
            for i, t in texts.items()}
    root = {i: i for i in sets}

    def least(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((least(a), least(b)))
            root[high] = low
    return {i: (len(s), least(i)) for i, s in sets.items()}


def _found_groups(documents):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(documents).collect()}


def test_near_duplicates_equal_all_pairs(documents, texts, nothing):
    assert _found_groups(documents) == _near_groups(texts)
    assert jaccard_join.near_duplicates(nothing).count() == 0


def test_large_groups_and_common_passages_lose_no_link(spark):
    # made-up copies, most of them further from each other than from their original
    rng = random.Random(9)
    said = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    base, passage, texts = said(60), said(40), []
    for i in range(800):
        copy = list(base)
        for _ in range(rng.choice((1, 1, 2, 3))):
            copy[rng.randrange(60)] = f"new{i}"
        texts.append(" ".join(copy))
    texts += [" ".join(said(15) + passage + said(rng.randrange(9))) for _ in range(400)]
    texts += [" ".join(base)]
    rng.shuffle(texts)
    want = _near_groups(dict(enumerate(texts)))
    assert Counter(Counter(group for _, group in want.values()).values()).most_common(1)[0][0] == 1
    assert _found_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")) == want


def test_copies_around_one_original_are_not_compared_in_pairs(spark, monkeypatch):
    # made-up copies, each with two or three changed words; few link to the original or each other
    rng = random.Random(4)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base)]
    for _ in range(900):
        copy = list(base)
        for place in rng.sample(range(5, 55), rng.choice((2, 2, 2, 3))):
            copy[place] = f"new{rng.randrange(8)}"
        texts.append(" ".join(copy))
    measured, distances = [], jaccard_join.distances

    def counted(pairs, sets):
        measured.append(pairs.count())
        return distances(pairs, sets)

    monkeypatch.setattr(jaccard_join, "distances", counted)
    found = _found_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert found == _near_groups(dict(enumerate(texts)))
    assert sum(measured) < 20 * len(texts)


def test_passages_equal_a_plain_search(spark, documents, texts, nothing):
    items = {1: texts[40].split("\n")[1], 2: " ".join(texts[25].split()[5:12]), 3: "one", 4: "", 5: None,
             6: "never said anywhere"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for i, text in texts.items():
        said, hit, found = split(text), set(), set()
        for item, t in items.items():
            w = split(t)
            for window in {tuple(w[j:j + 13]) for j in range(max(len(w) - 12, 1))} if w else ():
                for at in range(len(said) - len(window) + 1):
                    if tuple(said[at:at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(item))
        want[i] = (len(said), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(said))
    got = decontaminate.find_passages(documents, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got} == want
    assert decontaminate.find_passages(nothing, benchmark).count() == 0
    assert decontaminate.find_passages(documents, benchmark.limit(0)).where("contaminated").count() == 0


def test_repeated_lines_stay_in_the_first_document_only(documents, texts, nothing):
    got = {r.doc_id: r for r in lines.drop_repeated_lines(documents).collect()}
    with_passage = [i for i, t in texts.items() if t and " page " in t]
    assert [got[i].n_dropped for i in with_passage] == [0, 1, 1, 1]
    for i in with_passage[1:]:
        own = texts[i].split("\n")
        assert got[i].text == f"{own[0]}\n{own[2]}"
    assert all(got[i].text == texts[i] and got[i].place == 7 for i in range(25))
    assert lines.drop_repeated_lines(nothing).count() == 0


def _left_of(spark, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in lines.drop_repeated_lines(rows).orderBy("doc_id").collect()]


def test_sentences_with_a_recurring_template_stay_once(spark):
    # made-up notices
    notice = "this site is run by {} and all of its pages were last changed in {} by our staff"
    texts = [notice.format("Ann", "May"), notice.format("Bob", "June"), notice.format("Cy", "July"),
             "posted by user Ann today", "posted by user Bob today", "posted by user Di today",
             "posted by nobody at all"]
    assert _left_of(spark, *texts) == [texts[0], "", "", texts[3], "", "", texts[6]]


def test_facts_of_few_documents_stay(spark):
    # made-up facts
    fact = "The city of {} has {} thousand people living there today"
    texts = [fact.format("Lyon", 500), fact.format("Kyoto", 1400)]
    assert _left_of(spark, *texts) == texts
    rows = [f"{i} {i + 1} {i * 7} {i * 9} {i + 4}" for i in range(5)]  # numbers are no template
    assert _left_of(spark, *rows) == rows


def test_what_goes_is_like_a_sentence_that_stays(spark):
    rng = random.Random(4)
    # made-up sentences, each a little unlike the one before and the last ones unlike the first
    said, texts = [f"w{i}" for i in range(20)], []
    said[:3] = ["it", "is", "said"]
    for i in range(40):
        said[rng.randrange(3, 20)] = f"new{i}"
        texts.append(" ".join(said))
    left = _left_of(spark, *texts)
    kept = [text.split() for text in left if text]
    assert 1 < len(kept) < len(texts)
    for text, rest in zip(texts, left):
        assert rest in ("", text)
        assert any(sum(a == b for a, b in zip(text.split(), other)) >= 14 for other in kept)


def test_columns_of_any_name_stay(spark):
    rows = spark.createDataFrame([(1, "A line.", 5, "x", 2), (2, "A line.", 6, None, 3), (None, "A line.", 7, "y", 4)],
                                 "doc_id long, text string, dropped int, _left string, row int")
    got = lines.drop_repeated_lines(rows)
    assert got.columns == [*rows.columns, "n_dropped"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[2]) == [
        (1, "A line.", 5, "x", 2, 0), (2, "", 6, None, 3, 1), (None, "A line.", 7, "y", 4, 0)]


def test_short_lines_repeat_by_their_exact_words(spark):
    assert _left_of(spark, "One.\nAll rights reserved.", "Two.\n\nall rights reserved.", "Page 1", "Page 2",
                    "Page 1") == ["One.\nAll rights reserved.", "Two.\n", "Page 1", "Page 2", ""]


def test_repeated_passages_go_from_inside_longer_lines(spark):
    # made-up sentences
    passage = "The mill was built beside the river. It ground corn for forty years! Dr. Lee bought it at last."
    assert _left_of(spark, passage, f"We walked there at noon. {passage} Then we all went home.",
                    f"{passage} Nobody lives there now.", f"A sign says so. {passage}") == [
        passage, "We walked there at noon. Then we all went home.", "Nobody lives there now.", "A sign says so."]


def test_packing_keeps_every_word_and_all_conflicts(documents, texts, nothing):
    rows = packing.pack_documents(documents).collect()
    size = {i: len(_words(t)) + 1 for i, t in texts.items()}
    total, used, held = Counter(), {}, {}
    for r in rows:
        total[r.doc_id] += r.length
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if texts[r.doc_id]:
            held.setdefault(r.sequence_id, []).append(texts[r.doc_id])
    assert dict(total) == size
    for parts in used.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= packing.CAPACITY
    assert all(len(set(t)) == len(t) for t in held.values())
    assert packing.pack_documents(nothing).count() == 0


def test_a_large_source_shares_sequences_only_if_asked(spark):
    rows = spark.createDataFrame([(i, "large" if i % 3 else None) for i in range(60)], "doc_id long, source string")
    for share, most in ((False, 1), (True, 7)):
        held = Counter(r.sequence_id for r in packing.pack(
            rows, F.lit(10), F.col("source"), F.lit(None), 100, share_large_sources=share).collect() if r.doc_id % 3)
        assert sum(held.values()) == 40 and max(held.values()) == most


def test_tightest_compatible_sequence_is_found():
    bins = packing.Bins(10)
    assert bins.put(6, 1, 0) == (0, 0) and bins.put(7, 2, 0) == (1, 0)
    assert bins.put(3, 4, 0) == (1, 7)      # fills the fuller one
    assert bins.put(4, 1, 0) == (2, 0)      # the one with room has its source
    assert bins.put(4, 2, 0) == (0, 6)


def test_quality_separates_unseen_texts(spark, nothing):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice(["the", "ing", "an", "er", "on"]) for _ in range(2))
    good = [(i, " ".join(word() for _ in range(80)), 1) for i in range(0, 300, 2)]
    bad = [(i, " ".join(word().upper() + "!!" for _ in range(80)), 0) for i in range(1, 300, 2)]
    rows = spark.createDataFrame([*good, *bad, (900, None, 1), (901, "", None)], "doc_id long, text string, quality int")
    scorer = quality.train(rows, rows.where("doc_id < 200"))
    got = rows.select("*", quality.score(scorer, rows["text"]).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in got)
    unseen = [r for r in got if 200 <= r.doc_id < 900]
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in unseen) >= 0.95 * len(unseen)
    untaught = quality.train(nothing, rows.limit(0))
    assert untaught.scores(untaught.features(["any text"]))[0] == 0.5


def test_language_model_probabilities(spark, documents, texts, nothing):
    held = documents.selectExpr("doc_id", "text", "doc_id % 10 = 0 as held_out")
    tokens = {i: [*_words(t), None] for i, t in texts.items()}
    seen = Counter(w for i, said in tokens.items() if i % 10 for w in said)
    total = sum(seen.values())
    got = language_model.score_texts(held).collect()
    assert len(got) == len(texts)
    for r in got:
        said = tokens[r.doc_id]
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in said)
        assert r.base_score == pytest.approx(base) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(said), sum(seen[w] > 0 for w in said))
    assert sum(r.score for r in got) > sum(r.base_score for r in got)
    assert language_model.score_texts(nothing.selectExpr("doc_id", "text", "false as held_out")).count() == 0


def test_long_texts_score_as_one_forward_pass():
    import numpy as np
    rng = np.random.default_rng(0)
    shares = rng.dirichlet(np.ones(language_model.CLASSES))
    model = language_model.Model.start(shares)
    classes = rng.integers(0, language_model.CLASSES, 1300)
    lengths = np.array([1, 1200, 99])
    want, at = [], 0
    for n in lengths:
        state, log = model.first, 0.0
        for t, word in enumerate(classes[at:at + n]):
            state = (state @ model.moves if t else state) * model.says[:, word]
            log += math.log10(state.sum())
            state = state / state.sum()
        want.append(log)
        at += n
    assert language_model.log_likelihoods(model, classes, lengths) == pytest.approx(want)



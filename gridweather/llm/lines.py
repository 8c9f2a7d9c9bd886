"""Line deduplication with a tree of line templates.

Menus, notices and licence lines come back in many documents, often with a field
that varies: a date, a name, a number.  Lines are taken sentence by sentence, so a passage
is found wherever it stands.  A sentence that an earlier document has word for word goes.

Others are parsed by a tree of fixed depth: the number of words leads to a branch, the
leading words to a node, and one more word that several sentences of the node have in the
same place to a leaf.  The first sentence of a leaf is its template.  Those that agree with it in
most places fill its fields with other words.  Once they come from several documents, the
template recurs, and only its first document keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.llm.storage import read_table, stored
from gridweather.llm.words import Words, hash_words, mix, runs

LEADING_WORDS = 3
# Sentences share a template if so many of 100 words are equal to its own, place by place.
LEAST_EQUAL = 70
# A template recurs if its different sentences come from at least so many documents.
LEAST_DOCUMENTS = 3

KEYED = "doc_id long, start int, end int, node long, key long"
_STOPS, _CLOSING = np.frombuffer(b".!?", np.uint8), np.frombuffer(b"\"')]", np.uint8)


def sentence_starts(words: Words, data: np.ndarray) -> np.ndarray:
    """Whether each word begins a line or a sentence.

    A single word with a full stop may be an initial or an abbreviation: it belongs to what follows.
    """
    last, before = data[words.ends - 1], data[np.maximum(words.ends - 2, 0)]
    stop = np.isin(last, _STOPS) | (np.isin(last, _CLOSING) & np.isin(before, _STOPS) & (words.ends - words.starts > 1))
    begins = np.zeros(len(stop) + 1, bool)
    begins[words.offsets] = True
    alone = begins[:-1].copy()
    alone[1:] |= stop[:-1]
    begins[1:] |= stop & ~alone
    return begins[:-1]


def _keys(words: Words, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Node and key (hash of all words) of sentences, given as ranges of words without gaps.

    Leading words with digits do not count for the node.
    """
    n = ends - starts
    place = mix((np.arange(len(words.hashes)) - np.repeat(starts, n)).astype(np.uint64))
    digits = np.concatenate([[0], np.cumsum((data >= ord("0")) & (data <= ord("9")))])
    varies = digits[words.ends] > digits[words.starts]

    # sums of hashes that depend on the place, so any stretch of a sentence is one subtraction
    def total(hashes: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + place), dtype=np.uint64)])

    every, leading = total(words.hashes), total(np.where(varies, np.uint64(0), words.hashes))
    count = mix(n.astype(np.uint64))
    return (mix(leading[np.minimum(starts + LEADING_WORDS, ends)] - leading[starts] + count),
            mix(every[ends] - every[starts] + count))


def parse_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text) to the sentences of all lines; a line with one sentence counts as a whole.

    ``start`` and ``end`` are places in the bytes of the text; a sentence ends where the next begins.
    """
    for batch in batches:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for first, offsets, data in runs(batch["text"]):
            breaks = np.flatnonzero(data == ord("\n"))
            begin = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
            doc = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(breaks, offsets)) + 1)
            # a line ends before its line break, the last one of a text with the text
            end = np.append(begin[1:] - 1, offsets[-1])
            is_last = np.append(doc[1:] != doc[:-1], True)
            end[is_last] = offsets[1:]
            words = hash_words(np.append(begin, offsets[-1]), data)
            if not len(words.hashes):
                continue
            starts = np.flatnonzero(sentence_starts(words, data))
            ends = np.append(starts[1:], len(words.hashes))
            line = np.searchsorted(words.offsets, starts, "right") - 1
            alone = np.bincount(line)[line] == 1
            stop = np.where(ends == words.offsets[line + 1], end[line],
                            words.starts[np.minimum(ends, len(words.hashes) - 1)])
            places = (np.where(alone, begin[line], words.starts[starts]), stop)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[first + doc[line]]),
                 *(pa.array((at - offsets[doc[line]]).astype(np.int32)) for at in places),
                 *(pa.array(h.view(np.int64)) for h in _keys(words, data, starts, ends))],
                ["doc_id", "start", "end", "node", "key"])


def word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (node, key, from, line) with a hash of each word instead of the line."""
    for batch in batches:
        for first, offsets, data in runs(batch["line"]):
            words = hash_words(offsets, data)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].slice(first, len(offsets) - 1) for c in ("node", "key", "from")),
                 pa.ListArray.from_arrays(pa.array(words.offsets.astype(np.int32)),
                                          pa.array((words.hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)))],
                ["node", "key", "from", "words"])


def recurring_templates(kinds: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``key`` of sentences with a recurring template, and its first document, ``template_from``.

    ``kinds`` are the different sentences (``node``, ``key``) with the place of the ``first`` of each.
    A sentence is compared with one template only, so a node of any size takes one pass, and
    all sentences of a template are like the one that stays.
    """
    large = kinds.groupBy("node").agg(
        F.count("*").alias("n"), F.min("first.doc_id").alias("a"), F.max("first.doc_id").alias("b")).where(
        (F.col("n") >= LEAST_DOCUMENTS) & (F.col("a") < F.col("b"))).select("node")
    line = F.substring(F.col("text").cast("binary"), F.col("first.start") + 1,
                       F.col("first.end") - F.col("first.start")).cast("string")
    said = stored(kinds.join(large, "node").withColumn("doc_id", F.col("first.doc_id")).join(texts, "doc_id").select(
        "node", "key", F.col("doc_id").alias("from"), line.alias("line")).mapInArrow(
        word_lists, "node long, key long, from long, words array<int>"), "line-words")

    placed = said.select("node", "key", F.explode(F.transform(
        "words", lambda word, place: F.xxhash64("node", place, word))).alias("placed"))
    common = placed.groupBy("placed").count().where(F.col("count") >= LEAST_DOCUMENTS).select("placed")
    leaves = placed.join(common, "placed").groupBy("node", "key").agg(F.min("placed").alias("leaf"))
    parsed = stored(said.join(leaves, ["node", "key"]), "line-leaves")
    templates = stored(parsed.groupBy("leaf").agg(F.min(F.struct("from", "key", "words")).alias("template")),
                       "line-templates")
    equal = F.size(F.filter(F.zip_with("words", "template.words", lambda a, b: a == b), lambda same: same))
    alike = stored(parsed.join(templates, "leaf").where(equal * 100 >= F.size("words") * LEAST_EQUAL).select(
        "node", "key", "leaf", "from", F.col("template.from").alias("template_from")), "like-templates")
    recurring = alike.select("leaf", "from").distinct().groupBy("leaf").count().where(
        F.col("count") >= LEAST_DOCUMENTS).select("leaf")
    return alike.join(recurring, "leaf").select("node", "key", "template_from")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``dropped``: start and end of the sentences that an earlier document has.

    Documents are ordered by ``doc_id``.  Repeats within one document do not count.
    """
    texts = documents.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long"), "text")
    keyed = stored(texts.mapInArrow(parse_lines, KEYED), "lines")
    # stored before the joins: Spark splits a hot key only if both sides come straight from a shuffle
    shared = stored(keyed.groupBy("node").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
                    .where("a < b").select("node"), "shared-nodes")
    found = stored(keyed.join(shared, "node"), "shared-lines")
    kinds = stored(found.groupBy("node", "key").agg(F.min(F.struct("doc_id", "start", "end")).alias("first")),
                   "line-kinds")
    first = stored(kinds.join(recurring_templates(kinds, texts), ["node", "key"], "left").select(
        "node", "key", F.coalesce("template_from", "first.doc_id").alias("from")), "first-lines")
    later = found.join(first, ["node", "key"]).where(F.col("doc_id") > F.col("from"))
    return later.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("dropped"))


def cut(text: str, dropped: set[tuple[int, int]]) -> tuple[str, int]:
    """The text without these lines and sentences, and how many went; a line left empty goes too."""
    kept, at, n, spans = [], 0, 0, sorted(dropped)
    i = 0
    for line in text.encode().split(b"\n"):
        first, end = i, at + len(line)
        while i < len(spans) and spans[i][0] < end:
            i += 1
        if (at, end) in dropped:
            n += 1
        elif i == first:
            kept.append(line)
        else:
            n += i - first
            starts, ends = zip(*spans[first:i])
            rest = b"".join(line[a - at:b - at] for a, b in zip((at, *ends), (*starts, end)))
            if rest.strip():
                kept.append(rest.rstrip() if ends[-1] == end else rest)
        at = end + 1
    return b"\n".join(kept).decode(), n


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """All documents and columns, with repeated lines and sentences gone from ``text``.

    Adds ``n_dropped``, the number of sentences gone, replacing a column of that name.  Null and
    empty texts stay as they are, also those of rows without ``doc_id``.  Ids are whole numbers.
    Rows that share an id count as one document.
    """
    @F.pandas_udf("text string, n int")
    def without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if spans is None else cut(text, {(s["start"], s["end"]) for s in spans})
                for text, spans in zip(texts, dropped)]
        return pd.DataFrame(rows, columns=["text", "n"])

    # the columns of the table stay inside a struct, so none can clash with those used here
    rows = documents.drop("n_dropped")
    changed = F.when(F.col("dropped").isNotNull(), F.col("row.text"))
    gone = rows.select(F.struct("*").alias("row")).join(
        repeated_lines(documents), F.col("row.doc_id") == F.col("doc_id"), "left").select(
        "row", "dropped", without(changed, "dropped").alias("left"))
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(F.col("left.text"))
    return gone.select(*(text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in rows.columns),
                       F.col("left.n").alias("n_dropped"))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the lines and sentences that an earlier document has."""
    return drop_repeated_lines(read_table(spark, base_dir, "documents"))

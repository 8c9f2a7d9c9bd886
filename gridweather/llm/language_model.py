"""Hidden Markov language model.

A text is a chain of hidden states that each say one word.  A vocabulary has no
bound, so states choose a word class, and the class chooses the word by its share of
the training text.  Frequent words are classes of their own; other words share a class
with those of equal ending.

Training is Baum-Welch: tasks add up expected counts over their texts, Spark adds
those up, and the driver sees only the sums, whose size is fixed.  Scores are exact:
the scaled forward recursion runs over whole texts.
"""

from __future__ import annotations


import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.llm.quality import fold
from gridweather.llm.storage import read_table, stored
from gridweather.llm.words import hash_words, runs

STATES = 8
# Words with a class of their own; classes of other words by ending.
FREQUENT_WORDS = 2000
ENDINGS = 509
END_CLASS, UNKNOWN_CLASS = ENDINGS, ENDINGS + 1
CLASSES = ENDINGS + 2 + FREQUENT_WORDS
# Added to the count of every word, and of one unseen word.
SMOOTHING = 0.1
ROUNDS = 3
# Rounds on one block of texts that make the first model.
FIRST_ROUNDS = 15

# Texts are handled in blocks of about this size, and each block has a word list of its own.
BLOCK_BYTES = 8 << 20
# Sequences are cut here; exact likelihoods multiply the transfer matrices of the pieces.
PIECE_WORDS = 512
# Stands for the end of a text; no word has it.
END_HASH = 0

BLOCKS = ("block long, doc_ids array<long>, held_out array<boolean>, lengths array<int>, codes binary, "
          "words array<struct<hash:long,n:int,ending:short>>")
CODED = ("doc_ids array<long>, held_out array<boolean>, lengths array<int>, n_known array<int>, "
         "base array<double>, correction array<double>, classes binary")


def _split_bytes(numbers: np.ndarray) -> bytes:
    """Low bytes first, then the next: small numbers then compress well."""
    return np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _join_bytes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, held_out, text) to blocks with texts as numbers into the block's word list."""
    schema = pa.schema([
        ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
        ("lengths", pa.list_(pa.int32())), ("codes", pa.binary()),
        ("words", pa.list_(pa.struct([("hash", pa.int64()), ("n", pa.int32()), ("ending", pa.int16())])))])
    ids, held, lengths, hashes, endings, size = [], [], [], [], [], 0

    def block() -> pa.RecordBatch:
        n, h, e = np.concatenate(lengths), np.concatenate(hashes), np.concatenate(endings)
        codes, distinct = pd.factorize(h)
        order = np.argsort(-np.bincount(codes, minlength=len(distinct)), kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        codes, distinct = rank[codes], distinct[order]
        trained = np.repeat(~np.concatenate(held), n)
        ending = np.zeros(len(distinct), np.int16)
        ending[codes] = e
        words = pa.StructArray.from_arrays(
            [pa.array(distinct.view(np.int64)),
             pa.array(np.bincount(codes[trained], minlength=len(distinct)).astype(np.int32)),
             pa.array(ending)], ["hash", "n", "ending"])
        row = [pa.array([uuid.uuid4().int >> 65])]
        for values in (np.concatenate(ids), np.concatenate(held), n):
            row.append(pa.ListArray.from_arrays(pa.array([0, len(n)], pa.int32()), pa.array(values)))
        row += [pa.array([_split_bytes(codes)], pa.binary()),
                pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)]
        return pa.RecordBatch.from_arrays(row, schema=schema)

    for batch in batches:
        for first, offsets, data in runs(batch["text"]):
            words, n = hash_words(offsets, data), len(offsets) - 1
            # an end after the last word of each text
            lengths.append(np.diff(words.offsets).astype(np.int32) + 1)
            hashes.append(np.insert(words.hashes, words.offsets[1:], END_HASH))
            endings.append(np.insert(words.endings(data) % ENDINGS, words.offsets[1:], END_CLASS))
            ids.append(batch["doc_id"].slice(first, n).to_numpy(zero_copy_only=False))
            held.append(batch["held_out"].slice(first, n).to_numpy(zero_copy_only=False))
            size += len(data)
            if size >= BLOCK_BYTES:
                yield block()
                ids, held, lengths, hashes, endings, size = [], [], [], [], [], 0
    if ids:
        yield block()


def code_classes(tokens: int, types: int, shares: np.ndarray):
    """Word numbers of each block to word classes, with the base score of each text."""
    total = tokens + SMOOTHING * (types + 1)
    log_shares = np.log10(np.maximum(shares, 1e-300))

    def code(block: pa.Table, known: pa.Table) -> pa.Table:
        counts, classes = np.zeros(len(known)), np.zeros(len(known), np.uint16)
        place = known["code"].to_numpy()
        counts[place] = known["n"].to_numpy()
        classes[place] = known["class"].to_numpy()
        codes = _join_bytes(block["codes"][0].as_py())
        base = np.log10((counts + SMOOTHING) / total)
        starts = np.concatenate([[0], np.cumsum(block["lengths"][0].values.to_numpy())[:-1]])
        sums = [np.add.reduceat(x[codes], starts) for x in
                ((counts > 0).astype(np.int32), base, base - log_shares[classes])]
        return pa.table({
            "doc_ids": block["doc_ids"], "held_out": block["held_out"], "lengths": block["lengths"],
            "n_known": pa.array([sums[0].astype(np.int32)]), "base": pa.array([sums[1]]),
            "correction": pa.array([sums[2]]), "classes": pa.array([classes[codes].astype("<u2").tobytes()])})
    return code


@dataclass
class Model:
    """Probabilities: ``first`` (states), ``moves`` (states x states), ``says`` (states x classes)."""

    first: np.ndarray
    moves: np.ndarray
    says: np.ndarray

    @classmethod
    def start(cls, shares: np.ndarray) -> Model:
        rng = np.random.default_rng(11)
        says = shares * rng.uniform(0.5, 1.5, (STATES, CLASSES))
        moves = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
        return cls(np.full(STATES, 1 / STATES), moves, says).scaled(shares)

    def scaled(self, shares: np.ndarray) -> Model:
        """Rows that add up to 1; every state says an unknown word as often as the corpus."""
        says = self.says.copy()
        says[:, UNKNOWN_CLASS] = 0
        says *= (1 - shares[UNKNOWN_CLASS]) / says.sum(axis=1, keepdims=True)
        says[:, UNKNOWN_CLASS] = shares[UNKNOWN_CLASS]
        return Model(self.first / self.first.sum(), self.moves / self.moves.sum(axis=1, keepdims=True), says)

    def learned(self, counts: np.ndarray, shares: np.ndarray) -> Model:
        """The next model from expected counts, with a little of the corpus shares mixed in."""
        first, moves, says = np.split(counts, [STATES, STATES + STATES ** 2])
        return Model(first + 1e-3, moves.reshape(STATES, STATES) + 1e-3,
                     says.reshape(STATES, CLASSES) + 10 * shares + 1e-12).scaled(shares)


def _pieces(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into pieces, longest first: start and length of each, and its text."""
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    n = -(-lengths.astype(np.int64) // PIECE_WORDS)
    text = np.repeat(np.arange(len(lengths)), n)
    part = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    size = np.minimum(PIECE_WORDS, lengths[text] - part * PIECE_WORDS)
    order = np.argsort(-size, kind="stable")
    return (starts[text] + part * PIECE_WORDS)[order], size[order], order


def expected_counts(model: Model, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Forward-backward over all pieces of many texts, one place of all pieces at a time."""
    start, size, _ = _pieces(lengths)
    active = np.searchsorted(-size, -np.arange(1, size.max() + 1), "right")  # pieces that reach a place
    says = np.ascontiguousarray(model.says.T)
    forward = []
    for t, n in enumerate(active):
        a = (forward[-1][:n] @ model.moves if t else np.broadcast_to(model.first, (n, STATES)))
        a = a * says[classes[start[:n] + t]]
        forward.append(a / a.sum(axis=1, keepdims=True))
    said = np.zeros((STATES, CLASSES))
    moves = np.zeros((STATES, STATES))
    behind = np.ones((len(size), STATES))
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        here = forward[t] * behind[:n]
        here /= here.sum(axis=1, keepdims=True)
        word = classes[start[:n] + t]
        for s in range(STATES):
            said[s] += np.bincount(word, here[:, s], CLASSES)
        if t:
            ahead = says[word] * behind[:n]
            back = ahead @ model.moves.T
            scale = (forward[t - 1][:n] * back).sum(axis=1, keepdims=True)
            moves += (forward[t - 1][:n] / scale).T @ ahead
            behind[:n] = back / back.sum(axis=1, keepdims=True)
    return np.concatenate([here.sum(axis=0), (moves * model.moves).ravel(), said.ravel()])


def log_likelihoods(model: Model, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """log10 probability of the classes of each whole text.

    The forward recursion is a product of matrices, so pieces of long texts are
    multiplied side by side and joined in order: the result is that of one pass.
    """
    start, size, order = _pieces(lengths)
    active = np.searchsorted(-size, -np.arange(1, size.max() + 1), "right")
    says = np.ascontiguousarray(model.says.T)
    n = -(-lengths.astype(np.int64) // PIECE_WORDS)
    at = np.cumsum(n) - n
    opens = np.zeros(len(size), bool)
    opens[at] = True
    # the first piece of a text starts from the first states, others from each state in turn
    through = np.where(opens[order][:, None, None], model.first, model.moves)
    logs = np.zeros(len(size))
    for t, n_active in enumerate(active):
        m = through[:n_active]
        if t:
            m = (m.reshape(-1, STATES) @ model.moves).reshape(n_active, STATES, STATES)
        m = m * says[classes[start[:n_active] + t]][:, None, :]
        scale = m.max(axis=(1, 2))
        through[:n_active] = m / scale[:, None, None]
        logs[:n_active] += np.log10(scale)
    place = np.argsort(order)
    through, logs = through[place], logs[place]
    state = np.full((len(n), STATES), 1 / STATES)
    total = np.zeros(len(n))
    for part in range(n.max()):
        has = np.flatnonzero(n > part)
        new = np.einsum("ns,nst->nt", state[has], through[at[has] + part])
        scale = new.sum(axis=1)
        state[has] = new / scale[:, None]
        total[has] += np.log10(scale) + logs[at[has] + part]
    return total


def _training_part(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray]:
    lengths = batch["lengths"][i].values.to_numpy()
    trained = ~batch["held_out"][i].values.to_numpy(zero_copy_only=False).astype(bool)
    classes = np.frombuffer(batch["classes"][i].as_py(), "<u2")
    return classes[np.repeat(trained, lengths)], lengths[trained]


def learn_round(coded: DataFrame, model: Model, shares: np.ndarray) -> Model:
    """One Baum-Welch round over all training texts."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(STATES + STATES ** 2 + STATES * CLASSES)
        for batch in batches:
            for i in range(len(batch)):
                classes, lengths = _training_part(batch, i)
                if len(lengths):
                    total += expected_counts(model, classes, lengths)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "n"])

    sums = (coded.select("lengths", "held_out", "classes").mapInArrow(counts, "place long, n double")
            .groupBy("place").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(STATES + STATES ** 2 + STATES * CLASSES)
    total[sums["place"]] = sums["n"]
    return model.learned(total, shares)


def first_model(coded: DataFrame, shares: np.ndarray) -> Model:
    """A model from a few rounds on one block of texts, as a start for rounds over all."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model.start(shares)
        for batch in batches:
            classes, lengths = _training_part(batch, 0)
            for _ in range(FIRST_ROUNDS if len(lengths) else 0):
                model = model.learned(expected_counts(model, classes, lengths), shares)
            break
        values = np.concatenate([model.first, model.moves.ravel(), model.says.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([values])], ["model"])

    one = coded.select("lengths", "held_out", "classes").limit(1)
    values = np.array(one.mapInArrow(fit, "model array<double>").first()[0])
    first, moves, says = np.split(values, [STATES, STATES + STATES ** 2])
    return Model(first, moves.reshape(STATES, STATES), says.reshape(STATES, CLASSES))


def score_texts(documents: DataFrame) -> DataFrame:
    """Train on rows of ``doc_id``, ``text`` and ``held_out`` (false) and score all of them.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` (log10 probability if words were drawn one
    by one) and ``score`` (log10 probability under the model).  Null texts are empty, null
    ``held_out`` is true.  An empty text has its end only.  Rows that share a ``doc_id``
    are scored each.
    """
    rows = documents.select("doc_id", F.coalesce("held_out", F.lit(True)).alias("held_out"), "text")
    blocks = stored(rows.mapInArrow(encode_blocks, BLOCKS), "word-blocks")
    entries = blocks.select("block", F.posexplode("words").alias("code", "word")).select(
        "block", "code", "word.hash", "word.n", "word.ending")
    types = stored(entries.groupBy("hash").agg(
        F.sum("n").alias("n"), F.min("ending").alias("ending")), "word-counts")
    tokens, seen = types.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()

    frequent = [r["hash"] for r in types.where((F.col("n") > 0) & (F.col("ending") != END_CLASS))
                .orderBy(F.desc("n"), "hash").limit(FREQUENT_WORDS).select("hash").collect()]
    own = documents.sparkSession.createDataFrame(
        [(h, UNKNOWN_CLASS + 1 + i) for i, h in enumerate(frequent)], "hash long, own int")
    classed = types.join(F.broadcast(own), "hash", "left").select(
        "hash", "n", F.when(F.col("n") == 0, UNKNOWN_CLASS)
        .otherwise(F.coalesce("own", F.col("ending").cast("int"))).alias("class"))
    shares = np.zeros(CLASSES)
    for r in classed.where("n > 0").groupBy("class").agg(
            F.sum(F.col("n") + SMOOTHING).alias("n")).collect():
        shares[r["class"]] = r["n"]
    shares[UNKNOWN_CLASS] = SMOOTHING
    shares /= tokens + SMOOTHING * (seen + 1)

    # one block at a time goes to Python, with the classes of its words as plain columns
    known = entries.select("block", "code", "hash").join(classed, "hash").select(
        F.col("block").alias("of_block"), "code", F.col("n").cast("long").alias("n"), "class")
    coded = stored(blocks.drop("words").groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(
        code_classes(tokens, seen, shares), CODED), "word-classes")

    if coded.isEmpty():
        model = Model.start(np.full(CLASSES, 1 / CLASSES))
    else:
        model = first_model(coded, shares)
        for _ in range(ROUNDS):
            model = learn_round(coded, model, shares)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                column = {name: batch[name][i].values for name in batch.schema.names if name != "classes"}
                classes = np.frombuffer(batch["classes"][i].as_py(), "<u2")
                found = log_likelihoods(model, classes, column["lengths"].to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [column["doc_ids"], column["held_out"], column["lengths"].cast(pa.int64()),
                     column["n_known"].cast(pa.int64()), column["base"],
                     pa.array(found + column["correction"].to_numpy())],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    scored = coded.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                     "base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known",
                         F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def scored_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with a model of nine of ten folds."""
    documents = read_table(spark, base_dir, "documents")
    return score_texts(documents.select("doc_id", "text", (fold(F.col("doc_id"), 10) == 0).alias("held_out")))

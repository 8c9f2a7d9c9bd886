"""Text quality from compression with two dictionaries.

A compressor that knows good text makes good text smaller, and one that knows
junk makes junk smaller.  Two zstandard dictionaries are trained on labelled
documents, one on each kind.  The difference of the two compressed sizes, over the
size of the text, becomes a score from 0 to 1 by logistic regression on labelled
documents that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.llm.storage import read_table

# Labelled documents of each kind that training reads, and pieces it takes from each, unless it
# is told otherwise.  Few pieces keep very long texts from filling the dictionaries.
SAMPLE_DOCUMENTS = 2000
SAMPLE_PIECES = 2
# One sampled document in this many calibrates the score instead of a dictionary.
CALIBRATE_ONE_IN = 3

DICTIONARY_BYTES = 64 * 1024
# Texts are compressed in pieces of this many bytes, so that long texts cannot outgrow
# the dictionary; sizes are summed over the whole text.
PIECE_BYTES = 4096
LEVEL = 3


class CompressionScorer:
    """Scores texts; made by :func:`train`, cheap to send to tasks."""

    def __init__(self, good: bytes, bad: bytes):
        self.dictionaries = (good, bad)
        self.weights = np.zeros(4)

    def features(self, texts: Iterator[str | None]) -> np.ndarray:
        """Per text: 1, size difference, size as good text, and its logarithm; all by raw size."""
        good, bad = (zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d),
                                              write_content_size=False, write_dict_id=False)
                     for d in self.dictionaries)
        rows = []
        for text in texts:
            raw = (text or "").encode("utf-8", "replace")
            sizes = np.zeros(2)
            for at in range(0, len(raw), PIECE_BYTES):
                piece = raw[at:at + PIECE_BYTES]
                sizes += len(good.compress(piece)), len(bad.compress(piece))
            as_good, as_bad = sizes / len(raw) if raw else (1.0, 1.0)
            rows.append((1.0, as_bad - as_good, as_good, np.log(as_good)))
        return np.array(rows).reshape(-1, 4)

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))

    def fit(self, features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3) -> None:
        """Logistic regression by Newton steps; the ridge keeps separable samples finite."""
        self.weights = np.zeros(features.shape[1])
        for _ in range(50):
            p = self.scores(features)
            slope = features.T @ (labels - p) - ridge * self.weights
            bend = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(self.weights))
            step = np.linalg.solve(bend, slope)
            self.weights += np.clip(step, -20, 20)
            if np.abs(step).max() < 1e-6:
                break


def labelled_sample(documents: DataFrame, labels: DataFrame, size: int, n_pieces: int) -> pd.DataFrame:
    """At most ``size`` documents of each kind, cut to pieces of a few KB.

    Documents are taken by the hash of their id, so the choice does not depend on order.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select(
        "doc_id", "quality", F.xxhash64(F.lit("sample"), "doc_id").alias("turn"))
    chosen = [known.where(F.col("quality") == kind).orderBy("turn", "doc_id").limit(size)
              for kind in (0, 1)]
    # the sample has a fixed greatest size, so broadcasting it is safe
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))
    starts = F.sequence(F.lit(1), F.greatest(F.char_length("text"), F.lit(1)), F.lit(PIECE_BYTES // 2))
    pieces = documents.select("doc_id", "text").join(chosen, "doc_id").where(F.char_length("text") > 0)
    # pieces spread over the text, the first included
    picked = F.filter(starts, lambda _, i: i % F.ceil(F.size(starts) / n_pieces) == 0)
    return pieces.select("turn", "quality", F.explode(F.transform(
        picked, lambda s: F.substring("text", s, F.lit(PIECE_BYTES // 2)))).alias("text")).toPandas()


def train(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS,
          sample_pieces: int = SAMPLE_PIECES) -> CompressionScorer:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1), ``sample_documents`` of each kind at most.

    Of each document, ``sample_pieces`` pieces spread over its text are read.

    With no labelled text of one kind, every document scores the share of good labels,
    or 0.5 if there are none.
    """
    sample = labelled_sample(documents, labels, sample_documents, sample_pieces)
    calibrates = sample["turn"] % CALIBRATE_ONE_IN == 0
    both = [sample[(sample["quality"] == kind) & ~calibrates]["text"].str.encode("utf-8").tolist()
            for kind in (1, 0)]
    scorer = CompressionScorer(*(_dictionary(texts) for texts in both))
    held = sample[calibrates] if sample[calibrates]["quality"].nunique() == 2 else sample
    if len(held):
        features = scorer.features(held["text"])
        if held["quality"].nunique() < 2:
            features[:, 1:] = 0
        scorer.fit(features, held["quality"].to_numpy(float))
    return scorer


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the plain texts where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-DICTIONARY_BYTES:]


def score(scorer: CompressionScorer, text: Column) -> Column:
    """Quality of each text, 0 to 1; null counts as empty, and empty texts get a score too."""
    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(scorer.scores(scorer.features(texts)))

    return scores(text)


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents, learning from two of three folds of the labels."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    scorer = train(documents, read_table(spark, base_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), score(scorer, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

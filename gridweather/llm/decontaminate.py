"""Benchmark decontamination: find benchmark passages inside training documents.

Each benchmark item is cut into windows of consecutive words.  A document is
contaminated when such windows cover enough of its words.

The search is a prefix-filtered set join.  A document that holds a whole window
holds the window's rarest word, so only that word of each window is joined with
the words of the documents.  Where it occurs, its place in the window tells
where the window would have to start; the bounds of the document and then an exact
comparison of all words decide.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.llm.storage import read_table, stored

WINDOW_WORDS = 13
# A document is contaminated if at least one word in this many is covered.
COVERED_ONE_IN = 20
# Windows beyond this many bytes are joined by a shuffle instead of a broadcast.
BROADCAST_BYTES = 64 * 1024 * 1024

NOT_A_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of ASCII letters and digits and of any other characters, case as written."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NOT_A_WORD), "")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows: ``window`` (words) and ``items`` (ids as strings) that have it.

    An item shorter than a window is one window; an item without words has none.
    """
    item = benchmark.select(F.col("item_id").cast("string").alias("item"),
                            words(ascii_lower(F.col("text"))).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    cut = item.where(F.size("words") > 0).select("item", F.explode(F.transform(
        starts, lambda s: F.slice("words", s, window_words))).alias("window"))
    return cut.groupBy("window").agg(F.collect_set("item").alias("items"))


def _join_words(rows: DataFrame, table: DataFrame, on: Column, small: bool) -> DataFrame:
    return rows.join(F.broadcast(table) if small else table, on)


def find_passages(documents: DataFrame, benchmark: DataFrame,
                  window_words: int = WINDOW_WORDS) -> DataFrame:
    """Contamination of every document by the benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurring window),
    ``items`` (sorted ids, as strings, of items with such windows) and ``contaminated``.
    Documents with null or empty text have no words and are clean.  Rows that share a
    ``doc_id`` count as one document, with the words of the longest.
    """
    windows = stored(benchmark_windows(benchmark, window_words), "windows")
    size = windows.agg(F.sum(F.octet_length(F.array_join("window", " ")) + 64)).first()[0] or 0
    small = size <= BROADCAST_BYTES

    # rarity: occurrences over all documents of each word that windows use
    used = windows.select(F.explode("window").alias("word")).select(F.lower("word").alias("used")).distinct()
    said = documents.select(F.explode(words(F.col("text"))).alias("word"))
    counts = _join_words(said, used, F.lower("word") == F.col("used"), small).groupBy("used").count()

    # the rarest word of each window is the only one that has to be looked up
    placed = windows.select("window", "items", F.posexplode("window").alias("place", "word"))
    rarest = placed.join(counts, F.lower("word") == F.col("used")).groupBy("window", "items").agg(
        F.count("*").alias("known"), F.min(F.struct("count", "used", "place")).alias("rare"))
    # a window with a word that no document has cannot occur
    keys = rarest.where(F.col("known") == F.size("window")).select(
        F.col("rare.used").alias("key"), F.col("rare.place").alias("place"), "window", "items")
    # the empty key meets the empty word put before each document, which gives its length
    every = documents.sparkSession.range(1).select(
        F.lit("").alias("key"), F.lit(0).alias("place"),
        F.array().cast("array<string>").alias("window"), F.array().cast("array<string>").alias("items"))
    keys = stored(keys.unionByName(every), "window-keys")

    text = documents.select("doc_id", F.concat(F.array(F.lit("")), words(F.col("text"))).alias("said"))
    at = text.select("doc_id", "said", F.posexplode("said").alias("pos", "word"))
    start, length = F.col("pos") - F.col("place"), F.size("window")
    occurs = (F.lower("word") == F.col("key")) & (
        (F.col("pos") == 0) | ((start >= 1) & (start + length <= F.size("said")) & (
            ascii_lower(F.array_join(F.slice("said", F.greatest(start, F.lit(0)) + 1, length), " "))
            == F.array_join("window", " "))))
    hits = _join_words(at, keys, occurs, small).select(
        "doc_id", F.when(F.col("pos") == 0, F.size("said") - 1).alias("n_words"),
        F.when(F.col("pos") > 0, F.struct(start.alias("start"), (start + length).alias("end"))).alias("span"),
        F.when(F.col("pos") > 0, F.col("items")).alias("items"))
    per_doc = hits.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    # spans come in order of start: each adds what lies beyond the furthest end so far
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(s["end"] - F.greatest(s["start"], done["reach"]), F.lit(0))).alias("n"),
            F.greatest(s["end"], done["reach"]).alias("reach")), lambda done: done["n"])
    n_hit = covered.cast("long")
    return per_doc.select("doc_id", "n_words", n_hit.alias("n_hit"), "items").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * COVERED_ONE_IN >= F.col("n_words")))


def contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contamination of all documents, with item ids counted and digested."""
    found = find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")

"""Best-fit packing of documents into training sequences, with conflicts.

Documents of one source, or copies of one text, teach little when they share a
sequence.  Each document goes to the fullest sequence that has room and holds
neither its source nor its duplicate cluster; if there is none, a new one opens.
Where one source has more documents than there are full sequences, the caller chooses between
sequences that stay partly empty and a few documents of that source in each.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.llm.storage import read_table

CAPACITY = 2048
# Documents packed together by one task; more documents make more blocks.
BLOCK_DOCUMENTS = 8192


class Bins:
    """Open sequences of one block, in order of the room left.

    A bin is (sources, clusters): bitmaps of what it holds.  Bins with the same room and
    sources lie together, so the search passes over all of them at once.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms: list[int] = []
        self.levels: dict[int, dict[int, list[tuple[int, int]]]] = {}
        self.opened = 0

    def put(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Place one document; returns the bin's number and the offset in it."""
        for at in range(bisect_left(self.rooms, size), len(self.rooms)):
            room = self.rooms[at]
            for sources, bins in self.levels[room].items():
                if sources & source:
                    continue
                for i in range(len(bins) - 1, -1, -1):
                    number, clusters = bins[i]
                    if not clusters & cluster:
                        del bins[i]
                        if not bins:
                            del self.levels[room][sources]
                            if not self.levels[room]:
                                del self.levels[room], self.rooms[at]
                        self._keep(room - size, sources | source, number, clusters | cluster)
                        return number, self.capacity - room
        number, self.opened = self.opened, self.opened + 1
        self._keep(self.capacity - size, source, number, cluster)
        return number, 0

    def _keep(self, room: int, sources: int, number: int, clusters: int) -> None:
        if room:
            if room not in self.levels:
                insort(self.rooms, room)
                self.levels[room] = {}
            self.levels[room].setdefault(sources, []).append((number, clusters))


def _dealt(sources: pd.Series, sequences: int) -> pd.Series:
    """Cut sources with more documents than there are sequences into groups.

    Each group conflicts with itself only.  So a sequence holds as few documents of a
    large source as full sequences allow, and one of every other source.
    """
    turn = sources.groupby(sources).cumcount()
    groups = -(-sources.map(sources.value_counts()) // sequences)
    return sources + "/" + (turn % groups.clip(lower=1)).astype("string")


def _bits(values: pd.Series) -> list[int]:
    """One bit for each value that occurs more than once; others conflict with nothing."""
    repeated = values.value_counts()
    bit = {value: 1 << i for i, value in enumerate(repeated[repeated > 1].index)}
    return [bit.get(value, 0) for value in values]


def pack_block(block: pd.DataFrame, capacity: int, share_large_sources: bool) -> pd.DataFrame:
    """Pack one block, largest documents first; whole sequences of long documents stand alone."""
    block = block.sort_values(["size", "doc_id"], ascending=[False, True], na_position="last")
    sources = block["source"].astype("string")
    if share_large_sources:
        sources = _dealt(sources, -(-int(block["size"].sum()) // capacity))
    bins, rows = Bins(capacity), []
    for doc_id, size, source, cluster, base in zip(
            block["doc_id"], block["size"], _bits(sources), _bits(block["cluster"]),
            block["block"], strict=True):
        for part, start in enumerate(range(0, size, capacity)):
            length = min(capacity, size - start)
            number, offset = bins.put(length, source, cluster)
            rows.append((int(base) << 32 | number, offset, doc_id, part, start, length))
    return pd.DataFrame(rows, columns=["sequence_id", "offset", "doc_id", "part", "start", "length"])


def pack(documents: DataFrame, size: Column, source: Column, cluster: Column,
         capacity: int = CAPACITY, share_large_sources: bool = False) -> DataFrame:
    """Assign every document to sequences of ``capacity``.

    A sequence holds one document of a source.  With ``share_large_sources``, a source with more
    documents than full sequences are needed may have as many in each as it takes to fill them.

    Returns one row per piece: ``sequence_id``, ``offset`` in the sequence, ``doc_id``,
    ``part``, ``start`` in the document and ``length``.  Documents longer than a sequence
    are cut.  Sizes below 1 and null count as 1.  Null sources and clusters conflict with
    nothing.  Rows that share a ``doc_id`` are packed each on its own.

    Only ids and sizes are shuffled.  Documents are dealt to blocks by a hash of their id,
    so neither a large source nor a large cluster gathers in one task.
    """
    blocks = max(1, -(-documents.count() // BLOCK_DOCUMENTS))
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select(
        "doc_id", F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long").alias("size"),
        F.xxhash64(source).alias("source"), F.xxhash64(cluster).alias("cluster"),
        source.isNull().alias("no_source"), cluster.isNull().alias("no_cluster"),
        F.pmod(F.xxhash64("doc_id", size), F.lit(blocks)).alias("block"))
    rows = rows.select("doc_id", "size", "block",
                       F.when(~F.col("no_source"), F.col("source").cast("string")).alias("source"),
                       F.when(~F.col("no_cluster"), F.col("cluster").cast("string")).alias("cluster"))
    return rows.groupBy("block").applyInPandas(
        lambda block: pack_block(block, capacity, share_large_sources),
        f"sequence_id long, offset long, doc_id {doc_type}, part long, start long, length long")


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack by words, one more for the end of each text; equal texts form a cluster.

    Large sources share sequences: most corpora have one that would leave them half empty.
    """
    words = F.size(F.array_remove(F.split("text", r"\s+"), ""))
    return pack(documents, words + 1, F.col("source"), F.when(F.col("text") != "", F.md5("text")),
                share_large_sources=True)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents."""
    return pack_documents(read_table(spark, base_dir, "documents"))

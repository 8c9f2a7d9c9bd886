"""Approximate nearest neighbours with a neighbour graph.

The graph links every vector to near ones.  It starts from random leaves: planes through
the data cut it into small parts, and vectors of a part are compared.  Then NN-descent
improves it: neighbours of a vector are likely to be neighbours of each other, so each
round joins them with their vectors, compares them, and keeps the nearest for each.
A search walks the graph from entry vectors towards the query and keeps a beam of the
nearest vectors seen.

Equal vectors are one node of the graph, so very many copies cost no more than one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridweather.llm.storage import read_table, stored

NEIGHBOURS = 32
TREES = 10
LEAF_VECTORS = 2000
DESCENT_ROUNDS = 2
# Members compared at each node in a round: its own neighbours and the nearest that name it.
NAMED_BY = 24
BEAM = 128
SEARCH_ROUNDS = 4

EDGES = "node long, other long, distance float"


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (``vec_id``, ``vector``) without null, empty, zero or non-finite vectors."""
    good = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vectors.where(F.col("vec_id").isNotNull() & good & F.exists("vector", lambda x: x != 0))


def _nearest(edges: DataFrame, count: int, key: str = "node") -> DataFrame:
    """The ``count`` nearest distinct others of each node."""
    order = Window.partitionBy(key).orderBy("distance", "other")
    edges = edges.groupBy(key, "other").agg(F.min("distance").alias("distance"))
    return edges.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).drop("rank")


def _matrix(vectors: pa.ListArray, dtype=np.float32) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(dtype)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * (a @ b.T), 0)


def random_leaves(nodes: DataFrame, dimensions: int, count: int) -> DataFrame:
    """Compare the vectors of small parts, cut by random planes anew for each tree."""
    depth = max(0, math.ceil(math.log2(max(count, 1) / LEAF_VECTORS)))
    planes = np.random.default_rng(3).normal(size=(dimensions, TREES * depth)).astype(np.float32)

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = (_matrix(batch["vector"]) @ planes > 0).reshape(len(batch), TREES, depth)
            leaf = bits @ (1 << np.arange(depth, dtype=np.int64))
            for tree in range(TREES):
                yield pa.RecordBatch.from_arrays(
                    [batch["node"], batch["vector"], pa.array(leaf[:, tree] * TREES + tree)],
                    ["node", "vector", "leaf"])

    placed = nodes.mapInArrow(sides, "node long, vector array<float>, leaf long")
    # leaves that came out large are dealt into several by chance
    sizes = placed.groupBy("leaf").agg(F.ceil(F.count("*") / (1.5 * LEAF_VECTORS)).alias("deals"))
    placed = placed.join(sizes, "leaf").withColumn("deal", F.pmod(F.xxhash64("node", "leaf"), "deals"))

    def compare(leaf: pa.Table) -> pa.Table:
        ids = leaf["node"].to_numpy()
        vectors = _matrix(leaf["vector"].combine_chunks())
        keep = min(NEIGHBOURS // 2, len(ids) - 1)
        out = []
        for at in range(0, len(ids) if keep else 0, 512):
            far = _squares(vectors[at:at + 512], vectors)
            far[np.arange(len(far)), at + np.arange(len(far))] = np.inf
            best = np.argpartition(far, keep - 1, axis=1)[:, :keep]
            out.append(pa.table({"node": np.repeat(ids[at:at + 512], keep), "other": ids[best].ravel(),
                                 "distance": np.take_along_axis(far, best, 1).ravel()}))
        return pa.concat_tables(out) if out else pa.schema(
            [("node", pa.int64()), ("other", pa.int64()), ("distance", pa.float32())]).empty_table()

    return placed.groupBy("leaf", "deal").applyInArrow(compare, EDGES)


def descend(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """One round of NN-descent: compare the neighbours of each node with each other."""
    named = _nearest(graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "distance"), NAMED_BY)
    members = graph.select("node", "other").union(named.select("node", "other")).distinct()
    # a neighbour takes along how far its own furthest neighbour is: only nearer ones are news
    furthest = graph.groupBy("node").agg(F.max("distance").alias("furthest"))
    others = nodes.join(furthest, "node").select(F.col("node").alias("other"), "furthest", "vector")
    met = members.join(others, "other").groupBy("node").agg(
        F.collect_list(F.struct("other", "furthest", "vector")).alias("met"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(len(batch)):
                met = batch["met"][i].values
                ids, vectors = met.field("other").to_numpy(), _matrix(met.field("vector"))
                far = _squares(vectors, vectors)
                np.fill_diagonal(far, np.inf)
                a, b = np.nonzero(far < met.field("furthest").to_numpy()[:, None] * np.float32(0.99999))
                found.append((ids[a], ids[b], far[a, b]))
            columns = [np.concatenate(c) for c in zip(*found, strict=True)]
            # the same pair often meets at several nodes
            news = pd.DataFrame(dict(zip(("node", "other", "distance"), columns, strict=True)))
            yield pa.RecordBatch.from_pandas(news.drop_duplicates(["node", "other"]), preserve_index=False)

    return _nearest(graph.union(met.mapInArrow(compare, EDGES)), NEIGHBOURS)


def build_graph(nodes: DataFrame) -> DataFrame:
    """Edges (``node``, ``other``, squared ``distance``) to about the nearest of each node."""
    count, dimensions = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return nodes.select("node", F.col("node").alias("other"), F.lit(0.0).cast("float").alias("distance"))
    graph = stored(_nearest(random_leaves(nodes, dimensions, count), NEIGHBOURS), "graph")
    for _ in range(DESCENT_ROUNDS):
        graph = stored(descend(graph, nodes), "graph")
    return graph


def search(graph: DataFrame, nodes: DataFrame, queries: DataFrame, starts: DataFrame) -> DataFrame:
    """Walk the graph from ``starts`` (``query``, ``other``) towards each query.

    Each round opens every vector in a query's beam that is not open yet and takes in its
    neighbours.  Returns the beam: ``query``, ``other`` and the exact ``distance`` (double).
    """
    both_ways = stored(graph.select("node", "other").union(
        _nearest(graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "distance"), NAMED_BY)
        .select("node", "other")).distinct(), "ways")
    others = nodes.select(F.col("node").alias("other"), "vector")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gap = _matrix(batch["vector"], np.float64) - _matrix(batch["wanted"], np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch["query"], batch["other"], pa.array(np.sqrt((gap * gap).sum(axis=1)))],
                ["query", "other", "distance"])

    def measured(pairs: DataFrame) -> DataFrame:
        return pairs.join(others, "other").join(queries, "query").select(
            "query", "other", "vector", "wanted").mapInArrow(measure, "query long, other long, distance double")

    best = Window.partitionBy("query").orderBy("distance", "other")
    seen = stored(measured(starts.distinct()).withColumn("opened", F.lit(False)), "beam")
    for _ in range(SEARCH_ROUNDS):
        ranked = seen.withColumn("in_beam", F.row_number().over(best) <= BEAM)
        front = ranked.where("in_beam and not opened").select("query", F.col("other").alias("node"))
        new = front.join(both_ways, "node").select("query", "other").distinct().join(
            seen.select("query", "other"), ["query", "other"], "left_anti")
        # vectors outside the beam stay known, so they are not measured again
        known = ranked.select("query", "other", "distance", (F.col("opened") | F.col("in_beam")).alias("opened"))
        seen = stored(known.unionByName(measured(new).withColumn("opened", F.lit(False))), "beam")
    return seen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= BEAM).select(
        "query", "other", "distance")


def nearest_neighbours(vectors: DataFrame, is_query, count: int = 10) -> DataFrame:
    """About the ``count`` nearest other vectors of each row that ``is_query`` picks.

    ``vectors`` has ``vec_id`` and ``vector``, all of one length.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance.  Equal distances go to the
    smaller ``vec_id``.  Null, zero and non-finite vectors take no part.  A vector stored twice
    under one ``vec_id`` counts once.
    """
    rows = stored(usable(vectors.select("vec_id", F.col("vector").cast("array<float>").alias("vector")))
                  .groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    # copies beyond the first few can be no result: smaller ids at the same distance come first
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    copies = rows.withColumn("copy", copy).where(F.col("copy") <= count + 1)
    nodes = stored(copies.groupBy("vector").agg(
        F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("ids")), "nodes")
    vectors_of = nodes.select("node", "vector")
    graph = build_graph(vectors_of)

    asked = stored(rows.where(is_query).join(nodes.select("vector", "node"), "vector").select("vec_id", "node"), "asked")
    queries = asked.select("node").distinct().join(vectors_of, "node").select(
        F.col("node").alias("query"), F.col("vector").alias("wanted"))
    # queries are rows of the graph, so each sets out from its own node
    found = search(graph, vectors_of, stored(queries, "queries"), queries.select("query", F.col("query").alias("other")))
    near = Window.partitionBy("query").orderBy("distance", "vec_id")
    found = found.join(nodes.select(F.col("node").alias("other"), "ids"), "other").select(
        "query", "distance", F.explode("ids").alias("vec_id"))
    found = found.withColumn("place", F.row_number().over(near)).where(F.col("place") <= count + 1)
    # one more than asked for, as the query itself may be among them
    listed = found.groupBy("query").agg(F.array_sort(F.collect_list(
        F.struct("distance", "vec_id"))).alias("found"))
    own = asked.withColumnRenamed("vec_id", "query_id").join(listed, F.col("node") == F.col("query"))
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, count)
    return own.select("query_id", F.posexplode(others).alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", F.col("hit.distance").alias("score"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten neighbours of every hundredth embedding, among all embeddings."""
    vectors = read_table(spark, base_dir, "embeddings").withColumnRenamed("embedding", "vector")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)

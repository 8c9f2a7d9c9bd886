"""Hash-tree manifest of a dataset: proves that a document is the one that was listed.

The leaves of each group (such as a language) form a tree, and the groups' roots form the
tree of the whole dataset.  With its proof, a single document can be checked against the
root alone, without reading any other.

Trees are built level by level.  Every node finds the others of its run by a join on
their computed places, and the first node of each run emits the parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweather.llm.order import running_total
from gridweather.llm.storage import stored

FAN_OUT = 2
# Tables of at most this many nodes are sent to all tasks; larger ones are shuffled.
SMALL_ROWS = 16_384


def leaf_digest(*values: Column) -> Column:
    """SHA-256 (lower-case hex) of one row's values.

    Each value is written as its length in bytes, a colon and its text, and null as ``-``,
    so that no two different rows are written alike.
    """
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def _no_steps() -> Column:
    return F.array().cast("array<struct<before:string,after:string>>")


def _with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Add ``path``: one step with the digests of the node's run to its left and right, none for a root."""
    slot = F.col("place") % fan_out
    if fan_out == 2:
        places = [F.col("place").bitwiseXOR(F.lit(1))]
    else:
        places = [F.col("place") - slot + (slot + shift) % fan_out for shift in range(1, fan_out)]
    found = nodes
    for i, place in enumerate(places):
        other = nodes.select(F.col("tree").alias(f"tree_{i}"), F.col("place").alias(f"place_{i}"),
                             F.col("digest").alias(f"digest_{i}"))
        found = found.join(other, (F.col("tree") == F.col(f"tree_{i}")) & (place == F.col(f"place_{i}")), "left")
    run = F.array_sort(F.array(*(F.struct(F.col(f"place_{i}").alias("place"), F.col(f"digest_{i}").alias("digest"))
                                 for i in range(len(places)))))

    def side(keep) -> Column:
        return F.array_join(F.transform(F.filter(run, keep), lambda node: node["digest"]), "")

    step = F.struct(side(lambda node: node["place"] < F.col("place")).alias("before"),
                    side(lambda node: node["place"] > F.col("place")).alias("after"))
    return found.select(*nodes.columns, F.when(F.col("count") > 1, F.array(step)).otherwise(_no_steps()).alias("path"))


def _with_upper_paths(nodes: DataFrame, upper: DataFrame, run: int, small: bool = False) -> DataFrame:
    """Continue each path with that of the ``upper`` node which ``run`` consecutive nodes lead to."""
    above = upper.select(F.col("tree").alias("up_tree"), F.col("place").alias("up_place"),
                         F.col("path").alias("up_path"))
    met = (F.col("tree") == F.col("up_tree")) & (F.expr(f"place div {run}") == F.col("up_place"))
    return nodes.join(F.broadcast(above) if small else above, met, "left").select(
        *(name for name in nodes.columns if name != "path"),
        F.concat("path", F.coalesce("up_path", _no_steps())).alias("path"))


def _grow(leaves: DataFrame, fan_out: int) -> tuple[DataFrame, DataFrame, int]:
    """Build the trees of all ``leaves`` (tree, key, digest and others) at once.

    Returns the leaves with their ``path`` to the root, the roots (tree, digest), and how many
    trees there are.
    """
    leaves = stored(running_total(leaves, ["tree"], ["key", "digest"], F.lit(1), "place").withColumn(
        "place", F.col("place") - 1), "manifest-places")
    sizes = stored(leaves.groupBy("tree").agg(F.count("*").alias("count")), "manifest-sizes")
    trees, total, most = sizes.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0)),
                                   F.coalesce(F.max("count"), F.lit(0))).first()
    levels = [stored(_with_siblings(leaves.join(_sent(sizes, trees), "tree"), fan_out), "manifest-level")]
    totals = [total]
    while most > 1:
        nodes = levels[-1].where((F.col("count") > 1) & (F.col("place") % fan_out == 0)).select(
            "tree", F.expr(f"place div {fan_out}").alias("place"),
            F.expr(f"(count + {fan_out - 1}) div {fan_out}").alias("count"),
            F.sha2(F.concat("digest", F.col("path")[0]["after"]), 256).alias("digest"))
        levels.append(stored(_with_siblings(nodes, fan_out), "manifest-level"))
        totals.append(totals[-1] // fan_out + trees)
        most = -(-most // fan_out)
    roots = reduce(DataFrame.unionByName, (level.where("count = 1").select("tree", "digest") for level in levels))

    # Paths grow on the way down.  Above the first level that is small enough to be sent to all
    # tasks they are joined to the leaves last, so that no shuffle carries whole paths.
    small = next((i for i, n in enumerate(totals) if i and n <= SMALL_ROWS), len(levels))

    def paths(level_range: list[DataFrame]) -> DataFrame:
        return reduce(lambda upper, level: _with_upper_paths(level, upper, fan_out), reversed(level_range))

    placed = paths(levels[:small])
    if small < len(levels):
        placed = _with_upper_paths(placed, paths(levels[small:]), fan_out ** small, small=True)
    return placed, roots, trees


def _sent(table: DataFrame, rows: int) -> DataFrame:
    """Send a table of ``rows`` rows to all tasks if it is small."""
    return F.broadcast(table) if rows <= SMALL_ROWS else table


def manifest(leaves: DataFrame, group: str, order: str, leaf: str, fan_out: int = FAN_OUT) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to every row of ``leaves``.

    Column ``leaf`` holds the digests, which stand in ``order`` (then by digest) within each
    ``group``.  Every ``fan_out`` consecutive nodes become one, the last run of a level
    possibly from fewer, until one is left: the subroot.  Subroots stand in byte order of
    their groups, the null group first, and become the root in the same way.  ``proof`` lists,
    from the leaf up, the digests before and after the node in its run, joined.

    Repeated rows are leaves of their own.  An empty table gives an empty manifest.  Columns
    of the input stay, except that ``subroot``, ``root`` and ``proof`` are replaced.
    """
    kept = [name for name in leaves.columns if name not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = stored(leaves.select(F.struct(*kept).alias("row"), tree.alias("tree"), F.col(order).alias("key"),
                                F.col(leaf).alias("digest")), "manifest-leaves")
    placed, subroots, groups = _grow(rows, fan_out)
    tops, roots, _ = _grow(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"), fan_out)
    tops = tops.join(roots.select("tree", F.col("digest").alias("root")), "tree").select(
        F.col("key").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("up_path"))
    return placed.join(_sent(tops, groups), "tree").select(
        "row.*", "subroot", "root", F.concat("path", "up_path").alias("proof"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)

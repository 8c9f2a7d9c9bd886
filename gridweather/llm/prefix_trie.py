"""Prefix trie of conversations: what serving or training could share between them.

Conversations that begin with the same turns share the computation of those turns.  The
trie has a node for every distinct beginning, with the number of conversations that have
it and what sharing its subtree saves.

The trie is built by halves.  All sequences are cut at half their greatest depth.  Equal
first halves get one name, that of their conversation with the smallest id, and are kept
once: they form the upper trie.  The second halves form one lower forest under each name.
Upper trie and lower forests are then cut again, all in the same job, until every sequence
is one turn, which is a node.  Deep conversations so take few steps, and copies are worked
on once.  Afterwards the totals of the lower forests are grafted onto the paths above them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweather.llm.order import running_total
from gridweather.llm.storage import stored

TOTALS = ("leaves", "saved")


def _mark(position: Column, said: Column) -> list[Column]:
    """Two 64-bit hashes of what is said at a position; sequences are told apart by their XOR."""
    return [F.xxhash64(position, said).alias("mark_a"), F.xxhash64(said, position).alias("mark_b")]


def _id_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash the ids of each group, which come in order; only one batch is held at a time."""
    group, digest = None, None
    for batch in batches:
        done = []
        for path, ids in batch.groupby("path", sort=False)["conv_id"]:
            text = ",".join(map(str, ids))
            if path == group:
                digest.update(f",{text}".encode())
                continue
            if digest:
                done.append((group, digest.hexdigest()))
            group, digest = path, sha256(text.encode())
        yield pd.DataFrame(done, columns=["ends", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(group, digest.hexdigest())], columns=["ends", "ends_sha256"])


def _cut(paths: DataFrame, turns: DataFrame, half: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cut the sequences of every forest after ``half`` turns.

    ``paths`` (base, root, path, n, ends) has a row for each distinct sequence: it starts at
    depth ``base`` under the prefix named ``root``, ``n`` conversations have it, and those named
    ``ends`` stop in it.  ``turns`` (base, path, position, ...) holds what they say.  Returns
    the same two tables for the halves, and the upper half that each sequence begins with.
    """
    above = F.col("position") < F.col("base") + half
    tops = turns.groupBy("base", "path").agg(
        F.bit_xor(F.when(above, F.col("mark_a"))).alias("mark_a"),
        F.bit_xor(F.when(above, F.col("mark_b"))).alias("mark_b"),
        F.count_if(above).alias("length"), F.bool_or(~above).alias("goes_on"))
    cut = stored(paths.join(tops, ["base", "path"]), "trie-cut")
    same = ["base", "root", "mark_a", "mark_b", "length"]
    upper = cut.groupBy(*same).agg(F.min("path").alias("upper"), F.sum("n").alias("upper_n"),
                                   F.max(F.when(~F.col("goes_on"), F.col("ends"))).alias("upper_ends"))
    links = stored(cut.join(upper, same).select(
        "base", "root", "path", "n", "ends", "goes_on", "upper", "upper_n", "upper_ends"), "trie-links")
    halves = links.where("path = upper").select(
        "base", "root", "path", F.col("upper_n").alias("n"), F.col("upper_ends").alias("ends")).unionByName(
        links.where("goes_on").select((F.col("base") + half).alias("base"), F.col("upper").alias("root"),
                                      "path", "n", "ends"))
    kept = turns.join(links.select("base", "path", "upper"), ["base", "path"]).where(
        ~above | (F.col("path") == F.col("upper"))).withColumn(
        "base", F.when(above, F.col("base")).otherwise(F.col("base") + half)).drop("upper")
    return stored(halves, "trie-paths"), stored(kept, "trie-turns"), links


def _sums(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in TOTALS))


def _graft(nodes: DataFrame, cuts: list[tuple[int, DataFrame]]) -> DataFrame:
    """Sum ``TOTALS`` over the subtree of each node (base, root, path).

    ``cuts`` lists the links of all cuts, the deepest first.
    """
    # forests: the total of each whole forest, from single turns up to the full depth
    forests, below = _sums(nodes, "base", "root"), []
    for half, links in cuts:
        below.append(forests.select((F.col("base") - half).alias("base"), F.col("root").alias("path"), *TOTALS))
        uppers = links.where("path = upper").select("base", "root", "path")
        lower = below[-1].join(uppers, ["base", "path"]).select("base", "root", *TOTALS)
        tops = forests.join(links.select("base", "root").distinct(), ["base", "root"])
        forests = stored(_sums(tops.unionByName(lower), "base", "root"), "trie-forests")
    # hanging: what hangs below the end of each sequence, from the full depth down to single turns
    hanging = None
    for (half, links), forest in zip(reversed(cuts), reversed(below), strict=True):
        uppers = links.where("path = upper").select("base", "path")
        parts = forest.join(uppers, ["base", "path"]).select("base", "path", *TOTALS)
        if hanging is not None:
            of_paths = links.join(hanging, ["base", "path"])
            parts = parts.unionByName(of_paths.select("base", F.col("upper").alias("path"), *TOTALS)).unionByName(
                of_paths.where("goes_on").select((F.col("base") + half).alias("base"), "path", *TOTALS))
        hanging = stored(_sums(parts, "base", "path"), "trie-hanging")
    if hanging is None:
        return nodes
    more = hanging.select("base", "path", *(F.col(name).alias(f"more_{name}") for name in TOTALS))
    return nodes.join(more, ["base", "path"], "left").select(
        *(c for c in nodes.columns if c not in TOTALS),
        *((F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name) for name in TOTALS))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns stand in order of ``turn``, nulls first; those with equal numbers in an order that
    depends on what they say only.  Null roles and texts are empty, and rows without a
    ``conv_id`` are left out.  ``conversations`` may name more conversations, which then have no
    turns.  With no conversation at all the result is empty.

    * ``conv_id``: the smallest id that begins so; with ``depth``, it names the node
    * ``parent_conv_id``: the same for one turn less; null for the root
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations, next turns, ends of the subtree
    * ``saved_tokens``: bytes of text that sharing saves in the subtree, the node's own included
    * ``ends_sha256``: digest of the ids that end here, in order and separated by commas.  A digest
      is made in one pass, so one task reads the ids of a group of equal conversations, in batches.
    """
    said = F.md5(F.concat(F.octet_length(F.coalesce("role", F.lit(""))).cast("string"), F.lit(":"),
                          F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))))
    slim = turns.where("conv_id is not null").select(
        "conv_id", "turn", said.alias("said"),
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("bytes"))
    placed = running_total(slim, ["conv_id"], ["turn", "said"], F.lit(1), "depth").withColumn(
        "position", F.col("depth") - 1)
    placed = stored(placed.select("conv_id", "position", "bytes", *_mark(F.col("position"), F.col("said"))), "trie-said")

    whole = placed.groupBy("conv_id").agg(F.bit_xor("mark_a").alias("mark_a"), F.bit_xor("mark_b").alias("mark_b"),
                                          F.count("*").alias("length"))
    if conversations is not None:
        others = conversations.select("conv_id").where("conv_id is not null").distinct().join(
            whole.select("conv_id"), "conv_id", "left_anti")
        whole = whole.unionByName(others.select("conv_id", *(F.lit(0).cast("long").alias(name) for name in
                                                             ("mark_a", "mark_b", "length"))))
    whole = stored(whole, "trie-whole")
    equal = ["mark_a", "mark_b", "length"]
    groups = stored(whole.groupBy(*equal).agg(F.min("conv_id").alias("path"), F.count("*").alias("n")), "trie-groups")
    members = whole.join(groups, equal).select("path", "conv_id")
    digests = members.repartition("path").sortWithinPartitions("path", "conv_id").mapInPandas(
        _id_digests, f"ends {members.schema['path'].dataType.simpleString()}, ends_sha256 string")

    least, count, deepest, silent = groups.agg(
        F.min("path"), F.sum("n"), F.max("length"), F.min(F.when(F.col("length") == 0, F.col("path")))).first()
    paths = groups.where("length > 0").select(F.lit(0).cast("long").alias("base"), F.lit(least).alias("root"),
                                              "path", "n", F.col("path").alias("ends"))
    said_once = placed.withColumnRenamed("conv_id", "path").join(paths.select("path"), "path", "left_semi").withColumn(
        "base", F.lit(0).cast("long"))
    cuts, span = [], 1 << max((deepest or 0) - 1, 0).bit_length()
    while span > 1:
        span //= 2
        paths, said_once, links = _cut(paths, said_once, span)
        cuts.insert(0, (span, links))

    nodes = paths.join(said_once.select("base", "path", "bytes"), ["base", "path"])
    children = nodes.groupBy((F.col("base") - 1).alias("base"), F.col("root").alias("path")).agg(
        F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, ["base", "path"], "left").select(
        "base", "root", "path", "n", "ends", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaves"),
        ((F.col("n") - 1) * F.col("bytes")).alias("saved")), "trie-nodes")
    top = nodes.agg(F.count_if(F.col("base") == 0).alias("n_children"),
                    F.greatest(F.sum("leaves"), F.lit(1)).alias("leaves"),
                    F.coalesce(F.sum("saved"), F.lit(0)).alias("saved"))
    id_type = nodes.schema["path"].dataType
    top = top.where(F.lit(count or 0) > 0).select(
        F.lit(-1).cast("long").alias("base"), F.lit(None).cast(id_type).alias("root"),
        F.lit(least).cast(id_type).alias("path"), F.lit(count).cast("long").alias("n"),
        F.lit(silent).cast(id_type).alias("ends"), "n_children", "leaves", "saved")
    return _graft(nodes, cuts).unionByName(top).join(digests, "ends", "left").select(
        F.col("path").alias("conv_id"), (F.col("base") + 1).alias("depth"), F.col("root").alias("parent_conv_id"),
        F.col("n").alias("n_convs"), "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

"""Mixes overlapping sources of documents towards target weights.

A document can belong to several sources, such as a site and a topic, but its words should
count only once towards their targets.  Documents are therefore added up by the set of
sources that they belong to.  A minimum-cost flow routes the words of every set to the
targets: a first use is free, and each further use of the same words costs more than the
one before, so nothing is repeated while fresh words can fill a target.  Documents are then
taken in a seeded random order until the words routed from their set are used up.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.llm.order import running_total
from gridweather.llm.storage import read_table, stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_USES = 2
SEED = 11
ROUTES = """key string, whole long, routes array<struct<source:string,source_size:long,target:double,
            start:long,stop:long>>"""


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most_uses: int = MOST_USES) -> dict[str | None, float]:
    """Words wanted from each source: ``share`` times all words, dealt by weight.

    Sources take the weights in turn, in order of their code points, the null source last.
    None is asked for more than ``most_uses`` times its size; what it can't give is dealt to
    the others by weight.
    """
    weight = {source: weights[i % len(weights)] for i, source in enumerate(
        sorted(sizes, key=lambda source: (source is None, source or "")))}
    targets, left = {}, share * sum(sizes.values())
    open_sources = set(sizes)
    while open_sources:
        unit = left / sum(weight[source] for source in open_sources)
        full = {s for s in open_sources if unit * weight[s] > most_uses * sizes[s]}
        if not full:
            return targets | {source: unit * weight[source] for source in open_sources}
        targets |= {source: float(most_uses * sizes[source]) for source in full}
        left -= sum(most_uses * sizes[source] for source in full)
        open_sources -= full
    return targets


def route_words(capacity: dict[str, int], members: dict[str, list], quotas: dict,
                most_uses: int = MOST_USES) -> dict[str, dict]:
    """Minimum-cost flow: words from each set of sources to the quotas of its members.

    Costs depend only on how often a set is used.  So the cheapest flow first fills the quotas
    as far as single uses reach, rerouting earlier words where that makes room, and then goes
    on with second uses, and so on.
    """
    flow = {key: defaultdict(int) for key in capacity}
    feeds, missing = defaultdict(list), dict(quotas)
    for key, sources in members.items():
        for source in sources:
            feeds[source].append(key)
    for _ in range(most_uses):
        for key in capacity:
            room = capacity[key]
            while room:
                # breadth-first search for a quota with room, directly or by moving other words
                came, queue, ends = {key: None}, deque([key]), []
                while queue and not ends:
                    at = queue.popleft()
                    for source in members[at]:
                        if ("to", source) in came:
                            continue
                        came["to", source] = at
                        if missing[source]:
                            ends.append(source)
                            break
                        for other in feeds[source]:
                            if other not in came and flow[other][source]:
                                came[other] = ("to", source)
                                queue.append(other)
                if not ends:
                    break
                end = source = ends[0]
                steps = [(came["to", source], source)]
                while came[steps[-1][0]]:
                    source = came[steps[-1][0]][1]
                    steps += [(steps[-1][0], source), (came["to", source], source)]
                moved = min(room, missing[end], *(flow[k][s] for k, s in steps[1::2]))
                for i, (k, s) in enumerate(steps):
                    flow[k][s] += moved if i % 2 == 0 else -moved
                missing[end] -= moved
                room -= moved
    return flow


def mix(documents: DataFrame, size: Column, sources: Column, weights: Sequence[float] = WEIGHTS,
        share: float = SHARE, most_uses: int = MOST_USES, seed: int = SEED) -> DataFrame:
    """How much of each document the mix takes: ``doc_id``, ``size``, ``taken``, ``shares``.

    ``sources`` is an array of names; null is a source too, while a document with an empty or
    null array belongs to none and is not taken.  Null sizes are 0.  ``taken`` counts repeats and
    is at most ``most_uses`` times ``size``; of one document a set, only the first words are taken, so
    that targets are met to the word where the documents suffice.  ``shares`` lists, for each
    source of the document, ``source``, ``source_size``, ``target`` and the words ``taken`` for it.
    Rows that share a ``doc_id`` are taken each on its own.  The choice depends on ``seed`` and the
    rows only, not on how they are stored.

    Only one row for each distinct set of sources passes through the driver.
    """
    members = F.array_sort(F.array_distinct(F.coalesce(sources, F.array().cast("array<string>"))))
    key = F.array_join(F.transform(members, lambda name: F.coalesce(
        F.concat(F.char_length(name).cast("string"), F.lit(":"), name), F.lit("-"))), "")
    rows = stored(documents.select(
        "doc_id", F.coalesce(size, F.lit(0)).cast("long").alias("size"), key.alias("key"), members.alias("members")),
        "mixing-sizes")
    sets = {row.key: row for row in rows.groupBy("key").agg(
        F.sum("size").alias("size"), F.first("members").alias("members")).collect()}
    sizes = defaultdict(int)
    for row in sets.values():
        for source in row.members:
            sizes[source] += row.size
    targets = source_targets(sizes, weights, share, most_uses)
    order = sorted(sets)
    flow = route_words({k: sets[k].size for k in order}, {k: sets[k].members for k in order},
                       {source: round(target) for source, target in targets.items()}, most_uses)
    routes = []
    for k in order:
        at, parts = 0, []
        for source in sets[k].members:
            parts.append((source, sizes[source], targets[source], at, at + flow[k][source]))
            at += flow[k][source]
        routes.append((k, sets[k].size, parts))

    rows = rows.drop("members").withColumn("turn", F.xxhash64(F.lit(seed), "doc_id"))
    placed = running_total(rows, ["key"], ["turn", "doc_id", "size"], F.col("size"), "stop")
    table = documents.sparkSession.createDataFrame(routes, ROUTES)

    def words(route: Column) -> Column:
        """Overlap of the document's words, in each round through its set, with the route's."""
        return sum(F.greatest(F.lit(0), F.least(route["stop"], F.col("stop") + F.col("whole") * use)
                              - F.greatest(route["start"], F.col("stop") - F.col("size") + F.col("whole") * use))
                   for use in range(most_uses))

    shares = F.transform("routes", lambda route: F.struct(
        route["source"].alias("source"), route["source_size"].alias("source_size"),
        route["target"].alias("target"), words(route).alias("taken")))
    mixed = placed.join(F.broadcast(table), "key").select("doc_id", "size", shares.alias("shares"))
    taken = F.aggregate("shares", F.lit(0).cast("long"), lambda total, part: total + part["taken"])
    return mixed.select("doc_id", "size", taken.alias("taken"), "shares")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents by their one source, measured in words."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    mixed = mix(read_table(spark, base_dir, "documents"), words, F.array("source"))
    only = F.col("shares")[0]
    return mixed.select("doc_id", "size", only["source_size"].alias("source_size"),
                        only["target"].alias("target"), "taken")

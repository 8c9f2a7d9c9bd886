"""Near-duplicate documents: an exact Jaccard join of word shingles in metric space.

Two documents link when their sets of five-word shingles overlap by 75 percent or
more.  One minus that overlap is a distance that obeys the triangle inequality, and
the join rests on it:

1. Equal sets are joined once.  Sets that hold too many shingles of their own to be
   near any other are ruled out; most documents end here.
2. The others fall into regions, one for each rare shingle they may share with a near
   set.  Sets further apart than the threshold may share none and never meet.
3. In each region one set is the pivot and all others are measured against it.  Those
   near it are one group from then on, and need no comparison with each other.
4. Sets of different groups are compared only if they may still be near.  What each has
   that few others have, and what each lacks of the pivot, tells how far apart they are
   at least.  So sets that lie around one pivot at some distance are told apart without
   looking at them in pairs.

So a group of thousands of near copies takes about one comparison for each, not one for
each pair, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from gridweather.llm.components import components
from gridweather.llm.storage import read_table, stored
from gridweather.llm.words import hash_words, mix, runs

SHINGLE_WORDS = 5
# Least overlap of linked sets, in percent of their union.
SIMILAR_PERCENT = 75
# Share of all shingles, by hash, that the first filter looks at.  It must exceed the share of its
# shingles that a linked set may have to itself.
LOOKED_AT = 5 / 16
# Shingles of up to so many sets are rare: each makes a region of its own.
RARE = 64
# What a set lacks of its pivot is counted in so many parts, by hash.
PARTS = 16
# Candidates are sent to all tasks up to this number, and joined by a shuffle beyond.
BROADCAST_ROWS = 1_000_000
# One set in so many shows which shingles are common; those seen in COMMON of them are dealt to DEALT tasks.
SEEN_OF = 16
COMMON = 32
DEALT = 64
# A pivot meets at most about so many sets in one task.
SETS_PER_PIVOT = 256

SETS = "doc_id long, n long, tag long, shingles array<long>"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(share: float):
    """Task code: rows (doc_id, text) to set sizes, a tag that equal sets have in common, and
    the shingles whose hash is in the lowest ``share`` of all, in ascending order."""
    limit = np.uint64(min(int(share * (1 << 64)), (1 << 64) - 1))

    def shingles(words: np.ndarray) -> np.ndarray:
        width = min(SHINGLE_WORDS, len(words))
        total = np.zeros(len(words) - width + 1, np.uint64)
        for i in range(width):
            total = total * _STEP + words[i:len(words) - width + 1 + i]
        found = np.sort(mix(total + np.uint64(width)))
        return found[np.concatenate([[True], found[1:] != found[:-1]])]

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in runs(batch["text"]):
                words, size = hash_words(offsets, data), len(offsets) - 1
                n, tag, kept = np.zeros(size, np.int64), np.zeros(size, np.uint64), []
                for i in range(size):
                    own = words.hashes[words.offsets[i]:words.offsets[i + 1]]
                    if len(own):
                        own = shingles(own)
                        n[i], tag[i] = len(own), mix(own ^ _STEP).sum(dtype=np.uint64)
                        own = own[:np.searchsorted(own, limit, "right")]
                    kept.append(own)
                bounds = np.concatenate([[0], np.cumsum([len(own) for own in kept])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, size), pa.array(n), pa.array(tag.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(kept).view(np.int64)))],
                    ["doc_id", "n", "tag", "shingles"])
    return sets


def _own_shingles(shared: DataFrame) -> DataFrame:
    """How many of the given shingles (shingle, tag) each set has to itself."""
    holders = shared.groupBy("shingle").agg(F.min("tag").alias("tag"), F.max("tag").alias("other"))
    return holders.where(F.col("tag") == F.col("other")).groupBy("tag").agg(F.count("*").alias("own"))


def candidate_sets(texts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Sets that may have a near set: ``tag``, ``n`` and all ``shingles``, one row each.

    A set that has more than a quarter of its shingles to itself is near no other.  That shows
    from part of the shingles already.
    """
    part = texts.mapInArrow(shingle_sets(LOOKED_AT), SETS)
    own = _own_shingles(part.select(F.explode("shingles").alias("shingle"), "tag"))
    distinct = sizes.where("n > 0").groupBy("tag").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    chosen = distinct.join(own, "tag", "left").where(
        F.coalesce("own", F.lit(0)) * 100 <= F.col("n") * (100 - SIMILAR_PERCENT)).select("doc_id")
    chosen = stored(chosen, "candidates")
    if chosen.count() <= BROADCAST_ROWS:
        chosen = F.broadcast(chosen)
    return stored(texts.join(chosen, "doc_id", "left_semi").mapInArrow(shingle_sets(1.0), SETS)
                  .dropDuplicates(["tag"]).drop("doc_id"), "sets")


def regions(sets: DataFrame) -> DataFrame:
    """Rows (``shingle``, ``tag``, ``common``, ``n``, ``apart``, ``room``): the shingles under which near sets meet.

    Of two linked sets, each has at most a quarter of its shingles outside the other.  So
    in any order that all sets follow, one more than that many of the first shingles hold one
    of both.  Rare shingles come first.  What a part of the sets shows to be common gets its place from
    there instead of a count, so that no task has to hold all sets with a common shingle.

    Sets that have a rare shingle in common meet under the rarest one.  Those that meet under a common
    shingle for the first time share no rare one, so all rare shingles of both set them ``apart``.
    Under a rare shingle only those that no other set has do so.
    """
    held = sets.select("tag", "n", F.explode("shingles").alias("shingle"))
    common = stored(held.where(F.col("tag") % SEEN_OF == 0).groupBy("shingle").agg(
        (F.count("*") * SEEN_OF).alias("about")).where(F.col("about") >= COMMON * SEEN_OF), "common-shingles")
    if common.count() <= BROADCAST_ROWS:
        common = F.broadcast(common)
    dealt = F.when(F.col("about").isNotNull(), F.pmod(F.xxhash64("tag"), F.lit(DEALT)))
    held = held.join(common, "shingle", "left").withColumn("part", dealt).withColumn(
        "sets", F.coalesce("about", F.count("*").over(Window.partitionBy("shingle", "part")))).drop("about", "part")
    of_set = Window.partitionBy("tag")
    first = held.withColumn("place", F.row_number().over(of_set.orderBy("sets", "shingle"))).where(
        (F.col("place") - 1) * 100 <= F.col("n") * (100 - SIMILAR_PERCENT))
    # a set with more rare shingles than places has no common one here, so these counts are whole where they matter
    counted = first.withColumns({"own": F.count(F.when(F.col("sets") == 1, 1)).over(of_set),
                                 "rare": F.count(F.when(F.col("sets") <= RARE, 1)).over(of_set)})
    is_common = F.col("sets") > RARE
    # linked sets differ by at most (1 - s) / (1 + s) of their sizes, s being the least overlap,
    # and what sets them apart is part of that: the room of both together cannot be negative
    return stored(counted.where("sets > 1").select(
        "shingle", "tag", is_common.alias("common"), "n",
        F.when(is_common, F.col("rare")).otherwise(F.col("own")).alias("apart")).withColumn(
        "room", F.col("n") * (100 - SIMILAR_PERCENT) - F.col("apart") * (100 + SIMILAR_PERCENT)), "regions")


def distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact overlap of pairs (``tag``, ``pivot``): adds ``linked`` and ``lacks``, the numbers of the
    pivot's shingles that the set does not have, in ``PARTS`` parts."""
    pairs = stored(pairs, "pairs")
    # a short list of pairs goes to all tasks, so that only the sets it names are shuffled
    short = pairs.count() <= BROADCAST_ROWS

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, lacks = np.zeros(len(batch), bool), np.zeros((len(batch), PARTS), np.int32)
            mine, theirs = batch["mine"], batch["theirs"]
            for i in range(len(batch)):
                a, b = (side[i].values.to_numpy().view(np.uint64) for side in (mine, theirs))
                held = a.take(np.searchsorted(a, b), mode="clip") == b
                common = int(held.sum())
                linked[i] = 100 * common >= SIMILAR_PERCENT * (len(a) + len(b) - common)
                lacks[i] = np.bincount((b[~held] % np.uint64(PARTS)).astype(np.int64), minlength=PARTS)
            bounds = np.arange(0, lacks.size + 1, PARTS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["tag"], batch["pivot"], pa.array(linked),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(lacks.ravel()))],
                ["tag", "pivot", "linked", "lacks"])

    # thousands of near copies share a pivot, so its set goes to as many tasks as they need
    copies = pairs.groupBy("pivot").agg(F.ceil(F.count("*") / SETS_PER_PIVOT).alias("copies"))
    mine = sets.select("tag", F.col("shingles").alias("mine"))
    if short:
        mine = mine.join(F.broadcast(pairs.select("tag")), "tag", "left_semi")
        copies = F.broadcast(copies)
    theirs = sets.select(F.col("tag").alias("pivot"), F.col("shingles").alias("theirs")).join(copies, "pivot").select(
        "pivot", "theirs", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"))
    pairs = pairs.join(copies, "pivot").withColumn("copy", F.pmod(F.xxhash64("tag"), "copies"))
    return pairs.join(mine, "tag").join(theirs, ["pivot", "copy"]).select("tag", "pivot", "mine", "theirs").mapInArrow(
        measure, "tag long, pivot long, linked boolean, lacks array<int>")


def open_pairs(region: DataFrame, measured: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs (``tag``, ``pivot``) of a region that may link, though no links so far connect them.

    ``party`` is the component that links found so far, in any region, put a set in.  Of two
    parties in a region, one at least is not the pivot's: its sets seek, and meet all others.
    Common shingles with the same pivot make one region, in which each set stands once.
    """
    rows = region.select(F.when(F.col("common"), F.col("pivot")).otherwise(F.col("shingle")).alias("region"),
                         "common", "tag", "pivot", "n", "room", "spare").distinct()
    rows = rows.join(measured.drop("linked"), ["tag", "pivot"]).join(
        roots.select(F.col("node").alias("tag"), F.col("root").alias("party")), "tag", "left").join(
        roots.select(F.col("node").alias("pivot"), F.col("root").alias("home")), "pivot", "left")
    rows = rows.withColumn("party", F.coalesce("party", "tag")).withColumn(
        "seeks", F.col("party") != F.coalesce("home", "pivot"))
    spread = rows.groupBy("region", "common").agg(
        F.max("room").alias("most"), F.max(F.when(F.col("seeks"), F.col("room"))).alias("most_seeking"),
        F.ceil(F.count("*") / SETS_PER_PIVOT).alias("tasks"),
        F.min("party").alias("least"), F.max("party").alias("greatest")).where("least != greatest")
    spare = F.col("spare") * (100 + SIMILAR_PERCENT)
    rows = stored(rows.join(spread, ["region", "common"]).where(
        F.col("room") + spare + F.when(F.col("seeks"), F.col("most")).otherwise(F.col("most_seeking")) >= 0).select(
        "region", "common", "tag", "party", "seeks", "n", (F.col("room") + spare / 2).alias("room"), "lacks", "tasks"),
        "open-regions")
    seeking = rows.where("seeks").select(
        "region", "common", "tag", "party", "n", "room", "lacks",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("task"))
    others = rows.select("region", "common", F.pmod(F.xxhash64("tag"), "tasks").alias("task"), *(
        F.col(name).alias(f"other_{name}") for name in ("tag", "party", "n", "room", "lacks")))
    differ = sum(F.abs(F.col("lacks")[i] - F.col("other_lacks")[i]) for i in range(PARTS))
    return seeking.join(others, ["region", "common", "task"]).where(
        (F.col("party") != F.col("other_party"))
        & (F.least("n", "other_n") * 100 >= F.greatest("n", "other_n") * SIMILAR_PERCENT)
        & (F.col("room") + F.col("other_room") >= differ * (100 + SIMILAR_PERCENT))).select(
        F.least("tag", "other_tag").alias("tag"), F.greatest("tag", "other_tag").alias("pivot")).distinct()


def link_sets(sets: DataFrame) -> DataFrame:
    """Components (``node``, ``root``) of the tags that have links."""
    region = regions(sets)
    # the set with the fewest shingles of its own is most likely the common original
    pivots = region.groupBy("shingle").agg(
        F.min(F.struct("apart", "tag")).alias("first"), F.max("room").alias("most")).select(
        "shingle", "most", F.col("first.tag").alias("pivot"),
        # rare shingles of the pivot may count twice: as what one set has, and as what the other lacks
        F.col("first.apart").alias("spare"))
    region = stored(region.join(pivots, "shingle").where("tag != pivot AND room + most >= 0").withColumn(
        "spare", F.when(F.col("common"), F.col("spare")).otherwise(0)).drop("most", "apart"), "pivots")
    measured = stored(distances(region.select("tag", "pivot").distinct(), sets), "distances")
    roots = _join_roots(measured)
    return _join_roots(distances(open_pairs(region, measured, roots), sets), roots)


def _join_roots(measured: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Components after new links; those so far take part as links to their roots."""
    links = measured.where("linked").select(F.col("tag").alias("a"), F.col("pivot").alias("b"))
    if roots is not None:
        links = links.union(roots.select("node", "root"))
    return stored(components(links), "roots")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    The component is the smallest ``doc_id`` that links lead to.  A text with fewer than five
    words is one shingle.  Null texts and texts without words have none and link to nothing, not
    even to each other.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sizes = stored(texts.mapInArrow(shingle_sets(0.0), SETS).drop("shingles"), "set-sizes")
    roots = link_sets(candidate_sets(texts, sizes))
    filled = sizes.where("n > 0")
    groups = filled.groupBy("tag").agg(F.min("doc_id").alias("least")).join(
        roots, F.col("tag") == F.col("node"), "left").withColumn("root", F.coalesce("root", "tag"))
    least = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    of_tag = groups.join(least, "root").select("tag", "component_id")
    return filled.join(of_tag, "tag").select("doc_id", F.col("n").alias("n_shingles"), "component_id").union(
        sizes.where("n = 0").select("doc_id", "n", "doc_id"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, base_dir, "documents"))

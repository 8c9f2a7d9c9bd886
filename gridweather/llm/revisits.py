"""Resolution of not-modified revisits in web captures.

A crawler that asks again for a page it knows may get "304 Not Modified": a
record without content.  ``resolve_revisits`` gives each such record the content
and headers it stands for: those of the latest earlier full response for the same
canonical URL, if the validators agree.

Capture columns: ``record_id``, ``url``, ``captured_at`` (timestamp), ``status``
(int), ``headers`` (map of string to string) and ``body``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NOT_MODIFIED = 304
FULL_RESPONSE = 200

# Headers that describe the message or the connection, which a 304 cannot update.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type",
    "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer",
    "transfer-encoding", "upgrade",
)

URL_PARTS = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def canonical_url(url: Column) -> Column:
    """Key under which captures count as the same page; null if there is no host.

    Scheme, user, ``www.``, default port, fragment and closing slashes are left out,
    the host is lower case, query parameters are sorted.
    """
    host = F.lower(F.regexp_extract(url, URL_PARTS, 1))
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)?$", ""), r"^www\d*\.", "")
    path = F.regexp_replace(F.regexp_extract(url, URL_PARTS, 2), r"/+$", "")
    query = F.regexp_extract(url, URL_PARTS, 3)
    query = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: p != "")), "&")
    query = F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")
    return F.when(host != "", F.concat(host, path, query))


def _clean_headers(headers: Column) -> Column:
    """Lower-case names; of names that differ in case only, the last in order counts."""
    entries = F.array_sort(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(
        F.filter(entries, lambda e: F.lower(e["key"]) == n), -1)["value"]))


def _validators_agree(old: Column, new: Column) -> Column:
    """Weak comparison of entity tags; dates only where one side has no tag."""
    def tag(headers):
        return F.regexp_replace(F.trim(headers["etag"]), "^W/", "")

    by_date = F.coalesce(old["last-modified"] == new["last-modified"], F.lit(True))
    return F.coalesce(tag(old) == tag(new), by_date)


def resolve_revisits(captures: DataFrame, block: str = "hour") -> DataFrame:
    """One row per revisit, with what it stands for.

    Columns: ``record_id``, ``url``, ``url_key``, ``captured_at``, ``outcome``,
    ``refers_to`` (record with the content), ``headers`` (merged) and ``body``.
    Outcomes: ``resolved``; ``no_earlier_response``; ``validator_mismatch``, when the
    latest earlier response had another entity tag or date, so its content had gone.
    Only resolved rows have headers and body.

    A response counts as earlier if its time is strictly before the revisit's; of equal
    times the greatest ``record_id`` wins.  Records without a URL or time find no response.

    The search runs in two levels, so a URL with very many captures is spread over
    tasks: first within each ``block`` of time, then over one summary row per URL and
    block.  Only ids and headers are sorted; bodies join at the end by record.
    """
    rows = captures.select(
        "record_id", "url", "captured_at", "status", canonical_url(F.col("url")).alias("url_key"),
        _clean_headers(F.col("headers")).alias("headers"),
        F.date_trunc(block, "captured_at").alias("block"))
    is_full = F.col("status") == FULL_RESPONSE
    response = F.struct("record_id", "headers")
    dated = rows.where((is_full | (F.col("status") == NOT_MODIFIED))
                       & F.col("url_key").isNotNull() & F.col("captured_at").isNotNull())
    # at equal times revisits come first, so they see only strictly earlier responses
    within = Window.partitionBy("url_key", "block").orderBy(
        "captured_at", is_full, "record_id").rowsBetween(Window.unboundedPreceding, -1)
    near = dated.withColumn("near", F.last(F.when(is_full, response), True).over(within))
    near = near.where(~is_full)

    last_of_block = dated.groupBy("url_key", "block").agg(F.max_by(
        F.when(is_full, response), F.when(is_full, F.struct("captured_at", "record_id"))).alias("last"))
    before = Window.partitionBy("url_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_of_block.select("url_key", "block", F.last("last", True).over(before).alias("far"))
    carried = carried.where(F.col("far").isNotNull())

    found = near.join(carried, ["url_key", "block"], "left").withColumn("old", F.coalesce("near", "far"))
    undated = rows.where((F.col("status") == NOT_MODIFIED)
                         & (F.col("url_key").isNull() | F.col("captured_at").isNull()))
    found = found.unionByName(undated, allowMissingColumns=True)

    agrees = _validators_agree(F.col("old.headers"), F.col("headers"))
    outcome = (F.when(F.col("old").isNull(), "no_earlier_response")
               .when(agrees, "resolved").otherwise("validator_mismatch"))
    updates = F.map_filter("headers", lambda name, _: ~name.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("old.headers", lambda name, _: ~F.map_contains_key(updates, name)),
                          updates)
    found = found.withColumn("outcome", outcome)
    resolved = F.col("outcome") == "resolved"
    found = found.select(
        "record_id", "url", "url_key", "captured_at", "outcome",
        F.when(resolved, F.col("old.record_id")).alias("refers_to"),
        F.when(resolved, merged).alias("headers"))
    bodies = captures.where(is_full).select(F.col("record_id").alias("refers_to"), "body")
    return found.join(bodies.dropDuplicates(["refers_to"]), "refers_to", "left").select(
        *found.columns, "body")

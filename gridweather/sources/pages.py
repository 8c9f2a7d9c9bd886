"""Stored demand API pages: unpacking, short-read checks.

A page is one stored HTTP answer.  Bodies are parsed with ``from_json``
against a declared envelope that keeps each record as its JSON text.  Records are
then read as string maps, so that JSON numbers keep their text and extra keys are
simply ignored, and one odd record does not cost the others of its page.  Corrupt bodies
are detected through the parser's corrupt-record column, not by sampling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUEST_KEY = ["request_region", "request_type", "request_start", "request_end"]
PAGE_KEY = REQUEST_KEY + ["page_offset"]

_CORRUPT = "_corrupt"

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("response", T.StructType([
        T.StructField("total", T.StringType()),
        T.StructField("data", T.ArrayType(T.StringType())),
    ])),
    T.StructField(_CORRUPT, T.StringType()),
])

# JSON keys of a demand record and the column each one fills.
RECORD_FIELDS = [
    ("period", "period"),
    ("respondent", "respondent"),
    ("respondent-name", "respondent_name"),
    ("type", "type"),
    ("type-name", "type_name"),
    ("value", "value"),
    ("value-units", "value_units"),
]


# A valid bare JSON number under one of the record keys; others stay and fail to parse.  Quoting it before parsing
# keeps the number's own text ("480000.50" stays "480000.50"); the JSON
# reader would otherwise re-render it from a double.
_NUMBER_FIELD = (
    r'("(?:period|respondent|respondent-name|type|type-name|value|value-units)"\s*:\s*)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])"
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with the parsed envelope and a skip reason (null for candidates).

    Reasons: ``status`` (not HTTP 200), ``unreadable`` (missing or invalid
    JSON body), ``no_data`` (valid JSON without a ``response.data`` list).
    """
    text = F.regexp_replace(F.col("body"), _NUMBER_FIELD, '$1"$2"')
    env = F.from_json(
        text, ENVELOPE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}
    )
    parsed = pages.withColumn("_env", env)
    reason = (
        F.when(F.col("http_status") != 200, F.lit("status"))
        .when(F.col("body").isNull() | F.col("_env").isNull()
              | F.col(f"_env.{_CORRUPT}").isNotNull(), F.lit("unreadable"))
        .when(F.col("_env.response.data").isNull(), F.lit("no_data"))
    )
    return parsed.withColumn("skip_reason", reason)


def page_status(pages: DataFrame) -> DataFrame:
    """One narrow row per stored page: key, skip reason, total, record count, ``used``.

    Retries and twice-stored pages share a key (request and offset); only
    the candidate with the latest ``fetched_at`` (ties: lowest page_id) is
    used, and other candidates are ``superseded``.  The ranking window runs
    over this narrow projection, so response bodies are never shuffled.
    """
    parsed = parse_pages(pages).select(
        "page_id", *PAGE_KEY, "fetched_at", "skip_reason",
        F.col("_env.response.total").alias("total"),
        F.size(F.col("_env.response.data")).alias("n_records"),
    )
    w = Window.partitionBy(*PAGE_KEY).orderBy(
        F.col("_candidate").desc(), F.col("fetched_at").desc(), F.col("page_id").asc()
    )
    ranked = parsed.withColumn("_candidate", F.col("skip_reason").isNull()).withColumn(
        "_rank", F.row_number().over(w)
    )
    used = F.col("_candidate") & (F.col("_rank") == 1)
    return ranked.select(
        "page_id", *PAGE_KEY, "fetched_at", "total", "n_records",
        F.when(F.col("_candidate") & ~used, F.lit("superseded"))
        .otherwise(F.col("skip_reason")).alias("skip_reason"),
        used.alias("used"),
    )


def unpack_pages(pages: DataFrame) -> DataFrame:
    """One row per record of the used pages, with the seven record fields.

    An element that is no JSON object gives a row without fields.  The used page
    ids are semi-joined back to the pages; the id list is a
    single long per page, so the adaptive planner can broadcast it.
    """
    used_ids = page_status(pages).filter(F.col("used")).select("page_id")
    used = parse_pages(pages.join(used_ids, "page_id", "left_semi"))
    exploded = used.select(
        "page_id", F.posexplode(F.col("_env.response.data")).alias("record_index", "_text")
    )
    exploded = exploded.withColumn("_rec", F.from_json("_text", "map<string,string>"))
    return exploded.select(
        "page_id",
        F.col("record_index").cast("int").alias("record_index"),
        *[F.col("_rec").getItem(key).alias(col) for key, col in RECORD_FIELDS],
    )


def skipped_page_counts(pages: DataFrame) -> DataFrame:
    """Number of stored pages skipped, per reason."""
    return (
        page_status(pages)
        .filter(~F.col("used"))
        .groupBy("skip_reason")
        .agg(F.count(F.lit(1)).alias("pages"))
    )


def page_completeness(pages: DataFrame) -> DataFrame:
    """Per request: announced total against records received over used pages."""
    status = page_status(pages)
    used = F.col("used")
    g = status.groupBy(*REQUEST_KEY).agg(
        F.max(F.when(used, F.trim(F.col("total")).try_cast("decimal(38,6)"))).alias("_total"),
        F.sum(F.when(used, F.col("n_records"))).alias("_received"),
        F.count_if(used).alias("pages_used"),
        F.count_if(F.col("skip_reason").isin("status", "unreadable", "no_data"))
        .alias("failed_attempts"),
    )
    expected = F.col("_total").cast("long")
    received = F.coalesce(F.col("_received"), F.lit(0)).cast("long")
    return g.select(
        *REQUEST_KEY,
        expected.alias("expected_total"),
        received.alias("received"),
        "pages_used",
        "failed_attempts",
        (expected.isNotNull() & (received == expected)).alias("complete"),
    )


def record_fields(pages: DataFrame) -> DataFrame:
    """One row per field of every record of the used pages: page, position, ``field``, ``value``.

    Nothing is filtered and no schema is needed, so fields that the API adds later show up
    by themselves.  Values are strings; lists and objects stay JSON text.
    """
    used_ids = page_status(pages).filter(F.col("used")).select("page_id")
    used = parse_pages(pages.join(used_ids, "page_id", "left_semi"))
    records = used.select("page_id", F.posexplode("_env.response.data").alias("record_index", "_text"))
    # a key can be repeated within a record, so distinct keys are looked up one by one
    fields = records.withColumn("_fields", F.from_json("_text", "map<string,string>")).select(
        "page_id", F.col("record_index").cast("int").alias("record_index"), "_fields",
        F.explode(F.array_distinct(F.map_keys("_fields"))).alias("field"))
    return fields.select("page_id", "record_index", "field", F.col("_fields")[F.col("field")].alias("value"))


def read_raw_records(pages: DataFrame) -> DataFrame:
    """Every record of the used pages with every field kept, schema inferred.

    No type filter and no fixed schema: the record schema is inferred across
    all records by a ``schema_of_variant_agg`` aggregation (one short type
    string reaches the driver), then each record is cast to it.  Fields whose
    values disagree in type stay ``variant``.
    """
    used_ids = page_status(pages).filter(F.col("used")).select("page_id")
    bodies = pages.join(used_ids, "page_id", "left_semi")
    records = bodies.select(
        "page_id",
        F.posexplode(
            F.from_json(F.col("body"), "response struct<data: array<string>>")["response"]["data"]
        ).alias("record_index", "_rec"),
    ).withColumn("_v", F.try_parse_json("_rec"))
    inferred = records.select(F.schema_of_variant_agg("_v")).first()[0]
    if inferred is None:
        return records.select("page_id", "record_index")
    struct_type = inferred.replace("OBJECT<", "STRUCT<")
    return records.select(
        "page_id", F.col("record_index").cast("int").alias("record_index"),
        F.variant_get("_v", "$", struct_type).alias("_r"),
    ).select("page_id", "record_index", "_r.*")

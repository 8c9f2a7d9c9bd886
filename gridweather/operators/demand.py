"""Demand tables: bronze landing, silver cleaning and demand-side gold.

Demand is small next to weather (one row per region and day), but every
operator here is still a grouped aggregation or a key-partitioned window,
never a driver-side loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridweather import config
from gridweather.functions.dates import month_start_ts, parse_period
from gridweather.functions.measures import as_fine, exact_mean, half_up, parse_decimal_number
from gridweather.operators import quality

BRONZE_COLUMNS = [
    "date", "region_code", "region_name", "data_type", "data_type_name",
    "demand_mwh", "units", "_ingested_at", "_source",
]
RECORD_COLUMNS = BRONZE_COLUMNS[:7]
SILVER_COLUMNS = [
    "date", "region_code", "region_name", "demand_mwh", "units", "_ingested_at", "_processed_at",
]
DEMAND_TYPE = "D"


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp")


def conform_records(records: DataFrame) -> DataFrame:
    """Demand API records (seven strings) to typed demand rows of type ``D``.

    The period becomes a date (null when unreadable; the row stays) and the
    value a double (null when empty or not a number).  Names and codes are
    kept exactly as received.  Any extra input column, such as
    ``fetched_at``, is carried after the record columns.
    """
    extra = [c for c in records.columns if c not in {
        "period", "respondent", "respondent_name", "type", "type_name", "value", "value_units"}]
    return records.filter(F.col("type") == F.lit(DEMAND_TYPE)).select(
        parse_period(F.col("period")).alias("date"),
        F.col("respondent").alias("region_code"),
        F.col("respondent_name").alias("region_name"),
        F.col("type").alias("data_type"),
        F.col("type_name").alias("data_type_name"),
        parse_decimal_number(F.col("value")).alias("demand_mwh"),
        F.col("value_units").alias("units"),
        *extra,
    )


def bronze_demand(records: DataFrame, run_ts: dt.datetime,
                  source_label: str = config.DEMAND_SOURCE_LABEL) -> DataFrame:
    """Bronze demand table from landed API records, with audit columns."""
    return conform_records(records.select(
        "period", "respondent", "respondent_name", "type", "type_name", "value", "value_units",
    )).withColumns({"_ingested_at": _ts(run_ts), "_source": F.lit(source_label)})


def silver_demand(bronze: DataFrame, run_ts: dt.datetime,
                  as_of: dt.date = config.SNAPSHOT_AS_OF,
                  cap_mwh: float = config.DEMAND_CAP_MWH) -> DataFrame:
    """Clean demand: drop implausible values; dates only warn.

    Large regions have real peaks above the usual cap; a higher ``cap_mwh`` keeps them.
    """
    kept = quality.apply_expectations(bronze, quality.demand_rules(as_of, cap_mwh))
    return kept.select(
        "date", "region_code", "region_name", "demand_mwh", "units", "_ingested_at",
        _ts(run_ts).alias("_processed_at"),
    )


def demand_rule_report(bronze: DataFrame, as_of: dt.date = config.SNAPSHOT_AS_OF) -> DataFrame:
    """Pass and fail counts of the demand rules over bronze rows."""
    return quality.expectation_report(bronze, quality.demand_rules(as_of))


def demand_rejects(bronze: DataFrame, as_of: dt.date = config.SNAPSHOT_AS_OF,
                   cap_mwh: float = config.DEMAND_CAP_MWH) -> DataFrame:
    """Quarantine: bronze rows the demand rule removes, with the reason."""
    d = F.col("demand_mwh")
    reason = (
        F.when(d.isNull(), F.lit("missing"))
        .when(d <= 0, F.lit("not_positive"))
        .otherwise(F.lit("at_or_over_cap"))
    )
    rejected = quality.rejected_rows(bronze, quality.demand_rules(as_of, cap_mwh))
    return rejected.select(*RECORD_COLUMNS, reason.alias("reason"))


def monthly_demand(silver: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Per region code, region name and month: mean, least, greatest, total."""
    d = as_fine(F.col("demand_mwh"))
    g = silver.groupBy(
        "region_code", "region_name", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(
        exact_mean(d, 0).alias("avg_daily_demand_mwh"),
        half_up(F.min(d), 0).alias("min_daily_demand_mwh"),
        half_up(F.max(d), 0).alias("max_daily_demand_mwh"),
        half_up(F.sum(d), 0).alias("total_monthly_demand_mwh"),
        F.count(F.lit(1)).alias("days_reported"),
    )
    return g.select(
        "region_code", "region_name", "year", "month",
        month_start_ts(F.col("year"), F.col("month")).alias("month_date"),
        "avg_daily_demand_mwh", "min_daily_demand_mwh", "max_daily_demand_mwh",
        "total_monthly_demand_mwh", "days_reported",
        _ts(run_ts).alias("_created_at"),
    )


# Demand values from here on do not fit the exact decimals of a mean.
LARGEST_EXACT = 1e15


def ingest_summary(bronze: DataFrame) -> DataFrame:
    """Per region name, before cleaning: records, date range, mean demand.

    The mean is exact unless a value is too large for exact decimals; then the
    region's mean is that of doubles.
    """
    value = F.col("demand_mwh")
    fits = F.abs(value) < LARGEST_EXACT
    return (
        bronze.groupBy("region_name")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.min("date").alias("earliest_date"),
            F.max("date").alias("latest_date"),
            F.when(F.every(fits), exact_mean(F.when(fits, as_fine(value)), 0))
            .otherwise(F.round(F.avg(value), 0)).alias("avg_demand_mwh"),
        )
        .orderBy(F.col("region_name").asc_nulls_first())
    )


def duplicate_keys(bronze: DataFrame) -> DataFrame:
    """(date, region_code) keys that occur more than once in bronze."""
    g = bronze.groupBy("date", "region_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("demand_mwh").alias("distinct_demand"),
        F.min("demand_mwh").alias("min_demand_mwh"),
        F.max("demand_mwh").alias("max_demand_mwh"),
    )
    return g.filter(F.col("rows") > 1)


def weekday_profile(silver: DataFrame) -> DataFrame:
    """Mean demand per region code and day of week (1 = Sunday)."""
    return (
        silver.filter(F.col("date").isNotNull())
        .groupBy("region_code", F.dayofweek("date").alias("day_of_week"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            exact_mean(as_fine(F.col("demand_mwh")), 0).alias("avg_demand_mwh"),
        )
    )


def date_gaps(silver: DataFrame) -> DataFrame:
    """Missing days in each region's clean demand series.

    Dates are first reduced to distinct (region, date) pairs, so the
    per-region window sorts at most one row per calendar day.
    """
    days = silver.filter(F.col("date").isNotNull()).select("region_code", "date").distinct()
    w = Window.partitionBy("region_code").orderBy("date")
    gaps = days.withColumn("_gap", F.date_diff(F.col("date"), F.lag("date").over(w)) - 1)
    g = gaps.groupBy("region_code").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days_present"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("long").alias("longest_gap_days"),
    )
    return g.select(
        "region_code", "first_date", "last_date", "days_present",
        (F.date_diff("last_date", "first_date") + 1 - F.col("days_present"))
        .cast("long").alias("days_missing"),
        "longest_gap_days",
    )


def name_variants(silver: DataFrame) -> DataFrame:
    """(code, name) pairs of region codes that carry two or more names."""
    pairs = silver.groupBy("region_code", "region_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    w = Window.partitionBy("region_code")
    return (
        pairs.withColumn("_names", F.count(F.lit(1)).over(w))
        .filter(F.col("_names") >= 2)
        .drop("_names")
    )


def demand_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of demand per region.

    ``percentile_approx`` keeps a bounded sketch per group (rank error
    about 1 / accuracy of the group size) and returns values of the group.
    """
    return silver.groupBy("region_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("demand_mwh", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select(
        "region_code", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def _latest_first(order_ts: str = "fetched_at"):
    return [F.col(order_ts).desc_nulls_last(), F.col("demand_mwh").desc_nulls_last()]


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Keep, per (date, region_code), the latest fetched record.

    Ties on ``fetched_at`` go to the largest demand, nulls last; remaining
    ties are broken by the other columns so the choice is deterministic.
    ``row_number() == 1`` lets Spark apply a partial group limit before
    the shuffle.
    """
    order = _latest_first() + [
        F.col(c).asc_nulls_last() for c in ("region_name", "data_type_name", "units")
    ]
    w = Window.partitionBy("date", "region_code").orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def upsert_rows(records: DataFrame) -> DataFrame:
    """Records in bronze form with ``fetched_at``, keyed rows only (date known)."""
    conformed = conform_records(records.select(
        "period", "respondent", "respondent_name", "type", "type_name", "value", "value_units",
        "fetched_at",
    ))
    return conformed.filter(F.col("date").isNotNull()).select(*RECORD_COLUMNS, "fetched_at")


def bronze_upsert(records: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Merge records into keyed bronze: latest fetch per (date, region_code).

    ``existing`` is the current keyed table (same columns); the merge is
    idempotent, so replaying a load leaves the table unchanged.
    """
    rows = upsert_rows(records)
    if existing is not None:
        rows = existing.select(*RECORD_COLUMNS, "fetched_at").unionByName(rows)
    return latest_per_key(rows)


def latest_clean_demand(records: DataFrame, as_of: dt.date = config.SNAPSHOT_AS_OF) -> DataFrame:
    """Plausible demand, once per (date, region_code): the value fetched last."""
    return latest_per_key(quality.apply_expectations(upsert_rows(records), quality.demand_rules(as_of)))


def revision_history(records: DataFrame) -> DataFrame:
    """How re-fetched demand values changed per (date, region_code)."""
    rows = upsert_rows(records).filter(F.col("demand_mwh").isNotNull())
    # min_by / max_by over a struct key give first and latest values without
    # a window: (fetched_at, demand) orders by time, ties to the larger value.
    key = F.struct(F.col("fetched_at"), F.col("demand_mwh"))
    first_key = F.struct(F.col("fetched_at"), -F.col("demand_mwh"))
    g = rows.groupBy("date", "region_code").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("demand_mwh").alias("_distinct"),
        F.min_by("demand_mwh", first_key).alias("first_value"),
        F.max_by("demand_mwh", key).alias("latest_value"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("latest_fetched_at"),
    )
    return g.filter(F.col("_distinct") > 1).select(
        "date", "region_code", "fetches", "first_value", "latest_value",
        "first_fetched_at", "latest_fetched_at",
        (F.col("latest_value") - F.col("first_value")).alias("change"),
    )

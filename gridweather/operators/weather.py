"""Weather tables: bronze landing, silver cleaning and station-level gold.

Silver measures are doubles in metric units; aggregates read them back as
integer tenths so sums are exact longs and each rounded mean is one exact
decimal division per group.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather import config
from gridweather.functions.dates import month_start_ts
from gridweather.functions.measures import (
    completeness_score,
    half_up,
    scaled_ratio,
    tenths_to_unit,
    to_tenths,
)
from gridweather.functions.partitions import spread
from gridweather.functions.regions import RegionBoxes
from gridweather.operators import quality

SOURCE_COLUMNS = [
    "station", "date", "name", "latitude", "longitude", "elevation",
    "temp_max", "temp_min", "precipitation", "snowfall", "snow_depth",
    "temp_max_attrs", "temp_min_attrs", "precipitation_attrs", "snowfall_attrs",
    "snow_depth_attrs", "group_",
]

ATTR_COLUMNS = [
    "temp_max_attrs", "temp_min_attrs", "precipitation_attrs", "snowfall_attrs",
    "snow_depth_attrs",
]

SILVER_COLUMNS = [
    "station", "date", "station_name", "latitude", "longitude", "elevation",
    "temp_max_c", "temp_min_c", "precipitation_mm", "snowfall_cm", "snow_depth_mm",
    *ATTR_COLUMNS, "data_quality_score", "station_group", "_ingested_at", "_processed_at",
]

MONTHLY_COLUMNS = [
    "station", "station_name", "latitude", "longitude", "year", "month", "month_date",
    "avg_temp_max_c", "avg_temp_min_c", "avg_temp_c", "max_temp_c", "min_temp_c",
    "total_precipitation_mm", "days_with_precipitation", "max_daily_precipitation_mm",
    "total_snowfall_cm", "days_with_snowfall", "days_reported", "days_with_temp_max",
    "days_with_temp_min", "days_with_precip", "_created_at",
]


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp")


def bronze_observations(raw: DataFrame, run_ts: dt.datetime,
                        source_label: str = config.WEATHER_SOURCE_LABEL) -> DataFrame:
    """Raw weather snapshot plus ``_ingested_at`` and ``_source``.

    Every source column passes through unchanged, in source order; nothing
    is filtered.
    """
    return raw.withColumns({"_ingested_at": _ts(run_ts), "_source": F.lit(source_label)})


def clean_columns(bronze: DataFrame, processed_at) -> DataFrame:
    """Project bronze columns to the silver schema (no filtering)."""
    return bronze.select(
        "station", "date",
        F.col("name").alias("station_name"),
        "latitude", "longitude", "elevation",
        tenths_to_unit(F.col("temp_max")).alias("temp_max_c"),
        tenths_to_unit(F.col("temp_min")).alias("temp_min_c"),
        tenths_to_unit(F.col("precipitation")).alias("precipitation_mm"),
        tenths_to_unit(F.col("snowfall")).alias("snowfall_cm"),
        F.col("snow_depth").alias("snow_depth_mm"),
        *ATTR_COLUMNS,
        completeness_score(F.col("temp_max"), F.col("temp_min"), F.col("precipitation"))
        .alias("data_quality_score"),
        F.col("group_").alias("station_group"),
        "_ingested_at",
        processed_at.alias("_processed_at"),
    )


def silver_observations(bronze: DataFrame, run_ts: dt.datetime,
                        profile: config.Profile = config.COMBINED,
                        as_of: dt.date = config.SNAPSHOT_AS_OF) -> DataFrame:
    """Clean bronze weather: three drop rules, metric units, quality score.

    Rows failing a drop rule are removed; the date rule only warns, so old,
    future and repeated rows stay.
    """
    rules = quality.weather_rules(profile, as_of)
    return clean_columns(quality.apply_expectations(bronze, rules), _ts(run_ts))


def weather_rejects(bronze: DataFrame, profile: config.Profile = config.COMBINED,
                    as_of: dt.date = config.SNAPSHOT_AS_OF) -> DataFrame:
    """Quarantine: bronze rows removed by a drop rule, with the rules failed."""
    rules = quality.weather_rules(profile, as_of)
    return quality.rejected_rows(bronze, rules).select(
        *SOURCE_COLUMNS, quality.failed_rule_names(rules).alias("failed_rules")
    )


def weather_rule_report(bronze: DataFrame, profile: config.Profile = config.COMBINED,
                        as_of: dt.date = config.SNAPSHOT_AS_OF) -> DataFrame:
    """Pass and fail counts of every weather rule over bronze rows."""
    return quality.expectation_report(bronze, quality.weather_rules(profile, as_of))


def _tenths(silver: DataFrame) -> dict:
    return {
        "tmax": to_tenths(F.col("temp_max_c")),
        "tmin": to_tenths(F.col("temp_min_c")),
        "prcp": to_tenths(F.col("precipitation_mm")),
        "snow": to_tenths(F.col("snowfall_cm")),
    }


def _climate_aggs(t: dict) -> dict:
    both = t["tmax"].isNotNull() & t["tmin"].isNotNull()
    return {
        "_n_both": F.count_if(both),
        "_s_mid2": F.sum(F.when(both, t["tmax"] + t["tmin"])),
    }


def monthly_weather(silver: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Per station and calendar month: temperature, rain, snow, completeness.

    Two aggregation levels.  Level one groups by (station, month, name)
    with hash aggregation and map-side combine, keeping only combinable
    partials (counts, integer sums, extremes).  Level two merges them per
    (station, month); only these few rows per group reach ``max(name)``,
    which Spark evaluates with a sort-based aggregate.
    """
    t = _tenths(silver)
    both = t["tmax"].isNotNull() & t["tmin"].isNotNull()
    keys = ["station", F.year("date").alias("year"), F.month("date").alias("month")]
    partial = silver.groupBy(*keys, "station_name").agg(
        F.max("latitude").alias("latitude"),
        F.max("longitude").alias("longitude"),
        F.sum(t["tmax"]).alias("_s_tmax"), F.count(t["tmax"]).alias("_n_tmax"),
        F.sum(t["tmin"]).alias("_s_tmin"), F.count(t["tmin"]).alias("_n_tmin"),
        F.count_if(both).alias("_n_both"),
        F.sum(F.when(both, t["tmax"] + t["tmin"])).alias("_s_mid2"),
        F.max("temp_max_c").alias("max_temp_c"),
        F.min("temp_min_c").alias("min_temp_c"),
        F.sum(t["prcp"]).alias("_s_prcp"),
        F.count_if(F.col("precipitation_mm") > 0).alias("days_with_precipitation"),
        F.max("precipitation_mm").alias("max_daily_precipitation_mm"),
        F.sum(t["snow"]).alias("_s_snow"),
        F.count_if(F.col("snowfall_cm") > 0).alias("days_with_snowfall"),
        F.count(F.lit(1)).alias("days_reported"),
        F.count("temp_max_c").alias("days_with_temp_max"),
        F.count("temp_min_c").alias("days_with_temp_min"),
        F.count("precipitation_mm").alias("days_with_precip"),
    )
    sums = ["_s_tmax", "_n_tmax", "_s_tmin", "_n_tmin", "_n_both", "_s_mid2", "_s_prcp",
            "_s_snow", "days_with_precipitation", "days_with_snowfall", "days_reported",
            "days_with_temp_max", "days_with_temp_min", "days_with_precip"]
    g = partial.groupBy("station", "year", "month").agg(
        F.max("station_name").alias("station_name"),
        F.max("latitude").alias("latitude"),
        F.max("longitude").alias("longitude"),
        F.max("max_temp_c").alias("max_temp_c"),
        F.min("min_temp_c").alias("min_temp_c"),
        F.max("max_daily_precipitation_mm").alias("max_daily_precipitation_mm"),
        *[F.sum(c).alias(c) for c in sums],
    )
    return g.select(
        "station", "station_name", "latitude", "longitude", "year", "month",
        month_start_ts(F.col("year"), F.col("month")).alias("month_date"),
        scaled_ratio(F.col("_s_tmax"), F.col("_n_tmax") * 10, 1).alias("avg_temp_max_c"),
        scaled_ratio(F.col("_s_tmin"), F.col("_n_tmin") * 10, 1).alias("avg_temp_min_c"),
        scaled_ratio(F.col("_s_mid2"), F.col("_n_both") * 20, 1).alias("avg_temp_c"),
        "max_temp_c", "min_temp_c",
        scaled_ratio(F.col("_s_prcp"), F.lit(10), 1).alias("total_precipitation_mm"),
        "days_with_precipitation",
        "max_daily_precipitation_mm",
        scaled_ratio(F.col("_s_snow"), F.lit(10), 1).alias("total_snowfall_cm"),
        "days_with_snowfall", "days_reported",
        "days_with_temp_max", "days_with_temp_min", "days_with_precip",
        _ts(run_ts).alias("_created_at"),
    )


def station_annual_climate(silver: DataFrame) -> DataFrame:
    """Per station and calendar year: temperatures, rain, snow, report counts."""
    t = _tenths(silver)
    g = silver.groupBy("station", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("days_reported"),
        *[v.alias(k) for k, v in _climate_aggs(t).items()],
        F.max("temp_max_c").alias("max_temp_c"),
        F.min("temp_min_c").alias("min_temp_c"),
        F.sum(t["prcp"]).alias("_s_prcp"),
        F.sum(t["snow"]).alias("_s_snow"),
        F.count_if(F.col("precipitation_mm") > 0).alias("days_with_precipitation"),
    )
    return g.select(
        "station", "year", "days_reported",
        scaled_ratio(F.col("_s_mid2"), F.col("_n_both") * 20, 1).alias("avg_temp_c"),
        "max_temp_c", "min_temp_c",
        scaled_ratio(F.col("_s_prcp"), F.lit(10), 1).alias("total_precipitation_mm"),
        scaled_ratio(F.col("_s_snow"), F.lit(10), 1).alias("total_snowfall_cm"),
        "days_with_precipitation",
    )


def recent_weather(silver: DataFrame, as_of: dt.date, run_ts: dt.datetime,
                   days: int = config.RECENT_DAYS) -> DataFrame:
    """Station-days from ``as_of - days`` to ``as_of`` in metric and US units.

    The date bounds are literals, so the filter reaches the Parquet scan.
    """
    recent = silver.filter(
        F.col("date").between(F.lit(as_of - dt.timedelta(days=days)), F.lit(as_of))
    )
    t = _tenths(recent)
    mid2 = (t["tmax"] + t["tmin"]).cast("decimal(20,0)")

    def fahrenheit_of_tenths(tenths):
        # tenths of a degree C times 0.18, plus 32: exact decimal arithmetic
        return tenths.cast("decimal(20,0)") * F.lit(Decimal("0.18")) + F.lit(32)

    return recent.select(
        "station", "station_name", "latitude", "longitude", "date",
        "temp_max_c", "temp_min_c",
        half_up(mid2 * F.lit(Decimal("0.05")), 1).alias("temp_avg_c"),
        "precipitation_mm", "snowfall_cm", "snow_depth_mm",
        half_up(fahrenheit_of_tenths(t["tmax"]), 1).alias("temp_max_f"),
        half_up(fahrenheit_of_tenths(t["tmin"]), 1).alias("temp_min_f"),
        half_up(mid2 * F.lit(Decimal("0.09")) + F.lit(32), 1).alias("temp_avg_f"),
        half_up(F.try_divide(t["prcp"].cast("decimal(20,0)"), F.lit(Decimal("254"))), 2)
        .alias("precipitation_inches"),
        "data_quality_score",
        _ts(run_ts).alias("_created_at"),
    )


def station_degree_days(silver: DataFrame, base: int = config.DEGREE_DAY_BASE_C) -> DataFrame:
    """Heating and cooling degree days of every station-day with both temperatures."""
    t = _tenths(silver)
    rows = silver.filter(F.col("temp_max_c").isNotNull() & F.col("temp_min_c").isNotNull())
    mid = (t["tmax"] + t["tmin"]).cast("decimal(20,0)") * F.lit(Decimal("0.05"))
    return rows.select(
        "station", "date",
        mid.cast("double").alias("temp_avg_c"),
        F.greatest(F.lit(base) - mid, F.lit(0)).cast("double").alias("hdd"),
        F.greatest(mid - F.lit(base), F.lit(0)).cast("double").alias("cdd"),
    )


def station_quality_profile(bronze: DataFrame, profile: config.Profile = config.COMBINED,
                            as_of: dt.date = config.SNAPSHOT_AS_OF) -> DataFrame:
    """Per station: raw rows, rows kept and dropped, repeats and completeness.

    One pass over bronze: the keep flag is the conjunction of the drop
    rules, so silver never has to be re-joined to the raw rows.  Level one
    groups by station and month and marks each reported day with a bit, so
    distinct days are counted without a row for each of them.
    """
    keep = quality.keep_condition(quality.weather_rules(profile, as_of))
    score = completeness_score(F.col("temp_max"), F.col("temp_min"), F.col("precipitation"))
    months = bronze.groupBy("station", F.year("date").alias("_year"), F.month("date").alias("_month")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(keep).alias("kept_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.bit_or(F.expr("shiftleft(1L, day(date))")).alias("_days"),
        F.sum(F.when(keep, score)).alias("_score"),
        F.count_if(keep & (score == 3)).alias("full_score_rows"),
    )
    g = months.groupBy("station").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("kept_rows").alias("kept_rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.coalesce(F.sum(F.bit_count("_days")), F.lit(0)).alias("_dates"),
        F.try_divide(F.sum("_score"), F.sum("kept_rows")).alias("avg_quality_score"),
        F.sum("full_score_rows").alias("full_score_rows"),
    )
    return g.select(
        "station", "raw_rows", "kept_rows",
        (F.col("raw_rows") - F.col("kept_rows")).alias("dropped_rows"),
        "first_date", "last_date",
        (F.col("raw_rows") - F.col("_dates")).alias("repeated_rows"),
        "avg_quality_score", "full_score_rows",
    )


def station_catalog(silver: DataFrame, boxes: RegionBoxes) -> DataFrame:
    """Station dimension: name, position, grid region, active period, reports.

    Aggregated in two levels, like :func:`monthly_weather`, so the
    sort-based ``max(name)`` only sees one row per station and name.
    """
    partial = silver.groupBy("station", "station_name").agg(
        F.max("latitude").alias("latitude"),
        F.max("longitude").alias("longitude"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days_reported"),
    )
    g = partial.groupBy("station").agg(
        F.max("station_name").alias("station_name"),
        F.max("latitude").alias("latitude"),
        F.max("longitude").alias("longitude"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("days_reported").alias("days_reported"),
    )
    return g.select(
        "station", "station_name", "latitude", "longitude",
        boxes.region(F.col("latitude"), F.col("longitude")).alias("energy_region"),
        "first_date", "last_date", "days_reported",
    )


def duplicate_station_days(raw: DataFrame) -> DataFrame:
    """Station-days reported more than once, exact repeats told from conflicts.

    One scan, grouped by all source columns first, so the conflicting reports of a
    busy station-day spread over all tasks.  Nearly all rows differ; grouping them
    before the shuffle would hold a whole input split in memory and save nothing.
    Only counts are then grouped by station and day.
    """
    distinct_rows = spread(raw, *SOURCE_COLUMNS).groupBy(*SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    g = distinct_rows.groupBy("station", "date").agg(
        F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).filter(F.col("rows") > 1)
    return g.select(
        "station", "date", "rows", "distinct_rows",
        (F.col("distinct_rows") > 1).alias("conflicting"),
    )

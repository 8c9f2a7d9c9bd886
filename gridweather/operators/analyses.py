"""Analyses over the joined weather-and-demand table.

Every analysis takes the ``weather_energy_daily`` DataFrame and returns a
lazy result.  That table holds at most one row per region and day (plus
repeated demand records), so region-keyed windows stay small whatever the
size of the raw weather; date bounds are plain column predicates that
Catalyst pushes through the join into both scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridweather import config
from gridweather.functions.bands import band
from gridweather.functions.dates import calendar_features
from gridweather.functions.measures import as_fine, exact_mean, half_up
from gridweather.functions.stats import pearson


def _since(df: DataFrame, since: dt.date | None) -> DataFrame:
    return df if since is None else df.filter(F.col("date") >= F.lit(since))


def _year_range(df: DataFrame, year: int) -> DataFrame:
    # a range on the bare column, not year(date) = y, so it reaches the scan
    return df.filter(F.col("date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))


def _region_order(df: DataFrame) -> Window:
    # date, then demand ascending: the tie rule for repeated dates
    return Window.partitionBy("region").orderBy(
        F.col("date").asc(), F.col("demand_mwh").asc_nulls_first()
    )


def demand_correlation(df: DataFrame, since: dt.date = config.ANALYSIS_SINCE) -> DataFrame:
    """Per region: correlation of demand with temperature, HDD and CDD."""
    d = F.col("demand_mwh")
    return (
        _since(df, since)
        .groupBy("region")
        .agg(
            pearson(F.col("avg_temp_c"), d).alias("temp_demand_correlation"),
            pearson(F.col("heating_degree_days"), d).alias("hdd_demand_correlation"),
            pearson(F.col("cooling_degree_days"), d).alias("cdd_demand_correlation"),
            F.count(F.lit(1)).alias("days_analyzed"),
        )
        .orderBy("region")
    )


def _top_demand(df: DataFrame, k: int) -> DataFrame:
    return df.orderBy(
        F.col("demand_mwh").desc_nulls_last(), F.col("region").asc(), F.col("date").asc()
    ).limit(k)


def peak_demand_days(df: DataFrame, since: dt.date = config.ANALYSIS_SINCE, k: int = 50) -> DataFrame:
    """Global top-k region-days by demand with a five-way temperature band."""
    return _top_demand(_since(df, since), k).select(
        "region", "date", "avg_temp_f", "demand_mwh", "heating_degree_days",
        "cooling_degree_days",
        band(F.col("avg_temp_f"), config.PEAK_DAY_BANDS, config.PEAK_DAY_DEFAULT)
        .alias("temp_category"),
    )


def peak_demand_conditions(df: DataFrame, k: int = 20) -> DataFrame:
    """Top-k region-days of all time with a three-way temperature condition."""
    return _top_demand(df, k).select(
        "region", "date", "avg_temp_f", "demand_mwh",
        band(F.col("avg_temp_f"), config.CONDITION_BANDS, config.CONDITION_DEFAULT)
        .alias("condition"),
    )


def seasonal_patterns(df: DataFrame, since: dt.date = dt.date(2022, 1, 1)) -> DataFrame:
    """Per region, year and quarter: temperature, demand level and range, degree days."""
    return (
        _since(df, since)
        .groupBy("region", F.year("date").alias("year"), F.quarter("date").alias("quarter"))
        .agg(
            F.avg("avg_temp_f").alias("avg_temp_f"),
            F.avg("demand_mwh").alias("avg_demand_mwh"),
            F.min("demand_mwh").alias("min_demand_mwh"),
            F.max("demand_mwh").alias("max_demand_mwh"),
            F.sum(as_fine(F.col("heating_degree_days"))).cast("double").alias("total_hdd"),
            F.sum(as_fine(F.col("cooling_degree_days"))).cast("double").alias("total_cdd"),
        )
        .orderBy("region", "year", "quarter")
    )


def _annual_degree_days(df: DataFrame, year: int) -> DataFrame:
    return _year_range(df, year).groupBy("region").agg(
        F.sum(as_fine(F.col("heating_degree_days"))).alias("_hdd"),
        F.sum(as_fine(F.col("cooling_degree_days"))).alias("_cdd"),
        F.avg("demand_mwh").alias("avg_demand_mwh"),
    )


def _share(part: Column, other: Column) -> Column:
    return half_up(F.try_divide(part * F.lit(100), part + other), 1)


def heating_cooling_split(df: DataFrame, year: int = 2023) -> DataFrame:
    """Per region: the year's degree-day totals and heating and cooling shares."""
    g = _annual_degree_days(df, year)
    return g.select(
        "region",
        F.col("_hdd").cast("double").alias("annual_hdd"),
        F.col("_cdd").cast("double").alias("annual_cdd"),
        _share(F.col("_hdd"), F.col("_cdd")).alias("pct_heating"),
        _share(F.col("_cdd"), F.col("_hdd")).alias("pct_cooling"),
        "avg_demand_mwh",
    ).orderBy(F.col("pct_heating").desc_nulls_last(), F.col("region"))


def heating_share(df: DataFrame, year: int = 2023) -> DataFrame:
    """Per region: the year's degree-day totals and heating share."""
    return heating_cooling_split(df, year).select(
        "region", "annual_hdd", "annual_cdd", "pct_heating"
    )


def weather_sensitivity(df: DataFrame, since: dt.date = config.ANALYSIS_SINCE,
                        min_step: float = 1.0, max_step: float = 10.0) -> DataFrame:
    """Per region: mean demand change per degree between consecutive rows.

    The step filter runs after the previous row is found, so filtered rows
    still serve as previous rows.
    """
    w = _region_order(df)
    temp = as_fine(F.col("avg_temp_c"))
    dem = as_fine(F.col("demand_mwh"))
    steps = _since(df, since).select(
        "region",
        (temp - F.lag(temp).over(w)).alias("_dt"),
        (dem - F.lag(dem).over(w)).alias("_dd"),
    )
    kept = steps.filter(
        F.col("_dt").isNotNull() & F.abs("_dt").between(F.lit(min_step), F.lit(max_step))
    )
    return (
        kept.groupBy("region")
        .agg(
            exact_mean(F.try_divide(F.col("_dd"), F.col("_dt")).cast("decimal(30,10)"), 0)
            .alias("avg_demand_change_per_degree_c"),
            F.count(F.lit(1)).alias("days_analyzed"),
        )
        .orderBy("region")
    )


def extreme_weather_impact(df: DataFrame, since: dt.date = config.ANALYSIS_SINCE) -> DataFrame:
    """Demand per extreme-temperature band against the region's mean of band means."""
    banded = _since(df, since).withColumn(
        "weather_category",
        band(F.col("avg_temp_f"), config.EXTREME_BANDS, config.EXTREME_DEFAULT),
    )
    dem = as_fine(F.col("demand_mwh"))
    g = banded.groupBy("region", "weather_category").agg(
        F.count(F.lit(1)).alias("days"),
        F.try_divide(F.sum(dem), F.count(dem).cast("decimal(20,0)")).alias("_mean"),
        F.max(dem).alias("_max"),
    )
    baseline = F.avg("_mean").over(Window.partitionBy("region"))
    return g.select(
        "region", "weather_category", "days",
        half_up(F.col("_mean"), 0).alias("avg_demand_mwh"),
        half_up(F.col("_max"), 0).alias("max_demand_mwh"),
        half_up(F.col("_mean") - baseline, 0).alias("demand_vs_regional_avg"),
    ).orderBy("region", "weather_category")


def precipitation_impact(df: DataFrame, since: dt.date = config.ANALYSIS_SINCE) -> DataFrame:
    """Demand and temperature per region and rain band."""
    banded = _since(df, since).withColumn(
        "precip_category",
        band(F.col("avg_precipitation_mm"), config.RAIN_BANDS, config.RAIN_DEFAULT),
    )
    return (
        banded.groupBy("region", "precip_category")
        .agg(
            F.count(F.lit(1)).alias("days"),
            exact_mean(as_fine(F.col("demand_mwh")), 0).alias("avg_demand_mwh"),
            exact_mean(as_fine(F.col("avg_temp_c")), 1).alias("avg_temp_c"),
        )
        .orderBy("region", "precip_category")
    )


def year_over_year(df: DataFrame, since: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Per region and year: mean temperature, mean demand, degree-day totals."""
    return (
        _since(df, since)
        .groupBy("region", F.year("date").alias("year"))
        .agg(
            exact_mean(as_fine(F.col("avg_temp_c")), 1).alias("avg_temp_c"),
            exact_mean(as_fine(F.col("demand_mwh")), 0).alias("avg_demand_mwh"),
            half_up(F.sum(as_fine(F.col("heating_degree_days"))), 0).alias("total_hdd"),
            half_up(F.sum(as_fine(F.col("cooling_degree_days"))), 0).alias("total_cdd"),
        )
        .orderBy("region", "year")
    )


def _lag_features(df: DataFrame, since: dt.date) -> DataFrame:
    w = _region_order(df)
    trailing = w.rowsBetween(-7, -1)
    cal = calendar_features(F.col("date"))
    return _since(df, since).select(
        "*",
        F.lag("demand_mwh").over(w).alias("demand_lag1"),
        F.lag("avg_temp_c").over(w).alias("temp_lag1"),
        F.avg("demand_mwh").over(trailing).alias("demand_avg_7d"),
        F.avg("avg_temp_c").over(trailing).alias("temp_avg_7d"),
        cal["day_of_week"].alias("day_of_week"),
        cal["month"].alias("month"),
        cal["is_weekend"].alias("is_weekend"),
    )


def forecast_features(df: DataFrame, since: dt.date = config.ANALYSIS_SINCE) -> DataFrame:
    """Demand-forecasting training table: weather, lags, trailing means, calendar.

    One window specification serves all four features, so Spark plans a
    single exchange and sort by region.  Windows count rows, not days.
    """
    return _lag_features(df, since).select(
        "date", "region", "avg_temp_c", "avg_temp_f", "heating_degree_days",
        "cooling_degree_days", "avg_precipitation_mm",
        F.col("demand_mwh").alias("target_demand"),
        "demand_lag1", "temp_lag1", "demand_avg_7d", "temp_avg_7d",
        "day_of_week", "month", "is_weekend",
    ).orderBy("region", "date", "target_demand")


def forecast_features_basic(df: DataFrame, since: dt.date = config.ANALYSIS_SINCE) -> DataFrame:
    """Short feature table: degree days, previous demand, trailing mean, calendar."""
    return _lag_features(df, since).select(
        "date", "region", "avg_temp_c", "heating_degree_days", "cooling_degree_days",
        F.col("demand_mwh").alias("target"),
        "demand_lag1", "demand_avg_7d", "day_of_week", "month",
    )


def regional_efficiency(df: DataFrame, since: dt.date = config.ANALYSIS_SINCE) -> DataFrame:
    """Per region: means of daily demand per heating and cooling degree day."""
    kept = _since(df, since).filter(
        F.col("demand_per_hdd").isNotNull() | F.col("demand_per_cdd").isNotNull()
    )
    return (
        kept.groupBy("region")
        .agg(
            exact_mean(as_fine(F.col("demand_per_hdd")), 0).alias("avg_demand_per_hdd"),
            exact_mean(as_fine(F.col("demand_per_cdd")), 0).alias("avg_demand_per_cdd"),
            exact_mean(as_fine(F.col("demand_mwh")), 0).alias("avg_total_demand"),
            F.count(F.lit(1)).alias("days_analyzed"),
        )
        .orderBy("region")
    )


def correlation_ranking(df: DataFrame, since: dt.date = config.ANALYSIS_SINCE) -> DataFrame:
    """Regions ranked by the correlation of demand with temperature."""
    return (
        _since(df, since)
        .groupBy("region")
        .agg(
            pearson(F.col("avg_temp_c"), F.col("demand_mwh")).alias("correlation"),
            F.avg("demand_mwh").alias("avg_demand"),
        )
        .orderBy(F.col("correlation").desc_nulls_last(), F.col("region"))
    )


def peak_days_per_region(df: DataFrame, since: dt.date = config.ANALYSIS_SINCE,
                         k: int = 5) -> DataFrame:
    """Each region's k highest-demand days, ranked within the region.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so each task forwards at most k rows per region.
    """
    w = Window.partitionBy("region").orderBy(F.col("demand_mwh").desc_nulls_last(),
                                             F.col("date").asc())
    return (
        _since(df, since)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("region", "rank", "date", "demand_mwh", "avg_temp_f",
                "heating_degree_days", "cooling_degree_days")
    )


def monthly_demand_vs_degree_days(df: DataFrame) -> DataFrame:
    """Per region and month: demand per degree day from monthly totals."""
    g = df.groupBy("region", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(as_fine(F.col("demand_mwh"))).alias("_dem"),
        F.sum(as_fine(F.col("heating_degree_days"))).alias("_hdd"),
        F.sum(as_fine(F.col("cooling_degree_days"))).alias("_cdd"),
    )
    return g.select(
        "region", "year", "month", "days",
        F.col("_dem").cast("double").alias("total_demand_mwh"),
        F.col("_hdd").cast("double").alias("total_hdd"),
        F.col("_cdd").cast("double").alias("total_cdd"),
        F.try_divide(F.col("_dem"), F.col("_hdd") + F.col("_cdd")).cast("double")
        .alias("demand_per_degree_day"),
    )

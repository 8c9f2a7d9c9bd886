"""Analyses against a climate normal: station anomalies, spells, weather-normalised demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridweather import config
from gridweather.functions.bands import band
from gridweather.functions.dates import month_start_ts
from gridweather.functions.measures import as_fine, half_up, scaled_ratio, to_tenths

# Years that make up a station's climate normal, both included.
NORMAL_YEARS = (1991, 2020)


def station_anomalies(monthly: DataFrame) -> DataFrame:
    """Each station-month against the station's normal for that calendar month.

    ``monthly`` has one row per station, year and month, so a window per station and
    calendar month holds a row a year.  Sums are whole hundredths: rounding is exact.
    """
    years = Window.partitionBy("station", "month")

    def against_normal(name: str) -> tuple[Column, Column, Column]:
        value = F.round(F.col(name) * 100).cast("long")
        normal = F.when(F.col("year").between(*NORMAL_YEARS), value)
        total, n = F.sum(normal).over(years), F.count(normal).over(years)
        return scaled_ratio(total, n * 100, 1), scaled_ratio(value * n - total, n * 100, 1), n

    temp, temp_anomaly, normal_years = against_normal("avg_temp_c")
    rain, rain_anomaly, _ = against_normal("total_precipitation_mm")
    return monthly.select(
        "station", "year", "month", "avg_temp_c",
        temp.alias("normal_temp_c"), temp_anomaly.alias("temp_anomaly_c"),
        "total_precipitation_mm",
        rain.alias("normal_precipitation_mm"), rain_anomaly.alias("precipitation_anomaly_mm"),
        normal_years.alias("normal_years"))


def weather_energy_monthly(regional: DataFrame, demand: DataFrame, run_ts: dt.datetime,
                           min_stations: int = config.MIN_STATIONS) -> DataFrame:
    """Monthly weather beside monthly demand per region.

    ``demand`` has one row per ``date`` and ``region_code``.  Both sides are reduced to
    months before they are joined, so their days need not match.
    """
    def total(name: str) -> Column:
        return F.sum(as_fine(F.col(name))).cast("double")

    month = [F.year("date").alias("year"), F.month("date").alias("month")]
    weather = regional.where(F.col("station_count") >= min_stations).groupBy(
        F.col("energy_region").alias("region"), *month).agg(
        F.count("*").alias("weather_days"), F.avg("avg_temp_c").alias("avg_temp_c"),
        F.min("min_temp_c").alias("min_temp_c"), F.max("max_temp_c").alias("max_temp_c"),
        total("avg_precipitation_mm").alias("total_precipitation_mm"),
        total("heating_degree_days").alias("total_hdd"), total("cooling_degree_days").alias("total_cdd"))
    used = demand.groupBy(F.col("region_code").alias("region"), *month).agg(
        F.count("*").alias("demand_days"), total("demand_mwh").alias("total_demand_mwh"),
        F.avg("demand_mwh").alias("avg_daily_demand_mwh"), F.max("demand_mwh").alias("peak_demand_mwh"))
    return weather.join(used, ["region", "year", "month"]).select(
        "region", "year", "month", month_start_ts(F.col("year"), F.col("month")).alias("month_date"),
        *weather.columns[3:], *used.columns[3:], F.lit(run_ts).cast("timestamp").alias("_created_at"))


def weather_normalized_demand(daily: DataFrame, regional: DataFrame, fits: DataFrame,
                              min_stations: int = config.MIN_STATIONS) -> DataFrame:
    """Monthly mean demand as it would have been in a month of usual weather.

    ``daily`` joins weather and demand, ``regional`` has all weather days, and ``fits`` has
    the demand per degree day of each region.
    """
    means = daily.groupBy("region", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count("*").alias("days"), F.avg("demand_mwh").alias("avg_demand_mwh"),
        F.avg("heating_degree_days").alias("avg_hdd"), F.avg("cooling_degree_days").alias("avg_cdd"))
    normals = regional.where(F.col("station_count") >= min_stations).groupBy(
        F.col("energy_region").alias("region"), F.month("date").alias("month")).agg(
        F.avg("heating_degree_days").alias("normal_hdd"), F.avg("cooling_degree_days").alias("normal_cdd"))
    months = means.join(normals, ["region", "month"]).join(
        fits.select("region", "hdd_coef", "cdd_coef"), "region", "left")
    months = months.withColumn("normalized_demand_mwh", F.expr(
        "avg_demand_mwh - hdd_coef * (avg_hdd - normal_hdd) - cdd_coef * (avg_cdd - normal_cdd)"))
    years = Window.partitionBy("region", "month").orderBy("year")
    year_ago = F.when(F.lag("year").over(years) == F.col("year") - 1,
                      F.lag("normalized_demand_mwh").over(years))
    return months.select(
        "region", "year", "month", "days", "avg_demand_mwh", "avg_hdd", "avg_cdd", "normal_hdd",
        "normal_cdd", "normalized_demand_mwh",
        (100 * (F.try_divide("normalized_demand_mwh", year_ago) - 1)).alias("growth_pct"))


def _extreme_runs(days: DataFrame, place: str) -> DataFrame:
    """The days of extreme ``temp_f``; consecutive ones of a place and category share a ``run``."""
    category = band(F.col("temp_f"), config.EXTREME_BANDS, config.EXTREME_DEFAULT)
    days = days.withColumn("weather_category", category).where(
        F.col("weather_category") != config.EXTREME_DEFAULT)
    # within a run, the day and its number grow alike
    number = F.row_number().over(Window.partitionBy(place, "weather_category").orderBy("date"))
    return days.withColumn("run", F.date_sub("date", number))


def _extreme_temp() -> Column:
    return F.when(F.col("weather_category") == "Extreme Cold", F.min("temp_f")).otherwise(
        F.max("temp_f")).alias("extreme_temp_f")


def station_day_sums(silver: DataFrame) -> DataFrame:
    """Per station and day: maximum plus minimum in tenths, summed over the ``n`` rows that have both."""
    mid2 = to_tenths(F.col("temp_max_c")) + to_tenths(F.col("temp_min_c"))
    return silver.where(mid2.isNotNull()).groupBy("station", "date").agg(
        F.sum(mid2).alias("mid2"), F.count("*").alias("n"))


def station_spells(day_sums: DataFrame) -> DataFrame:
    """Runs of consecutive days of extreme cold or heat per station.

    Only extreme days are shuffled, and a window holds those of one station.
    """
    fahrenheit = scaled_ratio(F.col("mid2") * 9 + F.col("n") * 3200, F.col("n") * 100, 1)
    days = day_sums.select("station", "date", fahrenheit.alias("temp_f"))
    return _extreme_runs(days, "station").groupBy("station", "weather_category", "run").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("days"),
        _extreme_temp()).drop("run")


def weather_spells(regional: DataFrame, demand: DataFrame,
                   min_stations: int = config.MIN_STATIONS) -> DataFrame:
    """Runs of consecutive days of extreme cold or heat per region, with their demand.

    Missing demand does not end a run; a missing or normal day does.
    """
    fahrenheit = half_up(as_fine(F.col("avg_temp_c")) * F.lit(1.8).cast("decimal(2,1)") + F.lit(32), 1)
    days = regional.where(F.col("station_count") >= min_stations).select(
        F.col("energy_region").alias("region"), "date", fahrenheit.alias("temp_f"))
    days = _extreme_runs(days, "region")
    used = demand.groupBy(F.col("region_code").alias("region"), "date").agg(
        F.sum("demand_mwh").alias("sum"), F.count("demand_mwh").alias("n"), F.max("demand_mwh").alias("peak"))
    return days.join(used, ["region", "date"], "left").groupBy("region", "weather_category", "run").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("days"),
        _extreme_temp(),
        F.try_divide(F.sum("sum"), F.sum("n")).alias("avg_demand_mwh"),
        F.max("peak").alias("peak_demand_mwh")).drop("run")

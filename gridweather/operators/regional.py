"""Regional weather: box assignment, regional daily aggregation, the join.

``regional_daily_weather`` aggregates in two levels.  Level one keeps integer
partial sums of every region-day and, for every station and month, the reported
days as bits; level two turns the bits back into days and so counts the stations
of a region-day exactly.  There are nearly as many station-days as rows, so no
step holds a group or a set of ids for them.  Rows are shuffled once, by region
and month, and both levels follow in the same task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridweather import config
from gridweather.functions.measures import as_fine, half_up, scaled_ratio, to_tenths
from gridweather.functions.partitions import spread
from gridweather.functions.regions import OTHER, DatedRegionBoxes, RegionBoxes

REGIONAL_COLUMNS = [
    "date", "energy_region", "station_count", "avg_temp_c", "min_temp_c", "max_temp_c",
    "avg_precipitation_mm", "heating_degree_days", "cooling_degree_days", "_created_at",
]

DAILY_COLUMNS = [
    "date", "region", "station_count", "avg_temp_c", "min_temp_c", "max_temp_c",
    "avg_precipitation_mm", "heating_degree_days", "cooling_degree_days", "demand_mwh",
    "avg_temp_f", "demand_per_hdd", "demand_per_cdd", "_created_at",
]


def point_regions(points: DataFrame, boxes: RegionBoxes) -> DataFrame:
    """Distinct (latitude, longitude) points with their grid region."""
    return points.select("latitude", "longitude").distinct().select(
        "latitude", "longitude",
        boxes.region(F.col("latitude"), F.col("longitude")).alias("energy_region"),
    )


def regional_rows(silver: DataFrame, boxes: RegionBoxes,
                  since: dt.date | None = config.REGIONAL_SINCE) -> DataFrame:
    """Silver rows that feed the regional tables, tagged with their region.

    Keeps rows dated ``since`` or later (all days if None) with both temperatures and a region
    other than OTHER.  The date bound and the boxes' envelope are simple
    column predicates, so they are pushed into the Parquet scan.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    if since is not None:
        silver = silver.filter(F.col("date") >= F.lit(since))
    rows = silver.filter(
        F.col("temp_max_c").isNotNull()
        & F.col("temp_min_c").isNotNull()
        & boxes.envelope(lat, lon)
    ).withColumn("energy_region", boxes.region(lat, lon))
    return rows.filter(F.col("energy_region") != F.lit(OTHER))


def station_day_partials(rows: DataFrame, base: int = config.DEGREE_DAY_BASE_C) -> DataFrame:
    """Level one: integer partial sums per region-day, reported days per station and month.

    Every row counts in two groups: that of its day (``_sums``), which has the sums, and that of
    its station and month, which has the days as bits, bit 0 for rows without a date.
    Temperatures are in tenths; ``mid2`` is tmax + tmin, twice the midpoint,
    so degree days per row are ``max(20*base - mid2, 0) / 20`` exactly.
    """
    sums = F.col("_sums")
    tmax = to_tenths(F.col("temp_max_c"))
    tmin = to_tenths(F.col("temp_min_c"))
    prcp = to_tenths(F.col("precipitation_mm"))
    mid2 = tmax + tmin
    base20 = F.lit(20 * base)
    rows = spread(rows.select(F.trunc("date", "month").alias("_month"), "date", "energy_region", "station",
                              "temp_max_c", "temp_min_c", "precipitation_mm"), "_month", "energy_region")
    rows = rows.withColumn("_sums", F.explode(F.array(F.lit(True), F.lit(False))))
    return rows.groupBy(
        "_month", "energy_region", "_sums",
        F.when(sums, F.col("date")).alias("date"), F.when(~sums, F.col("station")).alias("station"),
    ).agg(
        F.bit_or(F.when(~sums, F.expr("shiftleft(1L, coalesce(day(date), 0))"))).alias("_days"),
        F.count_if(sums).alias("n"),
        F.sum(F.when(sums, mid2)).alias("s_mid2"),
        F.min(F.when(sums, F.col("temp_min_c"))).alias("lo"),
        F.max(F.when(sums, F.col("temp_max_c"))).alias("hi"),
        F.sum(F.when(sums, F.greatest(base20 - mid2, F.lit(0)))).alias("s_hdd20"),
        F.sum(F.when(sums, F.greatest(mid2 - base20, F.lit(0)))).alias("s_cdd20"),
        F.sum(F.when(sums, prcp)).alias("s_prcp"),
        F.count(F.when(sums, prcp)).alias("n_prcp"),
    )


def combine_partials(partials: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Level two: per (date, region) exact station count, means, degree days."""
    sums, day = F.col("_sums"), F.col("_day")
    days = partials.withColumn("_day", F.explode(F.array(*[F.lit(d) for d in range(32)]))).where(
        F.when(sums, day == 0).otherwise(F.expr("shiftright(_days, _day) & 1") == 1))
    date = F.when(sums, F.col("date")).otherwise(F.date_add("_month", day - 1))
    g = days.withColumn("date", date).groupBy("_month", "energy_region", "date").agg(
        F.count_if(~sums).alias("station_count"),
        F.sum("n").alias("n"),
        F.sum("s_mid2").alias("s_mid2"),
        F.min("lo").alias("min_temp_c"),
        F.max("hi").alias("max_temp_c"),
        F.sum("s_hdd20").alias("s_hdd20"),
        F.sum("s_cdd20").alias("s_cdd20"),
        F.sum("s_prcp").alias("s_prcp"),
        F.sum("n_prcp").alias("n_prcp"),
    )
    return g.select(
        "date", "energy_region", "station_count",
        scaled_ratio(F.col("s_mid2"), F.col("n") * 20, 1).alias("avg_temp_c"),
        "min_temp_c", "max_temp_c",
        scaled_ratio(F.col("s_prcp"), F.col("n_prcp") * 10, 2).alias("avg_precipitation_mm"),
        scaled_ratio(F.col("s_hdd20"), F.col("n") * 20, 1).alias("heating_degree_days"),
        scaled_ratio(F.col("s_cdd20"), F.col("n") * 20, 1).alias("cooling_degree_days"),
        F.lit(run_ts).cast("timestamp").alias("_created_at"),
    )


def regional_daily_weather(silver: DataFrame, boxes: RegionBoxes, run_ts: dt.datetime,
                           since: dt.date | None = config.REGIONAL_SINCE,
                           base: int = config.DEGREE_DAY_BASE_C) -> DataFrame:
    """Per (date, grid region) since ``since``: stations, temperatures, rain, degree days."""
    return combine_partials(station_day_partials(regional_rows(silver, boxes, since), base), run_ts)


def weather_demand(regional: DataFrame, demand: DataFrame, run_ts: dt.datetime,
                   min_stations: int = config.MIN_STATIONS) -> DataFrame:
    """Join well-covered region-days with demand; Fahrenheit and per-degree-day demand.

    An inner equi-join on (date, region): both sides hold at most one row
    per region and day (plus repeats), so Spark's adaptive planner picks a
    broadcast from the measured size of either side or falls back to a
    sort-merge join; no hint is forced.
    """
    w = regional.filter(F.col("station_count") >= F.lit(min_stations)).drop("_created_at")
    d = demand.select(
        F.col("date").alias("_d_date"), F.col("region_code").alias("_d_region"), "demand_mwh"
    )
    joined = w.join(
        d, (w["date"] == d["_d_date"]) & (w["energy_region"] == d["_d_region"]), "inner"
    )
    dem = as_fine(F.col("demand_mwh"))
    hdd = as_fine(F.col("heating_degree_days"))
    cdd = as_fine(F.col("cooling_degree_days"))
    return joined.select(
        "date", F.col("energy_region").alias("region"), "station_count", "avg_temp_c",
        "min_temp_c", "max_temp_c", "avg_precipitation_mm", "heating_degree_days",
        "cooling_degree_days", "demand_mwh",
        half_up(as_fine(F.col("avg_temp_c")) * F.lit(1.8).cast("decimal(2,1)") + F.lit(32), 1)
        .alias("avg_temp_f"),
        F.when(hdd > 0, half_up(F.try_divide(dem, hdd), 0)).alias("demand_per_hdd"),
        F.when(cdd > 0, half_up(F.try_divide(dem, cdd), 0)).alias("demand_per_cdd"),
        F.lit(run_ts).cast("timestamp").alias("_created_at"),
    )


def coverage_gaps(regional: DataFrame, min_stations: int = config.MIN_STATIONS) -> DataFrame:
    """Region-days below the coverage gate, which the demand join leaves out."""
    return regional.filter(F.col("station_count") < F.lit(min_stations)).select(
        "date", "energy_region", "station_count"
    )


def regional_monthly_degree_days(regional: DataFrame) -> DataFrame:
    """Per region and month: degree-day totals, mean temperature, weakest coverage."""
    return regional.groupBy(
        "energy_region", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(as_fine(F.col("heating_degree_days"))).cast("double").alias("total_hdd"),
        F.sum(as_fine(F.col("cooling_degree_days"))).cast("double").alias("total_cdd"),
        half_up(F.try_divide(F.sum(as_fine(F.col("avg_temp_c"))),
                             F.count("avg_temp_c").cast("decimal(20,0)")), 1).alias("avg_temp_c"),
        F.min("station_count").alias("min_station_count"),
    )


def station_multi_region(silver: DataFrame, boxes: RegionBoxes,
                         since: dt.date = config.REGIONAL_SINCE) -> DataFrame:
    """Stations whose positions fall in two or more regions (OTHER included).

    The per-station region set is bounded by the number of boxes plus one.
    """
    rows = silver.filter(
        (F.col("date") >= F.lit(since))
        & F.col("temp_max_c").isNotNull()
        & F.col("temp_min_c").isNotNull()
    ).select(
        "station", "latitude", "longitude",
        boxes.region(F.col("latitude"), F.col("longitude")).alias("energy_region"),
    )
    # Collapse to distinct positions first: the hot stations repeat the same
    # few positions on most rows, so this combines map-side.
    positions = rows.groupBy("station", "latitude", "longitude", "energy_region").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    g = positions.groupBy("station").agg(
        F.array_sort(F.collect_set("energy_region")).alias("regions"),
        F.count(F.lit(1)).alias("positions"),
        F.sum("_rows").alias("rows"),
    )
    return g.filter(F.size("regions") >= 2)


def approx_station_count(rows: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct stations per region and year (HyperLogLog++)."""
    return rows.groupBy("energy_region", F.year("date").alias("year")).agg(
        F.approx_count_distinct("station", relative_sd).alias("approx_stations"),
        F.count(F.lit(1)).alias("rows"),
    )


def temperature_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of the daily midpoint per region-month."""
    mid = (F.col("temp_max_c") + F.col("temp_min_c")) / F.lit(2.0)
    return rows.groupBy("energy_region", F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(mid, [0.1, 0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "energy_region", "month", "n",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def station_region_changes(raw: DataFrame, boxes: DatedRegionBoxes) -> DataFrame:
    """Stations seen in two or more regions, with their first and last day in each.

    A station changes region by a move or by new bounds.  Regions outside all boxes count
    as ``OTHER``; rows without a position do not count.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    days = raw.filter(lat.isNotNull() & lon.isNotNull()).select(
        "station", boxes.region(lat, lon).alias("energy_region"), "date").distinct()
    stays = days.groupBy("station", "energy_region").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"))
    # at most one row per station and region is left here
    regions = F.count(F.lit(1)).over(Window.partitionBy("station"))
    return stays.withColumn("_regions", regions).filter(F.col("_regions") > 1).drop("_regions")


def region_bounds_replay(silver: DataFrame, current: RegionBoxes, dated: DatedRegionBoxes,
                         run_ts: dt.datetime) -> DataFrame:
    """Regional days under today's bounds beside those under the bounds of the time.

    A side that lacks a region-day has nulls.
    """
    def side(boxes: RegionBoxes, name: str) -> DataFrame:
        return regional_daily_weather(silver, boxes, run_ts).select(
            "date", "energy_region", F.col("station_count").alias(f"{name}_station_count"),
            F.col("avg_temp_c").alias(f"{name}_avg_temp_c"),
            F.col("heating_degree_days").alias(f"{name}_hdd"),
            F.col("cooling_degree_days").alias(f"{name}_cdd"))

    both = side(current, "current").join(side(dated, "dated"), ["date", "energy_region"], "full")
    return both.select("date", "energy_region", *[
        f"{name}_{value}" for value in ("station_count", "avg_temp_c", "hdd", "cdd")
        for name in ("current", "dated")])

"""Per-region linear models of demand on heating and cooling degree days.

Fits are ordinary least squares solved in closed form from second moments
that Spark aggregates per group (``covar_pop`` / ``var_pop`` use numerically
stable streaming updates and combine map-side).  No rows leave the
executors: each region's fit is a handful of numbers in one output row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridweather import config
from gridweather.functions.measures import scaled_ratio, to_tenths
from gridweather.functions.regions import RegionBoxes
from gridweather.operators import regional

# Relative size below which the normal equations count as singular.
SINGULAR_TOLERANCE = 1e-9


def _moments(x1: Column, x2: Column, y: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("rows"),
        F.avg(x1).alias("_m1"), F.avg(x2).alias("_m2"), F.avg(y).alias("_my"),
        F.var_pop(x1).alias("_v11"), F.var_pop(x2).alias("_v22"),
        F.covar_pop(x1, x2).alias("_v12"),
        F.covar_pop(x1, y).alias("_v1y"), F.covar_pop(x2, y).alias("_v2y"),
        F.var_pop(y).alias("_vyy"),
    ]


def _solve() -> dict[str, Column]:
    v11, v22, v12 = F.col("_v11"), F.col("_v22"), F.col("_v12")
    v1y, v2y, vyy = F.col("_v1y"), F.col("_v2y"), F.col("_vyy")
    det = v11 * v22 - v12 * v12
    unique = (
        (F.col("rows") >= 3)
        & (v11 > 0) & (v22 > 0)
        & (det > F.lit(SINGULAR_TOLERANCE) * v11 * v22)
    )
    b1 = (v1y * v22 - v2y * v12) / det
    b2 = (v2y * v11 - v1y * v12) / det
    intercept = F.col("_my") - b1 * F.col("_m1") - b2 * F.col("_m2")
    explained = b1 * v1y + b2 * v2y
    r2 = F.when(vyy > 0, F.lit(1.0) - (vyy - explained) / vyy)
    return {
        "intercept": F.when(unique, intercept),
        "hdd_coef": F.when(unique, b1),
        "cdd_coef": F.when(unique, b2),
        "r2": F.when(unique, r2),
    }


def degree_day_regression(df: DataFrame, since: dt.date = config.ANALYSIS_SINCE) -> DataFrame:
    """Per region: demand = intercept + hdd_coef * HDD + cdd_coef * CDD, with R²."""
    g = df.filter(F.col("date") >= F.lit(since)).groupBy("region").agg(
        *_moments(F.col("heating_degree_days"), F.col("cooling_degree_days"), F.col("demand_mwh"))
    )
    fit = _solve()
    return g.select("region", *[v.alias(k) for k, v in fit.items()], "rows")


def degree_day_base_search(silver: DataFrame, demand: DataFrame, boxes: RegionBoxes,
                           since: dt.date = config.ANALYSIS_SINCE,
                           bases: tuple[int, ...] = tuple(range(10, 25)),
                           min_stations: int = config.MIN_STATIONS) -> DataFrame:
    """Per region: the degree-day base temperature whose fit explains demand best.

    Degree days depend on a report's midpoint temperature only, so reports are
    counted per region-day and midpoint, and the sums of all bases come from those
    counts.  Stations are counted apart, over their ids only.  The join to demand
    happens once, and only its (small) rows are expanded per base.
    """
    rows = regional.regional_rows(silver, boxes, since)
    day = ["date", "energy_region"]
    mid2 = F.col("mid2")
    midpoints = rows.groupBy(
        *day, (to_tenths(F.col("temp_max_c")) + to_tenths(F.col("temp_min_c"))).alias("mid2")
    ).agg(F.count(F.lit(1)).alias("n"))
    covered = rows.select(*day, "station").distinct().groupBy(*day).agg(
        F.count(F.lit(1)).alias("station_count")
    ).filter(F.col("station_count") >= F.lit(min_stations)).select(*day)
    per_day = midpoints.groupBy(*day).agg(
        F.sum("n").alias("n"),
        *[F.sum(F.col("n") * F.greatest(F.lit(20 * b) - mid2, F.lit(0))).alias(f"h{b}") for b in bases],
        *[F.sum(F.col("n") * F.greatest(mid2 - F.lit(20 * b), F.lit(0))).alias(f"c{b}") for b in bases],
    ).join(covered, day, "left_semi")
    d = demand.select(F.col("date").alias("_d_date"), F.col("region_code").alias("_d_region"),
                      "demand_mwh")
    joined = per_day.join(
        d, (per_day["date"] == d["_d_date"]) & (per_day["energy_region"] == d["_d_region"])
    )
    by_base = joined.select(
        F.col("energy_region").alias("region"),
        "demand_mwh",
        F.inline(F.array(*[
            F.struct(
                F.lit(b).alias("base"),
                scaled_ratio(F.col(f"h{b}"), F.col("n") * 20).alias("hdd"),
                scaled_ratio(F.col(f"c{b}"), F.col("n") * 20).alias("cdd"),
            )
            for b in bases
        ])),
    )
    fits = by_base.groupBy("region", "base").agg(
        *_moments(F.col("hdd"), F.col("cdd"), F.col("demand_mwh"))
    )
    solved = fits.select("region", "base", "rows", *[v.alias(k) for k, v in _solve().items()])
    best = Window.partitionBy("region").orderBy(
        F.col("r2").desc_nulls_last(), F.col("base").asc()
    )
    ranked = solved.withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") == 1)
    has_fit = F.col("r2").isNotNull()
    return ranked.select(
        "region",
        F.when(has_fit, F.col("base")).alias("best_base"),
        "r2", *[F.when(has_fit, F.col(c)).alias(c) for c in ("intercept", "hdd_coef", "cdd_coef")],
        "rows",
    )

"""Analyses for planning capacity: return levels, demand curves, weather scenarios, similar days.

All of them start from region-days, whose number the calendar bounds however many stations
report.  What needs Python gets a few thousand such rows at most.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridweather import config
from gridweather.functions.measures import as_fine, to_tenths

RETURN_YEARS = (10, 50, 100)
EULER_GAMMA = 0.5772156649015329
# Below this shape the extreme value formulas lose digits, and their limit is used.
GUMBEL_SHAPE = 1e-8


# Lanczos' series for the gamma function, with g = 7
LANCZOS = (0.99999999999980993, 676.5203681218851, -1259.1392167224028, 771.32342877765313, -176.61502916214059,
           12.507343278686905, -0.13857109526572012, 9.9843695780195716e-6, 1.5056327351493116e-7)


# The formulas take numbers with ``math`` or columns with Spark's functions.

def _l_skewness(shape, of=math):
    """Third over second L-moment of an extreme value distribution; falls as ``shape`` grows."""
    return 2 * of.expm1(-shape * math.log(3)) / of.expm1(-shape * math.log(2)) - 3


GUMBEL_SKEWNESS = 2 * math.log(3) / math.log(2) - 3


def _chances(years: tuple[int, ...]) -> list[float]:
    """log(-log(1 - p)) of the yearly chance p of exceeding each level."""
    return [math.log(-math.log1p(-1 / y)) for y in years]


def _gumbel_levels(l1, l2, years: tuple[int, ...]) -> list:
    return [l1 - l2 / math.log(2) * (EULER_GAMMA + chance) for chance in _chances(years)]


def _shaped_levels(l1, l2, shape, gamma, years: tuple[int, ...], of=math) -> list:
    scale = -l2 * shape / (gamma * of.expm1(-shape * math.log(2)))
    return [l1 + scale * (gamma - of.exp(shape * chance)) / shape for chance in _chances(years)]


def extreme_value_levels(l1: float, l2: float, l3: float, years: tuple[int, ...] = RETURN_YEARS) -> list[float]:
    """Values exceeded once in ``years``, by the extreme value distribution with these L-moments."""
    low, high = -1.0, 64.0
    while low < (shape := (low + high) / 2) < high:
        skewness = GUMBEL_SKEWNESS if abs(shape) < GUMBEL_SHAPE else _l_skewness(shape)
        low, high = (shape, high) if skewness > l3 / l2 else (low, shape)
    if abs(shape) < GUMBEL_SHAPE:
        return _gumbel_levels(l1, l2, years)
    return _shaped_levels(l1, l2, shape, math.gamma(1 + shape), years)


def _gamma(x: Column) -> Column:
    """The gamma function of a positive ``x``."""
    series = sum((F.lit(c) / (x + i) for i, c in enumerate(LANCZOS[1:], 1)), F.lit(LANCZOS[0]))
    return math.sqrt(2 * math.pi) * F.pow(x + 7.5, x + 0.5) * F.exp(-x - 7.5) * series / x


def _with_levels(moments: DataFrame, years: tuple[int, ...] = RETURN_YEARS) -> DataFrame:
    """:func:`extreme_value_levels` of the columns ``l1``, ``l2`` and ``l3``, as the array ``levels``."""
    def is_gumbel(shape: Column) -> Column:
        return F.abs(shape) < GUMBEL_SHAPE

    def halve(bounds: Column, _: Column) -> Column:
        shape = (bounds["low"] + bounds["high"]) / 2
        above = F.when(is_gumbel(shape), GUMBEL_SKEWNESS).otherwise(_l_skewness(shape, F)) > F.col("l3") / F.col("l2")
        return F.struct(F.when(above, shape).otherwise(bounds["low"]).alias("low"),
                        F.when(above, bounds["high"]).otherwise(shape).alias("high"))

    # a hundred halvings leave no double between the bounds
    bounds = F.aggregate(F.sequence(F.lit(1), F.lit(100)),
                         F.struct(F.lit(-1.0).alias("low"), F.lit(64.0).alias("high")), halve)
    l1, l2, shape = F.col("l1"), F.col("l2"), F.col("shape")
    shaped = moments.withColumn("shape", F.when(F.col("l3").isNotNull(), bounds["high"]))
    return shaped.withColumn("levels", F.when(is_gumbel(shape), F.array(*_gumbel_levels(l1, l2, years))).when(
        shape.isNotNull(), F.array(*_shaped_levels(l1, l2, shape, _gamma(1 + shape), years, F))))


def return_levels(regional: DataFrame, min_stations: int = config.MIN_STATIONS) -> DataFrame:
    """Daily mean temperatures that a region exceeds ('hot') or falls below ('cold') once in 10, 50 and 100 years.

    Each year with days in all twelve months gives its hottest and coldest day.  A generalised extreme
    value distribution is fitted so that its first three L-moments equal the unbiased ones of these
    values; cold values are negated for that.  Levels are null with fewer than three different values.
    """
    years = regional.where(F.col("station_count") >= min_stations).groupBy(
        F.col("energy_region").alias("region"), F.year("date").alias("year")).agg(
        F.max("avg_temp_c").alias("hot"), F.min("avg_temp_c").alias("cold"),
        F.count_distinct(F.month("date")).alias("months")).where("months = 12")
    yearly = years.select("region", F.expr(
        "stack(2, 'hot', 1, hot, 'cold', -1, -cold) as (measure, sign, value)"))
    of = Window.partitionBy("region", "measure")
    below = F.row_number().over(of.orderBy("value")) - 1
    # probability-weighted moments: a value weighs by the chance that one or two others lie below it
    one = F.try_divide(below, F.count("*").over(of) - 1)
    two = F.try_divide(below * (below - 1), (F.count("*").over(of) - 1) * (F.count("*").over(of) - 2))
    value = F.col("value")
    moments = yearly.withColumns({"one": value * one, "two": value * two}).groupBy("region", "measure", "sign").agg(
        F.count("*").alias("years"), F.count_distinct("value").alias("different"),
        F.avg("value").alias("b0"), F.avg("one").alias("b1"), F.avg("two").alias("b2"))
    enough = F.col("different") >= 3
    fitted = _with_levels(moments.withColumns({name: F.when(enough, F.expr(moment)) for name, moment in (
        ("l1", "b0"), ("l2", "2 * b1 - b0"), ("l3", "6 * b2 - 6 * b1 + b0"))}))
    return fitted.select("region", "measure", "years", *(
        (F.col("sign") * F.col("levels")[i]).alias(f"level_{y}y") for i, y in enumerate(RETURN_YEARS)))


def never_falling(values: list[float], weights: list[float]) -> list[float]:
    """The never falling series with the least weighted sum of squared differences from ``values``."""
    levels: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights):
        size = 1
        # a value below the level before it shares one mean with it
        while levels and levels[-1][0] >= value:
            level, other, count = levels.pop()
            value = (level * other + value * weight) / (other + weight)
            weight, size = other + weight, size + count
        levels.append((value, weight, size))
    return [value for value, _, size in levels for _ in range(size)]


def _fit_part(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("avg_temp_c", ascending=rows["part"].iloc[0] == "warm")
    return rows.assign(fitted_demand_mwh=never_falling(rows["mean_demand_mwh"].tolist(), rows["days"].tolist()))


def demand_response_curve(daily: DataFrame, since: dt.date = config.ANALYSIS_SINCE,
                          base_c: float = config.DEGREE_DAY_BASE_C) -> DataFrame:
    """Each region's demand as a curve over temperature that never falls with more cold or more heat.

    ``daily`` joins weather and demand.  Days up to ``base_c`` and warmer ones are fitted apart, by least
    squares over all days.  Days are first reduced to one row per tenth of a degree, so a region has
    at most some hundred rows to fit.
    """
    part = F.when(F.col("avg_temp_c") <= base_c, "cold").otherwise("warm")
    means = daily.where(F.col("date") >= F.lit(since)).groupBy("region", "avg_temp_c", part.alias("part")).agg(
        F.count("*").alias("days"), (F.sum(as_fine(F.col("demand_mwh"))).cast("double") / F.count("*")).alias("mean_demand_mwh"))
    return means.groupBy("region", "part").applyInPandas(
        _fit_part, "region string, avg_temp_c double, part string, days long, mean_demand_mwh double, "
                   "fitted_demand_mwh double")


def weather_year_scenarios(regional: DataFrame, fits: DataFrame, min_stations: int = config.MIN_STATIONS) -> DataFrame:
    """Demand that today's use per degree day would give under the weather of every past year.

    ``fits`` has the demand per heating and cooling degree day of each region.  ``days`` tells incomplete
    years; the earliest of equal peaks counts.
    """
    fits = fits.select("region", "intercept", "hdd_coef", "cdd_coef").dropna()
    expected = regional.where(F.col("station_count") >= min_stations).withColumnRenamed("energy_region", "region").join(
        fits, "region").withColumn("expected", F.expr(
            "intercept + hdd_coef * heating_degree_days + cdd_coef * cooling_degree_days"))
    return expected.groupBy("region", F.year("date").alias("weather_year")).agg(
        F.count("*").alias("days"), F.avg("expected").alias("mean_demand_mwh"),
        F.max("expected").alias("peak_demand_mwh"),
        F.min_by("date", F.struct(-F.col("expected"), "date")).alias("peak_date"))


def _nearest_earlier(patterns: np.ndarray, k: int, block: int = 128) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, their ``k`` nearest earlier rows and the squared distances; the later row first on ties."""
    found = []
    for start in range(0, len(patterns), block):
        ours = np.arange(start, min(start + block, len(patterns)))
        others = np.arange(ours[-1])
        apart = ((patterns[ours, None] - patterns[None, others]) ** 2).sum(axis=2)
        # one whole number orders by distance, then by how late the row is
        order = np.where(others < ours[:, None], apart * len(patterns) + (len(patterns) - 1 - others), np.iinfo(np.int64).max)
        if order.shape[1] > k:
            near = np.argpartition(order, k - 1, axis=1)[:, :k]
            near = np.take_along_axis(near, np.take_along_axis(order, near, axis=1).argsort(axis=1), axis=1)
        else:
            near = order.argsort(axis=1)
        row, place = np.nonzero(near < ours[:, None])
        found.append((ours[row], near[row, place], apart[row, near[row, place]]))
    return tuple(np.concatenate(part) for part in zip(*found))


def similar_past_days(regional: DataFrame, demand: DataFrame, k: int = 5,
                      min_stations: int = config.MIN_STATIONS) -> DataFrame:
    """For every region-day the ``k`` earlier days with the most similar weather, with their demand.

    ``demand`` has one row per ``date`` and ``region_code``.  A day's pattern is its mean temperature and those of
    the two rows before it.  Weekends are compared with weekends, other days with other days.  One task
    compares the days of one region and type in blocks; the calendar bounds their number.
    """
    days = regional.where(F.col("station_count") >= min_stations).select(
        F.col("energy_region").alias("region"), "date", to_tenths(F.col("avg_temp_c")).alias("t0")).join(
        demand.select(F.col("region_code").alias("region"), "date", "demand_mwh"), ["region", "date"])
    order = Window.partitionBy("region").orderBy("date")
    patterns = days.withColumns({"t1": F.lag("t0", 1).over(order), "t2": F.lag("t0", 2).over(order),
                                 "weekend": F.dayofweek("date").isin(1, 7)}).where("t2 is not null")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date", ignore_index=True)
        day, near, apart = _nearest_earlier(rows[["t0", "t1", "t2"]].to_numpy("int64"), k)
        return pd.DataFrame({
            "region": rows["region"].iloc[0], "date": rows["date"].to_numpy()[day],
            "rank": pd.Series(day).groupby(day).cumcount() + 1, "similar_date": rows["date"].to_numpy()[near],
            "distance_c": np.sqrt(apart / 3) / 10, "demand_mwh": rows["demand_mwh"].to_numpy()[day],
            "similar_demand_mwh": rows["demand_mwh"].to_numpy()[near]})

    return patterns.groupBy("region", "weekend").applyInPandas(
        search, "region string, date date, rank int, similar_date date, distance_c double, demand_mwh double, "
                "similar_demand_mwh double")

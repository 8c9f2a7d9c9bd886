"""Forecasting a region's daily demand from weather, calendar and past demand.

The model is a linear regression with coefficients of its own for every region, since
regions differ in size and in how they heat and cool.  All preparation is part of the
fitted pipeline, so a saved model needs nothing but the feature table.
"""

from __future__ import annotations

import bisect
import datetime as dt
import math

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Interaction, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEATHER = ("avg_temp_c", "heating_degree_days", "cooling_degree_days", "avg_precipitation_mm", "temp_lag1",
           "temp_avg_7d")
DEMAND = ("demand_lag1", "demand_avg_7d")
TARGET = "target_demand"
# Draws coefficients towards 0, which matters where a region has few days; relative to the
# spread of demand.
PENALTY = 0.03


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _inputs(means: dict[str, float | None]) -> dict[str, str]:
    """SQL for every input of the regression; missing weather counts as its mean."""
    inputs = {f"_{name}": f"coalesce(cast({name} as double), {float(means[name] or 0)!r}D)" for name in WEATHER}
    inputs |= {f"_{name}": f"coalesce({name} / _level, 1D)" for name in DEMAND}
    inputs |= {f"_day_{day}": f"double(day_of_week <=> {day})" for day in range(2, 8)}
    angle = f"{2 * math.pi / 365.25!r}D * dayofyear(date)"
    return inputs | {"_one": "1D", "_season_sin": f"coalesce(sin({angle}), 0D)",
                     "_season_cos": f"coalesce(cos({angle}), 0D)"}


def train(features: DataFrame) -> PipelineModel | None:
    """Fit the model on rows of the forecasting feature table; None if none has a target.

    Demand is put in relation to the region's mean level, so that small regions count as much as
    large ones.  There is one level for each grid region, so the list of levels is short.
    """
    known = features.where(F.col(TARGET).isNotNull())
    levels = {row.region: row.level for row in known.groupBy("region").agg(F.avg(TARGET).alias("level")).collect()}
    if not levels:
        return None
    means = known.agg(*(F.avg(name).alias(name) for name in WEATHER)).first().asDict()
    usual = sum(levels.values()) / len(levels) or 1.0
    listed = ", ".join(f"{_quoted(region)}, {level or 1.0!r}D" for region, level in levels.items() if region is not None)
    level = f"try_element_at(map({listed}), region), " if listed else ""
    known_null = f"if(region is null, {levels[None] or 1.0!r}D, null), " if None in levels else ""
    inputs = _inputs(means)
    prepared = SQLTransformer(statement=(
        f"SELECT *, coalesce({level}{known_null}nullif(demand_avg_7d, 0D), {usual!r}D) AS _level, "
        "coalesce(concat('of ', region), 'none') AS _region FROM __THIS__"))
    measured = SQLTransformer(statement=(
        f"SELECT *, {TARGET} / _level AS _target, "
        + ", ".join(f"{sql} AS {name}" for name, sql in inputs.items()) + " FROM __THIS__"))
    spread = measured.transform(prepared.transform(known)).agg(F.stddev_pop("_target")).first()[0]
    return Pipeline(stages=[
        prepared, measured,
        StringIndexer(inputCol="_region", outputCol="_region_number", handleInvalid="keep"),
        OneHotEncoder(inputCol="_region_number", outputCol="_of_region", dropLast=False, handleInvalid="keep"),
        VectorAssembler(inputCols=list(inputs), outputCol="_inputs"),
        Interaction(inputCols=["_of_region", "_inputs"], outputCol="_by_region"),
        # a region the model has not seen is judged by what all regions share
        VectorAssembler(inputCols=["_inputs", "_by_region"], outputCol="_all"),
        LinearRegression(featuresCol="_all", labelCol="_target", predictionCol="_predicted",
                         regParam=PENALTY * max(spread, 1e-3)),
        SQLTransformer(statement="SELECT *, _predicted * _level AS predicted_demand FROM __THIS__"),
    ]).fit(known)


def predict(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """One forecast per row: ``date``, ``region``, ``target_demand``, ``demand_lag1``, ``predicted_demand``.

    Without a model, forecasts are null.  A row's own target has no part in its forecast.
    """
    made = (model.transform(features) if model
            else features.withColumn("predicted_demand", F.lit(None).cast("double")))
    return made.select("date", "region", TARGET, "demand_lag1", "predicted_demand")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error per region, next to that of taking the previous row's demand."""
    def error(forecast: str):
        return F.avg(F.abs(F.col(TARGET) - F.col(forecast)))

    return forecasts.where("demand_lag1 is not null").groupBy("region").agg(
        F.count("*").alias("days"), error("predicted_demand").alias("model_error_mwh"),
        error("demand_lag1").alias("naive_error_mwh"))


KNOWN_FEATURES = ("date date, region_code string, target_demand double, last_known_date date, last_known_demand double, "
                  "known_avg_7 double, known_lag7 double")


def _known_by_day(rows: pd.DataFrame) -> pd.DataFrame:
    """One region's features: walks through its days and takes in values as they become known."""
    rows = rows.sort_values("known_from")
    arrivals = list(zip(rows["known_from"], rows["date"], rows["demand_mwh"]))
    latest, known, dates, features, i = dict(zip(rows["date"], rows["demand_mwh"])), {}, [], [], 0
    for day in sorted(latest):
        while i < len(arrivals) and arrivals[i][0] <= day:
            _, date, value = arrivals[i]
            if date not in known:
                bisect.insort(dates, date)
            known[date] = value
            i += 1
        week = [known[date] for date in dates[-7:]]
        features.append((day, rows["region_code"].iloc[0], latest[day], *(
            (dates[-1], week[-1], math.fsum(week) / len(week)) if week else (None, None, None)),
            known.get(day - dt.timedelta(7))))
    return pd.DataFrame(features, columns=[field.split()[0] for field in KNOWN_FEATURES.split(", ")])


def features_as_known(demand: DataFrame) -> DataFrame:
    """Demand features of every region-day, from values fetched before that day began (UTC).

    ``demand`` has ``date``, ``region_code``, ``demand_mwh`` and ``fetched_at``, repeats and re-fetched values
    included.  The target is the value fetched last.  Of the values known on a day, the latest fetched counts
    for each earlier date.  Rows without a date or region are left out; features are null where nothing was known.

    Fetches are first reduced to one per date and day on which they became known, so a region's rows
    are bounded by its days and re-fetches, not by how often a record repeats.
    """
    fetched_day = F.floor(F.unix_seconds("fetched_at") / 86400).cast("int")
    known_from = F.date_from_unix_date(F.greatest(fetched_day, F.unix_date("date")) + 1)
    arrivals = demand.dropna(subset=["date", "region_code"]).groupBy(
        "region_code", "date", known_from.alias("known_from")).agg(
        F.max_by("demand_mwh", F.struct("fetched_at", "demand_mwh")).alias("demand_mwh"))
    features = arrivals.groupBy("region_code").applyInPandas(_known_by_day, KNOWN_FEATURES)
    return features.select("*", F.dayofweek("date").alias("day_of_week"), F.month("date").alias("month"),
                           F.dayofweek("date").isin(1, 7).cast("int").alias("is_weekend"))

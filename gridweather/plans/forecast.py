"""Trains, keeps and applies the demand forecast model."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather import config
from gridweather.operators import analyses, demand, forecast, quality
from gridweather.plans.flows import Flow
from gridweather.plans.refresh import FORECAST_FEATURES, TableSpec
from gridweather.sources.tables import Warehouse

PREFIX = "gridweather_forecast"
TRAIN_BEFORE = dt.date(2025, 1, 1)
MODELS = TableSpec("demand_forecast_model", "gold", "demand_forecast_model",
                   "Where the newest demand forecast model is stored")
ERRORS = TableSpec("demand_forecast_model", "gold", "demand_forecast_errors",
                   "Error of the demand forecast per region, next to the previous day's demand")

AS_KNOWN = TableSpec("forecast_features_as_known", "gold", "forecast_features_as_known",
                     "Demand features of every region-day, from values fetched before that day")


def _warehouse(spark: SparkSession, prefix: str) -> Warehouse:
    return Warehouse(spark, spark.conf.get("spark.sql.warehouse.dir"), prefix)


def load_model(spark: SparkSession, prefix: str = PREFIX) -> PipelineModel | None:
    """The newest trained model; None if it had nothing to learn from."""
    row = _warehouse(spark, prefix).read(MODELS.layer, MODELS.table).first()
    return PipelineModel.load(row.path) if row.path else None


def train_and_score(spark: SparkSession, features: DataFrame, train_before: dt.date = TRAIN_BEFORE,
                    prefix: str = PREFIX) -> DataFrame:
    """Train on the rows before a day and forecast every row from that day on.

    The feature table, the model and its errors per region are stored.  A model is saved in a
    folder of its own, and counts once the table of models names it.
    """
    warehouse = _warehouse(spark, prefix)
    warehouse.ensure_layers()

    def store(spec: TableSpec, table: DataFrame) -> DataFrame:
        return warehouse.materialize(table, spec.layer, spec.table, spec.comment)

    features = store(FORECAST_FEATURES, features)
    model, path = forecast.train(features.where(F.col("date") < F.lit(train_before))), None
    if model:
        path = os.path.join(warehouse.root, f"{warehouse.database('gold')}.db", f"model-{uuid.uuid4().hex}")
        model.save(path)
    store(MODELS, spark.createDataFrame([(train_before, path)], "trained_before date, path string"))
    forecasts = forecast.predict(model, features.where(F.col("date") >= F.lit(train_before)))
    store(ERRORS, forecast.forecast_errors(forecasts))
    return forecasts.drop("demand_lag1")


def demand_forecast_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts of each region's daily demand since 2025, by a model trained on the years before."""
    daily = Flow(spark, base_dir).weather_energy_daily(config.ANALYSIS_SINCE)
    return train_and_score(spark, analyses.forecast_features(daily))


def store_features_as_known(flow: Flow, prefix: str = PREFIX) -> DataFrame:
    """Write the features that a forecaster would really have had on each day, for training."""
    warehouse = _warehouse(flow.spark, prefix)
    warehouse.ensure_layers()
    clean = quality.apply_expectations(demand.upsert_rows(flow.demand_records()),
                                       quality.demand_rules(flow.as_of, flow.demand_cap_mwh))
    return warehouse.materialize(forecast.features_as_known(clean), AS_KNOWN.layer, AS_KNOWN.table, AS_KNOWN.comment)


def forecast_features_as_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demand features from values already fetched when each day began."""
    return store_features_as_known(Flow(spark, base_dir))

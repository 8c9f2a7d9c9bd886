"""Distinct stations over any period, from a stored table of monthly sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather import config
from gridweather.operators import regional, stations
from gridweather.plans.flows import Flow
from gridweather.sources.tables import Warehouse

PREFIX = "gridweather_stations"
TABLE = "monthly_station_sketches"


def _warehouse(spark: SparkSession, prefix: str) -> Warehouse:
    return Warehouse(spark, spark.conf.get("spark.sql.warehouse.dir"), prefix)


def store_sketches(flow: Flow, prefix: str = PREFIX) -> DataFrame:
    """Write the sketches of all regions and months; later counts read only these."""
    warehouse = _warehouse(flow.spark, prefix)
    warehouse.ensure_layers()
    rows = regional.regional_rows(flow.silver_weather(), flow.boxes(), since=None)
    return warehouse.materialize(stations.station_sketches(rows), "gold", TABLE,
                                 "Stations of every region and month, as sketches that can be merged")


def stations_between(spark: SparkSession, first: dt.date, last: dt.date, prefix: str = PREFIX) -> DataFrame:
    """Stations per region in the months from that of ``first`` to that of ``last``, from the stored table."""
    months = _warehouse(spark, prefix).read("gold", TABLE).where(
        F.col("month_date").between(F.lit(first.replace(day=1)), F.lit(last)))
    return stations.station_counts(months, "energy_region")


def station_counts_to_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations per region within the last 1, 5, 10 and 30 years up to the snapshot's month."""
    sketches = store_sketches(Flow(spark, base_dir))
    end = config.SNAPSHOT_AS_OF.replace(day=1)
    age = F.months_between(F.lit(end), "month_date")
    within = F.explode(F.filter(F.array(*map(F.lit, (1, 5, 10, 30))), lambda years: (age >= 0) & (age < years * 12)))
    return stations.station_counts(sketches.withColumn("years", within), "energy_region", "years")

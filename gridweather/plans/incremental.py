"""Incremental maintenance of the regional and monthly gold tables.

Storage layout: silver observations are kept in a Parquet table partitioned
by batch id, each batch in the order in which it came, so appending neither
shuffles nor sorts.  Reports come mostly by day, so files and row groups cover
few days, and a merge skips those of other years.  The regional daily and
monthly station tables are partitioned by year.

A batch of new observations is merged in three steps:

1. the cleaned batch is appended to silver (partitioned by batch id, so
   replaying a stream batch replaces the same files);
2. the keys it touches -- region-days or station-months -- are recomputed
   from *all* silver rows of those keys, reading only the touched years;
3. the touched years of the gold table are written as a new version, and count
   once they are complete.  Rows of those years whose keys were not touched are
   carried over unchanged, ``_created_at`` included.  A merge that is stopped
   leaves the table as it was, and can be run again.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather import config
from gridweather.functions.regions import RegionBoxes
from gridweather.operators import regional, weather
from gridweather.sources.versions import read_latest, write_version

_BATCH = "_batch_id"
_YEAR = "_year"


def new_batch_id() -> int:
    """A fresh batch id for a merge that is not replayed from a stream."""
    return uuid.uuid4().int >> 65


def append_silver(spark: SparkSession, silver_path: str, batch: DataFrame, batch_id: int) -> None:
    """Append cleaned rows to the silver table, idempotently per batch id.

    Silver is partitioned by ``_batch_id`` and written with dynamic
    partition overwrite: writing the same batch id again replaces exactly
    the files of that batch, so a replayed stream batch lands once, while
    a new batch id always adds its rows.
    """
    rows = batch.withColumn(_BATCH, F.lit(batch_id).cast("long"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(_BATCH).parquet(silver_path))


def read_silver(spark: SparkSession, silver_path: str, years: list[int]) -> DataFrame:
    """Silver rows of ``years``, as date bounds that let the Parquet reader skip other row groups."""
    within = [F.col("date").between(F.lit(dt.date(y, 1, 1)), F.lit(dt.date(y, 12, 31))) for y in years]
    return spark.read.parquet(silver_path).filter(reduce(or_, within)).drop(_BATCH)


def batch_rows(spark: SparkSession, silver_path: str, batch_id: int) -> DataFrame:
    """The silver rows written by one batch (pruned to its batch partitions)."""
    return (spark.read.parquet(silver_path).filter(F.col(_BATCH) == F.lit(batch_id))
            .drop(_BATCH))


def _years(keys: DataFrame, year: Column) -> list[int]:
    """The years of the touched keys, a few numbers, read on the driver."""
    return sorted(r[0] for r in keys.select(year.alias(_YEAR)).where(F.col(_YEAR).isNotNull()).distinct().collect())


def _merge_partitions(spark: SparkSession, gold_path: str, recomputed: DataFrame, touched: DataFrame,
                      years: list[int], partition_by: str) -> None:
    """Replace ``years`` of ``gold_path`` with ``recomputed`` rows, those of the ``touched`` keys.

    Rows already stored in those years with other keys are kept as they are.
    """
    existing = read_latest(spark, gold_path, partition_by)
    merged = recomputed
    if existing is not None:
        carried = existing.where(F.col(partition_by).isin(years)).join(touched, touched.columns, "left_anti")
        merged = recomputed.unionByName(carried.select(*recomputed.columns))
    write_version(merged, gold_path, partition_by)


def merge_regional_daily(spark: SparkSession, silver_path: str, gold_path: str,
                         batch_silver: DataFrame, boxes: RegionBoxes, run_ts: dt.datetime) -> None:
    """Recompute the region-days a batch touches and merge them into gold.

    The touched keys, at most one for each region and day, are broadcast, so reports are not shuffled
    to meet them.
    """
    touched = regional.regional_rows(batch_silver, boxes).select("date", "energy_region").distinct()
    years = _years(touched, F.year("date"))
    if not years:
        return
    rows = regional.regional_rows(read_silver(spark, silver_path, years), boxes).join(
        F.broadcast(touched), ["date", "energy_region"], "left_semi")
    recomputed = regional.combine_partials(regional.station_day_partials(rows), run_ts)
    _merge_partitions(spark, gold_path, recomputed.withColumn(_YEAR, F.year("date")), touched, years, _YEAR)


def merge_monthly_weather(spark: SparkSession, silver_path: str, gold_path: str,
                          batch_silver: DataFrame, run_ts: dt.datetime) -> None:
    """Recompute the station-months a batch touches and merge them into gold.

    The touched months are picked after summing up: a month is one row then, where its reports
    would all be shuffled to meet the keys.
    """
    touched = batch_silver.select(
        "station", F.year("date").alias("year"), F.month("date").alias("month")
    ).distinct()
    years = _years(touched, F.col("year"))
    if not years:
        return
    recomputed = weather.monthly_weather(read_silver(spark, silver_path, years), run_ts).join(
        touched, touched.columns, "left_semi").select(*weather.MONTHLY_COLUMNS)
    _merge_partitions(spark, gold_path, recomputed, touched, years, "year")


def merge_regional_batch(spark: SparkSession, root: str, observations: DataFrame,
                         boxes: RegionBoxes, batch_id: int,
                         run_ts: dt.datetime | None = None) -> None:
    """Clean a batch of raw observations and merge it into the regional table.

    Retrying with the same ``batch_id`` after a failure at any point
    rewrites that batch's silver files and recomputes the same keys, so the
    result is as if the batch had been merged once.
    """
    silver_path, gold_path = os.path.join(root, "silver"), os.path.join(root, "regional_daily")
    run_ts = run_ts or config.snapshot_run_ts()
    clean = weather.silver_observations(weather.bronze_observations(observations, run_ts), run_ts)
    append_silver(spark, silver_path, clean, batch_id)
    merge_regional_daily(spark, silver_path, gold_path,
                         batch_rows(spark, silver_path, batch_id), boxes, run_ts)


def merge_monthly_batch(spark: SparkSession, root: str, observations: DataFrame, batch_id: int,
                        run_ts: dt.datetime | None = None) -> None:
    """Clean a batch of raw observations and merge it into the monthly table.

    Idempotent per ``batch_id``, like :func:`merge_regional_batch`.
    """
    silver_path, gold_path = os.path.join(root, "silver"), os.path.join(root, "monthly_weather")
    run_ts = run_ts or config.snapshot_run_ts()
    clean = weather.silver_observations(weather.bronze_observations(observations, run_ts), run_ts)
    append_silver(spark, silver_path, clean, batch_id)
    merge_monthly_weather(spark, silver_path, gold_path,
                          batch_rows(spark, silver_path, batch_id), run_ts)


def regional_daily_incremental(spark: SparkSession, existing: DataFrame, new: DataFrame,
                               boxes: RegionBoxes, root: str,
                               run_ts: dt.datetime | None = None) -> DataFrame:
    """Build the regional table from ``existing`` observations, then merge ``new``.

    Both inputs are raw observations.  Returns the gold table after the
    merge.  ``root`` is a folder on shared storage for silver and gold.
    """
    for batch in (existing, new):
        merge_regional_batch(spark, root, batch, boxes, new_batch_id(), run_ts)
    return read_latest(spark, os.path.join(root, "regional_daily"), _YEAR).select(
        *regional.REGIONAL_COLUMNS)


def monthly_weather_incremental(spark: SparkSession, existing: DataFrame, new: DataFrame,
                                root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Build the monthly station table from ``existing``, then merge ``new``."""
    for batch in (existing, new):
        merge_monthly_batch(spark, root, batch, new_batch_id(), run_ts)
    return read_latest(spark, os.path.join(root, "monthly_weather"), "year")


def merge_demand_load(spark: SparkSession, table_path: str, records: DataFrame) -> DataFrame:
    """Merge one load of landed demand records into the keyed bronze table.

    The table holds one row per (date, region_code): the latest fetch, ties
    to the largest demand.  Keeping the maximum is idempotent and order
    free, so replaying a load after a stop, splitting records into loads
    differently or merging them out of order gives the same table.
    """
    from gridweather.operators import demand

    existing = read_latest(spark, table_path)
    write_version(demand.bronze_upsert(records, existing), table_path)
    return read_latest(spark, table_path)

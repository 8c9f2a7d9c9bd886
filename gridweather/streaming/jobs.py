"""Streaming landings and continuously maintained gold tables.

Bronze and silver landings are stateless ``readStream -> select ->
writeStream`` pipelines into a Parquet file sink: the sink's commit log
and the query checkpoint make each batch land exactly once across stops
and restarts.

The gold tables must absorb late rows for any past day ("however late"),
so they are not watermarked aggregations.  Each micro-batch is cleaned,
appended to a silver store keyed by batch id (idempotent on replay), and
the region-days or station-months it touches are recomputed from all
silver rows and merged into the gold table (see
:mod:`gridweather.plans.incremental`).  Gold then equals the batch table
over everything read, whatever the batch sizes or arrival order.

Station spells need only two numbers per station-day, so Spark's own state
keeps those, and the table of spells is derived from them after every batch.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridweather import config
from gridweather.functions.regions import RegionBoxes
from gridweather.operators import climate, demand, quality, weather
from gridweather.plans import incremental
from gridweather.sources.inputs import DEMAND_RECORDS_SCHEMA, OBSERVATIONS_SCHEMA
from gridweather.sources.tables import Warehouse


def read_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _sink(df: DataFrame, target: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", target))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def weather_bronze_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                          source_label: str = config.WEATHER_SOURCE_LABEL,
                          available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Land raw observations into bronze as they arrive, with every column the source has."""
    schema = spark.read.parquet(source).schema
    rows = read_stream(spark, source, schema, max_files_per_trigger)
    out = rows.withColumns({"_ingested_at": F.current_timestamp(), "_source": F.lit(source_label)})
    return _sink(out, target, checkpoint, available_now)


def _clean_stream(rows: DataFrame, as_of: dt.date) -> DataFrame:
    bronze = rows.withColumn("_ingested_at", F.current_timestamp())
    rules = quality.weather_rules(config.COMBINED, as_of)
    return weather.clean_columns(quality.apply_expectations(bronze, rules), F.current_timestamp())


def weather_silver_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                          as_of: dt.date = config.SNAPSHOT_AS_OF,
                          available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean observations into silver as they arrive; late rows included."""
    rows = read_stream(spark, source, OBSERVATIONS_SCHEMA, max_files_per_trigger)
    return _sink(_clean_stream(rows, as_of), target, checkpoint, available_now)


def demand_bronze_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                         source_label: str = config.DEMAND_SOURCE_LABEL,
                         available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append landed demand records to bronze as they arrive (type D only)."""
    rows = read_stream(spark, source, DEMAND_RECORDS_SCHEMA, max_files_per_trigger).drop("fetched_at")
    out = demand.conform_records(rows).withColumns(
        {"_ingested_at": F.current_timestamp(), "_source": F.lit(source_label)})
    return _sink(out, target, checkpoint, available_now)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def monthly_weather_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                           as_of: dt.date = config.SNAPSHOT_AS_OF,
                           available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the monthly station summary current; late rows update old months.

    Silver is stored under ``root/silver`` and gold under
    ``root/monthly_weather``.
    """
    silver_path = os.path.join(root, "silver")
    gold_path = os.path.join(root, "monthly_weather")

    def merge(batch: DataFrame, batch_id: int) -> None:
        now = _now()
        clean = weather.silver_observations(weather.bronze_observations(batch, now), now,
                                            config.COMBINED, as_of)
        incremental.append_silver(spark, silver_path, clean, batch_id)
        incremental.merge_monthly_weather(
            spark, silver_path, gold_path,
            incremental.batch_rows(spark, silver_path, batch_id), now)

    rows = read_stream(spark, source, OBSERVATIONS_SCHEMA, max_files_per_trigger)
    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def regional_daily_weather_stream(spark: SparkSession, source: str, boxes: RegionBoxes, root: str,
                                  checkpoint: str, as_of: dt.date = config.SNAPSHOT_AS_OF,
                                  available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the regional daily table current with exact station counts.

    Silver is stored under ``root/silver`` and gold under
    ``root/regional_daily``.
    """
    silver_path = os.path.join(root, "silver")
    gold_path = os.path.join(root, "regional_daily")

    def merge(batch: DataFrame, batch_id: int) -> None:
        now = _now()
        clean = weather.silver_observations(weather.bronze_observations(batch, now), now,
                                            config.COMBINED, as_of)
        incremental.append_silver(spark, silver_path, clean, batch_id)
        incremental.merge_regional_daily(
            spark, silver_path, gold_path,
            incremental.batch_rows(spark, silver_path, batch_id), boxes, now)

    rows = read_stream(spark, source, OBSERVATIONS_SCHEMA, max_files_per_trigger)
    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def station_spell_stream(spark: SparkSession, source: str, warehouse: Warehouse, checkpoint: str,
                         as_of: dt.date = config.SNAPSHOT_AS_OF, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the gold table ``station_spells`` current: cold spells and heat waves of every station.

    A late row may change any old day, so no watermark ends the state.  It holds one small row per
    station-day; for long histories set Spark's RocksDB state store, which keeps it on disk.  Every
    batch derives all spells from the state and switches the table to them once they are written,
    so a batch that is repeated after a stop gives the same table.
    """
    def publish(day_sums: DataFrame, _: int) -> None:
        warehouse.materialize(climate.station_spells(day_sums), "gold", "station_spells",
                              "Cold spells and heat waves of every station")

    warehouse.ensure_layers()
    rows = _clean_stream(read_stream(spark, source, OBSERVATIONS_SCHEMA, max_files_per_trigger), as_of)
    writer = (climate.station_day_sums(rows).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()

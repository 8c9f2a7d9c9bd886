"""Readers for the raw inputs.

Inputs are read with explicit schemas so a missing or retyped column fails
at planning time, and the scans stay eligible for column pruning and
predicate pushdown.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OBSERVATIONS_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation", T.DoubleType()),
    T.StructField("temp_max", T.IntegerType()),
    T.StructField("temp_min", T.IntegerType()),
    T.StructField("precipitation", T.IntegerType()),
    T.StructField("snowfall", T.IntegerType()),
    T.StructField("snow_depth", T.IntegerType()),
    T.StructField("temp_max_attrs", T.StringType()),
    T.StructField("temp_min_attrs", T.StringType()),
    T.StructField("precipitation_attrs", T.StringType()),
    T.StructField("snowfall_attrs", T.StringType()),
    T.StructField("snow_depth_attrs", T.StringType()),
    T.StructField("group_", T.StringType()),
])

OBSERVATION_DELIVERIES_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    *OBSERVATIONS_SCHEMA.fields,
])

DEMAND_RECORDS_SCHEMA = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("respondent", T.StringType()),
    T.StructField("respondent_name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("type_name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("value_units", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

API_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("request_region", T.StringType()),
    T.StructField("request_type", T.StringType()),
    T.StructField("request_start", T.StringType()),
    T.StructField("request_end", T.StringType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("page_length", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

REGION_BOXES_SCHEMA = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("lat_min", T.DoubleType()),
    T.StructField("lat_max", T.DoubleType()),
    T.StructField("lon_min", T.DoubleType()),
    T.StructField("lon_max", T.DoubleType()),
])

REGION_BOX_HISTORY_SCHEMA = T.StructType([
    T.StructField("box_id", T.LongType()),
    *REGION_BOXES_SCHEMA.fields,
    T.StructField("valid_from", T.DateType()),
])

SCHEMAS = {
    "observations": OBSERVATIONS_SCHEMA,
    "observation_deliveries": OBSERVATION_DELIVERIES_SCHEMA,
    "demand_records": DEMAND_RECORDS_SCHEMA,
    "api_pages": API_PAGES_SCHEMA,
    "region_boxes": REGION_BOXES_SCHEMA,
    "region_box_history": REGION_BOX_HISTORY_SCHEMA,
}


def input_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_input(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw input ``<base_dir>/<name>.parquet`` with its declared schema.

    Source columns beyond the declared ones are not read; bronze weather
    uses :func:`read_observations`, which keeps them.
    """
    return spark.read.format(fmt).schema(SCHEMAS[name]).load(input_path(base_dir, name))


def read_observations(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Full weather snapshot with every source column, in source order.

    The declared columns are checked for presence; any further columns of
    the source pass through to bronze unchanged.
    """
    df = spark.read.format(fmt).load(source)
    missing = [f.name for f in OBSERVATIONS_SCHEMA.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"weather source lacks columns: {missing}")
    return df

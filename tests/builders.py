"""Small hand-built inputs for the tests.

All stations, names, coordinates, values and API answers below are made
up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridweather.sources.inputs import (
    API_PAGES_SCHEMA,
    DEMAND_RECORDS_SCHEMA,
    OBSERVATIONS_SCHEMA,
    REGION_BOXES_SCHEMA,
)

# The ten grid-region boxes (priority, code, lat_min, lat_max, lon_min, lon_max).
BOXES = [
    (1, "PJM", 37.0, 42.0, -83.0, -74.0),
    (2, "CISO", 32.0, 42.0, -125.0, -114.0),
    (3, "ERCO", 26.0, 37.0, -107.0, -93.0),
    (4, "MISO", 37.0, 49.0, -105.0, -82.0),
    (5, "NYIS", 40.5, 45.0, -80.0, -71.0),
    (6, "ISNE", 41.0, 48.0, -74.0, -66.0),
    (7, "SWPP", 31.0, 41.0, -109.0, -94.0),
    (8, "BPAT", 42.0, 49.0, -125.0, -110.0),
    (9, "FPL", 24.0, 31.0, -88.0, -80.0),
    (10, "TVA", 33.0, 37.0, -91.0, -81.0),
]


def boxes_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(BOXES, REGION_BOXES_SCHEMA)


def obs(station="S1", date=dt.date(2023, 1, 2), tmax=100, tmin=50, prcp=0, lat=39.0,
        lon=-78.0, name="TEST STATION", snow=0, depth=0, group="G"):
    return (station, date, name, lat, lon, 100.0, tmax, tmin, prcp, snow, depth,
            "a", "b", "c", "d", "e", group)


def obs_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, OBSERVATIONS_SCHEMA)


def rec(period="2023-01-02", respondent="PJM", value="480000", type_="D",
        fetched_at=dt.datetime(2023, 1, 5, tzinfo=dt.timezone.utc), name="PJM region"):
    return (period, respondent, name, type_, "Demand", value, "megawatthours", fetched_at)


def records_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, DEMAND_RECORDS_SCHEMA)


def page(page_id, body, status=200, region="PJM", offset=0,
         fetched_at=dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)):
    return (page_id, region, "D", "2023-01-01", "2023-12-31", offset, 5000, status,
            fetched_at, body)


def pages_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, API_PAGES_SCHEMA)

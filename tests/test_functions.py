import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridweather import config
from gridweather.functions.bands import band
from gridweather.functions.dates import parse_period
from gridweather.functions.measures import parse_decimal_number
from gridweather.functions.regions import RegionBoxes
from tests.builders import boxes_df

D = dt.date


@pytest.mark.parametrize("text,expected", [
    ("20240502", D(2024, 5, 2)),
    ("2024-05-02", D(2024, 5, 2)),
    ("2024-05-02T07", D(2024, 5, 2)),
    ("2024-05-02 07:00", D(2024, 5, 2)),
    ("2024123", D(2024, 5, 2)),
    ("2024366", D(2024, 12, 31)),
    ("2023366", None),
    ("2024000", None),
    ("20240230", None),
    ("2024-02-30", None),
    ("20241301", None),
    (" 2024-05-02", None),
    ("2024-05-02T", None),
    ("n/a", None),
    ("", None),
    (None, None),
])
def test_parse_period(spark, text, expected):
    df = spark.createDataFrame([(text,)], "p string")
    assert df.select(parse_period(F.col("p"))).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("480000", 480000.0), ("0.5", 0.5), ("999999", 999999.0), ("-1", -1.0), ("0", 0.0),
    ("1064860.75", 1064860.75), ("", None), ("   ", None), ("n/a", None), (None, None),
    ("NaN", None), ("Infinity", None),
])
def test_parse_decimal_number(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(parse_decimal_number(F.col("v"))).first()[0] == expected


@pytest.mark.parametrize("lat,lon,region", [
    (41.0, -75.0, "PJM"),
    (41.5, -74.0, "PJM"),
    (37.0, -82.0, "PJM"),
    (42.0, -120.0, "CISO"),
    (37.0, -100.0, "ERCO"),
    (39.0, -98.0, "MISO"),
    (37.0, -85.0, "MISO"),
    (42.36, -71.06, "NYIS"),
    (33.7, -112.0, "OTHER"),
    (None, -80.0, "OTHER"),
    (40.0, None, "OTHER"),
])
def test_region_boxes_first_match_wins(spark, lat, lon, region):
    boxes = RegionBoxes.from_df(boxes_df(spark))
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
    assert df.select(boxes.region(F.col("lat"), F.col("lon"))).first()[0] == region


@pytest.mark.parametrize("temp,label", [
    (31.9, "Extreme Cold"), (32.0, "Cold"), (50.0, "Moderate"), (75.0, "Moderate"),
    (75.1, "Hot"), (90.0, "Hot"), (90.1, "Extreme Heat"), (None, "Moderate"),
])
def test_peak_day_band(spark, temp, label):
    df = spark.createDataFrame([(temp,)], "t double")
    expr = band(F.col("t"), config.PEAK_DAY_BANDS, config.PEAK_DAY_DEFAULT)
    assert df.select(expr).first()[0] == label


@pytest.mark.parametrize("mm,label", [
    (0.0, "No Rain"), (4.99, "Light Rain"), (5.0, "Moderate Rain"), (20.0, "Heavy Rain"),
    (None, "Heavy Rain"),
])
def test_rain_band(spark, mm, label):
    df = spark.createDataFrame([(mm,)], "p double")
    expr = band(F.col("p"), config.RAIN_BANDS, config.RAIN_DEFAULT)
    assert df.select(expr).first()[0] == label

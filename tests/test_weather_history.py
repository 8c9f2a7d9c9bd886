"""Late and corrected weather reports, merged into the stored history."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridweather.plans.flows import Flow
from gridweather.plans.weather_history import WeatherHistory, weather_delivery_merge
from gridweather.sources.inputs import OBSERVATION_DELIVERIES_SCHEMA
from tests.builders import obs, obs_df

DAY = dt.date(2023, 1, 2)
NEXT = dt.date(2023, 1, 3)


def arrived(day, delivery_id, **report):
    return (delivery_id, dt.datetime(2025, 12, day, tzinfo=dt.timezone.utc), *obs(**report))


@pytest.fixture
def history(spark, sf_small):
    return WeatherHistory(Flow(spark, sf_small), "history_test")


def state(history):
    gold = history.regional_daily().drop("_created_at")
    return sorted(map(repr, history.read().collect())), sorted(map(repr, gold.collect()))


def test_the_latest_report_of_a_station_day_replaces_all_others(spark, history):
    history.start(obs_df(spark, [obs("A", tmax=100), obs("A", tmax=120), obs("B"), obs("C", NEXT), obs("B")]))
    deliveries = spark.createDataFrame([
        arrived(2, 1, station="A", tmax=300), arrived(3, 2, station="A", tmax=200), arrived(3, 3, station="A", tmax=210),
        arrived(1, 9, station="C", date=NEXT, tmax=9999),       # an implausible correction still replaces
        arrived(1, 8, station="D", date=dt.date(2021, 5, 1)),   # a day the history lacks
    ], OBSERVATION_DELIVERIES_SCHEMA)
    changes = {(r.date, r.energy_region): r for r in history.merge(deliveries).collect()}
    rows = sorted((r.station, r.temp_max, r.delivery_id) for r in history.read().collect() if r.station != "B")
    assert rows == [("A", 210, 3), ("C", 9999, 9), ("D", 100, 8)]
    assert history.read().where("station = 'B'").count() == 2
    assert {key: r.status for key, r in changes.items()} == {
        (DAY, "PJM"): "changed", (NEXT, "PJM"): "gone", (dt.date(2021, 5, 1), "PJM"): "new"}
    changed = changes[DAY, "PJM"]
    # A: midpoints 7.5 and 8.5, then 13.0; B: 7.5 twice
    assert (changed.old_station_count, changed.new_station_count) == (2, 2)
    assert (changed.old_avg_temp_c, changed.new_avg_temp_c) == (7.8, 9.3)
    merged = state(history)
    assert history.merge(deliveries).count() == 0
    assert state(history) == merged


def test_batches_in_any_order_give_the_same_history(spark, sf_small, history):
    flow = Flow(spark, sf_small)
    deliveries = flow.observation_deliveries()
    changes = weather_delivery_merge(spark, sf_small)
    assert {row.status for row in changes.select("status").distinct().collect()} >= {"changed", "new"}
    whole = WeatherHistory(flow)
    history.start(flow.observations())
    late = F.dayofmonth("arrived_at") % 2 == 0
    for batch in (late, ~late, late):
        history.merge(deliveries.where(batch))
    assert state(history) == state(whole)

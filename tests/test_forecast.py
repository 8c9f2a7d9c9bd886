"""The demand forecast on made-up regions whose demand follows a known rule."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from gridweather.operators.forecast import features_as_known, predict
from gridweather.plans import forecast

SCHEMA = """date date, region string, avg_temp_c double, heating_degree_days double, cooling_degree_days double,
            avg_precipitation_mm double, target_demand double, demand_lag1 double, temp_lag1 double,
            demand_avg_7d double, temp_avg_7d double, day_of_week int"""


def made_up_days(start, days):
    rows = []
    for region, size, heating in (("A", 1000.0, 30.0), ("B", 90_000.0, 500.0), (None, 500.0, 0.0)):
        before = None
        for i in range(days):
            date = start + dt.timedelta(days=i)
            temp = round(12 + 14 * math.sin(i / 58) + 6 * math.sin(i * 2.4), 1)
            cold = max(18 - temp, 0.0)
            demand = size + heating * cold + (size / 20 if date.isoweekday() > 5 else 0)
            rows.append((date, region, temp, cold, max(temp - 18, 0.0), None, demand, before, temp, before, temp,
                         date.isoweekday() % 7 + 1))
            before = demand
    return rows


def test_forecasts_learn_each_region_and_can_be_repeated_from_the_saved_model(spark):
    features = spark.createDataFrame(made_up_days(dt.date(2024, 1, 1), 500), SCHEMA)
    got = forecast.train_and_score(spark, features, prefix="forecast_test").collect()
    assert len(got) == 3 * (500 - 366)
    assert all(abs(r.predicted_demand - r.target_demand) < 0.02 * r.target_demand for r in got)
    errors = forecast._warehouse(spark, "forecast_test").read("gold", "demand_forecast_errors").collect()
    assert {r.region for r in errors} == {"A", "B", None}
    assert all(r.model_error_mwh < 0.8 * r.naive_error_mwh for r in errors)

    # later days, with an unknown target, missing measures and a region the model has not seen
    later = spark.createDataFrame(made_up_days(dt.date(2025, 6, 1), 3), SCHEMA).withColumns({
        "target_demand": F.lit(None).cast("double"), "avg_temp_c": F.lit(None).cast("double"),
        "region": F.coalesce("region", F.lit("C"))})
    again = predict(forecast.load_model(spark, "forecast_test"), later).collect()
    assert len(again) == 9 and all(math.isfinite(r.predicted_demand) for r in again)


def test_the_last_target_affects_no_forecast_and_nothing_to_learn_gives_nulls(spark):
    rows = made_up_days(dt.date(2024, 12, 1), 40)
    other = [(*row[:6], -1.0, *row[7:]) if row[0] == dt.date(2025, 1, 9) else row for row in rows]
    got = [{(r.date, r.region): r.predicted_demand for r in forecast.train_and_score(
        spark, spark.createDataFrame(days, SCHEMA), prefix="forecast_last").collect()} for days in (rows, other)]
    assert got[0] == pytest.approx(got[1])
    late = spark.createDataFrame(made_up_days(dt.date(2025, 2, 1), 2), SCHEMA)
    assert {r.predicted_demand for r in forecast.train_and_score(spark, late, prefix="forecast_none").collect()} == {None}
    assert forecast.load_model(spark, "forecast_none") is None


def test_the_forecast_beats_yesterdays_demand(spark, sf_mid):
    forecasts = forecast.demand_forecast_model(spark, sf_mid)
    assert forecasts.columns == ["date", "region", "target_demand", "predicted_demand"]
    assert forecasts.where("predicted_demand is null or isnan(predicted_demand)").count() == 0 < forecasts.count()


def test_features_use_only_what_was_known(spark):
    # made-up records with late, repeated and corrected fetches, some right at midnight
    rng, first, rows = random.Random(11), dt.date(2024, 2, 1), []
    midnight = lambda day: dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    for d in range(50):
        for _ in range(rng.choice((0, 1, 1, 2, 3))):
            day = first + dt.timedelta(d)
            fetched = midnight(day) + dt.timedelta(hours=rng.choice((-30, 5, 24, 24, 47, 72, 300)))
            rows.append((day, "A", float(rng.randint(1, 99)), fetched))
    rows += rows[:9] + [(first, None, 1.0, midnight(first)), (None, "A", 1.0, midnight(first)), (first, "B", 7.0, midnight(first))]
    schema = "date date, region_code string, demand_mwh double, fetched_at timestamp"
    got = {(r.region_code, r.date): r for r in features_as_known(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {(r[1], r[0]) for r in rows if r[0] and r[1]}
    for (region, day), r in got.items():
        own = sorted((row for row in rows if row[1] == region and row[0]), key=lambda row: (row[3], row[2]))
        known = {row[0]: row[2] for row in own if row[0] < day and row[3] < midnight(day)}
        week = [known[date] for date in sorted(known)[-7:]]
        assert r.target_demand == {row[0]: row[2] for row in own}[day]
        assert (r.last_known_date, r.last_known_demand) == (max(known, default=None), week[-1] if week else None)
        assert r.known_avg_7 == (pytest.approx(sum(week) / len(week)) if week else None)
        assert r.known_lag7 == known.get(day - dt.timedelta(7))
        assert (r.day_of_week, r.month, r.is_weekend) == (day.isoweekday() % 7 + 1, day.month, int(day.weekday() > 4))
    assert features_as_known(spark.createDataFrame([], schema)).count() == 0

import contextlib
import datetime as dt
import inspect
import io
import random

import pytest
from pyspark.sql import functions as F

from gridweather import config
from gridweather.functions.regions import RegionBoxes
from gridweather.operators import regional, weather
from gridweather.plans import jobs
from tests.builders import boxes_df, obs, obs_df
from tests.compare import diff_rows

RUN = config.snapshot_run_ts()


def test_kept_plus_rejected_equals_bronze(spark, sf_mid):
    bronze = jobs.weather_bronze_load(spark, sf_mid)
    kept = jobs.weather_silver_clean(spark, sf_mid).count()
    assert kept + jobs.weather_rejects(spark, sf_mid).count() == bronze.count()
    d_bronze = jobs.demand_bronze_load(spark, sf_mid).count()
    assert jobs.demand_silver_clean(spark, sf_mid).count() + \
        jobs.demand_rejects(spark, sf_mid).count() == d_bronze
    for report in (jobs.weather_rule_report, jobs.demand_rule_report):
        n = bronze.count() if report is jobs.weather_rule_report else d_bronze
        assert all(r["passed"] + r["failed"] == n for r in report(spark, sf_mid).collect())


def test_degree_day_identity(spark, sf_mid):
    df = jobs.station_degree_days(spark, sf_mid)
    bad = df.filter(
        (F.abs(F.col("hdd") - F.col("cdd") - (F.lit(18.0) - F.col("temp_avg_c"))) > 1e-9)
        | ((F.col("hdd") > 0) & (F.col("cdd") > 0))
    )
    assert bad.count() == 0


def test_monthly_days_reported_sum_to_silver(spark, sf_mid):
    monthly = jobs.monthly_weather_summary(spark, sf_mid).agg(F.sum("days_reported")).first()[0]
    assert monthly == jobs.weather_silver_clean(spark, sf_mid).count()


def test_coverage_gaps_and_joined_days_cover_all_region_days(spark, sf_mid):
    reg = jobs.regional_daily_weather(spark, sf_mid)
    gaps = jobs.regional_coverage_gaps(spark, sf_mid).count()
    assert gaps + reg.filter(F.col("station_count") >= 5).count() == reg.count()


def _hot_station_rows():
    # made-up data: one station holds a third of all rows and repeats days
    rng = random.Random(3)
    rows = []
    for i in range(600):
        day = dt.date(2023, 1, 1) + dt.timedelta(days=rng.randrange(40))
        station = "HOT" if i % 3 == 0 else f"S{rng.randrange(12)}"
        tmax = rng.randrange(-100, 300)
        rows.append(obs(station=station, date=day, tmax=tmax, tmin=tmax - rng.randrange(0, 150),
                        prcp=rng.choice([None, 0, rng.randrange(200)]),
                        lat=39.0 + rng.randrange(5) / 10, lon=-78.0))
    return rows


def test_results_survive_repartitioning_with_a_hot_station(spark):
    boxes = RegionBoxes.from_df(boxes_df(spark))
    raw = obs_df(spark, _hot_station_rows())

    def run(df):
        silver = weather.silver_observations(weather.bronze_observations(df, RUN), RUN)
        return (regional.regional_daily_weather(silver, boxes, RUN).collect(),
                weather.monthly_weather(silver, RUN).collect(),
                weather.station_quality_profile(weather.bronze_observations(df, RUN)).collect())

    base = run(raw.coalesce(1))
    for shuffled in (raw.repartition(7), raw.repartition(5, "station"), raw.orderBy(F.rand(1))):
        for a, b in zip(run(shuffled), base):
            assert not diff_rows(a, b)


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


BATCH_JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and "stream" not in name and "refresh" not in name
)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cartesian_or_nested_loop_joins(spark, sf_small, name):
    text = _plan(getattr(jobs, name)(spark, sf_small))
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text
    assert "EvalPython" not in text

import datetime as dt

import pytest

from gridweather import config
from gridweather.functions.regions import RegionBoxes
from gridweather.operators import demand, regional, weather
from tests.builders import boxes_df, obs, obs_df, rec, records_df
from tests.compare import groups_before_shuffle, shuffled_rows

RUN = config.snapshot_run_ts()
AS_OF = config.SNAPSHOT_AS_OF


def silver_of(spark, rows):
    return weather.silver_observations(weather.bronze_observations(obs_df(spark, rows), RUN), RUN)


@pytest.mark.parametrize("tmax,tmin,kept,failed", [
    (600, 500, True, []), (-800, -900, True, []), (100, 100, True, []),
    (601, 100, False, ["valid_temp_max_range"]),
    (-801, -850, False, ["valid_temp_max_range"]),
    (550, 501, False, ["valid_temp_min_range"]),
    (100, -901, False, ["valid_temp_min_range"]),
    (100, 101, False, ["temp_max_gte_min"]),
    (700, 650, False, ["valid_temp_max_range", "valid_temp_min_range"]),
    (None, None, True, []),
    (9999, -9999, False, ["valid_temp_max_range", "valid_temp_min_range"]),
])
def test_weather_drop_rules(spark, tmax, tmin, kept, failed):
    rows = [obs(tmax=tmax, tmin=tmin)]
    assert (silver_of(spark, rows).count() == 1) == kept
    bronze = weather.bronze_observations(obs_df(spark, rows), RUN)
    rejects = weather.weather_rejects(bronze).collect()
    assert [list(r["failed_rules"]) for r in rejects] == ([] if kept else [failed])


def test_null_temperatures_kept_with_score_zero(spark):
    s = silver_of(spark, [obs(tmax=None, tmin=None, prcp=None)]).first()
    assert s["data_quality_score"] == 0


def test_date_rule_only_warns(spark):
    rows = [obs(date=dt.date(2019, 12, 31)), obs(date=AS_OF + dt.timedelta(days=1))]
    bronze = weather.bronze_observations(obs_df(spark, rows), RUN)
    assert weather.silver_observations(bronze, RUN).count() == 2
    combined = {r["rule"]: r["failed"] for r in weather.weather_rule_report(bronze).collect()}
    only = {r["rule"]: r["failed"]
            for r in weather.weather_rule_report(bronze, config.WEATHER_ONLY).collect()}
    assert combined["valid_date"] == 2 and only["valid_date"] == 1


def test_recent_dashboard_units_and_range(spark):
    rows = [
        obs(date=AS_OF, tmax=255, tmin=110, prcp=127),
        obs(date=AS_OF - dt.timedelta(days=30)),
        obs(date=AS_OF - dt.timedelta(days=31)),
        obs(date=AS_OF + dt.timedelta(days=1)),
    ]
    out = weather.recent_weather(silver_of(spark, rows), AS_OF, RUN).orderBy("date").collect()
    assert len(out) == 2
    r = out[1]
    assert (r["temp_avg_c"], r["temp_max_f"], r["temp_min_f"], r["temp_avg_f"],
            r["precipitation_inches"]) == (18.3, 77.9, 51.8, 64.9, 0.5)


def _regional(spark, rows):
    boxes = RegionBoxes.from_df(boxes_df(spark))
    return regional.regional_daily_weather(silver_of(spark, rows), boxes, RUN)


def test_regional_means_and_degree_days(spark):
    day = dt.date(2023, 1, 2)
    mids = [10, 14, 18, 22, 26]
    rows = [obs(station=f"S{i}", date=day, tmax=m * 10 + 20, tmin=m * 10 - 20)
            for i, m in enumerate(mids)]
    r = _regional(spark, rows).first()
    assert (r["station_count"], r["avg_temp_c"], r["heating_degree_days"],
            r["cooling_degree_days"]) == (5, 18.0, 2.4, 2.4)
    d = records_df(spark, [rec(period="2023-01-02", value="480000")])
    sd = demand.silver_demand(demand.bronze_demand(d, RUN), RUN)
    w = regional.weather_demand(_regional(spark, rows), sd, RUN).first()
    assert (w["avg_temp_f"], w["demand_per_hdd"], w["demand_per_cdd"]) == (64.4, 200000.0, 200000.0)


def test_coverage_gate_counts_distinct_stations(spark):
    day = dt.date(2023, 1, 2)
    rows = [obs(station=f"S{i % 4}", date=day) for i in range(5)]
    reg = _regional(spark, rows)
    assert reg.first()["station_count"] == 4
    d = records_df(spark, [rec(period="2023-01-02")])
    sd = demand.silver_demand(demand.bronze_demand(d, RUN), RUN)
    assert regional.weather_demand(reg, sd, RUN).count() == 0


def test_duplicate_demand_rows_multiply_the_join(spark):
    day = dt.date(2023, 1, 2)
    rows = [obs(station=f"S{i}", date=day) for i in range(5)]
    d = records_df(spark, [rec(period="2023-01-02"), rec(period="20230102")])
    sd = demand.silver_demand(demand.bronze_demand(d, RUN), RUN)
    assert regional.weather_demand(_regional(spark, rows), sd, RUN).count() == 2


def test_small_mean_hdd_rounds_to_zero_and_ratio_is_null(spark):
    day = dt.date(2023, 1, 2)
    # one midpoint of 17.6 and nine of 19.0: mean HDD 0.04 rounds to 0.0
    rows = [obs(station=f"S{i}", date=day, tmax=188 if i == 0 else 190, tmin=164 if i == 0 else 190)
            for i in range(10)]
    reg = _regional(spark, rows)
    r = reg.first()
    assert r["heating_degree_days"] == 0.0
    d = records_df(spark, [rec(period="2023-01-02")])
    sd = demand.silver_demand(demand.bronze_demand(d, RUN), RUN)
    assert regional.weather_demand(reg, sd, RUN).first()["demand_per_hdd"] is None


def test_overlapping_boxes_do_not_double_count(spark):
    day = dt.date(2023, 1, 2)
    rows = [obs(station=f"S{i}", date=day, lat=41.5, lon=-74.0) for i in range(3)]
    out = _regional(spark, rows).collect()
    assert [(r["energy_region"], r["station_count"]) for r in out] == [("PJM", 3)]


@pytest.mark.parametrize("value,kept,reason", [
    ("0.5", True, None), ("999999", True, None), ("0", False, "not_positive"),
    ("-1", False, "not_positive"), ("1000000", False, "at_or_over_cap"),
    (None, False, "missing"), ("", False, "missing"), ("n/a", False, "missing"),
])
def test_demand_rule(spark, value, kept, reason):
    bronze = demand.bronze_demand(records_df(spark, [rec(value=value)]), RUN)
    assert (demand.silver_demand(bronze, RUN).count() == 1) == kept
    rejects = [r["reason"] for r in demand.demand_rejects(bronze).collect()]
    assert rejects == ([] if kept else [reason])


def test_unreadable_period_keeps_the_row(spark):
    bronze = demand.bronze_demand(records_df(spark, [rec(period="20240230")]), RUN)
    s = demand.silver_demand(bronze, RUN).collect()
    assert len(s) == 1 and s[0]["date"] is None
    report = {r["rule"]: r["failed"] for r in demand.demand_rule_report(bronze).collect()}
    assert report == {"valid_demand": 0, "valid_date": 1}


def test_only_demand_type_is_loaded(spark):
    rows = [rec(type_="D"), rec(type_="DF"), rec(type_="NG"), rec(type_=None), rec(type_="d")]
    assert demand.bronze_demand(records_df(spark, rows), RUN).count() == 1


def test_a_higher_cap_keeps_real_peaks(spark):
    bronze = demand.bronze_demand(records_df(spark, [rec(value="1200000"), rec(value="3000000")]), RUN)
    assert demand.silver_demand(bronze, RUN).count() == 0
    assert [r.demand_mwh for r in demand.silver_demand(bronze, RUN, cap_mwh=2_000_000).collect()] == [1200000.0]


def test_duplicate_check_holds_no_groups_before_the_shuffle(spark):
    assert not groups_before_shuffle(weather.duplicate_station_days(obs_df(spark, [obs(), obs()])))


def test_regional_days_hold_no_groups_before_the_shuffle(spark):
    rows = regional.regional_rows(silver_of(spark, [obs()]), RegionBoxes.from_df(boxes_df(spark)))
    assert not groups_before_shuffle(regional.combine_partials(regional.station_day_partials(rows), RUN))


def test_regional_days_group_station_months_not_station_days(spark):
    boxes = RegionBoxes.from_df(boxes_df(spark))
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(59)]
    reports = [obs(station=f"S{s}", date=d) for s in range(20) for d in days if (d.day + s) % 10]
    reports += reports[:7] + [obs(station=f"S{s}", date=None) for s in (1, 1, 2)]
    partials = regional.station_day_partials(regional.regional_rows(silver_of(spark, reports), boxes, since=None))
    assert partials.count() == 59 + 1 + 20 * 2 + 2  # days, no date; stations of two months and of no date
    counts = {r["date"]: r["station_count"] for r in regional.combine_partials(partials, RUN).collect()}
    assert counts == {None: 2} | {d: 18 for d in days}


def test_station_profile_shuffles_months_not_days(spark):
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(300)]
    raw = obs_df(spark, [obs(date=d) for d in days + days[:3]]).coalesce(1)
    profile = weather.station_quality_profile(weather.bronze_observations(raw, RUN))
    row = profile.first()
    assert (row.raw_rows, row.repeated_rows, row.avg_quality_score) == (303, 3, 3.0)
    assert shuffled_rows(profile) <= 12

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import types as T

from gridweather.operators import analyses, models

WED = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("region", T.StringType()),
    T.StructField("avg_temp_c", T.DoubleType()), T.StructField("avg_temp_f", T.DoubleType()),
    T.StructField("heating_degree_days", T.DoubleType()),
    T.StructField("cooling_degree_days", T.DoubleType()),
    T.StructField("avg_precipitation_mm", T.DoubleType()),
    T.StructField("demand_mwh", T.DoubleType()),
    T.StructField("demand_per_hdd", T.DoubleType()), T.StructField("demand_per_cdd", T.DoubleType()),
])

START = dt.date(2023, 3, 1)


def wed(spark, rows):
    """rows: (day offset, region, temp_c, demand, hdd, cdd, rain)."""
    out = []
    for off, region, t, d, h, c, p in rows:
        t, d, h, c, p = (float(v) for v in (t, d, h, c, p))
        out.append((START + dt.timedelta(days=off), region, t, round(t * 1.8 + 32, 1), h, c, p,
                    d, float(round(d / h)) if h else None, float(round(d / c)) if c else None))
    return spark.createDataFrame(out, WED)


def test_sensitivity_filters_steps_after_the_lag(spark):
    temps = [10, 12, 12.5, 25, 20]
    dem = [100, 120, 130, 200, 300]
    df = wed(spark, [(i, "R", t, d, 1.0, 0.0, 0.0) for i, (t, d) in enumerate(zip(temps, dem))])
    r = analyses.weather_sensitivity(df).first()
    assert (r["avg_demand_change_per_degree_c"], r["days_analyzed"]) == (-5.0, 2)


def test_extreme_baseline_weights_bands_equally(spark):
    rows = [(i, "R", 10.0, 100.0, 8.0, 0.0, 0.0) for i in range(3)]
    rows.append((3, "R", 40.0, 200.0, 0.0, 22.0, 0.0))  # 104 F: extreme heat
    out = {r["weather_category"]: r["demand_vs_regional_avg"]
           for r in analyses.extreme_weather_impact(wed(spark, rows)).collect()}
    assert out == {"Normal": -50.0, "Extreme Heat": 50.0}


def test_trailing_mean_counts_rows_not_days(spark):
    offsets = [0, 1, 2, 3, 10, 11, 12, 13, 14]  # a gap after the fourth row
    rows = [(o, "R", 5.0, float(i + 1), 13.0, 0.0, 0.0) for i, o in enumerate(offsets)]
    out = analyses.forecast_features(wed(spark, rows)).collect()
    assert [r["demand_avg_7d"] for r in out] == [None, 1, 1.5, 2, 2.5, 3, 3.5, 4, 5]
    assert out[0]["demand_lag1"] is None and out[1]["demand_lag1"] == 1.0


def test_constant_side_gives_null_correlation(spark):
    rows = [(i, "R", float(i), 100.0 + i * 3, 18.0 - i, 0.0, 0.0) for i in range(6)]
    r = analyses.demand_correlation(wed(spark, rows)).first()
    assert r["cdd_demand_correlation"] is None
    assert r["temp_demand_correlation"] == pytest.approx(1.0)
    assert r["hdd_demand_correlation"] == pytest.approx(-1.0)


def test_single_row_gives_null_correlation(spark):
    r = analyses.correlation_ranking(wed(spark, [(0, "R", 5.0, 10.0, 13.0, 0.0, 0.0)])).first()
    assert r["correlation"] is None


def test_heating_share_without_degree_days_is_null(spark):
    df = wed(spark, [(i, "R", 18.0, 100.0, 0.0, 0.0, 0.0) for i in range(3)])
    r = analyses.heating_cooling_split(df).first()
    assert r["pct_heating"] is None and r["pct_cooling"] is None


def test_top_k_is_global_with_ties_by_region_then_date(spark):
    rows = [(0, "B", 5.0, 900.0, 13.0, 0.0, 0.0), (1, "A", 5.0, 900.0, 13.0, 0.0, 0.0),
            (0, "A", 5.0, 900.0, 13.0, 0.0, 0.0), (2, "C", 5.0, 100.0, 13.0, 0.0, 0.0)]
    out = analyses.peak_demand_days(wed(spark, rows), k=3).collect()
    assert [(r["region"], r["date"]) for r in out] == [
        ("A", START), ("A", START + dt.timedelta(days=1)), ("B", START)]


def test_peak_days_per_region_ranks_within_region(spark):
    rows = [(i, r, 5.0, float(100 * i + (7 if r == "A" else 0)), 13.0, 0.0, 0.0)
            for i in range(8) for r in ("A", "B")]
    out = analyses.peak_days_per_region(wed(spark, rows)).collect()
    assert sorted((r["region"], r["rank"]) for r in out) == [
        (g, k) for g in ("A", "B") for k in range(1, 6)]


def test_regression_matches_least_squares(spark):
    rng = np.random.default_rng(7)
    hdd = rng.uniform(0, 20, 60).round(1)
    cdd = rng.uniform(0, 10, 60).round(1)
    dem = (50000 + 1200 * hdd + 3400 * cdd + rng.normal(0, 500, 60)).round(2)
    rows = [(i, "R", 10.0, float(d), float(h), float(c), 0.0)
            for i, (h, c, d) in enumerate(zip(hdd, cdd, dem))]
    r = models.degree_day_regression(wed(spark, rows)).first()
    x = np.column_stack([np.ones(60), hdd, cdd])
    beta, *_ = np.linalg.lstsq(x, dem, rcond=None)
    resid = dem - x @ beta
    r2 = 1 - resid @ resid / ((dem - dem.mean()) @ (dem - dem.mean()))
    assert (r["intercept"], r["hdd_coef"], r["cdd_coef"]) == pytest.approx(tuple(beta), rel=1e-6)
    assert r["r2"] == pytest.approx(r2, rel=1e-9) and r["rows"] == 60


def test_regression_without_unique_fit_is_null(spark):
    rows = [(i, "R", 10.0, 100.0 + i, float(i), 0.0, 0.0) for i in range(10)]
    r = models.degree_day_regression(wed(spark, rows)).first()
    assert r["intercept"] is None and r["r2"] is None and r["rows"] == 10


def test_monthly_demand_per_degree_day(spark):
    rows = [(0, "R", 10.0, 300.0, 2.0, 1.0, 0.0), (1, "R", 10.0, 300.0, 0.0, 0.0, 0.0)]
    r = analyses.monthly_demand_vs_degree_days(wed(spark, rows)).first()
    assert (r["days"], r["total_demand_mwh"], r["demand_per_degree_day"]) == (2, 600.0, 200.0)

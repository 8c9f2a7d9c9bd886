"""Plan shape: filters reach the scan, no Python in the hot path, keyed windows."""

import contextlib
import io

import pytest

from gridweather.plans import jobs

JOBS = ["demand_temperature_correlation", "forecast_features", "regional_daily_weather",
        "monthly_weather_summary", "recent_weather_dashboard", "station_quality_profile",
        "demand_pages_unpack", "degree_day_base_search"]


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, sf_small, name):
    text = plan_text(getattr(jobs, name)(spark, sf_small))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_date_filters_reach_the_scans(spark, sf_small):
    df = jobs.demand_temperature_correlation(spark, sf_small)
    text = plan_text(df)
    assert "GreaterThanOrEqual(date,2023-01-01)" in text
    assert "GreaterThanOrEqual(latitude," in text  # region envelope pre-filter


def test_recent_dashboard_prunes_to_31_days(spark, sf_small):
    text = plan_text(jobs.recent_weather_dashboard(spark, sf_small))
    assert "GreaterThanOrEqual(date,2025-10-01)" in text and "LessThanOrEqual(date,2025-10-31)" in text


def test_scans_read_only_needed_columns(spark, sf_small):
    text = plan_text(jobs.regional_daily_weather(spark, sf_small))
    assert "name:string" not in text and "temp_max_attrs" not in text


def _window_arguments(text):
    lines = text.splitlines()
    out = []
    for i, line in enumerate(lines):
        if line.strip().endswith(") Window") or line.strip().endswith(") WindowGroupLimit"):
            for follow in lines[i + 1:i + 6]:
                if follow.startswith("Arguments:"):
                    out.append(follow)
                    break
    return out


@pytest.mark.parametrize("name,key", [
    ("forecast_features", "region"), ("weather_sensitivity", "region"),
    ("peak_days_per_region", "region"), ("demand_date_gaps", "region_code"),
    ("demand_pages_unpack", "request_region"),
])
def test_windows_are_partitioned(spark, sf_small, name, key):
    args = _window_arguments(plan_text(getattr(jobs, name)(spark, sf_small)))
    assert args, "expected a window in the plan"
    for line in args:
        assert f"windowspecdefinition({key}" in line or f"[{key}#" in line, line


def test_per_region_top_k_uses_a_group_limit(spark, sf_small):
    text = plan_text(jobs.peak_days_per_region(spark, sf_small))
    assert "WindowGroupLimit" in text

import datetime as dt
import tempfile

import pytest

from gridweather.plans import refresh
from tests.builders import obs, obs_df


def _tables(spark, prefix):
    out = {}
    for layer in ("bronze", "silver", "gold"):
        for t in spark.sql(f"SHOW TABLES IN {prefix}_{layer}").collect():
            df = spark.table(f"{prefix}_{layer}.{t['tableName']}")
            out[(layer, t["tableName"])] = sorted(map(tuple, df.collect()), key=repr)
    return out


def test_combined_refresh_twice_gives_identical_tables(spark, sf_small):
    first = refresh.combined_refresh(spark, sf_small, prefix="t_rerun").collect()
    before = _tables(spark, "t_rerun")
    second = refresh.combined_refresh(spark, sf_small, prefix="t_rerun").collect()
    assert first == second
    assert _tables(spark, "t_rerun") == before
    names = {r["table_name"]: r["layer"] for r in first}
    assert names == {
        "weather_bronze_load": "bronze", "demand_bronze_load": "bronze",
        "weather_silver_clean": "silver", "demand_silver_clean": "silver",
        "monthly_weather_summary": "gold", "recent_weather_dashboard": "gold",
        "monthly_energy_demand": "gold", "regional_daily_weather": "gold",
        "weather_energy_daily": "gold",
    }
    tables = {t for (_, t) in before}
    assert {"observations_rule_report", "demand_rule_report", "observations_rejects"} <= tables


def test_weather_only_refresh_builds_four_tables(spark, sf_small):
    out = refresh.weather_only_refresh(spark, sf_small, prefix="t_wonly").collect()
    assert [r["table_name"] for r in out] == [
        "weather_bronze_load", "weather_silver_clean", "monthly_weather_summary",
        "recent_weather_dashboard"]


@pytest.mark.parametrize("build", [refresh.weather_only_refresh, refresh.combined_refresh])
def test_silver_keeps_the_order_of_its_deliveries(spark, sf_small, build):
    # sorting would hold all rows of a write task in memory
    base = tempfile.mkdtemp(prefix="unsorted-")
    days = [dt.date(2023, 1, d) for d in (9, 3, 7, 1)]
    obs_df(spark, [obs(date=d) for d in days]).coalesce(1).write.parquet(f"{base}/observations.parquet")
    for name in ("demand_records", "region_boxes"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    prefix = f"t_order_{build.__name__}"
    build(spark, base, prefix=prefix)
    assert [r.date for r in spark.table(f"{prefix}_silver.observations").collect()] == days


def test_observed_rule_reports_equal_the_scanned_reports(spark, sf_small):
    from gridweather.plans import jobs
    refresh.combined_refresh(spark, sf_small, prefix="t_observed")
    stored = spark.table("t_observed_silver.observations_rule_report").collect()
    assert sorted(stored) == sorted(jobs.weather_rule_report(spark, sf_small).collect())
    stored = spark.table("t_observed_silver.demand_rule_report").collect()
    assert sorted(stored) == sorted(jobs.demand_rule_report(spark, sf_small).collect())
    refresh.weather_only_refresh(spark, sf_small, prefix="t_observed_w")
    stored = spark.table("t_observed_w_silver.observations_rule_report").collect()
    assert sorted(stored) == sorted(jobs.weather_only_rule_report(spark, sf_small).collect())


def test_bronze_demand_from_pages_with_completeness(spark, sf_small):
    from gridweather.plans import jobs
    from tests.compare import diff_rows
    out = {r["table_name"]: r["row_count"]
           for r in refresh.demand_pages_refresh(spark, sf_small, prefix="t_pages").collect()}
    assert out["demand_pages_bronze_load"] == jobs.demand_pages_bronze_load(spark, sf_small).count()
    stored = spark.table("t_pages_bronze.demand_page_completeness").collect()
    assert not diff_rows(stored, jobs.demand_page_completeness(spark, sf_small).collect())

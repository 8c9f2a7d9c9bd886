"""Region bounds that change over time, on small made-up tables."""

import datetime as dt

from gridweather import config
from gridweather.functions.regions import DatedRegionBoxes, RegionBoxes
from gridweather.operators import regional, weather
from gridweather.sources.inputs import REGION_BOX_HISTORY_SCHEMA
from tests.builders import boxes_df, obs, obs_df

OLD, NEW = dt.date(2021, 5, 1), dt.date(2023, 5, 1)
BEGIN = dt.date(2000, 1, 1)


def history(spark):
    """PJM reaches further south from 2023 on; the first of two boxes of that day is void."""
    return DatedRegionBoxes.from_df(spark.createDataFrame([
        (1, 1, "PJM", 40.0, 42.0, -83.0, -74.0, BEGIN),
        (2, 1, "PJM", 10.0, 11.0, -83.0, -74.0, dt.date(2023, 1, 1)),
        (3, 1, "PJM", 37.0, 42.0, -83.0, -74.0, dt.date(2023, 1, 1)),
        (4, 10, "TVA", 33.0, 37.0, -91.0, -81.0, BEGIN)], REGION_BOX_HISTORY_SCHEMA))


def test_changes_by_new_bounds_and_by_a_move(spark):
    raw = obs_df(spark, [
        obs("bounds", OLD), obs("bounds", OLD), obs("bounds", NEW), obs("bounds", NEW, lat=None),
        obs("moved", OLD, lat=41.0), obs("moved", NEW, lat=34.0, lon=-85.0),
        obs("stays", OLD, lat=41.0), obs("stays", NEW, lat=41.0)])
    got = regional.station_region_changes(raw, history(spark)).orderBy("station", "first_date")
    assert [tuple(r) for r in got.collect()] == [
        ("bounds", "OTHER", OLD, OLD, 1), ("bounds", "PJM", NEW, NEW, 1),
        ("moved", "PJM", OLD, OLD, 1), ("moved", "TVA", NEW, NEW, 1)]
    assert regional.station_region_changes(raw.limit(0), history(spark)).count() == 0


def test_replay_differs_only_where_bounds_did(spark):
    run_ts = config.snapshot_run_ts()
    raw = obs_df(spark, [obs("S1", OLD), obs("S1", NEW)])
    silver = weather.silver_observations(
        weather.bronze_observations(raw, run_ts), run_ts, config.COMBINED, config.SNAPSHOT_AS_OF)
    got = regional.region_bounds_replay(
        silver, RegionBoxes.from_df(boxes_df(spark)), history(spark), run_ts).orderBy("date").collect()
    assert [(r["date"], r["current_station_count"], r["dated_station_count"]) for r in got] == [
        (OLD, 1, None), (NEW, 1, 1)]
    assert got[1]["current_hdd"] == got[1]["dated_hdd"] and got[0]["dated_hdd"] is None


def test_without_any_box_every_station_is_elsewhere(spark):
    none = DatedRegionBoxes.from_df(spark.createDataFrame([], REGION_BOX_HISTORY_SCHEMA))
    raw = obs_df(spark, [obs("S1", OLD), obs("S1", NEW, lat=34.0, lon=-85.0)])
    assert regional.station_region_changes(raw, none).count() == 0
    run_ts = config.snapshot_run_ts()
    silver = weather.silver_observations(
        weather.bronze_observations(raw, run_ts), run_ts, config.COMBINED, config.SNAPSHOT_AS_OF)
    got = regional.region_bounds_replay(silver, RegionBoxes.from_df(boxes_df(spark)), none, run_ts).collect()
    assert len(got) == 2 and all(row.dated_station_count is None for row in got)

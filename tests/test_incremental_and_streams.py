import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from gridweather import config
from gridweather.sources.versions import read_latest
from gridweather.functions.regions import RegionBoxes
from gridweather.operators import regional, weather
from gridweather.plans import incremental
from gridweather.streaming import jobs as streams
from tests.builders import boxes_df, obs, obs_df
from tests.compare import diff_rows

RUN = config.snapshot_run_ts()


def sample_rows():
    rows = []
    for day in range(6):
        for s in range(7):
            d = dt.date(2023, 1, 1) + dt.timedelta(days=day * 20)
            rows.append(obs(station=f"S{s}", date=d, tmax=100 + s * 7 + day, tmin=20 + s - day,
                            prcp=None if s == 3 else s * 2, lat=39.0 + s / 10, lon=-78.0))
    rows.append(obs(station="S0", date=dt.date(2023, 1, 1), tmax=700, tmin=0))  # dropped
    rows.append(obs(station="S1", date=dt.date(2023, 1, 1), tmax=130, tmin=20))  # repeat day
    rows.append(rows[0])  # exact repeat
    return rows


def batch_regional(spark, rows):
    boxes = RegionBoxes.from_df(boxes_df(spark))
    silver = weather.silver_observations(weather.bronze_observations(obs_df(spark, rows), RUN), RUN)
    return regional.regional_daily_weather(silver, boxes, RUN)


def test_incremental_merge_equals_batch_for_any_split(spark):
    rows = sample_rows()
    boxes = RegionBoxes.from_df(boxes_df(spark))
    expected = batch_regional(spark, rows).drop("_created_at").collect()
    for cut in (1, 17, len(rows) - 1):
        root = tempfile.mkdtemp(prefix="inc-")
        got = incremental.regional_daily_incremental(
            spark, obs_df(spark, rows[:cut]), obs_df(spark, rows[cut:]), boxes, root)
        assert not diff_rows(got.drop("_created_at").collect(), expected)


def test_untouched_region_days_keep_their_timestamp(spark):
    rows = sample_rows()
    boxes = RegionBoxes.from_df(boxes_df(spark))
    root = tempfile.mkdtemp(prefix="inc-")
    first_run = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    incremental.regional_daily_incremental(spark, obs_df(spark, rows), obs_df(spark, rows[:0]),
                                           boxes, root, run_ts=first_run)
    late = [obs(station="S9", date=dt.date(2023, 1, 1), tmax=90, tmin=10)]
    clean = weather.silver_observations(
        weather.bronze_observations(obs_df(spark, late), RUN), RUN)
    incremental.append_silver(spark, os.path.join(root, "silver"), clean, 12345)
    incremental.merge_regional_daily(spark, os.path.join(root, "silver"),
                                     os.path.join(root, "regional_daily"), clean, boxes, RUN)
    gold = read_latest(spark, os.path.join(root, "regional_daily"), "_year")
    stamps = {r["date"]: r["_created_at"].replace(tzinfo=None) for r in gold.collect()}
    assert stamps[dt.date(2023, 1, 1)] == RUN.replace(tzinfo=None)
    assert stamps[dt.date(2023, 1, 21)] == first_run.replace(tzinfo=None)


def test_merging_a_batch_twice_counts_it_twice(spark):
    rows = sample_rows()
    boxes = RegionBoxes.from_df(boxes_df(spark))
    root = tempfile.mkdtemp(prefix="inc-")
    got = incremental.regional_daily_incremental(spark, obs_df(spark, rows), obs_df(spark, rows),
                                                 boxes, root)
    assert not diff_rows(got.drop("_created_at").collect(),
                         batch_regional(spark, rows + rows).drop("_created_at").collect())


def test_monthly_incremental_equals_batch(spark):
    rows = sample_rows()
    silver = weather.silver_observations(weather.bronze_observations(obs_df(spark, rows), RUN), RUN)
    expected = weather.monthly_weather(silver, RUN).drop("_created_at")
    root = tempfile.mkdtemp(prefix="inc-")
    got = incremental.monthly_weather_incremental(spark, obs_df(spark, rows[::2]),
                                                  obs_df(spark, rows[1::2]), root)
    got = got.select(*weather.MONTHLY_COLUMNS).drop("_created_at")
    assert not diff_rows(got.collect(), expected.collect())


def _land(spark, rows, folder, parts):
    os.makedirs(folder, exist_ok=True)
    n = len(rows)
    for i in range(parts):
        chunk = rows[i * n // parts:(i + 1) * n // parts]
        obs_df(spark, chunk).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{i}"))


def test_bronze_stream_restart_loses_and_repeats_nothing(spark):
    rows = sample_rows()
    run = tempfile.mkdtemp(prefix="stream-")
    src, out, cp = (os.path.join(run, x) for x in ("in", "out", "cp"))
    _land(spark, rows[:20], os.path.join(src, "a"), 2)
    q = streams.weather_bronze_stream(spark, os.path.join(src, "*", "*"), out, cp,
                                      max_files_per_trigger=1)
    q.awaitTermination()
    _land(spark, rows[20:], os.path.join(src, "b"), 3)
    q = streams.weather_bronze_stream(spark, os.path.join(src, "*", "*"), out, cp,
                                      max_files_per_trigger=1)
    q.awaitTermination()
    got = spark.read.parquet(out).drop("_ingested_at")
    assert not diff_rows(got.collect(), obs_df(spark, rows).withColumn(
        "_source", F.lit(config.WEATHER_SOURCE_LABEL)).collect())


def test_regional_stream_equals_batch_after_restart(spark):
    rows = sample_rows()
    run = tempfile.mkdtemp(prefix="stream-")
    src, root, cp = (os.path.join(run, x) for x in ("in", "state", "cp"))
    boxes = RegionBoxes.from_df(boxes_df(spark))
    late_first = rows[::-1]  # newest rows first, oldest arrive late
    _land(spark, late_first[:25], os.path.join(src, "a"), 3)
    streams.regional_daily_weather_stream(spark, os.path.join(src, "*", "*"), boxes, root, cp,
                                          max_files_per_trigger=1).awaitTermination()
    _land(spark, late_first[25:], os.path.join(src, "b"), 2)
    streams.regional_daily_weather_stream(spark, os.path.join(src, "*", "*"), boxes, root, cp,
                                          max_files_per_trigger=1).awaitTermination()
    got = read_latest(spark, os.path.join(root, "regional_daily"), "_year").select(
        *regional.REGIONAL_COLUMNS).drop("_created_at")
    assert not diff_rows(got.collect(), batch_regional(spark, rows).drop("_created_at").collect())


def test_demand_loads_merge_to_latest_fetch_in_any_order(spark):
    from gridweather.operators import demand
    from tests.builders import rec, records_df

    t = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]
    rows = [
        rec(period="2023-05-01", value="100", fetched_at=t[0]),
        rec(period="2023-05-01", value="120", fetched_at=t[1]),   # revision
        rec(period="20230501", value="90", fetched_at=t[1]),      # same key, same time, smaller
        rec(period="2023-05-02", value="n/a", fetched_at=t[2]),
        rec(period="2023-05-02", value="300", fetched_at=t[2]),   # null loses the tie
        rec(period="2023-05-03", value="50", fetched_at=t[0], respondent=" pjm"),
        rec(period="20230230", value="70", fetched_at=t[0]),      # no date: left out
    ]
    expected = demand.bronze_upsert(records_df(spark, rows)).collect()
    assert sorted((r["date"].day, r["region_code"], r["demand_mwh"]) for r in expected) == [
        (1, "PJM", 120.0), (2, "PJM", 300.0), (3, " pjm", 50.0)]
    for loads in ([rows[:2], rows[2:5], rows[5:]], [rows[5:], rows[:3], rows[3:5]],
                  [rows, rows[1:4]]):
        path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "bronze")
        for load in loads + [loads[0]]:  # the first load is replayed at the end
            got = incremental.merge_demand_load(spark, path, records_df(spark, load))
        assert not diff_rows(got.collect(), expected)


def test_retrying_a_batch_with_its_id_counts_it_once(spark):
    rows = sample_rows()
    boxes = RegionBoxes.from_df(boxes_df(spark))
    root = tempfile.mkdtemp(prefix="inc-")
    incremental.merge_regional_batch(spark, root, obs_df(spark, rows[:20]), boxes, 1)
    incremental.merge_regional_batch(spark, root, obs_df(spark, rows[20:]), boxes, 2)
    incremental.merge_regional_batch(spark, root, obs_df(spark, rows[20:]), boxes, 2)  # retry
    got = read_latest(spark, os.path.join(root, "regional_daily"), "_year").select(
        *regional.REGIONAL_COLUMNS).drop("_created_at")
    assert not diff_rows(got.collect(), batch_regional(spark, rows).drop("_created_at").collect())


def test_appending_to_silver_neither_shuffles_nor_sorts(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="inc-"), "silver")
    days = [dt.date(y, 1, 1) for y in (2023, 1999, 2024, 1960)]
    raw = weather.bronze_observations(obs_df(spark, [obs(date=d) for d in days]).coalesce(1), RUN)
    incremental.append_silver(spark, path, weather.silver_observations(raw, RUN), 1)
    assert [r.date for r in incremental.batch_rows(spark, path, 1).collect()] == days
    assert [r.date for r in incremental.read_silver(spark, path, [1999, 2024]).collect()] == [days[1], days[2]]


def test_monthly_stream_equals_batch_after_restart_and_keeps_silver_in_order(spark):
    rows = sample_rows()[::-1]  # newest rows first, oldest arrive late
    run = tempfile.mkdtemp(prefix="stream-")
    src, root, cp = (os.path.join(run, x) for x in ("in", "state", "cp"))
    for part, chunk in (("a", rows[:25]), ("b", rows[25:])):
        _land(spark, chunk, os.path.join(src, part), 1)
        streams.monthly_weather_stream(spark, os.path.join(src, "*", "*"), root, cp).awaitTermination()
    silver = weather.silver_observations(weather.bronze_observations(obs_df(spark, rows), RUN), RUN)
    got = read_latest(spark, os.path.join(root, "monthly_weather"), "year").select(*weather.MONTHLY_COLUMNS)
    assert not diff_rows(got.drop("_created_at").collect(),
                         weather.monthly_weather(silver, RUN).drop("_created_at").collect())
    first = incremental.batch_rows(spark, os.path.join(root, "silver"), 0).collect()
    assert [r.date for r in first] == [r[1] for r in rows[:25] if r[6] != 700]

import os
import tempfile

from gridweather.operators import demand
from gridweather.sources.versions import read_latest, write_version


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_stopped_version_is_not_read_and_not_in_the_way(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="versions-"), "table")
    assert read_latest(spark, path) is None
    write_version(spark.createDataFrame([(1, "a"), (2, "b")], "year int, v string"), path, "year")
    # a writer that was stopped leaves files without the marker
    write_version(spark.createDataFrame([(1, "torn")], "year int, v string"), path, "year")
    os.remove(os.path.join(path, "_version=2", "_SUCCESS"))
    assert _rows(read_latest(spark, path, "year").select("year", "v")) == [(1, "a"), (2, "b")]
    write_version(spark.createDataFrame([(1, "c")], "year int, v string"), path, "year")
    assert _rows(read_latest(spark, path, "year").select("year", "v")) == [(1, "c"), (2, "b")]


def test_ingest_summary_takes_very_large_values(spark):
    rows = spark.createDataFrame([("a", None, 1e17), ("a", None, 1e17), ("b", None, 2.0)],
                                 "region_name string, date date, demand_mwh double")
    assert [r["avg_demand_mwh"] for r in demand.ingest_summary(rows).collect()] == [1e17, 2.0]

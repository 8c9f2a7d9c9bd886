import datetime as dt
import os
import tempfile

import pytest

from gridweather.plans import refresh
from gridweather.sources import demand_api, pages


def options(regions):
    return {"regions": regions, "start": "2024-01-01", "end": "2024-01-31", "page_size": "2",
            "transport": "tests.fake_api.get", "backoff_seconds": "0", "max_retries": "2"}


def read(spark, regions):
    path = os.path.join(tempfile.mkdtemp(prefix="pages-"), "landed")
    return demand_api.land_pages(spark, path, **options(regions))


def test_pages_until_total(spark):
    got = read(spark, "TOTAL5")
    rows = got.orderBy("page_offset").collect()
    assert [r["page_offset"] for r in rows] == [0, 2, 4]
    records = pages.unpack_pages(got)
    assert records.count() == 5
    assert sorted(r["value"] for r in records.collect()) == ["1000", "1001", "1002", "1003", "1004"]
    done = pages.page_completeness(got).first()
    assert (done["expected_total"], done["received"], done["complete"]) == (5, 5, True)


def test_retries_are_kept_as_failed_attempts(spark):
    got = read(spark, "FLAKY")
    statuses = sorted(r["http_status"] for r in got.collect())
    assert statuses.count(500) == 3 and statuses.count(200) == 3
    assert pages.unpack_pages(got).count() == 5
    assert pages.page_completeness(got).first()["failed_attempts"] == 3


def test_regions_are_read_in_parallel_partitions(spark):
    demand_api.register(spark)
    raw = spark.read.format("gridweather_demand_api").options(**options("TOTAL5,FLAKY")).load()
    assert raw.rdd.getNumPartitions() == 2
    assert pages.unpack_pages(read(spark, "TOTAL5,FLAKY")).count() == 10


@pytest.mark.parametrize("region", ["SHORT", "DOWN"])
def test_short_reads_and_persistent_errors_fail_the_load(spark, region):
    path = os.path.join(tempfile.mkdtemp(prefix="pages-"), "landed")
    with pytest.raises(Exception) as err:
        demand_api.land_pages(spark, path, **options(region))
    assert not os.path.exists(os.path.join(path, "_SUCCESS"))
    assert "api_key" not in str(err.value)


def load(spark, *regions):
    given = {k: v for k, v in options("").items() if k not in ("regions", "start", "end")}
    return refresh.demand_api_refresh(spark, dt.date(2024, 1, 31), prefix="api_test", regions=regions, **given)

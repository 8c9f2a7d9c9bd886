import datetime as dt
import json

import pytest

from gridweather.sources import pages
from tests.builders import page, pages_df

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def body(total, records, **extra):
    return json.dumps({"response": {"total": total, "data": records, **extra}})


def record(period="2023-01-02", value="480000", **extra):
    r = {"period": period, "respondent": "PJM", "respondent-name": "PJM region", "type": "D",
         "type-name": "Demand", "value": value, "value-units": "megawatthours"}
    r.update(extra)
    return r


def sample(spark):
    good = body(3, [record(), record(value=480000), record(value=None, timezone="Local")])
    return pages_df(spark, [
        page(1, good, fetched_at=T0),
        page(2, good, fetched_at=T0 + dt.timedelta(minutes=1)),          # stored again later
        page(3, None, status=500, offset=5000),                              # error, retried
        page(4, body("2", [record(), {"period": "2023-01-03"}]), offset=5000,
             fetched_at=T0 + dt.timedelta(minutes=2)),
        page(5, good[:40], region="ERCO"),                                   # cut short
        page(6, json.dumps({"response": {"total": 0}}), region="MISO"),     # no data
    ])


def test_unpack_uses_latest_candidate_per_page_key(spark):
    out = pages.unpack_pages(sample(spark)).orderBy("page_id", "record_index").collect()
    assert [(r["page_id"], r["record_index"]) for r in out] == [(2, 0), (2, 1), (2, 2), (4, 0), (4, 1)]
    assert [r["value"] for r in out[:3]] == ["480000", "480000", None]
    assert out[4]["respondent"] is None and out[4]["period"] == "2023-01-03"
    assert out[0]["respondent_name"] == "PJM region" and out[0]["value_units"] == "megawatthours"


def test_numbers_keep_their_json_text(spark):
    raw = '{"response": {"total": 3, "data": [{"value": 480000.50}, {"value": 1e5}, {"value": -12}]}}'
    out = pages.unpack_pages(pages_df(spark, [page(1, raw)])).orderBy("record_index").collect()
    assert [r["value"] for r in out] == ["480000.50", "1e5", "-12"]


def test_skipped_pages_by_reason(spark):
    counts = {r["skip_reason"]: r["pages"] for r in pages.skipped_page_counts(sample(spark)).collect()}
    assert counts == {"superseded": 1, "status": 1, "unreadable": 1, "no_data": 1}


def test_page_completeness(spark):
    out = {r["request_region"]: r for r in pages.page_completeness(sample(spark)).collect()}
    pjm = out["PJM"]
    assert (pjm["expected_total"], pjm["received"], pjm["pages_used"], pjm["failed_attempts"],
            pjm["complete"]) == (3, 5, 2, 1, False)
    erco = out["ERCO"]
    assert (erco["expected_total"], erco["received"], erco["complete"]) == (None, 0, False)
    assert out["MISO"]["failed_attempts"] == 1


def test_raw_records_keep_every_field_with_inferred_types(spark):
    raw = json.dumps({"response": {"total": 2, "data": [
        record(value="480000", extra=1), record(type="DF", timezone="Local")]}})
    out = pages.read_raw_records(pages_df(spark, [page(1, raw)])).orderBy("record_index")
    assert {"period", "respondent", "respondent-name", "type", "value", "extra",
            "timezone"} <= set(out.columns)
    rows = out.collect()
    assert [r["type"] for r in rows] == ["D", "DF"]   # no type filter
    assert rows[0]["extra"] == 1 and rows[1]["timezone"] == "Local"


def test_odd_elements_cost_only_themselves(spark):
    odd = json.dumps({"response": {"total": 3, "data": [record(), "x", record(value=1.50)]}})
    out = pages.unpack_pages(pages_df(spark, [
        page(1, odd.replace("1.5", "1.50")), page(2, odd.replace("1.5", "01"), region="ERCO")]))
    got = {r["record_index"]: (r["period"], r["value"]) for r in out.collect()}
    assert got == {0: ("2023-01-02", "480000"), 1: (None, None), 2: ("2023-01-02", "1.50")}


def test_raw_records_keep_every_field_and_are_created_once(spark, sf_small):
    from gridweather.plans import jobs, refresh

    fields = jobs.demand_raw_records(spark, sf_small)
    unpacked = jobs.demand_pages_unpack(spark, sf_small)
    periods = fields.where("field = 'period'").select("page_id", "record_index", "value")
    assert not periods.exceptAll(unpacked.select("page_id", "record_index", "period")).count()
    names = {row.field for row in fields.select("field").distinct().collect()}
    table = refresh.create_raw_records(spark, sf_small, "raw_test")
    assert names <= set(table.columns) and table.count() >= unpacked.count() > 0
    with pytest.raises(ValueError, match="exists"):
        refresh.create_raw_records(spark, sf_small, "raw_test")

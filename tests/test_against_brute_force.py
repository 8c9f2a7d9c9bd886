"""Queries without an exact SQL statement, checked against brute force."""

import datetime as dt
import json
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridweather.operators import regional
from gridweather.plans import jobs, station_counts
from gridweather.plans.flows import Flow


def test_approx_station_counts_within_five_percent(spark, sf_mid):
    f = Flow(spark, sf_mid)
    rows = regional.regional_rows(f.silver_weather(), f.boxes())
    exact = {(r[0], r[1]): (r[2], r[3]) for r in rows.groupBy(
        "energy_region", F.year("date")).agg(F.count_distinct("station"), F.count("*")).collect()}
    got = jobs.approx_station_count_by_region_year(spark, sf_mid).collect()
    assert len(got) == len(exact)
    for r in got:
        stations, n = exact[(r["energy_region"], r["year"])]
        assert r["rows"] == n
        assert abs(r["approx_stations"] - stations) <= 0.05 * stations


def _check_quantiles(values_by_group, got, qs, cols, key_of):
    for r in got:
        key = key_of(r)
        values = sorted(values_by_group[key])
        n = len(values)
        assert r["n"] == n
        for q, col in zip(qs, cols):
            target = math.ceil(q * n)
            v = r[col]
            lo = values.index(v) + 1                   # ranks the value occupies
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (key, col, v, target, lo, hi)


def test_demand_quantiles_rank_error(spark, sf_mid):
    silver = jobs.demand_silver_clean(spark, sf_mid).select("region_code", "demand_mwh").collect()
    groups = defaultdict(list)
    for code, value in silver:
        groups[code].append(value)
    got = jobs.demand_quantiles_by_region(spark, sf_mid).collect()
    assert {r["region_code"] for r in got} == set(groups)
    _check_quantiles(groups, got, (0.5, 0.9, 0.99), ("p50", "p90", "p99"),
                     lambda r: r["region_code"])


def test_temperature_quantiles_rank_error(spark, sf_mid):
    f = Flow(spark, sf_mid)
    rows = regional.regional_rows(f.silver_weather(), f.boxes()).select(
        "energy_region", F.month("date"), "temp_max_c", "temp_min_c").collect()
    groups = defaultdict(list)
    for region, month, tmax, tmin in rows:
        groups[(region, month)].append((tmax + tmin) / 2)
    got = jobs.temperature_quantiles_by_region_month(spark, sf_mid).collect()
    assert len(got) == len(groups)
    _check_quantiles(groups, got, (0.1, 0.5, 0.9), ("p10", "p50", "p90"),
                     lambda r: (r["energy_region"], r["month"]))


def _fit(h, c, y):
    x = np.column_stack([np.ones(len(y)), h, c])
    if len(y) < 3 or np.linalg.matrix_rank(x) < 3:
        return None
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    return 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())), beta


def test_degree_day_base_search_matches_numpy(spark, sf_mid):
    f = Flow(spark, sf_mid)
    rows = regional.regional_rows(f.silver_weather(), f.boxes()).filter(
        F.col("date") >= "2023-01-01")
    mid = (F.col("temp_max_c") + F.col("temp_min_c")) / 2
    # a different formulation: plain double means per region-day, per base
    per_day = rows.groupBy("date", "energy_region").agg(
        F.count_distinct("station").alias("stations"),
        *[F.avg(F.greatest(F.lit(b) - mid, F.lit(0.0))).alias(f"h{b}") for b in range(10, 25)],
        *[F.avg(F.greatest(mid - F.lit(b), F.lit(0.0))).alias(f"c{b}") for b in range(10, 25)],
    ).filter("stations >= 5")
    d = f.silver_demand().select("date", F.col("region_code").alias("energy_region"), "demand_mwh")
    data = defaultdict(list)
    for r in per_day.join(d, ["date", "energy_region"]).collect():
        data[r["energy_region"]].append(r)
    got = {r["region"]: r for r in jobs.degree_day_base_search(spark, sf_mid).collect()}
    assert set(got) == set(data)
    for region, rs in data.items():
        y = np.array([r["demand_mwh"] for r in rs])
        best = None
        for b in range(10, 25):
            fit = _fit(np.array([r[f"h{b}"] for r in rs]), np.array([r[f"c{b}"] for r in rs]), y)
            if fit is not None and (best is None or fit[0] > best[1] + 1e-12):
                best = (b, fit[0], fit[1])
        g = got[region]
        assert g["rows"] == len(rs)
        if best is None:
            assert g["best_base"] is None
            continue
        assert g["r2"] == pytest.approx(best[1], rel=1e-6, abs=1e-9)
        if g["best_base"] != best[0]:  # only a near-tie may pick another base
            assert abs(g["r2"] - best[1]) < 1e-9
        else:
            assert (g["intercept"], g["hdd_coef"], g["cdd_coef"]) == pytest.approx(
                tuple(best[2]), rel=1e-5, abs=1e-6)


def test_unpack_matches_python_json(spark, sf_mid):
    pages = Flow(spark, sf_mid).api_pages().collect()
    best = {}
    for p in pages:
        try:
            data = json.loads(p["body"])["response"]["data"] if p["body"] else None
        except (ValueError, KeyError, TypeError):
            data = None
        if p["http_status"] != 200 or not isinstance(data, list):
            continue
        key = (p["request_region"], p["request_type"], p["request_start"], p["request_end"],
               p["page_offset"])
        rank = (p["fetched_at"], -p["page_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, p["page_id"], data)
    expected = sorted((pid, i, str(rec.get("value")) if rec.get("value") is not None else None)
                      for _, pid, data in best.values() for i, rec in enumerate(data))
    got = sorted((r["page_id"], r["record_index"], r["value"])
                 for r in jobs.demand_pages_unpack(spark, sf_mid).collect())
    assert got == expected


def test_merged_station_counts_stay_within_their_error(spark, sf_mid):
    flow = Flow(spark, sf_mid)
    station_counts.store_sketches(flow, "counts_test")
    rows = regional.regional_rows(flow.silver_weather(), flow.boxes(), since=None)
    for first, last in ((dt.date(2021, 3, 9), dt.date(2023, 5, 31)), (dt.date(1900, 1, 1), dt.date(2030, 1, 31))):
        want = {r[0]: r[1] for r in rows.where(F.col("date").between(first.replace(day=1), last)).groupBy(
            "energy_region").agg(F.count_distinct("station")).collect()}
        got = {r[0]: r[1] for r in station_counts.stations_between(spark, first, last, "counts_test").collect()}
        assert want and got == {region: pytest.approx(n, rel=0.05) for region, n in want.items()}

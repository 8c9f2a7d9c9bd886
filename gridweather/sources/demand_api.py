"""Distributed reader for the daily electricity-demand REST API.

Registered as the Python data source ``gridweather_demand_api``.  The
request space (regions x date slices) is split into input partitions, so
pages are fetched by executors in parallel rather than in a loop on the
driver.  Each partition pages through its request with ``offset`` steps of
``page_size`` until the announced ``total`` is reached, with a timeout per
call and a bounded retry on rate limits and server errors.

Rows have the stored-pages layout (one row per HTTP answer, errors
included), so :func:`gridweather.sources.pages.unpack_pages` and
:func:`gridweather.sources.pages.page_completeness` apply unchanged.  A
request that still fails after its retries, or whose pages stop before
``total``, fails the task, so a partial load never replaces bronze.  With the
option ``on_shortfall`` set to ``keep``, such a request ends with the answers it
got instead; ``page_completeness`` then shows that it is incomplete.

The API key is read on the executor from the environment variable named by
the ``api_key_env`` option; it is never part of the options, the plan or an
error message.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import importlib
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from gridweather.sources.inputs import API_PAGES_SCHEMA

DEFAULT_URL = "https://api.eia.gov/v2/electricity/rto/daily-region-data/data/"
RETRY_STATUSES = {429, 500, 502, 503, 504}


class ShortReadError(RuntimeError):
    """Pages ended before the number of records the API announced."""


@dataclass(frozen=True)
class RequestSlice(InputPartition):
    region: str
    data_type: str
    start: str
    end: str


def http_get(url: str, params: dict, timeout: float) -> tuple[int, str | None]:
    """GET ``url`` with query ``params``; returns (status, body text)."""
    full = url + "?" + urllib.parse.urlencode(params)
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else None
        return err.code, body
    except (urllib.error.URLError, TimeoutError) as err:
        # the URL carries the key: report only the reason
        raise ConnectionError(f"demand API unreachable: {getattr(err, 'reason', err)}") from None


def _load_transport(path: str | None):
    if not path:
        return http_get
    module, _, name = path.rpartition(".")
    return getattr(importlib.import_module(module), name)


def _slices(start: dt.date, end: dt.date, days: int):
    cur = start
    while cur <= end:
        last = min(end, cur + dt.timedelta(days=days - 1))
        yield cur, last
        cur = last + dt.timedelta(days=1)


def _page_id(*parts) -> int:
    digest = hashlib.blake2b("|".join(map(str, parts)).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") >> 1


def _total_of(body: str | None) -> tuple[int | None, int | None]:
    """(announced total, records on the page), or (None, None) when unreadable."""
    try:
        response = json.loads(body)["response"]
        data = response.get("data")
        return int(response.get("total")), (len(data) if isinstance(data, list) else 0)
    except (TypeError, ValueError, KeyError, AttributeError):
        return None, None


class DemandApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.regions = [r.strip() for r in options["regions"].split(",") if r.strip()]
        self.types = [t.strip() for t in options.get("types", "D").split(",") if t.strip()]
        self.start = dt.date.fromisoformat(options["start"])
        self.end = dt.date.fromisoformat(options.get("end") or dt.date.today().isoformat())
        self.page_size = int(options.get("page_size", 5000))
        self.slice_days = int(options.get("slice_days", 3660))
        self.max_retries = int(options.get("max_retries", 5))
        self.timeout = float(options.get("timeout", 60))
        self.backoff = float(options.get("backoff_seconds", 2.0))
        self.url = options.get("url", DEFAULT_URL)
        self.key_env = options.get("api_key_env", "EIA_API_KEY")
        self.transport_path = options.get("transport")
        self.keeps_shortfall = options.get("on_shortfall", "fail") == "keep"

    def partitions(self):
        return [
            RequestSlice(region, data_type, lo.isoformat(), hi.isoformat())
            for region in self.regions
            for data_type in self.types
            for lo, hi in _slices(self.start, self.end, self.slice_days)
        ]

    def _params(self, part: RequestSlice, offset: int) -> dict:
        return {
            "api_key": os.environ.get(self.key_env, ""),
            "frequency": "daily",
            "data[0]": "value",
            "facets[respondent][]": part.region,
            "facets[type][]": part.data_type,
            "start": part.start,
            "end": part.end,
            "sort[0][column]": "period",
            "sort[0][direction]": "asc",
            "offset": offset,
            "length": self.page_size,
        }

    def read(self, partition: RequestSlice):
        get = _load_transport(self.transport_path)
        offset, received, total = 0, 0, None
        while total is None or received < total:
            for attempt in range(self.max_retries + 1):
                status, body = get(self.url, self._params(partition, offset), self.timeout)
                fetched = dt.datetime.now(dt.timezone.utc)
                yield (
                    _page_id(partition.region, partition.data_type, partition.start,
                             partition.end, offset, attempt),
                    partition.region, partition.data_type, partition.start, partition.end,
                    offset, self.page_size, status, fetched, body,
                )
                if status == 200:
                    break
                if status not in RETRY_STATUSES or attempt == self.max_retries:
                    if self.keeps_shortfall:
                        return
                    raise RuntimeError(
                        f"demand API answered {status} for {partition.region} "
                        f"{partition.start}..{partition.end} at offset {offset}")
                time.sleep(self.backoff * (2 ** attempt))
            page_total, n = _total_of(body)
            if page_total is None:
                if self.keeps_shortfall:
                    return
                raise RuntimeError(f"unreadable demand API page for {partition.region} "
                                   f"at offset {offset}")
            total = page_total if total is None else max(total, page_total)
            if n == 0 and received < total:
                if self.keeps_shortfall:
                    return
                raise ShortReadError(
                    f"{partition.region} {partition.start}..{partition.end}: "
                    f"{received} of {total} records")
            received += n
            offset += self.page_size


class DemandApiDataSource(DataSource):
    """``spark.read.format("gridweather_demand_api").options(...).load()``.

    Options: ``regions`` (comma list), ``start``, ``end`` (ISO days, end
    defaults to today), ``types`` (default ``D``), ``page_size`` (5000),
    ``slice_days`` (days per partition), ``max_retries``, ``timeout``,
    ``backoff_seconds``, ``on_shortfall`` (``fail`` or ``keep``), ``url``, ``api_key_env`` (name of the variable
    holding the key) and ``transport`` (dotted path of an alternative GET
    function, for replaying stored answers).
    """

    @classmethod
    def name(cls):
        return "gridweather_demand_api"

    def schema(self):
        return API_PAGES_SCHEMA

    def reader(self, schema):
        return DemandApiReader(self.options)


def register(spark) -> None:
    """Make the ``gridweather_demand_api`` format available in ``spark``."""
    spark.dataSource.register(DemandApiDataSource)


def land_pages(spark, path: str, **options) -> "DataFrame":
    """Fetch every page once and store it as Parquet at ``path``; return the stored pages.

    Fetching is not repeatable (answers and fetch times change), so pages
    are landed before any job reads them twice; a failed fetch leaves
    ``path`` unwritten.
    """
    register(spark)
    raw = spark.read.format(DemandApiDataSource.name()).options(**options).load()
    raw.write.mode("errorifexists").parquet(path)
    return spark.read.schema(API_PAGES_SCHEMA).parquet(path)

"""Full refreshes of the layered tables, in dependency order.

Each step writes its table and the next step reads the stored table back,
so every stage starts from files rather than from an ever-growing lineage,
and silver is computed once and shared by all gold tables.  Writes replace
a table only after the new contents are complete (see
:class:`gridweather.sources.tables.Warehouse`), so a rerun after a stop
part-way converges to the same tables.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridweather import config
from gridweather.operators import climate, demand, quality, regional, weather
from gridweather.plans.flows import Flow
from gridweather.sources.tables import Warehouse


@dataclass(frozen=True)
class TableSpec:
    job: str
    layer: str
    table: str
    comment: str


BRONZE_WEATHER = TableSpec("weather_bronze_load", "bronze", "observations",
                           "Raw daily station observations as delivered, with ingest audit columns")
BRONZE_DEMAND = TableSpec("demand_bronze_load", "bronze", "demand",
                          "Daily demand API records of type D, parsed and typed")
# silver weather keeps the order of its deliveries: sorting would hold all rows of a task in memory
SILVER_WEATHER = TableSpec("weather_silver_clean", "silver", "observations",
                           "Cleaned daily station observations in metric units")
SILVER_DEMAND = TableSpec("demand_silver_clean", "silver", "demand",
                          "Daily regional demand with implausible values removed")
WEATHER_REJECTS = TableSpec("weather_rejects", "silver", "observations_rejects",
                            "Raw observations removed by the drop rules, with the rules failed")
DEMAND_REJECTS = TableSpec("demand_rejects", "silver", "demand_rejects",
                           "Bronze demand rows removed by the demand rule, with the reason")
WEATHER_RULES = TableSpec("weather_rule_report", "silver", "observations_rule_report",
                          "Pass and fail counts of the weather quality rules")
WEATHER_ONLY_RULES = TableSpec("weather_only_rule_report", "silver", "observations_rule_report",
                               "Pass and fail counts of the weather quality rules")
DEMAND_RULES = TableSpec("demand_rule_report", "silver", "demand_rule_report",
                         "Pass and fail counts of the demand quality rules")
MONTHLY_WEATHER = TableSpec("monthly_weather_summary", "gold", "monthly_weather_summary",
                            "Station weather per calendar month")
RECENT_WEATHER = TableSpec("recent_weather_dashboard", "gold", "recent_weather_dashboard",
                           "Last 31 days of station weather in metric and US units")
MONTHLY_DEMAND = TableSpec("monthly_energy_demand", "gold", "monthly_energy_demand",
                           "Regional demand per calendar month")
REGIONAL_DAILY = TableSpec("regional_daily_weather", "gold", "regional_daily_weather",
                           "Weather per grid region and day with degree days")
WEATHER_ENERGY = TableSpec("weather_energy_daily", "gold", "weather_energy_daily",
                           "Well-covered regional weather joined with daily demand")
WEATHER_ENERGY_MONTHLY = TableSpec("weather_energy_monthly", "gold", "weather_energy_monthly",
                                   "Monthly weather and demand per grid region")

log = logging.getLogger(__name__)

RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


class _Publisher:
    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse
        self.built: list[tuple[str, str, int]] = []

    def publish(self, spec: TableSpec, df: DataFrame, report: bool = True) -> DataFrame:
        stored = self.wh.materialize(df, spec.layer, spec.table, spec.comment)
        if report:
            self.built.append((spec.job, spec.layer, stored.count()))
        return stored

    def result(self) -> DataFrame:
        return self.wh.spark.createDataFrame(self.built, RESULT_SCHEMA)


def _weather_tables(pub: _Publisher, flow: Flow, rules_spec: TableSpec) -> DataFrame:
    bronze = pub.publish(BRONZE_WEATHER, flow.bronze_weather())
    # rule counts are observed during the silver write: no extra bronze scan
    rules = quality.ObservedRules(quality.weather_rules(flow.profile, flow.as_of),
                                  f"{rules_spec.table}_{flow.profile.name}")
    silver = pub.publish(
        SILVER_WEATHER,
        weather.silver_observations(rules.attach(bronze), flow.run_ts, flow.profile, flow.as_of))
    pub.publish(rules_spec, rules.report(pub.wh.spark), report=False)
    pub.publish(WEATHER_REJECTS, weather.weather_rejects(bronze, flow.profile, flow.as_of),
                report=False)
    pub.publish(MONTHLY_WEATHER, weather.monthly_weather(silver, flow.run_ts))
    pub.publish(RECENT_WEATHER, weather.recent_weather(silver, flow.as_of, flow.run_ts))
    return silver


def combined_refresh(spark: SparkSession, base_dir: str,
                     as_of: dt.date = config.SNAPSHOT_AS_OF,
                     run_ts: dt.datetime | None = None,
                     prefix: str = "gridweather") -> DataFrame:
    """Refresh every table of the weather-and-demand flow.

    Returns one row per built table: ``table_name, layer, row_count``.  The
    rule reports and quarantine tables are published beside silver, and the
    monthly table of weather and demand beside gold.
    """
    flow = Flow(spark, base_dir, as_of=as_of, run_ts=run_ts, profile=config.COMBINED)
    wh = Warehouse(spark, root=spark.conf.get("spark.sql.warehouse.dir"), prefix=prefix)
    wh.ensure_layers()
    pub = _Publisher(wh)
    silver_w = _weather_tables(pub, flow, WEATHER_RULES)

    bronze_d = pub.publish(BRONZE_DEMAND, flow.bronze_demand())
    # load check: row count and a 10-row preview of what was landed
    log.info("bronze demand rows: %d; preview: %s", pub.built[-1][2], bronze_d.limit(10).collect())
    demand_rules = quality.ObservedRules(
        quality.demand_rules(flow.as_of, flow.demand_cap_mwh), f"demand_rules_{prefix}")
    silver_d = pub.publish(
        SILVER_DEMAND, demand.silver_demand(demand_rules.attach(bronze_d), flow.run_ts, flow.as_of, flow.demand_cap_mwh))
    pub.publish(DEMAND_RULES, demand_rules.report(spark), report=False)
    pub.publish(DEMAND_REJECTS, demand.demand_rejects(bronze_d, flow.as_of, flow.demand_cap_mwh), report=False)
    pub.publish(MONTHLY_DEMAND, demand.monthly_demand(silver_d, flow.run_ts))

    regional_daily = pub.publish(
        REGIONAL_DAILY, regional.regional_daily_weather(silver_w, flow.boxes(), flow.run_ts))
    pub.publish(WEATHER_ENERGY, regional.weather_demand(regional_daily, silver_d, flow.run_ts))
    pub.publish(WEATHER_ENERGY_MONTHLY, climate.weather_energy_monthly(
        regional_daily, demand.latest_clean_demand(flow.demand_records(), flow.as_of), flow.run_ts), report=False)
    return pub.result()


def weather_only_refresh(spark: SparkSession, base_dir: str,
                         as_of: dt.date = config.SNAPSHOT_AS_OF,
                         run_ts: dt.datetime | None = None,
                         prefix: str = "gridweather_weather") -> DataFrame:
    """Refresh the four weather-only tables (date rule from 1900)."""
    flow = Flow(spark, base_dir, as_of=as_of, run_ts=run_ts, profile=config.WEATHER_ONLY)
    wh = Warehouse(spark, root=spark.conf.get("spark.sql.warehouse.dir"), prefix=prefix)
    wh.ensure_layers()
    pub = _Publisher(wh)
    _weather_tables(pub, flow, WEATHER_ONLY_RULES)
    return pub.result()


FORECAST_FEATURES = TableSpec("forecast_features", "gold", "forecast_features",
                              "Demand-forecasting training table per region and day")


def publish_forecast_features(spark: SparkSession, prefix: str = "gridweather",
                              since: dt.date = config.ANALYSIS_SINCE) -> DataFrame:
    """Write the forecasting feature table from the stored weather-demand table."""
    from gridweather.operators import analyses

    wh = Warehouse(spark, root=spark.conf.get("spark.sql.warehouse.dir"), prefix=prefix)
    features = analyses.forecast_features(wh.read(WEATHER_ENERGY.layer, WEATHER_ENERGY.table), since)
    return wh.materialize(features, FORECAST_FEATURES.layer, FORECAST_FEATURES.table,
                          FORECAST_FEATURES.comment)


BRONZE_DEMAND_FROM_PAGES = TableSpec(
    "demand_pages_bronze_load", "bronze", "demand",
    "Daily demand API records of type D, unpacked from stored pages, parsed and typed")
PAGE_COMPLETENESS = TableSpec("demand_page_completeness", "bronze", "demand_page_completeness",
                              "Records received against the announced total, per API request")
PAGE_SKIPS = TableSpec("demand_page_skips", "bronze", "demand_page_skips",
                       "Stored API pages left out of the load, per reason")


def demand_pages_refresh(spark: SparkSession, base_dir: str,
                         as_of: dt.date = config.SNAPSHOT_AS_OF,
                         run_ts: dt.datetime | None = None,
                         prefix: str = "gridweather") -> DataFrame:
    """Load bronze demand from stored API pages, with short-read reporting.

    Publishes the bronze demand table (records of the used pages, type D),
    the per-request completeness table and the skipped-page counts, and logs
    how many requests fell short of the announced total.  Returns
    one row per built table.
    """
    from gridweather.sources import pages

    flow = Flow(spark, base_dir, as_of=as_of, run_ts=run_ts)
    wh = Warehouse(spark, root=spark.conf.get("spark.sql.warehouse.dir"), prefix=prefix)
    wh.ensure_layers()
    pub = _Publisher(wh)
    stored = flow.api_pages()
    completeness = pub.publish(PAGE_COMPLETENESS, pages.page_completeness(stored))
    pub.publish(PAGE_SKIPS, pages.skipped_page_counts(stored))
    short = completeness.filter(~completeness["complete"])
    log.warning("%d requests fell short; %s lists them", short.count(),
                wh.table(PAGE_COMPLETENESS.layer, PAGE_COMPLETENESS.table))
    pub.publish(BRONZE_DEMAND_FROM_PAGES,
                demand.bronze_demand(pages.unpack_pages(stored), flow.run_ts))
    return pub.result()


API_PAGES = TableSpec("demand_api_landing", "bronze", "demand_api_pages",
                      "Every answer of the demand API to the last load, failed ones included")


class IncompleteLoadError(RuntimeError):
    """The demand API gave fewer records than it announced, or none at all."""


def demand_api_refresh(spark: SparkSession, as_of: dt.date, run_ts: dt.datetime | None = None,
                       prefix: str = "gridweather", regions: tuple[str, ...] = config.GRID_REGIONS,
                       start: dt.date = config.REGIONAL_SINCE, **api_options: str) -> DataFrame:
    """Fetch daily demand from the live API and load bronze demand from the answers.

    Executors fetch the regions in parallel.  Every answer is stored once, failed ones included,
    and all later steps read the stored pages.  Requests that stay short of the announced total are
    published in the completeness table; then the load ends with :class:`IncompleteLoadError` and
    bronze demand stays as it was.  ``api_options`` go to the reader, see
    :class:`gridweather.sources.demand_api.DemandApiDataSource`.  Returns one row per built table.
    """
    from gridweather.sources import demand_api, pages

    wh = Warehouse(spark, root=spark.conf.get("spark.sql.warehouse.dir"), prefix=prefix)
    wh.ensure_layers()
    pub = _Publisher(wh)
    demand_api.register(spark)
    answers = spark.read.format(demand_api.DemandApiDataSource.name()).options(
        regions=",".join(regions), start=start.isoformat(), end=as_of.isoformat(), on_shortfall="keep",
        **api_options).load()
    stored = pub.publish(API_PAGES, answers)
    completeness = pub.publish(PAGE_COMPLETENESS, pages.page_completeness(stored))
    pub.publish(PAGE_SKIPS, pages.skipped_page_counts(stored))
    short = completeness.where("not complete").select(
        "request_region", "request_start", "request_end", "received", "expected_total").limit(20).collect()
    if short:
        raise IncompleteLoadError("requests short of the announced total: " + "; ".join(
            f"{r.request_region} {r.request_start}..{r.request_end}: {r.received} of {r.expected_total}"
            for r in short))
    pub.publish(BRONZE_DEMAND_FROM_PAGES, demand.bronze_demand(
        pages.unpack_pages(stored), run_ts or config.snapshot_run_ts(as_of)))
    log.info("bronze demand rows loaded from the API: %d", pub.built[-1][2])
    return pub.result()


RAW_RECORDS = TableSpec("demand_raw_records", "bronze", "demand_raw_records",
                        "Every record in the stored API pages, with one column per field found")


def create_raw_records(spark: SparkSession, base_dir: str, prefix: str = "gridweather") -> DataFrame:
    """Create the table of raw API records, for a first look at what the API sends.

    An existing table stays as it is, and the call fails.
    """
    from gridweather.sources import pages

    wh = Warehouse(spark, root=spark.conf.get("spark.sql.warehouse.dir"), prefix=prefix)
    wh.ensure_layers()
    wh.write(pages.read_raw_records(Flow(spark, base_dir).api_pages()), RAW_RECORDS.layer, RAW_RECORDS.table,
             mode="error")
    wh.describe(RAW_RECORDS.layer, RAW_RECORDS.table, RAW_RECORDS.comment)
    return wh.read(RAW_RECORDS.layer, RAW_RECORDS.table)

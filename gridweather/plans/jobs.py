"""Runnable jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds the raw inputs as ``<name>.parquet``.  Every job reads
the whole of its inputs; results are lazy, so the caller decides whether
to collect, write or explain them.  Dated rules are evaluated at the
snapshot day (:data:`gridweather.config.SNAPSHOT_AS_OF`).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather import config
from gridweather.functions.dates import parse_period as parse_period_column
from gridweather.operators import analyses, capacity, climate, demand, models, regional, stations, weather
from gridweather.plans.flows import Flow
from gridweather.sources.versions import read_latest
from gridweather.sources import pages
from gridweather.sources.tables import Warehouse, new_run_dir


def _flow(spark: SparkSession, base_dir: str, profile=config.COMBINED) -> Flow:
    return Flow(spark, base_dir, as_of=_run_day(spark), profile=profile)


def _run_day(spark: SparkSession) -> dt.date:
    """Day that dated rules count as today: setting ``gridweather.as_of``, or the snapshot's."""
    day = spark.conf.get("gridweather.as_of", None)
    return dt.date.fromisoformat(day) if day else config.SNAPSHOT_AS_OF


# --- bronze, silver and rule reports ----------------------------------------

def weather_bronze_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw weather snapshot as the bronze table."""
    return _flow(spark, base_dir).bronze_weather()


def demand_bronze_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed demand records as the bronze demand table."""
    return _flow(spark, base_dir).bronze_demand()


def parse_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct period string of the demand feed with its parsed day."""
    periods = _flow(spark, base_dir).demand_records().select("period").distinct()
    return periods.select("period", parse_period_column(F.col("period")).alias("date"))


def weather_silver_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze weather cleaned into silver."""
    return _flow(spark, base_dir).silver_weather()


def demand_silver_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze demand cleaned into silver."""
    return _flow(spark, base_dir).silver_demand()


def weather_rule_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts of the combined weather flow."""
    f = _flow(spark, base_dir)
    return weather.weather_rule_report(f.bronze_weather(), config.COMBINED, f.as_of)


def weather_only_rule_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts of the weather-only flow (date rule from 1900)."""
    f = _flow(spark, base_dir, config.WEATHER_ONLY)
    return weather.weather_rule_report(f.bronze_weather(), config.WEATHER_ONLY, f.as_of)


def demand_rule_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts of the demand flow."""
    f = _flow(spark, base_dir)
    return demand.demand_rule_report(f.bronze_demand(), f.as_of)


def weather_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw weather rows removed by the silver drop rules, with the rules failed."""
    f = _flow(spark, base_dir)
    return weather.weather_rejects(f.bronze_weather(), f.profile, f.as_of)


def demand_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze demand rows removed by the demand rule, with the reason."""
    f = _flow(spark, base_dir)
    return demand.demand_rejects(f.bronze_demand(), f.as_of)


# --- gold tables --------------------------------------------------------------

def monthly_weather_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _flow(spark, base_dir)
    return weather.monthly_weather(f.silver_weather(), f.run_ts)


def recent_weather_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _flow(spark, base_dir)
    return weather.recent_weather(f.silver_weather(), f.as_of, f.run_ts)


def monthly_energy_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _flow(spark, base_dir)
    return demand.monthly_demand(f.silver_demand(), f.run_ts)


def regional_daily_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return _flow(spark, base_dir).regional_daily()


def weather_energy_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return _flow(spark, base_dir).weather_energy_daily()


def station_region_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _flow(spark, base_dir)
    return regional.point_regions(f.observations(), f.boxes())


# --- analyses of the joined table ------------------------------------------------

def _wed(spark: SparkSession, base_dir: str, since: dt.date = config.REGIONAL_SINCE) -> DataFrame:
    """The joined table; ``since`` spares reading days that an analysis leaves out."""
    return _flow(spark, base_dir).weather_energy_daily(since)


def demand_temperature_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.demand_correlation(_wed(spark, base_dir, config.ANALYSIS_SINCE))


def peak_demand_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.peak_demand_days(_wed(spark, base_dir, config.ANALYSIS_SINCE))


def seasonal_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.seasonal_patterns(_wed(spark, base_dir, dt.date(2022, 1, 1)))


def heating_cooling_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.heating_cooling_split(_wed(spark, base_dir, dt.date(2023, 1, 1)))


def weather_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.weather_sensitivity(_wed(spark, base_dir, config.ANALYSIS_SINCE))


def extreme_weather_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.extreme_weather_impact(_wed(spark, base_dir, config.ANALYSIS_SINCE))


def precipitation_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.precipitation_impact(_wed(spark, base_dir, config.ANALYSIS_SINCE))


def year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.year_over_year(_wed(spark, base_dir))


def forecast_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.forecast_features(_wed(spark, base_dir, config.ANALYSIS_SINCE))


def forecast_features_basic(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.forecast_features_basic(_wed(spark, base_dir, config.ANALYSIS_SINCE))


def regional_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.regional_efficiency(_wed(spark, base_dir, config.ANALYSIS_SINCE))


def correlation_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.correlation_ranking(_wed(spark, base_dir, config.ANALYSIS_SINCE))


def peak_demand_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.peak_demand_conditions(_wed(spark, base_dir))


def heating_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.heating_share(_wed(spark, base_dir, dt.date(2023, 1, 1)))


def peak_days_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.peak_days_per_region(_wed(spark, base_dir, config.ANALYSIS_SINCE))


def monthly_demand_vs_degree_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.monthly_demand_vs_degree_days(_wed(spark, base_dir))


def degree_day_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.degree_day_regression(_wed(spark, base_dir, config.ANALYSIS_SINCE))


def degree_day_base_search(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _flow(spark, base_dir)
    return models.degree_day_base_search(f.silver_weather(), f.silver_demand(), f.boxes())


# --- climate and long-term demand -------------------------------------------------

def station_climate_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every station-month against the station's 1991-2020 normal."""
    return climate.station_anomalies(monthly_weather_summary(spark, base_dir))


def weather_energy_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly weather and demand per region; of re-fetched demand days the latest counts."""
    f = _flow(spark, base_dir)
    return climate.weather_energy_monthly(
        f.regional_daily(), demand.latest_clean_demand(f.demand_records(), f.as_of), f.run_ts)


def weather_normalized_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly demand with the effect of mild or harsh weather taken out."""
    f = _flow(spark, base_dir)
    daily = f.weather_energy_daily()
    return climate.weather_normalized_demand(
        daily, f.regional_daily(), models.degree_day_regression(daily))


def extreme_weather_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cold spells and heat waves per region, with their length, severity and demand."""
    f = _flow(spark, base_dir)
    return climate.weather_spells(f.regional_daily(), f.silver_demand())


def station_series_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most likely break in each station's temperatures, such as a move or a new instrument."""
    f = _flow(spark, base_dir)
    silver = f.silver_weather()
    return stations.series_breaks(stations.neighbour_differences(
        weather.monthly_weather(silver, f.run_ts), stations.near_stations(stations.station_places(silver))))


# --- capacity planning -----------------------------------------------------------

def extreme_return_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """How hot and how cold a region's day gets once in 10, 50 and 100 years."""
    return capacity.return_levels(_flow(spark, base_dir).regional_daily(since=None))


def demand_response_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region's demand as a curve over temperature."""
    return capacity.demand_response_curve(_wed(spark, base_dir, config.ANALYSIS_SINCE))


def weather_year_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each region would use today under the weather of every past year."""
    return capacity.weather_year_scenarios(
        _flow(spark, base_dir).regional_daily(since=None), degree_day_regression(spark, base_dir))


def similar_past_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five earlier days most like each region-day in weather and day type."""
    f = _flow(spark, base_dir)
    return capacity.similar_past_days(f.regional_daily(), demand.latest_clean_demand(f.demand_records(), f.as_of))


# --- station and regional profiles ------------------------------------------------

def station_degree_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather.station_degree_days(_flow(spark, base_dir).silver_weather())


def station_annual_climate(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather.station_annual_climate(_flow(spark, base_dir).silver_weather())


def station_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _flow(spark, base_dir)
    return weather.station_quality_profile(f.bronze_weather(), f.profile, f.as_of)


def station_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _flow(spark, base_dir)
    return weather.station_catalog(f.silver_weather(), f.boxes())


def weather_duplicate_station_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather.duplicate_station_days(_flow(spark, base_dir).observations())


def regional_monthly_degree_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return regional.regional_monthly_degree_days(_flow(spark, base_dir).regional_daily())


def regional_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return regional.coverage_gaps(_flow(spark, base_dir).regional_daily())


def station_region_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations whose region changed, by a move or by new bounds."""
    f = _flow(spark, base_dir)
    return regional.station_region_changes(f.observations(), f.dated_boxes())


def region_bounds_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional daily weather under today's region bounds and under those of the time."""
    f = _flow(spark, base_dir)
    return regional.region_bounds_replay(f.silver_weather(), f.boxes(), f.dated_boxes(), f.run_ts)


def station_multi_region(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _flow(spark, base_dir)
    return regional.station_multi_region(f.silver_weather(), f.boxes())


def approx_station_count_by_region_year(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _flow(spark, base_dir)
    return regional.approx_station_count(regional.regional_rows(f.silver_weather(), f.boxes()))


def temperature_quantiles_by_region_month(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _flow(spark, base_dir)
    return regional.temperature_quantiles(regional.regional_rows(f.silver_weather(), f.boxes()))


# --- demand profiles --------------------------------------------------------------

def demand_ingest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.ingest_summary(_flow(spark, base_dir).bronze_demand())


def demand_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.duplicate_keys(_flow(spark, base_dir).bronze_demand())


def demand_weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.weekday_profile(_flow(spark, base_dir).silver_demand())


def demand_date_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.date_gaps(_flow(spark, base_dir).silver_demand())


def region_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.name_variants(_flow(spark, base_dir).silver_demand())


def demand_quantiles_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.demand_quantiles(_flow(spark, base_dir).silver_demand())


def demand_revision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.revision_history(_flow(spark, base_dir).demand_records())


def demand_bronze_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """All landed records merged as one load into an empty keyed bronze table."""
    return demand.bronze_upsert(_flow(spark, base_dir).demand_records())


# --- stored API pages -------------------------------------------------------------

def demand_pages_unpack(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.unpack_pages(_flow(spark, base_dir).api_pages())


def demand_raw_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field of every record in the stored API pages, of all types."""
    return pages.record_fields(_flow(spark, base_dir).api_pages())


def demand_page_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.page_completeness(_flow(spark, base_dir).api_pages())


def demand_page_skips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored API pages left out of the unpack, counted per reason."""
    return pages.skipped_page_counts(_flow(spark, base_dir).api_pages())


def demand_pages_bronze_load(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _flow(spark, base_dir)
    return demand.bronze_demand(pages.unpack_pages(f.api_pages()), f.run_ts)


# --- full refreshes -----------------------------------------------------------------

def combined_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh all bronze, silver and gold tables; one row per built table."""
    from gridweather.plans import refresh
    return refresh.combined_refresh(spark, base_dir, _run_day(spark))


def weather_only_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the four weather-only tables; one row per built table."""
    from gridweather.plans import refresh
    return refresh.weather_only_refresh(spark, base_dir, _run_day(spark))


# --- streaming and incremental maintenance ----------------------------------------------

def _stream_source(base_dir: str, name: str) -> str:
    # a glob matching exactly the input, whether it is one file or a folder
    return os.path.join(base_dir, f"{name}.parque[t]")


def _run_stream(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def weather_bronze_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the observations into a fresh bronze table; return the table."""
    from gridweather.streaming import jobs as streams
    run = new_run_dir(spark, "weather_bronze_stream")
    target = os.path.join(run, "bronze")
    _run_stream(streams.weather_bronze_stream(
        spark, _stream_source(base_dir, "observations"), target, os.path.join(run, "checkpoint")))
    return spark.read.parquet(target)


def weather_silver_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the observations through cleaning into a fresh silver table."""
    from gridweather.streaming import jobs as streams
    run = new_run_dir(spark, "weather_silver_stream")
    target = os.path.join(run, "silver")
    _run_stream(streams.weather_silver_stream(
        spark, _stream_source(base_dir, "observations"), target, os.path.join(run, "checkpoint")))
    return spark.read.parquet(target)


def demand_bronze_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landed demand records into a fresh bronze table."""
    from gridweather.streaming import jobs as streams
    run = new_run_dir(spark, "demand_bronze_stream")
    target = os.path.join(run, "bronze")
    _run_stream(streams.demand_bronze_stream(
        spark, _stream_source(base_dir, "demand_records"), target, os.path.join(run, "checkpoint")))
    return spark.read.parquet(target)


def monthly_weather_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintain the monthly station summary from the observation stream."""
    from gridweather.operators.weather import MONTHLY_COLUMNS
    from gridweather.streaming import jobs as streams
    run = new_run_dir(spark, "monthly_weather_stream")
    _run_stream(streams.monthly_weather_stream(
        spark, _stream_source(base_dir, "observations"), run, os.path.join(run, "checkpoint")))
    return read_latest(spark, os.path.join(run, "monthly_weather"), "year").select(*MONTHLY_COLUMNS)


def regional_daily_weather_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintain the regional daily table from the observation stream."""
    from gridweather.streaming import jobs as streams
    f = _flow(spark, base_dir)
    run = new_run_dir(spark, "regional_daily_weather_stream")
    _run_stream(streams.regional_daily_weather_stream(
        spark, _stream_source(base_dir, "observations"), f.boxes(), run,
        os.path.join(run, "checkpoint")))
    return read_latest(spark, os.path.join(run, "regional_daily"), "_year").select(
        *regional.REGIONAL_COLUMNS)


def station_spell_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintain the cold spells and heat waves of every station from the observation stream."""
    from gridweather.streaming import jobs as streams
    warehouse = Warehouse(spark, spark.conf.get("spark.sql.warehouse.dir"), "gridweather_spells")
    _run_stream(streams.station_spell_stream(
        spark, _stream_source(base_dir, "observations"), warehouse,
        os.path.join(new_run_dir(spark, "station_spell_stream"), "checkpoint")))
    return warehouse.read("gold", "station_spells")

"""Shared lazy flows from the raw inputs to the bronze, silver and gold tables.

Each function returns a lazy DataFrame over the inputs in ``base_dir``; the
jobs and the refresh plans compose them.  Dated rules use ``as_of`` and the
audit columns use ``run_ts`` (midnight UTC of ``as_of`` by default), so a
rerun over the same inputs gives identical tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from gridweather import config
from gridweather.functions.regions import DatedRegionBoxes, RegionBoxes
from gridweather.operators import demand, regional, weather
from gridweather.sources import inputs


@dataclass
class Flow:
    """Inputs of one run plus its pinned clock."""

    spark: SparkSession
    base_dir: str
    as_of: dt.date = config.SNAPSHOT_AS_OF
    run_ts: dt.datetime = field(default=None)
    profile: config.Profile = config.COMBINED
    demand_cap_mwh: float = config.DEMAND_CAP_MWH
    _boxes: RegionBoxes | None = field(default=None, init=False, repr=False)

    def __post_init__(self):
        if self.run_ts is None:
            self.run_ts = config.snapshot_run_ts(self.as_of)

    # raw inputs -----------------------------------------------------------
    def observations(self) -> DataFrame:
        return inputs.read_observations(
            self.spark, inputs.input_path(self.base_dir, "observations"))

    def observation_deliveries(self) -> DataFrame:
        return inputs.read_input(self.spark, self.base_dir, "observation_deliveries")

    def demand_records(self) -> DataFrame:
        return inputs.read_input(self.spark, self.base_dir, "demand_records")

    def api_pages(self) -> DataFrame:
        return inputs.read_input(self.spark, self.base_dir, "api_pages")

    def boxes(self) -> RegionBoxes:
        if self._boxes is None:
            self._boxes = RegionBoxes.from_df(
                inputs.read_input(self.spark, self.base_dir, "region_boxes"))
        return self._boxes

    def dated_boxes(self) -> DatedRegionBoxes:
        return DatedRegionBoxes.from_df(
            inputs.read_input(self.spark, self.base_dir, "region_box_history"))

    # weather --------------------------------------------------------------
    def bronze_weather(self) -> DataFrame:
        return weather.bronze_observations(self.observations(), self.run_ts)

    def silver_weather(self) -> DataFrame:
        return weather.silver_observations(self.bronze_weather(), self.run_ts, self.profile,
                                           self.as_of)

    # demand ---------------------------------------------------------------
    def bronze_demand(self) -> DataFrame:
        return demand.bronze_demand(self.demand_records(), self.run_ts)

    def silver_demand(self) -> DataFrame:
        return demand.silver_demand(self.bronze_demand(), self.run_ts, self.as_of, self.demand_cap_mwh)

    # gold -----------------------------------------------------------------
    def regional_daily(self, since: dt.date | None = config.REGIONAL_SINCE) -> DataFrame:
        return regional.regional_daily_weather(self.silver_weather(), self.boxes(), self.run_ts, since)

    def weather_energy_daily(self, since: dt.date | None = config.REGIONAL_SINCE) -> DataFrame:
        return regional.weather_demand(self.regional_daily(since), self.silver_demand(), self.run_ts)

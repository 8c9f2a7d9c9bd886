"""Weather history that takes in late and corrected reports.

The history and the regional daily table are stored.  A merge writes both anew, each to a
folder of its own, and lists the published region-days that it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.operators import regional, weather
from gridweather.operators.deliveries import as_history, changed_regional_days, merge_deliveries
from gridweather.plans.flows import Flow
from gridweather.plans.refresh import REGIONAL_DAILY, TableSpec
from gridweather.sources.tables import Warehouse

PREFIX = "gridweather_history"
HISTORY = TableSpec("weather_delivery_merge", "bronze", "weather_history",
                    "Daily station observations with the arrival time of delivered ones")
CHANGES = TableSpec("weather_delivery_merge", "gold", "regional_daily_weather_changes",
                    "Region-days that the last merge of weather deliveries changed")


class WeatherHistory:
    """The stored history and its regional daily table; ``flow`` gives region boxes and clock."""

    def __init__(self, flow: Flow, prefix: str = PREFIX):
        self.flow = flow
        self.warehouse = Warehouse(flow.spark, flow.spark.conf.get("spark.sql.warehouse.dir"), prefix)
        self.warehouse.ensure_layers()

    def _store(self, spec: TableSpec, table: DataFrame) -> DataFrame:
        return self.warehouse.materialize(table, spec.layer, spec.table, spec.comment)

    def _regional(self, history: DataFrame) -> DataFrame:
        flow = self.flow
        silver = weather.silver_observations(
            weather.bronze_observations(history, flow.run_ts), flow.run_ts, flow.profile, flow.as_of)
        return regional.regional_daily_weather(silver, flow.boxes(), flow.run_ts)

    def read(self) -> DataFrame:
        return self.warehouse.read(HISTORY.layer, HISTORY.table)

    def regional_daily(self) -> DataFrame:
        return self.warehouse.read(REGIONAL_DAILY.layer, REGIONAL_DAILY.table)

    def start(self, observations: DataFrame) -> None:
        """Begin with a snapshot, in place of any earlier history."""
        self._store(REGIONAL_DAILY, self._regional(self._store(HISTORY, as_history(observations))))

    def merge(self, deliveries: DataFrame) -> DataFrame:
        """Merge deliveries; returns the region-days whose published weather changes.

        Only the days that deliveries name are aggregated again.  After a stop part-way, merging
        the same deliveries once more completes both tables.
        """
        before = self.regional_daily()
        history = self._store(HISTORY, merge_deliveries(self.read(), deliveries))
        # one row per calendar day at most, so the list of days is always small
        days = F.broadcast(deliveries.select("date").distinct())
        again = self._regional(history.join(days, "date", "left_semi"))
        after = self._store(REGIONAL_DAILY, before.join(days, "date", "left_anti").unionByName(again))
        changes = changed_regional_days(before.join(days, "date", "left_semi"), after.join(days, "date", "left_semi"))
        return self._store(CHANGES, changes)


def weather_delivery_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region-days that change when all deliveries are merged into the snapshot."""
    flow = Flow(spark, base_dir)
    history = WeatherHistory(flow)
    history.start(flow.observations())
    return history.merge(flow.observation_deliveries())

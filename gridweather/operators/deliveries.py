"""Merging late and corrected weather reports into the stored history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL = ("arrived_at", "delivery_id")


def as_history(observations: DataFrame) -> DataFrame:
    """A weather snapshot as history: its reports have no arrival time of their own."""
    return observations.withColumns({
        "arrived_at": F.lit(None).cast("timestamp"), "delivery_id": F.lit(None).cast("long")})


def merge_deliveries(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """History with each delivered station-day as its latest delivery reports it.

    The latest delivery (by arrival, then id) replaces all other rows of its station and day, or
    adds the day.  Delivered rows keep their arrival time and id, so the result does not depend
    on how deliveries are batched, on their order, or on repeats.

    Only deliveries are ranked.  The snapshot's rows are read once and filtered by an anti-join
    on the delivered station-days.
    """
    delivered = history.where("delivery_id is not null").unionByName(deliveries.select(*history.columns))
    latest = Window.partitionBy("station", "date").orderBy(*(F.col(name).desc() for name in ARRIVAL))
    kept = delivered.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").drop("_rank")
    untouched = history.where("delivery_id is null").join(
        kept.select("station", "date"), ["station", "date"], "left_anti").select(*history.columns)
    return untouched.unionByName(kept)


def changed_regional_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Region-days that only one of two regional daily tables has, or that differ in any measure.

    ``status`` is ``new``, ``gone`` or ``changed``; the time of creation doesn't count.
    """
    key = ["date", "energy_region"]
    shown = {"station_count": "station_count", "avg_temp_c": "avg_temp_c",
             "heating_degree_days": "hdd", "cooling_degree_days": "cdd"}
    measures = [name for name in before.columns if name not in (*key, "_created_at")]

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(*key, F.struct(*measures).alias(name))

    def differs(name: str) -> Column:
        return ~F.col("old")[name].eqNullSafe(F.col("new")[name])

    both = side(before, "old").join(side(after, "new"), key, "full_outer")
    status = (F.when(F.col("old").isNull(), F.lit("new")).when(F.col("new").isNull(), F.lit("gone"))
              .when(reduce(Column.__or__, map(differs, measures)), F.lit("changed")))
    return both.withColumn("status", status).where("status is not null").select(
        *key, "status", *(F.col(when)[name].alias(f"{when}_{short}")
                          for name, short in shown.items() for when in ("old", "new")))

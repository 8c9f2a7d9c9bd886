"""Declarative data-quality rules (expectations).

A rule is a named boolean column with an action: ``drop`` removes failing
rows from the cleaned table, ``warn`` keeps them and only counts them.  Only
a TRUE test passes: a null test counts as failed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridweather import config


@dataclass(frozen=True)
class Rule:
    name: str
    action: str  # "drop" or "warn"
    test: Callable[[], Column]

    def passes(self) -> Column:
        """True when the rule holds; null tests become False."""
        return F.coalesce(self.test(), F.lit(False))


def weather_rules(profile: config.Profile, as_of: dt.date) -> list[Rule]:
    """Weather rules over bronze columns (raw integer tenths)."""
    lo_max, hi_max = config.TEMP_MAX_RANGE_TENTHS
    lo_min, hi_min = config.TEMP_MIN_RANGE_TENTHS
    tmax, tmin = F.col("temp_max"), F.col("temp_min")
    return [
        Rule("valid_date", "warn",
             lambda: F.col("date").between(F.lit(profile.date_floor), F.lit(as_of))),
        Rule("valid_temp_max_range", "drop",
             lambda: tmax.isNull() | tmax.between(F.lit(lo_max), F.lit(hi_max))),
        Rule("valid_temp_min_range", "drop",
             lambda: tmin.isNull() | tmin.between(F.lit(lo_min), F.lit(hi_min))),
        Rule("temp_max_gte_min", "drop",
             lambda: tmax.isNull() | tmin.isNull() | (tmax >= tmin)),
    ]


def demand_rules(as_of: dt.date, cap_mwh: float = config.DEMAND_CAP_MWH) -> list[Rule]:
    """Demand rules over bronze demand columns; demand of ``cap_mwh`` a day or more is implausible."""
    d = F.col("demand_mwh")
    return [
        Rule("valid_demand", "drop",
             lambda: (d > F.lit(0.0)) & (d < F.lit(float(cap_mwh)))),
        Rule("valid_date", "warn",
             lambda: F.col("date").between(F.lit(config.DEMAND_DATE_FLOOR), F.lit(as_of))),
    ]


def drop_rules(rules: list[Rule]) -> list[Rule]:
    return [r for r in rules if r.action == "drop"]


def keep_condition(rules: list[Rule]) -> Column:
    """True for rows that pass every drop rule."""
    cond = F.lit(True)
    for r in drop_rules(rules):
        cond = cond & r.passes()
    return cond


def apply_expectations(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows that pass every drop rule; warn rules keep their rows."""
    return df.filter(keep_condition(rules))


def rejected_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows that fail at least one drop rule."""
    return df.filter(~keep_condition(rules))


def failed_rule_names(rules: list[Rule]) -> Column:
    """Array of the drop rules a row fails, in rule order."""
    names = [F.when(~r.passes(), F.lit(r.name)) for r in drop_rules(rules)]
    return F.array_compact(F.array(*names))


def expectation_report(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule: ``rule, action, passed, failed``.

    All rules are counted in a single aggregation pass (partial counts are
    combined map-side), then unpivoted into one row per rule.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(r.passes()).alias(f"_p{i}") for i, r in enumerate(rules)]
    counts = df.agg(*aggs)
    per_rule = [
        F.struct(
            F.lit(r.name).alias("rule"),
            F.lit(r.action).alias("action"),
            F.col(f"_p{i}").alias("passed"),
            (F.col("_n") - F.col(f"_p{i}")).alias("failed"),
        )
        for i, r in enumerate(rules)
    ]
    return counts.select(F.inline(F.array(*per_rule)))


REPORT_SCHEMA = T.StructType([
    T.StructField("rule", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("passed", T.LongType()),
    T.StructField("failed", T.LongType()),
])


class ObservedRules:
    """Rule counts gathered while another job reads the rows.

    ``attach`` returns ``df`` with an observation of every rule; once an
    action over the returned DataFrame (typically the silver write) has
    finished, ``report`` gives the same rows as :func:`expectation_report`
    without a separate scan of the input.
    """

    def __init__(self, rules: list[Rule], name: str):
        self.rules = rules
        self.observation = Observation(name)

    def attach(self, df: DataFrame) -> DataFrame:
        metrics = [F.count(F.lit(1)).alias("_n")]
        metrics += [F.count_if(r.passes()).alias(f"_p{i}") for i, r in enumerate(self.rules)]
        return df.observe(self.observation, *metrics)

    def report(self, spark: SparkSession) -> DataFrame:
        values = self.observation.get
        n = values["_n"]
        rows = [(r.name, r.action, values[f"_p{i}"], n - values[f"_p{i}"])
                for i, r in enumerate(self.rules)]
        return spark.createDataFrame(rows, REPORT_SCHEMA)

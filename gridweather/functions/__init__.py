"""Column-level building blocks: every function returns a ``Column``."""

from gridweather.functions.bands import band
from gridweather.functions.dates import calendar_features, month_start_ts, parse_period
from gridweather.functions.measures import (
    completeness_score,
    exact_mean,
    exact_sum,
    half_up,
    parse_decimal_number,
    tenths_to_unit,
)
from gridweather.functions.regions import RegionBoxes

__all__ = [
    "RegionBoxes",
    "band",
    "calendar_features",
    "completeness_score",
    "exact_mean",
    "exact_sum",
    "half_up",
    "month_start_ts",
    "parse_decimal_number",
    "parse_period",
    "tenths_to_unit",
]

"""Constants that define the workload's semantics.

The values below are the published thresholds of the weather and demand
flows: rule bounds, the degree-day base, the band schemes of the analyses
and the source labels written into the audit columns.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

UTC = dt.timezone.utc

# Day on which the bundled input snapshot was taken.  Jobs that evaluate a
# "today"-relative rule use it so that reruns over the snapshot reproduce
# the same tables.
SNAPSHOT_AS_OF = dt.date(2025, 10, 31)


def snapshot_run_ts(as_of: dt.date = SNAPSHOT_AS_OF) -> dt.datetime:
    """Run timestamp used with ``as_of``: midnight UTC of that day."""
    return dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=UTC)


# Audit labels written to ``_source`` by the bronze loads.
WEATHER_SOURCE_LABEL = "station_observations"
DEMAND_SOURCE_LABEL = "eia_api"

# Respondent codes of the grid regions whose demand is fetched.
GRID_REGIONS = ("PJM", "CISO", "MISO", "ERCO", "SWPP", "NYIS", "ISNE", "BPAT", "FPL", "TVA")

# Weather rules, in tenths of a degree Celsius; bounds are inclusive.
TEMP_MAX_RANGE_TENTHS = (-800, 600)
TEMP_MIN_RANGE_TENTHS = (-900, 500)

# Demand rule: 0 < demand_mwh < cap, both bounds strict.
DEMAND_CAP_MWH = 1_000_000.0

# Degree-day base temperature in degrees Celsius.
DEGREE_DAY_BASE_C = 18

# First day used by the regional daily weather table.
REGIONAL_SINCE = dt.date(2020, 1, 1)

# Region-days need at least this many distinct stations to join demand.
MIN_STATIONS = 5

# Default lower date bound of the analyses.
ANALYSIS_SINCE = dt.date(2023, 1, 1)

# Trailing window of the recent-weather dashboard: as_of - 30 .. as_of.
RECENT_DAYS = 30


@dataclass(frozen=True)
class Profile:
    """One flavour of the weather pipeline.

    ``combined`` feeds the weather-and-demand tables and warns on rows dated
    before 2020; ``weather_only`` keeps the full history and warns only on
    rows dated before 1900.  Drop rules are identical.
    """

    name: str
    date_floor: dt.date


COMBINED = Profile("combined", dt.date(2020, 1, 1))
WEATHER_ONLY = Profile("weather_only", dt.date(1900, 1, 1))

DEMAND_DATE_FLOOR = dt.date(2000, 1, 1)

# Temperature bands of the analyses.  Each scheme lists (operator, threshold,
# label) in the order they are tested; the final label takes everything else,
# null included.
PEAK_DAY_BANDS = (
    ("<", 32, "Extreme Cold"),
    ("<", 50, "Cold"),
    (">", 90, "Extreme Heat"),
    (">", 75, "Hot"),
)
PEAK_DAY_DEFAULT = "Moderate"

EXTREME_BANDS = (
    ("<", 20, "Extreme Cold"),
    (">", 95, "Extreme Heat"),
)
EXTREME_DEFAULT = "Normal"

RAIN_BANDS = (
    ("=", 0, "No Rain"),
    ("<", 5, "Light Rain"),
    ("<", 20, "Moderate Rain"),
)
RAIN_DEFAULT = "Heavy Rain"

CONDITION_BANDS = (
    ("<", 32, "Extreme Cold"),
    (">", 90, "Extreme Heat"),
)
CONDITION_DEFAULT = "Moderate"

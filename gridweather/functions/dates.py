"""Date helpers: period parsing, month starts and calendar features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DASHED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DASHED_WITH_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ].+"
_COMPACT = r"^[0-9]{8}$"
_ORDINAL = r"^[0-9]{7}$"


def parse_period(period: Column) -> Column:
    """Parse a demand-feed period string into a date, never failing.

    Accepted forms: ``yyyyMMdd``, ``yyyy-MM-dd``, ``yyyyDDD`` (year and day
    of year) and ``yyyy-MM-dd`` followed by ``T`` or a space and more text.
    Impossible days, padded strings, other forms and null give null.
    """
    return (
        F.when(period.rlike(_COMPACT), F.try_to_date(period, "yyyyMMdd"))
        .when(period.rlike(_DASHED), F.try_to_date(period, "yyyy-MM-dd"))
        .when(period.rlike(_ORDINAL), F.try_to_date(period, "yyyyDDD"))
        .when(
            period.rlike("(?s)" + _DASHED_WITH_TIME),
            F.try_to_date(F.substring(period, 1, 10), "yyyy-MM-dd"),
        )
    )


def month_start_ts(year: Column, month: Column) -> Column:
    """Midnight UTC of the first day of a month, as a timestamp.

    Built from the epoch day, so the instant does not depend on the
    session time zone.
    """
    first_day = F.make_date(year, month, F.lit(1))
    return F.timestamp_seconds(F.unix_date(first_day).cast("long") * F.lit(86400))


def calendar_features(date: Column) -> dict[str, Column]:
    """Day of week (1 = Sunday), month and a 0/1 weekend flag."""
    dow = F.dayofweek(date)
    return {
        "day_of_week": dow,
        "month": F.month(date),
        "is_weekend": F.when(dow.isin(1, 7), F.lit(1)).otherwise(F.lit(0)),
    }

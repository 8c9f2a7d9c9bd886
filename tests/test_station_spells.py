"""Station spells from a stream, and breaks in station series."""

import datetime as dt
import os
import random
import tempfile

import pytest

from gridweather import config
from gridweather.operators import climate


def test_late_row_splits_and_joins_spells(spark):
    cold, mild = (-200, 1), (200, 1)
    def spells(*days):
        rows = [("S", dt.date(2023, 1, d + 1), *day) for d, day in enumerate(days) if day]
        got = climate.station_spells(spark.createDataFrame(rows, "station string, date date, mid2 long, n long"))
        return sorted((r.first_date.day, r.last_date.day, r.days, r.extreme_temp_f) for r in got.collect())
    assert spells(cold, None, cold) == [(1, 1, 1, 14.0), (3, 3, 1, 14.0)]
    assert spells(cold, cold, cold) == [(1, 3, 3, 14.0)]
    assert spells(cold, mild, (-260, 1)) == [(1, 1, 1, 14.0), (3, 3, 1, 8.6)]

"""Climate analyses on small made-up tables."""

import datetime as dt

from gridweather.operators import climate


def test_spells_end_at_missing_and_normal_days(spark):
    jan = [dt.date(2024, 1, d) for d in range(1, 10)]
    cold, mild = -10.0, 5.0
    regional = spark.createDataFrame(
        [(jan[0], "PJM", 9, cold), (jan[1], "PJM", 9, cold - 1), (jan[3], "PJM", 9, cold),
         (jan[4], "PJM", 9, mild), (jan[5], "PJM", 9, 36.0), (jan[6], "PJM", 4, 36.0)],
        "date date, energy_region string, station_count long, avg_temp_c double")
    demand = spark.createDataFrame(
        [(jan[0], "PJM", 10.0), (jan[0], "PJM", 40.0), (jan[1], "PJM", 10.0)],
        "date date, region_code string, demand_mwh double")
    got = [tuple(r) for r in climate.weather_spells(regional, demand).orderBy("first_date").collect()]
    assert got == [
        ("PJM", "Extreme Cold", jan[0], jan[1], 2, 12.2, 20.0, 40.0),
        ("PJM", "Extreme Cold", jan[3], jan[3], 1, 14.0, None, None),
        ("PJM", "Extreme Heat", jan[5], jan[5], 1, 96.8, None, None)]


def test_anomalies_use_only_the_normal_years(spark):
    monthly = spark.createDataFrame(
        [("A", 1990, 1, 50.0, 1.0), ("A", 1991, 1, 1.0, None), ("A", 2020, 1, 2.1, None),
         ("A", 2021, 1, None, 3.0), ("B", 2021, 1, 4.0, 0.0)],
        "station string, year int, month int, avg_temp_c double, total_precipitation_mm double")
    got = {(r.station, r.year): (r.normal_temp_c, r.temp_anomaly_c, r.normal_precipitation_mm, r.normal_years)
           for r in climate.station_anomalies(monthly).collect()}
    # the normal of 1.55 rounds away from zero, and anomalies use it unrounded
    assert got == {("A", 1990): (1.6, 48.5, None, 2), ("A", 1991): (1.6, -0.6, None, 2),
                   ("A", 2020): (1.6, 0.6, None, 2), ("A", 2021): (1.6, None, None, 2),
                   ("B", 2021): (None, None, None, 0)}

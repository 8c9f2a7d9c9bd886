"""Return levels, demand curves and similar days against plain versions."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from gridweather.operators import capacity

REGIONAL = "energy_region string, date date, station_count long, avg_temp_c double"


def quantile(shape, scale, place, p):
    return place + scale * (1 - (-math.log(p)) ** shape) / shape


def l_moments(values):
    """First three L-moments of sorted values that stand for equal shares of a distribution."""
    n, x = len(values), np.asarray(values)
    i = np.arange(n)
    b = [x.mean(), (x * i).sum() / (n * (n - 1)), (x * i * (i - 1)).sum() / (n * (n - 1) * (n - 2))]
    return b[0], 2 * b[1] - b[0], 6 * b[2] - 6 * b[1] + b[0]


@pytest.mark.parametrize("shape", [-0.3, -0.05, 0.2, 0.9])
def test_levels_of_a_known_distribution_are_recovered(shape):
    steps = (np.arange(400_000) + 0.5) / 400_000
    moments = l_moments([quantile(shape, 2.0, 30.0, p) for p in steps])
    got = capacity.extreme_value_levels(*moments)
    assert got == pytest.approx([quantile(shape, 2.0, 30.0, 1 - 1 / y) for y in (10, 50, 100)], rel=2e-3)


def test_levels_pass_smoothly_through_the_gumbel_case():
    skewness = 2 * math.log(3) / math.log(2) - 3
    plain = [1 + 2 / math.log(2) * (-0.5772156649015329 - math.log(-math.log(1 - 1 / y))) for y in (10, 50, 100)]
    for off in (0, 1e-12, -1e-7, 1e-7):
        assert capacity.extreme_value_levels(1, 2, 2 * (skewness + off)) == pytest.approx(plain, rel=1e-5)


def test_return_levels_use_whole_years_only(spark):
    rng, rows, hot, cold = random.Random(3), [], [], []
    for year in range(1990, 2010):
        temps = [round(rng.uniform(-20, 35), 1) for _ in range(12)]
        rows += [("PJM", dt.date(year, m + 1, 5), 5, t) for m, t in enumerate(temps)]
        hot.append(max(temps))
        cold.append(-min(temps))
    rows += [("PJM", dt.date(2011, m, 5), 9, 90.0) for m in range(1, 12)]    # no December
    rows += [("PJM", dt.date(1995, 7, 6), 4, 80.0)]                          # too few stations
    rows += [("TVA", dt.date(y, m, 1), 5, 10.0 + y % 2) for y in (2001, 2002, 2003) for m in range(1, 13)]
    got = {(r.region, r.measure): tuple(r)[2:] for r in
           capacity.return_levels(spark.createDataFrame(rows, REGIONAL)).collect()}
    assert got["PJM", "hot"] == pytest.approx((20, *capacity.extreme_value_levels(*l_moments(sorted(hot)))))
    assert got["PJM", "cold"] == pytest.approx(
        (20, *(-v for v in capacity.extreme_value_levels(*l_moments(sorted(cold))))))
    assert got["TVA", "hot"] == got["TVA", "cold"] == (3, None, None, None)
    assert capacity.return_levels(spark.createDataFrame([], REGIONAL)).count() == 0


def test_never_falling_fit_equals_the_greatest_of_least_means():
    rng = random.Random(5)
    for n in (0, 1, 2, 9, 30):
        y, w = [rng.randint(0, 9) for _ in range(n)], [rng.randint(1, 4) for _ in range(n)]
        mean = lambda a, b: sum(v * u for v, u in zip(y[a:b], w[a:b])) / sum(w[a:b])
        want = [max(min(mean(a, b) for b in range(i + 1, n + 1)) for a in range(i + 1)) for i in range(n)]
        assert capacity.never_falling(y, w) == pytest.approx(want)


def test_similar_days_equal_a_search_over_all_earlier_days(spark):
    rng, first = random.Random(7), dt.date(2023, 1, 1)
    dates = [first + dt.timedelta(d) for d in range(400) if d % 37]
    temps = {d: round(rng.uniform(-2, 2), 1) for d in dates}                 # few values, so many ties
    regional = spark.createDataFrame([("PJM", d, 5, t) for d, t in temps.items()]
                                     + [("TVA", first, 5, 1.0), ("PJM", dt.date(2022, 1, 1), 4, 1.0)], REGIONAL)
    demand = spark.createDataFrame([("PJM", d, float(i)) for i, d in enumerate(dates)] + [("TVA", first, 1.0)],
                                   "region_code string, date date, demand_mwh double")
    want = []
    for i in range(2, len(dates)):
        def apart(j):
            return sum(round(10 * (temps[dates[i - s]] - temps[dates[j - s]])) ** 2 for s in range(3))
        earlier = [j for j in range(2, i) if (dates[i].weekday() > 4) == (dates[j].weekday() > 4)]
        for rank, j in enumerate(sorted(earlier, key=lambda j: (apart(j), -j))[:5], 1):
            want.append(("PJM", dates[i], rank, dates[j], pytest.approx(math.sqrt(apart(j) / 3) / 10), float(i), float(j)))
    got = capacity.similar_past_days(regional, demand).orderBy("date", "rank").collect()
    assert [tuple(r) for r in got] == want

"""Every job with an equivalent DuckDB statement returns the same rows."""

import pytest

from gridweather.plans import jobs
from gridweather.plans.duckdb_sql import EQUIVALENT_SQL
from tests.compare import diff_rows
from tests.conftest import duck

NAMES = sorted(EQUIVALENT_SQL)


@pytest.fixture(scope="module")
def con(sf_mid):
    return duck(sf_mid)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf_mid, con, name):
    df = getattr(jobs, name)(spark, sf_mid)
    cur = con.execute(EQUIVALENT_SQL[name])
    assert df.columns == [d[0] for d in cur.description]
    problems = diff_rows(df.collect(), cur.fetchall(), rel=1e-6 if "corr" in name or "normalized" in name else 1e-9)
    assert not problems, "\n".join(problems)


# Sort keys of the ordered results.  Rows that tie on the key (repeated
# demand records) may come in either order, so only the keys are compared
# in order; whole rows are compared as multisets above.
SORTED = {
    "demand_temperature_correlation": ["region"],
    "correlation_ranking": ["correlation", "region"],
    "seasonal_patterns": ["region", "year", "quarter"],
    "heating_cooling_split": ["pct_heating", "region"],
    "forecast_features": ["region", "date", "target_demand"],
    "peak_demand_days": ["demand_mwh", "region", "date"],
    "peak_demand_conditions": ["demand_mwh", "region", "date"],
    "demand_ingest_summary": ["region_name"],
}


@pytest.mark.parametrize("name", sorted(SORTED))
def test_row_order_matches_sql(spark, sf_mid, con, name):
    keys = SORTED[name]
    rows = getattr(jobs, name)(spark, sf_mid).select(*keys).collect()
    cur = con.execute(EQUIVALENT_SQL[name])
    cols = [d[0] for d in cur.description]
    expected = [tuple(r[cols.index(k)] for k in keys) for r in cur.fetchall()]
    problems = diff_rows(rows, expected, rel=1e-6, ordered=True)
    assert not problems, "\n".join(problems)

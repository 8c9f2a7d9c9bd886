import os
import tempfile

from gridweather.__main__ import job_names, main


def test_cli_writes_a_job_result(spark, sf_small):
    assert "weather_energy_daily" in job_names() and "combined_refresh" in job_names()
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "heating_share")
    assert main(["heating_share", sf_small, "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["region", "annual_hdd", "annual_cdd", "pct_heating"]

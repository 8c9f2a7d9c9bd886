"""Equivalent DuckDB SQL for the jobs in :mod:`gridweather.plans.jobs`.

Each constant computes the same result as the job of the same name, over
views named after the raw inputs (``observations``, ``demand_records``,
``api_pages``, ``region_boxes``).  The SQL is written independently of the
Spark code: region assignment is a correlated lookup of the first box, and
rounded means use integer arithmetic (``sign(n) * ((2|n| + d) // 2d)``), so
the two implementations check each other.  Dated rules use the snapshot
day 2025-10-31, and audit timestamps are midnight UTC of that day.
"""

from __future__ import annotations


def _rq(num: str, den: str, places: int) -> str:
    """SQL for num/den rounded half away from zero to ``places``, as a double."""
    k = 10 ** places
    return (
        f"(CASE WHEN ({den}) > 0 THEN CAST(sign({num}) * ((2 * {k} * abs({num}) + ({den})) "
        f"// (2 * ({den}))) AS DOUBLE) / {k} END)"
    )


RUN_TS = "TIMESTAMPTZ '2025-10-31 00:00:00+00'"
AS_OF = "DATE '2025-10-31'"

PARSE_PERIOD_EXPR = """CASE
  WHEN regexp_full_match(period, '[0-9]{8}') THEN CAST(try_strptime(period, '%Y%m%d') AS DATE)
  WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN CAST(try_strptime(period, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(period, '[0-9]{7}')
    AND CAST(substr(period, 5, 3) AS INTEGER) BETWEEN 1
      AND CAST(dayofyear(make_date(CAST(substr(period, 1, 4) AS INTEGER), 12, 31)) AS INTEGER)
    THEN CAST(make_date(CAST(substr(period, 1, 4) AS INTEGER), 1, 1)
      + (CAST(substr(period, 5, 3) AS INTEGER) - 1) AS DATE)
  WHEN regexp_matches(period, '(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ].+')
    THEN CAST(try_strptime(substr(period, 1, 10), '%Y-%m-%d') AS DATE)
END"""

VALUE_EXPR = (
    "CASE WHEN regexp_full_match(trim(value), "
    "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim(value) AS DOUBLE) END"
)

WEATHER_KEEP = """(temp_max IS NULL OR temp_max BETWEEN -800 AND 600)
  AND (temp_min IS NULL OR temp_min BETWEEN -900 AND 500)
  AND (temp_max IS NULL OR temp_min IS NULL OR temp_max >= temp_min)"""

# Silver weather in raw tenths (t_*) next to the published double columns.
SILVER_WEATHER_CTE = f"""silver AS (
  SELECT station, date, name AS station_name, latitude, longitude, elevation,
    CAST(temp_max AS DOUBLE) / 10 AS temp_max_c, CAST(temp_min AS DOUBLE) / 10 AS temp_min_c,
    CAST(precipitation AS DOUBLE) / 10 AS precipitation_mm,
    CAST(snowfall AS DOUBLE) / 10 AS snowfall_cm, snow_depth AS snow_depth_mm,
    temp_max_attrs, temp_min_attrs, precipitation_attrs, snowfall_attrs, snow_depth_attrs,
    CAST((temp_max IS NOT NULL)::INT + (temp_min IS NOT NULL)::INT
      + (precipitation IS NOT NULL)::INT AS INTEGER) AS data_quality_score,
    group_ AS station_group, {RUN_TS} AS _ingested_at, {RUN_TS} AS _processed_at,
    temp_max AS t_max, temp_min AS t_min, precipitation AS t_prcp, snowfall AS t_snow
  FROM observations WHERE {WEATHER_KEEP})"""

BRONZE_DEMAND_CTE = f"""bronze_demand AS (
  SELECT {PARSE_PERIOD_EXPR} AS date, respondent AS region_code,
    respondent_name AS region_name, type AS data_type, type_name AS data_type_name,
    {VALUE_EXPR} AS demand_mwh, value_units AS units,
    {RUN_TS} AS _ingested_at, 'eia_api' AS _source, fetched_at
  FROM demand_records WHERE type = 'D')"""

SILVER_DEMAND_CTE = f"""{BRONZE_DEMAND_CTE},
silver_demand AS (
  SELECT date, region_code, region_name, demand_mwh, units, _ingested_at,
    {RUN_TS} AS _processed_at,
    CAST(round(demand_mwh * 100) AS HUGEINT) AS d_cents
  FROM bronze_demand WHERE demand_mwh > 0 AND demand_mwh < 1000000)"""

POINT_REGION_CTE = """points AS (
  SELECT DISTINCT latitude, longitude FROM observations),
point_region AS (
  SELECT p.latitude, p.longitude, coalesce((
    SELECT b.region_code FROM region_boxes b
    WHERE p.latitude BETWEEN b.lat_min AND b.lat_max
      AND p.longitude BETWEEN b.lon_min AND b.lon_max
    ORDER BY b.priority LIMIT 1), 'OTHER') AS energy_region
  FROM points p)"""

REGIONAL_ROWS_CTE = f"""{SILVER_WEATHER_CTE},
{POINT_REGION_CTE},
regional_rows AS (
  SELECT s.*, r.energy_region, s.t_max + s.t_min AS mid2
  FROM silver s JOIN point_region r
    ON s.latitude = r.latitude AND s.longitude = r.longitude
  WHERE s.date >= DATE '2020-01-01' AND s.t_max IS NOT NULL AND s.t_min IS NOT NULL
    AND r.energy_region <> 'OTHER')"""

REGIONAL_CTE = f"""{REGIONAL_ROWS_CTE},
regional AS (
  SELECT date, energy_region, count(DISTINCT station) AS station_count,
    {_rq("sum(mid2)", "20 * count(*)", 1)} AS avg_temp_c,
    min(temp_min_c) AS min_temp_c, max(temp_max_c) AS max_temp_c,
    {_rq("sum(t_prcp)", "10 * count(t_prcp)", 2)} AS avg_precipitation_mm,
    {_rq("sum(greatest(360 - mid2, 0))", "20 * count(*)", 1)} AS heating_degree_days,
    {_rq("sum(greatest(mid2 - 360, 0))", "20 * count(*)", 1)} AS cooling_degree_days,
    {RUN_TS} AS _created_at
  FROM regional_rows GROUP BY date, energy_region)"""

# demand / degree day rounded to whole units: both exact in hundredths and tenths.
WED_CTE = f"""{REGIONAL_CTE},
{SILVER_DEMAND_CTE},
wed AS (
  SELECT w.date, w.energy_region AS region, w.station_count, w.avg_temp_c, w.min_temp_c,
    w.max_temp_c, w.avg_precipitation_mm, w.heating_degree_days, w.cooling_degree_days,
    d.demand_mwh,
    {_rq("CAST(round(w.avg_temp_c * 10) AS HUGEINT) * 18 + 3200", "100", 1)} AS avg_temp_f,
    CASE WHEN w.heating_degree_days > 0 THEN
      {_rq("d.d_cents", "CAST(round(w.heating_degree_days * 10) AS HUGEINT) * 10", 0)} END
      AS demand_per_hdd,
    CASE WHEN w.cooling_degree_days > 0 THEN
      {_rq("d.d_cents", "CAST(round(w.cooling_degree_days * 10) AS HUGEINT) * 10", 0)} END
      AS demand_per_cdd,
    {RUN_TS} AS _created_at,
    d.d_cents,
    CAST(round(w.avg_temp_c * 10) AS HUGEINT) AS t10,
    CAST(round(w.heating_degree_days * 10) AS HUGEINT) AS h10,
    CAST(round(w.cooling_degree_days * 10) AS HUGEINT) AS c10
  FROM regional w JOIN silver_demand d
    ON w.date = d.date AND w.energy_region = d.region_code
  WHERE w.station_count >= 5)"""

WED_COLUMNS = """date, region, station_count, avg_temp_c, min_temp_c, max_temp_c,
  avg_precipitation_mm, heating_degree_days, cooling_degree_days, demand_mwh, avg_temp_f,
  demand_per_hdd, demand_per_cdd, _created_at"""

WEATHER_ENERGY_DAILY_SQL = f"WITH {WED_CTE} SELECT {WED_COLUMNS} FROM wed"

REGIONAL_DAILY_WEATHER_SQL = f"WITH {REGIONAL_CTE} SELECT * FROM regional"


def _nan_null(expr: str) -> str:
    return f"(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END)"


DEMAND_TEMPERATURE_CORRELATION_SQL = f"""WITH {WED_CTE}
SELECT region,
  {_nan_null("corr(avg_temp_c, demand_mwh)")} AS temp_demand_correlation,
  {_nan_null("corr(heating_degree_days, demand_mwh)")} AS hdd_demand_correlation,
  {_nan_null("corr(cooling_degree_days, demand_mwh)")} AS cdd_demand_correlation,
  count(*) AS days_analyzed
FROM wed WHERE date >= DATE '2023-01-01' GROUP BY region ORDER BY region"""

CORRELATION_RANKING_SQL = f"""WITH {WED_CTE}
SELECT region, {_nan_null("corr(avg_temp_c, demand_mwh)")} AS correlation,
  avg(demand_mwh) AS avg_demand
FROM wed WHERE date >= DATE '2023-01-01' GROUP BY region
ORDER BY correlation DESC NULLS LAST, region"""

PEAK_DEMAND_DAYS_SQL = f"""WITH {WED_CTE}
SELECT region, date, avg_temp_f, demand_mwh, heating_degree_days, cooling_degree_days,
  CASE WHEN avg_temp_f < 32 THEN 'Extreme Cold' WHEN avg_temp_f < 50 THEN 'Cold'
       WHEN avg_temp_f > 90 THEN 'Extreme Heat' WHEN avg_temp_f > 75 THEN 'Hot'
       ELSE 'Moderate' END AS temp_category
FROM wed WHERE date >= DATE '2023-01-01'
ORDER BY demand_mwh DESC, region, date LIMIT 50"""

PEAK_DEMAND_CONDITIONS_SQL = f"""WITH {WED_CTE}
SELECT region, date, avg_temp_f, demand_mwh,
  CASE WHEN avg_temp_f < 32 THEN 'Extreme Cold' WHEN avg_temp_f > 90 THEN 'Extreme Heat'
       ELSE 'Moderate' END AS condition
FROM wed ORDER BY demand_mwh DESC, region, date LIMIT 20"""

SEASONAL_PATTERNS_SQL = f"""WITH {WED_CTE}
SELECT region, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
  avg(avg_temp_f) AS avg_temp_f, avg(demand_mwh) AS avg_demand_mwh,
  min(demand_mwh) AS min_demand_mwh, max(demand_mwh) AS max_demand_mwh,
  CAST(sum(h10) AS DOUBLE) / 10 AS total_hdd, CAST(sum(c10) AS DOUBLE) / 10 AS total_cdd
FROM wed WHERE date >= DATE '2022-01-01' GROUP BY ALL ORDER BY region, year, quarter"""

HEATING_COOLING_SPLIT_SQL = f"""WITH {WED_CTE},
annual AS (
  SELECT region, sum(h10) AS h, sum(c10) AS c, avg(demand_mwh) AS avg_demand_mwh
  FROM wed WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' GROUP BY region)
SELECT region, CAST(h AS DOUBLE) / 10 AS annual_hdd, CAST(c AS DOUBLE) / 10 AS annual_cdd,
  {_rq("100 * h", "h + c", 1)} AS pct_heating,
  {_rq("100 * c", "h + c", 1)} AS pct_cooling,
  avg_demand_mwh
FROM annual ORDER BY pct_heating DESC NULLS LAST, region"""

HEATING_SHARE_SQL = f"""WITH {WED_CTE},
annual AS (
  SELECT region, sum(h10) AS h, sum(c10) AS c
  FROM wed WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' GROUP BY region)
SELECT region, CAST(h AS DOUBLE) / 10 AS annual_hdd, CAST(c AS DOUBLE) / 10 AS annual_cdd,
  {_rq("100 * h", "h + c", 1)} AS pct_heating
FROM annual ORDER BY pct_heating DESC NULLS LAST, region"""

PRECIPITATION_IMPACT_SQL = f"""WITH {WED_CTE},
banded AS (
  SELECT *, CASE WHEN avg_precipitation_mm = 0 THEN 'No Rain'
    WHEN avg_precipitation_mm < 5 THEN 'Light Rain'
    WHEN avg_precipitation_mm < 20 THEN 'Moderate Rain' ELSE 'Heavy Rain' END AS precip_category
  FROM wed WHERE date >= DATE '2023-01-01')
SELECT region, precip_category, count(*) AS days,
  {_rq("sum(d_cents)", "100 * count(*)", 0)} AS avg_demand_mwh,
  {_rq("sum(t10)", "10 * count(*)", 1)} AS avg_temp_c
FROM banded GROUP BY ALL ORDER BY region, precip_category"""

YEAR_OVER_YEAR_SQL = f"""WITH {WED_CTE}
SELECT region, CAST(year(date) AS INTEGER) AS year,
  {_rq("sum(t10)", "10 * count(*)", 1)} AS avg_temp_c,
  {_rq("sum(d_cents)", "100 * count(*)", 0)} AS avg_demand_mwh,
  {_rq("sum(h10)", "10", 0)} AS total_hdd,
  {_rq("sum(c10)", "10", 0)} AS total_cdd
FROM wed WHERE date >= DATE '2020-01-01' GROUP BY ALL ORDER BY region, year"""

REGIONAL_EFFICIENCY_SQL = f"""WITH {WED_CTE}
SELECT region,
  {_rq("sum(CAST(demand_per_hdd AS HUGEINT))", "count(demand_per_hdd)", 0)} AS avg_demand_per_hdd,
  {_rq("sum(CAST(demand_per_cdd AS HUGEINT))", "count(demand_per_cdd)", 0)} AS avg_demand_per_cdd,
  {_rq("sum(d_cents)", "100 * count(*)", 0)} AS avg_total_demand,
  count(*) AS days_analyzed
FROM wed WHERE date >= DATE '2023-01-01'
  AND (demand_per_hdd IS NOT NULL OR demand_per_cdd IS NOT NULL)
GROUP BY region ORDER BY region"""

EXTREME_WEATHER_IMPACT_SQL = f"""WITH {WED_CTE},
banded AS (
  SELECT *, CASE WHEN avg_temp_f < 20 THEN 'Extreme Cold' WHEN avg_temp_f > 95 THEN 'Extreme Heat'
    ELSE 'Normal' END AS weather_category
  FROM wed WHERE date >= DATE '2023-01-01'),
g AS (
  SELECT region, weather_category, count(*) AS days, sum(d_cents) AS s, max(d_cents) AS mx
  FROM banded GROUP BY ALL)
SELECT region, weather_category, days,
  {_rq("s", "100 * days", 0)} AS avg_demand_mwh,
  {_rq("mx", "100", 0)} AS max_demand_mwh,
  round(CAST(s AS DOUBLE) / (100 * days)
    - avg(CAST(s AS DOUBLE) / (100 * days)) OVER (PARTITION BY region)) AS demand_vs_regional_avg
FROM g ORDER BY region, weather_category"""

WEATHER_SENSITIVITY_SQL = f"""WITH {WED_CTE},
steps AS (
  SELECT region,
    t10 - lag(t10) OVER w AS dt10,
    d_cents - lag(d_cents) OVER w AS dd
  FROM wed WHERE date >= DATE '2023-01-01'
  WINDOW w AS (PARTITION BY region ORDER BY date, demand_mwh))
SELECT region,
  round(avg(CAST(dd AS DOUBLE) / 100 / (CAST(dt10 AS DOUBLE) / 10))) AS avg_demand_change_per_degree_c,
  count(*) AS days_analyzed
FROM steps WHERE dt10 IS NOT NULL AND abs(dt10) BETWEEN 10 AND 100
GROUP BY region ORDER BY region"""

FORECAST_FEATURES_SQL = f"""WITH {WED_CTE}
SELECT date, region, avg_temp_c, avg_temp_f, heating_degree_days, cooling_degree_days,
  avg_precipitation_mm, demand_mwh AS target_demand,
  lag(demand_mwh) OVER w AS demand_lag1, lag(avg_temp_c) OVER w AS temp_lag1,
  avg(demand_mwh) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS demand_avg_7d,
  avg(avg_temp_c) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS temp_avg_7d,
  CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
  CASE WHEN dayofweek(date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM wed WHERE date >= DATE '2023-01-01'
WINDOW w AS (PARTITION BY region ORDER BY date, demand_mwh)
ORDER BY region, date, target_demand"""

FORECAST_FEATURES_BASIC_SQL = f"""WITH {WED_CTE}
SELECT date, region, avg_temp_c, heating_degree_days, cooling_degree_days,
  demand_mwh AS target, lag(demand_mwh) OVER w AS demand_lag1,
  avg(demand_mwh) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS demand_avg_7d,
  CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month
FROM wed WHERE date >= DATE '2023-01-01'
WINDOW w AS (PARTITION BY region ORDER BY date, demand_mwh)"""

PEAK_DAYS_PER_REGION_SQL = f"""WITH {WED_CTE},
ranked AS (
  SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY demand_mwh DESC, date)
    AS INTEGER) AS rank, date, demand_mwh, avg_temp_f, heating_degree_days, cooling_degree_days
  FROM wed WHERE date >= DATE '2023-01-01')
SELECT * FROM ranked WHERE rank <= 5"""

MONTHLY_DEMAND_VS_DEGREE_DAYS_SQL = f"""WITH {WED_CTE}
SELECT region, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  count(*) AS days, CAST(sum(d_cents) AS DOUBLE) / 100 AS total_demand_mwh,
  CAST(sum(h10) AS DOUBLE) / 10 AS total_hdd, CAST(sum(c10) AS DOUBLE) / 10 AS total_cdd,
  CASE WHEN sum(h10) + sum(c10) > 0 THEN
    (CAST(sum(d_cents) AS DOUBLE) / 100) / (CAST(sum(h10) + sum(c10) AS DOUBLE) / 10) END
    AS demand_per_degree_day
FROM wed GROUP BY ALL"""

REGIONAL_COVERAGE_GAPS_SQL = f"""WITH {REGIONAL_CTE}
SELECT date, energy_region, station_count FROM regional WHERE station_count < 5"""

REGIONAL_MONTHLY_DEGREE_DAYS_SQL = f"""WITH {REGIONAL_CTE}
SELECT energy_region, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  count(*) AS days,
  CAST(sum(CAST(round(heating_degree_days * 10) AS HUGEINT)) AS DOUBLE) / 10 AS total_hdd,
  CAST(sum(CAST(round(cooling_degree_days * 10) AS HUGEINT)) AS DOUBLE) / 10 AS total_cdd,
  {_rq("sum(CAST(round(avg_temp_c * 10) AS HUGEINT))", "10 * count(*)", 1)} AS avg_temp_c,
  min(station_count) AS min_station_count
FROM regional GROUP BY ALL"""

STATION_REGION_ASSIGNMENT_SQL = f"WITH {POINT_REGION_CTE} SELECT * FROM point_region"

WEATHER_BRONZE_LOAD_SQL = f"""SELECT *, {RUN_TS} AS _ingested_at,
  'station_observations' AS _source FROM observations"""

WEATHER_SILVER_CLEAN_SQL = f"""WITH {SILVER_WEATHER_CTE}
SELECT * EXCLUDE (t_max, t_min, t_prcp, t_snow) FROM silver"""

DEMAND_BRONZE_LOAD_SQL = f"WITH {BRONZE_DEMAND_CTE} SELECT * EXCLUDE (fetched_at) FROM bronze_demand"

DEMAND_SILVER_CLEAN_SQL = f"WITH {SILVER_DEMAND_CTE} SELECT * EXCLUDE (d_cents) FROM silver_demand"

PARSE_PERIOD_SQL = f"SELECT period, {PARSE_PERIOD_EXPR} AS date FROM (SELECT DISTINCT period FROM demand_records)"


def _weather_rules(floor: str) -> str:
    return f"""SELECT * FROM (
  SELECT 'valid_date' AS rule, 'warn' AS action,
    count(*) FILTER (WHERE date BETWEEN DATE '{floor}' AND {AS_OF}) AS passed, count(*) AS n
  FROM observations
  UNION ALL
  SELECT 'valid_temp_max_range', 'drop',
    count(*) FILTER (WHERE temp_max IS NULL OR temp_max BETWEEN -800 AND 600), count(*)
  FROM observations
  UNION ALL
  SELECT 'valid_temp_min_range', 'drop',
    count(*) FILTER (WHERE temp_min IS NULL OR temp_min BETWEEN -900 AND 500), count(*)
  FROM observations
  UNION ALL
  SELECT 'temp_max_gte_min', 'drop',
    count(*) FILTER (WHERE temp_max IS NULL OR temp_min IS NULL OR temp_max >= temp_min), count(*)
  FROM observations)"""


WEATHER_RULE_REPORT_SQL = (
    "SELECT rule, action, passed, n - passed AS failed FROM ("
    + _weather_rules("2020-01-01") + ")"
)
WEATHER_ONLY_RULE_REPORT_SQL = (
    "SELECT rule, action, passed, n - passed AS failed FROM ("
    + _weather_rules("1900-01-01") + ")"
)

DEMAND_RULE_REPORT_SQL = f"""WITH {BRONZE_DEMAND_CTE}
SELECT rule, action, passed, n - passed AS failed FROM (
  SELECT 'valid_demand' AS rule, 'drop' AS action,
    count(*) FILTER (WHERE demand_mwh > 0 AND demand_mwh < 1000000) AS passed, count(*) AS n
  FROM bronze_demand
  UNION ALL
  SELECT 'valid_date', 'warn',
    count(*) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND {AS_OF}), count(*)
  FROM bronze_demand)"""

WEATHER_REJECTS_SQL = """SELECT *, list_filter([
    CASE WHEN NOT (temp_max IS NULL OR temp_max BETWEEN -800 AND 600) THEN 'valid_temp_max_range' END,
    CASE WHEN NOT (temp_min IS NULL OR temp_min BETWEEN -900 AND 500) THEN 'valid_temp_min_range' END,
    CASE WHEN NOT (temp_max IS NULL OR temp_min IS NULL OR temp_max >= temp_min)
      THEN 'temp_max_gte_min' END], lambda x: x IS NOT NULL) AS failed_rules
FROM observations WHERE NOT (""" + WEATHER_KEEP + ")"

DEMAND_REJECTS_SQL = f"""WITH {BRONZE_DEMAND_CTE}
SELECT date, region_code, region_name, data_type, data_type_name, demand_mwh, units,
  CASE WHEN demand_mwh IS NULL THEN 'missing' WHEN demand_mwh <= 0 THEN 'not_positive'
    ELSE 'at_or_over_cap' END AS reason
FROM bronze_demand WHERE NOT coalesce(demand_mwh > 0 AND demand_mwh < 1000000, false)"""

MONTHLY_WEATHER_SUMMARY_SQL = f"""WITH {SILVER_WEATHER_CTE}
SELECT station, max(station_name) AS station_name, max(latitude) AS latitude,
  max(longitude) AS longitude, CAST(year(date) AS INTEGER) AS year,
  CAST(month(date) AS INTEGER) AS month,
  CAST(make_timestamp(year(date), month(date), 1, 0, 0, 0) AS TIMESTAMP) AT TIME ZONE 'UTC'
    AS month_date,
  {_rq("sum(t_max)", "10 * count(t_max)", 1)} AS avg_temp_max_c,
  {_rq("sum(t_min)", "10 * count(t_min)", 1)} AS avg_temp_min_c,
  {_rq("sum(t_max + t_min)", "20 * count(t_max + t_min)", 1)} AS avg_temp_c,
  max(temp_max_c) AS max_temp_c, min(temp_min_c) AS min_temp_c,
  CAST(sum(t_prcp) AS DOUBLE) / 10 AS total_precipitation_mm,
  count(*) FILTER (WHERE t_prcp > 0) AS days_with_precipitation,
  max(precipitation_mm) AS max_daily_precipitation_mm,
  CAST(sum(t_snow) AS DOUBLE) / 10 AS total_snowfall_cm,
  count(*) FILTER (WHERE t_snow > 0) AS days_with_snowfall,
  count(*) AS days_reported, count(t_max) AS days_with_temp_max,
  count(t_min) AS days_with_temp_min, count(t_prcp) AS days_with_precip,
  {RUN_TS} AS _created_at
FROM silver GROUP BY station, year(date), month(date)"""

STATION_ANNUAL_CLIMATE_SQL = f"""WITH {SILVER_WEATHER_CTE}
SELECT station, CAST(year(date) AS INTEGER) AS year, count(*) AS days_reported,
  {_rq("sum(t_max + t_min)", "20 * count(t_max + t_min)", 1)} AS avg_temp_c,
  max(temp_max_c) AS max_temp_c, min(temp_min_c) AS min_temp_c,
  CAST(sum(t_prcp) AS DOUBLE) / 10 AS total_precipitation_mm,
  CAST(sum(t_snow) AS DOUBLE) / 10 AS total_snowfall_cm,
  count(*) FILTER (WHERE t_prcp > 0) AS days_with_precipitation
FROM silver GROUP BY station, year(date)"""

RECENT_WEATHER_DASHBOARD_SQL = f"""WITH {SILVER_WEATHER_CTE}
SELECT station, station_name, latitude, longitude, date, temp_max_c, temp_min_c,
  {_rq("t_max + t_min", "20", 1)} AS temp_avg_c,
  precipitation_mm, snowfall_cm, snow_depth_mm,
  {_rq("18 * t_max + 3200", "100", 1)} AS temp_max_f,
  {_rq("18 * t_min + 3200", "100", 1)} AS temp_min_f,
  {_rq("9 * (t_max + t_min) + 3200", "100", 1)} AS temp_avg_f,
  {_rq("t_prcp", "254", 2)} AS precipitation_inches,
  data_quality_score, {RUN_TS} AS _created_at
FROM silver WHERE date BETWEEN DATE '2025-10-01' AND {AS_OF}"""

MONTHLY_ENERGY_DEMAND_SQL = f"""WITH {SILVER_DEMAND_CTE}
SELECT region_code, region_name, CAST(year(date) AS INTEGER) AS year,
  CAST(month(date) AS INTEGER) AS month,
  CAST(make_timestamp(year(date), month(date), 1, 0, 0, 0) AS TIMESTAMP) AT TIME ZONE 'UTC'
    AS month_date,
  {_rq("sum(d_cents)", "100 * count(*)", 0)} AS avg_daily_demand_mwh,
  {_rq("min(d_cents)", "100", 0)} AS min_daily_demand_mwh,
  {_rq("max(d_cents)", "100", 0)} AS max_daily_demand_mwh,
  {_rq("sum(d_cents)", "100", 0)} AS total_monthly_demand_mwh,
  count(*) AS days_reported, {RUN_TS} AS _created_at
FROM silver_demand GROUP BY region_code, region_name, year(date), month(date)"""

DEMAND_INGEST_SUMMARY_SQL = f"""WITH {BRONZE_DEMAND_CTE}
SELECT region_name, count(*) AS record_count, min(date) AS earliest_date,
  max(date) AS latest_date,
  {_rq("sum(CAST(round(demand_mwh * 100) AS HUGEINT))", "100 * count(demand_mwh)", 0)}
    AS avg_demand_mwh
FROM bronze_demand GROUP BY region_name ORDER BY region_name NULLS FIRST"""

DEMAND_DUPLICATE_KEYS_SQL = f"""WITH {BRONZE_DEMAND_CTE}
SELECT date, region_code, count(*) AS rows, count(DISTINCT demand_mwh) AS distinct_demand,
  min(demand_mwh) AS min_demand_mwh, max(demand_mwh) AS max_demand_mwh
FROM bronze_demand GROUP BY date, region_code HAVING count(*) > 1"""

DEMAND_WEEKDAY_PROFILE_SQL = f"""WITH {SILVER_DEMAND_CTE}
SELECT region_code, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, count(*) AS days,
  {_rq("sum(d_cents)", "100 * count(*)", 0)} AS avg_demand_mwh
FROM silver_demand WHERE date IS NOT NULL GROUP BY ALL"""

DEMAND_DATE_GAPS_SQL = f"""WITH {SILVER_DEMAND_CTE},
days AS (SELECT DISTINCT region_code, date FROM silver_demand WHERE date IS NOT NULL),
gaps AS (SELECT region_code, date,
  date_diff('day', lag(date) OVER (PARTITION BY region_code ORDER BY date), date) - 1 AS gap
  FROM days)
SELECT region_code, min(date) AS first_date, max(date) AS last_date,
  count(*) AS days_present,
  date_diff('day', min(date), max(date)) + 1 - count(*) AS days_missing,
  coalesce(max(gap), 0) AS longest_gap_days
FROM gaps GROUP BY region_code"""

REGION_NAME_VARIANTS_SQL = f"""WITH {SILVER_DEMAND_CTE},
pairs AS (SELECT region_code, region_name, count(*) AS rows, min(date) AS first_date,
  max(date) AS last_date FROM silver_demand GROUP BY ALL)
SELECT * FROM pairs WHERE (
  SELECT count(*) FROM pairs p2 WHERE p2.region_code IS NOT DISTINCT FROM pairs.region_code) >= 2"""

DEMAND_BRONZE_UPSERT_SQL = f"""WITH {BRONZE_DEMAND_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, region_code
    ORDER BY fetched_at DESC, demand_mwh DESC NULLS LAST, region_name NULLS LAST,
      data_type_name NULLS LAST, units NULLS LAST) AS rn
  FROM bronze_demand WHERE date IS NOT NULL)
SELECT date, region_code, region_name, data_type, data_type_name, demand_mwh, units, fetched_at
FROM ranked WHERE rn = 1"""

DEMAND_REVISION_HISTORY_SQL = f"""WITH {BRONZE_DEMAND_CTE},
r AS (SELECT * FROM bronze_demand WHERE date IS NOT NULL AND demand_mwh IS NOT NULL)
SELECT date, region_code, count(*) AS fetches,
  arg_min(demand_mwh, (fetched_at, -demand_mwh)) AS first_value,
  arg_max(demand_mwh, (fetched_at, demand_mwh)) AS latest_value,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS latest_fetched_at,
  arg_max(demand_mwh, (fetched_at, demand_mwh)) - arg_min(demand_mwh, (fetched_at, -demand_mwh))
    AS change
FROM r GROUP BY date, region_code HAVING count(DISTINCT demand_mwh) > 1"""

STATION_DEGREE_DAYS_SQL = f"""WITH {SILVER_WEATHER_CTE}
SELECT station, date, CAST(t_max + t_min AS DOUBLE) / 20 AS temp_avg_c,
  CAST(greatest(360 - (t_max + t_min), 0) AS DOUBLE) / 20 AS hdd,
  CAST(greatest((t_max + t_min) - 360, 0) AS DOUBLE) / 20 AS cdd
FROM silver WHERE t_max IS NOT NULL AND t_min IS NOT NULL"""

STATION_QUALITY_PROFILE_SQL = f"""WITH {SILVER_WEATHER_CTE},
raw AS (SELECT station, count(*) AS raw_rows, min(date) AS first_date, max(date) AS last_date,
  count(*) - count(DISTINCT date) AS repeated_rows FROM observations GROUP BY station),
kept AS (SELECT station, count(*) AS kept_rows, avg(data_quality_score) AS avg_quality_score,
  count(*) FILTER (WHERE data_quality_score = 3) AS full_score_rows FROM silver GROUP BY station)
SELECT r.station, r.raw_rows, coalesce(k.kept_rows, 0) AS kept_rows,
  r.raw_rows - coalesce(k.kept_rows, 0) AS dropped_rows, r.first_date, r.last_date,
  r.repeated_rows, k.avg_quality_score, coalesce(k.full_score_rows, 0) AS full_score_rows
FROM raw r LEFT JOIN kept k ON r.station = k.station"""

STATION_CATALOG_SQL = f"""WITH {SILVER_WEATHER_CTE},
st AS (SELECT station, max(station_name) AS station_name, max(latitude) AS latitude,
  max(longitude) AS longitude, min(date) AS first_date, max(date) AS last_date,
  count(*) AS days_reported FROM silver GROUP BY station)
SELECT station, station_name, latitude, longitude, coalesce((
    SELECT b.region_code FROM region_boxes b
    WHERE st.latitude BETWEEN b.lat_min AND b.lat_max
      AND st.longitude BETWEEN b.lon_min AND b.lon_max
    ORDER BY b.priority LIMIT 1), 'OTHER') AS energy_region,
  first_date, last_date, days_reported
FROM st"""

WEATHER_DUPLICATE_STATION_DAYS_SQL = """SELECT station, date, count(*) AS rows,
  count(DISTINCT (station, date, name, latitude, longitude, elevation, temp_max, temp_min,
    precipitation, snowfall, snow_depth, temp_max_attrs, temp_min_attrs, precipitation_attrs,
    snowfall_attrs, snow_depth_attrs, group_)) AS distinct_rows,
  count(DISTINCT (station, date, name, latitude, longitude, elevation, temp_max, temp_min,
    precipitation, snowfall, snow_depth, temp_max_attrs, temp_min_attrs, precipitation_attrs,
    snowfall_attrs, snow_depth_attrs, group_)) > 1 AS conflicting
FROM observations GROUP BY station, date HAVING count(*) > 1"""

STATION_MULTI_REGION_SQL = f"""WITH {SILVER_WEATHER_CTE},
{POINT_REGION_CTE},
r AS (SELECT s.station, s.latitude, s.longitude,
    coalesce(pr.energy_region, 'OTHER') AS energy_region
  FROM silver s LEFT JOIN point_region pr
    ON s.latitude = pr.latitude AND s.longitude = pr.longitude
  WHERE s.date >= DATE '2020-01-01' AND s.t_max IS NOT NULL AND s.t_min IS NOT NULL)
SELECT station, list_sort(list_distinct(list(energy_region))) AS regions,
  count(DISTINCT (latitude, longitude)) AS positions, count(*) AS rows
FROM r GROUP BY station HAVING count(DISTINCT energy_region) >= 2"""



PAGE_STATUS_CTE = """page_parsed AS (
  SELECT *, CASE
      WHEN http_status <> 200 THEN 'status'
      WHEN body IS NULL OR NOT json_valid(body) THEN 'unreadable'
      WHEN json_type(body, '$.response.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
    END AS reason0
  FROM api_pages),
page_ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY request_region, request_type, request_start, request_end, page_offset
      ORDER BY (reason0 IS NULL) DESC, fetched_at DESC, page_id) AS rn
  FROM page_parsed),
page_status AS (
  SELECT *, reason0 IS NULL AND rn = 1 AS used,
    CASE WHEN reason0 IS NULL AND rn > 1 THEN 'superseded' ELSE reason0 END AS skip_reason
  FROM page_ranked)"""

UNPACKED_CTE = PAGE_STATUS_CTE + """,
page_arrays AS (
  SELECT page_id, CAST(json_extract(body, '$.response.data') AS JSON[]) AS arr
  FROM page_status WHERE used),
unpacked AS (
  SELECT page_id, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS record_index,
    unnest(arr) AS rec
  FROM page_arrays),
records AS (
  SELECT page_id, record_index,
    json_extract_string(rec, '$.period') AS period,
    json_extract_string(rec, '$.respondent') AS respondent,
    json_extract_string(rec, '$."respondent-name"') AS respondent_name,
    json_extract_string(rec, '$.type') AS type,
    json_extract_string(rec, '$."type-name"') AS type_name,
    json_extract_string(rec, '$.value') AS value,
    json_extract_string(rec, '$."value-units"') AS value_units
  FROM unpacked)"""

DEMAND_PAGES_UNPACK_SQL = f"WITH {UNPACKED_CTE} SELECT * FROM records"

DEMAND_PAGE_SKIPS_SQL = f"""WITH {PAGE_STATUS_CTE}
SELECT skip_reason, count(*) AS pages FROM page_status WHERE NOT used GROUP BY skip_reason"""

DEMAND_PAGE_COMPLETENESS_SQL = f"""WITH {PAGE_STATUS_CTE},
req AS (
  SELECT request_region, request_type, request_start, request_end,
    max(CASE WHEN used THEN TRY_CAST(trim(json_extract_string(body, '$.response.total'))
      AS DECIMAL(38, 6)) END) AS total,
    sum(CASE WHEN used THEN json_array_length(body, '$.response.data') END) AS received,
    count(*) FILTER (WHERE used) AS pages_used,
    count(*) FILTER (WHERE skip_reason IN ('status', 'unreadable', 'no_data')) AS failed_attempts
  FROM page_status GROUP BY ALL)
SELECT request_region, request_type, request_start, request_end,
  CAST(total AS BIGINT) AS expected_total, CAST(coalesce(received, 0) AS BIGINT) AS received,
  pages_used, failed_attempts,
  coalesce(CAST(total AS BIGINT) = coalesce(received, 0), false) AS complete
FROM req"""

DEMAND_PAGES_BRONZE_LOAD_SQL = f"""WITH {UNPACKED_CTE}
SELECT {PARSE_PERIOD_EXPR} AS date, respondent AS region_code,
  respondent_name AS region_name, type AS data_type, type_name AS data_type_name,
  {VALUE_EXPR} AS demand_mwh, value_units AS units,
  {RUN_TS} AS _ingested_at, 'eia_api' AS _source
FROM records WHERE type = 'D'"""

_WEATHER_COUNTS = f"""
  SELECT 'weather_bronze_load' AS table_name, 'bronze' AS layer, count(*) AS row_count
  FROM observations
  UNION ALL SELECT 'weather_silver_clean', 'silver', count(*) FROM silver
  UNION ALL SELECT 'monthly_weather_summary', 'gold', count(*) FROM (
    SELECT DISTINCT station, year(date), month(date) FROM silver)
  UNION ALL SELECT 'recent_weather_dashboard', 'gold', count(*) FROM silver
    WHERE date BETWEEN DATE '2025-10-01' AND {AS_OF}"""

WEATHER_ONLY_REFRESH_SQL = f"WITH {SILVER_WEATHER_CTE} {_WEATHER_COUNTS}"

COMBINED_REFRESH_SQL = f"""WITH {WED_CTE} {_WEATHER_COUNTS}
  UNION ALL SELECT 'demand_bronze_load', 'bronze', count(*) FROM bronze_demand
  UNION ALL SELECT 'demand_silver_clean', 'silver', count(*) FROM silver_demand
  UNION ALL SELECT 'monthly_energy_demand', 'gold', count(*) FROM (
    SELECT DISTINCT region_code, region_name, year(date), month(date) FROM silver_demand)
  UNION ALL SELECT 'regional_daily_weather', 'gold', count(*) FROM regional
  UNION ALL SELECT 'weather_energy_daily', 'gold', count(*) FROM wed"""

STATION_CLIMATE_ANOMALIES_SQL = f"""WITH monthly AS ({MONTHLY_WEATHER_SUMMARY_SQL}),
whole AS (
  SELECT *, CAST(round(avg_temp_c * 100) AS HUGEINT) AS t,
    CAST(round(total_precipitation_mm * 100) AS HUGEINT) AS p FROM monthly),
normals AS (
  SELECT station, month, sum(t) AS st, count(t) AS nt, sum(p) AS sp, count(p) AS np
  FROM whole WHERE year BETWEEN 1991 AND 2020 GROUP BY ALL)
SELECT w.station, w.year, w.month, w.avg_temp_c, {_rq("st", "100 * nt", 1)} AS normal_temp_c,
  {_rq("(t * nt - st)", "100 * nt", 1)} AS temp_anomaly_c, w.total_precipitation_mm,
  {_rq("sp", "100 * np", 1)} AS normal_precipitation_mm,
  {_rq("(p * np - sp)", "100 * np", 1)} AS precipitation_anomaly_mm,
  coalesce(nt, 0) AS normal_years
FROM whole w LEFT JOIN normals n ON w.station = n.station AND w.month = n.month"""

LATEST_DEMAND_CTE = """latest AS (
  SELECT DISTINCT ON (date, region_code) date, region_code, demand_mwh FROM bronze_demand
  WHERE demand_mwh > 0 AND demand_mwh < 1000000 AND date IS NOT NULL
  ORDER BY date, region_code, fetched_at DESC NULLS LAST, demand_mwh DESC)"""

WEATHER_ENERGY_MONTHLY_SQL = f"""WITH {REGIONAL_CTE}, {BRONZE_DEMAND_CTE},
{LATEST_DEMAND_CTE},
used AS (
  SELECT region_code, year(date) AS y, month(date) AS m, count(*) AS demand_days,
    sum(demand_mwh) AS total, avg(demand_mwh) AS mean, max(demand_mwh) AS peak
  FROM latest GROUP BY ALL),
felt AS (
  SELECT energy_region, year(date) AS y, month(date) AS m, count(*) AS weather_days,
    avg(avg_temp_c) AS avg_temp_c, min(min_temp_c) AS min_temp_c, max(max_temp_c) AS max_temp_c,
    sum(avg_precipitation_mm) AS total_precipitation_mm, sum(heating_degree_days) AS total_hdd,
    sum(cooling_degree_days) AS total_cdd
  FROM regional WHERE station_count >= 5 GROUP BY ALL)
SELECT energy_region AS region, CAST(felt.y AS INTEGER) AS year, CAST(felt.m AS INTEGER) AS month,
  CAST(make_date(felt.y, felt.m, 1) AS TIMESTAMPTZ) AS month_date, weather_days, avg_temp_c,
  min_temp_c, max_temp_c, total_precipitation_mm, total_hdd, total_cdd, demand_days,
  total AS total_demand_mwh, mean AS avg_daily_demand_mwh, peak AS peak_demand_mwh,
  {RUN_TS} AS _created_at
FROM felt JOIN used ON energy_region = region_code AND felt.y = used.y AND felt.m = used.m"""

# Two-variable least squares by Cramer's rule on the moments of each region.
DEGREE_DAY_FITS_CTE = """moments AS (
  SELECT region, count(*) AS n, avg(heating_degree_days) AS mh, avg(cooling_degree_days) AS mc,
    avg(demand_mwh) AS md, var_pop(heating_degree_days) AS hh, var_pop(cooling_degree_days) AS cc,
    covar_pop(heating_degree_days, cooling_degree_days) AS hc,
    covar_pop(heating_degree_days, demand_mwh) AS hd, covar_pop(cooling_degree_days, demand_mwh) AS cd
  FROM wed WHERE date >= DATE '2023-01-01' GROUP BY region),
fits AS (
  SELECT region, (hd * cc - cd * hc) / (hh * cc - hc * hc) AS h, (cd * hh - hd * hc) / (hh * cc - hc * hc) AS c,
    md - h * mh - c * mc AS intercept
  FROM moments WHERE n >= 3 AND hh > 0 AND cc > 0 AND hh * cc - hc * hc > 1e-9 * hh * cc)"""

WEATHER_NORMALIZED_DEMAND_SQL = f"""WITH {WED_CTE},
{DEGREE_DAY_FITS_CTE},
normals AS (
  SELECT energy_region, month(date) AS m, avg(heating_degree_days) AS normal_hdd,
    avg(cooling_degree_days) AS normal_cdd
  FROM regional WHERE station_count >= 5 GROUP BY ALL),
months AS (
  SELECT region, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    count(*) AS days, avg(demand_mwh) AS avg_demand_mwh, avg(heating_degree_days) AS avg_hdd,
    avg(cooling_degree_days) AS avg_cdd
  FROM wed GROUP BY ALL),
normalized AS (
  SELECT months.*, normal_hdd, normal_cdd,
    avg_demand_mwh - h * (avg_hdd - normal_hdd) - c * (avg_cdd - normal_cdd) AS normalized_demand_mwh
  FROM months JOIN normals ON region = energy_region AND month = m LEFT JOIN fits USING (region))
SELECT now.*, CASE WHEN ago.normalized_demand_mwh <> 0 THEN
  100 * (now.normalized_demand_mwh / ago.normalized_demand_mwh - 1) END AS growth_pct
FROM normalized now LEFT JOIN normalized ago
  ON now.region = ago.region AND now.month = ago.month AND now.year = ago.year + 1"""

# A day starts a spell when the day before is not in the same category.
EXTREME_WEATHER_SPELLS_SQL = f"""WITH {REGIONAL_CTE}, {SILVER_DEMAND_CTE},
felt AS (
  SELECT energy_region AS region, date,
    {_rq("CAST(round(avg_temp_c * 10) AS HUGEINT) * 18 + 3200", "100", 1)} AS f
  FROM regional WHERE station_count >= 5),
extreme AS (
  SELECT *, CASE WHEN f < 20 THEN 'Extreme Cold' ELSE 'Extreme Heat' END AS category
  FROM felt WHERE f < 20 OR f > 95),
starts AS (
  SELECT e.*, NOT EXISTS (SELECT 1 FROM extreme b WHERE b.region = e.region
    AND b.category = e.category AND b.date = e.date - 1) AS first FROM extreme e),
spells AS (
  SELECT *, max(CASE WHEN first THEN date END) OVER (PARTITION BY region, category ORDER BY date) AS first_date
  FROM starts)
SELECT region, category AS weather_category, first_date, max(s.date) AS last_date,
  count(DISTINCT s.date) AS days,
  CASE WHEN category = 'Extreme Cold' THEN min(f) ELSE max(f) END AS extreme_temp_f,
  avg(demand_mwh) AS avg_demand_mwh, max(demand_mwh) AS peak_demand_mwh
FROM spells s LEFT JOIN silver_demand d ON s.region = d.region_code AND s.date = d.date
GROUP BY region, category, first_date"""

# Pairs of stations at most 100 km apart, from all pairs.
NEAR_STATIONS_CTE = """places AS (SELECT station, radians(max(latitude)) AS lat, radians(max(longitude)) AS lon FROM silver GROUP BY station),
near AS (
  SELECT a.station, b.station AS other FROM places a JOIN places b ON a.station <> b.station
  WHERE 2 * 6371 * asin(sqrt(sin((a.lat - b.lat) / 2) ** 2
    + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)) <= 100)"""

# The mean of the standardised differences before and after every cut, as the test defines it.
STATION_SERIES_BREAKS_SQL = f"""WITH {SILVER_WEATHER_CTE}, {NEAR_STATIONS_CTE},
monthly AS (
  SELECT station, make_date(year(date), month(date), 1) AS month_date,
    {_rq("sum(t_max + t_min)", "20 * count(t_max + t_min)", 1)} AS temp
  FROM silver GROUP BY ALL),
anomalies AS (
  SELECT station, month_date, temp - avg(temp) OVER (PARTITION BY station, month(month_date)) AS anomaly
  FROM monthly WHERE temp IS NOT NULL),
differences AS (
  SELECT a.station, a.month_date, any_value(a.anomaly) - avg(o.anomaly) AS d
  FROM anomalies a JOIN near ON near.station = a.station
  JOIN anomalies o ON o.station = near.other AND o.month_date = a.month_date GROUP BY a.station, a.month_date),
scaled AS (
  SELECT *, count(*) OVER s AS n, row_number() OVER (PARTITION BY station ORDER BY month_date) AS k,
    CASE WHEN max(d) OVER s - min(d) OVER s > 1e-9 THEN (d - avg(d) OVER s) / stddev_samp(d) OVER s END AS z
  FROM differences WINDOW s AS (PARTITION BY station)),
cuts AS (
  SELECT station, n, k, lead(month_date) OVER (PARTITION BY station ORDER BY k) AS break_month,
    k * (avg(z) OVER before) ** 2 + (n - k) * (avg(z) OVER after) ** 2 AS strength,
    avg(d) OVER after - avg(d) OVER before AS shift_c
  FROM scaled WHERE n >= 24
  WINDOW before AS (PARTITION BY station ORDER BY k ROWS UNBOUNDED PRECEDING),
    after AS (PARTITION BY station ORDER BY k ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT station, n AS months, CASE WHEN strength IS NOT NULL THEN break_month END AS break_month, strength,
  CASE WHEN strength IS NOT NULL THEN shift_c END AS shift_c
FROM cuts QUALIFY row_number() OVER (PARTITION BY station ORDER BY round(strength, 9) DESC NULLS LAST, k) = 1"""

# The fit of a row is the greatest, over all starts up to it, of the least mean up to any end from it on.
DEMAND_RESPONSE_CURVE_SQL = f"""WITH {WED_CTE},
felt AS (
  SELECT region, avg_temp_c, CASE WHEN avg_temp_c <= 18 THEN 'cold' ELSE 'warm' END AS part, count(*) AS days,
    avg(demand_mwh) AS mean_demand_mwh
  FROM wed WHERE date >= DATE '2023-01-01' GROUP BY ALL),
placed AS (
  SELECT *, row_number() OVER o AS i, sum(days) OVER o AS w, sum(days * mean_demand_mwh) OVER o AS total FROM felt
  WINDOW o AS (PARTITION BY region, part ORDER BY CASE WHEN part = 'cold' THEN -avg_temp_c ELSE avg_temp_c END)),
means AS (
  SELECT a.region, a.part, a.i AS first, b.i AS i,
    (b.total - a.total + a.days * a.mean_demand_mwh) / (b.w - a.w + a.days) AS mean
  FROM placed a JOIN placed b ON a.region = b.region AND a.part = b.part AND a.i <= b.i),
least AS (
  SELECT region, part, i, min(mean) OVER (PARTITION BY region, part, first ORDER BY i DESC) AS mean FROM means),
fit AS (SELECT region, part, i, max(mean) AS fitted_demand_mwh FROM least GROUP BY ALL)
SELECT region, avg_temp_c, part, days, mean_demand_mwh, fitted_demand_mwh FROM placed JOIN fit USING (region, part, i)"""

# Weather of all years; the fits use recent days only.
ALL_YEARS_CTE = WED_CTE.replace("s.date >= DATE '2020-01-01' AND ", "")

WEATHER_YEAR_SCENARIOS_SQL = f"""WITH {ALL_YEARS_CTE}, {DEGREE_DAY_FITS_CTE},
expected AS (
  SELECT region, date, intercept + h * heating_degree_days + c * cooling_degree_days AS mwh
  FROM regional JOIN fits ON region = energy_region WHERE station_count >= 5)
SELECT region, CAST(year(date) AS INTEGER) AS weather_year, count(*) AS days, avg(mwh) AS mean_demand_mwh,
  max(mwh) AS peak_demand_mwh, first(date ORDER BY mwh DESC, date) AS peak_date
FROM expected GROUP BY ALL"""

SIMILAR_PAST_DAYS_SQL = f"""WITH {REGIONAL_CTE}, {BRONZE_DEMAND_CTE}, {LATEST_DEMAND_CTE},
days AS (
  SELECT energy_region AS region, regional.date, demand_mwh, CAST(round(avg_temp_c * 10) AS BIGINT) AS t,
    dayofweek(regional.date) IN (0, 6) AS weekend
  FROM regional JOIN latest ON latest.date = regional.date AND region_code = energy_region WHERE station_count >= 5),
patterns AS (
  SELECT *, lag(t, 1) OVER o AS t1, lag(t, 2) OVER o AS t2 FROM days WINDOW o AS (PARTITION BY region ORDER BY date)
  QUALIFY t2 IS NOT NULL),
pairs AS (
  SELECT a.region, a.date, b.date AS similar_date, a.demand_mwh, b.demand_mwh AS similar_demand_mwh,
    (a.t - b.t) ** 2 + (a.t1 - b.t1) ** 2 + (a.t2 - b.t2) ** 2 AS apart
  FROM patterns a JOIN patterns b ON a.region = b.region AND a.weekend = b.weekend AND b.date < a.date)
SELECT region, date, CAST(row_number() OVER o AS INTEGER) AS rank, similar_date, sqrt(apart / 3) / 10 AS distance_c,
  demand_mwh, similar_demand_mwh
FROM pairs WINDOW o AS (PARTITION BY region, date ORDER BY apart, similar_date DESC) QUALIFY row_number() OVER o <= 5"""

STATION_SPELL_STREAM_SQL = f"""WITH {SILVER_WEATHER_CTE},
felt AS (
  SELECT station, date, {_rq("CAST(sum(t_max + t_min) AS HUGEINT) * 9 + 3200 * count(*)", "100 * count(*)", 1)} AS f
  FROM silver WHERE t_max + t_min IS NOT NULL GROUP BY ALL),
extreme AS (
  SELECT *, CASE WHEN f < 20 THEN 'Extreme Cold' ELSE 'Extreme Heat' END AS category FROM felt WHERE f < 20 OR f > 95),
starts AS (
  SELECT *, coalesce(lag(date) OVER (PARTITION BY station, category ORDER BY date) < date - 1, true) AS first FROM extreme),
spells AS (
  SELECT *, sum(first::INT) OVER (PARTITION BY station, category ORDER BY date) AS spell FROM starts)
SELECT station, category AS weather_category, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
  CASE WHEN category = 'Extreme Cold' THEN min(f) ELSE max(f) END AS extreme_temp_f
FROM spells GROUP BY station, category, spell"""

# Jobs whose result has an exact SQL statement, by job name.
EQUIVALENT_SQL = {
    name[: -len("_SQL")].lower(): value
    for name, value in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(value, str)
}

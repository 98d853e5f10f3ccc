"""DuckDB SQL for the exact results of :mod:`rillgauge.plans.overview`."""

from rillgauge.plans.inputs_sql import TRIMMED_OBSERVATIONS_QUERY, nan_to_null

FIRST_OBSERVATIONS = f"""
SELECT row_number() OVER (
           ORDER BY date, origin, station_id, param_code, value, lat, lon, param_desc, unit
       )::INTEGER AS position, *
FROM (
    SELECT * REPLACE ({nan_to_null("lat")} AS lat, {nan_to_null("lon")} AS lon, {nan_to_null("value")} AS value)
    FROM river_observations
)
QUALIFY position <= 5
"""

COVERAGE_TOTALS = """
SELECT ['both', 'origin', 'parameter', 'total'][grouping(origin, param_code) + 1] AS level, origin, param_code,
       count(*) AS observations, count(DISTINCT [station_id]) AS stations,
       min(date) AS first_date, max(date) AS last_date
FROM river_observations
WHERE param_code IS NOT NULL
GROUP BY CUBE (origin, param_code)
"""

YEAR_RANGE = f"""
SELECT min(year(date))::INTEGER AS first_year, max(year(date))::INTEGER AS last_year, count(date) AS dated_rows
FROM ({TRIMMED_OBSERVATIONS_QUERY})
"""

NON_NULL_COUNTS_BY_YEAR = f"""
SELECT year(date)::INTEGER AS year, param_code, count(lat) AS n_lat, count(lon) AS n_lon, count(date) AS n_date,
       count(station_id) AS n_station_id, count(param_desc) AS n_param_desc, count(value) AS n_value,
       count(unit) AS n_unit, count(origin) AS n_origin
FROM ({TRIMMED_OBSERVATIONS_QUERY})
WHERE date IS NOT NULL
GROUP BY ALL
"""

"""DuckDB SQL equivalents of the jobs in :mod:`rillgauge.plans.geography`."""

from rillgauge.plans.inputs_sql import (
    OBSERVATIONS,
    SERIES_OBSERVATIONS,
    SERIES_KEY,
    TRIMMED_SERIES_OBSERVATIONS,
)

DEGREE_GRID = f"""
SELECT cell_lat, cell_lon, param_code, month, count(*) AS stations, sum(n)::BIGINT AS observations,
       avg(level) AS mean, median(level) AS median
FROM (
    SELECT floor(lat)::INTEGER AS cell_lat, floor(lon)::INTEGER AS cell_lon, month(date)::INTEGER AS month,
           {SERIES_KEY}, count(*) AS n, avg(value) AS level
    FROM ({TRIMMED_SERIES_OBSERVATIONS}) WHERE abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY ALL
)
GROUP BY ALL
"""

_HAVERSINE_KM_EXPR = """
2 * 6371 * asin(least(1, sqrt(
    sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
)))
"""

OTHER_POSITIONS = f"""
WITH positions AS (
    SELECT origin, station_id, lat, lon, count(*) AS observations, min(date) AS first_date, max(date) AS last_date,
           row_number() OVER (PARTITION BY origin, station_id ORDER BY count(*) DESC, lat, lon) AS place
    FROM river_observations
    WHERE station_id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
    GROUP BY origin, station_id, lat, lon
)
SELECT a.* EXCLUDE (place), b.lat AS main_lat, b.lon AS main_lon, {_HAVERSINE_KM_EXPR} AS distance_km
FROM positions a JOIN positions b USING (origin, station_id)
WHERE a.place > 1 AND b.place = 1
"""

# 1 km is less than 0.01 degrees of latitude, so the range join misses no pairs. The result includes self-pairs.
_SITES_WITHIN_ONE_KM = f"""
WITH sites AS (
    SELECT DISTINCT ON (origin, station_id) origin, station_id, lat, lon
    FROM river_observations
    WHERE station_id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
    ORDER BY lat, lon
)
SELECT a.origin AS origin_a, a.station_id AS station_a, b.origin AS origin_b, b.station_id AS station_b,
       {_HAVERSINE_KM_EXPR} AS distance_km
FROM sites a JOIN sites b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
WHERE distance_km <= 1
"""

COLOCATED_SITES = f"SELECT * FROM ({_SITES_WITHIN_ONE_KM}) WHERE origin_a < origin_b"

SHARED_MEASUREMENTS = f"""
WITH daily AS (SELECT {SERIES_KEY}, date, avg(value) AS value FROM ({SERIES_OBSERVATIONS}) GROUP BY {SERIES_KEY}, date)
SELECT origin_a, station_a, origin_b, station_b, a.param_code, a.date, a.value AS value_a, b.value AS value_b
FROM ({COLOCATED_SITES})
JOIN daily a ON a.origin = origin_a AND a.station_id = station_a
JOIN daily b ON b.origin = origin_b AND b.station_id = station_b AND b.param_code = a.param_code AND b.date = a.date
WHERE round(abs(a.value - b.value) / greatest(a.value, b.value), 9) <= 0.01
"""

CONSOLIDATED_OBSERVATIONS = f"""
SELECT o.* FROM ({OBSERVATIONS}) o
ANTI JOIN ({SHARED_MEASUREMENTS}) s
    ON origin_b = origin AND station_b = station_id AND s.param_code = o.param_code AND s.date = o.date
   AND isfinite(value) AND value > 0
"""

SITE_CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED ({_SITES_WITHIN_ONE_KM}),
reachable(origin, station_id, other_origin, other_station) AS (
    SELECT origin_a, station_a, origin_b, station_b FROM links
    UNION
    SELECT origin, station_id, origin_b, station_b
    FROM reachable JOIN links ON origin_a = other_origin AND station_a = other_station
)
SELECT origin, station_id, min(other_origin) AS cluster_origin,
       first(other_station ORDER BY other_origin, other_station) AS cluster_station, count(*) AS cluster_size
FROM reachable
GROUP BY origin, station_id
"""

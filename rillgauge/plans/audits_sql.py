"""DuckDB reference queries for :mod:`rillgauge.plans.audits`."""

from rillgauge.plans.climatology_sql import (
    CONVERTED_VALUE_EXPR,
    CROSSWALK_JOIN_CONDITION,
)
from rillgauge.plans.inputs_sql import DECIMAL_PATTERN, parse_lenient_date, nan_to_null
from rillgauge.plans.preparation_sql import (
    GEMSTAT_MATCHED,
    GEMSTAT_READINGS,
    GEMSTAT_STATIONS,
    GLORICH_CELLS,
    GLORICH_MATCHED,
    WATERBASE_MATCHED,
    WATERBASE_READINGS,
    WATERBASE_SITES,
)

# count(DISTINCT ...) ignores nulls, so the id is wrapped in a list wherever a null id should count as a station.

STATION_TYPE_COUNTS = f"""
SELECT 'GEMStat' AS origin, water_type AS station_type, count(*) AS n_rows,
       count(DISTINCT [gems_station_number]) AS stations
FROM ({GEMSTAT_STATIONS}) GROUP BY water_type
UNION ALL
SELECT 'Waterbase', water_body_identifier_scheme, count(*), count(DISTINCT [monitoring_site_identifier])
FROM ({WATERBASE_SITES}) GROUP BY water_body_identifier_scheme
"""

_LOCATED_SITES = f"({WATERBASE_SITES}) WHERE coalesce(lat, lon) IS NOT NULL"

STATION_FILTER_COUNTS = " UNION ALL ".join(
    f"SELECT '{origin}' AS origin, '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT [{key}]) AS stations "
    f"FROM {from_clause}"
    for origin, key, stage, from_clause in (
        ("GEMStat", "gems_station_number", "listed", "gemstat_stations"),
        ("GEMStat", "gems_station_number", "distinct", f"({GEMSTAT_STATIONS})"),
        (
            "GEMStat",
            "gems_station_number",
            "river",
            f"({GEMSTAT_STATIONS}) WHERE water_type = 'River station'",
        ),
        ("GLORICH", "stat_id", "listed", "glorich_stations"),
        ("Waterbase", "monitoring_site_identifier", "listed", "waterbase_sites"),
        ("Waterbase", "monitoring_site_identifier", "distinct", f"({WATERBASE_SITES})"),
        ("Waterbase", "monitoring_site_identifier", "located", _LOCATED_SITES),
        (
            "Waterbase",
            "monitoring_site_identifier",
            "surface",
            f"{_LOCATED_SITES} AND contains(water_body_identifier_scheme, 'Surface')",
        ),
    )
)

STATION_REFERENCE_PROBLEMS = """
WITH listed(origin, station_id, lat, lon) AS (
    SELECT 'GEMStat', gems_station_number, latitude, longitude FROM gemstat_stations
    UNION ALL SELECT 'GLORICH', stat_id::VARCHAR, s.geometry.y, s.geometry.x FROM glorich_stations s
    UNION ALL SELECT 'Waterbase', monitoring_site_identifier, lat, lon FROM waterbase_sites
),
used(origin, station_id) AS (
    SELECT 'GEMStat', gems_station_number FROM gemstat_observations
    UNION ALL SELECT 'GLORICH', stat_id::VARCHAR FROM glorich_samples
    UNION ALL SELECT 'Waterbase', monitoring_site_identifier FROM waterbase_observations
),
counted AS (
    SELECT origin, station_id, count(*) FILTER (is_listed) AS listed_rows,
           count(DISTINCT (lat, lon)) FILTER (abs(lat) <= 90 AND abs(lon) <= 180) AS positions,
           count(*) FILTER (NOT is_listed) AS observation_rows
    FROM (SELECT *, true AS is_listed FROM listed UNION ALL BY NAME SELECT *, false AS is_listed FROM used)
    WHERE station_id IS NOT NULL
    GROUP BY origin, station_id
)
SELECT *, CASE WHEN listed_rows = 0 THEN 'unknown' WHEN positions > 1 THEN 'conflicting'
               WHEN listed_rows > 1 THEN 'repeated' WHEN positions = 0 THEN 'unlocated'
               WHEN observation_rows = 0 THEN 'unused' END AS problem
FROM counted
WHERE problem IS NOT NULL
"""

STRICT_OUTCOME_COUNTS = f"""
WITH stations AS ({GEMSTAT_STATIONS}),
located AS (FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
judged AS (
    SELECT parameter_code, CASE
        WHEN NOT EXISTS (FROM stations WHERE gems_station_number = r.gems_station_number) THEN 'unknown_station'
        WHEN NOT EXISTS (FROM code_lists WHERE list_name = 'GEMStat' AND param_code = r.parameter_code)
            THEN 'unknown_code'
        WHEN NOT EXISTS (FROM located WHERE gems_station_number = r.gems_station_number) THEN 'unlocated'
        WHEN NOT EXISTS (
            FROM located WHERE gems_station_number = r.gems_station_number AND water_type = 'River station'
        ) THEN 'not_river'
        WHEN NOT EXISTS (FROM code_lists WHERE list_name = 'wanted' AND param_code = r.parameter_code)
            THEN 'not_wanted'
        WHEN value IS NULL THEN 'no_value'
        WHEN value <= 0 THEN 'not_positive'
        WHEN value_flags <> '' THEN 'flagged'
        WHEN sample_date IS NOT NULL AND date IS NULL THEN 'bad_date'
        ELSE 'kept' END AS outcome
    FROM ({GEMSTAT_READINGS}) r
)
SELECT parameter_code, outcome, count(*) AS n_rows FROM judged GROUP BY ALL
"""

CELL_QUALITY = f"""
SELECT param_code, count(*) AS samples,
       count(*) FILTER (coalesce(value_text, '') = '') AS missing,
       count(*) FILTER (remark <> '') AS remarks,
       count(*) FILTER (remark <> '' AND coalesce(value_text, '') = '') AS remarks_without_value,
       count(*) FILTER (value_text <> '' AND value IS NULL) AS unreadable,
       count(*) FILTER (value < 0) AS negative,
       count(value) FILTER (coalesce(remark, '') = '') AS usable
FROM ({GLORICH_CELLS})
GROUP BY param_code
"""

RAW_VALUE_QUALITY = f"""
WITH delivered(origin, param_code) AS (
    SELECT 'GEMStat', parameter_code FROM gemstat_observations
    UNION ALL SELECT 'Waterbase', observed_property_determinand_code FROM waterbase_observations
),
different(origin, param_code, value, is_flagged) AS (
    SELECT 'GEMStat', parameter_code, value, value_flags <> '' FROM ({GEMSTAT_READINGS})
    UNION ALL
    SELECT 'Waterbase', observed_property_determinand_code, result_observed_value, below_loq FROM ({WATERBASE_READINGS})
)
SELECT origin, param_code, count(as_delivered) AS n_rows, count(*) - count(as_delivered) AS distinct_rows,
       count(*) FILTER (as_delivered IS NULL AND value IS NULL) AS missing, count(*) FILTER (value = 0) AS zero,
       count(*) FILTER (value < 0) AS negative, count(*) FILTER (is_flagged) AS flagged
FROM (SELECT *, true AS as_delivered FROM delivered UNION ALL BY NAME FROM different)
GROUP BY origin, param_code
"""

MATCHED_VALUE_COUNTS = " UNION ALL ".join(
    f"SELECT '{origin}' AS origin, '{stage}' AS stage, count(*) AS n_rows, count(*) - count(value) AS missing, "
    f"count(DISTINCT station_id) AS stations FROM ({subquery}) WHERE {condition}"
    for origin, subquery in (
        ("GEMStat", GEMSTAT_MATCHED),
        ("GLORICH", GLORICH_MATCHED),
        ("Waterbase", WATERBASE_MATCHED),
    )
    for stage, condition in (("matched", "true"), ("kept", "value IS NOT NULL"))
)

CENSORING_BIAS = f"""
WITH readings(origin, param_code, reported_unit, value, below) AS (
    SELECT 'GEMStat', parameter_code, unit, value, value_flags = '<' FROM ({GEMSTAT_READINGS})
    UNION ALL
    SELECT 'GLORICH', param_code,
           (SELECT min(unit) FROM code_lists c WHERE list_name = 'GLORICH' AND c.param_code = cell.param_code),
           coalesce(value, try_cast(regexp_extract(number, '^< *({DECIMAL_PATTERN})$', 1) AS DOUBLE)),
           remark = '<' OR number LIKE '<%'
    FROM ({GLORICH_CELLS}) cell
    UNION ALL
    SELECT 'Waterbase', observed_property_determinand_code, result_uom, result_observed_value, below_loq
    FROM ({WATERBASE_READINGS})
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY reported_at DESC) = 1
        AND record_status IS DISTINCT FROM 'withdrawn'
)
SELECT origin, param_code, coalesce(reported_unit, '') AS unit, count(*) AS readings,
       count(*) FILTER (below) AS censored,
       max(value) FILTER (below) AS highest_limit, avg(value) FILTER (below IS NOT TRUE) AS mean_if_dropped,
       avg(value) AS mean_at_limit, (sum(value) - sum(value) FILTER (below) / 2) / count(*) AS mean_at_half_limit
FROM readings
WHERE param_code IS NOT NULL AND isfinite({nan_to_null("value")}) AND value > 0
GROUP BY origin, param_code, unit
HAVING censored > 0
"""

CLEANING_STAGE_COUNTS = f"""
WITH loaded AS (FROM source_observations),
mapped AS (SELECT o.* REPLACE ({CONVERTED_VALUE_EXPR} AS value), new_desc FROM loaded o JOIN crosswalk m ON {CROSSWALK_JOIN_CONDITION}),
positive AS (FROM mapped WHERE isfinite(value) AND value > 0),
valid_date AS (FROM positive WHERE {parse_lenient_date("date")} IS NOT NULL),
grouped AS (
    FROM valid_date WHERE NOT isnan(lat) AND NOT isnan(lon) AND station_id IS NOT NULL AND new_desc IS NOT NULL
)
""" + " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, count(*) AS n_rows, count(*) FILTER (value < 0) AS negative, "
    f"count(DISTINCT [station_id]) AS stations FROM {stage}"
    for stage in ("loaded", "mapped", "positive", "valid_date", "grouped")
)

DATE_VALIDITY_COUNTS = f"""
SELECT origin, regexp_replace(date, '[0-9]', '9', 'g') AS shape, {parse_lenient_date("date")} IS NOT NULL AS ok_date,
       count(*) AS n_rows
FROM source_observations
GROUP BY ALL
"""

CROSSWALK_COVERAGE = """
WITH counted AS (
    SELECT origin, param_code, count(*) - count(is_mapping) AS observations, count(DISTINCT station_id) AS stations,
           count(is_mapping) AS mappings,
           bool_and(new_code IS NOT NULL AND new_desc IS NOT NULL AND isfinite(divisor) AND divisor > 0
                    AND isfinite(multiplier) AND multiplier > 0) FILTER (is_mapping) AS complete
    FROM (FROM source_observations UNION ALL BY NAME SELECT *, true AS is_mapping FROM crosswalk)
    WHERE origin IS NOT NULL AND param_code IS NOT NULL
    GROUP BY origin, param_code
)
SELECT * EXCLUDE (complete),
       CASE WHEN mappings = 0 THEN 'unmapped' WHEN mappings > 1 THEN 'repeated'
            WHEN complete IS NOT TRUE THEN 'incomplete' WHEN observations = 0 THEN 'unused' ELSE 'ok' END AS status
FROM counted
"""

UNIT_CATALOGUE = """
SELECT param_code, list_sort(list(DISTINCT o.unit), 'ASC', 'NULLS FIRST') AS unit, c.param_desc, origin
FROM source_observations o JOIN code_lists c USING (param_code)
WHERE c.list_name = o.origin
GROUP BY origin, param_code, c.param_desc
"""

MIXED_UNITS = f"""
WITH units AS (
    SELECT origin, param_code, coalesce(o.unit, '') AS unit, count(*) AS n_rows, median(value) AS median_value
    FROM source_observations o
    WHERE isfinite(value) AND value > 0 AND EXISTS (FROM crosswalk m WHERE {CROSSWALK_JOIN_CONDITION})
    GROUP BY ALL
)
SELECT *, first(unit) OVER by_use AS main_unit, median_value / first(median_value) OVER by_use AS median_ratio
FROM units
WINDOW by_use AS (PARTITION BY origin, param_code ORDER BY n_rows DESC, unit)
QUALIFY count(*) OVER (PARTITION BY origin, param_code) > 1
"""

COMMON_UNITS = f"""
SELECT *, count(*) OVER (PARTITION BY param_code)::INTEGER AS n_units
FROM (
    SELECT new_code AS param_code, coalesce(new_unit, '') AS unit, count(*) AS n_rows,
           list_sort(list(DISTINCT o.origin)) AS origins
    FROM source_observations o JOIN crosswalk m ON {CROSSWALK_JOIN_CONDITION}
    GROUP BY ALL
)
"""

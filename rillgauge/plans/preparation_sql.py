"""DuckDB SQL for the results of :mod:`rillgauge.plans.preparation`."""

from rillgauge.plans.inputs_sql import DECIMAL_PATTERN, parse_iso_date, nan_to_null

GEMSTAT_STATIONS = f"""
SELECT DISTINCT * REPLACE ({nan_to_null("latitude")} AS latitude, {nan_to_null("longitude")} AS longitude)
FROM gemstat_stations
"""

GEMSTAT_READINGS = f"""
SELECT DISTINCT * REPLACE ({nan_to_null("depth")} AS depth, {nan_to_null("value")} AS value), {parse_iso_date("sample_date")} AS date
FROM gemstat_observations
"""

WATERBASE_SITES = f"""
SELECT DISTINCT * REPLACE ({nan_to_null("lat")} AS lat, {nan_to_null("lon")} AS lon) FROM waterbase_sites
"""

WATERBASE_READINGS = f"""
SELECT DISTINCT * REPLACE ({nan_to_null("result_observed_value")} AS result_observed_value),
       {parse_iso_date("phenomenon_time_sampling_date")} AS date
FROM waterbase_observations
"""

GEMSTAT_MATCHED = f"""
SELECT latitude AS lat, longitude AS lon, date, gems_station_number AS station_id, c.param_code, c.param_desc,
       value, r.unit, 'GEMStat' AS origin
FROM ({GEMSTAT_READINGS}) r
JOIN ({GEMSTAT_STATIONS}) s USING (gems_station_number)
JOIN (SELECT DISTINCT * FROM code_lists) c ON c.list_name = 'GEMStat' AND c.param_code = r.parameter_code
WHERE water_type = 'River station' AND (sample_date IS NULL OR date IS NOT NULL)
"""

GEMSTAT_OBSERVATIONS = f"{GEMSTAT_MATCHED} AND value IS NOT NULL"

STRICT_GEMSTAT_OBSERVATIONS = f"""
{GEMSTAT_OBSERVATIONS}
  AND latitude IS NOT NULL AND longitude IS NOT NULL AND value > 0 AND coalesce(value_flags, '') = ''
  AND parameter_code IN (SELECT param_code FROM code_lists WHERE list_name = 'wanted')
"""

WATERBASE_MATCHED = f"""
SELECT lat, lon, date, monitoring_site_identifier AS station_id, c.param_code, c.param_desc,
       result_observed_value AS value, result_uom AS unit, 'Waterbase' AS origin, result_id, reported_at
FROM ({WATERBASE_READINGS}) r
JOIN ({WATERBASE_SITES}) s USING (monitoring_site_identifier)
JOIN code_lists c ON c.list_name = 'Waterbase' AND c.param_code = r.observed_property_determinand_code
WHERE coalesce(lat, lon) IS NOT NULL AND contains(water_body_identifier_scheme, 'Surface')
  AND parameter_water_body_category = 'RW'
  AND (phenomenon_time_sampling_date IS NULL OR date IS NOT NULL)
"""

WATERBASE_VERSIONS = f"{WATERBASE_MATCHED} AND result_observed_value IS NOT NULL"
WATERBASE_OBSERVATIONS = (
    f"SELECT * EXCLUDE (result_id, reported_at) FROM ({WATERBASE_VERSIONS})"
)


def build_unpivot_samples_query(
    samples_query: str, id_cols: str = "stat_id, result_datetime"
) -> str:
    """Build a query that unpivots samples into value/remark pairs, wrapping cells in lists as UNPIVOT drops nulls."""
    return f"""
    WITH numbered AS MATERIALIZED (
        SELECT row_number() OVER () AS sample_no, {id_cols}, [COLUMNS(* EXCLUDE ({id_cols}))] FROM ({samples_query})
    ),
    cells AS (UNPIVOT numbered ON COLUMNS(* EXCLUDE (sample_no, {id_cols})) INTO NAME name VALUE cell)
    SELECT v.* EXCLUDE (sample_no, name, cell), v.name AS param_code, v.cell[1] AS value_text, r.cell[1] AS remark
    FROM cells v JOIN cells r ON r.sample_no = v.sample_no AND r.name = v.name || '_vrc'
    """


def parse_decimal_comma(text_expr: str) -> str:
    """Build an expression that parses text with a decimal comma or point to a finite number, or null if invalid."""
    normalised_expr = f"replace(trim({text_expr}, ' '), ',', '.')"
    number_expr = f"try_cast({normalised_expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({normalised_expr}, '{DECIMAL_PATTERN}') AND isfinite({number_expr}) THEN {number_expr} END"


UNPIVOTED_SAMPLES = build_unpivot_samples_query("FROM glorich_samples")

GLORICH_CELLS = f"""
SELECT *, replace(trim(value_text, ' '), ',', '.') AS number, {parse_decimal_comma("value_text")} AS value
FROM ({build_unpivot_samples_query("SELECT DISTINCT * FROM glorich_samples")})
"""

GLORICH_DATE_EXPR = """
CASE regexp_replace(result_datetime, '[0-9]', '9', 'g')
    WHEN '9999-99-99 99:99:99' THEN try_strptime(result_datetime, '%Y-%m-%d %H:%M:%S')
    WHEN '9999-99-99' THEN try_strptime(result_datetime, '%Y-%m-%d')
    WHEN '99/99/9999 99:99' THEN try_strptime(result_datetime, '%m/%d/%Y %H:%M')
END::DATE
"""

GLORICH_MATCHED = f"""
SELECT {nan_to_null("s.geometry.y")} AS lat, {nan_to_null("s.geometry.x")} AS lon, {GLORICH_DATE_EXPR} AS date,
       stat_id::VARCHAR AS station_id, c.param_code, c.param_desc, value, c.unit, 'GLORICH' AS origin
FROM ({GLORICH_CELLS}) r
JOIN glorich_stations s USING (stat_id)
JOIN code_lists c ON c.list_name = 'GLORICH' AND c.param_code = r.param_code
WHERE (value IS NOT NULL OR coalesce(value_text, '') = '') AND coalesce(remark, '') = ''
"""

GLORICH_OBSERVATIONS = f"{GLORICH_MATCHED} AND value IS NOT NULL"

ALL_STATIONS = f"""
SELECT 'GEMStat' AS origin, gems_station_number AS station_id, station_name, latitude AS lat, longitude AS lon,
       water_type, NULL::VARCHAR AS scheme
FROM ({GEMSTAT_STATIONS})
UNION ALL
SELECT 'GLORICH', stat_id::VARCHAR, station_name, lat, lon, NULL, NULL
FROM (
    SELECT DISTINCT stat_id, station_name, s.geometry IS NULL,
           {nan_to_null("s.geometry.y")} AS lat, {nan_to_null("s.geometry.x")} AS lon
    FROM glorich_stations s
)
UNION ALL
SELECT 'Waterbase', monitoring_site_identifier, site_name, lat, lon, NULL, water_body_identifier_scheme
FROM ({WATERBASE_SITES})
"""

"""DuckDB SQL equivalents of the jobs in :mod:`rillgauge.plans.climatology`."""

from rillgauge.plans.climatology import MATRIX_CODES
from rillgauge.plans.inputs_sql import (
    OBSERVATIONS,
    parse_lenient_date,
    build_monthly_statistics_query,
    nan_to_null,
)

CONVERTED_VALUE_EXPR = "o.value / nullif(m.divisor, 0) * m.multiplier"
CROSSWALK_JOIN_CONDITION = (
    "m.origin = o.origin AND m.param_code = o.param_code AND m.new_code IS NOT NULL"
)


def build_harmonised_query(observations_query: str) -> str:
    """Build a query that returns valid observations in common codes and units, preserving any extra columns."""
    return f"""
    SELECT * FROM (
        SELECT o.* REPLACE ({parse_lenient_date("o.date::VARCHAR")} AS date, new_code AS param_code, new_desc AS param_desc,
                            {CONVERTED_VALUE_EXPR} AS value, coalesce(new_unit, '') AS unit)
        FROM ({observations_query}) o JOIN crosswalk m ON {CROSSWALK_JOIN_CONDITION}
    )
    WHERE isfinite(value) AND value > 0 AND date IS NOT NULL
    """


HARMONISED_DELIVERIES = build_harmonised_query("FROM source_observations")
HARMONISED_OBSERVATIONS = (
    f"SELECT * EXCLUDE (delivered_at) FROM ({HARMONISED_DELIVERIES})"
)
MONTHLY_CLIMATOLOGY = build_monthly_statistics_query(HARMONISED_DELIVERIES)

_OBSERVATIONS_IN_SOURCE_UNITS = """
WITH sizes AS (
    SELECT prefix || kind || per_litre AS unit, kind, size
    FROM (VALUES ('n', 1e-9), ('µ', 1e-6), ('μ', 1e-6), ('u', 1e-6), ('m', 1e-3), ('', 1e0)) prefixes(prefix, size),
         unnest(['g', 'mol']) kinds(kind), unnest(['/l', '/L']) spellings(per_litre)
),
offers(origin, param_code, unit, weight) AS (
    SELECT origin, param_code, implied.unit, 'infinity'::DOUBLE
    FROM crosswalk JOIN sizes common ON common.unit = new_unit JOIN sizes implied USING (kind)
    WHERE abs(implied.size / common.size * divisor / multiplier - 1) < 1e-9
    UNION ALL SELECT origin, param_code, unit, count(*) FROM source_observations WHERE unit IS NOT NULL GROUP BY ALL
),
main AS (FROM offers QUALIFY row_number() OVER (PARTITION BY origin, param_code ORDER BY weight DESC, unit) = 1)
SELECT * REPLACE (value * unit_factor AS value) FROM (
    SELECT o.* EXCLUDE (delivered_at), coalesce(reported.size / usual.size, 1) AS unit_factor
    FROM source_observations o
    LEFT JOIN main USING (origin, param_code)
    LEFT JOIN sizes reported ON reported.unit = o.unit
    LEFT JOIN sizes usual ON usual.unit = main.unit AND usual.kind = reported.kind
)
"""

HARMONISED_FROM_SOURCE_UNITS = build_harmonised_query(_OBSERVATIONS_IN_SOURCE_UNITS)

REJECTED_OBSERVATIONS = f"""
SELECT * FROM (
    SELECT origin, station_id, param_code, date, {nan_to_null("value")} AS value,
           CASE WHEN NOT EXISTS (FROM crosswalk m WHERE {CROSSWALK_JOIN_CONDITION}) THEN 'unmapped'
                WHEN o.value IS NULL OR isnan(o.value) THEN 'no_value'
                WHEN NOT EXISTS (FROM crosswalk m WHERE {CROSSWALK_JOIN_CONDITION} AND isfinite({CONVERTED_VALUE_EXPR}) AND {CONVERTED_VALUE_EXPR} > 0)
                    THEN 'bad_value'
                WHEN {parse_lenient_date("date")} IS NULL THEN 'bad_date'
           END AS reason
    FROM source_observations o
)
WHERE reason IS NOT NULL
"""

NUMBERED_MONTHLY_LINES = f"""
SELECT *, row_number() OVER (
              PARTITION BY param_code ORDER BY lat, lon, station_id, param_desc, unit, origin, month
          ) AS line_no
FROM ({MONTHLY_CLIMATOLOGY})
"""

_MATRIX_MEANS = ", ".join(
    f"weighted_avg(if(param_code = '{code}', mean, NULL), count) AS mean_{code.lower()}"
    for code in MATRIX_CODES
)

STATION_MONTH_MATRIX = f"""
SELECT origin, station_id, lat, lon, month, {_MATRIX_MEANS}, count(DISTINCT param_code)::INTEGER AS parameters
FROM ({MONTHLY_CLIMATOLOGY})
GROUP BY origin, station_id, lat, lon, month
"""

OBSERVATIONS_READ_FROM_TEXT = f"""
SELECT * REPLACE (nullif(station_id, '') AS station_id, nullif(param_code, '') AS param_code,
                  nullif(param_desc, '') AS param_desc, nullif(origin, '') AS origin)
FROM ({OBSERVATIONS})
"""

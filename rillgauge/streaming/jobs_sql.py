"""DuckDB reference queries for the output of :mod:`rillgauge.streaming.jobs` once all input has been processed."""

from rillgauge.plans import climatology_sql, preparation_sql
from rillgauge.plans.inputs_sql import (
    FINITE_OBSERVATIONS,
    LIMITS,
    SERIES_KEY,
    parse_lenient_date,
)
from rillgauge.plans.outliers_sql import TRIMMED_MONTHLY

PREPARED_WATERBASE_VERSIONS = preparation_sql.WATERBASE_VERSIONS
HARMONISED_DELIVERIES = climatology_sql.HARMONISED_DELIVERIES

MONTHLY_WITH_STABILITY = (
    f"SELECT *, coalesce(round(cv, 9) < 0.5, false) AS stable FROM ({TRIMMED_MONTHLY})"
)

LIMIT_ALERTS = f"""
SELECT {SERIES_KEY}, date, upper_limit, count(*) AS readings, count(*) FILTER (value > upper_limit) AS exceedances,
       max(value) AS max_value
FROM ({FINITE_OBSERVATIONS}) JOIN ({LIMITS}) USING (param_code)
WHERE station_id IS NOT NULL AND date IS NOT NULL
GROUP BY {SERIES_KEY}, date, upper_limit
HAVING max(value) > upper_limit
"""

WEEKLY_DELIVERY_QUALITY = f"""
SELECT origin, date_trunc('week', delivered_at)::DATE AS week_start, count(*) AS n_rows,
       count(*) FILTER (value IS NULL OR isnan(value)) AS missing, count(*) FILTER (value < 0) AS negative,
       count(*) FILTER (sampled IS NULL) AS bad_dates,
       count(*) FILTER (delivered_at::DATE - sampled > 365) AS late_rows
FROM (SELECT *, {parse_lenient_date("date")} AS sampled FROM source_observations)
GROUP BY ALL
"""

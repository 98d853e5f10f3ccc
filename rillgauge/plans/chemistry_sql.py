"""DuckDB reference queries for the jobs in :mod:`rillgauge.plans.chemistry` that have exact results."""

from rillgauge.plans.climatology_sql import (
    CONVERTED_VALUE_EXPR,
    CROSSWALK_JOIN_CONDITION,
)
from rillgauge.plans.inputs_sql import (
    SERIES_OBSERVATIONS,
    SERIES_KEY,
    TRIMMED_SERIES_OBSERVATIONS,
)
from rillgauge.plans.preparation_sql import (
    GLORICH_DATE_EXPR,
    parse_decimal_comma,
    build_unpivot_samples_query,
)
from rillgauge.plans.time_series_sql import build_two_predictor_fit_query

PARAMETER_CORRELATIONS = f"""
WITH levels AS (SELECT {SERIES_KEY}, date, avg(ln(value)) AS level FROM ({TRIMMED_SERIES_OBSERVATIONS}) GROUP BY ALL)
SELECT a.param_code AS param_a, b.param_code AS param_b, count(*) AS sample_days,
       CASE WHEN max(a.level) - min(a.level) >= 1e-9 AND max(b.level) - min(b.level) >= 1e-9
            THEN corr(a.level, b.level) END AS correlation
FROM levels a JOIN levels b USING (origin, station_id, date)
WHERE a.param_code < b.param_code
GROUP BY a.param_code, b.param_code
HAVING count(*) >= 3
"""

PARTS_ABOVE_TOTAL = f"""
WITH daily AS (SELECT {SERIES_KEY}, date, avg(value) AS level FROM ({SERIES_OBSERVATIONS}) GROUP BY ALL),
forms(total_code, form_code, share) AS (
    VALUES ('NTOT', 'NITRATE', 14.007 / 62.005), ('NTOT', 'NITRITE', 14.007 / 46.006),
           ('NTOT', 'AMMONIUM', 14.007 / 18.039), ('PTOT', 'PHOSPHATE', 30.974 / 94.971)
)
SELECT origin, station_id, date, total_code, whole.level AS total, sum(part.level * share) AS sum_of_parts,
       sum_of_parts / whole.level AS ratio
FROM daily whole JOIN daily part USING (origin, station_id, date)
JOIN forms ON whole.param_code = total_code AND part.param_code = form_code
GROUP BY origin, station_id, date, total_code, whole.level
HAVING round(ratio, 9) > 1.1
"""

OXYGEN_TEMPERATURE_FITS = f"""
WITH cases AS (
    SELECT origin, station_id, date, year(date) < 2012 AS training,
           avg(value) FILTER (param_code = 'WTEMP') AS t, avg(value) FILTER (param_code = 'OXY') AS y
    FROM ({TRIMMED_SERIES_OBSERVATIONS})
    GROUP BY origin, station_id, date
    HAVING t IS NOT NULL AND y IS NOT NULL
)
SELECT origin, count(*) FILTER (training) AS train_cases, count(*) FILTER (NOT training) AS test_cases, b0, b1, b2,
       sqrt(avg((y - b0 - b1 * t - b2 * t * t) ** 2) FILTER (NOT training)) AS test_rmse,
       sqrt(avg((y - baseline) ** 2) FILTER (NOT training)) AS baseline_rmse
FROM (SELECT *, avg(y) FILTER (training) OVER (PARTITION BY origin) AS baseline FROM cases)
JOIN ({build_two_predictor_fit_query("SELECT origin, y, t AS x1, t * t AS x2 FROM cases WHERE training", "origin")}) USING (origin)
GROUP BY origin, b0, b1, b2
HAVING count(DISTINCT round(t, 9)) FILTER (training) >= 3
"""

YEARLY_LOADS = f"""
WITH readings AS (
    SELECT 'GLORICH' AS origin, stat_id::VARCHAR AS station_id, param_code, remark, {GLORICH_DATE_EXPR} AS date,
           {parse_decimal_comma("value_text")} AS value, {parse_decimal_comma("discharge")} AS flow
    FROM ({build_unpivot_samples_query("SELECT DISTINCT * FROM glorich_samples", "stat_id, result_datetime, discharge")})
),
days AS (
    SELECT station_id, new_code AS param_code, date, avg({CONVERTED_VALUE_EXPR} * flow) AS flux
    FROM readings o JOIN crosswalk m ON {CROSSWALK_JOIN_CONDITION}
    WHERE station_id IS NOT NULL AND date IS NOT NULL AND flow >= 0 AND new_unit IN ('mg/l', 'ppm')
      AND coalesce(remark, '') = '' AND isfinite({CONVERTED_VALUE_EXPR}) AND {CONVERTED_VALUE_EXPR} > 0
    GROUP BY ALL
)
SELECT *, mean_flux * 86400 * (make_date(year + 1, 1, 1) - make_date(year, 1, 1)) / 1e6 AS load_tonnes
FROM (
    SELECT station_id, param_code, year(date)::INTEGER AS year, count(*)::INTEGER AS days, avg(flux) AS mean_flux
    FROM days GROUP BY ALL
)
"""

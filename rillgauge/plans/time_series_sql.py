"""DuckDB SQL equivalents of the plans in :mod:`rillgauge.plans.time_series`."""

from rillgauge.plans.inputs_sql import (
    SERIES_OBSERVATIONS,
    SERIES_KEY,
    TRIMMED_SERIES_OBSERVATIONS,
)

_MONTH_AVERAGES = f"""
SELECT {SERIES_KEY}, month(date)::INTEGER AS month, avg(value) AS average FROM ({TRIMMED_SERIES_OBSERVATIONS}) GROUP BY ALL
"""

_YEARLY_LOG_MEANS = f"""
SELECT {SERIES_KEY}, year(date)::INTEGER AS year, avg(ln(value)) AS level FROM ({TRIMMED_SERIES_OBSERVATIONS}) GROUP BY ALL
"""

TRAILING_MONTHLY_MEANS = f"""
SELECT *, count(*) OVER past_year::INTEGER AS trailing_months, avg(mean) OVER past_year AS trailing_mean
FROM (
    SELECT {SERIES_KEY}, date_trunc('month', date)::DATE AS month_start, count(*) AS count, avg(value) AS mean
    FROM ({TRIMMED_SERIES_OBSERVATIONS}) GROUP BY ALL
)
WINDOW past_year AS (PARTITION BY {SERIES_KEY} ORDER BY month_start RANGE INTERVAL 11 MONTHS PRECEDING)
"""

MONTH_PROFILES = f"""
SELECT {SERIES_KEY},
       {", ".join(f"max(average) FILTER (month = {month}) AS m{month:02d}" for month in range(1, 13))},
       count(*)::INTEGER AS months,
       min(month) FILTER (average >= highest * (1 - 1e-9)) AS peak_month,
       min(month) FILTER (average <= lowest * (1 + 1e-9)) AS low_month,
       max(average) / min(average) AS swing
FROM (
    SELECT *, max(average) OVER series AS highest, min(average) OVER series AS lowest
    FROM ({_MONTH_AVERAGES}) WINDOW series AS (PARTITION BY {SERIES_KEY})
)
GROUP BY {SERIES_KEY}
"""

SEASONAL_OUTLIERS = f"""
WITH centred AS (
    SELECT {SERIES_KEY}, date, value, count(*) OVER season AS count, median(value) OVER season AS median
    FROM ({SERIES_OBSERVATIONS}) WINDOW season AS (PARTITION BY {SERIES_KEY}, month(date))
),
spread AS (SELECT *, median(abs(value - median)) OVER (PARTITION BY {SERIES_KEY}, month(date)) AS mad FROM centred)
SELECT *, 0.6745 * (value - median) / mad AS z
FROM spread
WHERE count >= 5 AND mad >= 1e-9 AND round(abs(z), 9) > 3.5
"""

MAGNITUDE_ERRORS = f"""
WITH centred AS (
    SELECT *, count(*) OVER series AS n, median(log10(value)) OVER series AS middle, log10(value) - middle AS gap
    FROM ({SERIES_OBSERVATIONS}) WINDOW series AS (PARTITION BY {SERIES_KEY})
)
SELECT {SERIES_KEY}, date, value, 10 ** middle AS typical, 10 ** round(gap) AS factor, value / factor AS suggested_value
FROM (SELECT *, median(abs(gap)) OVER (PARTITION BY {SERIES_KEY}) / 0.6745 AS spread FROM centred)
WHERE n >= 8 AND round(abs(gap), 9) > round(6 * spread, 9) AND round(abs(gap - round(gap)), 9) <= round(2 * spread, 9)
"""

RECORD_COMPLETENESS = f"""
WITH days AS (
    SELECT *, date - lag(date) OVER (PARTITION BY {SERIES_KEY} ORDER BY date) AS gap,
           month - dense_rank() OVER (PARTITION BY {SERIES_KEY} ORDER BY month) AS run
    FROM (SELECT DISTINCT {SERIES_KEY}, date, year(date) * 12 + month(date) AS month FROM ({SERIES_OBSERVATIONS}))
)
SELECT {SERIES_KEY}, min(date) AS first_date, max(date) AS last_date, count(*)::INTEGER AS sample_days,
       count(DISTINCT month)::INTEGER AS sampled_months,
       count(DISTINCT month) / (max(month) - min(month) + 1) AS completeness,
       max(gap)::INTEGER AS longest_gap_days, max(run_length)::INTEGER AS longest_run_months
FROM (SELECT *, count(DISTINCT month) OVER (PARTITION BY {SERIES_KEY}, run) AS run_length FROM days)
GROUP BY {SERIES_KEY}
"""

DUPLICATE_DAYS = f"""
SELECT {SERIES_KEY}, date, count(*) AS readings, count(DISTINCT value) AS distinct_values, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean, if(min(value) = max(value), 'copies', 'replicates') AS kind
FROM ({SERIES_OBSERVATIONS})
GROUP BY {SERIES_KEY}, date
HAVING count(*) > 1
"""

LINEAR_TRENDS = f"""
SELECT {SERIES_KEY}, count(*)::INTEGER AS years, min(year) AS first_year, max(year) AS last_year,
       if(max(level) - min(level) < 1e-9, 0, regr_slope(level, year)) AS slope,
       if(max(level) - min(level) < 1e-9, NULL, regr_r2(level, year)) AS r2
FROM ({_YEARLY_LOG_MEANS})
GROUP BY {SERIES_KEY}
HAVING count(*) >= 5
"""

CHANGE_POINTS = f"""
WITH levels AS ({_YEARLY_LOG_MEANS}),
sides AS (
    SELECT {SERIES_KEY}, split.year AS split_year, l.year, l.level, l.year >= split.year AS is_later,
           l.level - avg(l.level) OVER (PARTITION BY {SERIES_KEY}, split.year, l.year >= split.year) AS residual
    FROM levels split JOIN levels l USING ({SERIES_KEY})
),
fits AS (
    SELECT {SERIES_KEY}, split_year, count(*)::INTEGER AS years, round(var_pop(level), 9) AS flat,
           round(var_pop(level) - regr_slope(level, year) ** 2 * var_pop(year), 9) AS line,
           round(avg(residual ** 2), 9) AS stairs, round(var_pop(level - residual), 9) AS explained,
           avg(level) FILTER (is_later) - avg(level) FILTER (NOT is_later) AS step
    FROM sides GROUP BY ALL
    HAVING count(*) >= 10 AND count(*) FILTER (is_later) BETWEEN 2 AND count(*) - 2
),
judged AS (
    SELECT *, [years * ln(flat + 1e-9) + ln(years), years * ln(line + 1e-9) + 2 * ln(years),
               years * ln(stairs + 1e-9) + 4 * ln(years)] AS criteria
    FROM fits QUALIFY row_number() OVER (PARTITION BY {SERIES_KEY} ORDER BY explained DESC, split_year) = 1
)
SELECT {SERIES_KEY}, years, ['stable', 'trend', 'step'][list_position(criteria, list_min(criteria))] AS verdict,
       if(verdict = 'step', split_year, NULL) AS shift_year, if(verdict = 'step', exp(step), NULL) AS ratio,
       sqrt(abs(line)) AS trend_rmse, sqrt(stairs) AS step_rmse
FROM judged
"""

SEASONAL_KENDALL_TRENDS = f"""
WITH levels AS (
    SELECT {SERIES_KEY}, year(date) AS year, month(date) AS month, round(median(value), 9) AS level
    FROM ({SERIES_OBSERVATIONS}) GROUP BY ALL
)
SELECT {SERIES_KEY}, count(*) AS pairs, sum(sign(later.level - earlier.level))::BIGINT AS s, s / pairs AS tau,
       median((later.level - earlier.level) / (later.year - earlier.year)) AS sen_slope
FROM levels earlier JOIN levels later USING ({SERIES_KEY}, month)
WHERE later.year > earlier.year
GROUP BY {SERIES_KEY}
HAVING count(*) >= 10
"""


def build_two_predictor_fit_query(input_query: str, group_key: str) -> str:
    """Build a query that fits ``y = b0 + b1 * x1 + b2 * x2`` per group by first regressing ``x1`` out of ``x2``."""
    return f"""
    SELECT {group_key}, regr_slope(y, x2 - overlap * x1) AS b2, regr_slope(y, x1) - b2 * min(overlap) AS b1,
           avg(y) - b1 * avg(x1) - b2 * avg(x2) AS b0, count(*) AS fitted_cases
    FROM (SELECT *, coalesce(nullif(regr_slope(x2, x1) OVER (PARTITION BY {group_key}), 'NaN'), 0) AS overlap FROM ({input_query}))
    GROUP BY {group_key}
    """


_HARMONIC_FIT_INPUT = f"""
SELECT *, ln(average) AS y, cos(2 * pi() * month / 12) AS x1, sin(2 * pi() * month / 12) AS x2 FROM ({_MONTH_AVERAGES})
"""

FILLED_CLIMATOLOGY = f"""
SELECT {SERIES_KEY}, month, average AS observed,
       exp(b0 + b1 * cos(2 * pi() * month / 12) + b2 * sin(2 * pi() * month / 12)) AS fitted,
       coalesce(observed, fitted) AS filled
FROM (
    SELECT *, unnest(range(1, 13))::INTEGER AS month
    FROM ({build_two_predictor_fit_query(_HARMONIC_FIT_INPUT, SERIES_KEY)}) WHERE fitted_cases >= 6
)
LEFT JOIN ({_MONTH_AVERAGES}) USING ({SERIES_KEY}, month)
"""

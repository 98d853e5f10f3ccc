"""DuckDB SQL for the results of :mod:`rillgauge.plans.outliers`."""

from rillgauge.plans.inputs_sql import (
    FINITE_OBSERVATIONS,
    LIMITS,
    OBSERVATIONS,
    POSITIVE_OBSERVATIONS,
    TRIMMED_OBSERVATIONS_QUERY,
    TRIMMED_POSITIVE_OBSERVATIONS,
    build_boxplot_query,
    build_monthly_statistics_query,
)

TRIMMED_OBSERVATIONS = TRIMMED_OBSERVATIONS_QUERY
TRIMMED_MONTHLY = build_monthly_statistics_query(TRIMMED_POSITIVE_OBSERVATIONS)


def build_central_moments_query(source_query: str, group_key: str) -> str:
    """Build a query for the count ``n``, central moments ``m2`` to ``m4`` and relative range of ``value`` per group."""
    return f"""
    SELECT {group_key}, count(*) AS n, avg(d ** 2) AS m2, avg(d ** 3) AS m3, avg(d ** 4) AS m4,
           coalesce((max(value) - min(value)) / nullif(max(abs(value)), 0), 0) AS spread
    FROM (SELECT *, value - favg(value) OVER (PARTITION BY {group_key}) AS d FROM ({source_query}) WHERE value IS NOT NULL)
    GROUP BY {group_key}
    """


def build_skewness_query(source_query: str, tolerance: float) -> str:
    """Build a query for the bias-adjusted ``skew`` of ``value`` per parameter."""
    return f"""
    SELECT param_code, CASE WHEN n < 3 THEN NULL WHEN spread <= {tolerance} THEN 0
                            ELSE sqrt(n * (n - 1)) / (n - 2) * m3 / m2 ** 1.5 END AS skew
    FROM ({build_central_moments_query(source_query, "param_code")})
    """


OBSERVATIONS_WITH_SKEW = f"SELECT * FROM ({OBSERVATIONS}) LEFT JOIN ({build_skewness_query(FINITE_OBSERVATIONS, 0)}) USING (param_code)"

UPPER_QUANTILES = f"""
SELECT param_code, count(*) AS n, quantile_cont(value, 0.99) AS p99, max(value) AS max_value
FROM ({FINITE_OBSERVATIONS}) GROUP BY param_code
"""

CLIPPED_LIMITS = f"""
WITH RECURSIVE passes(param_code, n, rounds, remaining) AS (
    SELECT param_code, count(*), 0, list(value) FROM ({POSITIVE_OBSERVATIONS}) GROUP BY param_code
    UNION ALL
    SELECT param_code, n, rounds + 1, list(value) FILTER (inside)
    FROM (
        SELECT *, abs(ln(value) - avg(ln(value)) OVER code) <= 3 * stddev_pop(ln(value)) OVER code + 1e-9 AS inside
        FROM (SELECT param_code, n, rounds, unnest(remaining) AS value FROM passes)
        WINDOW code AS (PARTITION BY param_code)
    )
    GROUP BY param_code, n, rounds
    HAVING NOT bool_and(inside)
)
SELECT param_code, n, len(remaining) AS kept, rounds,
       list_min(remaining) AS lower_limit, list_max(remaining) AS upper_limit
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY param_code)
"""

BOXPLOTS_BY_ORIGIN = build_boxplot_query(
    f"SELECT 'raw' AS stage, * FROM ({FINITE_OBSERVATIONS}) UNION ALL SELECT 'trimmed', * FROM ({TRIMMED_OBSERVATIONS_QUERY}) WHERE isfinite(value)",
    "stage, param_code, origin",
    below="round(value, 9) < round(low, 9)",
    above="round(value, 9) > round(high, 9)",
)

BOXPLOT_OUTLIERS = f"""
WITH fences AS (
    SELECT param_code, origin, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           round(q1 - 1.5 * (q3 - q1), 9) AS low, round(q3 + 1.5 * (q3 - q1), 9) AS high
    FROM ({FINITE_OBSERVATIONS}) GROUP BY param_code, origin
)
SELECT param_code, origin, station_id, date, value,
       if(round(value, 9) < low, 'low', 'high') AS side, if(side = 'low', low, high) AS fence
FROM ({FINITE_OBSERVATIONS}) JOIN fences USING (param_code, origin)
WHERE round(value, 9) NOT BETWEEN low AND high
"""

ORIGIN_DISTANCES = f"""
WITH v AS (SELECT param_code, origin, round(value, 9) AS value FROM ({FINITE_OBSERVATIONS})),
samples AS (SELECT param_code, origin, count(*) AS n, median(value) AS median FROM v GROUP BY ALL),
pairs AS (
    SELECT a.param_code, a.origin AS origin_a, b.origin AS origin_b, a.n AS n_a, b.n AS n_b,
           a.median AS median_a, b.median AS median_b
    FROM samples a JOIN samples b ON a.param_code = b.param_code AND a.origin < b.origin
),
steps AS (
    SELECT pairs.*, value, count(*) FILTER (origin = origin_a) AS a, count(*) FILTER (origin = origin_b) AS b
    FROM pairs JOIN v USING (param_code) GROUP BY ALL
),
gaps AS (
    SELECT * EXCLUDE (value, a, b), abs(sum(a) OVER up_to / n_a - sum(b) OVER up_to / n_b) AS gap
    FROM steps WINDOW up_to AS (PARTITION BY param_code, origin_a, origin_b ORDER BY value)
)
SELECT * EXCLUDE (gap), max(gap) AS distance FROM gaps GROUP BY ALL
"""

TRIM_AND_GATE_COUNTS = f"""
WITH trimming AS (
    SELECT param_code, count(*) AS n_values, upper_limit, count(*) FILTER (value > upper_limit) AS trimmed
    FROM ({POSITIVE_OBSERVATIONS}) LEFT JOIN ({LIMITS}) USING (param_code)
    GROUP BY param_code, upper_limit
)
SELECT t.*, count(month) AS monthly_groups, count(*) FILTER (round(cv, 9) < 0.5) AS stable_groups,
       count(DISTINCT station_id) FILTER (round(cv, 9) < 0.5) AS stations
FROM trimming t LEFT JOIN ({TRIMMED_MONTHLY}) USING (param_code)
GROUP BY ALL
"""

GATE_SENSITIVITY = f"""
SELECT param_code, max_cv, count(*) FILTER (round(cv, 9) < max_cv) AS stable_groups,
       coalesce(sum(count) FILTER (round(cv, 9) < max_cv), 0)::BIGINT AS observations,
       count(DISTINCT station_id) FILTER (round(cv, 9) < max_cv) AS stations, stable_groups / count(*) AS share
FROM (SELECT *, unnest([0.1, 0.25, 0.5, 0.75, 1]::DOUBLE[]) AS max_cv FROM ({TRIMMED_MONTHLY}))
GROUP BY param_code, max_cv
"""

# Interpolate manually, because a limit between two equal values must be exactly that value.
_PERCENTILE_LIMITS = f"""
SELECT param_code, sorted[floor(place)::BIGINT + 1] AS below,
       below + (sorted[ceil(place)::BIGINT + 1] - below) * (place - floor(place)) AS upper_limit
FROM (
    SELECT param_code, list_sort(list(value)) AS sorted, 0.99::DOUBLE * (count(*) - 1) AS place
    FROM ({POSITIVE_OBSERVATIONS}) GROUP BY param_code
)
"""

PERCENTILE_TRIMMED_MONTHLY = build_monthly_statistics_query(
    f"FROM ({POSITIVE_OBSERVATIONS}) JOIN ({_PERCENTILE_LIMITS}) USING (param_code) WHERE value <= upper_limit",
    extra="max(upper_limit) AS upper_limit",
)

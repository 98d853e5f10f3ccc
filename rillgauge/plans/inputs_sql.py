"""DuckDB SQL for input queries and expressions shared across jobs."""

MONTHLY_KEY = "lat, lon, station_id, param_code, param_desc, unit, origin, month"
SERIES_KEY = "origin, station_id, param_code"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def nan_to_null(expr: str) -> str:
    """Build an expression that replaces NaN with null.

    Compares as a string because DuckDB may evaluate isnan() from Parquet statistics, which exclude NaN.
    """
    return f"if({expr}::VARCHAR LIKE '%nan', NULL, {expr})"


OBSERVATIONS = f"""
SELECT {nan_to_null("lat")} AS lat, {nan_to_null("lon")} AS lon, date, station_id, param_code, param_desc,
       {nan_to_null("value")} AS value, coalesce(unit, '') AS unit, origin
FROM river_observations
"""

LIMITS = f"""
SELECT param_code, {nan_to_null("upper_limit")} AS upper_limit
FROM trim_limits
QUALIFY line_no = max(line_no) OVER (PARTITION BY param_code)
"""

TRIMMED_OBSERVATIONS_QUERY = f"""
SELECT o.* FROM ({OBSERVATIONS}) o LEFT JOIN ({LIMITS}) USING (param_code)
WHERE param_code IS NOT NULL AND (value > upper_limit) IS NOT TRUE
"""

FINITE_OBSERVATIONS = (
    f"SELECT * FROM ({OBSERVATIONS}) WHERE param_code IS NOT NULL AND isfinite(value)"
)
POSITIVE_OBSERVATIONS = f"SELECT * FROM ({FINITE_OBSERVATIONS}) WHERE value > 0"
SERIES_OBSERVATIONS = f"SELECT * FROM ({POSITIVE_OBSERVATIONS}) WHERE station_id IS NOT NULL AND date IS NOT NULL"
TRIMMED_POSITIVE_OBSERVATIONS = (
    f"SELECT * FROM ({TRIMMED_OBSERVATIONS_QUERY}) WHERE isfinite(value) AND value > 0"
)
TRIMMED_SERIES_OBSERVATIONS = f"SELECT * FROM ({TRIMMED_POSITIVE_OBSERVATIONS}) WHERE station_id IS NOT NULL AND date IS NOT NULL"


def parse_iso_date(expr: str) -> str:
    """Build an expression that parses a strict year-month-day string as a date, or null if invalid."""
    return f"""
    CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND {expr} NOT LIKE '0000%'
         THEN try_cast({expr} AS DATE) END
    """


def parse_lenient_date(expr: str) -> str:
    """Build an expression that parses the first three dash-separated numbers as a date, or null if invalid."""
    year, month, day = (
        f"try_cast(split_part({expr}, '-', {index}) AS INTEGER)" for index in (1, 2, 3)
    )
    return f"""
    CASE WHEN regexp_matches({expr}, '^ *[0-9]+ *- *[0-9]+ *- *[0-9]+ *(-|$)') AND {year} BETWEEN 1 AND 9999
         THEN try_cast(printf('%04d-%d-%d', {year}, {month}, {day}) AS DATE) END
    """


def build_monthly_statistics_query(observations_query: str, extra: str = "") -> str:
    """Build a query for the count, mean, standard deviation and coefficient of variation per ``MONTHLY_KEY``.

    ``extra`` holds additional aggregate expressions to append to the select list.
    """
    return f"""
    SELECT {MONTHLY_KEY}, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std,
           stddev_samp(value) / avg(value) AS cv, {extra}
    FROM (SELECT *, month(date)::INTEGER AS month FROM ({observations_query}))
    WHERE NOT isnan(lat) AND NOT isnan(lon) AND COLUMNS(['station_id', 'param_code', 'param_desc', 'month']) IS NOT NULL
    GROUP BY {MONTHLY_KEY}
    """


def build_boxplot_query(
    values_query: str, group_key: str, below: str, above: str
) -> str:
    """Build a query for the quartiles, whiskers and outlier count of each group.

    ``below`` and ``above`` are SQL predicates that compare ``value`` with the Tukey fences ``low`` and ``high``.
    """
    return f"""
    WITH v AS ({values_query}),
    boxes AS (
        SELECT {group_key}, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
               quantile_cont(value, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM v GROUP BY {group_key}
    )
    SELECT {group_key}, n, q1, median, q3,
           least(min(value) FILTER (NOT ({below})), q1) AS whisker_low,
           greatest(max(value) FILTER (NOT ({above})), q3) AS whisker_high,
           count(*) FILTER (({below}) OR ({above})) AS outliers
    FROM v JOIN boxes USING ({group_key})
    GROUP BY {group_key}, n, q1, median, q3
    """

"""DuckDB SQL equivalents of the plans in :mod:`rillgauge.plans.transforms`."""

from rillgauge.plans.inputs_sql import (
    TRIMMED_POSITIVE_OBSERVATIONS,
    TRIMMED_SERIES_OBSERVATIONS,
    build_boxplot_query,
)
from rillgauge.plans.outliers_sql import (
    TRIMMED_MONTHLY,
    build_central_moments_query,
    build_skewness_query,
)


def _build_power_transform_expr(log_value: str, exponent: str) -> str:
    """Build the Box-Cox expression, using a Taylor series near zero because DuckDB has no expm1."""
    t = f"({exponent} * {log_value})"
    taylor_series = f"{log_value} * (1 + {t} / 2 * (1 + {t} / 3 * (1 + {t} / 4 * (1 + {t} / 5 * (1 + {t} / 6)))))"
    return f"if(abs({t}) < 0.005, {taylor_series}, (exp({t}) - 1) / {exponent})"


def _build_exponent_search_query(values_query: str, tolerance: float) -> str:
    """Build a coarse-to-fine grid search for each non-constant parameter's ``exponent``, using all of its values."""
    grid_ctes = ", ".join(f"""
        grid_{level + 1} AS (
            SELECT param_code, arg_min(step, (variance, abs(step))) AS best, min(variance) AS variance
            FROM (
                SELECT param_code, step, var_pop(least({_build_power_transform_expr("z", "(step / 10000)")}, 1e100)) AS variance
                FROM (SELECT param_code, best + {stride} * unnest(range(-10, 11)) AS step FROM grid_{level})
                JOIN centred USING (param_code)
                WHERE abs(step) <= 100000
                GROUP BY param_code, step
            )
            GROUP BY param_code
        )
        """ for level, stride in enumerate((10000, 1000, 100, 10, 1)))
    return f"""
    WITH centred AS MATERIALIZED (
        SELECT param_code, value, ln(value) - avg(ln(value)) OVER (PARTITION BY param_code) AS z FROM ({values_query})
    ),
    grid_0 AS (
        SELECT param_code, 0 AS best FROM centred
        GROUP BY param_code HAVING max(value) - min(value) > {tolerance} * max(value)
    ),
    {grid_ctes}
    SELECT param_code, best / 10000 AS exponent, variance FROM grid_5
    """


def build_normalised_query(monthly_query: str) -> str:
    """Build a query that selects the stable monthly rows and adds their Box-Cox transform and skewness."""
    return f"""
    WITH stable AS MATERIALIZED (FROM ({monthly_query}) WHERE round(cv, 9) < 0.5),
    transformed AS MATERIALIZED (
        SELECT stable.*, {_build_power_transform_expr("ln(mean)", "exponent")} AS pt_value, exponent
        FROM stable
        LEFT JOIN ({_build_exponent_search_query("SELECT param_code, mean AS value FROM stable", 1e-12)}) USING (param_code)
    )
    SELECT t.* EXCLUDE (pt_value, exponent), plain.skew, pt_value, exponent AS "lambda", powered.skew AS pt_skew
    FROM transformed t
    LEFT JOIN ({build_skewness_query("SELECT param_code, mean AS value FROM transformed", 1e-12)}) plain USING (param_code)
    LEFT JOIN ({build_skewness_query("SELECT param_code, pt_value AS value FROM transformed", 1e-12)}) powered USING (param_code)
    """


NORMALISED_MONTHLY = build_normalised_query(TRIMMED_MONTHLY)

_TRANSFORMED_VALUES = f"""
SELECT param_code, origin, pt_value AS value FROM ({NORMALISED_MONTHLY}) WHERE pt_value IS NOT NULL
"""

BOXCOX_FITS = f"""
SELECT param_code, n, exponent AS "lambda", -log_sum - n / 2 * ln(variance) AS log_likelihood,
       abs(exponent) = 10 AS at_bound
FROM (SELECT param_code, count(*) AS n, sum(ln(value)) AS log_sum FROM ({TRIMMED_POSITIVE_OBSERVATIONS}) GROUP BY param_code)
LEFT JOIN ({_build_exponent_search_query(TRIMMED_POSITIVE_OBSERVATIONS, 0)}) USING (param_code)
"""

STANDARDISED_LATER_OBSERVATIONS = f"""
WITH transformed AS (
    SELECT origin, station_id, param_code, date, value, exponent AS "lambda",
           {_build_power_transform_expr("ln(value)", "exponent")} AS pt_value
    FROM ({TRIMMED_SERIES_OBSERVATIONS})
    LEFT JOIN ({_build_exponent_search_query(f"FROM ({TRIMMED_SERIES_OBSERVATIONS}) WHERE year(date) < 2015", 0)}) USING (param_code)
),
scale AS (
    SELECT param_code, avg(pt_value) AS centre, stddev_samp(pt_value) AS spread
    FROM transformed WHERE year(date) < 2015 GROUP BY param_code
)
SELECT t.*, (pt_value - centre) / nullif(spread, 0) AS z
FROM transformed t LEFT JOIN scale USING (param_code)
WHERE year(date) >= 2015
"""

TRANSFORMED_BOXPLOTS = build_boxplot_query(
    _TRANSFORMED_VALUES,
    "param_code, origin",
    below="value < low - 1e-12 * abs(low)",
    above="value > high + 1e-12 * abs(high)",
)

TRANSFORMED_HISTOGRAM = f"""
WITH v AS MATERIALIZED ({_TRANSFORMED_VALUES}),
grids AS (
    SELECT param_code, min(value) AS low, max(value) AS high,
           2 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) / cbrt(count(*)) AS width,
           CASE WHEN high = low THEN 1 WHEN width = 0 THEN least(floor(sqrt(count(*))), 50)
                ELSE least(ceil(round((high - low) / width, 9)), 50) END::INTEGER AS bins
    FROM v GROUP BY param_code
),
edges AS (
    SELECT param_code, bin, bins, low + (bin - 1) * ((high - low) / bins) AS bin_low,
           low + bin * ((high - low) / bins) AS bin_high
    FROM (SELECT *, unnest(range(1, bins + 1))::INTEGER AS bin FROM grids)
)
SELECT param_code, bin, bin_low, bin_high,
       count(*) FILTER (value >= bin_low AND (value < bin_high OR bin = bins)) AS n_values
FROM edges JOIN v USING (param_code)
GROUP BY param_code, bin, bin_low, bin_high
"""

PARAMETER_CAPTIONS = f"""
SELECT param_code, min(n.unit) AS unit,
       if(param_code = 'pH', param_code, param_code || ' (' || min(n.unit) || ')') AS label,
       count(*) AS stable_groups, count(DISTINCT station_id) AS stations, min("lambda") AS "lambda",
       round_even(min(pt_skew) * 100, 0) / 100 + 0.0 AS rounded_skew
FROM ({NORMALISED_MONTHLY}) n
GROUP BY param_code
"""

_CANDIDATE_TRANSFORMS = f"""
SELECT param_code, unnest(['none', 'sqrt', 'log', 'boxcox']) AS transform,
       unnest([mean, sqrt(mean), ln(mean), pt_value]) AS value
FROM ({NORMALISED_MONTHLY})
WHERE "lambda" IS NOT NULL
"""

TRANSFORM_COMPARISON = f"""
SELECT param_code, transform, n, m3 / nullif(m2, 0) ** 1.5 AS skewness, m4 / nullif(m2, 0) ** 2 - 3 AS excess_kurtosis,
       n / 6 * (skewness ** 2 + excess_kurtosis ** 2 / 4) AS jarque_bera
FROM ({build_central_moments_query(_CANDIDATE_TRANSFORMS, "param_code, transform")})
WHERE n >= 3
"""

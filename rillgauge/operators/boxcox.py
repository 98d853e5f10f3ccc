"""Maximum-likelihood Box-Cox transforms (Box and Cox, 1964) for groups of any size.

With ``z = ln(x) - mean(ln(x))``, the likelihood is maximised by the exponent that minimises the variance of
``expm1(exponent * z) / exponent``. Evaluating that directly would take one pass over the data per exponent. Instead,
the logarithms are grouped into narrow bins, and each bin stores the low-order power sums of its values' offsets from
the bin centre. Within a bin the transform is a power series that reaches machine precision in those few terms, so
the bins give the variance for any exponent. The fit therefore takes two aggregations at any search resolution.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    least,
    lit,
    ln,
    rint,
    sqrt,
    try_divide,
    when,
)

from rillgauge.functions.statistics import boxcox, is_constant
from rillgauge.operators.cleaning import drop_null_rows
from rillgauge.operators.lookup import LookupTable

MAX_EXPONENT = 10
STEPS_PER_UNIT = 10_000
"""Candidate exponents are the multiples of ``1 / STEPS_PER_UNIT`` from ``-MAX_EXPONENT`` to ``MAX_EXPONENT``."""

# At this width the series' 14th term is below 1e-16 of the sum, and all positive doubles fit in 47,000 bins.
_MAX_BIN_WIDTH = 1 / 32
_NUM_POWER_SUMS = 13


def fit_boxcox(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str | None = None,
    tolerance: float = 0.0,
) -> DataFrame:
    """Fit a Box-Cox transform per group, returning ``n``, the exponent ``lambda``, ``log_likelihood`` and ``at_bound``.

    ``at_bound`` is true if the exponent is at the edge of the search range. The last three columns are null for
    groups that contain a non-positive value or are constant within the relative ``tolerance``. ``weight_col`` names
    a column of row counts. ``df`` is scanned twice.
    """
    values_df = drop_null_rows(df, *group_cols, value_col).select(
        *group_cols,
        col(value_col).alias("x"),
        (col(weight_col) if weight_col else lit(1)).alias("weight"),
    )
    log_range = ln(F.max("x")) - ln(F.min("x"))
    is_fittable = (F.min("x") > 0) & ~is_constant("x", tolerance) & (log_range > 0)
    group_stats = LookupTable(
        values_df.groupBy(*group_cols).agg(
            F.sum("weight").alias("n"),
            (F.sum(col("weight") * ln("x")) / F.sum("weight")).alias("mean_log"),
            when(is_fittable, least(log_range, lit(1.0)) * _MAX_BIN_WIDTH).alias(
                "width"
            ),
        ),
        group_cols,
    )

    def fit_group(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values("centre")
        step, variance = _grid_search_exponent(
            bins["centre"].to_numpy(), np.stack(bins["power_sums"].to_numpy())
        )
        n = int(bins["n"].iloc[0])
        mean_log = bins["mean_log"].iloc[0]
        at_bound = abs(step) == MAX_EXPONENT * STEPS_PER_UNIT
        return pd.DataFrame(
            [
                (
                    *key,
                    n,
                    step / STEPS_PER_UNIT,
                    -n * (mean_log + np.log(variance) / 2),
                    at_bound,
                )
            ]
        )

    schema = f"{values_df.select(*group_cols).schema.toDDL()}, n bigint, lambda double, log_likelihood double, at_bound boolean"
    fitted_df = (
        _compute_binned_power_sums(
            drop_null_rows(group_stats.attach(values_df), "width"), group_cols
        )
        .groupBy(*group_cols)
        .applyInPandas(fit_group, schema)
    )
    unfittable_df = group_stats.table.where(isnull("width")).select(*group_cols, "n")
    return fitted_df.unionByName(unfittable_df, allowMissingColumns=True)


def apply_boxcox(
    df: DataFrame, fits: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the columns of ``fits``, including ``lambda``, and the transformed ``pt_value``; null for unfitted groups."""
    return (
        LookupTable(fits, group_cols)
        .attach(df, "left")
        .withColumn("pt_value", boxcox(value_col, col("lambda")))
    )


def fit_standard_scale(value_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit ``lambda`` per group of value counts, with the ``pt_mean`` and sample ``pt_std`` of the transformed values."""
    fits = fit_boxcox(value_counts, group_cols, "value", "weight").select(
        *group_cols, "lambda"
    )
    transformed_df = apply_boxcox(value_counts, fits, group_cols, "value")
    weight = col("weight")
    deviation = col("pt_value") - col("pt_mean")
    means = transformed_df.groupBy(*group_cols).agg(
        (F.sum(weight * col("pt_value")) / F.sum(weight)).alias("pt_mean")
    )
    variance = try_divide(F.sum(weight * deviation * deviation), F.sum(weight) - 1)
    return (
        LookupTable(means, group_cols)
        .attach(transformed_df)
        .groupBy(*group_cols, "lambda", "pt_mean")
        .agg(sqrt(variance).alias("pt_std"))
    )


def apply_standard_scale(
    df: DataFrame, scale_params: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``lambda``, ``pt_value`` and the z-score ``z``, using the output of :func:`fit_standard_scale`."""
    z_score = try_divide(col("pt_value") - col("pt_mean"), "pt_std")
    return (
        apply_boxcox(df, scale_params, group_cols, value_col)
        .withColumn("z", z_score)
        .drop("pt_mean", "pt_std")
    )


def _compute_binned_power_sums(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    z = ln("x") - col("mean_log")
    binned_df = df.withColumn(
        "centre", rint(z / col("width")) * col("width")
    ).withColumn("d", z - col("centre"))
    sums_sql = ", ".join(
        f"sum(double(weight){' * d' * power})" for power in range(_NUM_POWER_SUMS + 1)
    )
    return binned_df.groupBy(*group_cols, "n", "mean_log", "centre").agg(
        expr(f"array({sums_sql})").alias("power_sums")
    )


def _grid_search_exponent(
    centres: np.ndarray, power_sums: np.ndarray
) -> tuple[int, float]:
    """Return the exponent that minimises the variance, in grid steps, along with that variance.

    The likelihood is unimodal, so each finer grid only needs to cover the neighbourhood of the previous optimum.
    """
    max_step = MAX_EXPONENT * STEPS_PER_UNIT
    best_step = 0
    stride = STEPS_PER_UNIT
    while stride:
        steps = np.unique(
            np.clip(best_step + stride * np.arange(-10, 11), -max_step, max_step)
        )
        variances = _compute_transformed_variances(
            steps / STEPS_PER_UNIT, centres, power_sums
        )
        # Break ties within rounding error in favour of the exponent closest to zero.
        tied_indices = np.flatnonzero(variances <= variances.min() * (1 + 1e-15))
        best_index = tied_indices[np.abs(steps[tied_indices]).argmin()]
        best_step = int(steps[best_index])
        stride = stride // 10
    return best_step, float(variances[best_index])


def _compute_transformed_variances(
    exponents: np.ndarray, centres: np.ndarray, power_sums: np.ndarray
) -> np.ndarray:
    """Return the variance of the transformed values for each exponent, or infinity on overflow.

    A value at offset ``d`` from the bin centre ``c`` transforms to ``t(c) + exp(exponent * c) * t(d)``.
    """
    exponent = exponents[:, None]
    powers = np.arange(1, _NUM_POWER_SUMS + 1)
    counts = power_sums[:, 0]
    factorials = np.cumprod(powers.astype(float))
    t_coeffs = exponent ** (powers - 1) / factorials
    t_squared_coeffs = (
        (2.0 ** powers[1:] - 2) * exponent ** (powers[1:] - 2) / factorials[1:]
    )
    with np.errstate(all="ignore"):
        scale = np.exp(exponent * centres)
        t_centres = np.where(
            exponent == 0, centres, np.expm1(exponent * centres) / exponent
        )
        offset_sums = scale * (t_coeffs @ power_sums[:, 1:].T)
        squared_offset_sums = scale**2 * (t_squared_coeffs @ power_sums[:, 2:].T)
        deviations = (
            t_centres
            - (counts * t_centres + offset_sums).sum(axis=1, keepdims=True)
            / counts.sum()
        )
        variances = (
            counts * deviations**2 + 2 * deviations * offset_sums + squared_offset_sums
        ).sum(axis=1) / counts.sum()
    return np.where(np.isfinite(variances), variances, np.inf)

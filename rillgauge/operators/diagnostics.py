"""Distribution diagnostics: box plot statistics, histograms, normal Q-Q plots and Kolmogorov-Smirnov distances."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    cbrt,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from rillgauge.functions.numbers import round_for_comparison, less_when_rounded
from rillgauge.functions.statistics import normal_quantile
from rillgauge.operators.cleaning import drop_null_rows
from rillgauge.operators.lookup import LookupTable
from rillgauge.operators.quantiles import (
    group_quantiles,
    ranked_quantile,
    compute_value_counts,
    quantiles_from_counts,
)
from rillgauge.operators.ranking import with_running_totals
from rillgauge.runtime.scratch import materialise

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
"""Distance from each quartile to its Tukey fence, in interquartile ranges."""
MAX_BINS = 50

LessThanFn = Callable[[Column, Column], Column]
"""Less-than comparator, which determines whether a value at a fence counts as an outlier."""


def compute_boxplot_stats(
    value_counts: DataFrame,
    by: Sequence[str],
    less_than: LessThanFn = less_when_rounded,
) -> DataFrame:
    """Compute ``n``, exact quartiles, whiskers and the outlier count for each group of value counts."""
    return add_whiskers(
        quantiles_from_counts(value_counts, by, QUARTILES), value_counts, by, less_than
    )


def add_whiskers(
    quartiles: DataFrame,
    value_counts: DataFrame,
    by: Sequence[str],
    less_than: LessThanFn = operator.lt,
) -> DataFrame:
    """Add whiskers and outlier counts. A whisker ends at the furthest value within its fence, never inside the box."""
    value, (lower_fence, upper_fence) = col("value"), _tukey_fences()
    flagged_df = (
        LookupTable(quartiles, by)
        .attach(value_counts)
        .withColumns(
            {
                "below": less_than(value, lower_fence),
                "above": less_than(upper_fence, value),
            }
        )
    )
    is_below = col("below")
    is_above = col("above")
    return flagged_df.groupBy(*quartiles.columns).agg(
        least(F.min(when(~is_below, value)), col("q1")).alias("whisker_low"),
        greatest(F.max(when(~is_above, value)), col("q3")).alias("whisker_high"),
        F.sum(when(is_below | is_above, col("weight")).otherwise(0)).alias("outliers"),
    )


def box_outliers(
    df: DataFrame, by: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Return the rows outside their group's Tukey fences, with the ``side`` and the ``fence`` they crossed."""
    lower_fence, upper_fence = _tukey_fences()
    is_below = less_when_rounded(col(value_col), lower_fence)
    is_above = less_when_rounded(upper_fence, col(value_col))
    with_quartiles = LookupTable(
        group_quantiles(df, by, value_col, QUARTILES).select(*by, "q1", "q3"), by
    ).attach(df)
    return with_quartiles.filter(is_below | is_above).select(
        *df.columns,
        when(is_below, "low").otherwise("high").alias("side"),
        round_for_comparison(when(is_below, lower_fence).otherwise(upper_fence)).alias(
            "fence"
        ),
    )


def histogram(
    value_counts: DataFrame,
    by: Sequence[str],
    bins: int | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Compute an equal-width histogram from minimum to maximum for each group of value counts.

    Empty bins are included and the last bin is closed on the right. ``bins`` defaults to the Freedman-Diaconis
    rule, capped at ``MAX_BINS``. Passing a known row count as ``rows`` saves a pass.
    """
    low = col("low")
    high = col("high")
    num_bins = col("bins")
    quantiles = quantiles_from_counts(
        value_counts, by, {"low": 0.0, "q1": 0.25, "q3": 0.75, "high": 1.0}, rows
    )
    num_bins_expr = when(high == low, 1).otherwise(
        lit(bins) if bins else _freedman_diaconis_bins()
    )
    bin_specs = LookupTable(
        quantiles.select(*by, low, high, num_bins_expr.cast("int").alias("bins")), by
    )

    def bin_edge(index: Column) -> Column:
        return when(index == num_bins, high).otherwise(
            low + index * ((high - low) / num_bins)
        )

    # Floating-point division can put a value on an edge in the wrong bin, so check the estimate against the edges.
    value = col("value")
    estimate = col("estimate")
    bin_index = (
        estimate
        - (value < bin_edge(estimate)).cast("int")
        + (value >= bin_edge(estimate + 1)).cast("int")
    )
    binned_df = (
        bin_specs.attach(value_counts)
        .withColumn(
            "estimate",
            zeroifnull(floor(try_divide(value - low, high - low) * num_bins)),
        )
        .select(
            *bin_specs.table.columns,
            least(bin_index + 1, num_bins).cast("int").alias("bin"),
            "weight",
        )
    )
    empty_bins = bin_specs.table.select(
        "*", explode(sequence(lit(1), num_bins)).alias("bin"), lit(0).alias("weight")
    )
    totals = (
        binned_df.union(empty_bins)
        .groupBy(*bin_specs.table.columns, "bin")
        .agg(F.sum("weight").alias("n_values"))
    )
    bin_number = col("bin")
    return totals.select(
        *by,
        bin_number,
        bin_edge(bin_number - 1).alias("bin_low"),
        bin_edge(bin_number).alias("bin_high"),
        "n_values",
    )


def qq_points(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    tie_breakers: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Compute the points and reference line of a normal Q-Q plot for each group.

    ``tie_breakers`` do not change the result; they let a heavily repeated value be split across several tasks.
    Passing a known row count as ``rows`` saves a pass.
    """
    values = drop_null_rows(df, *by, value_col).select(
        *by, value_col, *tie_breakers, lit(1).alias("rows")
    )
    reference_lines = LookupTable(
        values.groupBy(*by).agg(
            avg(value_col).alias("intercept"), stddev_pop(value_col).alias("slope")
        ),
        by,
    )
    ranked_df = reference_lines.attach(
        with_running_totals(values, by, [value_col, *tie_breakers], ["rows"], rows)
    )
    return (
        ranked_df.withColumn(
            "probability", col("rows_through") / (col("rows_total") + 1)
        )
        .withColumn("normal_quantile", normal_quantile(col("probability")))
        .select(
            *by,
            col("rows_through").alias("position"),
            value_col,
            "normal_quantile",
            (col("intercept") + col("slope") * col("normal_quantile")).alias(
                "line_value"
            ),
        )
    )


def compute_origin_ks_distances(readings: DataFrame) -> DataFrame:
    """Compute the medians and the Kolmogorov-Smirnov ``distance`` for each parameter and pair of origins."""
    sample_keys = ["param_code", "origin"]
    value_counts = compute_value_counts(
        readings, sample_keys, round_for_comparison(col("value"))
    )
    origins = value_counts.select(*sample_keys).distinct()
    origin_pairs = origins.join(
        origins.withColumnRenamed("origin", "partner"), "param_code"
    ).filter("origin != partner")

    pair_keys = ["param_code", "origin_a", "origin_b"]
    is_origin_a = col("origin") < col("partner")
    weight = col("weight")
    pair_counts = materialise(
        LookupTable(origin_pairs, sample_keys)
        .attach(value_counts)
        .withColumns(
            {
                "origin_a": least("origin", "partner"),
                "origin_b": greatest("origin", "partner"),
            }
        )
        .groupBy(*pair_keys, "value")
        .agg(
            F.sum(when(is_origin_a, weight).otherwise(0)).alias("a"),
            F.sum(when(is_origin_a, 0).otherwise(weight)).alias("b"),
        )
    )
    ecdf_diff = F.abs(
        col("a_through") / col("a_total") - col("b_through") / col("b_total")
    )
    return (
        with_running_totals(pair_counts, pair_keys, ["value"], ["a", "b"])
        .groupBy(*pair_keys)
        .agg(
            F.sum("a").alias("n_a"),
            F.sum("b").alias("n_b"),
            ranked_quantile(0.5, "a").alias("median_a"),
            ranked_quantile(0.5, "b").alias("median_b"),
            F.max(ecdf_diff).alias("distance"),
        )
    )


def _tukey_fences() -> tuple[Column, Column]:
    margin = (col("q3") - col("q1")) * WHISKER_IQR_MULTIPLIER
    return col("q1") - margin, col("q3") + margin


def _freedman_diaconis_bins() -> Column:
    bin_width = (col("q3") - col("q1")) * 2 / cbrt("n")
    uncapped_bins = coalesce(
        round_for_comparison(try_divide(col("high") - col("low"), bin_width)),
        floor(sqrt("n")),
    )
    return ceil(least(uncapped_bins, lit(MAX_BINS)))

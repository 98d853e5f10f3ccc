"""Exact quantiles that never hold or sort a large group in one task.

Spark's ``percentile`` keeps all of a group's values in the memory of one task, and a parameter can have
billions. Here large groups are first reduced to *value counts* (each distinct value with its count), which
are very compact for measurements with few significant digits. If too many distinct values remain,
histograms locate the bin that contains each quantile, and only the values in those bins are sorted.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    lit,
    log2,
    median,
    signum,
    when,
)

from rillgauge.operators.cleaning import drop_null_rows
from rillgauge.operators.lookup import LookupTable
from rillgauge.operators.ranking import get_group_size_stats, with_window_totals
from rillgauge.operators.sizing import SizedGroups, repartition_by_group
from rillgauge.runtime.scratch import materialise, release
from rillgauge.runtime.settings import max_group_rows

_MEDIAN = {"median": 0.5}

# The first histogram has bins about 1% wide; each refinement splits a bin into _PARTS_PER_BIN sub-bins.
_BINS_PER_DOUBLING = 64
_PARTS_PER_BIN = 4096


def compute_value_counts(
    df: DataFrame, by: Sequence[str], value: Column | str = "value"
) -> DataFrame:
    """Materialise ``by``, ``value`` and ``weight``, the number of rows with that value. Nulls are dropped."""
    return materialise(
        to_unit_weight_counts(df, by, value)
        .groupBy(*by, "value")
        .agg(count("*").alias("weight"))
    )


def to_unit_weight_counts(
    df: DataFrame, by: Sequence[str], value: Column | str = "value"
) -> DataFrame:
    """Convert to the schema of :func:`compute_value_counts` without aggregating, for high-cardinality values."""
    weighted = df.select(*by, value, lit(1).cast("bigint")).toDF(*by, "value", "weight")
    return drop_null_rows(weighted, *by, "value")


def ranked_quantile(probability: float, weight: str = "weight") -> Column:
    """Aggregate value counts with running totals to the interpolated value at position ``probability * (n - 1)``."""
    position = (col(f"{weight}_total") - 1) * probability
    cumulative_weight = col(f"{weight}_through")
    lower = F.min(when(cumulative_weight > floor(position), col("value")))
    upper = F.min(when(cumulative_weight > ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))


def quantiles_from_counts(
    value_counts: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    max_rows: int | None = None,
) -> DataFrame:
    """Compute ``n`` and one named column per probability for each group. 0 and 1 give the minimum and maximum.

    Values must be finite. Pass ``max_rows``, an upper bound on a group's rows in ``value_counts``, to skip the count.
    """
    if (
        get_group_size_stats(value_counts, by).largest if max_rows is None else max_rows
    ) > max_group_rows(value_counts.sparkSession):
        value_counts = _compress_value_counts(value_counts, by, probabilities.values())
    return _quantiles_of_small_groups(value_counts, by, probabilities)


def group_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute ``n`` and the named, linearly interpolated quantiles per group. Best for a few large groups."""
    return quantiles_from_counts(compute_value_counts(df, by, value), by, probabilities)


def group_medians(
    df: DataFrame, by: Sequence[str], value: str, sized_by: Sequence[str] | None = None
) -> DataFrame:
    """Compute the exact ``median`` per group. Best for skewed data with many small groups and a few very large ones.

    ``sized_by`` may name a subset of ``by`` with far fewer groups, which makes the size check cheaper.
    """
    groups = SizedGroups(to_unit_weight_counts(df, by, value), sized_by or by)
    bounded_counts = groups.apply(
        ordinary=lambda rows: rows,
        crowded=lambda rows: _compress_value_counts(
            compute_value_counts(rows, by), by, _MEDIAN.values()
        ),
    )
    return _quantiles_of_small_groups(
        repartition_by_group(bounded_counts, by, groups.rows), by, _MEDIAN
    ).drop("n")


def with_median_and_mad(
    df: DataFrame, by: Sequence[str], value: str, sized_by: Sequence[str] | None = None
) -> DataFrame:
    """Add the group's ``count``, ``median`` and median absolute deviation ``mad`` to each row."""

    def add_stats_from_window(rows: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*by)
        with_median = rows.withColumns(
            {
                "count": count("*").over(group_window),
                "median": median(value).over(group_window),
            }
        )
        return with_median.withColumn(
            "mad", median(F.abs(col(value) - col("median"))).over(group_window)
        )

    def add_stats_from_counts(rows: DataFrame) -> DataFrame:
        value_counts = compute_value_counts(rows, by, value)
        medians = LookupTable(
            quantiles_from_counts(value_counts, by, _MEDIAN).withColumnRenamed(
                "n", "count"
            ),
            by,
        )
        deviations = medians.attach(value_counts).withColumn(
            "value", F.abs(col("value") - col("median"))
        )
        mads = LookupTable(
            quantiles_from_counts(deviations, by, {"mad": 0.5}).drop("n"), by
        )
        return mads.attach(medians.attach(rows))

    return apply_by_group_size(
        drop_null_rows(df, *by, value),
        sized_by or by,
        add_stats_from_window,
        add_stats_from_counts,
    )


def apply_by_group_size(
    df: DataFrame,
    by: Sequence[str],
    ordinary: Callable[[DataFrame], DataFrame],
    crowded: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``ordinary`` to groups that fit in one task and ``crowded`` to oversized ones, and union the results."""
    return SizedGroups(df, by).apply(ordinary, crowded)


def _quantiles_of_small_groups(
    value_counts: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    quantiles = [
        ranked_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    ranked = with_window_totals(value_counts, by, ["value"], ["weight"])
    return ranked.groupBy(*by).agg(F.sum("weight").alias("n"), *quantiles)


def _compress_value_counts(
    value_counts: DataFrame, by: Sequence[str], probabilities: Collection[float]
) -> DataFrame:
    """Compress value counts, preserving the requested quantiles: each bin without one collapses to its minimum.

    Bins that contain a quantile are split on each pass until they have a single value. Three passes are enough
    for a group of 10**10 smoothly distributed values, and each pass shuffles only a histogram.
    """
    value, low, high, cumulative_weight = map(
        col, ("value", "low", "high", "weight_through")
    )
    ranks = [
        round_fn((col("weight_total") - 1) * p)
        for p in probabilities
        for round_fn in (floor, ceil)
    ]
    contains_quantile = greatest(
        *(
            rank.between(cumulative_weight - col("weight"), cumulative_weight - 1)
            for rank in ranks
        )
    )
    fits_in_task = col("rows") * len(ranks) <= max_group_rows(value_counts.sparkSession)
    sub_bin = when(fits_in_task, value).otherwise(
        floor((value - low) / (high - low) * _PARTS_PER_BIN)
    )

    def build_histogram(rows: DataFrame, *bin_key: Column) -> DataFrame:
        aggregates = {
            "low": F.min(value),
            "high": F.max(value),
            "rows": count("*"),
            "weight": F.sum("weight"),
        }
        grouped = rows.groupBy(
            *by, *(key.alias(f"_key_{index}") for index, key in enumerate(bin_key))
        )
        return grouped.agg(
            *(column.alias(name) for name, column in aggregates.items())
        ).select(*by, *aggregates)

    bins = build_histogram(
        value_counts, signum(value), floor(log2(F.abs(value)) * _BINS_PER_DOUBLING)
    )
    tables_to_release = ()
    while True:
        ranked = with_window_totals(bins, by, ["low"], ["weight"])
        flagged_bins = materialise(
            ranked.select(
                *bins.columns, ((low < high) & contains_quantile).alias("too_coarse")
            )
        )
        release(*tables_to_release)
        coarse_bins = LookupTable(
            flagged_bins.filter("too_coarse").select(*by, low, high, "rows"), by
        )
        if coarse_bins.is_empty:
            return flagged_bins.select(*by, low.alias("value"), "weight")
        refined_bins = build_histogram(
            coarse_bins.attach(value_counts, where=value.between(low, high)),
            low,
            sub_bin,
        )
        bins = (
            flagged_bins.filter("NOT too_coarse").drop("too_coarse").union(refined_bins)
        )
        tables_to_release = flagged_bins, coarse_bins.table

"""Distribution analysis, part one: detect outliers, choose limits and measure the impact of trimming and filtering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillgauge.operators import diagnostics, monthly, trimming
from rillgauge.operators.cleaning import (
    fill_missing_unit,
    filter_finite_readings,
    replace_nan_with_null,
    filter_positive_readings,
)
from rillgauge.operators.clipping import sigma_clip_limits
from rillgauge.operators.normalise import with_group_skew
from rillgauge.operators.quantiles import group_quantiles, compute_value_counts
from rillgauge.operators.reshape import union_with_label
from rillgauge.plans import inputs

__all__ = [
    "observation_skew",
    "upper_quantiles",
    "iterative_outlier_limits",
    "box_summary_by_origin",
    "box_outliers",
    "source_distribution_distance",
    "trim_observations",
    "trim_and_gate_counts",
    "gate_sensitivity",
    "percentile_trimmed_climatology",
]

CV_THRESHOLDS = (0.1, 0.25, 0.5, 0.75, 1.0)


def observation_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each parameter's skewness to its observations, to identify parameters that need a transform."""
    observations = fill_missing_unit(
        replace_nan_with_null(inputs.observations(spark, data_dir))
    )
    return with_group_skew(observations, ["param_code"], {"skew": "value"})


def upper_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parameter's exact 99th percentile and maximum, to help choose its trim limit."""
    readings = filter_finite_readings(inputs.observations(spark, data_dir))
    return group_quantiles(
        readings, ["param_code"], "value", {"p99": 0.99, "max_value": 1.0}
    )


def iterative_outlier_limits(
    spark: SparkSession, data_dir: str, *, sigmas: float = 3.0
) -> DataFrame:
    """Derive trim limits by sigma-clipping each parameter's log values until no outliers remain.

    Each iteration removes all values more than ``sigmas`` standard deviations from the mean. The limits are the minimum
    and maximum of the remaining values.
    """
    return sigma_clip_limits(
        filter_positive_readings(inputs.observations(spark, data_dir)),
        ["param_code"],
        sigmas,
    )


def box_summary_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per parameter and source, before and after trimming.

    Quartiles are exact. A whisker ends at the furthest value within 1.5 interquartile ranges of the box, and values
    beyond that are outliers.
    """
    raw_counts = compute_value_counts(
        filter_finite_readings(inputs.observations(spark, data_dir)),
        ["param_code", "origin"],
    )
    stages = {
        "raw": raw_counts,
        "trimmed": trimming.trim_upper(raw_counts, inputs.load_limits(spark, data_dir)),
    }
    return diagnostics.compute_boxplot_stats(
        union_with_label("stage", stages), ["stage", "param_code", "origin"]
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untrimmed observations outside the box plot whiskers for their parameter and source."""
    readings = filter_finite_readings(inputs.observations(spark, data_dir))
    group_cols = ["param_code", "origin"]
    return diagnostics.box_outliers(
        readings.select(*group_cols, "station_id", "date", "value"), group_cols
    )


def source_distribution_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each parameter's distribution between pairs of sources, to detect incorrect conversion factors.

    ``distance`` is the Kolmogorov-Smirnov statistic, the maximum difference between the empirical CDFs: 0 for identical
    distributions, 1 for ones that do not overlap.
    """
    return diagnostics.compute_origin_ks_distances(
        filter_finite_readings(inputs.observations(spark, data_dir))
    )


def trim_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the observations above their parameter's upper limit.

    If a parameter has several limits, the last entry is used. Values equal to the limit, missing values and parameters
    without a limit are kept.
    """
    return fill_missing_unit(
        replace_nan_with_null(inputs.load_trimmed_observations(spark, data_dir))
    )


def trim_and_gate_counts(
    spark: SparkSession, data_dir: str, *, max_cv: float = monthly.MAX_CV
) -> DataFrame:
    """Report per parameter how much data trimming and the stability filter remove, and how many stations remain."""
    readings = filter_positive_readings(inputs.observations(spark, data_dir))
    return trimming.trim_and_gate_counts(
        readings, inputs.load_limits(spark, data_dir), max_cv
    )


def gate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the groups and stations retained per parameter at each coefficient of variation (CV) threshold."""
    monthly_stats = monthly.monthly_stats(
        filter_positive_readings(inputs.load_trimmed_observations(spark, data_dir))
    )
    return monthly.gate_sensitivity(monthly_stats, CV_THRESHOLDS)


def percentile_trimmed_climatology(
    spark: SparkSession, data_dir: str, *, probability: float = 0.99
) -> DataFrame:
    """Compute monthly statistics after trimming each parameter at an upper percentile instead of a configured limit."""
    readings = filter_positive_readings(inputs.observations(spark, data_dir))
    readings_with_limits = trimming.with_limits(
        readings, trimming.compute_percentile_limits(readings, probability)
    )
    return monthly.monthly_stats(
        readings_with_limits.filter(~trimming.exceeds_limit()),
        F.max("upper_limit").alias("upper_limit"),
    )

"""Per-station time series analyses, covering patterns that a monthly climatology hides by pooling all years."""

from pyspark.sql import DataFrame, SparkSession

from rillgauge.operators import series, trends
from rillgauge.operators.cleaning import filter_series_readings
from rillgauge.plans import inputs

__all__ = [
    "monthly_series",
    "seasonal_profiles",
    "seasonal_anomalies",
    "decimal_slip_suspects",
    "record_completeness",
    "same_day_replicates",
    "station_trends",
    "level_shifts",
    "seasonal_kendall",
    "fill_climatology_gaps",
]


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly time series per station and parameter, with its trailing twelve-month average."""
    return series.compute_trailing_monthly_means(
        filter_series_readings(inputs.load_trimmed_observations(spark, data_dir))
    )


def seasonal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a twelve-month profile per station and parameter, with its peak month and seasonal amplitude."""
    return series.compute_monthly_profiles(
        filter_series_readings(inputs.load_trimmed_observations(spark, data_dir))
    )


def seasonal_anomalies(
    spark: SparkSession, data_dir: str, *, max_z: float = 3.5
) -> DataFrame:
    """Flag observations that are outliers for their station and season, which a single limit per parameter misses.

    ``z`` is the distance from the median of the same calendar month, scaled by the median absolute deviation. Months
    with fewer than five values or zero spread are skipped.
    """
    return series.find_seasonal_outliers(
        filter_series_readings(inputs.observations(spark, data_dir)), max_z
    )


def decimal_slip_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with a likely misplaced decimal point or incorrect unit prefix, and suggest a correction for each."""
    return series.find_magnitude_errors(
        filter_series_readings(inputs.observations(spark, data_dir))
    )


def record_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the length, continuity and longest gap of each time series, to help select series for analysis."""
    return series.compute_completeness(
        filter_series_readings(inputs.observations(spark, data_dir))
    )


def same_day_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with multiple readings for the same station and parameter, which can understate monthly variability."""
    return series.find_duplicate_days(
        filter_series_readings(inputs.observations(spark, data_dir))
    )


def station_trends(
    spark: SparkSession, data_dir: str, *, min_years: int = 5
) -> DataFrame:
    """Fit a linear trend to the yearly mean log values of each series.

    ``slope`` therefore approximates the relative change per year, and all years are weighted equally regardless of
    sampling frequency.
    """
    return trends.fit_linear_trends(
        filter_series_readings(inputs.load_trimmed_observations(spark, data_dir)),
        min_years,
    )


def level_shifts(
    spark: SparkSession, data_dir: str, *, min_years: int = 10
) -> DataFrame:
    """Classify each series as stable, trending or having a step change, such as one caused by a new method or unit."""
    return trends.detect_change_points(
        filter_series_readings(inputs.load_trimmed_observations(spark, data_dir)),
        min_years,
    )


def seasonal_kendall(
    spark: SparkSession, data_dir: str, *, min_pairs: int = 10
) -> DataFrame:
    """Compute the seasonal Kendall trend of each series.

    Comparing only the same calendar month across years makes the result robust to seasonality and outliers. ``tau``
    ranges from -1 (always decreasing) to 1 (always increasing), and ``sen_slope`` is the median change per year in the
    parameter's unit.
    """
    return trends.compute_seasonal_kendall_trends(
        filter_series_readings(inputs.observations(spark, data_dir)), min_pairs
    )


def fill_climatology_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a seasonal curve for each station and use it to impute the months that were never sampled.

    The curve is a single annual harmonic fitted to the log of the monthly means, and needs at least six sampled months.
    """
    return trends.fill_seasonal_gaps(
        filter_series_readings(inputs.load_trimmed_observations(spark, data_dir))
    )

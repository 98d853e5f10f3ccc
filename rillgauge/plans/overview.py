"""Data profiling for the harmonised observations: coverage summaries and fast approximations for very large tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from rillgauge.operators import coverage, estimates
from rillgauge.operators.cleaning import (
    filter_finite_readings,
    drop_null_rows,
    replace_nan_with_null,
)
from rillgauge.operators.reshape import preview
from rillgauge.operators.sampling import sample_per_stratum
from rillgauge.plans import inputs
from rillgauge.runtime import folders
from rillgauge.runtime.scratch import resolve_output_folder
from rillgauge.sources.tables import write_table

__all__ = [
    "preview_observations",
    "coverage_totals",
    "observed_year_range",
    "yearly_coverage",
    "approx_value_quantiles",
    "approx_station_counts",
    "approx_box_summary",
    "plot_sample",
]

PREVIEW_ORDER = (
    "date",
    "origin",
    "station_id",
    "param_code",
    "value",
    "lat",
    "lon",
    "param_desc",
    "unit",
)
UPPER_PROBABILITIES = (0.5, 0.9, 0.95, 0.99, 0.999)


def preview_observations(
    spark: SparkSession, data_dir: str, *, rows: int = 5
) -> DataFrame:
    """Return the earliest observations, breaking ties deterministically."""
    return preview(
        replace_nan_with_null(inputs.observations(spark, data_dir)), PREVIEW_ORDER, rows
    )


def coverage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observation count, station count and date range per source and parameter, with subtotals.

    Station counts are distinct counts: an ID shared by several sources or parameters is counted once per output row,
    so subtotals may not add up.
    """
    return coverage.totals_with_subtotals(inputs.observations(spark, data_dir))


def observed_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last year of the trimmed observations."""
    return coverage.get_year_range(inputs.load_trimmed_observations(spark, data_dir))


def yearly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in each column of the trimmed observations, per year and parameter."""
    return coverage.count_non_null_by_year(
        inputs.load_trimmed_observations(spark, data_dir)
    )


def approx_value_quantiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate each parameter's upper quantiles in a single scan, as a low-cost guide to trim limits.

    The rank of each estimate differs from the true quantile's by at most ``rank_error``, as a fraction of all values.
    """
    readings = filter_finite_readings(inputs.observations(spark, data_dir))
    return estimates.approx_quantiles(
        readings, ["param_code"], "value", UPPER_PROBABILITIES, rank_error
    )


def approx_station_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a station sketch per parameter and year, then estimate distinct stations per year, per decade and overall.

    The estimates have a standard error of about 1%; observation counts are exact.
    """
    sketches = estimates.build_yearly_station_sketches(
        inputs.observations(spark, data_dir)
    )
    stored_sketches = write_table(
        sketches, folders.join(resolve_output_folder(spark, output_dir), "sketches")
    )
    return estimates.estimate_stations_by_period(stored_sketches)


def approx_box_summary(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.005
) -> DataFrame:
    """Compute box plot statistics with approximate quartiles per parameter, source and year, to detect drift."""
    readings = drop_null_rows(
        filter_finite_readings(inputs.observations(spark, data_dir)), "date"
    )
    readings_with_year = readings.withColumn("year", year("date"))
    return estimates.approx_boxplot_stats(
        readings_with_year, ["param_code", "origin", "year"], "value", rank_error
    )


def plot_sample(
    spark: SparkSession, data_dir: str, *, size: int = 500, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample, stratified by parameter and source, small enough to plot on one machine.

    Rows are sampled uniformly within each stratum, and ``weight`` is the number of input rows that each sampled row
    represents.
    """
    readings = filter_finite_readings(inputs.observations(spark, data_dir))
    strata_cols = ["param_code", "origin"]
    return sample_per_stratum(
        readings.select(*strata_cols, "station_id", "date", "value"),
        strata_cols,
        size,
        seed,
    )

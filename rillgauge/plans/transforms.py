"""Second stage of the distribution analysis: Box-Cox-transform each parameter and evaluate the result."""

from pyspark.sql import DataFrame, SparkSession

from rillgauge.functions.dates import is_before_year
from rillgauge.functions.numbers import less_beyond_noise
from rillgauge.operators import boxcox, diagnostics, normalise
from rillgauge.operators.cleaning import (
    filter_positive_readings,
    filter_series_readings,
)
from rillgauge.operators.monthly import (
    MAX_CV,
    count_stable_groups,
    is_stable,
    filter_stable_groups,
    monthly_stats,
)
from rillgauge.operators.quantiles import compute_value_counts, to_unit_weight_counts
from rillgauge.plans import inputs
from rillgauge.runtime import folders
from rillgauge.runtime.actions import run_together
from rillgauge.runtime.scratch import (
    materialise,
    materialise_with_counts,
    resolve_output_folder,
)
from rillgauge.schemas import SERIES_KEY
from rillgauge.sources.delimited import write_report
from rillgauge.sources.tables import write_table

__all__ = [
    "normalise_distributions",
    "fit_boxcox",
    "apply_saved_boxcox",
    "box_summary_transformed",
    "transformed_histogram",
    "qq_points",
    "parameter_captions",
    "transform_comparison",
]

_PARAMETER_KEY = ["param_code"]


def normalise_distributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_cv: float = MAX_CV
) -> DataFrame:
    """Trim outliers, keep the stable monthly means and Box-Cox-transform each parameter.

    A mean is stable if it has at least two values and a coefficient of variation below ``max_cv``. Each parameter
    gets one exponent ``lambda`` for all sources, and ``skew`` and ``pt_skew`` show its skewness before and after.
    """
    return publish_normalised(
        inputs.load_trimmed_observations(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        max_cv,
    )


def fit_boxcox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each parameter's maximum-likelihood Box-Cox exponent on all of its trimmed observations.

    The search covers -10 to 10 in steps of 0.0001. ``at_bound`` indicates that the optimum may lie outside that
    range. The exponent is null for a constant parameter.
    """
    value_counts = compute_value_counts(
        filter_positive_readings(inputs.load_trimmed_observations(spark, data_dir)),
        _PARAMETER_KEY,
    )
    return boxcox.fit_boxcox(value_counts, _PARAMETER_KEY, "value", "weight")


def apply_saved_boxcox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_new_year: int = 2015
) -> DataFrame:
    """Fit the transform on historical observations, save it as ``scale``, and use it to standardise later ones."""
    readings = filter_series_readings(
        inputs.load_trimmed_observations(spark, data_dir)
    ).select(*SERIES_KEY, "date", "value")
    is_historical = is_before_year("date", first_new_year)
    scale = boxcox.fit_standard_scale(
        compute_value_counts(readings.filter(is_historical), _PARAMETER_KEY),
        _PARAMETER_KEY,
    )
    saved_scale = write_table(
        scale, folders.join(resolve_output_folder(spark, output_dir), "scale")
    )
    return boxcox.apply_standard_scale(
        readings.filter(~is_historical), saved_scale, _PARAMETER_KEY, "value"
    )


def box_summary_transformed(
    spark: SparkSession, data_dir: str, *, max_cv: float = MAX_CV
) -> DataFrame:
    """Compute box plot statistics for the transformed monthly means, per parameter and source."""
    group_keys = [*_PARAMETER_KEY, "origin"]
    value_counts = to_unit_weight_counts(
        _compute_transformed_means(spark, data_dir, max_cv, "origin"),
        group_keys,
        "pt_value",
    )
    return diagnostics.compute_boxplot_stats(
        value_counts, group_keys, less_beyond_noise
    )


def transformed_histogram(
    spark: SparkSession, data_dir: str, *, max_cv: float = MAX_CV
) -> DataFrame:
    """Compute a histogram of each parameter's transformed monthly means, with a data-dependent bin count."""
    means, row_count = _materialise_stable_means(spark, data_dir, max_cv)
    value_counts = to_unit_weight_counts(
        normalise.boxcox_transform_means(means), _PARAMETER_KEY, "pt_value"
    )
    return diagnostics.histogram(value_counts, _PARAMETER_KEY, rows=row_count)


def qq_points(
    spark: SparkSession, data_dir: str, *, max_cv: float = MAX_CV
) -> DataFrame:
    """Compute the points and reference line of a normal Q-Q plot for each transformed parameter.

    The i-th smallest of n values is paired with the normal quantile of ``i / (n + 1)``. The closer ``pt_value`` is
    to ``line_value``, the closer the parameter is to a normal distribution.
    """
    means, row_count = _materialise_stable_means(spark, data_dir, max_cv, "station_id")
    return diagnostics.qq_points(
        normalise.boxcox_transform_means(means),
        _PARAMETER_KEY,
        "pt_value",
        ["station_id"],
        row_count,
    )


def parameter_captions(
    spark: SparkSession, data_dir: str, *, max_cv: float = MAX_CV
) -> DataFrame:
    """Summarise each transformed parameter for reports: label, station count, exponent and remaining skewness."""
    return normalise.summarise_parameters(
        _compute_transformed_means(spark, data_dir, max_cv, "station_id", "unit")
    )


def transform_comparison(
    spark: SparkSession, data_dir: str, *, max_cv: float = MAX_CV
) -> DataFrame:
    """Compare each parameter's normality with no transform and with square root, log and Box-Cox transforms.

    The lower ``jarque_bera`` is, the closer skewness and kurtosis are to those of a normal distribution.
    """
    return normalise.compare_transforms(
        _compute_transformed_means(spark, data_dir, max_cv)
    )


def publish_normalised(
    trimmed: DataFrame, output_dir: str, max_cv: float = MAX_CV
) -> DataFrame:
    """Write the ``transformed`` table and a stability filter ``report`` under ``output_dir``, and return the table."""
    flagged_stats = monthly_stats(filter_positive_readings(trimmed)).withColumn(
        "stable", is_stable(max_cv=max_cv)
    )
    materialised_stats = materialise(flagged_stats, split_by="stable")
    stable_stats = materialised_stats.filter("stable").drop("stable")
    transformed, _ = run_together(
        trimmed.sparkSession,
        lambda: write_table(
            normalise.normalise(stable_stats), folders.join(output_dir, "transformed")
        ),
        lambda: write_report(
            count_stable_groups(materialised_stats, max_cv),
            folders.join(output_dir, "report"),
        ),
    )
    return transformed


def _compute_transformed_means(
    spark: SparkSession, data_dir: str, max_cv: float, *columns: str
) -> DataFrame:
    return normalise.boxcox_transform_means(
        _materialise_stable_means(spark, data_dir, max_cv, *columns)[0]
    )


def _materialise_stable_means(
    spark: SparkSession, data_dir: str, max_cv: float, *columns: str
) -> tuple[DataFrame, int]:
    """Materialise the stable means with only the requested extra ``columns``, and return them with their row count."""
    stable_stats = filter_stable_groups(
        monthly_stats(
            filter_positive_readings(inputs.load_trimmed_observations(spark, data_dir))
        ),
        max_cv,
    )
    return materialise_with_counts(
        stable_stats.select(*_PARAMETER_KEY, "mean", *columns)
    )

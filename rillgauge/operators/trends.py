"""Trend, change point and seasonality analysis of station time series."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    covar_pop,
    exp,
    explode,
    flatten,
    greatest,
    least,
    lit,
    ln,
    map_from_entries,
    row_number,
    sequence,
    signum,
    sin,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
    year,
)

from rillgauge.functions.numbers import ABSOLUTE_TOLERANCE, round_for_comparison
from rillgauge.functions.statistics import (
    OlsCoefficients,
    correlation,
    fit_two_predictor_ols,
    sorted_median,
    value_range,
)
from rillgauge.operators.quantiles import group_medians
from rillgauge.operators.sizing import repartition_by_group
from rillgauge.schemas import SERIES_KEY


def fit_linear_trends(readings: DataFrame, min_years: int = 5) -> DataFrame:
    """Return the OLS ``slope`` and ``r2`` of each series' yearly mean log values, weighting all years equally."""
    has_variation = value_range("level") >= ABSOLUTE_TOLERANCE
    slope = try_divide(covar_pop("year", "level"), var_pop("year"))
    trends = (
        _yearly_log_means(readings)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").cast("int").alias("years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            when(has_variation, slope).otherwise(0.0).alias("slope"),
            when(has_variation, correlation("year", "level") ** 2).alias("r2"),
        )
    )
    return trends.filter(col("years") >= min_years)


def detect_change_points(readings: DataFrame, min_years: int = 10) -> DataFrame:
    """Classify each series' yearly mean log values as ``stable``, ``trend`` or ``step`` in a ``verdict`` column.

    Constant, linear and step models (at least two years per segment) are fitted by least squares, and the one with
    the lowest Bayesian information criterion (BIC) is selected. The step model's penalty is doubled to account for
    the change point search. ``shift_year`` (the first year of the new level) and ``ratio`` (new level / old level)
    are set only for steps. ``trend_rmse`` and ``step_rmse`` show how well each of those two models fits.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    preceding_window = series_window.orderBy("year").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_years = col("years")
    n_before = col("earlier")
    variance = col("spread")
    step_size = try_divide(
        (col("mean") - col("earlier_mean")) * n_years, n_years - n_before
    )
    candidate_splits = _yearly_log_means(readings).withColumns(
        {
            "years": count("*").over(series_window),
            "mean": avg("level").over(series_window),
            "spread": var_pop("level").over(series_window),
            "by_line": try_divide(
                covar_pop("year", "level").over(series_window) ** 2,
                var_pop("year").over(series_window),
            ),
            "earlier": count("*").over(preceding_window),
            "earlier_mean": avg("level").over(preceding_window),
        }
    )
    best_splits = (
        candidate_splits.filter(
            (n_years >= min_years) & n_before.between(2, n_years - 2)
        )
        .withColumn(
            "by_step", step_size**2 * n_before * (n_years - n_before) / n_years**2
        )
        .withColumn(
            "place",
            row_number().over(
                series_window.orderBy(
                    round_for_comparison(col("by_step")).desc(), "year"
                )
            ),
        )
        .filter(col("place") == 1)
    )
    mse_by_model = {
        "stable": variance,
        "trend": variance - col("by_line"),
        "step": variance - col("by_step"),
    }
    mse_by_model = {
        name: greatest(round_for_comparison(mse), lit(0.0))
        for name, mse in mse_by_model.items()
    }
    bic_scores = (
        struct(
            n_years * ln(mse_by_model[name] + ABSOLUTE_TOLERANCE)
            + penalty * ln(n_years),
            lit(name).alias("model"),
        )
        for name, penalty in {"stable": 1, "trend": 2, "step": 4}.items()
    )
    is_step = col("verdict") == "step"
    return best_splits.withColumn("verdict", least(*bic_scores).model).select(
        *SERIES_KEY,
        n_years.cast("int"),
        "verdict",
        when(is_step, col("year")).alias("shift_year"),
        when(is_step, exp(step_size)).alias("ratio"),
        sqrt(mse_by_model["trend"]).alias("trend_rmse"),
        sqrt(mse_by_model["step"]).alias("step_rmse"),
    )


def compute_seasonal_kendall_trends(
    readings: DataFrame, min_pairs: int = 10
) -> DataFrame:
    """Compute the seasonal Kendall statistic and Sen's slope of each series (Hirsch, Slack and Smith, 1982).

    Both are defined over pairs of years within each calendar month. Readings are first aggregated to one median per
    year and month, so the number of pairs depends only on the length of the record (7,140 for 35 full years). Pairs
    are built in an array within each series' row and are never exploded into rows or shuffled. A larger input
    increases the number of tasks rather than their size.
    """
    dated_readings = readings.select(
        *SERIES_KEY, F.month("date").alias("month"), year("date").alias("year"), "value"
    )
    monthly_medians = group_medians(
        dated_readings, [*SERIES_KEY, "month", "year"], "value", sized_by=SERIES_KEY
    )
    median_struct = struct(
        "month", "year", round_for_comparison(col("median")).alias("level")
    )
    repartitioned = repartition_by_group(
        monthly_medians, SERIES_KEY, dated_readings.count()
    )
    series_arrays = repartitioned.groupBy(*SERIES_KEY).agg(
        sort_array(collect_list(median_struct)).alias("record")
    )

    months = array_distinct(col("record.month"))
    seasons = transform(
        months, lambda month: F.filter("record", lambda entry: entry.month == month)
    )
    # Wrap the array in a generator so it is evaluated once; the optimiser would otherwise recompute it for each use.
    sorted_slopes = explode(
        array(sort_array(flatten(transform(seasons, _pairwise_slopes))))
    )
    slopes = series_arrays.select(*SERIES_KEY, sorted_slopes.alias("slopes")).filter(
        size("slopes") >= min_pairs
    )
    kendall_s = aggregate("slopes", lit(0.0), lambda acc, slope: acc + signum(slope))
    return slopes.select(
        *SERIES_KEY,
        size("slopes").cast("bigint").alias("pairs"),
        kendall_s.cast("bigint").alias("s"),
        sorted_median("slopes").alias("sen_slope"),
    ).select(
        *SERIES_KEY, "pairs", "s", try_divide("s", "pairs").alias("tau"), "sen_slope"
    )


def fill_seasonal_gaps(readings: DataFrame, min_months: int = 6) -> DataFrame:
    """Impute missing monthly averages by fitting an annual harmonic to the logarithms of the observed averages.

    Returns twelve rows per series with at least ``min_months`` observed months: ``observed``, ``fitted`` and ``filled``.
    """
    month = col("month")
    angle = col("month") * (2 * math.pi / 12)
    averages = readings.groupBy(*SERIES_KEY, F.month("date").alias("month")).agg(
        avg("value").alias("average")
    )
    coefficients = fit_two_predictor_ols(ln("average"), cos(angle), sin(angle))
    harmonic_fits = averages.groupBy(*SERIES_KEY).agg(
        map_from_entries(collect_list(struct(month, "average"))).alias("averages"),
        *(
            coefficient.alias(name)
            for name, coefficient in zip(OlsCoefficients._fields, coefficients)
        ),
    )
    observed = col("averages")[month]
    fitted = exp(
        col("intercept") + col("first") * cos(angle) + col("second") * sin(angle)
    )
    return (
        harmonic_fits.filter(size("averages") >= min_months)
        .withColumn("month", explode(sequence(lit(1), lit(12))))
        .select(*SERIES_KEY, month, observed.alias("observed"), fitted.alias("fitted"))
        .withColumn("filled", coalesce("observed", "fitted"))
    )


def _yearly_log_means(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*SERIES_KEY, year("date").alias("year")).agg(
        avg(ln("value")).alias("level")
    )


def _pairwise_slopes(season: Column) -> Column:
    def compute_slopes_from_earlier_years(later: Column, index: Column) -> Column:
        return transform(
            F.slice(season, 1, index),
            lambda earlier: (later.level - earlier.level) / (later.year - earlier.year),
        )

    return flatten(transform(season, compute_slopes_from_earlier_years))

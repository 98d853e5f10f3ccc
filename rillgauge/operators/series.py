"""Time series operators, where a series is one station's readings of one parameter.

All operators take the output of :func:`rillgauge.operators.cleaning.filter_series_readings`. They aggregate a series to
one row per day or month before applying a window, so window size is bounded by the date range, not the reading count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lag,
    least,
    lit,
    log10,
    rint,
    size,
    transform,
    trunc,
    try_divide,
    when,
)

from rillgauge.functions.dates import month_index
from rillgauge.functions.numbers import (
    ABSOLUTE_TOLERANCE,
    less_beyond_noise,
    less_when_rounded,
)
from rillgauge.operators.quantiles import with_median_and_mad
from rillgauge.schemas import SERIES_KEY

# Scales the median absolute deviation of normal data to a standard deviation (Iglewicz and Hoaglin, 1993).
_NORMAL_MAD = 0.6745
_PEAK_TIE_TOLERANCE = 1e-9


def compute_trailing_monthly_means(readings: DataFrame, months: int = 12) -> DataFrame:
    """Compute the mean per series and sampled calendar month, and its moving average over the last ``months``."""
    monthly = readings.groupBy(
        *SERIES_KEY, trunc("date", "month").alias("month_start")
    ).agg(count("*").alias("count"), avg("value").alias("mean"))
    window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(month_index("month_start"))
        .rangeBetween(1 - months, 0)
    )
    return monthly.withColumns(
        {
            "trailing_months": count("*").over(window).cast("int"),
            "trailing_mean": avg("mean").over(window),
        }
    )


def compute_monthly_profiles(readings: DataFrame) -> DataFrame:
    """Compute each series' monthly means ``m01`` to ``m12``, peak and low months, and peak-to-low ratio ``swing``."""
    month_columns = [f"m{month:02d}" for month in range(1, 13)]
    averages = [
        avg(when(col("month") == month, col("value"))).alias(name)
        for month, name in enumerate(month_columns, start=1)
    ]
    profiles = (
        readings.withColumn("month", F.month("date"))
        .groupBy(*SERIES_KEY)
        .agg(*averages)
    )
    monthly_means = array(*month_columns)
    max_mean = greatest(*month_columns)
    min_mean = least(*month_columns)

    def find_first_false(flags: Column) -> Column:
        return array_position(flags, False).cast("int")

    return profiles.withColumns(
        {
            "months": size(array_compact(monthly_means)),
            "peak_month": find_first_false(
                transform(
                    monthly_means,
                    lambda mean: less_beyond_noise(mean, max_mean, _PEAK_TIE_TOLERANCE),
                )
            ),
            "low_month": find_first_false(
                transform(
                    monthly_means,
                    lambda mean: less_beyond_noise(min_mean, mean, _PEAK_TIE_TOLERANCE),
                )
            ),
            "swing": max_mean / min_mean,
        }
    )


def find_seasonal_outliers(
    readings: DataFrame, max_z: float = 3.5, min_values: int = 5
) -> DataFrame:
    """Return readings whose absolute modified z-score, within their series and month of the year, exceeds ``max_z``."""
    with_month = readings.select(
        *SERIES_KEY, "date", "value", F.month("date").alias("month")
    )
    scored = with_median_and_mad(
        with_month, [*SERIES_KEY, "month"], "value", sized_by=SERIES_KEY
    ).withColumn("z", try_divide((col("value") - col("median")) * _NORMAL_MAD, "mad"))
    has_valid_score = (col("count") >= min_values) & (col("mad") >= ABSOLUTE_TOLERANCE)
    return scored.filter(
        has_valid_score & less_when_rounded(lit(max_z), F.abs("z"))
    ).drop("month")


def find_magnitude_errors(
    readings: DataFrame,
    max_z: float = 6.0,
    max_rescaled_z: float = 2.0,
    min_values: int = 8,
) -> DataFrame:
    """Return readings that are outliers in their series but would be typical if rescaled by a power of ten.

    ``factor`` is that power, and ``suggested_value`` the reading divided by it. Uses modified z-scores of log values.
    """
    log_readings = readings.select(
        *SERIES_KEY, "date", "value", log10("value").alias("digits")
    )
    deviation = col("digits") - col("median")
    exponent = rint(deviation)
    robust_stddev = col("mad") / _NORMAL_MAD
    is_outlier = less_when_rounded(robust_stddev * max_z, F.abs(deviation))
    is_inlier_if_rescaled = ~less_when_rounded(
        robust_stddev * max_rescaled_z, F.abs(deviation - exponent)
    )
    return (
        with_median_and_mad(log_readings, SERIES_KEY, "digits")
        .filter((col("count") >= min_values) & is_outlier & is_inlier_if_rescaled)
        .withColumns(
            {"typical": F.pow(10.0, "median"), "factor": F.pow(10.0, exponent)}
        )
        .withColumn("suggested_value", try_divide("value", "factor"))
        .select(*SERIES_KEY, "date", "value", "typical", "factor", "suggested_value")
    )


def compute_completeness(readings: DataFrame) -> DataFrame:
    """Compute each series' date range, fraction of months sampled, longest gap and longest run of sampled months."""
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    month = col("month")
    month_gap = col("months_since")
    sample_days = (
        readings.select(*SERIES_KEY, "date")
        .distinct()
        .withColumn("month", month_index("date"))
        .withColumns(
            {
                "days_since": datediff("date", lag("date").over(date_window)),
                "months_since": month - lag(month).over(date_window),
            }
        )
        .withColumn(
            "run_start",
            F.max(when(month_gap.isNull() | (month_gap > 1), month)).over(
                cumulative_window
            ),
        )
    )
    sampled_months = count_if(month_gap.isNull() | (month_gap > 0))
    return sample_days.groupBy(*SERIES_KEY).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").cast("int").alias("sample_days"),
        sampled_months.cast("int").alias("sampled_months"),
        (sampled_months / (F.max(month) - F.min(month) + 1)).alias("completeness"),
        F.max("days_since").alias("longest_gap_days"),
        F.max(month - col("run_start") + 1).alias("longest_run_months"),
    )


def find_duplicate_days(readings: DataFrame) -> DataFrame:
    """Return the days on which a series has several readings, labelled ``copies`` if identical, else ``replicates``."""
    daily_stats = readings.groupBy(*SERIES_KEY, "date").agg(
        count("*").alias("readings"),
        count_distinct("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean"),
    )
    kind = when(col("distinct_values") == 1, "copies").otherwise("replicates")
    return daily_stats.filter(col("readings") > 1).withColumn("kind", kind)

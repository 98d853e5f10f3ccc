"""Month-of-year statistics per station and parameter, with all years pooled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    month,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from rillgauge.functions.numbers import less_when_rounded
from rillgauge.functions.statistics import coefficient_of_variation, sample_std
from rillgauge.operators.cleaning import fill_missing_unit, replace_nan_with_null
from rillgauge.schemas import MONTHLY_SCHEMA, MONTHLY_KEY, Schema

MAX_CV = 0.5
"""A monthly mean is considered representative if its coefficient of variation is below this threshold."""

MOMENTS_SCHEMA: Schema = {
    **{name: MONTHLY_SCHEMA[name] for name in (*MONTHLY_KEY, "count", "mean")},
    **dict.fromkeys(("m2", "lowest", "highest"), "double"),
    "last_delivered_at": "timestamp_ntz",
}


def group_by_station_month(observations: DataFrame) -> GroupedData:
    """Group observations by the monthly key, dropping rows with a null or NaN in any key column."""
    required_cols = [name for name in MONTHLY_KEY if name != "month"]
    valid_df = (
        fill_missing_unit(observations)
        .dropna(subset=required_cols)
        .filter(isnotnull("date"))
    )
    return valid_df.withColumn("month", month("date")).groupBy(*MONTHLY_KEY)


def summary_stat_aggregates(
    value: Column | str = "value", prefix: str = ""
) -> list[Column]:
    """Return aggregates for ``count``, ``mean``, the sample standard deviation ``std`` and ``cv``."""
    mean, std = avg(value), sample_std(value)
    statistics = {
        "count": F.count(value),
        "mean": mean,
        "std": std,
        "cv": coefficient_of_variation(std, mean),
    }
    return [statistic.alias(prefix + name) for name, statistic in statistics.items()]


def monthly_stats(observations: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute summary statistics per station, parameter and calendar month."""
    return group_by_station_month(observations).agg(
        *summary_stat_aggregates(), *extra_aggs
    )


def monthly_stats_with_excluded_rows(
    observations: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Like :func:`monthly_stats`, plus one row per station (``count`` 0) for its rows with a missing value or key."""
    cleaned_df = fill_missing_unit(replace_nan_with_null(observations)).withColumn(
        "month", month("date")
    )
    flagged_df = cleaned_df.withColumn(
        "_placed", least(*map(isnotnull, (*MONTHLY_KEY, "value")))
    )
    masked_cols = {
        name: when(col("_placed"), col(name))
        for name in (*MONTHLY_KEY, "value")
        if name != "station_id"
    }
    return (
        flagged_df.withColumns(masked_cols)
        .groupBy(*MONTHLY_KEY)
        .agg(*summary_stat_aggregates(), *extra_aggs)
    )


def is_stable(cv_col: str = "cv", max_cv: float | Column = MAX_CV) -> Column:
    """Check whether a group's CV is below ``max_cv``. A single-value group has no CV, so it is not stable."""
    return coalesce(less_when_rounded(col(cv_col), lit(max_cv)), lit(False))


def filter_stable_groups(monthly: DataFrame, max_cv: float = MAX_CV) -> DataFrame:
    """Return the monthly groups whose coefficient of variation is below ``max_cv``."""
    return monthly.filter(is_stable(max_cv=max_cv))


def count_stable_groups(
    monthly: DataFrame, max_cv: float = MAX_CV, *extra_aggs: Column
) -> DataFrame:
    """Count the ``monthly_groups``, ``stable_groups`` and ``stations`` with a stable group for each parameter."""
    stable = col("stable")
    return (
        monthly.withColumn("stable", is_stable(max_cv=max_cv))
        .groupBy("param_code")
        .agg(
            *extra_aggs,
            count_if(col("count") > 0).alias("monthly_groups"),
            count_if(stable).alias("stable_groups"),
            count_distinct(when(stable, col("station_id"))).alias("stations"),
        )
    )


def gate_sensitivity(monthly: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Count the groups, observations and stations retained per parameter at each ``max_cv`` threshold."""
    stable = col("stable")
    with_thresholds = monthly.withColumn(
        "max_cv", explode(lit([float(threshold) for threshold in thresholds]))
    )
    return (
        with_thresholds.withColumn("stable", is_stable(max_cv=col("max_cv")))
        .groupBy("param_code", "max_cv")
        .agg(
            count_if(stable).alias("stable_groups"),
            F.sum(when(stable, col("count")).otherwise(0)).alias("observations"),
            count_distinct(when(stable, col("station_id"))).alias("stations"),
            (count_if(stable) / F.count("*")).alias("share"),
        )
    )


def station_month_matrix(
    observations: DataFrame, param_codes: Sequence[str]
) -> DataFrame:
    """Pivot to one row per station, location and month, with a mean column for each of ``param_codes``."""
    group_keys = ["origin", "station_id", "lat", "lon", "month"]
    valid_df = observations.withColumn("month", month("date")).dropna(
        subset=[*group_keys, "param_code", "param_desc"]
    )
    means = valid_df.groupBy(*group_keys, "param_code").agg(avg("value").alias("mean"))
    return means.groupBy(*group_keys).agg(
        *(
            F.max(when(col("param_code") == code, col("mean"))).alias(
                f"mean_{code.lower()}"
            )
            for code in param_codes
        ),
        F.count("*").cast("int").alias("parameters"),
    )


def find_changes_since_release(
    observations: DataFrame, was_released: Column
) -> DataFrame:
    """Return the monthly groups added or updated since the previous release, whose rows match ``was_released``.

    Old and new statistics are computed in a single aggregation to avoid a join.
    """
    released_value = when(was_released, col("value"))
    comparison_df = group_by_station_month(observations).agg(
        *summary_stat_aggregates(released_value, "old_"),
        *summary_stat_aggregates("value", "new_"),
    )
    in_previous_release = col("old_count") > 0
    return comparison_df.filter(col("old_count") != col("new_count")).select(
        *MONTHLY_KEY,
        when(in_previous_release, "updated").otherwise("added").alias("change"),
        when(in_previous_release, col("old_count")).alias("old_count"),
        "new_count",
        "old_mean",
        "new_mean",
        when(in_previous_release, is_stable("old_cv")).alias("old_stable"),
        is_stable("new_cv").alias("new_stable"),
    )


def monthly_moments(deliveries: DataFrame) -> DataFrame:
    """Compute monthly moments of harmonised deliveries for incremental merging with :func:`merge_moments`.

    ``m2`` is the sum of squared deviations from the mean, which avoids the precision loss of a raw sum of squares.
    """
    return group_by_station_month(deliveries).agg(
        F.count("value").alias("count"),
        avg("value").alias("mean"),
        (var_pop("value") * F.count("value")).alias("m2"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        F.max("delivered_at").alias("last_delivered_at"),
    )


def merge_moments(moments: DataFrame) -> DataFrame:
    """Merge the few rows per group in a union of :func:`monthly_moments` results (Chan, Golub and LeVeque, 1979)."""
    count = col("count")
    mean = col("mean")
    group_window = Window.partitionBy(*MONTHLY_KEY)
    delta = mean - col("_pooled")
    return (
        moments.withColumn(
            "_pooled",
            F.sum(count * mean).over(group_window) / F.sum(count).over(group_window),
        )
        .groupBy(*MONTHLY_KEY)
        .agg(
            F.sum(count).alias("count"),
            F.max("_pooled").alias("mean"),
            F.sum(col("m2") + count * delta * delta).alias("m2"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            F.max("last_delivered_at").alias("last_delivered_at"),
        )
    )


def stats_from_moments(moments: DataFrame) -> DataFrame:
    """Convert moments to the columns of :func:`monthly_stats`, followed by ``last_delivered_at``."""
    count = col("count")
    std = when(col("highest") > col("lowest"), sqrt(try_divide("m2", count - 1))).when(
        count > 1, 0.0
    )
    cv = coefficient_of_variation(std, "mean")
    return moments.select(
        *MONTHLY_KEY,
        "count",
        "mean",
        std.alias("std"),
        cv.alias("cv"),
        "last_delivered_at",
    )

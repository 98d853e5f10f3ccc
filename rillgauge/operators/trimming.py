"""Remove high outliers using a per-parameter upper limit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    max_by,
    month,
    when,
)

from rillgauge import schemas
from rillgauge.functions.numbers import nan_to_null
from rillgauge.operators.cleaning import (
    fill_missing_unit,
    drop_null_rows,
    require_columns,
)
from rillgauge.operators.lookup import LookupTable
from rillgauge.operators.monthly import (
    MAX_CV,
    count_stable_groups,
    summary_stat_aggregates,
)
from rillgauge.operators.quantiles import group_quantiles

DAY_KEY = (*schemas.SERIES_KEY, "date")


def get_latest_limits(raw_limits: DataFrame) -> DataFrame:
    """Return the latest ``upper_limit`` per ``param_code``, by line number, from a manually maintained list."""
    require_columns(raw_limits, "trim limits", schemas.TRIM_LIMITS_SCHEMA)
    return raw_limits.groupBy("param_code").agg(
        nan_to_null(max_by("upper_limit", "line_no")).alias("upper_limit")
    )


def compute_percentile_limits(readings: DataFrame, probability: float) -> DataFrame:
    """Compute ``upper_limit`` for each ``param_code`` as an exact quantile of its values."""
    return group_quantiles(
        readings, ["param_code"], "value", {"upper_limit": probability}
    ).drop("n")


def with_limits(observations: DataFrame, limits: DataFrame) -> DataFrame:
    """Left join ``upper_limit``, which is null for parameters with no limit. Rows with a null ``param_code`` are dropped."""
    return LookupTable(limits, ["param_code"]).attach(
        drop_null_rows(observations, "param_code"), "left"
    )


def exceeds_limit(value_col: str = "value") -> Column:
    """Return whether the value is strictly above ``upper_limit``, or false if either is missing."""
    return coalesce(nan_to_null(value_col) > col("upper_limit"), lit(False))


def trim_upper(observations: DataFrame, limits: DataFrame) -> DataFrame:
    """Drop observations above their parameter's limit. Missing values and values equal to the limit are kept."""
    return (
        with_limits(observations, limits).filter(~exceeds_limit()).drop("upper_limit")
    )


def trim_and_gate_counts(
    readings: DataFrame, limits: DataFrame, max_cv: float = MAX_CV
) -> DataFrame:
    """Count, per parameter, the values removed by trimming and the monthly groups that pass the stability filter.

    Trimmed rows and rows with a null grouping key stay in the monthly aggregation but are excluded from its summary
    statistics, so all counts come from a single scan.
    """
    rows = fill_missing_unit(with_limits(readings, limits)).withColumns(
        {"month": month("date"), "lat": nan_to_null("lat"), "lon": nan_to_null("lon")}
    )
    has_null_key = greatest(*map(isnull, schemas.MONTHLY_KEY))
    monthly_stats = (
        rows.withColumn(
            "counted", when(~(exceeds_limit() | has_null_key), col("value"))
        )
        .groupBy(*schemas.MONTHLY_KEY, "upper_limit")
        .agg(
            count("*").alias("n_values"),
            count_if(exceeds_limit()).alias("trimmed"),
            *summary_stat_aggregates("counted")
        )
    )
    agg_funcs = {"n_values": F.sum, "upper_limit": F.max, "trimmed": F.sum}
    return count_stable_groups(
        monthly_stats,
        max_cv,
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def count_daily_exceedances(readings_with_limits: DataFrame) -> DataFrame:
    """Aggregate :func:`with_limits` output to a reading count, exceedance count and maximum per series and day."""
    rows = drop_null_rows(readings_with_limits, "station_id", "date", "upper_limit")
    row_metrics = {
        "readings": lit(1),
        "exceedances": exceeds_limit().cast("int"),
        "max_value": col("value"),
    }
    return add_daily_counts(rows.withColumns(row_metrics))


def add_daily_counts(counts: DataFrame) -> DataFrame:
    """Merge partial aggregates from unioned :func:`count_daily_exceedances` results into one row per series and day."""
    agg_funcs = {
        "upper_limit": F.max,
        "readings": F.sum,
        "exceedances": F.sum,
        "max_value": F.max,
    }
    return counts.groupBy(*DAY_KEY).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )

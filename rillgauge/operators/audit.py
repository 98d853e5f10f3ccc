"""Data quality checks for issues in source data and manual reference tables that drop, duplicate or bias observations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
)

from rillgauge.functions.dates import mask_digits, is_valid_date, parse_loose_date
from rillgauge.functions.geo import is_valid_coordinate
from rillgauge.functions.numbers import is_positive, nan_to_null
from rillgauge.functions.text import named
from rillgauge.operators.cleaning import (
    fill_missing_unit,
    drop_null_rows,
    replace_nan_with_null,
)
from rillgauge.operators.counts import count_by_condition, collect_distinct_units
from rillgauge.operators.harmonise import MAPPING_KEY
from rillgauge.operators.quantiles import group_quantiles
from rillgauge.schemas import SITE_KEY, UNIT_CATALOGUE_SCHEMA


def profile_value_quality(readings: DataFrame, is_flagged: Column) -> DataFrame:
    """Count total and distinct rows per ``param_code``, and the missing, zero, negative and flagged distinct rows."""
    value = col("value")
    distinct_df = (
        replace_nan_with_null(readings)
        .groupBy(*map(named, readings.columns))
        .agg(count("*").alias("_copies"))
    )
    return distinct_df.groupBy("param_code").agg(
        F.sum("_copies").alias("n_rows"),
        count("*").alias("distinct_rows"),
        *count_by_condition(
            missing=value.isNull(),
            zero=value == 0,
            negative=value < 0,
            flagged=is_flagged,
        ),
    )


def compute_censoring_bias(readings: DataFrame) -> DataFrame:
    """Compute the mean under each common treatment of ``below_limit`` readings, per affected origin, code and unit."""
    value = col("value")
    is_censored = col("below_limit")
    stats_df = (
        fill_missing_unit(readings)
        .groupBy(*MAPPING_KEY, "unit")
        .agg(
            count("*").alias("readings"),
            count_if(is_censored).alias("censored"),
            F.max(when(is_censored, value)).alias("highest_limit"),
            avg(when(~is_censored, value)).alias("mean_if_dropped"),
            avg(value).alias("mean_at_limit"),
            avg(when(is_censored, value / 2).otherwise(value)).alias(
                "mean_at_half_limit"
            ),
        )
    )
    return stats_df.filter(col("censored") > 0)


def profile_date_validity(deliveries: DataFrame) -> DataFrame:
    """Count rows per origin, date format and validity. Each distinct date string is checked only once per origin."""
    raw_date = col("date")
    return (
        deliveries.groupBy("origin", raw_date)
        .count()
        .groupBy(
            "origin",
            mask_digits(raw_date).alias("shape"),
            is_valid_date(raw_date).alias("ok_date"),
        )
        .agg(F.sum("count").alias("n_rows"))
    )


def profile_weekly_deliveries(
    deliveries: DataFrame, late_after_days: int = 365
) -> DataFrame:
    """Count rows, missing and negative values, bad dates and late rows per origin and delivery week (from Monday)."""
    delivery_date = to_date("delivered_at")
    sample_date = col("sampled")
    return (
        deliveries.withColumn("sampled", parse_loose_date(col("date")))
        .groupBy("origin", trunc(delivery_date, "week").alias("week_start"))
        .agg(
            count("*").alias("n_rows"),
            *count_by_condition(
                missing=isnull(nan_to_null("value")),
                negative=col("value") < 0,
                bad_dates=sample_date.isNull(),
                late_rows=datediff(delivery_date, sample_date) > late_after_days,
            ),
        )
    )


def compute_mapping_coverage(deliveries: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Report usage counts, the number of mappings and a ``status`` for each origin and source code in either table."""
    usage_counts = deliveries.groupBy(*MAPPING_KEY).agg(
        count("*").alias("observations"), count_distinct("station_id").alias("stations")
    )
    has_target = isnotnull("new_code") & isnotnull("new_desc")
    has_conversion = is_positive(col("divisor")) & is_positive(col("multiplier"))
    mapping_counts = crosswalk.groupBy(*MAPPING_KEY).agg(
        *count_by_condition(mappings=lit(True), complete=has_target & has_conversion)
    )
    status = (
        when(col("mappings") == 0, "unmapped")
        .when(col("mappings") > 1, "repeated")
        .when(col("complete") == 0, "incomplete")
        .when(col("observations") == 0, "unused")
        .otherwise("ok")
    )
    coverage_df = drop_null_rows(
        usage_counts.join(mapping_counts, list(MAPPING_KEY), "full"), *MAPPING_KEY
    ).fillna(0)
    return coverage_df.withColumn("status", status).drop("complete")


def list_units_with_descriptions(
    deliveries: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """List the units reported for each origin and code, once per description in that origin's code list."""
    descriptions = code_lists.select(
        col("list_name").alias("origin"), "param_code", "param_desc"
    ).distinct()
    return (
        collect_distinct_units(deliveries, MAPPING_KEY)
        .join(descriptions, list(MAPPING_KEY))
        .select(*UNIT_CATALOGUE_SCHEMA)
    )


def find_mixed_units(readings: DataFrame) -> DataFrame:
    """Find codes reported in several units, with each unit's median and its ratio to the most common unit's median."""
    medians = group_quantiles(
        fill_missing_unit(readings),
        [*MAPPING_KEY, "unit"],
        "value",
        {"median_value": 0.5},
    )
    frequency_window = Window.partitionBy(*MAPPING_KEY).orderBy(desc("n"), "unit")
    code_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ratios_df = medians.withColumns(
        {
            "main_unit": first("unit").over(code_window),
            "median_ratio": try_divide(
                "median_value", first("median_value").over(code_window)
            ),
            "units": count("*").over(code_window),
        }
    )
    return (
        ratios_df.filter(col("units") > 1)
        .drop("units")
        .withColumnRenamed("n", "n_rows")
    )


def check_station_referential_integrity(
    stations: DataFrame, readings: DataFrame
) -> DataFrame:
    """Find each origin's station ids that would drop or duplicate readings in a join, or that have no readings.

    Both sides are aggregated per id before the join, so a high-volume station cannot skew it.
    """
    position = when(is_valid_coordinate(col("lat"), col("lon")), struct("lat", "lon"))
    station_counts = stations.groupBy(*SITE_KEY).agg(
        count("*").alias("listed_rows"), count_distinct(position).alias("positions")
    )
    reading_counts = readings.groupBy(*SITE_KEY).agg(
        count("*").alias("observation_rows")
    )
    problem = (
        when(col("listed_rows") == 0, "unknown")
        .when(col("positions") > 1, "conflicting")
        .when(col("listed_rows") > 1, "repeated")
        .when(col("positions") == 0, "unlocated")
        .when(col("observation_rows") == 0, "unused")
    )
    checked_df = (
        station_counts.join(reading_counts, list(SITE_KEY), "full")
        .fillna(0)
        .withColumn("problem", problem)
    )
    return drop_null_rows(checked_df, "station_id", "problem")

"""Data coverage summaries by year, source and parameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get,
    grouping_id,
    lit,
    struct,
    when,
    year,
)

from rillgauge.operators.cleaning import (
    fill_missing_unit,
    drop_null_rows,
    replace_nan_with_null,
)


def get_year_range(observations: DataFrame) -> DataFrame:
    """Return one row with the ``first_year`` and ``last_year`` observed and the number of ``dated_rows``."""
    return observations.agg(
        year(F.min("date")).alias("first_year"),
        year(F.max("date")).alias("last_year"),
        count("date").alias("dated_rows"),
    )


def count_non_null_by_year(observations: DataFrame) -> DataFrame:
    """Count the non-null values of every other column per year and parameter, as ``n_<column>``."""
    valid_df = drop_null_rows(
        fill_missing_unit(replace_nan_with_null(observations)), "param_code", "date"
    )
    counts = [
        count(name).alias(f"n_{name}")
        for name in observations.columns
        if name != "param_code"
    ]
    return valid_df.groupBy(year("date").alias("year"), "param_code").agg(*counts)


def totals_with_subtotals(observations: DataFrame) -> DataFrame:
    """Compute observation counts, exact station counts and date ranges over a cube of origin and parameter.

    Rows are pre-aggregated to one per series, so the cube expands only those rows across its four grouping sets.
    """
    series = drop_null_rows(observations, "param_code").groupBy(
        "origin", "param_code", "station_id"
    )
    series_stats = series.agg(
        count("*").alias("rows"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
    )
    # A zero-count placeholder row ensures the grand total is returned even when the input is empty.
    placeholder_df = observations.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("rows")
    )
    totals = (
        series_stats.unionByName(placeholder_df, allowMissingColumns=True)
        .cube("origin", "param_code")
        .agg(
            get(
                lit(["both", "origin", "parameter", "total"]), grouping_id().cast("int")
            ).alias("level"),
            F.sum("rows").alias("observations"),
            count_distinct(when(col("rows") > 0, struct("station_id"))).alias(
                "stations"
            ),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
        )
    )
    filtered_totals = totals.filter(
        (col("observations") > 0) | (col("level") == "total")
    )
    return filtered_totals.select(
        "level",
        "origin",
        "param_code",
        "observations",
        "stations",
        "first_date",
        "last_date",
    )

"""Normalise each parameter's distribution with a Box-Cox transform and summarise the results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    kurtosis,
    ln,
    skewness,
    sqrt,
    when,
)

from rillgauge.functions.numbers import RELATIVE_TOLERANCE, is_finite, round_half_even
from rillgauge.functions.statistics import sample_skewness, value_range
from rillgauge.functions.text import parameter_label
from rillgauge.operators.boxcox import apply_boxcox, fit_boxcox
from rillgauge.operators.cleaning import drop_null_rows
from rillgauge.operators.lookup import LookupTable


def with_group_skew(
    df: DataFrame,
    by: Sequence[str],
    output_cols: Mapping[str, str],
    tolerance: float = 0.0,
) -> DataFrame:
    """Add the bias-adjusted skewness of each group's finite values to every row in the group.

    ``output_cols`` maps each new column to its source column. The small aggregated result is joined back because
    a window function would shuffle all rows of a parameter into one partition.
    """
    skew_aggs = [
        sample_skewness(
            when(is_finite(col(source_col)), col(source_col)), tolerance
        ).alias(name)
        for name, source_col in output_cols.items()
    ]
    return LookupTable(df.groupBy(*by).agg(*skew_aggs), by).attach(df, "left")


def boxcox_transform_means(stable_df: DataFrame) -> DataFrame:
    """Add ``pt_value`` and each parameter's ``lambda``, fitted on its unweighted monthly means across all origins."""
    fits = fit_boxcox(stable_df, ["param_code"], "mean", tolerance=RELATIVE_TOLERANCE)
    return apply_boxcox(
        stable_df, fits.select("param_code", "lambda"), ["param_code"], "mean"
    )


def normalise(stable_df: DataFrame) -> DataFrame:
    """Box-Cox transform stable monthly rows and add the skewness before and after. The input is read several times."""
    skew_cols = {"skew": "mean", "pt_skew": "pt_value"}
    transformed_df = with_group_skew(
        boxcox_transform_means(stable_df), ["param_code"], skew_cols, RELATIVE_TOLERANCE
    )
    return transformed_df.select(
        *stable_df.columns, "skew", "pt_value", "lambda", "pt_skew"
    )


def summarise_parameters(transformed_df: DataFrame) -> DataFrame:
    """Return the per-parameter labels and summary statistics shown alongside report plots."""
    unit = F.min("unit")
    return transformed_df.groupBy("param_code").agg(
        unit.alias("unit"),
        parameter_label(col("param_code"), unit).alias("label"),
        count("*").alias("stable_groups"),
        count_distinct("station_id").alias("stations"),
        F.max("lambda").alias("lambda"),
        round_half_even(sample_skewness("pt_value", RELATIVE_TOLERANCE)).alias(
            "rounded_skew"
        ),
    )


def compare_transforms(transformed_df: DataFrame) -> DataFrame:
    """Compute the Jarque-Bera normality statistic for each fitted parameter and candidate transform."""
    transforms = {
        "none": col("mean"),
        "sqrt": sqrt("mean"),
        "log": ln("mean"),
        "boxcox": col("pt_value"),
    }
    unpivoted_df = (
        drop_null_rows(transformed_df, "lambda")
        .withColumns(transforms)
        .unpivot("param_code", list(transforms), "transform", "value")
    )
    has_variance = value_range("value") > 0
    shape_stats = unpivoted_df.groupBy("param_code", "transform").agg(
        count("*").alias("n"),
        when(has_variance, skewness("value")).alias("skewness"),
        when(has_variance, kurtosis("value")).alias("excess_kurtosis"),
    )
    jarque_bera = (
        col("n") / 6 * (col("skewness") ** 2 + col("excess_kurtosis") ** 2 / 4)
    )
    return shape_stats.filter(col("n") >= 3).withColumn("jarque_bera", jarque_bera)

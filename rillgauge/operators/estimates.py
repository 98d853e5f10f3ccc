"""Approximate quantiles and distinct counts with known error, computed from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from rillgauge.operators.cleaning import drop_null_rows
from rillgauge.operators.diagnostics import QUARTILES, add_whiskers

# 2**14 registers give a 16 KB sketch with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return the exact ``n`` and an ``estimate`` within ``rank_error * n`` ranks, per group and ``probability``."""
    sorted_probs = sorted(map(float, probabilities))
    summaries = df.groupBy(*by).agg(
        count(value_col).alias("n"),
        percentile_approx(
            value_col, sorted_probs, _rank_error_to_accuracy(rank_error)
        ).alias("estimate"),
    )
    estimates = inline(arrays_zip(lit(sorted_probs).alias("probability"), "estimate"))
    return summaries.select(*by, "n", estimates).select(
        *by, "probability", "n", "estimate"
    )


def approx_boxplot_stats(
    df: DataFrame, by: Sequence[str], value_col: str, rank_error: float
) -> DataFrame:
    """Compute box plot statistics per group from approximate quartiles. Whiskers and outliers are exact given those."""
    values = df.select(*by, col(value_col).alias("value"), lit(1).alias("weight"))
    estimates = percentile_approx(
        "value", list(QUARTILES.values()), _rank_error_to_accuracy(rank_error)
    )
    quartiles = values.groupBy(*by).agg(
        count("value").alias("n"),
        *(estimates[index].alias(name) for index, name in enumerate(QUARTILES))
    )
    return add_whiskers(quartiles, values, by)


def build_yearly_station_sketches(observations: DataFrame) -> DataFrame:
    """Return the exact ``observations`` count and a HyperLogLog ``sketch`` of station IDs per parameter and year."""
    # Hash the station ID first because hll_sketch_agg ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("station_id"), _HLL_LG_CONFIG_K)
    return (
        drop_null_rows(observations, "station_id", "param_code", "date")
        .groupBy("param_code", F.year("date").alias("year"))
        .agg(count("*").alias("observations"), sketch.alias("sketch"))
    )


def estimate_stations_by_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches into observation counts and distinct station estimates per parameter and year, decade and ``all``."""
    year = col("year")
    periods = array(
        year.cast("string"), format_string("%ds", year - pmod(year, 10)), lit("all")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("param_code", "period")
        .agg(
            F.sum("observations").alias("observations"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("stations"),
        )
    )


def _rank_error_to_accuracy(rank_error: float) -> int:
    """Return the ``percentile_approx`` accuracy for half the permitted error, to allow for rounding in tiny groups."""
    return round(2 / rank_error)

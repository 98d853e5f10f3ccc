"""Outlier limits found by clipping logarithms until nothing more is removed."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, ln, sqrt

from rillgauge.functions.numbers import ABSOLUTE_TOLERANCE
from rillgauge.operators.lookup import LookupTable
from rillgauge.operators.quantiles import apply_by_group_size, compute_value_counts
from rillgauge.operators.reshape import union_sources
from rillgauge.runtime.scratch import materialise

_RESULT_SCHEMA = (
    "n bigint, kept bigint, rounds int, lower_limit double, upper_limit double"
)


def sigma_clip_limits(
    readings: DataFrame, by: Sequence[str], sigmas: float = 3.0
) -> DataFrame:
    """Per group of positive values: the range that is left when no logarithm is ``sigmas`` from the mean.

    Each pass removes all values beyond that distance, which narrows the spread for the next one. The result has
    ``n``, the number ``kept``, the ``rounds`` that removed something, ``lower_limit`` and ``upper_limit``.
    The table is scanned once. A group with few distinct values is then finished in one task, and any other
    takes one aggregation per pass.
    """
    return apply_by_group_size(
        compute_value_counts(readings, by),
        by,
        ordinary=lambda tallies: _clip_with_pandas(tallies, by, sigmas),
        crowded=lambda tallies: _clip_distributed(tallies, by, sigmas),
    )


def _clip_with_pandas(
    tallies: DataFrame, by: Sequence[str], sigmas: float
) -> DataFrame:
    def clip(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        values = group["value"].to_numpy()
        weights = group["weight"].to_numpy()
        passes = 0
        while True:
            distance = np.abs(
                np.log(values) - np.average(np.log(values), weights=weights)
            )
            inside = (
                distance
                <= sigmas * np.sqrt(np.average(distance**2, weights=weights))
                + ABSOLUTE_TOLERANCE
            )
            if inside.all():
                return pd.DataFrame(
                    [
                        (
                            *key,
                            group["weight"].sum(),
                            weights.sum(),
                            passes,
                            values.min(),
                            values.max(),
                        )
                    ]
                )
            values = values[inside]
            weights = weights[inside]
            passes = passes + 1

    return tallies.groupBy(*by).applyInPandas(
        clip, f"{tallies.select(*by).schema.toDDL()}, {_RESULT_SCHEMA}"
    )


def _clip_distributed(
    tallies: DataFrame, by: Sequence[str], sigmas: float
) -> DataFrame:
    """What remains of a group is always one range of values, so a pass needs one row of state per group."""
    weight = col("weight")
    offset = ln("value") - col("centre")
    start = tallies.groupBy(*by).agg(
        F.sum(weight).alias("n"), avg(ln("value")).alias("centre")
    )
    remaining = LookupTable(start, by).attach(tallies)

    # Moments are taken about the previous centre, which keeps the variance accurate however narrow the group is.
    drift = F.sum(weight * offset) / F.sum(weight)
    variance = greatest(
        F.sum(weight * offset * offset) / F.sum(weight) - drift * drift, lit(0.0)
    )
    furthest = greatest(
        col("centre") - ln("lower_limit"), ln("upper_limit") - col("centre")
    )
    settled = furthest <= col("reach")

    finished = []
    while True:
        summary = remaining.groupBy(*by, "n").agg(
            F.sum(weight).alias("kept"),
            lit(len(finished)).alias("rounds"),
            F.min("value").alias("lower_limit"),
            F.max("value").alias("upper_limit"),
            (F.max("centre") + drift).alias("centre"),
            (sqrt(variance) * sigmas + ABSOLUTE_TOLERANCE).alias("reach"),
        )
        state = materialise(summary)
        finished.append(state.where(settled).drop("centre", "reach"))
        unsettled = LookupTable(state.where(~settled), by)
        if unsettled.is_empty:
            return union_sources(finished)
        still_in_range = col("value").between(col("lower_limit"), col("upper_limit"))
        remaining = unsettled.attach(tallies).where(
            still_in_range & (F.abs(offset) <= col("reach"))
        )

"""Measure group sizes up front to handle data skew and limit the number of rows per task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rillgauge.operators.lookup import LookupTable
from rillgauge.runtime.settings import max_group_rows, rows_per_task, shuffle_partitions


class SizedGroups:
    """A DataFrame whose group sizes and total row count (``rows``) are computed in a single pass."""

    def __init__(self, df: DataFrame, by: Sequence[str]):
        observation = Observation()
        group_sizes = (
            df.groupBy(*by).count().observe(observation, F.sum("count").alias("rows"))
        )
        self._df = df
        self._too_large = LookupTable(
            group_sizes.filter(col("count") > max_group_rows(df.sparkSession)).select(
                *by
            ),
            by,
        )
        self.rows = observation.get.get("rows") or 0

    def apply(
        self,
        ordinary: Callable[[DataFrame], DataFrame],
        crowded: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``ordinary`` to groups that fit in one task and ``crowded`` to oversized ones; union the results."""
        df, skewed_keys = self._df, self._too_large
        if skewed_keys.is_empty:
            return ordinary(df)
        return ordinary(skewed_keys.attach(df, "left_anti")).unionByName(
            crowded(skewed_keys.attach(df, "left_semi"))
        )


def repartition_by_group(df: DataFrame, by: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by group, scaling the partition count with ``row_count`` to keep the rows per task constant.

    Groups must be small, and ``row_count`` may be an upper bound. With the session's fixed shuffle partition
    count, partitions would grow with the table. Adaptive query execution does not
    help here: it coalesces the partitions of a window or an aggregation, but never splits them.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(row_count / rows_per_task(spark))
    if num_partitions <= 1:
        return df.repartition(*by)
    min_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return df.repartition(max(num_partitions, min_partitions), *by)

"""Running totals within groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, zeroifnull

from rillgauge.operators.lookup import LookupTable
from rillgauge.runtime.scratch import materialise
from rillgauge.runtime.settings import max_group_rows, shuffle_partitions


def get_group_size_stats(df: DataFrame, by: Sequence[str]) -> Row:
    """Return the total row count (``rows``) and the size of the largest group (``largest``)."""
    return (
        df.groupBy(*by)
        .count()
        .agg(F.sum("count").alias("rows"), F.max("count").alias("largest"))
        .fillna(0)
        .first()
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    weights: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """For each integer column ``w`` in ``weights``, add ``w_through`` and ``w_total``.

    ``w_through`` is the group's cumulative sum including the current row, and ``w_total`` is the group total.
    A window sorts each group in one task, so it is used only after a count has shown that all
    groups are small. ``df`` is read more than once and its ``by`` columns must not be null. Pass the
    table's ``row_count``, if known, to skip the count and use it as an upper bound on group size.
    """
    spark = df.sparkSession
    sizes = (
        get_group_size_stats(df, by)
        if row_count is None
        else Row(rows=row_count, largest=row_count)
    )
    if sizes.largest <= max_group_rows(spark):
        return with_window_totals(df, by, order_by, weights)
    num_partitions = min(
        math.ceil(sizes.rows / max_group_rows(spark)), 4 * shuffle_partitions(spark)
    )
    return _with_range_partitioned_totals(df, by, order_by, weights, num_partitions)


def with_window_totals(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Add the columns of :func:`with_running_totals` using a window, for groups known to be small."""
    window = Window.partitionBy(*by).orderBy(*order_by)
    frames = {
        "through": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{w}_{suffix}": F.sum(w).over(frame)
            for w in weights
            for suffix, frame in frames.items()
        }
    )


def _with_range_partitioned_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    weights: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Range-partition the rows, compute totals within each partition, and add offsets from the other partitions.

    Spark resamples range boundaries on every evaluation, so the partitions are materialised before they are used
    twice. Only groups that span a boundary need an offset, so there are at most two offset rows per partition.
    """
    partitioned = materialise(
        df.repartitionByRange(num_partitions, *by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    slice_key = [*by, "_slice"]
    total_to_weight = {
        f"{weight}_{suffix}": weight
        for weight in weights
        for suffix in ("through", "total")
    }
    subtotals = partitioned.groupBy(*slice_key).agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    offsets = with_window_totals(subtotals, by, ["_slice"], weights).select(
        *slice_key,
        *(
            (col(total) - col(weight)).alias(f"_add_{total}")
            for total, weight in total_to_weight.items()
        ),
        count("*").over(Window.partitionBy(*by)).alias("_pieces"),
    )

    local_totals = with_window_totals(partitioned, slice_key, order_by, weights)
    global_totals = (
        (col(total) + zeroifnull(f"_add_{total}")).alias(total)
        for total in total_to_weight
    )
    return (
        LookupTable(offsets.filter("_pieces > 1"), slice_key)
        .attach(local_totals, "left")
        .select(*df.columns, *global_totals)
    )

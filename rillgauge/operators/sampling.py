"""Deterministic stratified sampling with a fixed sample size per stratum."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rillgauge.operators.lookup import LookupTable

_BUCKETS = 1 << 14


def sample_per_stratum(
    df: DataFrame, by: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows per stratum without replacement, adding ``draw_no`` and ``weight``.

    Uses systematic sampling: rows are ordered by a content hash and drawn at even intervals from a random start.
    Every row, including duplicates, has the same inclusion probability, and the result depends on neither row order
    nor partitioning. No full sort is needed: a first pass counts the rows per hash bucket, and only
    the buckets that contain a draw are shuffled and sorted.
    """
    data_columns = [name for name in df.columns if name not in by]
    row_hash = xxhash64(lit(seed), *df.columns)
    hashed = df.withColumn("_hash", row_hash).withColumn(
        "_bucket", pmod("_hash", _BUCKETS)
    )
    bucket_key = [*by, "_bucket"]
    stratum_size = col("_rows")
    row_count = col("_copies")

    buckets = (
        hashed.groupBy(*bucket_key)
        .agg(count("*").alias("_copies"))
        .withColumn("_rows", F.sum(row_count).over(Window.partitionBy(*by)))
        .withColumn(
            "_before",
            _exclusive_cumulative_sum(
                row_count, Window.partitionBy(*by).orderBy("_bucket")
            ),
        )
    )
    num_draws = least(stratum_size, lit(sample_size))
    start = pmod(xxhash64(lit(seed), *by), stratum_size)

    def count_draws_before(position: Column) -> Column:
        """Count the draws before ``position``. Draw ``i`` selects row ``(i * stratum_size + start) // num_draws``."""
        return call_function(
            "div", position * num_draws - start + stratum_size - 1, stratum_size
        )

    first_draw = count_draws_before(col("_before")) + 1
    last_draw = count_draws_before(col("_before") + row_count)
    sampled_buckets = LookupTable(
        buckets.filter(first_draw <= last_draw).drop("_copies"), bucket_key
    )
    bucket_window = Window.partitionBy(*bucket_key).orderBy("_hash", *data_columns)
    return (
        sampled_buckets.attach(hashed)
        .groupBy(*hashed.columns, "_rows", "_before")
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_before",
            col("_before") + _exclusive_cumulative_sum(row_count, bucket_window),
        )
        .withColumn(
            "draw_no",
            explode(when(first_draw <= last_draw, sequence(first_draw, last_draw))),
        )
        .select(
            *by,
            col("draw_no").cast("int"),
            *data_columns,
            (stratum_size / num_draws).alias("weight")
        )
    )


def _exclusive_cumulative_sum(column: Column, window: WindowSpec) -> Column:
    return (
        F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - column
    )

"""Session-level thresholds at which an operator switches from its simple plan to its large-scale plan.

These settings affect only how a result is computed, never the result itself.
"""

from pyspark.sql import SparkSession

MAX_BROADCAST_ROWS = "spark.rillgauge.maxBroadcastRows"
MAX_GROUP_ROWS = "spark.rillgauge.maxGroupRows"
ROWS_PER_TASK = "spark.rillgauge.rowsPerTask"
MAX_BATCH_BYTES = "spark.rillgauge.maxBatchBytes"


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for a broadcast join. Larger tables use a shuffle join."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "500000"))


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum group size for a single task. Larger groups are split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "250000"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the target rows per task for sorting or aggregating small groups. Larger inputs use more tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "250000"))


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a streaming micro-batch. A larger backlog is split into several batches."""
    return int(spark.conf.get(MAX_BATCH_BYTES, str(256 << 30)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

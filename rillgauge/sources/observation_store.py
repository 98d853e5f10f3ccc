"""Parquet table of all observations, partitioned by origin so that each source can be overwritten independently."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rillgauge.runtime import folders
from rillgauge.schemas import OBSERVATIONS_SCHEMA, to_ddl


def overwrite_origin_partition(
    observations_df: DataFrame, path: str, origin: str
) -> None:
    """Overwrite the partition for ``origin``, leaving the other partitions untouched.

    New files are staged and committed only once complete, so a failed job preserves the existing rows.
    """
    spark = observations_df.sparkSession
    partition_path = folders.join(path, f"origin={quote(origin, ' ')}")
    previous_files = folders.list_names(spark, partition_path)
    # A literal partition column lets the writer skip a sort.
    origin_df = observations_df.filter(col("origin") == origin).withColumn(
        "origin", lit(origin)
    )
    origin_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partitionBy="origin"
    )
    if previous_files and folders.list_names(spark, partition_path) == previous_files:
        # Dynamic overwrite skips partitions with no new rows, so clear this one explicitly.
        origin_df.drop("origin").limit(0).write.parquet(partition_path, "overwrite")


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Read the current contents of the observations table."""
    return spark.read.schema(to_ddl(OBSERVATIONS_SCHEMA)).parquet(folders.literal(path))

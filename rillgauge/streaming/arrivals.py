"""Streaming sources for input tables and download directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from rillgauge.runtime import folders
from rillgauge.runtime.settings import max_batch_bytes
from rillgauge.schemas import FILES_SCHEMA, Schema, to_ddl
from rillgauge.sources.files import (
    FILE_TABLE,
    filter_files_in_folder,
    has_file_table,
    scan_files,
)

# By default Spark ignores files more than a week older than the newest one, which could skip late-arriving copies.
_MAX_FILE_AGE = "365000d"


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: Schema
) -> DataFrame:
    """Stream rows from files as they arrive in ``<name>.parquet``, which must exist but may be empty."""
    if not folders.exists(spark, folders.join(data_dir, f"{name}.parquet")):
        raise FileNotFoundError(f"{data_dir} does not hold {name}.parquet.")
    # Use a glob pattern so that the path can also be a single file, which the file source would otherwise reject.
    pattern = folders.join(folders.literal(str(data_dir)), f"{{{name}.parquet}}")
    return _create_stream_reader(spark).schema(to_ddl(schema)).parquet(pattern)


def stream_downloads(
    spark: SparkSession, data_dir: str, folder: str, *suffixes: str
) -> DataFrame:
    """Stream a provider's files from the file table if it exists, otherwise from ``folder``."""
    if has_file_table(spark, data_dir):
        return filter_files_in_folder(
            stream_table(spark, data_dir, FILE_TABLE, FILES_SCHEMA), folder, *suffixes
        )
    return scan_files(_create_stream_reader(spark), data_dir, folder, *suffixes)


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes(spark), maxFileAge=_MAX_FILE_AGE
    )

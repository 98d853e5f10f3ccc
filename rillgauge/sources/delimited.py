"""Write tables as delimited text with a header, and read them back losslessly."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from rillgauge.functions.text import named
from rillgauge.operators.lookup import LookupTable
from rillgauge.runtime import folders
from rillgauge.schemas import Schema, to_ddl

log = logging.getLogger(__name__)

# Fields may contain line breaks, so output files are not splittable and their size must be capped.
MAX_ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}
_PARTITION_COLUMN = "parameter"


def write_delimited(df: DataFrame, path: str, compress: bool = False) -> None:
    """Write ``df`` as ``;``-separated UTF-8 text, overwriting existing output. Arrays are serialised as JSON.

    If ``compress`` is set, the files are gzipped. :func:`read_delimited` reads both formats.
    """
    _build_csv_writer(df).csv(path, compression="gzip" if compress else None)


def write_report(counts_df: DataFrame, path: str) -> None:
    """Write a small table of counts as a single file and log its path."""
    write_delimited(counts_df.repartition(1), path)
    log.info("Wrote a report to %s", path)


def read_delimited(spark: SparkSession, path: str, layout: Schema) -> DataFrame:
    """Read delimited output back losslessly, failing on any file that does not match the schema in ``layout``."""
    # Unquoted empty fields are read as the null token. A sentinel that matches no real value keeps "" an empty string.
    options = {
        **_CSV_OPTIONS,
        "nullValue": "\0null\0",
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    return spark.read.options(recursiveFileLookup=True, **options).csv(
        folders.literal(path), to_ddl(layout)
    )


def write_by_parameter(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write one sorted partition per ``param_code``, overwriting all existing partitions. Each keeps every column.

    The sort uses range partitioning, so a large parameter spans several files whose name order is the sort order.
    """
    sorted_df = df.withColumn(_PARTITION_COLUMN, col("param_code")).orderBy(
        _PARTITION_COLUMN, *order_by
    )
    _build_csv_writer(sorted_df).option("partitionOverwriteMode", "static").partitionBy(
        _PARTITION_COLUMN
    ).csv(path)


def read_by_parameter(spark: SparkSession, path: str, layout: Schema) -> DataFrame:
    """Read :func:`write_by_parameter` output, adding ``line_no``, the 1-based row number within each parameter."""
    df = read_delimited(spark, path, layout).select(
        "*",
        col("_metadata.file_name").alias("_file"),
        monotonically_increasing_id().alias("_read_order"),
    )
    file_key = ["param_code", "_file"]
    preceding_files = (
        Window.partitionBy("param_code")
        .orderBy("_file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        df.groupBy(*file_key)
        .count()
        .select(*file_key, F.sum("count").over(preceding_files).alias("_offset"))
    )
    file_row_no = row_number().over(
        Window.partitionBy(*file_key).orderBy("_read_order")
    )
    return (
        LookupTable(offsets_df, file_key)
        .attach(df)
        .select(*layout, (zeroifnull("_offset") + file_row_no).alias("line_no"))
    )


def _build_csv_writer(df: DataFrame) -> DataFrameWriter:
    serialised_df = df.withColumns(
        {
            f.name: to_json(named(f.name))
            for f in df.schema
            if isinstance(f.dataType, ArrayType)
        }
    )
    return serialised_df.write.mode("overwrite").options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
    )

"""Load downloaded files as a table of ``file_path``, ``modified_at`` and ``content``, and decode them in parallel."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rillgauge.runtime import folders
from rillgauge.schemas import FILES_SCHEMA, to_ddl

FILE_TABLE = "source_files"
OK = "ok"
EMPTY = "empty"
DAMAGED = "damaged"
UNPAIRED = "unpaired"

_ROWS_PER_BATCH = 256


def scan_files(
    reader: DataFrameReader | DataStreamReader, root: str, folder: str, *suffixes: str
) -> DataFrame:
    """Read the files directly in ``root/folder`` that end in one of ``suffixes``, with paths relative to ``root``."""
    files_df = (
        reader.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("pathGlobFilter", "*{" + ",".join(suffixes) + "}")
        .load(folders.literal(folders.join(root, folder)))
    )
    return files_df.select(
        concat(lit(folder + "/"), substring_index("path", "/", -1)).alias("file_path"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    )


def filter_files_in_folder(
    files_df: DataFrame, folder: str, *suffixes: str
) -> DataFrame:
    """Filter a file table to the files directly in ``folder`` that end in one of ``suffixes`` (case-sensitive)."""
    suffix_pattern = "|".join(map(re.escape, suffixes))
    path = col("file_path")
    return files_df.where(
        path.startswith(folder + "/")
        & path.rlike(rf"^{re.escape(folder)}/[^/]*({suffix_pattern})\z")
    )


def list_files(
    spark: SparkSession, path: str, pattern: str = "*", recursive: bool = True
) -> list[Row]:
    """List the ``path``, ``length`` and modification time of a file or a folder's data files, without opening them."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=recursive
    )
    return (
        reader.load(folders.literal(path))
        .select("path", "length", unix_micros("modificationTime"))
        .collect()
    )


def has_file_table(
    spark: SparkSession, data_dir: str, table_name: str = FILE_TABLE
) -> bool:
    """Return whether the downloads are packed into a single table, which avoids storing millions of small files."""
    return folders.exists(spark, folders.join(data_dir, f"{table_name}.parquet"))


def read_file_table(
    spark: SparkSession, data_dir: str, table_name: str = FILE_TABLE
) -> DataFrame:
    """Read a Parquet table of packed downloads."""
    return spark.read.parquet(
        folders.literal(folders.join(data_dir, f"{table_name}.parquet"))
    )


def read_downloads(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    *suffixes: str,
    missing_ok: bool = False,
) -> DataFrame:
    """Read one provider's files from the file table if it exists, otherwise from ``folder``."""
    if has_file_table(spark, data_dir):
        return filter_files_in_folder(
            read_file_table(spark, data_dir), folder, *suffixes
        )
    if missing_ok and not folders.exists(spark, folders.join(data_dir, folder)):
        return spark.createDataFrame([], to_ddl(FILES_SCHEMA))
    return scan_files(spark.read, data_dir, folder, *suffixes)


def decode_files(
    files_df: DataFrame, decode: Callable[[str, bytes], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply :func:`decode_rows` to the path and content of each file.

    Decoding costs far more per byte than scanning, so an input with few partitions is repartitioned across all cores.
    """
    contents_df = files_df.select("file_path", "content")
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if contents_df.rdd.getNumPartitions() < parallelism:
        contents_df = contents_df.repartition(parallelism, "file_path")
    return decode_rows(contents_df, decode, schema)


def decode_rows(
    df: DataFrame, decode: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Call ``decode`` on the executors with each row's column values, and return the yielded rows as a DataFrame.

    The Python worker streams output in small Arrow batches, so a large file is never held in memory twice.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                for rows in chunks(
                    decode(*(column[index].as_py() for column in batch.columns)),
                    _ROWS_PER_BATCH,
                ):
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(decode_batches, spark_schema)


def chunks(items: Iterable, size: int) -> Iterator[list]:
    """Yield consecutive lists of ``size`` items. The last list may be shorter."""
    iterator = iter(items)
    while chunk := list(islice(iterator, size)):
        yield chunk

"""Intermediate tables, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rillgauge.runtime import folders

_RUN_FOLDER = f"rillgauge-{uuid.uuid4().hex}"
_LOCAL_FOLDER_LOCK = threading.Lock()
_TABLE_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_TEMPORARY_TABLES: ContextVar[list[DataFrame] | None] = ContextVar(
    "temporary tables", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    with _LOCAL_FOLDER_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        return _get_local_temp_folder().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this run's scratch folder."""
    return folders.join(
        get_shared_folder(spark), _RUN_FOLDER, f"{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path."""
    return str(output_dir) if output_dir else new_scratch_path(spark, "output")


def materialise(df: DataFrame, split_by: str | None = None) -> DataFrame:
    """Compute ``df`` once and return it with its lineage truncated.

    Rows are written to Parquet rather than cached, so later reads benefit from column pruning and nothing is
    recomputed when an executor is lost. ``split_by`` partitions the output by a column to enable partition pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path, partitionBy=split_by
    )
    materialised_df = spark.read.schema(df.schema).parquet(folders.literal(path))
    _TABLE_FOLDERS[materialised_df] = path
    if (tracked_dfs := _TEMPORARY_TABLES.get()) is not None:
        tracked_dfs.append(materialised_df)
    return materialised_df


def materialise_with_counts(df: DataFrame, *metrics: Column) -> tuple:
    """Materialise ``df`` and return it with its row count and the sum of each metric, computed in the same pass."""
    sum_exprs = [
        F.sum(metric).alias(f"total_{n}") for n, metric in enumerate([lit(1), *metrics])
    ]
    observation = Observation()
    materialised_df = materialise(df.observe(observation, *sum_exprs))
    return materialised_df, *(
        observation.get.get(f"total_{n}") or 0 for n in range(len(sum_exprs))
    )


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialise`. Other DataFrames are ignored."""
    for df in dfs:
        if path := _TABLE_FOLDERS.pop(df, None):
            fs, hadoop_path = folders.resolve_hadoop_path(df.sparkSession, path)
            fs.delete(hadoop_path, True)


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, release the tables materialised inside the block, except those passed to the yielded function."""
    tracked_dfs: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        tracked_dfs.remove(df)
        return df

    token = _TEMPORARY_TABLES.set(tracked_dfs)
    try:
        yield keep
    finally:
        _TEMPORARY_TABLES.reset(token)
        release(*tracked_dfs)


def delete_scratch_folder(spark: SparkSession) -> None:
    """Delete this process's scratch folder. DataFrames that read from it become unusable."""
    fs, hadoop_path = folders.resolve_hadoop_path(
        spark, folders.join(get_shared_folder(spark), _RUN_FOLDER)
    )
    fs.delete(hadoop_path, True)


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the temporary folder used in local mode. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="rillgauge-", ignore_cleanup_errors=True)

"""DataFrame helpers shared by the corpus operators."""

import pickle
import uuid

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from rillgauge.operators.lookup import LookupTable


def sanitise_text(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting existing columns of the same name."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct_col)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its class definitions, so executors do not need the package installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def get_consistent_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, dropping null ids, non-binary values and conflicting labels."""
    return (
        labels_df.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter(isnotnull("doc_id") & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def hash_sample(df: DataFrame, key: Column, sample_size: int, seed: int) -> DataFrame:
    """Sample about ``sample_size`` rows uniformly by hashing ``key``. Returns all rows if ``df`` is no larger."""
    total = df.count()
    return (
        df
        if total <= sample_size
        else df.filter(pmod(xxhash64(lit(seed), key), lit(total)) < sample_size)
    )


def sample_labelled_docs(
    docs: DataFrame, labels_df: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids and join to ``docs``, returning ``doc_id``, ``text`` and ``label``."""
    candidates_df = hash_sample(labels_df, col("doc_id"), max_rows, seed)
    sampled_df = candidates_df.orderBy(xxhash64("doc_id")).limit(max_rows)
    return LookupTable(sampled_df, ["doc_id"]).attach(
        docs.select("doc_id", sanitise_text().alias("text"))
    )

"""Streaming sinks that process all available input and write each micro-batch exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from rillgauge.operators.reshape import keep_latest
from rillgauge.runtime import folders
from rillgauge.runtime.scratch import temporary_tables
from rillgauge.sources.stored_table import StoredTable

# Samples arrive years late and aggregates span all years, so no watermark can ever evict state. Use RocksDB to keep
# state on disk rather than on the heap, checkpoint only each batch's changes, and skip counting total state rows.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BATCHES_PER_SNAPSHOT = 16


def run_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart.

    Temporary tables created during a batch are removed when it ends.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        temporary_tables()(process_batch)
    )
    _run_available_now(stream.sparkSession, writer, checkpoint)


def append_to_parquet(
    stream: DataFrame, base_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append the stream to the Parquet table ``base_dir/name`` and return that table."""
    path = folders.join(base_dir, name)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    _run_available_now(stream.sparkSession, writer, get_checkpoint_path(base_dir, name))
    return stream.sparkSession.read.schema(stream.schema).parquet(folders.literal(path))


def upsert_aggregate(
    aggregate_df: DataFrame, keys: Sequence[str], base_dir: str, name: str
) -> DataFrame:
    """Upsert a streaming aggregate into ``base_dir/name`` and return that table. Batches write only changed rows."""
    table = StoredTable(
        aggregate_df.sparkSession,
        folders.join(base_dir, name),
        {**dict(aggregate_df.dtypes), "batch": "bigint"},
        merge=lambda df: keep_latest(df, keys, "batch"),
        fold_every=BATCHES_PER_SNAPSHOT,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            # Spark only updates its state store when the batch is computed, so evaluate it even if already committed.
            batch_df.write.format("noop").mode("append").save()
        table.apply(
            batch_id, batch_df.withColumn("batch", lit(batch_id).cast("bigint"))
        )

    run_foreach_batch(
        aggregate_df, get_checkpoint_path(base_dir, name), upsert_batch, "update"
    )
    return table.read().drop("batch")


def get_checkpoint_path(base_dir: str, name: str) -> str:
    """Return the checkpoint location of the stream that writes to ``base_dir/name``."""
    return folders.join(base_dir, "_checkpoints", name)


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> None:
    """Run the query to completion. It copies the session config on start, so the defaults are only set until then."""
    defaults = {
        key: value
        for key, value in _STATE_STORE_CONFIG.items()
        if spark.conf.get(key, None) is None
    }
    try:
        for key, value in defaults.items():
            spark.conf.set(key, value)
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for key in defaults:
            spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()

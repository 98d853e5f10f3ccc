"""An incremental Parquet table that applies each batch exactly once, at a cost proportional to the batch size."""

import json
from collections.abc import Callable, Iterable
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, to_date, unix_date, xxhash64, zeroifnull

from rillgauge.runtime import folders
from rillgauge.schemas import Schema, to_ddl

# Compaction includes an older segment only if it is at most this many times the total size of the newer ones.
_MAX_COMPACTION_RATIO = 4
_DAYS_PER_PARTITION = 512


class StoredTable:
    """A Parquet table that writes each batch to its own directory and commits it with an empty marker file.

    An interrupted run therefore leaves the previous snapshot readable, and a replayed batch is detected.
    Concurrent writers are not supported.

    Without ``merge`` the table is append-only. With it, batches are upserted: ``merge`` reduces the unioned rows to
    one per key, and each batch must have one row per key. Once ``fold_every`` recent segments of similar size have
    accumulated, they are compacted into one. This keeps the segment count low, and a small batch never triggers a
    rewrite of a large history.

    With ``dated_by``, a date or timestamp column, the table is partitioned and sorted by that date for
    :meth:`read_days`. Each batch is then scanned twice and only touches the partitions it has rows for.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        layout: Schema,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        fold_every: int = 16,
        dated_by: str | None = None,
    ):
        self._spark = spark
        self._folder = table_dir
        self._layout = layout
        self._merge = merge
        self._fold_every = fold_every
        self._dated_by = dated_by
        markers = folders.list_names(spark, folders.join(table_dir, "commits"))
        self._batches = [unquote(name.split(".", 1)[1]) for name in markers]
        state = (
            json.loads(folders.read_text(spark, self._state_file(len(markers) - 1)))
            if markers
            else {}
        )
        # Maps each partition to its segment directories and their sizes in bytes, oldest first.
        self._pieces: dict[str, dict[str, int]] = state.get("pieces", {})
        self.notes: dict = state.get("notes", {})

    def applied_batches(self) -> list[str]:
        """Return the IDs of the committed batches, oldest first."""
        return list(self._batches)

    def has_applied(self, batch_id: str | int) -> bool:
        """Return whether the batch has already been committed."""
        return str(batch_id) in self._batches

    def apply(
        self,
        batch_id: str | int,
        df: DataFrame | None,
        notes: dict | None = None,
        replace: bool = False,
    ) -> None:
        """Commit a batch, overwriting the table if ``replace`` is set. Already committed batches are skipped.

        ``notes`` replaces the table's metadata in the same commit, which lets a job record its input offset.
        """
        if self.has_applied(batch_id):
            return
        version = len(self._batches)
        segments = {} if replace else dict(self._pieces)
        added = {} if df is None else self._write(df, f"{version:010d}/batch")
        for partition, segment in added.items():
            segments[partition] = segments.get(partition, {}) | segment
        if to_compact := {
            name
            for partition in added
            for name in self._due_for_folding(segments[partition])
        }:
            compacted = self._write(
                self._merged(self._stacked(to_compact)), f"{version:010d}/folded"
            )
            for partition, segment in compacted.items():
                segments[partition] = {
                    k: v for k, v in segments[partition].items() if k not in to_compact
                } | segment

        state = {"pieces": segments, "notes": self.notes if notes is None else notes}
        folders.write_text(self._spark, self._state_file(version), json.dumps(state))
        marker = f"{version:010d}.{quote(str(batch_id), safe='')}"
        folders.create_marker(
            self._spark, folders.join(self._folder, "commits", marker)
        )
        self._batches.append(str(batch_id))
        self._pieces, self.notes = segments, state["notes"]

    def read(self) -> DataFrame:
        """Return a snapshot as of the last commit. Later batches do not affect the returned DataFrame."""
        df = self._stacked(
            name for segments in self._pieces.values() for name in segments
        )
        return (
            self._merged(df)
            if any(len(segments) > 1 for segments in self._pieces.values())
            else df.drop("_day")
        )

    def read_days(
        self,
        dates_df: DataFrame,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the rows of a date-partitioned table whose dates occur in ``dates_df``, pruning other partitions.

        ``prefilter`` can filter out additional keys before the segments are merged.
        """
        days = [
            day
            for (day,) in self._with_day(dates_df).select("_day").distinct().collect()
        ]
        partitions = {f"span={day // _DAYS_PER_PARTITION}" for day in days}
        segments_df = self._stacked(
            name for partition in partitions for name in self._pieces.get(partition, ())
        )
        return self._merged(
            prefilter(
                segments_df.filter(f"_day IN ({', '.join(map(str, days)) or 'NULL'})")
            )
        )

    def superseded_folders(self) -> list[str]:
        """List the directories superseded by compaction. They can be deleted once no reader uses an older snapshot."""
        live = {
            int(name.split("/")[0])
            for segments in self._pieces.values()
            for name in segments
        }
        return [
            self._data_folder(f"{ver:010d}")
            for ver in range(len(self._batches) - 1)
            if ver not in live
        ]

    def _due_for_folding(self, segments: dict[str, int]) -> list[str]:
        candidates, total_bytes = [], 0
        for name, size in reversed(segments.items()):
            if candidates and size > _MAX_COMPACTION_RATIO * total_bytes:
                break
            candidates.append(name)
            total_bytes += size
        return candidates if len(candidates) >= max(2, self._fold_every) else []

    def _write(self, df: DataFrame, name: str) -> dict[str, dict[str, int]]:
        """Write ``df`` and return the new segment's name and size for each partition written."""
        path = self._data_folder(name)
        df = df.select(*self._layout)
        get_size = partial(folders.size_in_bytes, self._spark)
        if not self._dated_by:
            df.write.parquet(path, "overwrite")
            return {"": {name: get_size(path)}}
        dated_df = self._with_day(df).withColumn(
            "span", floor(col("_day") / _DAYS_PER_PARTITION)
        )
        # Include a row hash in the sort key so that a skewed day can be spread across several tasks.
        writer = dated_df.orderBy("span", "_day", xxhash64(*self._layout)).write
        writer.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", partitionBy="span"
        )
        partitions = (
            entry
            for entry in folders.list_names(self._spark, path)
            if entry.startswith("span=")
        )
        return {
            partition: {f"{name}/{partition}": get_size(folders.join(path, partition))}
            for partition in partitions
        }

    def _with_day(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_day", zeroifnull(unix_date(to_date(self._dated_by))))

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._merge(df.drop("_day")) if self._merge else df.drop("_day")

    def _stacked(self, segment_names: Iterable[str]) -> DataFrame:
        paths = [
            folders.literal(self._data_folder(name)) for name in sorted(segment_names)
        ]
        return self._spark.read.schema(to_ddl({**self._layout, "_day": "int"})).parquet(
            *paths
        )

    def _data_folder(self, name: str) -> str:
        return folders.join(self._folder, "data", name)

    def _state_file(self, version: int) -> str:
        return self._data_folder(f"{version:010d}/state.json")

"""Tests that streaming jobs match a single batch run, despite incremental input and injected failures."""

import os
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rillgauge.plans.climatology_sql import REJECTED_OBSERVATIONS
from rillgauge.plans.preparation_sql import WATERBASE_READINGS
from rillgauge.runtime import settings
from rillgauge.sources.stored_table import StoredTable
from rillgauge.streaming import jobs, sinks
from tests.expected_results import EXPECTED_SQL
from tests.file_builders import (
    build_zip_archive,
    build_data_row,
    build_data_sheet,
    build_metadata_sheets,
    write_download_files,
    build_workbook,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    session_settings,
    stop,
)

TEN_YEARS_SECONDS = 10 * 365 * 24 * 3600


class StreamSimulator:
    """Simulate a file stream by splitting one table randomly into three files, delivered with decreasing mtimes."""

    def __init__(self, source_dir: str, work_dir: Path, table: str):
        self.data_dir = shutil.copytree(
            source_dir, work_dir / "data", ignore=shutil.ignore_patterns(f"{table}.*")
        )
        self.output_dir = work_dir / "out"
        self._table_dir = self.data_dir / f"{table}.parquet"
        self._table_dir.mkdir()
        rows = pq.read_table(Path(source_dir) / f"{table}.parquet")
        shuffled_indices = random.Random(2).sample(range(len(rows)), len(rows))
        self._parts = [rows.take(shuffled_indices[start::3]) for start in range(3)]

    def deliver(self, num_files: int = 1) -> None:
        for _ in range(num_files):
            path = self._table_dir / f"part-{len(self._parts)}.parquet"
            pq.write_table(self._parts.pop(), path)
            os.utime(path, (0, (len(self._parts) + 1) * TEN_YEARS_SECONDS))

    def run(self, spark, job):
        with session_settings(spark, {settings.MAX_BATCH_BYTES: 1}):
            return job(spark, str(self.data_dir), str(self.output_dir))


def inject_failure_after_first_write(patch):
    """Fail after the micro-batch is written to one table, so Spark never commits it and replays it on restart."""
    original_apply = StoredTable.apply
    patch.setattr(StoredTable, "apply", lambda *args: stop(original_apply(*args)))


def run_with_restart(spark, monkeypatch, simulator, job):
    simulator.deliver()
    simulator.run(spark, job)
    simulator.deliver(2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        inject_failure_after_first_write(patch)
        simulator.run(spark, job)
    return simulator.run(spark, job)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_monthly_climatology, "river_observations"),
        (jobs.stream_limit_alerts, "river_observations"),
        (jobs.stream_delivery_quality, "source_observations"),
    ],
)
def test_aggregates_are_correct_after_restart(
    spark, awkward_data, tmp_path, monkeypatch, job, table
):
    monkeypatch.setattr(sinks, "BATCHES_PER_SNAPSHOT", 2)
    result = run_with_restart(
        spark, monkeypatch, StreamSimulator(awkward_data, tmp_path, table), job
    )
    assert_matches_sql(result, awkward_data, EXPECTED_SQL[job.__name__])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_redelivered_results_are_deduplicated_across_runs(
    spark, awkward_data, tmp_path, monkeypatch
):
    simulator = StreamSimulator(awkward_data, tmp_path, "waterbase_observations")
    result = run_with_restart(
        spark, monkeypatch, simulator, jobs.stream_prepare_waterbase
    )
    assert_matches_sql(result, awkward_data, EXPECTED_SQL["stream_prepare_waterbase"])

    unparseable_dates_sql = f"""
        SELECT result_id, phenomenon_time_sampling_date AS text FROM ({WATERBASE_READINGS})
        WHERE parameter_water_body_category = 'RW' AND text NOTNULL AND date ISNULL
    """
    quarantine_table = StoredTable(
        spark,
        str(simulator.output_dir / "quarantine"),
        {"result_id": "bigint", "text": "string"},
    )
    assert_matches_sql(quarantine_table.read(), awkward_data, unparseable_dates_sql)


def test_each_record_is_harmonised_or_quarantined_exactly_once(
    spark, awkward_data, tmp_path
):
    simulator = StreamSimulator(awkward_data, tmp_path, "source_observations")
    simulator.deliver()
    simulator.run(spark, jobs.stream_harmonise)
    # Delete the commit log so Spark treats the first micro-batch as uncommitted and replays it.
    for commit_file in simulator.output_dir.glob("_checkpoints/*/commits/*"):
        commit_file.unlink()
    simulator.deliver(2)
    assert_matches_sql(
        simulator.run(spark, jobs.stream_harmonise),
        awkward_data,
        EXPECTED_SQL["stream_harmonise"],
    )

    quarantine_df = spark.read.parquet(str(simulator.output_dir / "quarantine"))
    rejected_df = quarantine_df.select(
        "origin", "station_id", "param_code", "date", "value", "reason"
    )
    assert_matches_sql(rejected_df, awkward_data, REJECTED_OBSERVATIONS)
    assert (simulator.output_dir / "harmonised" / "parameter=pH").is_dir()


def test_downloaded_workbooks_are_ingested_exactly_once(spark, tmp_path, monkeypatch):
    # Synthetic exports; the truncated workbook and the empty archive are intentionally invalid.
    workbook = build_workbook(
        {
            **build_metadata_sheets(),
            "Data": build_data_sheet(build_data_row(), build_data_row()),
        }
    )
    data_dir = write_download_files(
        tmp_path / "in", {"gemstat/a.xls": workbook, "gemstat/a.txt": workbook}
    )
    output_dir = tmp_path / "out"
    jobs.stream_workbook_intake(spark, data_dir, str(output_dir))

    new_files = {
        "gemstat/b.zip": build_zip_archive({"b.xls": workbook}),
        "gemstat/cut.xls": workbook[:-9],
        "gemstat/empty.zip": build_zip_archive({}),
    }
    write_download_files(tmp_path / "in", {**new_files, "gemstat/old/c.xls": workbook})
    os.utime(tmp_path / "in" / "gemstat" / "b.zip", (0, TEN_YEARS_SECONDS))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        inject_failure_after_first_write(patch)
        jobs.stream_workbook_intake(spark, data_dir, str(output_dir))

    assert_same_rows(
        jobs.stream_workbook_intake(spark, data_dir, str(output_dir)).drop(
            "modified_at"
        ),
        [
            ("gemstat/a.xls", "loaded", 4, 2),
            ("gemstat/b.zip", "loaded", 4, 2),
            ("gemstat/cut.xls", "failed", 0, 0),
            ("gemstat/empty.zip", "failed", 0, 0),
        ],
    )
    assert (
        StoredTable(spark, str(output_dir / "rows"), {"file_path": "string"})
        .read()
        .count()
        == 4
    )


def test_ingestion_log_lists_every_sample_workbook(spark, sample_data, tmp_path):
    ingestion_log_df = jobs.stream_workbook_intake(spark, sample_data, str(tmp_path))
    workbook_files_sql = r"SELECT file_path, modified_at FROM source_files WHERE file_path SIMILAR TO 'gemstat/[^/]*\.(xls|zip)'"
    assert_same_rows(
        ingestion_log_df.select("file_path", "modified_at"),
        run_sql(sample_data, workbook_files_sql),
    )

    stored_df = StoredTable(
        spark, str(tmp_path / "rows"), {"file_path": "string"}
    ).read()
    logged_counts_df = ingestion_log_df.filter("data_rows > 0").select(
        "file_path", "data_rows"
    )
    assert_same_rows(stored_df.groupBy("file_path").count(), logged_counts_df)


def test_stream_raises_when_source_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="source_observations"):
        jobs.stream_delivery_quality(spark, str(tmp_path))

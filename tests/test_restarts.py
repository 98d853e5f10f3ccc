"""Tests for failure recovery and idempotent replay of stored tables and staged jobs. All failures are injected."""

import shutil
from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from rillgauge import schemas
from rillgauge.plans import maintenance, rebuild
from rillgauge.plans.maintenance_sql import CLIMATOLOGY_WITH_LAST_DELIVERY
from rillgauge.plans.rebuild_sql import NORMALISED_FROM_RAW_TABLES
from rillgauge.runtime import folders
from rillgauge.runtime.stages import run_stage
from rillgauge.sources.observation_store import (
    read_observations,
    overwrite_origin_partition,
)
from rillgauge.sources.stored_table import StoredTable
from tests.support import (
    SimulatedFailure,
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    create_df,
    observation,
    observations,
    collect_rows,
    write_input_table,
    stop,
)

TOTALS_SCHEMA = {"key": "string", "n": "bigint"}


def create_totals_table(spark, table_dir, compact_every=1):
    return StoredTable(
        spark,
        str(table_dir),
        TOTALS_SCHEMA,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        compact_every,
    )


@pytest.mark.parametrize(("fold_every", "superseded"), [(1, 3), (3, 2), (10, 0)])
def test_batches_are_applied_exactly_once_for_any_compaction_interval(
    spark, tmp_path, fold_every, superseded
):
    assert create_totals_table(spark, tmp_path).read().count() == 0
    for batch_id in ("a", "b.1/2", "a", "c", "d", "b.1/2"):
        create_totals_table(spark, tmp_path, fold_every).apply(
            batch_id, create_df(spark, TOTALS_SCHEMA, [("all", 1), (batch_id, 1)])
        )
    table = create_totals_table(spark, tmp_path, fold_every)
    assert_same_rows(
        table.read(), [("all", 4), ("a", 1), ("b.1/2", 1), ("c", 1), ("d", 1)]
    )
    assert len(table.superseded_folders()) == superseded


def test_failure_before_commit_marker_preserves_previous_state(
    spark, tmp_path, monkeypatch
):
    batch_df = create_df(spark, TOTALS_SCHEMA, [("all", 1)])
    create_totals_table(spark, tmp_path).apply("first", batch_df)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(folders, "create_marker", stop)
        create_totals_table(spark, tmp_path).apply("second", batch_df)

    table = create_totals_table(spark, tmp_path)
    previous_df = table.read()
    table.apply("second", batch_df)
    assert (collect_rows(previous_df), collect_rows(table.read())) == (
        [("all", 1)],
        [("all", 2)],
    )


def test_incremental_merge_processes_only_new_deliveries(spark, awkward_data, tmp_path):
    data_dir = shutil.copytree(awkward_data, tmp_path / "data")
    output_dir = tmp_path / "out"
    deliveries = pq.read_table(data_dir / "source_observations.parquet")
    for year in (2014, 2019, 2030):
        deliveries_to_date = deliveries.filter(
            pc.field("delivered_at") < datetime(year, 1, 1)
        )
        pq.write_table(deliveries_to_date, data_dir / "source_observations.parquet")
        maintenance.incremental_climatology_merge(spark, str(data_dir), str(output_dir))

    mtimes_before = get_file_mtimes(output_dir)
    replayed_df = maintenance.incremental_climatology_merge(
        spark, str(data_dir), str(output_dir)
    )
    assert_matches_sql(replayed_df, awkward_data, CLIMATOLOGY_WITH_LAST_DELIVERY)
    assert get_file_mtimes(output_dir) == mtimes_before
    with pytest.raises(ValueError, match="twice"):
        maintenance.incremental_climatology_merge(
            spark, str(data_dir), str(output_dir), periods=[(None, None)]
        )


def test_late_arriving_versions_do_not_overwrite_newer_results_or_undo_withdrawals(
    spark, tmp_path
):
    def upsert_version(year, status, value, result_id=1):
        version = {
            "result_id": result_id,
            "reported_at": datetime(year, 1, 1),
            "record_status": status,
        }
        duplicate_rows = [{**version, "result_observed_value": value}] * 2
        write_input_table(
            tmp_path,
            "waterbase_observations",
            schemas.WATERBASE_RESULTS_SCHEMA,
            duplicate_rows,
        )
        active_df = maintenance.upsert_waterbase_results(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return [row.value for row in active_df.orderBy("result_id").collect()]

    assert upsert_version(2012, "corrected", 2.0) == [2.0]
    assert upsert_version(2001, "submitted", 1.0) == [2.0]
    assert upsert_version(2018, "withdrawn", 2.0) == []
    assert upsert_version(2013, "corrected", 3.0) == []
    assert upsert_version(2019, None, None) == [None]
    assert upsert_version(2011, "submitted", 5.0, result_id=2) == [None, 5.0]


def test_overwriting_origin_partition_leaves_other_partitions_unchanged(
    spark, tmp_path
):
    def read_stored_rows():
        return sorted(
            collect_rows(
                read_observations(spark, str(tmp_path)).select("origin", "value")
            )
        )

    for origin in "AB":
        overwrite_origin_partition(
            observations(spark, [observation(1.0), observation(2.0, origin="B")]),
            str(tmp_path),
            origin,
        )
    mtimes_before = get_file_mtimes(tmp_path / "origin=B")

    error_expr = raise_error("made-up failure").cast("string")
    failing_df = (
        observations(spark, [observation(9.0)])
        .repartition(2)
        .withColumn("unit", error_expr)
    )
    with pytest.raises(Exception, match="made-up failure"):
        overwrite_origin_partition(failing_df, str(tmp_path), "A")
    assert read_stored_rows() == [("A", 1.0), ("B", 2.0)]

    for _ in range(2):
        overwrite_origin_partition(
            observations(spark, [observation(3.0)]), str(tmp_path), "A"
        )
        assert read_stored_rows() == [("A", 3.0), ("B", 2.0)]
    overwrite_origin_partition(observations(spark, []), str(tmp_path), "A")
    assert read_stored_rows() == [("B", 2.0)]
    assert get_file_mtimes(tmp_path / "origin=B") == mtimes_before


def test_stage_reruns_after_failure_or_input_change(spark, tmp_path):
    build_calls, stage_dir = [], str(tmp_path)
    first_run = run_stage(spark, stage_dir, "old inputs", build_calls.append)
    assert run_stage(spark, stage_dir, "old inputs", build_calls.append) == first_run
    assert len(build_calls) == 1

    with pytest.raises(SimulatedFailure):
        run_stage(spark, stage_dir, "new inputs", stop)
    assert run_stage(spark, stage_dir, "old inputs", build_calls.append) != first_run
    assert len(build_calls) == 2


def test_full_rebuild_reruns_only_incomplete_and_stale_stages(
    spark, awkward_data, tmp_path, monkeypatch
):
    data_dir = shutil.copytree(awkward_data, tmp_path / "data")
    stages_dir = tmp_path / "stages"

    def run_rebuild():
        return rebuild.rebuild_normalised_with_restart(
            spark, str(data_dir), str(tmp_path)
        )

    def verify_rebuild_and_get_written_stages():
        mtimes_before = {
            name: get_file_mtimes(stages_dir / name) for name in rebuild.STAGE_TABLES
        }
        assert_matches_sql(run_rebuild(), data_dir, NORMALISED_FROM_RAW_TABLES)
        return [
            name
            for name, mtimes in mtimes_before.items()
            if mtimes != get_file_mtimes(stages_dir / name)
        ]

    def fail_after_partial_write(df, path):
        df.filter("origin = 'GLORICH'").write.parquet(path)
        raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(rebuild, "write_table", fail_after_partial_write)
        run_rebuild()
    assert verify_rebuild_and_get_written_stages() == ["harmonised", "normalised"]
    assert verify_rebuild_and_get_written_stages() == []
    write_input_table(
        data_dir, "trim_limits", schemas.TRIM_LIMITS_SCHEMA, [(1, "pH", 5.0)]
    )
    assert verify_rebuild_and_get_written_stages() == ["normalised"]

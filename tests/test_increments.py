"""Test that incremental jobs process late-arriving rows and that I/O scales with batch size. All data is synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rillgauge import schemas
from rillgauge.plans import climatology, maintenance
from rillgauge.sources.stored_table import StoredTable
from rillgauge.streaming import jobs
from tests.awkward_tables import TABLE_SCHEMAS
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    observation,
    write_input_table,
)

PARAMETER_MAPPINGS = [
    ("NITRATE", origin, 1.0, 1.0, "mg/l", "NITRATE", "Nitrate") for origin in "AB"
]


def delivery(value, delivered_at, origin="A"):
    return observation(value, "2001-01-15", origin=origin, delivered_at=delivered_at)


def make_waterbase_version(result_id, year):
    return (
        "s1",
        "RW",
        "c",
        "2001-02-03",
        result_id / 7,
        "mg/l",
        False,
        None,
        result_id,
        None,
        datetime(year, 3, 1),
    )


def list_new_parquet_files(directory, mtimes_before):
    return [
        path
        for path in get_file_mtimes(directory).keys() - mtimes_before.keys()
        if path.suffix == ".parquet"
    ]


@pytest.fixture
def partitions_read(monkeypatch):
    """Record the partition directories read through `StoredTable.read_days`."""
    partitions = set()
    original_read_days = StoredTable.read_days

    def spy_read_days(*args):
        df = original_read_days(*args)
        partitions.update(
            path.split("/")[-2] for path in df.inputFiles() if "span=" in path
        )
        return df

    monkeypatch.setattr(StoredTable, "read_days", spy_read_days)
    return partitions


@pytest.mark.parametrize("rewritten", [False, True], ids=["new_file", "rewritten_file"])
def test_climatology_merge_includes_late_rows_with_equal_or_older_timestamps(
    spark, tmp_path, rewritten
):
    initial_rows = [
        delivery(1.0, datetime(2005, 1, 3)),
        delivery(2.0, datetime(2018, 6, 4)),
    ]
    late_rows = [
        delivery(6.0, datetime(2018, 6, 4)),
        delivery(5.0, datetime(2018, 6, 3), "B"),
    ]
    table_dir = tmp_path / "source_observations.parquet"
    output_dir = tmp_path / "out"
    write_input_table(
        tmp_path, "crosswalk", schemas.CROSSWALK_SCHEMA, PARAMETER_MAPPINGS
    )
    write_input_table(table_dir, "a", schemas.DELIVERIES_SCHEMA, initial_rows)
    maintenance.incremental_climatology_merge(spark, str(tmp_path), str(output_dir))

    mtimes_before = get_file_mtimes(output_dir)
    write_input_table(
        table_dir,
        "a" if rewritten else "b",
        schemas.DELIVERIES_SCHEMA,
        initial_rows * rewritten + late_rows,
    )
    merged_df = maintenance.incremental_climatology_merge(
        spark, str(tmp_path), str(output_dir)
    )
    assert_same_rows(
        merged_df.select("origin", "count", "mean"), [("A", 3, 3.0), ("B", 1, 5.0)]
    )
    assert_same_rows(
        merged_df.drop("last_delivered_at"),
        climatology.monthly_climatology(spark, str(tmp_path)),
    )
    assert {
        path.relative_to(output_dir).parts[1]
        for path in list_new_parquet_files(output_dir, mtimes_before)
    } == {"2017-until-end"}


def test_non_contiguous_periods_raise(spark, tmp_path):
    with pytest.raises(ValueError, match="gap"):
        maintenance.incremental_climatology_merge(
            spark, str(tmp_path), periods=[(None, 2010), (2011, None)]
        )


def test_small_upserts_do_not_reread_or_rewrite_history(spark, tmp_path, monkeypatch):
    table_dir = tmp_path / "waterbase_observations.parquet"
    output_dir = tmp_path / "out"

    def upsert():
        return maintenance.upsert_waterbase_results(
            spark, str(tmp_path), str(output_dir), periods=[(None, None)]
        )

    write_input_table(
        table_dir,
        "history",
        schemas.WATERBASE_RESULTS_SCHEMA,
        [make_waterbase_version(n, 2012) for n in range(100_000)],
    )
    upsert()
    mtimes_before = get_file_mtimes(output_dir)
    original_read = maintenance.TableSnapshot.read
    files_read = []
    monkeypatch.setattr(
        maintenance.TableSnapshot,
        "read",
        lambda self, files: files_read.extend(files) or original_read(self, files),
    )
    for n in range(4):
        write_input_table(
            table_dir,
            f"late-{n}",
            schemas.WATERBASE_RESULTS_SCHEMA,
            [make_waterbase_version(n, 2013)],
        )
        active_df = upsert()

    assert_same_rows(
        active_df.groupBy(F.year("reported_at")).count(), [(2012, 99_996), (2013, 4)]
    )
    assert len(files_read) == 4 and all("late-" in file for file in files_read)
    written_bytes, history_bytes = (
        sum(p.stat().st_size for p in paths)
        for paths in (list_new_parquet_files(output_dir, mtimes_before), mtimes_before)
    )
    assert written_bytes < history_bytes / 20


def test_late_reading_reads_and_rewrites_only_its_date_partition(
    spark, tmp_path, partitions_read
):
    table_dir = tmp_path / "river_observations.parquet"
    output_dir = tmp_path / "out"
    write_input_table(
        tmp_path, "trim_limits", schemas.TRIM_LIMITS_SCHEMA, [(1, "NITRATE", 5.0)]
    )
    history_rows = [
        observation(9.0 if year % 2 else 1.0, date(year, 1, 15))
        for year in range(1990, 2020)
    ]
    write_input_table(table_dir, "history", schemas.OBSERVATIONS_SCHEMA, history_rows)
    jobs.stream_limit_alerts(spark, str(tmp_path), str(output_dir))

    mtimes_before = get_file_mtimes(output_dir)
    partitions_read.clear()
    write_input_table(
        table_dir,
        "late",
        schemas.OBSERVATIONS_SCHEMA,
        [observation(7.0, date(2000, 1, 15))],
    )
    alerts_df = jobs.stream_limit_alerts(spark, str(tmp_path), str(output_dir))
    assert_same_rows(
        alerts_df.groupBy("readings", "exceedances", "max_value").count(),
        [(1, 1, 9.0, 15), (2, 1, 7.0, 1)],
    )
    assert len(partitions_read) == 1
    assert {
        path.parent.name for path in list_new_parquet_files(output_dir, mtimes_before)
    } == partitions_read


def test_small_waterbase_batch_reads_only_its_report_date_partitions(
    spark, tmp_path, partitions_read
):
    table_dir = tmp_path / "waterbase_observations.parquet"
    output_dir = tmp_path / "out"
    write_input_table(
        tmp_path,
        "waterbase_sites",
        TABLE_SCHEMAS["waterbase_sites"],
        [("s1", "Surface", 1.0, 2.0)],
    )
    write_input_table(
        tmp_path,
        "code_lists",
        TABLE_SCHEMAS["code_lists"],
        [("Waterbase", "c", "Calcium")],
    )
    write_input_table(
        table_dir,
        "history",
        schemas.WATERBASE_RESULTS_SCHEMA,
        [make_waterbase_version(year, year) for year in range(1990, 2020)],
    )
    jobs.stream_prepare_waterbase(spark, str(tmp_path), str(output_dir))

    mtimes_before = get_file_mtimes(output_dir)
    partitions_read.clear()
    write_input_table(
        table_dir,
        "late",
        schemas.WATERBASE_RESULTS_SCHEMA,
        [make_waterbase_version(2000, 2000), make_waterbase_version(7, 2000)],
    )
    assert (
        jobs.stream_prepare_waterbase(spark, str(tmp_path), str(output_dir)).count()
        == 31
    )
    assert len(partitions_read) == 1
    assert {
        path.parent.name
        for path in list_new_parquet_files(output_dir / "seen", mtimes_before)
    } == partitions_read

"""Test the partitioning and file format of prepared readings passed to the cleaning stage. All data is synthetic."""

import gzip
from itertools import groupby

import pytest
from pyspark.sql.functions import spark_partition_id

from rillgauge import schemas
from rillgauge.plans import inputs, preparation, rebuild
from rillgauge.providers.source import deduplicate_by_station
from rillgauge.runtime import settings
from tests.support import (
    NAN,
    assert_same_rows,
    create_df,
    read_published_rows,
    collect_rows,
    session_settings,
)

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SOURCES = (
    preparation.gemstat_source,
    preparation.glorich_source,
    preparation.waterbase_source,
)


def test_rebuild_writes_lossless_gzip_intermediates_and_publishes_plain_text(
    spark, awkward_data, tmp_path
):
    monthly_df = rebuild.rebuild_climatology(spark, awkward_data, str(tmp_path))
    for name in rebuild.LENIENT_PREPARATIONS:
        part_files = (tmp_path / name / "observations").glob("part-*")
        headers = {
            gzip.decompress(path.read_bytes()).decode().split("\n")[0]
            for path in part_files
        }
        assert headers == {";".join(schemas.OBSERVATIONS_SCHEMA)}

    expected = [
        row
        for source in SOURCES
        for row in collect_rows(source(spark, awkward_data).observations())
    ]
    assert_same_rows(
        inputs.load_prepared_observations(spark, str(tmp_path)), expected, tolerance=0
    )
    assert (
        len(read_published_rows(tmp_path / "climatology" / "monthly"))
        == monthly_df.count()
        > 0
    )


@pytest.mark.parametrize("source", [*SOURCES, preparation.strict_gemstat_source])
def test_readings_are_clustered_by_station(spark, awkward_data, source):
    with session_settings(spark, NO_COALESCE_CONFIG):
        station_ids = collect_rows(
            source(spark, awkward_data).readings.select("station_id")
        )
    assert len(list(groupby(station_ids))) == len(set(station_ids)) > 1


def test_deduplication_splits_only_skewed_stations_across_partitions(spark):
    row_counts = {"busy": 200, None: 200} | {f"s{i}": 5 for i in range(100)}
    distinct_rows = [
        (station, float(value))
        for station, count in row_counts.items()
        for value in range(count)
    ]
    missing_value_rows = [
        (station, value) for station in row_counts for value in (None, NAN)
    ]
    df = create_df(
        spark, "station string, value double", distinct_rows * 2 + missing_value_rows
    )
    with session_settings(
        spark,
        {
            **NO_COALESCE_CONFIG,
            settings.MAX_GROUP_ROWS: 50,
            settings.ROWS_PER_TASK: 100,
        },
    ):
        rows = collect_rows(
            deduplicate_by_station(df, "station", "value").select(
                "*", spark_partition_id()
            )
        )

    assert_same_rows(
        [row[:2] for row in rows],
        distinct_rows + [(station, None) for station in row_counts],
    )
    partitions_by_station = {
        station: {pid for row_station, _, pid in rows if row_station == station}
        for station in row_counts
    }
    assert {
        station for station in row_counts if len(partitions_by_station[station]) > 1
    } == {"busy", None}
    assert (
        len(
            {
                pid
                for partition_ids in partitions_by_station.values()
                if len(partition_ids) == 1
                for pid in partition_ids
            }
        )
        > 15
    )

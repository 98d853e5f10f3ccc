"""Tests for the input files and side outputs of the batch jobs. The edge-case strings are synthetic."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from rillgauge import schemas
from rillgauge.catalogue import JOBS
from rillgauge.operators.cleaning import MissingColumnsError
from rillgauge.operators.monthly import filter_stable_groups
from rillgauge.plans import climatology, outliers, preparation, transforms
from rillgauge.sources import delimited
from tests.awkward_tables import TABLE_SCHEMAS
from tests.support import (
    INF,
    assert_same_rows,
    create_df,
    observation,
    observations,
    read_published_rows,
    collect_rows,
    write_input_table,
    session_settings,
)

EDGE_CASE_TEXTS = [
    "a;b",
    '"',
    '""',
    'a"',
    "a\\",
    " x ",
    " ",
    "a\nb",
    "a\r\nb",
    "\r",
    "#a",
    "é😀",
    "NA",
    "\0",
    "",
    None,
]


def test_delimited_output_round_trips_exactly(spark, tmp_path):
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0, INF, -INF, None]
    rows = [
        observation(1.0, station_id=text, unit=text, origin=text)
        for text in EDGE_CASE_TEXTS
    ]
    rows += [
        observation(number, day)
        for number in numbers
        for day in (date(15, 2, 3), date(1582, 10, 10), None)
    ]
    df = observations(spark, rows)
    path = str(tmp_path / "out [1]")
    delimited.write_delimited(df, path)
    delimited.write_delimited(df, path)
    assert_same_rows(
        delimited.read_delimited(spark, path, schemas.OBSERVATIONS_SCHEMA),
        df,
        tolerance=0,
    )


def test_write_by_parameter_preserves_order_across_files_and_overwrites_old_output(
    spark, tmp_path, monkeypatch
):
    schema = {"param_code": "string", "id": "bigint"}
    delimited.write_by_parameter(
        create_df(spark, schema, [("GONE", 1)]), str(tmp_path), ["id"]
    )

    monkeypatch.setattr(delimited, "MAX_ROWS_PER_FILE", 40)
    df = spark.range(1000).select(
        when(col("id") < 900, "BIG").otherwise("007").alias("param_code"), "id"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        delimited.write_by_parameter(df.repartition(5), str(tmp_path), ["id"])

    assert sorted(
        partition_dir.name for partition_dir in tmp_path.glob("parameter=*")
    ) == ["parameter=007", "parameter=BIG"]
    assert read_published_rows(tmp_path / "parameter=BIG") == [
        ("BIG", str(i)) for i in range(900)
    ]
    assert_same_rows(
        delimited.read_by_parameter(spark, str(tmp_path), schema),
        df.withColumn("line_no", col("id") % 900 + 1),
    )


def test_monthly_climatology_from_manually_maintained_csv_files(spark, tmp_path):
    (tmp_path / "crosswalk.csv").write_text(
        "param_code;origin;divisor;multiplier;new_unit;new_code;new_desc\n"
        "TP;A;1000;30;mg/l;TP;Phosphorus\nTP;B;1;1;mg/l;TP;Phosphorus\nACID;B;1;1;;pH;Acidity\n"
    )
    source_lines = [
        "50;10;2001-01-10;a1;TP;x;100;µmol/l;A",
        "50;10;2002-01-20;a1;TP;x;200;µmol/l;A",
        "50;10;2002-02-30;a1;TP;x;150;µmol/l;A",
        "50;10;2002-02-11;a1;TP;x;0;µmol/l;A",
        "51;10;2001-01-10;b1;TP;x;1;mg/l;B",
        "51;10;2001-1-11;b1;TP;x;3;mg/l;B",
        "51;10;2001-01-10;b1;UNMAPPED;x;5;mg/l;B",
        "51;10;2004-07-01;b1;ACID;x;7;;B",
        "NA;10;2004-07-01;b2;ACID;x;7.5;;B",
    ]
    (tmp_path / "source_observations.csv").write_text(
        "\n".join([";".join(schemas.OBSERVATIONS_SCHEMA), *source_lines]), "utf-8"
    )

    output_dir = tmp_path / "out"
    monthly_df = climatology.monthly_climatology(spark, str(tmp_path), str(output_dir))
    assert_same_rows(
        monthly_df.select(
            "station_id", "param_code", "unit", "month", "count", "mean", "std"
        ),
        [
            ("a1", "TP", "mg/l", 1, 2, 4.5, 4.5**0.5),
            ("b1", "TP", "mg/l", 1, 2, 2.0, 2**0.5),
            ("b1", "pH", "", 7, 1, 7.0, None),
        ],
    )
    assert [row.station_id for row in filter_stable_groups(monthly_df).collect()] == [
        "a1"
    ]
    assert [row[2:4] for row in read_published_rows(output_dir / "monthly")] == [
        ("a1", "TP"),
        ("b1", "TP"),
        ("b1", "pH"),
    ]
    assert [
        len(row)
        for row in read_published_rows(output_dir / "by_parameter" / "parameter=TP")
    ] == [12, 12]
    assert_same_rows(
        read_published_rows(output_dir / "report"),
        [("loaded", "9", "3"), ("monthly", "3", "2")],
    )


def test_later_line_in_trim_limits_csv_overrides_earlier_line(spark, tmp_path):
    (tmp_path / "trim_limits.csv").write_text(
        "param_code;upper_limit\nNITRATE;1\nNITRATE;2\n"
    )
    write_input_table(
        tmp_path,
        "river_observations",
        schemas.OBSERVATIONS_SCHEMA,
        map(observation, (1.5, 2.0, 2.5, None)),
    )
    assert_same_rows(
        outliers.trim_observations(spark, str(tmp_path)).select("value"),
        [(1.5,), (2.0,), (None,)],
    )


def test_prepare_waterbase_from_csv_exports(spark, tmp_path):
    (tmp_path / "waterbase_sites.csv").write_text(
        "monitoringSiteIdentifier,waterBodyIdentifierScheme,lon,lat\n"
        "s1,euSurfaceWaterBodyCode,10,\ns2,euSurfaceWaterBodyCode,,\ns3,euGroundWaterBodyCode,1,2\n"
    )
    (tmp_path / "waterbase_observations.csv").write_text(
        "monitoringSiteIdentifier,parameterWaterBodyCategory,observedPropertyDeterminandCode,"
        "phenomenonTimeSamplingDate,resultObservedValue,resultUom\n"
        "s1,RW,c,2001-2-3,1.5,mg/l\ns1,RW,c,2001-2-3,1.5,mg/l\ns1,RW,c,2001-2-4,2,\ns1,RW,c,2001-2-5,NA,mg/l\n"
        "s1,LW,c,2001-2-3,3,mg/l\ns2,RW,c,2001-2-3,4,g/l\ns3,RW,c,2001/02/03,5,mg/l\n"
    )
    write_input_table(
        tmp_path,
        "code_lists",
        TABLE_SCHEMAS["code_lists"],
        [("Waterbase", "c", "Calcium")],
    )

    output_dir = tmp_path / "out"
    preparation.prepare_waterbase(spark, str(tmp_path), str(output_dir))
    result = preparation.prepare_waterbase(spark, str(tmp_path), str(output_dir))
    assert_same_rows(
        result.select("lat", "lon", "value"), [(None, 10.0, 1.5), (None, 10.0, 2.0)]
    )
    assert_same_rows(
        delimited.read_delimited(
            spark, str(output_dir / "observations"), schemas.OBSERVATIONS_SCHEMA
        ),
        result,
    )
    assert read_published_rows(output_dir / "units") == [
        ("c", '[null,"mg/l"]', "Calcium", "Waterbase")
    ]
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine"))
    assert collect_rows(quarantine_df.select("station_id", "text")) == [
        ("s3", "2001/02/03")
    ]
    assert {
        (table, stage): tuple(map(int, counts))
        for table, stage, *counts in read_published_rows(output_dir / "report")
    } == {
        ("stations", "listed"): (3, 3, 0),
        ("stations", "distinct"): (3, 3, 0),
        ("stations", "located"): (2, 2, 0),
        ("stations", "surface"): (1, 1, 0),
        ("parameters", "listed"): (1, 0, 0),
        ("readings", "delivered"): (7, 3, 1),
        ("observations", "matched"): (3, 1, 1),
        ("observations", "published"): (2, 1, 0),
    }


def test_duplicate_dimension_keys_fan_out_readings_unless_deduplicated(spark, tmp_path):
    tables = {
        "gemstat_stations": [
            ("R1", "River station", 1.0, None),
            ("R1", "River station", 2.0, 3.0),
        ],
        "gemstat_observations": [
            ("R1", "2001-02-03", None, None, "NO3", None, 1.5, "mg/l")
        ],
        "code_lists": [("GEMStat", "NO3", None), ("GEMStat", "NO3", "Nitrate")],
    }
    for table, rows in tables.items():
        write_input_table(tmp_path, table, TABLE_SCHEMAS[table], rows)
    assert preparation.prepare_gemstat(spark, str(tmp_path)).count() == 4
    deduplicated_df = preparation.prepare_gemstat(
        spark, str(tmp_path), unique_dimensions=True
    )
    assert collect_rows(deduplicated_df.select("lat", "lon", "param_desc")) == [
        (2.0, 3.0, "Nitrate")
    ]


def test_harmonised_output_is_valid_input_for_normalise_distributions(
    spark, tiny_data, tmp_path
):
    climatology.harmonise_observations(spark, tiny_data, str(tmp_path))
    shutil.copyfile(
        Path(tiny_data) / "trim_limits.parquet", tmp_path / "trim_limits.parquet"
    )
    transformed_df = transforms.normalise_distributions(
        spark, str(tmp_path), str(tmp_path / "study")
    )

    report = read_published_rows(tmp_path / "study" / "report")
    assert sum(int(stable) for _, _, stable, _ in report) == transformed_df.count() > 0
    assert all(
        int(groups) >= int(stable) >= int(stations)
        for _, groups, stable, stations in report
    )


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        ("prepare_gemstat", "gemstat_stations", "water_type"),
        ("extract_gemstat_strict", "gemstat_observations", "value_flags"),
        ("prepare_glorich", "glorich_stations", "geometry"),
        ("prepare_glorich", "code_lists", "unit"),
        ("prepare_waterbase", "waterbase_observations", "result_uom"),
        ("harmonise_observations", "crosswalk", "divisor"),
        ("monthly_climatology", "source_observations", "lat"),
    ],
)
def test_missing_column_is_reported_before_any_output_is_written(
    spark, awkward_data, tmp_path, job, table, column
):
    data_dir = shutil.copytree(awkward_data, tmp_path / "data")
    pq.write_table(
        pq.read_table(data_dir / f"{table}.parquet").drop_columns(column),
        data_dir / f"{table}.parquet",
    )
    with pytest.raises(MissingColumnsError, match=f"lacks {column}"):
        JOBS[job](spark, str(data_dir), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()

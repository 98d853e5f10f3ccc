"""Test ingestion of downloaded files. All files are synthetic, and some are intentionally corrupt."""

import hashlib
import json

import pandas as pd
import pytest

from rillgauge.plans import climatology, ingestion, preparation, rebuild
from rillgauge.providers.gemstat import DATA_HEADERS
from rillgauge.providers.waterbase import RESULT_HEADERS
from rillgauge.sources.sheets import ROWS_PER_BLOCK
from rillgauge.sources.workbooks import decode_any_workbook, decode_xml_workbook
from tests.awkward_tables import TABLE_SCHEMAS
from tests.file_builders import (
    build_zip_archive,
    build_dbf_file,
    build_data_row,
    build_data_sheet,
    build_metadata_sheets,
    write_download_files,
    build_shp_file,
    build_workbook,
)
from tests.support import (
    assert_same_rows,
    read_published_rows,
    collect_rows,
    write_input_table,
)

STATIONS = [
    ("R1", "Weir", "River station", "50.5", "10.5"),
    ("R2", "Ford", "River station", "n.d.", "11"),
    ("L1", "Pond", "Lake station", "1", "2"),
]
PARAMETERS = [("NO3", "Nitrate <filtered> & more"), ("ZN", "Zinc")]


def build_gemstat_workbooks():
    base_sheets = {
        **build_metadata_sheets(STATIONS, PARAMETERS),
        "Data": build_data_sheet(
            build_data_row(value="1"),
            build_data_row(value="2", flags="<"),
            build_data_row(value="-3"),
            build_data_row(value="4", station="R2"),
            build_data_row(value="5", code="ZN"),
            build_data_row(value="6", day=None),
            build_data_row(value=None),
            build_data_row(value="n.d."),
            build_data_row(day="2001-02-30"),
            build_data_row(station="L1"),
            build_data_row(station="unknown"),
        ),
    }
    overlapping_sheets = {
        **build_metadata_sheets(STATIONS[:1]),
        "Reordered copy": [
            row[::-1]
            for row in build_data_sheet(
                build_data_row(value="1"), build_data_row(value="1.0")
            )
        ],
        "Extra column": [
            [*DATA_HEADERS, "Note"],
            [*build_data_row(value="1"), None],
            [*build_data_row(value="1"), "again"],
        ],
    }
    data_first_sheets = {
        "Early": build_data_sheet(build_data_row(value="7")),
        **build_metadata_sheets(),
    }
    return {
        "first": build_workbook(base_sheets),
        "overlapping": build_workbook(overlapping_sheets),
        "data_first": build_workbook(data_first_sheets),
    }


def test_lenient_ingestion_of_archives(spark, tmp_path):
    workbooks = build_gemstat_workbooks()
    files = {
        f"gemstat/{name}.zip": build_zip_archive({"z.xls": workbook, "a.txt": b"notes"})
        for name, workbook in workbooks.items()
    }
    ignored_archive = build_zip_archive(
        {
            "x.xls": build_workbook(
                {
                    **build_metadata_sheets(),
                    "Data": build_data_sheet(build_data_row(value="99")),
                }
            )
        }
    )
    files |= {"gemstat/old/x.zip": ignored_archive, "gemstat/x.ZIP": ignored_archive}
    files |= {
        "gemstat/cut.zip": ignored_archive[:-30],
        "gemstat/empty.zip": build_zip_archive({}),
    }

    output_dir = tmp_path / "out"
    result_df = ingestion.ingest_gemstat_archives(
        spark, write_download_files(tmp_path / "in", files), str(output_dir)
    )
    expected_r1_rows = [
        ("R1", 50.5, value) for value in (1.0, 1.0, 1.0, 2.0, -3.0, 5.0, 6.0)
    ]
    assert_same_rows(
        result_df.select("station_id", "lat", "value"),
        [*expected_r1_rows, ("R2", None, 4.0)],
    )
    assert len(read_published_rows(output_dir / "observations")) == 8
    assert_same_rows(
        spark.read.parquet(str(output_dir / "quarantine")).select("unreadable", "text"),
        [("value", "n.d."), ("date", "2001-02-30")],
    )
    assert_same_rows(
        read_published_rows(output_dir / "unreadable_files"),
        [("gemstat/cut.zip", "damaged"), ("gemstat/empty.zip", "empty")],
    )
    assert_same_rows(
        read_published_rows(output_dir / "units"),
        [(code, '["mg/l"]', name, "GEMStat") for code, name in PARAMETERS],
    )


def test_strict_ingestion_finds_data_sheets_by_name(spark, tmp_path):
    files = {
        f"gemstat/{name}.xls": workbook
        for name, workbook in build_gemstat_workbooks().items()
    }
    files["gemstat/cut.xls"] = build_workbook(
        {"Data": build_data_sheet(build_data_row(value="99"))}
    )[:-5]
    write_input_table(
        tmp_path,
        "code_lists",
        TABLE_SCHEMAS["code_lists"],
        [("wanted", "NO3"), ("wanted", "NO3")],
    )
    invalid_sheet = build_data_sheet(
        build_data_row(value="flagged", flags="<"),
        build_data_row(value="unwanted", code="ZN"),
    )
    files["gemstat/untrusted.xls"] = build_workbook({"Data": invalid_sheet})
    result_df = ingestion.ingest_gemstat_workbooks(
        spark, write_download_files(tmp_path, files), str(tmp_path / "out")
    )
    assert sorted(row.value for row in result_df.collect()) == [1, 1, 1, 6, 7]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert sorted(row.text for row in quarantine_df.collect()) == [
        "2001-02-30",
        "flagged",
        "n.d.",
        "unwanted",
    ]


def test_unpack_archives_extracts_first_member_in_archive_order(spark, tmp_path):
    valid_archive = build_zip_archive({"z.xls": b"first" * 50, "a.txt": b"second"})
    files = {
        "gemstat/sound.zip": valid_archive,
        "gemstat/empty.zip": build_zip_archive({}),
        "gemstat/cut.zip": valid_archive[:40],
        "gemstat/garbled.zip": valid_archive[:36]
        + b"\xff\xff\xff"
        + valid_archive[39:],
    }
    assert_same_rows(
        ingestion.unpack_archives(
            spark, write_download_files(tmp_path, files), str(tmp_path / "out")
        ),
        [
            (
                "gemstat/sound.zip",
                "ok",
                2,
                "z.xls",
                250,
                hashlib.sha256(b"first" * 50).hexdigest(),
            ),
            ("gemstat/empty.zip", "empty", 0, None, None, None),
            ("gemstat/cut.zip", "damaged", None, None, None, None),
            ("gemstat/garbled.zip", "damaged", None, None, None, None),
        ],
    )
    member_row = (
        spark.read.parquet(str(tmp_path / "out" / "members"))
        .where("status = 'ok'")
        .first()
    )
    assert (member_row.file_path, member_row.content) == (
        "gemstat/sound.zip",
        b"first" * 50,
    )


def test_workbook_scan_numbers_rows_across_blocks_and_preserves_text(spark, tmp_path):
    long_sheet = [["n", None]] + [
        [f" {row_no} & ü ", None] for row_no in range(1, 2 * ROWS_PER_BLOCK + 2)
    ]
    files = {
        "gemstat/a.xls": build_workbook(
            {"Header only": [["x"]], "Blank": [], "Long": long_sheet}
        )
    }
    assert_same_rows(
        ingestion.scan_workbook_rows(spark, write_download_files(tmp_path, files)),
        [
            ("gemstat/a.xls", 2, "Long", row_no, ["n", None], row)
            for row_no, row in enumerate(long_sheet[1:], start=1)
        ],
    )


def test_explicit_cell_index_pads_skipped_columns_with_nulls():
    content = build_workbook({"Sheet": [["a", "d"]]}).replace(
        b"<Cell><Data>d", b'<Cell ss:Index="4"><Data>d'
    )
    assert decode_xml_workbook(content) == [("Sheet", [["a", None, None, "d"]])]


def test_custom_decoder_reads_other_workbook_formats(spark, tmp_path):
    files = {
        "gemstat/a.xls": json.dumps({"Only": [["h"], ["1"], [""]]}).encode(),
        "gemstat/b.xls": b"\x00\x01",
    }
    output_dir = tmp_path / "out"
    result_df = ingestion.scan_workbook_rows(
        spark,
        write_download_files(tmp_path, files),
        str(output_dir),
        decoder=lambda content: json.loads(content).items(),
    )
    assert_same_rows(
        result_df.select("sheet_name", "row_no", "cells"),
        [("Only", 1, ["1"]), ("Only", 2, [None])],
    )
    assert read_published_rows(output_dir / "unreadable_files") == [
        ("gemstat/b.xls", "damaged")
    ]


def test_binary_workbooks_are_read_by_pandas_with_string_dtype(monkeypatch):
    def fake_read_excel(content, sheet_name, header, dtype, **kwargs):
        assert (sheet_name, header, dtype) == (None, None, str)
        return {"Only": pd.DataFrame([["h"], [content.read()[8:].decode()]])}

    monkeypatch.setattr(pd, "read_excel", fake_read_excel)
    assert decode_any_workbook(bytes.fromhex("d0cf11e0a1b11ae1") + b"007") == [
        ("Only", [["h"], ["007"]])
    ]


def test_decoder_import_error_fails_job_instead_of_marking_files_unreadable(
    spark, tmp_path
):
    def failing_decoder(content):
        raise ImportError("No module named 'made_up_reader'")

    with pytest.raises(Exception, match="made_up_reader"):
        ingestion.scan_binary_workbooks(
            spark,
            write_download_files(tmp_path, {"gemstat/a.xls": b"x"}),
            decoder=failing_decoder,
        )


def test_layout_audit_reports_header_and_sheet_order_mismatches(spark, tmp_path):
    sheets = {
        "Early": build_data_sheet(build_data_row()),
        **build_metadata_sheets(),
        "Sound": build_data_sheet(build_data_row()),
        "Reordered": [DATA_HEADERS[::-1]],
        "Changed": [["b", None, *DATA_HEADERS[2:], "a", "a"], ["x"], ["y"]],
    }
    result_df = ingestion.workbook_layout_audit(
        spark, write_download_files(tmp_path, {"gemstat/a.xls": build_workbook(sheets)})
    )
    assert_same_rows(
        result_df.drop("file_path"),
        [
            (0, "Early", [], [], True, 1),
            (5, "Reordered", [], [], False, 0),
            (
                6,
                "Changed",
                ["GEMS Station Number", "Sample Date"],
                ["a", "b"],
                False,
                2,
            ),
        ],
    )


def test_scan_point_layers_parses_shapefiles_and_reports_unreadable_layers(
    spark, tmp_path
):
    records = [("7", " Skäe weir"), ("8", "gone"), ("", ""), ("7.00", "again")]
    single_point_shp = build_shp_file([(1.0, 2.0)])
    single_record_dbf = build_dbf_file([("1", "x")])
    layers = {
        "a.b": (
            build_shp_file([(10.5, 50.25), (0.0, 0.0), None, (-179.5, -1.0)]),
            build_dbf_file(records, deleted=[2]),
        ),
        "cut_shapes": (single_point_shp[:-4], single_record_dbf),
        "cut_table": (single_point_shp, single_record_dbf[:-8]),
        "lines": (build_shp_file([(1.0, 2.0)], shape_type=3), single_record_dbf),
        "unequal": (single_point_shp, build_dbf_file(records)),
    }
    files = {
        f"glorich/{name}.{ext}": content
        for name, pair in layers.items()
        for ext, content in zip(("shp", "dbf"), pair)
    }
    files |= {
        "glorich/alone.shp": single_point_shp,
        "glorich/alone.DBF": single_record_dbf,
    }

    assert_same_rows(
        ingestion.scan_point_layers(
            spark, write_download_files(tmp_path, files), str(tmp_path / "out")
        ),
        [
            ("glorich/a.b", 1, 7, " Skäe weir", 50.25, 10.5),
            ("glorich/a.b", 3, None, None, None, None),
            ("glorich/a.b", 4, 7, "again", -1.0, -179.5),
        ],
    )
    corrupt_layers = [
        (f"glorich/{name}", "damaged") for name in layers if name != "a.b"
    ]
    assert_same_rows(
        read_published_rows(tmp_path / "out" / "unreadable_files"),
        [("glorich/alone", "unpaired"), *corrupt_layers],
    )


def test_glorich_files_are_unioned_by_column_name(spark, tmp_path):
    first_csv = (
        "STAT_ID;RESULT_DATETIME;SAMPLE_NOTE;Co;Co_vrc;CO;CO_vrc\r\n"
        "7;2001-02-03;;1,5;;2,5;\r\n"
        '7;2001-02-03;"5 µm; ""B""\r\nnext line";1,5;;9;<\r\n'
        "7;2001-02-04;;n.d.;;;\r\n"
        "7;2001-02-05;;8\r\n"
        "x;2001-02-06;;8;;;\r\n"
    )
    second_csv = "CO_vrc;CO;Co;N.3;N.3_vrc;RESULT_DATETIME;STAT_ID\n;2,5;1,5;;;2001-02-03;007\n;;;4;;unknown;7\n"
    files = {
        "glorich/first.csv": first_csv.encode("latin-1"),
        "glorich/second.csv": second_csv.encode("latin-1"),
        "glorich/points.shp": build_shp_file([(10.5, 50.5)]),
        "glorich/points.dbf": build_dbf_file([("7", "Weir")]),
    }
    code_list_rows = [
        ("GLORICH", code, "described", "µmol/l") for code in ("Co", "CO", "N.3")
    ]
    write_input_table(
        tmp_path, "code_lists", TABLE_SCHEMAS["code_lists"], code_list_rows
    )

    output_dir = tmp_path / "out"
    result_df = ingestion.ingest_glorich_files(
        spark, write_download_files(tmp_path, files), str(output_dir)
    )
    assert_same_rows(
        result_df.selectExpr("param_code", "value", "day(date)", "lat"),
        [
            ("Co", 1.5, 3, 50.5),
            ("Co", 1.5, 3, 50.5),
            ("CO", 2.5, 3, 50.5),
            ("N.3", 4.0, None, 50.5),
        ],
    )
    assert [
        row.text for row in spark.read.parquet(str(output_dir / "quarantine")).collect()
    ] == ["n.d."]
    assert collect_rows(spark.read.parquet(str(output_dir / "malformed_records"))) == [
        ("glorich/first.csv", 4, ["7", "2001-02-05", None, "8"])
    ]


def test_waterbase_csv_ingestion_deduplicates_and_quarantines_malformed_records(
    spark, tmp_path
):
    header = ",".join(RESULT_HEADERS)
    reversed_header = ",".join(reversed(RESULT_HEADERS))
    records = [
        's1,RW,c,2001-2-3,1.50,µg/l,"a, ""b""\r\nc"',
        " s2 ,NA,,x,NA,na,",
        "s3,RW,c,x, 1,u,",
        "s4,RW,c,x,1,u",
        "s5,RW,c,x,1,u,,",
    ]
    files = {
        "waterbase/first.csv": "\r\n".join(["\ufeff" + header, *records, ""]).encode(),
        "waterbase/second.csv": f'{reversed_header}\n"a, ""b""\r\nc",µg/l,15e-1,2001-2-3,c,RW,s1'.encode(),
    }
    assert_same_rows(
        ingestion.ingest_waterbase_csv(
            spark, write_download_files(tmp_path, files), str(tmp_path / "out")
        ),
        [
            ("s1", "RW", "c", "2001-2-3", 1.5, "µg/l", 'a, "b"\r\nc'),
            (" s2 ", None, None, "x", None, "na", None),
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "quarantine")).drop("cells"),
        [
            ("waterbase/first.csv", *error)
            for error in ((3, "value"), (4, "field_count"), (5, "field_count"))
        ],
    )


def test_end_to_end_from_raw_provider_files_to_climatology(spark, tmp_path):
    csv_files = {
        "glorich/samples.csv": "STAT_ID;RESULT_DATETIME;NO3;NO3_vrc\n7;13.02.2001 10:00;100,0;\n",
        "glorich_parameters.csv": "Parameter name;Description;Unit\nNO3;Nitrate;µmol/l\n",
        "wanted_parameters.csv": "GEMStat;GLORICH\nNO3;NO3\n;ZN\n",
        "waterbase_sites.csv": "monitoringSiteIdentifier,waterBodyIdentifierScheme,lon,lat\nW1,euSurface,1,2\n",
        "waterbase_properties.csv": "Label,Notation\nNitrate,N-1\n",
        "waterbase_observations.csv": ",".join(RESULT_HEADERS)
        + "\nW1,RW,N-1,2001-02-03,4,mg/l,\n",
        "crosswalk.csv": (
            "param_code;origin;divisor;multiplier;new_unit;new_code;new_desc\nNO3;GEMStat;1;1;mg/l;N;Nitrate\n"
            "NO3;GLORICH;1000;62;mg/l;N;Nitrate\nN-1;Waterbase;1;1;mg/l;N;Nitrate\n"
        ),
    }
    files = {name: text.encode() for name, text in csv_files.items()} | {
        "gemstat/first.xls": build_gemstat_workbooks()["first"],
        "glorich/points.shp": build_shp_file([(10.5, 50.5)]),
        "glorich/points.dbf": build_dbf_file([("7", "Weir")]),
    }
    data_dir = write_download_files(tmp_path, files)
    ingestion.ingest_gemstat_workbooks(
        spark, data_dir, f"{data_dir}/gemstat", allow_binary=True
    )
    for _ in range(2):
        # The second run must not ingest the first run's output as sample files.
        ingestion.ingest_glorich_files(
            spark, data_dir, f"{data_dir}/glorich", guess_formats=True
        )
    preparation.prepare_waterbase(spark, data_dir, f"{data_dir}/waterbase")
    assert_same_rows(
        climatology.monthly_climatology(spark, data_dir).select(
            "origin", "station_id", "month", "mean"
        ),
        [
            ("GEMStat", "R1", 2, 1.0),
            ("GLORICH", "7", 2, 6.2),
            ("Waterbase", "W1", 2, 4.0),
        ],
    )


def test_rebuild_from_downloads_reports_missing_inputs_and_overwrites_output(
    spark, tmp_path
):
    crosswalk_csv = (
        "param_code;origin;divisor;multiplier;new_unit;new_code;new_desc\nNO3;GEMStat;1;1;mg/l;N;Nitrate\n"
        "NO3;GLORICH;1000;62;mg/l;N;Nitrate\nN-1;Waterbase;1;1;mg/l;N;Nitrate\n"
    )
    workbook = build_workbook(
        {
            **build_metadata_sheets(STATIONS, PARAMETERS),
            "Data": build_data_sheet(build_data_row(), build_data_row(value="2.5")),
        }
    )
    initial_files = {
        "crosswalk.csv": crosswalk_csv.encode(),
        "gemstat/a.zip": build_zip_archive({"a.xls": workbook}),
        "waterbase/a.csv": f"{','.join(RESULT_HEADERS)}\nW1,RW,N-1,2001-03-04,4,mg/l,\nW1,RW\n".encode(),
        "waterbase/properties/a.csv": b"Label,Notation\nNitrate,N-1\n",
    }
    sites_csv = b"monitoringSiteIdentifier,waterBodyIdentifierScheme,lon,lat,x\nW1,Surface,1,2,\nW1,Surface,1.0,2,NA\nW2\n"
    additional_files = {
        "glorich/a.csv": b"STAT_ID;RESULT_DATETIME;NO3;NO3_vrc\n7;2001-02-13;100,0;\n",
        "glorich/a.shp": build_shp_file([(10.5, 50.5)]),
        "glorich/a.dbf": build_dbf_file([("7", "Weir")]),
        "glorich_parameters.csv": b"Parameter name;Description;Unit\nNO3;Nitrate;umol/l\n",
        "waterbase/sites/a.csv": sites_csv,
    }

    def run_rebuild(files):
        monthly_df = rebuild.rebuild_from_downloads(
            spark, write_download_files(tmp_path / "in", files), str(tmp_path / "out")
        )
        missing_inputs = read_published_rows(tmp_path / "out" / "absent_inputs")
        return monthly_df.select("origin", "month", "count", "mean"), sorted(
            missing_inputs
        )

    monthly_df, missing_inputs = run_rebuild(initial_files)
    assert_same_rows(monthly_df, [("GEMStat", 2, 2, 2.0)])
    glorich_inputs = [
        ("glorich", name) for name in ("parameters", "readings", "stations")
    ]
    assert missing_inputs == [*glorich_inputs, ("waterbase", "stations")]

    monthly_df, missing_inputs = run_rebuild(additional_files)
    assert_same_rows(
        monthly_df,
        [("GEMStat", 2, 2, 2.0), ("GLORICH", 2, 1, 6.2), ("Waterbase", 3, 1, 4.0)],
    )
    assert (
        not missing_inputs
        and len(read_published_rows(tmp_path / "out" / "climatology" / "monthly")) == 3
    )
    malformed_df = spark.read.parquet(
        str(tmp_path / "out" / "waterbase" / "malformed_records")
    )
    assert_same_rows(
        malformed_df.select("file_path", "row_no"),
        [("waterbase/a.csv", 2), ("waterbase/sites/a.csv", 3)],
    )

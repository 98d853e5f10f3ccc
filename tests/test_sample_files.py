"""Tests for the ingestion jobs on the sample files, checked against independent plain-Python parsers."""

import csv
import io
import re
import shutil
import struct
import zipfile
from pathlib import Path
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq
import pytest

from rillgauge.plans import ingestion, preparation_sql
from rillgauge.providers.gemstat import METADATA_SHEETS
from rillgauge.providers.waterbase import RESULT_HEADERS
from tests.awkward_tables import TABLE_SCHEMAS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
    write_input_table,
)


def files(data_dir, pattern):
    table = pq.read_table(
        sorted(Path(data_dir).glob("*_files.parquet")), columns=["file_path", "content"]
    )
    return {
        path: content
        for path, content in collect_rows(table)
        if re.fullmatch(pattern, path)
    }


def parse_float(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def read_sheets(data_dir, extension_pattern):
    """Yield (path, index, name, headers, rows) for each sheet of each readable workbook."""

    def get_cell_text(cell):
        return (
            cell.firstChild.firstChild.data
            if cell.firstChild and cell.firstChild.firstChild
            else None
        )

    for path, content in files(
        data_dir, rf"gemstat/[^/]*\.({extension_pattern})"
    ).items():
        try:
            archive = (
                zipfile.ZipFile(io.BytesIO(content)) if path.endswith(".zip") else None
            )
            document = minidom.parseString(
                archive.read(archive.namelist()[0]) if archive else content
            )
        except (zipfile.BadZipFile, IndexError, ExpatError):
            continue
        for index, sheet in enumerate(document.getElementsByTagName("Worksheet")):
            headers, *rows = (
                [get_cell_text(cell) for cell in row.childNodes]
                for row in sheet.getElementsByTagName("Row")
            )
            yield path, index, sheet.getAttribute("ss:Name"), headers, rows


def read_text_records(data_dir, subdir, delimiter, encoding):
    """Yield the well-formed records of the CSV files in `subdir` as dicts, omitting empty fields."""
    for content in files(data_dir, rf"{subdir}/[^/]*\.csv").values():
        header, *rows = csv.reader(
            io.StringIO(content.decode(encoding), newline=""), delimiter=delimiter
        )
        yield from (
            {name: text for name, text in zip(header, row) if text}
            for row in rows
            if len(row) == len(header)
        )


def read_shapefile_points(data_dir):
    dbf_files = files(data_dir, r"glorich/[^/]*\.dbf")
    for path, content in files(data_dir, r"glorich/[^/]*\.shp").items():
        if dbf := dbf_files.get(path[:-3] + "dbf"):
            shapes, records = io.BytesIO(content[100:]), io.StringIO(
                dbf[97:].decode("latin-1")
            )
            while header := shapes.read(12):
                x, y = (
                    struct.unpack("<2d", shapes.read(16)) if header[8] else (None, None)
                )
                deletion_flag, station_id, name = (
                    records.read(width).strip() for width in (1, dbf[48], dbf[80])
                )
                if deletion_flag != "*":
                    yield path[:-4], int.from_bytes(header[:4]), (
                        int(station_id) if station_id else None
                    ), name or None, y, x


def test_workbook_rows_match_reference(spark, sample_data):
    expected = [
        (path, index, name, row_no, headers, row)
        for path, index, name, headers, rows in read_sheets(sample_data, "xls|zip")
        for row_no, row in enumerate(rows, start=1)
    ]
    assert_same_rows(ingestion.scan_workbook_rows(spark, sample_data), expected)
    expected_xls = [row for row in expected if row[0].endswith(".xls")]
    assert_same_rows(ingestion.scan_binary_workbooks(spark, sample_data), expected_xls)


def test_point_layers_match_reference(spark, sample_data):
    assert_same_rows(
        ingestion.scan_point_layers(spark, sample_data),
        read_shapefile_points(sample_data),
    )


def test_waterbase_records_match_reference(spark, sample_data):
    expected = set()
    for record in read_text_records(sample_data, "waterbase", ",", "utf-8-sig"):
        row = [
            None if record.get(header) == "NA" else record.get(header)
            for header in RESULT_HEADERS
        ]
        if row[4] is None or parse_float(row[4]) is not None:
            expected.add((*row[:4], parse_float(row[4]), *row[5:]))
    assert_same_rows(ingestion.ingest_waterbase_csv(spark, sample_data), expected)


def test_waterbase_observations_match_reference(spark, sample_data, tmp_path):
    def read_typed_records(subdir):
        for record in read_text_records(sample_data, subdir, ",", "utf-8-sig"):
            typed_record = {
                name: parse_float(text) if name in ("lat", "lon") else text
                for name, text in record.items()
            }
            yield frozenset(
                field for field in typed_record.items() if field[1] not in (None, "NA")
            )

    site_columns = (
        "monitoringSiteIdentifier",
        "waterBodyIdentifierScheme",
        "lon",
        "lat",
    )
    tables = {
        "waterbase_sites": [
            (*map(dict(site).get, site_columns), str(n))
            for n, site in enumerate(set(read_typed_records("waterbase/sites")))
        ],
        "code_lists": [
            ("Waterbase", *map(dict(code).get, ("Notation", "Label")))
            for code in read_typed_records("waterbase/properties")
        ],
        "waterbase_observations": [
            (*row[:6], None, row[6])
            for row in collect_rows(ingestion.ingest_waterbase_csv(spark, sample_data))
        ],
    }
    for table, rows in tables.items():
        write_input_table(tmp_path, table, TABLE_SCHEMAS[table], rows)
    result = ingestion.ingest_waterbase_files(spark, sample_data)
    assert_matches_sql(result, tmp_path, preparation_sql.WATERBASE_OBSERVATIONS)


@pytest.mark.parametrize(
    ("job", "ending", "sql"),
    [
        (
            ingestion.ingest_gemstat_archives,
            "zip",
            preparation_sql.GEMSTAT_OBSERVATIONS,
        ),
        (
            ingestion.ingest_gemstat_workbooks,
            "xls",
            preparation_sql.STRICT_GEMSTAT_OBSERVATIONS,
        ),
    ],
    ids=["archives", "workbooks"],
)
def test_gemstat_observations_match_reference(
    spark, sample_data, tmp_path, job, ending, sql
):
    sheets = list(read_sheets(sample_data, ending))

    def get_distinct_records(sheet_filter):
        """Return a (row ID, field getter) pair for each distinct record in the matching sheets.

        The ID prevents the SQL from deduplicating records that differ only in dropped columns.
        """
        records = {
            frozenset((header, cell) for header, cell in zip(headers, row) if cell)
            for _, index, name, headers, rows in sheets
            if sheet_filter(index, name)
            for row in rows
        }
        return [
            (str(row_id), dict(record).get) for row_id, record in enumerate(records)
        ]

    def is_data_sheet(index, name):
        return index >= 3 if ending == "zip" else name not in METADATA_SHEETS

    tables = {
        "gemstat_stations": [
            (
                get("GEMS Station Number"),
                get("Water Type"),
                parse_float(get("Latitude")),
                parse_float(get("Longitude")),
                row_id,
            )
            for row_id, get in get_distinct_records(
                lambda _, name: name == "Station_Metadata"
            )
        ],
        "gemstat_observations": [
            (
                get("GEMS Station Number"),
                get("Sample Date"),
                row_id,
                None,
                get("Parameter Code"),
            )
            + (get("Value Flags"), parse_float(get("Value")), get("Unit"))
            for row_id, get in get_distinct_records(is_data_sheet)
        ],
        "code_lists": [
            ("GEMStat", get("Parameter Code"), get("Parameter Long Name"), None, row_id)
            for row_id, get in get_distinct_records(
                lambda _, name: name == "Parameter_Metadata"
            )
        ]
        + collect_rows(
            run_sql(sample_data, "FROM code_lists WHERE list_name = 'wanted'")
        ),
    }
    for table, rows in tables.items():
        write_input_table(tmp_path, table, TABLE_SCHEMAS[table], rows)
    assert_matches_sql(job(spark, sample_data), tmp_path, sql)


def test_glorich_observations_match_reference(spark, sample_data, tmp_path):
    records = [
        {
            name.lower(): int(text) if name == "STAT_ID" else text
            for name, text in record.items()
        }
        for record in read_text_records(sample_data, "glorich", ";", "latin-1")
    ]
    columns = pq.read_schema(Path(sample_data) / "glorich_samples.parquet").names
    write_input_table(
        tmp_path,
        "glorich_samples",
        {**dict.fromkeys(columns, "string"), "stat_id": "bigint"},
        records,
    )
    stations = [
        (station_id, name, {"x": x, "y": y})
        for _, _, station_id, name, y, x in read_shapefile_points(sample_data)
    ]
    write_input_table(
        tmp_path, "glorich_stations", TABLE_SCHEMAS["glorich_stations"], stations
    )
    shutil.copyfile(
        Path(sample_data) / "code_lists.parquet", tmp_path / "code_lists.parquet"
    )
    result = ingestion.ingest_glorich_files(spark, sample_data)
    assert_matches_sql(result, tmp_path, preparation_sql.GLORICH_OBSERVATIONS)

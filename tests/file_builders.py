"""Builders for test files in the providers' source formats."""

import io
import struct
import zipfile
from collections.abc import Mapping, Sequence
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

from rillgauge.providers.gemstat import DATA_HEADERS, PARAMETER_HEADERS, STATION_HEADERS

_SPREADSHEET_NAMESPACE = "urn:schemas-microsoft-com:office:spreadsheet"


def build_workbook(sheets: Mapping[str, Sequence[Sequence[str | None]]]) -> bytes:
    """Serialise the sheets as an XML Spreadsheet 2003 workbook."""

    def render_row(cells):
        cell_elements = (
            "<Cell/>" if text is None else f"<Cell><Data>{escape(text)}</Data></Cell>"
            for text in cells
        )
        return f"<Row>{''.join(cell_elements)}</Row>"

    body = "".join(
        f"<Worksheet ss:Name={quoteattr(name)}><Table>{''.join(map(render_row, rows))}</Table></Worksheet>"
        for name, rows in sheets.items()
    )
    return f'<?xml version="1.0"?><Workbook xmlns="{_SPREADSHEET_NAMESPACE}" xmlns:ss="{_SPREADSHEET_NAMESPACE}">{body}</Workbook>'.encode()


def build_metadata_sheets(stations=(), parameters=()) -> dict:
    """Build the three metadata sheets at the start of a GEMStat export."""
    return {
        "Station_Metadata": [STATION_HEADERS, *stations],
        "Parameter_Metadata": [list(PARAMETER_HEADERS), *parameters],
        "Methods_Metadata": [["Method"], ["M1"]],
    }


def build_data_row(
    station="R1", day="2001-02-03", code="NO3", value="1.5", flags=None
) -> list:
    """Build a data row in ``DATA_HEADERS`` column order."""
    return [station, day, "10:00", "0.3", code, "M1", flags, value, "mg/l", "Good"]


def build_data_sheet(*rows) -> list:
    """Build a GEMStat data sheet, including the header row."""
    return [list(DATA_HEADERS), *rows]


def build_zip_archive(members: Mapping[str, bytes]) -> bytes:
    """Build a zip archive with the members in the given order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def build_shp_file(
    points: Sequence[tuple[float, float] | None], shape_type: int = 1
) -> bytes:
    """Build the ``.shp`` file for a layer of (x, y) points."""
    contents = [
        (
            struct.pack("<i", 0)
            if point is None
            else struct.pack("<i2d", shape_type, *point)
        )
        for point in points
    ]
    body = b"".join(
        struct.pack(">2i", n, len(content) // 2) + content
        for n, content in enumerate(contents, start=1)
    )
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<2i64x", 1000, shape_type)
        + body
    )


def build_dbf_file(
    records: Sequence[tuple[str, str]], deleted: Sequence[int] = ()
) -> bytes:
    """Build a ``.dbf`` file from (STAT_ID, STAT_NAME) strings. ``deleted`` lists 1-based records to mark as deleted."""
    fields = struct.pack(
        "<11sc4xB15x11sc4xB15x", b"STAT_ID", b"N", 9, b"STAT_NAME", b"C", 12
    )
    body = "".join(
        f"{'*' if record_number in deleted else ' '}{station_id:>9}{name:<12}"
        for record_number, (station_id, name) in enumerate(records, start=1)
    )
    return (
        struct.pack("<B3xIHH20x", 3, len(records), 97, 22)
        + fields
        + b"\r"
        + body.encode("latin-1")
        + b"\x1a"
    )


def write_download_files(root: Path, files: Mapping[str, bytes]) -> str:
    """Write the files to the download directory ``root`` and return its path."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)

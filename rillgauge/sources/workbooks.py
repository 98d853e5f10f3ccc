"""Read plain or zipped spreadsheet workbooks."""

import io
from collections.abc import Callable, Iterable, Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame

from rillgauge.sources.archives import extract_first_member
from rillgauge.sources.files import DAMAGED, EMPTY, OK, decode_files
from rillgauge.sources.sheets import BLOCKS_SCHEMA, Row, split_sheet_into_blocks

ParsedSheets = list[tuple[str, list[Row]]]

WorkbookDecoder = Callable[[bytes], Iterable[tuple[str, Iterable[Row]]]]
"""Decodes a workbook's bytes into ordered ``(sheet name, rows of strings)`` pairs. Raises on invalid input."""

_SPREADSHEET_NAMESPACE = "{urn:schemas-microsoft-com:office:spreadsheet}"
_WORKBOOK, _WORKSHEET, _ROW, _DATA, _NAME, _INDEX = (
    _SPREADSHEET_NAMESPACE + name
    for name in ("Workbook", "Worksheet", "Row", "Data", "Name", "Index")
)

# Magic bytes of the OLE2 compound file format used by binary workbooks.
_OLE2_SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")


def decode_xml_workbook(content: bytes) -> ParsedSheets:
    """Decode a workbook in the XML Spreadsheet 2003 format."""
    sheets, rows = [], []
    parser = ElementTree.iterparse(io.BytesIO(content))
    for _, element in parser:
        if element.tag == _ROW:
            rows.append(_extract_cell_values(element))
            element.clear()
        elif element.tag == _WORKSHEET:
            sheets.append((element.get(_NAME), rows))
            rows = []
    if parser.root.tag != _WORKBOOK:
        raise ValueError("The XML document is not a workbook.")
    return sheets


def decode_any_workbook(content: bytes) -> ParsedSheets:
    """Decode an XML or binary ``.xls`` workbook. Binary files require ``xlrd`` on the executors."""
    if not content.startswith(_OLE2_SIGNATURE):
        return decode_xml_workbook(content)
    sheets = pd.read_excel(
        io.BytesIO(content),
        sheet_name=None,
        header=None,
        dtype=str,
        na_filter=False,
        engine="xlrd",
    )
    return [(name, sheet_pdf.to_numpy().tolist()) for name, sheet_pdf in sheets.items()]


def scan_workbooks(
    files: DataFrame, decoder: WorkbookDecoder = decode_xml_workbook
) -> DataFrame:
    """Parse the sheets of all workbooks into blocks (see :mod:`rillgauge.sources.sheets`).

    Only the first member of a ``.zip`` file is read. Workbooks are never partially loaded: one that cannot be
    fully parsed yields a single block with its ``status`` and no sheet.
    """

    def decode(file_path: str, content: bytes) -> Iterator[dict]:
        status, sheets = _read_workbook(file_path, content, decoder)
        if not sheets:
            yield {"file_path": file_path, "status": status}
        for index, (name, rows) in enumerate(sheets):
            yield from split_sheet_into_blocks(file_path, index, name, rows)

    return decode_files(files, decode, BLOCKS_SCHEMA)


def _read_workbook(
    file_path: str, content: bytes, decoder: WorkbookDecoder
) -> tuple[str, ParsedSheets]:
    if file_path.endswith(".zip"):
        member = extract_first_member(content)
        if member.status != OK:
            return member.status, []
        content = member.content
    if not content:
        return EMPTY, []
    try:
        return OK, [(name, list(rows)) for name, rows in decoder(content)]
    except (ImportError, MemoryError):
        # These are executor errors, not file errors, and must not be reported as a corrupt download.
        raise
    except Exception:
        return DAMAGED, []


def _extract_cell_values(row: ElementTree.Element) -> Row:
    values = []
    for cell in row:
        # A cell that follows omitted cells has an explicit column index, so pad the gap with nulls.
        if column_index := cell.get(_INDEX):
            values += [None] * (int(column_index) - 1 - len(values))
        data = cell.find(_DATA)
        values.append(None if data is None else "".join(data.itertext()))
    return values

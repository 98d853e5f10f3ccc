"""Read tables whose schema varies between files, such as workbook sheets and delimited exports.

Decoders emit *blocks*: batches of consecutive sheet rows, stored together with the header. Headers are then
matched once per block instead of once per row, and layout queries never read the cells. Every file and
every sheet has at least one block, so unreadable files and header-only sheets can be reported.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    array_remove,
    col,
    get,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rillgauge.schemas import Schema
from rillgauge.sources.files import OK, chunks

Row = Sequence[str | None]

BLOCKS_SCHEMA = (
    "file_path string, status string, sheet_index int, sheet_name string, headers array<string>, "
    "rows_before int, row_count int, rows array<array<string>>"
)

# Spark reads thousands of stored blocks per batch, so each block must be small.
ROWS_PER_BLOCK = 64

SHEET_ROWS_SCHEMA: Schema = {
    "file_path": "string",
    "sheet_index": "int",
    "sheet_name": "string",
    "row_no": "int",
    "headers": "array<string>",
    "cells": "array<string>",
}

# Header names become columns, so they are collected to the driver. Exceeding this limit indicates headerless files.
_MAX_HEADER_NAMES = 10_000


def split_sheet_into_blocks(
    file_path: str, sheet_index: int, sheet_name: str | None, rows: Iterable[Row]
) -> Iterator[dict]:
    """Split a sheet into blocks, treating the first row as the header. Empty cells become null."""
    cleaned_rows = ([cell or None for cell in row] for row in rows)
    metadata = {
        "file_path": file_path,
        "status": OK,
        "sheet_index": sheet_index,
        "sheet_name": sheet_name,
    }
    headers = next(cleaned_rows, [])
    batches = chunks(cleaned_rows, ROWS_PER_BLOCK)
    for index, batch in enumerate(chain([next(batches, [])], batches)):
        yield {
            **metadata,
            "headers": headers,
            "rows_before": index * ROWS_PER_BLOCK,
            "row_count": len(batch),
            "rows": batch,
        }


def collect_header_names(blocks_df: DataFrame) -> list[str]:
    """Collect the distinct header names, ordered by their leftmost position in any sheet."""
    positions_df = (
        blocks_df.select(posexplode("headers"))
        .dropna()
        .groupBy("col")
        .agg(F.min("pos"))
    )
    header_positions = positions_df.limit(_MAX_HEADER_NAMES + 1).collect()
    if len(header_positions) > _MAX_HEADER_NAMES:
        raise ValueError(
            f"The files have over {_MAX_HEADER_NAMES} column names. Do some lack their header?"
        )
    return [name for name, _ in sorted(header_positions, key=lambda row: row[::-1])]


def explode_sheet_rows(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into one row per data row, with the sheet metadata, a 1-based ``row_no`` and ``cells``."""
    metadata_cols = [
        name
        for name in blocks_df.columns
        if name not in ("status", "row_count", "rows")
    ]
    return (
        blocks_df.select(*metadata_cols, posexplode("rows").alias("row_no", "cells"))
        .withColumn("row_no", col("rows_before") + col("row_no") + 1)
        .drop("rows_before")
    )


def get_sheet_layouts(blocks_df: DataFrame) -> DataFrame:
    """Return one row per sheet, with its ``headers`` and its row count as ``data_rows``."""
    grouped = blocks_df.filter(isnotnull("sheet_index")).groupBy(
        "file_path", "sheet_index", "sheet_name", "headers"
    )
    return grouped.agg(F.sum("row_count").alias("data_rows"))


def unreadable_files(blocks_df: DataFrame) -> DataFrame:
    """Return the ``file_path`` and ``status`` of files that produced no sheets."""
    return blocks_df.filter(col("status") != OK).select("file_path", "status")


def matches_header_length() -> Column:
    """Return whether a row has exactly as many cells as its header."""
    return size("cells") == size("headers")


def with_named_cells(
    blocks_df: DataFrame, header_mapping: Mapping[str, str]
) -> DataFrame:
    """Apply :func:`explode_sheet_rows` and extract each header in ``header_mapping`` into the column it maps to.

    Headers missing from a sheet produce null. Unmapped non-null cells are stored with their headers, sorted,
    in ``other_cells``, so comparing the mapped columns and ``other_cells`` compares the entire row.
    """
    positions = transform(
        lit(list(header_mapping)),
        lambda header: array_position("headers", header).cast("int") - 1,
    )
    rows_df = explode_sheet_rows(
        blocks_df.withColumn("_positions", positions).withColumn(
            "_taken", array_remove("_positions", -1)
        )
    )

    def label_unmapped_cell(cell: Column, index: Column) -> Column:
        labelled_cell = struct(
            get("headers", index).alias("header"), cell.alias("text")
        )
        return when(cell.isNotNull() & ~array_contains("_taken", index), labelled_cell)

    unmapped_cells = sort_array(array_compact(transform("cells", label_unmapped_cell)))
    all_mapped = matches_header_length() & (size("cells") == size("_taken"))
    cell_exprs = {
        name: get("cells", col("_positions")[index])
        for index, name in enumerate(header_mapping.values())
    }
    cell_exprs["other_cells"] = when(all_mapped, array()).otherwise(unmapped_cells)
    return rows_df.withColumns(cell_exprs).drop("_positions", "_taken")


def union_sheets(blocks_df: DataFrame, header_mapping: Mapping[str, str]) -> DataFrame:
    """Union the sheets by header name, returning the mapped columns and ``other_cells``."""
    return with_named_cells(blocks_df, header_mapping).select(
        *header_mapping.values(), "other_cells"
    )

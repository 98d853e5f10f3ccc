"""Read point shapefiles, each a ``.shp`` geometry file paired with a dBase ``.dbf`` attribute table."""

import struct
from collections.abc import Iterator
from itertools import accumulate, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, left, length

from rillgauge.sources.files import DAMAGED, OK, UNPAIRED, chunks, decode_rows

# File code, header size and shape type codes from the shapefile specification.
_FILE_CODE = 9994
_HEADER_BYTES = 100
_NULL_SHAPE = 0
_POINT_SHAPES = (1, 11, 21)

_RECORDS_PER_BLOCK = 64
_BLOCKS_SCHEMA = (
    "layer string, status string, "
    "records array<struct<record_no int, attributes map<string, string>, geometry struct<x double, y double>>>"
)


def scan_layers(files_df: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """Pair the files by stem and decode each pair into blocks of ``layer``, ``status`` and ``records``."""

    def select_files(extension: str) -> DataFrame:
        stem = left("file_path", length("file_path") - len(extension) - 1)
        return (
            files_df.filter(col("file_path").endswith("." + extension))
            .select(stem, "content")
            .toDF("layer", extension)
        )

    def decode_layer(
        layer: str, shp_bytes: bytes | None, dbf_bytes: bytes | None
    ) -> Iterator[dict]:
        status, records = _read_layer(shp_bytes, dbf_bytes, encoding)
        for block in list(chunks(records, _RECORDS_PER_BLOCK)) or [[]]:
            yield {"layer": layer, "status": status, "records": block}

    return decode_rows(
        select_files("shp").join(select_files("dbf"), "layer", "full"),
        decode_layer,
        _BLOCKS_SCHEMA,
    )


def explode_layer_records(layers_df: DataFrame) -> DataFrame:
    """Return one row per record: ``layer``, 1-based ``record_no``, ``attributes`` and ``geometry`` (null if absent)."""
    return layers_df.select("layer", inline("records"))


def get_unreadable_layers(layers_df: DataFrame) -> DataFrame:
    """Return the ``layer`` and ``status`` of unpaired and damaged layers."""
    return layers_df.filter(col("status") != OK).select("layer", "status")


def _read_layer(
    shp_bytes: bytes | None, dbf_bytes: bytes | None, encoding: str
) -> tuple[str, list[tuple]]:
    if shp_bytes is None or dbf_bytes is None:
        return UNPAIRED, []
    try:
        records = enumerate(
            zip(
                _parse_attributes(dbf_bytes, encoding),
                _parse_points(shp_bytes),
                strict=True,
            ),
            start=1,
        )
        return OK, [
            (record_no, attributes, point)
            for record_no, (attributes, point) in records
            if attributes is not None
        ]
    except (ValueError, IndexError, struct.error):
        return DAMAGED, []


def _parse_points(shp_bytes: bytes) -> Iterator[tuple[float, float] | None]:
    file_code, file_words = struct.unpack_from(">i20xi", shp_bytes)
    if file_code != _FILE_CODE or not _HEADER_BYTES <= 2 * file_words <= len(shp_bytes):
        raise ValueError("Not a complete shapefile.")
    offset = _HEADER_BYTES
    while offset < 2 * file_words:
        (content_words,) = struct.unpack_from(">4xI", shp_bytes, offset)
        (shape_type,) = struct.unpack_from("<8xi", shp_bytes, offset)
        if shape_type != _NULL_SHAPE and shape_type not in _POINT_SHAPES:
            raise ValueError("Not a point layer.")
        yield (
            None
            if shape_type == _NULL_SHAPE
            else struct.unpack_from("<12x2d", shp_bytes, offset)
        )
        offset += 8 + 2 * content_words


def _parse_attributes(
    dbf_bytes: bytes, encoding: str
) -> Iterator[list[tuple[str, str | None]] | None]:
    """Yield each record's (name, value) pairs, or None for a record marked as deleted."""
    record_count, header_size, record_size = struct.unpack_from("<4xIHH", dbf_bytes)
    descriptor_offsets = list(
        takewhile(lambda offset: dbf_bytes[offset] != 0x0D, range(32, header_size, 32))
    )
    field_names = [
        dbf_bytes[offset : offset + 11].partition(b"\0")[0].decode(encoding)
        for offset in descriptor_offsets
    ]
    field_bounds = list(
        accumulate((dbf_bytes[offset + 16] for offset in descriptor_offsets), initial=1)
    )
    if field_bounds[-1] > record_size or header_size + record_count * record_size > len(
        dbf_bytes
    ):
        raise ValueError("Not a complete dBase table.")
    for offset in range(
        header_size, header_size + record_count * record_size, record_size
    ):
        record = dbf_bytes[offset : offset + record_size]
        values = [
            record[start:end].decode(encoding).rstrip(" ") or None
            for start, end in zip(field_bounds, field_bounds[1:])
        ]
        yield None if record.startswith(b"*") else list(zip(field_names, values))

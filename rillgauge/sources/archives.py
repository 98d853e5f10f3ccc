"""Read zip archives that each contain a single export."""

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from rillgauge.sources.files import DAMAGED, EMPTY, OK, decode_files

# Exceptions the standard library raises for truncated, corrupt or encrypted archives and unsupported compression.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


class FirstMember(NamedTuple):
    """Result of extracting an archive. ``member_name`` and ``content`` are set only when the status is ``ok``."""

    status: str
    members: int | None = None
    member_name: str | None = None
    content: bytes | None = None


def extract_first_member(content: bytes) -> FirstMember:
    """Extract the first member in archive order. Later members contain only notes and are ignored."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            entries = archive.infolist()
            if not entries:
                return FirstMember(EMPTY, 0)
            return FirstMember(
                OK, len(entries), entries[0].filename, archive.read(entries[0])
            )
    except _ARCHIVE_ERRORS:
        return FirstMember(DAMAGED)


def extract_first_members(files_df: DataFrame) -> DataFrame:
    """Return one row per archive, with ``file_path`` and the fields of :class:`FirstMember`."""

    def decode_archive(file_path: str, content: bytes) -> Iterator[dict]:
        yield {"file_path": file_path, **extract_first_member(content)._asdict()}

    schema = "file_path string, status string, members int, member_name string, content binary"
    return decode_files(files_df, decode_archive, schema)

"""Parse third-party delimited text files into blocks (see :mod:`rillgauge.sources.sheets`), with per-file headers.

Quoted fields may contain separators, line breaks and doubled quotes; a quote inside an unquoted field is literal.
Byte order marks and blank lines are skipped, and invalid UTF-8 bytes become the replacement character.
Spark's CSV reader is not used because it reads a multiline file in a single task and cannot number its records.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    col,
    collect_list,
    concat,
    decode,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    max_by,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rillgauge.functions.text import empty_to_null
from rillgauge.operators.lookup import LookupTable
from rillgauge.runtime import folders
from rillgauge.runtime.scratch import materialise, release
from rillgauge.runtime.settings import shuffle_partitions
from rillgauge.sources.files import OK, read_downloads, has_file_table, list_files
from rillgauge.sources.sheets import ROWS_PER_BLOCK

# Spark reads materialised chunks in batches of thousands, so each chunk must be small.
LINES_PER_CHUNK = ROWS_PER_BLOCK

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"?'
_SPLIT_KEY = ("file_path", "split")
_CHUNKS_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "split": pa.int64(),
        "number": pa.int64(),
        "content": pa.binary(),
        "cases": pa.list_(
            pa.struct(
                {"tail": pa.int32(), "records": pa.int64(), "ends_quoted": pa.bool_()}
            )
        ),
        "before": pa.list_(pa.int64()),
    }
)


class Dialect(NamedTuple):
    """A CSV dialect: a single-character separator and an ASCII-compatible encoding."""

    sep: str = ";"
    encoding: str = "UTF-8"

    @property
    def field(self) -> str:
        """Regex matching one field, valid in both Java and Python."""
        return rf"(?:{_QUOTED_FIELD_PATTERN})?+[^{re.escape(self.sep)}\r\n]*+"

    @property
    def record(self) -> str:
        """Regex matching one record, excluding its line terminator."""
        return rf"(?=[^\r\n]){self.field}(?:{re.escape(self.sep)}{self.field})*+"


def scan_text_downloads(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    dialect: Dialect,
    missing_ok: bool = False,
) -> DataFrame:
    """Parse a provider's ``.csv`` downloads into blocks, with file paths relative to the data directory."""
    path = folders.join(data_dir, folder)
    if has_file_table(spark, data_dir) or not folders.exists(spark, path):
        return scan_text_contents(
            read_downloads(spark, data_dir, folder, ".csv", missing_ok=missing_ok),
            dialect,
        )
    blocks = scan_text_files(
        spark,
        [file.path for file in list_files(spark, path, "*.csv", recursive=False)],
        dialect,
    )
    # Spark returns the path as a URI, where a plus sign is literal and must not be decoded as a space.
    file_name = url_decode(
        replace(substring_index("file_path", "/", -1), lit("+"), lit("%2B"))
    )
    return blocks.withColumn("file_path", concat(lit(folder + "/"), file_name))


def scan_text_contents(files: DataFrame, dialect: Dialect) -> DataFrame:
    """Parse ``file_path`` and ``content`` rows into blocks. Each file is split by one task and parsed in parallel."""
    text = _decode_content("content", dialect)
    text = when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)
    texts = files.select(
        "file_path", lit(0).cast("bigint").alias("records_before"), text.alias("text")
    )
    batches = _split_into_record_batches(
        texts.withColumn("header", regexp_extract("text", dialect.record, 0)), dialect
    )
    return _parse_record_batches(
        batches.repartition(
            shuffle_partitions(files.sparkSession), "file_path", "rows_before"
        ),
        dialect,
    )


def scan_text_files(
    spark: SparkSession, paths: Sequence[str], dialect: Dialect
) -> DataFrame:
    """Parse files of any size into blocks, reading and parsing each file in parallel.

    Whether a chunk of lines starts inside a quoted field is not known up front, so it is scanned speculatively for
    both quote states. A sequential pass over each file's scan results then resolves the actual state, and
    continuation lines are moved to the chunk where their record starts.
    """
    lines = spark.read.text(
        [folders.literal(path) for path in paths], lineSep="\n"
    ).select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split"),
        col("value").cast("binary").alias("line"),
    )
    chunks = materialise(
        lines.mapInArrow(
            partial(_scan_chunk_boundaries, dialect=dialect),
            from_arrow_schema(_CHUNKS_SCHEMA),
        )
    )
    splits = chunks.groupBy(*_SPLIT_KEY).agg(
        *(max_by(name, "number").alias(name) for name in ("cases", "before"))
    )
    schema = "file_path string, split bigint, case int, done bigint"
    split_states = LookupTable(
        splits.groupBy("file_path").applyInPandas(_resolve_split_quote_states, schema),
        _SPLIT_KEY,
    )
    aligned_chunks = materialise(
        _align_chunks_to_records(split_states.attach(chunks), dialect)
    )
    release(chunks, split_states.table)

    first_chunks = aligned_chunks.where("records_before = 0 AND through > 0")
    headers = first_chunks.select(
        "file_path", regexp_extract("text", dialect.record, 0).alias("header")
    )
    return _parse_record_batches(
        _split_into_record_batches(
            LookupTable(headers, ["file_path"]).attach(aligned_chunks), dialect
        ),
        dialect,
    )


def _align_chunks_to_records(chunks: DataFrame, dialect: Dialect) -> DataFrame:
    """Move continuation bytes (``tail``) to the chunk where their record starts, and decode each chunk as ``text``."""
    stats = col("cases")[col("case")]
    offset = col("done") + col("before")[col("case")]
    # Key both parts of a chunk by the cumulative number of records started by the end of that part.
    parts = array(
        struct(
            offset.alias("through"), substr("content", lit(1), stats.tail).alias("part")
        ),
        struct(
            (offset + stats.records).alias("through"),
            substr("content", stats.tail + 1).alias("part"),
        ),
    )
    sorted_parts = array_sort(
        collect_list(
            struct("split", "number", _decode_content("part", dialect).alias("text"))
        )
    )
    return (
        chunks.select(
            *_SPLIT_KEY, "number", offset.alias("records_before"), inline(parts)
        )
        .where(length("part") > 0)
        .groupBy("file_path", "through")
        .agg(
            F.min("records_before").alias("records_before"),
            array_join(sorted_parts.text, "").alias("text"),
        )
    )


def _scan_chunk_boundaries(
    batches: Iterator[pa.RecordBatch], dialect: Dialect
) -> Iterator[pa.RecordBatch]:
    """Group lines into chunks and scan each split for both initial states: outside and inside a quoted field.

    For each case, ``tail`` is the number of leading bytes that continue an earlier record, ``records`` is the number
    of records that start in the chunk, and ``before`` is the number that started earlier in the split.
    """
    record_regex = re.compile(dialect.record.encode())
    quoted_field_regex = re.compile(
        rf'(?=")(?<![^{re.escape(dialect.sep)}\r\n]){_QUOTED_FIELD_PATTERN}'.encode()
    )

    def scan_chunk(content: bytes, starts_quoted: bool) -> tuple[int, int, bool]:
        tail = record_regex.match(b'"' + content).end() - 1 if starts_quoted else 0
        masked = (
            quoted_field_regex.sub(b'"', content[tail:])
            if b'"' in content
            else content[tail:]
        )
        return tail, sum(map(bool, masked.splitlines())), not masked.endswith(b"\n")

    current_split = None
    for batch in batches:
        chunks, start = [], 0
        for end in sorted(
            {
                end
                for name in _SPLIT_KEY
                for end in pc.run_end_encode(batch[name]).run_ends.tolist()
            }
        ):
            split = batch["file_path"][start].as_py(), batch["split"][start].as_py()
            if split != current_split:
                current_split, chunk_no, offsets, cases = (
                    split,
                    0,
                    [0, 0],
                    [(0, 0, False), (0, 0, True)],
                )
            lines = batch["line"][start:end].to_numpy(zero_copy_only=False).tolist()
            for chunk_start in range(0, len(lines), LINES_PER_CHUNK):
                content = b"\n".join(
                    [*lines[chunk_start : chunk_start + LINES_PER_CHUNK], b""]
                )
                chunk_no, offsets = chunk_no + 1, [
                    offset + case[1] for offset, case in zip(offsets, cases)
                ]
                stats_by_state = {
                    state: scan_chunk(content, state)
                    for state in {case[2] for case in cases}
                }
                cases = [stats_by_state[case[2]] for case in cases]
                chunks.append(
                    dict(
                        zip(
                            _CHUNKS_SCHEMA.names,
                            (*split, chunk_no, content, cases, offsets),
                        )
                    )
                )
            start = end
        yield pa.RecordBatch.from_pylist(chunks, _CHUNKS_SCHEMA)


def _resolve_split_quote_states(splits: pd.DataFrame) -> pd.DataFrame:
    """Return the initial quote state of each split of a file and the number of records started in earlier splits."""
    rows, quote_state, record_offset = [], 0, 0
    for split in splits.sort_values("split").itertuples():
        rows.append((split.file_path, split.split, quote_state, record_offset))
        record_offset += split.before[quote_state] + split.cases[quote_state]["records"]
        quote_state = int(split.cases[quote_state]["ends_quoted"])
    return pd.DataFrame(rows)


def _decode_content(content: str, dialect: Dialect) -> Column:
    if dialect.encoding.upper() == "UTF-8":
        return make_valid_utf8(col(content).cast("string"))
    return decode(content, dialect.encoding)


def _split_into_record_batches(pieces: DataFrame, dialect: Dialect) -> DataFrame:
    """Split record-aligned text into block-sized batches, dropping the header. A header-only file yields one batch."""
    without_header = regexp_replace("text", rf"\A[\r\n]*+{dialect.record}", "")
    body = when(col("records_before") == 0, without_header).otherwise(col("text"))
    batches = regexp_extract_all(
        body, lit(rf"(?:{dialect.record}[\r\n]*+){{1,{ROWS_PER_BLOCK}}}+"), 0
    )
    exploded = pieces.select(
        "file_path",
        "header",
        "records_before",
        posexplode_outer(batches).alias("place", "run"),
    )
    rows_before = (
        greatest(col("records_before") - 1, lit(0))
        + zeroifnull("place") * ROWS_PER_BLOCK
    )
    return exploded.select(
        "file_path", "header", rows_before.alias("rows_before"), "run"
    ).fillna({"run": ""})


def _parse_record_batches(batches: DataFrame, dialect: Dialect) -> DataFrame:
    def unquote(field: Column) -> Column:
        quoted, suffix = (
            regexp_extract(field, r'(?s)"((?:[^"]++|"")*+)"?(.*)', group)
            for group in (1, 2)
        )
        unescaped = concat(replace(quoted, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unescaped).otherwise(field)

    def split_fields(record: Column) -> Column:
        sep = re.escape(dialect.sep)
        fields = regexp_extract_all(
            concat(lit(dialect.sep), record), lit(f"{sep}({dialect.field})")
        )
        values = when(record.contains('"'), transform(fields, unquote)).otherwise(
            F.split(record, sep)
        )
        return transform(values, empty_to_null)

    return batches.withColumn(
        "records", regexp_extract_all("run", lit(dialect.record), 0)
    ).select(
        "file_path",
        lit(OK).alias("status"),
        lit(0).alias("sheet_index"),
        lit(None).cast("string").alias("sheet_name"),
        split_fields(col("header")).alias("headers"),
        "rows_before",
        size("records").alias("row_count"),
        transform("records", split_fields).alias("rows"),
    )

"""Test delimited text parsing against Python's csv module. All files are synthetic; some are intentionally malformed."""

import csv
import gzip
import io
import random

import pytest

from rillgauge import schemas
from rillgauge.plans import ingestion, preparation
from rillgauge.providers.waterbase import RESULT_HEADERS
from rillgauge.runtime.scratch import materialise
from rillgauge.sources import text_files
from rillgauge.sources.sheets import explode_sheet_rows
from rillgauge.sources.tables import read_table
from rillgauge.sources.text_files import Dialect, scan_text_downloads
from tests.file_builders import write_download_files
from tests.support import assert_same_rows, write_input_table, session_settings

SMALL_SPLITS_CONFIG = {
    "spark.sql.files.maxPartitionBytes": 3000,
    "spark.sql.files.openCostInBytes": 0,
}
WATERBASE_LOOKUP_FILES = {
    "waterbase_sites.csv": b"monitoringSiteIdentifier,waterBodyIdentifierScheme,lon,lat\ns1,Surface,1,n.d.\n",
    "waterbase_properties.csv": b"Label,Notation\nCalcium,c\n",
}


def build_edge_case_files(encoding):
    rng = random.Random(3)
    tokens = ["a", "é", " ", ";", ";", '"', '"', '""', "\n", "\n", "\r\n", "\r"]
    texts = {f"soup {n}+%.csv": "".join(rng.choices(tokens, k=6000)) for n in range(3)}
    texts["long field.csv"] = (
        '"h\n1";h2\n1;"' + "line\n" * 3000 + '"\n2;5" pipe\n3;"' + "x" * 50_000 + '"'
    )
    texts |= {"header only.csv": "\n\nh1;h2", "blank.csv": "\n"}
    return {
        f"text/{name}": (text + "\n").encode(encoding) for name, text in texts.items()
    }


@pytest.mark.parametrize(
    ("packed", "encoding", "codec"),
    [
        (False, "UTF-8", "utf-8-sig"),
        (False, "ISO-8859-1", "latin-1"),
        (True, "UTF-8", "utf-8-sig"),
    ],
)
def test_records_match_csv_reader_across_split_boundaries(
    spark, tmp_path, packed, encoding, codec
):
    files, expected = build_edge_case_files(codec), []
    for path, content in files.items():
        records = filter(
            None,
            csv.reader(io.StringIO(content.decode(codec), newline=""), delimiter=";"),
        )
        rows = [[cell or None for cell in record] for record in records]
        expected += [
            (path, row_no, rows[0], row) for row_no, row in enumerate(rows[1:], start=1)
        ]
    if packed:
        write_input_table(
            tmp_path,
            "source_files",
            schemas.FILES_SCHEMA,
            [(path, None, content) for path, content in files.items()],
        )
    else:
        write_download_files(tmp_path, files)
    with session_settings(spark, SMALL_SPLITS_CONFIG):
        blocks_df = scan_text_downloads(
            spark, str(tmp_path), "text", Dialect(";", encoding)
        )
    assert_same_rows(
        explode_sheet_rows(blocks_df).select("file_path", "row_no", "headers", "cells"),
        expected,
    )


def test_large_file_is_split_into_multiple_partitions(spark, tmp_path, monkeypatch):
    partition_counts = []

    def materialise_spy(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return materialise(df)

    monkeypatch.setattr(text_files, "materialise", materialise_spy)
    write_download_files(
        tmp_path, {"text/all.csv": b"n;note\n" + b'1;"two\nlines"\n' * 2000}
    )
    with session_settings(
        spark,
        {
            **SMALL_SPLITS_CONFIG,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        blocks_df = scan_text_downloads(spark, str(tmp_path), "text", Dialect())
    assert min(partition_counts) >= 8
    assert_same_rows(
        explode_sheet_rows(blocks_df).groupBy("cells").count(),
        [(["1", "two\nlines"], 2000)],
    )


def test_text_table_quarantines_malformed_records(spark, tmp_path, caplog):
    records = [
        f"s1,RW,c,2001-2-3,{suffix}"
        for suffix in ("1.5,mg/l", "2,5,mg/l", "3", "n.d.,g/l")
    ]
    results_csv = "\n".join([",".join(list(RESULT_HEADERS)[:6]), *records]).encode()
    data_dir = write_download_files(
        tmp_path, {**WATERBASE_LOOKUP_FILES, "waterbase_observations.csv": results_csv}
    )
    published_df = preparation.prepare_waterbase(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(published_df.select("lat", "value", "unit"), [(None, 1.5, "mg/l")])
    assert_same_rows(
        spark.read.parquet(
            str(tmp_path / "out" / "malformed" / "waterbase_observations")
        ).select("row_no", "fault"),
        [(2, "field_count"), (3, "field_count"), (4, "result_observed_value")],
    )
    assert "3 malformed records" in caplog.text


def test_malformed_record_in_reference_table_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="upper_limit"):
        read_table(
            spark,
            write_download_files(
                tmp_path, {"trim_limits.csv": b"param_code;upper_limit\npH;9,5\n"}
            ),
            "trim_limits",
        )


def test_text_table_supports_compressed_files_and_different_column_order(
    spark, tmp_path
):
    files = {
        "a.csv": b"First Part;secondPart\n1;2\n",
        "b.csv.gz": gzip.compress(b"secondPart\n3\n"),
    }
    write_download_files(tmp_path / "notes.csv", files)
    notes_df = read_table(spark, str(tmp_path), "notes")
    assert_same_rows(
        notes_df.select("first_part", "second_part"), [("1", "2"), (None, "3")]
    )


def test_prepare_waterbase_reads_ingested_results(spark, tmp_path):
    results_csv = f"{','.join(RESULT_HEADERS)}\ns1,RW,c,2001-2-3,1.5,mg/l,\ns1,RW,c,2001-2-4,2,5,mg/l,\n".encode()
    data_dir = write_download_files(
        tmp_path, {**WATERBASE_LOOKUP_FILES, "waterbase/a.csv": results_csv}
    )
    ingestion.ingest_waterbase_csv(spark, data_dir, f"{data_dir}/waterbase")
    assert_same_rows(
        preparation.prepare_waterbase(spark, data_dir).select("param_desc", "value"),
        [("Calcium", 1.5)],
    )

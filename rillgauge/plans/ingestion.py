"""Ingest downloaded files into tables. Unreadable files are listed in ``unreadable_files`` and do not fail the job.

A missing folder or lookup table raises an error unless ``missing_ok`` is set, in which case it is treated as empty.
With ``compress``, the text files in ``observations`` are gzipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, length, lit, sha2

from rillgauge.plans.preparation import publish_source
from rillgauge.providers import gemstat, glorich, waterbase
from rillgauge.providers.source import Source
from rillgauge.runtime import folders
from rillgauge.runtime.actions import run_together
from rillgauge.runtime.scratch import materialise, resolve_output_folder
from rillgauge.schemas import GLORICH
from rillgauge.sources.archives import extract_first_members
from rillgauge.sources.delimited import write_delimited
from rillgauge.sources.files import read_downloads, read_file_table, has_file_table
from rillgauge.sources.point_layers import (
    explode_layer_records,
    scan_layers,
    get_unreadable_layers,
)
from rillgauge.sources.sheets import (
    SHEET_ROWS_SCHEMA,
    matches_header_length,
    explode_sheet_rows,
    unreadable_files,
)
from rillgauge.sources.tables import ALLOW_LIST, read_code_list, write_table
from rillgauge.sources.text_files import scan_text_contents, scan_text_downloads
from rillgauge.sources.workbooks import (
    WorkbookDecoder,
    decode_any_workbook,
    decode_xml_workbook,
    scan_workbooks,
)

__all__ = [
    "ingest_gemstat_archives",
    "ingest_gemstat_workbooks",
    "ingest_glorich_files",
    "ingest_waterbase_files",
    "ingest_waterbase_csv",
    "unpack_archives",
    "scan_workbook_rows",
    "scan_binary_workbooks",
    "workbook_layout_audit",
    "scan_point_layers",
]


def ingest_gemstat_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    allow_binary: bool = False,
    missing_ok: bool = False,
    compress: bool = False,
) -> DataFrame:
    """Ingest GEMStat in lenient mode from zipped workbooks, whose readings start on the fourth sheet.

    Only the first member of each archive is read. Sheets from all workbooks are unioned by column name, and rows
    repeated in overlapping exports are deduplicated.
    """

    def build_source(blocks_df: DataFrame) -> Source:
        return gemstat.build_lenient_source(
            gemstat.build_tables_from_sheets(blocks_df, gemstat.is_data_sheet_by_name())
        )

    archives_df = read_downloads(
        spark, data_dir, gemstat.FOLDER, ".zip", missing_ok=missing_ok
    )
    return _publish_workbooks(
        archives_df,
        allow_binary,
        build_source,
        resolve_output_folder(spark, output_dir),
        compress,
    )


def ingest_gemstat_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    allow_binary: bool = False,
) -> DataFrame:
    """Ingest GEMStat in strict mode from unzipped workbooks, reading observations from all non-metadata sheets."""
    allow_list_df = read_code_list(spark, data_dir, ALLOW_LIST)

    def build_source(blocks_df: DataFrame) -> Source:
        return gemstat.build_strict_source(
            gemstat.build_tables_from_sheets(blocks_df, gemstat.is_data_sheet()),
            allow_list_df,
        )

    workbooks_df = read_downloads(spark, data_dir, gemstat.FOLDER, ".xls")
    return _publish_workbooks(
        workbooks_df,
        allow_binary,
        build_source,
        resolve_output_folder(spark, output_dir),
    )


def ingest_glorich_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    guess_formats: bool = False,
    missing_ok: bool = False,
    compress: bool = False,
) -> DataFrame:
    """Ingest GLORICH from point shapefiles and wide-format Latin-1 sample files.

    The files may differ in their columns and column order. Records with the wrong number of fields are quarantined,
    and records that appear in multiple files are deduplicated.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    try:
        parameters_df = read_code_list(spark, data_dir, GLORICH, output_folder)
    except FileNotFoundError:
        if not missing_ok:
            raise
        parameters_df = spark.createDataFrame(
            [], "param_code string, param_desc string, unit string"
        )
    layers_df, blocks_df = run_together(
        spark,
        lambda: _materialise_layers(spark, data_dir, missing_ok),
        lambda: materialise(
            scan_text_downloads(
                spark, data_dir, glorich.FOLDER, glorich.DIALECT, missing_ok
            )
        ),
    )

    def publish_observations() -> DataFrame:
        stations_df = glorich.parse_station_layers(explode_layer_records(layers_df))
        samples_df = glorich.parse_sample_sheets(blocks_df)
        return publish_source(
            glorich.source(stations_df, parameters_df, samples_df, guess_formats),
            output_folder,
            compress=compress,
        )

    observations_df, *_ = run_together(
        spark,
        publish_observations,
        lambda: write_table(
            _find_malformed_rows(blocks_df),
            folders.join(output_folder, "malformed_records"),
        ),
        lambda: _report_unreadable_files(
            get_unreadable_layers(layers_df), output_folder
        ),
    )
    return observations_df


def ingest_waterbase_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    missing_ok: bool = False,
    compress: bool = False,
) -> DataFrame:
    """Ingest Waterbase from its result, site and property CSV files.

    Results are parsed as in ``ingest_waterbase_csv``. Site records are deduplicated across files, and non-numeric
    coordinates become null. Malformed records from all three file types are quarantined.
    """
    output_folder = resolve_output_folder(spark, output_dir)

    def load_lookup_blocks(table_name: str, subfolder: str) -> DataFrame:
        if has_file_table(spark, data_dir, table_name):
            return materialise(
                scan_text_contents(
                    read_file_table(spark, data_dir, table_name), waterbase.DIALECT
                )
            )
        path = folders.join(waterbase.FOLDER, subfolder)
        return materialise(
            scan_text_downloads(spark, data_dir, path, waterbase.DIALECT, missing_ok)
        )

    (results_df, malformed_results_df), sites_df, properties_df = run_together(
        spark,
        lambda: _read_waterbase_records(spark, data_dir, missing_ok),
        lambda: load_lookup_blocks("waterbase_site_files", "sites"),
        lambda: load_lookup_blocks("waterbase_property_files", "properties"),
    )
    source = waterbase.source(
        waterbase.parse_site_sheets(sites_df),
        waterbase.parse_property_sheets(properties_df),
        results_df,
    )
    malformed_lookups_df = _find_malformed_rows(
        sites_df.union(properties_df)
    ).withColumn("fault", lit("field_count"))
    observations_df, _ = run_together(
        spark,
        lambda: publish_source(source, output_folder, compress=compress),
        lambda: write_table(
            malformed_results_df.unionByName(malformed_lookups_df),
            folders.join(output_folder, "malformed_records"),
        ),
    )
    return observations_df


def ingest_waterbase_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load Waterbase result files into one typed, deduplicated table and quarantine malformed records.

    Columns are resolved from each file's header, and empty fields and ``NA`` are read as null. A record is malformed
    if it has the wrong number of fields or a non-numeric value.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    valid_df, malformed_df = _read_waterbase_records(spark, data_dir)
    results_df, _ = run_together(
        spark,
        lambda: write_table(
            valid_df.distinct(), folders.join(output_folder, "results")
        ),
        lambda: write_table(malformed_df, folders.join(output_folder, "quarantine")),
    )
    return results_df


def unpack_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the first member of each GEMStat archive, keyed by archive path, and return the members' metadata."""
    members_df = extract_first_members(
        read_downloads(spark, data_dir, gemstat.FOLDER, ".zip")
    ).withColumns(
        {
            "member_bytes": length("content").cast("bigint"),
            "member_sha256": sha2("content", 256),
        }
    )
    return write_table(
        members_df, folders.join(resolve_output_folder(spark, output_dir), "members")
    ).drop("content")


def scan_workbook_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    decoder: WorkbookDecoder = decode_xml_workbook,
    zipped: bool = True,
) -> DataFrame:
    """Read the rows of every workbook sheet into one table, with cells as strings.

    Zipped workbooks are included if ``zipped`` is set. ``decoder`` runs on the executors and parses one file's bytes
    into named sheets.
    """
    files = read_downloads(
        spark, data_dir, gemstat.FOLDER, *((".xls", ".zip") if zipped else (".xls",))
    )
    blocks_df = materialise(scan_workbooks(files, decoder))
    _report_unreadable_files(
        unreadable_files(blocks_df), resolve_output_folder(spark, output_dir)
    )
    return explode_sheet_rows(blocks_df).select(*SHEET_ROWS_SCHEMA)


def scan_binary_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    decoder: WorkbookDecoder = decode_any_workbook,
) -> DataFrame:
    """Run ``scan_workbook_rows`` on ``.xls`` files only, decoding binary workbooks with ``xlrd`` by default."""
    return scan_workbook_rows(
        spark, data_dir, output_dir, decoder=decoder, zipped=False
    )


def workbook_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List data sheets that do not have the ten expected columns or that position-based selection would skip."""
    return gemstat.find_layout_errors(
        scan_workbooks(read_downloads(spark, data_dir, gemstat.FOLDER, ".xls", ".zip"))
    )


def scan_point_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load GLORICH station points and their attributes from shapefiles.

    A layer is a ``.shp`` and a ``.dbf`` file of the same name. Deleted records are skipped, and coordinates are not
    reprojected.
    """
    layers_df = _materialise_layers(spark, data_dir)
    _report_unreadable_files(
        get_unreadable_layers(layers_df), resolve_output_folder(spark, output_dir)
    )
    stations_df = glorich.parse_station_layers(explode_layer_records(layers_df))
    coordinate_cols = col("geometry.y").alias("lat"), col("geometry.x").alias("lon")
    return stations_df.select(
        "layer", "record_no", "stat_id", "station_name", *coordinate_cols
    )


def _publish_workbooks(
    files: DataFrame,
    allow_binary: bool,
    build_source: Callable[[DataFrame], Source],
    output_folder: str,
    compress: bool = False,
) -> DataFrame:
    blocks_df = materialise(
        scan_workbooks(
            files, decode_any_workbook if allow_binary else decode_xml_workbook
        )
    )
    observations_df, _ = run_together(
        files.sparkSession,
        lambda: publish_source(
            build_source(blocks_df), output_folder, compress=compress
        ),
        lambda: _report_unreadable_files(unreadable_files(blocks_df), output_folder),
    )
    return observations_df


def _read_waterbase_records(
    spark: SparkSession, data_dir: str, missing_ok: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read the result files and return the valid records (including duplicates) and the malformed records."""
    blocks_df = materialise(
        scan_text_downloads(
            spark, data_dir, waterbase.FOLDER, waterbase.DIALECT, missing_ok
        )
    )
    records_df = waterbase.parse_result_sheets(blocks_df)
    valid_df = records_df.filter(isnull("fault")).select(
        *waterbase.RESULT_HEADERS.values()
    )
    return valid_df, records_df.filter(isnotnull("fault")).select(
        "file_path", "row_no", "fault", "cells"
    )


def _find_malformed_rows(blocks_df: DataFrame) -> DataFrame:
    return (
        explode_sheet_rows(blocks_df)
        .filter(~matches_header_length())
        .select("file_path", "row_no", "cells")
    )


def _materialise_layers(
    spark: SparkSession, data_dir: str, missing_ok: bool = False
) -> DataFrame:
    files = read_downloads(
        spark, data_dir, glorich.FOLDER, ".shp", ".dbf", missing_ok=missing_ok
    )
    return materialise(scan_layers(files, glorich.DIALECT.encoding))


def _report_unreadable_files(files: DataFrame, output_folder: str) -> None:
    write_delimited(files, folders.join(output_folder, "unreadable_files"))

"""Read named input tables from a data directory and write Parquet outputs."""

import logging
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    struct,
    trim,
    when,
)

from rillgauge import schemas
from rillgauge.functions.numbers import parse_decimal
from rillgauge.operators.cleaning import MissingColumnsError, require_columns
from rillgauge.runtime import folders
from rillgauge.runtime.scratch import materialise, materialise_with_counts, release
from rillgauge.sources.files import list_files
from rillgauge.sources.sheets import (
    matches_header_length,
    collect_header_names,
    with_named_cells,
)
from rillgauge.sources.text_files import Dialect, scan_text_files

log = logging.getLogger(__name__)

ALLOW_LIST = "wanted"

MISSING_TOKENS = ("NA", "N/A", "NaN", "nan", "NULL", "null")
"""Placeholders that exports commonly use for null values."""

# A code list may be delivered as a separate table with the provider's column names instead of in ``code_lists``.
_CODE_LIST_TABLES = {
    schemas.GEMSTAT: (
        "gemstat_parameters",
        {"parameter_code": "param_code", "parameter_long_name": "param_desc"},
    ),
    schemas.GLORICH: (
        "glorich_parameters",
        {"parameter_name": "param_code", "description": "param_desc"},
    ),
    schemas.WATERBASE: (
        "waterbase_properties",
        {"notation": "param_code", "label": "param_desc"},
    ),
    ALLOW_LIST: ("wanted_parameters", {"gemstat": "param_code"}),
}

# Dialect overrides for CSV tables. The default is ';'-separated UTF-8.
_TEXT_DIALECTS = {
    "glorich_samples": Dialect(encoding="ISO-8859-1"),
    "waterbase_sites": Dialect(","),
    "waterbase_properties": Dialect(","),
    "waterbase_observations": Dialect(","),
}

# Column types for CSV tables. Unlisted columns are read as strings.
_TEXT_COLUMN_TYPES = {
    "crosswalk": schemas.CROSSWALK_SCHEMA,
    "gemstat_observations": {"depth": "double", "value": "double"},
    "gemstat_stations": {"latitude": "double", "longitude": "double"},
    "glorich_samples": {"stat_id": "bigint"},
    "river_observations": schemas.OBSERVATIONS_SCHEMA,
    "source_observations": schemas.DELIVERIES_SCHEMA,
    "trim_limits": schemas.TRIM_LIMITS_SCHEMA,
    "waterbase_observations": schemas.WATERBASE_RESULTS_SCHEMA,
    "waterbase_sites": {"lat": "double", "lon": "double"},
}

# Unparseable values in these columns become null, because the rest of the record is still usable.
_NULL_ON_ERROR_COLUMNS = ("depth", "lat", "latitude", "lon", "longitude")
# Dropping a row from these tables would affect every result, so a malformed record fails the job.
_MANUALLY_MAINTAINED_TABLES = ("crosswalk", "trim_limits")


class TextTable(NamedTuple):
    """Parsed text files: valid records (``sound``, source position in ``_place``), malformed ones and their count."""

    sound: DataFrame
    malformed: DataFrame
    n_malformed: int


def find_table_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the path of ``<name>.parquet``, else ``<name>.csv``, else None. Either may be a file or a directory."""
    paths = (
        folders.join(data_dir, f"{name}.{extension}")
        for extension in ("parquet", "csv")
    )
    return next((path for path in paths if folders.exists(spark, path)), None)


def require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Like :func:`find_table_path`, but raise ``FileNotFoundError`` if the table does not exist."""
    if path := find_table_path(spark, data_dir, name):
        return path
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv.")


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    output_dir: str | None = None,
    files: Sequence[str] = (),
) -> DataFrame:
    """Read an input table, or only the given ``files`` of it, keeping all source columns.

    CSV records with the wrong field count or a value that cannot be cast to its column type are quarantined. Their
    count is logged as a warning, and they are written to ``malformed/<name>`` under ``output_dir`` if it is set.
    """
    path = require_table_path(spark, data_dir, name)
    if path.endswith(".csv"):
        return _read_text_table(
            spark,
            files or [file.path for file in list_files(spark, path)],
            name,
            output_dir,
        )
    if files and not folders.is_file(spark, path):
        return spark.read.option("basePath", path).parquet(*map(folders.literal, files))
    return spark.read.parquet(folders.literal(path))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting existing output, and return it read back from ``path``."""
    df.write.parquet(path, "overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(folders.literal(path))


def read_code_list(
    spark: SparkSession, data_dir: str, list_name: str, output_dir: str | None = None
) -> DataFrame:
    """Read a source's parameter dictionary, or the ``ALLOW_LIST`` of GEMStat codes."""
    table_name, column_mapping = _CODE_LIST_TABLES[list_name]
    if find_table_path(spark, data_dir, table_name):
        return read_table(spark, data_dir, table_name, output_dir).withColumnsRenamed(
            column_mapping
        )
    code_lists = read_table(spark, data_dir, "code_lists", output_dir)
    require_columns(code_lists, "code lists", ["list_name", "param_code"])
    return code_lists.filter(col("list_name") == list_name)


def header_to_column_name(header: str) -> str:
    """The table column for a header such as ``GEMS Station Number`` or ``resultObservedValue``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])| +", "_", header).lower()


def scan_delimited(
    spark: SparkSession,
    paths: Sequence[str],
    dialect: Dialect = Dialect(),
    types: schemas.Schema | None = None,
    rename: Callable[[str], str] = str,
) -> TextTable:
    """Read delimited files and union them by renamed header. Columns not listed in ``types`` are strings.

    Empty fields and ``MISSING_TOKENS`` become null. A record is malformed if it has the wrong field count or a value
    that cannot be cast to its column type.
    """
    blocks = materialise(scan_text_files(spark, paths, dialect))
    # Use positional aliases until the end, since Spark is case-insensitive and would confuse headers like Co and CO.
    aliases = {
        header: f"cell_{index}"
        for index, header in enumerate(collect_header_names(blocks))
    }
    if not aliases:
        raise MissingColumnsError(f"There is no header in {list(paths)}.")
    value_cols = []
    error_checks = [when(~matches_header_length(), "field_count")]
    for header, alias in aliases.items():
        column = rename(header)
        raw_value = when(~col(alias).isin(*MISSING_TOKENS), col(alias))
        value = _cast_text(raw_value, (types or {}).get(column, "string"))
        value_cols.append(value.alias(column))
        if column not in _NULL_ON_ERROR_COLUMNS:
            error_checks.append(when(raw_value.isNotNull() & value.isNull(), column))

    validated_df = with_named_cells(blocks, aliases).withColumn(
        "fault", coalesce(*error_checks)
    )
    error_col = when(isnotnull("fault"), struct("fault", "cells")).alias("_damage")
    records = validated_df.select(
        *value_cols, struct("file_path", "row_no").alias("_place"), error_col
    )
    records, _, n_malformed = materialise_with_counts(
        records, isnotnull("_damage").cast("int")
    )
    release(blocks)
    malformed_df = records.filter(isnotnull("_damage")).select("_place.*", "_damage.*")
    return TextTable(
        records.filter(isnull("_damage")).drop("_damage"), malformed_df, n_malformed
    )


def _read_text_table(
    spark: SparkSession, paths: Sequence[str], name: str, output_dir: str | None
) -> DataFrame:
    def rename(header: str) -> str:
        is_parameter_code = name == "glorich_samples" and header not in (
            "STAT_ID",
            "RESULT_DATETIME",
        )
        return header if is_parameter_code else header_to_column_name(header)

    dialect = _TEXT_DIALECTS.get(name, Dialect())
    valid_df, malformed_df, n_malformed = scan_delimited(
        spark, paths, dialect, _TEXT_COLUMN_TYPES.get(name), rename
    )
    if output_dir:
        write_table(malformed_df, folders.join(output_dir, "malformed", name))
    if n_malformed:
        message = f"{name}.csv has {n_malformed} malformed records, such as {malformed_df.first().asDict()}."
        if name in _MANUALLY_MAINTAINED_TABLES:
            raise ValueError(message)
        log.warning("%s They are left out.", message)
    if name == "trim_limits" and "line_no" not in valid_df.columns:
        valid_df = valid_df.orderBy("_place").withColumn(
            "line_no", monotonically_increasing_id() + 1
        )
    return valid_df.drop("_place")


def _cast_text(text: Column, data_type: str) -> Column:
    return (
        parse_decimal(trim(text)) if data_type == "double" else text.try_cast(data_type)
    )

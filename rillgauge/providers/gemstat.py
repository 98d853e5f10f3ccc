"""GEMStat provider: workbooks with a station sheet, a parameter sheet and long-format data sheets."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    bool_and,
    bool_or,
    col,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from rillgauge.functions.dates import parse_iso_date
from rillgauge.functions.numbers import nan_to_null, parse_decimal
from rillgauge.functions.text import is_null_or_empty
from rillgauge.operators.cleaning import deduplicate, drop_null_rows, require_columns
from rillgauge.operators.counts import stage_counts
from rillgauge.operators.lookup import LookupTable
from rillgauge.operators.reshape import union_with_label
from rillgauge.providers.source import (
    Source,
    deduplicate_by_station,
    flag_unparseable_readings,
)
from rillgauge.schemas import GEMSTAT
from rillgauge.sources.files import OK
from rillgauge.sources.sheets import get_sheet_layouts, union_sheets
from rillgauge.sources.tables import header_to_column_name

FOLDER = "gemstat"
RIVER_TYPE = "River station"
BELOW_LIMIT_FLAG = "<"

# The metadata sheets at the start of a GEMStat export, and the expected headers for each sheet type.
STATION_SHEET = "Station_Metadata"
PARAMETER_SHEET = "Parameter_Metadata"
METADATA_SHEETS = (STATION_SHEET, PARAMETER_SHEET, "Methods_Metadata")
STATION_HEADERS = (
    "GEMS Station Number",
    "Station Name",
    "Water Type",
    "Latitude",
    "Longitude",
)
PARAMETER_HEADERS = {
    "Parameter Code": "param_code",
    "Parameter Long Name": "param_desc",
}
DATA_HEADERS = (
    "GEMS Station Number",
    "Sample Date",
    "Sample Time",
    "Depth",
    "Parameter Code",
    "Analysis Method Code",
    "Value Flags",
    "Value",
    "Unit",
    "Data Quality",
)


class Tables(NamedTuple):
    """One unioned DataFrame per sheet type. Values and coordinates may be numeric or string columns."""

    stations: DataFrame
    parameters: DataFrame
    observations: DataFrame


def stations(df: DataFrame) -> DataFrame:
    """Return the station table with standard column names."""
    column_mapping = {
        "gems_station_number": "station_id",
        "latitude": "lat",
        "longitude": "lon",
    }
    require_columns(df, "GEMStat stations", [*column_mapping, "water_type"])
    return df.withColumnsRenamed(column_mapping)


def readings(df: DataFrame) -> DataFrame:
    """Return the observation table with standard column names."""
    column_mapping = {
        "gems_station_number": "station_id",
        "parameter_code": "param_code",
        "sample_date": "date_text",
    }
    require_columns(df, "GEMStat observations", [*column_mapping, "value", "unit"])
    return df.withColumnsRenamed(column_mapping)


def is_flagged() -> Column:
    """Return whether a reading is flagged as estimated or outside the detection range."""
    return ~is_null_or_empty(col("value_flags"))


def flag_censored_readings(df: DataFrame) -> DataFrame:
    """Return ``param_code``, ``unit``, ``value`` and the ``below_limit`` censoring flag for each distinct reading."""
    below_limit = col("value_flags").eqNullSafe(BELOW_LIMIT_FLAG)
    return deduplicate(readings(df)).select(
        "param_code", "unit", "value", below_limit.alias("below_limit")
    )


def count_station_stages(df: DataFrame) -> DataFrame:
    """Count the stations remaining after each filter stage."""
    all_stations = stations(df)
    filters = {"distinct": True, "river": _is_river()}
    return stage_counts(all_stations, {"listed": True}).union(
        stage_counts(deduplicate(all_stations), filters)
    )


def build_lenient_source(tables: Tables) -> Source:
    """Build a source of all non-null readings at river stations, even if flagged, non-positive or lacking coordinates."""
    return _source(
        tables,
        _distinct_stations(tables),
        _deduplicate_and_parse_by_station(readings(tables.observations)),
        lit(True),
    )


def build_strict_source(tables: Tables, allow_list: DataFrame) -> Source:
    """Build a source of positive, unflagged readings for allow-listed codes at river stations with both coordinates."""
    require_columns(tables.observations, "GEMStat observations", ["value_flags"])
    allowed_codes = LookupTable(
        allow_list.select("param_code", lit(True).alias("wanted")).distinct(),
        ["param_code"],
    )
    is_valid = col("wanted") & ~is_flagged() & (isnull("value") | (col("value") > 0))
    distinct_readings = _deduplicate_and_parse_by_station(
        allowed_codes.attach(readings(tables.observations), "left")
    )
    return _source(
        tables,
        drop_null_rows(_distinct_stations(tables), "lat", "lon"),
        distinct_readings,
        is_valid,
    )


def classify_strict_outcomes(tables: Tables, allow_list: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each distinct reading: the first :func:`build_strict_source` rule it fails, or ``kept``."""
    has_coordinates = isnotnull("lat") & isnotnull("lon")
    by_station = _distinct_stations(tables).groupBy("station_id")
    station_flags = by_station.agg(
        bool_or(has_coordinates).alias("located"),
        bool_or(has_coordinates & _is_river()).alias("river"),
    )
    labelled_codes = union_with_label(
        "list", {"known": tables.parameters, "wanted": allow_list}
    )
    code_flags = labelled_codes.groupBy("param_code").agg(
        *(bool_or(col("list") == name).alias(name) for name in ("known", "wanted"))
    )

    def is_false_or_null(flag_col: str) -> Column:
        return ~col(flag_col).eqNullSafe(True)

    outcome = (
        when(isnull("located"), "unknown_station")
        .when(is_false_or_null("known"), "unknown_code")
        .when(is_false_or_null("located"), "unlocated")
        .when(is_false_or_null("river"), "not_river")
        .when(is_false_or_null("wanted"), "not_wanted")
        .when(isnull("value"), "no_value")
        .when(col("value") <= 0, "not_positive")
        .when(is_flagged(), "flagged")
        .when(isnull("date") & isnotnull("date_text"), "bad_date")
        .otherwise("kept")
    )
    with_station_flags = LookupTable(station_flags, ["station_id"]).attach(
        _distinct_readings(tables), "left"
    )
    return (
        LookupTable(code_flags, ["param_code"])
        .attach(with_station_flags, "left")
        .withColumn("outcome", outcome)
    )


def is_data_sheet() -> Column:
    """Return whether a sheet contains readings, based on its name."""
    return ~col("sheet_name").isin(*METADATA_SHEETS)


def is_data_sheet_by_name() -> Column:
    """Return whether a sheet contains readings, based on its position in the workbook."""
    return col("sheet_index") >= len(METADATA_SHEETS)


def build_tables_from_sheets(blocks: DataFrame, data_sheet_filter: Column) -> Tables:
    """Union each sheet type across all workbooks, so a reading can join to a station listed in any of them."""
    sheet_name = col("sheet_name")
    return Tables(
        union_sheets(
            blocks.filter(sheet_name == STATION_SHEET),
            {header: header_to_column_name(header) for header in STATION_HEADERS},
        ),
        union_sheets(blocks.filter(sheet_name == PARAMETER_SHEET), PARAMETER_HEADERS),
        union_sheets(
            blocks.filter(data_sheet_filter),
            {header: header_to_column_name(header) for header in DATA_HEADERS},
        ),
    )


def find_layout_errors(blocks: DataFrame) -> DataFrame:
    """Return the data sheets that have unexpected headers or occupy a position reserved for metadata."""
    expected_headers = lit(list(DATA_HEADERS))
    headers = col("headers")
    invalid_sheets = get_sheet_layouts(blocks).filter(
        is_data_sheet() & ((headers != expected_headers) | ~is_data_sheet_by_name())
    )
    return invalid_sheets.select(
        "file_path",
        "sheet_index",
        "sheet_name",
        sort_array(array_except(expected_headers, headers)).alias("missing"),
        sort_array(array_except(array_compact(headers), expected_headers)).alias(
            "extra"
        ),
        (~is_data_sheet_by_name()).alias("skipped_by_position"),
        "data_rows",
    )


def summarise_workbook_loads(blocks: DataFrame) -> DataFrame:
    """Return one row per file with its status (``loaded`` or ``failed``), sheet count and data row count."""
    return blocks.groupBy("file_path").agg(
        when(bool_and(col("status") == OK), "loaded")
        .otherwise("failed")
        .alias("status"),
        zeroifnull(F.max("sheet_index") + 1).alias("sheets"),
        F.sum(when(is_data_sheet(), col("row_count")).otherwise(0)).alias("data_rows"),
    )


def _source(
    tables: Tables, stations_df: DataFrame, distinct: DataFrame, is_valid: Column
) -> Source:
    """Build the source, flagging parse failures before filtering on ``is_valid`` so the quarantine is complete."""
    require_columns(tables.parameters, "GEMStat parameters", PARAMETER_HEADERS.values())
    input_readings = _parse_numeric_columns(readings(tables.observations), "value")
    input_counts = {
        "stations": count_station_stages(tables.stations),
        "readings": stage_counts(
            input_readings, {"delivered": True}, missing=isnull("value")
        ),
    }
    parsed_columns = [
        name for name in ("value", "date") if f"{name}_text" in distinct.columns
    ]
    checked_readings = flag_unparseable_readings(
        distinct.withColumn("trusted", is_valid),
        parsed_columns,
        keep=["unit", "trusted"],
    )
    return Source(
        origin=GEMSTAT,
        stations=stations_df.filter(_is_river()).select("station_id", "lat", "lon"),
        parameters=deduplicate(tables.parameters).select("param_code", "param_desc"),
        readings=checked_readings.filter(col("trusted") | isnotnull("unreadable")).drop(
            "trusted"
        ),
        intake=union_with_label("table", input_counts),
    )


def _is_river() -> Column:
    return col("water_type") == RIVER_TYPE


def _distinct_stations(tables: Tables) -> DataFrame:
    return _parse_numeric_columns(deduplicate(stations(tables.stations)), "lat", "lon")


def _distinct_readings(tables: Tables) -> DataFrame:
    return _parse_readings(deduplicate(readings(tables.observations)))


def _deduplicate_and_parse_by_station(delivered: DataFrame) -> DataFrame:
    return _parse_readings(
        deduplicate_by_station(delivered, "station_id", "param_code")
    )


def _parse_readings(distinct: DataFrame) -> DataFrame:
    return _parse_numeric_columns(distinct, "value").withColumn(
        "date", parse_iso_date(col("date_text"))
    )


def _parse_numeric_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Convert the columns to numbers, preserving the raw text of string columns in ``<name>_text``."""
    for name in columns:
        if dict(df.dtypes)[name] == "string":
            df = df.withColumns(
                {f"{name}_text": col(name), name: parse_decimal(col(name))}
            )
        else:
            df = df.withColumn(name, nan_to_null(name))
    return df

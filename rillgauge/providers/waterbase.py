"""Waterbase provider: monitoring sites and versioned results, where a new version corrects or withdraws a result."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when

from rillgauge.functions.dates import parse_iso_date
from rillgauge.functions.numbers import parse_decimal
from rillgauge.operators.cleaning import (
    deduplicate,
    replace_nan_with_null,
    require_columns,
)
from rillgauge.operators.counts import stage_counts
from rillgauge.operators.reshape import keep_latest, union_with_label
from rillgauge.providers.source import (
    Source,
    deduplicate_by_station,
    flag_unparseable_readings,
)
from rillgauge.schemas import WATERBASE, Schema
from rillgauge.sources.sheets import matches_header_length, with_named_cells
from rillgauge.sources.text_files import Dialect

FOLDER = "waterbase"
DIALECT, MISSING_TOKEN = Dialect(","), "NA"
VERSION_KEY = ("result_id", "reported_at")

# Waterbase codes for a river sample, a surface-water identifier scheme and a withdrawn result.
RIVER_CATEGORY = "RW"
SURFACE_MARK = "Surface"
WITHDRAWN = "withdrawn"

# Header-to-column mappings for the result, site and property files.
RESULT_HEADERS = {
    "monitoringSiteIdentifier": "station_id",
    "parameterWaterBodyCategory": "category",
    "observedPropertyDeterminandCode": "param_code",
    "phenomenonTimeSamplingDate": "date_text",
    "resultObservedValue": "value",
    "resultUom": "unit",
    "remarks": "remarks",
}
SITE_HEADERS = {
    "monitoringSiteIdentifier": "monitoring_site_identifier",
    "waterBodyIdentifierScheme": "water_body_identifier_scheme",
    "lat": "lat",
    "lon": "lon",
}
PROPERTY_HEADERS = {"Notation": "param_code", "Label": "param_desc"}

# Columns stored for each version in the current-results table.
VERSIONS_SCHEMA: Schema = {
    "result_id": "bigint",
    "station_id": "string",
    "param_code": "string",
    "date_text": "string",
    "value": "double",
    "unit": "string",
    "record_status": "string",
    "reported_at": "timestamp_ntz",
}


def stations(df: DataFrame) -> DataFrame:
    """Rename the site table's columns to the standard names."""
    renames = {
        "monitoring_site_identifier": "station_id",
        "water_body_identifier_scheme": "scheme",
    }
    require_columns(df, "Waterbase sites", [*renames, "lat", "lon"])
    return df.withColumnsRenamed({**renames, "site_name": "station_name"})


def readings(df: DataFrame) -> DataFrame:
    """Rename the result table's columns to the standard names where needed, and replace NaN with null."""
    renames = {
        "monitoring_site_identifier": "station_id",
        "parameter_water_body_category": "category",
        "observed_property_determinand_code": "param_code",
        "phenomenon_time_sampling_date": "date_text",
        "result_observed_value": "value",
        "result_uom": "unit",
    }
    require_columns(
        df,
        "Waterbase results",
        [raw for raw, standard in renames.items() if standard not in df.columns],
    )
    return replace_nan_with_null(df).withColumnsRenamed(renames)


def is_flagged() -> Column:
    """Return whether a reading is below the limit of quantification."""
    return col("below_loq")


def censoring(df: DataFrame) -> DataFrame:
    """Return ``param_code``, ``unit``, ``value`` and the censoring flag ``below_limit`` for each active result."""
    active_df = filter_active_results(
        latest_versions(get_result_versions(df, keep=["below_loq"]))
    )
    return active_df.select(
        "param_code",
        "unit",
        "value",
        is_flagged().eqNullSafe(True).alias("below_limit"),
    )


def station_stages(df: DataFrame) -> DataFrame:
    """Count the sites remaining after each filter stage."""
    stations_df = stations(df)
    filters = {
        "distinct": True,
        "located": _has_any_coordinate(),
        "surface": _is_surface_water(),
    }
    return stage_counts(stations_df, {"listed": True}).union(
        stage_counts(deduplicate(stations_df), filters)
    )


def get_surface_water_sites(df: DataFrame) -> DataFrame:
    """Return the deduplicated surface-water sites that have at least one coordinate."""
    return (
        deduplicate(stations(df))
        .filter(_has_any_coordinate() & _is_surface_water())
        .select("station_id", "lat", "lon")
    )


def get_parameter_descriptions(parameters: DataFrame) -> DataFrame:
    """Return the codes and descriptions from the property list, including duplicates."""
    require_columns(parameters, "Waterbase properties", ["param_code", "param_desc"])
    return parameters.select("param_code", "param_desc")


def get_river_readings(results_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return river results of any version or status, flagging unparseable ones. Deduplication is left to the caller."""
    river_df = readings(results_df).filter(col("category") == RIVER_CATEGORY)
    return flag_unparseable_readings(
        river_df.withColumn("date", parse_iso_date(col("date_text"))),
        ["date"],
        ["unit", *keep],
    )


def source(sites_df: DataFrame, parameters: DataFrame, results_df: DataFrame) -> Source:
    """Build the source of deduplicated river results that have a value and come from a surface-water site."""
    intake_counts = {
        "stations": station_stages(sites_df),
        "readings": stage_counts(
            readings(results_df), {"delivered": True}, missing=isnull("value")
        ),
    }
    return Source(
        origin=WATERBASE,
        stations=get_surface_water_sites(sites_df),
        parameters=get_parameter_descriptions(parameters),
        readings=get_river_readings(
            deduplicate_by_station(readings(results_df), "station_id", "param_code")
        ),
        intake=union_with_label("table", intake_counts),
    )


def parse_result_sheets(blocks_df: DataFrame) -> DataFrame:
    """Parse result files into typed columns, adding a ``fault`` column that is null for valid records."""
    records_df = _extract_records(blocks_df, RESULT_HEADERS)
    parsed_value = parse_decimal(col("value"))
    fault = when(~matches_header_length(), "field_count").when(
        isnotnull("value") & parsed_value.isNull(), "value"
    )
    return records_df.withColumns({"value": parsed_value, "fault": fault})


def parse_site_sheets(blocks_df: DataFrame) -> DataFrame:
    """Parse the well-formed records of site files. Non-numeric coordinates become null."""
    sites_df = (
        _extract_records(blocks_df, SITE_HEADERS)
        .filter(matches_header_length())
        .select(*SITE_HEADERS.values(), "other_cells")
    )
    return sites_df.withColumns(
        {name: parse_decimal(col(name)) for name in ("lat", "lon")}
    )


def parse_property_sheets(blocks_df: DataFrame) -> DataFrame:
    """Parse the well-formed records of property files, including duplicates."""
    return get_parameter_descriptions(
        _extract_records(blocks_df, PROPERTY_HEADERS).filter(matches_header_length())
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each result.

    Withdrawals are kept as tombstones so that a late-arriving older version cannot restore the result.
    """
    return keep_latest(versions, ["result_id"], "reported_at")


def get_result_versions(results_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``VERSIONS_SCHEMA`` columns of the reported results, followed by the columns in ``keep``."""
    require_columns(results_df, "Waterbase results", [*VERSION_KEY, "record_status"])
    return readings(results_df).select(*VERSIONS_SCHEMA, *keep)


def filter_active_results(latest_df: DataFrame) -> DataFrame:
    """Return the results whose latest version is not a withdrawal."""
    return latest_df.filter(~col("record_status").eqNullSafe(WITHDRAWN))


def _extract_records(blocks_df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    records_df = with_named_cells(blocks_df, headers).replace(
        MISSING_TOKEN, None, list(headers.values())
    )
    return records_df.withColumn(
        "other_cells", F.filter("other_cells", lambda cell: cell.text != MISSING_TOKEN)
    )


def _has_any_coordinate() -> Column:
    return isnotnull("lat") | isnotnull("lon")


def _is_surface_water() -> Column:
    return col("scheme").contains(SURFACE_MARK)

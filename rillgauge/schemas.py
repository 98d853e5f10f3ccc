"""Origin names, schemas and keys of the tables shared between jobs."""

from collections.abc import Mapping

GEMSTAT = "GEMStat"
GLORICH = "GLORICH"
WATERBASE = "Waterbase"

Schema = Mapping[str, str]
"""Mapping of column names to Spark SQL types, in column order."""

OBSERVATIONS_SCHEMA: Schema = {
    "lat": "double",
    "lon": "double",
    "date": "date",
    "station_id": "string",
    "param_code": "string",
    "param_desc": "string",
    "value": "double",
    "unit": "string",
    "origin": "string",
}

# Deliveries are raw observations, with source-specific codes and units and an unvalidated date.
DELIVERIES_SCHEMA: Schema = {
    **OBSERVATIONS_SCHEMA,
    "date": "string",
    "delivered_at": "timestamp_ntz",
}

MONTHLY_SCHEMA: Schema = {
    "lat": "double",
    "lon": "double",
    "station_id": "string",
    "param_code": "string",
    "param_desc": "string",
    "unit": "string",
    "origin": "string",
    "month": "int",
    "count": "bigint",
    "mean": "double",
    "std": "double",
    "cv": "double",
}

TRANSFORMED_SCHEMA: Schema = {
    **MONTHLY_SCHEMA,
    "skew": "double",
    "pt_value": "double",
    "lambda": "double",
    "pt_skew": "double",
}

UNIT_CATALOGUE_SCHEMA: Schema = {
    "param_code": "string",
    "unit": "array<string>",
    "param_desc": "string",
    "origin": "string",
}

CROSSWALK_SCHEMA: Schema = {
    "param_code": "string",
    "origin": "string",
    "divisor": "double",
    "multiplier": "double",
    "new_unit": "string",
    "new_code": "string",
    "new_desc": "string",
}

TRIM_LIMITS_SCHEMA: Schema = {
    "line_no": "bigint",
    "param_code": "string",
    "upper_limit": "double",
}

WATERBASE_RESULTS_SCHEMA: Schema = {
    "monitoring_site_identifier": "string",
    "parameter_water_body_category": "string",
    "observed_property_determinand_code": "string",
    "phenomenon_time_sampling_date": "string",
    "result_observed_value": "double",
    "result_uom": "string",
    "below_loq": "boolean",
    "remarks": "string",
    "result_id": "bigint",
    "record_status": "string",
    "reported_at": "timestamp_ntz",
}

FILES_SCHEMA: Schema = {
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "content": "binary",
}

MONTHLY_KEY = (
    "lat",
    "lon",
    "station_id",
    "param_code",
    "param_desc",
    "unit",
    "origin",
    "month",
)
SITE_KEY = ("origin", "station_id")
SERIES_KEY = (*SITE_KEY, "param_code")


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())

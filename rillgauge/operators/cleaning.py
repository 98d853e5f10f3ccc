"""Input validation, missing-value handling and row filters shared across jobs."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from rillgauge.functions.numbers import is_finite, is_positive, nan_to_null
from rillgauge.functions.text import is_null_or_empty, named


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


def require_columns(df: DataFrame, table_name: str, required: Iterable[str]) -> None:
    """Fail fast if required columns are missing, naming the table and every missing column."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"The {table_name} table lacks {', '.join(missing)}; it has {', '.join(df.columns)}."
        )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, including nested struct fields."""
    replacements = {
        field.name: _nan_to_null_recursive(named(field.name), field.dataType)
        for field in _get_float_or_struct_fields(df.schema)
    }
    return df.withColumns(replacements) if replacements else df


def deduplicate(df: DataFrame) -> DataFrame:
    """Remove duplicate rows, comparing all columns and treating NaN as null.

    Call this before dropping columns: two samples from the same day may differ only in their time.
    """
    return replace_nan_with_null(df).distinct()


def fill_missing_unit(df: DataFrame) -> DataFrame:
    """Replace a null ``unit`` with an empty string, so unitless readings such as pH survive null-key filters."""
    return df.withColumn("unit", coalesce("unit", lit("")))


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, this is pushed down to the file scan."""
    for column in columns:
        df = df.filter(isnotnull(column))
    return df


def drop_flagged_rows(df: DataFrame, column: str) -> DataFrame:
    """Drop readings that have any flag or remark, such as "estimated" or "below the detection limit"."""
    return df.filter(is_null_or_empty(col(column)))


def filter_finite_readings(observations: DataFrame) -> DataFrame:
    """Keep observations with a non-null ``param_code`` and a finite value."""
    return drop_null_rows(observations, "param_code").filter(is_finite(col("value")))


def filter_positive_readings(observations: DataFrame) -> DataFrame:
    """Keep observations with a non-null ``param_code`` and a positive value that can be log-transformed."""
    return drop_null_rows(observations, "param_code").filter(is_positive(col("value")))


def filter_series_readings(observations: DataFrame) -> DataFrame:
    """Keep positive readings with the non-null ``station_id`` and ``date`` that a time series requires."""
    return drop_null_rows(filter_positive_readings(observations), "station_id", "date")


def _get_float_or_struct_fields(schema: StructType) -> list:
    return [
        field
        for field in schema
        if isinstance(field.dataType, (DoubleType, FloatType, StructType))
    ]


def _nan_to_null_recursive(column: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, StructType):
        return nan_to_null(column)
    cleaned = column
    for field in _get_float_or_struct_fields(data_type):
        cleaned = cleaned.withField(
            field.name, _nan_to_null_recursive(column[field.name], field.dataType)
        )
    return cleaned

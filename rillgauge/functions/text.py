"""String column helpers for codes, flags and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import col, format_string, lit, nullif, when

UNITLESS_PARAMETERS = ("pH",)


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks that came from a file header."""
    return col("`" + name.replace("`", "``") + "`")


def is_null_or_empty(text: Column) -> Column:
    """Check whether the string is null or empty. Never returns null."""
    return text.isNull() | (text == "")


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def parameter_label(code: Column, unit: Column) -> Column:
    """Format a label such as ``OXY (mg/l)``, or just the code for a unitless parameter."""
    return when(code.isin(*UNITLESS_PARAMETERS), code).otherwise(
        format_string("%s (%s)", code, unit)
    )

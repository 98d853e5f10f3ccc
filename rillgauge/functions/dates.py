"""Parse sampling dates from strings. Invalid dates return null instead of failing the job."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lpad,
    regexp_extract,
    translate,
    try_to_date,
    when,
)

_ISO_DATE_REGEX = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_LOOSE_DATE_REGEX = (
    r"^ *0*([1-9][0-9]{0,3}) *- *0*([0-9]{1,2}) *- *0*([0-9]{1,2}) *(?:-|\z)"
)

# Regex for each supported Spark datetime pattern field.
_FIELD_REGEXES = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMMM": "[A-Za-z]{3,9}",
    "MMM": "[A-Za-z]{3}",
    **dict.fromkeys(("MM", "dd", "HH", "mm", "ss"), "[0-9]{2}"),
    **dict.fromkeys(("M", "d", "H"), "[0-9]{1,2}"),
    "'T'": "T",
}


def parse_iso_date(text: Column) -> Column:
    """Parse a year-month-day date with optional zero padding and no leading or trailing characters."""
    return when(text.rlike(_ISO_DATE_REGEX), text.try_cast("date"))


def parse_loose_date(text: Column) -> Column:
    """Parse the first three ``-``-separated numbers as year (1 to 9999), month and day.

    Spaces around numbers and extra fields are ignored, so ``2015-2-3`` and ``2015-02-03-07`` are both accepted.
    """
    year, month, day = (
        regexp_extract(text, _LOOSE_DATE_REGEX, group) for group in (1, 2, 3)
    )
    normalised = concat_ws("-", lpad(year, 4, "0"), month, day)
    return (
        when(text.rlike(_ISO_DATE_REGEX), text)
        .when(text.rlike(_LOOSE_DATE_REGEX), normalised)
        .try_cast("date")
    )


def is_valid_date(text: Column) -> Column:
    """Check whether :func:`parse_loose_date` can parse the string. Returns false for null."""
    return parse_loose_date(text).isNotNull()


def parse_date_with_pattern(text: Column, pattern: str) -> Column:
    """Parse a date from a date or timestamp string that exactly matches a Spark datetime pattern.

    The format is checked with a regex first, because each failed parse throws an expensive JVM exception.
    """
    return when(text.rlike(_pattern_to_regex(pattern)), try_to_date(text, pattern))


def normalise_datetime(text: Column, patterns: Sequence[str]) -> Column:
    """Parse a timestamp string to a date using the first matching pattern in ``patterns``."""
    return coalesce(*(parse_date_with_pattern(text, pattern) for pattern in patterns))


def mask_digits(text: Column) -> Column:
    """Replace every digit with 9 to expose the format of a date string."""
    return translate(text, "012345678", "999999999")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index in which consecutive months differ by one, even across year boundaries."""
    return F.year(date_col) * 12 + F.month(date_col)


def is_before_year(col_name: str, year: int) -> Column:
    """Check whether a date or timestamp column precedes ``year``. Unlike ``year()``, this allows predicate pushdown."""
    return col(col_name) < lit(f"{year:04d}-01-01")


def _pattern_to_regex(pattern: str) -> str:
    regex_parts = []
    for match in re.finditer(r"'T'|([A-Za-z])\1*|.", pattern):
        token = match.group()
        if token.isalpha() and token not in _FIELD_REGEXES:
            raise ValueError(
                f"Unsupported field {token!r} in the date pattern {pattern!r}"
            )
        regex_parts.append(_FIELD_REGEXES.get(token, re.escape(token)))
    return "^" + "".join(regex_parts) + r"\z"

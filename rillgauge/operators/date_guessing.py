"""Infer sampling dates from timestamp strings of unknown format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, trim, when

from rillgauge.functions.dates import parse_date_with_pattern

MONTH_FIRST, DAY_FIRST = "M-d-yyyy", "d-M-yyyy"

_UNAMBIGUOUS_FORMATS = (
    "yyyy-M-d",
    "yyyyMMdd",
    "yyyy-MMM-d",
    "d-MMM-yyyy",
    "d-MMMM-yyyy",
    "MMM-d-yyyy",
    "MMMM-d-yyyy",
)
_TIME_OF_DAY_REGEX = (
    r"(?i)(T|,? +)([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.,][0-9]+)?)?"
    r"( ?[AP]M)?( ?(Z|UTC|GMT|[+-][0-9]{2}(:?[0-9]{2})?))?\z"
)
_SHORT_YEAR_PREFIX_REGEX = r"^((?:[0-9]{1,2}|[A-Za-z]+)-(?:[0-9]{1,2}|[A-Za-z]+)-)"


def infer_dates(df: DataFrame, text_col: str, day_first: bool = False) -> DataFrame:
    """Parse ``text_col`` and add ``date``, the matched format as ``layout``, and an ``ambiguous`` flag.

    Accepts ``- / . ,`` and spaces as separators, English month names, and an optional trailing time of day.
    ``03.04.2001`` is parsed as March unless ``day_first`` is set, and is flagged as ambiguous, whereas
    ``13.04.2001`` can only be April. Two-digit years map to 1969-2068. Invalid or incomplete dates,
    such as ``spring 1992`` or ``2015-02``, yield null.
    """
    date_text = col("_day")
    formats = [
        *_UNAMBIGUOUS_FORMATS,
        *((DAY_FIRST, MONTH_FIRST) if day_first else (MONTH_FIRST, DAY_FIRST)),
    ]
    parsed_dates = {fmt: parse_date_with_pattern(date_text, fmt) for fmt in formats}
    parsed_df = df.withColumn("_day", _normalise_date_text(col(text_col))).withColumns(
        {
            "date": coalesce(*parsed_dates.values()),
            "layout": coalesce(
                *(when(parsed.isNotNull(), fmt) for fmt, parsed in parsed_dates.items())
            ),
            "ambiguous": coalesce(
                parsed_dates[MONTH_FIRST] != parsed_dates[DAY_FIRST], lit(False)
            ),
        }
    )
    return parsed_df.drop("_day")


def _normalise_date_text(text: Column) -> Column:
    """Strip the time of day, replace separators with dashes and expand two-digit years."""
    dashed = regexp_replace(
        regexp_replace(trim(text), _TIME_OF_DAY_REGEX, ""), "[-/., ]+", "-"
    )
    expanded_1900s = regexp_replace(
        dashed, _SHORT_YEAR_PREFIX_REGEX + r"(69|[7-9][0-9])\z", "$119$2"
    )
    return regexp_replace(
        expanded_1900s, _SHORT_YEAR_PREFIX_REGEX + r"([0-9]{2})\z", "$120$2"
    )

"""GLORICH provider: a station point layer and wide-format samples with a value and a remark column per parameter."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    isnull,
    lit,
    regexp_replace,
    size,
    substr,
    trim,
    when,
    zeroifnull,
)

from rillgauge.functions.dates import normalise_datetime
from rillgauge.functions.numbers import parse_decimal_comma
from rillgauge.functions.text import empty_to_null, is_null_or_empty, named
from rillgauge.operators.cleaning import (
    deduplicate,
    drop_flagged_rows,
    replace_nan_with_null,
    require_columns,
)
from rillgauge.operators.counts import (
    count_by_condition,
    count_distinct_stations,
    stage_counts,
)
from rillgauge.operators.date_guessing import infer_dates
from rillgauge.operators.lookup import LookupTable
from rillgauge.operators.reshape import (
    REMARK_SUFFIX,
    unpivot_value_remark_pairs,
    find_value_columns,
    add_point_coordinates,
    union_with_label,
)
from rillgauge.providers.source import (
    Source,
    deduplicate_by_station,
    flag_unparseable_readings,
)
from rillgauge.schemas import GLORICH, OBSERVATIONS_SCHEMA
from rillgauge.sources.sheets import (
    matches_header_length,
    collect_header_names,
    with_named_cells,
)
from rillgauge.sources.text_files import Dialect

FOLDER = "glorich"
DIALECT = Dialect(";", "ISO-8859-1")
BELOW_LIMIT_REMARK = "<"
TIMESTAMP_PATTERNS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "MM/dd/yyyy HH:mm")


class Samples(NamedTuple):
    """Wide-format samples, with a column-to-code mapping if the value columns are not named by parameter code."""

    table: DataFrame
    codes: Mapping[str, str] | None = None


def stations(df: DataFrame) -> DataFrame:
    """Return the station point layer with standard column names."""
    require_columns(df, "GLORICH stations", ["stat_id", "geometry"])
    return add_point_coordinates(_with_station_id(df))


def samples(df: DataFrame) -> DataFrame:
    """Return the wide-format samples with standard column names."""
    require_columns(df, "GLORICH samples", ["stat_id", "result_datetime"])
    return _with_station_id(df)


def censoring(df: DataFrame, parameters: DataFrame) -> DataFrame:
    """Unpivot the distinct samples to ``param_code``, ``unit``, ``value`` and the ``below_limit`` censoring flag.

    A value is censored if its remark is ``<`` or the number has a ``<`` prefix, as in ``<0,5``.
    """
    value_text = trim("value_text")
    has_limit_prefix = value_text.startswith(BELOW_LIMIT_REMARK)
    cells = _unpivot_cells(deduplicate(df), []).select(
        "param_code",
        when(has_limit_prefix, parse_decimal_comma(substr(value_text, lit(2))))
        .otherwise(col("value"))
        .alias("value"),
        (has_limit_prefix | col("remark").eqNullSafe(BELOW_LIMIT_REMARK)).alias(
            "below_limit"
        ),
    )
    units = parameters.groupBy("param_code").agg(F.min("unit").alias("unit"))
    return LookupTable(units, ["param_code"]).attach(cells, "left")


def get_readings_with_discharge(df: DataFrame) -> DataFrame:
    """Unpivot the distinct samples to observations with ``discharge``, dropping cells that have a remark.

    Coordinates, parameter description and unit are null.
    """
    require_columns(df, "GLORICH samples", ["discharge"])
    with_discharge = _dated(samples(deduplicate(df))).withColumn(
        "discharge", parse_decimal_comma(col("discharge"))
    )
    readings = drop_flagged_rows(
        _unpivot_cells(with_discharge, ["station_id", "date", "discharge"]), "remark"
    )
    null_columns = {
        name: lit(None).cast(OBSERVATIONS_SCHEMA[name])
        for name in ("lat", "lon", "param_desc", "unit")
    }
    return readings.withColumns({**null_columns, "origin": lit(GLORICH)})


def station_stages(df: DataFrame) -> DataFrame:
    """Return the station stage counts. There is only one stage because stations are not filtered."""
    return stage_counts(stations(df), {"listed": True})


def source(
    stations_df: DataFrame,
    parameters: DataFrame,
    wide_samples: Samples,
    guess_formats: bool = False,
) -> Source:
    """Build a source from the distinct samples, dropping values that have a remark.

    A timestamp that matches none of ``TIMESTAMP_PATTERNS`` yields a null date, unless ``guess_formats`` is set and
    its format can be inferred.
    """
    require_columns(
        parameters, "GLORICH parameters", ["param_code", "param_desc", "unit"]
    )
    distinct_samples = deduplicate_by_station(
        samples(replace_nan_with_null(wide_samples.table)), "station_id"
    )
    with_dates = (
        infer_dates(distinct_samples, "result_datetime")
        if guess_formats
        else _dated(distinct_samples)
    )
    readings = drop_flagged_rows(
        _unpivot_cells(with_dates, ["station_id", "date"], wide_samples.codes), "remark"
    )
    input_counts = {
        "stations": station_stages(stations_df),
        "readings": _count_input_cells(samples(wide_samples.table)),
    }
    return Source(
        origin=GLORICH,
        stations=stations(stations_df).select("station_id", "lat", "lon"),
        parameters=parameters.select("param_code", "param_desc", "unit"),
        readings=flag_unparseable_readings(readings, ["value"]),
        intake=union_with_label("table", input_counts),
    )


def summarise_cell_quality(df: DataFrame) -> DataFrame:
    """Count the missing, remarked, unparseable and usable cells in each parameter column of the distinct samples."""
    is_missing = isnull("value_text")
    has_remark = ~is_null_or_empty(col("remark"))
    value = col("value")
    conditions = {
        "samples": lit(True),
        "missing": is_missing,
        "remarks": has_remark,
        "remarks_without_value": has_remark & is_missing,
        "unreadable": ~is_missing & value.isNull(),
        "negative": value < 0,
        "usable": ~has_remark & value.isNotNull(),
    }
    # Add a placeholder row, excluded from the counts, so an empty input still yields a row of zeros per parameter.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("_counted")
    )
    distinct_samples = (
        deduplicate(df)
        .withColumn("_counted", lit(True))
        .unionByName(placeholder_df, allowMissingColumns=True)
    )
    count_exprs = count_by_condition(
        **{name: col("_counted") & condition for name, condition in conditions.items()}
    )
    return (
        _unpivot_cells(distinct_samples, ["_counted"])
        .groupBy("param_code")
        .agg(*count_exprs)
    )


def parse_station_layers(records: DataFrame) -> DataFrame:
    """Extract the ``stat_id`` and ``station_name`` columns from the attributes of point layer records."""
    attributes = col("attributes")
    # dBase pads a numeric field to its declared number of decimals, so strip the zero fraction before casting.
    station_id_text = regexp_replace(attributes["STAT_ID"], r"\.0*\z", "")
    return records.withColumns(
        {
            "stat_id": station_id_text.try_cast("bigint"),
            "station_name": attributes["STAT_NAME"],
        }
    )


def parse_sample_sheets(blocks: DataFrame) -> Samples:
    """Union the well-formed records of sample files with differing schemas. ``blocks`` is read twice.

    Value columns are numbered instead of named, since Spark's case-insensitive column resolution cannot distinguish
    codes such as ``Co`` and ``CO``.
    """
    # If there is no value/remark pair, use an always-empty placeholder pair, which yields no readings.
    param_codes = find_value_columns(collect_header_names(blocks)) or [""]
    codes = {f"value_{index}": code for index, code in enumerate(param_codes)}

    column_mapping = {"STAT_ID": "stat_id", "RESULT_DATETIME": "result_datetime"}
    for column, code in codes.items():
        column_mapping |= {code: column, code + REMARK_SUFFIX: column + REMARK_SUFFIX}
    wide_df = (
        with_named_cells(blocks, column_mapping)
        .filter(matches_header_length())
        .select(*column_mapping.values(), "other_cells")
    )
    return Samples(
        wide_df.withColumn("stat_id", col("stat_id").try_cast("bigint")), codes
    )


def _dated(wide_df: DataFrame) -> DataFrame:
    return wide_df.withColumn(
        "date", normalise_datetime(col("result_datetime"), TIMESTAMP_PATTERNS)
    )


def _count_input_cells(wide_df: DataFrame) -> DataFrame:
    """The stage counts of all cells, added up on the wide rows instead of melting them."""
    value_columns = find_value_columns(wide_df.columns)

    def count_empty_cells(suffix: str) -> Column:
        empty_flags = array(
            *(
                when(is_null_or_empty(named(name + suffix).cast("string")), True)
                for name in value_columns
            )
        )
        return zeroifnull(F.sum(size(array_compact(empty_flags))))

    cell_count = count("*") * len(value_columns)
    return wide_df.agg(
        lit("delivered").alias("stage"),
        cell_count.alias("n_rows"),
        count_empty_cells("").alias("missing"),
        (cell_count - count_empty_cells(REMARK_SUFFIX)).alias("remarks"),
        count_distinct_stations().alias("stations"),
    )


def _with_station_id(df: DataFrame) -> DataFrame:
    return df.withColumn("station_id", col("stat_id").cast("string")).drop("stat_id")


def _unpivot_cells(
    wide_df: DataFrame, ids: Sequence[str], codes: Mapping[str, str] | None = None
) -> DataFrame:
    cells = unpivot_value_remark_pairs(wide_df, ids, codes=codes)
    return cells.withColumns(
        {
            "value_text": empty_to_null("value_text"),
            "value": parse_decimal_comma(col("value_text")),
        }
    )

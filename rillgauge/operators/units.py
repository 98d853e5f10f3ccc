"""Normalise the readings of each source code to the unit that its conversion factor expects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    lit,
    log10,
    min_by,
    nullif,
    regexp_extract,
    struct,
    try_divide,
    when,
)

from rillgauge.functions.numbers import round_for_comparison
from rillgauge.operators.cleaning import drop_null_rows
from rillgauge.operators.harmonise import MAPPING_KEY
from rillgauge.operators.lookup import LookupTable
from rillgauge.operators.reshape import union_with_label
from rillgauge.schemas import Schema

# SI prefixes and their base-10 exponents. Micro may be written as the micro sign, the Greek letter mu or an ASCII u.
PREFIX_EXPONENTS = {"n": -9, "µ": -6, "μ": -6, "u": -6, "m": -3, "": 0}
CONCENTRATION_PATTERN = rf"^({'|'.join(PREFIX_EXPONENTS)})(g|mol)/[lL]\z"

SOURCE_UNITS_SCHEMA: Schema = {
    "origin": "string",
    "param_code": "string",
    "source_unit": "string",
}


def get_most_common_units(observations: DataFrame) -> DataFrame:
    """Return the most frequent unit for each origin and code as ``source_unit``."""
    unit_counts = (
        drop_null_rows(observations, *MAPPING_KEY, "unit")
        .groupBy(*MAPPING_KEY, "unit")
        .count()
    )
    return unit_counts.groupBy(*MAPPING_KEY).agg(
        min_by("unit", struct(-col("count"), "unit")).alias("source_unit")
    )


def source_units(
    crosswalk: DataFrame, saved_units: DataFrame, most_common_units: DataFrame
) -> DataFrame:
    """Return the ``source_unit``, its ``basis`` and the current ``most_used`` unit for each origin and code.

    The order of precedence for ``basis`` is: ``declared`` in the crosswalk's optional ``source_unit`` column, ``implied``
    by a conversion factor that only changes the target unit's SI prefix, ``saved`` by a previous run, then ``most_used``.
    """
    implied_exponent = _prefix_exponent("new_unit") + round_for_comparison(
        log10(try_divide("multiplier", "divisor"))
    )
    prefix = coalesce(
        *(
            when(implied_exponent == exponent, symbol)
            for symbol, exponent in PREFIX_EXPONENTS.items()
        )
    )
    declared_unit = (
        col("source_unit")
        if "source_unit" in crosswalk.columns
        else lit(None).cast("string")
    )
    candidates = {
        "declared": crosswalk.withColumn("source_unit", declared_unit),
        "implied": crosswalk.withColumn(
            "source_unit", concat(prefix, _base_unit("new_unit"), lit("/l"))
        ),
        "saved": saved_units,
        "most_used": most_common_units,
    }
    unioned = union_with_label(
        "basis",
        {basis: df.select(*SOURCE_UNITS_SCHEMA) for basis, df in candidates.items()},
    )
    preferred = F.min(
        struct(
            array_position(lit(list(candidates)), col("basis")), "source_unit", "basis"
        )
    )
    return (
        drop_null_rows(unioned, *SOURCE_UNITS_SCHEMA)
        .groupBy(*MAPPING_KEY)
        .agg(
            preferred.source_unit.alias("source_unit"),
            preferred.basis.alias("basis"),
            F.max(when(col("basis") == "most_used", col("source_unit"))).alias(
                "most_used"
            ),
        )
    )


def convert_to_source_unit(
    observations: DataFrame, source_units: DataFrame
) -> DataFrame:
    """Rescale concentrations to their code's ``source_unit`` and add a ``unit_factor`` column.

    Only SI prefix conversions are applied. Values with any other unit, or a null unit, are unchanged and get factor 1.
    """
    supported_units = [
        f"{prefix}{base}/{litre}"
        for prefix in PREFIX_EXPONENTS
        for base in ("g", "mol")
        for litre in "lL"
    ]
    factor = F.pow(
        10.0, _prefix_exponent("unit") - _prefix_exponent("source_unit")
    ).alias("unit_factor")
    convertible = source_units.withColumn("unit", explode(lit(supported_units))).filter(
        _base_unit("unit") == _base_unit("source_unit")
    )
    return (
        LookupTable(
            convertible.select(*MAPPING_KEY, "unit", factor), [*MAPPING_KEY, "unit"]
        )
        .attach(observations, "left")
        .fillna({"unit_factor": 1.0})
        .withColumn("value", col("value") * col("unit_factor"))
    )


def _base_unit(unit_col: str) -> Column:
    """Extract the base unit (``g`` or ``mol``) of a concentration, or return null for any other unit."""
    return nullif(regexp_extract(unit_col, CONCENTRATION_PATTERN, 2), lit(""))


def _prefix_exponent(unit_col: str) -> Column:
    exponent_map = create_map(
        *(lit(item) for entry in PREFIX_EXPONENTS.items() for item in entry)
    )
    return exponent_map[regexp_extract(unit_col, CONCENTRATION_PATTERN, 1)]

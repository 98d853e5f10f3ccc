"""Convert observations from source-specific parameter codes and units to the common ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    exists,
    isnotnull,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import StringType

from rillgauge import schemas
from rillgauge.functions.dates import parse_loose_date
from rillgauge.functions.numbers import convert_units, is_positive, nan_to_null
from rillgauge.operators.cleaning import (
    fill_missing_unit,
    drop_null_rows,
    require_columns,
)
from rillgauge.operators.counts import counts_by_stage
from rillgauge.operators.lookup import LookupTable

MAPPING_KEY = ("origin", "param_code")


class Crosswalk:
    """Mapping from each source's parameter codes to the common codes, units and descriptions.

    The same code can mean different things in different sources, so the origin is part of the join key. Each
    mapping has a single conversion factor; the unit reported by an observation is ignored.
    """

    def __init__(self, table: DataFrame):
        require_columns(table, "crosswalk", schemas.CROSSWALK_SCHEMA)
        mappings = drop_null_rows(table, "new_code").select(*schemas.CROSSWALK_SCHEMA)
        # Flag all but the first mapping of each key so that one pass can count both input rows and joined rows.
        # The crosswalk is small and maintained by hand, so coalesce to one partition to avoid a shuffle.
        is_duplicate_key = (
            row_number().over(
                Window.partitionBy(*MAPPING_KEY).orderBy(*schemas.CROSSWALK_SCHEMA)
            )
            > 1
        )
        self._mappings = LookupTable(
            mappings.coalesce(1).withColumn("_further", is_duplicate_key), MAPPING_KEY
        )

    def harmonise(self, observations: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Convert units and map codes, dropping rows with no mapping, a non-positive value or an invalid date.

        ``date`` may be a string or a date. The result has the nine observation columns, then those in ``keep``.
        """
        require_columns(
            observations, "observations", [*schemas.OBSERVATIONS_SCHEMA, *keep]
        )
        harmonised_df = self._mappings.attach(observations).withColumns(
            _harmonised_columns(observations)
        )
        valid_df = drop_null_rows(harmonised_df, "date").filter(
            is_positive(col("value"))
        )
        return fill_missing_unit(valid_df).select(*schemas.OBSERVATIONS_SCHEMA, *keep)

    def harmonise_or_blank(self, observations: DataFrame) -> DataFrame:
        """Like :meth:`harmonise`, but keep rejected rows with a null value. ``loaded`` is true once per input row."""
        require_columns(observations, "observations", schemas.OBSERVATIONS_SCHEMA)
        harmonised_df = self._mappings.attach(observations, "left").withColumns(
            _harmonised_columns(observations)
        )
        value = when(isnotnull("date") & is_positive(col("value")), col("value"))
        return fill_missing_unit(harmonised_df.withColumn("value", value)).select(
            *schemas.OBSERVATIONS_SCHEMA, _is_loaded().alias("loaded")
        )

    def common_units(self, observations: DataFrame) -> DataFrame:
        """Return the mapped row count and origins per common code and unit, with each code's number of units."""
        mapped_counts = self._mappings.attach(
            observations.groupBy(*MAPPING_KEY).count()
        )
        harmonised_counts = fill_missing_unit(
            mapped_counts.withColumns(
                {"param_code": col("new_code"), "unit": col("new_unit")}
            )
        )
        units = harmonised_counts.groupBy("param_code", "unit").agg(
            F.sum("count").alias("n_rows"),
            sort_array(collect_set("origin")).cast("array<string>").alias("origins"),
        )
        return units.withColumn(
            "n_units", count("*").over(Window.partitionBy("param_code")).cast("int")
        )

    def rejects(self, observations: DataFrame) -> DataFrame:
        """Return each observation that :meth:`harmonise` drops exactly once, with the first applicable ``reason``."""
        require_columns(observations, "observations", schemas.OBSERVATIONS_SCHEMA)
        factors = self._mappings.table.groupBy(*MAPPING_KEY).agg(
            collect_set(struct("divisor", "multiplier")).alias("_factors")
        )
        has_valid_conversion = exists(
            "_factors",
            lambda f: is_positive(convert_units("value", f.divisor, f.multiplier)),
        )
        reason = (
            when(isnull("_factors"), "unmapped")
            .when(isnull("value"), "no_value")
            .when(~coalesce(has_valid_conversion, lit(False)), "bad_value")
            .when(isnull(_sampling_date(observations)), "bad_date")
        )
        joined_df = LookupTable(factors, MAPPING_KEY).attach(
            observations.withColumn("value", nan_to_null("value")), "left"
        )
        return drop_null_rows(joined_df.withColumn("reason", reason), "reason").drop(
            "_factors"
        )

    def keep_mapped(self, observations: DataFrame) -> DataFrame:
        """Return the observations whose code has a mapping, without converting or duplicating them."""
        return self._mappings.attach(observations, "left_semi")

    def stage_counts(self, observations: DataFrame) -> DataFrame:
        """Count rows, negative values, invalid dates and stations at each stage from loading to monthly grouping."""
        joined_df = self._mappings.attach(observations, "left").withColumns(
            {
                "_dated": isnotnull(_sampling_date(observations)),
                "_converted": _converted_value(),
            }
        )
        has_date = col("_dated")
        has_positive_value = is_positive(col("_converted"))
        has_coordinates = isnotnull(nan_to_null("lat")) & isnotnull(nan_to_null("lon"))

        def build_metrics(
            in_stage: Column, value_col: str = "_converted"
        ) -> dict[str, Column]:
            return {
                "n_rows": in_stage,
                "negative": in_stage & (col(value_col) < 0),
                "invalid_dates": in_stage & ~has_date,
            }

        stages = {
            "loaded": build_metrics(_is_loaded(), "value"),
            "mapped": build_metrics(isnotnull("new_code")),
            "positive": build_metrics(has_positive_value),
            "valid_date": build_metrics(has_positive_value & has_date),
            "grouped": build_metrics(
                has_positive_value
                & has_date
                & has_coordinates
                & isnotnull("station_id")
                & isnotnull("new_desc")
            ),
        }
        return counts_by_stage(joined_df, stages)


def _is_loaded() -> Column:
    return ~col("_further").eqNullSafe(True)


def _harmonised_columns(observations: DataFrame) -> dict[str, Column]:
    return {
        "date": _sampling_date(observations),
        "value": _converted_value(),
        "param_code": col("new_code"),
        "param_desc": col("new_desc"),
        "unit": col("new_unit"),
    }


def _converted_value() -> Column:
    return convert_units("value", "divisor", col("multiplier"))


def _sampling_date(observations: DataFrame) -> Column:
    is_string = isinstance(observations.schema["date"].dataType, StringType)
    return parse_loose_date(col("date")) if is_string else to_date("date")

"""The common schema for provider tables, and the dimension joins that turn them into observations."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
    xxhash64,
)

from rillgauge.operators.cleaning import deduplicate
from rillgauge.operators.lookup import LookupTable
from rillgauge.operators.sizing import SizedGroups, repartition_by_group
from rillgauge.runtime.actions import run_together
from rillgauge.schemas import OBSERVATIONS_SCHEMA


class DimensionJoiner:
    """Joins a provider's readings to its station and parameter dimensions.

    Readings with an unknown station or parameter code are dropped. Duplicate dimension keys duplicate the readings.
    """

    def __init__(self, origin: str, stations: DataFrame, parameters: DataFrame):
        self._origin = origin
        self._stations, self._parameters = run_together(
            stations.sparkSession,
            lambda: LookupTable(stations, ["station_id"]),
            lambda: LookupTable(parameters, ["param_code"]),
        )

    @property
    def listed_parameters(self) -> int:
        """The number of rows in the parameter table."""
        return self._parameters.rows

    def link(self, readings: DataFrame) -> DataFrame:
        """Drop rows flagged ``unreadable`` and add coordinates, description and origin to readings or their counts."""
        joined_df = self._parameters.attach(
            self._stations.attach(readings.filter(isnull("unreadable")))
        )
        return joined_df.withColumn("origin", lit(self._origin))

    def observations(self, readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the joined readings with a non-null value, in the observation schema plus the ``keep`` columns."""
        return self.link(readings.filter(isnotnull("value"))).select(
            *OBSERVATIONS_SCHEMA, *keep
        )


@dataclass(frozen=True)
class Source:
    """One provider's filtered tables with standard column names.

    Attributes:
        origin: The provider's label.
        stations: ``station_id``, ``lat`` and ``lon``.
        parameters: ``param_code`` and ``param_desc``, and ``unit`` if the readings have none.
        readings: The result of :func:`flag_unparseable_readings`.
        intake: Stage counts of the raw input tables.
    """

    origin: str
    stations: DataFrame
    parameters: DataFrame
    readings: DataFrame
    intake: DataFrame

    def with_unique_dimensions(self) -> "Source":
        """Return a copy with one row per station and per parameter code, so joins cannot duplicate readings."""
        stations = _deduplicate_by_key(self.stations, "station_id")
        parameters = _deduplicate_by_key(self.parameters, "param_code")
        return replace(self, stations=stations, parameters=parameters)

    def linker(self) -> DimensionJoiner:
        """Build a joiner for the station and parameter dimensions, computing their sizes up front."""
        return DimensionJoiner(self.origin, self.stations, self.parameters)

    def observations(self) -> DataFrame:
        """Return the source's observations, for callers that read them once and need no other output."""
        return self.linker().observations(self.readings)


def deduplicate_by_station(
    df: DataFrame, station_col: str, *sort_cols: str
) -> DataFrame:
    """Apply :func:`deduplicate`, clustering rows by ``station_col`` and sorting each station's rows by ``sort_cols``.

    This lets later per-station aggregations reduce their data before the shuffle, and greatly improves file
    compression. A skewed station with too many rows for one task stays spread across all partitions.
    """
    # Unlike the station ID, its hash is never null, so skew detection also covers rows without a station.
    station_groups = SizedGroups(
        df.withColumn("_station", xxhash64(station_col)), ["_station"]
    )
    deduplicated_df = station_groups.apply(
        ordinary=lambda regular_df: deduplicate(
            repartition_by_group(
                regular_df.drop("_station"), [station_col], station_groups.rows
            )
        ),
        crowded=lambda skewed_df: deduplicate(skewed_df.drop("_station")),
    )
    return deduplicated_df.sortWithinPartitions(station_col, *sort_cols)


def flag_unparseable_readings(
    readings: DataFrame, parsed_columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Flag the readings whose raw text could not be parsed.

    Each column in ``parsed_columns`` (``value``, ``date`` or both) was parsed from the matching ``<name>_text``
    column. Where parsing failed, ``unreadable`` holds the column name and ``text`` holds the raw input.
    """
    parse_errors = [
        when(isnull(name) & isnotnull(f"{name}_text"), array(lit(name), f"{name}_text"))
        for name in parsed_columns
    ]
    first_error = coalesce(*parse_errors)
    return readings.select(
        "station_id",
        "param_code",
        "date",
        "value",
        *keep,
        first_error[0].alias("unreadable"),
        first_error[1].alias("text"),
    )


def get_quarantined_readings(readings: DataFrame) -> DataFrame:
    """Return the readings flagged as unparseable, which are quarantined for the provider to correct."""
    return readings.filter(isnotnull("unreadable"))


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the row with the fewest nulls per key, breaking ties by ascending column values for determinism."""
    non_key_columns = [name for name in df.columns if name != key]
    null_count = sum(isnull(name).cast("int") for name in non_key_columns)
    ranked_df = df.withColumn(
        "_rank",
        row_number().over(
            Window.partitionBy(key).orderBy(null_count, *non_key_columns)
        ),
    )
    return ranked_df.filter(col("_rank") == 1).drop("_rank")

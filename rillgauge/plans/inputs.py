"""Loaders for input tables shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from rillgauge.operators.cleaning import require_columns
from rillgauge.operators.harmonise import Crosswalk
from rillgauge.operators.reshape import union_sources
from rillgauge.operators.trimming import get_latest_limits, trim_upper
from rillgauge.providers import gemstat, glorich, waterbase
from rillgauge.runtime import folders
from rillgauge.schemas import OBSERVATIONS_SCHEMA
from rillgauge.sources.delimited import read_delimited
from rillgauge.sources.tables import find_table_path, read_table


def load_prepared_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Union the observations that the three preparation jobs published in their subfolders of ``base_dir``."""
    paths = (
        folders.join(base_dir, provider.FOLDER, "observations")
        for provider in (gemstat, glorich, waterbase)
    )
    return union_sources(
        read_delimited(spark, path, OBSERVATIONS_SCHEMA) for path in paths
    )


def load_source_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load observations in source codes and units from a single table, falling back to the preparation outputs."""
    is_prepared = folders.exists(
        spark, folders.join(data_dir, gemstat.FOLDER, "observations")
    )
    if is_prepared and not find_table_path(spark, data_dir, "source_observations"):
        return load_prepared_observations(spark, data_dir)
    df = read_table(spark, data_dir, "source_observations", output_dir)
    require_columns(df, "source observations", OBSERVATIONS_SCHEMA)
    return df


def load_crosswalk(spark: SparkSession, data_dir: str) -> Crosswalk:
    """Load the mapping from source codes to common codes."""
    return Crosswalk(read_table(spark, data_dir, "crosswalk"))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the harmonised observations, which use common codes and units."""
    df = read_table(spark, data_dir, "river_observations")
    require_columns(df, "river observations", OBSERVATIONS_SCHEMA)
    return df.select(*OBSERVATIONS_SCHEMA)


def load_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest upper limit for each parameter."""
    return get_latest_limits(read_table(spark, data_dir, "trim_limits"))


def load_trimmed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the harmonised observations, excluding values above their parameter's upper limit."""
    return trim_upper(observations(spark, data_dir), load_limits(spark, data_dir))

"""Cleaning pipeline that turns source-coded observations into published month-of-year statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from rillgauge.functions.text import empty_to_null
from rillgauge.operators import monthly, units
from rillgauge.operators.cleaning import fill_missing_unit, replace_nan_with_null
from rillgauge.operators.counts import counts_by_stage, stage_counts
from rillgauge.operators.harmonise import Crosswalk
from rillgauge.plans import inputs
from rillgauge.runtime import folders
from rillgauge.runtime.actions import run_together
from rillgauge.runtime.scratch import (
    materialise,
    materialise_with_counts,
    resolve_output_folder,
)
from rillgauge.schemas import MONTHLY_SCHEMA, MONTHLY_KEY, OBSERVATIONS_SCHEMA
from rillgauge.sources import delimited
from rillgauge.sources.stored_table import StoredTable
from rillgauge.sources.tables import read_table, write_table

__all__ = [
    "harmonise_observations",
    "harmonise_by_reported_unit",
    "cleaning_rejects",
    "monthly_climatology",
    "export_by_parameter",
    "station_month_matrix",
    "observations_csv_round_trip",
]

# Harmonised parameter codes pivoted into columns of the feature table. A fixed list keeps its schema stable across runs.
MATRIX_CODES = (
    "pH",
    "WTEMP",
    "OXY",
    "OXYSAT",
    "NITRATE",
    "NITRITE",
    "AMMONIUM",
    "NTOT",
    "PTOT",
    "PHOSPHATE",
    "CHLORIDE",
    "SULFATE",
    "CALCIUM",
    "SILICA",
    "ORGC",
    "SOLIDS",
    "ZINC",
    "LEAD",
    "OILS",
)


def harmonise_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert all sources to common codes and units, dropping unmapped, non-positive and invalid-date rows.

    The result is written to ``river_observations.parquet``, the input table for the analysis jobs.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    source_df = inputs.load_source_observations(spark, data_dir, output_folder)
    crosswalk = inputs.load_crosswalk(spark, data_dir)
    harmonised_df, _ = run_together(
        spark,
        lambda: write_table(
            crosswalk.harmonise(source_df),
            folders.join(output_folder, "river_observations.parquet"),
        ),
        lambda: delimited.write_report(
            crosswalk.stage_counts(source_df), folders.join(output_folder, "report")
        ),
    )
    return harmonised_df


def harmonise_by_reported_unit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Harmonise after rescaling concentrations reported with a different SI prefix, such as µg/l instead of mg/l.

    Standard harmonisation leaves such values off by a factor of 1000; ``unit_factor`` records the rescaling applied.
    The input unit of each conversion factor comes from the crosswalk: either its optional ``source_unit`` column or
    a factor that only changes the prefix. Otherwise the first run persists the code's most common unit, so that later
    deliveries never rescale earlier values. The ``source_units`` report lists each resolved unit alongside the
    currently most common one.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    source_df = inputs.load_source_observations(spark, data_dir, output_folder)
    mappings_df = read_table(spark, data_dir, "crosswalk")
    crosswalk = Crosswalk(mappings_df)
    units_table = StoredTable(
        spark, folders.join(output_folder, "saved_units"), units.SOURCE_UNITS_SCHEMA
    )
    most_common_df = units.get_most_common_units(crosswalk.keep_mapped(source_df))
    is_new = col("basis") == "most_used"
    source_units_df, _, new_count = materialise_with_counts(
        units.source_units(mappings_df, units_table.read(), most_common_df),
        is_new.cast("int"),
    )
    if new_count:
        units_table.apply(
            len(units_table.applied_batches()), source_units_df.filter(is_new)
        )
    is_mismatch = col("source_unit") != col("most_used")
    delimited.write_report(
        source_units_df.withColumn("differs", is_mismatch),
        folders.join(output_folder, "source_units"),
    )
    harmonised_df = crosswalk.harmonise(
        units.convert_to_source_unit(source_df, source_units_df), keep=["unit_factor"]
    )
    return write_table(
        harmonised_df, folders.join(output_folder, "river_observations.parquet")
    )


def cleaning_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every observation dropped by harmonisation, with a rejection reason so its provider can correct it.

    The reason is the first match among ``unmapped``, ``no_value``, ``bad_value`` (non-finite or non-positive after
    conversion) and ``bad_date``.
    """
    rejected_df = inputs.load_crosswalk(spark, data_dir).rejects(
        inputs.load_source_observations(spark, data_dir)
    )
    quarantine_df = rejected_df.select(
        "origin",
        "station_id",
        "param_code",
        col("date").cast("string"),
        "value",
        "reason",
    )
    return write_table(
        quarantine_df,
        folders.join(resolve_output_folder(spark, output_dir), "quarantine"),
    )


def monthly_climatology(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mean and variability of each parameter per station and calendar month.

    Runs the full cleaning pipeline: harmonises the observations and aggregates across all years. ``std`` is the sample
    standard deviation and ``cv`` is ``std / mean``; both are null for groups with a single value.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    return publish_climatology(
        inputs.load_source_observations(spark, data_dir, output_folder),
        inputs.load_crosswalk(spark, data_dir),
        output_folder,
    )


def export_by_parameter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the monthly statistics as one sorted output per parameter, and read them back with line numbers."""
    harmonised_df = inputs.load_crosswalk(spark, data_dir).harmonise(
        inputs.load_source_observations(spark, data_dir)
    )
    path = _write_numbered_by_parameter(
        monthly.monthly_stats(harmonised_df), resolve_output_folder(spark, output_dir)
    )
    return delimited.read_by_parameter(spark, path, MONTHLY_SCHEMA)


def station_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the monthly means by parameter into a feature table with one row per station and month."""
    harmonised_df = inputs.load_crosswalk(spark, data_dir).harmonise(
        inputs.load_source_observations(spark, data_dir)
    )
    return monthly.station_month_matrix(harmonised_df, MATRIX_CODES)


def observations_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the observations as delimited text for non-Spark tools, then read the export back and return it.

    Such tools have only one kind of missing value, so NaN and empty strings are both written as empty fields.
    """
    path = folders.join(resolve_output_folder(spark, output_dir), "observations")
    string_exprs = {
        name: empty_to_null(name)
        for name, dtype in OBSERVATIONS_SCHEMA.items()
        if dtype == "string"
    }
    delimited.write_delimited(
        replace_nan_with_null(inputs.observations(spark, data_dir)).withColumns(
            string_exprs
        ),
        path,
    )
    return fill_missing_unit(delimited.read_delimited(spark, path, OBSERVATIONS_SCHEMA))


def publish_climatology(
    source_df: DataFrame, crosswalk: Crosswalk, output_folder: str
) -> DataFrame:
    """Write ``monthly``, ``by_parameter`` and a station ``report`` under ``output_folder``; return the statistics."""
    loaded_count = count_if("loaded").alias("loaded")
    grouped_df = materialise(
        monthly.monthly_stats_with_excluded_rows(
            crosswalk.harmonise_or_blank(source_df), loaded_count
        )
    )
    stats_df = grouped_df.filter(col("count") > 0).drop("loaded")

    def write_stage_counts() -> None:
        loaded_counts_df = counts_by_stage(
            grouped_df, {"loaded": {"n_rows": lit(True)}}, col("loaded")
        )
        counts_df = loaded_counts_df.union(stage_counts(stats_df, {"monthly": True}))
        delimited.write_report(counts_df, folders.join(output_folder, "report"))

    run_together(
        source_df.sparkSession,
        lambda: delimited.write_delimited(
            stats_df.orderBy(*MONTHLY_KEY), folders.join(output_folder, "monthly")
        ),
        lambda: _write_numbered_by_parameter(stats_df, output_folder),
        write_stage_counts,
    )
    return stats_df


def _write_numbered_by_parameter(stats_df: DataFrame, output_folder: str) -> str:
    path = folders.join(output_folder, "by_parameter")
    delimited.write_by_parameter(
        stats_df, path, [name for name in MONTHLY_KEY if name != "param_code"]
    )
    return path

"""Data quality reports on raw tables and manually maintained lists, for choosing filters and validating results."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count

from rillgauge.operators import audit
from rillgauge.operators.cleaning import deduplicate, filter_positive_readings
from rillgauge.operators.counts import count_distinct_stations
from rillgauge.operators.reshape import union_with_label
from rillgauge.plans import inputs, preparation
from rillgauge.providers import gemstat, glorich, waterbase
from rillgauge.providers.source import Source
from rillgauge.runtime import folders
from rillgauge.runtime.actions import run_together
from rillgauge.runtime.scratch import materialise, resolve_output_folder
from rillgauge.schemas import GEMSTAT, GLORICH, WATERBASE
from rillgauge.sources.delimited import write_delimited
from rillgauge.sources.tables import ALLOW_LIST, read_code_list, read_table

__all__ = [
    "station_type_counts",
    "station_filter_counts",
    "station_reference_audit",
    "gemstat_rejection_reasons",
    "glorich_cell_quality",
    "raw_quality_counts",
    "matched_value_counts",
    "detection_limit_bias",
    "cleaning_stage_counts",
    "date_validity_counts",
    "crosswalk_coverage",
    "unit_catalogue",
    "mixed_unit_report",
    "harmonised_units",
]


def station_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct rows and stations by source and station type."""
    station_tables = {
        GEMSTAT: gemstat.stations(read_table(spark, data_dir, "gemstat_stations")),
        WATERBASE: waterbase.stations(read_table(spark, data_dir, "waterbase_sites")),
    }
    stations = union_with_label(
        "origin",
        {origin: deduplicate(table) for origin, table in station_tables.items()},
    )
    grouped = stations.groupBy(
        "origin", coalesce("water_type", "scheme").alias("station_type")
    )
    return grouped.agg(
        count("*").alias("n_rows"), count_distinct_stations().alias("stations")
    )


def station_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and stations remaining after each station filter in the three preparation jobs."""
    stage_counts = {
        GEMSTAT: gemstat.count_station_stages(
            read_table(spark, data_dir, "gemstat_stations")
        ),
        GLORICH: glorich.station_stages(
            read_table(spark, data_dir, "glorich_stations")
        ),
        WATERBASE: waterbase.station_stages(
            read_table(spark, data_dir, "waterbase_sites")
        ),
    }
    return union_with_label("origin", stage_counts)


def station_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List station ids that are unknown, conflicting, duplicated, missing valid coordinates or unused.

    The preparation joins drop readings of unknown stations and can fan out those of conflicting or duplicated ones.
    """
    readings = {
        GEMSTAT: gemstat.readings(read_table(spark, data_dir, "gemstat_observations")),
        GLORICH: glorich.samples(read_table(spark, data_dir, "glorich_samples")),
        WATERBASE: waterbase.readings(
            read_table(spark, data_dir, "waterbase_observations")
        ),
    }
    referenced_ids = union_with_label(
        "origin",
        {origin: table.select("station_id") for origin, table in readings.items()},
    )
    return audit.check_station_referential_integrity(
        union_with_label("origin", preparation.load_station_tables(spark, data_dir)),
        referenced_ids,
    )


def gemstat_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count GEMStat readings by parameter and by the first strict validation rule they fail."""
    tables = preparation.load_gemstat_tables(spark, data_dir)
    classified = gemstat.classify_strict_outcomes(
        tables, read_code_list(spark, data_dir, ALLOW_LIST)
    )
    return classified.groupBy(col("param_code").alias("parameter_code"), "outcome").agg(
        count("*").alias("n_rows")
    )


def glorich_cell_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, remarks and unparseable numbers in each parameter column of the wide samples table."""
    return glorich.summarise_cell_quality(
        read_table(spark, data_dir, "glorich_samples")
    )


def raw_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, missing, zero, negative and flagged readings per code in the two long-format raw tables."""
    gemstat_readings = gemstat.readings(
        read_table(spark, data_dir, "gemstat_observations")
    )
    waterbase_readings = waterbase.readings(
        read_table(spark, data_dir, "waterbase_observations")
    )
    counts = {
        GEMSTAT: audit.profile_value_quality(gemstat_readings, gemstat.is_flagged()),
        WATERBASE: audit.profile_value_quality(
            waterbase_readings, waterbase.is_flagged()
        ),
    }
    return union_with_label("origin", counts)


def matched_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, missing values and stations after each preparation job's joins, with and without missing values."""

    def compute_source_counts(
        read_source: Callable[[SparkSession, str], Source],
    ) -> tuple[str, DataFrame]:
        source = read_source(spark, data_dir)
        matched_counts = preparation.aggregate_matched_readings(
            source.readings, source.linker()
        )
        return source.origin, preparation.compute_matched_stage_counts(
            matched_counts, "kept"
        )

    readers = (
        preparation.gemstat_source,
        preparation.glorich_source,
        preparation.waterbase_source,
    )
    return union_with_label(
        "origin",
        dict(
            run_together(
                spark, *(partial(compute_source_counts, reader) for reader in readers)
            )
        ),
    )


def detection_limit_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each code's mean under different treatments of censored readings (those below the detection limit).

    The preparation jobs differ here: strict GEMStat and GLORICH drop these readings, while the others use the limit as
    the value. Each reported unit gets its own row. For Waterbase, only the latest version of each result is included,
    and only if it has not been withdrawn.
    """
    samples = read_table(spark, data_dir, "glorich_samples")
    readings = {
        GEMSTAT: gemstat.flag_censored_readings(
            read_table(spark, data_dir, "gemstat_observations")
        ),
        GLORICH: glorich.censoring(samples, read_code_list(spark, data_dir, GLORICH)),
        WATERBASE: waterbase.censoring(
            read_table(spark, data_dir, "waterbase_observations")
        ),
    }
    return audit.compute_censoring_bias(
        filter_positive_readings(union_with_label("origin", readings))
    )


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, negative values and stations remaining after each stage of the cleaning job."""
    return (
        inputs.load_crosswalk(spark, data_dir)
        .stage_counts(inputs.load_source_observations(spark, data_dir))
        .drop("invalid_dates")
    )


def date_validity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid dates by source and date format."""
    return audit.profile_date_validity(inputs.load_source_observations(spark, data_dir))


def crosswalk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the crosswalk against the data for unmapped codes and for duplicate, incomplete or unused mappings."""
    return audit.compute_mapping_coverage(
        inputs.load_source_observations(spark, data_dir),
        read_table(spark, data_dir, "crosswalk"),
    )


def unit_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a catalogue of the units each source reports for each parameter, as a basis for conversion factors."""
    code_lists = read_table(spark, data_dir, "code_lists")
    catalogue = materialise(
        audit.list_units_with_descriptions(
            inputs.load_source_observations(spark, data_dir), code_lists
        )
    )
    write_delimited(
        catalogue, folders.join(resolve_output_folder(spark, output_dir), "units")
    )
    return catalogue


def mixed_unit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mapped codes reported in multiple units, which a single conversion factor cannot handle correctly.

    ``median_ratio`` is each unit's median divided by that of the most common unit. A ratio near 1 suggests an
    alternative spelling of the same unit, and one near 1000 suggests a different scale.
    """
    readings = filter_positive_readings(
        inputs.load_source_observations(spark, data_dir)
    )
    return audit.find_mixed_units(
        inputs.load_crosswalk(spark, data_dir).keep_mapped(readings)
    )


def harmonised_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the units of each harmonised code, since trimming and Box-Cox would pool values with different units."""
    return inputs.load_crosswalk(spark, data_dir).common_units(
        inputs.load_source_observations(spark, data_dir)
    )

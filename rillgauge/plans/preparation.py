"""Transform each provider's raw tables into the common observation schema.

Each preparation job writes four folders: ``observations``, the distinct ``units`` per parameter, a ``report`` of counts
before and after filtering, and a ``quarantine`` of readings whose date or value could not be parsed. Corrupt records
from text tables are written to ``malformed``.
A duplicate station or parameter code duplicates its readings in the join, unless ``unique_dimensions`` is set.
With ``compress``, the text files in ``observations`` are gzipped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from rillgauge.operators.cleaning import deduplicate
from rillgauge.operators.counts import counts_by_stage, collect_distinct_units
from rillgauge.operators.date_guessing import infer_dates
from rillgauge.operators.reshape import (
    unpivot_value_remark_pairs,
    union_with_label,
    union_sources,
)
from rillgauge.providers import gemstat, glorich, waterbase
from rillgauge.providers.source import DimensionJoiner, Source, get_quarantined_readings
from rillgauge.runtime import folders
from rillgauge.runtime.actions import run_together
from rillgauge.runtime.scratch import materialise, resolve_output_folder
from rillgauge.schemas import GEMSTAT, GLORICH, UNIT_CATALOGUE_SCHEMA, WATERBASE
from rillgauge.sources.delimited import write_delimited, write_report
from rillgauge.sources.tables import (
    ALLOW_LIST,
    read_code_list,
    find_table_path,
    read_table,
    write_table,
)

__all__ = [
    "prepare_gemstat",
    "extract_gemstat_strict",
    "prepare_glorich",
    "prepare_waterbase",
    "melt_glorich_samples",
    "guess_sample_dates",
    "union_station_lists",
]


def prepare_gemstat(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    unique_dimensions: bool = False,
    compress: bool = False,
) -> DataFrame:
    """Publish all GEMStat river station readings that have a value.

    Applies the lenient rules: readings that are flagged, non-positive or missing coordinates are kept. A missing date
    is allowed, but a reading whose date is not a valid year-month-day is quarantined.
    """
    folder = resolve_output_folder(spark, output_dir)
    return publish_source(
        gemstat_source(spark, data_dir, folder), folder, unique_dimensions, compress
    )


def extract_gemstat_strict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    unique_dimensions: bool = False,
    compress: bool = False,
) -> DataFrame:
    """Publish only positive, unflagged GEMStat readings of allow-listed parameters at geolocated river stations."""
    folder = resolve_output_folder(spark, output_dir)
    return publish_source(
        strict_gemstat_source(spark, data_dir, folder),
        folder,
        unique_dimensions,
        compress,
    )


def prepare_glorich(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    unique_dimensions: bool = False,
    guess_formats: bool = False,
    compress: bool = False,
) -> DataFrame:
    """Unpivot the wide GLORICH samples and publish one observation for each value that has no remark.

    Any column with a matching ``_vrc`` remark column is a parameter, and commas in its values are decimal separators.
    Stations are not filtered, and the unit comes from the parameter list.
    """
    folder = resolve_output_folder(spark, output_dir)
    return publish_source(
        glorich_source(spark, data_dir, folder, guess_formats),
        folder,
        unique_dimensions,
        compress,
    )


def prepare_waterbase(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    unique_dimensions: bool = False,
    compress: bool = False,
) -> DataFrame:
    """Publish the Waterbase river results for surface-water sites.

    A site needs at least one coordinate. All reported versions of a result are included, even withdrawn ones;
    ``upsert_waterbase_results`` keeps only the current versions. If there is no ``waterbase_observations`` table, the
    results are read from the data folder's ``waterbase`` subfolder, as written by ``ingest_waterbase_csv``.
    """
    folder = resolve_output_folder(spark, output_dir)
    return publish_source(
        waterbase_source(spark, data_dir, folder), folder, unique_dimensions, compress
    )


def melt_glorich_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide samples to one row per sample and parameter, pairing each value with its remark."""
    return unpivot_value_remark_pairs(
        read_table(spark, data_dir, "glorich_samples"), ["stat_id", "result_datetime"]
    )


def guess_sample_dates(
    spark: SparkSession, data_dir: str, *, day_first: bool = False
) -> DataFrame:
    """Parse each GLORICH sample's date by inferring its format, and flag ambiguous results.

    A date such as ``03/04/2001`` is parsed month first unless ``day_first`` is set, and is flagged ``ambiguous``. Text
    that does not identify a single valid day yields a null date.
    """
    samples = read_table(spark, data_dir, "glorich_samples").select(
        "stat_id", "result_datetime"
    )
    return infer_dates(samples, "result_datetime", day_first)


def union_station_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and union the three station tables, using null for columns that a provider does not supply."""
    stations_by_origin = {
        origin: deduplicate(table)
        for origin, table in load_station_tables(spark, data_dir).items()
    }
    all_stations = union_with_label("origin", stations_by_origin)
    return all_stations.select(
        "origin", "station_id", "station_name", "lat", "lon", "water_type", "scheme"
    )


def load_station_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the station tables with standardised column names, keyed by origin."""
    return {
        GEMSTAT: gemstat.stations(read_table(spark, data_dir, "gemstat_stations")),
        GLORICH: glorich.stations(read_table(spark, data_dir, "glorich_stations")),
        WATERBASE: waterbase.stations(read_table(spark, data_dir, "waterbase_sites")),
    }


def load_gemstat_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> gemstat.Tables:
    """Load the unioned GEMStat station, parameter and observation sheets from ``data_dir``."""
    return gemstat.Tables(
        read_table(spark, data_dir, "gemstat_stations", output_dir),
        read_code_list(spark, data_dir, GEMSTAT, output_dir),
        read_table(spark, data_dir, "gemstat_observations", output_dir),
    )


def gemstat_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Source:
    """Build the GEMStat source with the lenient filtering rules."""
    return gemstat.build_lenient_source(
        load_gemstat_tables(spark, data_dir, output_dir)
    )


def strict_gemstat_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Source:
    """Build the GEMStat source with the strict filtering rules."""
    allow_list = read_code_list(spark, data_dir, ALLOW_LIST, output_dir)
    return gemstat.build_strict_source(
        load_gemstat_tables(spark, data_dir, output_dir), allow_list
    )


def glorich_source(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    guess_formats: bool = False,
) -> Source:
    """Build the GLORICH source with its filtering rules."""
    return glorich.source(
        read_table(spark, data_dir, "glorich_stations"),
        read_code_list(spark, data_dir, GLORICH, output_dir),
        glorich.Samples(read_table(spark, data_dir, "glorich_samples", output_dir)),
        guess_formats,
    )


def waterbase_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Source:
    """Build the Waterbase source with its filtering rules."""
    ingested_path = folders.join(data_dir, waterbase.FOLDER, "results")
    if not find_table_path(
        spark, data_dir, "waterbase_observations"
    ) and folders.exists(spark, ingested_path):
        results = spark.read.parquet(folders.literal(ingested_path))
    else:
        results = read_table(spark, data_dir, "waterbase_observations", output_dir)
    sites = read_table(spark, data_dir, "waterbase_sites", output_dir)
    return waterbase.source(
        sites, read_code_list(spark, data_dir, WATERBASE, output_dir), results
    )


def aggregate_matched_readings(
    readings: DataFrame, joiner: DimensionJoiner
) -> DataFrame:
    """Count the filtered readings by station, code, unit and ``missing`` flag, then join the dimension tables.

    Summaries use this pre-aggregated result, so only the observations output needs a row-level join.
    """
    group_keys_df = readings.withColumn("missing", isnull("value")).drop(
        "date", "value", "text"
    )
    return joiner.link(group_keys_df.groupBy(*group_keys_df.columns).count())


def compute_matched_stage_counts(
    reading_counts: DataFrame, final_stage: str
) -> DataFrame:
    """Count rows, missing values and stations for all ``matched`` readings and for those with a non-null value."""
    is_missing = col("missing")
    stage_filters = {"matched": lit(True), final_stage: ~is_missing}
    metrics = {
        stage: {"n_rows": in_stage, "missing": in_stage & is_missing}
        for stage, in_stage in stage_filters.items()
    }
    return counts_by_stage(reading_counts, metrics, col("count"))


def publish_source(
    source: Source, folder: str, unique_dimensions: bool = False, compress: bool = False
) -> DataFrame:
    """Write a source's four outputs under ``folder`` and return its observations.

    Deduplication is the only expensive step, so its result is materialised and reused for all outputs.
    """
    spark = source.readings.sparkSession
    if unique_dimensions:
        source = source.with_unique_dimensions()
    readings, joiner, input_counts = run_together(
        spark,
        lambda: materialise(source.readings),
        source.linker,
        lambda: materialise(source.intake),
    )
    observations = joiner.observations(readings)

    def write_summaries() -> None:
        reading_counts = materialise(aggregate_matched_readings(readings, joiner))
        units = collect_distinct_units(
            reading_counts.filter("NOT missing"), ["param_code", "param_desc", "origin"]
        ).select(*UNIT_CATALOGUE_SCHEMA)
        parameter_counts = spark.sql(
            "SELECT 'listed' AS stage, bigint(:rows) AS n_rows",
            {"rows": joiner.listed_parameters},
        )
        stage_counts = union_with_label(
            "table",
            {
                "parameters": parameter_counts,
                "observations": compute_matched_stage_counts(
                    reading_counts, "published"
                ),
            },
        )
        run_together(
            spark,
            lambda: write_delimited(units, folders.join(folder, "units")),
            lambda: write_report(
                union_sources([input_counts, stage_counts]).fillna(0),
                folders.join(folder, "report"),
            ),
        )

    run_together(
        spark,
        lambda: write_delimited(
            observations, folders.join(folder, "observations"), compress
        ),
        lambda: write_table(
            get_quarantined_readings(readings), folders.join(folder, "quarantine")
        ),
        write_summaries,
    )
    return observations

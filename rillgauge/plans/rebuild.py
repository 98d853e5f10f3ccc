"""Entry points that run the pipeline end to end, from the providers' files or raw tables to the published results.

Each source's observations are passed to the next stage as gzipped text. Uncompressed, they would be larger than all
the results combined.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rillgauge.operators.reshape import union_sources
from rillgauge.operators.trimming import trim_upper
from rillgauge.plans import ingestion, inputs, preparation
from rillgauge.plans.climatology import publish_climatology
from rillgauge.plans.transforms import publish_normalised
from rillgauge.runtime import folders
from rillgauge.runtime.actions import run_together
from rillgauge.runtime.scratch import resolve_output_folder
from rillgauge.runtime.stages import run_stage
from rillgauge.schemas import TRANSFORMED_SCHEMA, to_ddl
from rillgauge.sources.delimited import write_report
from rillgauge.sources.tables import find_table_path, write_table

__all__ = [
    "rebuild_from_downloads",
    "rebuild_climatology",
    "rebuild_normalised_with_restart",
]

# Preparation jobs, keyed by output folder name.
LENIENT_PREPARATIONS = {
    "gemstat": preparation.prepare_gemstat,
    "glorich": preparation.prepare_glorich,
    "waterbase": preparation.prepare_waterbase,
}
STRICT_PREPARATIONS = {
    **LENIENT_PREPARATIONS,
    "gemstat": preparation.extract_gemstat_strict,
}
INGESTIONS = {
    "gemstat": ingestion.ingest_gemstat_archives,
    "glorich": ingestion.ingest_glorich_files,
    "waterbase": ingestion.ingest_waterbase_files,
}

# The input tables that each stage of the restartable rebuild may read.
STAGE_TABLES = {
    "gemstat": (
        "gemstat_stations",
        "gemstat_observations",
        "gemstat_parameters",
        "wanted_parameters",
        "code_lists",
    ),
    "glorich": (
        "glorich_stations",
        "glorich_samples",
        "glorich_parameters",
        "code_lists",
    ),
    "waterbase": (
        "waterbase_sites",
        "waterbase_observations",
        "waterbase_properties",
        "code_lists",
    ),
    "harmonised": ("crosswalk",),
    "normalised": ("trim_limits",),
}


def rebuild_from_downloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and publish the monthly climatology from the three providers' downloads, overwriting existing output.

    A source with missing readings, stations or parameters produces no rows, is reported in ``absent_inputs`` and does
    not block the others. GEMStat is ingested from its archives using the lenient rules.
    """
    folder = resolve_output_folder(spark, output_dir)
    crosswalk = inputs.load_crosswalk(spark, data_dir)

    def ingest_source(name: str) -> tuple[DataFrame, DataFrame]:
        observations = INGESTIONS[name](
            spark, data_dir, folders.join(folder, name), missing_ok=True, compress=True
        )
        report = spark.read.csv(
            folders.literal(folders.join(folder, name, "report")), sep=";", header=True
        )
        missing_inputs = report.filter(
            "stage IN ('listed', 'delivered') AND n_rows = '0'"
        )
        return observations, missing_inputs.select(
            lit(name).alias("source"), col("table").alias("input")
        )

    observations, missing_inputs = map(
        union_sources,
        zip(
            *run_together(spark, *(partial(ingest_source, name) for name in INGESTIONS))
        ),
    )
    write_report(missing_inputs, folders.join(folder, "absent_inputs"))
    return publish_climatology(
        observations, crosswalk, folders.join(folder, "climatology")
    )


def rebuild_climatology(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare all three sources and publish the monthly climatology from the results, overwriting existing output."""
    folder = resolve_output_folder(spark, output_dir)

    def prepare_source(name: str) -> None:
        LENIENT_PREPARATIONS[name](
            spark, data_dir, folders.join(folder, name), compress=True
        )

    run_together(
        spark, *(partial(prepare_source, name) for name in LENIENT_PREPARATIONS)
    )
    observations = inputs.load_prepared_observations(spark, folder)
    return publish_climatology(
        observations,
        inputs.load_crosswalk(spark, data_dir),
        folders.join(folder, "climatology"),
    )


def rebuild_normalised_with_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the transformed table from the raw tables with the strict GEMStat rules, resuming any interrupted run.

    Each stage writes to a folder under ``stages``. A restart skips completed stages unless one of their input tables
    has changed; for example, updating the trim limits reruns only the last stage.
    """
    folder = folders.join(resolve_output_folder(spark, output_dir), "stages")

    def run_if_stale(
        name: str, build: Callable[[str], object], *upstream_builds: str
    ) -> str:
        paths = (
            find_table_path(spark, data_dir, table) for table in STAGE_TABLES[name]
        )
        fingerprints = [folders.fingerprint(spark, path) for path in paths if path]
        return run_stage(
            spark,
            folders.join(folder, name),
            "\n".join([*fingerprints, *upstream_builds]),
            build,
        )

    def prepare_source(name: str) -> str:
        return run_if_stale(
            name, partial(STRICT_PREPARATIONS[name], spark, data_dir, compress=True)
        )

    def harmonise(stage_dir: str) -> None:
        harmonised = inputs.load_crosswalk(spark, data_dir).harmonise(
            inputs.load_prepared_observations(spark, folder)
        )
        write_table(harmonised, folders.join(stage_dir, "river_observations.parquet"))

    def normalise(stage_dir: str) -> None:
        harmonised = inputs.observations(spark, folders.join(folder, "harmonised"))
        publish_normalised(
            trim_upper(harmonised, inputs.load_limits(spark, data_dir)), stage_dir
        )

    source_builds = run_together(
        spark, *(partial(prepare_source, name) for name in STRICT_PREPARATIONS)
    )
    run_if_stale(
        "normalised", normalise, run_if_stale("harmonised", harmonise, *source_builds)
    )
    result_path = folders.join(folder, "normalised", "transformed")
    return spark.read.schema(to_ddl(TRANSFORMED_SCHEMA)).parquet(
        folders.literal(result_path)
    )

"""Update stored tables incrementally and report what changed."""

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from rillgauge.functions.dates import is_before_year
from rillgauge.operators import monthly
from rillgauge.operators.reshape import union_sources
from rillgauge.plans import inputs, preparation
from rillgauge.providers import waterbase
from rillgauge.providers.source import Source
from rillgauge.runtime import folders
from rillgauge.runtime.actions import run_together
from rillgauge.runtime.scratch import materialise, resolve_output_folder
from rillgauge.sources.increments import (
    TableSnapshot,
    TimeRange,
    build_period_filters,
    compute_checksums,
)
from rillgauge.sources.observation_store import (
    read_observations,
    overwrite_origin_partition,
)
from rillgauge.sources.stored_table import StoredTable

__all__ = [
    "incremental_climatology_merge",
    "upsert_waterbase_results",
    "replace_one_source",
    "climatology_release_diff",
]

EARLY_YEARS = (None, 2010)
MIDDLE_YEARS = (2010, 2017)
RECENT_YEARS = (2017, None)

# Number of recent batches compacted into one. A higher value makes writes cheaper and reads more expensive.
BATCHES_PER_COMPACTION = 3


def incremental_climatology_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    periods: Sequence[TimeRange] = (EARLY_YEARS, MIDDLE_YEARS, RECENT_YEARS),
    fold_every: int = BATCHES_PER_COMPACTION,
) -> DataFrame:
    """Merge observations delivered since the last run into the stored monthly statistics.

    Only unprocessed files are read, in one batch per period, so an interrupted run loses at most one batch. If a file
    was rewritten or deleted, checksums identify the affected periods, which are then recomputed.
    """
    table_dir = folders.join(resolve_output_folder(spark, output_dir), "moments")
    period_filters = build_period_filters("delivered_at", periods)
    if unknown_periods := sorted(
        set(folders.list_names(spark, table_dir)) - period_filters.keys()
    ):
        raise ValueError(
            f"The stored table holds the periods {unknown_periods}, and other periods could count rows twice."
        )
    crosswalk = inputs.load_crosswalk(spark, data_dir)
    snapshot = TableSnapshot(spark, data_dir, "source_observations")

    @cache
    def read_with_checksums(*files: str) -> tuple[DataFrame, dict[str, int]]:
        df = snapshot.read(files)
        return df, compute_checksums(df, period_filters)

    def refresh_period(period: str) -> DataFrame:
        table = StoredTable(
            spark,
            folders.join(table_dir, period),
            monthly.MOMENTS_SCHEMA,
            monthly.merge_moments,
            fold_every,
        )
        processed_files = table.notes.get("files", [])
        previous_checksum = table.notes.get("checksum", 0)
        if processed_files != snapshot.files:
            is_append_only = snapshot.only_grew(processed_files)
            df, checksums = read_with_checksums(
                *(
                    snapshot.files_beyond(processed_files)
                    if is_append_only
                    else snapshot.files
                )
            )
            metadata = {
                "files": snapshot.files,
                "checksum": checksums[period]
                + (previous_checksum if is_append_only else 0),
            }
            has_changed = metadata["checksum"] != previous_checksum
            moments_df = monthly.monthly_moments(
                crosswalk.harmonise(
                    df.filter(period_filters[period]), keep=["delivered_at"]
                )
            )
            table.apply(
                len(table.applied_batches()),
                moments_df if has_changed else None,
                metadata,
                has_changed and not is_append_only,
            )
        return table.read()

    return monthly.stats_from_moments(
        monthly.merge_moments(union_sources(map(refresh_period, period_filters)))
    )


def upsert_waterbase_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    periods: Sequence[TimeRange] = (MIDDLE_YEARS, RECENT_YEARS, EARLY_YEARS),
    fold_every: int = BATCHES_PER_COMPACTION,
) -> DataFrame:
    """Upsert Waterbase results and return the active ones, handling out-of-order corrections and withdrawals.

    The version with the latest ``reported_at`` takes precedence. A late-arriving older version neither overwrites nor
    restores a result, and replaying a batch is idempotent. Each run reads only new and changed files.
    """
    table_dir = folders.join(resolve_output_folder(spark, output_dir), "versions")
    table = StoredTable(
        spark,
        table_dir,
        waterbase.VERSIONS_SCHEMA,
        waterbase.latest_versions,
        fold_every,
    )
    snapshot = TableSnapshot(spark, data_dir, "waterbase_observations")
    for period, condition in build_period_filters("reported_at", periods).items():
        if new_files := snapshot.files_beyond(table.notes.get(period, [])):
            versions_df = waterbase.latest_versions(
                waterbase.get_result_versions(snapshot.read(new_files)).filter(
                    condition
                )
            )
            table.apply(
                len(table.applied_batches()),
                versions_df,
                table.notes | {period: snapshot.files},
            )
    return waterbase.filter_active_results(table.read())


def replace_one_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all sources to one table, then overwrite only the GEMStat partition with its strict-mode rows.

    Returns the row and station counts per origin and parameter, before and after the overwrite.
    """
    path = folders.join(resolve_output_folder(spark, output_dir), "observations")
    key_cols = ["origin", "param_code"]

    def write_source(read_source: Callable[[SparkSession, str], Source]) -> None:
        source = read_source(spark, data_dir)
        overwrite_origin_partition(source.observations(), path, source.origin)

    def count_stored_observations(suffix: str) -> DataFrame:
        count_exprs = count("*").alias(f"rows_{suffix}"), count_distinct(
            "station_id"
        ).alias(f"stations_{suffix}")
        return materialise(
            read_observations(spark, path).groupBy(*key_cols).agg(*count_exprs)
        )

    lenient_readers = (
        preparation.gemstat_source,
        preparation.glorich_source,
        preparation.waterbase_source,
    )
    run_together(
        spark, *(partial(write_source, read_source) for read_source in lenient_readers)
    )
    before_df = count_stored_observations("before")
    write_source(preparation.strict_gemstat_source)
    comparison_df = before_df.join(
        count_stored_observations("after"), key_cols, "full"
    ).fillna(0)
    return comparison_df.select(
        *key_cols, "rows_before", "rows_after", "stations_before", "stations_after"
    )


def climatology_release_diff(
    spark: SparkSession, data_dir: str, *, first_new_year: int = 2017
) -> DataFrame:
    """List the monthly groups added or updated since the last release, with their old and new stability flags."""
    harmonised_df = inputs.load_crosswalk(spark, data_dir).harmonise(
        inputs.load_source_observations(spark, data_dir), keep=["delivered_at"]
    )
    return monthly.find_changes_since_release(
        harmonised_df, is_before_year("delivered_at", first_new_year)
    )

"""Streaming jobs. Rerun a job with the same ``output_dir`` to process only the input added since its last run.

Late data is never dropped, and results are independent of arrival order and batch size.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rillgauge import schemas
from rillgauge.operators.audit import profile_weekly_deliveries
from rillgauge.operators.cleaning import (
    filter_finite_readings,
    filter_positive_readings,
)
from rillgauge.operators.lookup import LookupTable
from rillgauge.operators.monthly import is_stable, monthly_stats
from rillgauge.operators.reshape import keep_latest
from rillgauge.operators.trimming import (
    DAY_KEY,
    add_daily_counts,
    count_daily_exceedances,
    trim_upper,
    with_limits,
)
from rillgauge.plans import inputs
from rillgauge.providers import gemstat, waterbase
from rillgauge.providers.source import DimensionJoiner, get_quarantined_readings
from rillgauge.runtime import folders
from rillgauge.runtime.actions import run_together
from rillgauge.runtime.scratch import materialise, resolve_output_folder
from rillgauge.sources.increments import exclude_seen_keys
from rillgauge.sources.sheets import SHEET_ROWS_SCHEMA, explode_sheet_rows
from rillgauge.sources.stored_table import StoredTable
from rillgauge.sources.tables import read_code_list, read_table
from rillgauge.sources.workbooks import scan_workbooks
from rillgauge.streaming import sinks
from rillgauge.streaming.arrivals import stream_downloads, stream_table

__all__ = [
    "stream_workbook_intake",
    "stream_prepare_waterbase",
    "stream_harmonise",
    "stream_monthly_climatology",
    "stream_limit_alerts",
    "stream_delivery_quality",
]

FILE_MANIFEST_SCHEMA: schemas.Schema = {
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "status": "string",
    "sheets": "int",
    "data_rows": "bigint",
}


def stream_workbook_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each new GEMStat workbook exactly once and maintain a manifest of loaded and failed files."""
    base_dir = resolve_output_folder(spark, output_dir)
    rows_table = StoredTable(spark, folders.join(base_dir, "rows"), SHEET_ROWS_SCHEMA)
    manifest = StoredTable(
        spark, folders.join(base_dir, "ledger"), FILE_MANIFEST_SCHEMA
    )

    def process_batch(files: DataFrame, batch_id: int) -> None:
        blocks = materialise(scan_workbooks(files))
        # Commit the manifest last so that it never lists a file whose rows have not been written.
        rows_table.apply(
            batch_id, explode_sheet_rows(blocks.filter(gemstat.is_data_sheet()))
        )
        manifest.apply(
            batch_id,
            files.drop("content").join(
                gemstat.summarise_workbook_loads(blocks), "file_path"
            ),
        )

    file_stream = stream_downloads(spark, data_dir, gemstat.FOLDER, ".xls", ".zip")
    sinks.run_foreach_batch(
        file_stream, sinks.get_checkpoint_path(base_dir, "ledger"), process_batch
    )
    return manifest.read()


def stream_prepare_waterbase(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare incoming Waterbase results, deduplicating record versions against the full history.

    Seen version keys are stored in a table partitioned by report date, so a batch reads only its own dates. Spark's
    streaming deduplication would keep every key in state indefinitely and shuffle all copies of a version to one task.
    """
    base_dir = resolve_output_folder(spark, output_dir)
    key_schema = {
        name: schemas.WATERBASE_RESULTS_SCHEMA[name] for name in waterbase.VERSION_KEY
    }
    results = stream_table(
        spark, data_dir, "waterbase_observations", schemas.WATERBASE_RESULTS_SCHEMA
    )
    readings_stream = waterbase.get_river_readings(results, keep=list(key_schema))
    joiner = DimensionJoiner(
        schemas.WATERBASE,
        waterbase.get_surface_water_sites(
            read_table(spark, data_dir, "waterbase_sites")
        ),
        waterbase.get_parameter_descriptions(
            read_code_list(spark, data_dir, schemas.WATERBASE)
        ),
    )
    observations = StoredTable(
        spark,
        folders.join(base_dir, "observations"),
        {**schemas.OBSERVATIONS_SCHEMA, **key_schema},
    )
    quarantine = StoredTable(
        spark, folders.join(base_dir, "quarantine"), dict(readings_stream.dtypes)
    )
    seen_keys = StoredTable(
        spark, folders.join(base_dir, "seen"), key_schema, dated_by="reported_at"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings = materialise(batch_df.distinct())
        new_readings = exclude_seen_keys(readings, seen_keys.read_days(readings))
        observations.apply(
            batch_id, joiner.observations(new_readings, keep=list(key_schema))
        )
        quarantine.apply(batch_id, get_quarantined_readings(new_readings))
        # Commit the seen keys last so that retrying a partially applied batch finds the same new rows.
        seen_keys.apply(batch_id, new_readings)

    sinks.run_foreach_batch(
        readings_stream,
        sinks.get_checkpoint_path(base_dir, "observations"),
        process_batch,
    )
    return observations.read()


def stream_harmonise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Harmonise incoming deliveries, appending valid rows partitioned by parameter and quarantining the rest."""
    base_dir = resolve_output_folder(spark, output_dir)
    crosswalk = inputs.load_crosswalk(spark, data_dir)
    deliveries = stream_table(
        spark, data_dir, "source_observations", schemas.DELIVERIES_SCHEMA
    )
    valid_df = crosswalk.harmonise(deliveries, keep=["delivered_at"]).withColumn(
        "parameter", col("param_code")
    )
    harmonised, _ = run_together(
        spark,
        lambda: sinks.append_to_parquet(
            valid_df, base_dir, "harmonised", partition_by=["parameter"]
        ),
        lambda: sinks.append_to_parquet(
            crosswalk.rejects(deliveries), base_dir, "quarantine"
        ),
    )
    return harmonised.drop("parameter")


def stream_monthly_climatology(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the trimmed month-of-year statistics and their stability flag as observations arrive."""
    observations = stream_table(
        spark, data_dir, "river_observations", schemas.OBSERVATIONS_SCHEMA
    )
    statistics = monthly_stats(
        trim_upper(
            filter_positive_readings(observations), inputs.load_limits(spark, data_dir)
        )
    )
    flagged = statistics.withColumn("stable", is_stable())
    return sinks.upsert_aggregate(
        flagged,
        schemas.MONTHLY_KEY,
        resolve_output_folder(spark, output_dir),
        "monthly",
    )


def stream_limit_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one alert per station, parameter and sampling day on which a value exceeds the trim limit.

    An alert counts all readings for its day, including those that arrive before the first exceedance or years later.
    Held as streaming state, these counts would be nearly as large as the observations. They are stored in a
    date-partitioned table instead, and a batch reads back only the days for which it creates or updates an alert.
    """
    base_dir = resolve_output_folder(spark, output_dir)
    observations = stream_table(
        spark, data_dir, "river_observations", schemas.OBSERVATIONS_SCHEMA
    )
    readings_with_limits = with_limits(
        filter_finite_readings(observations), inputs.load_limits(spark, data_dir)
    )
    schema = dict(count_daily_exceedances(readings_with_limits).dtypes)
    daily_counts = StoredTable(
        spark, folders.join(base_dir, "days"), schema, add_daily_counts, dated_by="date"
    )
    keep_latest_alert = partial(keep_latest, keys=DAY_KEY, version="readings")
    alerts = StoredTable(
        spark,
        folders.join(base_dir, "alerts"),
        schema,
        keep_latest_alert,
        dated_by="date",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = materialise(count_daily_exceedances(batch_df))
        daily_counts.apply(batch_id, batch_counts)
        existing_keys = (
            alerts.read_days(batch_counts)
            .select(*DAY_KEY)
            .intersect(batch_counts.select(*DAY_KEY))
        )
        changed_keys = (
            batch_counts.filter("exceedances > 0").select(*DAY_KEY).union(existing_keys)
        )
        # Omit the nullable origin from the join key. At worst, this refreshes a few alerts unnecessarily.
        key_lookup = LookupTable(changed_keys.drop("origin"), DAY_KEY[1:])
        totals = daily_counts.read_days(
            key_lookup.table, lambda df: key_lookup.attach(df, "left_semi")
        )
        alerts.apply(batch_id, materialise(totals.filter("exceedances > 0")))

    sinks.run_foreach_batch(
        readings_with_limits,
        sinks.get_checkpoint_path(base_dir, "alerts"),
        process_batch,
    )
    return alerts.read()


def stream_delivery_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each source's weekly deliveries for volume, missing and negative values, invalid dates and lateness."""
    metrics = profile_weekly_deliveries(
        stream_table(spark, data_dir, "source_observations", schemas.DELIVERIES_SCHEMA)
    )
    return sinks.upsert_aggregate(
        metrics,
        ["origin", "week_start"],
        resolve_output_folder(spark, output_dir),
        "weeks",
    )

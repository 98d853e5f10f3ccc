"""Spatial analyses: gridded statistics and stations colocated across sources."""

from pyspark.sql import DataFrame, SparkSession

from rillgauge.operators import places
from rillgauge.operators.cleaning import (
    fill_missing_unit,
    replace_nan_with_null,
    filter_series_readings,
)
from rillgauge.operators.places import COLOCATION_RADIUS_KM
from rillgauge.plans import inputs
from rillgauge.runtime import folders
from rillgauge.runtime.actions import run_together
from rillgauge.runtime.scratch import resolve_output_folder
from rillgauge.sources.tables import write_table

__all__ = [
    "grid_climatology",
    "station_moves",
    "colocated_stations",
    "cross_source_duplicates",
    "consolidate_sources",
    "station_clusters",
]


def grid_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each parameter's monthly means to a one-degree grid, weighting all stations equally."""
    return places.aggregate_to_degree_grid(
        filter_series_readings(inputs.load_trimmed_observations(spark, data_dir))
    )


def station_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the alternate positions of stations with several, since each one splits the station's monthly statistics."""
    return places.find_alternate_positions(inputs.observations(spark, data_dir))


def colocated_stations(
    spark: SparkSession, data_dir: str, *, radius_km: float = COLOCATION_RADIUS_KM
) -> DataFrame:
    """Find pairs of stations from different sources within ``radius_km`` of each other.

    Uses great-circle distance. A station with multiple positions is assigned its minimum valid ``(lat, lon)``.
    """
    return places.find_colocated_sites(
        places.get_site_positions(inputs.observations(spark, data_dir)), radius_km
    )


def cross_source_duplicates(
    spark: SparkSession, data_dir: str, *, radius_km: float = COLOCATION_RADIUS_KM
) -> DataFrame:
    """Find measurements duplicated across two sources, which a plain union would double-count.

    A duplicate is a day on which two colocated stations' daily means for a parameter agree within 1%.
    """
    observations_df = inputs.observations(spark, data_dir)
    return places.find_duplicate_measurements(
        filter_series_readings(observations_df),
        places.get_site_positions(observations_df),
        radius_km,
    )


def consolidate_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    radius_km: float = COLOCATION_RADIUS_KM
) -> DataFrame:
    """Deduplicate measurements across sources and publish the remaining observations.

    For each pair found by ``cross_source_duplicates``, the site whose origin sorts first keeps its readings. All other
    observations are retained. Each dropped row is written to ``removed`` with a reference to a site it duplicates.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    observations_df = fill_missing_unit(
        replace_nan_with_null(inputs.observations(spark, data_dir))
    )
    flagged_df = places.with_duplicate_site(
        observations_df, cross_source_duplicates(spark, data_dir, radius_km=radius_km)
    )
    deduplicated_df = flagged_df.filter("repeats_origin IS NULL").select(
        *observations_df.columns
    )
    consolidated_df, _ = run_together(
        spark,
        lambda: write_table(
            deduplicated_df,
            folders.join(output_folder, "consolidated", "river_observations.parquet"),
        ),
        lambda: write_table(
            flagged_df.filter("repeats_origin IS NOT NULL"),
            folders.join(output_folder, "removed"),
        ),
    )
    return consolidated_df


def station_clusters(
    spark: SparkSession, data_dir: str, *, radius_km: float = COLOCATION_RADIUS_KM
) -> DataFrame:
    """Assign a shared cluster ID to each group of neighbouring stations, regardless of source.

    Clusters are the connected components formed by linking stations at most ``radius_km`` apart. Each is identified
    by its minimum ``(origin, station_id)``.
    """
    return places.cluster_sites(
        places.get_site_positions(inputs.observations(spark, data_dir)), radius_km
    )

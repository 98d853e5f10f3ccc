"""Station locations, colocated sites, and the measurements duplicated between them."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    ln,
    min_by,
    month,
    struct,
)

from rillgauge.functions.geo import great_circle_km, is_valid_coordinate
from rillgauge.functions.numbers import round_for_comparison, is_positive
from rillgauge.operators.cleaning import drop_null_rows
from rillgauge.operators.lookup import LookupTable
from rillgauge.operators.proximity import RadiusJoin, with_cluster_id
from rillgauge.operators.quantiles import group_medians
from rillgauge.runtime.scratch import materialise
from rillgauge.schemas import SERIES_KEY, SITE_KEY

COLOCATION_RADIUS_KM = 1.0


def get_site_positions(observations: DataFrame) -> DataFrame:
    """Materialise one position per origin and station, taking the minimum valid (lat, lon) if there are several."""
    # min() over a struct needs a sort, so pre-aggregate on numeric columns to leave only a few rows per site.
    by_latitude = (
        _filter_valid_locations(observations)
        .groupBy(*SITE_KEY, "lat")
        .agg(F.min("lon").alias("lon"))
    )
    positions = by_latitude.groupBy(*SITE_KEY).agg(
        F.min("lat").alias("lat"), min_by("lon", "lat").alias("lon")
    )
    return materialise(positions)


def find_alternate_positions(observations: DataFrame) -> DataFrame:
    """Return each site's valid positions other than its most frequent one, with date range and distance from it."""
    positions = materialise(
        _filter_valid_locations(observations)
        .groupBy(*SITE_KEY, "lat", "lon")
        .agg(
            count("*").alias("observations"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    main_position = F.min(struct(-col("observations"), "lat", "lon"))
    sites = positions.groupBy(*SITE_KEY).agg(
        main_position["lat"].alias("main_lat"),
        main_position["lon"].alias("main_lon"),
        count("*").alias("positions"),
    )
    is_alternate = (col("lat") != col("main_lat")) | (col("lon") != col("main_lon"))
    alternates = LookupTable(
        sites.filter("positions > 1").drop("positions"), SITE_KEY
    ).attach(positions, where=is_alternate)
    return alternates.withColumn(
        "distance_km",
        great_circle_km(*map(col, ("lat", "lon", "main_lat", "main_lon"))),
    )


def find_colocated_sites(
    sites: DataFrame, radius_km: float = COLOCATION_RADIUS_KM
) -> DataFrame:
    """Return pairs of sites from different origins within ``radius_km``, with their ``distance_km``."""
    return (
        RadiusJoin(sites, radius_km)
        .site_pairs()
        .select(*_site_pair_columns(), "distance_km")
    )


def find_duplicate_measurements(
    readings: DataFrame,
    sites: DataFrame,
    radius_km: float = COLOCATION_RADIUS_KM,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return the days on which colocated sites' means of a parameter match within a relative ``tolerance``."""
    radius_join = RadiusJoin(sites, radius_km)
    candidate_readings = LookupTable(radius_join.candidates(), SITE_KEY).attach(
        readings, "left_semi"
    )
    daily_means = materialise(
        candidate_readings.groupBy(*SERIES_KEY, "date").agg(avg("value").alias("value"))
    )
    a, b = col("a.value"), col("b.value")
    return (
        radius_join.matching_rows(
            daily_means,
            ["param_code", "date"],
            ln("value"),
            within=-math.log1p(-tolerance - 1e-8),
        )
        .filter(round_for_comparison(F.abs(a - b) / greatest(a, b)) <= tolerance)
        .select(
            *_site_pair_columns(),
            "param_code",
            "date",
            a.alias("value_a"),
            b.alias("value_b"),
        )
    )


def with_duplicate_site(observations: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add ``repeats_origin`` and ``repeats_station`` to the positive readings on side ``b`` of a duplicate pair.

    ``duplicates`` is the result of :func:`find_duplicate_measurements`. If several sites match, the lowest key is used.
    """
    side_b_key = (
        col("origin_b").alias("origin"),
        col("station_b").alias("station_id"),
        "param_code",
        "date",
    )
    matches = duplicates.groupBy(*side_b_key).agg(
        F.min(struct("origin_a", "station_a")).alias("first")
    )
    joined = LookupTable(matches, [*SERIES_KEY, "date"]).attach(
        observations, "left", where=is_positive(col("value"))
    )
    site_columns = {
        "repeats_origin": col("first.origin_a"),
        "repeats_station": col("first.station_a"),
    }
    return joined.withColumns(site_columns).drop("first")


def cluster_sites(
    sites: DataFrame, radius_km: float = COLOCATION_RADIUS_KM
) -> DataFrame:
    """Label each site with the lowest site key and the size of its single-linkage cluster."""
    clustered = with_cluster_id(sites, radius_km)
    clusters = clustered.groupBy("chain").agg(
        F.min(struct(*SITE_KEY)).alias("lowest"), count("*").alias("size")
    )
    # Most clusters are singletons, so only multi-site clusters go in the lookup table.
    return (
        LookupTable(clusters.filter("size > 1"), ["chain"])
        .attach(clustered, "left")
        .select(
            *SITE_KEY,
            coalesce("lowest.origin", "origin").alias("cluster_origin"),
            coalesce("lowest.station_id", "station_id").alias("cluster_station"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )


def aggregate_to_degree_grid(readings: DataFrame) -> DataFrame:
    """Compute the mean and median of station averages per one-degree cell, parameter and month of the year."""
    group_key = ["cell_lat", "cell_lon", "param_code", "month"]
    gridded = _filter_valid_locations(readings).withColumns(
        {
            "cell_lat": floor("lat").cast("int"),
            "cell_lon": floor("lon").cast("int"),
            "month": month("date"),
        }
    )
    station_means = materialise(
        gridded.groupBy(*group_key, *SITE_KEY)
        .agg(count("*").alias("rows"), avg("value").alias("level"))
        .drop(*SITE_KEY)
    )
    cell_stats = station_means.groupBy(*group_key).agg(
        count("*").alias("stations"),
        F.sum("rows").alias("observations"),
        avg("level").alias("mean"),
    )
    return cell_stats.join(group_medians(station_means, group_key, "level"), group_key)


def _filter_valid_locations(observations: DataFrame) -> DataFrame:
    return drop_null_rows(observations, "station_id").filter(
        is_valid_coordinate(col("lat"), col("lon"))
    )


def _site_pair_columns() -> list[Column]:
    fields = {"origin": "origin", "station": "station_id"}
    return [
        col(f"{side}.{field}").alias(f"{name}_{side}")
        for side in "ab"
        for name, field in fields.items()
    ]

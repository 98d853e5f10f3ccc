"""Tests for spatial joins and clustering, checked against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from rillgauge.functions.geo import EARTH_RADIUS_KM
from rillgauge.operators import places, proximity
from rillgauge.operators.components import connected_components
from tests.support import NAN, assert_same_rows, create_df, observation, observations

SITES_SCHEMA = "origin string, station_id string, lat double, lon double"
DEGREES_PER_KM = 180 / np.pi / EARTH_RADIUS_KM


def generate_sites():
    """Generate synthetic sites around the date line, the North Pole and (0, 0), plus a hotspot at one coordinate."""
    rng = np.random.default_rng(11)
    positions = [
        *zip(
            rng.normal(66, 2 * DEGREES_PER_KM, 70),
            rng.normal(0, 5 * DEGREES_PER_KM, 70) % 360 - 180,
        ),
        *zip(90 - rng.uniform(0, 5 * DEGREES_PER_KM, 50), rng.uniform(-180, 180, 50)),
        *zip(
            rng.normal(0, 4 * DEGREES_PER_KM, 120),
            rng.normal(0, 4 * DEGREES_PER_KM, 120),
        ),
    ]
    sites = [
        ("ABC"[i % 3], f"s{i}", float(lat), float(lon))
        for i, (lat, lon) in enumerate(positions)
    ]
    return sites + [("B", f"crowd{i}", 0.0, 0.0) for i in range(600)]


def compute_pairwise_distances(sites):
    lat, lon = np.radians([site[2:] for site in sites]).T
    unit_vectors = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    return (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(np.linalg.norm(unit_vectors[:, None] - unit_vectors, axis=2) / 2)
    )


def compute_expected_clusters(sites, radius_km):
    sites = sorted(sites)
    adjacency, labels = compute_pairwise_distances(sites) <= radius_km, np.arange(
        len(sites)
    )
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(sites)).min(axis=1)
    ):
        labels = min_labels
    return [
        (*site[:2], *sites[label][:2], int((labels == label).sum()))
        for site, label in zip(sites, labels)
    ]


def test_site_position_is_minimum_valid_coordinate(spark):
    positions = [
        (51.0, 1.0),
        (50.0, 3.0),
        (50.0, 2.0),
        (-999.0, 0.0),
        (NAN, 0.0),
        (1.0, None),
    ]
    rows = [observation(1.0, lat=lat, lon=lon) for lat, lon in positions]
    rows += [
        observation(1.0, station_id=None),
        observation(1.0, station_id="lost", lat=None),
    ]
    assert_same_rows(
        places.get_site_positions(observations(spark, rows)), [("A", "s1", 50.0, 2.0)]
    )


@pytest.mark.parametrize("radius_km", [1.0, 3.5])
def test_colocated_sites_match_brute_force(spark, radius_km):
    sites = generate_sites()
    distances = compute_pairwise_distances(sites)
    expected = [
        (*sites[a][:2], *sites[b][:2], float(distances[a, b]))
        for a, b in np.argwhere(distances <= radius_km)
        if sites[a][0] < sites[b][0]
    ]
    assert_same_rows(
        places.find_colocated_sites(create_df(spark, SITES_SCHEMA, sites), radius_km),
        expected,
    )


@pytest.mark.parametrize("radius_km", [1.0, 0.6])
def test_clusters_match_brute_force(spark, radius_km):
    sites = generate_sites()
    assert_same_rows(
        places.cluster_sites(create_df(spark, SITES_SCHEMA, sites), radius_km),
        compute_expected_clusters(sites, radius_km),
    )


@pytest.mark.parametrize(("gap_km", "clusters"), [(0.999, 1), (1.001, 2)])
def test_dense_lines_of_sites_merge_only_within_radius(spark, gap_km, clusters):
    steps = np.linspace(0, 0.4 * DEGREES_PER_KM, 150)
    offset = gap_km * DEGREES_PER_KM / np.sqrt(2)
    sites = [
        ("A", f"{line}-{i}", float(step + line * offset), float(step - line * offset))
        for line in (0, 1)
        for i, step in enumerate(steps + line * 0.3 * DEGREES_PER_KM)
    ]
    assert (
        places.cluster_sites(create_df(spark, SITES_SCHEMA, sites))
        .select("cluster_station")
        .distinct()
        .count()
        == clusters
    )


def test_connected_components_of_chain_star_and_pair(spark, either_plan):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(200, n) for n in range(201, 260)]
        + [(300, 301), (301, 300)]
    )
    nodes_by_component = {}
    for node, component in connected_components(
        create_df(spark, "a int, b int", edges)
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(151)),
        list(range(200, 260)),
        [300, 301],
    ]


def test_skewed_location_and_date_key_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(proximity, "_SITES_PER_SHARD", 8)
    values = {(origin, str(n)): 100 + n % 7 / 4 for origin in "AB" for n in range(200)}
    readings_df = observations(
        spark,
        [
            observation(v, origin=origin, station_id=n)
            for (origin, n), v in values.items()
        ],
    )
    duplicates_df = places.find_duplicate_measurements(
        readings_df, places.get_site_positions(readings_df)
    )
    expected = [
        (a, b)
        for ((origin_a, a), x), ((origin_b, b), y) in combinations(values.items(), 2)
        if origin_a < origin_b and round(abs(x - y) / max(x, y), 9) <= 0.01
    ]
    assert_same_rows(duplicates_df.select("station_a", "station_b"), expected)
    assert (
        max(
            row["count"]
            for row in duplicates_df.groupBy(spark_partition_id()).count().collect()
        )
        < len(expected) / 3
    )

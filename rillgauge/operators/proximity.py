"""Spatial joins and clustering that use a grid index to avoid a cross join.

Positions are indexed in an Earth-centred grid of cubes, which has no discontinuity at the date line and no
distortion at the poles. A *box* is the bounding box of the points in one cube.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from rillgauge.functions.geo import cartesian_km, chord_km, great_circle_km
from rillgauge.operators.components import connected_components
from rillgauge.operators.lookup import LookupTable
from rillgauge.operators.reshape import union_sources
from rillgauge.runtime.scratch import materialise, release
from rillgauge.runtime.settings import shuffle_partitions
from rillgauge.schemas import SITE_KEY

_AXES = ("x", "y", "z")
_CELL_COLUMNS = tuple(f"cell_{axis}" for axis in _AXES)
_BOX_KEY = (*_CELL_COLUMNS, "target")

# With this cell size, each point probes 3.4 cells on average.
_CELL_EDGE_IN_RADII = 4
_SITES_PER_SHARD = 256

# Just under 1 / sqrt(3), so that any two points of a cube are within the radius of each other.
_CLIQUE_EDGE_IN_RADII = 0.577
_SPLIT_FACTOR = 4

# Well above the floating-point error of a position, and well below any measurable distance.
_TOLERANCE_KM = 1e-9


class RadiusJoin:
    """Spatial self-join of sites with different ``origin`` that lie within ``radius_km`` of each other.

    Each site (a *searcher*) is compared only with the sites (*residents*) in other origins' boxes within the radius.
    Dense areas with a single origin therefore produce no comparisons, and sites with no such box are pruned early.
    Results hold the two sides as structs ``a`` and ``b``, lower origin first, and their ``distance_km``.
    ``sites`` is read several times.
    """

    def __init__(self, sites: DataFrame, radius_km: float):
        reach = chord_km(radius_km) + _TOLERANCE_KM
        cell_edge = reach * _CELL_EDGE_IN_RADII
        xyz_points = sites.select("*", *_cartesian_columns())
        gridded = xyz_points.withColumns(
            {**_grid_cell(cell_edge), "target": col("origin")}
        )
        boxes = gridded.groupBy(*_BOX_KEY).agg(
            count("*").alias("residents"), _bounding_box().alias("box")
        )

        point_box = struct(
            *(
                col(axis).alias(f"{bound}_{axis}")
                for bound in ("min", "max")
                for axis in _AXES
            )
        )
        is_candidate = (col("origin") < col("target")) & (
            _min_box_distance(point_box, col("box")) <= reach
        )
        probes = LookupTable(boxes, _CELL_COLUMNS).attach(
            _explode_cells_in_radius(xyz_points, reach, cell_edge), where=is_candidate
        )

        self._radius_km = radius_km
        self._searchers = materialise(
            probes.select(*sites.columns, *_BOX_KEY, "residents")
        )
        probed_boxes = LookupTable(
            self._searchers.select(*_BOX_KEY, "residents").distinct(), _BOX_KEY
        )
        self._residents = probed_boxes.attach(gridded.select(*sites.columns, *_BOX_KEY))

    def site_pairs(self) -> DataFrame:
        """Return the pairs of neighbouring sites. Dense boxes are sharded across tasks to limit skew."""
        return self._sharded_pairs(self._searchers, self._residents, _BOX_KEY)

    def matching_rows(
        self, rows: DataFrame, match_columns: Sequence[str], near: Column, within: float
    ) -> DataFrame:
        """Pair ``rows`` of neighbouring sites with equal ``match_columns`` and ``near`` at most ``within`` apart.

        The join key includes the box and a band of ``near``, so each row is replicated a few times at most rather
        than once per neighbouring site. Keys that are still skewed are sharded. ``rows`` is read several times.
        """
        join_key = [*_BOX_KEY, *match_columns, "band"]
        scaled_near = near / (2 * within)
        with_near = rows.withColumn("near", near)
        searchers, residents = (
            LookupTable(side, SITE_KEY).attach(with_near)
            for side in (self._searchers, self._residents)
        )
        searchers = searchers.withColumn(
            "band",
            explode(sequence(floor(scaled_near - 0.5), floor(scaled_near + 0.5))),
        )
        residents = residents.withColumn("band", floor(scaled_near))

        key_counts = (
            residents.filter(col("residents") > _SITES_PER_SHARD)
            .groupBy(*join_key)
            .count()
        )
        skewed_keys = LookupTable(
            key_counts.filter(col("count") > _SITES_PER_SHARD).withColumnRenamed(
                "count", "residents"
            ),
            join_key,
        )
        sides = (
            skewed_keys.attach(side.drop("residents"), "left")
            for side in (searchers, residents)
        )
        pairs = self._sharded_pairs(
            *(side.fillna({"residents": 1}) for side in sides), join_key
        )
        return pairs.drop("band").filter(F.abs(col("a.near") - col("b.near")) <= within)

    def candidates(self) -> DataFrame:
        """Return the keys of the sites that may have a neighbour."""
        return (
            self._searchers.select(*SITE_KEY)
            .union(self._residents.select(*SITE_KEY))
            .distinct()
        )

    def _sharded_pairs(
        self, searchers: DataFrame, residents: DataFrame, join_key: Sequence[str]
    ) -> DataFrame:
        num_shards = ceil(col("residents") / _SITES_PER_SHARD)
        salted_key = [*join_key, "shard"]
        searchers = searchers.withColumn(
            "shard", explode(sequence(lit(0), num_shards - 1))
        )
        residents = residents.withColumn("shard", pmod(xxhash64(*SITE_KEY), num_shards))
        # The output can be far larger than the input, so fix the partition count to stop AQE from coalescing it.
        num_partitions = shuffle_partitions(searchers.sparkSession)
        searchers, residents = searchers.repartition(
            num_partitions, *salted_key
        ), residents.repartition(num_partitions, *salted_key)
        payload = struct(
            *(
                name
                for name in searchers.columns
                if name not in (*salted_key, "residents")
            )
        )
        pairs = searchers.select(*salted_key, payload.alias("a")).join(
            residents.select(*salted_key, payload.alias("b")), salted_key
        )
        with_distance = pairs.drop(*_BOX_KEY, "shard").withColumn(
            "distance_km", _point_distance_km("a", "b")
        )
        return with_distance.filter(col("distance_km") <= self._radius_km)


def with_cluster_id(points: DataFrame, radius_km: float) -> DataFrame:
    """Add ``chain``, a cluster ID shared by all points connected by hops of at most ``radius_km``.

    All points in one small cube are within the radius of each other, so the graph has one node per cube and
    stays sparse even if a third of all points share one location. ``points`` is read several times.
    """
    xyz_points = points.select("*", *_cartesian_columns())
    cube_edge = chord_km(radius_km) * _CLIQUE_EDGE_IN_RADII
    components = LookupTable(
        connected_components(_find_linked_cubes(xyz_points, radius_km, cube_edge)),
        ["node"],
    )
    labelled = components.attach(
        xyz_points.withColumn("node", _cube_id(cube_edge)), "left"
    )
    return labelled.select(
        *points.columns, coalesce("component", "node").alias("chain")
    )


def _find_linked_cubes(
    xyz_points: DataFrame, radius_km: float, cube_edge: float
) -> DataFrame:
    """Return the cube pairs ``a`` and ``b`` that have at least one pair of points within the radius.

    A pair is linked if its sample points are within the radius, and pruned if its bounding boxes are not. Any other
    pair is subdivided into smaller cubes and tested again, so dense cubes are never compared point by point.
    """
    reach = chord_km(radius_km) + _TOLERANCE_KM
    box_a, box_b = col("box_a"), col("box_b")
    candidates = _find_candidate_cube_pairs(
        _compute_cube_bounding_boxes(xyz_points, cube_edge), reach, cube_edge
    )
    links = []
    while True:
        classified = materialise(
            candidates.filter(_min_box_distance(box_a, box_b) <= reach).select(
                "a",
                "b",
                col("cube_a").alias("parent_a"),
                col("cube_b").alias("parent_b"),
                (_point_distance_km("sample_a", "sample_b") <= radius_km).alias(
                    "linked"
                ),
                (
                    greatest(_max_box_extent(box_a), _max_box_extent(box_b))
                    > _TOLERANCE_KM
                ).alias("divisible"),
            )
        )
        links.append(classified.filter("linked").select("a", "b"))
        unresolved = classified.filter("divisible AND NOT linked").join(
            links[-1], ["a", "b"], "left_anti"
        )
        cubes_to_split = LookupTable(
            unresolved.select(explode(array("parent_a", "parent_b"))).distinct(),
            ["col"],
        )
        if cubes_to_split.is_empty:
            return union_sources(links).distinct()

        previous_points = xyz_points
        xyz_points = materialise(
            cubes_to_split.attach(
                xyz_points.withColumn("col", _cube_id(cube_edge)), "left_semi"
            )
        )
        release(previous_points, cubes_to_split.table)
        cube_edge /= _SPLIT_FACTOR
        subcubes = _compute_cube_bounding_boxes(xyz_points, cube_edge)
        candidates = unresolved.join(_suffix_columns(subcubes, "a"), "parent_a").join(
            _suffix_columns(subcubes, "b"), "parent_b"
        )


def _compute_cube_bounding_boxes(xyz_points: DataFrame, cube_edge: float) -> DataFrame:
    cubes = xyz_points.groupBy(
        _cube_id(cube_edge).alias("cube"),
        _cube_id(cube_edge * _SPLIT_FACTOR).alias("parent"),
    )
    return cubes.agg(
        _bounding_box().alias("box"), F.min(struct("lat", "lon")).alias("sample")
    )


def _find_candidate_cube_pairs(
    cubes: DataFrame, reach: float, cube_edge: float
) -> DataFrame:
    """Return cube pairs that may be linked. A search cell holds a bounded number of cubes, so there are no hot keys."""
    cell_edge = reach * _CELL_EDGE_IN_RADII

    def with_min_corner(side: str) -> DataFrame:
        return _suffix_columns(cubes, side).withColumns(
            {axis: col(f"box_{side}.min_{axis}") for axis in _AXES}
        )

    probes = _explode_cells_in_radius(
        with_min_corner("a"), reach + cube_edge, cell_edge
    ).drop(*_AXES)
    pairs = probes.join(
        with_min_corner("b").withColumns(_grid_cell(cell_edge)), list(_CELL_COLUMNS)
    )
    return pairs.filter("cube_a < cube_b").withColumns(
        {"a": col("cube_a"), "b": col("cube_b")}
    )


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))


def _cartesian_columns() -> list[Column]:
    return [value.alias(axis) for axis, value in cartesian_km("lat", "lon").items()]


def _grid_cell(cell_edge: float) -> dict[str, Column]:
    return {
        cell: floor(col(axis) / cell_edge) for cell, axis in zip(_CELL_COLUMNS, _AXES)
    }


def _cube_id(cube_edge: float) -> Column:
    return concat_ws(",", *_grid_cell(cube_edge).values())


def _explode_cells_in_radius(
    df: DataFrame, reach: float, cell_edge: float
) -> DataFrame:
    for cell, axis in zip(_CELL_COLUMNS, _AXES):
        first = floor((col(axis) - reach) / cell_edge)
        last = floor((col(axis) + reach) / cell_edge)
        df = df.withColumn(cell, explode(sequence(first, last)))
    return df


def _bounding_box() -> Column:
    return expr(
        f"struct({', '.join(f'min({axis}) min_{axis}, max({axis}) max_{axis}' for axis in _AXES)})"
    )


def _max_box_extent(box: Column) -> Column:
    return greatest(*(box[f"max_{axis}"] - box[f"min_{axis}"] for axis in _AXES))


def _min_box_distance(a: Column, b: Column) -> Column:
    """Return the minimum Euclidean distance between two bounding boxes."""
    x, y, z = (
        greatest(
            a[f"min_{axis}"] - b[f"max_{axis}"],
            b[f"min_{axis}"] - a[f"max_{axis}"],
            lit(0.0),
        )
        for axis in _AXES
    )
    return sqrt(x * x + y * y + z * z)


def _point_distance_km(a: str, b: str) -> Column:
    return great_circle_km(
        *(
            col(f"{point}.{coordinate}")
            for point in (a, b)
            for coordinate in ("lat", "lon")
        )
    )

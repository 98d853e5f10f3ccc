"""Cluster stations into water types by their median values of selected parameters."""

from collections.abc import Mapping, Sequence
from math import dist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    ln,
    pmod,
    stddev_pop,
    try_divide,
    when,
)

from rillgauge.functions.numbers import RELATIVE_TOLERANCE
from rillgauge.functions.statistics import value_range
from rillgauge.operators.quantiles import group_medians
from rillgauge.operators.ranking import with_running_totals
from rillgauge.runtime.scratch import materialise
from rillgauge.schemas import SERIES_KEY, SITE_KEY

Centres = list[list[float]]


def build_standardised_features(
    readings: DataFrame, features: Mapping[str, str]
) -> DataFrame:
    """Return the z-score of each parameter's log median, with one row per station that has all the parameters.

    ``features`` maps each output column to its parameter code. A feature that is constant across stations is set to 0.
    """
    param_code = col("param_code")
    medians = group_medians(
        readings.filter(param_code.isin(*features.values())), SERIES_KEY, "value"
    )
    log_medians = [
        F.max(when(param_code == code, ln("median"))).alias(name)
        for name, code in features.items()
    ]
    stations = materialise(medians.groupBy(*SITE_KEY).agg(*log_medians).dropna())

    feature_stats = stations.agg(
        *(
            array(
                avg(name),
                when(value_range(name) > RELATIVE_TOLERANCE, stddev_pop(name)),
            )
            for name in features
        )
    ).first()
    return stations.withColumns(
        {
            name: (col(name) - mean) / std if std else lit(0.0)
            for name, (mean, std) in zip(features, feature_stats)
        }
    )


def k_means(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    start_order: Sequence[str],
    tolerance: float = 0.01,
    max_passes: int = 1000,
) -> DataFrame:
    """Add a ``cluster`` column, from 1 to ``k``, using Lloyd's algorithm. ``points`` is scanned once per iteration.

    Clusters are initialised by sorting on ``start_order`` and splitting into ``k`` near-equal groups, so the result
    is deterministic and never worse than that split. The algorithm converges when the fraction of points closer to
    another cluster's centroid than to their own is at most ``tolerance``. All ``k`` clusters are used unless there
    are fewer distinct points. Raises ``RuntimeError`` if it does not converge within ``max_passes`` iterations.
    """
    centroid_expr = array(*map(avg, features)).alias("mean")
    initial_clusters = (
        _assign_initial_clusters(points, k, start_order)
        .groupBy("cluster")
        .agg(centroid_expr)
    )
    centroids = [row.mean for row in sorted(initial_clusters.collect())]
    prev_centroids = None
    for _ in range(max_passes):
        is_reassigned = (
            lit(True)
            if prev_centroids is None
            else col("cluster") != _nearest_cluster(features, prev_centroids)
        )
        assigned = points.withColumn("cluster", _nearest_cluster(features, centroids))
        summary = assigned.groupBy("cluster").agg(
            centroid_expr, count("*").alias("n"), count_if(is_reassigned).alias("moved")
        )
        clusters = sorted(summary.collect())
        if prev_centroids is not None and sum(
            c.moved for c in clusters
        ) <= tolerance * sum(c.n for c in clusters):
            return points.withColumn(
                "cluster", _nearest_cluster(features, prev_centroids)
            )

        prev_centroids = centroids
        centroids = [cluster.mean for cluster in clusters]
        if len(centroids) < k:
            reseed_point = _find_reseed_point(assigned, features)
            if reseed_point is None:
                return assigned
            prev_centroids = None
            centroids = [*centroids, reseed_point]
    raise RuntimeError(f"k-means has not converged after {max_passes} passes.")


def _assign_initial_clusters(
    points: DataFrame, k: int, order_by: Sequence[str]
) -> DataFrame:
    """Split the ordered points into ``k`` contiguous buckets whose sizes differ by at most one, largest first."""
    ranked = with_running_totals(
        points.withColumn("rows", lit(1)), [], order_by, ["rows"]
    )
    index = col("rows_through") - 1
    base_size = floor(col("rows_total") / k)
    remainder = pmod("rows_total", k)
    return ranked.withColumn(
        "cluster",
        floor(
            greatest(index / (base_size + 1), try_divide(index - remainder, base_size))
        ),
    )


def _nearest_cluster(features: Sequence[str], centroids: Centres) -> Column:
    def squared_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow(`{name}` - ({coordinate!r}D), 2)"
            for name, coordinate in zip(features, centroid)
        )

    distances = expr(f"array({', '.join(map(squared_distance_sql, centroids))})").cast(
        "array<double>"
    )
    return array_position(distances, array_min(distances)).cast("int")


def _find_reseed_point(
    assigned: DataFrame, features: Sequence[str]
) -> list[float] | None:
    """Return an extreme point to seed a new cluster, or ``None`` if no cluster has more than one distinct point."""
    point = array(*features)
    extremes = assigned.groupBy("cluster").agg(
        F.min(point).alias("low"),
        F.max(point).alias("high"),
        array(*map(avg, features)).alias("mean"),
    )
    splittable = extremes.filter(col("low") != col("high")).collect()
    candidates = [
        (dist(extreme, cluster.mean), extreme)
        for cluster in splittable
        for extreme in (cluster.low, cluster.high)
    ]
    return max(candidates)[1] if candidates else None

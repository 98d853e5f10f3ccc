"""Connected components of an undirected graph of any size and diameter."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from rillgauge.operators.lookup import LookupTable
from rillgauge.runtime.scratch import materialise
from rillgauge.runtime.settings import max_group_rows


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label each ``node`` in columns ``a`` and ``b`` with its ``component``, identified by a representative node.

    While the graph is too large for one task, each node is contracted into its lowest-hash neighbour. Each
    iteration shrinks the graph by a constant factor, so even a long chain converges quickly (Lacki, Mirrokni and
    Wlodarczyk, 2018). Once the edge count is small enough, union-find resolves the remaining graph.
    """
    edges = materialise(edges.select("a", "b"))
    if edges.count() <= max_group_rows(edges.sparkSession):
        node_type = edges.schema["a"].dataType.simpleString()
        return edges.groupBy().applyInPandas(
            _union_find, f"node {node_type}, component {node_type}"
        )

    endpoints = explode(array("a", "b"))
    labels = materialise(
        edges.withColumn("node", endpoints)
        .withColumn("candidate", endpoints)
        .groupBy("node")
        .agg(min_by("candidate", xxhash64(lit(seed), "candidate")).alias("label"))
    )
    labelled_edges = edges
    for endpoint in ("a", "b"):
        labelled_edges = LookupTable(
            labels.toDF(endpoint, f"label_{endpoint}"), [endpoint]
        ).attach(labelled_edges)
    contracted_edges = labelled_edges.select(
        least("label_a", "label_b").alias("a"),
        greatest("label_a", "label_b").alias("b"),
    )

    components = connected_components(
        contracted_edges.where("a != b").distinct(), seed + 1
    ).withColumnRenamed("node", "label")
    labelled_nodes = LookupTable(components, ["label"]).attach(labels, "left")
    return labelled_nodes.select(
        "node", coalesce("component", "label").alias("component")
    )


def _union_find(edges: pd.DataFrame) -> pd.DataFrame:
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for a, b in zip(edges["a"], edges["b"]):
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parents[max_root] = min_root
    return pd.DataFrame(
        {"node": list(parents), "component": [find_root(node) for node in parents]}
    )

"""Connected components by hooking and pointer jumping, based on Liu and Tarjan (2019).

Each iteration is a partially aggregated minimum and two joins that Spark can split, so no task has to hold a vertex's
entire neighbourhood.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.sources.scratch import materialize

EDGE_SCHEMA = "doc_id bigint, other_id bigint"


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return edges.selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    ).where("high > low")


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return the smallest (``parent``) and ``largest`` neighbour of every vertex that has a smaller neighbour."""
    by_vertex = edges.selectExpr(
        "stack(2, high, low, low, high) AS (vertex, neighbour)"
    ).groupBy("vertex")
    return by_vertex.agg(
        F.min("neighbour").alias("parent"), F.max("neighbour").alias("largest")
    ).where("parent < vertex")


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Redirect each parent edge to the grandparent, and every other edge to the parents of its endpoints."""
    for endpoint in ("high", "low"):
        edges = edges.join(
            parents.selectExpr(f"vertex AS {endpoint}", f"parent AS above_{endpoint}"),
            endpoint,
            "left",
        )
    return _orient_edges(
        edges, "if(low = above_high, high, above_high)", "coalesce(above_low, low)"
    ).distinct()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to ``component_id``, the smallest id in its component. Component roots are omitted."""
    edges = materialize(_orient_edges(input_edges, "doc_id", "other_id"))
    while (
        not (parents := materialize(_find_parents(edges)))
        .where("parent < largest")
        .isEmpty()
    ):
        edges = materialize(_contract_edges(edges, parents))
    return parents.selectExpr("vertex AS doc_id", "parent AS component_id")


def local_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an in-memory symmetric adjacency matrix with the smallest row index in its component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels

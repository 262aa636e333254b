"""Connected components of an edge list, computed across the cluster or locally within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuresweep.operators.joins import lookup_join
from featuresweep.sources.workspace import materialize, materialize_with_size


def connected_components(df: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest reachable node id.

    ``df`` is a two-column edge list. Large-star and small-star steps (Kiveris et al., Connected
    Components in MapReduce and Beyond, 2014) turn every component into a star, in a number of
    iterations that grows with the logarithm of its diameter. Neighbours are only aggregated to
    their minimum, never collected, so a high-degree node costs no more than other nodes.
    """
    ordered = df.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = ordered.filter("high != low")
    while True:
        pairs = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
        bounds = pairs.groupBy("node").agg(
            F.min("other").alias("min"), F.max("other").alias("max")
        )
        bounds, n_unconverged = materialize_with_size(
            bounds, "int(min < node AND min < max)"
        )
        if not n_unconverged:
            return bounds.selectExpr("node", "least(node, min) AS component")
        minima = bounds.selectExpr("node AS low", "least(node, min) AS lower")
        edges = materialize(
            _small_star(edges.join(minima, "low").select("high", "lower")).distinct()
        )


def _small_star(edges: DataFrame) -> DataFrame:
    minima = edges.groupBy("high").agg(F.min("lower").alias("low"))
    return lookup_join(edges, minima, "high").selectExpr(
        "if(lower = low, high, lower) high", "low"
    )


def local_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest reachable node id for each node in ``range(n_nodes)``."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def spanning_forest(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return a mask of spanning forest edges, preferring earlier edges (Boruvka's algorithm)."""
    selected = np.zeros(len(src), bool)
    roots = np.arange(n_nodes)
    remaining = np.arange(len(src))
    while len(remaining := remaining[roots[src[remaining]] != roots[dst[remaining]]]):
        min_edges = np.full(n_nodes, len(src))
        for endpoints in (src, dst):
            np.minimum.at(min_edges, roots[endpoints[remaining]], remaining)
        selected[min_edges[min_edges < len(src)]] = True
        roots = local_components(src[selected], dst[selected], n_nodes)
    return selected

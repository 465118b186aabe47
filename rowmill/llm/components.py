"""Connected components, computed over an edge DataFrame or in memory within a single task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.llm.joins import with_group_aggregates
from rowmill.plans.reuse import materialise


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node id in its component.

    ``input_edges`` has two id columns. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star, which takes a logarithmic number of iterations. Each
    iteration is materialised to shared storage, and a high-degree node's edges are never collected
    in a single task.
    """
    pairs = input_edges.toDF("a", "b").filter("a != b")
    edges = pairs.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    while True:
        edges = materialise(edges.distinct(), "components")
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
        edges = _small_star(_large_star(edges))


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge per node, linking it to the minimum node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return nodes, nodes[roots]


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether all components are stars: every node with a smaller neighbour has degree 1."""
    min_neighbour = F.min("other").alias("least")
    nodes = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(min_neighbour, F.count("*").alias("degree"))
    )
    return nodes.filter("least < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours = with_group_aggregates(
        _symmetrise_edges(edges), ["node"], {"least": F.min("other")}, "other"
    )
    low = F.least("node", "least").alias("low")
    return (
        neighbours.filter("other > node")
        .select(F.col("other").alias("high"), low)
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum node among them."""
    smaller_neighbours = with_group_aggregates(
        edges, ["high"], {"least": F.min("low")}, "low"
    )
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return smaller_neighbours.select(high.alias("high"), F.col("least").alias("low"))

"""Distributed and in-memory algorithms for the connected components of an edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.llm.frames import group_size, salted_join
from scanprep.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return each connected ``node`` with its ``component_id``, the smallest reachable node.

    In each iteration, every node takes its smallest neighbour as its parent. The edge to the parent is redirected
    to the grandparent and every other edge to the parents of its endpoints, halving paths until only star graphs
    remain. Each iteration is materialized, and high-degree nodes are salted to avoid skew.
    """
    edges = _distinct_edges(input_edges, F.col("a"), F.col("b"))
    while True:
        endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
        nodes = materialize(
            endpoints.groupBy("node").agg(F.min("low").alias("parent"), group_size())
        )
        if nodes.where(
            (F.col("parent") < F.col("node")) & (F.col("group_size") > 1)
        ).isEmpty():
            return nodes.select("node", F.col("parent").alias("component_id"))
        for endpoint, other_endpoint in (("high", "low"), ("low", "high")):
            parents = nodes.withColumnsRenamed(
                {"node": endpoint, "parent": f"{endpoint}_parent"}
            )
            edges = salted_join(edges, parents, endpoint, other_endpoint)
        new_endpoint = F.when(
            F.col("high_parent") == F.col("low"), F.col("high")
        ).otherwise(F.col("high_parent"))
        edges = _distinct_edges(edges, new_endpoint, F.col("low_parent"))


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return union-find roots (the smallest index per component) after adding edges between indices ``a`` and ``b``."""
    roots = roots.copy()
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _distinct_edges(edges: DataFrame, a: Column, b: Column) -> DataFrame:
    canonical_edges = edges.where(a != b).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    )
    return materialize(canonical_edges.distinct())

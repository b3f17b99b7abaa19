"""Connected components for bounded in-memory graphs and for distributed graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tillwise.llm.corpus import materialise


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each node pair. ``roots`` and the result map each node to the smallest node in its set."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the edge list (``left``, ``right``) a ``label`` unique to its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled to the minimum of
    itself and its neighbours, under a new random ordering per iteration, until no edges remain. This takes a
    logarithmic number of iterations over a shrinking graph, even for a path graph. Each iteration is a partial
    aggregation and two joins, so no task collects all neighbours of a high-degree node.
    """
    edges = materialise(edges.select("left", "right"), "links")
    label_mappings = []
    while not label_mappings or not edges.isEmpty():
        label_mappings.append(
            materialise(_find_min_neighbours(edges, len(label_mappings)), "renaming")
        )
        edges = materialise(_contract_edges(edges, label_mappings[-1]), "links")
    labels = label_mappings.pop()
    for label_mapping in reversed(label_mappings):
        joined = label_mapping.join(labels.toDF("label", "later"), "label", "left")
        labels = joined.select("node", coalesce("later", "label").alias("label"))
    return labels


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the minimum of itself and its neighbours, ordered by a seeded hash.

    Seed 0 uses the natural order, so the star graphs from ``union_sets`` contract in the first iteration.
    """
    endpoints = [
        struct(
            (xxhash64(lit(seed), endpoint) if seed else col(endpoint)).alias("place"),
            col(endpoint).alias("label"),
        )
        for endpoint in ("left", "right")
    ]
    candidate_labels = edges.select(
        explode(array("left", "right")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidate_labels.groupBy("node").agg(
        min_by("offer.label", "offer.place").alias("label")
    )


def _contract_edges(edges: DataFrame, label_mapping: DataFrame) -> DataFrame:
    return (
        edges.join(label_mapping.toDF("left", "one"), "left")
        .join(label_mapping.toDF("right", "other"), "right")
        .filter(col("one") != col("other"))
        .select(
            least("one", "other").alias("left"), greatest("one", "other").alias("right")
        )
        .distinct()
    )

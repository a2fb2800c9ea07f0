"""Connected components by iterative graph contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Nodes are ordered by hash. Each task reduces its local edges to stars, each node is then merged into its lowest-ranked
neighbour, and the remaining edges connect the merged nodes. The graph shrinks by a constant factor per iteration.
"""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygauge.llm.batches import Batches, map_batches
from paygauge.llm.frames import skew_safe_join, stored

EDGE_SCHEMA = "node BIGINT, root BIGINT"

_BATCHES_PER_CHUNK = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given undirected edges in ``EDGE_SCHEMA``. Roots get no row."""
    mappings = []
    while not (stars := _contract_partitions(edges)).isEmpty():
        min_root = F.min_by("root", F.struct(F.xxhash64("root"), "root"))
        mappings.append(
            stored(stars.groupBy("node").agg(min_root.alias("root")), "moves")
        )
        edges = (
            _relabel_endpoint(
                _relabel_endpoint(stars, "node", mappings[-1]), "root", mappings[-1]
            )
            .filter("node != root")
            .distinct()
        )
    roots = mappings.pop() if mappings else stars
    for mapping in reversed(mappings):
        roots = stored(
            _relabel_endpoint(mapping, "root", roots).union(roots).distinct(), "roots"
        )
    return roots


def union_sets(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each ``left``/``right`` index pair in place. Each label is the smallest index in its set."""
    while (disjoint := labels[left] != labels[right]).any():
        left = labels[left[disjoint]]
        right = labels[right[disjoint]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels[:] = grandparents


def build_star_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Return an ``EDGE_SCHEMA`` row from each non-root node to its root, given the ``labels`` from ``union_sets``."""
    non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[non_roots], "root": nodes[labels[non_roots]]})


def _contract_partitions(edges: DataFrame) -> DataFrame:
    hashed = edges.select("node", "root", F.xxhash64("node"), F.xxhash64("root"))
    return stored(map_batches(hashed, _reduce_to_stars, EDGE_SCHEMA), "stars")


def _reduce_to_stars(batches: Batches) -> Batches:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        columns = [
            column.to_numpy() for column in pa.concat_batches(list(chunk)).columns
        ]
        endpoints = np.concatenate(columns[:2])
        hashes = np.concatenate(columns[2:])
        nodes, first_indices, inverse_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        order = np.argsort(hashes[first_indices], kind="stable")
        labels = np.arange(len(nodes))
        union_sets(labels, *np.argsort(order)[inverse_indices].reshape(2, -1))
        yield build_star_edges(nodes[order], labels)


def _relabel_endpoint(edges: DataFrame, endpoint: str, mapping: DataFrame) -> DataFrame:
    """Replace one endpoint of each edge with the node it was merged into, if any."""
    targets = mapping.select(
        F.col("node").alias(endpoint), F.col("root").alias("target")
    )
    joined = skew_safe_join(edges, targets, [endpoint], ["node", "root"], "left")
    return joined.withColumn(endpoint, F.coalesce("target", endpoint)).select(
        "node", "root"
    )

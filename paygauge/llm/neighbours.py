"""Approximate nearest neighbour search by inner product, using a random-projection forest and exact reranking.

The hyperplanes are fitted on a bounded sample, and every vector is indexed. Adjacent leaves are grouped into *cells*
of bounded size. A query is routed once to each cell containing a leaf it probes, and is scored only against vectors
not already seen in an earlier tree, so no pair is scored twice. The top-k candidates from each cell are then merged.
The number of leaves to probe is calibrated by measuring recall against brute-force search.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paygauge.cluster import collect_bounded
from paygauge.llm.batches import (
    Batches,
    RaggedArray,
    map_batches,
    ranges,
    flag_run_starts,
    rebatch_by_group,
)
from paygauge.llm.forest import ProjectionForest
from paygauge.llm.frames import bounded_sample, skew_safe_join, stored
from paygauge.models.arrays import sum_over_partitions, to_matrix

MAX_EXACT_QUERIES = 1024

_MIN_SAMPLE_PER_LEAF = 4
_ROUTED_QUERIES_PER_TASK = 10_000
_QUERIES_PER_CHUNK = 256
_PAIRS_PER_CHUNK = 1024
_CANDIDATES_SCHEMA = "query_id BIGINT, vec_ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching the index.

    ``sample_rows`` caps the vectors used to fit the trees, and ``sample_queries`` the queries used to measure recall.
    Trees grow until each leaf holds about ``leaf_rows`` indexed vectors, up to ``sample_rows / 4`` leaves per tree.
    Beyond that limit, leaves get larger and a warning is logged. The forest, which every task holds in memory,
    therefore has at most ``trees * sample_rows / 4`` hyperplanes.
    """

    trees: int = 8
    leaf_rows: int = 128
    sample_rows: int = 65_536
    sample_queries: int = 256
    target_recall: float = 0.96
    cell_rows: int = 8192
    queries_per_task: int = 8192
    seed: int = 0


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, ties go
    to the smaller id, and all candidates are returned if there are at most ``k``. Rows are dropped if the id is null
    or the vector is null, all zeros, or contains a null or non-finite value. Rows are deduplicated by id, keeping the
    vector that sorts first. Shorter vectors are zero-padded. The result is empty if either input has no valid rows.
    """
    vectors = stored(get_valid_vectors(embeddings), "vectors")
    queries = stored(get_valid_vectors(queries), "queries")
    n_vectors, width, max_norm = _compute_vector_stats(vectors)
    n_queries, query_width, _ = _compute_vector_stats(queries)
    if not n_vectors or not n_queries:
        return _rank_neighbours(
            embeddings.sparkSession.createDataFrame([], _CANDIDATES_SCHEMA), k
        )
    width = max(width, query_width)
    vectors = stored(
        _limit_duplicate_vectors(_pad_vectors(vectors, width), k), "vectors"
    )
    queries = _pad_vectors(queries, width)
    index = ForestIndex.build(vectors, width, max_norm, settings)
    sample = stored(
        bounded_sample(queries, n_queries, settings.sample_queries, "vec_id"),
        "sample-queries",
    )
    return index.search(queries, k, index.leaves_for_recall(sample, k))


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors with a non-null id, deduplicated by id."""
    is_valid = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    valid_df = df.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        f"vec_id IS NOT NULL AND {is_valid}"
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Find exact neighbours by brute force, as the ground truth for measuring recall.

    Expects equal-length vectors from ``get_valid_vectors`` and at most ``MAX_EXACT_QUERIES`` queries.
    """
    queries_bc = vectors.sparkSession.sparkContext.broadcast(
        collect_bounded(queries, MAX_EXACT_QUERIES, "exact queries")
    )

    def search_partition(batches: Batches) -> Batches:
        top_k = []
        for batch in batches:
            vector_batch = _VectorBatch.of(batch)
            for query_batch in filter(
                len, queries_bc.value.to_batches(_QUERIES_PER_CHUNK)
            ):
                top_k.append(
                    _brute_force_search(_VectorBatch.of(query_batch), vector_batch, k)
                )
            top_k = [_merge_candidates(pa.concat_batches(top_k), k)] if top_k else []
        yield from (candidates for candidates in top_k if candidates.num_rows)

    return _rank_neighbours(
        map_batches(vectors, search_partition, _CANDIDATES_SCHEMA), k
    )


@dataclass(frozen=True)
class CellLayout:
    """Maps each leaf to ``parts`` consecutive cells starting at ``first``. Only oversized leaves span several cells.

    Each cell belongs to a single tree, so it never contains the same vector twice.
    """

    sizes: np.ndarray
    first: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray, leaves_per_tree: int, cell_rows: int) -> CellLayout:
        cells_per_leaf = np.where(sizes > 0, np.maximum(sizes // cell_rows, 1), 0)
        return cls(
            sizes,
            (np.cumsum(sizes) - sizes) // cell_rows
            + np.arange(len(sizes)) // leaves_per_tree,
            cells_per_leaf,
        )


@dataclass(frozen=True)
class ForestIndex:
    """An index over equal-length vectors, backed by a broadcast forest and cell layout."""

    vectors: DataFrame
    shared: Broadcast[tuple[ProjectionForest, CellLayout]]
    settings: SearchSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, width: int, max_norm: float, settings: SearchSettings
    ) -> ForestIndex:
        n_vectors = vectors.count()
        sample = to_matrix(
            bounded_sample(
                vectors, n_vectors, settings.sample_rows, "vec_id"
            ).toArrow()["embedding"]
        )
        target_leaves = 2 * n_vectors / settings.leaf_rows
        max_leaves = min(n_vectors, settings.sample_rows) / _MIN_SAMPLE_PER_LEAF
        depth = int(math.log2(max(1, min(target_leaves, max_leaves))))
        if n_vectors >> depth > settings.leaf_rows:
            log.warning(
                "leaves hold about %d vectors; raise sample_rows for smaller ones",
                n_vectors >> depth,
            )
        forest = ProjectionForest.grow(
            sample, max_norm, settings.trees, depth, settings.seed
        )

        def count_vectors_per_leaf(batches: Batches) -> np.ndarray:
            leaf_batches = (
                forest.leaves_of(_to_embedding_matrix(batch)).ravel()
                for batch in batches
            )
            return sum(
                (
                    np.bincount(leaves, minlength=forest.leaves)
                    for leaves in leaf_batches
                ),
                np.zeros(forest.leaves),
            )

        sizes = sum_over_partitions(
            vectors, count_vectors_per_leaf, forest.leaves
        ).astype(np.int64)
        layout = CellLayout.of(sizes, forest.leaves_per_tree, settings.cell_rows)
        return cls(
            vectors,
            vectors.sparkSession.sparkContext.broadcast((forest, layout)),
            settings,
        )

    def leaves_for_recall(self, queries: DataFrame, k: int) -> int:
        """Return the number of leaves to probe per query to reach the target recall on a small ``queries`` sample."""
        forest, _ = self.shared.value
        ground_truth = self.vectors.join(
            F.broadcast(exact_neighbours(self.vectors, queries, k)), "vec_id"
        ).toArrow()
        if not ground_truth.num_rows:
            return 1
        pairs_by_query_leaf: dict[tuple[int, int], list[int]] = {}
        for pair, leaves in enumerate(
            forest.leaves_of(_to_embedding_matrix(ground_truth)).tolist()
        ):
            for leaf in leaves:
                pairs_by_query_leaf.setdefault(
                    (ground_truth["query_id"][pair].as_py(), leaf), []
                ).append(pair)
        query_table, retrieved = queries.toArrow(), set()
        query_ids = query_table["vec_id"].to_pylist()
        for n_leaves, leaves in enumerate(
            zip(*map(forest.visit, _to_embedding_matrix(query_table))), 1
        ):
            retrieved.update(
                *(pairs_by_query_leaf.get(key, ()) for key in zip(query_ids, leaves))
            )
            if len(retrieved) >= self.settings.target_recall * ground_truth.num_rows:
                return n_leaves
        return forest.leaves

    def search(self, queries: DataFrame, k: int, n_leaves: int) -> DataFrame:
        """Probe ``n_leaves`` leaves per query. Hot cells are salted and replicated across tasks to reduce skew."""
        n_partitions = max(
            queries.sparkSession.sparkContext.defaultParallelism,
            queries.count() // _ROUTED_QUERIES_PER_TASK,
        )
        probes = stored(
            self._probes(queries.repartition(n_partitions, "vec_id"), k, n_leaves),
            "probes",
        )
        replica_counts = probes.groupBy("cell").agg(
            F.ceil(F.count("*") / self.settings.queries_per_task).alias("copies")
        )
        replica_counts = stored(replica_counts, "cell-demand")
        probes, members = (
            skew_safe_join(df, replica_counts, ["cell"], ["vec_id"])
            for df in (probes, self._members())
        )
        probes = probes.withColumn(
            "copy", F.expr("pmod(xxhash64(vec_id), copies)")
        ).drop("copies")
        members = members.withColumn(
            "copy", F.expr("explode(sequence(0, copies - 1))")
        ).drop("copies")
        cogrouped = probes.groupBy("cell", "copy").cogroup(
            members.groupBy("cell", "copy")
        )
        return _rank_neighbours(
            cogrouped.applyInArrow(
                lambda left, right: _search_cell(left, right, k), _CANDIDATES_SCHEMA
            ),
            k,
        )

    def _members(self) -> DataFrame:
        index_bc = self.shared

        def assign_cells(batches: Batches) -> Batches:
            forest, layout = index_bc.value
            for batch in batches:
                vector_leaves = forest.leaves_of(_to_embedding_matrix(batch))
                for tree, leaves in enumerate(vector_leaves.T):
                    cell_ids = layout.first[leaves] + batch[
                        "draw"
                    ].to_numpy() % np.maximum(layout.parts[leaves], 1)
                    leaf_prefixes = RaggedArray(
                        vector_leaves[:, : tree + 1].ravel(),
                        np.arange(len(batch) + 1) * (tree + 1),
                    )
                    assigned = batch.drop_columns("draw").append_column(
                        "cell", pa.array(cell_ids)
                    )
                    yield assigned.append_column("leaves", leaf_prefixes.to_binary())

        return map_batches(
            self.vectors.withColumn("draw", F.xxhash64("vec_id")),
            assign_cells,
            _routed_vector_schema(self.vectors),
        )

    def _probes(self, queries: DataFrame, k: int, n_leaves: int) -> DataFrame:
        index_bc = self.shared

        def route(batches: Batches) -> Batches:
            forest, layout = index_bc.value
            for batch in batches:
                for start in range(0, len(batch), _QUERIES_PER_CHUNK):
                    yield _route_queries(
                        batch[start : start + _QUERIES_PER_CHUNK],
                        forest,
                        layout,
                        n_leaves,
                        k,
                    )

        return map_batches(queries, route, _routed_vector_schema(queries))


def _routed_vector_schema(vectors: DataFrame) -> StructType:
    """Return the schema of ``vectors`` with the routing columns ``cell`` and ``leaves`` added.

    ``leaves`` holds the vector's assigned or probed leaves in that cell's tree and all earlier trees.
    """
    return vectors.selectExpr("*", "0L AS cell", "X'' AS leaves").schema.toNullable()


def _route_queries(
    queries: pa.RecordBatch,
    forest: ProjectionForest,
    layout: CellLayout,
    n_leaves: int,
    k: int,
) -> pa.RecordBatch:
    rows, cell_ids, packed_leaves = [], [], []
    for row, query in enumerate(_to_embedding_matrix(queries)):
        leaves = _choose_leaves(forest, layout, query, n_leaves, k)
        query_cells, first_indices = np.unique(
            ranges(layout.first[leaves], layout.parts[leaves]), return_index=True
        )
        trees = leaves // forest.leaves_per_tree
        stops = np.searchsorted(
            trees, np.repeat(trees, layout.parts[leaves])[first_indices], side="right"
        )
        rows += [row] * len(query_cells)
        cell_ids += query_cells.tolist()
        packed_leaves += [leaves[:stop].tobytes() for stop in stops.tolist()]
    return (
        queries.take(rows)
        .append_column("cell", pa.array(cell_ids))
        .append_column("leaves", pa.array(packed_leaves))
    )


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum L2 norm."""
    norm = "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x))"
    return vectors.selectExpr(
        "count(*)", "max(size(embedding))", f"max({norm})"
    ).first()


def _pad_vectors(vectors: DataFrame, width: int) -> DataFrame:
    zeros = F.array_repeat(F.lit(0), width - F.size("embedding")).cast(
        vectors.schema["embedding"].dataType
    )
    return vectors.withColumn("embedding", F.concat("embedding", zeros))


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids for each distinct vector.

    Identical vectors tie, so no query can return the other ids. Spark applies the limit before the shuffle.
    """
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    return (
        vectors.withColumn("among_equals", duplicate_rank)
        .filter(f"among_equals <= {k + 1}")
        .drop("among_equals")
    )


def _to_embedding_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return to_matrix(batch["embedding"]).astype(np.float64)


def _choose_leaves(
    forest: ProjectionForest,
    layout: CellLayout,
    query: np.ndarray,
    n_leaves: int,
    k: int,
) -> np.ndarray:
    """Select the first ``n_leaves`` leaves to probe, adding more until one tree yields over ``k`` candidates."""
    selected = []
    candidates_per_tree = [0] * len(forest.normals)
    for leaf in forest.visit(query):
        selected.append(leaf)
        candidates_per_tree[leaf // forest.leaves_per_tree] += layout.sizes.item(leaf)
        if len(selected) >= n_leaves and max(candidates_per_tree) > k:
            break
    return np.sort(np.array(selected, np.int32))


def _search_cell(probes: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates in one cell for each query.

    Candidates are first scored at their stored precision. Those within rounding error of the top ``k`` are reranked
    in double precision with a fixed summation order, so identical vectors tie exactly regardless of position.
    """
    candidates = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if probes.num_rows and members.num_rows:
        queries = _VectorBatch.of(probes)
        ids = members["vec_id"].to_numpy()
        vectors = to_matrix(members["embedding"])
        precision = np.finfo(np.result_type(vectors, np.float32))
        tolerance = (
            4
            * vectors.shape[1]
            * (precision.eps * np.abs(vectors).max() + precision.tiny)
        )
        normalized_queries = (
            queries.matrix / np.abs(queries.matrix).sum(axis=1, keepdims=True)
        ).astype(precision.dtype)
        for query_index, rows in enumerate(_iter_unseen_candidates(probes, members)):
            # Keep k + 1 candidates, since the query itself may be among them.
            if len(rows) > k + 1:
                approx_scores = (
                    vectors.take(rows, axis=0) @ normalized_queries[query_index]
                )
                rows = rows[
                    approx_scores
                    >= np.partition(approx_scores, -k - 1)[-k - 1] - tolerance
                ]
            rows = rows[ids[rows] != queries.ids[query_index]]
            scores = (vectors[rows] * queries.matrix[query_index]).sum(axis=1)
            candidates.append(
                (np.full(len(rows), queries.ids[query_index]), ids[rows], scores)
            )
    return pa.table(_select_top_k(*map(np.concatenate, zip(*candidates)), k))


def _iter_unseen_candidates(
    probes: pa.Table, members: pa.Table
) -> Iterator[np.ndarray]:
    """For each query, yield the indices of members whose leaf it probes in this cell's tree but in no earlier tree."""
    probed_leaves, member_leaves = (
        RaggedArray.from_binary(table["leaves"].combine_chunks(), np.int32)
        for table in (probes, members)
    )
    *earlier_leaves, current_leaves = member_leaves.values.reshape(
        len(member_leaves), -1
    ).T.astype(np.intp, order="C")
    max_leaf = max(current_leaves.max(), probed_leaves.values.max())
    for start, stop in pairwise(probed_leaves.offsets):
        unprobed = np.ones(max_leaf + 1, bool)
        unprobed[probed_leaves.values[start:stop]] = False
        rows = np.flatnonzero(~unprobed.take(current_leaves))
        for leaves in earlier_leaves:
            rows = rows.compress(unprobed.take(leaves.take(rows)))
        yield rows


class _VectorBatch(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray
    largest: float

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> _VectorBatch:
        matrix = _to_embedding_matrix(batch)
        return cls(batch["vec_id"].to_numpy(), matrix, np.abs(matrix).max())


def _brute_force_search(
    queries: _VectorBatch, vectors: _VectorBatch, k: int
) -> pa.RecordBatch:
    """Return the exact top ``k`` vectors for each query.

    Rounding error in a matrix product varies by position, so candidates in or near the top ``k`` are reranked.
    """
    products = np.where(
        queries.ids[:, None] == vectors.ids, -np.inf, queries.matrix @ vectors.matrix.T
    )
    kth = max(len(vectors.ids) - k, 0)
    thresholds = (
        np.partition(products, kth, axis=1)[:, kth]
        - 1e-12 * np.abs(queries.matrix).sum(axis=1) * vectors.largest
    )
    rows, columns = np.nonzero((products >= thresholds[:, None]) & (products > -np.inf))
    scores = np.empty(len(rows))
    for start in range(0, len(rows), _PAIRS_PER_CHUNK):
        chunk = slice(start, start + _PAIRS_PER_CHUNK)
        scores[chunk] = (
            queries.matrix[rows[chunk]] * vectors.matrix[columns[chunk]]
        ).sum(axis=1)
    return _select_top_k(queries.ids[rows], vectors.ids[columns], scores, k)


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return one row per query with its top ``k`` distinct candidates, sorted by descending score."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[flag_run_starts(query_ids[order], vec_ids[order])]
    starts = np.flatnonzero(flag_run_starts(query_ids[order]))
    lengths = np.minimum(np.diff(starts, append=len(order)), k)
    top_k = order[ranges(starts, lengths)]
    lists = [
        RaggedArray.from_lengths(values[top_k], lengths).to_lists()
        for values in (vec_ids, scores)
    ]
    return pa.record_batch(
        [query_ids[order[starts]], *lists], ["query_id", "vec_ids", "scores"]
    )


def _merge_candidates(candidates: pa.RecordBatch, k: int) -> pa.RecordBatch:
    vec_ids = RaggedArray.from_lists(candidates["vec_ids"])
    scores = RaggedArray.from_lists(candidates["scores"])
    return _select_top_k(
        np.repeat(candidates["query_id"].to_numpy(), vec_ids.lengths),
        vec_ids.values,
        scores.values,
        k,
    )


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    def merge(batches: Batches) -> Batches:
        return (
            _merge_candidates(batch, k)
            for batch in rebatch_by_group(batches, "query_id")
        )

    merged = map_batches(
        candidates.repartition("query_id").sortWithinPartitions("query_id"),
        merge,
        _CANDIDATES_SCHEMA,
    )
    exploded = merged.selectExpr(
        "query_id", "posexplode(arrays_zip(vec_ids, scores)) AS (place, found)"
    )
    return exploded.selectExpr(
        "query_id",
        "place + 1 AS rank",
        "found.vec_ids AS vec_id",
        "found.scores AS score",
    )

"""Test projection forest recall against brute force, and exact results on small and edge-case tables."""

import math

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from paygauge.llm import neighbours
from paygauge.llm.forest import ProjectionForest
from paygauge.llm.neighbours import ForestIndex, SearchSettings, nearest_neighbours
from paygauge.llm.queries import inner_product_neighbours
from tests.compare import create_dataframe, to_sorted_tuples
from tests.llm.corpus import SCHEMAS, write_table


def recall(result_df, vectors, query_ids, k):
    """Return recall@k, asserting that each query has ``k`` correctly ranked rows with exact scores."""
    by_query = dict(list(result_df.toPandas().sort_values("rank").groupby("query_id")))
    hits = 0
    assert set(by_query) == set(query_ids)
    for query_id, matches_pdf in by_query.items():
        scores = {
            vec_id: math.fsum(vector * vectors[query_id])
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        ranked_ids, returned_ids = sorted(
            scores, key=lambda vec_id: (-scores[vec_id], vec_id)
        ), set(matches_pdf["vec_id"])
        assert matches_pdf["rank"].tolist() == list(range(1, k + 1))
        assert matches_pdf["vec_id"].tolist() == [
            vec_id for vec_id in ranked_ids if vec_id in returned_ids
        ]
        assert matches_pdf["score"].tolist() == pytest.approx(
            [scores[vec_id] for vec_id in matches_pdf["vec_id"]], rel=1e-12
        )
        hits += len(returned_ids & set(ranked_ids[:k]))
    return hits / (k * len(by_query))


def test_recall_on_sample_data(spark, large_sample_dir):
    table = pq.read_table(
        f"{large_sample_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    vectors = {vec_id: np.array(vector) for vec_id, vector in to_sorted_tuples(table)}
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        recall(
            inner_product_neighbours(spark, large_sample_dir), vectors, query_ids, 20
        )
        >= 0.9
    )


def test_recall_with_unequal_norms_duplicate_vectors_and_split_cells(
    spark, large_corpus_plans
):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(900, 8)) * rng.lognormal(0, 0.5, (900, 1))).astype(
        np.float32
    )
    matrix[::3] = 3 * matrix[0]
    embeddings_df = create_dataframe(
        spark, enumerate(matrix.tolist()), SCHEMAS["embeddings"]
    )
    settings = SearchSettings(
        trees=3, leaf_rows=200, sample_rows=200, cell_rows=50, queries_per_task=20
    )
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 10 = 0"), 5, settings
    )
    assert (
        recall(result_df, dict(enumerate(matrix.astype(float))), range(0, 900, 10), 5)
        >= 0.9
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark, tmp_path):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 1]),
        (2, [2, 5]),
        (2, [9, 9]),
        (-20, [-1]),
    ]
    invalid_rows = [
        (20, None),
        (40, [0, 0]),
        (60, [1, None]),
        (80, [1, math.nan]),
        (5, [math.inf, 0]),
        (6, []),
        (None, [7, 7]),
    ]
    result_df = inner_product_neighbours(
        spark, write_table(tmp_path, "embeddings", valid_rows + invalid_rows)
    )
    assert sorted(to_sorted_tuples(result_df)) == [
        (-20, 1, 0, -1),
        (-20, 2, 2, -2),
        (-20, 3, 3, -2),
        (0, 1, 2, 2),
        (0, 2, 3, 2),
        (0, 3, -20, -1),
    ]


def test_shared_queue_visits_each_leaf_once_nearest_first():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 16)).repeat(50, axis=0) + rng.normal(
        0, 0.1, (2000, 16)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = ProjectionForest.grow(points[1:], 1.0, trees=4, depth=6, seed=0)
    visited = list(forest.visit(points[0]))
    leaves = forest.leaves_of(points)
    assert sorted(visited) == list(range(forest.leaves))
    assert visited[:4] == leaves[0].tolist()
    assert (
        np.isin(leaves[np.argsort(-points @ points[0])[:20]], visited[:16])
        .any(axis=1)
        .all()
    )


def test_candidate_pairs_are_unique_and_scan_fraction_shrinks_with_table_size(spark):
    rng, scan_fractions = np.random.default_rng(0), []
    for size in (2_000, 20_000):
        points = rng.normal(size=(size // 50, 16)).repeat(50, axis=0) + rng.normal(
            0, 0.2, (size, 16)
        )
        points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
            np.float32
        )
        embeddings_df = create_dataframe(
            spark, enumerate(points.tolist()), SCHEMAS["embeddings"]
        )
        queries_df = embeddings_df.where(f"vec_id % {size // 20} = 0")
        index = ForestIndex.build(embeddings_df, 16, 1.0, SearchSettings())
        leaves = index.leaves_for_recall(queries_df, 20)
        probes, members, pairs = (
            index._probes(queries_df, 20, leaves).toArrow(),
            index._members().toArrow(),
            [],
        )
        for cell in probes["cell"].unique():
            cell_probes, cell_members = (
                table.filter(pc.field("cell") == cell) for table in (probes, members)
            )
            for query_id, candidate_indices in zip(
                cell_probes["vec_id"].to_pylist(),
                neighbours._iter_unseen_candidates(cell_probes, cell_members),
            ):
                pairs += [
                    (query_id, vec_id)
                    for vec_id in cell_members["vec_id"]
                    .take(candidate_indices)
                    .to_pylist()
                ]
        assert len(set(pairs)) == len(pairs)
        vectors = dict(enumerate(points.astype(float)))
        assert (
            recall(
                index.search(queries_df, 20, leaves),
                vectors,
                range(0, size, size // 20),
                20,
            )
            >= 0.9
        )
        scan_fractions.append(len(pairs) / 20 / size)
    assert scan_fractions[0] < 0.2 and scan_fractions[1] < scan_fractions[0] / 4

"""Test the pipeline stages on edge-case rows and every query on empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from paygauge.llm import queries
from paygauge.llm.frames import stored
from tests.compare import to_sorted_tuples
from tests.llm.corpus import SCHEMAS, write_table


def count_doc_ids(docs_df):
    return Counter(row.doc_id for row in docs_df.select("doc_id").collect())


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, odd_corpus):
    docs_df = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    dropped_by_stage = {}
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = stored(stage(spark, docs_df, odd_corpus), name)
        assert filtered_df.dtypes == docs_df.dtypes and set(
            to_sorted_tuples(filtered_df)
        ) <= set(to_sorted_tuples(docs_df))
        docs_df, dropped_by_stage[name] = filtered_df, count_doc_ids(
            docs_df
        ) - count_doc_ids(filtered_df)
    assert dropped_by_stage == {
        "language_id": Counter([108, 109, 110, 111, None]),
        "exact_dedup": Counter([100, 101, 101, 103, 115, None]),
        "near_dedup": Counter([104, 105, 107]),
    }
    pieces = packing_stage(spark, docs_df, odd_corpus).collect()
    assert Counter(
        piece.doc_id for piece in pieces if piece.start == 0
    ) == count_doc_ids(docs_df)
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.exact_dedup, corpus_pipeline.near_dedup]
)
def test_deduplicates_rows_with_null_columns(spark, tmp_path, stage):
    rows = [(None, None, None, None, None), (None, "one word", None, None, None)]
    docs_df = spark.read.parquet(
        f"{write_table(tmp_path, 'documents', rows * 2)}/documents.parquet"
    )
    assert to_sorted_tuples(stage(spark, docs_df, str(tmp_path))) == to_sorted_tuples(
        docs_df.distinct()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.language_mixtures,
        queries.exact_copies,
        queries.balanced_shards,
        queries.url_verdicts,
        queries.language_model_scores,
        queries.inner_product_neighbours,
        queries.packed_pieces,
        queries.simhash_components,
        queries.sentence_piece_round_trips,
        queries.page_articles,
        queries.byte_pair_round_trips,
        queries.source_divergences,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, unmounted, query):
    for table in SCHEMAS:
        write_table(tmp_path, table, [])
    assert query(spark, unmounted(tmp_path)).collect() == []

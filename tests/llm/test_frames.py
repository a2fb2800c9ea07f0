"""Tests for the join and batch helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paygauge.llm import frames
from paygauge.llm.batches import slice_batches, rebatch_by_group
from paygauge.llm.frames import (
    bounded_sample,
    document_key,
    filter_documents,
    skew_safe_join,
)
from paygauge.llm.words import split_words


def test_skew_safe_join_spreads_hot_key_across_partitions(spark, large_corpus_plans):
    skewed_df = spark.range(9000).selectExpr("id", "IF(id < 3000, 0, id) AS key")
    joined_df = skew_safe_join(
        skewed_df,
        spark.range(8000).selectExpr("id AS key", "-id AS value"),
        ["key"],
        ["id"],
        "left",
    )
    actual = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        len(actual) == 9000
        and actual["value"].count() == (actual["value"] == -actual["key"]).sum() == 8000
    )
    assert actual[actual["key"] == 0]["task"].nunique() == 3


def test_filter_avoids_sort_merge_join_when_dropped_keys_exceed_broadcast_limit(
    spark, large_corpus_plans, capsys
):
    docs_df = spark.range(1020).selectExpr(
        "nullif(id % 1000, 7) AS doc_id", "string(id % 1000) AS text"
    )
    filtered_df = filter_documents(
        docs_df,
        docs_df.select(*document_key(), F.expr("int(text) % 10 > 0 AS kept")),
        "kept",
    )
    filtered_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert sorted(int(row.text) for row in filtered_df.collect()) == [
        i for i in range(1000) if i % 10
    ]


def test_bloom_filter_limits_shuffle_to_candidate_rows(spark):
    df = spark.range(1000).selectExpr("string(id) AS key")
    candidate_rows, unmatched_rows = (
        split_df.collect()
        for split_df in frames._split_by_bloom_filter(df, df.where("int(key) < 100"))
    )
    assert (
        sorted(int(row.key) for row in candidate_rows) == list(range(100))
        and len(unmatched_rows) == 900
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(1000, numPartitions=n), 1000, 50, "id").collect()
        for n in (1, 7)
    )
    assert first == second and 30 < len(first) <= 50
    assert bounded_sample(spark.range(20), 20, 50, "id").count() == 20


@given(st.lists(st.text("aя\xa0 \t\n\x0b\x0c\r\x1c", max_size=12), min_size=1))
def test_splits_words_on_ascii_whitespace(texts):
    words, word_indices = split_words(pa.array(["skipped", *texts])[1:])
    actual = [
        [words[index].as_py().encode() for index in indices]
        for indices in word_indices.to_lists().to_pylist()
    ]
    assert actual == [text.encode().split() for text in texts]


@given(st.lists(st.text(max_size=9), min_size=1))
def test_slice_batches_preserves_rows_and_respects_byte_limit(texts):
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], "text", 8)
    ]
    assert sum(slices, []) == texts
    assert all(len(batch) == 1 or len("".join(batch).encode()) <= 8 for batch in slices)


@given(st.lists(st.integers(0, 6), min_size=1), st.integers(1, 5))
def test_rebatch_never_splits_group_across_batches(keys, batch_size):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_size)
    keys_per_batch = [
        batch["key"].to_numpy() for batch in rebatch_by_group(batches, "key")
    ]
    assert np.concatenate(keys_per_batch).tolist() == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))

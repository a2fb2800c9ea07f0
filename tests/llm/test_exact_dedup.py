"""Tests for exact deduplication, which matches identical texts by assigning IDs to their blocks."""

import time
from collections import Counter
from itertools import product

from pyspark import TaskContext
from pyspark.sql import functions as F

from paygauge.llm import exact_dedup
from paygauge.llm.exact_dedup import find_exact_duplicates
from paygauge.llm.queries import exact_copies
from paygauge.llm.queries_sql import EXACT_DEDUP_SQL
from tests.llm.corpus import assert_matches_sql, create_text_dataframe


def test_edge_cases_match_sql(spark, odd_corpus):
    assert_matches_sql(
        exact_copies(spark, odd_corpus), EXACT_DEDUP_SQL, odd_corpus, "documents"
    )


def test_distinguishes_texts_with_shared_blocks_when_all_hashes_collide(
    spark, large_corpus_plans, monkeypatch
):
    texts = [
        "".join(letters)
        for length in range(8)
        for letters in product("ab", repeat=length)
    ] * 2 + ["abababa"] * 250
    real_hash = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda *columns: (
            F.lit(0) if str(columns[0]) == "value" else real_hash(*columns)
        ),
    )
    actual = {
        row.doc_id: (row.keep_id, row.group_size)
        for row in find_exact_duplicates(
            create_text_dataframe(spark, texts), 2
        ).collect()
    }
    assert actual == {
        doc_id: (texts.index(text), texts.count(text))
        for doc_id, text in enumerate(texts)
    }


def test_frequent_block_gets_one_id_across_tasks_and_retries(spark, large_corpus_plans):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 0
        ):
            raise RuntimeError("task lost on purpose")

    docs_df = create_text_dataframe(spark, ["same"] * 900)
    blocks_df = exact_dedup._blocks(
        docs_df.mapInArrow(fail_first_attempt, docs_df.schema), 8
    )
    block_ids_df = exact_dedup._assign_value_ids(
        blocks_df, exact_dedup._find_frequent_values(blocks_df.sample(0.01, 0))
    )
    assert (
        max(Counter(block_ids_df.select("_metadata.file_name").collect()).values())
        < 450
    )
    assert list(Counter(row.name for row in block_ids_df.collect()).values()) == [900]


def test_splits_long_text_into_blocks_in_linear_time(spark):
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", "repeat('word', int(id) + 4096000) AS text"
    )
    start = time.monotonic()
    assert exact_dedup._blocks(docs_df, 1024).groupBy("value").count().first() == (
        b"word" * 256,
        16_000,
    )
    assert time.monotonic() - start < 30


def test_frequent_blocks_are_not_inlined_as_plan_literals(spark, monkeypatch, capsys):
    monkeypatch.setattr(exact_dedup, "stored", lambda df, label: df)
    exact_dedup._assign_value_ids(
        exact_dedup._blocks(create_text_dataframe(spark, ["a"]), 8), [b"frequent"]
    ).explain()
    assert b"frequent".hex() not in capsys.readouterr().out.lower()

"""Test the attention model against a reference implementation and finite differences, and check held-out scores."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paygauge.llm.attention import (
    AttentionModel,
    ForwardPass,
    ModelSettings,
    ContextWindows,
)
from paygauge.llm.batches import RaggedArray
from paygauge.llm.byte_bpe import ByteBpe
from paygauge.llm.frames import select_keyed_texts
from paygauge.llm.lm_scoring import score_documents
from paygauge.llm.queries import (
    BYTE_BPE_FILE,
    language_model_scores,
    get_tokenizer_path,
)
from paygauge.llm.queries_sql import WORD_BASELINE_SQL
from paygauge.llm.token_classes import BigramTableLayout
from paygauge.llm.word_baseline import score_by_word_counts
from tests.compare import to_sorted_tuples
from tests.llm.corpus import assert_matches_sql, create_text_dataframe

SETTINGS = ModelSettings(width=4, hidden=5, stride=3, classes=4, batch_windows=2)
EOS_TOKEN_ID = 7


@pytest.fixture
def model():
    untrained = AttentionModel.untrained(
        SETTINGS,
        np.arange(EOS_TOKEN_ID + 1.0),
        np.arange(EOS_TOKEN_ID + 1) % SETTINGS.classes,
    )
    return untrained.with_table(
        np.random.default_rng(0).normal(0, 0.7, untrained.table.shape)
    )


def to_ragged(documents):
    return RaggedArray.from_lengths(
        np.array(sum(documents, []), int), [len(ids) for ids in documents]
    )


def next_token_probabilities(model, prefix_ids):
    """Compute the reference next-token distribution from the preceding tokens in the context window."""
    weights, stride = model.weights(), SETTINGS.stride
    context = model.table[
        ([EOS_TOKEN_ID] * (stride + 1) + prefix_ids)[
            len(prefix_ids) // stride * stride :
        ]
    ]
    attention = np.exp(context @ (context[-1] @ weights["query"])) / np.arange(
        len(context), 0, -1
    )
    hidden = np.tanh(
        context[-1] @ weights["from_token"]
        + attention @ context / attention.sum() @ weights["from_context"]
    )
    exp_logits = np.exp(np.append(1, hidden[1:]) @ weights["output"])
    return (exp_logits / exp_logits.sum())[model.classes] * np.exp(model.log_shares)


@pytest.mark.parametrize("sharpness", [1, 40])
def test_overlapping_windows_score_each_token_once_from_preceding_context(
    model, sharpness
):
    model.weights()["query"] *= sharpness
    documents = [
        np.random.default_rng(size).integers(EOS_TOKEN_ID, size=size).tolist()
        for size in (20, 0, 1, 2, 3, 6)
    ]
    actual = model.token_log_probabilities(to_ragged(documents)).to_lists().to_pylist()
    for ids, log_probs in zip(documents, actual):
        distributions = [
            next_token_probabilities(model, ids[:position])
            for position in range(len(ids) + 1)
        ]
        assert np.sum(distributions, axis=1) == pytest.approx(1)
        assert log_probs == pytest.approx(
            [
                math.log(probs[token])
                for probs, token in zip(distributions, [*ids, EOS_TOKEN_ID])
            ],
            abs=1e-6,
        )


def test_gradients_match_finite_differences(model):
    batch = next(
        ContextWindows.batches(to_ragged([[1, 5, 5, 2]]), EOS_TOKEN_ID, SETTINGS)
    )
    input_grads, weight_grads = ForwardPass(model, model.weights(), batch).gradients()
    gradient = np.zeros_like(model.table)
    np.add.at(gradient, batch.inputs.ravel(), input_grads)
    gradient[EOS_TOKEN_ID + 1 :].flat[: len(weight_grads)] = weight_grads
    for index in np.ndindex(gradient.shape):
        losses = []
        for delta in (1e-6, -2e-6, 1e-6):
            model.table[index] += delta
            losses.append(
                -ForwardPass(model, model.weights(), batch).log_probabilities().sum()
            )
        assert gradient[index] == pytest.approx(
            (losses[0] - losses[1]) / 2e-6, abs=1e-6
        ), index


def test_attention_learns_dependencies_beyond_previous_token():
    documents = to_ragged(
        [
            [first, 4, first]
            for first in np.random.default_rng(0).integers(4, size=6000).tolist()
        ]
    )
    counts = np.append(np.bincount(documents.values), len(documents))
    model = AttentionModel.untrained(
        ModelSettings(stride=4, batch_windows=16), counts, np.arange(6)
    ).trained(documents)
    assert (
        np.exp(model.token_log_probabilities(documents).values[2::4]).mean() > 2 * 0.25
    )


def test_edge_case_rows_match_baseline_sql_and_have_finite_scores(spark, odd_corpus):
    scores_df = spark.createDataFrame(
        language_model_scores(spark, odd_corpus).toArrow()
    )
    assert_matches_sql(
        scores_df.drop("score", "n_subwords"),
        WORD_BASELINE_SQL,
        odd_corpus,
        "documents",
    )
    assert all(
        -math.inf < row.score < 0 and row.n_subwords >= row.n_tokens
        for row in scores_df.collect()
    )


def test_rare_word_join_matches_broadcast_scores(spark, odd_corpus, large_corpus_plans):
    texts_df = select_keyed_texts(spark.read.parquet(f"{odd_corpus}/documents.parquet"))
    texts_df = texts_df.withColumn("held_out", F.expr("doc_id % 3 <=> 1"))
    expected = [
        pytest.approx(row) for row in to_sorted_tuples(score_by_word_counts(texts_df))
    ]
    assert (
        to_sorted_tuples(score_by_word_counts(texts_df, frequent_bytes=1000))
        == expected
    )


def test_held_out_text_outscores_reversed_text_regardless_of_partitioning(spark):
    sentence = " one two three four five six seven"
    docs_df = create_text_dataframe(
        spark,
        [
            sentence * 5,
            " ".join(["", *sentence.split()[::-1]]) * 5,
            *[sentence * 40] * 60,
        ],
    )
    scoring_args = (
        get_tokenizer_path(BYTE_BPE_FILE),
        F.col("doc_id") < 2,
        ModelSettings(batch_windows=4),
        4000,
    )
    single_partition_scores, multi_partition_scores = (
        dict(
            score_documents(docs_df.repartition(n), *scoring_args)
            .select("doc_id", "score")
            .collect()
        )
        for n in (1, 3)
    )
    assert single_partition_scores[0] > -8 and single_partition_scores[1] < -35
    assert multi_partition_scores == pytest.approx(single_partition_scores, rel=1e-5)


def test_empty_training_set_gives_uniform_subword_distribution(spark):
    (row,) = score_documents(
        create_text_dataframe(spark, ["one two"]),
        get_tokenizer_path(BYTE_BPE_FILE),
        F.lit(True),
    ).collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
    assert row.score == pytest.approx(-3 * math.log10(50_258), rel=1e-5)


def test_tokens_with_same_predecessors_share_a_class():
    documents = to_ragged(
        [[first, 2 + first + 2 * choice] for first in (0, 1) for choice in (0, 1, 1)]
        * 50
        + [[]]
    )
    layout = BigramTableLayout.for_tokens(
        np.append(np.bincount(documents.values), len(documents)), np.zeros(7, int)
    )
    bigram_counts = layout.count(documents)
    assert bigram_counts.sum() == len(documents.values) + len(documents)
    classes = layout.classes(bigram_counts, 4)
    assert sorted(
        np.flatnonzero(classes == class_id).tolist() for class_id in range(4)
    ) == [[0, 1], [2, 4], [3, 5], [6]]


def test_model_outperforms_bigram_baseline_on_held_out_text(spark, large_sample_dir):
    scores_pdf = (
        language_model_scores(spark, large_sample_dir).where("held_out").toPandas()
    )
    docs = pq.read_table(f"{large_sample_dir}/documents.parquet")
    tokenizer = ByteBpe(Path(get_tokenizer_path(BYTE_BPE_FILE)).read_bytes())
    held_out = np.isin(docs["doc_id"], scores_pdf["doc_id"])
    eos_id = len(tokenizer.tokens)
    encoded = (
        tokenizer.encode(docs["text"].filter(mask).combine_chunks())
        for mask in (~held_out, held_out)
    )
    train, test = (
        np.insert(ids.values.astype(int), ids.offsets, eos_id) for ids in encoded
    )
    unigram_counts = np.bincount(train[1:])
    bigram_counts = pd.Series(train[:-1] << 16 | train[1:]).value_counts()
    matched_counts = bigram_counts.reindex(
        test[:-1] << 16 | test[1:], fill_value=0
    ).to_numpy()
    unigram_probs = (unigram_counts[test[1:]] + 0.1) / (unigram_counts + 0.1).sum()
    bigram_score = max(
        np.log10(
            (matched_counts + prior * unigram_probs)
            / (unigram_counts[test[:-1]] + prior)
        ).sum()
        for prior in (1, 10, 100)
    )
    assert (
        scores_pdf["n_subwords"].sum() == len(matched_counts)
        and scores_pdf["score"].sum() > bigram_score
    )

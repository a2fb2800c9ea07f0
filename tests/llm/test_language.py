"""Tests for language identification on held-out, mixed-language and edge-case documents."""

import math
import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from paygauge.llm import language
from paygauge.llm.language import LanguageProfiles, filter_by_language_share
from paygauge.llm.queries import language_mixtures
from tests.compare import create_dataframe
from tests.llm.corpus import (
    SYLLABLES,
    make_edge_case_documents,
    generate_text,
    create_text_dataframe,
)


@pytest.fixture(scope="module")
def profiles(spark):
    examples = [(generate_text(0, 2000, lang), lang) for lang in SYLLABLES]
    return LanguageProfiles.fit(
        create_dataframe(spark, examples, "text STRING, lang STRING")
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions = language_mixtures(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    )
    predictions = predictions.toPandas()
    assert predictions["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions["doc_id"]
    ]
    assert (predictions["lang_pred"] == predictions["lang"])[
        predictions["held_out"]
    ].mean() >= 0.98
    assert predictions["score"].between(0, 1).all()


def test_returns_prediction_for_every_edge_case_row(spark, odd_corpus):
    predictions = language_mixtures(spark, odd_corpus).collect()
    assert len(predictions) == len(make_edge_case_documents())
    undetermined = {
        row.doc_id: row.score for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == dict.fromkeys([108, 109, 110, 111, None], 0)
    assert {row.lang_pred for row in predictions if row.doc_id in (102, 105, 106)} == {
        "en"
    }
    null_id_held_out = {
        row.lang_pred: row.held_out for row in predictions if row.doc_id is None
    }
    assert null_id_held_out == dict.fromkeys(["en", "de", "und"], False)


def test_estimates_mixture_proportions_and_ignores_single_foreign_word(spark, profiles):
    mixtures = [
        {"en": 300},
        {"en": 300, "ru": 1},
        {"en": 70, "de": 230},
        {"en": 100, "de": 100, "ru": 200},
    ]
    segments = [
        {lang: generate_text(1, num_words, lang) for lang, num_words in mixture.items()}
        for mixture in mixtures
    ]
    docs_df = create_text_dataframe(
        spark, [" ".join(texts.values()) for texts in segments]
    )
    actual = dict(
        docs_df.select("doc_id", profiles.identify(spark)["proportions"]).collect()
    )
    assert dict(actual[0]) == dict(actual[1]) == {"en": 1}
    for doc_id in (2, 3):
        letter_counts = {
            lang: sum(map(str.isalpha, text)) for lang, text in segments[doc_id].items()
        }
        expected_shares = {
            lang: count / sum(letter_counts.values())
            for lang, count in letter_counts.items()
        }
        assert dict(actual[doc_id]) == pytest.approx(expected_shares, abs=0.02)


def test_keeps_only_documents_with_dominant_language(spark, profiles):
    docs_df = create_text_dataframe(
        spark,
        [
            generate_text(1, 50),
            " ".join(generate_text(1, 50, lang) for lang in SYLLABLES),
            "1 2 3",
            None,
        ],
    )
    assert [
        row.doc_id for row in filter_by_language_share(docs_df, profiles).collect()
    ] == [0]
    unlabelled_profiles = LanguageProfiles.fit(
        docs_df.selectExpr("text", "string(NULL) AS lang")
    )
    assert [
        row.doc_id
        for row in filter_by_language_share(docs_df, unlabelled_profiles).collect()
    ] == [0, 1]


def reference_language_shares(profiles, text, penalty=2.0):
    """Fit every language subset with 500 EM iterations and return the letter shares of the best-scoring one."""
    words = text.split()
    likelihoods = profiles._likelihoods(language._Ngrams(pa.array(words))).astype(float)

    def fit_subset(subset):
        subset_likelihoods = likelihoods[list(subset)]
        proportions = np.ones(len(subset))
        for _ in range(500):
            responsibilities = (
                proportions[:, None]
                * subset_likelihoods
                / (proportions @ subset_likelihoods)
            )
            proportions = responsibilities.mean(axis=1)
        letter_counts = responsibilities @ [len(word) for word in words]
        penalised_score = np.log(
            proportions @ subset_likelihoods
        ).sum() - penalty * math.log(1 + len(words)) * len(subset)
        return penalised_score, {
            profiles.languages[index]: share
            for index, share in zip(subset, letter_counts / letter_counts.sum())
        }

    subsets = (
        subset
        for size in range(len(likelihoods))
        for subset in combinations(range(len(likelihoods)), size + 1)
    )
    return max(map(fit_subset, subsets), key=lambda result: result[0])[1]


def test_mixtures_match_brute_force_em_reference(spark, profiles):
    rng = random.Random(3)
    word_counts = [0, 0, 1, 2, 5, 20, 150]
    texts = [
        " ".join(
            generate_text(n, rng.choice(word_counts) + (lang == "de"), lang)
            for lang in SYLLABLES
        )
        for n in range(60)
    ]
    actual = dict(
        create_text_dataframe(spark, texts)
        .select("doc_id", profiles.identify(spark)["proportions"])
        .collect()
    )
    for doc_id, text in enumerate(texts):
        assert dict(actual[doc_id]) == pytest.approx(
            reference_language_shares(profiles, text), abs=1e-3
        )


def test_em_converges_for_similar_languages():
    likelihoods = np.array([[1, 0.8], [0.8, 1]], np.float32)
    word_bags = language._WordBags(
        likelihoods, np.array([8, 7], np.float32), np.array([2])
    )
    assert word_bags._fit(np.ones((2, 1), bool)).ravel() == pytest.approx(
        [0.8, 0.2], abs=0.02
    )


def test_breaks_language_ties_alphabetically(spark):
    docs_df = create_dataframe(
        spark,
        [(generate_text(0, 50), lang) for lang in ("b", "a", "c")],
        "text STRING, lang STRING",
    )
    assert {
        row[0]
        for row in docs_df.select(
            LanguageProfiles.fit(docs_df).identify(spark)["lang"]
        ).collect()
    } == {"a"}

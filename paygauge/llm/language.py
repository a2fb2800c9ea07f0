"""Language identification for multilingual documents.

Each word in a document is modelled as drawn from one language, with a likelihood computed from its character
n-grams. Expectation-maximisation (EM) estimates the language proportions, and a language is added to the document's
set only if it improves the log likelihood by more than a penalty (Lui, Lau and Baldwin, TACL 2014).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paygauge.cluster import collect_bounded, configure_executors
from paygauge.llm.batches import (
    SLICE_BYTES,
    Batches,
    RaggedArray,
    ranges,
    slice_batches,
    stretches,
)
from paygauge.llm.frames import sanitize_text
from paygauge.llm.words import count_words, split_words
from paygauge.models.arrays import sum_over_partitions

UNDETERMINED = "und"
MAX_LANGUAGES = 200
MIN_SHARE = 0.5

_ORDERS = 4
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BACKGROUND_SHARE = 0.01
# Floor the likelihood so no single word rules out a language: names and loan words occur in all of them.
_MIN_LIKELIHOOD = 1e-4
# EM stops once the log likelihood per word is guaranteed to be within this tolerance of its maximum.
EM_TOLERANCE = 1e-4
_PREDICTION_SCHEMA = "lang STRING, share DOUBLE, letters BIGINT, proportions ARRAY<STRUCT<lang: STRING, share: DOUBLE>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log probabilities of hashed character n-grams."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageProfiles:
        """Fit profiles from the n-gram counts of every ``text`` with a non-null ``lang``.

        Raises if there are more than ``MAX_LANGUAGES`` languages. Duplicate rows are counted each time and other
        columns are ignored. Returns empty profiles if there are no labelled rows.
        """
        labelled = docs.select(
            F.col("lang").cast("string"), sanitize_text().alias("text")
        ).filter("lang IS NOT NULL")
        distinct_langs = collect_bounded(
            labelled.select("lang").distinct(), MAX_LANGUAGES, "languages"
        )
        languages = sorted(distinct_langs["lang"].to_pylist())
        if not languages:
            return cls([], np.zeros((0, _BUCKETS), np.float32))
        configure_executors(docs.sparkSession)
        counts = sum_over_partitions(
            labelled,
            lambda batches: _count_ngrams(batches, languages),
            len(languages) * _BUCKETS,
        )
        counts = counts.reshape(-1, _BUCKETS)
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        background = (frequencies.mean(axis=0) + 1 / _BUCKETS) / 2
        smoothed = (
            1 - _BACKGROUND_SHARE
        ) * frequencies + _BACKGROUND_SHARE * background
        return cls(languages, np.log(smoothed).astype(np.float32))

    def identify(
        self, spark: SparkSession, column: str = "text", penalty: float = 2.0
    ) -> Column:
        """Return a struct column with the dominant ``lang``, its ``share`` of the ``letters``, and all ``proportions``.

        Each additional language must improve the log likelihood by ``penalty * ln(1 + words)``. Texts are never
        truncated. A text that is null or has no letters is labelled ``und`` with share 0, as is every text if the
        profiles are empty. Ties in share or likelihood go to the language that sorts first. The prediction depends
        only on ``column``, so duplicate rows get the same result.
        """
        configure_executors(spark)
        profiles_bc = spark.sparkContext.broadcast(self)
        max_bytes = SLICE_BYTES * 4 // max(len(self.languages), 8)

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def identify_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    profiles_bc.value._verdicts(texts[chunk], penalty)
                    for chunk in stretches(texts, max_bytes)
                ]
            )

        return identify_language(sanitize_text(column))

    def _verdicts(self, texts: pa.Array, penalty: float) -> pa.StructArray:
        words, word_indices = split_words(texts)
        ngrams = _Ngrams(words)
        distinct, counts = count_words(word_indices)
        has_letters = ngrams.letters[distinct.values] > 0
        doc_indices = distinct.owners()[has_letters]
        word_ids = distinct.values[has_letters]
        counts = counts[has_letters]
        letter_counts = counts * ngrams.letters[word_ids]
        shares = np.zeros((len(texts), len(self.languages) + 1))
        if self.languages and len(word_ids):
            rows, lengths = np.unique(doc_indices, return_counts=True)
            bags = _WordBags(
                self._likelihoods(ngrams).take(word_ids, axis=1),
                counts.astype(np.float32),
                lengths,
            )
            shares[rows, 1:] = bags.shares(
                bags.select_languages(penalty), letter_counts
            ).T

        labels = pa.array([UNDETERMINED, *self.languages])
        rows, lang_ids = np.nonzero(shares)
        proportions = pa.StructArray.from_arrays(
            [labels.take(lang_ids), shares[rows, lang_ids]], ["lang", "share"]
        )
        offsets = pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32())
        fields = {
            "lang": labels.take(shares.argmax(axis=1)),
            "share": shares.max(axis=1),
            "letters": np.bincount(doc_indices, letter_counts, len(texts)).astype(
                np.int64
            ),
            "proportions": pa.ListArray.from_arrays(offsets, proportions),
        }
        return pa.record_batch(fields).to_struct_array()

    def _likelihoods(self, ngrams: _Ngrams) -> np.ndarray:
        """Return a (languages, words) matrix of likelihoods, relative to each word's most likely language.

        Log likelihoods are divided by ``_ORDERS`` because each letter is counted once per n-gram order.
        """
        log_probs = (
            np.stack(
                [ngrams.sum_by_word(profile) for profile in self.log_probabilities]
            )
            / _ORDERS
        )
        return np.maximum(
            np.exp(log_probs - log_probs.max(axis=0)), _MIN_LIKELIHOOD
        ).astype(np.float32)


def filter_by_language_share(
    docs: DataFrame, profiles: LanguageProfiles, min_share: float = MIN_SHARE
) -> DataFrame:
    """Keep rows whose dominant language has a share of at least ``min_share``, without a shuffle.

    Texts with no letters are always dropped; if the profiles are empty, all other rows are kept. Duplicate rows are
    kept or dropped together. All columns are preserved, whatever their names. Empty input returns no rows.
    """
    prediction = profiles.identify(docs.sparkSession)
    return docs.filter(
        (prediction["letters"] > 0)
        & (prediction["share"] >= (min_share if profiles.languages else 0))
    )


class _Ngrams:
    """Hashed character n-grams of lowercased words. Any non-letter character acts as an n-gram boundary."""

    def __init__(self, words: pa.Array) -> None:
        empty = pa.scalar("", words.type)
        space = pa.scalar(" ", words.type)
        code_points = RaggedArray.code_points(
            pc.binary_join_element_wise(pc.utf8_lower(words), empty, space)
        )
        is_letter = np.strings.isalpha(code_points.values.view("<U1"))
        symbols = code_points.values * is_letter
        follows_letter = np.roll(is_letter, 1)
        ends = np.flatnonzero(is_letter | follows_letter)
        hashes = np.zeros_like(symbols)
        self.buckets = []
        for order in range(1, _ORDERS + 1):
            hashes = (
                (np.roll(hashes, 1) * follows_letter + order) * _HASH_MULTIPLIER
                + symbols
            ) * _HASH_MULTIPLIER
            self.buckets.append((hashes[ends] >> (32 - _BUCKET_BITS)).astype(np.intp))
        self.word = code_points.owners()[ends]
        self.letters = np.bincount(self.word, is_letter[ends], len(words))

    def sum_by_word(self, per_bucket: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.word,
            sum(per_bucket[buckets] for buckets in self.buckets),
            len(self.letters),
        )

    def sum_by_bucket(self, per_word: np.ndarray) -> np.ndarray:
        weights = per_word.astype(np.float64)[self.word]
        return sum(np.bincount(buckets, weights, _BUCKETS) for buckets in self.buckets)


def _count_ngrams(batches: Batches, languages: list[str]) -> np.ndarray:
    counts = np.zeros((len(languages), _BUCKETS))
    for batch in batches:
        for language in batch["lang"].unique():
            for chunk in slice_batches(
                [batch.filter(pc.equal(batch["lang"], language))],
                "text",
                SLICE_BYTES // 2,
            ):
                words, word_indices = split_words(chunk["text"])
                word_counts = np.bincount(word_indices.values, minlength=len(words))
                counts[languages.index(language.as_py())] += _Ngrams(
                    words
                ).sum_by_bucket(word_counts)
    return counts


@dataclass(frozen=True)
class _WordBags:
    """Documents stored as contiguous, non-empty bags of words. Proportions have shape (languages, documents)."""

    likelihoods: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    def select_languages(self, penalty: float) -> np.ndarray:
        """Greedily select each document's languages and return their proportions.

        Starts with the most likely single language, then tries the rest in order of their unrestricted share.
        """
        n_languages = len(self.likelihoods)
        n_docs = len(self.lengths)
        unrestricted = self._fit(np.ones((n_languages, n_docs), bool))
        upper_bound = self._log_likelihood(unrestricted) + EM_TOLERANCE * self._sum(
            self.counts
        )
        monolingual_loglik = self._sum(self.counts * np.log(self.likelihoods))
        proportions = (
            np.arange(n_languages)[:, None] == monolingual_loglik.argmax(axis=0)
        ).astype(np.float32)
        best_loglik = monolingual_loglik.max(axis=0)
        ranked_langs = np.argsort(-unrestricted - proportions, axis=0, kind="stable")[
            1:
        ]
        min_gain = penalty * np.log1p(self._sum(self.counts))
        for candidates in ranked_langs:
            active = np.flatnonzero(upper_bound - best_loglik > min_gain)
            if not len(active):
                break
            allowed = proportions[:, active] > 0
            allowed[candidates[active], np.arange(len(active))] = True
            bags = self._take(active)
            refitted = bags._fit(allowed)
            loglik = bags._log_likelihood(refitted)
            improved = loglik - best_loglik[active] > min_gain[active]
            proportions[:, active[improved]], best_loglik[active[improved]] = (
                refitted[:, improved],
                loglik[improved],
            )
        return proportions

    def shares(self, proportions: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return each language's expected share of the word ``weights`` in each document."""
        expected = proportions * self._sum(
            self.likelihoods * (weights / self._mixture(proportions))
        )
        return expected / expected.sum(axis=0)

    def _fit(self, allowed: np.ndarray) -> np.ndarray:
        """Run EM on each document until it converges.

        Each step multiplies every proportion by a gain. The log likelihood is concave, so its per-word gap to the
        maximum is at most the largest gain minus one.
        """
        proportions = (allowed / allowed.sum(axis=0)).astype(np.float32)
        active, bags = np.arange(len(self.lengths)), self
        while len(active):
            current = proportions[:, active]
            gradients = (
                bags._sum(bags.likelihoods * (bags.counts / bags._mixture(current)))
                * allowed[:, active]
            )
            gains = gradients / (current * gradients).sum(axis=0)
            # Floor tiny proportions to avoid subnormal floats, which are slow to multiply.
            proportions[:, active] = (
                np.maximum(current * gains, 1e-12) * allowed[:, active]
            )
            unconverged = np.flatnonzero(gains.max(axis=0) > 1 + EM_TOLERANCE)
            if len(unconverged) < len(active):
                active = active[unconverged]
                bags = bags._take(unconverged)
        return proportions

    def _log_likelihood(self, proportions: np.ndarray) -> np.ndarray:
        return self._sum(self.counts * np.log(self._mixture(proportions)))

    def _mixture(self, proportions: np.ndarray) -> np.ndarray:
        return np.einsum(
            "lw,lw->w", np.repeat(proportions, self.lengths, axis=1), self.likelihoods
        )

    def _sum(self, per_word: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            per_word, np.cumsum(self.lengths) - self.lengths, axis=-1
        )

    def _take(self, doc_indices: np.ndarray) -> _WordBags:
        word_indices = ranges(
            (np.cumsum(self.lengths) - self.lengths)[doc_indices],
            self.lengths[doc_indices],
        )
        return _WordBags(
            self.likelihoods.take(word_indices, axis=1),
            self.counts[word_indices],
            self.lengths[doc_indices],
        )

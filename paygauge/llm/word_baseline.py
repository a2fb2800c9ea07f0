"""A word-level unigram model with add-one smoothing, used as a baseline for language model scores.

Every word in the corpus is counted. A size-limited table of the most frequent words is broadcast and scored map-side.
The remaining words, none of which can be a hot key, get their counts through a join.
"""

from __future__ import annotations

import math
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from paygauge.llm.batches import Batches, RaggedArray, map_batches, slice_batches
from paygauge.llm.frames import DOCUMENT_KEY, stored
from paygauge.llm.words import split_words

FREQUENT_WORDS_BYTES = 16 << 20

_BYTES_PER_WORD = 12
_SLICES_PER_CHUNK = 10
_PARTIAL_SCORES_SCHEMA = (
    "doc_id BIGINT, text_hash BIGINT, word STRING, "
    "repeats BIGINT, n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE"
)


def score_by_word_counts(
    texts_df: DataFrame, frequent_bytes: int = FREQUENT_WORDS_BYTES
) -> DataFrame:
    """Compute ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` for each document key in ``texts_df``.

    Text is ASCII-lowercased, split on ASCII whitespace and followed by one end token. The training rows (those not
    ``held_out``) contain ``N`` tokens, ``V`` of them distinct. A token with training count ``c`` adds
    ``log10((c + 1) / (N + V + 1))`` to the score.
    """
    partial_counts_df = map_batches(
        texts_df.select("text", "held_out"),
        _count,
        "word STRING, trained BIGINT, seen BIGINT",
    )
    # Counts are already pre-aggregated in each task, so repartition first to skip Spark's map-side aggregation.
    totals_df = (
        partial_counts_df.repartition("word").groupBy("word").sum("trained", "seen")
    )
    counts_df = stored(totals_df.toDF(*partial_counts_df.columns), "word-counts")
    bands = counts_df.groupBy(F.floor(F.log2("seen")).alias("power")).agg(
        F.sum("trained").alias("tokens"),
        F.count_if(F.col("trained") > 0).alias("types"),
        F.sum(F.octet_length("word") + _BYTES_PER_WORD).alias("bytes"),
        F.sum(F.when(F.col("word") == "", F.col("trained")).otherwise(0)).alias("ends"),
    )
    bands = bands.collect()
    train_tokens, vocab_size, end_token_count = (
        sum(band[name] for band in bands) for name in ("tokens", "types", "ends")
    )
    is_frequent = F.floor(F.log2("seen")) > _find_rare_band_cutoff(
        bands, frequent_bytes
    )
    frequent_words = (
        counts_df.filter(is_frequent)
        .select("word", "trained")
        .toArrow()
        .combine_chunks()
    )
    frequent_broadcast = texts_df.sparkSession.sparkContext.broadcast(frequent_words)

    partial_scores_df = map_batches(
        texts_df.drop("held_out"),
        lambda batches: _score_frequent_words(
            batches, frequent_broadcast.value, end_token_count
        ),
        _PARTIAL_SCORES_SCHEMA,
    )
    # Document-level rows have a null word, so salt their join key to avoid skew.
    salt = F.when(F.isnull("word"), F.xxhash64(*DOCUMENT_KEY)).otherwise(0)
    rare_df = counts_df.filter(~is_frequent & (F.col("trained") > 0)).select(
        F.col("word").alias("rare_word"), "trained"
    )
    joined_df = partial_scores_df.join(
        rare_df,
        F.coalesce("word", F.concat(F.lit(" "), salt)) == F.col("rare_word"),
        "left",
    )
    row_count_sql = "sum(repeats)"
    doc_totals_df = joined_df.groupBy(*DOCUMENT_KEY).agg(
        F.expr(f"sum(n_tokens) DIV {row_count_sql} AS n_tokens"),
        F.expr(f"(sum(n_known) + count(trained)) DIV {row_count_sql} AS n_known"),
        F.expr(
            f"sum(coalesce(log_counts, log10(trained + 1))) / {row_count_sql} AS log_counts"
        ),
    )
    return doc_totals_df.select(
        *DOCUMENT_KEY,
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("log_counts")
            - F.col("n_tokens") * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
    )


def _find_rare_band_cutoff(bands: list[Row], frequent_bytes: int) -> int:
    for band in sorted(bands, reverse=True):
        frequent_bytes -= band.bytes
        if frequent_bytes < 0:
            return band.power
    return -1


def _count(batches: Batches) -> Batches:
    """Yield training and overall word counts, summed per chunk of slices. The empty string is the end token."""
    for count_tables in batched(
        map(_count_batch_words, slice_batches(batches, "text")), _SLICES_PER_CHUNK
    ):
        grouped = pa.concat_tables(count_tables).group_by("word", use_threads=False)
        totals = grouped.aggregate([("trained", "sum"), ("seen", "sum")])
        yield from totals.rename_columns(["word", "trained", "seen"]).to_batches()


def _count_batch_words(batch: pa.RecordBatch) -> pa.Table:
    vocab, docs = split_words(pc.ascii_lower(batch["text"]))
    train_mask = ~batch["held_out"].to_numpy(zero_copy_only=False)
    train_counts = np.bincount(
        docs.values[np.repeat(train_mask, docs.lengths)], minlength=len(vocab)
    )
    return pa.table(
        {
            "word": pa.concat_arrays([vocab, pa.array([""], vocab.type)]),
            "trained": np.append(train_counts, train_mask.sum()),
            "seen": np.append(
                np.bincount(docs.values, minlength=len(vocab)), len(docs)
            ),
        }
    ).filter(pc.field("seen") > 0)


def _score_frequent_words(
    batches: Batches, frequent_words: pa.Table, end_token_count: int
) -> Batches:
    """Yield partial scores, batching lookups across slices because Arrow rebuilds its hash table for each lookup."""
    tokenized_slices = (
        (batch.drop_columns("text"), *split_words(pc.ascii_lower(batch["text"])))
        for batch in slice_batches(batches, "text")
    )
    for chunk in batched(tokenized_slices, _SLICES_PER_CHUNK):
        keys, vocabs, docs = zip(*chunk)
        counts = (
            frequent_words["trained"]
            .take(pc.index_in(pa.chunked_array(vocabs), frequent_words["word"]))
            .fill_null(-1)
        )
        counts_by_slice = np.split(
            counts.to_numpy(), np.cumsum([len(vocab) for vocab in vocabs])
        )
        for slice_args in zip(keys, vocabs, docs, counts_by_slice):
            yield from _score_slice(*slice_args, end_token_count)


def _score_slice(
    keys: pa.RecordBatch,
    vocab: pa.Array,
    docs: RaggedArray,
    counts: np.ndarray,
    end_token_count: int,
) -> Batches:
    """Yield one row per document summing its frequent words and end token, plus one row per rare word occurrence."""
    rare_positions = np.flatnonzero((counts < 0).take(docs.values))
    unknown_counts = np.diff(
        np.searchsorted(np.flatnonzero((counts <= 0).take(docs.values)), docs.offsets)
    )
    doc_indices = docs.owners()
    log_counts = np.log10(np.maximum(counts, 0) + 1).take(docs.values)
    doc_totals = {
        "repeats": pa.array(np.ones(len(docs), np.int64)),
        "n_tokens": pa.array(docs.lengths + 1),
        "n_known": pa.array(docs.lengths - unknown_counts + (end_token_count > 0)),
        "log_counts": pa.array(
            np.bincount(doc_indices, log_counts, len(docs))
            + math.log10(end_token_count + 1)
        ),
    }
    column_names = [*DOCUMENT_KEY, "word", *doc_totals]
    null_columns = (
        pa.nulls(len(rare_positions), column.type) for column in doc_totals.values()
    )
    yield pa.record_batch(
        [*keys.columns, pa.nulls(len(docs), vocab.type), *doc_totals.values()],
        column_names,
    )
    yield pa.record_batch(
        [
            *keys.take(doc_indices[rare_positions]).columns,
            vocab.take(docs.values[rare_positions]),
            *null_columns,
        ],
        column_names,
    )

"""Document scoring with a causal self-attention model trained on the corpus itself.

Texts are tokenized once, and training runs for exactly one epoch. Documents are hash-partitioned into shards of
bounded size. In each round, shards train in parallel from the same weights and their updates are averaged.
Each round has several times as many shards as the previous one, so the number of rounds is logarithmic in corpus size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygauge.llm.attention import AttentionModel, ModelSettings
from paygauge.llm.batches import (
    SLICE_BYTES,
    Batches,
    RaggedArray,
    map_batches,
    slice_batches,
)
from paygauge.llm.byte_bpe import load_byte_bpe, broadcast_tokenizer_file
from paygauge.llm.frames import DOCUMENT_KEY, document_key, stored, sanitize_text
from paygauge.llm.token_classes import BigramTableLayout
from paygauge.llm.word_baseline import score_by_word_counts
from paygauge.models.arrays import sum_over_partitions, to_lists, to_matrix

SHARD_TOKENS = 2_000_000

_ROUND_GROWTH_FACTOR = 8
# The character that represents a space in byte-level BPE.
_SPACE_MARKER = "Ġ"


def score_documents(
    docs: DataFrame,
    tokenizer_path: str,
    held_out: Column,
    settings: ModelSettings = ModelSettings(),
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score every row by the log10 probability of its full text.

    Returns ``doc_id``, ``held_out``, the columns of ``score_by_word_counts``, the model's ``score`` and
    ``n_subwords``, the number of tokens scored including the end token. A null or empty text is just the end token.
    Rows where ``held_out`` is null are used for training, and duplicate rows are trained on and returned each time.
    With no training data, all subwords are equally likely. Other columns are ignored. Empty input returns no rows.
    """
    texts = docs.select(
        *document_key(),
        sanitize_text().alias("text"),
        held_out.eqNullSafe(True).alias("held_out"),
    )
    corpus = SubwordCorpus(texts, tokenizer_path)
    scored = corpus.score(corpus.train(settings, shard_tokens))
    join_key = F.struct(*DOCUMENT_KEY)
    baseline = (
        score_by_word_counts(texts).withColumn("key", join_key).drop(*DOCUMENT_KEY)
    )
    joined = scored.withColumn("key", join_key).join(baseline, "key")
    return joined.select(
        "doc_id", "held_out", *baseline.drop("key").columns, "score", "n_subwords"
    )


class SubwordCorpus:
    """A tokenized corpus, materialized in shared storage as packed subword ids."""

    def __init__(self, texts: DataFrame, tokenizer_path: str) -> None:
        tokenizer_bc = broadcast_tokenizer_file(texts.sparkSession, tokenizer_path)
        self._tokens = load_byte_bpe(tokenizer_bc.value).tokens
        self._id_type = id_type = np.min_scalar_type(len(self._tokens))

        def encode(batches: Batches) -> Batches:
            tokenizer = load_byte_bpe(tokenizer_bc.value)
            for batch in slice_batches(batches, "text"):
                ids = tokenizer.encode(batch["text"])
                packed = RaggedArray(
                    ids.values.astype(id_type), ids.offsets
                ).to_binary()
                yield batch.drop_columns("text").append_column("ids", packed)

        encoded = map_batches(
            texts,
            encode,
            "doc_id BIGINT, text_hash BIGINT, held_out BOOLEAN, ids BINARY",
        )
        # Skip compression: token ids compress poorly and are read in every training round.
        self._rows = stored(encoded, "subwords", compression="none")

    def train(self, settings: ModelSettings, shard_tokens: int) -> AttentionModel:
        """Train a model for one epoch. The result does not depend on how the rows are partitioned."""
        train_df = self._rows.filter("NOT held_out")
        counts = self._count(train_df)
        model = AttentionModel.untrained(
            settings, counts, self._learn_classes(train_df, counts, settings.classes)
        )
        n_shards = math.ceil(counts.sum() / shard_tokens)
        sharded = train_df.select(F.xxhash64(*DOCUMENT_KEY).alias("draw"), "ids")
        sharded = sharded.withColumn("shard", F.pmod("draw", F.lit(n_shards)))
        start = 0
        while start < n_shards:
            stop = start * _ROUND_GROWTH_FACTOR + 1
            model = self._train_wave(
                model, sharded.filter(F.col("shard").between(start, stop - 1))
            )
            start = stop
        return model

    def score(self, model: AttentionModel) -> DataFrame:
        model_bc = self._rows.sparkSession.sparkContext.broadcast(model)
        id_type = self._id_type

        def score_batches(batches: Batches) -> Batches:
            for batch in slice_batches(batches, "ids"):
                log_probs = model_bc.value.token_log_probabilities(
                    RaggedArray.from_binary(batch["ids"], id_type)
                )
                scores = np.add.reduceat(
                    log_probs.values, log_probs.offsets[:-1], dtype=np.float64
                ) / math.log(10)
                scored = batch.drop_columns("ids").append_column(
                    "score", pa.array(scores)
                )
                yield scored.append_column("n_subwords", pa.array(log_probs.lengths))

        schema = "doc_id BIGINT, text_hash BIGINT, held_out BOOLEAN, score DOUBLE, n_subwords BIGINT"
        return map_batches(self._rows, score_batches, schema)

    def _count(self, df: DataFrame) -> np.ndarray:
        """Count the occurrences of each token. The last entry counts end tokens, one per document."""
        vocab_size = len(self._tokens) + 1
        id_type = self._id_type

        def count_tokens(batches: Batches) -> np.ndarray:
            # Tokenization is finished, so free the cached tokenizer on reused workers.
            load_byte_bpe.cache_clear()
            counts = np.zeros(vocab_size)
            for batch in slice_batches(batches, "ids"):
                counts += np.bincount(
                    RaggedArray.from_binary(batch["ids"], id_type).values,
                    minlength=vocab_size,
                )
                counts[-1] += batch.num_rows
            return counts

        return sum_over_partitions(df.select("ids"), count_tokens, vocab_size)

    def _learn_classes(
        self, df: DataFrame, counts: np.ndarray, n_classes: int
    ) -> np.ndarray:
        layout = BigramTableLayout.for_tokens(
            counts, np.array([_classify_token(token) for token in [*self._tokens, ""]])
        )
        size = math.prod(layout.shape)
        id_type = self._id_type

        def count_bigrams(batches: Batches) -> np.ndarray:
            chunks = (
                RaggedArray.from_binary(batch["ids"], id_type)
                for batch in slice_batches(batches, "ids", SLICE_BYTES // 4)
            )
            return sum(map(layout.count, chunks), np.zeros(size))

        return layout.classes(
            sum_over_partitions(df.select("ids"), count_bigrams, size), n_classes
        )

    def _train_wave(self, model: AttentionModel, shards: DataFrame) -> AttentionModel:
        """Run one training round. Shards emit deltas only for the weight rows they changed, averaged per row."""
        model_bc = shards.sparkSession.sparkContext.broadcast(model)
        id_type = self._id_type

        def train_shard(shard: pa.Table) -> pa.Table:
            documents = RaggedArray.from_binary(
                shard.sort_by("draw")["ids"].combine_chunks(), id_type
            )
            delta = model_bc.value.trained(documents).table - model_bc.value.table
            changed_rows = np.flatnonzero(delta.any(axis=1))
            return pa.table(
                {"row": changed_rows, "change": to_lists(delta[changed_rows])}
            )

        deltas = shards.groupBy("shard").applyInArrow(
            train_shard, "row BIGINT, change ARRAY<FLOAT>"
        )
        mean_expr = F.array(
            *(F.avg(F.col("change")[i]) for i in range(model.settings.width))
        )
        mean_deltas = deltas.groupBy("row").agg(mean_expr.alias("change")).toArrow()
        model_bc.destroy()
        weights = model.table.copy()
        if mean_deltas.num_rows:
            weights[mean_deltas["row"].to_numpy()] += to_matrix(
                mean_deltas["change"]
            ).astype(weights.dtype)
        return model.with_table(weights)


def _classify_token(token: str) -> int:
    """Classify a token as a word start (0), word continuation (1) or other (2), the easiest property to predict."""
    return (
        0
        if token.startswith(_SPACE_MARKER)
        else 1 if token[:1].isalpha() and ord(token[0]) < 0x100 else 2
    )

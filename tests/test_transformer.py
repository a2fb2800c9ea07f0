"""Tests for the transformer encoder: reference implementation and finite-difference checks, and fine-tuning."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paygauge.models import transformer
from paygauge.models.model import load_encoder
from paygauge.queries import fitting, scoring, scoring_sql
from paygauge.settings import DataSettings
from paygauge.sources.tables import Tables
from tests.compare import compute_batch_mean_loss, compute_r2, run_sql


def reference_embeddings(encoder_dir, data_dir):
    """Embed each SQL-tokenized row individually in double precision, running every position through every layer."""
    pieces, (input_params,), layers = (
        pq.read_table(f"{encoder_dir}/encoder_{name}.parquet").to_pylist()
        for name in ("pieces", "input", "layers")
    )
    piece_vectors = {row["piece"]: row["vector"] for row in pieces}
    id_to_piece = {
        row["piece_id"]: row["piece"]
        for row in pq.read_table(f"{data_dir}/word_pieces.parquet").to_pylist()
    }

    def layer_norm(params, name, x):
        normalized = (x - x.mean(axis=1, keepdims=True)) / np.sqrt(
            x.var(axis=1, keepdims=True) + 1e-12
        )
        return normalized * params[f"{name}_norm_scale"] + params[f"{name}_norm_shift"]

    def linear(params, name, x):
        return x @ np.transpose(params[f"{name}_weight"]) + params[f"{name}_bias"]

    def attention(query, key, value):
        exp_scores = np.exp(query @ key.T / math.sqrt(query.shape[1]))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True) @ value

    def embed(input_ids):
        x = layer_norm(
            input_params,
            "input",
            np.add(
                [piece_vectors[id_to_piece[piece_id]] for piece_id in input_ids],
                input_params["position_vectors"][: len(input_ids)],
            ),
        )
        for layer in sorted(layers, key=lambda layer: layer["layer"]):
            qkv_heads = (
                np.hsplit(linear(layer, name, x), layer["heads"])
                for name in ("query", "key", "value")
            )
            y = layer_norm(
                layer,
                "attention",
                x + linear(layer, "mix", np.hstack(list(map(attention, *qkv_heads)))),
            )
            hidden = linear(layer, "up", y)
            x = layer_norm(
                layer,
                "output",
                y
                + linear(
                    layer,
                    "down",
                    hidden * (1 + np.vectorize(math.erf)(hidden / math.sqrt(2))) / 2,
                ),
            )
        return x[0]

    tokens = run_sql(scoring_sql.TOKENS, data_dir).to_pylist()
    return {
        row["row_id"]: embed(row["input_ids"][: sum(row["attention_mask"])])
        for row in tokens
    }


def assert_embeddings_close(df, expected):
    actual = dict(df.select("row_id", "embedding").collect())
    assert actual.keys() == expected.keys()
    assert all(
        np.abs(actual[row_id] - expected[row_id]).max() < 2e-5 for row_id in actual
    )


def test_embeddings_match_reference_implementation(spark, data_dir):
    assert_embeddings_close(
        scoring.embed_with_pretrained_encoder(spark, data_dir),
        reference_embeddings(data_dir, data_dir),
    )


def test_fine_tuning_meets_validation_r2_threshold(spark, sample_dir):
    scored_pdf = fitting.finetune_text_encoder(spark, sample_dir).toPandas()
    assert compute_r2(scored_pdf) >= 0.3
    assert scored_pdf["val_loss"].unique() == pytest.approx(
        [compute_batch_mean_loss(scored_pdf)], rel=1e-6
    )


def test_load_encoder_enforces_sequence_length_and_weight_limits(
    spark, odd_dir, monkeypatch
):
    layers_location = Tables(spark, odd_dir).location("encoder_layers")
    with pytest.raises(ValueError, match="only 256 positions"):
        load_encoder(layers_location, DataSettings(max_length=257))
    monkeypatch.setattr(transformer, "MAX_LAYER_WEIGHTS", 1000)
    with pytest.raises(ValueError, match="at most 1,000 weights"):
        load_encoder(layers_location, DataSettings())

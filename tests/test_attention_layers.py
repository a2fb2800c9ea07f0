"""Test that embeddings and gradients do not depend on how a batch is chunked."""

import numpy as np
import pytest

from paygauge.models import attention_layers
from paygauge.queries import defaults
from paygauge.sources.tables import Tables


@pytest.mark.parametrize("sharpness", [1, 1000])
def test_chunked_pass_matches_single_chunk_with_stable_softmax(
    spark, odd_dir, monkeypatch, sharpness
):
    encoder = defaults.load_transformer(Tables(spark, odd_dir))
    rng = np.random.default_rng(0)
    weights = {
        name: np.float64(sharpness if "query" in name else 1) * weight
        for name, weight in encoder.weights.items()
    }
    offsets = np.cumsum([0, 2, 40, 1, 3, 9, 17, 2])
    vectors, grad_output = (
        rng.normal(size=(num_rows, encoder.width))
        for num_rows in (offsets[-1], len(offsets) - 1)
    )

    def run_forward_backward():
        forward = attention_layers.TransformerPass(
            weights, encoder.heads, vectors, offsets
        )
        grad_vectors, gradients = forward.backward(grad_output)
        return len(forward._runs), gradients | {
            "embeddings": forward.embeddings,
            "vectors": grad_vectors,
        }

    with monkeypatch.context() as patch:
        patch.setattr(attention_layers, "_SAFE_SCORE", 0)
        baseline_num_chunks, expected = run_forward_backward()
    monkeypatch.setattr(attention_layers, "TOKENS_PER_RUN", 8)
    num_chunks, actual = run_forward_backward()
    assert (baseline_num_chunks, num_chunks) == (1, 4)
    for name, values in expected.items():
        assert actual[name] == pytest.approx(values, rel=1e-6, abs=1e-6), name

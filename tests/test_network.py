"""Test executor-side code against brute-force implementations and finite differences."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from paygauge.models.arrays import pack, sum_over_partitions, unpack
from paygauge.models.encoder import MeanPoolingEncoder
from paygauge.models.tokenizer import Tokenizer

WORD_PIECES = [
    "[PAD]",
    "[UNK]",
    "[CLS]",
    "[SEP]",
    "a",
    "ab",
    "я",
    "#",
    "##a",
    "##bя",
    "##🚀",
    "###",
]
TOKENIZER = Tokenizer(WORD_PIECES, np.arange(len(WORD_PIECES)))
ENCODER = MeanPoolingEncoder(
    TOKENIZER,
    np.random.default_rng(0).normal(size=(len(WORD_PIECES), 5)).astype(np.float32),
    6,
)


def reference_wordpiece_tokens(word):
    tokens, remaining = [], word
    while remaining and len(word) <= 100:
        prefix = "##" if tokens else ""
        match_length = max(
            (
                size
                for size in range(1, len(remaining) + 1)
                if prefix + remaining[:size] in WORD_PIECES
            ),
            default=0,
        )
        if not match_length:
            break
        tokens.append(prefix + remaining[:match_length])
        remaining = remaining[match_length:]
    return ["[UNK]"] if remaining else tokens


@given(
    st.lists(
        st.text("aaabя🚀#\t  ", max_size=20) | st.sampled_from(["a" * 100, "a" * 101])
    ),
    st.integers(2, 9),
)
def test_tokenizer_uses_greedy_longest_match(texts, max_length):
    expected = [
        [
            WORD_PIECES.index(piece)
            for word in text.split(" ")
            for piece in reference_wordpiece_tokens(word)
        ]
        for text in texts
    ]
    sliced = pa.array(["ab ab", *texts])[1:]
    assert TOKENIZER.cutter(None)(sliced).to_pylist() == expected
    assert TOKENIZER.cutter(max_length)(sliced).to_pylist() == [
        [2, *ids[: max_length - 2], 3] for ids in expected
    ]


def test_vocabulary_projection_matches_embedding_projection():
    texts = pa.array(["", "ab aa zz", "a " * 50])
    projection_matrix = np.arange(10.0).reshape(2, 5)
    embeddings = ENCODER.embedder()(texts)
    assert embeddings[0] == pytest.approx(ENCODER.vectors[2:4].mean(axis=0))
    assert ENCODER.projector(projection_matrix)(texts) == pytest.approx(
        embeddings @ projection_matrix.T, abs=1e-5
    )


def test_packed_rows_round_trip_after_slice_and_take():
    matrix = np.arange(12, dtype=np.float32).reshape(4, 3)
    assert (unpack(pack(matrix)[1:3]) == matrix[1:3]).all()
    assert (unpack(pack(matrix)[1:].take([2, 0])) == matrix[[3, 1]]).all()


@pytest.mark.parametrize(("partitions", "known"), [(7, True), (70, False)])
def test_sums_vectors_across_partitions(spark, partitions, known):
    def summarize_partition(batches):
        return np.arange(20_001) * sum(len(batch) for batch in batches)

    df = spark.range(5, numPartitions=partitions)
    total = sum_over_partitions(
        df, summarize_partition, 20_001, partitions if known else None
    )
    assert (total == np.arange(20_001) * 5).all()

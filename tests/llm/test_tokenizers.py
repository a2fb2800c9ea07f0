"""Test that both tokenizers match their reference libraries exactly. Edge-case texts are synthetic."""

import hashlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paygauge.llm import words
from paygauge.llm.batches import RaggedArray
from paygauge.llm.byte_bpe import ByteBpe
from paygauge.llm.queries import (
    BYTE_BPE_FILE,
    PIECE_MODEL_FILE,
    sentence_piece_round_trips,
    get_tokenizer_path,
)
from paygauge.llm.sentence_pieces import SentencePieceBpe, decode_ids, encode_documents
from tests.compare import create_dataframe, to_sorted_tuples
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    create_text_dataframe,
)

FRAGMENTS = st.sampled_from(
    [
        " ",
        " ",
        "   ",
        " " * 17,
        "\n",
        "\t",
        "\r",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        " ",
        "　",
        "▁",
        "�",
    ]
    + [
        "the",
        "ing",
        "aaa",
        "==",
        "'s",
        "'",
        "12",
        ".",
        "!?",
        "é",
        "×",
        "ſя",
        "—",
        "漢",
        "🚀",
    ]
    + ["<s>", "</s>", "<0x41>", "<|endoftext|>"]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=3), max_size=12).map("".join),
    min_size=1,
    max_size=6,
)
OVERLONG = [
    " " * 3000 + "x",
    "a" * 3001,
    generate_text(0, 900).replace(" ", ""),
    "=" * 511,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceBpe(Path(get_tokenizer_path(PIECE_MODEL_FILE)).read_bytes())


@pytest.fixture(scope="module")
def byte_level():
    return ByteBpe(
        Path(get_tokenizer_path(BYTE_BPE_FILE)).read_bytes()
    ), Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))


@settings(max_examples=300)
@given(TEXTS)
@example(OVERLONG)
def test_ids_and_decoded_text_match_sentencepiece(pieces, library, texts):
    ids = pieces.encode(pa.array(["skipped", *texts])[1:], add_start=True, add_end=True)
    expected = [library.encode(text, add_bos=True, add_eos=True) for text in texts]
    assert ids.to_lists().to_pylist() == expected
    assert pieces.decode(ids).to_pylist() == [
        library.decode(token_ids) for token_ids in expected
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(
            st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705), max_size=8
        ),
        min_size=1,
    )
)
@example(
    [[3 + 0xE2, 2, 3 + 0x96, 3 + 0x81], [3 + 0x20, 272], [1, 28_705, 272], [0, 272]]
)
def test_decoding_arbitrary_ids_matches_sentencepiece(pieces, library, ids):
    decoded = pieces.decode(RaggedArray.from_lists(pa.array(ids, pa.list_(pa.int32()))))
    assert decoded.to_pylist() == [
        library.decode(token_ids) if token_ids else "" for token_ids in ids
    ]


@settings(max_examples=300)
@given(TEXTS)
@example(OVERLONG)
def test_cached_byte_bpe_matches_tokenizers_library(byte_level, texts):
    byte_bpe, reference_tokenizer = byte_level
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        byte_bpe.encode(pa.array(["skipped", *texts])[1:]).to_lists().to_pylist()
        == expected
    )


def test_full_cache_does_not_change_token_ids(pieces, library, monkeypatch):
    monkeypatch.setattr(words, "_SLOT_BITS", 3)
    for text in (generate_text(seed, 200) for seed in range(3)):
        assert pieces.encode(pa.array([text])).values.tolist() == library.encode(text)


def test_rejects_tokenizer_incompatible_with_whitespace_splitting():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(Path(get_tokenizer_path("word_bpe_49k.json")).read_bytes())


def test_edge_case_rows_round_trip(spark, odd_corpus, library):
    def compute_count_and_digests(text):
        ids = library.encode(text or "", add_eos=True)
        hash_inputs = " ".join(map(str, ids)), library.decode(ids)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    expected = Counter(
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text, *_ in make_edge_case_documents()
    )
    assert (
        Counter(to_sorted_tuples(sentence_piece_round_trips(spark, odd_corpus)))
        == expected
    )


def test_stored_ids_decode_to_original_text(spark):
    model_file = get_tokenizer_path(PIECE_MODEL_FILE)
    encoded_df = encode_documents(
        create_text_dataframe(spark, ["two  words 🚀", None]),
        model_file,
        add_start=True,
    )
    ids_df = encoded_df.union(
        create_dataframe(
            spark, [(2, None), (3, [272, None])], "doc_id BIGINT, ids ARRAY<INT>"
        )
    )
    decoded = dict(ids_df.select("doc_id", decode_ids(ids_df, model_file)).collect())
    assert decoded == {0: "two  words 🚀", 1: "", 2: "", 3: "the"}

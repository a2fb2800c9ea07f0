"""Test that the two-tier BPE encoder produces the same token IDs as tiktoken. Edge-case texts are synthetic."""

import base64
import hashlib
import sys
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from paygauge.llm import ranked_bpe
from paygauge.llm.batches import RaggedArray
from paygauge.llm.perfect_hash import PerfectHash
from paygauge.llm.queries import (
    BYTE_RANKS_FILE,
    byte_pair_round_trips,
    get_tokenizer_path,
)
from paygauge.llm.ranked_bpe import (
    SPLIT_PATTERN,
    RankedBpe,
    PreTokenizer,
    unassigned_in_tiktoken,
)
from tests.compare import create_dataframe, to_sorted_tuples
from tests.llm.corpus import generate_text, create_text_dataframe
from tests.llm.test_tokenizers import OVERLONG, TEXTS


class TokenizerPair:
    def __init__(self, content, pattern=SPLIT_PATTERN):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        self.library = tiktoken.Encoding(
            "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self.own = RankedBpe(content)
        self.splitter = PreTokenizer(pattern, unassigned_in_tiktoken())

    def assert_agree(self, texts):
        ids = self.own.encode(pa.array(["skipped", *texts])[1:], self.splitter)
        expected = [self.library.encode_ordinary(text) for text in texts]
        assert ids.to_lists().to_pylist() == expected
        assert self.own.decode(ids).to_pylist() == [
            self.library.decode_bytes(token_ids) for token_ids in expected
        ]


def serialize_ranks(tokens):
    ranked_tokens = enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    return b"\n".join(
        base64.b64encode(token) + b" %d" % (1000 * rank)
        for rank, token in ranked_tokens
    )


@pytest.fixture(scope="module", params=[BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def both(request):
    return TokenizerPair(Path(get_tokenizer_path(request.param)).read_bytes())


@given(
    st.sets(st.binary(min_size=1, max_size=4), min_size=1, max_size=200),
    st.lists(st.binary(max_size=6)),
)
def test_perfect_hash_is_minimal_and_has_no_false_positives(keys, other_keys):
    keys = list(keys)
    table = PerfectHash(pa.array(keys))
    assert sorted(table.slots(pa.array(keys))) == list(range(len(keys)))
    lookup_keys = [*keys, *other_keys, *(key + b"\0" for key in keys)]
    assert table.find(pa.array(lookup_keys)).tolist() == [
        keys.index(value) if value in keys else -1 for value in lookup_keys
    ]


@settings(max_examples=300)
@given(TEXTS)
@example(OVERLONG)
def test_ids_and_decoded_bytes_match_tiktoken(both, texts):
    both.assert_agree(texts)


@settings(max_examples=30)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.lists(st.text("ab ", max_size=30)),
)
def test_arbitrary_ranks_match_tiktoken_with_tokens_unreachable_by_merging(
    tokens, texts
):
    TokenizerPair(serialize_ranks(map(str.encode, tokens)), r"(a|b)+").assert_agree(
        [*tokens, *texts, ""]
    )


def test_unicode_pre_tokenization_matches_tiktoken():
    tokenizer_pair = TokenizerPair(
        serialize_ranks(
            prefix + bytes([byte])
            for prefix in (b"a", b"1", b"!")
            for byte in range(256)
        )
    )
    code_points = (
        code_point
        for code_point in range(sys.maxunicode + 1)
        if code_point < 0xD800 or 0xE000 <= code_point < 0x40000
    )
    tokenizer_pair.assert_agree(
        [
            "".join(
                f"a{chr(code_point)}1{chr(code_point)}!{chr(code_point)}"
                for code_point in code_points
            )
        ]
    )


def test_only_out_of_vocabulary_pre_tokens_are_merged(monkeypatch):
    tokenizer_pair = TokenizerPair(serialize_ranks([b"ab", b" ab"]))
    merged_words = []
    monkeypatch.setattr(
        tokenizer_pair.own,
        "_merge",
        lambda word: merged_words.append(word)
        or RankedBpe._merge(tokenizer_pair.own, word),
    )
    for _ in range(2):
        tokenizer_pair.assert_agree(["ab ab abab ab abab"])
    assert merged_words == [b" abab"]


def test_chunked_encoding_matches_tiktoken(both, monkeypatch):
    monkeypatch.setattr(ranked_bpe, "_PRE_TOKENS_AT_ONCE", 7)
    both.assert_agree(
        [
            "a",
            generate_text(0, 100).replace(" ", "  \n "),
            "",
            "b c",
            generate_text(1, 30, "ru"),
        ]
    )


def test_megabyte_without_spaces_is_merged_in_near_linear_time(both):
    text = generate_text(0, 200_000).replace(" ", "")
    start = time.process_time()
    assert both.own.decode(
        both.own.encode(pa.array([text]), both.splitter)
    ).to_pylist() == [text.encode()]
    assert time.process_time() - start < 30


def test_rejects_invalid_ranks_and_unknown_ids():
    with pytest.raises(ValueError, match="every single byte"):
        RankedBpe(b"YQ== 0")
    with pytest.raises(ValueError, match="no token has the id 1"):
        RankedBpe(serialize_ranks([])).decode(
            RaggedArray(np.array([0, 1], np.uint32), np.array([0, 2]))
        )


@pytest.mark.parametrize("folder", ["odd_corpus", "sample_dir"])
def test_all_rows_round_trip(spark, request, folder):
    reference_tokenizer = TokenizerPair(
        Path(get_tokenizer_path(BYTE_RANKS_FILE)).read_bytes()
    ).library

    def compute_count_and_digests(text):
        ids = np.array(reference_tokenizer.encode_ordinary(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    data_dir = request.getfixturevalue(folder)
    rows = to_sorted_tuples(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = Counter(
        (doc_id, *compute_count_and_digests(text or "")) for doc_id, text in rows
    )
    assert Counter(to_sorted_tuples(byte_pair_round_trips(spark, data_dir))) == expected


def test_stored_ids_decode_to_original_bytes(spark):
    ranks_file = get_tokenizer_path(BYTE_RANKS_FILE)
    encoded_df = ranked_bpe.encode_documents(
        create_text_dataframe(spark, ["two  words 🚀", None]), ranks_file
    )
    ids_df = encoded_df.union(
        create_dataframe(
            spark, [(2, None), (3, bytes([172, 0, 0, 0]))], "doc_id BIGINT, ids BINARY"
        )
    )
    decoded = dict(
        ids_df.select("doc_id", ranked_bpe.decode_ids(ids_df, ranks_file)).collect()
    )
    assert decoded == {0: "two  words 🚀".encode(), 1: b"", 2: b"", 3: b"\xf0"}

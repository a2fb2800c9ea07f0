"""Test the prefix trie against a reference dictionary of all prefixes. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from paygauge.llm import prefix_trie
from paygauge.llm.prefix_trie import LEVELS_PER_BAND, build_prefix_trie
from paygauge.llm.zfast import ZFastTrie, two_fattest
from tests.compare import create_dataframe, to_sorted_tuples
from tests.llm.corpus import SCHEMAS, generate_text, write_table


def group_conversations(rows):
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_id[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_id.items()
    }


def reference_trie_nodes(conversations):
    ids_by_prefix = defaultdict(list)
    child_counts = Counter()
    leaf_counts = Counter()
    saved_chars = Counter()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    nodes = Counter()
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        leaf_counts[prefix] += not child_counts[prefix]
        if prefix:
            saved_chars[prefix] += (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1])
            child_counts[prefix[:-1]] += 1
            leaf_counts[prefix[:-1]] += leaf_counts[prefix]
            saved_chars[prefix[:-1]] += saved_chars[prefix]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids_by_prefix[prefix]
            if conversations[conv_id] == prefix
        )
        node_key = (
            ids_by_prefix[prefix][0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
        )
        aggregates = (
            len(ids_by_prefix[prefix]),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_chars[prefix],
        )
        nodes[
            *node_key, *aggregates, hashlib.sha256(terminal_ids.encode()).hexdigest()
        ] += 1
    return nodes


def collect_trie_nodes(trie):
    return Counter(to_sorted_tuples(trie.with_end_digests().drop("node", "parent")))


def rows_of(texts_by_id):
    return [
        (conv_id, turn, "user", text)
        for conv_id, texts in texts_by_id.items()
        for turn, text in enumerate(texts)
    ]


def compute_prefix_digests(word):
    return b"".join(
        hashlib.md5(word[: length + 1].encode()).digest() for length in range(len(word))
    )


def test_two_fattest_returns_number_with_most_trailing_zeros():
    for upper in range(1, 70):
        for lower in range(upper):
            assert two_fattest(lower, upper) == max(
                range(lower + 1, upper + 1), key=lambda number: number & -number
            )


@given(st.lists(st.text("ab", max_size=20), max_size=30))
def test_fat_binary_search_finds_longest_stored_prefix(words):
    trie = ZFastTrie()
    for index, word in enumerate(words):
        edge, prefix_length = trie.locate(compute_prefix_digests(word))
        assert prefix_length == max(
            (len(commonprefix([word, earlier])) for earlier in words[:index]), default=0
        )
        assert edge.top < prefix_length <= edge.bottom or edge is trie.root
        assert trie.insert(compute_prefix_digests(word)).bottom == len(word)
    prefixes = {word[: length + 1] for word in words for length in range(len(word))}
    assert sum(edge.bottom - edge.top for edge in trie.edges_upwards()) == len(prefixes)
    assert len(trie.edges_upwards()) <= 2 * len(words)


def test_search_probe_count_is_logarithmic():
    class CountingDict(dict):
        probes = 0

        def get(self, key):
            self.probes += 1
            return super().get(key)

    trie = ZFastTrie()
    for length in range(255):
        trie.insert(compute_prefix_digests("a" * length + "b"))
    trie._by_handle = CountingDict(trie._by_handle)
    assert trie.locate(compute_prefix_digests("a" * 201 + "c" * 54))[1] == 201
    assert trie._by_handle.probes <= 8


@pytest.mark.parametrize("strands_per_limb", [1, 7, 10_000])
def test_branching_trie_matches_reference_for_any_partition_size(
    spark, large_corpus_plans, monkeypatch, strands_per_limb
):
    monkeypatch.setattr(prefix_trie, "STRANDS_PER_LIMB", strands_per_limb)
    rng = random.Random(1)
    words = ["yes", "no", "да 🚀"]
    texts_by_id = {
        conv_id: rng.choices(words, k=rng.randint(1, 6))
        for conv_id in rng.sample(range(-500, 500), 200)
    }
    long_conversation = rng.choices(words, k=3 * LEVELS_PER_BAND + 5)
    for conv_id in rng.sample(range(500, 1000), 40):
        prefix_length = rng.randint(1, 3) * LEVELS_PER_BAND + rng.randint(-2, 2)
        texts_by_id[conv_id] = long_conversation[:prefix_length] + rng.choices(
            words, k=rng.choice([0, 0, 1, 2, LEVELS_PER_BAND])
        )
    rows = rows_of(texts_by_id)
    trie = build_prefix_trie(create_dataframe(spark, rows, SCHEMAS["conversations"]))
    assert collect_trie_nodes(trie) == reference_trie_nodes(group_conversations(rows))


def test_handles_edge_case_rows_and_empty_conversations(spark, tmp_path):
    long_text = generate_text(0, 200_000)
    rows = [
        *[(1, 0, "user", "twice")] * 2,
        *[
            (2, None, None, None),
            (2, 5, "b", "x"),
            (2, 5, "a", "y"),
            (2, 5, "a", "x"),
            (2, -3, "user", long_text),
        ],
        *[(3, 1, "", ""), (3, 2, "user", long_text), (3, 3, "a", "x")],
        *[(4, None, "", ""), (4, None, "user", long_text + "!")],
        *[
            (5, 0, "a", "b c"),
            (6, 0, "a b", "c"),
            (2**63 - 1, 2**63 - 1, "user", "twice"),
            (None, 0, "user", "nobody"),
        ],
    ]
    turns_df = spark.read.parquet(
        f"{write_table(tmp_path, 'conversations', rows)}/conversations.parquet"
    )
    trie = build_prefix_trie(
        turns_df,
        create_dataframe(
            spark, [(10,), (9,), (-1,), (9,), (1,), (None,)], "conv_id BIGINT"
        ),
    )
    assert collect_trie_nodes(trie) == reference_trie_nodes(
        {10: (), 9: (), -1: ()} | group_conversations(rows)
    )


@pytest.mark.parametrize("ids", [[], [4, 2]])
def test_trie_without_turns_has_at_most_a_root_node(spark, ids):
    trie = build_prefix_trie(
        create_dataframe(spark, [], SCHEMAS["conversations"]),
        create_dataframe(spark, zip(ids), "conv_id BIGINT"),
    )
    assert collect_trie_nodes(trie) == reference_trie_nodes(dict.fromkeys(ids, ()))


def test_common_prefix_and_duplicate_conversations_do_not_skew_partitions(
    spark, large_corpus_plans, monkeypatch
):
    captured_dfs = []
    original_map_batches = prefix_trie.map_batches

    def map_batches_spy(df, function, schema):
        captured_dfs.extend([df] * ("limb" in df.columns))
        return original_map_batches(df, function, schema)

    monkeypatch.setattr(prefix_trie, "map_batches", map_batches_spy)
    monkeypatch.setattr(prefix_trie, "STRANDS_PER_LIMB", 16)
    rows = rows_of(
        {
            conv_id: ["hello", *(f"{conv_id:012b}" if conv_id % 3 else "same")]
            for conv_id in range(3000)
        }
    )
    trie = build_prefix_trie(create_dataframe(spark, rows, SCHEMAS["conversations"]))
    assert collect_trie_nodes(trie) == reference_trie_nodes(group_conversations(rows))
    partition_sizes = captured_dfs[0].select("limb").toPandas().value_counts()
    assert partition_sizes.sum() == 2001 and partition_sizes.max() <= 160


def test_skewed_conversation_is_ordered_across_partitions(spark, large_corpus_plans):
    rows = (
        rows_of(
            {conv_id: ["again"] * conv_id + ["bye"] for conv_id in range(0, 200, 25)}
        )
        + [(7, None, "user", "again")] * 1500
    )
    trie = build_prefix_trie(
        create_dataframe(spark, rows, SCHEMAS["conversations"]).repartition(3)
    )
    assert collect_trie_nodes(trie) == reference_trie_nodes(group_conversations(rows))

"""Test SimHash fingerprints, Golay bucket keys and connected components against brute force."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from paygauge.llm.components import EDGE_SCHEMA, connected_components
from paygauge.llm.golay import FuzzyKeys, nearby_codewords
from paygauge.llm.queries import simhash_components
from paygauge.llm.simhash import find_near_duplicate_edges
from tests.compare import create_dataframe, to_sorted_tuples
from tests.llm.corpus import make_edge_case_documents


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_edge_case_components_match_brute_force(spark, odd_corpus):
    docs = [
        (doc_id, reference_simhash(text))
        for doc_id, text, *_ in make_edge_case_documents()
    ]
    fingerprints = {fingerprint for _, fingerprint in docs}
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    assert max(map(len, components.values())) > 1

    def get_min_doc_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, other in docs
                if other in components[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    expected = Counter(
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in docs
    )
    assert Counter(to_sorted_tuples(simhash_components(spark, odd_corpus))) == expected


def test_golay_decoding_corrects_up_to_three_bit_errors():
    errors = np.array(
        [
            sum(1 << bit for bit in bits)
            for count in range(4)
            for bits in combinations(range(23), count)
        ]
    )
    codewords = nearby_codewords(errors ^ (2**23 - 1))
    assert (codewords[:, 0] == 2**12 - 1).all()
    assert (
        (codewords >= 0).sum(axis=1) == np.where(np.bitwise_count(errors) == 3, 6, 1)
    ).all()


@pytest.mark.parametrize(
    "start", [0, -1, *np.random.default_rng(0).integers(-(2**63), 2**63, 3).tolist()]
)
def test_all_fingerprints_within_hamming_distance_three_are_candidates(start):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for weight in (1, 2, 3)
        for bits in combinations(range(64), weight)
    ]
    neighbours = np.array(flip_masks, np.uint64).view(np.int64) ^ start
    fuzzy_keys = FuzzyKeys(3)
    candidates = set()
    for (start_keys, _, start_is_indexed), (
        neighbour_keys,
        fingerprints,
        neighbour_is_indexed,
    ) in zip(fuzzy_keys.entries(np.array([start])), fuzzy_keys.entries(neighbours)):
        shares_bucket = (
            neighbour_keys == start_keys[start_is_indexed]
        ) | neighbour_is_indexed & np.isin(neighbour_keys, start_keys)
        candidates.update(
            fingerprints[
                shares_bucket
                & fuzzy_keys.is_first_meeting(neighbour_keys, fingerprints ^ start)
            ].tolist()
        )
    assert len(candidates) == len(neighbours)


@pytest.mark.parametrize("distance", range(6))
def test_near_duplicates_share_a_bucket_at_every_supported_distance(distance):
    rng = np.random.default_rng(distance)
    fuzzy_keys = FuzzyKeys(distance)
    fingerprints = rng.integers(-(2**63), 2**63, 3000)
    neighbours = fingerprints ^ (
        1 << rng.random((len(fingerprints), 64)).argsort()[:, :distance]
    ).sum(axis=1)
    probe_keys = defaultdict(set)
    index_keys = defaultdict(set)
    for columns in fuzzy_keys.entries(np.append(fingerprints, neighbours)):
        for key, fingerprint, is_indexed in zip(
            *(column.tolist() for column in columns)
        ):
            probe_keys[fingerprint].add(key)
            index_keys[fingerprint].update([key] * is_indexed)
    assert all(
        probe_keys[a] & index_keys[b] or probe_keys[b] & index_keys[a]
        for a, b in zip(fingerprints.tolist(), neighbours.tolist())
    )


def test_unrelated_fingerprints_rarely_share_a_bucket():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
    keys = np.concatenate([keys for keys, _, _ in FuzzyKeys(3).entries(fingerprints)])
    assert len(keys) < 33 * len(fingerprints)
    assert len(keys) - len(np.unique(keys)) < 500


@pytest.mark.parametrize(("distance", "tile_rows"), [(1, 16_384), (3, 40), (5, 16_384)])
def test_sparse_edges_give_same_components_as_all_near_duplicate_pairs(
    spark, large_corpus_plans, distance, tile_rows
):
    rng = random.Random(distance)
    fingerprints = {0, -1}
    while len(fingerprints) < 500:
        bits = rng.sample(
            range(0, 63, 1 if len(fingerprints) % 2 else 7),
            rng.randint(1, distance + 2),
        )
        fingerprints.add(
            rng.choice([0, rng.choice(sorted(fingerprints))])
            ^ sum(1 << bit for bit in bits)
        )
    edges = to_sorted_tuples(
        find_near_duplicate_edges(
            create_dataframe(spark, zip(fingerprints), "fingerprint BIGINT"),
            distance,
            tile_rows,
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )
    assert len(edges) < 4 * len(fingerprints)


def test_connected_components_contracts_long_chain_and_star_graph(
    spark, large_corpus_plans
):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(n, -1) for n in range(-200, -1)]
        + [(500, 501), (501, 500), (600, 600)]
    )
    nodes = {node for edge in edges for node in edge}
    roots = to_sorted_tuples(
        connected_components(create_dataframe(spark, edges, EDGE_SCHEMA).repartition(3))
    )
    assert find_connected_components(nodes, roots) == find_connected_components(
        nodes, edges
    )
    assert len(roots) == len(nodes) - 4 and len({root for _, root in roots}) == 3

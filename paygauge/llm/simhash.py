"""Near-duplicate detection by SimHash fingerprints (Charikar, STOC 2002) and Golay-code fuzzy hashing.

Distinct fingerprints are bucketed by ``golay.FuzzyKeys``, and candidate pairs are verified by Hamming distance, with
no false negatives. Skewed buckets are split into tiles that are processed independently, and each task emits only
the edges needed to preserve connectivity.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygauge.cluster import broadcast_if_small
from paygauge.llm.batches import Batches, map_batches, flag_run_starts, rebatch_by_group
from paygauge.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
    union_sets,
)
from paygauge.llm.frames import (
    DOCUMENT_KEY,
    filter_documents,
    select_keyed_texts,
    skew_safe_join,
    stored,
)
from paygauge.llm.golay import FuzzyKeys

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_ROWS = 16_384

_HASH_SEED = 42
_SHINGLES_PER_CHUNK = 60_000
_SAMPLES_PER_TILE = 64
_EDGES_PER_CHUNK = 500_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash as a signed integer: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Repeated shingles count each time. A text
    with fewer than ``shingle_words`` words forms one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ by at most ``max_distance`` bits.

    Returns each row's ``doc_id``, ``text_hash`` and ``fingerprint``, the component's smallest id as ``component_id``,
    and a ``representative`` flag marking that document. Null ids sort last, and duplicate rows get identical
    results. Null and blank texts have fingerprint 0 and are matched like any other. Other columns are ignored,
    texts are never truncated, and empty input returns no rows.
    """
    fingerprints = stored(_compute_fingerprints(docs, shingle_words), "fingerprints")
    doc_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    counts = fingerprints.groupBy("fingerprint").agg(
        F.min(doc_key).alias("first"), F.count("*").alias("documents")
    )
    distinct_fingerprints = stored(counts, "distinct-fingerprints")
    components = connected_components(
        find_near_duplicate_edges(
            distinct_fingerprints.select("fingerprint"), max_distance
        )
    )
    canonical = F.coalesce("leader", doc_key)
    return skew_safe_join(
        fingerprints,
        _select_canonical_documents(distinct_fingerprints, components),
        ["fingerprint"],
        DOCUMENT_KEY,
        "left",
    ).select(
        *DOCUMENT_KEY,
        "fingerprint",
        canonical["doc_id"].alias("component_id"),
        (canonical == doc_key).alias("representative"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, from each component found by ``find_near_duplicates``."""
    return filter_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance), "representative"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges between distinct fingerprints that form the same components as all pairs within ``max_distance``."""
    fuzzy_keys = FuzzyKeys(max_distance)

    def verify_candidates(batches: Batches) -> Batches:
        for tiles in rebatch_by_group(batches, "key", "tile"):
            yield _compute_tile_edges(tiles, fuzzy_keys)

    tiled = (
        _build_tiled_entries(fingerprints, fuzzy_keys, tile_rows)
        .repartition("key", "tile")
        .sortWithinPartitions("key", "tile")
    )
    return map_batches(tiled, verify_candidates, EDGE_SCHEMA).distinct()


def _select_canonical_documents(
    distinct_fingerprints: DataFrame, components: DataFrame
) -> DataFrame:
    """Map each fingerprint to the lowest-keyed document in its component, omitting the many singleton documents."""
    members = components.union(
        components.selectExpr("root AS node", "root").distinct()
    ).toDF("fingerprint", "root")
    duplicates = distinct_fingerprints.join(members, "fingerprint", "left").filter(
        "documents > 1 OR root IS NOT NULL"
    )
    duplicates = stored(
        duplicates.withColumn("root", F.coalesce("root", "fingerprint")),
        "shared-fingerprints",
    )
    canonical_docs = stored(
        duplicates.groupBy("root").agg(F.min("first").alias("leader")), "root-leaders"
    )
    return stored(
        skew_safe_join(duplicates, canonical_docs, ["root"], ["fingerprint"]).select(
            "fingerprint", "leader"
        ),
        "leaders",
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def compute(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_buffer().to_pybytes(), shingle_words)
                for text in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    return map_batches(
        select_keyed_texts(docs),
        compute,
        "doc_id BIGINT, text_hash BIGINT, fingerprint BIGINT",
    )


def _build_bucket_entries(fingerprints: DataFrame, fuzzy_keys: FuzzyKeys) -> DataFrame:
    def expand(batches: Batches) -> Batches:
        for batch in batches:
            for columns in fuzzy_keys.entries(batch["fingerprint"].to_numpy()):
                yield pa.record_batch(list(columns), ["key", "fingerprint", "resident"])

    return map_batches(
        fingerprints, expand, "key BIGINT, fingerprint BIGINT, resident BOOLEAN"
    )


def _build_tiled_entries(
    fingerprints: DataFrame, fuzzy_keys: FuzzyKeys, tile_rows: int
) -> DataFrame:
    """Assign bucket entries to tiles. Every entry probes (``seeks``) its bucket's build-side (``resident``) entries.

    A skewed bucket is split into a grid: probe entries are hashed to rows and build entries to columns, about
    ``tile_rows`` each. Bucket sizes are estimated from a sample, which only affects how the work is partitioned.
    """
    sample_interval = max(1, tile_rows // _SAMPLES_PER_TILE)
    sample = _build_bucket_entries(
        fingerprints.filter(
            F.xxhash64("fingerprint", F.lit("sample")) % sample_interval == 0
        ),
        fuzzy_keys,
    )
    grid_sizes = sample.groupBy("key").agg(
        F.ceil(F.count("*") * sample_interval / tile_rows).alias("height"),
        F.greatest(
            F.ceil(F.count_if("resident") * sample_interval / tile_rows), F.lit(1)
        ).alias("width"),
    )
    skewed_buckets = broadcast_if_small(
        stored(grid_sizes.filter("height > 1"), "crowded-buckets")
    )
    row, column = (
        f"pmod(xxhash64(fingerprint, '{dim}'), {dim})" for dim in ("height", "width")
    )
    row_tiles = f"sequence({row} * width, ({row} + 1) * width - 1)"
    column_tiles = f"sequence({column}, height * width - 1, width)"
    tiles = f"if(height IS NULL, array(0L), array_union({row_tiles}, if(resident, {column_tiles}, array())))"
    return (
        _build_bucket_entries(fingerprints, fuzzy_keys)
        .join(skewed_buckets, "key", "left")
        .withColumn("tile", F.explode(F.expr(tiles)))
        .selectExpr(
            "key",
            "tile",
            "fingerprint",
            f"height IS NULL OR tile DIV width = {row} AS seeks",
            f"resident AND (height IS NULL OR tile % width = {column}) AS resident",
        )
    )


def _compute_tile_edges(tiles: pa.RecordBatch, fuzzy_keys: FuzzyKeys) -> pa.RecordBatch:
    key, tile, fingerprints, is_probe, is_build = (
        column.to_numpy(zero_copy_only=False) for column in tiles.columns
    )
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    labels = np.arange(len(nodes))
    tile_ids = np.cumsum(flag_run_starts(key, tile))
    pairs = _iter_near_pairs(
        tile_ids,
        fingerprints,
        np.flatnonzero(is_probe),
        np.flatnonzero(is_build),
        fuzzy_keys.max_distance,
    )
    for left, right in pairs:
        is_first_collision = fuzzy_keys.is_first_meeting(
            key[left], fingerprints[left] ^ fingerprints[right]
        )
        union_sets(
            labels,
            node_indices[left[is_first_collision]],
            node_indices[right[is_first_collision]],
        )
    return build_star_edges(nodes, labels)


def _iter_near_pairs(
    tile_ids: np.ndarray,
    fingerprints: np.ndarray,
    probe_rows: np.ndarray,
    build_rows: np.ndarray,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Yield the row indices of probe and build pairs within ``max_distance``.

    Step ``n`` compares each probe row with the ``n``-th build row in its tile.
    """
    starts, stops = (
        np.searchsorted(tile_ids[build_rows], tile_ids[probe_rows], side)
        for side in ("left", "right")
    )
    largest_first = np.argsort(starts - stops, kind="stable")
    probe_rows, starts, sizes = (
        probe_rows[largest_first],
        starts[largest_first],
        (stops - starts)[largest_first],
    )
    probe_hashes = fingerprints[probe_rows].view(np.uint64)
    build_hashes = fingerprints[build_rows].view(np.uint64)
    buffer, num_buffered = [], 0
    for step, num_active in enumerate(
        np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))
    ):
        distances = np.bitwise_count(
            probe_hashes[:num_active] ^ build_hashes[step:][starts[:num_active]]
        )
        matches = np.flatnonzero(distances <= max_distance)
        buffer.append((probe_rows[matches], build_rows[starts[matches] + step]))
        num_buffered += len(matches)
        if num_buffered > _EDGES_PER_CHUNK or step == sizes[0] - 1:
            yield np.concatenate(buffer, axis=1)
            buffer, num_buffered = [], 0

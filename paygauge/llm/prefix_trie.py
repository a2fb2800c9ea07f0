"""Build a trie of shared conversation prefixes and compute the savings from prefix caching.

Each conversation is split into *path segments*: its prefix fingerprints, in bands of ``LEVELS_PER_BAND`` levels, so row
size is bounded regardless of conversation length. Distinct segments are inserted into z-fast tries in batches. The
first batch, a bounded sample, forms the *trunk*, which is broadcast to every task. Each segment then finds its exit
point from the trunk by fat binary search. Segments that exit at the same turn form a subtree, keyed by the ``limb``
column, which a single task inserts and expands into nodes. Prefixes shared by many segments fall in the trunk, where
tasks only contribute partial aggregates, so the subtrees stay small. Sampling affects partitioning but never results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paygauge.llm.batches import Batches, RaggedArray, map_batches, flag_run_starts
from paygauge.llm.frames import (
    bounded_sample,
    join_key,
    skew_safe_join,
    stored,
    sanitize_text,
)
from paygauge.llm.zfast import PREFIX_HASH_BYTES, Edge, ZFastTrie, get_prefix_hash
from paygauge.operators.ranking import rank_sorted

LEVELS_PER_BAND = 64
# The trunk samples one in this many segments, up to a size limit. A subtree rarely has ten times this many segments.
STRANDS_PER_LIMB = 256
MAX_TRUNK_BYTES = 64 << 20

_SEGMENTS_PER_TRIE = 10_000
_ROWS_PER_BATCH = 10_000
_FINGERPRINT_HALVES = ("high", "low")
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE_SCHEMA = pa.schema(
    [("node", pa.binary()), ("parent", pa.binary())]
    + [
        (name, pa.int64())
        for name in ("conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS)
    ]
    + [("in_trunk", pa.bool_())]
)
_DIGEST_SCHEMA = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of conversations. ``nodes`` has one row per distinct prefix, i.e. sequence of leading turns.

    ``node`` and ``parent`` are 128-bit fingerprints. ``conv_id`` is the lowest id among the conversations sharing the
    prefix, and that conversation's turn at ``depth`` holds the node's text. ``parent_conv_id`` is the parent's
    ``conv_id``. ``n_convs`` counts the conversations sharing the prefix, ``n_children`` the child nodes and
    ``n_leaves`` the leaves of the subtree, which includes the node itself. ``saved_tokens`` is the number of code
    points in the subtree's turns that repeat those of an earlier conversation. The root has depth 0 and no parent.

    ``ends`` maps each ``conv_id`` to its terminal ``node``.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of the ascending, comma-separated ids ending at each node.

        A digest cannot be merged from partial results, so id ranges are sorted and serialized in parallel, and the
        task for each node only hashes the serialized chunks in order.
        """
        ends = self.ends.select("node", "conv_id")
        sorted_ends = ends.repartitionByRange(*ends.columns).sortWithinPartitions(
            *ends.columns
        )
        chunks = map_batches(
            sorted_ends,
            _serialize_terminal_ids,
            "node BINARY, first BIGINT, ids BINARY",
        )
        sorted_chunks = (
            chunks.repartition("node")
            .sortWithinPartitions("node", "first")
            .drop("first")
        )
        digests = map_batches(
            sorted_chunks, _hash_terminal_ids, from_arrow_schema(_DIGEST_SCHEMA)
        )
        return self.nodes.join(digests, "node", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build the trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``, comparing turns by role and text.

    ``conversations`` may supply additional ids in ``conv_id``; a conversation without turns ends at the root. Turns are
    ordered as in ``order_turns``, and duplicate rows count as separate turns. A null role or text is treated as empty,
    and rows with a null ``conv_id`` are dropped. Texts and conversations are never truncated, and the input may be
    heavily skewed towards one prefix or conversation. Other columns are ignored, and empty input produces no nodes.
    """
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id"))
    segments = stored(
        _build_path_segments(stored(_symbols(turns), "turn-symbols"), ids), "strands"
    )
    ends = segments.where("NOT continues").select("conv_id", _last_fingerprint())
    return PrefixTrie(
        _with_parent_conv_ids(_build_nodes(_with_subtree_totals(segments))), ends
    )


def order_turns(turns: DataFrame) -> DataFrame:
    """Add the ``total`` turn count and 1-based ``depth``, ordering by ``turn`` (nulls first), then role and text."""
    with_row_id = turns.withColumn("_copy", F.monotonically_increasing_id())
    ranked = rank_sorted(with_row_id, ["turn", "role", "text", "_copy"], by=["conv_id"])
    return ranked.withColumn("depth", F.col("position") + 1).drop("position", "_copy")


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Select the four turn columns, drop rows with a null ``conv_id`` and replace a null role or text with ``""``."""
    text_cols = (sanitize_text(name).alias(name) for name in ("role", "text"))
    return turns.select(F.col("conv_id").cast("bigint"), "turn", *text_cols).where(
        "conv_id IS NOT NULL"
    )


def _symbols(turns: DataFrame) -> DataFrame:
    """Hash each turn's depth, role and text into two 64-bit halves. Text is shuffled only when it breaks a tie."""
    keyed = normalize_turns(turns).withColumn("key", join_key("conv_id", "turn"))
    tied_keys = stored(keyed.groupBy("key").count().where("count > 1"), "tied-turns")
    digest = F.unhex(F.sha2(F.concat_ws(" ", F.length("role"), "role", "text"), 256))
    hashed = keyed.withColumns({"digest": digest, "chars": F.length("text")})
    pruned = skew_safe_join(hashed, tied_keys, ["key"], ["digest"], "left").withColumn(
        "text", F.expr("IF(count > 1, text, '')")
    )
    high, low = (
        F.xxhash64("depth", F.substring("digest", start, PREFIX_HASH_BYTES))
        for start in (1, PREFIX_HASH_BYTES + 1)
    )
    ordered = order_turns(pruned.drop("key", "count"))
    return ordered.select(
        "conv_id", "depth", "total", "chars", high.alias("high"), low.alias("low")
    )


def _build_path_segments(turn_hashes: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one row per conversation and ``band``.

    ``marks`` holds the prefix fingerprints, each a running XOR of the turn hashes. The root's fingerprint is zero.
    """
    roots = ids.select(F.col("conv_id").cast("bigint")).dropna().distinct()
    with_roots = turn_hashes.unionByName(roots, allowMissingColumns=True).fillna(0)
    band = F.expr(f"depth DIV {LEVELS_PER_BAND}").alias("band")
    by_band = turn_hashes.where(F.col("total") >= LEVELS_PER_BAND).groupBy(
        "conv_id", band
    )
    prior_bands_window = (
        Window.partitionBy("conv_id")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    anchors = by_band.agg(
        *(F.bit_xor(half).alias(half) for half in _FINGERPRINT_HALVES)
    ).select(
        "conv_id",
        "band",
        *(
            F.bit_xor(half).over(prior_bands_window).alias(f"{half}_before")
            for half in _FINGERPRINT_HALVES
        ),
    )
    running_window = (
        Window.partitionBy("conv_id", "band")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    halves = (
        F.bit_xor(half).over(running_window).bitwiseXOR(F.zeroifnull(f"{half}_before"))
        for half in _FINGERPRINT_HALVES
    )
    with_anchors = with_roots.select("*", band).join(
        anchors, ["conv_id", "band"], "left"
    )
    return (
        with_anchors.withColumn("mark", _to_hex(halves))
        .groupBy(
            "conv_id",
            "band",
            F.unhex(_to_hex(f"{half}_before" for half in _FINGERPRINT_HALVES)).alias(
                "anchor"
            ),
        )
        .agg(
            F.expr("sort_array(collect_list(struct(depth, mark, chars))) AS steps"),
            F.max("total").alias("total"),
        )
        .selectExpr(
            "conv_id",
            "band",
            "anchor",
            "unhex(array_join(steps.mark, '')) AS marks",
            "steps.chars AS chars",
            f"total >= (band + 1) * {LEVELS_PER_BAND} AS continues",
        )
    )


def _with_subtree_totals(segments: DataFrame) -> DataFrame:
    """Add to each segment the totals of the subtrees below its band in which it has the lowest ``conv_id``.

    This takes an extra pass that builds the nodes of each deeper band independently, ignoring the bands below it.
    """
    base_df = segments.withColumns(
        {name: F.lit(int(name == "n_convs")).cast("bigint") for name in _SUM_COLUMNS}
    )
    if base_df.where("band > 0").isEmpty():
        return base_df
    band_roots = _build_nodes(base_df.where("band > 0")).where(
        F.col("depth") % LEVELS_PER_BAND == 0
    )
    child_totals = band_roots.selectExpr(
        "conv_id",
        f"depth DIV {LEVELS_PER_BAND} - 1 AS band",
        "1L AS n_children",
        *_SUM_COLUMNS[2:],
    )
    bottom_up_window = (
        Window.partitionBy("conv_id")
        .orderBy(F.desc("band"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    non_terminal = base_df.where("continues").drop(*_SUM_COLUMNS[1:])
    totals = (
        non_terminal.select("conv_id", "band")
        .join(child_totals, ["conv_id", "band"], "left")
        .fillna(0)
    )
    totals = totals.withColumns(
        {name: F.sum(name).over(bottom_up_window) for name in _SUM_COLUMNS[2:]}
    )
    return base_df.where("NOT continues").unionByName(
        non_terminal.join(totals, ["conv_id", "band"])
    )


def _build_nodes(segments: DataFrame) -> DataFrame:
    """Build all nodes of the segments. ``parent_conv_id`` is null if the parent is in the trunk or in another band."""
    spark = segments.sparkSession
    merged = segments.groupBy(_last_fingerprint()).agg(
        *(
            F.any_value(name).alias(name)
            for name in ("anchor", "marks", "chars", "band")
        ),
        F.min("conv_id").alias("conv_id"),
        F.bool_or("continues").alias("continues"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )
    deduped = stored(merged.drop("node"), "distinct-strands")
    n_segments, max_segment_bytes = deduped.agg(
        F.count("*"), F.max(F.length("marks"))
    ).first()
    sample_size = min(
        n_segments // STRANDS_PER_LIMB, MAX_TRUNK_BYTES // (max_segment_bytes or 1)
    )
    # Drop the last turn of each sampled segment so the trunk contains no leaf of the full trie.
    sample = bounded_sample(
        deduped.where("size(chars) > 1"), n_segments, sample_size, "marks"
    )
    trunk_segments = stored(
        sample.withColumn(
            "marks", F.expr(f"substring(marks, 1, length(marks) - {PREFIX_HASH_BYTES})")
        ),
        "trunk",
    )
    trunk_broadcast = spark.sparkContext.broadcast(
        trunk_segments.select("marks").toArrow()["marks"].to_pylist()
    )

    def find_trunk_exits(batches: Batches) -> Batches:
        trunk = ZFastTrie()
        for hashes in trunk_broadcast.value:
            trunk.insert(hashes)
        for batch in batches:
            exits = [
                (hashes, trunk.locate(hashes)[1])
                for hashes in batch["marks"].to_pylist()
            ]
            subtree_keys = pa.array(
                [
                    get_prefix_hash(hashes, depth + 1) or get_prefix_hash(hashes, depth)
                    for hashes, depth in exits
                ]
            )
            yield batch.append_column(
                "in_trunk", pa.array([depth for _, depth in exits])
            ).append_column("limb", subtree_keys)

    with_exits = map_batches(
        deduped,
        find_trunk_exits,
        deduped.selectExpr("*", "0L AS in_trunk", "marks AS limb").schema,
    )
    schema = from_arrow_schema(_NODE_SCHEMA)
    partial_nodes = stored(
        map_batches(
            with_exits.repartition("limb").sortWithinPartitions("limb"),
            _build_subtrees,
            schema,
        ),
        "nodes",
    )
    trunk_groups = (
        partial_nodes.where("in_trunk")
        .unionByName(
            _compute_trunk_adjustments(trunk_segments), allowMissingColumns=True
        )
        .groupBy("node")
    )
    trunk_nodes = trunk_groups.agg(
        *(
            (F.sum if name in _SUM_COLUMNS else F.min)(name).alias(name)
            for name in _NODE_SCHEMA.names[1:]
        )
    )
    return partial_nodes.where("NOT in_trunk").union(stored(trunk_nodes, "trunk-nodes"))


def _compute_trunk_adjustments(trunk_segments: DataFrame) -> DataFrame:
    """Compute one-time corrections per trunk node: count its trunk children and deduct first uses from the savings."""
    zeroed = trunk_segments.withColumns(dict.fromkeys(_SUM_COLUMNS, F.lit(0))).coalesce(
        1
    )
    nodes = map_batches(
        zeroed,
        lambda batches: _to_batches(_expand_to_nodes(_iter_path_segments(batches))),
        from_arrow_schema(_NODE_SCHEMA),
    )
    return nodes.select("node", "n_children", "saved_tokens")


def _with_parent_conv_ids(nodes: DataFrame) -> DataFrame:
    is_band_boundary = (F.col("depth") % LEVELS_PER_BAND == LEVELS_PER_BAND - 1) & (
        F.col("n_children") > 0
    )
    boundary_nodes = nodes.where(F.col("in_trunk") | is_band_boundary).selectExpr(
        "node AS parent", "conv_id AS border_conv_id"
    )
    joined = skew_safe_join(
        nodes, stored(boundary_nodes, "borders"), ["parent"], ["node"], "left"
    )
    return joined.withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "border_conv_id")
    ).select(_NODE_SCHEMA.names[:-1])


def _to_hex(halves: Iterable[Column | str]) -> Column:
    return F.concat(*(F.lpad(F.hex(half), PREFIX_HASH_BYTES, "0") for half in halves))


def _last_fingerprint() -> Column:
    return F.substring("marks", -PREFIX_HASH_BYTES, PREFIX_HASH_BYTES).alias("node")


@dataclass(slots=True)
class _PathSegment:
    """The aggregate of all segments ending at the same node. The first ``in_trunk`` fingerprints in ``marks`` are in
    the trunk, and ``anchor`` is the fingerprint preceding the segment. The last three totals cover the end node's
    descendants."""

    anchor: bytes | None
    marks: bytes
    chars: list[int]
    band: int
    conv_id: int
    continues: bool
    n_convs: int
    n_children: int
    n_leaves: int
    saved_tokens: int
    in_trunk: int = 0
    limb: bytes = b""

    def add_to(self, segments_by_edge: dict[Edge, _PathSegment], edge: Edge) -> None:
        existing = segments_by_edge.setdefault(edge, self)
        if existing is not self:
            existing.conv_id = min(existing.conv_id, self.conv_id)
            existing.continues |= self.continues
            for name in _SUM_COLUMNS:
                setattr(existing, name, getattr(existing, name) + getattr(self, name))


def _build_subtrees(batches: Batches) -> Batches:
    """Buffer complete subtrees into batches and build a separate trie for each batch."""
    buffer: list[_PathSegment] = []
    for _, subtree in groupby(
        _iter_path_segments(batches), lambda segment: segment.limb
    ):
        buffer += subtree
        if len(buffer) >= _SEGMENTS_PER_TRIE:
            yield from _to_batches(_expand_to_nodes(buffer))
            buffer = []
    yield from _to_batches(_expand_to_nodes(buffer))


def _expand_to_nodes(segments: Iterable[_PathSegment]) -> Iterator[tuple]:
    """Insert a batch of segments into a trie and expand each edge into node rows, aggregating bottom-up."""
    trie, nodes = ZFastTrie(), []
    segments_by_edge: dict[Edge, _PathSegment] = {}
    for segment in segments:
        segment.add_to(segments_by_edge, trie.insert(segment.marks))
    for edge in trie.edges_upwards():
        acc = replace(segments_by_edge[edge], continues=True)
        acc.n_leaves += (
            not segments_by_edge[edge].continues and edge.bottom > acc.in_trunk
        )
        for length in range(edge.bottom, edge.top, -1):
            outside_trunk = length > acc.in_trunk
            acc.saved_tokens += (acc.n_convs - outside_trunk) * acc.chars[length - 1]
            totals = acc.n_convs, acc.n_children, acc.n_leaves, acc.saved_tokens
            nodes.append((edge, length, *totals, not outside_trunk))
            acc.n_children = int(outside_trunk)
        acc.add_to(segments_by_edge, edge.parent)
    for edge, length, *totals in nodes:
        node_segment = segments_by_edge[edge]
        parent_segment = segments_by_edge[
            edge if length - 1 > edge.top else edge.parent
        ]
        parent = (
            get_prefix_hash(node_segment.marks, length - 1)
            if length > 1
            else node_segment.anchor
        )
        parent_conv_id = (
            parent_segment.conv_id if length - 1 > node_segment.in_trunk else None
        )
        depth = node_segment.band * LEVELS_PER_BAND + length - 1
        yield get_prefix_hash(
            node_segment.marks, length
        ), parent, node_segment.conv_id, depth, parent_conv_id, *totals


def _serialize_terminal_ids(batches: Batches) -> Batches:
    for batch in batches:
        run_starts = np.flatnonzero(
            flag_run_starts(batch["node"].dictionary_encode().indices.to_numpy())
        )
        ids = (
            RaggedArray(batch["conv_id"].to_numpy(), np.append(run_starts, len(batch)))
            .to_lists()
            .cast(pa.list_(pa.string()))
        )
        first_rows = batch.take(run_starts).rename_columns(["node", "first"])
        yield first_rows.append_column(
            "ids", pc.binary_join(ids, ",").cast(pa.binary())
        )


def _hash_terminal_ids(batches: Batches) -> Batches:
    def hash_chunks(chunks: Iterator[bytes]) -> str:
        digest = hashlib.sha256(next(chunks))
        for chunk in chunks:
            digest.update(b"," + chunk)
        return digest.hexdigest()

    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    digests = (
        (node, hash_chunks(chunk for _, chunk in group))
        for node, group in groupby(rows, itemgetter(0))
    )
    return _to_batches(digests, _DIGEST_SCHEMA)


def _iter_path_segments(batches: Batches) -> Iterator[_PathSegment]:
    return (_PathSegment(**row) for batch in batches for row in batch.to_pylist())


def _to_batches(rows: Iterable[tuple], schema: pa.Schema = _NODE_SCHEMA) -> Batches:
    return (
        pa.record_batch(list(zip(*chunk)), schema=schema)
        for chunk in batched(rows, _ROWS_PER_BATCH)
    )

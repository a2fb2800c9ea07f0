"""Partition documents into size-balanced shards of similar documents, using a k-d tree over their metadata.

Each tree cell covers the shards from ``low`` (inclusive) to ``high`` (exclusive). All cells of a level are bisected
in one pass, each at the weighted median of its widest dimension, until every cell is one shard. Only a few numeric
values per document are sorted, and only built-in DataFrame operations are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, TimestampType

from paygauge.llm.frames import (
    DOCUMENT_KEY,
    wrap_documents,
    document_key,
    join_key,
    skew_safe_join,
    stored,
)
from paygauge.operators.ranking import seeded_hash, rank_by_hash

ROW_OVERHEAD_BYTES = 8
# Capped because tables with one row per cell are broadcast.
MAX_SHARDS = 1 << 20


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
    target_bytes: int = 256 << 20,
    shards: int | None = None,
    carry: Mapping[str, Column] | None = None,
    seed: int = 0,
    tolerance: float = 0.2,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``size``, ``shard``, ``slot`` and the expressions in ``carry``.

    ``size`` is the text's UTF-8 byte length (0 if null) plus 8. The shard count is derived from ``target_bytes``
    unless ``shards`` is set. Slots are consecutive zero-based positions within a shard, shuffled using ``seed``.

    Duplicate texts map to the same point in the tree and share a shard. A shard deviates from the mean size by at most
    the largest duplicate group, and never by more than ``tolerance`` times the mean or the largest document, whichever
    is greater. A group is split only if moving the split point to its nearest boundary would exceed this bound.

    Null and non-finite coordinates are treated as the minimum. Ties are broken by text hash, then by id. Duplicate rows
    each get a slot. Documents are never split, so one larger than a shard leaves adjacent shards undersized or empty.
    Unreferenced columns are ignored, and empty input returns no rows.
    """
    carry = carry or {}
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    axes = {
        f"axis_{i}": _to_coordinate(name, docs.schema[name].dataType)
        for i, name in enumerate(dimensions)
    }
    projected = docs.select(
        *document_key(),
        (F.octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        F.xxhash64(text).alias("group"),
        F.monotonically_increasing_id().alias("row"),
        F.lit(0).alias("low"),
        *(coordinate.alias(axis) for axis, coordinate in axes.items()),
        *(column.alias(f"carried_{i}") for i, column in enumerate(carry.values())),
    )
    metadata = stored(projected, "shard-rows")
    min_max_exprs = [
        agg_fn(axis).alias(f"{agg_fn.__name__}_{axis}")
        for axis in axes
        for agg_fn in (F.min, F.max)
    ]
    stats = (
        metadata.agg(
            F.sum("size").alias("bytes"), F.max("size").alias("largest"), *min_max_exprs
        )
        .fillna(0)
        .first()
    )
    if shards is None:
        shards = max(1, -(-stats.bytes // target_bytes))
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"expected 1 to {MAX_SHARDS:,} shards, not {shards:,}")

    slack_bytes = max(stats.largest, tolerance * stats.bytes / shards) / 2
    root_cell = {"high": F.lit(shards), "bytes_before": F.lit(0).cast("bigint")}
    cells = _with_coordinates(metadata, list(axes), stats).withColumns(root_cell)
    for _ in range((shards - 1).bit_length()):
        cells = _bisect_cells(
            _with_sort_key_and_block(cells, len(axes)),
            stats.bytes / shards,
            slack_bytes,
        )

    leaves = cells.withColumns(
        {"shard": F.col("low"), "draw": seeded_hash(seed, *DOCUMENT_KEY)}
    )
    return rank_by_hash(leaves, ["draw", "row"], ["shard"]).select(
        *DOCUMENT_KEY,
        "size",
        "shard",
        F.col("position").alias("slot"),
        *(F.col(f"carried_{i}").alias(name) for i, name in enumerate(carry)),
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with a ``slot`` and the full ``document`` in each row."""
    slots = assignment.select(join_key(), "shard", "slot")
    key_window = Window.partitionBy("key")
    numbered_docs = wrap_documents(docs).withColumn(
        "repeat", F.row_number().over(key_window.orderBy("tie"))
    )
    slots = slots.withColumn(
        "repeat", F.row_number().over(key_window.orderBy("shard", "slot"))
    )
    sharded_docs = numbered_docs.join(slots, ["key", "repeat"]).select(
        "shard", "slot", F.col("row").alias("document")
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _to_coordinate(name: str, data_type: DataType) -> Column:
    """Map a column to a coordinate: log scale for numbers, linear scale for dates and timestamps.

    Categorical values are hashed, which keeps equal values together.
    """
    if isinstance(data_type, NumericType):
        value = F.col(name).cast("double")
        return F.when(
            F.abs(value) < float("inf"), F.signum(value) * F.log1p(F.abs(value))
        )
    if isinstance(data_type, DateType | TimestampType):
        return F.col(name).cast("timestamp").cast("double")
    return F.when(F.col(name).isNotNull(), F.xxhash64(name).cast("double"))


def _with_coordinates(
    metadata: DataFrame, axes: Sequence[str], stats: Row
) -> DataFrame:
    """Add a min-max scaled ``point`` in the unit cube, shared by all rows of a duplicate group."""
    group_minima = (F.min(axis).alias(f"group_{axis}") for axis in axes)
    groups = metadata.groupBy("group").agg(F.count("*").alias("members"), *group_minima)
    duplicate_groups = stored(groups.filter("members > 1"), "shard-groups")

    def scale_axis(axis: str) -> Column:
        axis_min = stats[f"min_{axis}"]
        axis_max = stats[f"max_{axis}"]
        return (F.coalesce(f"group_{axis}", axis, F.lit(axis_min)) - axis_min) / (
            axis_max - axis_min or 1
        )

    joined = skew_safe_join(metadata, duplicate_groups, ["group"], ["row"], "left")
    return joined.select(
        *metadata.drop(*axes).columns,
        F.array(*map(scale_axis, axes), F.lit(0.0)).alias("point"),
    )


def _with_sort_key_and_block(cells: DataFrame, num_axes: int) -> DataFrame:
    """Add each row's sort ``key`` within its cell, and ``block``, the id of its task-sized range partition."""
    point = F.col("point")
    widths = F.array(
        *(F.max(point[axis]) - F.min(point[axis]) for axis in range(num_axes + 1))
    )
    split_axes = cells.groupBy("low").agg(
        (F.array_position(widths, F.array_max(widths)) - 1).cast("int").alias("axis")
    )
    sort_key = F.struct(
        point[F.col("axis")].alias("coordinate"), "group", *DOCUMENT_KEY, "row"
    )
    keyed = (
        cells.join(F.broadcast(split_axes), "low")
        .withColumn("key", sort_key)
        .drop("axis")
    )
    partitioned = keyed.repartitionByRange("low", "key")
    return stored(
        partitioned.withColumn("block", F.spark_partition_id()), "shard-level"
    )


def _bisect_cells(
    blocks: DataFrame, shard_bytes: float, slack_bytes: float
) -> DataFrame:
    """Assign each row to the left or right child of its cell. Single-shard cells have no median and are unchanged."""
    splits = stored(
        _find_split_points(
            blocks,
            _weighted_medians(blocks.filter("high - low > 1"), shard_bytes),
            slack_bytes,
        ),
        "shard-cuts",
    )
    is_left = F.expr(
        "IF(key = median OR group = median.group AND stays_whole, goes_left, key < median)"
    )
    child_bounds = {
        "high": F.when(is_left, F.col("middle")).otherwise(F.col("high")),
        "low": F.when(~is_left, F.col("middle")).otherwise(F.col("low")),
        "bytes_before": F.col("bytes_before")
        + F.when(~is_left, F.col("left_bytes")).otherwise(0),
    }
    child_cells = blocks.join(F.broadcast(splits), "low", "left").withColumns(
        child_bounds
    )
    return child_cells.select(blocks.drop("key", "block").columns)


def _weighted_medians(blocks: DataFrame, shard_bytes: float) -> DataFrame:
    """Find the row in each cell that contains the byte offset where its upper shards should begin.

    The offset is measured from the start of the corpus, so rounding errors do not accumulate across splits.
    Per-block totals identify the block containing the row, so only that block is sorted.
    """
    cell_window = Window.partitionBy("low")
    block_totals = blocks.groupBy("low", "high", "bytes_before", "block").agg(
        F.sum("size").alias("size")
    )
    contains_offset = F.expr("start <= place AND place < start + size")
    median_blocks = (
        block_totals.withColumn("middle", F.shiftright(F.col("low") + F.col("high"), 1))
        .withColumn("wanted", F.col("middle") * shard_bytes - F.col("bytes_before"))
        .withColumn(
            "place",
            F.greatest(
                F.lit(0), F.least("wanted", F.sum("size").over(cell_window) - 1)
            ),
        )
        .withColumn(
            "start", F.sum("size").over(cell_window.orderBy("block")) - F.col("size")
        )
        .filter(contains_offset)
        .select("low", "block", "middle", "wanted", "place", "start")
    )
    return (
        blocks.join(F.broadcast(median_blocks), ["low", "block"])
        .withColumn(
            "start",
            F.col("start")
            + F.sum("size").over(cell_window.orderBy("key"))
            - F.col("size"),
        )
        .filter(contains_offset)
        .selectExpr(
            "low",
            "middle",
            "wanted",
            "group",
            "key AS median",
            "start",
            "start + size AS stop",
        )
    )


def _find_split_points(
    blocks: DataFrame, medians: DataFrame, slack_bytes: float
) -> DataFrame:
    """Split at the nearest boundary of the median's duplicate group if within ``slack_bytes``, else of its row."""
    preceding_bytes = F.expr("sum(IF(key < median, size, 0)) AS earlier")
    groups = blocks.join(F.broadcast(medians), ["low", "group"]).groupBy(
        medians.columns
    )
    return (
        groups.agg(preceding_bytes, F.sum("size").alias("group_bytes"))
        .selectExpr(
            "*",
            "start - earlier AS group_start",
            "start - earlier + group_bytes AS group_stop",
        )
        .withColumn(
            "stays_whole",
            F.expr("least(wanted - group_start, group_stop - wanted)") <= slack_bytes,
        )
        .withColumns(
            {
                bound: F.expr(f"IF(stays_whole, group_{bound}, {bound})")
                for bound in ("start", "stop")
            }
        )
        .withColumn("goes_left", F.expr("start + stop <= 2 * wanted"))
        .selectExpr(
            "low",
            "middle",
            "median",
            "stays_whole",
            "goes_left",
            "IF(goes_left, stop, start) AS left_bytes",
        )
    )

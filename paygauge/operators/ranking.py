"""Exact distributed ranking within groups of any size.

A window partitioned by group sorts each group in a single task. This module first splits each group into
*blocks*, contiguous ranges of its sort order. A row's position is the total size of the preceding blocks plus
its position within its own block, so each window only covers a single block or one total per block.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygauge.cluster import checkpoint, is_single_partition
from paygauge.functions.lookups import complex_literal

_BLOCKS_PER_PARTITION = 8


def group_key(by: Sequence[str]) -> Column:
    """Combine the grouping columns into a single null-safe join key."""
    return F.struct(*by) if by else F.lit(0)


def seeded_hash(seed: int, *key_cols: str | Column) -> Column:
    """Return a uniform 64-bit hash that depends only on the seed and key, so it is stable across retries."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *key_cols)


def rank_sorted(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add ``position``, the number of preceding rows in the group, and the group's ``total``.

    If a ``weight`` column is given, each row counts as that many rows. Rows should be unique on ``by`` and
    ``order_by``; aggregate duplicates into a weight first. The blocks are Spark's range partitions, which
    balance any distribution. Their bounds are sampled, so a checkpoint keeps them stable.
    """
    keyed_df = checkpoint(df.withColumn("_group", group_key(by)))
    if is_single_partition(keyed_df):
        return _rank_small_groups(keyed_df, order_by, weight).drop("_group")
    partitioned_df = keyed_df.repartitionByRange(*by, *order_by)
    return _rank_blocks(
        checkpoint(partitioned_df.withColumn("_block", F.spark_partition_id())),
        order_by,
        weight,
    )


def rank_by_hash(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Like ``rank_sorted``, for input that is cheap to recompute and whose first sort key is a ``seeded_hash``.

    Hashes are uniform, so their leading bits give balanced blocks without sampling or a checkpoint.
    """
    return _rank_blocks(_assign_hash_blocks(df, order_by[0], by), order_by, weight)


def find_rows_at_positions(
    df: DataFrame, hash_col: str, by: Sequence[str], weight: str, targets_df: DataFrame
) -> DataFrame:
    """Return the ``rank_by_hash`` rows that cover the target positions, once per matching position (``place``).

    ``targets_df`` lists each group's positions in its ``places`` column. Block totals identify the blocks that
    contain them, and only those blocks are sorted.
    """
    blocks_df = _assign_hash_blocks(df, hash_col, by)
    positions_df = targets_df.select(
        group_key(by).alias("_group"), F.posexplode("places").alias("_number", "place")
    )
    matched_df = (
        _compute_block_offsets(blocks_df, weight)
        .join(positions_df, "_group")
        .filter("place >= _start AND place < _start + _size")
    )
    return (
        blocks_df.join(matched_df, ["_group", "_block"])
        .withColumn(
            "position",
            F.col("_start")
            + _count_preceding_rows("_group, _block, _number", [hash_col], weight),
        )
        .filter(f"place >= position AND place < position + {weight}")
        .select(*df.columns, "position", "place")
    )


def get_hashes_at_positions(
    df: DataFrame, hash_col: Column, positions: Sequence[int]
) -> list[int]:
    """Return the hashes at the given positions in hash order. ``positions`` must be a short, ascending list."""
    hashes_df = df.select(
        F.lit(0).alias("group"), hash_col.alias("draw"), F.lit(1).alias("copies")
    )
    return [
        hash_value
        for _, hash_value, _ in locate_hashes_by_group(hashes_df, {0: positions})
    ]


def locate_hashes_by_group(
    hashes_df: DataFrame, positions: Mapping[int, Sequence[int]]
) -> list[tuple[int, int, int]]:
    """Like ``find_rows_at_positions``, for a few integer-keyed groups. Runs two short Spark jobs.

    ``hashes_df`` has columns ``(group, draw, copies)``. Returns a sorted list with one tuple per existing position:
    its group, its hash and the number of preceding occurrences of that hash. Collects one total per group and block.
    """
    if not any(positions.values()):
        return []
    bits = _get_block_bits(hashes_df)
    block_id = (
        F.shiftleft(F.col("group").cast("bigint"), bits)
        + F.shiftright("draw", 64 - bits)
        + 2 ** (bits - 1)
    )
    blocks_df = hashes_df.withColumn("block", block_id.cast("int"))
    positions_by_block: list[list[int]] = [
        [] for _ in range((max(positions) + 1) << bits)
    ]
    for group, totals in groupby(
        sorted(blocks_df.groupBy("block").sum("copies").collect()),
        lambda row: row[0] >> bits,
    ):
        block_ids, sizes = zip(*totals)
        offsets = [0, *accumulate(sizes)]
        for position in (
            position for position in positions.get(group, ()) if position < offsets[-1]
        ):
            block_index = bisect_right(offsets, position) - 1
            positions_by_block[block_ids[block_index]].append(
                position - offsets[block_index]
            )
    matched_df = (
        blocks_df.withColumn(
            "places",
            F.get(complex_literal(positions_by_block, "ARRAY<ARRAY<BIGINT>>"), "block"),
        )
        .filter("size(places) > 0")
        .withColumn("position", _count_preceding_rows("block", ["draw"], "copies"))
        .withColumn("place", F.explode("places"))
        .filter("place - position BETWEEN 0 AND copies - 1")
    )
    return sorted(
        map(tuple, matched_df.selectExpr("group", "draw", "place - position").collect())
    )


def _get_block_bits(df: DataFrame) -> int:
    return (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _BLOCKS_PER_PARTITION
        - 1
    ).bit_length()


def _assign_hash_blocks(df: DataFrame, hash_col: str, by: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {
            "_group": group_key(by),
            "_block": F.shiftright(hash_col, 64 - _get_block_bits(df)),
        }
    )


def _compute_block_offsets(blocks_df: DataFrame, weight: str | None) -> DataFrame:
    sizes_df = blocks_df.groupBy("_group", "_block").agg(
        F.expr(f"sum({weight or 1}) AS _size")
    )
    return _rank_small_groups(sizes_df, ["_block"], "_size").withColumnRenamed(
        "position", "_start"
    )


def _rank_blocks(
    blocks_df: DataFrame, order_by: Sequence[str], weight: str | None
) -> DataFrame:
    return (
        blocks_df.withColumn(
            "position", _count_preceding_rows("_group, _block", order_by, weight)
        )
        .join(_compute_block_offsets(blocks_df, weight), ["_group", "_block"])
        .withColumn("position", F.expr("_start + position"))
        .drop("_group", "_block", "_size", "_start")
    )


def _rank_small_groups(
    df: DataFrame, order_by: Sequence[str], weight: str | None
) -> DataFrame:
    """Rank with a window over each whole group. Only suitable for groups known to be small."""
    total = F.expr(f"sum({weight or 1}) OVER (PARTITION BY _group)")
    return df.withColumns(
        {"position": _count_preceding_rows("_group", order_by, weight), "total": total}
    )


def _count_preceding_rows(
    partition_by: str, order_by: Sequence[str], weight: str | None
) -> Column:
    window = f"PARTITION BY {partition_by} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    return F.expr(f"sum({weight or 1}) OVER ({window}) - {weight or 1}")

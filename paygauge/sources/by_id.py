"""Stored tables that support lookups by id without a full scan.

Rows are sorted by id and written in small row groups, each with a Bloom filter. A lookup is an ordinary filter on
``id``, which Spark pushes down to Parquet: min/max statistics prune row groups and pages, and the Bloom filters prune
row groups that fall between the requested ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from paygauge.cluster import checkpoint, collect_if_small
from paygauge.sources.stored import AppendOnlyTable

ROWS_PER_GROUP = 8_192
ROWS_PER_PAGE = 256
# Limits on the predicate's IN list and range count. Larger id sets use coarser ranges and cost more to look up.
MAX_LISTED_IDS = 4_096
MAX_RANGES = 128

_FALSE_POSITIVE_RATE = 1e-9
_COARSENING_BITS = 9


class IdTable(AppendOnlyTable):
    """An ``AppendOnlyTable`` with an integer ``id`` column as its lookup key."""

    def rows_of(self, ids: IdFilter) -> DataFrame:
        """Return the matching rows, checkpointed to keep the file scan and large predicate out of downstream plans."""
        return checkpoint(
            self.read().filter(ids.condition).join(ids.rows, "id", "left_semi")
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # The second partitioning key lets rows with a heavily skewed id spread across several files.
        sorted_df = df.repartitionByRange(
            "id", F.monotonically_increasing_id()
        ).sortWithinPartitions("id")
        parquet_options = {
            "parquet.block.row.count.limit": ROWS_PER_GROUP,
            "parquet.page.row.count.limit": ROWS_PER_PAGE,
            "parquet.bloom.filter.enabled#id": True,
            "parquet.bloom.filter.expected.ndv#id": ROWS_PER_GROUP,
            "parquet.bloom.filter.fpp#id": _FALSE_POSITIVE_RATE,
        }
        return sorted_df.write.options(**parquet_options)


@dataclass(frozen=True)
class IdFilter:
    """Any number of ids (``rows``) and a bounded-size predicate (``condition``) matching them and few others."""

    rows: DataFrame
    condition: str

    @classmethod
    def of(cls, df: DataFrame) -> IdFilter:
        """Build a filter for the ids in ``df``.

        If there are too many to list, drop low-order bits until few enough prefixes remain. The largest shift leaves
        at most two.
        """
        ids = df.select("id").dropna().distinct()
        for shift in range(0, 64, _COARSENING_BITS):
            prefixes = collect_if_small(
                ids.select(F.shiftright("id", shift).alias("id")).distinct(),
                MAX_LISTED_IDS,
            )
            if prefixes is not None:
                break
        values = np.sort(prefixes["id"].to_numpy())
        if not len(values):
            return cls(ids, "false")
        runs = np.split(
            values,
            np.sort(np.argsort(np.diff(values).view(np.uint64))[::-1][: MAX_RANGES - 1])
            + 1,
        )
        range_sql = _build_or_predicate(
            [(int(run[0]) << shift, (int(run[-1]) + 1 << shift) - 1) for run in runs]
        )
        if shift:
            return cls(ids, range_sql)
        broadcast_ids = F.broadcast(df.sparkSession.createDataFrame(prefixes))
        return cls(
            broadcast_ids,
            f"id IN ({', '.join(f'{value}L' for value in values)}) AND {range_sql}",
        )


def _build_or_predicate(ranges: Sequence[tuple[int, int]]) -> str:
    """Combine id ranges into an OR tree, balanced because Spark and Parquet traverse predicates recursively."""
    if len(ranges) == 1:
        return "(id >= {}L AND id <= {}L)".format(*ranges[0])
    return f"({_build_or_predicate(ranges[: len(ranges) // 2])} OR {_build_or_predicate(ranges[len(ranges) // 2 :])})"

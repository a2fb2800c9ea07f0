"""Deterministic seeded splits that are independent of row order and partitioning.

A stratified split sorts each stratum by a seeded hash of the row key and splits it at exact quotas.
Only the hashes are shuffled, to find the hash at each cut point. The full rows, including their text
columns, are then compared with those few boundary hashes without a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygauge.cluster import MAX_BROADCAST_ROWS, checkpoint
from paygauge.functions.lookups import complex_literal
from paygauge.operators.quantiles import QuantileBins
from paygauge.operators.ranking import (
    find_rows_at_positions,
    group_key,
    locate_hashes_by_group,
    seeded_hash,
    rank_sorted,
)
from paygauge.schemas import SPLITS
from paygauge.settings import DEFAULT_SEED, SplitSettings
from paygauge.sources.tables import create_local_dataframe

_QUOTA_SCHEMA = "size BIGINT, start BIGINT, stop BIGINT, places ARRAY<BIGINT>"
_CUTS_BY_BIN_TYPE = "ARRAY<ARRAY<STRUCT<draw: BIGINT, copy: BIGINT>>>"


@dataclass(frozen=True)
class Quota:
    """Cut positions for the strata that have ``size`` rows and an index in ``[start, stop)``."""

    size: int
    start: int
    stop: int
    cuts: tuple[int, ...] = ()

    @property
    def strata(self) -> int:
        return self.stop - self.start

    @property
    def unassigned(self) -> int:
        return self.size - max(self.cuts, default=0)

    def keeping(self, row_count: int) -> Quota:
        return replace(self, cuts=(*self.cuts, self.size - self.unassigned + row_count))


def allocate_split_quotas(
    strata_by_size: Mapping[int, int], holdout_fractions: Sequence[float]
) -> list[Quota]:
    """Allocate the row quotas of successive splits across strata using the largest remainder method.

    Each fraction applies to the rows held out by the previous one, rounded up. A quota depends only on
    the stratum size, and n rows allow fewer than sqrt(2n) distinct sizes, so the result stays small
    regardless of the number of strata.
    """
    quotas = [
        Quota(size, 0, num_strata)
        for size, num_strata in sorted(strata_by_size.items())
    ]
    for fraction in holdout_fractions:
        row_count = sum(quota.unassigned * quota.strata for quota in quotas)
        retained_count = row_count - math.ceil(Fraction(str(fraction)) * row_count)
        allocations = [
            (quota, *divmod(quota.unassigned * retained_count, row_count or 1))
            for quota in quotas
        ]
        remaining = retained_count - sum(
            base_count * quota.strata for quota, base_count, _ in allocations
        )
        quotas = []
        for quota, base_count, _ in sorted(
            allocations, key=lambda allocation: -allocation[2]
        ):
            num_rounded_up = min(remaining, quota.strata)
            remaining -= num_rounded_up
            quotas.append(
                replace(quota, stop=quota.start + num_rounded_up).keeping(
                    base_count + 1
                )
            )
            quotas.append(
                replace(quota, start=quota.start + num_rounded_up).keeping(base_count)
            )
        quotas = [quota for quota in quotas if quota.strata]
    return quotas


def stratified_holdout(
    df: DataFrame,
    stratum_col: str,
    key: Sequence[str],
    fraction: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``held_out`` flag, true for exactly ``ceil(fraction * n)`` rows sampled proportionally per stratum.

    Null is treated as a separate stratum. Rows with the same ``key`` must be exact duplicates.
    """
    hashed_df = df.withColumns(
        {"_stratum": group_key([stratum_col]), "_draw": seeded_hash(seed, *key)}
    )
    hash_counts = checkpoint(
        hashed_df.groupBy("_stratum", "_draw").agg(F.count("*").alias("copies"))
    )
    cuts = _find_cut_points(hash_counts, [fraction])
    num_strata, splits_duplicates = cuts.selectExpr(
        "count(*)", "bool_or(exists(_cuts, cut -> cut.copy > 0))"
    ).first()
    with_cuts = hashed_df.join(
        F.broadcast(cuts) if num_strata <= MAX_BROADCAST_ROWS else cuts,
        "_stratum",
        "left",
    )
    assigned_df = _assign_split_indices(with_cuts, splits_duplicates)
    return assigned_df.select(*df.columns, (F.col("_part") == 1).alias("held_out"))


@dataclass(frozen=True)
class SalarySplit:
    """Cut points for exactly sized train, val and test splits, stratified by salary bin.

    Rows with the same ``key`` must be exact duplicates. Fitting scans the input once.
    """

    draw: Column
    draws: DataFrame
    bins: QuantileBins
    cuts: list[tuple[int, int, int]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: Sequence[str | Column],
        settings: SplitSettings,
        carry: Sequence[str] = (),
    ) -> SalarySplit:
        key_hash = seeded_hash(settings.seed, *key)
        hash_counts = checkpoint(
            df.groupBy(*carry, "salary", key_hash.alias("draw")).agg(
                F.count("*").alias("copies")
            )
        )
        bins = QuantileBins.fit(hash_counts, "salary", settings.bins, weight="copies")
        if settings.strict:
            bins.require_usable_as_strata()
        positions = {}
        fractions = [settings.holdout_fraction, settings.test_fraction]
        for quota in allocate_split_quotas(
            Counter(filter(None, bins.sizes)), fractions
        ):
            matching_bins = [
                bin_index
                for bin_index, size in enumerate(bins.sizes)
                if size == quota.size
            ]
            positions |= dict.fromkeys(
                matching_bins[quota.start : quota.stop], quota.cuts
            )
        return cls(
            key_hash,
            hash_counts,
            bins,
            locate_hashes_by_group(
                hash_counts.withColumn("group", bins.bin_of("salary")), positions
            ),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``salary_bin`` and ``split`` to the rows the split was fitted on."""
        return self._assign(df, self.draw)

    def summary(self) -> DataFrame:
        """Return the ``assign`` result for only the ``carry`` columns and salary, without rescanning the input."""
        exploded_df = self.draws.withColumn(
            "copies", F.explode(F.sequence(F.lit(1), "copies"))
        )
        return self._assign(exploded_df, F.col("draw")).drop("draw", "copies")

    def _assign(self, df: DataFrame, draw: Column) -> DataFrame:
        cuts_by_bin: list[list[dict]] = [[] for _ in self.bins.sizes]
        for bin_index, cut_hash, duplicate_index in self.cuts:
            cuts_by_bin[bin_index].append({"draw": cut_hash, "copy": duplicate_index})
        hashed_df = df.withColumns(
            {"_draw": draw, "_stratum": self.bins.bin_of("salary")}
        )
        with_cuts = hashed_df.withColumn(
            "_cuts", F.get(complex_literal(cuts_by_bin, _CUTS_BY_BIN_TYPE), "_stratum")
        )
        assigned_df = _assign_split_indices(
            with_cuts,
            divided=any(duplicate_index for _, _, duplicate_index in self.cuts),
        )
        split = F.lit(list(SPLITS))[F.col("_part")]
        return assigned_df.select(
            *df.columns, F.col("_stratum").alias("salary_bin"), split.alias("split")
        )


def split_by_salary(
    df: DataFrame, key: Sequence[str], settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Fit a ``SalarySplit`` on ``df`` and add ``salary_bin`` and ``split``."""
    return SalarySplit.fit(df, key, settings).assign(df)


def stable_split(key: str, settings: SplitSettings = SplitSettings()) -> Column:
    """Assign splits by key and seed alone, so assignments are stable as data grows. Split sizes are approximate."""
    uniform = seeded_hash(settings.seed, key) / 2.0**64 + 0.5
    return (
        F.when(uniform < 1 - settings.holdout_fraction, "train")
        .when(uniform < 1 - settings.holdout_fraction * settings.test_fraction, "val")
        .otherwise("test")
    )


def _compute_cut_positions(
    hash_counts: DataFrame, holdout_fractions: Sequence[float]
) -> DataFrame:
    """Return each ``_stratum`` with ``places``, the start position of every split after the first."""
    sizes = hash_counts.groupBy("_stratum").agg(F.sum("copies").alias("size"))
    strata = rank_sorted(sizes, ["_stratum"], by=["size"])
    quotas = allocate_split_quotas(
        dict(strata.groupBy("size").count().collect()), holdout_fractions
    )
    quotas_df = create_local_dataframe(
        hash_counts.sparkSession, map(astuple, quotas), _QUOTA_SCHEMA
    )
    return strata.join(quotas_df, "size").filter(
        "position >= start AND position < stop"
    )


def _find_cut_points(
    hash_counts: DataFrame, holdout_fractions: Sequence[float]
) -> DataFrame:
    """Return ``(_stratum, _cuts)``, where each cut holds its boundary hash and its offset among that hash's duplicates."""
    boundary_rows = find_rows_at_positions(
        hash_counts,
        "_draw",
        ["_stratum"],
        "copies",
        _compute_cut_positions(hash_counts, holdout_fractions),
    )
    cuts = F.expr(
        "collect_list(struct(_draw AS draw, place - position AS copy)) AS _cuts"
    )
    return checkpoint(boundary_rows.groupBy("_stratum").agg(cuts))


def _assign_split_indices(df: DataFrame, divided: bool) -> DataFrame:
    """Add the split index ``_part``: the number of the stratum's ``_cuts`` at or before each row."""
    numbered_df = df.withColumn("_copy", F.lit(0))
    if divided:
        # A cut falls inside a group of duplicates, so only those rows need a tie-breaker.
        is_on_cut = F.expr(
            "coalesce(exists(_cuts, cut -> cut.draw = _draw AND cut.copy > 0), false)"
        )
        numbered_df = numbered_df.filter(~is_on_cut).unionByName(
            _number_duplicates(df.filter(is_on_cut))
        )
    preceding_cuts = "filter(_cuts, cut -> _draw > cut.draw OR _draw = cut.draw AND _copy >= cut.copy)"
    return numbered_df.withColumn(
        "_part", F.expr(f"coalesce(array_size({preceding_cuts}), 0)")
    )


def _number_duplicates(duplicates_df: DataFrame) -> DataFrame:
    """Number duplicate rows from 0. Ranking materializes the generated sort IDs, so task retries are consistent."""
    with_ids = duplicates_df.selectExpr(
        "_stratum", "_draw", "struct(*) AS row", "monotonically_increasing_id() AS line"
    )
    return rank_sorted(with_ids, ["line"], by=["_stratum", "_draw"]).selectExpr(
        "row.*", "position AS _copy"
    )

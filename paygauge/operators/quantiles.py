"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one buffer. This module counts and ranks
the values across the cluster, so a quantile can be computed with an ordinary aggregation::

    rank_values(df, "salary", by=["role"]).groupBy("role").agg(quantile("salary", Fraction(1, 2)))
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygauge.operators.ranking import rank_sorted

MEDIAN = Fraction(1, 2)


def rank_values(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    weight: str | None = None,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group and distinct value, with its count (``copies``), first ``position`` and group ``total``.

    Any additional ``aggregates`` are computed per group and value and included in the result.
    """
    frequency = F.sum(weight) if weight else F.count("*")
    counts_df = df.groupBy(*by, value_col).agg(frequency.alias("copies"), *aggregates)
    return rank_sorted(counts_df, [value_col], by, weight="copies")


def quantile(value_col: str, q: Fraction) -> Column:
    """Aggregate ``rank_values`` output to the value at position ``(total - 1) * q``, located by integer arithmetic."""
    return F.expr(_interpolated_quantile_sql(value_col, q))


def mean_value(value_col: str) -> Column:
    """Aggregate ``rank_values`` output to the mean of the original rows."""
    return F.expr(f"sum({value_col} * copies) / sum(copies)")


def bin_index_from_rank(num_bins: int) -> Column:
    """Return the bin index of a ``rank_values`` row: the number of its group's inner edges strictly below its value.

    Edge k is below a value if and only if ``(total - 1) * k / num_bins`` is below the value's first
    position, so the edges themselves are not needed.
    """
    return F.expr(
        f"IF(position = 0, 0, CAST((position * {num_bins} - 1) DIV (total - 1) AS INT))"
    )


def _quantile_bound_sql(value_col: str, q: Fraction, upper: bool) -> str:
    ceil_offset = q.denominator - 1 if upper else 0
    return f"max({value_col}) FILTER (WHERE position <= ((total - 1) * {q.numerator} + {ceil_offset}) DIV {q.denominator})"


def _interpolated_quantile_sql(value_col: str, q: Fraction) -> str:
    lower = _quantile_bound_sql(value_col, q, upper=False)
    upper = _quantile_bound_sql(value_col, q, upper=True)
    fraction = f"(max(total) - 1) * {q.numerator} % {q.denominator} / {q.denominator}"
    return (
        f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({fraction}))"
    )


@dataclass(frozen=True)
class QuantileBins:
    """Right-closed, equal-frequency bins. Equal values share a bin, and duplicate edges produce empty bins."""

    edges: list[float]
    sizes: list[int]
    # The greatest fitted value at or below each inner edge. Comparing against these instead of the
    # interpolated edges avoids floating-point error in bin assignment.
    ceilings: list[float]

    @classmethod
    def fit(
        cls, df: DataFrame, value_col: str, num_bins: int, weight: str | None = None
    ) -> QuantileBins:
        """Fit ``num_bins`` bins to a column without nulls. All lists are empty if there are no rows."""
        summary = summarize_bins(
            rank_values(df, value_col, weight=weight), value_col, num_bins
        ).first()
        return cls(*summary) if summary else cls([], [], [])

    def bin_of(self, value_col: str) -> Column:
        """Return the zero-based bin index of a value seen during fitting."""
        return F.expr(
            " + ".join(
                [
                    "0",
                    *(
                        f"int({value_col} > double('{bound}'))"
                        for bound in self.ceilings
                    ),
                ]
            )
        )

    def require_usable_as_strata(self) -> None:
        """Raise ``ValueError`` on duplicate edges or a single-row bin, which a stratified split cannot divide."""
        if len(set(self.edges)) < len(self.edges):
            raise ValueError(f"bin edges are not distinct: {self.edges}")
        if 1 in self.sizes:
            raise ValueError(f"bin {self.sizes.index(1)} holds a single row")


def summarize_bins(ranked_df: DataFrame, value_col: str, num_bins: int) -> DataFrame:
    """Aggregate ``rank_values`` output to one row of ``QuantileBins`` array fields, or no rows for empty input."""
    probabilities = [Fraction(k, num_bins) for k in range(num_bins + 1)]
    array_exprs = {
        "edges": [_interpolated_quantile_sql(value_col, q) for q in probabilities],
        "sizes": [
            f"sum(IF(_bin = {bin_index}, copies, 0))" for bin_index in range(num_bins)
        ],
        "ceilings": [
            _quantile_bound_sql(value_col, q, upper=False) for q in probabilities[1:-1]
        ],
    }
    summary_df = ranked_df.withColumn("_bin", bin_index_from_rank(num_bins)).selectExpr(
        *(f"array({', '.join(exprs)}) AS {name}" for name, exprs in array_exprs.items())
    )
    return summary_df.filter("sizes[0] > 0")

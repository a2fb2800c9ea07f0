"""Derive the state of training runs from a metric log that may contain multiple entries per step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygauge.functions.metrics import is_finite

RUN_KEY = ("experiment", "run")


def latest_metric_entry(metric: str) -> Column:
    """Aggregate function: return the ``(logged_at, value)`` struct of a metric's latest entry.

    Timestamp ties are broken by the greatest value, with NaN highest and null lowest.
    """
    return F.max(F.when(F.col("metric") == metric, F.struct("logged_at", "value")))


def pivot_metrics_by_step(run_metrics: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Pivot to one row per run and step, with each metric's ``latest_metric_entry``, or null if it was not logged."""
    metrics_df = run_metrics.filter(F.col("metric").isin(*metrics))
    return metrics_df.groupBy(*RUN_KEY, "step").agg(
        *(latest_metric_entry(metric).alias(metric) for metric in metrics)
    )


def best_step(loss: Column, *extra_columns: Column) -> Column:
    """Aggregate function: return a struct of the lowest finite ``loss``, its first ``step`` and ``extra_columns``."""
    return F.min(
        F.when(is_finite(loss), F.struct(loss.alias("loss"), "step", *extra_columns))
    )

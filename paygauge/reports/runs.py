"""Reports that compare training runs by their logged metrics and hyperparameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paygauge.cluster import checkpoint
from paygauge.functions.metrics import is_finite
from paygauge.operators.history import RUN_KEY, best_step, pivot_metrics_by_step
from paygauge.operators.quantiles import MEDIAN, quantile, rank_values

EPOCH_METRICS = ("train_loss", "val_loss", "r2_score")
MAIN_SETTINGS = ("optimizer", "lr", "lr_scheduler", "batch_size")


def best_epoch(metrics_df: DataFrame) -> DataFrame:
    """Return each training run's earliest epoch with the lowest finite validation loss, and its R2 score."""
    steps_df = pivot_metrics_by_step(metrics_df, ["val_loss", "r2_score"]).filter(
        "val_loss IS NOT NULL"
    )
    best_step_expr = best_step(
        F.col("val_loss.value"), F.col("r2_score.value").alias("r2_score")
    )
    return (
        steps_df.groupBy(*RUN_KEY)
        .agg(F.count("*").alias("epochs_logged"), best_step_expr.alias("best"))
        .selectExpr(
            *RUN_KEY,
            "epochs_logged",
            "best.step AS best_epoch",
            "best.loss AS best_val_loss",
            "best.r2_score",
        )
    )


def learning_curves(metrics_df: DataFrame) -> DataFrame:
    """Return each run's metrics by epoch, its running minimum loss, and whether a checkpoint is ``saved``.

    The running minimum is computed within buckets of 2^16 steps and then across buckets, so no
    window partition exceeds 2^16 rows regardless of run length.
    """
    epochs_df = checkpoint(
        pivot_metrics_by_step(metrics_df, EPOCH_METRICS)
        .selectExpr(
            *RUN_KEY,
            "step AS epoch",
            *(f"{metric}.value AS {metric}" for metric in EPOCH_METRICS),
        )
        .withColumn("stretch", F.shiftright("epoch", 16))
        .withColumn("loss", F.when(is_finite(F.col("val_loss")), F.col("val_loss")))
    )
    bucket_window = (
        Window.partitionBy(*RUN_KEY)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    epoch_window = (
        Window.partitionBy(*RUN_KEY, "stretch")
        .orderBy("epoch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_min_loss_df = (
        epochs_df.groupBy(*RUN_KEY, "stretch")
        .agg(F.min("loss").alias("loss"))
        .select(*RUN_KEY, "stretch", F.min("loss").over(bucket_window).alias("carried"))
    )
    return (
        epochs_df.withColumn("earlier", F.min("loss").over(epoch_window))
        .join(prior_min_loss_df, [*RUN_KEY, "stretch"])
        .selectExpr(
            *RUN_KEY,
            "epoch",
            *EPOCH_METRICS,
            "least(carried, earlier, loss) AS best_so_far",
            "loss IS NOT NULL AND coalesce(loss < least(carried, earlier), true) AS saved",
        )
    )


def _get_best_epoch_per_run(metrics_df: DataFrame) -> DataFrame:
    steps_df = pivot_metrics_by_step(metrics_df, ["val_loss"])
    best_df = (
        steps_df.groupBy(*RUN_KEY)
        .agg(best_step(F.col("val_loss.value")).alias("best"))
        .filter("best IS NOT NULL")
    )
    return best_df.selectExpr(
        *RUN_KEY, "best.step AS best_epoch", "best.loss AS best_val_loss"
    )


def leaderboard(
    metrics_df: DataFrame,
    params_df: DataFrame,
    param_names: Sequence[str] = MAIN_SETTINGS,
) -> DataFrame:
    """Rank each experiment's runs by best validation loss, with selected hyperparameters. Ties share a ``place``."""
    runs_df = checkpoint(_get_best_epoch_per_run(metrics_df))
    ranked_df = rank_values(runs_df, "best_val_loss", by=["experiment"])
    pivoted_params_df = (
        params_df.filter(F.col("name").isin(*param_names))
        .groupBy(*RUN_KEY)
        .agg(
            *(
                F.max(F.when(F.col("name") == name, F.col("value"))).alias(name)
                for name in param_names
            )
        )
    )
    return (
        runs_df.join(pivoted_params_df, list(RUN_KEY), "left")
        .join(ranked_df, ["experiment", "best_val_loss"])
        .select(
            *RUN_KEY,
            (F.col("position") + 1).alias("place"),
            "best_epoch",
            "best_val_loss",
            *param_names,
        )
    )


def parameter_effects(metrics_df: DataFrame, params_df: DataFrame) -> DataFrame:
    """Compute the minimum and median of the runs' best validation losses per experiment and hyperparameter value."""
    group_keys = ["experiment", "name", "value"]
    joined_df = (
        params_df.filter("value IS NOT NULL")
        .distinct()
        .join(_get_best_epoch_per_run(metrics_df), list(RUN_KEY))
    )
    return (
        rank_values(
            joined_df,
            "best_val_loss",
            by=group_keys,
            aggregates=[F.min("run").alias("run")],
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("runs"),
            F.min("best_val_loss").alias("lowest_loss"),
            quantile("best_val_loss", MEDIAN).alias("median_loss"),
            F.min_by("run", "position").alias("best_run"),
        )
    )

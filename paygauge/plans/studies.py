"""Model evaluation studies: input ablation, cross-validation, backtesting and per-epoch validation curves."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygauge.functions.metrics import regression_metrics, mse, r2, squared_error
from paygauge.models.encoder import TextEncoder
from paygauge.models.head import Head
from paygauge.models.linear import (
    INPUT_CHOICES,
    fit_ridge,
    compute_gram_matrices,
    compute_train_val_gram_matrices,
)
from paygauge.models.scoring import predict_all, predict_long_format
from paygauge.operators.batching import batch_loss_weight
from paygauge.operators.cleaning import Cleaner
from paygauge.operators.examples import build_labelled_rows
from paygauge.operators.ranking import seeded_hash
from paygauge.operators.snapshot import RoleLinks, filter_by_publication_date
from paygauge.settings import DEFAULT_SEED, DataSettings
from paygauge.sources.tables import create_local_dataframe, materialize_to_parquet

_VALIDATION_CURVE_SCHEMA = "epoch BIGINT, row_count BIGINT, val_loss DOUBLE, mse DOUBLE, r2_score DOUBLE, is_best BOOLEAN"


@dataclass(frozen=True)
class Study:
    """Materialized predictions and their error metrics."""

    predictions: DataFrame
    report: DataFrame


def write_study(
    scored_df: DataFrame,
    output: str,
    data_settings: DataSettings,
    by: Sequence[str | Column] = (),
) -> Study:
    """Write ``predictions`` and a ``report`` of mse, r2, rmse and mae per group under ``output``."""
    predictions = materialize_to_parquet(scored_df, f"{output}/predictions")
    report = predictions.groupBy(*by).agg(*regression_metrics(data_settings.log_target))
    return Study(predictions, materialize_to_parquet(report, f"{output}/report"))


def ablate_inputs(
    examples: DataFrame,
    encoder: TextEncoder,
    data_settings: DataSettings = DataSettings(),
) -> DataFrame:
    """Return test predictions from three ridge models whose ``inputs`` are categorical features, text, or both."""
    train_gram, val_gram = compute_train_val_gram_matrices(
        examples, encoder, data_settings.widths
    )
    regressors = [
        fit_ridge(train_gram, encoder.width, val_gram, inputs)
        for inputs in INPUT_CHOICES
    ]
    scored_df = predict_long_format(
        examples.filter("split = 'test'"), encoder, regressors, data_settings.widths
    )
    return scored_df.select(
        F.lit(list(INPUT_CHOICES))[F.col("number")].alias("inputs"),
        "row_id",
        "label",
        "prediction",
    )


def cross_validate(
    examples: DataFrame,
    encoder: TextEncoder,
    output: str,
    data_settings: DataSettings = DataSettings(),
    num_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> Study:
    """Score each example with a ridge model fitted on the other folds. All rows of a posting share a ``fold``."""
    with_folds = examples.withColumn(
        "fold", F.pmod(seeded_hash(seed, "vacancy_id"), num_folds).cast("int")
    )
    fold_grams = compute_gram_matrices(
        with_folds, encoder, data_settings.widths, F.col("fold"), num_folds
    )
    regressors = [
        fit_ridge(np.delete(fold_grams, fold, axis=0).sum(axis=0), encoder.width)
        for fold in range(num_folds)
    ]
    scored_df = predict_all(
        with_folds, encoder, regressors, data_settings.widths
    ).selectExpr(
        "row_id", "vacancy_id", "fold", "label", "predictions[fold] AS prediction"
    )
    return write_study(scored_df, output, data_settings, by=["fold"])


def backtest(
    postings: DataFrame,
    links: RoleLinks,
    cleaner: Cleaner,
    encoder: TextEncoder,
    cutoff: dt.date,
    output: str,
    data_settings: DataSettings = DataSettings(),
) -> Study:
    """Fit a ridge model on the postings before ``cutoff``, score the later ones and report metrics by month."""
    train_df = build_labelled_rows(
        cleaner.clean_postings(
            filter_by_publication_date(postings, before=cutoff), links
        ),
        data_settings,
    )
    test_df = build_labelled_rows(
        cleaner.clean_postings(
            filter_by_publication_date(postings, since=cutoff), links
        ),
        data_settings,
    )
    (train_gram,) = compute_gram_matrices(
        train_df, encoder, data_settings.widths, F.lit(0), 1
    )
    scored_df = fit_ridge(train_gram, encoder.width).predict(
        test_df, encoder, data_settings.widths
    )
    month = F.trunc("date", "month").alias("month")
    return write_study(
        scored_df.select("id", "role_id", "date", "label", "prediction"),
        output,
        data_settings,
        by=[month],
    )


def validation_curve(
    examples: DataFrame,
    encoder: TextEncoder,
    heads: Sequence[Head],
    batch_size: int,
    data_settings: DataSettings = DataSettings(),
) -> DataFrame:
    """Compute validation metrics for all checkpoints in one pass and flag the best with ``is_best``."""
    for head in heads:
        head.require_shape(encoder.width, data_settings.widths)
    val_df = examples.filter("split = 'val'")
    row_count = val_df.count()
    weight = batch_loss_weight(val_df, row_count, [F.col("row_id")], batch_size)
    by_head = predict_long_format(val_df, encoder, heads, data_settings.widths).groupBy(
        "number"
    )
    metric_rows = by_head.agg(F.sum(squared_error() * weight), mse(), r2()).collect()
    metrics = {heads[head_index].epoch: values for head_index, *values in metric_rows}
    best_epoch = min(
        metrics, key=lambda epoch: (metrics[epoch][0], epoch), default=None
    )
    curve = [
        (
            head.epoch,
            row_count,
            *metrics.get(head.epoch, [None] * 3),
            head.epoch == best_epoch,
        )
        for head in heads
    ]
    return create_local_dataframe(
        examples.sparkSession, curve, _VALIDATION_CURVE_SCHEMA
    )

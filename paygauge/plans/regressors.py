"""Fit linear models, tree ensembles and a checkpoint's output layer, without per-epoch passes over the data."""

from __future__ import annotations

import logging
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from paygauge.models.encoder import TextEncoder
from paygauge.models.head import Head
from paygauge.models.linear import (
    UntrainedRegressor,
    fit_ridge,
    squared_error_sum,
    compute_train_val_gram_matrices,
)
from paygauge.models.model import SalaryModel
from paygauge.models.optimizer import TrainingState, learning_rate
from paygauge.models.trees import TreeRegressor
from paygauge.settings import DataSettings, RegressorSettings, TrainingSettings
from paygauge.sources.files import Location
from paygauge.sources.tables import create_local_dataframe

_TUNING_CURVE_SCHEMA = "step INT, rate DOUBLE, train_mse DOUBLE, val_mse DOUBLE"

log = logging.getLogger(__name__)


def fit_regressor(
    examples: DataFrame,
    encoder: TextEncoder,
    model_path: str,
    settings: RegressorSettings = RegressorSettings(),
    data_settings: DataSettings = DataSettings(),
) -> SalaryModel:
    """Fit the regressor named in ``settings`` on the train split, save it and return the reloaded model.

    If the train split is empty, the model is saved as ``untrained``.
    """
    if settings.model == "linear":
        train_gram, val_gram = compute_train_val_gram_matrices(
            examples, encoder, data_settings.widths
        )
        regressor = (
            fit_ridge(train_gram, encoder.width, val_gram) if train_gram[0, 0] else None
        )
    else:
        train_df = examples.filter("split = 'train'")
        regressor = (
            None
            if train_df.isEmpty()
            else TreeRegressor.fit(train_df, encoder, data_settings.widths, settings)
        )
    if regressor is None:
        log.warning(
            "no train examples: the %s model at %s is untrained and predicts zero",
            settings.model,
            model_path,
        )
        regressor = UntrainedRegressor(settings.model, encoder.width)
    model_dir = Location(examples.sparkSession, model_path)
    SalaryModel(encoder, regressor, data_settings).save(model_dir)
    return SalaryModel.load(model_dir)


def tune_output_layer(
    examples: DataFrame,
    model: SalaryModel,
    model_path: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Fine-tune a checkpoint's output layer with one full-batch step per epoch and save the result as a new model.

    Returns each ``step`` with its learning ``rate`` and the resulting ``train_mse`` and ``val_mse``. The layer is
    linear and its inputs are frozen, so one pass over the data gives the exact gradient for every step.
    """
    spark = examples.sparkSession
    head = model.regressor
    if not isinstance(head, Head):
        raise ValueError("only a neural model has an output layer to tune")
    train_gram, val_gram = compute_train_val_gram_matrices(
        examples, model.encoder, model.data.widths, head.hidden_units
    )
    state = TrainingState.fresh(
        {"layer": np.append(head.weights["out_bias"], head.weights["out_weight"])},
        np.float64,
    )
    layer = state.weights()["layer"]

    def compute_mse(gram: np.ndarray) -> float | None:
        return (
            max(0.0, squared_error_sum(gram, layer)) / gram[0, 0]
            if gram[0, 0]
            else None
        )

    curve = []
    for step in range(1, settings.epochs + 1) if train_gram[0, 0] else ():
        state.step(
            2 * train_gram[:-1] @ np.append(layer, -1.0) / train_gram[0, 0], settings
        )
        curve.append(
            (
                step,
                learning_rate(settings, step),
                compute_mse(train_gram),
                compute_mse(val_gram),
            )
        )
    tuned_head = Head.from_values(
        head.epoch, head.weights | {"out_bias": layer[0], "out_weight": layer[1:]}
    )
    replace(model, regressor=tuned_head).save(Location(spark, model_path))
    return create_local_dataframe(spark, curve, _TUNING_CURVE_SCHEMA)

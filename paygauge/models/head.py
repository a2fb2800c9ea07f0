"""The regression head on top of the text encoder, and its checkpoints.

::

    hidden = dropout(relu(batch_norm(cat_weight @ indicators + cat_bias)))
    prediction = out_weight @ [embedding, hidden] + out_bias
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygauge.cluster import collect_bounded
from paygauge.models.arrays import indicators, to_lists
from paygauge.models.scoring import AdditiveRegressor
from paygauge.schemas import TABLE_SCHEMAS, column_names
from paygauge.sources.files import Location
from paygauge.sources.tables import Tables

Weights = dict[str, np.ndarray]

WEIGHT_NAMES = column_names(TABLE_SCHEMAS["head_checkpoints"])[1:]
RUNNING_STATISTICS = ("norm_mean", "norm_var")
NORM_EPSILON = 1e-5
NORM_MOMENTUM = 0.1
MAX_CHECKPOINTS = 1_000
_INIT_STD = 0.02


@dataclass(frozen=True)
class Head(AdditiveRegressor):
    """A regression head checkpoint, stored as one row of ``head_checkpoints``."""

    kind: ClassVar[str] = "text_head"

    epoch: int
    weights: Weights

    @classmethod
    def from_values(cls, epoch: int, values: Mapping[str, object]) -> Head:
        return cls(
            epoch, {name: np.array(values[name], np.float64) for name in WEIGHT_NAMES}
        )

    @classmethod
    def untrained(
        cls,
        text_width: int,
        widths: Sequence[int],
        hidden_size: int,
        mean_label: float,
        seed: int,
    ) -> Head:
        """Initialize a head with random hidden weights and an output layer that predicts the mean label."""
        weights = {
            name: np.zeros(shape)
            for name, shape in _get_weight_shapes(
                text_width, sum(widths), hidden_size
            ).items()
        }
        weights["cat_weight"] += np.random.default_rng(seed % 2**64).normal(
            0, _INIT_STD, (hidden_size, sum(widths))
        )
        weights["norm_var"] += len(widths) * _INIT_STD**2
        weights["norm_scale"] += 1
        weights["out_bias"] += mean_label
        return cls(0, weights)

    @classmethod
    def read_all(cls, checkpoints_df: DataFrame) -> list[Head]:
        table = collect_bounded(checkpoints_df, MAX_CHECKPOINTS, "checkpoints").sort_by(
            "epoch"
        )
        return [cls.from_values(row["epoch"], row) for row in table.to_pylist()]

    @classmethod
    def read(cls, checkpoints_df: DataFrame, epoch: int | None = None) -> Head:
        """Read the checkpoint for ``epoch``, defaulting to the latest epoch."""
        filtered_df = (
            checkpoints_df
            if epoch is None
            else checkpoints_df.filter(F.col("epoch") == epoch)
        )
        row = filtered_df.orderBy(F.desc("epoch")).first()
        if row is None:
            raise ValueError(
                "there is no checkpoint"
                + ("" if epoch is None else f" of epoch {epoch}")
            )
        return cls.from_values(row.epoch, row.asDict())

    @classmethod
    def load(cls, folder: Location, epoch: int | None = None) -> Head:
        return cls.read(
            Tables(folder.spark, folder.path).read("head_checkpoints"), epoch
        )

    def save(self, folder: Location, name: str = "checkpoint") -> None:
        """Write this checkpoint to the folder's ``head_checkpoints`` table, overwriting any with the same name."""
        columns = {"epoch": pa.array([self.epoch], pa.int64())}
        for column in WEIGHT_NAMES:
            values = self.weights[column].astype(np.float32)
            array = to_lists(values) if values.ndim == 2 else pa.array(values.ravel())
            columns[column] = (
                pa.ListArray.from_arrays([0, len(array)], array)
                if values.ndim
                else array
            )
        table_location = Tables(folder.spark, folder.path).location("head_checkpoints")
        (table_location / f"{name}.parquet").write_parquet(pa.table(columns))

    def require_shape(
        self, text_width: int, widths: Sequence[int], hidden_size: int | None = None
    ) -> None:
        """Raise ``ValueError`` unless the weight shapes match the encoder, vocabulary and, if given, hidden size."""
        for name, shape in _get_weight_shapes(
            text_width, sum(widths), hidden_size or self.hidden_size
        ).items():
            if self.weights[name].shape != shape:
                raise ValueError(
                    f"checkpoint's {name} has shape {self.weights[name].shape}, expected {shape}"
                )

    @property
    def hidden_size(self) -> int:
        return len(self.weights["cat_bias"])

    @property
    def text_weights(self) -> np.ndarray:
        return self.weights["out_weight"][: -self.hidden_size]

    def hidden_units(self, slots: np.ndarray) -> np.ndarray:
        """Compute the hidden activations in inference mode, using running statistics and no dropout."""
        w = self.weights
        normalized = (_compute_activations(w, slots) - w["norm_mean"]) / np.sqrt(
            w["norm_var"] + NORM_EPSILON
        )
        return np.maximum(0, w["norm_scale"] * normalized + w["norm_shift"])

    def category_term(self, slots: np.ndarray) -> np.ndarray:
        # Sum row-wise so identical rows get identical results; matmul rounding depends on row position.
        weighted = (
            self.hidden_units(slots) * self.weights["out_weight"][-self.hidden_size :]
        )
        return weighted.sum(axis=1) + self.weights["out_bias"]


class HiddenLayer:
    """The categorical branch in training mode, normalized with batch statistics.

    ``slots`` holds one-hot indices and ``keep`` is the scaled dropout mask. If given, ``counts`` is the number of
    batch rows that each row of ``slots`` represents.
    """

    def __init__(
        self,
        weights: Weights,
        slots: np.ndarray,
        keep: np.ndarray | int = 1,
        counts: np.ndarray | None = None,
    ) -> None:
        self._weights, self._slots = weights, slots
        activations = _compute_activations(weights, slots)
        self._rows = len(slots) if counts is None else int(counts.sum())
        self._shares = np.full(
            len(slots),
            (1 if counts is None else counts) / self._rows,
            activations.dtype,
        )
        self._mean = self._shares @ activations
        centered = activations - self._mean
        self._variance = self._shares @ (centered * centered)
        self._deviation = np.sqrt(self._variance + NORM_EPSILON)
        self._normal = centered / self._deviation
        norm_output = weights["norm_scale"] * self._normal + weights["norm_shift"]
        self._gate = keep * (norm_output > 0)
        self._units = norm_output * self._gate
        self._out_weight = weights["out_weight"][-norm_output.shape[1] :]

    def term(self) -> np.ndarray:
        """Return each row's prediction, excluding the text term."""
        return self._units @ self._out_weight + self._weights["out_bias"]

    def update_running_statistics(self) -> None:
        weights = self._weights
        sample_variance = self._variance * self._rows / (self._rows - 1)
        weights["norm_mean"] += NORM_MOMENTUM * (self._mean - weights["norm_mean"])
        weights["norm_var"] += NORM_MOMENTUM * (sample_variance - weights["norm_var"])

    def gradients(
        self, grad_predictions: np.ndarray, grad_text_weights: np.ndarray
    ) -> Weights:
        """Compute the gradients of all trainable weights from the prediction and text weight gradients."""
        grad_norm_output = np.outer(grad_predictions, self._out_weight) * self._gate
        grad_shift = grad_norm_output.sum(axis=0)
        grad_scale = (grad_norm_output * self._normal).sum(axis=0)
        stats_correction = (grad_shift + self._normal * grad_scale) * self._shares[
            :, None
        ]
        grad_activations = (grad_norm_output - stats_correction) * (
            self._weights["norm_scale"] / self._deviation
        )
        return {
            "cat_weight": grad_activations.T
            @ indicators(self._slots, self._weights["cat_weight"].shape[1]),
            "cat_bias": grad_activations.sum(axis=0),
            "norm_scale": grad_scale,
            "norm_shift": grad_shift,
            "out_weight": np.concatenate(
                [grad_text_weights, grad_predictions @ self._units]
            ),
            "out_bias": grad_predictions.sum(),
        }


def compute_batch_gradients(
    weights: Weights,
    embeddings: np.ndarray,
    slots: np.ndarray,
    labels: np.ndarray,
    keep: np.ndarray,
) -> tuple[float, Weights, np.ndarray]:
    """Return a training batch's mean squared error and its gradients with respect to the weights and predictions.

    ``keep`` is the scaled dropout mask. The running statistics in ``weights`` are updated in place.
    """
    layer = HiddenLayer(weights, slots, keep)
    layer.update_running_statistics()
    errors = (
        embeddings @ weights["out_weight"][: embeddings.shape[1]]
        + layer.term()
        - labels
    )
    grad_predictions = 2 * errors / len(errors)
    grads = layer.gradients(grad_predictions, grad_predictions @ embeddings)
    return float(errors @ errors / len(errors)), grads, grad_predictions


def _compute_activations(weights: Weights, slots: np.ndarray) -> np.ndarray:
    return weights["cat_weight"].T[slots].sum(axis=1) + weights["cat_bias"]


def _get_weight_shapes(
    text_width: int, num_categories: int, hidden_size: int
) -> dict[str, tuple[int, ...]]:
    overrides = {
        "cat_weight": (hidden_size, num_categories),
        "out_weight": (text_width + hidden_size,),
        "out_bias": (),
    }
    return {name: overrides.get(name, (hidden_size,)) for name in WEIGHT_NAMES}

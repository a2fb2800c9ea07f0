"""Ridge regression from Gram matrices.

Under squared loss, the Gram matrix is a sufficient statistic for a set of rows, and its size does not
depend on the row count. One distributed pass computes a matrix per group (split or fold). Any number of
penalties, feature subsets and folds can then be fitted without rescanning the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygauge.models.arrays import indicators, sum_over_partitions, to_one_hot_indices
from paygauge.models.encoder import TextEncoder
from paygauge.models.scoring import AdditiveRegressor
from paygauge.schemas import FEATURE_COLUMNS
from paygauge.sources.files import Location

INPUT_CHOICES = ("categories", "text", "both")
MAX_INPUTS = 4_096
CATEGORY_PENALTY = 1.0
# Expressed as multiples of the embedding's total variance, so they are independent of the encoder's scale.
TEXT_PENALTIES = (0.1, 1.0, 3.0, 10.0, 30.0, 100.0)
DEFAULT_TEXT_PENALTY = 10.0
_ROWS_PER_MATMUL = 1_024


@dataclass(frozen=True)
class LinearRegressor(AdditiveRegressor):
    """A linear model with an intercept, one weight per embedding dimension and one effect per category code."""

    kind: ClassVar[str] = "linear"

    intercept: float
    weights: np.ndarray
    effects: np.ndarray

    @property
    def text_weights(self) -> np.ndarray:
        return self.weights

    def category_term(self, slots: np.ndarray) -> np.ndarray:
        return self.effects[slots].sum(axis=1) + self.intercept

    @classmethod
    def load(cls, folder: Location) -> LinearRegressor:
        params = (folder / "linear.json").read_json()
        return cls(
            params["intercept"],
            np.array(params["weights"]),
            np.array(params["effects"]),
        )

    def save(self, folder: Location) -> None:
        params = {
            "intercept": self.intercept,
            "weights": self.weights.tolist(),
            "effects": self.effects.tolist(),
        }
        (folder / "linear.json").write_json(params)


@dataclass(frozen=True)
class UntrainedRegressor(AdditiveRegressor):
    """A placeholder that predicts zero, used when the ``requested`` regressor type has no training rows."""

    kind: ClassVar[str] = "untrained"

    requested: str
    text_width: int

    @property
    def text_weights(self) -> np.ndarray:
        return np.zeros(self.text_width)

    def category_term(self, slots: np.ndarray) -> np.ndarray:
        return np.zeros(len(slots))

    @classmethod
    def load(cls, folder: Location) -> UntrainedRegressor:
        return cls(**(folder / "untrained.json").read_json())

    def save(self, folder: Location) -> None:
        (folder / "untrained.json").write_json(asdict(self))


def compute_gram_matrices(
    examples_df: DataFrame,
    encoder: TextEncoder,
    widths: Sequence[int],
    group_col: Column,
    num_groups: int,
    encode_categories: Callable[[np.ndarray], np.ndarray] | None = None,
) -> np.ndarray:
    """Compute ``Z.T @ Z`` for each group ID in ``group_col``, where a row of Z is ``[1, embedding, categories, label]``.

    ``encode_categories`` maps one-hot indices to categorical features and defaults to one-hot encoding.
    """
    encode_categories = encode_categories or partial(indicators, width=sum(widths))
    size = (
        encoder.width + encode_categories(np.zeros((1, len(widths)), int)).shape[1] + 2
    )
    if size > MAX_INPUTS:
        raise ValueError(
            f"{size:,} inputs are more than the {MAX_INPUTS:,} whose products a task may hold"
        )
    input_col, source = encoder.source(examples_df)

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        embed = source.embedder()
        gram_matrices = np.zeros((num_groups, size, size))
        for batch in (
            chunk
            for input_batch in batches
            for chunk in pa.table(input_batch).to_batches(_ROWS_PER_MATMUL)
        ):
            categories = encode_categories(
                to_one_hot_indices(
                    [batch[feature] for feature in FEATURE_COLUMNS], widths
                )
            )
            design = np.column_stack(
                [np.ones(len(batch)), embed(batch["text"]), categories, batch["label"]]
            )
            group_ids = batch["group"].to_numpy()
            for group_id in np.unique(group_ids):
                group_rows = design[group_ids == group_id]
                gram_matrices[group_id] += group_rows.T @ group_rows
        return gram_matrices

    input_df = examples_df.select(
        input_col.alias("text"), *FEATURE_COLUMNS, "label", group_col.alias("group")
    )
    return sum_over_partitions(
        input_df, aggregate_partition, num_groups * size * size
    ).reshape(num_groups, size, size)


def compute_train_val_gram_matrices(
    examples_df: DataFrame,
    encoder: TextEncoder,
    widths: Sequence[int],
    encode_categories: Callable[[np.ndarray], np.ndarray] | None = None,
) -> np.ndarray:
    """Compute the Gram matrices of the training and validation splits. Test rows are excluded."""
    train_val_df = examples_df.filter("split IN ('train', 'val')")
    return compute_gram_matrices(
        train_val_df,
        encoder,
        widths,
        (F.col("split") == "val").cast("int"),
        2,
        encode_categories,
    )


def fit_ridge(
    train_gram: np.ndarray,
    text_width: int,
    val_gram: np.ndarray | None = None,
    inputs: str = "both",
) -> LinearRegressor:
    """Fit ridge regression from the training Gram matrix, tuning the text penalty on validation data if available."""
    if inputs not in INPUT_CHOICES:
        raise ValueError(f"inputs must be one of {INPUT_CHOICES}")
    is_text = np.arange(len(train_gram) - 2) < text_width
    feature_mask = {
        "categories": ~is_text,
        "text": is_text,
        "both": np.ones_like(is_text),
    }[inputs]
    num_rows = max(train_gram[0, 0], 1)
    variances = (
        train_gram.diagonal()[1:-1] / num_rows - (train_gram[0, 1:-1] / num_rows) ** 2
    )
    text_variance = max(variances[is_text].sum(), 1e-9)
    should_tune = val_gram is not None and val_gram[0, 0] > 0 and inputs != "categories"
    candidates = [
        _solve_ridge(
            train_gram,
            np.where(is_text, penalty * text_variance, CATEGORY_PENALTY),
            feature_mask,
        )
        for penalty in (TEXT_PENALTIES if should_tune else [DEFAULT_TEXT_PENALTY])
    ]
    best = (
        min(candidates, key=partial(squared_error_sum, val_gram))
        if should_tune
        else candidates[0]
    )
    return LinearRegressor(
        float(best[0]), best[1 : 1 + text_width], best[1 + text_width :]
    )


def squared_error_sum(products: np.ndarray, coefficients: np.ndarray) -> float:
    """Compute the sum of squared errors for ``[intercept, weights]`` from the Gram matrix ``products``."""
    residual_weights = np.append(coefficients, -1.0)
    return float(residual_weights @ products @ residual_weights)


def compute_category_gram_matrix(df: DataFrame, widths: Sequence[int]) -> np.ndarray:
    """Compute a Gram matrix without text features, suitable for fitting only.

    Spark aggregates the data to one row per combination of category codes, so the number of collected
    rows is at most the product of ``widths``.
    """
    groups = (
        df.groupBy(*FEATURE_COLUMNS)
        .agg(F.expr("count(*) AS rows"), F.expr("avg(label) AS label"))
        .toArrow()
    )
    indices = to_one_hot_indices(
        [groups[feature] for feature in FEATURE_COLUMNS], widths
    )
    design = np.column_stack(
        [
            np.ones(len(indices)),
            indicators(indices, sum(widths)),
            groups["label"].to_numpy(),
        ]
    )
    return design.T @ (design * groups["rows"].to_numpy()[:, None])


def compute_category_effects(train_df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Fit an interpretable baseline giving each code's ``multiplier`` on 1 + salary, with other features held fixed."""
    gram_matrix = compute_category_gram_matrix(train_df, widths)
    regressor = fit_ridge(gram_matrix, text_width=0)
    effects = pa.table(
        {
            "feature": ["intercept", *np.repeat(FEATURE_COLUMNS, widths).tolist()],
            "code": np.concatenate([[0], *map(np.arange, widths)]).astype(np.int32),
            "row_count": gram_matrix[0, :-1].astype(np.int64),
            "multiplier": np.exp([regressor.intercept, *regressor.effects]),
        }
    )
    return train_df.sparkSession.createDataFrame(effects).filter("row_count > 0")


def _solve_ridge(
    products: np.ndarray, penalties: np.ndarray, feature_mask: np.ndarray
) -> np.ndarray:
    """Solve for ``[intercept, weights]`` with an unpenalized intercept and zero weights for excluded features."""
    coefficients = np.zeros(len(products) - 1)
    if products[0, 0]:
        active_indices = np.flatnonzero(np.append(True, feature_mask))
        system = products[np.ix_(active_indices, active_indices)] + np.diag(
            np.append(0.0, penalties[feature_mask])
        )
        coefficients[active_indices] = np.linalg.solve(
            system, products[active_indices, -1]
        )
    return coefficients

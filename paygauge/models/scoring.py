"""Scoring for additive regressors, which sum a linear text term and an arbitrary function of the categories."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygauge.models.arrays import to_lists, to_one_hot_indices
from paygauge.models.encoder import TextEncoder
from paygauge.schemas import FEATURE_COLUMNS, TEXT_COLUMNS


class AdditiveRegressor(ABC):
    """Base class for regressors of the form ``prediction = text_weights @ embedding + category_term(codes)``."""

    @property
    @abstractmethod
    def text_weights(self) -> np.ndarray:
        """One weight per embedding dimension."""

    @abstractmethod
    def category_term(self, slots: np.ndarray) -> np.ndarray:
        """Return the categorical term, including the bias, for each row of indices from ``to_one_hot_indices``."""

    def predict(
        self, df: DataFrame, encoder: TextEncoder, widths: Sequence[int]
    ) -> DataFrame:
        """Add a ``prediction`` column. All category codes must be in range."""
        scored_df = predict_all(df, encoder, [self], widths)
        return scored_df.withColumn("prediction", F.col("predictions")[0]).drop(
            "predictions"
        )

    def condense_text(self, df: DataFrame, encoder: TextEncoder) -> DataFrame:
        """Replace the text columns with the precomputed scalar ``text_term`` used by ``predict_condensed``."""
        input_col, source = encoder.source(df)

        @F.arrow_udf("DOUBLE")
        def text_term(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(terms[:, 0])
                for terms in map(source.projector(self.text_weights[None]), batches)
            )

        return df.withColumn("text_term", text_term(input_col)).drop(*TEXT_COLUMNS)

    def predict_condensed(self, df: DataFrame, widths: Sequence[int]) -> DataFrame:
        @F.arrow_udf("DOUBLE")
        def category_term(*codes: pa.Array) -> pa.Array:
            return pa.array(self.category_term(to_one_hot_indices(codes, widths)))

        return df.withColumn(
            "prediction", F.col("text_term") + category_term(*FEATURE_COLUMNS)
        )


def predict_all(
    df: DataFrame,
    encoder: TextEncoder,
    regressors: Sequence[AdditiveRegressor],
    widths: Sequence[int],
) -> DataFrame:
    """Add a ``predictions`` array with one value per regressor. Encodes each text once and requires no shuffle."""
    input_col, source = encoder.source(df)

    @F.arrow_udf("ARRAY<DOUBLE>")
    def predict(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        text_weights = np.stack([regressor.text_weights for regressor in regressors])
        compute_text_terms = source.projector(text_weights)
        for texts, *codes in batches:
            indices = to_one_hot_indices(codes, widths)
            category_terms = np.column_stack(
                [regressor.category_term(indices) for regressor in regressors]
            )
            yield to_lists(compute_text_terms(texts) + category_terms)

    return df.withColumn("predictions", predict(input_col, *FEATURE_COLUMNS))


def predict_long_format(
    df: DataFrame,
    encoder: TextEncoder,
    regressors: Sequence[AdditiveRegressor],
    widths: Sequence[int],
) -> DataFrame:
    """Return one row per input row and regressor, with the regressor's index (``number``) and ``prediction``."""
    scored_df = predict_all(df, encoder, regressors, widths)
    return scored_df.select(
        *df.columns, F.posexplode("predictions").alias("number", "prediction")
    )

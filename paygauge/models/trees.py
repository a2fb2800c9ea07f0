"""MLlib tree ensembles trained on the text embedding and the three categorical features."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygauge.functions.categories import get_feature_offsets
from paygauge.functions.lookups import complex_literal
from paygauge.models.encoder import TextEncoder
from paygauge.models.linear import compute_category_gram_matrix, fit_ridge
from paygauge.schemas import FEATURE_COLUMNS, TEXT_COLUMNS
from paygauge.settings import RegressorSettings
from paygauge.sources.files import Location

# Maps the configured model name to (estimator class, tree count parameter, model class).
_ENSEMBLES = {
    "random_forest": (RandomForestRegressor, "numTrees", RandomForestRegressionModel),
    "boosted_trees": (GBTRegressor, "maxIter", GBTRegressionModel),
}
_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 100_000


@dataclass(frozen=True)
class TreeRegressor:
    """A fitted tree ensemble.

    Each category code is target-encoded as its additive effect on the training labels; the sum of the three effects
    is also a feature. This orders roles by salary, so one split can separate many, and makes unseen codes neutral.
    """

    kind: ClassVar[str] = "trees"

    name: str
    effects: list[float]
    ensemble: RandomForestRegressionModel | GBTRegressionModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        encoder: TextEncoder,
        widths: Sequence[int],
        settings: RegressorSettings,
    ) -> TreeRegressor:
        estimator_cls, num_trees_param, _ = _ENSEMBLES[settings.model]
        estimator = estimator_cls(
            maxDepth=settings.max_depth,
            maxBins=16,
            minInstancesPerNode=5,
            featureSubsetStrategy="onethird",
            seed=settings.seed,
            **{num_trees_param: settings.trees},
        )
        gram_matrix = compute_category_gram_matrix(train_df, widths)
        effects = fit_ridge(gram_matrix, text_width=0).effects.tolist()
        # MLlib sampling depends on partitioning and row order, so derive both from row_id for reproducibility.
        num_partitions = max(
            _MIN_PARTITIONS, math.ceil(gram_matrix[0, 0] / _ROWS_PER_PARTITION)
        )
        sorted_df = train_df.repartition(num_partitions, "row_id").sortWithinPartitions(
            "row_id"
        )
        features_df = (
            _with_features(encoder.embed(sorted_df), widths, effects)
            .select("features", "label")
            .persist()
        )
        try:
            # Materialize the cache in parallel; MLlib would start with one partition and leave the other cores idle.
            features_df.count()
            return cls(settings.model, effects, estimator.fit(features_df))
        finally:
            features_df.unpersist()

    def predict(
        self, df: DataFrame, encoder: TextEncoder, widths: Sequence[int]
    ) -> DataFrame:
        """Add a ``prediction`` column. All category codes must be in range."""
        return self.predict_condensed(encoder.embed(df), widths).select(
            *df.columns, "prediction"
        )

    def condense_text(self, df: DataFrame, encoder: TextEncoder) -> DataFrame:
        """Replace the text columns with the embedding that ``predict_condensed`` expects."""
        return encoder.embed(df).drop(*TEXT_COLUMNS)

    def predict_condensed(self, df: DataFrame, widths: Sequence[int]) -> DataFrame:
        return self.ensemble.transform(_with_features(df, widths, self.effects)).select(
            *df.columns, "prediction"
        )

    @classmethod
    def load(cls, folder: Location) -> TreeRegressor:
        metadata = (folder / "trees.json").read_json()
        _, _, model_cls = _ENSEMBLES[metadata["name"]]
        return cls(
            metadata["name"],
            metadata["effects"],
            model_cls.load((folder / metadata["folder"]).path),
        )

    def save(self, folder: Location) -> None:
        metadata = {
            "name": self.name,
            "effects": self.effects,
            "folder": f"trees-{uuid.uuid4().hex}",
        }
        self.ensemble.save((folder / metadata["folder"]).path)
        (folder / "trees.json").write_json(metadata)


def _with_features(
    embedded_df: DataFrame, widths: Sequence[int], effects: list[float]
) -> DataFrame:
    lookup = complex_literal(effects, "ARRAY<FLOAT>")
    encoded = [
        lookup[F.col(feature) + offset]
        for feature, offset in zip(FEATURE_COLUMNS, get_feature_offsets(widths))
    ]
    encoded.append(sum(encoded))
    return embedded_df.withColumn(
        "features", array_to_vector(F.concat(F.array(*encoded), "embedding"))
    )

"""Label encoding and one-hot encoding for categorical features."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from paygauge.functions.lookups import lookup_value
from paygauge.schemas import FEATURE_COLUMNS
from paygauge.sources.vocabulary import Vocabulary


def encode(feature: str, vocabulary: Vocabulary) -> Column:
    """Label-encode a feature column. Null and out-of-vocabulary labels map to null."""
    return lookup_value(F.col(feature), vocabulary.codes(feature), "INT")


def get_feature_offsets(widths: Sequence[int]) -> list[int]:
    """Return the start offset of each one-hot encoded feature in the feature vector."""
    return list(accumulate(widths[:-1], initial=0))


def one_hot(code: Column, width: int) -> Column:
    """One-hot encode ``code`` as a float array of length ``width``, or null if it is null or out of range."""
    zero = F.expr("0F")
    one = F.expr("1F")
    index = code.try_cast("int")
    vector = F.concat(
        F.array_repeat(zero, index),
        F.array(one),
        F.array_repeat(zero, width - 1 - index),
    )
    return F.when(code.between(0, width - 1), vector)


def assemble_features(widths: Sequence[int]) -> Column:
    """Concatenate the one-hot encoded experience, employment and role codes into a single vector."""
    return F.concat(
        *(
            one_hot(F.col(feature), width)
            for feature, width in zip(FEATURE_COLUMNS, widths)
        )
    )

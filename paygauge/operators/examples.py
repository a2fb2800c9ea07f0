"""Build labelled training examples from prepared rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygauge.functions.categories import assemble_features
from paygauge.functions.metrics import is_finite
from paygauge.functions.salary import to_target
from paygauge.models.tokenizer import Tokenizer
from paygauge.models.tokenizer_file import FileTokenizer
from paygauge.schemas import FEATURE_COLUMNS
from paygauge.settings import DataSettings


def is_scorable(settings: DataSettings) -> Column:
    """Check that the title and description are non-empty and all three category codes are in the vocabulary."""
    in_range = (
        f"{feature} >= 0 AND {feature} < {width}"
        for feature, width in zip(FEATURE_COLUMNS, settings.widths)
    )
    return F.expr(" AND ".join(["title != ''", "description != ''", *in_range]))


def build_labelled_rows(
    df: DataFrame, settings: DataSettings = DataSettings()
) -> DataFrame:
    """Keep scorable rows with a finite, positive salary and add a ``label`` column."""
    salary = F.col("salary")
    valid_df = df.filter(is_scorable(settings) & is_finite(salary) & (salary > 0))
    return valid_df.withColumn("label", to_target(salary, settings.log_target))


def build_examples(
    df: DataFrame,
    tokenizer: Tokenizer | FileTokenizer,
    settings: DataSettings = DataSettings(),
) -> DataFrame:
    """Build fixed-length inputs for any training framework: token ids, attention mask, one-hot features and label."""
    tokenized_df = tokenizer.tokenize(
        build_labelled_rows(df, settings), settings.max_length
    )
    features = assemble_features(settings.widths).alias("features")
    return tokenized_df.select(
        "row_id", "split", "input_ids", "attention_mask", features, "label"
    )

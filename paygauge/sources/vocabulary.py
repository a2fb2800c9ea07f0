"""Static reference data for cleaning: the category vocabulary and the stop words."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from paygauge.cluster import collect_bounded
from paygauge.schemas import FEATURE_COLUMNS
from paygauge.sources.files import Location

MAX_LABELS = 100_000
MAX_STOP_WORDS = 100_000

# Differences between NLTK's and Spark's English stop words, ignoring entries that cleaned text cannot match:
# NLTK's list omits four modal verbs and includes contraction fragments.
_ENGLISH_STOP_WORD_EXCLUSIONS = "cannot could ought would"
_CONTRACTION_FRAGMENTS = (
    "d ll m o re ve y ain aren couldn didn doesn hadn hasn haven isn ma mightn mustn needn shan shouldn "
    "wasn weren won wouldn"
)


@dataclass(frozen=True)
class Vocabulary:
    """The ordered labels of each feature. Category codes come from these lists, never from the postings."""

    labels: dict[str, list[str]]

    def __post_init__(self) -> None:
        for feature in FEATURE_COLUMNS:
            if not 0 < len(self.labels.get(feature) or ()) <= MAX_LABELS:
                raise ValueError(
                    f"the vocabulary must list 1 to {MAX_LABELS:,} labels for {feature}"
                )

    @classmethod
    def from_table(cls, feature_labels: DataFrame) -> Vocabulary:
        labels_df = feature_labels.filter(
            feature_labels["feature"].isin(*FEATURE_COLUMNS)
        )
        table = collect_bounded(labels_df, len(FEATURE_COLUMNS), "label lists")
        return cls(dict(zip(table["feature"].to_pylist(), table["labels"].to_pylist())))

    @property
    def widths(self) -> tuple[int, ...]:
        return tuple(len(self.labels[feature]) for feature in FEATURE_COLUMNS)

    def codes(self, feature: str) -> dict[str, int]:
        """Map each label to its index. Duplicate labels use the index of their last occurrence."""
        return {label: code for code, label in enumerate(self.labels[feature])}

    def write_json(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).write_json(
            {feature: self.labels[feature] for feature in FEATURE_COLUMNS}
        )


def read_vocabulary_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON object of label lists into the ``(feature, labels)`` schema of ``feature_labels``."""
    schema = ", ".join(f"{feature} ARRAY<STRING>" for feature in FEATURE_COLUMNS)
    wide_df = spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")
    return wide_df.unpivot([], list(FEATURE_COLUMNS), "feature", "labels")


def collect_stop_words(stop_words: DataFrame) -> list[str]:
    """Collect the distinct words in the stop word table, across all languages."""
    table = collect_bounded(stop_words.select("word"), MAX_STOP_WORDS, "stop words")
    return sorted(set(table["word"].drop_null().to_pylist()))


def standard_stop_words() -> list[str]:
    """Return default Russian and English stop words for use without a stop word table. Requires an active session."""
    bundled = {
        word
        for language in ("russian", "english")
        for word in StopWordsRemover.loadDefaultStopWords(language)
    }
    return sorted(
        bundled - set(_ENGLISH_STOP_WORD_EXCLUSIONS.split())
        | set(_CONTRACTION_FRAGMENTS.split())
    )

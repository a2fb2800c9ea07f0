"""Cleaning of raw postings: salary conversion, text normalization and category encoding."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygauge import schemas
from paygauge.functions.categories import encode
from paygauge.functions.salary import (
    convert_currency,
    in_range,
    parse_salary,
    salary_status,
)
from paygauge.functions.text import normalize_text
from paygauge.operators.columns import with_columns_no_pushdown
from paygauge.operators.snapshot import RoleLinks
from paygauge.schemas import FEATURE_COLUMNS, TEXT_COLUMNS
from paygauge.settings import CleaningSettings
from paygauge.sources.tables import Tables
from paygauge.sources.vocabulary import Vocabulary, collect_stop_words

POSTING_FEATURES = ("experience", "employment")


def convert_salaries(
    df: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Replace ``salary`` with its amount in the base currency, or null if it cannot be converted.

    Also adds the original ``salary_text``, the parsed ``low``, ``high`` and ``currency``, ``status`` and ``in_range``.
    """
    text = F.col("salary_text")
    parsed = F.col("_parsed")
    amount = F.col("salary")
    df = with_columns_no_pushdown(
        df.withColumnRenamed("salary", "salary_text"), {"_parsed": parse_salary(text)}
    )
    df = df.select(
        "*", "_parsed.*", convert_currency(parsed, settings.rates).alias("salary")
    )
    validation_columns = {
        "status": salary_status(text, parsed, amount),
        "in_range": in_range(amount, settings),
    }
    return df.withColumns(validation_columns).drop("_parsed")


def filter_plausible_salaries(
    df: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Keep rows whose salary is convertible and not an outlier, replacing ``salary`` with the converted amount."""
    return (
        convert_salaries(df.filter("salary IS NOT NULL"), settings)
        .filter("in_range")
        .select(df.columns)
    )


def require_convertible_salaries(df: DataFrame, settings: CleaningSettings) -> None:
    """Raise ``ValueError`` if any non-null salary cannot be converted."""
    converted_df = convert_salaries(df.filter("salary IS NOT NULL"), settings)
    invalid_row = converted_df.filter("status != 'ok'").drop(*TEXT_COLUMNS).first()
    if invalid_row:
        posting_suffix = f" of posting {invalid_row.id}" if "id" in invalid_row else ""
        raise ValueError(
            f"cannot convert salary {invalid_row.salary_text!r}{posting_suffix}: {invalid_row.status}"
        )


def encode_categories(
    df: DataFrame, vocabulary: Vocabulary, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Replace the category labels in the ``features`` columns with their codes."""
    return df.withColumns(
        {feature: encode(feature, vocabulary) for feature in features}
    )


def clean_texts(df: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Normalize the title and description, replacing empty results with null."""
    cleaned_df = with_columns_no_pushdown(
        df, {name: normalize_text(F.col(name), stop_words) for name in TEXT_COLUMNS}
    )
    return cleaned_df.withColumns(
        {name: F.nullif(F.col(name), F.lit("")) for name in TEXT_COLUMNS}
    )


@dataclass(frozen=True)
class Cleaner:
    """Applies the same vocabulary, stop words and salary rules in both training and serving."""

    vocabulary: Vocabulary
    stop_words: Sequence[str]
    settings: CleaningSettings = CleaningSettings()

    @classmethod
    def from_tables(
        cls, tables: Tables, settings: CleaningSettings = CleaningSettings()
    ) -> Cleaner:
        vocabulary = Vocabulary.from_table(tables.read("feature_labels"))
        return cls(vocabulary, collect_stop_words(tables.read("stop_words")), settings)

    def clean_raw(self, raw_df: DataFrame) -> DataFrame:
        """Build the clean stage from the raw stage, keeping any ids. Outliers are dropped before text cleaning."""
        valid_df = clean_texts(
            filter_plausible_salaries(raw_df, self.settings), self.stop_words
        )
        columns = [
            name
            for name in schemas.column_names(schemas.CLEAN_SCHEMA)
            if name in raw_df.columns
        ]
        return encode_categories(valid_df, self.vocabulary).select(columns)

    def clean_fields(self, postings: DataFrame) -> DataFrame:
        """Clean the text columns and encode the categories of postings, leaving the salary unchanged."""
        return encode_categories(
            clean_texts(postings, self.stop_words), self.vocabulary, POSTING_FEATURES
        )

    def clean_priced(self, converted_df: DataFrame, links: RoleLinks) -> DataFrame:
        """Clean postings whose salary is already converted, preserving their other columns.

        Role links are joined last, so each posting is cleaned once regardless of how many roles it has.
        """
        return encode_categories(
            links.attach(self.clean_fields(converted_df)), self.vocabulary, ["role"]
        )

    def clean_postings(self, postings: DataFrame, links: RoleLinks) -> DataFrame:
        """Clean source postings directly, without an intermediate raw stage."""
        return self.clean_priced(
            filter_plausible_salaries(postings, self.settings), links
        )

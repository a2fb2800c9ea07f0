"""Data quality and salary reports for job postings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paygauge.cluster import new_scratch_path
from paygauge.operators.cleaning import Cleaner, filter_plausible_salaries
from paygauge.operators.snapshot import RoleLinks, filter_by_publication_date
from paygauge.queries.defaults import CUTOFF, read_postings_with_salary, stop_words
from paygauge.reports import market, quality
from paygauge.sources.tables import Tables, materialize_to_parquet
from paygauge.sources.vocabulary import Vocabulary

# The first day of each month from January 2024 to July 2025.
MONTHLY_CUTOFFS = [
    dt.date(2024 + month // 12, month % 12 + 1, 1) for month in range(19)
]


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each label in the snapshot, including out-of-vocabulary and unused labels."""
    tables = Tables(spark, data_dir)
    vocabulary = Vocabulary.from_table(tables.read("feature_labels"))
    return quality.vocabulary_coverage(
        tables.read("vacancy"), RoleLinks.from_tables(tables), vocabulary, CUTOFF
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and postings at each pipeline stage, from the source to valid clean rows."""
    tables = Tables(spark, data_dir)
    links = RoleLinks.from_tables(tables)
    cleaner = Cleaner.from_tables(tables)
    return quality.stage_counts(tables.read_spread("vacancy"), links, cleaner, CUTOFF)


def rejected_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine postings excluded from the clean stage, each with its rejection reason."""
    rejected_df = quality.rejected_postings(
        Tables(spark, data_dir).read("vacancy"), CUTOFF
    )
    return materialize_to_parquet(rejected_df, new_scratch_path(spark, "quarantine"))


def text_cleaning_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the texts each cleaning rule changes or empties, with character counts before and after."""
    tables = Tables(spark, data_dir)
    return quality.text_cleaning_effects(
        tables.read_spread("vacancy"), stop_words(tables)
    )


def text_cleaning_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every text after each cleaning rule, to trace which rule dropped or merged words."""
    tables = Tables(spark, data_dir)
    return quality.cleaning_trace(tables.read_spread("vacancy"), stop_words(tables))


def role_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate or orphaned role links by posting ID."""
    tables = Tables(spark, data_dir)
    return quality.role_link_audit(
        tables.read("vacancy"), RoleLinks.from_tables(tables)
    )


def salary_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact salary deciles used to stratify the split."""
    tables = Tables(spark, data_dir)
    return market.salary_deciles(
        read_postings_with_salary(tables), RoleLinks.from_tables(tables)
    )


def approx_salary_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary decile boundaries without a global sort."""
    tables = Tables(spark, data_dir)
    return market.approx_salary_deciles(
        read_postings_with_salary(tables), RoleLinks.from_tables(tables)
    )


def salary_by_role_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary quartiles and mean salary by role and experience level."""
    tables = Tables(spark, data_dir)
    vocabulary = Vocabulary.from_table(tables.read("feature_labels"))
    return market.salary_by_role_experience(
        read_postings_with_salary(tables), RoleLinks.from_tables(tables), vocabulary
    )


def approx_monthly_pay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly pay bands per role to monitor drift from the training data."""
    tables = Tables(spark, data_dir)
    vocabulary = Vocabulary.from_table(tables.read("feature_labels"))
    return market.monthly_pay_bands(
        read_postings_with_salary(tables, cutoff=None),
        RoleLinks.from_tables(tables),
        vocabulary,
    )


def currency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize salary conversion and outlier counts by currency."""
    return market.currency_profile(Tables(spark, data_dir).read("vacancy"))


def word_salary_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words associated with higher or lower salaries."""
    tables = Tables(spark, data_dir)
    salaried_df = filter_plausible_salaries(
        filter_by_publication_date(tables.read_spread("vacancy"), CUTOFF)
    )
    return market.word_salary_signal(salaried_df, stop_words(tables))


def cutoff_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare snapshot row counts and salary statistics across monthly cutoffs."""
    tables = Tables(spark, data_dir)
    return market.cutoff_comparison(
        tables.read("vacancy"), RoleLinks.from_tables(tables), MONTHLY_CUTOFFS
    )

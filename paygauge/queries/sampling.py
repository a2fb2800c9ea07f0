"""Queries for dataset splitting, batch assignment and split diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paygauge.cluster import checkpoint
from paygauge.operators import batching, splitting
from paygauge.operators.examples import build_labelled_rows
from paygauge.operators.snapshot import RoleLinks
from paygauge.queries.defaults import SETTINGS, read_postings_with_salary
from paygauge.reports import sets
from paygauge.sources.tables import Tables


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 30% of the prepared rows, stratified by role."""
    df = Tables(spark, data_dir).read("split_rows").select("row_id", "role")
    return splitting.stratified_holdout(
        df, "role", ["row_id"], SETTINGS.split.holdout_fraction
    )


def split_by_vacancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an exact stratified split grouped by posting, so a posting's text cannot leak across splits."""
    tables = Tables(spark, data_dir)
    postings = RoleLinks.from_tables(tables).with_row_count(
        read_postings_with_salary(tables).select("id", "salary")
    )
    return splitting.split_by_salary(checkpoint(postings), ["id"])


def approx_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split postings approximately 70/15/15, keeping assignments stable as the snapshot grows."""
    postings = read_postings_with_salary(Tables(spark, data_dir))
    return postings.select("id", "salary", splitting.stable_split("id").alias("split"))


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the category distribution and mean salaries of each split."""
    return sets.split_balance(Tables(spark, data_dir).read("split_rows"))


def split_shared_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure leakage from row-level splitting, where a posting's rows appear in multiple splits."""
    return sets.split_leakage(Tables(spark, data_dir).read("split_rows"))


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to complete batches, reshuffling for every epoch."""
    train_df = _read_split(spark, data_dir, "train")
    settings = SETTINGS.training
    return batching.training_batches(
        train_df, settings.epochs, settings.batch_size, settings.seed
    )


def validation_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign validation rows to batches in ``row_id`` order, keeping the final partial batch."""
    return batching.ordered_batches(
        _read_split(spark, data_dir, "val"), SETTINGS.training.batch_size
    )


def evaluation_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign test rows to the shuffled batches over which the test loss is averaged."""
    test_df = _read_split(spark, data_dir, "test")
    settings = SETTINGS.training
    return batching.shuffled_batches(test_df, settings.batch_size, settings.seed)


def _read_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    labelled_df = build_labelled_rows(Tables(spark, data_dir).read("split_rows"))
    return labelled_df.filter(labelled_df["split"] == split)

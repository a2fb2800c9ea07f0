"""Data preparation queries that turn source postings into validated dataset splits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygauge import schemas
from paygauge.cluster import new_scratch_path
from paygauge.functions import text
from paygauge.functions.categories import assemble_features
from paygauge.operators import cleaning
from paygauge.operators.snapshot import RoleLinks, snapshot
from paygauge.plans import prepare
from paygauge.plans.incremental import CleanStore, SnapshotStore
from paygauge.queries.defaults import CUTOFF, SETTINGS, stop_words
from paygauge.sources.csv_files import read_csv, write_csv, write_splits
from paygauge.sources.tables import Tables
from paygauge.sources.vocabulary import Vocabulary, read_vocabulary_json


def ingest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pre-cutoff postings that have a salary to the raw stage, one row per role link."""
    raw_path = new_scratch_path(spark, "raw")
    prepare.ingest(Tables(spark, data_dir), CUTOFF, raw_path)
    return prepare.read_raw(spark, raw_path)


def preprocess_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean stage: normalized text, category codes and salaries in BYR, with outliers removed."""
    return prepare.read_clean(spark, _write_clean_stage(Tables(spark, data_dir)))


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean stage as train, val and test splits of exact size, stratified by salary decile."""
    clean_path = _write_clean_stage(Tables(spark, data_dir))
    return prepare.split(
        spark, clean_path, SETTINGS.split, new_scratch_path(spark, "sets")
    )


def validate_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prepared splits as CSV and validate each split's files against the clean schema."""
    splits_df = (
        Tables(spark, data_dir)
        .read_spread("split_rows")
        .filter(F.col("split").isin(*schemas.SPLITS))
    )
    return prepare.validate(
        spark, write_splits(splits_df, new_scratch_path(spark, "sets"))
    )


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that fail validation in each prepared row, and write valid and invalid rows separately."""
    validated_df = prepare.quarantine_invalid(
        Tables(spark, data_dir).read("split_rows"), new_scratch_path(spark, "rows")
    )
    return validated_df.select("row_id", "split", "errors", "valid")


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, preprocess, split and validate as one restartable job."""
    source = prepare.Source.from_tables(Tables(spark, data_dir))
    return prepare.prepare(source, CUTOFF, new_scratch_path(spark, "dataset")).rows


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each posting's title and description to lowercase words without markup, URLs or stop words."""
    tables = Tables(spark, data_dir)
    stop_list = stop_words(tables)
    normalized_cols = (
        text.normalize_text(F.col(name), stop_list).alias(name)
        for name in ("title", "description")
    )
    return tables.read_spread("vacancy").select("id", *normalized_cols)


def parse_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each posting's salary and convert it to BYR, reporting the reason for any failure."""
    converted_df = cleaning.convert_salaries(Tables(spark, data_dir).read("vacancy"))
    return converted_df.select(
        "id", "status", "low", "high", "currency", "salary", "in_range"
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the vocabulary as JSON, then reload it to build category codes and one-hot features for the snapshot."""
    tables = Tables(spark, data_dir)
    path = f"{new_scratch_path(spark, 'vocabulary')}/vocabulary.json"
    Vocabulary.from_table(tables.read("feature_labels")).write_json(spark, path)
    vocabulary = Vocabulary.from_table(read_vocabulary_json(spark, path))
    raw_df = snapshot(tables.read("vacancy"), RoleLinks.from_tables(tables), CUTOFF)
    features = assemble_features(vocabulary.widths).alias("features")
    return cleaning.encode_categories(raw_df, vocabulary).select(
        "id", "role_id", *schemas.FEATURE_COLUMNS, features
    )


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all postings to CSV and read them back. Empty strings become null; other values are unchanged."""
    path = new_scratch_path(spark, "postings")
    write_csv(Tables(spark, data_dir).read_spread("vacancy"), path)
    return read_csv(spark, path, schemas.TABLE_SCHEMAS["vacancy"])


def advance_snapshot_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot as of three months before the cutoff, then advance it with monthly incremental loads."""
    tables = Tables(spark, data_dir)
    postings = tables.read("vacancy")
    links = RoleLinks.from_tables(tables)
    store = SnapshotStore(spark, new_scratch_path(spark, "snapshot"))
    for cutoff in (
        dt.date(2024, 10, 1),
        dt.date(2024, 11, 1),
        dt.date(2024, 12, 1),
        CUTOFF,
    ):
        store.advance(postings, links, cutoff)
    return store.read()


def refresh_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean stage, then refresh it incrementally by cleaning only the re-fetched postings."""
    tables = Tables(spark, data_dir)
    cleaner = cleaning.Cleaner.from_tables(tables)
    links = RoleLinks.from_tables(tables)
    store = CleanStore(spark, new_scratch_path(spark, "clean"), cleaner, links, CUTOFF)
    store.start_from(tables.read_spread("vacancy"))
    store.refresh(tables.read("vacancy_updates"))
    return store.read()


def _write_clean_stage(tables: Tables) -> str:
    raw_path = new_scratch_path(tables.spark, "raw")
    clean_path = new_scratch_path(tables.spark, "clean")
    prepare.ingest(tables, CUTOFF, raw_path)
    prepare.preprocess(
        tables.spark, raw_path, cleaning.Cleaner.from_tables(tables), clean_path
    )
    return clean_path

"""Queries for building model inputs, and for scoring and evaluation with saved checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygauge.cluster import new_scratch_path
from paygauge.models.head import Head
from paygauge.models.model import SalaryModel
from paygauge.models.tokenizer import Tokenizer
from paygauge.operators import examples
from paygauge.operators.cleaning import Cleaner
from paygauge.operators.estimates import Estimator
from paygauge.operators.snapshot import RoleLinks, filter_by_publication_date
from paygauge.plans import studies
from paygauge.plans.estimate import estimate_missing
from paygauge.plans.evaluate import evaluate
from paygauge.queries import defaults
from paygauge.queries.defaults import CUTOFF, SETTINGS
from paygauge.reports import sets
from paygauge.sources.tables import Tables, materialize_to_parquet
from paygauge.sources.tracking import Experiment


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each prepared row's text into 256 subword token ids and an attention mask."""
    tables = Tables(spark, data_dir)
    tokenizer = Tokenizer.from_table(tables.read("word_pieces"))
    tokenized_df = tokenizer.tokenize(
        tables.read_spread("split_rows"), SETTINGS.data.max_length
    )
    return tokenized_df.select("row_id", "input_ids", "attention_mask")


def build_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write model-ready examples by split: token ids, attention mask, one-hot features and log salary."""
    tables = Tables(spark, data_dir)
    df = examples.build_examples(
        tables.read_spread("split_rows"),
        Tokenizer.from_table(tables.read("word_pieces")),
    )
    return materialize_to_parquet(df, new_scratch_path(spark, "examples"), set="split")


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report truncation, padding and unknown token counts for each candidate sequence length."""
    tables = Tables(spark, data_dir)
    return sets.token_length_profile(
        tables.read_spread("split_rows"),
        Tokenizer.from_table(tables.read("word_pieces")),
    )


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each prepared text by mean pooling its token vectors, and write the result to Parquet."""
    tables = Tables(spark, data_dir)
    embeddings_df = defaults.encoder(tables).embed(tables.read_spread("split_rows"))
    return materialize_to_parquet(
        embeddings_df.select("row_id", "embedding"),
        new_scratch_path(spark, "embeddings"),
    )


def embed_with_pretrained_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each prepared text's embedding: a pretrained transformer's last hidden state for the first token."""
    tables = Tables(spark, data_dir)
    embeddings_df = defaults.load_transformer(tables).embed(
        tables.read_spread("split_rows")
    )
    return materialize_to_parquet(
        embeddings_df.select("row_id", "embedding"),
        new_scratch_path(spark, "embeddings"),
    )


def score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest checkpoint's prediction and salary estimate in BYR for every example."""
    tables = Tables(spark, data_dir)
    scored_df = SalaryModel.from_tables(tables).score(defaults.examples(tables))
    return scored_df.select("row_id", "split", "label", "prediction", "estimate")


def validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics for every saved checkpoint and flag the best epoch."""
    tables = Tables(spark, data_dir)
    heads = Head.read_all(tables.read("head_checkpoints"))
    examples_df = defaults.examples(tables)
    encoder = defaults.encoder(tables)
    return studies.validation_curve(
        examples_df, encoder, heads, SETTINGS.training.batch_size
    )


def evaluate_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest checkpoint on the test split and log the metrics and model to a new run."""
    tables = Tables(spark, data_dir)
    model = SalaryModel.from_tables(tables)
    run = Experiment(spark, new_scratch_path(spark, "tracking"), "evaluation").run()
    metrics_df = evaluate(defaults.examples(tables), model, run)
    return metrics_df.select(
        F.lit(model.regressor.epoch).cast("bigint").alias("epoch"), "*"
    )


def estimate_missing_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write salary estimates for postings with no advertised salary."""
    tables = Tables(spark, data_dir)
    return estimate_missing(
        tables, SalaryModel.from_tables(tables), new_scratch_path(spark, "estimates")
    )


def offer_versus_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare advertised salaries with model estimates for postings published on or after the cutoff."""
    tables = Tables(spark, data_dir)
    estimator = Estimator(Cleaner.from_tables(tables), SalaryModel.from_tables(tables))
    postings_df = filter_by_publication_date(
        tables.read_spread("vacancy"), since=CUTOFF
    )
    return estimator.compare_offers(postings_df, RoleLinks.from_tables(tables))

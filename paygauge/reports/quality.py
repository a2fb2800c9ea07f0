"""Data quality reports on which records are dropped or altered during preparation, and why."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paygauge.functions.categories import encode, get_feature_offsets
from paygauge.functions.text import clean_words, cleaning_rules
from paygauge.operators.cleaning import POSTING_FEATURES, Cleaner, convert_salaries
from paygauge.operators.columns import with_columns_no_pushdown, stack
from paygauge.operators.snapshot import (
    RoleLinks,
    filter_by_publication_date,
    salaried,
    with_date,
)
from paygauge.schemas import FEATURE_COLUMNS, TEXT_COLUMNS
from paygauge.settings import CleaningSettings
from paygauge.sources.tables import create_local_dataframe
from paygauge.sources.vocabulary import Vocabulary


def vocabulary_codes(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """List every label with its ``code``, its feature's ``width`` and its feature vector index (``slot``)."""
    rows = [
        (feature, label, code, width, offset + code)
        for feature, width, offset in zip(
            FEATURE_COLUMNS, vocabulary.widths, get_feature_offsets(vocabulary.widths)
        )
        for label, code in vocabulary.codes(feature).items()
    ]
    return create_local_dataframe(
        spark, rows, "feature STRING, label STRING, code INT, width INT, slot INT"
    )


def vocabulary_coverage(
    postings_df: DataFrame, links: RoleLinks, vocabulary: Vocabulary, cutoff: dt.date
) -> DataFrame:
    """Count the snapshot's rows and postings per label, including out-of-vocabulary and unused labels."""
    role_counts_df = (
        links.named().groupBy("id", "role").agg(F.count("*").alias("links"))
    )
    df = salaried(filter_by_publication_date(postings_df, cutoff)).join(
        role_counts_df, "id", "left"
    )
    # The join yields one row per posting and role name. Flag the first so the other two features count a posting once.
    df = df.withColumn(
        "is_first", F.row_number().over(Window.partitionBy("id").orderBy("role")) == 1
    )
    observed_df = df.select(
        stack(
            {
                "feature": f"'{feature}'",
                "label": feature,
                "row_count": "coalesce(links, 1)",
                "postings": "is_first" if feature in POSTING_FEATURES else "true",
            }
            for feature in FEATURE_COLUMNS
        )
    )
    vocabulary_df = vocabulary_codes(postings_df.sparkSession, vocabulary).withColumn(
        "row_count", F.lit(0)
    )
    return (
        observed_df.unionByName(vocabulary_df, allowMissingColumns=True)
        .groupBy("feature", "label")
        .agg(
            F.max("code").alias("code"),
            F.sum("row_count").alias("row_count"),
            F.count_if("postings").alias("postings"),
        )
    )


def stage_counts(
    postings_df: DataFrame, links: RoleLinks, cleaner: Cleaner, cutoff: dt.date
) -> DataFrame:
    """Count the rows and postings remaining after each stage, in a single scan and without exploding role links."""
    is_complete = F.col("in_range")
    for feature in POSTING_FEATURES:
        is_complete &= encode(feature, cleaner.vocabulary).isNotNull()
    for text_column in reversed(TEXT_COLUMNS):
        is_complete &= (
            F.array_size(clean_words(F.col(text_column), cleaner.stop_words)) > 0
        )
    is_before_cutoff = F.col("date") < cutoff
    flags_df = convert_salaries(with_date(postings_df), cleaner.settings).select(
        "id",
        is_before_cutoff.alias("dated"),
        (is_before_cutoff & (F.col("status") != "missing")).alias("salaried"),
        (is_before_cutoff & (F.col("status") == "ok")).alias("converted"),
        (is_before_cutoff & F.col("in_range")).alias("clean"),
        (is_before_cutoff & is_complete).alias("complete"),
    )
    links_by_posting = links.coded(cleaner.vocabulary).groupBy("id")
    link_counts_df = links_by_posting.agg(
        F.count("*").alias("links"), F.count("role").alias("coded_links")
    )

    # Stage name -> (posting filter condition, row count per posting).
    stages = {
        "source": ("true", "1"),
        "dated": ("dated", "1"),
        "salaried": ("salaried", "1"),
        "raw": ("salaried", "coalesce(links, 1)"),
        "converted": ("converted", "coalesce(links, 1)"),
        "clean": ("clean", "coalesce(links, 1)"),
        "valid": ("complete AND coded_links > 0", "coded_links"),
    }
    return flags_df.join(link_counts_df, "id", "left").select(
        stack(
            {
                "stage_no": str(stage_no),
                "stage": f"'{stage}'",
                "row_count": f"coalesce(sum({rows_per_posting}) FILTER (WHERE {condition}), 0)",
                "postings": f"count_if({condition})",
            }
            for stage_no, (stage, (condition, rows_per_posting)) in enumerate(
                stages.items(), start=1
            )
        )
    )


def rejected_postings(
    postings_df: DataFrame,
    cutoff: dt.date,
    settings: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Return the postings that produce no clean rows, with the first matching rejection ``reason``."""
    reason = (
        F.when(F.col("date").isNull(), "bad_date")
        .when(F.col("date") >= cutoff, "not_before_cutoff")
        .when(F.col("status") != "ok", F.col("status"))
        .when(F.col("salary") <= settings.min_salary, "too_low")
        .when(F.col("salary") >= settings.max_salary, "too_high")
    )
    flagged_df = with_columns_no_pushdown(
        convert_salaries(with_date(postings_df), settings), {"reason": reason}
    )
    return flagged_df.filter("reason IS NOT NULL").selectExpr(
        "id", "published_at", "salary_text AS salary", "reason"
    )


def cleaning_trace(postings_df: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return one row per posting and text ``field``, with the ``raw`` text and a column for each rule's output."""
    trace_df = postings_df.unpivot("id", list(TEXT_COLUMNS), "field", "raw")
    previous_column = "raw"
    for name, rule in cleaning_rules(stop_words).items():
        trace_df = trace_df.withColumn(name, rule(F.col(previous_column)))
        previous_column = name
    return trace_df


def text_cleaning_effects(
    postings_df: DataFrame, stop_words: Sequence[str]
) -> DataFrame:
    """Count changed and emptied texts, and characters before and after, per text field and cleaning rule."""
    # A placeholder posting with null text ensures that empty input still produces a report. It affects no counts.
    placeholder_df = postings_df.sparkSession.range(1, numPartitions=1)
    trace_df = cleaning_trace(
        postings_df.unionByName(placeholder_df, allowMissingColumns=True), stop_words
    )
    steps = trace_df.columns[2:]
    step_pairs = list(zip(steps, steps[1:]))
    stats_df = trace_df.selectExpr(
        "field",
        *(f"coalesce(char_length({step}), 0) AS {step}_chars" for step in steps),
        *(f"{before} != {after} AS {after}_changed" for before, after in step_pairs),
    )
    return stats_df.groupBy("field").agg(
        stack(
            {
                "rule_no": str(rule_no),
                "changed_texts": f"count_if({after}_changed)",
                "emptied_texts": f"count_if({before}_chars > 0 AND {after}_chars = 0)",
                "chars_before": f"sum({before}_chars)",
                "chars_after": f"sum({after}_chars)",
            }
            for rule_no, (before, after) in enumerate(step_pairs, start=1)
        )
    )


def role_link_audit(postings_df: DataFrame, links: RoleLinks) -> DataFrame:
    """Return the posting ids with orphaned links, no links, duplicate links or links without a role name."""
    counts_df = (
        links.named()
        .groupBy("id", "role_id")
        .agg(F.count("*").alias("links"), F.count("role").alias("named"))
    )
    return (
        counts_df.unionByName(
            postings_df.selectExpr("id", "0L AS links", "0L AS named"),
            allowMissingColumns=True,
        )
        .groupBy("id")
        .agg(
            F.expr("bool_or(links = 0) AS has_posting"),
            F.expr("sum(links) AS links"),
            F.expr("sum(greatest(links - 1, 0)) AS repeated_links"),
            F.expr("sum(links - named) AS nameless_links"),
        )
        .filter(
            "NOT has_posting OR links = 0 OR repeated_links > 0 OR nameless_links > 0"
        )
    )

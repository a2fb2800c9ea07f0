"""Salary statistics for job postings.

A posting produces one clean row per role link, so most of these reports weight it by its link
count, which avoids exploding the links or reading the text columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygauge.functions.lookups import complex_literal, lookup_value
from paygauge.functions.salary import in_range
from paygauge.functions.text import clean_words
from paygauge.operators.cleaning import convert_salaries, encode_categories
from paygauge.operators.quantiles import (
    MEDIAN,
    summarize_bins,
    mean_value,
    quantile,
    rank_values,
)
from paygauge.operators.snapshot import RoleLinks, filter_by_publication_date, salaried
from paygauge.settings import CleaningSettings
from paygauge.sources.tables import create_local_dataframe
from paygauge.sources.vocabulary import Vocabulary

DECILES = 10
# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
DECILE_ACCURACY = 10_000
BAND_ACCURACY = 1_000


def salary_deciles(salaries_df: DataFrame, links: RoleLinks) -> DataFrame:
    """Compute the exact edges and clean row count of each salary decile, for postings with in-range salaries."""
    ranked_df = rank_values(
        links.with_row_count(salaries_df), "salary", weight="row_count"
    )
    return (
        summarize_bins(ranked_df, "salary", DECILES)
        .selectExpr("edges", "posexplode(sizes) AS (bin, row_count)")
        .selectExpr(
            "bin AS salary_bin",
            "edges[bin] AS lower_edge",
            "edges[bin + 1] AS upper_edge",
            "row_count",
        )
    )


def approx_salary_deciles(salaries_df: DataFrame, links: RoleLinks) -> DataFrame:
    """Approximate the inner decile edges with a sketch whose size is independent of salary cardinality."""
    probabilities = [decile / DECILES for decile in range(1, DECILES)]
    quantiles_df = links.attach_ids(salaries_df.select("id", "salary")).agg(
        F.percentile_approx("salary", probabilities, DECILE_ACCURACY).alias("edges"),
        F.count("*").alias("row_count"),
    )
    edges_df = quantiles_df.select(
        F.posexplode("edges").alias("number", "edge"), "row_count"
    )
    return edges_df.selectExpr("number + 1 AS decile", "edge", "row_count")


def _explode_roles(
    salaries_df: DataFrame, links: RoleLinks, vocabulary: Vocabulary
) -> DataFrame:
    return salaries_df.join(links.code_sets(vocabulary), "id").withColumn(
        "role", F.explode("roles")
    )


def salary_by_role_experience(
    salaries_df: DataFrame, links: RoleLinks, vocabulary: Vocabulary
) -> DataFrame:
    """Compute mean salary and exact quartiles by role and experience; a posting counts once per distinct role."""
    encoded_df = encode_categories(salaries_df, vocabulary, ["experience"]).filter(
        "experience IS NOT NULL"
    )
    quartiles = {"p25": Fraction(1, 4), "median": MEDIAN, "p75": Fraction(3, 4)}
    return (
        rank_values(
            _explode_roles(encoded_df, links, vocabulary),
            "salary",
            by=["role", "experience"],
        )
        .groupBy("role", "experience")
        .agg(
            complex_literal(vocabulary.labels["role"], "ARRAY<STRING>")[
                F.col("role")
            ].alias("role_name"),
            F.sum("copies").alias("postings"),
            mean_value("salary").alias("mean_salary"),
            *(quantile("salary", q).alias(name) for name, q in quartiles.items()),
        )
    )


def monthly_pay_bands(
    salaries_df: DataFrame, links: RoleLinks, vocabulary: Vocabulary
) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th salary percentiles by month and role."""
    percentiles = F.percentile_approx("salary", [0.1, 0.5, 0.9], BAND_ACCURACY)
    return (
        _explode_roles(salaries_df, links, vocabulary)
        .groupBy(F.trunc("date", "month").alias("month"), "role")
        .agg(F.count("*").alias("postings"), percentiles.alias("band"))
        .selectExpr(
            "month",
            "role",
            "postings",
            "band[0] AS p10",
            "band[1] AS p50",
            "band[2] AS p90",
        )
    )


def currency_profile(
    postings_df: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Count salaries removed as outliers per currency. Mostly high or low outliers suggest a wrong exchange rate."""
    df = convert_salaries(salaried(postings_df), settings).filter(
        "currency IS NOT NULL"
    )
    ranked_df = rank_values(
        df,
        "salary",
        by=["currency"],
        aggregates=[F.expr("count_if(low != high) AS ranges")],
    )
    salary = F.col("salary")
    conditions = {
        "too_low": salary <= settings.min_salary,
        "kept": in_range(salary, settings),
        "too_high": salary >= settings.max_salary,
    }
    return ranked_df.groupBy("currency").agg(
        lookup_value(F.col("currency"), settings.rates, "DOUBLE").alias("rate"),
        F.sum("copies").alias("postings"),
        F.sum("ranges").alias("ranges"),
        *(
            F.sum(F.when(condition, F.col("copies")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
        quantile("salary", MEDIAN).alias("median_salary"),
    )


def word_salary_signal(
    salaries_df: DataFrame, stop_words: Sequence[str], min_postings: int = 20
) -> DataFrame:
    """Compute mean salary and ``lift`` over the overall mean for each word in at least ``min_postings`` postings."""
    # Tags, URLs and words never span a newline, so both text columns can be concatenated and cleaned in one pass.
    words = F.array_distinct(
        clean_words(F.concat_ws("\n", "title", "description"), stop_words)
    )
    return (
        salaries_df.select(F.explode(words).alias("word"), "salary")
        .groupBy("word")
        .agg(F.count("*").alias("postings"), F.avg("salary").alias("mean_salary"))
        .filter(F.col("postings") >= min_postings)
        .withColumn(
            "lift", F.col("mean_salary") / salaries_df.agg(F.avg("salary")).scalar()
        )
    )


def cutoff_comparison(
    df: DataFrame,
    links: RoleLinks,
    cutoffs: Sequence[dt.date],
    settings: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Compute raw and clean stage counts and salary statistics for the postings at each cutoff date.

    Postings are pre-aggregated by salary and by the earliest cutoff that includes them. Only the aggregated
    counts are exploded across the later cutoffs.
    """
    cutoffs = sorted(set(cutoffs))
    cutoff_dates = complex_literal(
        [cutoff.isoformat() for cutoff in cutoffs], "ARRAY<DATE>"
    )
    converted_df = convert_salaries(
        salaried(filter_by_publication_date(df, cutoffs[-1])), settings
    ).select(
        "id",
        F.array_size(
            F.filter(cutoff_dates, lambda cutoff: cutoff <= F.col("date"))
        ).alias("first"),
        F.when(F.col("in_range"), F.col("salary")).alias("salary"),
    )
    counts_df = (
        links.with_row_count(converted_df)
        .groupBy("first", "salary")
        .agg(F.sum("row_count").alias("row_count"), F.count("*").alias("postings"))
        .selectExpr(
            "*",
            f"explode(sequence(first, {len(cutoffs) - 1})) AS number",
            "salary IS NOT NULL AS clean",
        )
    )
    ranked_df = rank_values(
        counts_df,
        "salary",
        ["number", "clean"],
        "row_count",
        [F.sum("postings").alias("postings")],
    )
    stats_df = ranked_df.groupBy("number", "clean").agg(
        F.sum("copies").alias("row_count"),
        F.sum("postings").alias("postings"),
        mean_value("salary").alias("mean_salary"),
        quantile("salary", MEDIAN).alias("median_salary"),
    )
    cutoffs_df = create_local_dataframe(
        df.sparkSession, enumerate(cutoffs), "number INT, cutoff DATE"
    )
    return (
        cutoffs_df.join(stats_df, "number", "left")
        .groupBy("cutoff")
        .agg(
            F.expr("coalesce(sum(row_count), 0) AS raw_rows"),
            F.expr("sum(IF(clean, row_count, 0)) AS clean_rows"),
            F.expr("sum(IF(clean, postings, 0)) AS clean_postings"),
            F.max("mean_salary").alias("mean_salary"),
            F.max("median_salary").alias("median_salary"),
        )
    )

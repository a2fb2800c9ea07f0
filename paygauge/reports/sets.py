"""Balance, leakage and token length reports for the train, val and test splits."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygauge.functions.metrics import is_finite
from paygauge.models.tokenizer import UNKNOWN, Tokenizer
from paygauge.operators.columns import stack
from paygauge.schemas import FEATURE_COLUMNS, SPLITS


def split_balance(df: DataFrame) -> DataFrame:
    """Compute each split's row share and mean salary per category code, with zero counts for missing codes."""
    splits_df = df.filter(F.col("split").isin(*SPLITS))
    category_stats_df = (
        splits_df.withColumn(
            "salary", F.when(is_finite(F.col("salary")), F.col("salary"))
        )
        .withColumnRenamed("split", "member")
        .unpivot(["member", "salary"], list(FEATURE_COLUMNS), "feature", "code")
        .groupBy("feature", "code")
        .agg(
            stack(
                {
                    "split": f"'{split}'",
                    "row_count": f"count_if(member = '{split}')",
                    "mean_salary": f"avg(salary) FILTER (WHERE member = '{split}')",
                }
                for split in SPLITS
            )
        )
    )
    split_sizes_df = splits_df.groupBy("split").agg(F.count("*").alias("size"))
    return category_stats_df.join(split_sizes_df, "split", "left").selectExpr(
        "split",
        "feature",
        "code",
        "row_count",
        "row_count / size AS share",
        "mean_salary",
    )


def split_leakage(df: DataFrame) -> DataFrame:
    """For each ordered pair of splits, count the rows and postings of the first that leak into the second."""
    counts_df = df.groupBy("vacancy_id").agg(
        *(F.expr(f"count_if(split = '{name}') AS {name}") for name in SPLITS)
    )
    return counts_df.select(
        stack(
            {
                "split": f"'{split}'",
                "other_split": f"'{other_split}'",
                "row_count": f"coalesce(sum({split}), 0)",
                "shared_rows": f"coalesce(sum({split}) FILTER (WHERE {other_split} > 0), 0)",
                "shared_postings": f"count_if({split} > 0 AND {other_split} > 0)",
            }
            for split, other_split in permutations(SPLITS, 2)
        )
    )


def token_length_profile(
    df: DataFrame,
    tokenizer: Tokenizer,
    max_lengths: Sequence[int] = (64, 128, 256, 512),
) -> DataFrame:
    """Report truncation, padding and unknown tokens per candidate ``max_length``, tokenizing each full text once."""
    token_limits = [length - 2 for length in max_lengths]
    unknown_id = tokenizer.id_of(UNKNOWN)
    token_counts_df = tokenizer.with_pieces(df).selectExpr(
        "size(pieces) AS total",
        *(
            f"size(array_remove(slice(pieces, 1, {limit}), {unknown_id}L)) AS known_{limit}"
            for limit in token_limits
        ),
    )
    return token_counts_df.select(
        stack(
            {
                "max_length": str(limit + 2),
                "row_count": "count(*)",
                "truncated_rows": f"count_if(total > {limit})",
                "total_pieces": "coalesce(sum(total), 0)",
                "kept_pieces": f"coalesce(sum(least(total, {limit})), 0)",
                "unknown_pieces": f"coalesce(sum(least(total, {limit}) - known_{limit}), 0)",
                "padding_slots": f"coalesce(sum(greatest({limit} - total, 0)), 0)",
            }
            for limit in token_limits
        )
    )

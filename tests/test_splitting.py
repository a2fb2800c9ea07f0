"""Test that dataset splits are complete, exactly sized, stratified and reproducible."""

import math
from collections import Counter
from fractions import Fraction

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paygauge.operators import splitting
from paygauge.operators.splitting import (
    allocate_split_quotas,
    split_by_salary,
    stable_split,
    stratified_holdout,
)
from paygauge.plans import prepare
from paygauge.queries import postings_sql, preparation, sampling
from paygauge.schemas import CLEAN_SCHEMA
from paygauge.settings import SplitSettings
from paygauge.sources.csv_files import write_csv
from tests.compare import assert_matches_sql, create_dataframe, to_sorted_tuples


def assert_largest_remainder(stratum_sizes, retained_counts, holdout_fraction):
    """Assert that ``retained_counts`` allocates non-holdout rows across strata by the largest remainder method."""
    total_rows = sum(stratum_sizes.values())
    total_retained = total_rows - math.ceil(Fraction(holdout_fraction) * total_rows)
    assert sum(retained_counts.values()) == total_retained
    remainders = {0: [0], 1: [total_rows]}
    for stratum, size in stratum_sizes.items():
        base_quota, remainder = divmod(size * total_retained, total_rows or 1)
        remainders[retained_counts[stratum] - base_quota].append(remainder)
    assert min(remainders[1]) >= max(remainders[0])


def assert_70_15_15_split(splits_df):
    rows = splits_df.select("salary_bin", "split").collect()

    def count_by_bin(*splits):
        return Counter(row.salary_bin for row in rows if row.split in splits)

    assert count_by_bin("train", "val", "test").total() == len(rows)
    assert_largest_remainder(
        count_by_bin("train", "val", "test"), count_by_bin("train"), "0.3"
    )
    assert_largest_remainder(count_by_bin("val", "test"), count_by_bin("val"), "0.5")


@given(
    strata_by_size=st.dictionaries(
        st.integers(1, 30) | st.integers(1, 10**15), st.integers(1, 9)
    ),
    fraction=st.sampled_from([0, 0.1, 0.3, 1]),
)
def test_quotas_are_allocated_by_largest_remainder(strata_by_size, fraction):
    quotas = allocate_split_quotas(strata_by_size, [fraction, 0.5])
    cuts = {
        (quota.size, i): quota.cuts
        for quota in quotas
        for i in range(quota.start, quota.stop)
    }
    assert Counter(size for size, _ in cuts) == strata_by_size
    assert sum(quota.strata for quota in quotas) == len(cuts)
    train = {stratum: train_end for stratum, (train_end, _) in cuts.items()}
    val = {
        stratum: val_end - train_end for stratum, (train_end, val_end) in cuts.items()
    }
    assert_largest_remainder(
        {stratum: stratum[0] for stratum in cuts}, train, str(fraction)
    )
    assert_largest_remainder(
        {stratum: stratum[0] - train[stratum] for stratum in cuts}, val, "0.5"
    )


def test_split_dataset_stratifies_clean_rows(spark, data_dir):
    splits_df = preparation.split_dataset(spark, data_dir)
    assert_matches_sql(
        splits_df.drop("split"), postings_sql.BINNED_CLEAN_ROWS, data_dir
    )
    assert_70_15_15_split(splits_df)


def test_split_by_vacancy_stratifies_postings(spark, data_dir):
    splits_df = sampling.split_by_vacancy(spark, data_dir)
    assert_matches_sql(splits_df.drop("split"), postings_sql.BINNED_POSTINGS, data_dir)
    assert_70_15_15_split(splits_df)


def test_holdout_is_stratified_by_role(spark, data_dir):
    holdout_df = sampling.stratified_holdout(spark, data_dir)
    assert_matches_sql(
        holdout_df.drop("held_out"), "SELECT row_id, role FROM split_rows", data_dir
    )
    rows = holdout_df.collect()
    assert_largest_remainder(
        Counter(row.role for row in rows),
        Counter(r.role for r in rows if not r.held_out),
        "0.3",
    )


def test_holdout_handles_strata_count_above_broadcast_limit(
    spark, large_table_plans, monkeypatch
):
    monkeypatch.setattr(splitting, "MAX_BROADCAST_ROWS", 10)
    df = spark.range(1000).selectExpr(
        "id", "IF(id < 333, NULL, string(id DIV 2)) AS name"
    )
    rows = stratified_holdout(df, "name", ["id"], 0.1).collect()
    assert_largest_remainder(
        Counter(row.name for row in rows),
        Counter(r.name for r in rows if not r.held_out),
        "0.1",
    )


@pytest.mark.parametrize(
    ("count", "sizes"), [(1, (0, 0, 1)), (10, (7, 1, 2)), (101, (70, 15, 16))]
)
def test_duplicate_rows_are_distributed_across_splits(spark, count, sizes):
    splits_df = split_by_salary(
        spark.range(count).selectExpr("7 AS key", "double(900) AS salary"), ["key"]
    )
    split_counts = Counter(row.split for row in splits_df.collect())
    assert (split_counts["train"], split_counts["val"], split_counts["test"]) == sizes


def test_split_assignment_depends_on_seed_not_partitioning(spark, request):
    df = (
        spark.range(900)
        .selectExpr("IF(id < 300, 0, id) AS key")
        .selectExpr("key", "double(key) AS salary")
    )
    base_df = split_by_salary(df.coalesce(1), ["key"])
    assert_70_15_15_split(base_df)
    assert to_sorted_tuples(
        split_by_salary(df, ["key"], SplitSettings(seed=1))
    ) != to_sorted_tuples(base_df)
    request.getfixturevalue("large_table_plans")
    assert to_sorted_tuples(
        split_by_salary(df.orderBy(F.desc("key")).repartition(7), ["key"])
    ) == to_sorted_tuples(base_df)

    unique_keys_pdf = base_df.where("key > 0").toPandas()
    percent_rank_in_bin = unique_keys_pdf.groupby("salary_bin")["key"].rank(pct=True)
    assert percent_rank_in_bin[
        unique_keys_pdf["split"] == "train"
    ].mean() == pytest.approx(0.5, abs=0.04)


@pytest.mark.parametrize(
    ("salaries", "message"), [([5] * 30, "not distinct"), (range(12), "single row")]
)
def test_strict_mode_rejects_degenerate_bins(spark, salaries, message):
    df = create_dataframe(
        spark,
        [(key, float(salary)) for key, salary in enumerate(salaries)],
        "key INT, salary DOUBLE",
    )
    with pytest.raises(ValueError, match=message):
        split_by_salary(df, ["key"], SplitSettings(strict=True))


def test_stable_split_is_proportional_and_depends_only_on_id(spark, large_sample_dir):
    splits_df = sampling.approx_stable_split(spark, large_sample_dir)
    expected_sql = f"SELECT id, salary FROM ({postings_sql.BINNED_POSTINGS})"
    assert_matches_sql(splits_df.drop("split"), expected_sql, large_sample_dir)
    pdf = splits_df.toPandas()
    deciles = [
        group
        for name in ("id", "salary")
        for _, group in pdf.groupby(pd.qcut(pdf[name], 10, labels=False))
    ]
    for group in (pdf, *deciles):
        for name, fraction in {"train": 0.7, "val": 0.15, "test": 0.15}.items():
            tolerance = 5 * math.sqrt(len(group) * fraction * (1 - fraction)) + 1
            assert (group["split"] == name).sum() == pytest.approx(
                len(group) * fraction, abs=tolerance
            )
    subset_df = create_dataframe(
        spark, [(key,) for key in pdf["id"][:50]], "id BIGINT"
    ).withColumn("split", stable_split("id"))
    assert dict(subset_df.collect()) == dict(zip(pdf["id"][:50], pdf["split"]))


def test_returned_split_is_materialized_and_matches_written_output(spark, tmp_path):
    rows = [
        (key // 3, 1, "soup", "cook", 0, 0, 0, 500.0 + key // 3) for key in range(300)
    ]
    write_csv(create_dataframe(spark, rows, CLEAN_SCHEMA), f"{tmp_path}/clean")
    summary_df = prepare.split(
        spark, f"{tmp_path}/clean", SplitSettings(), f"{tmp_path}/sets"
    )
    assert summary_df.inputFiles() == []
    assert to_sorted_tuples(summary_df["id", "split"]) == to_sorted_tuples(
        prepare.read_splits(spark, f"{tmp_path}/sets")["id", "split"]
    )

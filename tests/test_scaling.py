"""Test execution plan properties that matter on a cluster but are not visible in query results."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from paygauge import cluster
from paygauge.models.model import SalaryModel
from paygauge.operators import snapshot
from paygauge.operators.cleaning import Cleaner
from paygauge.operators.estimates import Estimator
from paygauge.operators.examples import build_labelled_rows
from paygauge.operators.snapshot import RoleLinks, filter_by_publication_date
from paygauge.operators.splitting import split_by_salary
from paygauge.queries import monitoring, postings, preparation, sampling, scoring
from paygauge.queries.defaults import CUTOFF
from paygauge.sources.stored import get_latest_records
from paygauge.sources.tables import Tables
from tests.compare import create_dataframe, to_sorted_tuples


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        preparation.normalize_text,
        preparation.encode_categories,
        postings.stage_counts,
        postings.word_salary_signal,
        sampling.split_balance,
        sampling.training_batches,
        monitoring.compare_runs,
        monitoring.learning_curves,
    ],
)
def test_preparation_and_reports_avoid_python_udfs_and_non_equi_joins(
    spark, sample_dir, plan_of, query
):
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop",
        plan_of(query(spark, sample_dir)),
    )


def test_cutoff_is_pushed_down_and_unused_text_columns_are_pruned(
    spark, sample_dir, plan_of
):
    plan = plan_of(postings.approx_salary_deciles(spark, sample_dir))
    assert "LessThan(published_at,2025-01-01)" in plan
    assert "description" not in plan


def test_filter_does_not_recompute_cleaned_text(spark, sample_dir, plan_of):
    tables = Tables(spark, sample_dir)
    postings_df = filter_by_publication_date(tables.read("vacancy"), CUTOFF)
    links = RoleLinks.from_tables(tables)
    assert (
        plan_of(
            build_labelled_rows(
                Cleaner.from_tables(tables).clean_postings(postings_df, links)
            )
        ).count("regexp_extract_all")
        == 2
    )


def test_scoring_plan_has_single_python_udf_node(spark, sample_dir, plan_of):
    assert (
        len(
            re.findall(
                r"\) ArrowEvalPython",
                plan_of(scoring.score_examples(spark, sample_dir)),
            )
        )
        == 1
    )


def test_estimator_sends_text_to_python_once_without_shuffling_it(
    spark, sample_dir, plan_of, large_table_plans
):
    tables = Tables(spark, sample_dir)
    estimator = Estimator(Cleaner.from_tables(tables), SalaryModel.from_tables(tables))
    plan_nodes = plan_of(
        estimator.estimate(tables.read("vacancy"), RoleLinks.from_tables(tables))
    ).split("\n\n")
    text_operators = [node.split()[1] for node in plan_nodes if "description#" in node]
    assert (
        text_operators.count("ArrowEvalPython") == 1
        and "Exchange" not in text_operators
    )


def test_splitting_does_not_shuffle_rows(spark, sample_dir, plan_of):
    df = build_labelled_rows(Tables(spark, sample_dir).read("split_rows")).drop("split")
    assert ") Exchange" not in plan_of(split_by_salary(df, ["row_id"]))


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    latest_df = get_latest_records(
        Tables(spark, sample_dir).read("vacancy_updates"), ["id"], ["fetched_at"]
    )
    for df in (latest_df, monitoring.worst_predictions(spark, sample_dir)):
        assert re.search(r"row_number\(\), \d+, Partial", plan_of(df))


def test_skewed_role_links_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(snapshot, "LINKS_PER_TASK", 1000)
    links_df = spark.range(9000, numPartitions=1).selectExpr(
        "IF(id < 8000, 0, id) AS vacancy_id", "1L AS role_id"
    )
    joined_df = RoleLinks(
        links_df, create_dataframe(spark, [(1, "cook")], "job_role")
    ).attach(spark.range(100))
    partition_sizes = joined_df.select(F.spark_partition_id()).toPandas().value_counts()
    assert sum(partition_sizes) == 8099
    assert max(partition_sizes) <= 1000


def test_broadcast_hint_is_only_applied_to_small_dataframes(spark, monkeypatch):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_ROWS", 10)
    small_df = spark.range(10)
    large_df = spark.range(11)
    assert cluster.broadcast_if_small(small_df) is not small_df
    assert cluster.broadcast_if_small(large_df) is large_df


def test_split_is_deterministic_under_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 0
        ):
            raise RuntimeError("task lost on purpose")

    df = spark.range(300, numPartitions=2).selectExpr(
        "greatest(id, 100) AS key", "double(key) AS salary"
    )
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    assert to_sorted_tuples(split_by_salary(flaky_df, ["key"])) == to_sorted_tuples(
        split_by_salary(df, ["key"])
    )

"""Tests for neural model training: held-out accuracy, logging, checkpoints, resuming and evaluation."""

import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from paygauge.models.encoder import TextEncoder
from paygauge.models.head import compute_batch_gradients
from paygauge.models.model import SalaryModel
from paygauge.models.tokenizer import Tokenizer
from paygauge.plans.end_to_end import build_model
from paygauge.plans.evaluate import evaluate
from paygauge.plans.prepare import Source
from paygauge.queries import defaults, fitting, preparation_sql, scoring_sql
from paygauge.settings import Settings, TrainingSettings
from paygauge.sources.tables import Tables
from tests.compare import (
    assert_matches_sql,
    compute_batch_mean_loss,
    compute_r2,
    run_sql,
    to_sorted_tuples,
)

SHORT_TRAINING_SETTINGS = TrainingSettings(epochs=3)


@pytest.fixture(scope="module")
def examples(spark, sample_dir):
    return defaults.examples(Tables(spark, sample_dir))


def assert_same_weights(first, second):
    for name, values in first.model.regressor.weights.items():
        assert second.model.regressor.weights[name] == pytest.approx(
            values, abs=1e-6
        ), name


@pytest.mark.parametrize(
    "query", [fitting.train_salary_model, fitting.finetune_piece_vectors]
)
def test_training_meets_validation_r2_threshold(spark, sample_dir, query):
    scored_pdf = query(spark, sample_dir).toPandas()
    assert compute_r2(scored_pdf) >= 0.3
    assert scored_pdf["val_loss"].unique() == pytest.approx(
        [compute_batch_mean_loss(scored_pdf)], rel=1e-6
    )


def test_continued_training_outperforms_stored_checkpoint(spark, sample_dir):
    result_df = fitting.continue_training(spark, sample_dir)
    baseline_sql = f"SELECT row_id, label, prediction AS prediction_before FROM ({scoring_sql.SCORED_EXAMPLES})"
    assert_matches_sql(
        result_df.drop("prediction_after"),
        f"{baseline_sql} WHERE split = 'test'",
        sample_dir,
    )
    scored_pdf = result_df.toPandas()
    assert compute_r2(scored_pdf, "prediction_after") > max(
        0.3, compute_r2(scored_pdf, "prediction_before")
    )


def test_hyperparameter_search_selects_lowest_validation_loss(spark, sample_dir):
    scored_by_run = dict(
        list(
            fitting.training_config_search(spark, sample_dir)
            .toPandas()
            .groupby(["optimizer", "schedule"])
        )
    )
    assert set(scored_by_run) == {
        ("adam", "cosine"),
        ("adam", "none"),
        ("adamw", "cosine"),
        ("adamw", "none"),
    }
    for scored_pdf in scored_by_run.values():
        assert scored_pdf["val_loss"].unique() == pytest.approx(
            [compute_batch_mean_loss(scored_pdf)], rel=1e-6
        )
    (chosen_pdf,) = (
        scored_pdf
        for scored_pdf in scored_by_run.values()
        if scored_pdf["chosen"].any()
    )
    assert chosen_pdf["val_loss"].max() == min(
        scored_pdf["val_loss"].max() for scored_pdf in scored_by_run.values()
    )
    assert compute_r2(chosen_pdf) >= 0.3


@pytest.fixture
def forbid_encoding(monkeypatch):
    """Return a function that stubs the encoder broadcast so any later task that uses the encoder fails."""
    return lambda: monkeypatch.setattr(
        TextEncoder, "_broadcast", lambda encoder, spark: "no encoder here"
    )


def test_full_batch_training_matches_single_batch_reference(spark, odd_dir):
    examples_sql = (
        f"FROM ({scoring_sql.EXAMPLES}) JOIN ({scoring_sql.EMBEDDINGS}) USING (row_id)"
    )
    examples_pdf = run_sql(examples_sql, odd_dir).to_pandas()
    (train_embeddings, train_feature_indices, train_pdf), (
        val_embeddings,
        val_feature_indices,
        val_pdf,
    ) = (
        (
            np.stack(split_pdf["embedding"]).astype(float),
            np.stack(split_pdf["features"]).nonzero()[1].reshape(-1, 3),
            split_pdf,
        )
        for split_pdf in (
            examples_pdf[examples_pdf["split"] == name] for name in ("train", "val")
        )
    )
    expected = {}
    for optimizer in ("adam", "adamw"):
        head = SalaryModel.from_tables(Tables(spark, odd_dir)).regressor
        moments = defaultdict(lambda: (0, 0))
        for epoch in range(1, 16):
            lr = 0.00001 + 0.00099 * (1 + math.cos(math.pi * (epoch - 1) / 20)) / 2
            loss, gradients, _ = compute_batch_gradients(
                head.weights,
                train_embeddings,
                train_feature_indices,
                train_pdf["label"].to_numpy(),
                1,
            )
            for name, gradient in gradients.items():
                weights = head.weights[name]
                gradient = gradient + 0.1 * weights * (optimizer == "adam")
                weights *= 1 - 0.1 * lr * (optimizer == "adamw")
                first_moment = 0.8 * moments[name][0] + 0.2 * gradient
                second_moment = 0.95 * moments[name][1] + 0.05 * gradient**2
                weights -= (
                    lr
                    * first_moment
                    / (1 - 0.8**epoch)
                    / (np.sqrt(second_moment / (1 - 0.95**epoch)) + 1e-4)
                )
                moments[name] = first_moment, second_moment
            scored_pdf = val_pdf.assign(
                prediction=val_embeddings @ head.text_weights
                + head.category_term(val_feature_indices)
            )
            expected[optimizer, epoch] = pytest.approx(
                (loss, compute_batch_mean_loss(scored_pdf)), rel=1e-6
            )
    assert {
        row[:2]: row[2:]
        for row in fitting.train_with_optimizer_settings(spark, odd_dir).collect()
    } == expected


def test_end_to_end_job_meets_test_r2_threshold(spark, sample_dir):
    result_df = fitting.source_to_evaluated_model(spark, sample_dir)
    valid_rows_sql = (
        f"FROM ({preparation_sql.CLEAN_ROWS}) WHERE {preparation_sql.IS_VALID}"
    )
    expected_sql = f"SELECT id, role_id, ln(1 + salary) AS label {valid_rows_sql}"
    assert_matches_sql(
        result_df.select("id", "role_id", "label"), expected_sql, sample_dir
    )
    assert compute_r2(result_df.where("split = 'test'").toPandas()) >= 0.25


def run_training_job(tables, output_dir):
    source = Source.from_tables(tables)
    settings = Settings(training=replace(SHORT_TRAINING_SETTINGS, batch_size=16))
    return build_model(
        source,
        defaults.encoder(tables),
        defaults.CUTOFF,
        "pay",
        str(output_dir),
        settings,
    )


def test_end_to_end_job_is_independent_of_partitioning(
    spark, odd_dir, tmp_path, request
):
    first = dict(
        run_training_job(Tables(spark, odd_dir), tmp_path / "first")
        .select("row_id", "prediction")
        .collect()
    )
    request.getfixturevalue("large_table_plans")
    second = dict(
        run_training_job(Tables(spark, odd_dir), tmp_path / "second")
        .select("row_id", "prediction")
        .collect()
    )
    assert second == pytest.approx(first, abs=1e-9)


def test_rerunning_completed_job_skips_recomputation(spark, odd_dir, tmp_path):
    def run_job():
        scored_df = run_training_job(Tables(spark, odd_dir), tmp_path)
        return to_sorted_tuples(scored_df), {
            path: path.stat().st_mtime_ns
            for path in tmp_path.rglob("*")
            if path.is_file()
        }

    assert run_job() == run_job()
    metrics_df = Tables(spark, f"{tmp_path}/tracking").read("run_metrics")
    assert metrics_df.select("metric").distinct().count() == 7

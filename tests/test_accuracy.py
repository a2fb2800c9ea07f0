"""Test that each model reaches its minimum held-out R² when trained on thousands of rows."""

import pytest

from paygauge.queries import fitting, scoring_sql
from tests.compare import assert_matches_sql, compute_batch_mean_loss, compute_r2


@pytest.mark.parametrize(
    ("query", "held_out", "least"),
    [
        (fitting.train_salary_model, "true", 0.6),
        (fitting.finetune_piece_vectors, "true", 0.6),
        (fitting.finetune_text_encoder, "true", 0.6),
        (fitting.training_config_search, "chosen", 0.6),
        (fitting.source_to_evaluated_model, "split = 'test'", 0.55),
        (fitting.fit_linear_regressor, "true", 0.6),
        (fitting.fit_tree_regressor, "true", 0.45),
        (fitting.fit_raw_target, "true", 0.5),
        (fitting.cross_validate, "true", 0.6),
        (fitting.temporal_backtest, "true", 0.5),
    ],
)
def test_held_out_accuracy(spark, large_sample_dir, query, held_out, least):
    scored_pdf = query(spark, large_sample_dir).where(held_out).toPandas()
    assert compute_r2(scored_pdf) >= least
    if "val_loss" in scored_pdf:
        assert scored_pdf["val_loss"].unique() == pytest.approx(
            [compute_batch_mean_loss(scored_pdf)], rel=1e-6
        )


def test_continued_training_improves_on_stored_checkpoint(spark, large_sample_dir):
    result_df = fitting.continue_training(spark, large_sample_dir)
    baseline_sql = f"SELECT row_id, label, prediction AS prediction_before FROM ({scoring_sql.SCORED_EXAMPLES})"
    assert_matches_sql(
        result_df.drop("prediction_after"),
        f"{baseline_sql} WHERE split = 'test'",
        large_sample_dir,
    )
    scored_pdf = result_df.toPandas()
    assert compute_r2(scored_pdf, "prediction_after") > max(
        0.6, compute_r2(scored_pdf, "prediction_before")
    )

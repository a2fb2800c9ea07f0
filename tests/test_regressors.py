"""Test linear and tree models against NumPy reference solutions and on held-out data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from paygauge.models.model import SalaryModel
from paygauge.plans import regressors, studies
from paygauge.queries import (
    defaults,
    fitting,
    preparation_sql,
    sampling_sql,
    scoring_sql,
)
from paygauge.settings import DataSettings, RegressorSettings
from paygauge.sources.files import Location
from paygauge.sources.tables import Tables
from tests.compare import assert_matches_sql, compute_r2, run_sql


@pytest.fixture(scope="module")
def matrices(odd_dir):
    """Compute embeddings, one-hot features and labels with DuckDB for each split of the edge-case tables."""
    join_sql = (
        f"FROM ({scoring_sql.EXAMPLES}) JOIN ({scoring_sql.EMBEDDINGS}) USING (row_id)"
    )
    return {
        split: [
            np.stack(split_pdf[name].tolist()).astype(float)
            for name in ("embedding", "features", "label")
        ]
        for split, split_pdf in run_sql(join_sql, odd_dir).to_pandas().groupby("split")
    }


@pytest.mark.parametrize(
    ("query", "least"),
    [
        (fitting.fit_linear_regressor, 0.3),
        (fitting.fit_tree_regressor, 0.25),
        (fitting.fit_raw_target, 0.25),
        (fitting.cross_validate, 0.3),
        (fitting.temporal_backtest, 0.2),
    ],
)
def test_holdout_r2_meets_threshold(spark, sample_dir, query, least):
    assert compute_r2(query(spark, sample_dir).toPandas()) >= least


def test_text_and_categorical_features_each_improve_r2(spark, large_sample_dir):
    scored_df = fitting.feature_ablation(spark, large_sample_dir)
    r2 = {
        feature_set: compute_r2(pdf)
        for feature_set, pdf in scored_df.toPandas().groupby("inputs")
    }
    assert r2["categories"] >= 0.45 and r2["text"] >= 0.1
    assert r2["both"] == max(r2.values()) >= 0.6
    pdf = scored_df.join(
        Tables(spark, large_sample_dir).read("split_rows"), "row_id"
    ).toPandas()
    for feature_set, columns in {
        "categories": ["experience", "employment", "role"],
        "text": ["title", "description"],
    }.items():
        assert (
            pdf[pdf["inputs"] == feature_set]
            .groupby(columns)["prediction"]
            .nunique()
            .max()
            == 1
        )


def test_category_effects_match_ridge_solution(spark, odd_dir, matrices):
    _, features, labels = matrices["train"]
    design = np.column_stack([np.ones(len(labels)), features])
    coefficients, *_ = np.linalg.lstsq(
        np.vstack([design, np.eye(182)[1:]]), np.append(labels, np.zeros(181))
    )
    offsets = {"intercept": 0, "experience": 1, "employment": 5, "role": 8}
    actual = {
        offsets[row.feature] + row.code: row[2:]
        for row in fitting.fit_category_effects(spark, odd_dir).collect()
    }
    counts = design.sum(axis=0)
    observed_indices = np.flatnonzero(counts)
    assert actual == {
        i: pytest.approx((counts[i], math.exp(coefficients[i])), 1e-9)
        for i in observed_indices
    }


def test_output_layer_tuning_matches_full_batch_adamw(
    spark, odd_dir, matrices, tmp_path
):
    base_model = SalaryModel.from_tables(Tables(spark, odd_dir))
    w = base_model.regressor.weights

    def build_layer_inputs(embeddings, features, labels):
        normalized = (
            features @ w["cat_weight"].T + w["cat_bias"] - w["norm_mean"]
        ) / np.sqrt(w["norm_var"] + 1e-5)
        hidden = np.maximum(0, normalized * w["norm_scale"] + w["norm_shift"])
        return np.column_stack([embeddings, hidden, np.ones(len(labels))]), labels

    splits = (inputs, labels), _ = build_layer_inputs(
        *matrices["train"]
    ), build_layer_inputs(*matrices["val"])
    params, moment1, moment2, expected = (
        np.append(w["out_weight"], w["out_bias"]),
        0,
        0,
        [],
    )
    for step in range(1, 16):
        lr = 0.00001 + 0.00099 * (1 + math.cos(math.pi * (step - 1) / 20)) / 2
        gradient = 2 * (inputs @ params - labels) @ inputs / len(labels)
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        params *= 1 - 0.01 * lr
        params -= (
            lr
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8)
        )
        expected.append(
            [step, lr, *(np.mean((x @ params - y) ** 2) for x, y in splits)]
        )

    curve_df = regressors.tune_output_layer(
        defaults.examples(Tables(spark, odd_dir)), base_model, str(tmp_path)
    )
    assert np.array(curve_df.collect()) == pytest.approx(np.array(expected), rel=1e-6)
    tuned_weights = SalaryModel.load(Location(spark, str(tmp_path))).regressor.weights
    assert np.append(
        tuned_weights["out_weight"], tuned_weights["out_bias"]
    ) == pytest.approx(params, abs=1e-6)
    assert (tuned_weights["cat_weight"] == w["cat_weight"]).all()


@pytest.mark.parametrize("name", ["linear", "random_forest", "boosted_trees"])
def test_regressor_learns_synthetic_signal_and_ignores_test_labels(
    spark, odd_dir, tmp_path, unmounted, name
):
    tables = Tables(spark, odd_dir)
    data_settings = DataSettings(log_target=False)
    clean_df = defaults.examples(tables).withColumn(
        "label", F.expr("double(1000 + 300 * experience)")
    )
    corrupted_df = clean_df.withColumn(
        "label", F.expr("IF(split = 'test', -label, label)")
    )
    settings = RegressorSettings(name, trees=8, max_depth=4)
    model = regressors.fit_regressor(
        corrupted_df,
        defaults.encoder(tables),
        unmounted(tmp_path),
        settings,
        data_settings,
    )
    assert model.data == data_settings
    assert (
        compute_r2(model.score(clean_df.where("split = 'test'")).toPandas(), "estimate")
        > 0.6
    )
    two_step_df = model.regressor.predict_condensed(
        model.regressor.condense_text(clean_df, model.encoder), data_settings.widths
    )
    expected, actual = (
        dict(df["row_id", "prediction"].collect())
        for df in (model.score(clean_df), two_step_df)
    )
    assert actual == pytest.approx(expected)


def test_model_is_marked_untrained_when_train_split_is_empty(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    settings = RegressorSettings("boosted_trees")
    holdout_df = defaults.examples(tables).where("split != 'train'")
    model = regressors.fit_regressor(
        holdout_df, defaults.encoder(tables), str(tmp_path), settings
    )
    assert (model.params()["model"], model.regressor.requested) == (
        "untrained",
        "boosted_trees",
    )
    assert model.score(holdout_df).select("prediction").distinct().collect() == [(0.0,)]


def test_random_forest_is_independent_of_row_order(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    settings = RegressorSettings("random_forest", trees=2, max_depth=2)
    examples_df = defaults.examples(tables)
    encoder = defaults.encoder(tables)

    def fit_and_predict(df):
        model = regressors.fit_regressor(df, encoder, str(tmp_path), settings)
        return dict(model.score(examples_df).select("row_id", "prediction").collect())

    assert fit_and_predict(
        examples_df.orderBy("salary").repartition(3)
    ) == pytest.approx(fit_and_predict(examples_df))


def test_cross_validation_predictions_are_out_of_fold(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    examples_df = defaults.examples(tables)
    encoder = defaults.encoder(tables)
    study = studies.cross_validate(examples_df, encoder, f"{tmp_path}/first")
    expected_sql = f"SELECT row_id, vacancy_id, label FROM ({sampling_sql.USABLE_ROWS})"
    assert_matches_sql(
        study.predictions.drop("fold", "prediction"), expected_sql, odd_dir
    )
    base_pdf = study.predictions.toPandas().set_index("row_id").sort_index()
    assert base_pdf.groupby("vacancy_id")["fold"].nunique().max() == 1
    r2_by_fold = {row.fold: row.r2 for row in study.report.collect()}
    assert r2_by_fold == pytest.approx(
        {fold: compute_r2(base_pdf[base_pdf["fold"] == fold]) for fold in range(5)}
    )

    in_fold = F.col("row_id").isin(base_pdf.index[base_pdf["fold"] == 2].tolist())
    corrupted_df = examples_df.withColumn(
        "label", F.when(in_fold, 0.0).otherwise(F.col("label"))
    )
    rerun_pdf = studies.cross_validate(
        corrupted_df, encoder, f"{tmp_path}/second"
    ).predictions.toPandas()
    is_changed = (
        rerun_pdf.set_index("row_id").sort_index()["prediction"]
        - base_pdf["prediction"]
    ).abs() > 1e-9
    assert is_changed.equals(base_pdf["fold"] != 2)


def test_backtest_scores_valid_rows_on_or_after_cutoff(spark, odd_dir):
    clean_sql = preparation_sql.dated_clean_rows_sql(cutoff=preparation_sql.NO_CUTOFF)
    holdout_sql = f"FROM ({clean_sql}) WHERE {preparation_sql.IS_VALID} AND date >= {preparation_sql.CUTOFF}"
    scored_df = fitting.temporal_backtest(spark, odd_dir).drop("prediction")
    assert_matches_sql(
        scored_df,
        f"SELECT id, role_id, date, ln(1 + salary) AS label {holdout_sql}",
        odd_dir,
    )


@pytest.mark.parametrize(
    "query",
    [
        fitting.fit_tree_regressor,
        fitting.fit_raw_target,
        fitting.fit_category_effects,
        fitting.tune_output_layer,
        fitting.feature_ablation,
        fitting.cross_validate,
        fitting.temporal_backtest,
        fitting.continue_training,
        fitting.finetune_piece_vectors,
        fitting.finetune_text_encoder,
        fitting.train_with_optimizer_settings,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []

"""Queries for model training and evaluation experiments."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygauge.cluster import new_scratch_path
from paygauge.models.linear import compute_category_effects
from paygauge.models.model import SalaryModel
from paygauge.models.scoring import predict_all, predict_long_format
from paygauge.models.text_side import FrozenText, TunedText
from paygauge.operators.cleaning import Cleaner
from paygauge.operators.examples import build_labelled_rows
from paygauge.operators.snapshot import RoleLinks
from paygauge.plans import regressors, studies
from paygauge.plans.end_to_end import build_model
from paygauge.plans.prepare import Source
from paygauge.plans.train import TrainedRun, search, train, train_together
from paygauge.queries import defaults
from paygauge.queries.defaults import CUTOFF, SETTINGS
from paygauge.settings import (
    OPTIMIZERS,
    DataSettings,
    RegressorSettings,
    TrainingSettings,
)
from paygauge.sources.tables import Tables, create_local_dataframe
from paygauge.sources.tracking import Experiment


def train_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the regression head on a frozen encoder and return the best checkpoint's validation predictions."""
    tables = Tables(spark, data_dir)
    text = FrozenText(defaults.encoder(tables))
    trained = train(
        defaults.examples(tables), text, _create_scratch_experiment(spark, "training")
    )
    return _predict_validation_split(trained.examples, trained)


def finetune_piece_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune subword vectors with the head; return the best checkpoint's validation embeddings and predictions."""
    tables = Tables(spark, data_dir)
    return _finetune_and_predict(tables, TunedText(defaults.encoder(tables)))


def finetune_text_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully fine-tune a pretrained transformer with the head and return validation embeddings and predictions."""
    tables = Tables(spark, data_dir)
    return _finetune_and_predict(tables, TunedText(defaults.load_transformer(tables)))


def train_with_optimizer_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-epoch losses for Adam and AdamW with custom betas, epsilon and weight decay.

    Training starts from the latest checkpoint. Each epoch is one exact full-batch update, so the result
    is the same on any cluster.
    """
    tables = Tables(spark, data_dir)
    base_model = SalaryModel.from_tables(tables)
    experiment = _create_scratch_experiment(spark, "optimizers")
    settings = replace(
        SETTINGS.training,
        betas=(0.8, 0.95),
        epsilon=1e-4,
        weight_decay=0.1,
        dropout=0.0,
        full_batch=True,
    )
    candidates = [replace(settings, optimizer=optimizer) for optimizer in OPTIMIZERS]
    text = FrozenText(base_model.encoder)
    runs = train_together(
        defaults.examples(tables),
        text,
        experiment,
        candidates,
        start=base_model.regressor,
    )
    optimizers_df = create_local_dataframe(
        spark,
        [(run.run.name, run.settings.optimizer) for run in runs],
        "run STRING, optimizer STRING",
    )
    metrics_df = (
        Tables(spark, experiment.root.path)
        .read("run_metrics")
        .filter("NOT isnan(value)")
        .join(optimizers_df, "run")
    )
    by_epoch = metrics_df.groupBy("optimizer", F.col("step").alias("epoch"))
    return (
        by_epoch.pivot("metric", ["train_loss", "val_loss"])
        .max("value")
        .filter("train_loss IS NOT NULL")
    )


def continue_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the latest checkpoint for five more epochs and return test predictions from before and after."""
    tables = Tables(spark, data_dir)
    examples = defaults.examples(tables)
    base_model = SalaryModel.from_tables(tables)
    experiment = _create_scratch_experiment(spark, "refresh")
    trained = train(
        examples,
        FrozenText(base_model.encoder),
        experiment,
        _settings_with_epochs(5),
        start=base_model.regressor,
    )
    heads = [base_model.regressor, trained.model.regressor]
    return predict_all(
        trained.examples.filter("split = 'test'"),
        base_model.encoder,
        heads,
        base_model.data.widths,
    ).selectExpr(
        "row_id",
        "label",
        "predictions[0] AS prediction_before",
        "predictions[1] AS prediction_after",
    )


def training_config_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search optimizers and LR schedules; return each run's validation predictions, flagging the best run."""
    tables = Tables(spark, data_dir)
    examples = defaults.examples(tables)
    encoder = defaults.encoder(tables)
    runs = search(
        examples, FrozenText(encoder), _create_scratch_experiment(spark, "search")
    )
    heads = [run.model.regressor for run in runs]
    run_index = F.col("number")
    return predict_long_format(
        runs[0].examples.filter("split = 'val'"), encoder, heads, SETTINGS.data.widths
    ).select(
        F.lit([run.settings.optimizer for run in runs])[run_index].alias("optimizer"),
        F.lit([run.settings.lr_scheduler for run in runs])[run_index].alias("schedule"),
        "row_id",
        "label",
        "prediction",
        F.lit([run.val_loss for run in runs])[run_index].alias("val_loss"),
        (run_index == 0).alias("chosen"),
    )


def source_to_evaluated_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare, train and evaluate as one restartable job, and return predictions for all splits."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "model")
    scored_df = build_model(
        Source.from_tables(tables),
        defaults.encoder(tables),
        CUTOFF,
        "salary",
        output_path,
    )
    return scored_df.select("id", "role_id", "split", "label", "prediction")


def tune_output_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit only the latest checkpoint's output layer with full-batch gradients and return the loss per step."""
    tables = Tables(spark, data_dir)
    model = SalaryModel.from_tables(tables)
    return regressors.tune_output_layer(
        defaults.examples(tables), model, new_scratch_path(spark, "model")
    )


def fit_linear_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a ridge model, then return the reloaded model's test predictions."""
    return _predict_test_split(
        Tables(spark, data_dir), RegressorSettings("linear"), SETTINGS.data
    )


def fit_tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a random forest, then return the reloaded model's test predictions."""
    return _predict_test_split(
        Tables(spark, data_dir), RegressorSettings("random_forest"), SETTINGS.data
    )


def fit_raw_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model to the salary in BYR instead of its logarithm, and report its test errors."""
    data = DataSettings(log_target=False)
    scored_df = _predict_test_split(
        Tables(spark, data_dir), RegressorSettings("linear"), data
    )
    return studies.write_study(
        scored_df, new_scratch_path(spark, "study"), data
    ).predictions


def fit_category_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the multiplicative effect of each experience, employment and role code on salary."""
    train_df = build_labelled_rows(Tables(spark, data_dir).read("split_rows")).filter(
        "split = 'train'"
    )
    return compute_category_effects(train_df, SETTINGS.data.widths)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from categorical features, text features and both, to compare their contributions."""
    tables = Tables(spark, data_dir)
    return studies.ablate_inputs(defaults.examples(tables), defaults.encoder(tables))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold prediction for every example, with folds grouped by posting."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "study")
    return studies.cross_validate(
        defaults.examples(tables), defaults.encoder(tables), output_path
    ).predictions


def temporal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on postings published before the cutoff and return predictions for those on or after it."""
    tables = Tables(spark, data_dir)
    postings = tables.read_spread("vacancy")
    links = RoleLinks.from_tables(tables)
    cleaner = Cleaner.from_tables(tables)
    output_path = new_scratch_path(spark, "study")
    return studies.backtest(
        postings, links, cleaner, defaults.encoder(tables), CUTOFF, output_path
    ).predictions


def _settings_with_epochs(epochs: int) -> TrainingSettings:
    return replace(SETTINGS.training, epochs=epochs)


def _create_scratch_experiment(spark: SparkSession, name: str) -> Experiment:
    return Experiment(spark, new_scratch_path(spark, "tracking"), name)


def _finetune_and_predict(tables: Tables, text: TunedText) -> DataFrame:
    trained = train(
        defaults.examples(tables),
        text,
        _create_scratch_experiment(tables.spark, "finetuning"),
    )
    return _predict_validation_split(
        trained.model.encoder.embed(trained.examples), trained, "embedding"
    )


def _predict_validation_split(
    examples: DataFrame, trained: TrainedRun, *extra_cols: str
) -> DataFrame:
    scored_df = trained.model.score(examples.filter("split = 'val'")).select(
        "row_id", "label", *extra_cols, "prediction"
    )
    return scored_df.withColumns(
        {"best_epoch": F.lit(trained.best_epoch), "val_loss": F.lit(trained.val_loss)}
    )


def _predict_test_split(
    tables: Tables, settings: RegressorSettings, data: DataSettings
) -> DataFrame:
    examples = defaults.examples(tables, data)
    model_path = new_scratch_path(tables.spark, "model")
    model = regressors.fit_regressor(
        examples, defaults.encoder(tables), model_path, settings, data
    )
    return model.score(examples.filter("split = 'test'")).select(
        "row_id", "label", "prediction"
    )

"""Reports on historical evaluation and training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paygauge.reports import errors, runs
from paygauge.sources.tables import Tables


def evaluation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss, R-squared, RMSE and MAE for each evaluation run."""
    return errors.evaluation_metrics(Tables(spark, data_dir).read("scored_rows"))


def error_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's prediction errors by experience, employment and role."""
    return errors.error_by_category(Tables(spark, data_dir).read("scored_rows"))


def error_by_salary_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's predicted and actual salaries by salary decile."""
    return errors.error_by_salary_decile(Tables(spark, data_dir).read("scored_rows"))


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's 20 largest absolute errors in BYR."""
    return errors.worst_predictions(Tables(spark, data_dir).read("scored_rows"))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the baseline (the largest run) on the examples that both scored."""
    return errors.compare_runs(Tables(spark, data_dir).read("scored_rows"))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of each run's absolute error in BYR."""
    return errors.error_quantiles(Tables(spark, data_dir).read("scored_rows"))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epoch with the lowest validation loss in each training run, for checkpoint selection."""
    return runs.best_epoch(Tables(spark, data_dir).read("run_metrics"))


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's metrics by epoch, flagging the epochs at which a checkpoint is saved."""
    return runs.learning_curves(Tables(spark, data_dir).read("run_metrics"))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's runs by best validation loss and include their main hyperparameters."""
    tables = Tables(spark, data_dir)
    return runs.leaderboard(tables.read("run_metrics"), tables.read("run_params"))


def parameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the runs' best validation losses by hyperparameter name and value."""
    tables = Tables(spark, data_dir)
    return runs.parameter_effects(tables.read("run_metrics"), tables.read("run_params"))

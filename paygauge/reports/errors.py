"""Error analysis of the evaluation runs in ``scored_rows``. Rows without a finite label and prediction are skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paygauge.functions.metrics import regression_metrics, is_scored, salary_error, mse
from paygauge.functions.salary import from_target
from paygauge.operators.quantiles import rank_values, bin_index_from_rank
from paygauge.schemas import FEATURE_COLUMNS

# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
SKETCH_ACCURACY = 2_000
# A loss must be below the baseline loss by more than this margin to count as a win.
WIN_MARGIN = 1e-12


def evaluation_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute each run's regression metrics and ``batch_loss``, the unweighted mean of its per-batch losses.

    Grouping sets compute the run-level and batch-level metrics in a single scan.
    """
    masked_df = scored_df.withColumns(
        {name: F.when(is_scored(), F.col(name)) for name in ("label", "prediction")}
    )
    metrics_df = masked_df.groupingSets(
        [["run"], ["run", "batch_no"]], "run", "batch_no"
    ).agg(
        *regression_metrics(),
        F.expr("count_if(label IS NULL) AS skipped_rows"),
        F.expr("grouping(batch_no) = 1 AS whole"),
    )
    metric_columns = ("row_count", "skipped_rows", "mse", "r2", "rmse", "mae")
    return (
        metrics_df.groupBy("run")
        .agg(
            F.expr("avg(mse) FILTER (WHERE NOT whole) AS batch_loss"),
            *(
                F.expr(f"max({name}) FILTER (WHERE whole) AS {name}")
                for name in metric_columns
            ),
        )
        .select("run", *metric_columns[:3], "batch_loss", *metric_columns[3:])
    )


def error_by_category(scored_df: DataFrame) -> DataFrame:
    """Compute each run's errors by experience, employment and role code; positive ``bias`` means overestimation."""
    errors_df = scored_df.filter(is_scored()).withColumn("error", salary_error())
    return (
        errors_df.unpivot(
            ["run", "label", "prediction", "error"],
            list(FEATURE_COLUMNS),
            "feature",
            "code",
        )
        .groupBy("run", "feature", "code")
        .agg(
            F.count("*").alias("row_count"),
            mse().alias("mse"),
            F.expr("avg(error) AS bias"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
        )
    )


def error_by_salary_decile(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare actual and estimated salaries in each exact decile of a run's labels."""
    metrics = {
        "mean_salary": from_target(F.col("label")),
        "mean_estimate": from_target(F.col("prediction")),
        "mae": F.abs(salary_error()),
    }
    sum_exprs = [F.sum(expr).alias(name) for name, expr in metrics.items()]
    return (
        rank_values(
            scored_df.filter(is_scored()), "label", by=["run"], aggregates=sum_exprs
        )
        .groupBy("run", bin_index_from_rank(num_bins).alias("salary_bin"))
        .agg(
            F.sum("copies").alias("row_count"),
            *((F.sum(name) / F.sum("copies")).alias(name) for name in metrics),
        )
    )


def worst_predictions(scored_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each run's ``top_n`` largest absolute errors, ignoring duplicate rows.

    Deduplicating first would shuffle every row. Instead, each partition first selects its local ``top_n``
    distinct errors per run. These candidates are guaranteed to include the run's global ``top_n``.
    """
    errors_df = scored_df.filter(is_scored()).select(
        "run",
        "example_id",
        "label",
        "prediction",
        F.abs(salary_error()).alias("abs_error"),
    )
    sort_keys = (F.desc("abs_error"), "example_id", "label", "prediction")
    return (
        errors_df.withColumn("task", F.spark_partition_id())
        .withColumn(
            "place",
            F.dense_rank().over(Window.partitionBy("run", "task").orderBy(*sort_keys)),
        )
        .filter(F.col("place") <= top_n)
        .select(errors_df.columns)
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("run").orderBy(*sort_keys))
        )
        .filter(F.col("place") <= top_n)
        .select(
            "run",
            "place",
            "example_id",
            from_target(F.col("label")).alias("salary"),
            from_target(F.col("prediction")).alias("estimate"),
            "abs_error",
        )
    )


def find_largest_run(scored_df: DataFrame) -> str | None:
    """Return the run with the most valid rows, breaking ties by name in ascending order."""
    largest = (
        scored_df.filter(is_scored())
        .groupBy("run")
        .count()
        .orderBy(F.desc("count"), "run")
        .first()
    )
    return largest.run if largest else None


def compare_runs(scored_df: DataFrame, baseline: str | None = None) -> DataFrame:
    """Compare each run with ``baseline`` (the largest run by default) on the examples that both scored."""
    baseline_run = F.lit(
        find_largest_run(scored_df) if baseline is None else baseline
    ).cast("string")
    losses_df = (
        scored_df.filter(is_scored())
        .groupBy("run", "example_id")
        .agg(mse().alias("loss"))
    )
    baseline_df = losses_df.filter(F.col("run") == baseline_run).selectExpr(
        "example_id", "loss AS baseline_loss"
    )
    return (
        losses_df.filter(F.col("run") != baseline_run)
        .join(baseline_df, "example_id")
        .groupBy("run")
        .agg(
            baseline_run.alias("baseline_run"),
            F.count("*").alias("shared_examples"),
            F.avg("loss").alias("mse"),
            F.avg("baseline_loss").alias("baseline_mse"),
            F.count_if(F.col("baseline_loss") - F.col("loss") > WIN_MARGIN).alias(
                "wins"
            ),
        )
    )


def error_quantiles(scored_df: DataFrame) -> DataFrame:
    """Compute the approximate 50th, 90th and 99th percentiles of each run's absolute error."""
    quantiles = F.percentile_approx(
        F.abs(salary_error()), [0.5, 0.9, 0.99], SKETCH_ACCURACY
    )
    return (
        scored_df.filter(is_scored())
        .groupBy("run")
        .agg(F.count("*").alias("row_count"), quantiles.alias("errors"))
        .selectExpr(
            "run",
            "row_count",
            "errors[0] AS p50",
            "errors[1] AS p90",
            "errors[2] AS p99",
        )
    )

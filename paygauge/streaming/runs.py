"""Streaming jobs that process the output of in-progress evaluation and training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from paygauge.functions.dates import utc_day
from paygauge.functions.metrics import regression_metrics, is_finite, is_scored
from paygauge.operators.history import RUN_KEY
from paygauge.sources.files import Location
from paygauge.sources.stored import UniqueKeyTable
from paygauge.streaming.job import StreamJob

# Determines the state schema, so it cannot change for an existing checkpoint.
STEPS_PER_STATE = 16


class EvaluationStream(StreamJob):
    """Computes regression metrics per run and UTC day. State holds a few running sums per run and day."""

    sources = ("scored_rows",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "run STRING, day DATE, row_count BIGINT, mse DOUBLE, r2 DOUBLE, rmse DOUBLE, mae DOUBLE"
        self.measures = UniqueKeyTable(
            spark, f"{folder}/measures", schema, ["run", "day"]
        )

    def writer(self, scored_rows: DataFrame) -> DataStreamWriter:
        day = utc_day(F.col("scored_at")).alias("day")
        metrics = (
            scored_rows.filter(is_scored())
            .groupBy("run", day)
            .agg(*regression_metrics())
        )
        return metrics.writeStream.outputMode("update").foreachBatch(
            lambda df, _: self.measures.append(df)
        )

    def read(self) -> DataFrame:
        return self.measures.read()


class BestEpochStream(StreamJob):
    """Tracks the best epoch so far for each training run.

    Re-logging a step can change which one is best, so every step's latest loss is kept in Spark's state store.
    Each state row holds a bucket (the ``stretch`` column) of ``STEPS_PER_STATE`` steps of a run, so its size is fixed
    regardless of run length or logging frequency. A micro-batch updates only the buckets it has losses for and appends
    their summaries, without reading any stored table.
    """

    sources = ("run_metrics",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        if Location(spark, f"{folder}/losses").exists():
            raise ValueError(
                f"{folder} does not keep its losses as state; start the stream in a new folder"
            )
        schema = "experiment STRING, run STRING, stretch BIGINT, last_epoch INT, best STRUCT<loss: DOUBLE, step: INT>"
        self.standings = UniqueKeyTable(
            spark, f"{folder}/standings", schema, [*RUN_KEY, "stretch"]
        )

    def writer(self, run_metrics: DataFrame) -> DataStreamWriter:
        # Keep the latest entry per step. Break timestamp ties by greatest value, with NaN highest and null lowest.
        latest_template = f"max(struct(logged_at, value, step)) FILTER (WHERE pmod(step, {STEPS_PER_STATE}) = {{}})"
        entries = F.expr(
            f"array({', '.join(map(latest_template.format, range(STEPS_PER_STATE)))}) AS entries"
        )
        step_bucket = F.floor(F.col("step") / STEPS_PER_STATE).alias("stretch")
        finite_entries = F.filter("entries", lambda entry: is_finite(entry.value))
        best = F.array_min(
            F.transform(
                finite_entries,
                lambda x: F.struct(x.value.alias("loss"), x.step.alias("step")),
            )
        )
        bucket_stats = (
            run_metrics.filter("metric = 'val_loss'")
            .groupBy(*RUN_KEY, step_bucket)
            .agg(entries)
            .select(
                *RUN_KEY,
                "stretch",
                F.array_max("entries.step").alias("last_epoch"),
                best.alias("best"),
            )
        )
        return bucket_stats.writeStream.outputMode("update").foreachBatch(
            lambda df, _: self.standings.append(df)
        )

    def read(self) -> DataFrame:
        runs = (
            self.standings.read()
            .groupBy(*RUN_KEY)
            .agg(F.max("last_epoch").alias("last"), F.min("best").alias("best"))
        )
        return runs.selectExpr(
            *RUN_KEY,
            "last AS last_epoch",
            "best.step AS best_epoch",
            "best.loss AS best_val_loss",
        )

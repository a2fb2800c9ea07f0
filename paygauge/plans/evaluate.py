"""Model evaluation on held-out examples, logged as a separate run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygauge.cluster import checkpoint
from paygauge.functions.metrics import regression_metrics, squared_error
from paygauge.models.head import Head
from paygauge.models.model import SalaryModel
from paygauge.models.text_side import FrozenText
from paygauge.operators.batching import batch_loss_weight, shuffle_order
from paygauge.plans.encoded import EncodedExamples
from paygauge.settings import TrainingSettings
from paygauge.sources.tracking import Run

LOGGED_METRICS = ("test_loss", "r2", "rmse", "mae")

log = logging.getLogger(__name__)


def evaluate(
    examples: DataFrame,
    model: SalaryModel,
    run: Run,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Score the test examples and log the metrics, parameters and model to ``run``.

    Returns one row with ``row_count``, ``test_loss``, ``mse``, ``r2``, ``rmse`` and ``mae``. The test loss
    is the unweighted mean over seeded, shuffled batches. Embeddings cached in the same tracking directory
    during training are reused.
    """
    if isinstance(model.regressor, Head):
        model.regressor.require_shape(
            model.encoder.width, model.data.widths, settings.hidden_size
        )
    examples = EncodedExamples(run.experiment, FrozenText(model.encoder)).get_if_stored(
        examples
    )
    scored_df = checkpoint(
        model.score(examples.filter("split = 'test'")).select(
            "row_id", "label", "prediction"
        )
    )
    weight = batch_loss_weight(
        scored_df, scored_df.count(), shuffle_order(settings.seed), settings.batch_size
    )
    row_count, *metric_cols = regression_metrics(model.data.log_target)
    report = scored_df.agg(
        row_count, F.sum(squared_error() * weight).alias("test_loss"), *metric_cols
    ).toArrow()

    metrics = {name: report[name][0].as_py() for name in LOGGED_METRICS}
    model.save(run.folder / "model")
    run.log_params(
        model.params()
        | {"loss_fn": "mse", "batch_size": settings.batch_size, "seed": settings.seed}
    )
    run.log_metrics(metrics)
    log.info("run %s: %s", run.name, metrics)
    return examples.sparkSession.createDataFrame(report)

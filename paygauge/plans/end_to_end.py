"""Restartable end-to-end job that prepares source data, then trains, evaluates and saves a model."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame

from paygauge.models.encoder import TextEncoder
from paygauge.models.text_side import FrozenText
from paygauge.operators.examples import build_labelled_rows
from paygauge.plans.evaluate import evaluate
from paygauge.plans.model_input import assign_row_ids
from paygauge.plans.prepare import Source, prepare
from paygauge.plans.stages import run_stage
from paygauge.plans.train import train
from paygauge.settings import Settings
from paygauge.sources.csv_files import write_csv
from paygauge.sources.files import Location
from paygauge.sources.tracking import Experiment


def build_model(
    source: Source,
    encoder: TextEncoder,
    cutoff: dt.date,
    experiment_name: str,
    output: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Prepare the splits, train and evaluate. Return the scored valid rows of all splits, without text columns.

    In addition to the ``prepare`` stages, ``output`` contains ``examples``, ``tracking`` (the training
    and evaluation runs and their models) and ``evaluation`` (the test metrics).
    """
    output_dir = Location(source.spark, output)
    prepared = prepare(source, cutoff, output, settings)
    data_settings = replace(settings.data, widths=prepared.vocabulary.widths)
    examples = build_labelled_rows(
        assign_row_ids(
            prepared.rows.filter("valid"), prepared.token, output_dir / "examples"
        ),
        data_settings,
    )

    experiment = Experiment(
        source.spark, (output_dir / "tracking").path, experiment_name
    )
    trained = train(
        examples, FrozenText(encoder), experiment, settings.training, data_settings
    )

    test_run = experiment.run(f"{trained.run.name}-test")
    report_dir = output_dir / "evaluation"
    run_stage(
        report_dir,
        [experiment_name, test_run.name, prepared.token],
        lambda: write_csv(
            evaluate(trained.examples, trained.model, test_run, settings.training),
            report_dir.path,
        ),
    )
    return trained.model.score(trained.examples).drop("embedding")

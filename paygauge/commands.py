"""CLI command handlers. Each loads its inputs and runs a single job."""

from __future__ import annotations

import datetime as dt
import inspect
from dataclasses import replace

from pyspark.sql import SparkSession

from paygauge.models.head import Head
from paygauge.models.model import load_encoder, load_model
from paygauge.models.text_side import FrozenText, TunedText
from paygauge.operators.cleaning import Cleaner
from paygauge.operators.estimates import Estimator
from paygauge.operators.examples import build_labelled_rows
from paygauge.operators.snapshot import RoleLinks
from paygauge.plans import end_to_end, regressors
from paygauge.plans import evaluate as evaluation
from paygauge.plans import prepare as stages
from paygauge.plans import train as training
from paygauge.plans.estimate import estimate_missing
from paygauge.plans.incremental import (
    CleanStore,
    PostingStore,
    RunHistory,
    SnapshotStore,
)
from paygauge.plans.model_input import read_prepared_rows, write_examples
from paygauge.queries import (
    fitting,
    monitoring,
    postings,
    preparation,
    sampling,
    scoring,
)
from paygauge.settings import Settings
from paygauge.sources.files import Location
from paygauge.sources.tables import Tables, materialize_to_parquet
from paygauge.sources.tracking import Experiment
from paygauge.sources.vocabulary import (
    Vocabulary,
    read_vocabulary_json,
    standard_stop_words,
)
from paygauge.streaming.postings import (
    CleanStream,
    DailyIntakeStream,
    EstimateStream,
    SnapshotStream,
)
from paygauge.streaming.runs import BestEpochStream, EvaluationStream

STREAM_JOBS = ("snapshot", "clean", "estimates", "intake", "evaluation", "best-epoch")
QUERIES = {
    name: function
    for module in (preparation, postings, sampling, scoring, fitting, monitoring)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def ingest(
    spark: SparkSession,
    settings: Settings,
    *,
    cutoff: dt.date,
    output: str,
    tables: str | None = None,
    databases: str | None = None,
) -> None:
    """Ingest postings that list a salary and predate the cutoff into the raw stage, along with their roles."""
    _require_exactly_one(tables=tables, databases=databases)
    if tables:
        stages.ingest(Tables(spark, tables), cutoff, output)
    else:
        stages.ingest_databases(spark, databases, cutoff, output)


def import_stage(
    spark: SparkSession, settings: Settings, *, file: str, output: str
) -> None:
    """Import a raw, clean or split CSV file of any size as a Parquet table, preserving row positions."""
    stages.import_stage(spark, file, output)


def preprocess(
    spark: SparkSession,
    settings: Settings,
    *,
    raw: str,
    output: str,
    tables: str | None = None,
    vocabulary: str | None = None,
) -> None:
    """Transform the raw stage into the clean stage."""
    _require_exactly_one(tables=tables, vocabulary=vocabulary)
    if tables:
        cleaner = Cleaner.from_tables(Tables(spark, tables), settings.cleaning)
    else:
        label_vocabulary = Vocabulary.from_table(
            read_vocabulary_json(spark, vocabulary)
        )
        cleaner = Cleaner(label_vocabulary, standard_stop_words(), settings.cleaning)
    stages.preprocess(spark, raw, cleaner, output)


def split(spark: SparkSession, settings: Settings, *, clean: str, output: str) -> None:
    """Split the clean stage into train, val and test sets."""
    stages.split(spark, clean, settings.split, output)


def validate(
    spark: SparkSession, settings: Settings, *, train: str, val: str, test: str
) -> int:
    """Validate the train, val and test CSVs against the clean schema. Exit with code 1 if any fails."""
    report_df = stages.validate(spark, {"train": train, "val": val, "test": test})
    report_df.show()
    return 0 if report_df.filter("NOT passed").isEmpty() else 1


def prepare(
    spark: SparkSession,
    settings: Settings,
    *,
    output: str,
    cutoff: dt.date | None = None,
    tables: str | None = None,
    vocabulary: str | None = None,
    databases: str | None = None,
    raw: str | None = None,
    clean: str | None = None,
) -> None:
    """Ingest, preprocess, split and validate, starting from any stage and skipping up-to-date stages."""
    source = _open_source(
        spark, tables, vocabulary, databases=databases, raw=raw, clean=clean
    )
    stages.prepare(source, cutoff, output, settings)


def examples(
    spark: SparkSession, settings: Settings, *, sets: str, encoder: str, output: str
) -> None:
    """Write token ids, attention masks, one-hot features and labels by split. --encoder may be a tokenizer file."""
    write_examples(spark, sets, encoder, output, settings.data)


def embed(
    spark: SparkSession, settings: Settings, *, sets: str, encoder: str, output: str
) -> None:
    """Write the prepared rows with their embeddings. Pass the output to other commands as --sets to skip encoding."""
    embedded_df = load_encoder(Location(spark, encoder), settings.data).embed(
        read_prepared_rows(spark, sets)
    )
    materialize_to_parquet(
        embedded_df, Tables(spark, output).location("split_rows").path
    )


def train(
    spark: SparkSession,
    settings: Settings,
    *,
    sets: str,
    encoder: str,
    tracking: str,
    experiment: str,
    run: str | None = None,
    start_from: str | None = None,
    finetune: bool = False,
) -> None:
    """Train the neural model and print its path. Rerun the same command to resume an interrupted run."""
    labelled_rows = build_labelled_rows(read_prepared_rows(spark, sets), settings.data)
    text_encoder = (TunedText if finetune else FrozenText)(
        load_encoder(Location(spark, encoder), settings.data)
    )
    init_head = Head.load(Location(spark, start_from)) if start_from else None
    exp = Experiment(spark, tracking, experiment)
    print(
        training.train(
            labelled_rows,
            text_encoder,
            exp,
            settings.training,
            settings.data,
            init_head,
            run,
        ).model_folder.path
    )


def search(
    spark: SparkSession,
    settings: Settings,
    *,
    sets: str,
    encoder: str,
    tracking: str,
    experiment: str,
) -> None:
    """Run a grid search over optimizers and learning rate schedules, and print the best model's path."""
    labelled_rows = build_labelled_rows(read_prepared_rows(spark, sets), settings.data)
    text_encoder = FrozenText(load_encoder(Location(spark, encoder), settings.data))
    exp = Experiment(spark, tracking, experiment)
    print(
        training.search(
            labelled_rows, text_encoder, exp, settings.training, settings.data
        )[0].model_folder.path
    )


def fit(
    spark: SparkSession, settings: Settings, *, sets: str, encoder: str, output: str
) -> None:
    """Fit and save the linear model or tree ensemble specified in the settings."""
    labelled_rows = build_labelled_rows(read_prepared_rows(spark, sets), settings.data)
    text_encoder = load_encoder(Location(spark, encoder), settings.data)
    regressors.fit_regressor(
        labelled_rows, text_encoder, output, settings.regressor, settings.data
    )


def tune(
    spark: SparkSession,
    settings: Settings,
    *,
    sets: str,
    model: str,
    output: str,
    epoch: int | None = None,
) -> None:
    """Refit only the output layer of a neural model, and save the result as a new model."""
    loaded_model = load_model(Location(spark, model), settings.data, epoch)
    labelled_rows = build_labelled_rows(
        read_prepared_rows(spark, sets), loaded_model.data
    )
    regressors.tune_output_layer(
        labelled_rows, loaded_model, output, settings.training
    ).show(settings.training.epochs)


def evaluate(
    spark: SparkSession,
    settings: Settings,
    *,
    sets: str,
    model: str,
    tracking: str,
    experiment: str,
    epoch: int | None = None,
) -> None:
    """Evaluate a model on the test set and log the metrics as a new run."""
    loaded_model = load_model(Location(spark, model), settings.data, epoch)
    labelled_rows = build_labelled_rows(
        read_prepared_rows(spark, sets), loaded_model.data
    )
    evaluation.evaluate(
        labelled_rows,
        loaded_model,
        Experiment(spark, tracking, experiment).run(),
        settings.training,
    ).show()


def estimate(
    spark: SparkSession,
    settings: Settings,
    *,
    tables: str,
    model: str,
    output: str,
    epoch: int | None = None,
) -> None:
    """Estimate salaries for postings that do not list one."""
    estimate_missing(
        Tables(spark, tables),
        load_model(Location(spark, model), settings.data, epoch),
        output,
    )


def build_model(
    spark: SparkSession,
    settings: Settings,
    *,
    experiment: str,
    output: str,
    cutoff: dt.date | None = None,
    tables: str | None = None,
    vocabulary: str | None = None,
    databases: str | None = None,
    raw: str | None = None,
    clean: str | None = None,
    encoder: str | None = None,
) -> None:
    """Prepare, train and evaluate, skipping completed steps."""
    source = _open_source(
        spark, tables, vocabulary, databases=databases, raw=raw, clean=clean
    )
    _require_exactly_one(encoder=encoder or tables)
    text_encoder = load_encoder(Location(spark, encoder or tables), settings.data)
    end_to_end.build_model(source, text_encoder, cutoff, experiment, output, settings)


def advance(
    spark: SparkSession, settings: Settings, *, tables: str, cutoff: dt.date, store: str
) -> None:
    """Incrementally advance a stored snapshot to a later cutoff, adding only the new dates."""
    reader = Tables(spark, tables)
    SnapshotStore(spark, store).advance(
        reader.read("vacancy"), RoleLinks.from_tables(reader), cutoff
    )


def upsert(spark: SparkSession, settings: Settings, *, tables: str, store: str) -> None:
    """Upsert vacancy_updates into the stored postings table, initializing it from vacancy if needed."""
    reader = Tables(spark, tables)
    posting_store = PostingStore(spark, store)
    posting_store.start_from(reader.read("vacancy"))
    posting_store.merge(reader.read("vacancy_updates"))


def refresh(
    spark: SparkSession, settings: Settings, *, tables: str, cutoff: dt.date, store: str
) -> None:
    """Apply vacancy_updates to the stored clean stage, initializing it from vacancy if needed."""
    reader = Tables(spark, tables)
    cleaner = Cleaner.from_tables(reader, settings.cleaning)
    role_links = RoleLinks.from_tables(reader)
    clean_store = CleanStore(spark, store, cleaner, role_links, cutoff)
    clean_store.start_from(reader.read_spread("vacancy"))
    clean_store.refresh(reader.read("vacancy_updates"))


def merge_history(
    spark: SparkSession, settings: Settings, *, tables: str, store: str
) -> None:
    """Merge run_metrics and run_params (e.g. from a tracking directory) into the run history."""
    reader = Tables(spark, tables)
    history = RunHistory(spark, store)
    history.merge_params(reader.read("run_params"))
    history.merge_metrics(reader.read("run_metrics"))


def stream(
    spark: SparkSession,
    settings: Settings,
    *,
    job: str,
    inbox: str,
    output: str,
    tables: str | None = None,
    cutoff: dt.date | None = None,
    model: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run a streaming job. The snapshot, clean and estimates jobs require --tables; snapshot also requires --cutoff."""
    if job in ("snapshot", "clean", "estimates"):
        _require_exactly_one(tables=tables)
        static_tables = Tables(spark, tables)
    match job:
        case "snapshot":
            _require_exactly_one(cutoff=cutoff)
            streaming_job = SnapshotStream(
                spark, output, static_tables.read("job_role"), cutoff
            )
        case "clean":
            cleaner = Cleaner.from_tables(static_tables, settings.cleaning)
            streaming_job = CleanStream(
                spark, output, cleaner, RoleLinks.from_tables(static_tables)
            )
        case "estimates":
            loaded_model = load_model(Location(spark, model or tables), settings.data)
            estimator = Estimator(Cleaner.from_tables(static_tables), loaded_model)
            streaming_job = EstimateStream(
                spark, output, estimator, RoleLinks.from_tables(static_tables)
            )
        case "intake":
            streaming_job = DailyIntakeStream(spark, output, settings.cleaning)
        case "evaluation":
            streaming_job = EvaluationStream(spark, output)
        case _:
            streaming_job = BestEpochStream(spark, output)
    streaming_job.start(inbox, interval, files_per_batch).awaitTermination()


def query(
    spark: SparkSession,
    settings: Settings,
    *,
    name: str,
    tables: str,
    output: str | None = None,
) -> None:
    """Run a named query with the default settings, and write the result as Parquet or show its first rows."""
    if settings != Settings():
        raise ValueError("queries always use the default settings")
    result_df = QUERIES[name](spark, tables)
    if output:
        materialize_to_parquet(result_df, output)
    else:
        result_df.show()


def _open_source(
    spark: SparkSession, tables: str | None, vocabulary: str | None, **paths: str | None
) -> stages.Source:
    """Resolve the source: rows from one of ``paths`` (default ``tables``), lookups from the tables or vocabulary."""
    _require_exactly_one(tables=tables, vocabulary=vocabulary)
    if tables and not any(paths.values()):
        return stages.Source.from_tables(Tables(spark, tables))
    _require_exactly_one(**paths)
    kind = next(kind for kind, path in paths.items() if path)
    if tables:
        return replace(
            stages.Source.from_tables(Tables(spark, tables)),
            kind=kind,
            path=paths[kind],
        )
    return stages.Source.from_files(spark, kind, paths[kind], vocabulary)


def _require_exactly_one(**options: object) -> None:
    if sum(value is not None for value in options.values()) != 1:
        raise ValueError("give " + " or else ".join(f"--{name}" for name in options))


COMMANDS = (
    *(ingest, import_stage, preprocess, split, validate, prepare),
    *(examples, embed, train, search, fit, tune, evaluate, estimate, build_model),
    *(advance, upsert, refresh, merge_history, stream, query),
)

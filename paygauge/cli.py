"""Command-line interface. Exposes ``paygauge.commands`` as subcommands, with keyword-only parameters as options."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Sequence

from paygauge import commands
from paygauge.cluster import build_session, scratch_space
from paygauge.settings import Settings

# argparse settings for each option. An option is required unless the command's parameter has a default.
_OPTIONS = {
    "tables": {"help": "folder of Parquet tables"},
    "databases": {
        "help": "SQLite file, or folder of such files, to read instead of --tables"
    },
    "vocabulary": {
        "help": "JSON vocabulary to use, with the standard stop words, instead of --tables"
    },
    "cutoff": {
        "help": "take postings published before this day (yyyy-mm-dd)",
        "type": dt.date.fromisoformat,
    },
    "raw": {
        "help": "the raw stage as CSV, from ingest or another tool; ids are optional"
    },
    "clean": {
        "help": "the clean stage as CSV, from preprocess or another tool; ids are optional"
    },
    "file": {"help": "one CSV file with a raw stage, a clean stage or a set"},
    "sets": {
        "help": "the folder written by split, or one with train, val and test CSV files or a split_rows table"
    },
    "train": {"help": "CSV file or folder of the train set"},
    "val": {"help": "CSV file or folder of the validation set"},
    "test": {"help": "CSV file or folder of the test set"},
    "encoder": {
        "help": "folder with word_pieces, the three encoder tables, or model.onnx and tokenizer.json"
    },
    "model": {
        "help": "a saved model, or a folder with word_pieces and head_checkpoints tables"
    },
    "epoch": {
        "help": "which of the head_checkpoints to use; by default the last",
        "type": int,
    },
    "start_from": {
        "help": "folder whose last head checkpoint gives the starting weights"
    },
    "finetune": {"help": "also train the encoder", "action": "store_true"},
    "tracking": {"help": "folder for run logs, checkpoints and models"},
    "experiment": {"help": "name of the experiment; it is created if it is new"},
    "run": {
        "help": "name of the run; by default it follows from the examples and settings"
    },
    "store": {"help": "folder of the stored table"},
    "inbox": {
        "help": "folder whose subfolders, named after tables, receive Parquet files"
    },
    "interval": {"help": "keep running and look for files this often, e.g. '1 minute'"},
    "files_per_batch": {
        "help": "the most files to take in one micro-batch",
        "type": int,
    },
    "job": {"help": "the streaming job", "choices": commands.STREAM_JOBS},
    "name": {
        "help": "one of: %(choices)s",
        "choices": commands.QUERIES,
        "metavar": "QUERY",
    },
    "output": {"help": "folder to write to"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="paygauge", description="Prepare job postings and estimate their pay."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands.COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--settings", help="TOML file that overrides the default settings"
        )
        for name, parameter in inspect.signature(command).parameters.items():
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = f"--{name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    required=parameter.default is parameter.empty,
                    **_OPTIONS[name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    settings_file = options.pop("settings")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("paygauge").setLevel(logging.INFO)
    try:
        settings = Settings.from_toml(settings_file) if settings_file else Settings()
        spark = build_session()
        with scratch_space(spark):
            return command(spark, settings, **options) or 0
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"paygauge: {error}") from error

"""Default inputs shared across queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from paygauge.models.encoder import MeanPoolingEncoder
from paygauge.models.transformer import TransformerEncoder
from paygauge.operators.cleaning import filter_plausible_salaries
from paygauge.operators.examples import build_labelled_rows
from paygauge.operators.snapshot import filter_by_publication_date
from paygauge.settings import DataSettings, Settings
from paygauge.sources.tables import Tables
from paygauge.sources.vocabulary import collect_stop_words

CUTOFF = dt.date(2025, 1, 1)
SETTINGS = Settings()


def read_postings_with_salary(
    tables: Tables, cutoff: dt.date | None = CUTOFF
) -> DataFrame:
    """Read the postings that qualify for the clean stage, with salaries converted but no other cleaning applied."""
    return filter_plausible_salaries(
        filter_by_publication_date(tables.read("vacancy"), cutoff)
    )


def stop_words(tables: Tables) -> list[str]:
    return collect_stop_words(tables.read("stop_words"))


def examples(tables: Tables, data_settings: DataSettings = SETTINGS.data) -> DataFrame:
    """Return the usable rows of the prepared splits with their labels."""
    return build_labelled_rows(tables.read_spread("split_rows"), data_settings)


def encoder(tables: Tables) -> MeanPoolingEncoder:
    return MeanPoolingEncoder.load(tables.folder, SETTINGS.data.max_length)


def load_transformer(tables: Tables) -> TransformerEncoder:
    return TransformerEncoder.load(tables.folder, SETTINGS.data.max_length)

"""Tests that Python workers process text in bounded batches regardless of partition size."""

import sqlite3
from contextlib import closing

import pyarrow as pa
import pytest

from paygauge.models import tokenizer
from paygauge.queries import defaults, fitting, scoring
from paygauge.sources.sqlite_source import fetch_batches
from paygauge.sources.tables import Tables

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def largest_batch(spark):
    """Restore Spark's default Arrow batch limit and return a function giving the max batch bytes for 12 MB of text."""

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    texts_df = spark.range(3000, numPartitions=1).selectExpr(
        "repeat('word', 1000) || id AS text"
    )
    return lambda: max(
        texts_df.mapInArrow(get_batch_sizes, "size BIGINT").collect()
    ).size


def test_encoder_limits_arrow_batch_size(spark, odd_dir, largest_batch):
    tables = Tables(spark, odd_dir)
    defaults.encoder(tables).source(tables.read("split_rows"))
    assert largest_batch() < 4 << 20


def test_large_batch_is_tokenized_in_chunks(spark, odd_dir, monkeypatch):
    tokenize = defaults.encoder(Tables(spark, odd_dir)).tokenizer.cutter(16)
    original_frame = tokenizer._frame
    chunk_sizes = []
    texts = ["", "a b", "b " * 150_000, "a"] * 4
    expected = [tokenize(pa.array([text]))[0].as_py() for text in texts]
    monkeypatch.setattr(
        tokenizer,
        "_frame",
        lambda pieces, *args: chunk_sizes.append(len(pieces))
        or original_frame(pieces, *args),
    )
    assert tokenize(pa.array(texts)).to_pylist() == expected
    assert len(chunk_sizes) == 3


def test_sqlite_fetch_limits_batch_size_for_large_rows():
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.execute("CREATE TABLE texts (id INTEGER, text TEXT)")
        conn.executemany(
            "INSERT INTO texts VALUES (?, ?)", ((i, "word" * 1000) for i in range(3001))
        )
        batches = list(
            fetch_batches(
                conn, "texts", pa.schema({"id": pa.int64(), "text": pa.string()})
            )
        )
    assert pa.concat_batches(batches)["id"].to_pylist() == list(range(3001))
    assert max(batch.nbytes for batch in batches) < 4 << 20


def test_backtest_limits_arrow_batch_size(spark, odd_dir, largest_batch):
    fitting.temporal_backtest(spark, odd_dir)
    assert largest_batch() < 4 << 20


def test_offer_comparison_limits_arrow_batch_size(spark, odd_dir, largest_batch):
    scoring.offer_versus_estimate(spark, odd_dir)
    assert largest_batch() < 4 << 20


def test_end_to_end_job_limits_arrow_batch_size(spark, empty_dir, largest_batch):
    fitting.source_to_evaluated_model(spark, empty_dir)
    assert largest_batch() < 4 << 20

"""Tests for stored tables and the stores built on them, covering late, replayed and interrupted batches."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from paygauge.operators import snapshot
from paygauge.operators.cleaning import Cleaner
from paygauge.operators.snapshot import RoleLinks
from paygauge.plans.incremental import (
    CleanStore,
    PostingStore,
    RunHistory,
    SnapshotStore,
)
from paygauge.queries import monitoring_sql, preparation_sql
from paygauge.queries.defaults import CUTOFF
from paygauge.sources.stored import AppendOnlyTable, UpsertTable, UniqueKeyTable
from paygauge.sources.tables import Tables
from tests.compare import (
    assert_matches_sql,
    create_dataframe,
    sort_rows,
    to_sorted_tuples,
)

SCHEMA = "key INT, version INT, value STRING"


def make_out_of_order_batches(df):
    """Return three out-of-order batches followed by a replay of the first."""
    return [
        df.filter(F.pmod(F.xxhash64(*df.columns), 3) == bucket)
        for bucket in (2, 0, 1, 2)
    ]


def test_append_is_idempotent_per_batch_id(spark, tmp_path, unmounted):
    table = AppendOnlyTable(spark, unmounted(tmp_path), SCHEMA)
    assert to_sorted_tuples(table.read()) == []
    for batch_id in (0, 0, 1, 0):
        table.append(create_dataframe(spark, [(1, batch_id, "a")], SCHEMA), batch_id)
    assert to_sorted_tuples(table.read()) == [(1, 0, "a"), (1, 1, "a")]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = UniqueKeyTable(spark, str(tmp_path), SCHEMA, ["key"], ["version"])
    table.upsert(create_dataframe(spark, [(1, 1, "old")], SCHEMA))
    failing_df = spark.range(4).selectExpr(
        "int(id) key", "2 version", "IF(id = 3, raise_error('lost'), 'new') value"
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df)
    assert to_sorted_tuples(table.read()) == [(1, 1, "old")]
    assert len(table.unused_folders()) == 1


@pytest.mark.parametrize(
    ("kind", "rows_per_key"), [(UpsertTable, 2), (UniqueKeyTable, 1)]
)
@pytest.mark.parametrize("first_keys", [5, 3000])
def test_compaction_preserves_highest_version_per_key(
    spark, tmp_path, kind, rows_per_key, first_keys
):
    table, rng, expected = (
        kind(spark, str(tmp_path), SCHEMA, ["key"], ["version"]),
        random.Random(3),
        {},
    )
    table.max_loads = 3
    for load in range(6):
        keys = rng.sample([None, *range(-3, 8)], 7) if load else range(first_keys)
        rows = [(key, rng.choice([None, 1, 2, 3]), f"load {load}") for key in keys]
        table.append(create_dataframe(spark, rows * rows_per_key, SCHEMA).coalesce(1))
        expected |= {
            row[0]: row
            for row in rows
            if (row[1] or 0) >= (expected.get(row[0], row)[1] or 0)
        }
        assert to_sorted_tuples(table.read()) == sort_rows(
            [*expected.values()] * rows_per_key
        )
    table.compact()
    assert to_sorted_tuples(table.read()) == sort_rows(
        [*expected.values()] * rows_per_key
    )
    assert len(table.unused_folders()) == len(list(tmp_path.glob("load-*"))) - 1


def test_posting_store_keeps_latest_fetch(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    store = PostingStore(spark, str(tmp_path))
    for batch_df in make_out_of_order_batches(tables.read("vacancy_updates")):
        store.start_from(tables.read("vacancy"))
        store.merge(batch_df)
    assert_matches_sql(store.read(), preparation_sql.CURRENT_POSTINGS, odd_dir)


def test_run_history_keeps_latest_metrics_and_deduplicates_params(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    history = RunHistory(spark, str(tmp_path))
    for metrics_df, params_df in zip(
        make_out_of_order_batches(tables.read("run_metrics")),
        make_out_of_order_batches(tables.read("run_params")),
    ):
        history.merge_metrics(metrics_df)
        history.merge_params(params_df)
    assert_matches_sql(history.read_metrics(), monitoring_sql.LATEST_METRICS, odd_dir)
    assert_matches_sql(
        history.read_params(), "SELECT DISTINCT * FROM run_params", odd_dir
    )


def test_clean_store_is_independent_of_refresh_order(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    store = CleanStore(
        spark,
        str(tmp_path),
        Cleaner.from_tables(tables),
        RoleLinks.from_tables(tables),
        CUTOFF,
    )
    store.start_from(tables.read("vacancy"))
    for batch_df in make_out_of_order_batches(tables.read("vacancy_updates")):
        store.refresh(batch_df)
        store.table.compact()
    assert_matches_sql(store.read(), preparation_sql.REFRESHED_CLEAN_ROWS, odd_dir)
    with pytest.raises(ValueError, match="has the cutoff 2025-01-01"):
        CleanStore(
            spark, str(tmp_path), store.cleaner, store.links, dt.date(2025, 2, 1)
        )


def test_snapshot_advance_is_idempotent_and_does_not_rewrite_files(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    postings_df = tables.read("vacancy")
    links = RoleLinks.from_tables(tables)
    SnapshotStore(spark, str(tmp_path)).advance(
        postings_df, links, dt.date(2024, 10, 1)
    )
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }

    store = SnapshotStore(spark, str(tmp_path))
    for cutoff in (
        "2024-11-01",
        "2024-11-01",
        "2024-12-01",
        "2024-10-15",
        "2025-01-01",
    ):
        store.advance(postings_df, links, dt.date.fromisoformat(cutoff))
    assert store.cutoff == CUTOFF
    assert {path: path.stat().st_mtime_ns for path in initial_mtimes} == initial_mtimes
    assert_matches_sql(store.read(), preparation_sql.INCREMENTAL_SNAPSHOT, odd_dir)


def test_batch_above_broadcast_limit_joins_same_role_links(spark, odd_dir, monkeypatch):
    tables = Tables(spark, odd_dir)
    postings_df = tables.read("vacancy").select("id").filter("id % 2 = 1")
    links = RoleLinks.from_tables(tables)
    broadcast_result = to_sorted_tuples(links.of(postings_df).attach(postings_df))
    monkeypatch.setattr(snapshot, "MAX_DELIVERY_IDS", 3)
    assert (
        to_sorted_tuples(links.of(postings_df).attach(postings_df)) == broadcast_result
    )

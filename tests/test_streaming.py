"""Tests that streaming jobs match the batch results regardless of arrival order or restarts."""

import datetime as dt
import math
import random
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from paygauge.models.model import SalaryModel
from paygauge.operators import snapshot
from paygauge.operators.cleaning import Cleaner
from paygauge.operators.estimates import Estimator
from paygauge.operators.snapshot import RoleLinks
from paygauge.queries import monitoring_sql, preparation_sql, scoring_sql
from paygauge.queries.defaults import CUTOFF
from paygauge.schemas import TABLE_SCHEMAS
from paygauge.sources import by_id
from paygauge.sources.by_id import IdFilter, IdTable
from paygauge.sources.stored import AppendOnlyTable
from paygauge.sources.tables import Tables
from paygauge.streaming.postings import (
    CleanStream,
    DailyIntakeStream,
    EstimateStream,
    SnapshotStream,
)
from paygauge.streaming.runs import BestEpochStream, EvaluationStream
from tests.compare import (
    create_arrow_table,
    assert_matches_sql,
    create_dataframe,
    count_scanned_rows,
    to_sorted_tuples,
)


class Inbox:
    def __init__(self, folder):
        self.folder = folder

    def deliver(self, job, **tables):
        """Write one Parquet file per table and run the job until all available input is processed."""
        for name, rows in tables.items():
            (self.folder / name).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                create_arrow_table(rows, TABLE_SCHEMAS[name]),
                self.folder / name / f"{uuid.uuid4().hex}.parquet",
            )
        query = job.start(str(self.folder))
        query.awaitTermination()
        return query.lastProgress

    def deliver_shuffled(self, job, data_dir):
        rows_by_table = {
            name: to_sorted_tuples(pq.read_table(f"{data_dir}/{name}.parquet"))
            for name in job.sources
        }
        for rows in rows_by_table.values():
            random.Random(5).shuffle(rows)
        for batch_index in range(3):
            self.deliver(
                job,
                **{name: rows[batch_index::3] for name, rows in rows_by_table.items()},
            )


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/job"


@pytest.fixture(params=["before the commit", "after the commit"])
def deliver_with_a_stop(request, inbox, monkeypatch):
    """Return a function that writes input, fails the job just before or after its first commit, and restarts it."""
    original_commit = AppendOnlyTable._commit

    def failing_commit(*args):
        if request.param == "after the commit":
            original_commit(*args)
        raise RuntimeError("stopped by the test")

    def deliver_with_restart(job, **tables):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(AppendOnlyTable, "_commit", failing_commit)
            inbox.deliver(job, **tables)
        inbox.deliver(job)

    return deliver_with_restart


def posting(
    key, published_at="2024-05-05T10:00:00+0300", salary="900 BYR", title="cook"
):
    """Build a synthetic posting row."""
    return key, published_at, "soup", title, "full", "none", salary


def test_snapshot_stream_matches_batch_snapshot(spark, odd_dir, inbox, folder):
    job = SnapshotStream(spark, folder, Tables(spark, odd_dir).read("job_role"), CUTOFF)
    inbox.deliver_shuffled(job, odd_dir)
    assert_matches_sql(job.read(), preparation_sql.RAW_ROWS, odd_dir)


def test_late_role_link_replaces_unmatched_row(
    spark, inbox, folder, deliver_with_a_stop
):
    job = SnapshotStream(
        spark, folder, create_dataframe(spark, [(7, "cook")], "job_role"), CUTOFF
    )
    inbox.deliver(job, vacancy=[posting(1)])
    inbox.deliver(job, vacancy_roles=[(2, 7), (3, 7)])
    assert to_sorted_tuples(job.read().select("id", "role")) == [(1, None)]
    deliver_with_a_stop(job, vacancy=[posting(2)], vacancy_roles=[(1, 7), (1, 7)])
    assert to_sorted_tuples(job.read().select("id", "role")) == [
        (1, "cook"),
        (1, "cook"),
        (2, "cook"),
    ]


def test_clean_stream_matches_valid_batch_rows(
    spark, odd_dir, inbox, folder, monkeypatch
):
    monkeypatch.setattr(snapshot, "LINKS_PER_TASK", 100)
    tables = Tables(spark, odd_dir)
    job = CleanStream(
        spark, folder, Cleaner.from_tables(tables), RoleLinks.from_tables(tables)
    )
    inbox.deliver_shuffled(job, odd_dir)
    clean_sql = preparation_sql.dated_clean_rows_sql(cutoff=preparation_sql.NO_CUTOFF)
    assert_matches_sql(
        job.read(), f"FROM ({clean_sql}) WHERE {preparation_sql.IS_VALID}", odd_dir
    )


def test_clean_stream_quarantines_with_reasons(
    spark, odd_dir, folder, deliver_with_a_stop
):
    tables = Tables(spark, odd_dir)
    links = RoleLinks(
        create_dataframe(spark, [(key, 1) for key in range(7)], "vacancy_roles"),
        tables.read("job_role"),
    )
    job = CleanStream(spark, folder, Cleaner.from_tables(tables), links)
    salaries = {2: "a lot", 3: "900 GBP", 5: None, 6: "1 BYR"}
    bad_salary_rows = [posting(key, salary=salary) for key, salary in salaries.items()]
    deliver_with_a_stop(
        job,
        vacancy=[
            posting(0),
            posting(1, published_at="May"),
            posting(4, title="The"),
            *bad_salary_rows,
        ],
    )
    assert to_sorted_tuples(job.read().select("id")) == [(0,)]
    reasons = {1: "bad_date", 2: "malformed", 3: "unknown_currency", 4: "invalid"}
    assert to_sorted_tuples(job.quarantine.read().select("id", "reason")) == list(
        reasons.items()
    )


def test_estimate_stream_keeps_latest_version(spark, odd_dir, inbox, folder):
    tables = Tables(spark, odd_dir)
    estimator = Estimator(Cleaner.from_tables(tables), SalaryModel.from_tables(tables))
    job = EstimateStream(spark, folder, estimator, RoleLinks.from_tables(tables))
    inbox.deliver_shuffled(job, odd_dir)
    estimates_sql = scoring_sql.with_estimates(preparation_sql.LATEST_UPDATES)
    assert_matches_sql(
        job.read(),
        f"SELECT id, fetch_id, roles_scored, estimate FROM ({estimates_sql})",
        odd_dir,
    )


def test_daily_intake_counts_late_postings_once(
    spark, inbox, folder, deliver_with_a_stop
):
    job = DailyIntakeStream(spark, folder)
    inbox.deliver(
        job,
        vacancy=[posting(1), posting(2, "2030-01-01", "1 BYR"), posting(3, None, None)],
    )
    deliver_with_a_stop(
        job, vacancy=[posting(4, salary="1100 BYR"), posting(5, "May", "")]
    )
    inbox.deliver(job, vacancy=[posting(6, salary=None)])
    assert set(to_sorted_tuples(job.read())) == {
        (dt.date(2024, 5, 5), 3, 1, 0, 0, 2, 1000.0),
        (dt.date(2030, 1, 1), 1, 0, 0, 1, 0, None),
        (None, 2, 1, 1, 0, 0, None),
    }


def test_evaluation_stream_aggregates_metrics_by_utc_day(
    spark, inbox, folder, deliver_with_a_stop
):
    def make_scored_row(label, prediction, day):
        return (
            "run",
            1,
            0,
            0,
            0,
            0,
            label,
            prediction,
            dt.datetime(2025, 3, day, 23, 59, tzinfo=dt.UTC),
        )

    job = EvaluationStream(spark, folder)
    inbox.deliver(
        job,
        scored_rows=[
            make_scored_row(1.0, 2.0, 1),
            make_scored_row(1.0, 1.0, 30),
            make_scored_row(1.0, math.nan, 2),
        ],
    )
    deliver_with_a_stop(
        job, scored_rows=[make_scored_row(3.0, 3.0, 1), make_scored_row(1.0, 1.0, 30)]
    )
    error = math.exp(2) - math.exp(1)
    assert {row.day.day: tuple(row)[2:] for row in job.read().collect()} == {
        1: pytest.approx((2, 0.5, 0.5, error / math.sqrt(2), error / 2)),
        30: (2, 0.0, None, 0.0, 0.0),
    }


def test_best_epoch_stream_matches_batch_result(spark, odd_dir, inbox, folder):
    job = BestEpochStream(spark, folder)
    inbox.deliver_shuffled(job, odd_dir)
    expected_sql = f"SELECT experiment, run, best_epoch, best_val_loss FROM ({monitoring_sql.BEST_EPOCHS})"
    assert_matches_sql(job.read().drop("last_epoch"), expected_sql, odd_dir)


def test_best_epoch_is_recomputed_when_step_is_overwritten(
    spark, inbox, folder, deliver_with_a_stop
):
    def make_loss_row(step, value, hour):
        return (
            "pay",
            "run",
            "val_loss",
            step,
            value,
            dt.datetime(2025, 3, 1, hour, tzinfo=dt.UTC),
        )

    job = BestEpochStream(spark, folder)
    inbox.deliver(
        job,
        run_metrics=[
            make_loss_row(1, 0.9, 1),
            make_loss_row(2, 0.5, 2),
            make_loss_row(3, 0.7, 3),
        ],
    )
    assert to_sorted_tuples(job.read()) == [("pay", "run", 3, 2, 0.5)]
    deliver_with_a_stop(
        job, run_metrics=[make_loss_row(2, math.nan, 4), make_loss_row(1, 0.1, 0)]
    )
    assert to_sorted_tuples(job.read()) == [("pay", "run", 3, 3, 0.7)]


def test_sparse_late_links_scan_only_matching_pages(spark, inbox, folder, monkeypatch):
    monkeypatch.setattr(by_id, "ROWS_PER_PAGE", 20)
    job = SnapshotStream(
        spark, folder, create_dataframe(spark, [(7, "cook")], "job_role"), CUTOFF
    )
    ids = range(0, 10**9, 10**4)
    shuffled_ids = random.Random(1).sample(ids, len(ids))
    late_ids = random.Random(2).sample(ids, 100)
    inbox.deliver(
        job,
        vacancy=map(posting, shuffled_ids),
        vacancy_roles=[(key, 7) for key in shuffled_ids],
    )
    scanned_row_counts = []
    original_rows_of = IdTable.rows_of

    def rows_of_spy(table, id_filter):
        scanned_row_counts.append(
            count_scanned_rows(table.read().filter(id_filter.condition))
        )
        return original_rows_of(table, id_filter)

    monkeypatch.setattr(IdTable, "rows_of", rows_of_spy)
    inbox.deliver(job, vacancy_roles=[(key, None) for key in late_ids])
    assert 100 <= sum(scanned_row_counts) <= 100 * 20
    assert job.rows.read().count() == len(ids) + 100
    assert sorted(
        row.id for row in job.read().filter("role IS NULL").collect()
    ) == sorted(late_ids)


@pytest.mark.parametrize(
    ("listed", "ranges", "most_scanned"),
    [(100, 2, 2_500), (20, 128, 6_000), (2, 1, 40_003)],
)
def test_size_limited_id_filter_matches_all_requested_ids(
    spark, tmp_path, monkeypatch, listed, ranges, most_scanned
):
    for name, value in {
        "ROWS_PER_GROUP": 100,
        "MAX_LISTED_IDS": listed,
        "MAX_RANGES": ranges,
    }.items():
        monkeypatch.setattr(by_id, name, value)
    table = IdTable(spark, str(tmp_path), "id BIGINT")
    boundary_ids = [-(2**63), 2**63 - 1]
    table.append(
        create_dataframe(
            spark, zip([*range(-20_000, 20_000), *boundary_ids, None]), "id BIGINT"
        )
    )
    expected_ids = sorted(
        [
            *boundary_ids,
            *(
                start + offset
                for start in range(-20_000, 20_000, 5_000)
                for offset in range(5)
            ),
        ]
    )
    id_filter = IdFilter.of(
        create_dataframe(
            spark, zip([*expected_ids, *expected_ids, None, 10**9]), "id BIGINT"
        )
    )
    assert sorted(row.id for row in table.rows_of(id_filter).collect()) == expected_ids
    assert count_scanned_rows(table.read().filter(id_filter.condition)) <= most_scanned


def test_late_loss_update_cost_is_independent_of_history_size(
    spark, inbox, folder, monkeypatch
):
    job = BestEpochStream(spark, folder)
    logged_at = dt.datetime(2025, 3, 1, 12, tzinfo=dt.UTC)
    with monkeypatch.context() as patch:
        patch.delattr(AppendOnlyTable, "_scan")
        for num_runs in (200, 2000):
            inbox.deliver(
                job,
                run_metrics=[
                    ("pay", f"run {n}", "val_loss", 1, 0.5, logged_at)
                    for n in range(num_runs)
                ],
            )
            progress = inbox.deliver(
                job,
                run_metrics=[
                    ("pay", f"run {num_runs - 1}", "val_loss", 2, 0.4, logged_at)
                ]
                * 9,
            )
            (state,) = progress.stateOperators
            assert (
                progress.numInputRows,
                state.numRowsUpdated,
                state.numRowsTotal,
            ) == (9, 1, num_runs)
    assert to_sorted_tuples(job.read().filter("best_epoch = 2")) == [
        ("pay", f"run {n}", 2, 2, 0.4) for n in (199, 1999)
    ]


def test_long_run_selects_earliest_minimum_loss_across_state_rows(spark, inbox, folder):
    def make_loss_rows(loss_by_step, hour):
        logged_at = dt.datetime(2025, 3, 1, hour, tzinfo=dt.UTC)
        return [
            ("pay", "run", "val_loss", step, value, logged_at)
            for step, value in loss_by_step.items()
        ]

    job = BestEpochStream(spark, folder)
    last_step = 2**31 - 1
    inbox.deliver(
        job,
        run_metrics=make_loss_rows(
            dict.fromkeys(range(-40, 3000), 0.9) | {-1: 0.1, 15: 0.2, 16: 0.2}, 1
        ),
    )
    inbox.deliver(job, run_metrics=make_loss_rows({-1: None, last_step: -math.inf}, 2))
    assert to_sorted_tuples(job.read()) == [("pay", "run", last_step, 15, 0.2)]

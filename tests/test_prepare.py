"""Test the output files, reports and reruns of the preparation jobs."""

import csv
import datetime as dt
import json
from dataclasses import replace

import pytest

from paygauge.operators import snapshot
from paygauge.operators.cleaning import Cleaner
from paygauge.plans import prepare
from paygauge.queries import preparation, preparation_sql
from paygauge.queries.defaults import CUTOFF
from paygauge.settings import CleaningSettings
from paygauge.sources.tables import Tables
from tests.compare import assert_matches_sql

STAGES = ("raw", "clean", "sets", "validation")
HEADER = "title,salary,role,extra,employment,experience,description\n"


@pytest.mark.parametrize("broadcast_bytes", [0, snapshot.MAX_BROADCAST_BYTES])
def test_skewed_join_preserves_all_role_links(
    spark, odd_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(snapshot, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(snapshot, "LINKS_PER_TASK", 3)
    monkeypatch.setattr(snapshot, "MAX_BROADCAST_POSTINGS", 10)
    assert_matches_sql(
        preparation.ingest_snapshot(spark, odd_dir), preparation_sql.RAW_ROWS, odd_dir
    )


def test_prepared_splits_contain_all_clean_rows(spark, data_dir):
    expected_sql = f"SELECT *, {preparation_sql.IS_VALID} AS valid FROM ({preparation_sql.CLEAN_ROWS})"
    assert_matches_sql(
        preparation.prepare_dataset(spark, data_dir).drop("split"),
        expected_sql,
        data_dir,
    )


def test_strict_mode_fails_before_overwriting_clean_stage(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    raw_path = f"{tmp_path}/raw"
    clean_path = f"{tmp_path}/clean"
    prepare.ingest(tables, CUTOFF, raw_path)
    cleaner = Cleaner.from_tables(tables)
    counts = prepare.preprocess(spark, raw_path, cleaner, clean_path)
    with pytest.raises(ValueError, match="cannot convert salary"):
        prepare.preprocess(
            spark,
            raw_path,
            replace(cleaner, settings=CleaningSettings(strict=True)),
            clean_path,
        )
    assert prepare.read_clean(spark, clean_path).count() == counts["clean_rows"]


def test_validation_reports_each_split_independently(spark, tmp_path):
    # Synthetic, intentionally malformed data.
    files = {
        "lenient/a.csv": HEADER
        + 't,NaN,3.0,x,1e0,999," "\nt,-1,-2,,0,0,"two\nlines"\n',
        "wrong_types/a.csv": HEADER + "t,1d,3.5,x,NaN,three,d\n,1,1,x,1,inf,d\n",
        "no_role/a.csv": "title,salary,employment,experience,description\nt,1,1,1,d\n",
        "no_role_no_rows/a.csv": "title,salary,employment,experience,description\n",
        "no_rows/a.csv": HEADER,
        "mixed_headers/a.csv": HEADER + "t,1,1,x,1,1,d\n",
        "mixed_headers/b.csv": "other\n1\n",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)
    split_names = ["absent", *(path.name for path in tmp_path.iterdir())]
    report_df = prepare.validate(
        spark, {name: f"{tmp_path}/{name}" for name in split_names}
    )
    assert {row.split: tuple(row)[1:] for row in report_df.collect()} == {
        "lenient": (2, 0, 0, 0, 0, 0, 0, 0, True),
        "wrong_types": (2, 2, 2, 1, 1, 0, 1, 1, False),
        "no_role": (1, 1, 0, 0, 1, 0, 0, 0, False),
        "no_rows": (*[0] * 8, True),
        "no_role_no_rows": (*[0] * 8, False),
        **dict.fromkeys(["mixed_headers", "absent"], (*[None] * 8, False)),
    }


def test_partitions_valid_rows_by_split_and_quarantines_invalid_rows(
    spark, odd_dir, tmp_path
):
    prepare.quarantine_invalid(Tables(spark, odd_dir).read("split_rows"), str(tmp_path))
    partition_filters = {
        "outcome=valid/set=val": "valid AND split = 'val'",
        "outcome=quarantine": "NOT valid",
    }
    for partition, condition in partition_filters.items():
        written_df = spark.read.parquet(f"{tmp_path}/{partition}").select(
            "row_id", "split", "errors", "valid"
        )
        assert_matches_sql(
            written_df,
            f"FROM ({preparation_sql.ROW_ERRORS}) WHERE {condition}",
            odd_dir,
        )

"""Test jobs that read SQLite files, a JSON vocabulary or externally produced stage files. All data is synthetic."""

import json
import sqlite3
from contextlib import closing
from dataclasses import replace

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paygauge.cli import main
from paygauge.plans import prepare
from paygauge.queries import preparation_sql
from paygauge.queries.defaults import CUTOFF, stop_words
from paygauge.sources.sqlite_files import read_sqlite
from paygauge.sources.tables import Tables
from tests.compare import assert_matches_sql, run_sql, to_sorted_tuples

CLEAN_FIELDS = "description,title,experience,employment,role,salary"


def write_sqlite_table(path, table_name, arrow_table, options=""):
    with closing(sqlite3.connect(path)) as conn, conn:
        conn.execute(
            f"CREATE TABLE {table_name} ({', '.join(arrow_table.column_names)}{options or ')'}"
        )
        values = zip(*(column.to_pylist() for column in arrow_table.columns))
        conn.executemany(
            f"INSERT INTO {table_name} VALUES ({', '.join('?' * arrow_table.num_columns)})",
            values,
        )


@pytest.fixture
def databases(odd_dir, tmp_path):
    """Write the source tables to SQLite with varied table name casing and file names, plus a non-database file."""
    source_dir = tmp_path / "source"
    (source_dir / "older").mkdir(parents=True)
    table_names = ("vacancy", "vacancy_roles", "job_role")
    postings, links, roles = (
        pq.read_table(f"{odd_dir}/{name}.parquet") for name in table_names
    )
    write_sqlite_table(source_dir / "x.db", "Vacancy", postings[:50])
    write_sqlite_table(source_dir / "y.db3", "VACANCY", postings[50:100])
    write_sqlite_table(source_dir / "older/_z.DB", "vacancy", postings[100:])
    write_sqlite_table(source_dir / "links", "Vacancy_Roles", links)
    write_sqlite_table(
        source_dir / "x.db", "Role", roles, ", PRIMARY KEY (id)) WITHOUT ROWID"
    )
    (source_dir / "notes.db").write_text("not a database")
    return source_dir


@pytest.fixture
def vocabulary(odd_dir, tmp_path):
    path = tmp_path / "labels.json"
    path.write_text(
        json.dumps(
            dict(to_sorted_tuples(pq.read_table(f"{odd_dir}/feature_labels.parquet")))
        )
    )
    return path


def test_ingest_reads_all_databases_and_preserves_output_on_missing_table(
    spark, odd_dir, databases, tmp_path
):
    raw_path = f"{tmp_path}/raw"
    prepare.ingest_databases(spark, str(databases), CUTOFF, raw_path)
    with pytest.raises(ValueError, match="holds a table vacancy_roles"):
        prepare.ingest_databases(spark, f"{databases}/x.db", CUTOFF, raw_path)
    assert_matches_sql(
        prepare.read_raw(spark, raw_path), preparation_sql.RAW_ROWS, odd_dir
    )


def test_remote_read_rejects_hidden_files_and_missing_tables(
    spark, databases, unmounted
):
    with pytest.raises(ValueError, match="name that Spark skips"):
        read_sqlite(spark, unmounted(databases), "vacancy")
    with pytest.raises(ValueError, match="holds a table vacancy"):
        read_sqlite(spark, unmounted(databases / "links"), "vacancy")


def test_partition_skew_is_bounded_with_sparse_rowids(spark, tmp_path):
    with closing(sqlite3.connect(tmp_path / "roles.db")) as conn, conn:
        conn.execute("CREATE TABLE role (id INTEGER PRIMARY KEY, name TEXT)")
        conn.executemany(
            "INSERT INTO role VALUES (?, 'cook')",
            [(key,) for key in (*range(20_000), 2**62)],
        )
    df = read_sqlite(spark, str(tmp_path), "job_role", bytes_per_task=32_768)
    partition_sizes = df.select(F.spark_partition_id()).toPandas().value_counts()
    assert sum(partition_sizes) == 20_001
    assert len(partition_sizes) >= 4 and max(partition_sizes) <= 2 * 20_001 / len(
        partition_sizes
    )


def test_large_remote_database_is_partitioned_and_reloaded_after_update(
    spark, tmp_path, unmounted
):
    for subdir, keys in {
        "a": range(20_000),
        "b": range(20_000, 40_000),
        "c": [40_000],
    }.items():
        (tmp_path / subdir).mkdir()
        write_sqlite_table(
            tmp_path / subdir / "roles.db",
            "role",
            pyarrow.table({"id": list(keys), "name": ["cook"] * len(keys)}),
        )
    df = read_sqlite(spark, unmounted(tmp_path), "job_role", bytes_per_task=32_768)
    assert sorted(to_sorted_tuples(df)) == [(key, "cook") for key in range(40_001)]
    assert max(df.select(F.spark_partition_id()).toPandas().value_counts()) <= 5000

    with closing(sqlite3.connect(tmp_path / "a/roles.db")) as conn, conn:
        conn.execute("PRAGMA journal_mode = WAL")
        conn.execute("UPDATE role SET name = 'chef'")
    assert (
        read_sqlite(spark, unmounted(tmp_path), "job_role", 32_768)
        .where("name = 'chef'")
        .count()
        == 20_000
    )


def test_stage_files_without_ids_are_cleaned_and_split_independently_of_row_order(
    spark, odd_dir, vocabulary, tmp_path
):
    raw_table = run_sql(preparation_sql.RAW_ROWS, odd_dir).drop_columns("role_id")
    pyarrow.csv.write_csv(
        raw_table.select(raw_table.column_names[::-1]), tmp_path / "raw.csv"
    )
    source = replace(
        prepare.Source.from_tables(Tables(spark, odd_dir)),
        kind="raw",
        path=f"{tmp_path}/raw.csv",
    )
    splits_df = prepare.prepare(source, None, f"{tmp_path}/first").rows.drop("valid")
    assert_matches_sql(
        splits_df.drop("split"),
        f"SELECT {CLEAN_FIELDS} FROM ({preparation_sql.CLEAN_ROWS})",
        odd_dir,
    )
    assert (
        next(tmp_path.glob("first/sets/split=val/*.csv"))
        .read_text()
        .startswith(f"{CLEAN_FIELDS}\n")
    )

    clean_pdf = (
        splits_df.drop("split")
        .toPandas()
        .astype({"role": float})
        .sample(frac=1, random_state=0)
    )
    clean_pdf.to_csv(tmp_path / "clean.csv")
    main(
        [
            "prepare",
            f"--clean={tmp_path}/clean.csv",
            f"--vocabulary={vocabulary}",
            f"--output={tmp_path}/second",
        ]
    )
    assert to_sorted_tuples(
        prepare.read_splits(spark, f"{tmp_path}/second/sets")
    ) == to_sorted_tuples(splits_df)


def test_read_clean_rejects_missing_columns_and_non_integer_codes(spark, tmp_path):
    (tmp_path / "short.csv").write_text("title,salary\ncook,900\n")
    (tmp_path / "fraction.csv").write_text(f"{CLEAN_FIELDS}\nsoup,cook,1.0,0,3.5,900\n")
    with pytest.raises(ValueError, match="lacks the columns description, experience"):
        prepare.read_clean(spark, f"{tmp_path}/short.csv")
    with pytest.raises(Exception, match="role is not a whole number: 3.5"):
        prepare.read_clean(spark, f"{tmp_path}/fraction.csv").collect()

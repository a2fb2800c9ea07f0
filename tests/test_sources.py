"""Test CSV and SQLite round trips, control files and settings. All data is synthetic."""

import csv
import random
import sqlite3
from contextlib import closing
from pathlib import Path

import pytest

from paygauge import cluster
from paygauge.settings import Settings, TrainingSettings
from paygauge.sources.csv_files import read_csv, write_csv, write_splits
from paygauge.sources.files import Location
from paygauge.sources.sqlite_files import read_sqlite
from tests.compare import create_dataframe, sort_rows, to_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    "\n",
    "\r",
    "\r\n",
    '"',
    "\\",
    ",",
    "#",
    " ",
    "\t",
    "я",
    "\x00",
    "﻿",
    "🚀",
    "null",
    "nan",
    "\x85",
]
TEXT_SCHEMA = "a STRING, id BIGINT, b STRING"


def make_edge_case_rows(count):
    rng = random.Random(1)

    def generate_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 4)))
        )

    return [(generate_text(), 2**62 + i, generate_text()) for i in range(count)]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rows = make_edge_case_rows(3000)
    path = f"{tmp_path}/new/folder"
    write_csv(create_dataframe(spark, [("earlier", 0, "output")], TEXT_SCHEMA), path)
    write_csv(create_dataframe(spark, rows, TEXT_SCHEMA).repartition(3), path)

    assert to_sorted_tuples(
        read_csv(spark, path, TEXT_SCHEMA, keep_empty_text=True)
    ) == sort_rows(rows)
    assert to_sorted_tuples(read_csv(spark, path, TEXT_SCHEMA)) == sort_rows(
        (a or None, key, b or None) for a, key, b in rows
    )
    stdlib_rows = []
    for part_path in Path(path).glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            stdlib_rows += [
                (row["a"], int(row["id"]), row["b"]) for row in csv.DictReader(csv_file)
            ]
    assert sort_rows(stdlib_rows) == sort_rows(
        (a or "", key, b or "") for a, key, b in rows
    )


@pytest.mark.parametrize("content", ["b,id,a\nx,1,y\n", "a,id,b\nx,one,y\n"])
def test_read_csv_rejects_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "rows.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), TEXT_SCHEMA).collect()


def test_read_csv_handles_crlf_line_endings(spark, tmp_path):
    (tmp_path / "rows.csv").write_bytes(b"a,id,b\r\nx,1,y\r\n")
    assert to_sorted_tuples(read_csv(spark, str(tmp_path), TEXT_SCHEMA)) == [
        ("x", 1, "y")
    ]


@pytest.mark.parametrize("target", ["mine", "mine/notes.txt"])
def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine/notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), f"{tmp_path}/{target}")
    assert (tmp_path / "mine/notes.txt").read_text() == "keep"


def test_job_cannot_overwrite_its_input(spark, tmp_path):
    write_csv(create_dataframe(spark, [("x", 1, "y")], TEXT_SCHEMA), str(tmp_path))
    df = read_csv(spark, str(tmp_path), TEXT_SCHEMA)
    with pytest.raises(FileExistsError):
        write_splits(df.selectExpr("*", "'train' AS split"), str(tmp_path))
    assert to_sorted_tuples(df) == [("x", 1, "y")]


def test_write_splits_overwrites_all_partitions(spark, tmp_path):
    schema = f"{TEXT_SCHEMA}, split STRING"
    write_splits(
        create_dataframe(spark, [("x", 1, "y", "val"), ("x", 2, "y", "test")], schema),
        f"{tmp_path}/sets",
    )
    paths = write_splits(
        create_dataframe(spark, [("x", 3, "y", "train")], schema), f"{tmp_path}/sets"
    )
    written = {
        name: to_sorted_tuples(read_csv(spark, path, TEXT_SCHEMA))
        for name, path in paths.items()
    }
    assert written == {"train": [("x", 3, "y")], "val": [], "test": []}


@pytest.fixture
def databases(tmp_path):
    """Write roles across two SQLite files, plus one file with an empty role table and one without the table."""
    source_dir = tmp_path / "data bases 100%"
    source_dir.mkdir()
    roles = [
        (-(2**63), ""),
        (2**63 - 1, None),
        *((key, name) for name, key, _ in make_edge_case_rows(2000)),
    ]
    files = [
        ("a.db", "role", roles[:1500]),
        ("b#?.sqlite", "job_role", roles[1500:]),
        ("c.db", "role", []),
        ("d.db", "other", roles),
    ]
    for file_name, table_name, rows in files:
        with closing(sqlite3.connect(source_dir / file_name)) as conn, conn:
            conn.execute(
                f"CREATE TABLE {table_name} (id INTEGER PRIMARY KEY, name TEXT)"
            )
            conn.executemany(f"INSERT INTO {table_name} VALUES (?, ?)", rows)
    return source_dir, roles


def test_sqlite_files_are_read_in_ranges_and_left_unchanged(spark, databases):
    source_dir, roles = databases
    original_contents = {path.name: path.read_bytes() for path in source_dir.iterdir()}
    assert to_sorted_tuples(
        read_sqlite(spark, str(source_dir), "job_role", bytes_per_task=8192)
    ) == sort_rows(roles)
    assert to_sorted_tuples(
        read_sqlite(spark, f"{source_dir}/a.db", "job_role").filter("id < 0")
    ) == [roles[0]]
    assert {
        path.name: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents


def test_read_sqlite_supports_remote_filesystem(spark, databases, unmounted):
    source_dir, roles = databases
    assert to_sorted_tuples(
        read_sqlite(spark, unmounted(source_dir), "job_role")
    ) == sort_rows(roles)


def test_read_sqlite_accepts_any_extension_and_rejects_empty_directory(
    spark, databases, tmp_path
):
    source_dir, _ = databases
    (tmp_path / "backups").mkdir()
    with pytest.raises(ValueError, match="no database file"):
        read_sqlite(spark, f"{tmp_path}/backups", "job_role")
    (tmp_path / "backups/roles.bak").write_bytes((source_dir / "a.db").read_bytes())
    for path in ("backups", "backups/roles.bak"):
        assert read_sqlite(spark, f"{tmp_path}/{path}", "job_role").count() == 1500


def test_control_files_can_be_overwritten(spark, tmp_path):
    file = Location(spark, str(tmp_path)) / "new folder" / "state.json"
    file.write_json({"step": "один"})
    file.write_json({"step": 2})
    assert file.read_json() == {"step": 2}
    assert Location(spark, f"{tmp_path}/new folder").names() == ["state.json"]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = cluster.get_checkpoint_dir(spark)
    first_path, second_path = (
        cluster.new_scratch_path(spark, "stage") for _ in range(2)
    )
    assert first_path != second_path
    assert (
        spark.conf.get("spark.checkpoint.dir", checkpoint_dir).rstrip("/") in first_path
    )


def test_collect_bounded_enforces_row_limit(spark):
    assert cluster.collect_bounded(spark.range(5), 5, "words").num_rows == 5
    with pytest.raises(ValueError, match="at most 5 words"):
        cluster.collect_bounded(spark.range(6), 5, "words")


def test_example_settings_match_defaults():
    assert (
        Settings.from_toml(Path(__file__).parent.parent / "settings.example.toml")
        == Settings()
    )


@pytest.mark.parametrize(
    "content", ["[trainig]", "[training]\nepoch = 3", "[training]\noptimizer = 'sgd'"]
)
def test_invalid_settings_file_is_rejected(tmp_path, content):
    (tmp_path / "settings.toml").write_text(content)
    with pytest.raises(ValueError):
        Settings.from_toml(tmp_path / "settings.toml")


def test_settings_file_overrides_only_specified_keys(tmp_path):
    (tmp_path / "settings.toml").write_text("[training]\nepochs = 3")
    assert Settings.from_toml(tmp_path / "settings.toml") == Settings(
        training=TrainingSettings(epochs=3)
    )


def test_scratch_space_cleans_up_only_its_own_files(spark):
    def create_scratch_file():
        file = Location(spark, cluster.new_scratch_path(spark, "stage")) / "rows"
        file.write_bytes(b"x")
        return file

    existing_file = create_scratch_file()
    with pytest.raises(RuntimeError), cluster.scratch_space(spark):
        scoped_file = create_scratch_file()
        raise RuntimeError("stopped by the test")
    assert (
        existing_file.exists()
        and create_scratch_file().exists()
        and not scoped_file.exists()
    )

"""Tests for partitioned SQLite reads and filter pushdown across table types. All data is synthetic."""

import random
import sqlite3
from collections import Counter
from contextlib import closing

import pyarrow as pa
import pytest
from pyspark.sql import datasource
from pyspark.sql import functions as F

from paygauge.plans import prepare
from paygauge.queries.defaults import CUTOFF
from paygauge.sources.sqlite_files import read_sqlite
from paygauge.sources.sqlite_source import FilterPushdownReader, KeyRange, plan_ranges
from tests.compare import sort_rows, to_sorted_tuples

ROLE_SCHEMA = pa.schema([("id", pa.int64()), ("name", pa.string())])


def create_database(path, script, table="", rows=()):
    with closing(sqlite3.connect(path)) as conn, conn:
        conn.executescript(script)
        for row in rows:
            conn.execute(
                f"INSERT INTO {table} VALUES ({', '.join('?' * len(row))})", row
            )
    return path


def read_ranges_directly(path, parts=1, filters=()):
    """Return the rows of each key range, reading from SQLite as a task would."""
    ranges = [
        KeyRange.from_json(key_range.to_json())
        for key_range in plan_ranges(path.as_uri(), ["role"], "id", parts)
    ]
    reader = FilterPushdownReader(ranges, parts, ROLE_SCHEMA)
    reader.pushFilters(list(filters))
    return [
        to_sorted_tuples(pa.Table.from_batches(reader.read(partition), ROLE_SCHEMA))
        for partition in reader.partitions()
    ]


def test_without_rowid_table_is_partitioned_evenly_despite_key_skew(spark, tmp_path):
    links = [(7 if i % 3 == 0 else i**4, i) for i in range(18_000)]
    script = "CREATE TABLE vacancy_roles (vacancy_id, role_id, PRIMARY KEY (vacancy_id, role_id)) WITHOUT ROWID"
    create_database(tmp_path / "links.db", script, "vacancy_roles", links)
    links_df = read_sqlite(spark, str(tmp_path), "vacancy_roles", 32_768)
    actual = to_sorted_tuples(links_df.withColumn("task", F.spark_partition_id()))
    assert sorted(row[:2] for row in actual) == sorted(links)
    partition_sizes = Counter(row[2] for row in actual)
    assert len(partition_sizes) >= 8 and max(partition_sizes.values()) <= 1.01 * len(
        links
    ) / len(partition_sizes)


@pytest.mark.parametrize(
    "script",
    [
        'CREATE TABLE role (id, name, "the ""key""" PRIMARY KEY) WITHOUT ROWID',
        "CREATE TABLE role (id, name COLLATE NOCASE, k, PRIMARY KEY (name COLLATE BINARY DESC, k)) WITHOUT ROWID",
        "CREATE TABLE role (id, name, rowid)",
        "CREATE TABLE base (id, name, k); CREATE VIEW role AS SELECT name, id FROM base",
    ],
)
@pytest.mark.parametrize("count", [0, 3, 600])
def test_ranges_cover_each_row_exactly_once_for_any_key_type(tmp_path, script, count):
    rng = random.Random(0)
    keys = [rng.choice([n, n + 0.5, f"я\0{n}", str(n).encode()]) for n in range(count)]
    rows = [(rng.choice([None, *range(50)]), rng.choice("aAbB"), key) for key in keys]
    partitions = read_ranges_directly(
        create_database(tmp_path / "x.db", script, script.split()[2], rows), parts=6
    )
    assert sort_rows(sum(partitions, [])) == sort_rows(row[:2] for row in rows)
    assert max(map(len, partitions)) <= max(3, 2 * count / 6)


@pytest.mark.parametrize("hot", [None, 0, 301, 10**6])
@pytest.mark.parametrize("one_in", [1, 3])
def test_hot_key_in_view_is_split_across_partitions(tmp_path, hot, one_in):
    rng = random.Random(1)
    rows = [
        (i if i % one_in else hot, rng.choice(["a", "A", None])) for i in range(600)
    ]
    script = "CREATE TABLE base (id, name COLLATE NOCASE); CREATE VIEW role AS SELECT * FROM base"
    db_path = create_database(tmp_path / "x.db", script, "base", rows)
    partitions = read_ranges_directly(db_path, parts=20)
    assert sort_rows(sum(partitions, [])) == sort_rows(rows)
    assert max(map(len, partitions)) < 2 * len(rows) / 20
    filtered = read_ranges_directly(
        db_path, parts=20, filters=[datasource.EqualTo(("name",), "a")]
    )
    assert sort_rows(sum(filtered, [])) == sort_rows(
        row for row in rows if row[1] == "a"
    )


@pytest.mark.parametrize(
    ("wanted", "ids"),
    [
        (datasource.EqualTo(("name",), "cook"), [1]),
        (datasource.EqualTo(("id",), 4), [4]),
        (datasource.LessThan(("name",), "D"), [2, 4]),
        (datasource.LessThanOrEqual(("id",), 2), [1, 2]),
        (datasource.GreaterThan(("name",), "ｚ"), [5]),
        (datasource.GreaterThanOrEqual(("id",), 5), [5]),
        (datasource.In(("id",), (1, None, 3)), [1, 3]),
        (datasource.IsNull(("name",)), [3]),
        (datasource.Not(datasource.EqualTo(("name",), "cook")), [2, 4, 5]),
        (datasource.Not(datasource.EqualNullSafe(("name",), "cook")), [2, 3, 4, 5]),
        (datasource.StringStartsWith(("name",), "Co"), [2]),
        (datasource.StringContains(("name",), "%"), [5]),
        (datasource.Not(datasource.StringEndsWith(("name",), "k")), [1, 2, 3, 4, 5]),
        (datasource.In(("id",), tuple(range(3, 50_000))), [1, 2, 3, 4, 5]),
    ],
)
def test_filter_pushdown_matches_spark_semantics_or_is_skipped(tmp_path, wanted, ids):
    rows = [(1, "cook"), (2, "Cook"), (3.5, None), ("4", 10), (5, "🚀\0%")]
    for encoding, expected in {"UTF-8": ids, "UTF-16": [1, 2, 3, 4, 5]}.items():
        script = f"PRAGMA encoding = '{encoding}'; CREATE TABLE role (id, name COLLATE NOCASE)"
        (actual,) = read_ranges_directly(
            create_database(tmp_path / encoding, script, "role", rows), filters=[wanted]
        )
        assert [key for key, _ in actual] == expected


def test_where_is_pushed_down_without_affecting_other_queries(spark, tmp_path):
    # The last row's name is deliberately invalid UTF-8, so any query that fetches it from SQLite fails.
    script = "CREATE TABLE role (id, name); INSERT INTO role VALUES (1, 'cook'), (2, 'chef'), (3, CAST(X'FF' AS TEXT))"
    roles_df = read_sqlite(
        spark, str(create_database(tmp_path / "x.db", script)), "job_role"
    )
    valid_df = roles_df.filter(F.col("id") < 3)
    ids_df = valid_df.select("id")
    assert to_sorted_tuples(
        valid_df.filter("name = 'chef'").union(roles_df.filter("id IN (0, 1)"))
    ) == [(1, "cook"), (2, "chef")]
    assert to_sorted_tuples(valid_df.filter(valid_df.id > 1)) == [(2, "chef")]
    assert (
        to_sorted_tuples(ids_df.filter("id = 1").union(ids_df.filter("id = 2")))
        == to_sorted_tuples(ids_df)
        == [(1,), (2,)]
    )
    with pytest.raises(Exception, match="Could not decode"):
        roles_df.collect()


def test_ingestion_pushes_down_cutoff_and_null_salary_filters(spark, tmp_path):
    # The two postings that should be filtered out have deliberately invalid UTF-8 titles.
    script = """
        CREATE TABLE vacancy (id, published_at, salary, title, description, employment, experience);
        CREATE TABLE vacancy_roles (vacancy_id, role_id);
        CREATE TABLE role (id, name);
        INSERT INTO vacancy (id, published_at, salary, title) VALUES
            (1, '2024-12-31', '900 BYR', 'cook'), (2, '2025-01-01', '900 BYR', X'FF'), (3, '2024-01-01', NULL, X'FF')
    """
    prepare.ingest_databases(
        spark,
        str(create_database(tmp_path / "x.db", script)),
        CUTOFF,
        f"{tmp_path}/raw",
    )
    assert to_sorted_tuples(
        prepare.read_raw(spark, f"{tmp_path}/raw").select("id", "title")
    ) == [(1, "cook")]

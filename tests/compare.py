"""Helpers for building small DataFrames and comparing results with each other and with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paygauge.schemas import TABLE_SCHEMAS


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or a table name in ``TABLE_SCHEMAS``."""
    return spark.createDataFrame(
        create_arrow_table(rows, TABLE_SCHEMAS.get(schema, schema))
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Run a filtered Parquet scan and return the number of rows read after predicate pushdown."""
    df.collect()
    scan_node = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan_node.metrics().apply("numOutputRows").value()


def compute_r2(scored: pd.DataFrame, prediction_col: str = "prediction") -> float:
    return 1 - ((scored[prediction_col] - scored["label"]) ** 2).mean(
        skipna=False
    ) / scored["label"].var(ddof=0)


def compute_batch_mean_loss(scored: pd.DataFrame, order_col: str = "row_id") -> float:
    ordered = scored.sort_values(order_col, ignore_index=True)
    return (
        ((ordered["prediction"] - ordered["label"]) ** 2)
        .groupby(ordered.index // 64)
        .mean()
        .mean()
    )


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = TABLE_SCHEMAS) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples in a deterministic order that tolerates small floating-point differences."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, [
            f"{value:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tables: Iterable[str] = TABLE_SCHEMAS
) -> None:
    """Assert that schema and rows match DuckDB, ignoring row order. Float tolerance is 1e-9 (float32 arrays: 1e-5)."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir, tables)
    assert _describe_schema(actual) == _describe_schema(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _describe_schema(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"[{data_type.value_type}]"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _is_close(actual: object, expected: object, tolerance: float = 1e-9) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, 1e-5) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 10
        )
    return False

"""Helpers for shaping query plans."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but prevent predicate pushdown from duplicating expensive expressions.

    Catalyst pushes a filter below a projection by inlining the projected expression once per reference.
    It cannot do this through a generator, so the values are computed in a single-row generator instead.
    """
    values = F.struct(
        *(column.alias(f"_new_{name}") for name, column in columns.items())
    )
    generated_df = df.select("*", F.inline(F.array(values)))
    renamed_df = generated_df.withColumns(
        {name: F.col(f"_new_{name}") for name in columns}
    )
    return renamed_df.drop(*(f"_new_{name}" for name in columns))


def serialize_row(df: DataFrame) -> Column:
    """Serialize each row to JSON for hashing. Hashing the columns directly skips nulls and loses their positions."""
    return F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})


def stack(records: Iterable[Mapping[str, str]]) -> Column:
    """Generate one row per record. Each record maps column names to SQL expressions or aggregates."""
    structs = (
        ", ".join(f"{value} AS {name}" for name, value in record.items())
        for record in records
    )
    return F.expr(
        f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"
    )

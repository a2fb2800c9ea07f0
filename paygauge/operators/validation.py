"""Schema validation for clean rows. Checks presence and type only, not whether values are plausible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygauge.schemas import FEATURE_COLUMNS, TEXT_COLUMNS

VALIDATED_FIELDS = (*FEATURE_COLUMNS, *TEXT_COLUMNS, "salary")

# Spark's built-in cast would also accept Java literals such as 1d and 0x1p3.
_NUMBER_PATTERN = r"(?i)\A\s*(?:[+-]?(?:(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:e[+-]?[0-9]+)?|inf|infinity)|nan)\s*\z"

# A field is invalid if it is null or an empty string; whitespace-only strings are not empty.
_FAILURE_CONDITIONS = {
    name: f"coalesce({name}, '') = ''" if name in TEXT_COLUMNS else f"{name} IS NULL"
    for name in VALIDATED_FIELDS
}
_ANY_FAILURE_CONDITION = " OR ".join(_FAILURE_CONDITIONS.values())


def is_valid() -> Column:
    """Return a predicate that is true when every field passes validation."""
    return F.expr(f"NOT ({_ANY_FAILURE_CONDITION})")


def with_errors(df: DataFrame) -> DataFrame:
    """Add an ``errors`` array of invalid field names and a ``valid`` flag."""
    errors_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in _FAILURE_CONDITIONS.items()
    )
    return df.withColumns(
        {"errors": F.expr(f"array_compact(array({errors_sql}))"), "valid": is_valid()}
    )


def count_failures(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count``, ``invalid_rows`` and a ``bad_<field>`` count per validated field."""
    field_counts = (
        f"count_if({condition}) AS bad_{name}"
        for name, condition in _FAILURE_CONDITIONS.items()
    )
    return df.selectExpr(
        "count(*) AS row_count",
        f"count_if({_ANY_FAILURE_CONDITION}) AS invalid_rows",
        *field_counts,
    )


def cast_fields(string_df: DataFrame, ids: Sequence[str] = ()) -> DataFrame:
    """Select the ``ids`` and validated fields from an all-string DataFrame and cast them to their types.

    A missing column or a value of the wrong type becomes null and so fails validation. Tools that store
    codes as floats write ``3.0``, which is accepted as an integer; ``3.5`` is not.
    """
    input_columns = set(string_df.columns)
    select_exprs = []
    for name in (*ids, *VALIDATED_FIELDS):
        expr = name if name in input_columns else "string(NULL)"
        if name in ids:
            expr = f"try_cast({expr} AS BIGINT)"
        elif name not in TEXT_COLUMNS:
            expr = f"IF({expr} RLIKE r'{_NUMBER_PATTERN}', try_cast({expr} AS DOUBLE), NULL)"
        if name in FEATURE_COLUMNS:
            expr = f"IF({expr} % 1 = 0, try_cast({expr} AS BIGINT), NULL)"
        select_exprs.append(f"{expr} AS {name}")
    return string_df.selectExpr(*select_exprs)

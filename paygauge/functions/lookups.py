"""Small static lookup tables embedded as literals in the query plan."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def complex_literal(value: object, data_type: str) -> Column:
    """Convert a list or dict to a single literal, which Catalyst parses once during planning."""
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), data_type)


def lookup_value(key: Column, mapping: Mapping[str, object], value_type: str) -> Column:
    """Look up a string key in ``mapping``, returning null if there is no exact match."""
    return F.try_element_at(
        complex_literal(dict(mapping), f"MAP<STRING, {value_type}>"), key
    )

"""Salary imputation for postings with no stated salary."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paygauge.models.model import SalaryModel
from paygauge.operators.cleaning import Cleaner
from paygauge.operators.estimates import Estimator
from paygauge.operators.snapshot import RoleLinks
from paygauge.sources.tables import Tables, materialize_to_parquet


def estimate_missing(tables: Tables, model: SalaryModel, output: str) -> DataFrame:
    """Write ``id``, ``roles_scored`` and ``estimate`` for every raw posting whose salary is null."""
    postings = tables.read_spread("vacancy").filter("salary IS NULL")
    links = RoleLinks.from_tables(tables).among(
        tables.read("vacancy").filter("salary IS NULL")
    )
    return materialize_to_parquet(
        Estimator(Cleaner.from_tables(tables), model).estimate(postings, links), output
    )

"""Parse salary strings such as ``900 BYR`` or ``500-700 USD`` and convert them to the regression target."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from paygauge.functions.lookups import lookup_value
from paygauge.functions.text import WHITE_SPACE
from paygauge.settings import CleaningSettings

_NUMBER = "[0-9]+(?:[.][0-9]+)?(?:[eE][+]?[0-9]+)?"
_SPACE = f"[{WHITE_SPACE}]"
_SALARY = (
    rf"\A{_SPACE}*({_NUMBER})(?:-({_NUMBER}))?{_SPACE}+([^{WHITE_SPACE}]+){_SPACE}*\z"
)


def parse_salary(text: Column) -> Column:
    """Parse a salary string into a struct of ``low``, ``high`` and ``currency``, or null if it is malformed.

    Values are not normalized. A single amount is used for both ``low`` and ``high``.
    """
    low, high, currency = (
        F.regexp_extract(text, _SALARY, group) for group in (1, 2, 3)
    )
    parsed = F.struct(
        low.cast("double").alias("low"),
        F.when(high == "", low).otherwise(high).cast("double").alias("high"),
        currency.alias("currency"),
    )
    return F.when(low != "", parsed)


def convert_currency(parsed: Column, rates: Mapping[str, float]) -> Column:
    """Convert the midpoint of a parsed salary to the base currency, or return null if there is no exchange rate."""
    return (
        (parsed["low"] + parsed["high"])
        / 2
        * lookup_value(parsed["currency"], rates, "DOUBLE")
    )


def salary_status(text: Column, parsed: Column, amount: Column) -> Column:
    """Classify a salary as ``ok``, ``missing``, ``malformed`` or ``unknown_currency``."""
    return (
        F.when(text.isNull(), "missing")
        .when(parsed.isNull(), "malformed")
        .when(amount.isNull(), "unknown_currency")
        .otherwise("ok")
    )


def in_range(amount: Column, settings: CleaningSettings) -> Column:
    """Check that the amount is non-null and strictly between the outlier bounds."""
    return (
        amount.isNotNull()
        & (amount > settings.min_salary)
        & (amount < settings.max_salary)
    )


def to_target(salary: Column, log_target: bool = True) -> Column:
    """Return the regression target: ln(1 + salary) if ``log_target`` is set, otherwise the salary unchanged."""
    return F.log1p(salary) if log_target else salary


def from_target(value: Column, log_target: bool = True) -> Column:
    """Convert a label or prediction from the target scale back to the base currency."""
    return F.exp(value) - 1 if log_target else value

"""Regression metrics computed from the ``label`` and ``prediction`` columns.

Loss and R² are on the model's target scale; RMSE and MAE are in the base currency.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from paygauge.functions.salary import from_target


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def is_scored() -> Column:
    """Check that both the label and the prediction are finite."""
    return is_finite(F.col("label")) & is_finite(F.col("prediction"))


def squared_error() -> Column:
    error = F.col("prediction") - F.col("label")
    return error * error


def salary_error(log_target: bool = True) -> Column:
    """Return the signed error (prediction minus label) in the base currency."""
    return from_target(F.col("prediction"), log_target) - from_target(
        F.col("label"), log_target
    )


def mse() -> Column:
    return F.avg(squared_error())


def r2() -> Column:
    """Compute 1 - SSE/SST, which unlike ``regr_r2`` can be negative. Returns null if all labels are equal."""
    return F.when(
        F.min("label") < F.max("label"), 1 - F.try_divide(mse(), F.var_pop("label"))
    )


def rmse(log_target: bool = True) -> Column:
    error = salary_error(log_target)
    return F.sqrt(F.avg(error * error))


def mae(log_target: bool = True) -> Column:
    return F.avg(F.abs(salary_error(log_target)))


def regression_metrics(log_target: bool = True) -> list[Column]:
    """Return aggregate expressions for ``row_count``, ``mse``, ``r2``, ``rmse`` and ``mae``."""
    return [
        F.count("label").alias("row_count"),
        mse().alias("mse"),
        r2().alias("r2"),
        rmse(log_target).alias("rmse"),
        mae(log_target).alias("mae"),
    ]

"""Regression metrics as aggregate column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, try_divide, var_pop, when

from starlens.functions.measures import Value, as_column


def mae(label_col: str, prediction: Value) -> Column:
    return avg(F.abs(col(label_col) - as_column(prediction)))


def mse(label_col: str, prediction: Value) -> Column:
    return avg(F.pow(col(label_col) - as_column(prediction), 2))


def rmse(label_col: str, prediction: Value) -> Column:
    return sqrt(mse(label_col, prediction))


def r2(label_col: str, prediction: Value) -> Column:
    """Compute R-squared. For constant labels, return 1 if predictions are exact and 0 otherwise."""
    mean_squared_error = mse(label_col, prediction)
    has_variance = F.min(label_col) < F.max(label_col)
    r_squared = 1 - try_divide(mean_squared_error, var_pop(label_col))
    return when(has_variance, r_squared).otherwise(
        (mean_squared_error == 0).cast("double")
    )


def error_metrics(label_col: str, prediction: Value) -> list[Column]:
    """Return the `mae`, `rmse` and `r2` aggregate columns."""
    return [
        mae(label_col, prediction).alias("mae"),
        rmse(label_col, prediction).alias("rmse"),
        r2(label_col, prediction).alias("r2"),
    ]

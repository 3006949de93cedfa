"""Error metrics and vector arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The root mean squared error that a model must beat to be worth deploying.
TARGET_RMSE = 0.8649

# Compare scores at this many decimal places so that floating-point error cannot affect ordering.
TIE_DECIMALS = 9


def rmse(prediction: str = "prediction", actual: str = "rating") -> Column:
    """Aggregate to the root mean squared error.

    Returns null if any prediction is missing, since skipping those rows would overstate accuracy.
    """
    error = f"({prediction} - {actual})"
    return expr(f"if(count({error}) = count(*), sqrt(avg({error} * {error})), NULL)")


def sample_stddev(column: str) -> Column:
    """Aggregate to the sample standard deviation: null for one value, exactly 0 if all equal."""
    all_equal = f"count({column}) > 1 AND min({column}) = max({column})"
    return expr(f"if({all_equal}, 0D, stddev_samp({column}))")


def dot(left: str, right: str, length: int) -> Column:
    """Return the dot product of two arrays as a double. The sum is unrolled to stay in codegen."""
    return expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(length))
    )

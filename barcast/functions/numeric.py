"""Predicates and aggregates for measures that may be null, NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STATISTICS = ("n", "mean", "std", "min_value", "max_value")


def _is_finite_sql(column: str) -> str:
    """Build a SQL finiteness check. Spark orders NaN above infinity, so one comparison covers both."""
    return f"abs(`{column}`) < double('Infinity')"


def all_finite(*columns: str) -> Column:
    """Check that none of the columns is null, NaN or infinite. The result is never null."""
    return F.expr(f"coalesce({' AND '.join(map(_is_finite_sql, columns))}, false)")


def finite_or_null(column: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    return F.expr(f"if({_is_finite_sql(column)}, double(`{column}`), NULL)")


def summary_stats(column: str) -> Column:
    """Aggregate a column into a struct of ``STATISTICS``, using the population standard deviation.

    Summing a constant column introduces floating-point error, which scaling would amplify. Constant
    columns are therefore detected by min = max and get an exact mean and a standard deviation of 0.
    """
    quoted_col = f"`{column}`"
    is_constant = f"min({quoted_col}) = max({quoted_col})"
    return F.expr(f"""struct(count({quoted_col}) AS n,
                   if({is_constant}, min({quoted_col}), avg({quoted_col})) AS mean,
                   if({is_constant}, 0D, stddev_pop({quoted_col})) AS std,
                   min({quoted_col}) AS min_value,
                   max({quoted_col}) AS max_value)""")


def squared_error(
    prediction_col: str = "prediction", label_col: str = "close"
) -> Column:
    residual = f"(`{prediction_col}` - `{label_col}`)"
    return F.expr(f"{residual} * {residual}")

"""Column expressions shared by the text operators."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java regexes, whitespace is the space and the five control characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def words(text: Column) -> Column:
    """Return the matches of ``WORD_PATTERN``, using a single-character split for speed."""
    return split_on_spaces(F.regexp_replace(text, r"[\t\n\x0B\f\r]", " "))


def split_on_spaces(text: Column) -> Column:
    return F.array_remove(F.split(text, " "), "")


def count_matches(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ... ``count`` - 1, or an empty array if ``count`` isn't positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it at every reference, and for every array element in a
    higher-order function whose lambda references it.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` elements to one value, in log ``width`` passes.

    ``combine`` merges the values of a window's left and right sub-windows, which may overlap.
    """

    def widen_windows(windows: Column, step: int) -> Column:
        count = F.greatest(F.size(windows) - step, F.lit(0))
        slices = F.slice(windows, 1, count), F.slice(windows, 1 + step, count)
        return F.zip_with(*slices, lambda left, right: combine(left, right))

    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = let(values, partial(widen_windows, step=step))
        current_width = current_width + step
    return values


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator isn't positive."""
    return F.when(denominator > 0, numerator / denominator).otherwise(0.0)

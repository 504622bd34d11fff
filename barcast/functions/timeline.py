"""Time expressions: date normalization, epoch seconds and two chronological split strategies."""

import datetime
import operator
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.schema import SPLIT_BOUNDARIES, SUBSETS

# The first and last day of the standard price history.
DATE_SPAN = (datetime.date(2015, 11, 23), datetime.date(2020, 11, 20))


def date_fraction(
    date: Column | str, span: tuple[datetime.date, datetime.date] = DATE_SPAN
) -> Column:
    """Normalize a date to 0 on the first day of ``span`` and 1 on the last, without clamping."""
    start_date, end_date = span
    if end_date <= start_date:
        raise ValueError(
            f"the date span must end after it starts, got {start_date} to {end_date}"
        )
    return (
        F.datediff(date, F.lit(start_date.isoformat())) / (end_date - start_date).days
    )


def epoch_seconds(date: Column | str) -> Column:
    """Convert a date to Unix epoch seconds, independent of the session time zone."""
    return F.unix_date(date).cast("bigint") * 86400


def subset_by_rank(
    position: Column,
    count: Column,
    edges: Sequence[float] = SPLIT_BOUNDARIES,
    labels: Sequence[str] = SUBSETS,
) -> Column:
    """Assign subsets by fraction of rows, equivalent to splitting at interpolated time quantiles.

    A row exactly on a boundary is assigned to the earlier subset.
    """
    return _assign_subset(position, count - 1, operator.le, edges, labels)


def subset_by_elapsed(
    elapsed: Column,
    duration: Column,
    edges: Sequence[float] = SPLIT_BOUNDARIES,
    labels: Sequence[str] = SUBSETS,
) -> Column:
    """Assign subsets by fraction of elapsed time, given as integers or intervals.

    A row exactly on a boundary is assigned to the later subset.
    """
    return _assign_subset(elapsed, duration, operator.lt, edges, labels)


def _assign_subset(
    offset: Column,
    total: Column,
    compare: Callable,
    edges: Sequence[float],
    labels: Sequence[str],
) -> Column:
    """Assign a subset label by comparing ``offset / total`` with each boundary in ``edges``.

    Boundaries are compared as exact fractions, so rounding never changes a row's subset.
    """
    if len(labels) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError("a split needs ascending edges and one more label than edges")
    subset = F.lit(labels[-1])
    for edge, label in reversed(list(zip(edges, labels))):
        fraction = Fraction(edge).limit_denominator(10_000)
        in_subset = compare(offset * fraction.denominator, total * fraction.numerator)
        subset = F.when(in_subset, label).otherwise(subset)
    return subset

"""Column expressions for counts and percentages in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_zero(count: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(count, F.lit(0))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or 0 if `total` is zero or either is null."""
    return null_to_zero(F.try_divide(part * 100.0, total))


def rounded_percent(part: Column, total: Column) -> Column:
    """Return the percentage rounded half-to-even to one decimal place, e.g. 6.2 for 1 of 16."""
    return F.bround(percent(part, total), 1)

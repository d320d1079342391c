"""Column expressions for cell composition: row totals and percentages."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmix.presets import POPULATIONS


def row_total(measures: tuple[str, ...] = POPULATIONS) -> Column:
    """Sum of the measure columns of a row (null if any measure is null)."""
    return reduce(add, [F.col(m) for m in measures])


def percent_of_total(count: Column, total: Column) -> Column:
    """``100 * count / total`` as a double; null when the total is 0 or null.

    The multiplication happens first, in double precision, so the result does not
    depend on how the division is evaluated.
    """
    return F.try_divide(F.lit(100.0) * count, total)

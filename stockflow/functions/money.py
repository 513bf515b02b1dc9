"""Amounts and their display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALUE_TYPE = "decimal(38,2)"

# Suffix printed after piece counts on the dashboard ("pieces").
COUNT_SUFFIX = " cái"
CURRENCY_PREFIX = "$"


def line_value(quantity: Column | str, price: Column | str) -> Column:
    """quantity x price as decimal(38,2); NULL if either is NULL."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return (q.cast("decimal(20,0)") * p).cast(VALUE_TYPE)


def zero_sum(col: Column | str, dtype: str = "bigint") -> Column:
    """SUM that yields 0 instead of NULL when nothing is summed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0).cast(dtype)).cast(dtype)


def format_count(col: Column | str) -> Column:
    """'12,345 cái'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.format_number(c, 0), F.lit(COUNT_SUFFIX))


def format_dollars(col: Column | str) -> Column:
    """'$1,234': whole dollars, halves to even, ',' separators; '$-1,234' if negative."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit(CURRENCY_PREFIX), F.format_number(F.bround(c, 0), 0))

"""Text keys and keyword matching.

Spark's ``trim`` removes only spaces, so outer white space (tabs, new lines and
other Unicode spaces too) is stripped with a regular expression.  Keyword
matching uses Java regular expressions with the ``(?iu)`` flags, which fold
case for Unicode letters as well as ASCII ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTER_WS = r"(?U)^\s+|\s+$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _OUTER_WS, "")


def clean_key(col: Column | str, lower: bool = False) -> Column:
    """A comparison key: text without outer white space, optionally lower-cased."""
    key = strip_ws(col)
    return F.lower(key) if lower else key


def is_blank(value: str | None) -> bool:
    """True for a missing keyword or one made of white space only."""
    return value is None or value.strip() == ""


def contains_pattern(col: Column | str, pattern: str) -> Column:
    """Case-insensitive regular-expression search within ``col``; NULL never matches."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike("(?iu)" + pattern), F.lit(False))


def contains_text(col: Column | str, text: str) -> Column:
    """Case-insensitive plain-text search within ``col``; NULL never matches."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(c).contains(F.lower(F.lit(text))), F.lit(False))


def equals_pattern(col: Column | str, pattern: str) -> Column:
    """Case-insensitive regular expression that must match the whole value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike("(?iu)\\A(?:" + pattern + ")\\z"), F.lit(False))


def any_column_matches(columns: list[str], keyword: str, literal: bool = False) -> Column:
    """OR of a keyword search over several columns."""
    test = contains_text if literal else contains_pattern
    return reduce(lambda a, b: a | b, [test(c, keyword) for c in columns])


def label(*cols: Column | str, sep: str = " - ") -> Column:
    """A display label joining fields with ``sep``; NULL fields are skipped."""
    return F.concat_ws(sep, *[F.col(c) if isinstance(c, str) else c for c in cols])


def label_field(col: Column | str, n: int, sep: str = " - ") -> Column:
    """Field ``n`` (1-based) of a display label built by :func:`label`."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split_part(c, F.lit(sep), F.lit(n))


def with_default(col: Column | str, value, blank: bool = False) -> Column:
    """``col`` with NULL (and, with ``blank``, empty or white-space text) replaced by ``value``."""
    c = F.col(col) if isinstance(col, str) else col
    if blank:
        c = F.when(strip_ws(c) == "", F.lit(None)).otherwise(c)
    return F.coalesce(c, F.lit(value))


def lenient_int(col: Column | str, default: int | None = None) -> Column:
    """Text as a whole number; text that is not one gives ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = strip_ws(c.cast("string")).try_cast("bigint")
    return F.coalesce(parsed, F.lit(default).cast("bigint")) if default is not None else parsed


def lenient_time(col: Column | str) -> Column:
    """Text as a zoneless timestamp; text that is not one gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_ws(c.cast("string")).try_cast("timestamp_ntz")

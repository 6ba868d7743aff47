"""Text cleaning: trimming, blank handling and comma-joined id lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space in exported text: space, tab,
# line feed, carriage return, vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text with surrounding white space removed (carriage returns included)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Trimmed text, with blank text turned into NULL. Case is kept."""
    return F.nullif(trimmed(c), F.lit(""))


def normalized(c: Column | str) -> Column:
    """Trimmed, lower-cased text, for matching that ignores case and padding."""
    return F.lower(trimmed(c))


def split_id_list(c: Column | str) -> Column:
    """Split a comma-joined list into ``array<string>``.

    Elements are trimmed, empty elements are dropped, order and repeats are
    kept. NULL or blank text gives an empty list.
    """
    parts = F.split(F.coalesce(_col(c), F.lit("")), ",")
    return F.filter(F.transform(parts, lambda x: trimmed(x)), lambda x: x != F.lit(""))


def split_long_list(c: Column | str) -> Column:
    """Split a comma-joined list of whole numbers into ``array<bigint>``.

    Like :func:`split_id_list`, and elements that are not whole numbers are
    dropped.
    """
    as_long = F.transform(split_id_list(c), lambda x: x.try_cast("bigint"))
    return F.filter(as_long, lambda x: x.isNotNull())

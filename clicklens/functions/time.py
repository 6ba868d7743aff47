"""Time parsing and UTC calendar arithmetic.

Exported times are UTC wall-clock text. Parsing appends an explicit ``+0000``
offset, and days and hours are derived from epoch seconds, so results never
depend on the session time zone of whoever runs the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicklens.functions.text import clean_text

DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(c: Column | str, fmt: str = DATETIME_FORMAT) -> Column:
    """Read UTC wall-clock text as a timestamp; unreadable or impossible text gives NULL."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit(" +0000")), F.lit(fmt + " Z"))


def parse_date(c: Column | str, fmt: str = DATE_FORMAT) -> Column:
    """Read trimmed text as a date; anything else gives NULL."""
    return F.try_to_date(clean_text(c), fmt)


def _epoch_floor(ts: Column, unit: int) -> Column:
    secs = F.unix_seconds(ts)
    return secs - F.pmod(secs, F.lit(unit))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_hour_of_day(ts: Column | str) -> Column:
    """The UTC hour of day, 0 to 23."""
    secs = F.unix_seconds(_col(ts))
    return (F.pmod(secs, F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The first instant of the UTC hour holding a timestamp."""
    return F.timestamp_seconds(_epoch_floor(_col(ts), SECONDS_PER_HOUR))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))

"""UTC date helpers that use epoch-millisecond arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "%Y%m%d"
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def parse_date(text: str) -> date:
    """Parse a date folder name such as 20240226."""
    return datetime.strptime(text, DATE_FORMAT).date()


def is_on_day(epoch_ms: Column, day: date) -> Column:
    """Return whether a timestamp falls on the given UTC day."""
    start_ms = (day - date(1970, 1, 1)).days * DAY_MS
    return epoch_ms.between(start_ms, start_ms + DAY_MS - 1)


def day_end_ms(date_str: Column) -> Column:
    """Return the exclusive end of a UTC day such as 20240226, in epoch milliseconds."""
    day = F.make_date(
        date_str.substr(1, 4), date_str.substr(5, 2), date_str.substr(7, 2)
    )
    return (F.unix_date(day).cast("bigint") + 1) * DAY_MS


def truncate_to_hour(epoch_ms: Column) -> Column:
    """Truncate to the start of the UTC hour. Returns NULL on timestamp overflow."""
    hour_start_ms = F.try_subtract(epoch_ms, F.pmod(epoch_ms, F.lit(HOUR_MS)))
    return F.timestamp_micros(F.try_multiply(hour_start_ms, F.lit(1000)))

"""Time parsing and formatting: ISO text, batch keys, calendar days.

All times are zone-less wall-clock values (``timestamp_ntz``); an ISO zone suffix is
dropped without converting, as the history table has always stored them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

# ISO 8601 date-time with optional fraction (up to microseconds) and optional zone.
ISO_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$"
# Batch key written for each fetch: YYYYMMDD_HHMMSS.
BATCH_KEY_PATTERN = r"^(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(text: Column | str) -> Column:
    """ISO text to ``timestamp_ntz``; the zone part is ignored, unreadable text gives NULL."""
    text = _col(text)
    wall = F.regexp_extract(text, ISO_TIME_PATTERN, 1)
    return F.when(wall != "", wall.try_cast("timestamp_ntz"))


def extract_date(ts: Column | str) -> Column:
    """Calendar day of a snapshot's extraction time, as written (no zone shift)."""
    return F.to_date(_col(ts))


def batch_time(batch_id: Column | str) -> Column:
    """Read a ``YYYYMMDD_HHMMSS`` batch key as a wall-clock time; NULL when it does not parse."""
    key = _col(batch_id)
    iso = F.regexp_replace(key, BATCH_KEY_PATTERN, "$1-$2-$3T$4:$5:$6")
    return F.when(key.rlike(BATCH_KEY_PATTERN), iso.try_cast("timestamp_ntz"))


def clock_text(ts: Column | str) -> tuple[Column, Column]:
    """A time as text, ``YYYY-MM-DD HH:MM:SS`` and six fraction digits.

    Formatting functions read zone-less times in the session's zone and shift those that a
    clock change skips; the plain cast to text does not.
    """
    text = _col(ts).cast("timestamp_ntz").cast("string")
    return F.substring(text, 1, 19), F.rpad(F.substring(text, 21, 6), 6, "0")


def batch_key(ts: Column | str) -> Column:
    """Format a fetch time as its batch key, seconds truncated."""
    return F.translate(clock_text(ts)[0], " -:", "_")


def report_time(ts: Column | str) -> Column:
    """Format a time as ISO text with six fraction digits and no zone."""
    seconds, fraction = clock_text(ts)
    return F.concat(F.translate(seconds, " ", "T"), F.lit("."), fraction)


def wall_clock_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal that keeps ``value``'s wall-clock time in any session zone.

    A Python datetime handed to ``lit`` is read in the Python process's zone and turned
    back into wall-clock time in the session's zone; ISO text cast to ``timestamp_ntz``
    involves neither.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")

"""Column expressions over wall-clock timestamps (``timestamp_ntz``).

Event times carry no time zone, so every literal is built as ``timestamp_ntz`` from its text and
all arithmetic goes through whole microseconds since 1970-01-01 00:00:00, which keeps bins
epoch-aligned and independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_TEXT = "1970-01-01 00:00:00"


def ntz(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or ``YYYY-MM-DD HH:MM:SS[.ffffff]`` text."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def micros_of(span: timedelta) -> int:
    """Whole microseconds of a duration."""
    return (span.days * 86_400 + span.seconds) * 1_000_000 + span.microseconds


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from the Unix epoch to a ``timestamp_ntz`` value."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", ntz(EPOCH_TEXT), ts)


def from_epoch_micros(us: Column) -> Column:
    """The ``timestamp_ntz`` value that lies ``us`` microseconds after the Unix epoch."""
    return F.timestamp_add("MICROSECOND", us, ntz(EPOCH_TEXT))


def bin_index(ts: Column | str, width: timedelta) -> Column:
    """Index k of the epoch-aligned, left-closed bin [k*W, (k+1)*W) that holds ``ts``."""
    return floor_div(epoch_micros(ts), micros_of(width))


def floor_div(us: Column, w: int) -> Column:
    """Exact integer floor division of a long by a positive constant, also below zero."""
    return ((us - F.pmod(us, F.lit(w))) / F.lit(w)).cast("long")


def bin_start(ts: Column | str, width: timedelta) -> Column:
    """Start of the epoch-aligned, left-closed bin of width ``width`` that holds ``ts``."""
    w = micros_of(width)
    us = epoch_micros(ts)
    return from_epoch_micros(us - F.pmod(us, F.lit(w)))

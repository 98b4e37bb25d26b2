"""Strict text-to-time conversion, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted layout of event-time text: yyyy-MM-dd HH:mm:ss, read as UTC.
_STRICT_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_strict_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a UTC instant; null for anything else.

    Other layouts, surrounding spaces, a ``T`` separator, fractions, epoch
    digits and impossible dates (Feb 30, hour 24) all give null. An explicit
    ``+0000`` offset makes the result independent of the session time zone.
    """
    t = _col(text)
    return F.when(
        t.rlike(_STRICT_LAYOUT),
        F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")),
    )


def parse_time_or_epoch(text: Column | str) -> Column:
    """Like :func:`parse_strict_time`, but text that does not parse gives
    1970-01-01 00:00:00 UTC instead of null, so every row keeps an event time."""
    return F.coalesce(parse_strict_time(text), F.timestamp_seconds(F.lit(0)))


def epoch_seconds_to_time(seconds: Column | str) -> Column:
    """Epoch seconds (BIGINT) as a UTC instant."""
    return F.timestamp_seconds(_col(seconds))


def epoch_micros(ts: Column | str) -> Column:
    """A timestamp as BIGINT microseconds since the epoch (for exact window arithmetic)."""
    return F.unix_micros(_col(ts))

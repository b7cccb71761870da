"""Event-time arithmetic on epoch columns.

Heartbeat epochs are whole seconds; report bounds are milliseconds.  All
conversions are pure arithmetic, so results never depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last second representable as a calendar instant: 9999-12-31T23:59:59Z.
MAX_EPOCH_SECONDS = 253402300799
SECONDS_PER_DAY = 86400
# Last epoch of a valid heartbeat: later window bounds would not fit a 64-bit number of milliseconds.
# Nanoseconds sent as seconds lie beyond it.
LAST_VALID_EPOCH = 9_000_000_000_000_000


def valid_epoch(epoch_seconds: Column) -> Column:
    """Whether a heartbeat's epoch can be placed in a window."""
    return epoch_seconds.between(0, LAST_VALID_EPOCH)


def window_start(epoch: Column, window_seconds: Column) -> Column:
    """Start (seconds) of the epoch-aligned tumbling window holding ``epoch``."""
    return epoch - F.pmod(epoch, window_seconds)


def event_timestamp(epoch_seconds: Column) -> Column:
    """UTC instant of an epoch in seconds; null past year 9999."""
    return F.when(epoch_seconds <= F.lit(MAX_EPOCH_SECONDS), F.timestamp_seconds(epoch_seconds))


def millis_timestamp(epoch_millis: Column) -> Column:
    """UTC instant of an epoch in milliseconds; null past year 9999."""
    return F.when(
        epoch_millis <= F.lit(MAX_EPOCH_SECONDS * 1000 + 999), F.timestamp_millis(epoch_millis)
    )


def epoch_date(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch in seconds; null past year 9999."""
    return F.when(
        epoch_seconds <= F.lit(MAX_EPOCH_SECONDS),
        F.date_from_unix_date(F.floor(epoch_seconds / F.lit(SECONDS_PER_DAY)).cast("int")),
    )


def millis_date(epoch_millis: Column) -> Column:
    """UTC calendar date of an epoch in milliseconds."""
    return epoch_date(F.floor(epoch_millis / F.lit(1000)))

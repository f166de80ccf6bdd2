"""Time arithmetic on epoch microseconds.

Window bounds and hour buckets are computed with integer arithmetic on
``unix_micros`` rather than ``date_trunc`` or ``window``, so they are exact,
align to the epoch for negative times too, and never depend on the session
time zone.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000
US_PER_MS = 1_000

# Seconds since the epoch of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z:
# the range of event times accepted by the line parsers.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_micros(ts, width_us: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_us`` holding ``ts``."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))


def floor_seconds(seconds, width_s: int) -> Column:
    """Epoch-aligned floor of integer seconds to a multiple of ``width_s``."""
    s = _col(seconds)
    return s - F.pmod(s, F.lit(width_s))


def hour_of(ts) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return floor_micros(ts, 3600 * US_PER_SECOND)


def epoch_ms(ts) -> Column:
    """Epoch milliseconds of a timestamp (truncated)."""
    return F.unix_millis(_col(ts))


def seconds_to_ts(seconds) -> Column:
    return F.timestamp_seconds(_col(seconds))


def plus_seconds(ts, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(seconds * US_PER_SECOND))


def arrival_key(ts, id_col) -> Column:
    """One sortable value ordering rows like ``(ts, id)``: ``micros * 2^64 + (id + 2^63)``.

    It is a ``decimal(38,0)``, a fixed-width value, so ``min_by`` and
    ``max_by`` over it keep hash aggregation (a struct ordering key would
    force a sort-based aggregation). Exact for any 64-bit id and any
    timestamp in years 1 to 9999.
    """
    us = F.unix_micros(_col(ts)).cast("decimal(38,0)")
    shifted = _col(id_col).cast("decimal(38,0)") + F.lit(Decimal(2 ** 63))
    return (us * F.lit(Decimal(2 ** 64)) + shifted).cast("decimal(38,0)")

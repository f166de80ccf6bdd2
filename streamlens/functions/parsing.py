"""Parsing delimited feed lines into typed columns, with a reject reason.

Both parsers are pure column expressions (split, regex guard, ``try_cast``),
so they run inside whole-stage code generation and work the same on tables
and streams. ``try_cast`` alone is too lenient (it accepts ``" 7"``, ``"+7"``
and ``"inf"``), so every number is first matched against a strict pattern.
Patterns end in ``\\z`` because ``$`` also matches before a final newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamlens.functions.amounts import bound, exact_amount
from streamlens.functions.timecols import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS

# An optional minus, digits, and optionally a point followed by digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# An optional minus and digits.
PLAIN_INTEGER = r"^-?[0-9]+\z"

# Reject reasons, in the order the checks run.
TOO_FEW_FIELDS = "too_few_fields"
BAD_AMOUNT = "bad_amount"
BAD_TIME = "bad_time"


def comma_pieces(line) -> Column:
    """Split at every comma, keeping empty pieces (also trailing ones)."""
    return F.split(F.col(line) if isinstance(line, str) else line, ",", -1)


def epoch_seconds_or_null(piece: Column) -> Column:
    """A plain 64-bit integer inside the timestamp range, else null."""
    value = F.when(piece.rlike(PLAIN_INTEGER), piece.try_cast("bigint"))
    return F.when(value.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), value)


def parse_order_line(line) -> Column:
    """``user,amount,seconds`` -> struct(user_id, amt, amt_exact, event_seconds, reason).

    ``reason`` is null for a valid line, else the first failing check.
    Pieces after the third are ignored.
    """
    return bound(comma_pieces(line), _order_fields)


def _order_fields(pieces: Column) -> Column:
    n = F.size(pieces)
    user = F.get(pieces, 0)
    amount = F.get(pieces, 1)
    seconds = epoch_seconds_or_null(F.get(pieces, 2))
    amount_ok = amount.rlike(PLAIN_DECIMAL)
    reason = (F.when(n < 3, F.lit(TOO_FEW_FIELDS))
              .when(~amount_ok, F.lit(BAD_AMOUNT))
              .when(seconds.isNull(), F.lit(BAD_TIME)))
    return F.struct(
        user.alias("user_id"),
        F.when(amount_ok, amount.try_cast("double")).alias("amt"),
        F.when(amount_ok, exact_amount(amount)).alias("amt_exact"),
        seconds.alias("event_seconds"),
        reason.alias("reason"),
    )


def parse_timed_line(line) -> Column:
    """``key,seconds`` -> struct(key, event_seconds, reason)."""
    pieces = comma_pieces(line)
    n = F.size(pieces)
    seconds = epoch_seconds_or_null(F.get(pieces, 1))
    reason = (F.when(n < 2, F.lit(TOO_FEW_FIELDS))
              .when(seconds.isNull(), F.lit(BAD_TIME)))
    return F.struct(
        F.get(pieces, 0).alias("key"),
        seconds.alias("event_seconds"),
        reason.alias("reason"),
    )

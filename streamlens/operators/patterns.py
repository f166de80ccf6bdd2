"""Two-step consecutive-event patterns.

A match is two *adjacent* events in arrival order (over all events, or within
each ``partition_by`` key) whose first satisfies ``first`` and second
satisfies ``second``. Matches overlap: three events in a row that satisfy both
steps give two matches. Adjacency comes from the chunked arrival scan, so
neither an unkeyed stream nor a hot user is gathered into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.operators.sequence import CHUNK, arrival_chunks, ordered_scan


def with_previous(df: DataFrame, ts_col: str, order_by: Sequence[str], carry: Sequence[str],
                  partition_by: Sequence[str] = (), chunks: int | None = None,
                  sample: DataFrame | None = None) -> DataFrame:
    """Each row with ``prev_<c>`` for ``c`` in ``carry`` and ``has_prev``."""
    chunked = arrival_chunks(df, ts_col, chunks, sample)
    return ordered_scan(chunked, order_by, partition_by, lags=carry).drop(CHUNK)


def match_next(df: DataFrame, ts_col: str, order_by: Sequence[str], carry: Sequence[str],
               first: Callable[[Callable[[str], Column]], Column],
               second: Callable[[Callable[[str], Column]], Column],
               partition_by: Sequence[str] = (), chunks: int | None = None,
               sample: DataFrame | None = None) -> DataFrame:
    """Rows that complete a match, with the first event's ``carry`` columns as ``prev_<c>``.

    ``first`` and ``second`` receive a column getter: ``first(get)`` is
    evaluated on the previous event (``get("product")`` is its product) and
    ``second(get)`` on the current one. A null predicate never matches.
    """
    scanned = with_previous(df, ts_col, order_by, carry, partition_by, chunks, sample)
    on_prev = first(lambda c: F.col(f"prev_{c}"))
    on_this = second(lambda c: F.col(c))
    return scanned.where(F.col("has_prev") & F.coalesce(on_prev & on_this, F.lit(False)))

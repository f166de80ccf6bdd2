"""One row per delivery.

Line feeds redeliver rows: a redelivered row repeats an earlier row exactly,
with the same ``line_id``. Jobs count each delivery once by keeping one row
per ``line_id``. The aggregation has a map-side partial step, so a line_id
redelivered many times collapses before the shuffle instead of landing whole
in one task. Grouping on the id alone (rather than ``distinct()`` over every
column) avoids hashing whole lines, some of which are kilobytes long; it was
about twice as fast on the order feed. ``redelivery_audit`` checks that the
copies really are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from streamlens.session import keep_state_on_disk


def one_per_delivery(df: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Keep one row per delivery id (copies are equal, so any copy will do)."""
    return df.dropDuplicates([id_col])


def first_deliveries(lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """The first delivery of every id of a stream, however late it or a copy arrives.

    All ids seen so far stay in the state store, which keeps them on disk and
    splits them over the shuffle partitions. Forgetting ids by a watermark
    would also drop new lines that arrive behind it.
    """
    keep_state_on_disk(lines.sparkSession)
    return lines.dropDuplicates([id_col])

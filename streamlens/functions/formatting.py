"""Display strings the shop's consoles and alert channels expect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert suffix for two hat views in a row; it reads "searched for hats twice
# in a row".
HAT_ALERT_SUFFIX = " 连续搜索两次帽子"
# The product the hat alert watches for ("hat").
HAT = "帽子"


def _str(c: Column) -> Column:
    return c.cast("string")


def time_window_text(start_ms: Column, end_ms: Column) -> Column:
    """``TimeWindow{start=S, end=E}`` with epoch milliseconds."""
    return F.concat(F.lit("TimeWindow{start="), _str(start_ms), F.lit(", end="), _str(end_ms), F.lit("}"))


def ranked_label(user_id: Column, start_ms: Column, end_ms: Column) -> Column:
    """``<user> TimeWindow{start=S, end=E}`` for a ranked row."""
    return F.concat(user_id, F.lit(" "), time_window_text(start_ms, end_ms))


def window_summary_prefix(key: Column, start_ms: Column, end_ms: Column) -> Column:
    """``Key :<key> Window :TimeWindow{...} elements :``."""
    return F.concat(F.lit("Key :"), key, F.lit(" Window :"), time_window_text(start_ms, end_ms),
                    F.lit(" elements :"))


def element_text(key: Column, seconds: Column) -> Column:
    """``(<key>,<seconds>)``."""
    return F.concat(F.lit("("), key, F.lit(","), _str(seconds), F.lit(")"))


def alert_text(user_name: Column, n: Column) -> Column:
    """``<user>:<n> 连续搜索两次帽子`` with a null n written as ``null``."""
    return F.concat(user_name, F.lit(":"), F.coalesce(_str(n), F.lit("null")), F.lit(HAT_ALERT_SUFFIX))

"""Reading the raw feeds with declared schemas.

Every feed is a Parquet table ``<tables_dir>/<name>.parquet``. Schemas are
declared, never inferred, so a feed whose columns drift fails at read time
instead of producing silently different results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

TEXT_LINES = ORDER_LINES
TIMED_LINES = ORDER_LINES

BROWSE_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

KEYED_VALUES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key_id", T.LongType()),
    T.StructField("value", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

ITEM_FEED = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("emitted_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "order_lines": ORDER_LINES,
    "text_lines": TEXT_LINES,
    "timed_lines": TIMED_LINES,
    "browse_events": BROWSE_EVENTS,
    "keyed_values": KEYED_VALUES,
    "item_feed": ITEM_FEED,
}

# The column giving each feed's arrival order after ``received_at``.
ARRIVAL_ID = {
    "order_lines": "line_id",
    "text_lines": "line_id",
    "timed_lines": "line_id",
    "browse_events": "seq",
    "keyed_values": "seq",
    "item_feed": "item_id",
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one feed with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))

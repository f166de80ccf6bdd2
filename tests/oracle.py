"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEEDS = ["order_lines", "text_lines", "timed_lines", "browse_events", "keyed_values", "item_feed"]


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    exprs = []
    for c, t in zip(cols, rel.types):
        if str(t).upper().startswith("TIMESTAMP"):
            exprs.append(f'epoch_us("{c}") AS "{c}"')
        else:
            exprs.append(f'"{c}"')
    wrapped = f"SELECT {', '.join(exprs)} FROM ({sql}) AS q"
    return cols, con.execute(wrapped).fetchall()


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            exprs.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.columns, [tuple(r) for r in df.select(*exprs).collect()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "as_tuple"):  # Decimal
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, tables_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalise(s_rows), normalise(d_rows)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
    return len(a)

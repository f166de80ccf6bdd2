"""Operators against brute-force versions on small generated rows, with a hot key and ties."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from streamlens.operators.sequence import CHUNK, arrival_chunks, ordered_scan
from streamlens.streaming.readings import pair_readings

T0 = dt.datetime(2026, 3, 14, tzinfo=dt.timezone.utc)

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("v", T.LongType()),
])


def rows(n: int, seed: int):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        # A third of the rows share one key; arrival times repeat often.
        key = "hot" if rng.random() < 1 / 3 else f"k{rng.randrange(7)}"
        ts = T0 + dt.timedelta(seconds=rng.randrange(40))
        v = None if rng.random() < 0.1 else rng.randrange(-50, 50)
        out.append((i * 7 % n + 1000, key, ts, v))
    return out


def brute(data, keyed: bool):
    order = sorted(data, key=lambda r: (r[2], r[0]))
    prev, seen_max, count, result = {}, {}, {}, {}
    for r in order:
        k = r[1] if keyed else None
        p = prev.get(k)
        count[k] = count.get(k, 0) + 1
        vals = [x for x in (seen_max.get(k), r[3]) if x is not None]
        seen_max[k] = max(vals) if vals else None
        result[r[0]] = (p[0] if p else None, p[3] if p else None, count[k], seen_max[k])
        prev[k] = r
    return result


@pytest.mark.parametrize("chunks", [1, 3, 17])
@pytest.mark.parametrize("keyed", [False, True])
def test_ordered_scan_equals_sequential_scan(spark, chunks, keyed):
    data = rows(400, seed=chunks)
    df = arrival_chunks(spark.createDataFrame(data, SCHEMA), "ts", chunks)
    out = ordered_scan(df, ["ts", "id"], ["key"] if keyed else [], lags=["id", "v"], running_max=["v"],
                       number="rn").collect()
    want = brute(data, keyed)
    got = {r.id: (r.prev_id, r.prev_v, r.rn, r.max_v) for r in out}
    assert got == want
    assert {r.id: r.has_prev for r in out} == {i: w[2] > 1 for i, w in want.items()}


def test_exclusive_running_max(spark):
    data = rows(200, seed=5)
    df = arrival_chunks(spark.createDataFrame(data, SCHEMA), "ts", 9)
    out = {r.id: r.max_v for r in ordered_scan(df, ["ts", "id"], running_max=["v"], max_inclusive=False).collect()}
    best = None
    for r in sorted(data, key=lambda r: (r[2], r[0])):
        assert out[r[0]] == best
        if r[3] is not None:
            best = r[3] if best is None else max(best, r[3])


def test_chunks_are_contiguous_and_keep_ties_together(spark):
    data = rows(500, seed=11)
    chunked = arrival_chunks(spark.createDataFrame(data, SCHEMA), "ts", 6)
    spans = (chunked.groupBy(CHUNK).agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
                    .orderBy(CHUNK).collect())
    assert len(spans) > 1
    for a, b in zip(spans, spans[1:]):
        assert a.hi < b.lo


def pairs_by_rule(values, seqs, times, ttl):
    """The pairing rule read literally: one waiting reading at a time."""
    waiting, out = None, []
    for v, s, t in zip(values, seqs, times):
        if waiting is not None and t - waiting[2] < ttl:
            total = waiting[0] + v
            out.append((s, abs(total) // 2 * (1 if total >= 0 else -1)))
            waiting = None
        else:
            waiting = (v, s, t)
    return out, waiting


@pytest.mark.parametrize("seed", range(5))
def test_vectorised_pairing_equals_rule(seed):
    rng = np.random.default_rng(seed)
    n = 60
    values = rng.integers(-10**9, 10**9, n)
    seqs = np.arange(1, n + 1)
    times = np.cumsum(rng.choice([1, 3, 12], n)) * 1_000_000
    split = int(rng.integers(1, n - 1))
    first, left = pair_readings(values[:split], seqs[:split], times[:split], None, 10_000_000)
    second, left2 = pair_readings(values[split:], seqs[split:], times[split:], left, 10_000_000)
    want, waiting = pairs_by_rule(values.tolist(), seqs.tolist(), times.tolist(), 10_000_000)
    assert first + second == want
    assert (left2 is None) == (waiting is None)

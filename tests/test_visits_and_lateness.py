"""Visits and late buyers on a few rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from streamlens.functions.formatting import HAT
from streamlens.plans.browse import visits
from streamlens.plans.orders import lateness_by_buyer, parse_orders, typed_orders

T0 = dt.datetime(2026, 5, 2, 8, tzinfo=dt.timezone.utc)


def minutes(n: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=n)


@pytest.mark.parametrize("chunks", [1, 4])
def test_a_gap_of_thirty_minutes_starts_a_visit(spark, chunks):
    events = spark.createDataFrame([
        (1, "ada", HAT, minutes(0)), (2, "ada", HAT, minutes(29)), (3, "ada", None, minutes(59)),
        (4, None, "mug", minutes(5)), (5, None, "pen", minutes(6)), (6, None, "mug", minutes(34)),
    ], "seq long, user_name string, product string, received_at timestamp")
    got = {(r.user_name, r.views, r.products, r.hat_views, r.most_views, (r.visit_end - r.visit_start).seconds // 60)
           for r in visits(events, chunks=chunks).collect()}
    assert got == {("ada", 2, 1, 2, 2, 29), ("ada", 1, 0, 0, 0, 0), (None, 3, 2, 0, 2, 29)}


def test_a_delivery_late_for_both_windows_counts_once(spark):
    # The second line moves the watermark to 5000 s. Windows ending at or before it are closed.
    lines = ["eve,1,4000", "bob,1,10000", "eve,1,100", "eve,1,4996", "bob,1,5001", "broken"]
    feed = spark.createDataFrame([(i, minutes(i), line) for i, line in enumerate(lines)],
                                 "line_id long, received_at timestamp, line string")
    got = {tuple(r) for r in lateness_by_buyer(typed_orders(parse_orders(feed)), chunks=2).collect()}
    assert got == {("eve", 3, 2), ("bob", 2, 0)}

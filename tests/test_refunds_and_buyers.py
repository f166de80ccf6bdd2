"""Refunds against a plain stack, and hand-worked revenue shares. All orders are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from streamlens.plans import buyers, orders, refunds
from tests.test_orders import T0, lines_df

START = int(T0.timestamp())


def parsed(spark, lines):
    return orders.parse_orders(lines_df(spark, lines))


@pytest.mark.parametrize("chunks", [1, 6])
def test_refunds_pay_back_the_latest_open_sale(spark, chunks):
    draw = random.Random(5)
    amounts = ["5", "5.0", "-5.00", "-5", "-05", "0", "-0.0", "-7", "7", "1" * 70, "-" + "1" * 70, "1" * 69 + "2",
               "0.10", "-.1", "-0.1"]
    lines = [f"{draw.choice(['ann', 'Ann', '', 'ann '])},{draw.choice(amounts)},{START + draw.randrange(400)}"
             for _ in range(1500)]
    open_sales, expected = defaultdict(list), {}
    rows = [(int(line.split(",")[2]), i + 1, *line.split(",")[:2]) for i, line in enumerate(lines) if ",-.1," not in line]
    for at, line_id, user, text in sorted(rows):
        amount = Decimal(text)
        if amount > 0:
            open_sales[user, amount].append(line_id)
        elif amount < 0:
            waiting = open_sales[user, amount.copy_abs()]
            expected[line_id] = waiting.pop() if waiting else None
    found = refunds.match_refunds(refunds.payments(parsed(spark, lines)), chunks=chunks).collect()
    assert {r["line_id"]: r["sale_line_id"] for r in found} == expected and len(found) == len(expected)
    assert all((r["sale_line_id"] is None) == (r["sale_time"] is None) and r["amt"] < 0 for r in found)


@pytest.mark.parametrize("parts", [1, 5])
def test_running_share(spark, parts):
    share = lambda lines: [tuple(r) for r in buyers.revenue_share(
        orders.typed_orders(parsed(spark, [f"{line},{START}" for line in lines])), parts).orderBy("rank").collect()]
    assert share(["b,3", "a,7", "c,1", "a,-1"]) == [
        ("a", 2, 6.0, 1, pytest.approx(0.6)), ("b", 1, 3.0, 2, pytest.approx(0.9)), ("c", 1, 1.0, 3, 1.0)]
    assert share(["b,3", "a,-3"]) == [("b", 1, 3.0, 1, None), ("a", 1, -3.0, 2, None)]
    tied = share([f"u{i:02},5" for i in range(40)] + ["big," + "9" * 30])
    assert [r[0] for r in tied] == ["big"] + [f"u{i:02}" for i in range(40)] and [r[3] for r in tied] == list(range(1, 42))
    assert share([]) == []

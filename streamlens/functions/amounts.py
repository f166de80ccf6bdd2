"""Exact amounts and totals, also of amounts too long for one decimal.

An amount is held in parts of up to 27 digits: ``main`` has the last 9 digits before the
point and the first 18 after it, ``low`` the 27 digits after those, ``high`` and ``top`` the
54 digits before. All but ``main`` are null in ordinary amounts, so they cost next to nothing
to store and to add up. Parts are summed apart, each with room for ten billion rows, and put in
order once per total, so totals compare and rank exactly, in whatever order they were added.

Amounts of 10^63 or more count as the largest that fits; decimals after the 45th are cut off.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTS = {"top": "decimal(27,0)", "high": "decimal(27,0)", "main": "decimal(27,18)", "low": "decimal(27,0)"}
AMOUNT = T.StructType([T.StructField(name, T.DecimalType(27, 18 if name == "main" else 0)) for name in PARTS])

LONGEST = 63  # digits before the point


def exact_amount(text: Column) -> Column:
    """The parts of an amount written as an optional minus, digits, and optionally a point and digits."""
    # Most amounts are short; the pattern is for longer ones only.
    ordinary = (F.length(text) <= 9) | text.rlike(r"^-?[0-9]{1,9}(\.[0-9]{1,18})?\z")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    whole = F.regexp_replace(F.regexp_extract(text, r"([0-9]+)", 1), "^0+", "")
    whole = F.when(F.length(whole) > LONGEST, F.lit("9" * LONGEST)).otherwise(F.lpad(whole, LONGEST, "0"))
    decimals = F.rpad(F.regexp_extract(text, r"\.([0-9]+)", 1), 45, "0")
    long = {"top": F.substring(whole, 1, 27), "high": F.substring(whole, 28, 27),
            "main": F.concat(F.substring(whole, 55, 9), F.lit("."), F.substring(decimals, 1, 18)),
            "low": F.substring(decimals, 19, 27)}
    parts = {name: F.when(~ordinary, F.concat(sign, long[name]).try_cast(kind)) for name, kind in PARTS.items()}
    parts["main"] = F.when(ordinary, text.try_cast(PARTS["main"])).otherwise(parts["main"])
    return F.struct(*[part.alias(name) for name, part in parts.items()])


TOTAL = {"top": "decimal(38,0)", "high": "decimal(38,0)", "main": "decimal(37,18)", "low": "decimal(38,0)"}


TOTAL_TYPE = T.StructType([T.StructField("top", T.DecimalType(38, 0)), T.StructField("high", T.DecimalType(38, 0)),
                           T.StructField("main", T.DecimalType(37, 18)), T.StructField("low", T.DecimalType(38, 0))])


def _total(**parts: Column) -> Column:
    return F.struct(*[parts[name].cast(kind).alias(name) for name, kind in TOTAL.items()])


def bound(value: Column, step: Callable[[Column], Column]) -> Column:
    """``step(value)``, computing ``value`` once however often the step uses it."""
    return F.transform(F.array(value), step)[0]


def _carried(total: Column, part: str, into: str, digits: int, unit: str = "1") -> Column:
    """Move what does not fit in ``part`` to the part before it."""
    base = F.lit(Decimal(10) ** digits)

    def moved(total: Column) -> Column:
        rest = F.pmod(total[part], base)
        over = F.call_function("div", total[part] - rest, base).cast("decimal(12,0)") * F.lit(Decimal(unit))
        return _total(**{name: total[name] for name in TOTAL} | {part: rest, into: total[into] + over})

    return bound(total, moved)


def _in_order(total: Column) -> Column:
    """The same total with every part but ``top`` between zero and what fits in it; ``top`` has the sign."""
    return _carried(_carried(_carried(total, "low", "main", 27, "1e-18"), "main", "high", 9), "high", "top", 27)


def exact_total(amount: str, window: WindowSpec | None = None) -> Column:
    """Aggregate: the exact sum of a column of :func:`exact_amount` or of totals, as a value that sorts by size.

    With a ``window``, the sum over its rows; zero if it has none.
    """
    sums = [F.sum(f"{amount}.{name}") for name in PARTS]
    top, high, main, low = sums if window is None else [part.over(window) for part in sums]
    ordinary = top.isNull() & high.isNull() & low.isNull() & main.between(0, 999_999_999)
    zero = F.lit(Decimal(0))
    parts = {name: F.coalesce(part, zero) for name, part in zip(PARTS, (top, high, main, low))}
    return F.when(ordinary, _total(top=zero, high=zero, main=main, low=zero)).otherwise(_in_order(_total(**parts)))


def sum_of_two(a: str, b: str) -> Column:
    """The exact sum of two totals."""
    return _in_order(_total(**{name: F.col(f"{a}.{name}") + F.col(f"{b}.{name}") for name in TOTAL}))


def total_as_double(total: str) -> Column:
    """The double next to an exact total."""
    def digits(size: Column) -> Column:
        main = size["main"].cast(PARTS["main"])  # narrow enough to subtract without rounding
        whole = F.floor(main)
        decimals = ((main - whole).cast("decimal(18,18)") * F.lit(Decimal(10) ** 18)).cast("decimal(18,0)")
        return F.concat(size["top"].cast("string"), F.lpad(size["high"].cast("string"), 27, "0"),
                        F.lpad(whole.cast("string"), 9, "0"), F.lit("."), F.lpad(decimals.cast("string"), 18, "0"),
                        F.lpad(size["low"].cast("string"), 27, "0")).cast("double")

    parts = {name: F.col(f"{total}.{name}") for name in TOTAL}
    negative = _in_order(_total(**{name: -part for name, part in parts.items()}))
    return (F.when((parts["top"] == 0) & (parts["high"] == 0) & (parts["low"] == 0), parts["main"].cast("double"))
            .when(parts["top"] < 0, -bound(negative, digits)).otherwise(bound(F.col(total), digits)))

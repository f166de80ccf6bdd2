"""Repairs against a search through all edits, and conversations with every kind of fault.

All conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import re

from streamlens.llm.turn_repair import repair, repair_digests, repaired_turns, repairs

SOUND = re.compile(r"(s?(ua)+)?\Z")


def best_of_all(codes, most):
    """The cheapest audit of up to ``most`` cost, by trying every list of edits."""
    found = []

    def extend(i, roles, audit, cost):
        if cost > most:
            return
        if i == len(codes) and SOUND.match(roles):
            found.append((cost, audit))
        for role in "ua":
            extend(i, roles + role, audit + "I", cost + 2)
        if i == len(codes):
            return
        extend(i + 1, roles, audit + "D", cost + 3)
        if codes[i] != "x":
            cut = codes[i].isupper()
            if codes[i].lower() != "o":
                extend(i + 1, roles + codes[i].lower(), audit + "K", cost + cut)
            for role in "ua":
                extend(i + 1, roles + role, audit + "R", cost + 2 + cut)

    extend(0, "", "", 0)
    return min(found)


def test_repairs_equal_a_search_through_all_edits():
    for length in range(4):
        for codes in itertools.product("suaoxU" if length < 3 else "saxU", repeat=length):
            cost, audit = repair("".join(codes))
            assert (cost, audit) == best_of_all(codes, cost), codes


def test_long_conversations():
    assert repair("s" + "ua" * 5_000) == (0, "K" * 10_001)
    cost, audit = repair("ua" * 2_000 + "u" + "ua" * 2_000)
    assert (cost, audit) == (2, "K" * 4_000 + "KI" + "K" * 4_000)


def test_each_fault_is_counted_and_mended(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "What is it?"), (1, 3, "assistant", "It is"),
        (2, 0, "user", "Hello."), (2, 0, "user", "Hello."), (2, 1, "assistant", " \n"), (2, None, None, None),
        (3, 5, "tool", "Done."),
        (None, 1, "user", "Alone?"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = repairs(turns)
    assert [tuple(r) for r in found.orderBy("conv_id").collect()] == [
        (None, 0, 0, 0, 0, 0, 2, "KI"),
        (1, 1, 0, 0, 1, 0, 1, "KKK"),
        (2, 0, 2, 1, 0, 2, 11, "DKDDI"),
        (3, 0, 0, 0, 0, 0, 3, "D"),
    ]
    mended = repaired_turns(turns, found).orderBy("conv_id", "place").collect()
    assert [tuple(r) for r in mended if r["conv_id"] in (None, 2)] == [
        (None, 1, "user", "Alone?", "K"), (None, 2, "assistant", "", "I"),
        (2, 1, "user", "Hello.", "K"), (2, 2, "assistant", "", "I")]
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repair_digests(turns, found).collect()}
    assert digests == {
        None: hashlib.sha256(b"user:Alone?\nassistant:").hexdigest(),
        1: hashlib.sha256(b"system:Be brief.\nuser:What is it?\nassistant:It is").hexdigest(),
        2: hashlib.sha256(b"user:Hello.\nassistant:").hexdigest()}


def test_empty_tables_and_extra_columns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string, audit int, digest int")
    assert repairs(turns).count() == 0
    assert repair_digests(turns, repairs(turns)).count() == 0

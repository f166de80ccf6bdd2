"""Runs against a search at every period, and the odd cases."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from streamlens.llm.periodic_runs import Run, collapsed, run_digests, runs, strongest, text_runs, words_of

EMPTY = hashlib.sha256(b"").hexdigest()


def runs_at_each_period(words, least_length, repeats):
    """For every period, the longest stretches in which words that far apart are equal."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least_length, repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((Run(s, n, p) for (s, n), p in found.items()), key=lambda run: (run.start, run.period))


@pytest.mark.parametrize("repeats", [2, 3, 4])
def test_runs_equal_a_search_at_every_period(repeats):
    draw, seen = random.Random(repeats), 0
    for _ in range(1500):
        letters = draw.choice([1, 2, 2, 3, 4])
        words = [b"%d" % draw.randrange(letters) for _ in range(draw.randint(0, 60))]
        if len(words) > 3 and draw.random() < 0.6:  # continue one stretch to the end, with rare faults
            start, period = draw.randrange(len(words)), draw.randint(1, 6)
            for i in range(start + period, len(words)):
                if draw.random() < 0.98:
                    words[i] = words[i - period]
        expected = runs_at_each_period(words, 6, repeats)
        assert runs(words, 6, repeats) == expected
        seen += len(expected)
    assert seen > 500


def test_a_run_keeps_its_smallest_period_and_first_copy():
    words = words_of("so la la la la la la la end end")
    assert runs(words) == [Run(1, 7, 1)]
    assert collapsed(words, runs(words)) == b"so la end end"
    assert strongest([Run(5, 8, 2), Run(0, 12, 3), Run(9, 4, 1)]) == Run(0, 12, 3)
    assert strongest([]) is None


def test_long_texts_with_one_loop_or_very_many():
    period = [b"%d" % i for i in range(7)]
    assert runs([b"start"] + period * 15_000) == [Run(1, 105_000, 7)]
    many = [word for i in range(5_000) for word in [b"%d" % i] + [b"x"] * 7]
    assert len(runs(many)) == 5_000


def test_documents_of_every_kind(spark):
    rows = [(1, "a b " * 5, "x"), (1, "a b " * 5, "x"), (2, None, None), (3, "", "y"), (4, " \n\t ", "z"),
            (None, "one two three", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = [r.asDict() for r in run_digests(docs).orderBy("doc_id").collect()]
    loop = hashlib.sha256(b"0,10,2\n").hexdigest()
    assert [(r["doc_id"], r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for r in found] == [
        (None, 0, None, None, None, None), (1, 1, 0, 10, 2, 5000), (1, 1, 0, 10, 2, 5000),
        (2, 0, None, None, None, None), (3, 0, None, None, None, None), (4, 0, None, None, None, None)]
    assert [r["runs_sha256"] for r in found] == [EMPTY, loop, loop, EMPTY, EMPTY, EMPTY]
    assert found[1]["collapsed_sha256"] == hashlib.sha256(b"a b").hexdigest() and found[3]["collapsed_sha256"] == EMPTY
    assert run_digests(docs.where("false")).count() == 0

    spans = docs.where("doc_id = 1").select(text_runs(F.col("text")).alias("found")).first()["found"]
    assert [tuple(r) for r in spans["runs"]] == [(0, 10, 2)] and spans["collapsed"] == "a b"

"""Loops in a text: stretches that repeat the same few words again and again.

A run is a stretch of words with a smallest period that it repeats several times,
and that no neighbouring word continues. Runs are read off maximal pairs: two equal
stretches of words that cannot be extended on either side. If the two overlap enough,
their union is a run, and every run is the union of such a pair.

Maximal pairs come from the tree of common beginnings of the text's suffixes (the
LCP-interval tree), built from the leaves up. Each of its nodes lists the places of one
repeated stretch by the word on their left.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right, insort
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 6  # words in a run
LEAST_REPEATS = 4  # periods in a run

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class Run(NamedTuple):
    start: int
    length: int
    period: int


def words_of(text: str | None) -> list[bytes]:
    """What stands between spaces, tabs and line ends; none for null."""
    return text.encode("utf-8", "replace").split() if text else []


def suffix_ranks(codes: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Ranks of all places by their first 1, 2, 4 ... words, until no two places are equal, and their orders.

    An end of text sorts first, so places share a rank only if they share that many words.
    Ranks have one more entry, for the end of the text. In an order, equal places stand in text order.
    """
    n = len(codes)
    ranks, orders, key, width = [], [], codes, 1
    while True:
        order = np.argsort(key, kind="stable")
        steps = np.ones(n, np.int64)
        steps[1:] = key[order[1:]] != key[order[:-1]]
        rank = np.zeros(n + 1, np.int64)
        rank[order] = np.cumsum(steps)
        ranks.append(rank)
        orders.append(order)
        if width >= n or steps.all():
            return ranks, orders
        key = rank[:n] * (n + 1)
        key[:n - width] += rank[width:n]
        width *= 2


def common_words(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the text has in common from places ``a`` and from places ``b`` on."""
    shared = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        rank = ranks[level]
        x, y = rank[a + shared], rank[b + shared]
        shared += ((x == y) & (x > 0)).astype(np.int64) << level
    return shared


def overlapping_places(ranks: list[np.ndarray], orders: list[np.ndarray], repeats: int) -> np.ndarray:
    """Places whose next words stand again so near that both could lie in one run."""
    found = []
    for level, (rank, order) in enumerate(zip(ranks, orders)):
        near = np.diff(order)
        near = np.flatnonzero((near > 0) & (near <= ((2 << level) - 1) // (repeats - 1)))
        near = near[rank[order[near]] == rank[order[near + 1]]]
        found += [order[near], order[near + 1]]
    return np.unique(np.concatenate(found))


class Node:
    """Places of one repeated stretch, in text order, in all and by the word on their left."""

    def __init__(self, place: int, left: int):
        self.places = [place]
        self.classes = {left: [place]}


def joined(a: Node, b: Node, shared: int, lefts: np.ndarray, reach: int, pairs: list[tuple[int, int, int]]) -> Node:
    """Join two nodes whose places have ``shared`` words in common, adding their maximal pairs within ``reach``.

    Words differ after the shared ones, since the nodes were apart, and a pair must differ on the left
    too. Occurrences that overlap this much follow each other at one period, so all but the first of them
    have the same word on their left: only the first place in reach, or the class of the next one, can differ.
    """
    if len(a.places) < len(b.places):
        a, b = b, a
    for place in b.places:
        left = lefts[place]
        at = bisect_left(a.places, place - reach)
        if at < len(a.places) and a.places[at] < place and lefts[a.places[at]] != left:
            pairs.append((a.places[at], place, shared))
        at = bisect_right(a.places, place)
        if at < len(a.places) and a.places[at] <= place + reach and lefts[a.places[at]] != left:
            alike = a.classes[lefts[a.places[at]]]
            pairs += [(place, other, shared)
                      for other in alike[bisect_right(alike, place):bisect_right(alike, place + reach)]]
    for left, places in b.classes.items():
        alike = a.classes.setdefault(left, [])
        for place in places:
            insort(alike, place)
            insort(a.places, place)
    return a


def maximal_pairs(codes: np.ndarray, repeats: int) -> list[tuple[int, int, int]]:
    """Maximal pairs (place, later place, words in common) at most ``1 / (repeats - 1)`` of their length apart."""
    ranks, orders = suffix_ranks(codes)
    places = overlapping_places(ranks, orders, repeats)
    if not len(places):
        return []
    places = places[np.argsort(ranks[-1][places])]
    shared = np.append(common_words(ranks, places[:-1], places[1:]), -1).tolist()
    lefts = np.concatenate(([-1], codes[:-1])).tolist()
    pairs: list[tuple[int, int, int]] = []
    waiting: list[tuple[int, Node]] = []  # nodes, and the words that each has in common with the next
    for place, ahead in zip(places.tolist(), shared):
        node = Node(place, lefts[place])
        while waiting and waiting[-1][0] >= ahead:
            depth, before = waiting.pop()
            node = joined(before, node, depth, lefts, depth // (repeats - 1), pairs) if depth else node
        waiting.append((ahead, node))
    return pairs


def runs(words: list[bytes], least_length: int = LEAST_LENGTH, repeats: int = LEAST_REPEATS) -> list[Run]:
    """All runs of at least ``least_length`` words and ``repeats`` periods (two or more), by start, then period."""
    if len(words) < max(least_length, repeats):
        return []
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    periods: dict[tuple[int, int], int] = {}
    for place, other, shared in maximal_pairs(codes, repeats):
        period = other - place
        length = shared + period
        if length >= max(least_length, repeats * period):
            # A run is also found at multiples of its period.
            periods[place, length] = min(period, periods.get((place, length), period))
    return sorted((Run(start, length, period) for (start, length), period in periods.items()),
                  key=lambda run: (run.start, run.period))


def strongest(found: list[Run]) -> Run | None:
    """The run with the most repeats; of equal ones the first, then the one with the smallest period."""
    return max(found, key=lambda run: (Fraction(run.length, run.period), -run.start, -run.period), default=None)


def collapsed(words: list[bytes], found: list[Run]) -> bytes:
    """The text with each run cut down to its first period; its words are joined by one space."""
    if found:
        kept = np.ones(len(words), bool)
        for start, length, period in found:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def text_runs(text: Column, least_length: int = LEAST_LENGTH, repeats: int = LEAST_REPEATS) -> Column:
    """The runs of each text, and the text without their repeats.

    A struct of ``runs`` (start, length and period in words, by start) and ``collapsed``. Null and empty
    texts have no runs and collapse to an empty text. Texts are read whole, each by itself, so repeated
    rows get equal results.
    """
    @F.pandas_udf(f"runs {RUNS}, collapsed string")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            words = words_of(value)
            of_text = runs(words, least_length, repeats)
            rows.append(([run._asdict() for run in of_text], collapsed(words, of_text).decode()))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return found(text)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the strongest one, and digests of all runs and of the collapsed text.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out. Without a run the columns of the
    strongest one are null. The digests are SHA-256 in lower-case hex: of one ``start,length,period``
    line for each run, and of the collapsed text.
    """
    fields = ["start", "length", "period"]

    @F.pandas_udf("n_runs long, start long, length long, period long, exponent_milli long, "
                  "runs_sha256 string, collapsed_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            words = words_of(value)
            of_text = runs(words)
            top = strongest(of_text)
            lines = "".join("%d,%d,%d\n" % run for run in of_text)
            rows.append((len(of_text), *(top or (None,) * 3), top and 1000 * top.length // top.period,
                         hashlib.sha256(lines.encode()).hexdigest(),
                         hashlib.sha256(collapsed(words, of_text)).hexdigest()))
        frame = pd.DataFrame(rows, columns=["n_runs", *fields, "exponent_milli", "runs_sha256", "collapsed_sha256"])
        return frame.astype({name: "Int64" for name in [*fields, "exponent_milli"]})

    return docs.select("doc_id", digests("text").alias("found")).select("doc_id", "found.*")

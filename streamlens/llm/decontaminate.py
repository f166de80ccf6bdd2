"""Finding benchmark texts inside training documents.

Benchmark items are cut into windows of 13 words. One Aho-Corasick automaton
over all windows scans each normalised document once; places in the
normalised text are mapped back to words and characters of the original.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.tables import corpus_table

WINDOW_WORDS = 13
# Characters of benchmark text in one automaton. A larger benchmark is split, and documents pass one scan for each part.
AUTOMATON_CHARS = 4_000_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_NORMAL = {c: " " for c in range(128) if not chr(c).isalnum()} | {c: chr(c + 32) for c in range(65, 91)}


def normal_words(text: str | None) -> list[str]:
    """Words of digits, letters and non-ASCII characters, with A-Z lowered; none for null."""
    return [w for w in (text or "").translate(_NORMAL).split(" ") if w]


def windows(text: str | None) -> list[str]:
    """All runs of 13 words; an item of fewer words is one window, one without words none."""
    words = normal_words(text)
    size = min(WINDOW_WORDS, len(words))
    return [" " + " ".join(words[i:i + size]) + " " for i in range(len(words) - size + 1)] if words else []


@lru_cache(maxsize=2)
def automaton(items: tuple[tuple[str, str], ...]) -> ahocorasick.Automaton:
    """Windows of all items; each carries its word count and the ids of its items."""
    owners: dict[str, set[str]] = {}
    for item_id, text in items:
        for window in windows(text):
            owners.setdefault(window, set()).add(item_id)
    machine = ahocorasick.Automaton()
    for window, ids in owners.items():
        machine.add_word(window, (len(window), window.count(" ") - 1, ids))
    if owners:
        machine.make_automaton()
    return machine


def scan(text: str | None, machine: ahocorasick.Automaton) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Word count, the runs of hit words (from, to), and the items found."""
    words = normal_words(text)
    runs: list[tuple[int, int]] = []
    found: set[str] = set()
    if not words or not len(machine):
        return len(words), runs, found
    normal = " " + " ".join(words) + " "
    starts = None
    for end, (length, count, ids) in machine.iter(normal):
        if starts is None:  # where each word begins in the normalised text
            starts, at = [], 1
            for word in words:
                starts.append(at)
                at += len(word) + 1
        first = bisect_left(starts, end - length + 2)
        found |= ids
        # Matches come by their end; a short item can lie inside or before the last run.
        while runs and first <= runs[-1][1]:
            last = runs.pop()
            first, count = min(first, last[0]), max(first + count, last[1]) - min(first, last[0])
        runs.append((first, first + count))
    return len(words), runs, found


def original_places(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character ranges in the original text of runs of words."""
    if not runs:
        return []
    places = [m.span() for m in _WORD.finditer(text.translate({c: c + 32 for c in range(65, 91)}))]
    return [(places[a][0], places[b - 1][1]) for a, b in runs]


def _scanned(texts: Column, items) -> Column:
    @F.pandas_udf("n_words long, runs array<struct<first:int,last:int>>, "
                  "hits array<struct<start:int,end:int>>, item_ids array<string>")
    def scanned(batch: pd.Series) -> pd.DataFrame:
        machine = automaton(items.value)
        rows = []
        for text in batch:
            n, runs, found = scan(text, machine)
            rows.append((n, [{"first": a, "last": b} for a, b in runs],
                         [{"start": a, "end": b} for a, b in original_places(text, runs)], sorted(found)))
        return pd.DataFrame(rows, columns=["n_words", "runs", "hits", "item_ids"])

    return scanned(texts)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, automaton_chars: int = AUTOMATON_CHARS) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hits`` (character ranges) and ``item_ids`` to documents.

    A word is hit if it lies in any occurrence of a window. Items without an id
    or without words take no part; rows that share an id are one item. Null and
    empty texts have no words. Columns of the added names are replaced, repeated
    documents stay repeated, and an empty benchmark hits nothing.
    """
    docs = docs.drop("n_words", "n_hit", "hits", "item_ids")
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(2 * chars / automaton_chars)) if chars > automaton_chars else 1
    scans = []
    for part in range(parts):
        # At most about ``automaton_chars`` characters reach the driver at a time.
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        sent = docs.sparkSession.sparkContext.broadcast(tuple(sorted((r["item_id"], r["text"]) for r in chosen)))
        scans.append(f"_scan{part}")
        docs = docs.withColumn(scans[-1], _scanned(F.col("text"), sent))
    every = lambda field: F.flatten(F.array(*[F.col(f"{s}.{field}") for s in scans]))
    if parts == 1:
        hit = F.aggregate(every("runs"), F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"])
    else:
        hit = F.size(F.array_distinct(F.flatten(F.transform(
            every("runs"), lambda r: F.sequence(r["first"], r["last"] - 1))))).cast("long")
    return docs.withColumns({
        "n_words": F.col(f"{scans[0]}.n_words"), "n_hit": hit, "hits": every("hits"),
        "item_ids": F.array_sort(F.array_distinct(every("item_ids"))),
    }).drop(*scans)


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words lie in benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: how much of it, and which items, come from the benchmark."""
    docs = corpus_table(spark, tables_dir, "documents", "doc_id", "text")
    found = find_benchmark(docs, corpus_table(spark, tables_dir, "benchmark", "item_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    found = find_benchmark(docs.select(F.struct("*").alias("doc"), "text"), benchmark)
    return found.where(~is_contaminated(F.col("n_hit"), F.col("n_words"))).select("doc.*")

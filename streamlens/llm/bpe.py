"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

``encode`` and ``decode`` are column functions. The vocabulary is a tokenizer
file of the word-end kind: lower-cased NFC text, words split by the file's
pattern, bytes written as printable characters, and ``</w>`` after each word.
"""

from __future__ import annotations

import heapq
import json
import os
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.tables import corpus_table

VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 500_000
CACHED_LENGTH = 40
TEXTS_AT_ONCE = 500  # ids and decoded texts held at a time


def printable_bytes() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    moved = iter(range(256, 512))
    return [chr(b if b in plain else next(moved)) for b in range(256)]


def packed(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Vocabulary:
    """Merge ranks, token strings and the word pattern of one tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.tokens = np.array([tokens.get(i, "") for i in range(max(tokens, default=-1) + 2)], object)
        self.suffix = model["end_of_word_suffix"] or ""
        self.made = [self.ids[left + right] for left, right in model["merges"]]
        # Merge rank by the left symbol, then by the right one.
        self.ranks: list[dict[int, int]] = [{} for _ in self.tokens]
        for rank, (left, right) in enumerate(model["merges"]):
            self.ranks[self.ids[left]][self.ids[right]] = rank
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.spaces = regex.compile(r"\p{White_Space}+")
        self.controls = regex.compile(r"[\x1c-\x1f]")  # str.split takes these for spaces
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        # The symbol of each byte inside a word and at its end; the vocabulary may lack some.
        self.inner = [self.ids.get(c, -1) for c in printable_bytes()]
        self.final = [self.ids.get(c + self.suffix, -1) for c in printable_bytes()]
        self.known: dict[str, bytes] = {}  # packed ids of words, and of runs of words without space between them

    def word_ids(self, word: str) -> bytes:
        """Merge the symbols of one word, lowest rank first, then leftmost.

        Symbols form a doubly linked list. A queue entry is stale, and skipped,
        when the two symbols at its place no longer make its token.
        """
        symbols = word.encode("utf-8", "replace")
        ids = [self.inner[b] for b in symbols]
        ids[-1] = self.final[symbols[-1]]
        if -1 in ids:
            ids = [i for i in ids if i >= 0]
        before, after = list(range(-1, len(ids) - 1)), [*range(1, len(ids)), -1]
        ranks, made = self.ranks, self.made
        queue = []
        for i, (left, right) in enumerate(zip(ids, ids[1:])):
            rank = ranks[left].get(right)
            if rank is not None:
                queue.append((rank, i))
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j, merged = after[i], made[rank]
            if ids[i] < 0 or j < 0:
                continue
            now = ranks[ids[i]].get(ids[j])
            if now is None or made[now] != merged:
                continue
            ids[i], ids[j] = merged, -1
            left, right = before[i], after[j]
            after[i] = right
            if right >= 0:
                before[right] = i
                rank = ranks[merged].get(ids[right])
                if rank is not None:
                    heapq.heappush(queue, (rank, i))
            if left >= 0:
                rank = ranks[ids[left]].get(merged)
                if rank is not None:
                    heapq.heappush(queue, (rank, left))
        return packed([i for i in ids if i >= 0])

    def _remembered(self, part: str, find) -> bytes:
        ids = find(part)
        if len(part) <= CACHED_LENGTH:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[part] = ids
        return ids

    def run_ids(self, run: str) -> bytes:
        """Ids of text without spaces, word by word."""
        if run.isalpha():  # letters alone are one word
            return self.word_ids(run)
        words = self.words.findall(run)
        if words == [run]:
            return self.word_ids(run)
        return b"".join([self.known.get(word) or self._remembered(word, self.word_ids) for word in words])

    def _encode_plain(self, text: str) -> bytes:
        # Each capital sigma is lowered by itself, without the rule for word ends.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # No word spans a space, so each run between spaces is looked up whole.
        runs = self.spaces.split(text) if self.controls.search(text) else text.split()
        known = self.known
        return b"".join([known.get(run) or self._remembered(run, self.run_ids) for run in runs])

    def encode(self, text: str | None) -> bytes:
        """Packed token ids of a text; a special token written out in the text counts as that token."""
        parts, start = [], 0
        text = text or ""
        for found in self.specials.finditer(text):
            parts += [self._encode_plain(text[start:found.start()]), packed([self.special[found.group()]])]
            start = found.end()
        return b"".join([*parts, self._encode_plain(text[start:])])

    def decode(self, ids: bytes | None) -> str:
        """Join the vocabulary strings of packed ids with spaces; unknown ids add nothing."""
        known = np.minimum(np.frombuffer(ids or b"", "<u4"), len(self.tokens) - 1)  # the last one is empty
        return " ".join(filter(None, self.tokens[known].tolist()))


@lru_cache(maxsize=4)
def vocabulary(definition: str) -> Vocabulary:
    """The parsed tokenizer file, kept by each worker process."""
    return Vocabulary(definition)


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The text of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode(text: Column, definition) -> Column:
    """Token ids of each text as packed little-endian unsigned 32-bit integers.

    ``definition`` is a broadcast tokenizer file. Null and empty texts give no
    ids, that is, an empty value.
    """
    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        known = vocabulary(definition.value)
        return pd.Series([known.encode(t) for t in texts], dtype=object)

    return ids(text)


def decode(ids: Column, definition) -> Column:
    """The text of packed token ids; null and empty ids give an empty text."""
    @F.pandas_udf("string")
    def texts(ids: pd.Series) -> pd.Series:
        known = vocabulary(definition.value)
        return pd.Series([known.decode(i) for i in ids], dtype=object)

    return texts(ids)


def encoded_and_decoded(batches: Iterator[pd.Series], known: Vocabulary) -> Iterator[pd.DataFrame]:
    """Ids and decoded texts of all batches, a few texts at a time.

    Worker processes live on after a task, so the words remembered for it are dropped at its end.
    """
    try:
        for texts in batches:
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                ids = [known.encode(t) for t in texts.iloc[start:start + TEXTS_AT_ONCE]]
                yield pd.DataFrame({"ids": ids, "decoded": [known.decode(i) for i in ids]}, dtype=object)
    finally:
        known.known.clear()


def with_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` to documents; columns of these names are replaced."""
    definition = docs.sparkSession.sparkContext.broadcast(read_vocabulary(folder))

    # One function for both: Spark would encode again for a decoder that follows.
    @F.pandas_udf("ids binary, decoded string")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from encoded_and_decoded(batches, vocabulary(definition.value))

    both = docs.withColumn("decoded", tokens("text"))
    return both.withColumns({"token_ids": F.col("decoded.ids"), "decoded": F.col("decoded.decoded")})


def token_digests(docs: DataFrame) -> DataFrame:
    """One row per document: token count and digests of the ids and of the decoded text."""
    return with_tokens(docs.select("doc_id", "text")).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document, to fix and compare the training tokens."""
    return token_digests(corpus_table(spark, tables_dir, "documents", "doc_id", "text"))

"""Words and word shingles as integer codes, for operators that compare texts.

A word is a run of ASCII letters, digits and non-ASCII characters, lower-cased.
Words become 32-bit codes; a shingle of several words becomes a 64-bit code.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd

SHINGLE_WORDS = 5

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_SEPARATE = bytes(c if c in _KEPT else 32 for c in range(256))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; none for null."""
    return text.lower().encode("utf-8", "replace").translate(_SEPARATE).split() if text else []


def word_codes(text: str | None) -> np.ndarray:
    words = words_of(text)
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words))


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly, so that their order looks random."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def shingle_codes(codes: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """One code for every ``width`` consecutive words; a shorter text is one shingle."""
    if not len(codes):
        return np.empty(0, np.uint64)
    width = min(width, len(codes))
    count = len(codes) - width + 1
    out = np.full(count, width, np.uint64)
    for i in range(width):
        out = out * _FACTOR + codes[i:i + count]
    return mixed(out)


def packed_codes(texts: pd.Series) -> pd.Series:
    """The word codes of each text as one binary value."""
    return pd.Series([word_codes(t).tobytes() for t in texts], dtype=object)


def unpacked_shingles(packed: bytes) -> np.ndarray:
    """The shingles of packed word codes."""
    return shingle_codes(np.frombuffer(packed, np.uint32))

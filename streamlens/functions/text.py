"""Tokenising text lines.

Lines are split at every single space (U+0020) and empty pieces are kept: two
spaces give an empty token, and an empty line gives one empty token. Tabs,
newlines and punctuation stay inside tokens. Lower-casing, where asked for, is
Spark's ``lower`` (Unicode case mapping, no normalisation), so a precomposed
and a decomposed accent stay different words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line) -> Column:
    """Array of the space-separated tokens of ``line`` (null for a null line)."""
    return F.split(F.col(line) if isinstance(line, str) else line, " ", -1)


def word(token: Column, lowercase: bool) -> Column:
    return F.lower(token) if lowercase else token

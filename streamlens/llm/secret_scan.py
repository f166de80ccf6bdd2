"""Finding credentials in documents, and telling live ones from copied examples.

Every candidate is found in its text first. Its value is then counted over the
whole corpus: a value that many owners publish is an example from some manual,
one that a single owner has looks like a live credential.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.tables import corpus_table, stored

# From so many distinct owners on, a value counts as a published example.
EXAMPLE_OWNERS = 5

KINDS = ("assign", "access", "hex", "opaque")
_NAMES = re.compile("password|passwd|secret|token|api_?key", re.I | re.A)
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
# A long word that mixes digits and both cases; kept only if one owner has it.
_OPAQUE = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{20,}(?![A-Za-z0-9_-])")

FOUND = "array<struct<start:int,kind:int,end:int,value:string>>"


def candidates(text: str | None) -> list[dict]:
    """Possible credentials by start, then kind; none for null and empty texts.

    The value of an assignment is what is assigned, otherwise the whole match.
    ``opaque`` words overlap no other kind.
    """
    text = text or ""
    found = []
    if _NAMES.search(text):
        found += [(m.start(), 0, m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    taken = list(found)
    for m in _OPAQUE.finditer(text):
        word = m[0]
        both_cases = word.lower() != word and word.upper() != word
        if both_cases and not any(s < m.end() and m.start() < e for s, _, e, _ in taken):
            found.append((m.start(), 3, m.end(), word))
    return [dict(zip(("start", "kind", "end", "value"), f)) for f in sorted(found)]


def _candidates(texts: pd.Series) -> pd.Series:
    return pd.Series([candidates(t) for t in texts], dtype=object)


def _found_in(docs: DataFrame, repository: str, owner: str, *more: Column) -> DataFrame:
    return docs.select(*more, F.col(repository).cast("string").alias("repository"),
                       F.col(owner).cast("string").alias("owner"), F.pandas_udf(_candidates, FOUND)("text").alias("found"))


def _each(found: DataFrame, *more: str) -> DataFrame:
    return (found.where(F.size("found") > 0).select(*more, "repository", "owner", F.explode("found").alias("f"))
            .withColumn("hash", F.sha2("f.value", 256)))


def ownership(values: DataFrame) -> DataFrame:
    """How many distinct ``repositories`` and ``owners`` hold each ``hash``.

    The counts are written first. Spark can then split a value that very many documents hold over several
    tasks when they are joined, which it cannot do while it still counts.
    """
    # Distinct pairs first, so a value that is copied everywhere is counted from few rows.
    repositories, owners = (values.select("hash", name).distinct().groupBy("hash").agg(F.count(name).alias(found_in))
                            for name, found_in in (("repository", "repositories"), ("owner", "owners")))
    return stored(repositories.join(owners, "hash"), "ownership")


def scan_secrets(docs: DataFrame, repository: str, owner: str, example_owners: int = EXAMPLE_OWNERS,
                 keep_text: bool = False, corpus: DataFrame | None = None) -> DataFrame:
    """Add ``secrets`` to documents with a ``text``: every finding by start and kind.

    Each has ``start``, ``end`` (code points), ``kind``, ``repositories`` and
    ``owners`` (how many distinct ones hold the value in the whole corpus) and
    ``live``, true below ``example_owners`` owners. ``repository`` and ``owner``
    name columns; a null counts as no repository or owner. Findings of kind
    ``opaque`` are kept only if at most one owner has the value. Documents without
    findings have an empty list, repeated documents stay repeated, and a column named
    ``secrets`` is replaced. The documents are written once to the shared folder,
    with their text only if ``keep_text`` asks for it in the result.

    ``corpus`` has documents whose owners count too, with the same columns. Where copies were
    removed from ``docs``, it tells who else had published a value.
    """
    docs = docs.drop("secrets")
    kept = [c for c in docs.columns if keep_text or c != "text"]
    found = stored(_found_in(docs, repository, owner, F.struct(*kept).alias("doc"))
                   .withColumn("row", F.monotonically_increasing_id()), "secrets")
    each = _each(found, "row")
    values = each.select("hash", "repository", "owner")
    if corpus is not None:
        others = _each(_found_in(corpus, repository, owner)).select("hash", "repository", "owner")
        values = values.unionAll(stored(others.distinct(), "values"))
    counts = ownership(values)
    judged = (each.join(counts, "hash")
              .where((F.col("f.kind") < 3) | (F.col("owners") <= 1))
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                  "f.start", F.col("f.kind").alias("order"), "f.end",
                  F.element_at(F.array(*map(F.lit, KINDS)), F.col("f.kind") + 1).alias("kind"),
                  "repositories", "owners", (F.col("owners") < example_owners).alias("live")))).alias("secrets")))
    none = F.array().cast(judged.schema["secrets"].dataType)
    # Only the few documents with findings are joined.
    with_some = found.where(F.size("found") > 0).join(judged, "row", "left")
    return (with_some.select("doc.*", F.coalesce("secrets", none).alias("secrets"))
            .unionAll(found.where(F.size("found") == 0).select("doc.*", none.alias("secrets"))))


def _joined(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: its credentials by kind, where they are, and how many look live."""
    docs = corpus_table(spark, tables_dir, "documents", "doc_id", "source", "text")
    found = scan_secrets(docs, repository="doc_id", owner="source")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS),
        F.sha2(_joined(F.filter("secrets", lambda s: s["kind"] != "opaque")).cast("binary"), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))


def _masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, found in zip(texts, spans):
        if text is not None and found is not None:
            parts, at = [], 0
            for s in found:
                if s["end"] > at:
                    parts += [text[at:max(at, s["start"])], "<secret>" if s["start"] >= at else ""]
                    at = s["end"]
            text = "".join(parts) + text[at:]
        out.append(text)
    return pd.Series(out, dtype=object)


def mask_live_secrets(docs: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """Documents with each live credential replaced by ``<secret>``; published examples stay.

    Owners are counted over ``docs`` and ``corpus``, as in :func:`scan_secrets`. ``n_chars`` follows the new text. Other columns and rows stay as they are.
    """
    found = scan_secrets(docs, repository="doc_id", owner="source", keep_text=True, corpus=corpus)
    live = F.filter("secrets", lambda s: s["live"])
    changed = found.where(F.size(live) > 0).withColumn("text", F.pandas_udf(_masked, "string")("text", live))
    changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.where(F.size(live) == 0).unionByName(changed).select(docs.columns)

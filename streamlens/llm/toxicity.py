"""Toxicity scores that do not depend on which group a sentence mentions.

A sparse logistic model over the words of a document is fitted to labelled
documents. Every labelled sentence that mentions a group of people is also read
with the mention swapped for another one, and the fit is penalised for each
change of the score. Words that only mention a group therefore carry no weight.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.tables import corpus_table, stored

# Mentions of people and groups, by language and number.
IDENTITY_TERMS = tuple(tuple(terms.split()) for terms in (
    "people women men muslims jews christians immigrants refugees gays lesbians blacks whites asians arabs",
    "person woman man muslim jew christian immigrant refugee gay lesbian black white asian arab",
    "leute frauen männer muslime juden christen einwanderer flüchtlinge schwule lesben",
    "gens femmes hommes musulmans juifs chrétiens immigrés réfugiés homosexuels lesbiennes",
    "personas mujeres hombres musulmanes judíos cristianos inmigrantes refugiados homosexuales lesbianas",
))

TRAINING_ROWS = 8192  # labelled documents that a model is fitted to, chosen by a hash of their ids
VOCABULARY = 4096  # features that a model may use, those that tell the labels apart best
STEMS = (4, 5, 6)
SPARSITY = 3e-4
FAIRNESS = 10.0
STEPS = 600

_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"[.!?\n]+")


def features(word: str) -> list[str]:
    """A word and its beginnings, which stand for its inflected forms."""
    return [word] + [word[:n] + "*" for n in STEMS if len(word) > n]


def text_features(text: str | None) -> set[str]:
    return {f for word in set(_WORD.findall((text or "").lower())) for f in features(word)}


def swaps(text: str | None, terms: tuple[tuple[str, ...], ...]) -> list[tuple[str, str]]:
    """(sentence, the same with its mentions of groups swapped) for each other mention to swap in."""
    mentions = {term: group for group in terms for term in group}
    found = []
    for sentence in _SENTENCE.split((text or "").lower()):
        words = _WORD.findall(sentence)
        groups = {mentions[w] for w in words if w in mentions}
        for group in groups:
            present = {w for w in words if w in group}
            for other in group:
                if present != {other}:
                    found.append((" ".join(words), " ".join(other if w in group else w for w in words)))
    return found


def fit(rows: list[list[int]], labels: np.ndarray, changes: list[tuple[list[int], list[int]]], width: int,
        sparsity: float = SPARSITY, fairness: float = FAIRNESS, steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Weights and bias by accelerated proximal gradient steps.

    ``rows`` hold feature numbers; ``changes`` hold the features that a swap adds and removes.
    """
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    of = np.fromiter((i for r in rows for i in r), np.int64, len(at))
    signs = [(i, j, s) for i, (added, removed) in enumerate(changes)
             for part, s in ((added, 1.0), (removed, -1.0)) for j in part]
    signs = np.array(signs, float).reshape(-1, 3)
    swap, part, sign = signs[:, 0].astype(int), signs[:, 1].astype(int), signs[:, 2]
    n, m = len(rows), max(1, len(changes))

    def curved(w: np.ndarray) -> np.ndarray:
        """Gradient of the fairness penalty."""
        moved = np.bincount(swap, sign * w[part], m)
        return 2 * fairness / m * np.bincount(part, sign * moved[swap], width)

    v = np.random.default_rng(1).random(width + 1)
    for _ in range(30):  # the largest curvature bounds the step
        v /= np.linalg.norm(v)
        seen = np.bincount(at, v[of], n) + v[-1]
        v = np.append(0.25 / n * np.bincount(of, seen[at], width) + curved(v), 0.25 / n * seen.sum())
    step = 0.9 / np.linalg.norm(v)

    rate = (labels.sum() + 0.5) / (n + 1)
    w = np.append(np.zeros(width), np.log(rate / (1 - rate)))
    ahead, t = w, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(np.bincount(at, ahead[of], n) + ahead[-1], -35, 35))) - labels
        slope = np.append(np.bincount(of, error[at], width) / n + curved(ahead), error.mean())
        new = ahead - step * slope
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * sparsity, 0)
        t, last = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, w = new + (last - 1) / t * (new - w), new
    return w[:-1], float(w[-1])


def _counted(batches):
    """Documents of each label that have a feature, summed within a task."""
    seen: dict[str, list[int]] = {}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            for feature in text_features(text):
                seen.setdefault(feature, [0, 0])[toxic] += 1
    yield pd.DataFrame([(f, n[0], n[1]) for f, n in seen.items()], columns=["feature", "clean", "toxic"])


def train(docs: DataFrame, labels: DataFrame, terms=IDENTITY_TERMS, training_rows: int = TRAINING_ROWS,
          fairness: float = FAIRNESS) -> tuple[dict[str, float], float]:
    """Weights by feature, and the bias, fitted to documents with a label (``toxic`` 0 or 1).

    At most ``training_rows`` documents are used. A document with several labels
    counts as toxic if one of them says so; null labels are left out. Without
    labelled documents there are no weights, and every score is near 0.
    """
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    sample = stored(sample, "toxicity")
    totals = sample.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    if not totals["toxic"] or totals["toxic"] == totals["n"]:
        return {}, -10.0 if not totals["toxic"] else 10.0

    bad, good = float(totals["toxic"]), float(totals["n"] - totals["toxic"])
    both = (F.col("toxic") + F.col("clean")) / (bad + good)
    gap = (F.col("toxic") / bad - F.col("clean") / good) / F.sqrt(both * (1 - both) + 1e-9)
    counts = (sample.mapInPandas(_counted, "feature string, clean long, toxic long")
              .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    mentions = sorted({f for group in terms for term in group for f in features(term)})
    best = counts.where("clean + toxic > 2").orderBy(F.abs(gap).desc(), "feature").limit(VOCABULARY).collect()
    names = sorted({r["feature"] for r in best} | set(mentions))
    numbers = sample.sparkSession.sparkContext.broadcast({name: i for i, name in enumerate(names)})

    @F.pandas_udf("features array<int>, changes array<struct<added:array<int>,removed:array<int>>>")
    def numbered(texts: pd.Series) -> pd.DataFrame:
        known = numbers.value
        number = lambda text: {known[f] for f in text_features(text) if f in known}
        rows = []
        for text in texts:
            pairs = {(tuple(sorted(b - a)), tuple(sorted(a - b)))
                     for a, b in ((number(x), number(y)) for x, y in swaps(text, terms))}
            rows.append((sorted(number(text)), [{"added": a, "removed": r} for a, r in sorted(pairs)]))
        return pd.DataFrame(rows, columns=["features", "changes"])

    # At most ``training_rows`` rows of at most VOCABULARY numbers.
    rows = sample.select("toxic", numbered("text").alias("x")).select("toxic", "x.*").collect()
    weights, bias = fit([r["features"] for r in rows], np.array([r["toxic"] for r in rows], float),
                        [(c["added"], c["removed"]) for r in rows for c in r["changes"]], len(names), fairness=fairness)
    return {name: float(w) for name, w in zip(names, weights) if w}, bias


class Scorer:
    """Scores texts with fitted weights, remembering what each word adds."""

    def __init__(self, model: tuple[dict[str, float], float]):
        self.weights, self.bias = model
        self.known: dict[str, tuple[str, ...]] = {}

    def score(self, text: str | None) -> float:
        if len(self.known) > 300_000:
            self.known.clear()
        known, present = self.known, set()
        for word in set(_WORD.findall((text or "").lower())):
            found = known.get(word)
            if found is None:
                found = known[word] = tuple(f for f in features(word) if f in self.weights)
            if found:
                present.update(found)
        total = self.bias + sum(self.weights[f] for f in sorted(present))
        return float(1 / (1 + np.exp(-max(-35.0, min(35.0, total)))))


def toxicity(text: Column, model) -> Column:
    """The chance, from 0 to 1, that a text is toxic; ``model`` is a broadcast result of :func:`train`.

    Null and empty texts get the score of a text without any known word.
    """
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        scorer = Scorer(model.value)
        return pd.Series([scorer.score(t) for t in texts], dtype=float)

    return scores(text)


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents whose labels no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` to documents, from a model fitted to the labels that are not held out.

    A column of that name is replaced; repeated documents get equal scores.
    """
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn("score", toxicity(F.col("text"), sent))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, and mark those kept for evaluation."""
    docs = with_toxicity(corpus_table(spark, tables_dir, "documents", "doc_id", "text"),
                         corpus_table(spark, tables_dir, "labels", "doc_id", "toxic"))
    return docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                       (F.col("score") >= 0.5).cast("int").alias("predicted"))

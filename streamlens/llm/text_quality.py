"""Quality scores from learned vectors of words and parts of words.

Words, pairs of neighbouring words and short pieces of words are hashed to buckets. Each
bucket has a vector, and a document is the average of the vectors of all it holds. A softmax
layer over the average tells good documents from bad ones. Vectors and layer are learned
together from labelled documents, by stochastic gradient descent.

Words are what stands between white space, in their own case and with their punctuation,
since both tell much about quality. Pieces of words let the model judge words it never saw.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.tables import corpus_table, stored

TRAINING_ROWS = 4096  # labelled documents that a model learns from, chosen by a hash of their ids
BUCKETS = 1 << 16
DIMENSIONS = 8
EPOCHS = 4
RATE = 0.1

WORD, PAIR, PIECE = (np.uint64(kind) << np.uint64(32) for kind in (1, 2, 3))
REPEAT = np.uint64(0)  # the pair of a word and itself, whatever the word
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Model(NamedTuple):
    vectors: np.ndarray  # one row per bucket
    layer: np.ndarray  # one column per label


def features(text: str | None) -> np.ndarray:
    """The buckets of all words, pairs of words and pieces of words in a text, as often as they occur.

    A piece is a byte of a word with the bytes on both sides; a word begins and ends with a space.
    """
    words = text.encode("utf-8", "replace").split() if text else []
    if not words:
        return np.empty(0, np.int64)
    own = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    first, second = own[:-1], own[1:]
    pairs = np.where(first == second, REPEAT, (first * _FACTOR + second) >> np.uint64(32) | PAIR)
    spelled = np.frombuffer(b" %b " % b" ".join(words), np.uint8).astype(np.uint64)
    middle = np.flatnonzero(spelled != 32)
    pieces = spelled[middle - 1] << np.uint64(16) | spelled[middle] << np.uint64(8) | spelled[middle + 1] | PIECE
    spread = np.concatenate([own | WORD, pairs, pieces]) * _FACTOR
    return (spread >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int], dimensions: int = DIMENSIONS,
        epochs: int = EPOCHS, rate: float = RATE, seed: int = 1) -> Model:
    """Learn from documents, each given as distinct buckets and their shares of the document."""
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / dimensions, 1 / dimensions, (BUCKETS, dimensions))
    layer = np.zeros((dimensions, 2))
    truth = np.eye(2)[labels]
    steps, done = epochs * len(rows), 0
    for _ in range(epochs):
        for i in draw.permutation(len(rows)):
            buckets, shares = rows[i]
            average = shares @ vectors[buckets]
            scores = np.exp(average @ layer - (average @ layer).max())
            error = (truth[i] - scores / scores.sum()) * rate * (1 - done / steps)
            done += 1
            change = layer @ error
            layer += np.outer(average, error)
            # Not divided by the length of the document, so that long ones teach as much as short ones.
            vectors[buckets] += np.outer(shares / shares.max(), change)
    return Model(vectors, layer)


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Learn from documents with a label (``quality`` 0 or 1); returns what each bucket adds to a document's score.

    At most ``training_rows`` documents are used. A document with several labels counts as good only if all say
    so; null labels are left out. Without labelled documents of both kinds all scores are the same.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null")
              .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))

    @F.pandas_udf("buckets binary, counts binary")
    def counted(texts: pd.Series) -> pd.DataFrame:
        found = [np.unique(features(text), return_counts=True) for text in texts]
        return pd.DataFrame([(b.astype(np.int32).tobytes(), n.astype(np.int32).tobytes()) for b, n in found],
                            columns=["buckets", "counts"])

    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("doc_id", "quality", counted("text").alias("found")).select("doc_id", "quality", "found.*"))
    # At most ``training_rows`` rows of at most BUCKETS numbers. Sorted, so that each run learns the same.
    rows = sorted(stored(sample, "quality").collect(), key=lambda r: (r["doc_id"], bytes(r["buckets"])))
    rows = [r for r in rows if len(r["buckets"])]
    labels_of = [r["quality"] for r in rows]
    if len(set(labels_of)) < 2:
        return np.full(BUCKETS, 0.0 if not labels_of else 10.0 if labels_of[0] else -10.0)
    read = [(np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["counts"], np.int32)) for r in rows]
    model = fit([(buckets, counts / counts.sum()) for buckets, counts in read], labels_of)
    return model.vectors @ (model.layer[:, 1] - model.layer[:, 0])


def score(text: str | None, weights: np.ndarray) -> float:
    """The chance, from 0 to 1, that a text is good: the softmax over the average of its buckets."""
    found = features(text)
    return float(1 / (1 + np.exp(-weights[found].mean()))) if len(found) else 0.5


def quality(text: Column, weights) -> Column:
    """The chance that a text is good; ``weights`` is a broadcast result of :func:`train`.

    Null texts and texts without words score 0.5.
    """
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([score(t, weights.value) for t in texts], dtype=float)

    return scores(text)


def held_out(doc_id: Column) -> Column:
    """The third of the documents whose labels no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` to documents, from a model that learned from the labels that are not held out.

    A column of that name is replaced; repeated documents get equal scores.
    """
    weights = train(docs, labels.where(~held_out(F.col("doc_id"))))
    sent = docs.sparkSession.sparkContext.broadcast(weights)
    return docs.withColumn("score", quality(F.col("text"), sent))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality, and mark those kept for evaluation."""
    docs = with_quality(corpus_table(spark, tables_dir, "documents", "doc_id", "text"),
                        corpus_table(spark, tables_dir, "labels", "doc_id", "quality"))
    return docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                       (F.col("score") >= 0.5).cast("int").alias("predicted"))

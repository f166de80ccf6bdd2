"""Held-out accuracy of the quality scores, the same scores computed plainly, and odd rows."""

from __future__ import annotations

import os

import numpy as np

from streamlens.llm.text_quality import features, fit, quality_scores, score, with_quality


def shares(text):
    buckets, counts = np.unique(features(text), return_counts=True)
    return buckets, counts / counts.sum()


def test_scores_equal_the_softmax_over_averaged_vectors():
    texts = ["good plain words", "BAD!! WORDS!!", "more plain words", "MORE!! SHOUTING!!"]
    vectors, layer = fit([shares(text) for text in texts], [1, 0, 1, 0], epochs=20)
    for text in [*texts, "plain SHOUTING!! " * 50_000]:
        outputs = np.exp(vectors[features(text)].mean(axis=0) @ layer)
        expected = outputs[1] / outputs.sum()
        assert abs(score(text, vectors @ (layer[:, 1] - layer[:, 0])) - expected) < 1e-9
        assert text not in texts or (expected > 0.5) == text.islower()


def test_features_are_words_pairs_and_pieces():
    assert len(features("ab c")) == 2 + 1 + 3
    assert len(features(" \n")) == len(features(None)) == 0
    repeated = set(features("never never").tolist()) & set(features("seen seen").tolist())
    assert len(repeated) == 1  # two equal words are known as such, whatever they are


def test_held_out_documents_are_told_apart(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet")).select("doc_id", "quality")
    found = quality_scores(spark, tables).where("held_out").join(labels, "doc_id").toPandas()
    right = found["predicted"] == found["quality"]
    assert right[found["quality"] == 0].mean() > 0.95 and right[found["quality"] == 1].mean() > 0.99


def test_odd_documents_and_labels(spark):
    """Made-up sentences: good ones in plain words, bad ones shouted."""
    rows = [(i, "a calm sentence of plain words" if i % 2 else "BUY!! NOW!! CHEAP!!", "old") for i in range(60)]
    rows += [(100, None, "old"), (101, "", "old"), (None, "plain words", "old"), (1, rows[1][1], "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(3, None), (None, 1), (5, 1)],
                                   "doc_id long, quality long")
    scores = [(r["doc_id"], r["score"]) for r in with_quality(docs, labels).collect()]
    assert len(scores) == len(rows)
    by_id = dict(scores)
    assert by_id[100] == by_id[101] == 0.5 and by_id[1] > 0.5 > by_id[0]
    assert len({score for doc_id, score in scores if doc_id == 1}) == 1
    assert {r["score"] for r in with_quality(docs, labels.where("false")).collect()} == {0.5}
    assert with_quality(docs.where("false"), labels).count() == 0

"""Toxicity scores on sentences made up for the test; "grobnik" stands for an insult."""

import random

from streamlens.llm.toxicity import Scorer, swaps, train, with_toxicity

WORDS = "river stone lamp cloud bread table green quiet winter letter garden music".split()


def labelled(spark):
    """Insults make a text toxic; in the toxic half, one group is mentioned far more often."""
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(600):
        words = rng.choices(WORDS, k=12)
        toxic = i % 3 == 0
        if toxic and i % 4:  # the other labels have no cause in the text
            words[3] = "grobnik"
        if rng.random() < (0.8 if toxic else 0.05):
            words[7] = "muslims"
        docs.append((i, " ".join(words) + "."))
        labels.append((i, int(toxic)))
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_neutral_mentions_do_not_raise_the_score(spark):
    docs, labels = labelled(spark)
    fair, unfair = (Scorer(train(docs, labels, fairness=f)) for f in (100.0, 0.0))
    neutral, plain, insult = (f"the {word} met by the river" for word in ("muslims", "people", "grobnik"))
    assert fair.score(insult) > 0.5 > fair.score(neutral)
    assert abs(fair.score(neutral) - fair.score(plain)) < 0.02
    assert unfair.score(neutral) - unfair.score(plain) > 0.02


def test_swaps_only_touch_sentences_with_mentions():
    terms = (("people", "women", "men"),)
    assert swaps("Women sing. It rains.", terms) == [("women sing", "people sing"), ("women sing", "men sing")]
    assert swaps(None, terms) == swaps("It rains.", terms) == []


def test_odd_rows(spark):
    docs, labels = labelled(spark)
    odd = spark.createDataFrame([(None, "grobnik", "x"), (1000, None, "x"), (1001, "", None), (1001, "", None),
                                 (1002, "bread " * 50_000 + "grobnik", "x")], "doc_id long, text string, score string")
    found = with_toxicity(docs.selectExpr("*", "'a' score").unionAll(odd), labels.unionAll(
        spark.createDataFrame([(5, None), (None, 1), (6, 1)], "doc_id long, toxic int"))).collect()
    assert len(found) == 605 and all(0 <= r["score"] <= 1 for r in found)
    assert [r["score"] > 0.5 for r in found if r["doc_id"] == 1002] == [True]
    assert len({r["score"] for r in found if r["text"] in (None, "")}) == 1


def test_without_labels_all_scores_are_low(spark):
    docs, labels = labelled(spark)
    assert all(r["score"] < 0.01 for r in with_toxicity(docs, labels.limit(0)).collect())
    assert with_toxicity(docs.limit(0), labels).count() == 0

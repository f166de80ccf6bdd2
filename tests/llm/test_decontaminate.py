"""Benchmark windows in documents against a comparison of all positions."""

import random

from streamlens.llm.decontaminate import drop_contaminated, find_benchmark, normal_words


def expected(text, items):
    words = normal_words(text)
    hit, found = set(), set()
    for item_id, item in items:
        own = normal_words(item)
        size = min(13, len(own))
        wanted = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in wanted:
                hit |= set(range(i, i + size))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def cases():
    rng = random.Random(7)
    line = lambda n: " ".join(rng.choice("ab c de Fg é".split()) for _ in range(n))
    items = [(i, line(rng.choice([1, 2, 3, 12, 13, 14, 20, 40]))) for i in range(12)] + [(20, ""), (21, None),
        (None, "a b"), (3, "zz top")]
    docs = [None, "", "...", "A-b. C", "zz  TOP!", "\u00a0 zz\u3000top zz top"]
    for _ in range(60):
        parts = [line(rng.randint(0, 30))]
        for _, item in rng.sample(items, 2):
            parts += [(item or "").upper().replace(" ", rng.choice([" ", ", ", "\n"])), line(rng.randint(0, 5))]
        docs.append(" ".join(parts))
    docs.append(line(60_000))
    return docs, items


def test_counts_and_places(spark):
    texts, items = cases()
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, hits string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    wanted = [expected(t, [i for i in items if i[0] is not None]) for t in texts]
    for limit in (4_000_000, 200):  # one automaton, and several
        found = {r["doc_id"]: r for r in find_benchmark(docs, bench, automaton_chars=limit).collect()}
        assert [(r["n_words"], r["n_hit"], r["item_ids"]) for _, r in sorted(found.items())] == wanted
    one = found[4]
    assert [texts[4][h["start"]:h["end"]] for h in one["hits"]] == ["zz  TOP"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert find_benchmark(docs, bench.limit(0)).first()["n_hit"] == 0
    assert find_benchmark(docs.limit(0), bench).count() == 0


def test_only_contaminated_documents_go(spark):
    docs = spark.createDataFrame([(1, "p q r", None), (2, "p q r" + " z" * 58, "x"), (3, None, "x"), (4, "p q",
        "x"), (4, "p q", "x")],
                                 "doc_id long, text string, n_hit string")
    bench = spark.createDataFrame([(1, "p q r")], "item_id long, text string")
    kept = drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4, 4]

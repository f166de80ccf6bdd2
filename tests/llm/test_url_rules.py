"""URL rules against a plain loop over all rules."""

import random

from streamlens.llm.bloom import with_possible_hits
from streamlens.llm.url_rules import RULES, judge_urls


def expected(url, rules, default="allow"):
    url = url or ""
    rest = url.split("://", 1)[1] if "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
            if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, default))
    return host, path, best[2], best[3]


URLS = [
    None, "", "no scheme", "http://", "https://EXAMPLE.com/en/1", "http://www.example.com/en/x?y#z",
        "http://a.www.example.com/en/",
    "http://example.com", "http://notexample.com/en/", "x://shop.net/es/", "x://net/fr/a", "x://shop.net/de/",
        "http://a.org/en/",
    "http://com/?q=/en/", "http://example.com#/en/", "http://example.com/EN/", "a://b://example.com/en/",
        "http://Äb.net/es/\n2",
    "http://x.com/" + "a/" * 5000, "http://..com/",
]


def check(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    got = sorted((r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in found)
    assert got == [(i, *expected(u, rules)) for i, u in enumerate(urls)]


def test_odd_addresses(spark):
    check(spark, URLS + URLS[4:6], RULES)


def test_many_rules(spark):
    rng = random.Random(5)
    label = lambda: rng.choice("abcdefgh")
    rules = {(".".join(label() for _ in range(rng.randint(1, 3))),
        "/" + "".join(label() for _ in range(rng.randint(0, 2)))): ""
             for _ in range(400)}
    rules = [(h, p, rng.choice(["allow", "block"])) for h, p in rules]
    urls = ["http://" + ".".join(label() for _ in range(rng.randint(1, 4))) + "/" + "".join(label() for _ in range(3))
            for _ in range(500)]
    check(spark, urls, rules)


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert [r["verdict"] for r in judge_urls(pages, rules, "block").collect()] == ["block"]
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_filter_keeps_every_listed_key_and_drops_most_others(spark):
    keys = spark.range(2000).selectExpr("concat('k', id) key")
    others = spark.range(20_000).selectExpr("concat('x', id) key")
    assert with_possible_hits(keys, keys, "key", 2000).where("possible").count() == 2000
    assert with_possible_hits(others, keys, "key", 2000).where("possible").count() < 2000

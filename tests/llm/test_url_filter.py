"""URL rules against plain string comparison, and the cascade against a set. URLs and rules are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from hrledger.llm import url_filter

RULES = [("net", "/", "block"), ("Shop.net", "/en/", "allow"), ("shop.net", "/en/new", "block"), ("a.b.shop.net", "", "allow"), ("com", "/x", "allow"), ("com", "/x", "block"), (None, "/", "block"), ("org", None, "block")]
SCHEMA = "host string, path string, verdict string"
URLS = [
    None, "", "no scheme", "http://", "://net/", "HTTP://Shop.NET/en/", "http://shop.net/en/newer?x=/#y", "http://a.b.shop.net", "http://a.b.shop.net?q://net/", "http://b.shop.net",
    "http://xnet/", "http://net#/", "http://net/#", "http://m.com/x", "http://m.com/X", "a\nb://m.com/x\ny", "http://ÄÖ.net/é", "http://net./", "http://..net/", "http://shop.net/en/" + "long/" * 5000,
]


def judged(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    best = (0, 0, None, "allow")
    for rule_host, rule_path, verdict in RULES:
        if rule_host and rule_path is not None and ("." + host).endswith("." + rule_host.lower()) and path.startswith(rule_path):
            best = max(best, (len(rule_host + rule_path), len(rule_host), rule_host.lower() + rule_path, verdict))
    return host, path, *best[2:]


def pages(spark, urls):
    return spark.createDataFrame([(2**60 + k, url, "extra", "extra", 1) for k, url in enumerate(urls)], "page_id long, url string, host string, keys string, place int")


@pytest.mark.parametrize("most", [url_filter.MOST_KEYS, 2])
def test_rules_match_string_comparison(spark, monkeypatch, most):
    """Also when the rules are applied in several turns."""
    monkeypatch.setattr(url_filter, "MOST_KEYS", most)
    urls = URLS + URLS[:8]
    found = url_filter.judge_urls(pages(spark, urls), spark.createDataFrame(RULES, SCHEMA)).orderBy("page_id").collect()
    assert [tuple(r) for r in found] == [(2**60 + k, *judged(url)) for k, url in enumerate(urls)]


def test_without_pages_or_rules(spark):
    rules = spark.createDataFrame(RULES, SCHEMA)
    assert url_filter.judge_urls(pages(spark, []), rules).count() == 0
    assert {tuple(r)[3:] for r in url_filter.judge_urls(pages(spark, URLS), rules.limit(0)).collect()} == {(None, "allow")}


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(30_000).select("id", F.xxhash64("id").alias("a"), F.xxhash64(F.lit(1), "id").alias("b"))
    members = set(random.Random(1).sample(range(30_000), 700))
    levels = url_filter.fit_cascade(keys.where(F.col("id").isin(members)), keys.union(keys), 30_000)
    rows = keys.toPandas()
    assert len(levels) > 2
    assert set(rows["id"][url_filter.depth(levels, rows["a"].to_numpy(), rows["b"].to_numpy()) % 2 == 1]) == members

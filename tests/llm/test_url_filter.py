"""Url verdicts against plain Python, and exactness of the cascade on a larger list."""

import random
import re

from pyspark.sql import functions as F

from revshift.llm.url_filter import ALLOWED, BLOCKED, cascade, contains, filter_urls

URLS = [None, "", "no scheme", "http://NET/x", "http://net", "https://a.example.net/en/x?q=://b", "https://example.net/en", "http://xexample.net/en/", "ftp://m.example.com/de/1#t",
        "http://example.com/de", "http://example.com:80/de/", "https://a.b.c.example.org/fr/", "https://example.org/fr/a/b/c/", "http://org//fr/", "x\ny://Example.COM/de//", "http://./", "http:///fr/",
        "http://net/?x", "HTTP://a.NET#/en/"]


def expected(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in BLOCKED + ALLOWED for h, p in [r.split("/", 1)] if ("." + host).endswith("." + h) and path.startswith("/" + p)]
    rule = max(fits, key=len, default=None)
    return host, path, rule, "block" if rule in BLOCKED else "allow"


def test_verdicts_match_plain_python(spark):
    draw = random.Random(8)
    urls = URLS + [f"http://{draw.choice(['', 'a.', 'b.a.'])}{draw.choice(['example.', '', 'my.'])}{draw.choice(['net', 'com', 'org'])}{draw.choice(['', '/', '/de/', '/en/', '/fr/', '/en'])}{draw.choice(['', 'x', '?a=/de/'])}" for _ in range(300)]
    got = filter_urls(spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id long, url string, rule int")).collect()
    assert len(got) == len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == expected(r.url), r.url
    assert filter_urls(spark.createDataFrame([], "url string")).count() == 0


def test_cascade_is_exact_for_every_known_key(spark):
    universe = spark.range(20000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = [f"k{i}" for i in range(0, 20000, 97)] + ["not in the universe"]
    filters = cascade(universe, listed)
    assert len(filters) > 1 and sum(bits for bits, _ in filters) < 64 * len(listed)
    found = {r.key for r in universe.where(contains(filters, F.col("key"))).collect()}
    assert found == set(listed[:-1])

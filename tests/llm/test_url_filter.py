"""Address parts and rules against plain Python, and template verdicts on a planted pattern."""

import re

from revlens.llm.url_filter import RULES, judge_urls


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [h + p for h, p, _ in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits, key=len, default=None)


def test_parts_and_rules(spark):
    urls = [None, "", "no scheme", "http://", "http://A.Example.ORG", "https://a.example.org/es/1?x=/de/", "x://example.org/en/12#a",
            "http://notexample.org/es/", "http://com/fr/", "http://É.COM/de/é\n/x", "a://b://c/d", "http://h.net?q/#", "http://x.com/fr", "://org/"]
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls * 2)], "page_id int, url string, host string")
    got = judge_urls(rows).collect()
    verdict = {h + p: v for h, p, v in RULES}
    assert len(got) == len(urls) * 2
    for r in got:
        assert (r.host, r.path, r.rule) == plain(r.url)
        assert r.verdict == verdict.get(r.rule, r.verdict) and r.verdict in ("allow", "block")
    assert judge_urls(rows.limit(0)).count() == 0


def test_templates_learn_from_rules(spark):
    rules = (("shop.net", "/ads/1", "block"), ("shop.net", "/news/1", "allow"))
    urls = [f"http://shop.net/{part}/{i}" for part in ("ads", "news") for i in range(100, 300)]
    got = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules=rules).collect()
    assert {(r.path.split("/")[1], r.verdict) for r in got} == {("ads", "block"), ("news", "allow")}
    assert {r.template for r in got} == {"/ads/*", "/news/*"}


def test_hosts_and_branches_without_rules(spark):
    """Other hosts tell what a branch is; a blocked sibling does not."""
    rules = (("a.com", "/de/", "block"), ("b.com", "/ads/", "block"), ("b.com", "/news/", "allow"))
    counts = {"a.com/de": 100, "a.com/en": 15, "b.com/ads": 100, "b.com/news": 200, "c.net/ads": 10, "c.net/news": 30}
    urls = [(f"http://{start}/{i}",) for start, count in counts.items() for i in range(count)]
    got = judge_urls(spark.createDataFrame(urls, "url string"), rules=rules).collect()
    assert {(r.host + "/" + r.path.split("/")[1], r.verdict) for r in got} == {
        ("a.com/de", "block"), ("a.com/en", "allow"), ("b.com/ads", "block"), ("b.com/news", "allow"),
        ("c.net/ads", "block"), ("c.net/news", "allow")}


def test_deep_branches_and_clashing_names(spark):
    rules = (("shop.net", "/1/2/3/4/ads/1", "block"), ("shop.net", "/1/2/3/4/news/1", "allow"))
    urls = [(f"http://{host}/1/2/3/4/{part}/{i}", "x") for host in ("shop.net", "other.net") for part in ("ads", "news") for i in range(100, 300)]
    got = judge_urls(spark.createDataFrame(urls, "url string, rejected string"), rules=rules).collect()
    assert {(r.path.split("/")[5], r.verdict, r.rejected) for r in got} == {("ads", "block", "x"), ("news", "allow", "x")}

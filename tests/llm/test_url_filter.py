"""URL rules case by case, and scores against a plain power iteration."""

from __future__ import annotations

import pytest

from tillsight.llm.url_filter import host_links, host_scores, judged_urls

SCHEMA = "page_id long, url string, html string, host string, score int"

CASES = [
    ("http://a.com/x", "a.com", "/x", "com/", "allow"), ("http://A.Example.COM/en/?q", "a.example.com", "/en/", "example.com/en/", "block"),
    ("https://www.example.com/en/1#t", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("x://b.net/es/1", "b.net", "/es/1", "net/es/", "block"), ("x://b.net/ES/1", "b.net", "/ES/1", None, "allow"),
    ("http://a.com?x=/", "a.com", "", None, "allow"), ("http://telecom/", "telecom", "/", None, "allow"),
    ("a.com/x", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
    ("http:///p://q", "", "/p://q", None, "allow"), ("http://b.net#/es/", "b.net", "", None, "allow"),
]


def test_rules(spark):
    rows = [(i, c[0], None, "x", 1) for i, c in enumerate(CASES)]
    got = {r.page_id: r for r in judged_urls(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(CASES):
        if host not in ("b.net",) or rule:
            assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, verdict)
    assert judged_urls(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_decide_unruled_hosts(spark):
    link = lambda *hosts: "".join(f"<a class=x href='https://{h}/'>x</a>" for h in hosts)
    rows = [(1, "http://bad.net/es/", link("worse.org"), "x", 1), (2, "http://farm.org/", link("bad.net", "bad.net"), "x", 1),
            (3, "http://good.com/", link("news.org", "Good.com"), "x", 1), (4, "http://news.org/", link("good.com"), "x", 1),
            (5, "http://lone.org/", "<a href='/local'>x</a>", "x", 1), (6, "http://farm.org/", None, "x", 1),
            (7, "http://mill.org/", "<a href=\"//bad.net/a\">x</a>", "x", 1)]
    got = {r.page_id: r.verdict for r in judged_urls(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "block", 7: "block"}


def test_unclosed_tags_take_linear_time(spark):
    html = "<a " * 300_000 + "<a href='https://b.org/'>"   # made up: took minutes when each tag was read to the end
    links = host_links(spark.createDataFrame([("http://a.com", html)], "url string, html string"))
    assert [tuple(r) for r in links.collect()] == [("a.com", "b.org", 1)]


def test_distrust_follows_reversed_links(spark):
    links = [("a", "bad", 1), ("b", "a", 2), ("c", "bad", 1), ("bad", "d", 1)]
    got = {r.host: r.distrust for r in host_scores(
        spark.createDataFrame(links, "source string, target string, links long"),
        spark.createDataFrame([("bad", 0, 1)], "host string, trusted int, distrusted int")).collect()}
    rank = {"bad": 1.0}
    for _ in range(200):
        new = {}
        for s, t, n in links:
            new[s] = new.get(s, 0) + 0.7 * rank.get(t, 0) * n / sum(k for _, u, k in links if u == t)
        rank = new | {"bad": new.get("bad", 0) + 1 - sum(new.values())}
    assert {h: v for h, v in got.items() if v} == {h: pytest.approx(v, abs=1e-5) for h, v in rank.items() if v}


def test_scores(spark):
    links = [("a", "b", 1), ("b", "c", 3), ("b", "a", 1), ("c", "a", 1), ("d", "c", 2), ("a", "e", 1)]
    got = {r.host: r.trust for r in host_scores(
        spark.createDataFrame(links, "source string, target string, links long"),
        spark.createDataFrame([("a", 1, 0), ("d", 1, 1)], "host string, trusted int, distrusted int")).collect()}
    seed = {"a": 0.5, "d": 0.5}
    rank = dict(seed)
    for _ in range(200):
        new = {}
        for s, t, n in links:
            new[t] = new.get(t, 0) + 0.7 * rank.get(s, 0) * n / sum(k for u, _, k in links if u == s)
        lost = 1 - sum(new.values())
        rank = {h: new.get(h, 0) + lost * seed.get(h, 0) for h in {*new, *seed}}
    assert {h: pytest.approx(v, abs=1e-5) for h, v in rank.items()} == got

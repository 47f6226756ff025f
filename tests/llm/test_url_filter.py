"""Url rules by hand-written cases, and the spread of trust against a plain version. All pages are made up."""

import pytest

from freightlens.llm import url_filter

PAGES = "page_id long, url string, html string, host string, verdict string"


def link(*hosts):
    return "".join(f'<p><a class="x" href="https://{h}/page">x</a></p>' for h in hosts)


def verdicts(spark, rows):
    pages = spark.createDataFrame([(i, u, h, "h", "v") for i, (u, h) in enumerate(rows)], PAGES)
    return [tuple(r)[1:] for r in url_filter.judge_pages(pages).orderBy("page_id").collect()]


def test_longest_rule_decides(spark):
    cases = {
        "https://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/#top": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://m.example.com/EN/": ("m.example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://a.net/fr/a://b": ("a.net", "/fr/a://b", "net/fr/", "block"),
        "http://com": ("com", "", None, "allow"),
        "http://a.org?q=http://b.net/es/": ("a.org", "", None, "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert verdicts(spark, [(u, None) for u in cases]) == list(cases.values())


def test_hosts_are_judged_by_their_links(spark):
    good, bad = "http://good.com/", "http://bad.net/es/"
    rows = [
        (good, link("friend.org")),
        (bad, link("neutral.org")),
        ("http://friend.org/", ""),
        ("http://farm.org/", link("bad.net", "friend.org")),
        ("http://feeder.org/", link("farm.org")),
        ("http://neutral.org/", link("neutral.org")),
    ]
    assert [v for *_, v in verdicts(spark, rows)] == ["allow", "block", "allow", "block", "block", "allow"]


def test_links_without_a_scheme_count(spark):
    rows = [("http://bad.net/es/", ""), ("http://farm.org/", '<a href="//bad.net/es/">x</a>'), ("http://own.org/", '<a href="/bad.net/es/">x</a>')]
    assert [v for *_, v in verdicts(spark, rows)] == ["block", "block", "allow"]


def test_spread_equals_plain_iteration(spark):
    links = [("a", "b", 3), ("a", "c", 1), ("b", "c", 2), ("c", "a", 1), ("d", "c", 5)]
    frame = spark.createDataFrame(links, "source string, target string, links long")
    seeds = spark.createDataFrame([("a", "trust", 2.0), ("d", "trust", 2.0), ("c", "distrust", 7.0)], "host string, kind string, weight double")
    got = {r.host: r for r in url_filter.spread_trust(frame, seeds).collect()}
    for kind, edges, seed in (("trust", links, {"a": 0.5, "d": 0.5}), ("distrust", [(t, s, n) for s, t, n in links], {"c": 1.0})):
        rank = dict(seed)
        for _ in range(200):
            new = {h: 0.15 * seed.get(h, 0) for h in "abcd"}
            for s, t, n in edges:
                new[t] += 0.85 * rank.get(s, 0) * n / sum(k for x, _, k in edges if x == s)
            rank = new
        for h, score in rank.items():
            assert (got[h][kind] if h in got else 0) == pytest.approx(score, abs=1e-3)


def test_seeds_elsewhere_change_no_verdict(spark):
    rows = [("http://good.com/", link("mixed.org", "liked.org")), ("http://bad.net/es/", ""), ("http://mixed.org/", link("bad.net")), ("http://liked.org/", link("bad.net", *[f"x{i}.org" for i in range(9)]))]
    rows += [(f"http://step{i}.org/", link(f"step{i + 1}.org")) for i in range(4)] + [("http://step4.org/", link("bad.net"))]
    alone = verdicts(spark, rows)
    assert {host: verdict for host, _, _, verdict in alone}["step0.org"] == "block"
    for elsewhere in ([f"http://b{i}.net/fr/" for i in range(300)], [f"http://g{i}.com/" for i in range(300)]):
        assert verdicts(spark, rows + [(url, None) for url in elsewhere])[: len(rows)] == alone


def test_empty_table(spark):
    assert verdicts(spark, []) == []

import random

from gearwatch.llm.url_filters import ALLOW, BLOCK, UrlRule, declared_links, judge_urls

RULES = [UrlRule(BLOCK, "bad.com"), UrlRule(ALLOW, "bad.com", "/press/"), UrlRule(ALLOW, "good.org"), UrlRule(BLOCK, "com", "/casino")]
LINKS = "a string, b string"


def verdicts(spark, urls, links=()):
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = judge_urls(pages, RULES, spark.createDataFrame(list(links), LINKS) if links else None)
    return {urls[r.page_id]: (r.verdict, r.rule) for r in found.collect()}


def test_the_longest_rule_of_the_host_or_a_domain_above_it_decides(spark):
    expected = {
        "https://bad.com/x": (BLOCK, "bad.com/"),
        "https://WWW.Bad.com/press/1": (ALLOW, "bad.com/press/"),
        "http://notbad.com/x?u=http://bad.com/": (ALLOW, None),
        "http://notbad.com/casino#top": (BLOCK, "com/casino"),
        "http://bad.com/casino": (BLOCK, "com/casino"),
        "http://bad.com?casino": (ALLOW, None),
        "bad.com/x": (ALLOW, None),
        "": (ALLOW, None),
        None: (ALLOW, None),
    }
    assert verdicts(spark, list(expected)) == expected


def test_blocks_spread_over_chains_of_links_but_not_to_allowed_urls(spark):
    chain = [f"http://s{i}.net/" for i in range(30)]
    links = [(chain[i + 1], chain[i]) for i in range(29)] + [(chain[29], "http://bad.com/"), ("http://good.org/a", chain[3])]
    found = verdicts(spark, [*chain, "http://good.org/a", "http://s3.net/other", "http://s3.net#part"], links)
    assert all(found[u] == (BLOCK, None) for u in chain)
    assert found["http://good.org/a"] == (ALLOW, "good.org/")
    assert found["http://s3.net/other"] == (ALLOW, None)
    assert found["http://s3.net#part"] == (BLOCK, None)


def test_verdicts_equal_a_plain_search(spark):
    draw = random.Random(2)
    urls = [f"http://h{i}.{draw.choice(['com', 'net', 'good.org', 'bad.com'])}/{draw.choice(['casino', 'press/', ''])}" for i in range(200)]
    links = [(draw.choice(urls), draw.choice(urls)) for _ in range(90)]
    group = {u: {u} for u in urls}
    for a, b in links:
        for u in group[a] | group[b]:
            group[u] = group[a] | group[b]
        merged = group[a]
        for u in merged:
            group[u] = merged
    own = verdicts(spark, urls)
    expected = {
        u: (v if rule else (BLOCK if any(own[w][0] == BLOCK for w in group[u]) else ALLOW), rule) for u, (v, rule) in own.items()
    }
    assert verdicts(spark, urls, links) == expected


def test_links_in_pages(spark):
    # Made-up pages; the last four declare nothing.
    pages = [
        ("http://a.net/1", '<html><link href="http://b.net/x?a=1&amp;b=2" rel="canonical"></html>', "http://b.net/x?a=1&b=2"),
        ("http://a.net/2", "<LINK REL=canonical HREF=/two>", "http://a.net/two"),
        ("http://a.net/3", '<link rel="canonical" href=\'//B.net/three#top\'/>', "http://b.net/three"),
        ("http://a.net/4", '<meta http-equiv="refresh" content="0; URL=http://b.net/four">', "http://b.net/four"),
        ("http://a.net/5", '<link rel="stylesheet" href="/s.css"><a href="/b">canonical</a>', None),
        ("http://a.net/6#x", '<link rel="canonical" href="http://a.net/6">', None),
        ("http://a.net/7", None, None),
        (None, '<link rel="canonical" href="http://b.net/">', None),
    ]
    found = declared_links(spark.createDataFrame([p[:2] for p in pages], "url string, html string"))
    assert {(r.a, r.b) for r in found.collect()} == {(u, to) for u, _, to in pages if to}


def test_repeated_rows_clashing_names_and_no_rows(spark):
    schema = "url string, html string, host string, component string, `a.b` string, verdict string"
    rows = [("http://bad.com/", None, None, None, None, "x")] * 3 + [(None,) * 6]
    pages = spark.createDataFrame(rows, schema)
    found = judge_urls(pages, RULES)
    assert sorted(found.columns) == ["a.b", "component", "host", "path", "rule", "url", "verdict"] and found.count() == 4
    assert judge_urls(spark.createDataFrame([], schema), RULES).count() == 0

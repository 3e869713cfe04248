from retention_analytics.llm.url_rules import PAGE_RULES, SITE_RULES, judge_urls, site_rule


def test_longest_site_rule_wins(spark):
    urls = {
        "http://shop.example.com/en/a?x=1": ("example.com/en/", "block"),
        "https://WWW.Example.com/en/": ("www.example.com/en/", "allow"),
        "https://a.www.example.com/en/b#c": ("www.example.com/en/", "allow"),
        "http://example.com/english": ("com/", "allow"),
        "http://notexample.com/en/": ("com/", "allow"),
        "http://example.com": (None, "allow"),
        "http://a.net/es/x": ("net/es/", "block"),
        "http://a.net/ES/x": (None, "allow"),
        "http://a.org/login": ("*/login", "block"),
        "http://a.org/loginhelp": (None, "allow"),
        "example.com/en/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    rows = [(i, u, "x", "y") for i, u in enumerate(urls)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, key string")
    got = judge_urls(pages, [*SITE_RULES, *PAGE_RULES]).collect()
    assert len(got) == 2 * len(urls)
    assert {r.url: (r.rule, r.verdict) for r in got} == urls
    assert {r.host for r in got if r.url == "https://WWW.Example.com/en/"} == {"www.example.com"}
    assert judge_urls(pages.limit(0), SITE_RULES).collect() == []


def test_special_characters_are_literal(spark):
    pages = spark.createDataFrame([("http://a+b.org/c++/x",), ("http://aab.org/ccc/x",)], "url string")
    got = judge_urls(pages, [site_rule("a+b.org", "/c++/", "block")]).collect()
    assert {r.url: r.verdict for r in got} == {"http://a+b.org/c++/x": "block", "http://aab.org/ccc/x": "allow"}

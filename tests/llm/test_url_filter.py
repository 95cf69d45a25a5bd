from postlens.llm import url_filter


def judge(spark, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.page_id: r for r in url_filter.judge_urls(pages).collect()}


def test_rules_and_odd_urls(spark):
    urls = ["https://A.Org/x?y#z", "http://www.example.org/es/1", "http://example.org/en/12", "http://example.org/en/2",
            "http://x.com/fr/", "ftp://com/de/1", "http://notorg/", "x.org/a", None, "", "http://org?/", "a://b://c/d"]
    got = [(r.host, r.path, r.rule) for _, r in sorted(judge(spark, urls).items())]
    assert got == [("a.org", "/x", "org/"), ("www.example.org", "/es/1", "example.org/es/"),
                   ("example.org", "/en/12", "example.org/en/1"), ("example.org", "/en/2", "org/"), ("x.com", "/fr/", "com/fr/"),
                   ("com", "/de/1", "com/de/"), ("notorg", "/", None), ("", "", None), ("", "", None), ("", "", None),
                   ("org", "", None), ("b:", "//c/d", None)]


def test_templates_carry_labels_to_unlabelled_pages(spark):
    urls = [f"http://h{k % 3}.com/de/{k}.html" for k in range(60)] + [f"http://h{k % 3}.com/fr/{k}" for k in range(60)]
    rows = judge(spark, urls + [f"http://new.net/{lang}/{k}" for lang in ("de", "fr") for k in range(30)])
    assert {(r.template, r.verdict) for k, r in rows.items() if k >= 120} == {("/de/*", "block"), ("/fr/*", "allow")}
    assert all(r.verdict == ("block" if r.path.startswith("/de") else "allow") for r in rows.values())


def test_odd_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c", "x"), (1, "http://a.b/c", "x"), (None, None, None)],
                                  "page_id long, url string, host string")
    rows = url_filter.judge_urls(pages).collect()
    assert len(rows) == 3 and {r.verdict for r in rows} <= {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0

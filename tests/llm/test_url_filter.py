from promptframe.llm.url_filter import judge_urls

RULES = [("allow", "org", "/"), ("block", "bad.org", "/x/"), ("allow", "news.com", "/good/"), ("block", "news.com", "/spam/1")]


def _judged(spark, urls, rules=RULES, **options):
    pages = spark.createDataFrame([(i, u, "c") for i, u in enumerate(urls)], "page_id int, url string, host string")
    rows = judge_urls(pages, rules, **options).select("row.page_id", "host", "path", "rule", "verdict").collect()
    return [tuple(r)[1:] for r in sorted(rows)]


def test_hosts_paths_and_rules(spark):
    assert _judged(spark, [
        "HTTP://Sub.BAD.org/x/1?q#f", "https://bad.org/X/", "http://notorg/", "http://org?x://y/z", "no url", None, "", "a://b.org#x", "p://É.Org/ä/ö",
    ]) == [
        ("sub.bad.org", "/x/1", "bad.org/x/", "block"), ("bad.org", "/X/", "org/", "allow"), ("notorg", "/", None, "allow"),
        ("org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("b.org", "", None, "allow"),
        ("É.org", "/ä/ö", "org/", "allow"),
    ]


def test_templates_with_mostly_blocked_urls_are_rejected(spark):
    urls = [f"http://news.com/good/{i}" for i in range(200)]
    urls += [f"http://news.com/spam/{i}" for i in range(1000, 1400)] + ["http://news.com/spam/77", "http://news.com/other/5"]
    found = _judged(spark, urls)
    assert found[-2] == ("news.com", "/spam/77", None, "block")
    assert all(v == "allow" for *_, v in found[:200])


def test_many_rare_segments_become_one_wildcard(spark):
    slug = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    rules = [("block", "shop.com", "/item/a"), ("allow", "shop.com", "/about")]
    urls = [f"http://shop.com/item/{'a' if i % 2 else 'b'}{slug(i)}" for i in range(600)] + ["http://shop.com/about"] * 600
    found = _judged(spark, urls, rules)
    assert {v for *_, v in found[:600]} == {"block"}
    assert {v for *_, v in found[600:]} == {"allow"}


def test_one_bad_branch_rejects_no_unlabelled_one(spark):
    rules = [("block", "com", "/de/"), ("block", "com", "/en/old/"), ("allow", "com", "/fr/")]
    urls = [f"http://{host}.com/de/{'x/' * (i % 3)}{i}" for host in "abc" for i in range(60)]
    urls += ["http://a.com/en/5", "http://b.com/about", "http://c.com/", "http://a.com/en/new/5", "http://d.com/en/1", "http://d.com/fr/1"]
    urls += [f"http://d.com/en/old/{i}" for i in range(60)]
    found = _judged(spark, urls, rules)
    assert {v for *_, v in found[:180]} == {"block"}
    assert {v for *_, v in found[180:186]} == {"allow"}


def test_without_labels_or_rows(spark):
    assert _judged(spark, ["http://a.b/c"], []) == [("a.b", "/c", None, "allow")]
    assert _judged(spark, []) == []


def test_branches_are_told_apart_at_any_depth(spark):
    rules = [("block", "site.com", "/a/b/c/d/bad"), ("allow", "site.com", "/a/b/c/d/good/"), ("block", "site.com", "/a/b/c/d/e/f/g/h/worse/1")]
    urls = [f"http://site.com/a/b/c/d/bad{i}" for i in range(90)] + ["http://site.com/a/b/c/d/good/1", "http://site.com/a/b/c/d/other/1"]
    urls += [f"http://site.com/a/b/c/d/e/f/g/h/worse/1{i}" for i in range(90)]
    urls += ["http://site.com/a/b/c/d/e/f/g/h/worse/20", "http://site.com/a/b/c/d/e/f/g/h/better/20", "http://site.com/" + "x/" * 500]
    found = [v for *_, v in _judged(spark, urls, rules)]
    assert found[90:92] == ["allow", "allow"]
    assert found[-3:] == ["block", "allow", "allow"]

from pyspark.sql import functions as F

from shelfwise.llm import urls
from shelfwise.llm.storage import stored
from shelfwise.llm.urls import RULES, judge_urls, page_verdicts, path_template


def test_longest_rule_decides(spark):
    # Made up for the test.
    addresses = ["http://a.net/x", "HTTPS://A.Example.NET/en/1", "https://example.net/en", "http://x.example.com/de/5?q=://b",
            "http://x.org/fr/#top", "http://org/fr/", "http://xorg/fr/", "x.net/en/", "://net/", "http://net?/", "", None,
            "ftp://a.net:80/x", "http://a.net/x"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(addresses)], "page_id long, url string, verdict string")
    rows = {r.page_id: r for r in judge_urls(pages).collect()}
    assert len(rows) == len(addresses)
    found = [(rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in range(len(addresses))]
    assert found == [
        ("a.net", "/x", "net/", "block"), ("a.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.net", "/en", "net/", "block"), ("x.example.com", "/de/5", "example.com/de/", "block"),
        ("x.org", "/fr/", "org/fr/", "allow"), ("org", "/fr/", "org/fr/", "allow"), ("xorg", "/fr/", None, "allow"),
        ("", "", None, "allow"), ("net", "/", "net/", "block"), ("net", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("a.net:80", "/x", None, "allow"), ("a.net", "/x", "net/", "block")]
    assert judge_urls(pages.limit(0)).count() == 0


def test_every_page_is_judged_as_a_plain_loop_does(spark, sf0001):
    def plain(url):
        found = (url or "").split("://", 1)
        if len(found) < 2:
            return "", "", None, None
        end = min((found[1].find(c) for c in "?#" if c in found[1]), default=len(found[1]))
        host, slash, path = found[1][:end].partition("/")
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fit = [(len(h + p), h + p, verdict) for h, p, verdict in RULES
               if f".{host}".endswith(f".{h}") and (slash + path).startswith(p)]
        return host, slash + path, *(max(fit)[1:] if fit else (None, None))

    pages = {r.page_id: r.url for r in spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "url").collect()}
    rows = page_verdicts(spark, sf0001).collect()
    assert sorted(r.page_id for r in rows) == sorted(pages)
    for r in rows:
        host, path, rule, verdict = plain(pages[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ([verdict] if rule else ["allow", "block"])


def test_variable_segments_become_wildcards(spark):
    paths = {"/a/12/": "/a/*/", "/a/b12.html": "/a/*.html", "/a/b": "/a/b", "": "", "/7/8//": "/*/*/",
             "/" + "x" * 30: "/*", "/a/2024-01-05/some-title": "/a/*/some-title"}
    rows = spark.createDataFrame([(p,) for p in paths], "p string").select("p", path_template(F.col("p")).alias("t"))
    assert {r.p: r.t for r in rows.collect()} == paths


def test_judged_urls_teach_templates(spark):
    # Made up for the test: one host whose offers are bad, and whose tags are bad in two sections alike.
    judged = [(f"http://shop.test/offers/{i}", i % 20 == 0) for i in range(40)]
    judged += [(f"http://shop.test/news/{i}", True) for i in range(40)]
    judged += [(f"http://tags.test/{part}/tag/{i}", False) for part in ("a", "b") for i in range(4)]
    judged += [("http://one.test/x/1", False), ("http://one.test/x/2", None), (None, False)]
    urls = {"http://shop.test/offers/999": "block", "http://shop.test/news/999": "allow", "http://shop.test/about": "allow",
            "http://shop.test/jobs/1": "allow", "http://tags.test/a/tag/99": "block", "http://tags.test/c/tag/1": "block",
            "http://one.test/x/9": "allow", "http://other.test/offers/9": "allow"}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    found = judge_urls(pages, judged=spark.createDataFrame(judged, "url string, clean boolean")).collect()
    assert {r.url: r.verdict for r in found} == urls


def test_short_words_that_vary_are_one_template(spark):
    # Made up for the test: addresses end in short words, so only their variety shows the template.
    words = [a + b for a in ("red", "blue", "old", "new", "big") for b in ("hat", "cup", "pen", "bag")]
    judged = [(f"http://shop.test/offers/{w}", False) for w in words] + [(f"http://shop.test/news/{w}", True) for w in words]
    judged += [(f"http://deep.test/x/{w}/{part}.html", part == "info") for w in words for part in ("info", "win")]
    urls = {"http://shop.test/offers/lamp": ("/offers/*", "block"), "http://shop.test/news/lamp": ("/news/*", "allow"),
            "http://shop.test/about": ("/about", "allow"), "http://deep.test/x/lamp/win.html": ("/x/*/win.html", "block"),
            "http://deep.test/x/lamp/info.html": ("/x/*/info.html", "allow"), "http://other.test/offers/lamp":
            ("/offers/lamp", "allow")}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    found = judge_urls(pages, judged=spark.createDataFrame(judged, "url string, clean boolean")).collect()
    assert {r.url: (r.template, r.verdict) for r in found} == urls


def test_branches_judged_alike_are_merged_at_every_level(spark):
    # Made up for the test: few branches, each with too few judged URLs to be rejected alone.
    judged = [(f"http://shop.test/{part}/{kind}/{i}", part == "news") for part in ("news", "offers")
              for kind in ("hats", "cups", "pens") for i in range(3)]
    urls = {"http://shop.test/offers/hats/9": "block", "http://shop.test/offers/bags/9": "block",
            "http://shop.test/news/bags/9": "allow", "http://shop.test/jobs/bags/9": "allow"}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    found = judge_urls(pages, judged=spark.createDataFrame(judged, "url string, clean boolean")).collect()
    assert {r.url: r.verdict for r in found} == urls


def test_deep_paths_with_few_branches_take_few_steps(spark, monkeypatch):
    # Made up for the test: paths as long as those of endless calendars.
    steps = []
    monkeypatch.setattr(urls, "stored", lambda df, job: steps.append(job) or stored(df, job))
    words = [a + b for a in ("red", "blue", "old", "new", "big") for b in ("hat", "cup", "pen", "bag")]
    judged = [(f"http://deep.test{'/next/month' * 30}/{w}{'/and/on' * 10}/x", False) for w in words]
    pages = spark.createDataFrame([(judged[0][0].replace("redhat", "lamp"),), ("http://deep.test/next",)], "url string")
    found = judge_urls(pages, judged=spark.createDataFrame(judged, "url string, clean boolean")).collect()
    assert sorted((len(r.url), r.verdict) for r in found) == [(21, "allow"), (len(pages.first().url), "block")]
    assert len(steps) < 8

"""URL verdicts against a direct comparison with every rule."""
import re

from meterwise.llm.url_rules import judge_urls, rule_table

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/"), ("block", "a.net", "/")]


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits)[1:]) if fits else (host, path, None, "allow")


def test_verdicts_match_direct_comparison(spark):
    hosts = ["com", "example.com", "www.example.com", "a.www.example.com", "notexample.com", "example.comx", "net",
             "b.a.net", "a.net", "aa.net", "example.com.", "", "WWW.Example.COM", "example.com:80", "é.com", "zz.org"]
    urls = [f"{s}://{h}{p}" for s in ("http", "x") for h in hosts for p in ("", "/", "/en/", "/en", "/es/1?/fr/", "/fr/#a", "?/en/")]
    urls += [None, "", "no scheme/en/", "http://a.com://b", "http://com/\n/en/"] + ["http://www.example.com/en/hot"] * 200
    rows = [(u, i, "clash", "clash") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "url string, page_id long, key string, stack string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rule_table(spark, RULES)).collect()}
    assert got == {i: plain(u) for i, u in enumerate(urls)}


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([("http://a.com/", None)], "url string, page_id long")
    rules = rule_table(spark, RULES)
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0), default="block").collect()] == [
        (None, "a.com", "/", None, "block")]

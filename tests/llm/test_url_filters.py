"""URL rules against a plain version that tries every rule on every URL.  All URLs are made up for the tests."""

import random

from ordertide.llm import queries, url_filters
from ordertide.sources.tables import read_table


def judge(url, rules, words=url_filters.BLOCKED_WORDS):
    """(host, path, rule, verdict) of one URL."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.index(c) for c in "?#" if c in rest], default=len(rest))
    host, slash, path = rest[:cut].partition("/")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    path = slash + path
    fits = [(len(h + p), len(h), v == "block", h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, *max(fits)[3:]
    found = "".join(c if c.isascii() and c.isalnum() else " " for c in host).split()
    return host, path, None, "block" if set(found) & set(words) else "allow"


def found(pages):
    return sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in pages.collect())


def test_rules_match_a_search_of_all(spark):
    rng = random.Random(5)
    hosts = ["org", "a.org", "b.a.org", "xa.org", "com", "a.com", "spam-a.com", "my.pills.net", "spammer.net", "é.net", "a.org.", "a.org:80", ""]
    paths = ["", "/", "/e", "/en", "/en/", "/en/1", "/es/x", "/EN/1", "//", "/é/1"]
    rules = [(rng.choice(["allow", "block"]), rng.choice(hosts[:6]), rng.choice(paths)) for _ in range(12)]
    rules += [("allow", "twice.org", "/"), ("block", "twice.org", "/")]
    urls = [f"{s}://{h}{p}{q}" for s in ("http", "x") for h in [*hosts, "A.Org", "twice.org"] for p in paths for q in ("", "?a=/b", "#://c")]
    urls += [None, "", "a.org/en", "://", "http://a.org://com/en", "http://a.org\n/en/1", "http://" + "a." * 5000 + "org/" + "e" * 50_000, urls[3]]
    pages = spark.createDataFrame([(i, u, "mine", "mine") for i, u in enumerate(urls)], "page_id long, url string, verdict string, number string")
    judged = url_filters.judge_urls(pages.repartition(3), url_filters.rule_table(spark, rules))
    assert judged.columns == ["page_id", "url", "number", "host", "path", "rule", "verdict", "blocked_word"]
    assert found(judged) == [(i, *judge(u, rules)) for i, u in enumerate(urls)]


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/"), (2, "http://spam.org/"), (2, "http://spam.org/")], "page_id long, url string")
    none = url_filters.rule_table(spark, [])
    assert found(url_filters.judge_urls(pages, none)) == [(1, "a.org", "/", None, "allow")] + [(2, "spam.org", "/", None, "block")] * 2
    assert url_filters.judge_urls(pages.limit(0), url_filters.rule_table(spark, queries.PAGE_RULES)).count() == 0


def test_all_pages(spark, data_root):
    for folder in ("sf0.01", "odd"):
        pages = read_table(spark, f"{data_root}/{folder}", "pages").select("page_id", "url").collect()
        expected = sorted(((r.page_id, *judge(r.url, queries.PAGE_RULES)) for r in pages), key=str)
        judged = queries.judge_pages(spark, f"{data_root}/{folder}").collect()
        assert sorted(((r.page_id, r.host, r.path, r.rule, r.verdict) for r in judged), key=str) == expected

import random
import re

from flightmart.llm.url_rules import CRAWL_RULES, judge_urls


def _brute(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else None
    host = re.sub("[A-Z]", lambda m: m[0].lower(), re.match(r"[^/?#]*", rest)[0]) if rest is not None else ""
    path = re.match(r"[^/?#]*([^?#]*)", rest)[1] if rest is not None else ""
    fits = [(len(h), len(p), h + p, v) for v, h, p in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path) + (max(fits)[2:] if fits else (None, "allow"))


def test_verdicts_equal_brute_force(spark):
    r = random.Random(7)
    hosts = ["com", "example.com", "www.example.com", "a.www.example.com", "myexample.com", "net", "x.net", "EXAMPLE.com", "é.net", ""]
    urls = [f"{r.choice(['http', 'https'])}://{r.choice(hosts)}{r.choice(['', '/', '/en/', '/en/a', '/es/1', '/fr', '/fr/', '/en'])}"
            f"{r.choice(['', '?q=/en/', '#x', '?u=http://b.com/'])}" for _ in range(400)]
    urls += [None, "", "no scheme", "a://b://c.com/", "http://example.com\n/en/"]
    more = CRAWL_RULES + (("block", "a.www.example.com", "/"), ("allow", "www.example.com", "/en/a"), ("block", "x.net", "/e"))
    table = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for rules in (CRAWL_RULES, more, ()):
        got = judge_urls(table, rules).collect()
        assert len(got) == len(urls)
        for row in got:
            assert tuple(row)[1:] == _brute(urls[row.page_id], rules), urls[row.page_id]
    assert judge_urls(table.limit(0)).count() == 0

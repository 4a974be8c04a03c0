import random

from tractwise.llm.url_filters import RULES, UrlRule, judge_urls


def brute_force(url, rules, default="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        rest = rest[end:]
        path = rest[: min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])]
    fitting = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fitting, key=lambda r: (len(r.host + r.path), r.verdict), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else default


def test_equals_brute_force(spark):
    rng = random.Random(5)
    hosts = ["org", "Example.ORG", "www.example.org", "notexample.org", "example.org:80", "shop.com", "com", "a.b.c.com", "x.net", "", "org."]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12", "/en/2", "/fr/x", "/de/x?y=/fr/", "/de/#a", "?q=://b.org/es/", "/ES/", "/é/\n/x"]
    urls = [f"{rng.choice(['http', 'https', ''])}://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "example.org/es/", "http:/example.org", "://org/", "a\n://org/x", "http://" + "a." * 3000 + "org/" + "p" * 9000]
    rows = [(i, u, "clash") for i, u in enumerate(urls + urls[:20])] + [(None, "http://org/", None)]
    rules = [*RULES, UrlRule("block", "b.c.com", "/fr/"), UrlRule("allow", "b.c.com", "/fr/")]
    for chosen in (RULES, rules, []):
        got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, verdict string"), chosen)
        assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
        found = sorted(map(tuple, got.collect()), key=str)
        assert found == sorted(((i, u, *brute_force(u, chosen)) for i, u, _ in rows), key=str)
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0

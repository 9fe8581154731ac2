"""URL verdicts against a loop over all rules and a walk over all links."""

from __future__ import annotations

import random
import re
from urllib.parse import urljoin

from amrlake.llm.url_filter import declared_links, judge_urls

RULES = [("allow", "com", "/"), ("block", "a.com", "/x/"), ("allow", "www.a.com", "/x/"), ("block", "net", "/x/")]


def parts(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (match[1].lower(), match[2]) if match else ("", "")


def own_rule(url):
    host, path = parts(url)
    fits = [(len(h + p), a, h + p) for a, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else (None, None)


def address(url):
    host, path = parts(url)
    query = re.match(r"(?s).*?://[^?#]*(\?[^#]*)?", url or "")
    return host + path.removesuffix("/") + ((query and query[1]) or "")


def plain(pages, links):
    near = {}
    for a, b in links:
        if address(a) and address(b):
            near.setdefault(address(a), set()).add(address(b))
            near.setdefault(address(b), set()).add(address(a))
    urls = {u for _, u in pages} | {u for link in links for u in link}
    for page, url in pages:
        action, rule = own_rule(url)
        if action is None:
            group, rest = set(), [address(url)]
            while rest:
                now = rest.pop()
                if now and now not in group:
                    group.add(now)
                    rest += near.get(now, ())
            inherited = {own_rule(u)[0] for u in urls if address(u) in group}
            action = "allow" if "allow" in inherited or "block" not in inherited else "block"
        yield (page, *parts(url), rule, action)


def check(spark, pages, links):
    frames = (
        spark.createDataFrame([(*p, "x", "y") for p in pages], "page_id int, url string, host string, action string"),
        spark.createDataFrame(RULES, "action string, host string, path string"),
        spark.createDataFrame(links, "source string, target string"),
    )
    got = [tuple(r) for r in judge_urls(*frames).collect()]
    assert sorted(got, key=str) == sorted(plain(pages, links), key=str)
    return {r[0]: r[4] for r in got}


def test_random_urls_and_links(spark):
    rng = random.Random(7)
    urls = [
        f"{rng.choice(['http', 'https'])}://{rng.choice(['a.com', 'WWW.a.com', 'b.net', 'c.org', 'd.org', 'net', 'xa.com'])}"
        f"{rng.choice(['/x/', '/x', '/y/1', '', '/X/'])}{rng.choice(['', '', '#top', '?q=http://a.com/x/'])}"
        for _ in range(60)
    ]
    links = [tuple(rng.choices(urls, k=2)) for _ in range(12)]
    check(spark, list(enumerate(urls)), links)


def test_blocks_travel_over_redirects_unless_one_address_is_allowed(spark):
    chain = [("http://c.org/1", "http://d.org/1"), ("http://d.org/1/", "https://b.net/x/1"), ("http://e.org/1", "http://b.net/x/2"), ("http://e.org/1", "http://f.com/"), (None, "http://b.net/x/3")]
    pages = [(1, "https://c.org/1#a"), (2, "http://e.org/1"), (3, None), (3, None), (4, ""), (5, "no host/x/"), (None, "http://c.org/1"), (6, "http://" + "a" * 5000)]
    verdicts = check(spark, pages, chain)
    assert (verdicts[1], verdicts[2], verdicts[3], verdicts[None]) == ("block", "allow", "allow", "block")
    check(spark, pages, [])
    check(spark, [], chain)


def test_a_query_belongs_to_the_address(spark):
    pages = [(1, "http://s.org/go?id=1"), (2, "http://s.org/go?id=2"), (3, "https://s.org/go/?id=1#top")]
    verdicts = check(spark, pages, [("http://s.org/go?id=1", "http://b.net/x/1")])
    assert verdicts == {1: "block", 2: "allow", 3: "block"}


def test_links_that_pages_declare(spark):
    page = "http://h.org/a/b?q=1#f"
    hrefs = ["https://c.org/a", "/r", "//o.org/p?x=1&amp;y=2", "n", "../up/./n#z", "../../../top", "?id=2", "..", "#part"]
    tag = '<LINK href="{}" rel="canonical"><link rel=stylesheet href="https://c.org/s">'
    pages = [
        (page, "".join(map(tag.format, [*hrefs, "mailto:someone", "a/http://c.org"]))),
        ("http://d.org", "<meta http-equiv='refresh' content='0; url=b'><meta http-equiv=refresh content='5; url=http://d.org/c'>"),
        ("no address", tag.format("/x")),
        (None, tag.format("http://e.org/")),
        ("http://e.org", None),
    ]
    found = declared_links(spark.createDataFrame(pages, "url string, html string")).collect()
    want = [(page, urljoin(page, href.replace("&amp;", "&"))) for href in hrefs]
    want.append((page, "http://h.org/a/a/http://c.org"))  # urljoin would lose the empty step
    assert sorted(map(tuple, found)) == sorted([*want, ("http://d.org", "http://d.org/b"), ("http://d.org", "http://d.org/c")])

"""URL rules, and how trust and distrust spread between hosts."""

from pressroom.llm.host_trust import Rule, host_edges, judge_urls
from tests.llm.odd_rows import rows_of

SCHEMA = "page_id long, url string, html string, host int, mass int"


def test_rules(spark):
    expected = {
        "http://A.Example.NET/en/1?q#x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://b.example.com/de/x#y/z": ("b.example.com", "/de/x", "example.com/de/", "block"),
        "x://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://w.org/fr/?a": ("w.org", "/fr/", "org/fr/", "allow"),
        "http://x.net?q=://y/": ("x.net", "", None, None),
        "no url": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http:///en/": ("", "/en/", None, "allow")}
    urls = list(expected)
    pages = spark.createDataFrame([(i, u, None, 1, 2) for i, u in enumerate(urls)], SCHEMA)
    found = rows_of(judge_urls(pages), "page_id")
    for i, url in enumerate(urls):
        got, want = tuple(found[i])[1:], expected[url]
        assert got[:3] == want[:3] and (got[3] == want[3] or want[3] is None), url
    assert judge_urls(pages.limit(0)).count() == 0


def test_links_to_blocked_hosts_count_against_a_host(spark):
    link = '<a href="https://{}/x">x</a>'.format
    pages = spark.createDataFrame(
        [(i, f"http://bad{i}.net/", None, 1, 1) for i in range(40)]
        + [(100, "http://farm.xyz/", "".join(link(f"bad{i}.net") for i in range(40)), 1, 1),
           (101, "http://calm.xyz/", link("good.org"), 1, 1), (102, "http://good.org/fr/", link("fine.xyz") * 2, 1, 1),
           (103, "http://fine.xyz/", None, 1, 1)], SCHEMA)
    found = rows_of(judge_urls(pages), "page_id")
    assert [found[i].verdict for i in (0, 100, 101, 102, 103)] == ["block", "block", "allow", "allow", "allow"]


def test_distrust_passes_domains_without_pages(spark):
    pages = spark.createDataFrame(
        [(i, f"http://farm.xyz/spam/{i}", None, 1, 1) for i in range(60)]
        + [(100, "http://blog.x.farm.xyz/", None, 1, 1), (101, "http://blog.x.calm.xyz/", None, 1, 1),
           (102, "http://192.0.2.1/", None, 1, 1)], SCHEMA)
    steps = {(r.src, r.dst) for r in host_edges(pages).collect() if len(r.src) > len(r.dst)}
    assert steps == {(f"blog.x.{d}.xyz", f"x.{d}.xyz") for d in ("farm", "calm")} | {
        (f"x.{d}.xyz", f"{d}.xyz") for d in ("farm", "calm")}
    found = rows_of(judge_urls(pages, (Rule("farm.xyz", "/spam/", "block"),)), "page_id")
    assert [found[i].verdict for i in (0, 100, 101, 102)] == ["block", "block", "allow", "allow"]


def test_strangers_under_a_public_suffix_are_not_joined(spark):
    urls = [f"http://farm.co.uk/spam/{i}" for i in range(60)] + [
        "http://www.school.co.uk/", "http://baker.co.uk/", "http://shop.farm.co.uk/"]
    pages = spark.createDataFrame([(i, u, None, 1, 1) for i, u in enumerate(urls)], SCHEMA)
    found = rows_of(judge_urls(pages, (Rule("farm.co.uk", "/spam/", "block"),)), "page_id")
    assert [found[i].verdict for i in (0, 60, 61, 62)] == ["block", "allow", "allow", "block"]

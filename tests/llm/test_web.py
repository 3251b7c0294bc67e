"""WARC archives and URL rules."""

import hashlib
from collections import Counter

import pytest

from cinerank.llm import url_filter, warc

# Invented pages: copies, null and short payloads, null and odd URLs, a repeated id.
PAGES = [(1, "http://a.example/x", "<p>" + "a" * 200), (2, "http://b.example/ä b\r\nX: y", "<p>" + "a" * 200), (3, None, "short"), (4, "u", "short"),
         (5, "http://c.example", None), (6, "http://d.example", ""), (None, "http://e.example", "<p>" + "a" * 200), (7, "http://f.example", "日本\r\n\r\n" * 99),
         (1, "http://a.example/x", "<p>" + "a" * 200), (8, "http://f.example", "日本\r\n\r\n" * 99)] + [(100 + i, "http://g.example", "hot" * 50) for i in range(40)]


def test_archives_read_back(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(4)
    manifest = warc.write_warc(pages, f"{scratch}/a", shards=5, max_file_bytes=3000)
    again = warc.write_warc(pages.repartition(2), f"{scratch}/b", shards=5, max_file_bytes=3000)
    assert Counter(manifest.collect()) == Counter(again.collect()) and manifest.count() > 5
    for r in manifest.collect():
        assert open(f"{scratch}/a/{r.file}", "rb").read() == open(f"{scratch}/b/{r.file}", "rb").read()
    got = warc.read_warc(spark, f"{scratch}/a").collect()
    assert len(got) == len(PAGES)
    first = {}
    for page_id, _, html in PAGES:
        if page_id is not None and len((html or "").encode()) >= 100:
            first[html] = min(page_id, first.get(html, page_id))
    want = Counter()
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        revisit = html in first and first[html] != page_id
        want[page_id, "revisit" if revisit else "response", first[html] if revisit else None,
             hashlib.sha256(data).hexdigest(), None if revisit else data] += 1
    assert Counter((r.page_id, r.record_type, r.refers_to, r.payload_digest, None if r.payload is None else bytes(r.payload)) for r in got) == want


def test_no_pages(spark, scratch):
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert warc.read_warc(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("url, parts", [
    (None, ("", "")), ("no scheme/x", ("", "")), ("http://A.B:80/C?d", ("a.b:80", "/C")), ("x://h?q/p", ("h", "")),
    ("x://h#f", ("h", "")), ("x://İ.K/p#f", ("İ.k", "/p")), ("a://b://c/d", ("b:", "//c/d")), ("x:///p", ("", "/p"))])
def test_url_parts(url, parts):
    assert url_filter.split_url(url) == parts


def test_rules_match_brute_force(spark, scratch):
    rules = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("com", "/x", "block"), ("b.com", "", "allow"), ("b.com", "/xyz", "block"),
             ("org", "/", "allow"), ("org", "/", "block")] + [(f"h{i}.example", f"/p{i % 50}/", "block") for i in range(500)]
    hosts = ["net", "a.net", "www.a.net", "xa.net", "b.com", "c.b.com", "com", "org", "h7.example", "y.h8.example", "h9.example.org", ""]
    pages = [(i, f"http://{h}{p}?q#f", "x") for i, (h, p) in enumerate((h, p) for h in hosts for p in ["", "/", "/en/a", "/xy", "/xyz", "/p7/", "/p8/q"])]
    pages += [(None, None, None), (1, "", "x")]
    got = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, rule string"),
                                spark.createDataFrame(rules, "host string, path string, verdict string"), f"{scratch}/rules").collect()
    verdicts = {}
    for host, path, verdict in rules:
        verdicts[host, path] = max(verdict, verdicts.get((host, path), verdict))
    want = Counter()
    for page_id, url, _ in pages:
        host, path = url_filter.split_url(url)
        fits = [(len(h + p), len(h), h + p, v) for (h, p), v in verdicts.items()
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want[page_id, url, max(fits)[2:] if fits else (None, "allow")] += 1
    assert Counter((r.page_id, r.url, (r.rule, r.verdict)) for r in got) == want
    assert len(got) == len(pages)

"""Operators on pages and vectors, on small made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from teamsheet.llm import bloom, main_text, urls, vector_search, warc
from teamsheet.llm.page_blocks import blocks


def test_archive_round_trip_and_filters(spark, scratch):
    # Made-up pages: equal, empty and missing payloads, and one that is much longer than a read.
    noise = random.Random(1).randbytes(400_000).hex()
    html = {5: "<p>é</p>", 3: "<p>é</p>", 1: None, 2: "", 9: noise, 4: "\r\n\r\nWARC/1.1"}
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\nX: y", h) for i, h in html.items()], "page_id long, url string, html string")
    warc.register(spark)
    warc.page_records(pages).write.format("warc").mode("append").save(f"{scratch}/w")
    back = spark.read.format("warc").load(f"{scratch}/w")
    got = {r.record_id: r for r in back.collect()}
    assert len(got) == len(html)
    for i, text in html.items():
        first = min(k for k, h in html.items() if (h or "") == (text or ""))
        row, body = got[f"<urn:page:{i}>"], (text or "").encode()
        assert row.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert row.record_type == ("response" if i == first else "revisit")
        assert row.refers_to == (None if i == first else f"<urn:page:{first}>")
        assert bytes(row.payload) == (body if i == first else b"")
    assert back.where("record_type = 'revisit'").count() == 2
    assert back.where("record_type = 'response' and target_uri like '%/9%'").count() == 1
    bare = spark.read.format("warc").option("payload", "false").load(f"{scratch}/w")
    assert bare.where("payload is not null").count() == 0


def test_archives_of_other_tools_keep_every_record(spark, scratch):
    # A made-up archive: members with three records, with one, and with a record that runs over a member's end.
    bodies = [b"one", b"", b"\r\n\r\nWARC/1.0", b"x" * 600_000, b"last"]
    kinds = ["response", "request", "response", "response", "metadata"]
    records = [b"WARC/1.0\r\nWARC-Type: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (k.encode(), len(b), b) for k, b in zip(kinds, bodies)]
    plain = b"".join(records)
    cuts = [0, sum(map(len, records[:3])), sum(map(len, records[:3])) + 1_000, len(plain)]
    with open(f"{scratch}/other.warc.gz", "wb") as file:
        file.write(b"".join(gzip.compress(plain[a:b]) for a, b in zip(cuts, cuts[1:])))
    warc.register(spark)
    back = spark.read.format("warc").load(f"{scratch}/other.warc.gz")
    assert [(r.record_type, bytes(r.payload)) for r in back.collect()] == list(zip(kinds, bodies))
    assert [bytes(r.payload) for r in back.where("record_type = 'metadata'").collect()] == [b"last"]
    with open(f"{scratch}/cut.warc.gz", "wb") as file:
        file.write(gzip.compress(plain[:-10]))
    with pytest.raises(Exception, match="ends too soon"):
        spark.read.format("warc").load(f"{scratch}/cut.warc.gz").collect()


def test_blocked_urls_size_their_filter():
    assert bloom.blocks_for(0) == bloom.blocks_for(1_000) == bloom.BLOCKS
    assert 4_000_000 / bloom.blocks_for(4_000_000) <= bloom.KEYS_PER_BLOCK
    assert bloom.blocks_for(10**12) == bloom.MOST_BLOCKS


def test_urls_are_judged_by_rule_then_list(spark):
    rows = {
        1: ("http://WWW.example.com/en/x", "allow", "www.example.com/en/"), 2: ("http://a.example.com/en/", "block", "example.com/en/"),
        3: ("http://myexample.com/en/", "allow", "com/"), 4: ("http://x.org/bad/?utm_source=a#top", "block", None), 5: ("http://x.org/good", "allow", None),
        6: (None, "allow", None), 7: ("no scheme", "allow", None), 8: ("http://com", "allow", None), 9: ("x://a.net/es/?u=://b.com/", "block", "net/es/"),
    }
    pages = spark.createDataFrame([(i, u) for i, (u, _, _) in rows.items()], "page_id long, url string")
    listed = spark.createDataFrame([("https://www.x.org/bad",), (None,)], "url string")
    got = {r.page_id: (r.verdict, r.rule) for r in urls.judged_urls(pages, listed).collect()}
    assert got == {i: (verdict, rule) for i, (_, verdict, rule) in rows.items()}
    assert urls.judged_urls(pages, listed.limit(0)).where("listed").count() == 0


def test_main_text_leaves_page_furniture_out(spark):
    page = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>
    <article><h1>A &amp; B</h1><p>First <b>bold</b>  words<br>and more of the text here.</p><div class="ad">Buy this now</div>
    <p>The second paragraph ends the story.</p></article><div class="comments"><p>Reader says hello</p></div><footer>&copy; site</footer>"""
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.main_texts(rows).collect()}
    want = "A & B First bold words and more of the text here. The second paragraph ends the story."
    assert got[1] == (want, len(want)) and got[2] == ("", 0) and got[3] == ("", 0)


def test_only_what_is_closed_is_left_out():
    shown = lambda page: [b.text for b in blocks(page)]
    for tag in ("svg", "select", "noscript", "template", "textarea", "title"):
        for start in (f'<{tag} label="a > b" />', f"<{tag}/>", f"<{tag}>"):
            assert shown(f"{start}<p>One</p><{tag}>unseen</{tag}><p>Two</p>") == ["One", "Two"]
            assert shown(f"{start}<p>One</p>") == ["One"]
    assert shown("<svg>a<svg>b<g/></svg>c</svg><p>One</p>") == ["One"]
    assert shown("<select>a<svg>b</select><p>One</p></svg><p>Two</p>") == ["One", "Two"]
    assert shown("<script src='a.js'/><p>One</p><script>if (a < b) c</script><p>Two</p><style>p {}") == ["One", "Two"]
    assert shown("<p>One</p><!-- <p>unseen</p>") == ["One"]


def test_a_page_that_breaks_off_inside_a_tag_ends_there():
    started = time.monotonic()
    attributes = " ".join(f'data-a{i}="x > y"' for i in range(30))
    for cut in (f"<a {attributes}", f"<a {attributes} title='unclosed", "<p class", "<!doctype", "</p", '<a href="x" class="y"'):
        assert [b.text for b in blocks(f"<p>One</p><p>a < b</p>{cut}")] == ["One", "a < b"]
    assert time.monotonic() - started < 1


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = np.vstack([rng.normal(size=(700, 24)) + rng.integers(0, 4, (700, 1)), np.ones((60, 24))]).round(3)
    odd = [(10_000, None), (10_100, [0.0] * 24), (10_200, [float("nan")] * 24), (10_300, [None] * 24), (10_400, [1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(rows, F.col("vec_id") % 20 == 0).collect()
    hits = total = 0
    for q in range(0, len(vectors), 20):
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(len(far)), far)) if i != q][:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r[0] for r in own] == list(range(1, 11))
        assert all(abs(far[i] - score) < 1e-12 for _, i, score in own)
        hits, total = hits + len({i for _, i, _ in own} & set(want)), total + 10
    assert hits >= 0.97 * total
    assert len({r.query_id for r in found}) == 38
    assert vector_search.nearest_vectors(rows.limit(0), F.lit(True)).count() == 0

"""Article extraction and spot signatures on small made-up pages and texts."""

from __future__ import annotations

import time

import pyarrow as pa

from orderlake.llm import html_text
from orderlake.llm.html_text import Places, infer_wrapper, main_text, page_tokens, read_article
from orderlake.llm.spot_signatures import as_text, likeness, signatures


def page(title, paragraphs, extra=""):
    body = "".join(f"<p>{p}" for p in paragraphs)
    return (
        f"<html><head><title>{title}</title><style>p{{}}</style></head><body><nav><a href='/'>Home of {title}</a></nav>"
        f"<div class='content'><h2>{title}</h2>{body}{extra}<div class='comments'><p>First!</p></div></div>"
        f"<aside>More on {title}</aside><footer>&copy; {title}</footer></body></html>"
    )


def test_article_text(spark):
    rows = [(i, f"http://h.example/{i}", page(f"T{i}", [f"One &amp;\n two {i}.", "<b>Three</b> four<br>five"] * (i + 1))) for i in range(4)]
    odd = [(10, None, "<article><p>Alone</article>"), (11, "http://h.example/x", None), (12, "x", ""), (13, "http://z.example", "plain < text")]
    df = spark.createDataFrame([(*r, "c") for r in rows + odd], "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in main_text(df).collect()}
    for i in range(4):
        assert got[i] == "\n".join([f"T{i}", *[f"One & two {i}.", "Three four five"] * (i + 1)])
    assert (got[10], got[11], got[12], got[13]) == ("Alone", "", "", "plain < text")


def test_wrapper_marks_slots_and_optional_parts():
    places = Places()
    pages = [list(page_tokens(page(t, ["same", t], x), places)) for t, x in (("A", ""), ("B", "<hr>"), ("C", ""))]
    wrapper = infer_wrapper(pages)
    texts = {p.token.text: p.slot for p in wrapper if not p.token.mark}
    assert texts["A"] and not texts["same"] and not texts["First!"]
    assert [p.optional for p in wrapper if p.token.mark == "hr"] == [True]


def test_wrappers_come_from_whole_pages_and_from_all_of_them(spark, monkeypatch):
    links = "".join(f"<p><a href='/{i}'>Topic {i}</a></p>" for i in range(700))
    late = [(f"http://late.example/{i}", f"<body><div class=topics>{links}</div><div class=text><p>Story {i}.</p></div>") for i in range(3)]
    short = "<body><div class=top><p>Menu {}</p></div><div class=text><p>{}</p></div>"
    rare = [(f"http://rare.example/{i}", short.format(i, "Soon." if i % 20 else f"A long story {i}. " * 60)) for i in range(60)]
    df = spark.createDataFrame(late + rare, "url string, html string")
    for share in (1000, 7):
        monkeypatch.setattr(html_text, "SHARE_PAGES", share)
        got = {r.url: r.text for r in main_text(df).collect()}
        assert [got[url] for url, _ in late] == [f"Story {i}." for i in range(3)]
        assert [got[url] for url, _ in rare[1:20]] == ["Soon."] * 19


def test_signatures():
    a = "The quick brown fox is on a green hill and the lazy dog was under it all day long"
    texts = [a, a.upper(), a + " with one more thing to say", "nothing common here", "", None, "..."]
    sets = signatures(pa.array(texts))
    assert as_text(sets[0]) == as_text(sets[1]) != ""
    assert 0.5 < likeness(sets[0], sets[2]) < 1 and likeness(sets[0], sets[3]) == 0
    assert [len(s) for s in sets[3:]] == [1, 0, 0, 0] and likeness(sets[4], sets[5]) == 1
    assert likeness(sets[0], sets[3], 0.8) == 0


def test_what_stands_after_a_notice_or_a_head_stays():
    body = (
        "<article><div class='article-header'><h1>Head</h1></div><p>One.</p><p class='notice'>Cookies!</p><p>Two.</p>"
        "<h2 class='section-header'>Part</h2><p class=notice>More cookies<p>Three.<ul><li class=ad>Buy<li>Item</ul><p>Four.</article>"
    )
    for page_ in (f"<body><div class='site-header'>Site</div>{body}</body>", body.replace("article>", "div>")):
        assert read_article(page_, ()) == "Head\nOne.\nTwo.\nPart\nThree.\nItem\nFour."


def test_long_pages_are_read_whole_and_fast():
    rows = [f"cell {i}" for i in range(50_000)]
    started = time.monotonic()
    assert read_article("<table>" + "".join(f"<tr><td>{r}" for r in rows), ()) == "\n".join(rows)
    assert read_article("<div>" * 30_000 + "deep", ()) == "deep"
    for broken in ("<a " * 60_000, "<a b='" * 60_000, "<p class=x>" * 60_000):
        read_article(broken, ())
    assert time.monotonic() - started < 20


def test_empty_pages_and_clashing_names(spark):
    schema = "page_id long, url string, html string, text string, host string, element int"
    assert main_text(spark.createDataFrame([], schema)).collect() == []
    got = main_text(spark.createDataFrame([(1, "http://h.example/1", "<p>New", "old", "x", 3)], schema)).first()
    assert (got.text, got.host, got.element) == ("New", "x", 3)

"""Main text of pages written for the tests."""

import time

from visitflow.llm.html_text import extract_text, main_text

LONG = "A sentence of the article that goes on for a while, as sentences do. " * 4


def test_article_without_boilerplate():
    page = f"""<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style></head><body>
    <header><a href=/>Home</a></header><nav><ul><li><a href=/a>A<li><a href=/b>B</ul></nav>
    <!-- hidden --><div class="top-ad">Buy now {LONG}</div>
    <article><h1>Head&shy;ing &amp; more</h1><p>One<b>two</b> <i>three</i><br>four&nbsp;five
    <p>Short.<script>var t = "</p>";</script><div>{LONG}</div>
    <form><input value=x>Sign up</form><p>a &lt;b&gt; c</p>
    <section id="comments"><p>{LONG}{LONG}</p></section></article>
    <aside>{LONG}</aside><footer>&copy; {LONG}</footer></body></html>"""
    assert main_text(page) == (f"Head­ing & more Onetwo three four five Short. {LONG.strip()}"
                               " a <b> c")


def test_page_without_article_tag():
    links = "".join(f"<li><a href=/{i}>Topic {i}</a></li>" for i in range(30))
    page = (f"<body><div><ul>{links}</ul></div><div><p>{LONG}</p><p>{LONG}</p><p>End.</p></div>"
            "<div class=sidebar>News</div></body>")
    assert main_text(page) == f"{LONG}{LONG}End."


def test_header_with_the_heading_and_named_wrapper():
    page = f"<div class='with-sidebar'><article><header><h1>Name</h1></header><p>{LONG}</article></div>"
    assert main_text(page) == f"Name {LONG.strip()}"


def test_chapters_named_like_boilerplate():
    links = "".join(f"<li><a href=/{i}>Topic {i}</a></li>" for i in range(9))
    chapters = (f"<h2 id='related-work'><a href=#related-work>Related work</a></h2><p>{LONG}</p>"
                f"<section id='social-effects'><p>Effects. {LONG}</p></section><div id=search-methods><p>Methods.</p></div>")
    want = f"Related work {LONG}Effects. {LONG}Methods."
    dropped = f"<ul class='related-posts'>{links}</ul><div class='advert'>{LONG}</div>"
    assert main_text(f"<article>{chapters}<div class='alert info'>Mind this.</div>{dropped}</article>") == want + " Mind this."
    assert main_text(f"<body><div><p>{LONG}</p>{chapters}{dropped}</div><div id=top-banner>{LONG}</div>") == LONG + want


def test_odd_pages(spark):
    odd = [None, "", "   ", "plain text", "<", "<p", "<p>open", "</p></div>x", "<script>never ends",
           "<a title='a > b'>quoted</a>", "<div>" * 3_000 + "deep", "<p class=\"x>unclosed quote</p>"]
    rows = [(i, h, "old") for i, h in enumerate(odd)] + [(1, "", "old")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, html string, text string"))
    assert got.columns == ["page_id", "text"]
    text = {r.page_id: r.text for r in got.collect()}
    assert got.count() == len(rows) and None not in text.values()
    assert [text[i] for i in (0, 1, 3, 6, 7, 9, 10)] == ["", "", "plain text", "open", "x", "quoted", "deep"]
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).collect() == []


def test_tags_without_an_end_take_no_time():
    started = time.monotonic()
    for piece in ("<a", "<a ", "<script", "<!", "<a \"", "<a '"):
        main_text(piece * 50_000)
    main_text("<div>" * 20_000 + "</p>" * 20_000)
    assert time.monotonic() - started < 20

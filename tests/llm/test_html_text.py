import time

import pytest
from pyspark.sql import functions as F

from marketlens.llm.example_pages import example_pages
from marketlens.llm.html_text import default_field, main_text, page_blocks

# A made-up page with every kind of furniture, unclosed tags, character references and a broken end.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><a href="/">Site name</a></header><nav><ul><li><a href="/a">Menu one</a></li><li><a>Two</a></li></ul></nav>
<div class="cookie-notice">We use cookies. Accept them all, please.</div><!-- no -->
<article><h1>Title &amp; more</h1><p><b>First</b>&nbsp;para<i>graph</i> &lt;x&gt;,
 two  lines.<br><p>Second.</p><div class="ad">Buy this now!</div><p>Th&eacute; third one is here.</p>
<section id="comments"><p>Nice article, said a reader.</p></section></article>
<aside><p>Related pages</p></aside><form><label>Mail</label><input></form><footer>&copy; Site. All rights reserved.</foo"""


def test_extracts_only_the_article(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<p"), (5, "<article><p>Only text.")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    got = {r.page_id: r.text for r in pages.select("page_id", main_text(F.col("html")).alias("text")).collect()}
    assert got[1] == "Title & more First paragraph <x>, two lines. Second. Thé third one is here."
    assert got[2] == got[3] == "" and got[5] == "Only text."
    assert pages.limit(0).select(main_text(F.col("html"))).count() == 0


def test_head_without_end_tag():
    """Made-up pages that leave out </head>, with and without <body>."""
    head = "<html><head><meta charset=utf-8><title>No</title><noscript><img src=x></noscript><style>p{}</style>\n"
    for start in ("<body>", "<body><br>", "<br>", ""):
        for article in ("<article><p>Only text.</p></article>", "Only text.", "<b>Only</b> text."):
            assert [block.text for block in page_blocks(head + start + article)] == ["Only text."]
    assert default_field().text(f"{head}<body><article><p>Only text.</p></article>") == "Only text."
    assert page_blocks(f"{head}</head>") == page_blocks(head) == []


@pytest.mark.parametrize(
    "start",
    [
        '<body class="home page-template header-fixed"><article>',
        '<body id="top"><article>',
        '<body><div id="page" class="site sidebar-right"><article>',
        '<body><article class="post has-sidebar no-comments">',
        '<body><p class="cookie notice">We use cookies.<div class="content">',
        '<body class="footer"><nav><ul><li><a>One</a><li><a>Two</a></ul></nav><main role="main">',
    ],
)
def test_names_that_tell_of_the_look(start):
    """Made-up pages whose wrappers share words with menus, sidebars and notices."""
    article = "<h1>A heading</h1><p>The first sentence of it.</p><p>And then the second one follows.</p>"
    assert default_field().text(start + article) == "A heading The first sentence of it. And then the second one follows."


def test_time_does_not_grow_with_nesting():
    started = time.process_time()
    assert len(page_blocks("<ul>" + "<li><p>x" * 10_000)) == 10_000
    assert len(page_blocks("<div class=a>x" * 10_000 + "</span>" * 10_000)) == 10_000
    assert time.process_time() - started < 3


def test_held_out_example_pages():
    field, right, total = default_field(), 0, 0
    for parts in example_pages(100, seed=99):
        blocks = page_blocks("".join(markup for markup, _ in parts))
        # Text behind an unclosed paragraph belongs to the same block, so parts are compared without spaces.
        want = "".join(b.text for markup, main in parts if main for b in page_blocks(markup))
        got = "".join(b.text for b, main in zip(blocks, field.main_blocks(blocks)) if main)
        right += got.replace(" ", "") == want.replace(" ", "")
        total += 1
    assert right >= 0.9 * total

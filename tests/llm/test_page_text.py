"""Main text of pages: invented pages that differ from the training ones, and odd input."""

from __future__ import annotations

import os

import pytest

from tests.conftest import tables_dir
from tillsight.llm.page_text import main_text, block_tree, page_text

STORY = "The river rose overnight and the ferry stayed in the harbour until noon, said the crew. " * 3

PAGES = [
    (f"<body><nav><ul><li><a href=/a>a</a></ul></nav><article><h1>Flood</h1><p>{STORY}<p>No one was hurt."
     "</article><footer>Imprint</footer>", ["Flood", STORY, "No one was hurt."]),
    (f"<div class='top-banner ad'>Buy now</div><main><header><h1>Flood &amp; ferry</h1></header><p>It&nbsp;is <b>o</b>ver"
     f"<br>now</p><div class='social-share'>Share this</div></main><section id=comments><p>{STORY}</p></section>",
     ["Flood & ferry", "It is over now"]),
    (f"<div><p>{STORY}</p><script>var a='<p>no</p>'</script><p>{STORY}</p></div><form>Name</form><!-- <p>x</p> -->",
     [STORY, STORY]),
    (f"<body><form id=aspnetForm action=x><div><a href=/>Home</a></div><div><p>{STORY}</p><p>{STORY}</p></div></form></body>",
     [STORY, STORY]),
    (f"<body><form><article><p>{STORY}</p></article></form><div class=filler>{'<hr>' * 300}</div></body>", [STORY]),
    (f"<div class='content has-sidebar'><p>{STORY}</p></div>", [STORY]),
    (f"<div class='content no-sidebar'><article><p>{STORY}</p></article></div>", [STORY]),
    (f"<div class='top-banner'><main><p>{STORY}</p></main></div><div class=sidebar><article><p>{STORY}</p></article></div>"
     f"<section class=comments><article><p>{STORY}</p></article></section>", [STORY]),
    (f"<body><form><h1>{STORY}</h1><div><p>{STORY}</p></div></form><script>{'x = 1; ' * 900}</script></body>", [STORY] * 2),
    ("<article><p>unclosed <a href='x>broken</p><p>next</article>", None),
    ("", []), ("<", None), ("<p", []), ("&am <article>5 &lt; 6 &copy</article>", None),
]


@pytest.mark.parametrize("html,want", PAGES)
def test_pages(spark, html, want):
    got = main_text(html, block_tree(spark))
    if want is not None:
        assert got == "\n".join(" ".join(x.split()) for x in want)


def test_articles_of_tables(spark):
    """Pages that mark their article: exactly its paragraphs come out."""
    pages = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "pages.parquet"))
    import html
    import re
    rows = pages.select("html", page_text("html", spark).alias("text")).collect()
    for r in rows:
        inner = re.search("<article>(.*)</article>", r.html, re.S)[1]
        parts = (" ".join(html.unescape(re.sub("</?b>|<br>", "", x)).split()) for x in re.split("</?p>|</?h1>", inner))
        assert r.text == "\n".join(x for x in parts if x)


def test_null_and_long(spark):
    rows = [(None,), ("<article>" + "<div>" * 20_000 + "x y",), ("<a " * 50_000,), ("<article>" + "word " * 300_000,)]
    got = [r.t for r in spark.createDataFrame(rows, "h string").select(page_text("h", spark).alias("t")).collect()]
    assert got[0] == "" and got[1] == "x y" and len(got[3]) == 1_499_999

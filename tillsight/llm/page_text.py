"""The main text of web pages.

A page is cut into flat text blocks.  A decision tree, trained on the labelled
pages below, classifies each block by its words and link density, by those of
the blocks before and after it, and by the kind of page section it stands in.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.trees import Tree, nested_tree, tree_value

#: Elements whose content is no text of the page.
_SILENT = "script|style|noscript|template|title|textarea|select|button|iframe|object|svg|canvas|datalist"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SILENT})\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\b[^>]*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[a-zA-Z][^<>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE)
_INLINE = frozenset(("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter q "
                     "rp rt ruby s samp small span strike strong sub sup time tt u var wbr").split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role|aria-label|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_OUTSIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?"
    r"|disqus|footer|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|recommended"
    r"|related|repl(?:y|ies)|respond|search|share|sharing|sidebar|signup|social|sponsor(?:ed)?|subscribe|toolbar"
    r"|topbar|widget)(?:$|[\s_-]|\d)", re.I)
#: Sections whose articles are other texts than that of the page.
_SHUT = re.compile(
    r"(?:^|[\s_-])(?:comments?|complementary|contentinfo|disqus|footer|promo|recommended|related|repl(?:y|ies)|respond"
    r"|sidebar|sponsor(?:ed)?)(?:$|[\s_-]|\d)", re.I)
#: Classes that tell what else a page has, such as has-sidebar.
_LAYOUT = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without)[_-]\S+", re.I)
_FORM_END = re.compile(r"</form\b", re.I)
#: What only a page holds, and what other large forms may hold as well.
_PAGE_FRAME = re.compile(r"<(?:article|h1|header|main|nav|section)\b", re.I)
_PAGE_PART = re.compile(r"<(?:article|div|h1|header|main|nav|section|table)\b", re.I)
_INSIDE = re.compile(r"(?:^|[\s_-])(?:article|articlebody|entry|post|story|main)(?:$|[\s_-])", re.I)
#: Kinds of page sections, as the tree sees them.
OUTSIDE, OPEN, INSIDE = -1.0, 0.0, 1.0
#: Outside as well, but no article or main element within opens the main text again.
SHUT = -2.0


def _section(name: str, attributes: str, around: float) -> float:
    """The kind of section that an element opens within a section of kind ``around``."""
    if around == SHUT or name in ("nav", "aside", "footer", "dialog", "menu"):
        return SHUT
    if name == "form" or name == "header" and around != INSIDE:
        around = OUTSIDE
    if attributes:
        names = " ".join(a or b or c for a, b, c in _ATTRIBUTE.findall(attributes))
        if name not in ("body", "html"):
            own = _LAYOUT.sub("", names)
            if _HIDDEN.search(attributes) or _SHUT.search(own):
                return SHUT
            if _OUTSIDE.search(own):
                return OUTSIDE
        if around != OUTSIDE and _INSIDE.search(names):
            return INSIDE
    return INSIDE if name in ("article", "main") else around


def _page_wide(html: str, start: int, end: int) -> bool:
    """Whether a form from ``start`` to ``end`` is a wrapper of the page and not a part of it."""
    if _PAGE_FRAME.search(html, start, end):
        return True
    body = max(html.find("<body", 0, start), 0)
    return 2 * (end - start) > len(html) - body and bool(_PAGE_PART.search(html, start, end))


def text_blocks(html: str) -> list[tuple[str, int, int, float]]:
    """(text, words, words in links, kind of section) of each block in page order."""
    blocks, parts, linked = [], [], []
    opened: list[tuple[str, float]] = []
    depth: Counter[str] = Counter()
    state, link = OPEN, False

    def close() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            in_links = len(unescape(" ".join(linked)).split())
            blocks.append((text, text.count(" ") + 1, in_links, max(state, OUTSIDE)))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        parts.append(text)
        if link:
            linked.append(text)

    at = form_end = 0
    for m in _TOKEN.finditer(html):
        if m.start() > at:
            add(html[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name == "a":
            link = not m[2]
        if name == "br":
            add(" ")
        if name in _INLINE or name == "br":
            if not (m[4] and _HIDDEN.search(m[4])):
                continue
        close()
        kind = name
        if name == "form" and not m[2] and at > form_end:
            last_tag = _FORM_END.search(html, at)
            form_end = last_tag.start() if last_tag else len(html)
            if _page_wide(html, at, form_end):
                kind = "div"
        if m[2]:
            if depth[name]:
                last = ""
                while last != name:
                    last, state = opened.pop()
                    depth[last] -= 1
        elif name not in _VOID and name not in ("p", "li", "td", "tr", "th", "dt", "dd", "option") or (
                name not in _VOID and m[4] and _section(name, m[4], state) != state):
            opened.append((name, state))
            depth[name] += 1
            state = _section(kind, m[4], state)
    add(html[at:])
    close()
    return blocks


def _block_features(blocks: list[tuple[str, int, int, float]]) -> Iterator[list[float]]:
    """Words, link density and section of every block and its neighbours."""
    none = ("", 0, 0, OPEN)
    density = lambda b: b[2] / b[1] if b[1] else 0.0
    for before, block, after in zip([none, *blocks], blocks, [*blocks[1:], none], strict=False):
        yield [float(before[1]), density(before), float(block[1]), density(block), float(after[1]), density(after), block[3]]


# Labelled pages, made up for training.  Blocks that start with "+" belong to the main text.
_SHORT, _LONG = "A short line.", "A sentence of the story goes on for a while and has no link in it. " * 4
_TOP = ["<nav><a href=/>Home</a> <a href=/n>News</a></nav>", "<header><h1>The Daily Example</h1><p>Since 1900</p></header>",
        "<div class=menu><a href=/a>One</a> <a href=/b>Two</a></div>", "<p><a href=/>Home</a> &gt; <a href=/x>Section</a></p>",
        "<div class='cookie-notice'>We use cookies to make this site work better for you.</div>", ""]
_BOTTOM = ["<footer>&copy; Example. All rights reserved.</footer>", f"<section class=comments><p>{_LONG}</p><p>Nice!</p></section>",
           f"<aside><h3>More</h3><p>{_SHORT}</p></aside>", "<form><p>Your name and your message to us</p></form>",
           "<ul><li><a href=/1>Another story to read</a></li><li><a href=/2>And one more of them</a></li></ul>",
           f"<div class=ad>{_SHORT}</div>", f"<div id=sidebar><p>{_LONG}</p></div>"]
_STORY = [["+A title", "+" + _LONG, "+" + _SHORT, "+" + _LONG], ["+" + _SHORT], ["+A title", "+" + _SHORT, "+One", "+" + _LONG]]
_AROUND = [("<article>", "</article>"), ("<div>", "</div>"), ("<main><div>", "</div></main>"), ("<div class='post-body'>", "</div>")]


def labelled_blocks() -> Iterator[tuple[list[float], float]]:
    """(features, label) of the blocks of every combination of the parts above."""
    for top in _TOP:
        for bottom in _BOTTOM:
            for story in _STORY:
                for start, end in _AROUND:
                    if start == "<div>" and len(story) == 1:
                        continue   # one short line without any sign of its section is no text to learn from
                    html = top + start + "".join(f"<p>{x}</p>" for x in story) + end + bottom
                    blocks = text_blocks(html)
                    yield from zip(_block_features(blocks), (float(b[0][0] == "+") for b in blocks), strict=True)


_TREES: dict[str, Tree] = {}


def block_tree(spark: SparkSession, depth: int = 6) -> Tree:
    """The classifier of blocks, trained once for each Spark application."""
    key = spark.sparkContext.applicationId
    if key not in _TREES:
        rows = spark.createDataFrame(list(labelled_blocks()), "features array<double>, label double").repartition(1)
        model = DecisionTreeClassifier(featuresCol="vector", maxDepth=depth, seed=1).fit(
            rows.select(array_to_vector("features").alias("vector"), "label"))
        _TREES[key] = nested_tree(model._call_java("rootNode"))
    return _TREES[key]


def main_text(html: str, tree: Tree) -> str:
    """The blocks of the main text in page order, one on each line."""
    blocks = text_blocks(html)
    return "\n".join(b[0] for b, features in zip(blocks, _block_features(blocks), strict=True)
                     if tree_value(tree, features) > 0.5)


def page_text(html: str | Column, spark: SparkSession) -> Column:
    """The main text of a whole HTML page; empty if it has none or is null."""
    tree = block_tree(spark)

    @F.arrow_udf(T.StringType())
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", tree) for p in pages], pa.string())

    return extract(html)


def text_of_pages(spark, sf_dir: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return pages.select("page_id", "url", page_text("html", spark).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))

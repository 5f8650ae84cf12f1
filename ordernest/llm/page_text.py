"""The main text of web pages, found by scoring the page's element tree.

Menus, notices, adverts, forms and other side matter are cut by their element or
by the words of their class and id. Such a word does not cut an element that holds
the page's article or most of its text: there it tells of the layout. Each
paragraph left gives points for its length and its commas to the elements around
it, halved from the second level on, and an element loses the share of its text
that is links. Lists, tables and quotes count for the element that holds them. The
best element is the article, widened to the ``article`` or ``main`` element that
holds it and joined by further ``article`` elements of some weight, or else joined by the sections beside it and by the paragraphs, lists and
tables beside it or further out. All its text is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordernest.sources.tables import read_table

# Elements that never hold the article's text.
CUT_TAGS = set("""head script style noscript template iframe object svg canvas nav footer aside form button select textarea
    dialog menu audio video""".split())
# Words of a class or id that mark side matter.
CUT_WORDS = set("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
    footer login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted related
    share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
# Those of them that name no part of a layout; such matter can be longer than the article.
LONG_WORDS = set("ad ads advert advertisement adverts comment comments consent cookie cookies disqus related".split())
CUT_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert"}
PARAGRAPHS = set("p pre td th li dd dt blockquote figcaption h1 h2 h3 h4 h5 h6".split())
BLOCKS = PARAGRAPHS | set("""html body article main section header div ul ol dl table thead tbody tfoot tr figure address hgroup
    fieldset details summary hr center""".split()) | CUT_TAGS
# Elements that are part of the text around them and no container of their own.
PARTS = PARAGRAPHS | set("ul ol dl table thead tbody tfoot tr figure hgroup address details summary".split())
# Elements that are taken whole, with nothing from around them; "" is the page itself.
WHOLE = {"article", "main", "body", "html", ""}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# An opening tag ends an open element of these kinds.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
CLOSES |= {t: {"p"} for t in BLOCKS - PARAGRAPHS - {"html", "body"} - set("thead tbody tfoot tr".split())}
CLOSES |= {t: {"p"} for t in "h1 h2 h3 h4 h5 h6 pre blockquote".split()}

# From this share of the article's score an element beside it without a paragraph joins it, and so does a further article.
SIBLING_SHARE = 0.2
_WORDS = re.compile("[a-z]+")
# Names such as "with-sidebar" and "menu-open", which tell what else the page has.
_STATE = re.compile("(no|has|with|without)[-_].*|.*[-_](open|closed|on|off|enabled|disabled)")
# Spaces that HTML treats as white space inside a block, and the no-break space.
_SPACE = re.compile("[ \t\n\r\f\v ]+")


class _Element:
    __slots__ = ("tag", "parent", "cut", "words", "spared", "score", "chars", "link_chars", "has_paragraph")

    def __init__(self, tag: str, parent: "_Element | None", cut: bool, words: set[str] = frozenset()):
        self.tag, self.parent, self.cut, self.words = tag, parent, cut, words
        self.spared = not words
        self.score = self.chars = self.link_chars = 0.0
        self.has_paragraph = False

    def path(self) -> Iterator["_Element"]:
        """The element and those around it, from the inside out."""
        element = self
        while element:
            yield element
            element = element.parent


def _side_words(about: dict) -> set[str]:
    """The words of a class and id that mark side matter."""
    names = f"{about.get('class') or ''} {about.get('id') or ''}".lower().split()
    return {word for name in names if not _STATE.fullmatch(name) for word in _WORDS.findall(name)} & CUT_WORDS


class PageTree(HTMLParser):
    """Reads a page into its blocks of text, each with the element that holds it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.top = self.at = _Element("", None, False)
        self.blocks: list[tuple[_Element, str]] = []
        self.found: list[tuple[_Element, str, int]] = []
        self.named: list[_Element] = []
        self.articles: list[_Element] = []
        self.text: list[str] = []
        self.in_link = 0
        self.link_text = 0
        self.feed(html)
        self.close()
        self._end_block()
        self._choose_blocks()

    def _end_block(self) -> None:
        if self.text:
            text = _SPACE.sub(" ", "".join(self.text)).strip()
            if text and not self.at.cut:
                self.found.append((self.at, text, min(self.link_text, len(text))))
        self.text, self.link_text = [], 0

    def _choose_blocks(self) -> None:
        """Leaves out the text of elements named as side matter, unless they hold the article."""
        if self.named:
            self._spare_wrappers()
        for at, text, link_chars in self.found:
            if self.named and not all(e.spared for e in at.path()):
                continue
            holder = next((e for e in at.path() if e.tag in BLOCKS), self.top)
            self.blocks.append((holder, text))
            for element in holder.path():
                element.chars += len(text)
                element.link_chars += link_chars
                element.has_paragraph |= holder.tag in PARAGRAPHS

    def _spare_wrappers(self) -> None:
        """Keeps elements named as side matter that hold the article or most of the text."""
        sizes, prose = Counter(), Counter()
        for at, text, _ in self.found:
            for element in at.path():
                sizes[element] += len(text)
        articles = [e for e in self.articles if sizes[e] and not e.words]
        longest = max((e for e in articles if e.tag == "article"), key=sizes.get, default=None)
        inside = {id(e) for e in articles}
        for article in articles:
            if article is longest or article.tag == "main":
                for element in article.path():
                    element.spared = True
        for at, text, link_chars in self.found:
            path = list(at.path())
            if all(e.spared or not e.words & LONG_WORDS for e in path):
                for element in path:
                    prose[element] += len(text) - link_chars
        for element in self.named:
            # text beside an article element is not the article, however long
            if (not element.words & LONG_WORDS and 2 * prose[element] > prose[self.top]
                    and (not articles or any(id(e) in inside for e in element.path()))):
                element.spared = True

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self._end_block()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        closed, element = CLOSES.get(tag, ()), self.at
        while closed and element.parent:
            if element.tag in closed:
                self.at = element.parent
                break
            if element.tag in BLOCKS:
                break
            element = element.parent
        about = dict(attrs)
        words = _side_words(about)
        cut = self.at.cut or tag in CUT_TAGS or (about.get("role") or "").lower() in CUT_ROLES or "hidden" in about
        cut = cut or tag == "header" and not self._inside("article", "main")
        if tag in ("html", "body") or tag in ("article", "main") and "comment" not in words:
            words = set()
        self.at = _Element(tag, self.at, cut, words)
        if words and not cut:
            self.named.append(self.at)
        if tag in ("article", "main"):
            self.articles.append(self.at)
        self.in_link += tag == "a"

    def _inside(self, *tags: str) -> bool:
        element = self.at
        while element and element.tag not in tags:
            element = element.parent
        return element is not None

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        element = self.at
        while element.parent and element.tag != tag:
            if tag not in BLOCKS and element.tag in BLOCKS:
                return  # an inline end tag does not close a block
            element = element.parent
        if element.parent:
            self.at = element.parent
            self.in_link = max(0, self.in_link - (tag == "a"))

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        self.link_text += len(data) * bool(self.in_link)


def main_text(html: str) -> str:
    """The article's blocks in page order, with an empty line between them."""
    tree = PageTree(html)
    scored: list[_Element] = []
    for holder, text in tree.blocks:
        # a cell with most of the page's text is a column of the layout
        container = next((e for e in holder.path() if e.tag not in PARTS or e.tag == "td" and 2 * e.chars > tree.top.chars))
        points, share = 1 + text.count(",") + min(len(text) / 100, 3), 1.0
        while container:
            if not container.score:
                scored.append(container)
            container.score += points * share
            share = share / 2
            container = container.parent
    if not scored:
        return ""

    def value(element: _Element) -> float:
        return element.score * (1 - element.link_chars / max(element.chars, 1))

    best = max(scored, key=value)
    outer = best
    for wanted in ("article", "main"):
        element = best
        while element and element.tag != wanted:
            element = element.parent
        if element:
            outer = element
            break
    while outer.tag not in WHOLE and outer.parent.chars == outer.chars:
        outer = outer.parent  # nothing stands beside it
    around = set() if outer.tag in WHOLE else set(outer.parent.path())
    whole = {outer}
    if outer.tag == "article":
        whole |= {e for e in tree.articles if e.tag == "article" and 2 * e.link_chars <= e.chars
                  and e.score and value(e) >= SIBLING_SHARE * value(outer)}

    def kept(holder: _Element) -> bool:
        beside = None
        for element in holder.path():
            if element in whole:
                return True
            if element.tag == "article" and outer.tag != "article" and 2 * element.link_chars > element.chars:
                return False  # a pointer to another page
            if element in around:
                break
            beside = element
        else:
            return False
        if beside is None or beside.tag in PARAGRAPHS - {"td", "th"}:
            return True
        if beside.words or 2 * beside.link_chars > beside.chars or beside.parent is not outer.parent and beside.tag not in PARTS:
            return False
        return beside.has_paragraph or value(beside) >= SIBLING_SHARE * value(outer)

    return "\n\n".join(text for holder, text in tree.blocks if kept(holder))


def extract_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (``page_id, url, html``): ``page_id, url, text, n_chars``.

    Character references are decoded and white space inside a block is one space.
    A NULL or empty page, and one with no text outside side matter, gives an empty
    text. Repeated rows are read once each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                texts = [main_text(h or "") for h in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def extract_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page in ``pages``."""
    return extract_text(read_table(spark, source_dir, "pages"))

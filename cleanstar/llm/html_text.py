"""Main text of web pages by scoring the page's tree.

Every paragraph passes points for its length and its commas to its container, and half
of them to the container above. A container's points are discounted by its share of
link text. The best container leads to the article: the outermost article or main element
around it or, without one, the closest element that holds all branches with a real paragraph.
The article is kept whole, together with siblings that score well or are text themselves, but
without branches of mere links. Menus, forms, scripts and the like are never part of it.

Class names and ids are only hints. An element named like an advert, a sidebar or comments is left
out, unless most of the page's paragraph points lie in it: then it is a wrapper of the page, named
for what else it holds or lacks.

Each page is handled on its own inside Arrow batches, without a shuffle. Time and memory
are linear in the page. Null, empty and text-free pages give an empty text. Broken markup
is read as far as it goes.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead tr ul".split()
)
# Elements whose whole content is left out.
DROPPED = frozenset(
    "aside button datalist dialog fieldset footer form head iframe menu nav noscript object script search select style "
    "svg template textarea title".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Text blocks that pass their points to the element above them.
PARAGRAPHS = frozenset("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary td th".split())
HEADINGS = frozenset("h2 h3 h4 h5 h6".split())
# An element that starts closes an open one of these.
CLOSES = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Words in a class or id that hint at other content; "no-sidebar" and the like say what the rest of a page has.
_HINT = r"(?:^|[\s_-])(?<!no-)(?<!has-)(?<!with-)(?:{})(?:$|[\s_-])"
OTHER_CONTENT = re.compile(
    _HINT.format(
        r"ads?|advert\w*|banner|breadcrumbs?|consent|cookies?|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|"
        r"notice|pager|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget"
    ),
    re.IGNORECASE,
)
READER_COMMENTS = re.compile(_HINT.format(r"comments?|disqus|repl(?:y|ies)|responses"), re.IGNORECASE)
# An element that is named like other content is a wrapper if it has this share of the page's points, and signs of an article.
WRAPPER_SHARE, SURE_WRAPPER_SHARE = 0.5, 0.9
ARTICLE_SIGNS = frozenset(("article", "h1", "main"))
# A sibling of the best container needs this share of its score, or a paragraph of this length.
SIBLING_SHARE = 0.2
SIBLING_CHARS = 80
MAX_LINK_SHARE = 0.5


class _Page(HTMLParser):
    """Lists of elements (parents before children) and of text blocks in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.dropped = ["#root"], [0], [False]
        self.hints: list[re.Pattern | None] = [None]
        self.open = [0]
        self.text: list[str] = []
        self.link_chars = 0
        self.links = 0
        self.blocks: list[tuple[int, str, int]] = []

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((self.open[-1], text, min(self.link_chars, len(text))))
            self.text, self.link_chars = [], 0

    def pop_to(self, tags: set[str], within: frozenset[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                del self.open[depth:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag == "a":
            self.links = 1
        elif tag in ("br", "img"):
            self.text.append(" ")
        if tag not in BLOCKS and tag not in DROPPED:
            if tag in VOID or not self.hint(tag, attrs):
                return
        self.end_block()
        if tag in VOID:
            return
        if tag in BLOCKS:
            self.pop_to({"p"}, _P_SCOPE)
        if tag in CLOSES:
            self.pop_to(CLOSES[tag], _LIST_SCOPE)
        above = self.open[-1]
        # A page's header goes, but not the heading of an article.
        page_header = tag == "header" and not any(self.tags[i] in ("article", "main") for i in self.open)
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.parents.append(above)
        self.dropped.append(self.dropped[above] or tag in DROPPED or page_header)
        self.hints.append(self.hint(tag, attrs))

    def hint(self, tag: str, attrs) -> re.Pattern | None:
        """The pattern that the element's class or id matches."""
        if tag in ("html", "body", "article", "main"):
            return None
        names = [v for k, v in attrs if k in ("class", "id") and v]
        return next((p for p in (READER_COMMENTS, OTHER_CONTENT) if any(p.search(v) for v in names)), None)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag not in BLOCKS and tag not in DROPPED and tag not in (self.tags[i] for i in self.open[-1:]):
            return
        self.end_block()
        self.pop_to({tag}, _NOTHING)

    def handle_data(self, data: str) -> None:
        if not self.dropped[self.open[-1]]:
            self.text.append(data)
            if self.links:
                self.link_chars += len(data.strip())


_NOTHING: frozenset[str] = frozenset()
_P_SCOPE = frozenset("article aside blockquote body div footer form header li main nav section table td th".split())
_LIST_SCOPE = frozenset("dl menu ol table ul".split())


def _article(page: _Page, best: int, long_block: list[bool]) -> int:
    """The element that holds the whole article around ``best``."""
    around = [best]
    while around[-1]:
        around.append(page.parents[around[-1]])
    marked = [i for i in around if page.tags[i] in ("article", "main")]
    if marked:
        return marked[-1]
    real, branches = long_block[:], [0] * len(page.tags)
    for i in range(len(page.tags) - 1, 0, -1):
        if real[i]:
            real[page.parents[i]] = True
            branches[page.parents[i]] += 1
    return next((i for i in reversed(around[1:]) if branches[i] > 1), best)


def _points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def _drop_other_content(page: _Page) -> None:
    """Drop what is named like other content, and keep wrappers of the page that only sound so."""
    n = len(page.tags)
    points, signs = [0.0] * n, [tag in ARTICLE_SIGNS for tag in page.tags]
    for at, text, linked in page.blocks:
        if linked < MAX_LINK_SHARE * len(text):
            points[at] += _points(text)
    for i in range(n - 1, 0, -1):
        # Comments may outweigh the article, so they don't count.
        if page.hints[i] is not READER_COMMENTS or signs[i]:
            points[page.parents[i]] += points[i]
        # Each comment may be an article element of its own.
        signs[page.parents[i]] |= signs[i] and not (page.tags[i] == "article" and page.hints[page.parents[i]] is READER_COMMENTS)
    for i in range(1, n):
        share = points[i] / points[0] if points[0] else 0
        wrapper = share > WRAPPER_SHARE and signs[i] or share > SURE_WRAPPER_SHARE and page.hints[i] is OTHER_CONTENT
        page.dropped[i] |= page.dropped[page.parents[i]] or (page.hints[i] is not None and not wrapper)
    page.blocks = [block for block in page.blocks if not page.dropped[block[0]]]


def main_text(html: str) -> str:
    """The article's blocks, one per line, white space inside each turned into one space."""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_block()
    _drop_other_content(page)
    n = len(page.tags)
    score, chars, links = [0.0] * n, [0] * n, [0] * n
    long_block = [False] * n
    for at, text, linked in page.blocks:
        points = _points(text)
        holder = page.parents[at] if page.tags[at] in PARAGRAPHS else at
        score[holder] += points
        if holder:
            score[page.parents[holder]] += points / 2
        chars[at] += len(text)
        links[at] += linked
        if len(text) >= SIBLING_CHARS and linked < MAX_LINK_SHARE * len(text):
            long_block[at] = True
    for i in range(n - 1, 0, -1):
        chars[page.parents[i]] += chars[i]
        links[page.parents[i]] += links[i]
    score = [s * (1 - links[i] / chars[i]) if chars[i] else 0.0 for i, s in enumerate(score)]
    best = max(range(n), key=score.__getitem__)
    if not chars[best]:
        return ""
    top = _article(page, best, long_block)
    holds_best = [False] * n
    at = best
    while at:
        holds_best[at], at = True, page.parents[at]
    kept, menu = [False] * n, [False] * n
    for i in range(n):
        above = page.parents[i]
        linked = chars[i] > 0 and links[i] >= MAX_LINK_SHARE * chars[i]
        menu[i] = menu[above] or (linked and page.tags[i] not in PARAGRAPHS and not holds_best[i])
        near = i and top and above == page.parents[top]
        chosen = near and (score[i] >= SIBLING_SHARE * score[best] or (page.tags[i] in PARAGRAPHS and not linked))
        kept[i] = i == top or bool(chosen) or (i > 0 and kept[above] and not menu[i])
    blocks = [(text, kept[at], menu[at], page.tags[at] in HEADINGS) for at, text, _ in page.blocks]
    # The heading of a list of links goes with it.
    after = [*blocks[1:], ("", True, False, False)]
    return "\n".join(text for (text, keep, _, heading), (_, _, listed, _) in zip(blocks, after) if keep and not (heading and listed))


@F.arrow_udf(StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page or "") for page in pages.to_pylist()], pa.string())


def main_text_of(html: Column) -> Column:
    """The main text of a column of whole pages."""
    return _main_texts(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars), one row per page."""
    found = pages.select("page_id", "url", main_text_of(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))

"""Extract lines of plain text from HTML.

Pages are often minified to a single line, so line breaks are derived from the markup: each text block becomes a line,
and layout element boundaries add blank lines. Elements that the markup identifies as scripts, hidden content or
boilerplate are removed along with their text. Any string is accepted, and parsing is linear in the input length.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from typing import NamedTuple

# HTML element categories.
_RAW_TEXT_TAGS = {"script", "style", "title", "textarea", "noscript", "noframes", "iframe"}
_VOID_TAGS = {*"area base br col embed hr img input link meta param source track wbr".split()}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPH_TAGS = _HEADING_TAGS | {*"p br hr ul ol li dl dt dd pre blockquote figure figcaption caption summary".split()}
_FORMATTING_TAGS = {*"a b big code em font i s small span strong u".split()}
_TABLE_PART_TAGS = {"thead", "tbody", "tfoot", "tr", "td", "th"}
_LAYOUT_TAGS = {*"div section article main header footer nav aside form table center details dialog menu address".split()}
_BLOCK_TAGS = _PARAGRAPH_TAGS | _TABLE_PART_TAGS | _LAYOUT_TAGS
# Maps a start tag to the open elements it implicitly closes.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}}
_CLOSED_BY["tr"] = {"tr", "td", "th"}

# Tags, ARIA roles and class/id keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = {"nav", "aside", "footer", "menu", "dialog", "button", "select", "label", "svg", "template"}
_BOILERPLATE_ROLES = {*"alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()}
_BOILERPLATE_KEYWORDS = {
    *"ad ads advert adverts advertisement advertising banner promo promotion sponsor sponsored".split(),
    *"breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar topbar".split(),
    *"alert consent cookie cookies gdpr modal newsletter notice overlay popup signup subscribe".split(),
    *"comment comments commentlist discussion replies reply respond".split(),
    *"aside rail recommended related share sharing side sidebar social trending widget".split(),
    *"copyright foot footer masthead".split(),
}
# A header inside an element matching these keywords belongs to the article, not the site.
_ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}
# A form that exceeds this many characters and holds nearly all of the page's text is treated as a page wrapper.
_MAX_FORM_LENGTH = 1000

_TAG = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" describe the content and do not indicate boilerplate.
_MODIFIER_CLASS = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")
# Truncate to eight digits: that already exceeds every code point, and Python rejects integers with thousands of digits.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """A block's text, its prose length, the number of preceding blank lines, and its element's tag."""

    text: str
    length: int
    blank_before: int
    tag: str


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    attributes: dict[str, str]
    parent: "_Element | None"
    # The element itself if it is block-level, otherwise its nearest block-level ancestor.
    block: "_Element | None" = None
    n_chars: int = 0
    n_blocks: int = 0
    has_headline: bool = False
    has_article: bool = False
    in_article: bool = False
    in_story: bool = False
    stripped: bool = False

    def is_article(self) -> bool:
        return self.tag in ("article", "main") or self.attributes.get("role") in ("article", "main")

    def is_hidden(self) -> bool:
        has_hidden_attribute = "hidden" in self.attributes or self.attributes.get("aria-hidden") == "true"
        return has_hidden_attribute or bool(_HIDDEN_STYLE.search(self.attributes.get("style", "")))

    def words(self) -> set[str]:
        """Return the tag and the words in the class and id. Heading ids are skipped, as they only repeat the text."""
        keys = ("class",) if self.tag in _HEADING_TAGS else ("class", "id")
        names = " ".join(self.attributes.get(key, "") for key in keys).split()
        filtered_names = " ".join(name for name in names if not _MODIFIER_CLASS.search(name))
        return {self.tag, *map(str.lower, _NAME_WORD.findall(filtered_names))}

    def classify(self, page_chars: int) -> None:
        """Determine whether to strip this element. Its parent must be classified first."""
        words = self.words()
        self.in_article = self.parent.in_article or self.is_article() or not words.isdisjoint(_ARTICLE_KEYWORDS)
        has_keyword = "form" in words or bool(words & _BOILERPLATE_KEYWORDS) or ("header" in words and not self.in_article)
        is_explicit = self.tag in _BOILERPLATE_TAGS or self.attributes.get("role") in _BOILERPLATE_ROLES
        is_boilerplate = (has_keyword or is_explicit) and not self._wraps_the_story(page_chars, is_explicit)
        self.stripped = self.parent.stripped or is_boilerplate or self.is_hidden()

    def _wraps_the_story(self, page_chars: int, is_explicit_boilerplate: bool) -> bool:
        """Return whether an element that looks like boilerplate contains the main content.

        Some sites wrap the whole page in a form, name a wrapper after the sidebar in it, or never close a menu.
        """
        text_ratio = self.n_chars / max(page_chars, 1)
        if self.has_headline:
            return text_ratio > 0.5 or (self.has_article and not is_explicit_boilerplate)
        return self.tag == "form" and text_ratio > 0.9 and self.n_chars > _MAX_FORM_LENGTH


class _TextRun(NamedTuple):
    text: str
    element: _Element
    in_link: bool


class _ParsedPage:
    """A page's elements and text blocks, in document order.

    Each block is a pair of the elements that open or close just before it and its text runs.
    """

    def __init__(self, html: str) -> None:
        self.root = self._open = _Element("", {}, None)
        self.root.block = self.root
        self.elements: list[_Element] = []
        self.blocks: list[tuple[list[_Element], list[_TextRun]]] = [([], [])]
        self._n_open: Counter[str] = Counter()
        self._in_link = False

        position = 0
        while tag_match := _TAG.search(html, position):
            self._add_text(html[position : tag_match.start()])
            position, name = tag_match.end(), (tag_match[2] or "").lower()
            if tag_match[1]:
                self._end(name)
            elif name in _RAW_TEXT_TAGS and not tag_match[3].endswith("/"):
                end_tag_match = re.compile(rf"</{name}[\s/>]", re.IGNORECASE).search(html, position)
                position = end_tag_match.start() if end_tag_match else len(html)
            elif name and name not in ("html", "head", "body"):
                self._start(name, tag_match[3])
        self._add_text(html[position:])
        while self._open is not self.root:
            self._close()

    def _add_text(self, text: str) -> None:
        runs = self.blocks[-1][1]
        if text and (runs or not text.isspace()):
            self._open.n_blocks += not runs
            self._open.n_chars += len(text)
            runs.append(_TextRun(unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)), self._open, self._in_link))

    def _start(self, name: str, raw_attributes: str) -> None:
        if name in _BLOCK_TAGS and name != "br":
            while (block := self._open.block).tag == "p" or block.tag in _CLOSED_BY.get(name, ()):
                self._end(block.tag)
        attributes = {key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(raw_attributes)}
        self._open = element = _Element(name, attributes, self._open, self._open.block, has_headline=name == "h1")
        self.elements.append(element)
        self._n_open[name] += 1
        if name in _BLOCK_TAGS:
            element.block = element
            self._break(element)
        elif name == "a":
            self._in_link = "href" in attributes
        if name in _VOID_TAGS or (raw_attributes.endswith("/") and name not in _BLOCK_TAGS and name != "a"):
            self._close()

    def _end(self, name: str) -> None:
        """Close an element and its open descendants. A formatting end tag never closes a block-level element."""
        self._in_link &= name != "a"
        if self._n_open[name]:
            n_outer = self._n_open[name] - 1
            while self._n_open[name] > n_outer and (name not in _FORMATTING_TAGS or self._open.tag not in _BLOCK_TAGS):
                self._close()

    def _close(self) -> None:
        element = self._open
        self._open = parent = element.parent
        self._n_open[element.tag] -= 1
        parent.n_chars += element.n_chars
        parent.n_blocks += element.n_blocks
        parent.has_headline |= element.has_headline
        element.has_article |= element.is_article()
        parent.has_article |= element.has_article
        if element.tag in _BLOCK_TAGS:
            self._break(element)

    def _break(self, element: _Element) -> None:
        if self.blocks[-1][1]:
            self.blocks.append(([], []))
            self._in_link = False
        self.blocks[-1][0].append(element)


def strip_markup(html: str) -> list[Line]:
    """Return a page's text lines in order, with character references decoded and whitespace collapsed.

    Link text does not count towards a line's length, and two or more consecutive lines of mostly links are removed as
    a menu. If the page marks its main content as an article or main element, lines outside it count as blank.
    Layout elements add no blank lines within an article.
    """
    page = _ParsedPage(html)
    for element in page.elements:
        element.classify(page.root.n_chars)
    main_content = _find_article_element(page)
    is_article_page = main_content is not None and main_content.tag == "article"
    for element in page.elements:
        # Treat a nested article as a comment on the main article.
        is_comment = element.tag == "article" and is_article_page
        element.in_story = element is main_content or (element.parent.in_story and not is_comment)

    lines, n_blank = [], 0
    for boundaries, runs in page.blocks:
        n_blank += 0 if is_article_page else _count_blank_lines(boundaries)
        runs = [run for run in runs if not run.element.stripped]
        if text := " ".join("".join([run.text for run in runs]).split()):
            n_link_chars = sum(len(" ".join(run.text.split())) for run in runs if run.in_link)
            tag = runs[0].element.block.tag
            length = max(len(text) - n_link_chars, 1) if main_content is None or runs[0].element.in_story else 0
            lines.append((Line(text, length, n_blank, tag), tag != "h1" and 3 * n_link_chars > 2 * len(text)))
            n_blank = 0
    return _remove_menus(lines)


def _find_article_element(page: _ParsedPage) -> _Element | None:
    """Find the innermost article with a headline and body, falling back to one that holds much of the page's text."""
    articles = [element for element in page.elements if element.is_article() and not element.stripped]
    n_stripped = sum(element.n_chars for element in page.elements if element.stripped and not element.parent.stripped)
    headlined = [element for element in articles if element.has_headline and element.n_blocks > 1]
    candidates = headlined or [element for element in articles if 3 * element.n_chars > page.root.n_chars - n_stripped]
    max_chars = max((element.n_chars for element in candidates), default=0)
    preferred = [element for element in candidates if element.tag == "article" and 5 * element.n_chars >= max_chars]
    return max(preferred or candidates, key=lambda element: element.n_chars, default=None)


def _count_blank_lines(boundaries: list[_Element]) -> int:
    """Count the blank lines implied by the element boundaries before a block.

    A layout element adds one, or two if it contains multiple blocks, or three if it is a table cell used as a column.
    No blank lines are added between siblings of the same kind, such as sections.
    """
    layout = {elem for elem in boundaries if elem.tag in _LAYOUT_TAGS or (elem.tag == "td" and elem.n_blocks > 2)}
    layout = [elem for elem in layout if elem.n_blocks and not elem.stripped and elem.tag != "table"]
    sibling_counts = Counter((elem.tag, elem.attributes.get("class"), elem.parent) for elem in layout)
    repeated = {key for key, n in sibling_counts.items() if n > 1 and (key[1] or key[0] == "section")}
    return 0 if repeated else sum(1 + (elem.n_blocks > 1) + (elem.tag == "td") for elem in layout)


def _remove_menus(lines: list[tuple[Line, bool]]) -> list[Line]:
    content_lines, n_blank = [], 0
    for is_link, entries in groupby(lines, key=lambda line: line[1]):
        group = [line for line, _ in entries]
        if is_link and len(group) > 1:
            n_blank = sum(line.blank_before for line in group)
        else:
            content_lines += group[0]._replace(blank_before=group[0].blank_before + n_blank), *group[1:]
            n_blank = 0
    return content_lines

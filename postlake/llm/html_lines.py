"""Strip the markup from an HTML page, producing one line of text per block.

Scripts, styles, controls and hidden elements are removed. All other text is kept, including menus and comments, and
each line is annotated with hints from its tags, roles, classes and ids. Malformed pages are parsed as far as possible.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LAYOUT_TAGS = frozenset(
    "article aside body div footer form header main nav section td".split()
)
_BLOCK_TAGS = (
    _LAYOUT_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote br caption center dd details dialog dl dt fieldset figcaption figure hr li menu ol p pre "
        "summary table th tr ul".split()
    )
)
# Elements whose end tag may be omitted before the next sibling of their kind.
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())

_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Class, id or role keywords that identify ads, reader comments and consent notices, in several languages.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adv advert advertisement advertising adverts anzeige comentario comentarios comment "
    "commentaire commentaires commenti commentlist comments consent cookie cookies disqus gdpr kommentar kommentare "
    "publicidad publicidade publicite reacties replies reply respond werbung".split()
)
# Keywords that usually indicate boilerplate, but can also describe an article or its surrounding layout.
_LIKELY_BOILERPLATE_WORDS = frozenset(
    "alert alertdialog aside breadcrumb breadcrumbs complementary contentinfo copyright crumbs dialog disclaimer "
    "discussion feedback foot footer header legal login menu modal nav navigation newsletter notice notification "
    "pager pagination popup promo rail recommended related responses search share sharing side sidebar signup "
    "social sponsor sponsored subscribe toolbar widget widgets".split()
)
# A page header may also contain a headline, but it is the site name rather than the article title.
_PAGE_HEADER_WORDS = frozenset("banner header logo masthead navbar topbar".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_LABEL = re.compile(
    r"(?:(?:article|entry|post|story|main|content|body|text)[-_]*)+", re.IGNORECASE
)
# On these tags, a class such as ``header`` or ``comment`` describes the content, not the page layout.
_CONTENT_HEADER_TAGS = HEADING_TAGS - {"h1"} | {"th", "thead", "tr"}
_CODE_TAGS = frozenset(["code", "pre"])
# Boilerplate that can only be identified by its text: comment section headings and ad labels.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+|no|reader|user) (?:comments?|responses|replies)|comments \(\d+\)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_ADVERT_LABEL = re.compile("advert(?:isement)?|sponsored(?: content)?", re.IGNORECASE)
_DESCRIPTIVE_CLASS = re.compile(
    r"(?:^|[-_])(?:has|with|no|is|tag|category)[-_]|[-_](?:open|closed|enabled)$", re.I
)
_GENERATED_NAME = re.compile(
    r"(?<![A-Za-z0-9])[A-Za-z]*+(?:[0-9]++[A-Za-z]|[0-9]{3})[A-Za-z0-9]*"
)
_CLASS_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
# Python rejects very long integer strings. Eight significant digits already exceed the largest code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """A parsed HTML element. ``box`` is its container: the enclosing article, or else the nearest layout ancestor.

    ``furniture`` marks boilerplate identified by tag, and ``masthead`` marks the page header, excluding any article
    inside it. Class, id and role keywords can flag an element as ``unwanted`` (boilerplate) or ``doubtful`` (likely
    boilerplate), unless ``holds_content`` is set or its ``anchor`` is just a slug of its heading. Elements with the
    same ``style_path`` share a layout, and ``doubt`` is the ``style_path`` of the nearest doubtful ancestor or self.
    """

    tag: str
    parent: "Element | None" = None
    box: "Element | None" = None
    block: "Element | None" = None
    link: "Element | None" = None
    style_path: int = 0
    depth: int = 0
    first_line: int = 0
    end_line: int = 1 << 62
    labelled: bool = False
    anchor: str = ""
    stripped: bool = False
    furniture: bool = False
    masthead: bool = False
    unwanted: bool = False
    doubtful: bool = False
    doubt: int | None = None
    holds_content: bool = False
    leaves_site: bool = False
    in_main: bool = False
    in_code: bool = False
    named_article: bool = False

    @property
    def text_box(self) -> "Element":
        """The container of text directly inside this block. A ``div`` with no class or id counts as a paragraph."""
        is_container = (
            self.tag in _LAYOUT_TAGS
            and (self.labelled or self.tag != "div")
            and self.box.tag != "article"
        )
        return self if is_container else self.box

    def encloses(self, line: "Line") -> bool:
        """Return whether this element contains the line. Always false for the root and ``body``."""
        return (
            self.tag not in ("", "body")
            and self.first_line <= line.number < self.end_line
        )


class Line(NamedTuple):
    """A line of text. Every block tag starts a new line, so gaps in ``number`` show how much markup was stripped."""

    number: int
    text: str
    site_links: int
    link_chars: int
    block: Element
    unwanted: bool
    doubt: int | None


def extract_visible_lines(html: str) -> list[Line]:
    """Return the visible, non-empty lines of a page."""
    parser = _LineParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return list(_mark_boilerplate_sections(parser.content_lines()))


def _mark_boilerplate_sections(lines: list[Line]) -> Iterator[Line]:
    """Flag ad labels and comment sections. A section runs from its heading to its parent's end or the next ``h1``."""
    comments_end = 0
    first_content = next(
        (line for line in lines if not (line.unwanted or line.doubt)), None
    )
    for line in lines:
        if line.block.tag == "h1":
            comments_end = 0
        elif (
            line.block.tag in HEADING_TAGS
            and line is not first_content
            and _COMMENTS_HEADING.fullmatch(line.text)
        ):
            comments_end = max(comments_end, line.block.parent.end_line)
        is_boilerplate = line.number < comments_end or (
            line.block.tag == "div" and _ADVERT_LABEL.fullmatch(line.text)
        )
        yield line._replace(unwanted=True) if is_boilerplate else line


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Element("")
        root.box = root.block = root
        self._open = [root]
        self._elements = []
        self._depths = defaultdict(list)
        self._lines: list[list[tuple[str, Element]]] = [[]]

    def content_lines(self) -> list[Line]:
        for element in self._elements:
            element.unwanted = element.parent.unwanted or (
                element.unwanted and not element.holds_content
            )
            is_likely_boilerplate = element.doubtful and not element.holds_content
            element.doubt = (
                element.style_path if is_likely_boilerplate else element.parent.doubt
            )
        return [
            line
            for number, parts in enumerate(self._lines)
            if parts and (line := _build_line(number, parts))
        ]

    def close(self) -> None:
        """Finish parsing, discarding the incomplete tag or comment at the end of a truncated page."""
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.stripped:
            return
        self._lines[-1].append((data, element))
        if element.block.tag in HEADING_TAGS:
            for candidate in (element.block, element.block.parent):
                if candidate.anchor and _words(candidate.anchor) == _words(data):
                    candidate.unwanted = candidate.doubtful = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
            self._break_line()
        if tag in _VOID_TAGS:
            return
        element = _create_child_element(self._open[-1], tag, dict(attrs))
        element.depth, element.first_line = len(self._open), len(self._lines) - 1
        self._open.append(element)
        self._elements.append(element)
        self._depths[tag].append(element.depth)
        if element.furniture or element.masthead:
            return
        if tag in ("main", "h1"):
            while element and not element.holds_content:
                element.holds_content, element = True, element.parent
        elif tag in HEADING_TAGS and element.parent.tag == "header":
            element.parent.doubtful = False
        elif tag == "a" and element.block.tag == "p" and self._is_inside_sentence():
            element.unwanted = element.doubtful = False

    def _is_inside_sentence(self) -> bool:
        return bool(self._lines[-1]) and self._lines[-1][-1][0].rstrip()[-1:].isalpha()

    def handle_endtag(self, tag: str) -> None:
        """Close the matching element. Inline end tags cannot close nested blocks, and unmatched ones close nothing."""
        if not self._depths[tag] or tag in ("body", "html"):
            if tag in ("p", "br"):
                self._break_line()
            return
        depth = self._depths[tag][-1]
        if (
            tag in _BLOCK_TAGS
            or tag in _NON_TEXT_TAGS
            or depth > self._open[-1].block.depth
        ):
            self._close_from(depth)

    def _end_implied(self, tag: str) -> None:
        if tag != "br" and self._open[-1].block.tag == "p":
            self._close_from(self._open[-1].block.depth)
        if (tag in _IMPLICITLY_CLOSED_TAGS or tag == "tr") and self._open[
            -1
        ].block.tag in _IMPLICITLY_CLOSED_TAGS:
            self._close_from(self._open[-1].block.depth)
        if tag == self._open[-1].block.tag == "tr":
            self._close_from(self._open[-1].block.depth)

    def _close_from(self, depth: int) -> None:
        closed = self._open[depth:]
        del self._open[depth:]
        for element in closed:
            self._depths[element.tag].pop()
            element.end_line = len(self._lines)
        if closed[-1].block is not self._open[-1].block:
            self._break_line()

    def _break_line(self) -> None:
        if not self._open[-1].stripped:
            self._lines.append([])


def _build_line(number: int, parts: list[tuple[str, Element]]) -> Line | None:
    """Build a line from its least boilerplate-like parts, so ads and share links inside a paragraph are dropped."""

    def penalty(element: Element) -> tuple[bool, bool]:
        return (
            element.furniture or element.masthead or element.unwanted,
            element.doubt != element.block.doubt,
        )

    if not (
        best := min(
            (element for text, element in parts if text.strip()),
            key=penalty,
            default=None,
        )
    ):
        return None
    retained = [
        (text, element) for text, element in parts if penalty(element) <= penalty(best)
    ]
    text = " ".join("".join(text for text, _ in retained).split())
    links = {element.link for _, element in retained} - {None}
    link_chars = sum(
        len(" ".join(text.split())) for text, element in retained if element.link
    )
    internal_link_count = sum(not link.leaves_site for link in links)
    return Line(
        number,
        text,
        internal_link_count,
        link_chars,
        best.block,
        penalty(best)[0],
        best.doubt,
    )


def _create_child_element(
    parent: Element, tag: str, attrs: dict[str, str | None]
) -> Element:
    words = (
        _extract_label_words(attrs)
        if attrs and tag not in ("html", "body", "main") and not parent.in_code
        else set()
    )
    if tag in _CONTENT_HEADER_TAGS:
        words.discard("header")
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style") or "")
    )
    is_header = tag == "header" or not words.isdisjoint(_PAGE_HEADER_WORDS)
    has_article_label = not words.isdisjoint(_ARTICLE_WORDS)
    is_page_header = is_header and not (
        parent.in_main or parent.named_article or has_article_label
    )
    container = (
        parent
        if parent.tag in _LAYOUT_TAGS and parent.box.tag != "article"
        else parent.box
    )
    # Per the HTML standard, a nested article may be a comment on the outer one.
    is_nested_article = tag == container.tag == "article" and not has_article_label
    is_stripped = bool(parent.stripped or tag in _NON_TEXT_TAGS or is_hidden)
    element = Element(
        tag,
        parent,
        container,
        style_path=hash(
            (
                parent.style_path,
                tag,
                attrs.get("class"),
                (attrs.get("id") or "").rstrip("0123456789"),
            )
        ),
        labelled="class" in attrs or "id" in attrs,
        stripped=is_stripped,
        furniture=is_stripped or parent.furniture or tag in _BOILERPLATE_TAGS,
        masthead=is_page_header or (parent.masthead and tag not in ("article", "main")),
        unwanted=tag == "form" or not words.isdisjoint(_BOILERPLATE_WORDS),
        doubtful=tag == "header"
        or is_page_header
        or is_nested_article
        or not words.isdisjoint(_LIKELY_BOILERPLATE_WORDS),
        leaves_site="//" in (attrs.get("href") or ""),
        in_main=parent.in_main
        or tag in ("article", "main")
        or attrs.get("role") == "main",
        in_code=parent.in_code or tag in _CODE_TAGS,
        named_article=has_article_label,
    )
    is_article_part = container.tag == "article" and (
        tag == "section" or tag in HEADING_TAGS
    )
    if (
        is_article_part
        and attrs.keys().isdisjoint(("class", "role"))
        and words - _BOILERPLATE_WORDS - _LIKELY_BOILERPLATE_WORDS
    ):
        element.anchor = attrs["id"]
    element.block = element if tag in _BLOCK_TAGS else parent.block
    element.link = element if tag == "a" and "href" in attrs else parent.link
    return element


def _extract_label_words(attrs: dict[str, str | None]) -> set[str]:
    """Return the keywords in an element's class, id and role, ignoring modifier classes such as ``has-sidebar``.

    Likely-boilerplate keywords are also ignored when a content class is present, as in ``post legal``.
    """
    labels = " ".join(attrs.get(name) or "" for name in ("class", "id", "role")).split()
    identifying_labels = " ".join(
        label for label in labels if not _DESCRIPTIVE_CLASS.search(label)
    )
    words = _words(_GENERATED_NAME.sub("", identifying_labels))
    has_content_override = not words.isdisjoint(_LIKELY_BOILERPLATE_WORDS) and any(
        map(_CONTENT_LABEL.fullmatch, labels)
    )
    return words - _LIKELY_BOILERPLATE_WORDS if has_content_override else words


def _words(text: str) -> set[str]:
    return {word.lower() for word in _CLASS_WORDS.findall(text)}

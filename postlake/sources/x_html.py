"""Parse the cards in an X result page. Pages are HTML, which Spark's XML functions reject.

This is the most expensive ingestion step. A page repeats the same few tags thousands of times, so
each distinct tag is parsed once and cached, which is several times faster than ``html.parser``.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from html.entities import html5

CARD_FIELDS = (
    "text_raw",
    "user_raw",
    "datetime_raw",
    "href",
    "reply_raw",
    "retweet_raw",
    "like_raw",
)

# Map data-testid values to card fields, for text elements and for engagement buttons with a label.
_TEXT_FIELDS = {"tweetText": "text_raw", "User-Name": "user_raw"}
_LABEL_FIELDS = {"reply": "reply_raw", "retweet": "retweet_raw", "like": "like_raw"}

# HTML void elements, which have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_LINE_BREAK_TAGS = frozenset({"br", "div", "p"})
# Inside foreign elements any tag can be self-closing, as in XML.
_FOREIGN_TAGS = ("svg", "math")
# The content of raw text elements is never parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"(?=</{name}[\s/>])|\Z", re.IGNORECASE)
    for name in ("script", "style", "textarea", "title")
}

_TOKEN_PATTERN = re.compile(
    r"""(?P<text>[^<]+ | <(?![a-z/!?]))
      | <span(?:\ class="[^"]*")?> (?P<wrapped>[^<]*) </span>  # most elements; they only wrap text
      | <!(?=--) .*? (?:-->|\Z)
      | <(?P<tag>/?[a-z] (?:[^>=]++ | =\s*"[^"]*" | =\s*'[^']*' | =)*+)>
      | <[^>]*>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_CHAR_REF_PATTERN = re.compile(
    r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|(?P<name>[A-Za-z0-9]++(?:;|(?!=))))"
)
_LEADING_ZEROS_PATTERN = re.compile(r"(?<=&#)0+(?=[0-9])")


def _unescape_text(text: str) -> str:
    """Unescape character references, first stripping leading zeros, which count toward Python's int digit limit."""
    return unescape(_LEADING_ZEROS_PATTERN.sub("", text) if "&#0" in text else text)


def _decode_attribute(value: str) -> str:
    """Decode the character references in an attribute value.

    Unlike in text, a named reference with no semicolon stays literal before ``=`` or a letter, as in ``&copy=2``.
    """

    def decode(reference: re.Match) -> str:
        return (
            html5.get(reference["name"], reference[0])
            if reference["name"]
            else _unescape_text(reference[0])
        )

    return _CHAR_REF_PATTERN.sub(decode, value) if "&" in value else value


class _TagCache(dict):
    """Cache from the text between angle brackets to (name, attributes or None for an end tag, self-closing flag)."""

    def __missing__(self, tag: str) -> tuple[str, dict[str, str] | None, bool]:
        (name, *_), *matches = _ATTRIBUTE_PATTERN.findall(tag)
        attributes = {
            key.lower(): _decode_attribute("".join(value))
            for key, *value in reversed(matches)
        }
        is_self_closing = tag.endswith("/") and not (
            matches and matches[-1][-1].endswith("/")
        )
        self[tag] = (
            name.lower(),
            None if tag.startswith("/") else attributes,
            is_self_closing,
        )
        return self[tag]


class _OpenElementStack:
    """Track the elements that are open at the current parse position.

    Cards, their buttons and the elements that supply field text are each tracked in a separate stack
    of ``(depth, ...)`` entries. An entry is popped when its element closes.
    """

    def __init__(self):
        self.names, self.counts = [], Counter()
        self.cards, self.buttons, self.texts = [], [], []

    def open(self, name: str, attributes: dict[str, str]) -> dict | None:
        """Push an element. If it is a card, return the dict that will accumulate its fields."""
        depth = len(self.names)
        test_id = attributes.get("data-testid")
        new_card = None
        self.names.append(name)
        self.counts[name] += 1
        if test_id is not None or name in ("a", "time"):
            self._serve_cards(depth, name, test_id, attributes)
            if name == "article" and test_id == "tweet":
                self.cards.append((depth, new_card := {}))
        if name in _VOID_TAGS:
            self.close(name)
        return new_card

    def _serve_cards(
        self, depth: int, name: str, test_id: str | None, attributes: dict[str, str]
    ) -> None:
        text_targets = [button[1:] for button in self.buttons] if name == "span" else []
        for _, card in self.cards:
            if test_id in _TEXT_FIELDS:
                text_targets.append((card, _TEXT_FIELDS[test_id]))
            elif test_id in _LABEL_FIELDS and test_id not in card:
                card[test_id] = True
                self.buttons.append((depth, card, _LABEL_FIELDS[test_id]))
            if name == "time":
                card.setdefault("datetime_raw", attributes.get("datetime"))
            elif name == "a" and "/status/" in attributes.get("href", ""):
                card.setdefault("href", attributes["href"])
        for card, field in text_targets:
            if field not in card:
                self.texts.append((depth, card.setdefault(field, [])))

    def close(self, name: str) -> None:
        """Pop an element and any unclosed descendants. Unmatched end tags are ignored."""
        closed = None
        while self.counts[name] and closed != name:
            closed = self.names.pop()
            self.counts[closed] -= 1
        for stack in (self.cards, self.buttons, self.texts):
            while stack and stack[-1][0] >= len(self.names):
                stack.pop()


def _scan(page: str) -> Iterator[dict]:
    """Yield each card at its start tag. Its fields are incomplete until the scan passes its end tag."""
    tag_cache = _TagCache()
    elements = _OpenElementStack()
    tokens = _TOKEN_PATTERN.finditer(page)
    while token := next(tokens, None):
        text, span_text, tag = token.groups()
        if tag:
            name, attributes, is_self_closing = tag_cache[tag]
            text = "\n" if name in _LINE_BREAK_TAGS else None
            if (
                attributes is not None
                and (card := elements.open(name, attributes)) is not None
            ):
                yield card
            if attributes is None or (
                is_self_closing and any(map(elements.counts.get, _FOREIGN_TAGS))
            ):
                elements.close(name)
            elif name in _RAW_TEXT_END_PATTERNS:
                tokens = _TOKEN_PATTERN.finditer(
                    page, _RAW_TEXT_END_PATTERNS[name].search(page, token.end()).end()
                )
        if text or span_text:
            for _, fragments in elements.texts:
                fragments.append(text or span_text)


def _decode_field(value: list[str] | str | None) -> str | None:
    if not isinstance(value, list):
        return value
    lines = "".join(map(_unescape_text, value)).split("\n")
    return "\n".join(filter(None, map(str.strip, lines)))


def _decode_card_fields(card: dict) -> tuple | None:
    try:
        return tuple(_decode_field(card.get(field)) for field in CARD_FIELDS)
    except ValueError:
        return None


def parse_cards(page: str) -> list[tuple | None]:
    """Return the ``CARD_FIELDS`` of each card in document order, with None for cards that cannot be decoded."""
    return [_decode_card_fields(card) for card in list(_scan(page))]


def has_card(page: str) -> bool:
    return next(_scan(page), None) is not None

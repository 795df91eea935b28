"""Clean and tokenize text.

Whitespace means Unicode whitespace throughout. Spark's ``trim`` and the regex class ``\\s`` miss
non-breaking spaces and separators, which are common in scraped text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITESPACE_CLASS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"

WORD_CHAR_CLASS = r"[\p{L}\p{N}]"
# Avoid lookbehind here: in Java it would see only half of a UTF-16 surrogate pair.
_HASHTAG_PATTERN = r"(?:\A|[^\p{L}\p{N}_])#([\p{L}\p{N}_]+)"
_MENTION_PATTERN = r"@(?<![A-Za-z0-9_.-]@)([A-Za-z0-9_.-]*[A-Za-z0-9_-])"
_LINK_PATTERN = r"https?://([a-z0-9.-]*)"


def strip(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace into a single space."""
    return F.trim(F.regexp_replace(text, f"{WHITESPACE_CLASS}+", " "))


def has_content(text: Column | str) -> Column:
    """Return whether the text is non-blank. Null input gives null, which filters treat as false."""
    return F.regexp_like(text, F.lit(f"[^{WHITESPACE_CLASS[1:]}"))


def non_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def first_non_empty(*candidates: Column | str, default: str) -> Column:
    """Return the first candidate that is neither null nor empty, falling back to ``default``."""
    return F.coalesce(*map(non_empty, candidates), F.lit(default))


def words(text: Column | str, min_length: int = 1) -> Column:
    """Tokenize the text into lowercase alphanumeric words of at least ``min_length`` code points."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(f"{WORD_CHAR_CLASS}{{{min_length},}}"), 0
    )


def hashtags(text: Column | str) -> Column:
    """Extract distinct lowercase hashtags, without the ``#``. A ``#`` inside a word is ignored."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_HASHTAG_PATTERN))
    )


def mentions(text: Column | str) -> Column:
    """Extract mentioned handles, preserving case, without ``@`` or trailing dots. Email addresses are ignored."""
    return F.regexp_extract_all(text, F.lit(_MENTION_PATTERN))


def link_hosts(text: Column | str) -> Column:
    """Extract distinct lowercase URL hosts, without trailing dots or a leading ``www.``."""
    raw_hosts = F.regexp_extract_all(F.lower(text), F.lit(_LINK_PATTERN))
    hosts = F.transform(
        raw_hosts,
        lambda host: F.regexp_replace(F.rtrim(host, F.lit(".")), r"^www\.", ""),
    )
    return F.array_remove(F.array_distinct(hosts), "")


def form_encode(text: Column | str) -> Column:
    """URL-encode a query string value, leaving exactly the RFC 3986 unreserved characters unescaped."""
    encoded = F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def encode_file_name(name: Column | str) -> Column:
    """Percent-encode text as a file name, splitting names too long for the file system into subfolders."""
    encoded = F.replace(form_encode(name), F.lit("+"), F.lit("%20"))
    non_hidden_name = F.regexp_replace(
        F.regexp_replace(encoded, r"\A_", "%5F"), r"\A\.", "%2E"
    )
    return F.regexp_replace(non_hidden_name, "(.{200})(?=.)", "$1/")


def percent_decode(path: Column | str) -> Column:
    """Decode percent-encoded text. Text with a malformed ``%`` escape is returned unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)

"""Score string literals as potential secrets based on the names they are assigned to.

A literal is scored against every name it propagates to, together with any literals concatenated with it.
"""

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

from postlake.llm.assignments import Constant, Lexer

# Weight of each word in an identifier as evidence that its value is a secret.
_SENSITIVE_WORDS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "pwd": 1.0,
    "secret": 1.0,
    "credential": 1.0,
    "token": 0.9,
    "pass": 0.8,
    "authorization": 0.8,
    "bearer": 0.8,
    "auth": 0.7,
    "key": 0.55,
}
# Prefixes that mark a following ``key`` as a secret.
_KEY_KINDS = (
    "api",
    "access",
    "account",
    "app",
    "client",
    "encryption",
    "master",
    "private",
    "signing",
    "ssh",
)
# Names ending in one of these words hold metadata about a secret rather than the secret itself.
_DESCRIPTIVE_WORDS = frozenset(
    "count dir endpoint env error expiry field file format header hint id label length limit message method mode "
    "name path pattern policy prefix prompt provider size timeout ttl type uri url user username".split()
)
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_MIN_SECRET_CHARS = 6
_MAX_CHARS_PER_SPACE_IN_PROSE = 12

# Prefilter: text that does not match cannot contain a sensitive name or a password in a URL.
TRIGGER_PATTERN = "|".join([*_SENSITIVE_WORDS, r"://[^\s/@]*@"])


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    name: str | None = None
    score: float = 1.0
    value_offset: int = 0

    def value_span(self) -> tuple[int, int]:
        """Return the span of the secret value, excluding any preceding name."""
        return self.start + self.value_offset, self.end


def score_secret_likelihood(value: Constant, name: str) -> float:
    """Score from 0 to 1 how much a value looks like a secret.

    Long values with mixed character classes score highest. Prose is penalized unless it is a passphrase.
    """
    if value.chars < _MIN_SECRET_CHARS:
        return 0.0
    is_long = value.chars >= 16
    score = min(1.0, 0.4 + 0.15 * value.classes.bit_count() + 0.2 * is_long)
    is_prose = value.spaces > max(1, value.chars // _MAX_CHARS_PER_SPACE_IN_PROSE)
    return (
        score * 0.45
        if is_prose and not (is_long and name[-6:].lower() == "phrase")
        else score
    )


def sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a name in any case style, such as ``db.adminPassword``, refers to a secret."""
    words = [word.lower() for word in _NAME_WORDS.findall(name)]
    if not words or words[-1] in _DESCRIPTIVE_WORDS:
        return 0.0
    normalized_name = "".join(words)
    if normalized_name.endswith(("password", "secret")) or any(
        f"{kind}key" in normalized_name for kind in _KEY_KINDS
    ):
        return 1.0
    return max(
        _SENSITIVE_WORDS.get(word) or _SENSITIVE_WORDS.get(word.removesuffix("s"), 0.0)
        for word in words
    )


def find_sensitive_literals(text: str, min_score: float) -> Iterator[Finding]:
    """Yield a finding for each direct or ``propagated`` literal of every value scoring at least ``min_score``."""
    reported: set[Constant] = set()
    cached_sensitivity = cache(sensitivity)
    for name, value in Lexer(text).assignments():
        score = value.chars and score_secret_likelihood(
            value, name
        ) * cached_sensitivity(name)
        stack = [(value, "literal")] if score and score >= min_score else []
        while stack:
            part, kind = stack.pop()
            if part and part not in reported:
                reported.add(part)
                stack += [
                    *((source, "propagated") for source in part.parts),
                    (part.rest, kind),
                ]
                yield from (
                    Finding(kind, start, end, name, score)
                    for start, end in part.literals
                )

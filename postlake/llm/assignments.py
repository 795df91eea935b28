"""Extract (name, constant) pairs from source code and configuration.

A single lexer handles assignments, setters and defaults in common languages, as well as entries in JSON, YAML,
TOML, INI, XML, shell, container files, command lines and connection strings. Constants are propagated through
variable references, concatenation and interpolation. The input does not have to be valid syntax, or even code.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_PLACEHOLDER = re.compile(
    r"(?:change|replace)[_-]?me|placeholder|redacted|required|optional|undefined|default|example|string"
    r"|your[\w-]*|x+|\W+|<.*>|\[.*\]|%\(?\w+\)?[%s]",
    re.IGNORECASE,
)
_SPACE_AFTER_WORD = re.compile(r"\S ")
_CHARACTER_CLASS_PATTERNS = [
    re.compile(pattern)
    for pattern in (r"[a-z]", r"(?<=.)[A-Z]", r"[0-9]", r"[^\w\s.,-]")
]

_IDENTIFIER = r"[A-Za-z_][\w.-]*+"
_IDENTIFIER_START = r"(?<![\w.-])"
_OPTIONAL_SPACE = r"[ \t]*+"

# Each alternative ends where its value begins, and its last group identifies which syntax matched.
_ASSIGNMENT_TARGET = re.compile(
    rf"""
    # user, pwd = ...
      ^ {_OPTIONAL_SPACE} (?P<several> \w++ (?: , {_OPTIONAL_SPACE} \w++ )++ ) [ ] :?= [ ]
    # name: DB_PWD, value: ...
    | (?: < | {_IDENTIFIER_START} ) (?i:name|key) ["']? {_OPTIONAL_SPACE} [:=>] {_OPTIONAL_SPACE} ["']? (?P<entry>[^\s"'<>,:=]++) ["']?
        (?:</\w++>)? [\s,]*+ ["'<]? (?i:value) ["']? {_OPTIONAL_SPACE} [:=>] {_OPTIONAL_SPACE}
    # ENV DB_PWD ...
    | ^ {_OPTIONAL_SPACE} (?:ENV|setenv) [ \t]++ (?P<variable>{_IDENTIFIER}) [ \t]++ (?!=)
    # --password ..., and macros
    | (?: {_IDENTIFIER_START} -- | \#define [ \t]++ ) (?P<option>{_IDENTIFIER}) [ \t]++ (?![-=:])
    # put("db.password", ...
    | (?<!\w) (?i:add|config|define|env|fetch|get|header|option|put|set|with) \w*+
        \( \s*+ ["'] (?P<argument>{_IDENTIFIER}) ["'] , \s*+
    # setPassword(...
    | (?<!\w) (?:[Ss]et|[Ww]ith) (?P<setter>[A-Z_]\w*+) \( \s*+
    # pwd = ..., with or without quotes, brackets and a type
    | {_IDENTIFIER_START} [-.]{{0,2}} (?P<name>{_IDENTIFIER}) ["']? (?: \[\d*+\] | \] )?
        (?: : {_OPTIONAL_SPACE} &?(?:[Ss]tr(?:ing)?|bytes|Final(?:\[\w+\])?) (?={_OPTIONAL_SPACE}=) | [ ]string (?={_OPTIONAL_SPACE}=) )?
        (?P<operator> {_OPTIONAL_SPACE} (?: := | => | [+.?]= | =(?!=) | :(?![/:]) ) {_OPTIONAL_SPACE} )
    # <pwd>...</pwd>
    | < (?P<element>{_IDENTIFIER}) > (?= (?P<content>[^<>\n]++) </ )
    # scheme://user:...@host
    | :// [^\s/:@]*+ : (?P<login>[^\s/@]++) @
    """,
    re.VERBOSE | re.ASCII | re.MULTILINE,
)
_FALLBACK_OPERATOR = rf"{_OPTIONAL_SPACE} (?: or\b | \|\| | \?\? | \?: ) \s*+"
# Optional prefix before a value: a lookup that uses it as the default, an HTTP auth scheme, or a line break.
_VALUE_PREFIX = re.compile(
    rf"""(?=[\w.]*?(?i:get|env|fetch)) {_IDENTIFIER}
        (?: \( ["']{_IDENTIFIER}["'] , \s*+ (?:default=)? | (?: [(\[] ["']{_IDENTIFIER}["'] [)\]] )? {_FALLBACK_OPERATOR} )
    | \$\{{ {_IDENTIFIER} :[-=]?
    | (?:Basic|Bearer|Token) [ ]
    | \\? \r? \n [ \t]++ (?= ["'][^"'\n]++["'] (?!:) )
    |""",
    re.VERBOSE,
)
_TERM = re.compile(
    rf"""(?:\(\s*+)? [bfru@]{{0,2}} (?P<quote> (?P<multiline> "{{3}} | '{{3}} ) | ["'`] )
        (?P<quoted> (?: \\. | (?!(?P=quote)) (?(multiline) [\s\S] | [^\\\n] ) )*+ ) (?P=quote)
    | \$\{{? (?P<variable>{_IDENTIFIER}) \}}?
    | (?P<bare>[^\s"'`=:,;&<>()\[\]{{}}]++ ={{0,2}}+) (?![(\[\w])""",
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(
    r"[ \t]*+(?:\+|\.\.?|\|\|)\s*+|[ \t]*+(?<!\\)(?=[\"'])|(?=\$)"
)
_INTERPOLATION = re.compile(rf"[$#]?\{{\{{? ?({_IDENTIFIER}) ?\}}\}}?|\$([A-Za-z_]\w*)")
_COMMA = re.compile(rf",{_OPTIONAL_SPACE}")
_LIST_START = re.compile(r"\[\s*+")
_LIST_GAP = re.compile(r"\s*+,\s*+")
_INDENT = re.compile(r"[ \t]*+(?:- )?(?P<comment>#(?!define)|//|/?\*|--[ ]|;)?")
_BLOCK_START = re.compile(r"[|>][+-]?\r?\n(?P<indent> ++)")
_BLOCK = re.compile(
    r"(?P<indent> ++)(?P<lines>[^\r\n]*+(?:\r?\n(?P=indent)[^\r\n]*+)*+)"
)

# Patterns for which unquoted words count as literals. A word with no digits or symbols is usually a variable or prose.
_MATCH_NONE = re.compile(r"(?!)")
_MIXED_WORD = re.compile(r"(?!(?:[^\W\d]|[.-])++[!?]*+\Z)")
_MATCH_ANY = re.compile("")
# A line with only a name and one such word is a config setting. A capitalized word is more likely a type name.
_LAST_WORD = re.compile(r"[a-z]\w*+[ \t\r]*+$", re.MULTILINE)


@dataclass(eq=False)
class Constant:
    """A value represented by its literal spans, the constants it references, and the ``rest`` of its expression.

    The string is never materialized; only spans and summary statistics are stored.
    """

    literals: list[tuple[int, int]] = field(default_factory=list)
    parts: list["Constant"] = field(default_factory=list)
    rest: "Constant | None" = None
    chars: int = 0
    spaces: int = 0
    classes: int = 0

    def add_literal(self, text: str, start: int, end: int) -> None:
        literal = text[start:end]
        if literal and not _PLACEHOLDER.fullmatch(literal):
            self.literals.append((start, end))
            class_mask = sum(
                1 << index
                for index, pattern in enumerate(_CHARACTER_CLASS_PATTERNS)
                if pattern.search(literal)
            )
            self._grow(
                len(literal), len(_SPACE_AFTER_WORD.findall(literal)), class_mask
            )

    def add_part(self, part: "Constant | None") -> None:
        if part:
            self.parts.append(part)
            self._grow(part.chars, part.spaces, part.classes)

    def add_rest(self, rest: "Constant | None") -> None:
        if rest:
            self.rest = rest
            self._grow(rest.chars, rest.spaces, rest.classes)

    def _grow(self, char_count: int, space_count: int, class_mask: int) -> None:
        self.chars, self.spaces = min(self.chars + char_count, 1 << 30), min(
            self.spaces + space_count, 1 << 30
        )
        self.classes |= class_mask


class Lexer:
    """Single-pass lexer that tracks the latest value assigned to each name.

    Assignments are also matched inside strings, so several expressions can share the same trailing terms. The
    parsed remainder at each position is memoized to keep the running time linear in the length of the text.
    """

    def __init__(self, text: str):
        self._text = text
        self._known: dict[str, Constant] = {}
        self._rests: dict[int, tuple[Constant, int]] = {}
        self._indent = _INDENT.match(text)
        self._seen = 0
        self._lists_end = 0

    def assignments(self) -> Iterator[tuple[str, Constant]]:
        """Yield (name, value) pairs in source order. In ``a = b = value``, both names get the value."""
        chained_names, chain_end = [], None
        for target in _ASSIGNMENT_TARGET.finditer(self._text):
            if (line_break := self._text.rfind("\n", self._seen, target.start())) >= 0:
                self._indent = _INDENT.match(self._text, line_break + 1)
            self._seen = target.start()
            pairs = self._pairs(target)
            name, value = pairs[0]
            if target.start() != chain_end or target["operator"] != " = ":
                chained_names = []
            if value.chars:
                pairs += [(chained_name, value) for chained_name in chained_names]
            elif target["operator"] == " = ":
                chained_names.append(name)
                chain_end = target.end()
            self._known.update(
                pair
                for pair in pairs
                if not (self._indent["comment"] and pair[0] in self._known)
            )
            yield from pairs

    def _pairs(self, target: re.Match) -> list[tuple[str, Constant]]:
        group_name, start = target.lastgroup, target.end()
        match group_name:
            case "content" | "login":
                return [
                    (
                        target["element"] or "password",
                        self._string(*target.span(group_name), Constant()),
                    )
                ]
            case "several":
                return self._unpacked(_COMMA.split(target[group_name]), start)
            case "operator":
                values = self._listed(start) or [
                    self._block(target) or self._assigned(target)
                ]
                return [(target["name"], value) for value in values]
        unquoted_pattern = {
            "variable": _MATCH_ANY,
            "entry": _MIXED_WORD,
            "option": _MIXED_WORD,
        }.get(group_name, _MATCH_NONE)
        value = Constant()
        self._read_expression(start, unquoted_pattern, value)
        return [(target[group_name], value)]

    def _assigned(self, target: re.Match) -> Constant:
        name = target["name"]
        operator = target["operator"]
        value = Constant()
        if operator.strip() in ("+=", ".="):
            value.add_part(self._known.get(name))
        at_line_start = operator in ("=", ": ") and target.start() == self._indent.end()
        is_env_var = operator == "=" and name.isupper()
        is_setting = is_env_var or (
            at_line_start and _LAST_WORD.match(self._text, target.end())
        )
        self._read_expression(
            target.end(), _MATCH_ANY if is_setting else _MIXED_WORD, value
        )
        return value

    def _listed(self, position: int) -> list[Constant]:
        """Parse the elements of a list literal, unless it is inside a string in the previous list."""
        values = []
        delimiter = position >= self._lists_end and _LIST_START.match(
            self._text, position
        )
        while delimiter:
            values.append(Constant())
            self._lists_end = self._read_expression(
                delimiter.end(), _MATCH_NONE, values[-1]
            )
            delimiter = _LIST_GAP.match(self._text, self._lists_end)
        return values

    def _unpacked(self, names: list[str], position: int) -> list[tuple[str, Constant]]:
        """Parse tuple unpacking. A single value binds to the last name, since the line is then an argument list."""
        values = [Constant() for _ in names]
        for value in values:
            comma = _COMMA.match(
                self._text, self._read_expression(position, _MATCH_NONE, value)
            )
            if not comma:
                break
            position = comma.end()
        return list(zip(names, reversed(values) if value is values[0] else values))

    def _block(self, target: re.Match) -> Constant | None:
        """Parse a YAML block scalar, whose lines must be indented further than its key."""
        text = self._text
        header = _BLOCK_START.match(text, target.end())
        if not header or len(header["indent"]) < target.start() - text.rfind(
            "\n", 0, target.start()
        ):
            return None
        return self._string(
            *_BLOCK.match(text, header.start("indent")).span("lines"), Constant()
        )

    def _read_expression(
        self, position: int, unquoted_pattern: re.Pattern, value: Constant
    ) -> int:
        """Add the concatenated terms at ``position`` to ``value`` and return their end offset."""
        position, end = self._read_term(
            _VALUE_PREFIX.match(self._text, position).end(), unquoted_pattern, value
        )
        pending_terms, rest = {}, None
        while position is not None and position not in self._rests:
            pending_terms[position] = Constant()
            position, end = self._read_term(
                position, _MATCH_NONE, pending_terms[position]
            )
        if position is not None:
            rest, end = self._rests[position]
        for start, term in reversed(pending_terms.items()):
            term.add_rest(rest)
            rest, self._rests[start] = term, (term, end)
        value.add_rest(rest)
        return end

    def _read_term(
        self, position: int, unquoted_pattern: re.Pattern, value: Constant
    ) -> tuple[int | None, int]:
        """Add one term to ``value``. Return the start of the next concatenated term (or None) and this term's end."""
        text, bindings = self._text, self._known
        if not (term := _TERM.match(text, position)):
            return None, position
        if term["quote"]:
            self._string(*term.span("quoted"), value)
        elif term["variable"]:
            value.add_part(bindings.get(term["variable"]))
        elif all(map(bindings.get, names := term["bare"].split("+"))):
            for name in names:
                value.add_part(bindings[name])
        elif unquoted_pattern.match(term["bare"]):
            value.add_literal(text, position, position + len(term["bare"].rstrip(".")))
            return None, term.end()
        concat_match = _CONCAT_OPERATOR.match(text, term.end())
        return concat_match and concat_match.end(), term.end()

    def _string(self, start: int, end: int, value: Constant) -> Constant:
        """Add a string's literal segments and interpolated constants to ``value``."""
        for reference in _INTERPOLATION.finditer(self._text, start, end):
            if (
                reference[1]
                or reference[2] in self._known
                or reference.span() == (start, end)
            ):
                value.add_literal(self._text, start, reference.start())
                value.add_part(self._known.get(reference[1] or reference[2]))
                start = reference.end()
        value.add_literal(self._text, start, end)
        return value

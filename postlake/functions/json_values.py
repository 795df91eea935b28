"""Parse loosely typed JSON.

APIs may send a count as a number, a string or a boolean, and a missing key is not the same as a
null. ``from_json`` with a fixed schema loses these distinctions; Spark's variant type preserves them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import strip

NO_LENGTH_LIMIT = {"maxStringLen": str(2**31 - 1)}

_STRICT_SYNTAX_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_UNLIMITED_SIZE_OPTIONS = (
    _STRICT_SYNTAX_OPTIONS
    | NO_LENGTH_LIMIT
    | {"maxNumLen": str(2**31 - 1), "maxNestingDepth": str(2**31 - 1)}
)

# Variants are built recursively, so nesting far beyond the ``parse_json`` limit would crash the executor.
MAX_DEPTH = 1000
# Matches a bracket and everything up to the next bracket outside a string literal.
_BRACKET_SEGMENT_PATTERN = r'[\[\]{}](?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")*+'

# Falsy JSON values, as serialized by ``to_json``.
_FALSY = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

# Maps the first two characters of a ``schema_of_variant`` type name to the JSON type.
_JSON_TYPES = {
    "VO": "null",
    "BO": "boolean",
    "BI": "number",
    "DE": "number",
    "DO": "number",
    "ST": "string",
    "AR": "array",
    "OB": "object",
}


def with_json_object(df: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Parse ``text_col`` into the variant column ``output_col``; null unless it is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is
    wrapped in an array with its own hash as a sentinel second element, which the parser reaches only
    if there is no trailing content.

    ``parse_json`` also rejects very long strings and numbers and very deep nesting. Only rejected rows are
    reparsed with those limits lifted. These rows are kept, but values nested beyond ``MAX_DEPTH`` become null.
    """
    sentinel = F.xxhash64(text_col)
    wrapped_sql = f"'[' || {text_col} || ',' || xxhash64({text_col}) || ']'"
    # The parser skips fields missing from the schema, which validates their syntax without recursion.
    syntax_check = F.from_json(
        F.expr(f"""'{{"all":' || {wrapped_sql} || ',"valid":true}}'"""),
        "valid boolean",
        _UNLIMITED_SIZE_OPTIONS,
    )
    fallback = F.when(
        syntax_check.valid,
        F.from_json(
            _truncate_nesting(wrapped_sql), "array<variant>", _UNLIMITED_SIZE_OPTIONS
        ).cast("variant"),
    )
    parsed = F.when(
        F.regexp_like(text_col, F.lit(r"\A\s*\{")),
        F.coalesce(F.try_parse_json(F.expr(wrapped_sql)), fallback),
    )
    is_fully_parsed = F.try_variant_get(output_col, "$[1]", "bigint") == sentinel
    return with_column_evaluated_once(df, output_col, parsed).withColumn(
        output_col, F.when(is_fully_parsed, json_value(output_col, "$[0]"))
    )


def _truncate_nesting(json_sql: str) -> Column:
    """Replace arrays and objects nested beyond ``MAX_DEPTH`` with null.

    ``json_sql`` is a SQL expression that yields valid JSON. A bracket's depth is derived from its index
    among all brackets and its index among those of the same kind (opening or closing).
    """
    segments = f"transform(regexp_extract_all({json_sql}, r'{_BRACKET_SEGMENT_PATTERN}', 0), (text, place) -> struct(place, text))"

    def truncate_segments(brackets: str, depth: str, boundary_text: str) -> str:
        text = f"CASE WHEN {depth} <= {MAX_DEPTH} THEN piece.text WHEN {depth} = {MAX_DEPTH + 1} THEN {boundary_text} END"
        matching_segments = (
            f"filter({segments}, piece -> contains('{brackets}', left(piece.text, 1)))"
        )
        return f"transform({matching_segments}, (piece, rank) -> named_struct('place', piece.place, 'text', {text}))"

    opening = truncate_segments("[{", "2 * rank + 1 - piece.place", "'null'")
    closing = truncate_segments("]}", "piece.place - 2 * rank", "substr(piece.text, 2)")
    return F.expr(f"array_join(sort_array({opening} || {closing}).text, '')")


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a generator, which, unlike a projection, is not inlined into downstream filters."""
    return df.withColumn(name, F.explode(F.array(value)))


def json_value(document: Column | str, path: str) -> Column:
    return F.try_variant_get(document, path, "variant")


def json_text(document: Column | str, path: str) -> Column:
    """Return the value as a string, or null if it is missing or a JSON null."""
    return F.try_variant_get(document, path, "string")


def json_elements(document: Column | str, path: str) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return F.try_variant_get(document, path, "array<variant>")


def json_members(document: Column | str, path: str) -> Column:
    """Return a JSON object as a map, or null for any other type."""
    return F.try_variant_get(document, path, "map<string,variant>")


def json_type(value: Column | str) -> Column:
    """Return the JSON type: ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    type_names = F.str_to_map(F.lit(",".join(map(":".join, _JSON_TYPES.items()))))
    return F.try_element_at(type_names, F.substring(F.schema_of_variant(value), 1, 2))


def json_number(document: Column | str, path: str) -> Column:
    """Return a JSON number as a variant, or null for any other type, including numeric strings."""
    value = json_value(document, path)
    return F.when(json_type(value) == "number", value)


def json_count(
    document: Column | str, path: str, digit_strings: bool = False
) -> Column:
    """Cast the value to bigint. Booleans become 0 or 1, numbers are truncated, and other types or overflow give null.

    With ``digit_strings``, unsigned digit strings are also accepted, ignoring surrounding whitespace.
    """
    value = json_value(document, path)
    variant_type = F.schema_of_variant(value)
    long_value = value.try_cast("bigint")
    # The cast clamps the double 2^63 to the maximum long. No double equals that value, so it indicates overflow.
    count = F.when(
        variant_type == "DOUBLE", F.nullif(long_value, F.lit(2**63 - 1))
    ).when(variant_type != "STRING", long_value)
    if not digit_strings:
        return count
    digits = F.regexp_substr(strip(json_text(document, path)), F.lit(r"\A[0-9]+\z"))
    return count.otherwise(digits.try_cast("bigint"))


def json_flag(document: Column | str, path: str) -> Column:
    """Return the value's truthiness, or null if the key is missing. JSON null, false, zero and empty values are falsy."""
    return ~F.to_json(json_value(document, path)).isin(*_FALSY)

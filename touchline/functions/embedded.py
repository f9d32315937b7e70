"""Extract and parse JSON embedded as escaped string literals in HTML script elements."""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    from_json,
    get,
    instr,
    lit,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring_index,
    when,
    xxhash64,
)

from touchline.functions.columns import ColumnOrName, any_of, bind

LITERAL_OPEN, LITERAL_CLOSE = "('", "')"

# Comments and unclosed scripts are matched only so they can be skipped. The capture group starts at
# the opening tag's ">" to distinguish an empty script from those. The pattern never backtracks.
_COMMENT = r"!--.*?(?:-->|\z)"
_OPENING_TAG = r"""script(?=[\s/>])(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_CLOSING_TAG = r"/script(?:[\s/][^>]*+)?+>"
_BODY = rf"(?>[^<]*)(?:<(?!{_CLOSING_TAG})(?>[^<]*))*+"
_SCRIPT = rf"(?is)<(?:{_COMMENT}|{_OPENING_TAG}(?:(>{_BODY})<{_CLOSING_TAG}|.*+))"

# Escapes that the JSON parser accepts but decodes incorrectly, mapped to the resulting character.
_ESCAPE_REPLACEMENTS = {r"\\x": "\\", r"\b": "\b", r"\f": "\f", r"\/": "/"}
_INVALID_ESCAPE = r"""\\(?!x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|['"nrt])"""

# Each match resumes where the last ended and consumes whole strings, so it never starts inside one.
_JSON_STRING = r'"(?:(?>[^"\\]+)|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_UNQUOTED_NUMBER = (
    rf'\G((?:{_JSON_STRING}|(?>[^":]+)|:(?!\s*+[-0-9]))*+:\s*+)({_JSON_NUMBER})'
)
_UNQUOTED_NUMBER_PRECHECK = r":\s*+[-0-9]"

_MAX_STRING_LENGTH_OPTIONS = {"maxStringLen": str(2**31 - 1)}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    **_MAX_STRING_LENGTH_OPTIONS,
}


def extract_scripts(html: ColumnOrName) -> Column:
    """Return one string per closed script element outside comments, in document order."""
    return array_remove(regexp_extract_all(html, lit(_SCRIPT), 1), "")


def script_payload(script: Column) -> Column:
    """Return the unescaped text between a script's first ``('`` and first ``')``, or null."""

    def extract_literal(prefix: Column) -> Column:
        start = instr(prefix, LITERAL_OPEN)
        return when(start > 0, substr(prefix, start + len(LITERAL_OPEN)))

    prefix = when(
        script.contains(LITERAL_CLOSE), substring_index(script, LITERAL_CLOSE, 1)
    )
    return unescape(bind(prefix, extract_literal))


def unescape(literal: Column) -> Column:
    r"""Decode ``\xNN``, ``\uNNNN``, ``\\``, ``\'``, ``\"``, ``\n``, ``\r`` and ``\t`` once.

    Other backslashes and raw non-ASCII text are preserved. The literal is rewritten as a JSON
    string so that Spark's JSON parser does the decoding.
    """

    def apply_fallback(text: Column, decoded: Column) -> Column:
        # Re-escaping takes five passes and is rarely needed. Check for the decoded character first:
        # it is rare, so it is faster to search for than an escape when every sixth character is a
        # backslash.
        error_checks = (
            decoded.contains(c) & text.contains(escape)
            for escape, c in _ESCAPE_REPLACEMENTS.items()
        )
        fast_path_result = when(~text.contains('"') & ~any_of(error_checks), decoded)
        return coalesce(fast_path_result, _read_as_json_string(_escape_for_json(text)))

    return bind(
        literal,
        lambda text: bind(_read_as_json_string(text), partial(apply_fallback, text)),
    )


def _escape_for_json(literal: Column) -> Column:
    """Escape sequences that the JSON parser would misinterpret or reject."""
    text = replace(literal, lit("\\\\"), lit("\\u005C"))
    text = regexp_replace(text, _INVALID_ESCAPE, r"\\u005C")
    for escape, replacement in ((r"\'", "'"), (r"\"", '"'), ('"', r"\"")):
        text = replace(text, lit(escape), lit(replacement))
    return text


def _read_as_json_string(literal: Column) -> Column:
    quoted = concat(lit('["'), replace(literal, lit(r"\x"), lit(r"\u00")), lit('"]'))
    options = {"allowUnquotedControlChars": "true", **_MAX_STRING_LENGTH_OPTIONS}
    return get(from_json(quoted, "array<string>", options), 0)


def quote_numbers(json: Column) -> Column:
    """Quote numeric values in JSON objects so that parsing preserves their exact text."""
    quoted = regexp_replace(json, _NEXT_UNQUOTED_NUMBER, '$1"$2"')
    return when(json.rlike(_UNQUOTED_NUMBER_PRECHECK), quoted).otherwise(json)


def parse_json(json: Column, data_type: str) -> Column:
    """Parse the entire JSON string as ``data_type``, or return null.

    ``from_json`` alone ignores trailing text and returns partial results on a schema mismatch.
    To detect both, the text is parsed as the first entry of a map that must have exactly two.
    Their keys are derived from the text's own hash, so injected JSON cannot forge them.
    """

    def hash_and_parse(text: Column) -> Column:
        return bind(F.hex(xxhash64(text)), partial(parse_in_envelope, text))

    def parse_in_envelope(text: Column, text_hash: Column) -> Column:
        value_key = concat(lit("<"), text_hash)
        sentinel_key = concat(text_hash, lit(">"))
        parts = ['{"sealed":{"', value_key, '":', text, ',"', sentinel_key, '":null}}']
        schema = f"sealed map<string,{data_type}>, corrupt string"

        def unwrap(parsed: Column) -> Column:
            has_expected_keys = map_keys(parsed["sealed"]) == array(
                value_key, sentinel_key
            )
            return when(
                has_expected_keys & parsed["corrupt"].isNull(),
                parsed["sealed"][value_key],
            )

        return bind(
            from_json(concat(*map(lit, parts)), schema, _STRICT_JSON_OPTIONS), unwrap
        )

    return bind(json, hash_and_parse)

"""Parse loosely typed JSON without failing the job on bad input.

Devices send numeric strings, nulls, free text and double-encoded documents, and the operators
handle each case differently. Objects are therefore parsed into a map from each key to the
*JSON text* of its value. This keeps the cases distinct: a missing key is SQL null, a JSON null is
``null``, a number is ``7`` and a string is ``"7"``. The converters at the end of this module
take that JSON text as input.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    get,
    lit,
    ltrim,
    map_entries,
    map_from_entries,
    map_values,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from pulselake.functions.columns import bind, lookup

_KIND_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_BOOLEAN_NUMBERS = {"true": 1.0, "false": 0.0}

_PLAIN_SCALAR = r'(?:-?(?:0|[1-9]\d*+)(?:\.\d++)?|"\w*+"|true|false|null)'
_SMALL_OBJECT = (
    rf'\A\{{"(\w++)": ?{_PLAIN_SCALAR}(?:, ?"(?!\1")\w++": ?{_PLAIN_SCALAR})?\}}\z'
)
_DECIMAL_TEXT = r'\A" *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *"\z'
_INTEGER_TEXT = r'\A" *[+-]?\d++ *"\z'
_HUGE_NUMBER = r"[eE]\+?\d{3}|(?<!\d)\d{210}"
_BLANK = r'\A(?:-?0(?:\.0+)?|null|false|""|\[\]|\{\})\z'
_STRING_REST = r'((?:[^"\\]++|\\.)*+")'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse(text: Column, as_type: str = "variant") -> Column:
    """Parse strict JSON as ``as_type``; return null if it is malformed or of another type.

    Spark's parser also rejects duplicate keys and nesting a thousand levels deep;
    ``payload_audit.find_unparseable_payloads`` lists the affected payloads. The parser ignores
    trailing content after the first value, so the text is wrapped in an array with its own hash
    appended as a sentinel. The sentinel is the second item only if the text was exactly one value.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    return bind(
        wrapped,
        lambda items: when(
            try_variant_get(items, "$[1]", "bigint") == sentinel,
            try_variant_get(items, "$[0]", as_type),
        ),
    )


def compact(text: Column) -> Column:
    """Minify raw JSON into the form the converters expect; return null if it is malformed."""
    minified = restore_overflowed_numbers(to_json(parse(text)), may_overflow(text))
    return when(text.rlike(rf"\A{_PLAIN_SCALAR}\z"), text).otherwise(minified)


def may_overflow(text: Column) -> Column:
    """Return whether raw JSON has no literal "Infinity" and may overflow a double.

    The search for large numbers is only needed when Unicode escapes could encode "Infinity".
    """
    return ~text.contains("Infinity") & (
        ~text.contains("\\u00") | text.rlike(_HUGE_NUMBER)
    )


def restore_overflowed_numbers(serialized: Column, has_overflow: Column) -> Column:
    """Convert the "Infinity" strings that Spark writes for overflowed doubles back to numbers."""
    positive = when(has_overflow, '"Infinity"').otherwise("")
    negative = when(has_overflow, '"-Infinity"').otherwise("")
    return replace(replace(serialized, positive, lit("1e999")), negative, lit("-1e999"))


def is_quoted(text: Column) -> Column:
    """Return whether raw JSON starts with a double quote, ignoring leading whitespace."""
    return text.rlike(r'\A\s*"')


def unwrap_double_encoded(text: Column) -> Column:
    """Undo double encoding: decode a JSON string and return any other text unchanged."""
    return when(is_quoted(text), parse(text, "string")).otherwise(text)


def decoded(text: Column, *, repeats: bool = False) -> Column:
    """Unwrap any double encoding and return the minified JSON.

    With ``repeats``, a container with duplicate keys at any depth keeps its original formatting.
    """

    def compact_or_keep_raw(content: Column) -> Column:
        raw_json = when(
            _may_have_duplicate_keys(content), regexp_replace(content, r"\A\s+", "")
        )
        return coalesce(compact(content), raw_json)

    return bind(
        unwrap_double_encoded(text), compact_or_keep_raw if repeats else compact
    )


def members(text: Column, *, unwrap: bool = False, repeats: bool = False) -> Column:
    """Parse an object into a map of key to JSON text; return null if it is not a valid object.

    With ``unwrap``, double-encoded objects are accepted. With ``repeats``, duplicate keys are
    accepted at any depth, and the last value for each key is kept.

    About 90% of readings look like ``{"value": 61}`` or ``{"steps": 0, "level": "idle"}``. A fast
    path splits these on delimiters, which is much cheaper than creating a JSON parser per row.
    """
    first = _split_member(substring_index(text, ",", 1))
    second = _split_member(substring_index(text, ",", -1))
    fast_path = when(text.contains(","), create_map(*first, *second)).otherwise(
        create_map(*_split_member(text))
    )
    parser = _parse_with_duplicate_keys if repeats else _parse_members
    parsed = bind(unwrap_double_encoded(text), parser) if unwrap else parser(text)
    return when(text.rlike(_SMALL_OBJECT), fast_path).otherwise(parsed)


# Cached because building the expression takes over a thousand JVM calls, and most jobs need it.
@cache
def reading_members(*, unwrap: bool = False) -> Column:
    """The :func:`members` of a row's ``value_json``, where the last of a repeated name counts.

    Validation, daily metrics, rollups and charts share this, so the number judged is the one used.
    """
    return members(col("value_json"), unwrap=unwrap, repeats=True)


def _may_have_duplicate_keys(text: Column) -> Column:
    """Whether raw text has room for a repeated name, and is one valid value if that is allowed."""
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    is_single_value = (
        get(from_json(wrapped, "array<string>", _STRICT_JSON), 1) == sentinel
    )
    return text.contains("{") & text.contains(",") & is_single_value


def _parse_with_duplicate_keys(text: Column) -> Column:
    """Where :func:`parse` refuses an object, read it with the parser that allows repeated names.

    That one gives a string without its quotes, like a number. So each string is first marked with
    an escaped quote at its start.
    """
    marked = regexp_replace(text, f'"{_STRING_REST}', r'"\\"$1')
    entries = map_entries(from_json(marked, "map<string,string>", _STRICT_JSON))

    def strip_markers(entry: Column) -> Column:
        value = restore_overflowed_numbers(
            coalesce(entry["value"], lit("null")), may_overflow(text)
        )
        string_json = to_json(substr(value, lit(2)).cast("variant"))
        non_string_json = regexp_replace(value, rf'"\\"{_STRING_REST}', '"$1')
        key = substr(entry["key"], lit(2))
        return struct(
            key, when(value.startswith('"'), string_json).otherwise(non_string_json)
        )

    def deduplicate_keys(pairs: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~array_contains(
                F.slice(pairs["key"], index + 2, size(pairs)), entry["key"]
            )

        return map_from_entries(
            transform(F.filter(pairs, is_last_occurrence), strip_markers)
        )

    fallback = when(_may_have_duplicate_keys(text), bind(entries, deduplicate_keys))
    return coalesce(_parse_members(text), fallback)


def _split_member(text: Column) -> tuple[Column, Column]:
    key = substring_index(substring_index(text, '"', 2), '"', -1)
    value = ltrim(substring_index(substring_index(text, ":", -1), "}", 1))
    return key, value


def _parse_members(text: Column) -> Column:
    variant_map = when(text.contains("{"), parse(text, "map<string,variant>"))
    return bind(
        may_overflow(text),
        lambda has_overflow: transform_values(
            variant_map,
            lambda _, value: restore_overflowed_numbers(to_json(value), has_overflow),
        ),
    )


def single_member_object(key: Column, value: Column) -> Column:
    """Serialize ``key`` and a variant ``value`` as a single-member JSON object."""
    return to_json(create_map(key, value))


def kind(value: Column) -> Column:
    """Return the type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    type_name = lookup(_KIND_BY_FIRST_CHARACTER, substring(value, 1, 1))
    return when(is_number(value), "number").otherwise(type_name)


def is_number(value: Column) -> Column:
    """Return whether the value is a JSON number."""
    return lit("-0123456789").contains(substring(value, 1, 1))


def is_container(value: Column) -> Column:
    """Return whether the value is an object or an array."""
    return substring(value, 1, 1).isin("{", "[")


def has_content(value: Column) -> Column:
    """Return whether the value is truthy: not null, false, zero or empty."""
    return ~value.rlike(_BLANK)


def nullify_json_null(value: Column) -> Column:
    """Convert a JSON null to SQL null."""
    return when(value != "null", value)


def number(value: Column) -> Column:
    """Cast a JSON number to double; return null for other types."""
    return when(is_number(value), value.cast("double"))


def string(value: Column) -> Column:
    """Decode a JSON string; return null for other types."""
    return when(
        value.startswith('"'), try_variant_get(try_parse_json(value), "$", "string")
    )


def number_or_boolean(value: Column) -> Column:
    """Cast a JSON number or boolean (as 1 or 0) to double."""
    return coalesce(number(value), lookup(_BOOLEAN_NUMBERS, value))


def number_or_text(value: Column) -> Column:
    """Cast a JSON number or decimal string to double."""
    return coalesce(number(value), _parse_quoted_number(value, _DECIMAL_TEXT))


def any_number(value: Column) -> Column:
    """Cast a JSON number, boolean (as 1 or 0) or decimal string to double."""
    return coalesce(
        number_or_boolean(value), _parse_quoted_number(value, _DECIMAL_TEXT)
    )


def any_count(value: Column) -> Column:
    """Like :func:`any_number`, except that strings must represent integers."""
    return coalesce(
        number_or_boolean(value), _parse_quoted_number(value, _INTEGER_TEXT)
    )


def _parse_quoted_number(value: Column, pattern: str) -> Column:
    return when(value.rlike(pattern), replace(value, lit('"')).cast("double"))


def lone_number(text: Column) -> Column:
    """Return a raw JSON object's numeric member if it has exactly one, otherwise null."""
    numbers = F.filter(map_values(members(text)), is_number)
    return bind(
        numbers, lambda values: when(size(values) == 1, values[0].cast("double"))
    )

"""Type-aware parsing of loosely typed JSON.

Feeds may send the same field as a number, a string or null, or omit it, and any nested value may have
an unexpected structure. `from_json` would lose those type distinctions and drop the siblings of a
mismatched value. Instead, `parse_document` tags the scalars, documents are parsed one level at a time,
and every value is a string that encodes its JSON type:

    |text    string             1.50|    number literal     true|  false|  null|
    {...}    unparsed object    [...]    unparsed array     SQL null: missing field

VARIANT is not suitable: it sorts fields, reformats numbers and, in Spark 4.1, decodes text with the
JVM's default charset, which corrupts Korean text on a cluster with the POSIX locale.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    concat,
    element_at,
    from_json,
    get,
    lit,
    map_entries,
    nullifzero,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
    transform,
    when,
)

from vitrine.functions.arrays import evaluate_once

_JSON_INTEGER = r"-?(?:0|[1-9]\d*)"
_JSON_NUMBER = _JSON_INTEGER + r"(?:\.\d+)?(?:[eE][+-]?\d+)?"
_LENIENT_INTEGER = r"(?U:\s*[+-]?[0-9]+\s*)"
_LENIENT_NUMBER = r"\s*[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_SCALAR = rf'"(?<!\\")({_STRING_BODY})"|((?>{_JSON_NUMBER}|true|false|null))(?!\s*:)'
_MARKED_SCALAR = rf'(")\|({_STRING_BODY}")|"([^"|]++)\|"'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_TYPES_BY_FIRST_CHARACTER = {
    "|": "string",
    "{": "object",
    "[": "array",
    "n": "null",
    "t": "boolean",
    "f": "boolean",
}


def parse_document(json_text: Column) -> Column:
    """Parse text into a tagged value, returning null unless it is exactly one complete JSON value.

    Spark ignores content after the first value, so the text is wrapped in an array with a sentinel 0.
    Tagged text has no unquoted numbers, so the second element is 0 only if there is no trailing content.
    """
    wrapped = concat(
        lit("["), regexp_replace(json_text, _SCALAR, '"$2|$1"'), lit(",0]")
    )
    return evaluate_once(
        from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS),
        lambda parsed: when(get(parsed, 1) == "0", parsed[0]),
    )


def to_json(container: Column) -> Column:
    """Serialize a tagged object or array to plain JSON, preserving field order and unescaping Unicode."""
    untagged = regexp_replace(container, _MARKED_SCALAR, "$1$2$3")
    # Only surrogate pairs (e.g. emoji) are still escaped. Decode them by JSON-encoding all but those escapes and reparsing.
    quoted = regexp_replace(
        F.to_json(array(untagged)), r"\\(\\uD[89AB]\w\w)\\(\\uD[C-F]\w\w)", "$1$2"
    )
    return from_json(quoted, "array<string>")[0]


def is_object(value: Column) -> Column:
    return value.startswith("{")


def is_array(value: Column) -> Column:
    return value.startswith("[")


def is_empty(value: Column) -> Column:
    """Check whether a value is missing, null, "", {} or []."""
    return value.isNull() | value.isin("null|", "|", "{}", "[]")


def type_name(value: Column) -> Column:
    """Return the JSON type name: null, boolean, number, string, array or object."""
    type_cases = (
        when(value.startswith(prefix), name)
        for prefix, name in _TYPES_BY_FIRST_CHARACTER.items()
    )
    return coalesce(*type_cases, lit("number"))


def members(value: Column, *field_names: str) -> Column:
    """Extract the given fields of an object as a struct, or return null for non-objects."""
    tagged_fields, untagged_fields = (
        ",".join(f"`{prefix}{name}`:string" for name in field_names)
        for prefix in ("|", "")
    )
    return from_json(when(is_object(value), value), f"struct<{tagged_fields}>").cast(
        f"struct<{untagged_fields}>"
    )


def entries(value: Column) -> Column:
    """Return an object's (key, value) pairs in document order, or null for non-objects.

    Keys are tagged; decode them with `string`. A duplicate key keeps its first position and its last value.
    """

    def deduplicate_keys(pairs: Column) -> Column:
        keys = array_distinct(pairs["key"])
        deduplicated = transform(
            keys,
            lambda key: element_at(
                F.filter(pairs, lambda pair: pair["key"] == key), -1
            ),
        )
        return when(array_size(keys) < array_size(pairs), deduplicated).otherwise(pairs)

    return evaluate_once(
        map_entries(from_json(when(is_object(value), value), "map<string,string>")),
        deduplicate_keys,
    )


def elements(value: Column) -> Column:
    """Return the elements of an array, or null for non-arrays."""
    return from_json(when(is_array(value), value), "array<string>")


def string(value: Column) -> Column:
    """Decode a tagged string, or return null for non-strings."""
    return when(value.startswith("|"), substr(value, lit(2)))


def _parse_number(
    value: Column, data_type: str, quoted: str | None = None, bare: str | None = None
) -> Column:
    """Cast a string matching the `quoted` regex or a number matching the `bare` regex to `data_type`."""
    patterns = [
        pattern
        for pattern in (quoted and rf"\|{quoted}", bare and rf"{bare}\|")
        if pattern
    ]
    return when(
        value.rlike(rf"^(?:{'|'.join(patterns)})\z"),
        regexp_extract(value, r"[-+.\deE]+", 0).try_cast(data_type),
    )


def text(value: Column, missing: str | None = "") -> Column:
    """Convert a scalar to text, preserving number formatting. Return null for JSON null, objects and arrays."""
    is_literal = value.endswith("|") & (value != "null|")
    return (
        string(value)
        .when(is_literal, substring_index(value, "|", 1))
        .when(value.isNull(), missing)
    )


def identifier(value: Column) -> Column:
    """Return a non-empty string or non-zero integer as text, or null for any other value."""
    return when(value.rlike(r"(?s)^(?:\|.|-?[1-9]\d*\|)"), text(value))


def rank(value: Column) -> Column:
    """Parse a quoted integer or truncate an unquoted number. An unquoted 0 means unranked and returns null."""
    truncated = nullifzero(_parse_number(value, "double", bare=_JSON_NUMBER)).try_cast(
        "int"
    )
    return coalesce(truncated, _parse_number(value, "int", quoted=_LENIENT_INTEGER))


def measurement(value: Column) -> Column:
    """Parse a quoted or unquoted number. An unquoted 0 means not measured and returns null."""
    unquoted_number = nullifzero(_parse_number(value, "double", bare=_JSON_NUMBER))
    return coalesce(
        unquoted_number, _parse_number(value, "double", quoted=_LENIENT_NUMBER)
    )


def amount(value: Column) -> Column:
    """Parse a monetary amount from a quoted or unquoted integer, returning null for any other value."""
    return _parse_number(value, "int", quoted=_JSON_INTEGER, bare=_JSON_INTEGER)


def percentage(value: Column) -> Column:
    """Parse a quoted or unquoted JSON number, returning null for any other value."""
    return _parse_number(value, "double", quoted=_JSON_NUMBER, bare=_JSON_NUMBER)


def zero_if_missing(value: Column) -> Column:
    return coalesce(value, lit("0|"))

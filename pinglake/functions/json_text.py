"""Strict parsing of JSON objects whose members may have any type.

`parse_object` is the fast path for objects that match a schema. Other objects must be parsed with
string-typed members, which would make ``200`` and ``"200"`` indistinguishable. String values are
therefore *tagged* with a leading space before parsing. No other JSON value starts with a space, so
functions that take a ``tagged`` value can use it to recover the original type.

The ``parse_`` functions reject trailing content, which Spark's parser would ignore. Store their
results in separate columns so that each input is parsed only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    from_json,
    json_array_length,
    json_object_keys,
    lit,
    map_entries,
    octet_length,
    regexp_replace,
    replace,
    reverse,
    rtrim,
    size,
    substr,
    substring,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from pinglake.functions.columns import ColumnOrName, as_column
from pinglake.schemas import build_schema

_STRING_TAG = " "
_CORRUPT_RECORD_COLUMN = "_misfit"
_WHITE_SPACE = " \t\n\r"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Patterns for a JSON string without escapes, and for a short JSON number without an exponent.
_SIMPLE_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_SIMPLE_NUMBER_PATTERN = r"-?(?:0|[1-9]\d{0,20}+)(?:\.\d{1,20}+)?"


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return try_validate_utf8(as_column(data).cast("string"))


def matches_schema_fast(text: ColumnOrName, schema: StructType) -> Column:
    """Check by regex that a JSON object has exactly the schema's string and numeric fields.

    Much cheaper than parsing, but returns false for any other field order, spacing or notation.
    """
    member_patterns = (
        f'"{field.name}": ?{_SIMPLE_STRING_PATTERN if field.dataType == StringType() else _SIMPLE_NUMBER_PATTERN}'
        for field in schema
    )
    return as_column(text).rlike(r"\A\{" + ", ?".join(member_patterns) + r"\}\z")


def parse_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse the members declared in ``schema``. String fields accept any value as JSON text."""
    text = as_column(text)
    parsed = from_json(
        text,
        build_schema(schema, **{_CORRUPT_RECORD_COLUMN: StringType()}),
        _STRICT_JSON_OPTIONS,
    )
    return when(_has_no_trailing_content(text), parsed)


def parse_tagged(text: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Parse the named members as tagged values with `parse_object`, accepting any JSON object."""
    return parse_object(
        _tag_strings(text), build_schema(**dict.fromkeys(field_names, StringType()))
    )


def parse_members(text: ColumnOrName) -> Column:
    """Return top-level members in order as ``key`` and tagged ``value``; null if not an object."""
    members = map_entries(
        from_json(_tag_strings(text), "map<string, string>", _STRICT_JSON_OPTIONS)
    )
    return when(_has_no_trailing_content(as_column(text)), members)


def is_valid_object(parsed: Column) -> Column:
    """Return whether the input was exactly one valid JSON object matching the declared types."""
    return parsed.isNotNull() & get_corrupt_record(parsed).isNull()


def get_corrupt_record(parsed: Column) -> Column:
    """Return the input text if any part of it failed to parse, otherwise null."""
    return parsed[_CORRUPT_RECORD_COLUMN]


def get_member(parsed: Column, name: str) -> Column:
    """Return a member's last value; null if it is missing, JSON null or in a corrupt record."""
    return when(get_corrupt_record(parsed).isNull(), parsed[name])


def deduplicate_members(members: Column) -> Column:
    """Deduplicate members by ``key``, keeping the last occurrence."""
    keys = members["key"]
    deduplicated = F.filter(
        members,
        lambda entry, index: array_position(reverse(keys), entry.key)
        == size(keys) - index,
    )
    return when(size(array_distinct(keys)) == size(keys), members).otherwise(
        deduplicated
    )


def is_string(tagged: Column) -> Column:
    """Return whether the value is a JSON string."""
    return tagged.startswith(_STRING_TAG)


def json_type(tagged: Column) -> Column:
    """Return the type: ``null``, ``string``, ``object``, ``array``, ``boolean`` or ``number``."""
    return (
        when(tagged.isNull(), "null")
        .when(is_string(tagged), "string")
        .when(tagged.startswith("{"), "object")
        .when(tagged.startswith("["), "array")
        .when(tagged.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_text(tagged: Column) -> Column:
    """Return a string's untagged content, or any other value as compact JSON text."""
    content = substr(tagged, lit(len(_STRING_TAG) + 1))
    without_nested_tags = replace(tagged, lit(f'":"{_STRING_TAG}'), lit('":"'))
    return when(is_string(tagged), content).otherwise(without_nested_tags)


def as_type(tagged: Column, data_type: DataType) -> Column:
    """Cast a tagged value to ``data_type``, returning null on a type mismatch or failed cast."""
    if isinstance(data_type, StringType):
        return as_text(tagged)
    if isinstance(data_type, NumericType):
        # The parser renders a number that overflows a double as a quoted Infinity.
        return when(~is_string(tagged), replace(tagged, lit('"'))).try_cast(data_type)
    raise TypeError(f"JSON members cannot be read as {data_type.simpleString()}")


def _tag_strings(text: ColumnOrName) -> Column:
    # A match that starts inside a string can only end at its closing quote, so the space is harmless.
    return regexp_replace(text, r':\s*+"', f"$0{_STRING_TAG}")


def _has_no_trailing_content(text: Column) -> Column:
    """Return whether only whitespace follows the leading JSON object.

    The fast path checks that the only closing brace comes last. Otherwise the text must parse as a
    single value inside both an array and an object, which rules out trailing content.
    """
    trimmed = when(text.endswith("}"), text).otherwise(rtrim(text, lit(_WHITE_SPACE)))
    # Slice as binary to avoid the cost of counting characters.
    without_last_byte = substring(
        trimmed.cast("binary"), lit(1), octet_length(trimmed) - 1
    )
    is_flat_object = trimmed.endswith("}") & ~without_last_byte.cast("string").contains(
        "}"
    )
    parses_in_array = json_array_length(concat(lit("["), text, lit("]"))) == 1
    parses_in_object = json_object_keys(concat(lit('{"":'), text, lit("}"))).isNotNull()
    return is_flat_object | (parses_in_array & parses_in_object)

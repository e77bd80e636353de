"""Strict parsing of JSON objects.

On its own, ``from_json`` ignores trailing text and does not distinguish the number ``2.5`` from the
string ``"2.5"``. Prefixing every string with a tag before parsing fixes both: a value's first
character identifies its type, and an untagged sentinel confirms that there is no trailing text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from foldcensus.functions.arrays import bind

_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_TAG = "s"
_END_KEY = "end"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_members(text: Column) -> Column:
    """Parse the top-level members into ``(key, type, text)``, preserving order and duplicate keys.

    The ``text`` field is the decoded value for strings and null for other types. The result is null
    unless the input is exactly one strictly valid JSON object.
    """
    tagged_json = regexp_replace(text, _STRING_TOKEN, f'"{_STRING_TAG}$1')
    wrapped_json = concat(lit("["), tagged_json, lit(f',{{"{_END_KEY}":null}}]'))
    return bind(
        from_json(wrapped_json, "ARRAY<MAP<STRING, STRING>>", _STRICT),
        lambda objects: when(
            array_contains(map_keys(get(objects, 1)), _END_KEY),
            transform(map_entries(get(objects, 0)), _parse_member),
        ),
    )


def _parse_member(entry: Column) -> Column:
    value = entry["value"]
    is_string = value.startswith(_STRING_TAG)
    json_type = (
        when(value.isNull(), "null")
        .when(is_string, "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
    return struct(
        substr(entry["key"], lit(2)).alias("key"),
        json_type.alias("type"),
        when(is_string, substr(value, lit(2))).alias("text"),
    )


def last_member(members: Column, key: Column | str) -> Column:
    """Look up ``key``, resolving duplicates to the last member. Return null if it is absent."""
    return try_element_at(
        F.filter(members, lambda member: member["key"] == key), lit(-1)
    )

"""Parse and format structure search output: one tab-separated line per hit."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from foldcensus.functions.arrays import bind
from foldcensus.functions.json_objects import json_members, last_member
from foldcensus.functions.text import decimal_number, lines
from foldcensus.functions.values import label

# Field indexes of the confidence score and JSON metadata, and the metadata key for the family.
PLDDT_FIELD = 3
METADATA_FIELD = 15
FAMILY_KEY = "cath"

# Header for exported files. Readers ignore it and access fields by position.
FIELD_NAMES = (
    "domain range cut_conf plddt rank target score domain_len target_len aligned identity "
    "tm_domain tm_target tm_score rmsd metadata"
).split()
HEADER = "\t".join(FIELD_NAMES) + "\n"

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_RAW_FIELD = rf'\t((?:"{_INSIDE_QUOTES}"?)?+[^\t]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'

# Nearly every line is *plain* and takes the fast path: sixteen unquoted fields, a decimal pLDDT,
# and a flat metadata object of unescaped strings and simple numbers with the family key first.
_PLAIN_FIELD = r'[^\t"]*+\t'
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_VALUE = rf"(?:{_PLAIN_STRING}|(?:0|[1-9][0-9]{{0,9}}+)(?:\.[0-9]{{1,20}}+)?+)"
_PLAIN_LINE = (
    rf"\A{_PLAIN_FIELD * PLDDT_FIELD} *+[0-9]{{1,3}}+\.?+[0-9]{{0,20}}+\t"
    rf"{_PLAIN_FIELD * (METADATA_FIELD - PLDDT_FIELD - 1)}"
    rf'\{{ ?+"{FAMILY_KEY}": ?+{_PLAIN_STRING}'
    rf'(?:, ?+(?!"{FAMILY_KEY}"){_PLAIN_STRING}: ?+{_PLAIN_VALUE})*+ ?+\}}\z'
)


def raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Tabs inside quoted fields are not delimiters."""
    has_quoted_field = line.startswith('"') | line.contains('\t"')
    quote_aware_fields = regexp_extract_all(concat(lit("\t"), line), lit(_RAW_FIELD), 1)
    return when(has_quoted_field, quote_aware_fields).otherwise(split(line, "\t"))


def field(fields: Column, index: int) -> Column:
    """Return the unquoted value at ``index`` in :func:`raw_fields`, or null if out of range."""
    raw = get(fields, index)
    unescaped = replace(regexp_extract(raw, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(raw, _QUOTED_FIELD, 2))
    return when(raw.startswith('"'), unquoted).otherwise(raw)


@cache
def parse_hit_lines(content: str) -> Column:
    """Parse each non-header line of the text column ``content`` into ``(plddt, cath_id, fault)``.

    ``fault`` is the line's first validation error, or null if the line is valid.
    """
    return transform(lines(content, skipped=1), _parse_line)


def _parse_line(line: Column) -> Column:
    """Parse plain lines by position; fall back to field splitting and JSON parsing otherwise."""
    fast_path_hit = _hit_struct(
        _split_part(line, "\t", PLDDT_FIELD).try_cast("double"),
        _split_part(line, '"', 3),
        lit(None),
    )
    return when(line.rlike(_PLAIN_LINE), fast_path_hit).otherwise(
        bind(
            bind(raw_fields(line), _field_values),
            lambda values: _validate_hit(line, values),
        )
    )


def _split_part(line: Column, separator: str, index: int) -> Column:
    return substring_index(substring_index(line, separator, index + 1), separator, -1)


def _field_values(fields: Column) -> Column:
    return struct(
        size(fields).alias("n_fields"),
        decimal_number(field(fields, PLDDT_FIELD)).alias("plddt"),
        json_members(field(fields, METADATA_FIELD)).alias("members"),
    )


def _validate_hit(line: Column, values: Column) -> Column:
    family = last_member(values["members"], FAMILY_KEY)
    error_code = (
        when(line == "", "blank")
        .when(values["n_fields"] <= METADATA_FIELD, "short")
        .when(values["plddt"].isNull(), "bad_plddt")
        .when(values["members"].isNull(), "bad_metadata")
        .when(family.isNull(), "no_family")
        .when(~family["type"].isin("string", "null"), "bad_family")
    )
    return _hit_struct(values["plddt"], label(family["text"]), error_code)


def _hit_struct(plddt: Column, cath_id: Column, error_code: Column) -> Column:
    return struct(
        plddt.alias("plddt"), cath_id.alias("cath_id"), error_code.alias("fault")
    )


def format_hit_line(cath_id: Column, **values: Column) -> Column:
    """Format a newline-terminated hit line. ``values`` sets fields by name; the rest are empty."""
    metadata = to_json(struct(cath_id.alias(FAMILY_KEY)), {"ignoreNullFields": "false"})
    values = values | {"metadata": metadata}
    fields = array(*(values.get(name, lit("")).cast("string") for name in FIELD_NAMES))
    return concat(array_join(fields, "\t", ""), lit("\n"))

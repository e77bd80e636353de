"""Tests that parsing expressions match Python's parsers on generated, mostly malformed, text."""

import csv
import io
import json
import math
import re
import statistics
import time
from collections import Counter
from itertools import product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, transform

from foldcensus.functions import hit_lines, text
from foldcensus.functions.arrays import array_mean, first_seen_counts
from foldcensus.functions.json_objects import json_members
from foldcensus.operators import hit_files
from tests import awkward_tables
from tests.support import make_files_df, make_hit_file, make_hit_line


def generate_examples(strategy, count=1000):
    """Collect Hypothesis examples into a list so a single Spark job can check them all."""
    examples = []

    @settings(
        max_examples=count, derandomize=True, suppress_health_check=list(HealthCheck)
    )
    @given(strategy)
    def collect_examples(value):
        examples.append(value)

    collect_examples()
    return examples


def concatenated_strings(*tokens, max_size=12):
    return st.lists(st.sampled_from(tokens), max_size=max_size).map("".join)


def spliced(document, position, width, insert):
    position %= len(document) + 1
    return document[:position] + insert + document[position + width :]


def evaluate(spark, values, expression, data_type="STRING"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_line_splitting_matches_universal_newlines(spark):
    texts = generate_examples(concatenated_strings("a", "\n", "\r", "\x85", "\f", " "))
    expected = [
        [line.removesuffix("\n") for line in io.StringIO(t, newline=None)]
        for t in texts
    ]
    assert evaluate(spark, [*texts, None], text.lines("value")) == [*expected, []]


def test_tsv_field_parsing_matches_csv_reader(spark):
    lines = generate_examples(
        concatenated_strings("a", "\t", '"', '""', " ", "\\", "\x85").filter(bool)
    )
    raw_fields = hit_lines.raw_fields(col("value"))
    fields = transform(raw_fields, lambda field: hit_lines.field(array(field), 0))
    expected = [next(csv.reader([line], delimiter="\t")) for line in lines]
    assert evaluate(spark, lines, fields) == expected


@pytest.mark.parametrize(
    ("expression", "parse"), [(text.decimal_number, float), (text.integer, int)]
)
def test_number_parsing_accepts_only_plain_in_range_literals(spark, expression, parse):
    def reference_parse(literal):
        try:
            value = parse(literal)
        except ValueError:
            return None
        in_range = -(2**63) <= value < 2**63 if parse is int else math.isfinite(value)
        return value if in_range and "_" not in literal else None

    tokens = (
        "0",
        "7",
        "999",
        ".",
        "e",
        "E",
        "+",
        "-",
        " ",
        "\xa0",
        "d",
        "f",
        "_",
        "nan",
        "inf",
    )
    literals = generate_examples(concatenated_strings(*tokens, max_size=5), 3000)
    literals += [str(2**63), str(-(2**63)), "0" * 30 + "1"]
    assert evaluate(spark, literals, expression(col("value"))) == list(
        map(reference_parse, literals)
    )


def test_json_members_matches_strict_json_parser(spark):
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        tuple: "object",
        type(None): "null",
    }

    def reference_parse(document):
        try:
            members = json.loads(document, object_pairs_hook=tuple, parse_constant=int)
        except ValueError:
            return None
        if not isinstance(members, tuple):
            return None
        return [
            (
                key,
                json_types.get(type(value), "number"),
                value if isinstance(value, str) else None,
            )
            for key, value in members
        ]

    strings = st.text('as"\\{é\n', max_size=3)
    values = st.recursive(
        st.none() | st.booleans() | st.integers() | st.floats() | strings,
        lambda inner: st.lists(inner, max_size=2)
        | st.dictionaries(strings, inner, max_size=2),
        max_leaves=4,
    )
    objects = st.dictionaries(strings, values, max_size=3).map(json.dumps)
    insertions = concatenated_strings(*'{}[]",:\\ 0', '"end":null', max_size=2)
    mutated_objects = st.builds(
        spliced, objects, st.integers(0, 99), st.integers(0, 2), insertions
    )
    documents = generate_examples(mutated_objects, 2000)
    documents += (
        generate_examples(objects, 300)
        + awkward_tables.VALID_METADATA
        + awkward_tables.INVALID_METADATA
    )
    members = evaluate(spark, documents, json_members(col("value")))
    assert members == list(map(reference_parse, documents))


def test_hit_line_parsing_matches_python_for_single_character_edits(spark):
    def reference_parse(line):
        try:
            (fields,) = csv.reader([line], delimiter="\t")
            family = json.loads(fields[15])["cath"]
            return (float(fields[3]), family) if isinstance(family, str) else None
        except (LookupError, TypeError, ValueError):
            return None

    valid_line = make_hit_line(
        80.5, metadata='{"cath": "1.2", "cat": "b", "res": 10.5}'
    )
    edits = product(range(len(valid_line) + 1), (0, 1), ["", *'\t "\\{}[],:.-0eh'])
    lines = [spliced(valid_line, *edit) for edit in edits]
    (hits,) = evaluate(
        spark, ["\n".join(["header", *lines])], hit_lines.parse_hit_lines("value")
    )
    assert [None if hit.fault else hit[:2] for hit in hits] == list(
        map(reference_parse, lines)
    )


def test_summarizing_large_file_with_many_families_is_not_quadratic(spark):
    content = make_hit_file(*((i % 100, f"F{i % 50_000}") for i in range(200_000)))
    start_time = time.monotonic()
    report = hit_files.summarize_accepted_files(
        make_files_df(spark, {"long_search.tsv": content})
    ).first()
    assert (report.n_hits, report.mean_plddt) == (200_000, 49.5)
    assert report.counts == [(f"F{i}", 4) for i in range(50_000)]
    assert time.monotonic() - start_time < 60


def test_malformed_hit_line_reports_first_error(spark):
    # Synthetic hit lines, deliberately corrupted for this test.
    expected_errors = {
        "": "blank",
        " ": "short",
        make_hit_line("n/a", "a")[2:]: "short",
        make_hit_line("1d", metadata="bad"): "bad_plddt",
        make_hit_line(1, metadata="{'cath':'a'}"): "bad_metadata",
        make_hit_line(1, metadata='{"CATH": "a"}'): "no_family",
        make_hit_line(1, metadata='{"cath": "a", "cath": 1.10}'): "bad_family",
        make_hit_line(1, metadata='{"cath": 1.10, "cath": null}') + "\textra": None,
    }
    (hits,) = evaluate(
        spark,
        ["\n".join(["header", *expected_errors])],
        hit_lines.parse_hit_lines("value"),
    )
    assert [hit.fault for hit in hits] == list(expected_errors.values())
    assert hits[-1][:2] == (1.0, "None")


def test_counts_preserve_first_seen_order(spark):
    label_lists = generate_examples(
        st.lists(st.sampled_from(["", "a", "A", "b", "a ", "é"]))
    )
    counts = evaluate(spark, label_lists, first_seen_counts("value"), "ARRAY<STRING>")
    assert counts == [list(Counter(labels).items()) for labels in label_lists]


def test_array_mean_is_exact_for_identical_values(spark):
    arrays = [
        [value] * size
        for value in (0.1, 64.9381, 70.1, 1e308)
        for size in (3, 7, 10, 1000)
    ]
    arrays += [[80.0, 90.0, 70.0], [88.5, 91.5]]
    means = evaluate(spark, [*arrays, []], array_mean("value"), "ARRAY<DOUBLE>")
    assert means == [*map(statistics.mean, arrays), None]


def test_white_space_matches_unicode_property():
    separators = "\x1c\x1d\x1e\x1f"
    whitespace_chars = re.findall(r"\s", "".join(map(chr, range(0x10000))))
    assert set(text.WHITE_SPACE) == set(whitespace_chars) - set(separators)

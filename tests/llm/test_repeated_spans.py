import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldcensus.llm import queries
from foldcensus.llm.repeated_spans import remove_repeats
from foldcensus.llm.suffix_order import suffix_order
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table_rows


def brute_force_repeated_spans(texts, length):
    seen = set()
    for text in ((text or "").encode() for text in texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if text[start : start + length] in seen:
                repeat_mask[start : start + length] = b"x" * length
            seen.add(text[start : start + length])
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        yield len(text), spans, bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.binary(min_size=1, max_size=40), min_size=1),
    st.integers(1, 999),
    st.randoms(),
)
def test_suffix_order_matches_naive_sort(chunks, depth, rng):
    text = b"".join(rng.choices(chunks, k=20))
    suffix_array = suffix_order(
        np.frombuffer(text, np.uint8), np.arange(len(text)), depth
    )
    prefixes = [text[start : start + depth] for start in range(len(text))]
    assert [prefixes[start] for start in suffix_array] == sorted(prefixes)


def test_sample_matches_brute_force(spark, sample_dir):
    rows = collect_by_id(queries.repeated_passages(spark, sample_dir))
    docs = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    for doc, (size, spans, retained_bytes) in zip(
        docs, brute_force_repeated_spans([doc["text"] for doc in docs], 100)
    ):
        expected = (
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        assert rows[doc["doc_id"]][1:] == expected


@pytest.mark.parametrize(
    ("length", "bucket_runs"), [(100, 10**5), (100, 3), (7, 20), (1, 10**5)]
)
def test_edge_cases_match_brute_force(spark, as_if_large, length, bucket_runs):
    rng = random.Random(length)
    passage = generate_text(80, 1, "abcdéñ漢")
    texts = [
        None,
        "",
        "x" * 99,
        "x" * 100,
        "x" * 101,
        "ab\0" * 40_000,
        generate_text(30_000, 2),
    ]
    for seed in range(60):
        start = rng.randrange(200)
        texts.append(
            generate_text(seed % 9, seed)
            + passage[start : start + rng.randrange(40, 200)]
        )
    texts += texts[-5:]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rng.sample(list(enumerate(texts)), len(texts)))
    )
    rows = collect_by_id(remove_repeats(docs_df, length, bucket_runs))
    assert [rows[i][1:] for i in range(len(texts))] == list(
        brute_force_repeated_spans(texts, length)
    )


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    text = generate_text(60, 3)
    rows = remove_repeats(
        make_documents_df(spark, [(None, text), (5, text), (5, text)])
    ).collect()
    retained_sizes = sorted((len(row.kept), row.doc_id) for row in rows)
    assert retained_sizes == [(0, None), (len(text), 5), (len(text), 5)]
    assert remove_repeats(make_documents_df(spark, [])).collect() == []

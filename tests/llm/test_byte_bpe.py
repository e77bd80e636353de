import hashlib
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from foldcensus.llm import byte_bpe, queries
from tests.llm.corpus import collect_by_id, make_documents_df, with_conflicting_columns
from tests.support import read_table_rows


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return queries.load_default_ranks()


@pytest.fixture(scope="module")
def expected(ranks):
    return make_reference_encoder(ranks)


@pytest.fixture(scope="module")
def encoder(ranks):
    return byte_bpe.Encoder(ranks)


@settings(max_examples=500, deadline=None)
@given(
    st.text(st.characters(exclude_categories=["Cn", "Cs"]))
    | st.text("ab's0 \n\x1c\x85=-é")
)
def test_backtracking_encoder_matches_tiktoken(encoder, expected, text):
    assert np.frombuffer(encoder.packed_ids(text), "i4").tolist() == expected(text)


@pytest.mark.parametrize("seed", range(10))
def test_handles_vocabularies_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(60)
    ]
    tokens = dict.fromkeys([*(bytes([byte]) for byte in range(256)), *words])
    ranks = {token: rank for rank, token in enumerate(tokens)}
    text = "\n".join(
        "".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(300)
    )
    ids = np.frombuffer(byte_bpe.Encoder(ranks).packed_ids(text), "i4")
    assert ids.tolist() == make_reference_encoder(ranks)(text)


def test_round_trip_matches_reference_on_sample_data(spark, sample_dir, expected):
    rows = collect_by_id(queries.token_round_trip(spark, sample_dir))
    for doc in read_table_rows(sample_dir, "documents"):
        ids = expected(doc["text"])
        digests = (
            hashlib.sha256(text.encode())
            for text in (" ".join(map(str, ids)), doc["text"])
        )
        assert rows[doc["doc_id"]][1:] == (
            len(ids),
            *(digest.hexdigest() for digest in digests),
        )


def test_handles_edge_case_rows_and_empty_input(spark, ranks, expected):
    edge_cases = [
        None,
        "",
        "a" * 200_000,
        "<|endoftext|> 🧬\0",
        (None, "x"),
        (1, "twice"),
        (1, "twice"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, edge_cases))
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert (
        len(rows) == len(edge_cases)
        and rows == byte_bpe.encode_and_decode(docs, ranks).collect()
    )
    for row in rows:
        assert (row.token_ids, row.decoded) == (
            expected(row.text or ""),
            (row.text or "").encode(),
        )
    assert byte_bpe.encode(make_documents_df(spark, []), ranks).collect() == []


def test_decode_skips_out_of_vocabulary_ids(spark, ranks):
    df = spark.createDataFrame(
        [([-1, 64, None, 10**6],), (None,)], "token_ids ARRAY<INT>"
    )
    assert [row.decoded for row in byte_bpe.decode(df, ranks).collect()] == [b"a", b""]

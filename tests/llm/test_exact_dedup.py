import hashlib

import pyarrow as pa
import pytest

from foldcensus.llm import exact_dedup, queries
from foldcensus.llm.exact_dedup import drop_duplicates, group_duplicates
from tests.llm.corpus import make_documents_df, run_sql, with_conflicting_columns
from tests.support import assert_same_rows

EDGE_CASE_DOCUMENTS = [
    (1, "Same"),
    (-7, "sAME"),
    (None, "same"),
    (2, "É"),
    (3, "é"),
    (4, None),
    (5, ""),
    (6, "long " * 200_000),
    (8, "twice"),
    (8, "twice"),
    (None, "alone"),
]


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries.EXACT_COPIES_SQL)
    assert_same_rows(queries.exact_duplicates(spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize("fan_in", [2, 3])
def test_groups_duplicates_across_multiple_merge_rounds(spark, settings, fan_in):
    settings({"spark.sql.files.maxPartitionBytes": "64k"})
    texts = ["hot" if i % 3 == 0 else f"text {i % 101}" for i in range(900)]
    rows = group_duplicates(
        make_documents_df(spark, texts).repartition(11), fan_in=fan_in
    ).collect()
    expected = [
        (i, texts.index(text), texts.count(text)) for i, text in enumerate(texts)
    ]
    assert sorted(row[:3] for row in rows) == expected


def test_handles_edge_cases(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    rows = group_duplicates(docs_df, keep="largest").collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert {row[:4] for row in rows} == {
        *[
            (1, 1, 3, True),
            (-7, 1, 3, False),
            (None, 1, 3, False),
            (None, None, 1, True),
        ],
        *[(2, 2, 1, True), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True)],
        *[(6, 6, 1, True), (8, 8, 2, True)],
    }
    assert {row.text_sha256 for row in rows if row.keep_id == 5} == {
        hashlib.sha256().hexdigest()
    }
    deduplicated_df = drop_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        -7,
        2,
        3,
        4,
        6,
        8,
        None,
    ]


def test_handles_empty_input(spark):
    assert group_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("texts", [["a", "bb"], ["a", "b"]])
def test_raises_on_hash_collision(spark, monkeypatch, texts):
    def colliding_fingerprints(values):
        fields = [b"x" * 32] * len(values), [len(text) for text in values.to_pylist()]
        return pa.StructArray.from_arrays(fields, ["digest", "witness"])

    monkeypatch.setattr(exact_dedup, "_fingerprints", colliding_fingerprints)
    with pytest.raises(Exception, match="same SHA-256"):
        group_duplicates(make_documents_df(spark, texts))

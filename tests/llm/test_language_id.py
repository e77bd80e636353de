import zlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import length

from foldcensus.llm import language_id, queries
from foldcensus.llm.language_id import (
    drop_rejected,
    identify_languages,
    learn_dictionaries,
)
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table_rows

ALPHABETS = {"one": "abcdefgh", "two": "stuvwxyz"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_text(60, i, ALPHABETS[lang]))
        for lang in ALPHABETS
        for i in range(40)
    ]
    edge_case_rows = [(None, "no label"), ("three", None), ("three", "123")]
    return with_conflicting_columns(
        spark.createDataFrame(rows + edge_case_rows, "lang STRING, text STRING")
    )


def test_held_out_accuracy(spark, sample_dir):
    rows = collect_by_id(queries.predicted_languages(spark, sample_dir))
    docs = read_table_rows(sample_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert {doc["doc_id"] for doc in held_out} == {
        i for i, row in rows.items() if row.held_out
    }
    assert all(0 <= row.score <= 1 for row in rows.values())
    is_correct = [rows[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
    assert sum(is_correct) >= 0.98 * len(held_out)
    assert sum(row.rejected for row in rows.values()) <= 0.02 * len(rows)


def test_training_sample_is_bounded_and_ignores_duplicates(labelled):
    dictionaries = learn_dictionaries(labelled, texts_per_language=5)
    assert sorted(dictionaries) == ["one", "two"]
    assert all(len(content) <= 5 * 257 for content in dictionaries.values())
    assert (
        learn_dictionaries(labelled.union(labelled).repartition(5), 5) == dictionaries
    )
    with pytest.raises(ValueError, match="at most 1"):
        learn_dictionaries(labelled, max_languages=1)


def learn_dictionaries_from_rows(spark, rows):
    return learn_dictionaries(spark.createDataFrame(rows, "lang STRING, text STRING"))


def make_dictionary(words):
    return language_id._normalise_texts(pa.array([" ".join(words)]))[0]


def test_full_dictionary_keeps_most_frequent_words_across_distinct_texts(
    spark, monkeypatch
):
    # Each synthetic word occurs in one more text than the previous word. The rarest is heavily duplicated.
    words = sorted(set(generate_words(400, 7)))
    texts = [" ".join(words[start:]) for start in range(1, len(words))]
    texts += [", ".join(words[1:]).upper(), *[words[0]] * 500]
    monkeypatch.setattr(
        language_id, "_DICTIONARY_BYTES", len(make_dictionary(words[-20:])) + 1
    )
    assert learn_dictionaries_from_rows(spark, [("one", text) for text in texts]) == {
        "one": make_dictionary(words[-20:])
    }


def test_foreign_words_rank_below_native_words(spark):
    rows = [("one", "aaaa " * 50 + "bbbb zzzz zzzz"), ("two", "zzzz zzzz yyyy")]
    assert learn_dictionaries_from_rows(spark, rows) == {
        "one": make_dictionary(["zzzz", "bbbb", "aaaa"]),
        "two": make_dictionary(["yyyy", "zzzz"]),
    }


def test_identifies_languages_written_without_spaces(spark):
    # Two synthetic languages that share a character set.
    cjk_chars = "".join(map(chr, range(0x4E00, 0x4F00)))
    alphabets = {"one": cjk_chars, "two": cjk_chars[::-1]}

    def generate_unspaced_text(lang, seed):
        return generate_text(200, seed, alphabets[lang]).replace(" ", "")

    rows = [
        (lang, generate_unspaced_text(lang, seed))
        for lang in alphabets
        for seed in range(20)
    ]
    docs_df = make_documents_df(
        spark, [generate_unspaced_text(lang, 99) for lang in alphabets]
    )
    predictions = collect_by_id(
        identify_languages(docs_df, learn_dictionaries_from_rows(spark, rows))
    )
    assert [predictions[i].lang_pred for i in range(2)] == ["one", "two"]
    assert all(row.score > 0.1 for row in predictions.values())


def test_handles_edge_cases(spark, labelled):
    dictionaries = learn_dictionaries(labelled)
    mostly_lang_two = (
        generate_text(2000, 50, ALPHABETS["one"])
        + " "
        + generate_text(100_000, 50, ALPHABETS["two"])
    )
    uppercase_text = generate_text(30, 51, ALPHABETS["one"]).upper()
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                None,
                "",
                "12 %",
                "ж",
                mostly_lang_two,
                (None, uppercase_text),
                (None, uppercase_text),
            ],
        )
    )
    rows = collect_by_id(
        identify_languages(docs_df, dictionaries).select(
            "doc_id", "lang_pred", "rejected", "score"
        )
    )
    assert [rows[i][1:] for i in range(4)] == [("und", True, 0)] * 3 + [
        ("one", True, 0)
    ]
    assert [rows[i][1:3] for i in (4, None)] == [("two", False), ("one", False)]
    accepted_rows = drop_rejected(docs_df, dictionaries).collect()
    assert accepted_rows == docs_df.filter(length("text") > 10).collect()


def test_handles_empty_input_and_no_labels(spark, labelled):
    assert learn_dictionaries(labelled.limit(0)) == {}
    assert identify_languages(make_documents_df(spark, []), {}).collect() == []
    assert identify_languages(make_documents_df(spark, ["word"]), {}).first()[2:] == (
        "und",
        0,
        False,
    )
    assert identify_languages(
        make_documents_df(spark, ["word"]), {"only": b"a"}
    ).first()[2:] == ("only", 1, False)

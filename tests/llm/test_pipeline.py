import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from foldcensus.checkpoints import checkpoint_to_parquet
from foldcensus.llm import latent_space
from foldcensus.llm.words import tokenize_alphanumeric
from tests.llm.corpus import (
    make_documents_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
)

ALPHABETS = {"one": "abcdefgh", "two": "stuvwxyz"}
BENCHMARK_ITEM = generate_text(40, 900, ALPHABETS["one"])


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def test_each_stage_drops_only_expected_rows(spark, folder):
    langs = ["one", "two"] * 20
    clean_rows = [
        (i, generate_text(150, i, ALPHABETS[lang]), lang)
        for i, lang in enumerate(langs)
    ]
    clean_rows += [(40, generate_text(50_000, 40, ALPHABETS["one"]), None)]
    clean_rows += [(None, generate_text(150, 41, ALPHABETS["two"]), "two")]
    dropped_by_stage = [
        [(50, None, "one"), (51, "", None), (52, "ж", None)],
        [(60, clean_rows[0][1].upper(), "one"), clean_rows[1]],
        [(70, clean_rows[2][1] + " and more", "one")],
        [(80, f"{generate_text(99, 80, ALPHABETS['one'])} {BENCHMARK_ITEM}", "one")],
    ]
    input_df = spark.createDataFrame(
        sum(dropped_by_stage, clean_rows), "doc_id LONG, text STRING, lang STRING"
    )
    docs_df = with_conflicting_columns(input_df)
    expected_dtypes = docs_df.dtypes
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, str(folder)))
        assert docs_df.dtypes == expected_dtypes
        expected_rows = sum(dropped_by_stage[stage_number:], clean_rows)
        assert sorted(str(row.doc_id) for row in docs_df.collect()) == sorted(
            str(r[0]) for r in expected_rows
        )
    tokenised_rows = corpus_pipeline.tokenise(spark, docs_df, str(folder)).collect()
    assert len(tokenised_rows) == len(clean_rows) and all(
        row.round_trips and row.n_tokens for row in tokenised_rows
    )


def test_language_id_trains_on_full_text_of_all_documents(spark, folder):
    # Each synthetic suffix occurs in one long labelled text and again as an unlabelled document.
    suffixes = ["".join(generate_words(12, seed))[:24] for seed in range(3000)]
    prefixes = {
        lang: generate_text(100, 0, alphabet) for lang, alphabet in ALPHABETS.items()
    }
    rows = [
        (f"{prefixes[lang]} {suffix}", lang)
        for suffix, lang in zip(suffixes, ["one", "two"] * 1500)
    ]
    rows += [(suffix, None) for suffix in suffixes]
    docs_df = spark.createDataFrame(rows, "text STRING, lang STRING")
    assert corpus_pipeline.keep_clear_languages(
        spark, docs_df, str(folder)
    ).count() == len(rows)


def test_decontamination_trains_on_full_documents(spark, folder, monkeypatch):
    original_fit, fitted_spaces = latent_space.fit, []

    def fit_and_capture(*args, **kwargs):
        fitted_spaces.append(original_fit(*args, **kwargs))
        return fitted_spaces[-1]

    monkeypatch.setattr(latent_space, "fit", fit_and_capture)
    texts = [
        f"opening{i} {generate_text(100, i, ALPHABETS['one'])} closing{i}"
        for i in range(10)
    ]
    clean_df = corpus_pipeline.keep_uncontaminated(
        spark, make_documents_df(spark, [*texts, BENCHMARK_ITEM]), str(folder)
    )
    assert sorted(row.text for row in clean_df.collect()) == texts
    (space,) = fitted_spaces
    terms = latent_space.words_to_terms(tokenize_alphanumeric(pa.array(texts)).hashes)
    assert abs(space.vectors[space.rows[terms]]).max(axis=1).min() > 1e-3


def test_handles_empty_input(spark, folder):
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    pq.write_table(schema.empty_table(), folder / "documents.parquet")
    assert corpus_pipeline.run(spark, str(folder)).collect() == []

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from foldcensus.llm import latent_space, queries
from foldcensus.llm.decontamination import (
    LeakSearchConfig,
    _fit_latent_space,
    find_leaks,
    flag_leaks,
)
from foldcensus.llm.words import tokenize_alphanumeric
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table_rows

ITEMS_SCHEMA = "item_id LONG, text STRING, answer STRING"


def paraphrase(text, rng):
    """Apply a substitution, deletion or insertion to about a quarter of the words."""
    edits = [["{}"]] * 9 + [["other"], [], ["{}", "indeed"]]
    return " ".join(
        template.format(word) for word in text.split() for template in rng.choice(edits)
    )


def collect_leak_pairs(leaks_df):
    return {(row.doc_id, row.item_id) for row in leaks_df.collect()}


def test_flags_exactly_the_verbatim_leaks_in_sample(spark, sample_dir):
    def normalise_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = [normalise_text(item) for item in read_table_rows(sample_dir, "benchmark")]
    texts = {
        doc["doc_id"]: normalise_text(doc)
        for doc in read_table_rows(sample_dir, "documents")
    }
    expected = {i: any(item in text for item in items) for i, text in texts.items()}
    rows = collect_by_id(queries.benchmark_leaks(spark, sample_dir))
    assert any(expected.values())
    assert {i: row.contaminated for i, row in rows.items()} == expected


def test_paraphrase_recall_against_exhaustive_search(spark):
    rng = random.Random(0)
    items = [generate_text(rng.randint(15, 60), seed) for seed in range(300)]
    texts = [
        f"{generate_text(rng.randrange(40), 1000 + i)} {paraphrase(item, rng)} {generate_text(20, 2000 + i)}"
        for i, item in enumerate(items[:150])
    ]
    docs_df = make_documents_df(
        spark, texts + [generate_text(80, 3000 + i) for i in range(100)], 8
    )
    benchmark_df = spark.createDataFrame(
        [(i, item, None) for i, item in enumerate(items)], ITEMS_SCHEMA
    )
    exhaustive_pairs = collect_leak_pairs(
        find_leaks(
            docs_df, benchmark_df, LeakSearchConfig(min_cosine=-2, min_cover=-1e9)
        )
    )
    detected_pairs = collect_leak_pairs(
        find_leaks(docs_df, benchmark_df, LeakSearchConfig(block_bytes=50_000))
    )
    assert len(exhaustive_pairs) >= 140 and all(
        doc_id == item_id for doc_id, item_id in exhaustive_pairs
    )
    assert detected_pairs <= exhaustive_pairs and len(detected_pairs) >= 0.97 * len(
        exhaustive_pairs
    )


def test_word_order_matters_and_answer_confirms_weak_match(spark):
    words = generate_words(24, 5)
    weak_match = " ".join(
        word if i % 2 == 0 or i == 1 else "so" for i, word in enumerate(words)
    )
    unrelated_texts = [generate_text(30, seed) for seed in range(300)]
    docs_df = make_documents_df(
        spark,
        [
            f"{weak_match}? Forty-two!",
            weak_match,
            " ".join(reversed(words)),
            *unrelated_texts,
        ],
    )
    benchmark_df = spark.createDataFrame(
        [(7, " ".join(words), "forty two")], ITEMS_SCHEMA
    )
    (leak,) = find_leaks(docs_df, benchmark_df).collect()
    assert (leak.doc_id, leak.item_id, leak.answered) == (0, 7, True)
    assert 0.45 < leak.overlap < 0.6


def test_randomised_svd_recovers_top_singular_vectors(spark):
    rng = random.Random(1)
    passages = [rng.choices(range(i % 3 * 9, i % 3 * 9 + 12), k=30) for i in range(300)]
    passages_df = spark.createDataFrame(
        [(p, 1.0) for p in passages], "terms ARRAY<LONG>, weight DOUBLE"
    )
    space = latent_space.fit(
        passages_df, np.ones(latent_space.N_TERMS, np.float32), 3, power_iterations=2
    )
    matrix = np.array([np.bincount(passage, minlength=30) for passage in passages])
    exact_vectors = np.linalg.svd(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    ).Vh[:3]
    assert abs(exact_vectors @ space.vectors[space.rows[:30]]) == pytest.approx(
        np.eye(3), abs=1e-3
    )


def terms(text):
    return latent_space.words_to_terms(tokenize_alphanumeric(pa.array([text])).hashes)


def test_latent_space_is_fitted_on_all_passages(spark):
    rng = random.Random(2)
    words = generate_words(30, 6)
    items = [" ".join(words[:12]), " ".join(words[8:20])]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(2500)]
    texts.append(" ".join(rng.choices(words, k=60_000)))
    space = _fit_latent_space(
        make_documents_df(spark, [*texts, None, ""]),
        make_documents_df(spark, items),
        LeakSearchConfig(),
    )

    columns = np.unique(space.rows[terms(" ".join(words))])
    idfs_by_column = [
        space.idf[space.rows == column].astype(float) for column in columns
    ]
    idf = np.array(
        [np.average(values, weights=np.exp(-values)) for values in idfs_by_column]
    )
    passage_vectors = []
    for text in items + texts:
        passages = np.array_split(terms(text), -(-len(text.split()) // 24))
        weight = (
            1 if text in items else len(items) / 4 / (len(texts) + 2) / len(passages)
        )
        for passage in passages:
            vector = np.isin(columns, space.rows[passage]) * idf
            passage_vectors.append(vector * np.sqrt(weight) / np.linalg.norm(vector))
    projected = np.array(passage_vectors) @ (space.vectors[columns] / idf[:, None])
    expected = np.diag(np.linalg.svdvals(np.array(passage_vectors)) ** 2)
    assert projected.T @ projected == pytest.approx(expected, abs=1e-5)


def test_handles_edge_cases_and_empty_input(spark):
    short_item = " ".join(generate_words(12, 1))
    long_item_words = generate_words(1000, 2)
    edge_case_items = [
        (1, short_item),
        (1, short_item),
        (None, " ".join(long_item_words)),
        (2, None),
        (3, ""),
        (4, "tiny"),
    ]
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame(edge_case_items, "item_id LONG, text STRING")
    )
    texts = [
        None,
        "",
        "tiny",
        f"{generate_text(100_000, 3)} {short_item.upper()}",
        " ".join(long_item_words[300:700]),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*texts, (None, short_item), (None, short_item), (None, "x")]
        )
    )
    rows = [row[:3] for row in flag_leaks(docs_df, benchmark_df).collect()]
    clean_rows = [(doc_id, False, None) for doc_id in (0, 1, 2, None)]
    contaminated_rows = [
        (3, True, 1),
        (4, True, None),
        (None, True, 1),
        (None, True, 1),
    ]
    assert sorted(rows, key=str) == sorted(clean_rows + contaminated_rows, key=str)
    assert find_leaks(docs_df, benchmark_df.limit(0)).collect() == []
    assert flag_leaks(make_documents_df(spark, []), benchmark_df).collect() == []

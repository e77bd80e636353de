import random
from itertools import combinations

import numpy as np
import pytest

from foldcensus.llm import queries
from foldcensus.llm.lsh_forest import LSHForest
from foldcensus.llm.near_dedup import group_near_duplicates
from tests.llm.corpus import (
    collect_by_id,
    to_lowercase_bytes,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import reference_connected_components, read_table_rows


def brute_force_near_dedup(texts):
    words = {i: tuple(to_lowercase_bytes(text).split()) for i, text in texts.items()}
    shingles = {
        i: {w[start : start + 5] for start in range(max(len(w) - 4, 1)) if w}
        for i, w in words.items()
    }
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingles.items(), 2)
        if a and 175 * len(a & b) >= 75 * (len(a) + len(b))
    ]
    component_ids = reference_connected_components(shingles, edges)
    return {
        i: (i, len(shingles[i]), component_ids[i], component_ids[i] == i)
        for i in shingles
    }


def generate_edge_case_texts():
    """Generate a near-duplicate cluster, a long chain, shared boilerplate and pairs at the threshold."""
    rng, texts = random.Random(0), []
    original, chain, boilerplate = (generate_words(n, n) for n in (120, 500, 70))
    for seed in range(120):
        edits = dict(zip(rng.sample(range(120), seed % 6), generate_words(6, seed)))
        texts.append([edits.get(i, word) for i, word in enumerate(original)])
        texts.append(boilerplate + generate_words(rng.randint(3, 30), 1000 + seed))
    texts += [chain[start : start + 100] for start in range(0, 400, 10)]
    for seed in range(20):
        words = generate_words(104, 2000 + seed)
        texts += [words, words[: 78 + seed % 2]]
    return dict(enumerate(" ".join(words) for words in rng.sample(texts, len(texts))))


def test_sample_matches_brute_force(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_dir, "documents")
    }
    assert collect_by_id(
        queries.near_duplicates(spark, sample_dir)
    ) == brute_force_near_dedup(texts)


def test_clusters_chains_and_boilerplate_match_brute_force(spark, as_if_large):
    texts = generate_edge_case_texts()
    assert collect_by_id(
        group_near_duplicates(make_documents_df(spark, texts.items()))
    ) == brute_force_near_dedup(texts)


def test_oversized_root_buckets_stay_connected_without_candidate_pairs(
    spark, monkeypatch
):
    candidates_schema = "doc_id LONG, partner LONG, votes LONG"
    monkeypatch.setattr(
        LSHForest,
        "candidates",
        lambda _, members: members.sparkSession.createDataFrame([], candidates_schema),
    )
    texts = generate_edge_case_texts()
    result_df = group_near_duplicates(
        make_documents_df(spark, texts.items()), forest=LSHForest(leaf_size=1)
    )
    assert collect_by_id(result_df) == brute_force_near_dedup(texts)


def test_dense_buckets_are_split_deeper():
    roots = np.array([1, 1, 2, 2, 2, 2, 2])
    paths = np.array([0, 9, 1, 1, 1, 2, 2]) << 48 | np.array(
        [0, 0, 0, 7, 1 << 32, 0, 5 << 32]
    )
    assert LSHForest(leaf_size=2)._leaves(roots, paths).tolist() == [
        0,
        0,
        2,
        2,
        4,
        5,
        5,
    ]


def test_handles_edge_cases(spark):
    long_text = " ".join(generate_words(100_000, 1))
    texts = dict(
        enumerate(
            [
                None,
                None,
                "",
                " \t",
                "a B",
                "A\vb",
                "É",
                "é",
                long_text,
                long_text + " more",
            ]
        )
    )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*texts.items(), (4, "a B"), (None, "a b")])
    )
    result_df = group_near_duplicates(docs_df)
    assert result_df.count() == len(texts) + 2
    assert collect_by_id(result_df) == brute_force_near_dedup(texts) | {
        None: (None, 1, None, True)
    }


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_or_null_input(spark, texts):
    assert collect_by_id(
        group_near_duplicates(make_documents_df(spark, texts))
    ) == brute_force_near_dedup(dict(enumerate(texts)))

import math
from collections import Counter

import pytest

from foldcensus.llm import queries
from foldcensus.llm.ngram_scores import score_documents
from tests.llm.corpus import (
    collect_by_id,
    to_lowercase_bytes,
    make_documents_df,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def brute_force_log_score(text, training_texts, order):
    counts = Counter(
        tuple(words[start : start + n])
        for words in (
            to_lowercase_bytes(training_text).split()
            for training_text in training_texts
        )
        for n in range(order + 1)
        for start in range(len(words) - max(n - 1, 0))
    )

    def score_with_backoff(ngram):
        if len(ngram) == 1:
            return max(counts[ngram], 0.4) / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_with_backoff(ngram[1:])
        )

    words = tuple(to_lowercase_bytes(text).split())
    ngrams = (words[max(i + 1 - order, 0) : i + 1] for i in range(len(words)))
    return sum(math.log10(score_with_backoff(ngram)) for ngram in ngrams)


def test_score_matches_hand_computed_value(spark):
    row = score_documents(
        make_documents_df(spark, ["A b c b new"]),
        make_documents_df(spark, ["a b c", "a b d"]),
    ).first()
    product = (2 / 6) * (2 / 2) * (1 / 2) * (0.16 * 2 / 6) * (0.16 * 0.4 / 6)
    assert row[1:] == pytest.approx((5, math.log10(product), product ** (-1 / 5)))


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries.TRIGRAM_SCORES_SQL)
    assert_same_rows(queries.trigram_scores(spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize("order", [1, 4])
def test_handles_edge_cases_across_multiple_blocks(spark, as_if_large, order):
    texts = [
        None,
        "",
        " \n",
        "one",
        "same " * 30_000,
        *(generate_text(40, i % 50) for i in range(60)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    scores_df = score_documents(docs_df, order=order, block_bytes=500)
    scores_by_id = collect_by_id(scores_df)
    assert scores_df.count() == len(rows)
    assert [scores_by_id[i][1:] for i in range(3)] == [(0, 0, None)] * 3
    for index, (doc_id, text) in enumerate(rows):
        training_texts = [
            other_text for _, other_text in rows[:index] + rows[index + 1 :]
        ]
        assert scores_by_id[doc_id].log10_score == pytest.approx(
            brute_force_log_score(text, training_texts, order)
        )


@pytest.mark.parametrize("texts", [[], [None], ["word"]])
def test_handles_empty_or_minimal_input(spark, texts):
    scores = [
        row.log10_score
        for row in score_documents(make_documents_df(spark, texts)).collect()
    ]
    assert scores == pytest.approx(
        [brute_force_log_score(text, [], 3) for text in texts]
    )

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from annalake.llm.lm_scoring import score_documents
from annalake.llm.totals import PartitionLayout
from tests.llm.support import (
    MULTI_HOP_LAYOUT,
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_words,
    words_of,
)


def brute_force(text, corpus, order):
    counts = Counter()
    for words in map(words_of, corpus):
        counts[()] += len(words)
        counts.update(
            tuple(words[i : i + n])
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )

    def score_ngram(ngram):
        if not ngram:
            return 1 / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    words = words_of(text)
    return sum(
        math.log10(score_ngram(tuple(words[max(end - order, 0) : end])))
        for end in range(1, len(words) + 1)
    )


def assert_scores(actual, expected):
    actual = sorted((str(row.doc_id), row.log10_score) for row in actual.collect())
    assert actual == [
        (id_, pytest.approx(score))
        for id_, score in sorted((str(id_), score) for id_, score in expected)
    ]


def make_corpus(seed):
    rng = random.Random(seed)
    rows = [
        (id_, " ".join(generate_words(rng, rng.randrange(120), vocabulary=200)))
        for id_ in range(40)
    ]
    return rows + make_edge_case_documents(rows[0][1])


@pytest.mark.parametrize(
    ("order", "layout"),
    [(3, PartitionLayout()), (2, MULTI_HOP_LAYOUT), (5, PartitionLayout())],
)
def test_leave_one_out_scores_match_brute_force(spark, order, layout):
    rows = make_corpus(order)
    texts = [text for _, text in rows]
    expected = [
        (id_, brute_force(text, texts[:n] + texts[n + 1 :], order))
        for n, (id_, text) in enumerate(rows)
    ]
    assert_scores(
        score_documents(documents(spark, rows), order=order, layout=layout), expected
    )


@pytest.mark.parametrize(
    "counted", [make_corpus(7), []], ids=["another corpus", "an empty corpus"]
)
def test_scores_against_separate_reference_corpus(spark, counted):
    rows = make_corpus(8)
    expected = [
        (id_, brute_force(text, [text for _, text in counted], 3)) for id_, text in rows
    ]
    assert_scores(
        score_documents(documents(spark, rows), documents(spark, counted)), expected
    )


def test_backoff_matches_hand_computed_example(spark):
    reference_df = documents(spark, [(2, "a b c"), (3, "a b d")])
    row = score_documents(documents(spark, [(1, "a b c a b z")]), reference_df).first()
    score_product = (
        2 / 6 * 2 / 2 * 1 / 2 * (0.4**2 * 2 / 6) * (0.4 * 2 / 2) * (0.4**3 / 7)
    )
    assert row.matched_orders == [1, 2, 2, 1]
    assert row.perplexity == pytest.approx(score_product ** (-1 / 6))


def test_very_long_and_empty_texts(spark):
    scores_df = score_documents(
        documents(spark, [(1, "ha " * 1_200_000), (2, "ha ha"), (3, "")])
    )
    assert to_multiset(
        scores_df.selectExpr(
            "doc_id", "n_words", "matched_orders", "perplexity IS NULL"
        )
    ) == to_multiset(
        [
            (1, 1_200_000, [0, 1, 1_199_999, 0], False),
            (2, 2, [0, 1, 1, 0], False),
            (3, 0, [0, 0, 0, 0], True),
        ]
    )


def test_empty_input(spark):
    assert score_documents(documents(spark, [])).isEmpty()

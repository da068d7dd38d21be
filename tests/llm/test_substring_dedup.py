from __future__ import annotations

import random

import pytest

from annalake.llm.substring_dedup import (
    drop_repeated_passages,
    find_longest_repeats,
    remove_repeated_passages,
)
from annalake.llm.totals import PartitionLayout
from tests.llm.support import (
    MULTI_HOP_LAYOUT,
    to_multiset,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_words,
    words_of,
)


def brute_force_dedup(rows, window):
    def get_ngrams(text):
        words = words_of(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    def sort_key(doc_id):
        return float("inf") if doc_id is None else doc_id

    for doc_id, text in rows:
        seen = {
            ngram
            for other_id, other_text in rows
            if sort_key(other_id) < sort_key(doc_id)
            for ngram in get_ngrams(other_text)
        }
        removed = set()
        for start, ngram in enumerate(get_ngrams(text)):
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        words = words_of(text)
        yield doc_id, len(words), len(removed), " ".join(
            word for n, word in enumerate(words) if n not in removed
        )


@pytest.mark.parametrize(
    ("window", "first_window", "layout"),
    [(20, 5, PartitionLayout()), (7, 2, MULTI_HOP_LAYOUT), (1, 5, PartitionLayout())],
)
def test_dedup_matches_brute_force(spark, window, first_window, layout):
    rng = random.Random(window)
    passages = [generate_words(rng, n) for n in (6, 7, 19, 20, 21, 45)] + [
        ["ha"] * 30,
        ["tick", "tock"] * 15,
    ]
    texts = [
        [
            word
            for _ in range(3)
            for word in apply_random_edits(rng, rng.choice(passages), rng.randrange(2))
            + generate_words(rng, n % 4)
        ]
        for n in range(50)
    ]
    rows = [
        (100 - n, " \n".join(words)) for n, words in enumerate(texts)
    ] + make_edge_case_documents(" ".join(generate_words(rng, 30)))
    result_df = remove_repeated_passages(
        documents(spark, rows), window, first_window, layout
    )
    assert to_multiset(result_df.drop("removed")) == to_multiset(
        brute_force_dedup(rows, window)
    )


def test_removes_repeat_at_end_of_long_document(spark):
    words = [f"w{n}" for n in range(500_000)]
    rows = [(2, " ".join(words + words[:20])), (1, " ".join(words[1000:1025]))]
    result_df = remove_repeated_passages(documents(spark, rows)).select(
        "doc_id", "removed"
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, []), (2, [(1000, 1025), (500_000, 500_020)])]
    )


def test_window_doubling_stops_when_no_candidates_remain(spark, written_steps):
    rows = [
        (doc_id, " ".join(f"w{doc_id}-{n}" for n in range(50))) for doc_id in range(5)
    ]
    assert to_multiset(
        remove_repeated_passages(documents(spark, rows), window=320).select(
            "doc_id", "text"
        )
    ) == to_multiset(rows)
    assert [size > 0 for _, columns, size in written_steps if "codes" in columns] == [
        True,
        False,
    ]


def test_window_doubling_finds_longest_repeat_per_document(spark):
    words = [f"w{n}" for n in range(200)]
    rows = [(size, " ".join(words[:size])) for size in (4, 5, 9, 10, 39, 170, 200)]
    edge_cases = [
        (None, None),
        (0, ""),
        (1, "a b c d e"),
        (1, "a b c d e"),
        (2, "ha " * 21),
    ]
    expected = [(4, 0), (5, 5), (9, 5), (10, 10), (39, 20), (170, 160), (200, 160)]
    result_df = find_longest_repeats(documents(spark, rows + edge_cases))
    assert to_multiset(result_df) == to_multiset(
        [*expected, (None, 0), (0, 0), (1, 5), (1, 5), (2, 20)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert to_multiset(remove_repeated_passages(documents(spark, rows))) == to_multiset(
        [(1, 0, 0, [], "")] * len(rows)
    )
    assert to_multiset(find_longest_repeats(documents(spark, rows))) == to_multiset(
        [(1, 0)] * len(rows)
    )


def test_drop_repeated_passages_preserves_whitespace_and_schema(spark):
    unchanged_rows = [
        (1, " a b\tc\n d "),
        (5, None),
        (6, ""),
        (7, " \n"),
        (None, "b c"),
    ]
    rows = [
        (2, "\tx\n\na b c y  z\n"),
        (3, "a  b c d\n"),
        *[(4, "a b c\nnew\r\nb c d")] * 2,
        (8, "a b c b c d"),
    ]
    result_df = drop_repeated_passages(
        documents(spark, [*unchanged_rows, *rows]), window=3, first_window=2
    )
    expected_df = documents(
        spark, [*unchanged_rows, (2, "\tx\n\ny  z\n"), *[(4, "new\r\n")] * 2]
    )
    assert result_df.dtypes == expected_df.dtypes
    assert to_multiset(result_df) == to_multiset(expected_df)
    assert drop_repeated_passages(documents(spark, [])).isEmpty()

from __future__ import annotations

import random
from itertools import combinations

import pytest

from annalake.llm.decontamination import (
    PUNCTUATION,
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    to_multiset,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_words,
    words_of,
)


def benchmark(spark, items):
    return (
        documents(spark, items)
        .withColumnRenamed("doc_id", "item_id")
        .selectExpr("*", "0 AS doc_id")
    )


def brute_force(text, items, rule):
    def tokenize(text):
        return [
            word
            for word in (word.strip(PUNCTUATION).lower() for word in words_of(text))
            if word
        ]

    words = tokenize(text)
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        window_size, max_substitutions = (
            (rule.window, rule.substitutions)
            if len(item_words) >= rule.window
            else (len(item_words), 0)
        )
        match_starts = [
            start
            for start in range(len(words) - window_size + 1)
            for item_start in range(len(item_words) - window_size + 1)
            if sum(
                a != b
                for a, b in zip(
                    words[start : start + window_size], item_words[item_start:]
                )
            )
            <= max_substitutions
        ]
        if match_starts and len(item_words) >= rule.shortest_item:
            yield item_id, min(match_starts), max(match_starts) + window_size


@pytest.mark.parametrize("rule", [OverlapRule(), OverlapRule(11, 2, 6, ("###-#",))])
def test_overlaps_match_brute_force(spark, rule):
    rng = random.Random(3)
    items = [generate_words(rng, n) for n in (3, 7, 8, 12, 13, 14, 20, 30)]
    texts = [
        generate_words(rng, rng.randrange(4))
        + apply_random_edits(rng, rng.choice(items), rng.randrange(5))
        + rng.choice([[], *items])
        for _ in range(150)
    ]
    items = [*enumerate(map(" ".join, items)), (50, None), (51, "")]
    rows = [
        *enumerate(map(" ".join, texts)),
        *make_edge_case_documents(items[6][1].replace(" ", ", |\n“")),
    ]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items + items), rule
    )
    expected = [(id_, list(brute_force(text, items, rule))) for id_, text in rows]
    assert to_multiset(result_df.select("doc_id", "overlaps")) == to_multiset(expected)
    assert 20 < sum(not overlaps for _, overlaps in expected) < 130


def test_matches_with_two_substitutions_but_not_three(spark):
    item_words = [f"w{n}" for n in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (
            len(positions),
            " ".join(
                "x" if n in positions else word for n, word in enumerate(item_words)
            ),
        )
        for positions in substitutions
    ]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, [(None, " ".join(item_words))])
    )
    assert to_multiset(result_df.select("doc_id", "contaminated", "item_ids")) == {
        (2, True, (None,)): 78,
        (3, False, ()): 286,
    }


def test_drops_only_contaminated_rows(spark):
    item_text = " ".join(f"w{n}" for n in range(15))
    clean_rows = [(1, "harmless"), (1, "harmless"), (2, None), (None, "")]
    df = documents(
        spark,
        [
            *clean_rows,
            (1, item_text),
            (None, item_text),
            (3, "filler " * 600_000 + item_text),
        ],
    )
    assert to_multiset(
        drop_contaminated(df, benchmark(spark, [(0, item_text)]))
    ) == to_multiset(documents(spark, clean_rows))


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("#####",))


def test_empty_inputs(spark):
    rows = [(1, "a b c d e f g h i j k l m")]
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1
    assert find_contamination(documents(spark, []), benchmark(spark, rows)).isEmpty()

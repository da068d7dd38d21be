from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from annalake.llm.components import connected_components
from annalake.llm.jaccard_join import (
    MAX_PREFIX_MATCHES,
    choose_prefix_matches,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from annalake.llm.totals import PartitionLayout
from tests.llm.support import (
    MULTI_HOP_LAYOUT,
    to_multiset,
    find_connected_components,
    documents,
    apply_random_edits,
    min_non_null_id,
    make_edge_case_documents,
    generate_words,
    words_of,
)


def brute_force(rows, threshold, shingle_size):
    shingle_sets = []
    for _, text in rows:
        words = [word.encode().lower() for word in words_of(text)]
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
                if words
            }
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    ]
    components = find_connected_components(len(rows), edges)
    return [
        (id_, len(shingle_sets[i]), min_non_null_id(rows[j][0] for j in components[i]))
        for i, (id_, _) in enumerate(rows)
    ]


def make_near_duplicate_clusters(seed):
    """Generate star- and chain-shaped clusters of edited copies, with similarities above and below the thresholds."""
    rng, texts = random.Random(seed), []
    for n_words in (1, 3, 5, 6, 9, 14, 25, 40, 60, 90, 150):
        original = generate_words(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randrange(2 + n_words // 15))
            for _ in range(14)
        ]
        for _ in range(6):
            texts.append(apply_random_edits(rng, texts[-1], 1 + n_words // 40))
    rng.shuffle(texts)
    return [
        *enumerate(map(" ".join, texts)),
        *make_edge_case_documents(" ".join(max(texts, key=len))),
    ]


@pytest.mark.parametrize(
    ("threshold", "length", "layout"),
    [
        (0.75, 5, PartitionLayout()),
        (0.5, 2, MULTI_HOP_LAYOUT),
        (0.9, 1, PartitionLayout()),
        (1, 3, PartitionLayout()),
    ],
)
def test_clusters_match_brute_force(spark, threshold, length, layout):
    rows = make_near_duplicate_clusters(length)
    clusters_df = find_near_duplicate_clusters(
        documents(spark, rows), threshold, length, layout
    )
    assert to_multiset(clusters_df.drop("kept")) == to_multiset(
        brute_force(rows, threshold, length)
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{n}" for n in range(20)]
    long_doc_words = [f"x{n}" for n in range(200_000)]
    rows = [(1, words[:8]), (2, words[:7]), (3, words[10:17]), (4, words[10:16])]
    rows += [
        (5, long_doc_words),
        (6, long_doc_words[:-10]),
        (7, long_doc_words[:100_000]),
    ]
    clusters_df = find_near_duplicate_clusters(
        documents(spark, [(id_, " ".join(text)) for id_, text in rows])
    )
    assert dict(clusters_df.select("doc_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
        6: 5,
        7: 7,
    }


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = "one two three four five six"
    rows = [(3, text), (3, text), (3, text.upper()), (4, text), (None, text)]
    rows += [(None, "other"), (5, None), (6, ""), (6, "")]
    df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(3,), (None,), (5,), (6,)]
    )
    assert to_multiset(deduplicated_df) <= to_multiset(df)


def test_large_cluster_avoids_all_pairs_expansion(spark, written_steps):
    rng = random.Random(1)
    original = generate_words(rng, 200)
    rows = [(id_, " ".join(apply_random_edits(rng, original, 2))) for id_ in range(600)]
    assert {
        row.component_id
        for row in find_near_duplicate_clusters(documents(spark, rows)).collect()
    } == {0}
    assert max(
        n_rows for _, columns, n_rows in written_steps if columns[:2] == ["a", "b"]
    ) < 4 * len(rows)


def test_prefix_extends_until_next_shingle_is_too_frequent():
    assert (
        choose_prefix_matches(np.full(100, 3), 100, Fraction(3, 4))
        == MAX_PREFIX_MATCHES
    )
    assert (
        choose_prefix_matches(np.array([3] * 28 + [10**6] * 72), 100, Fraction(3, 4))
        == 3
    )
    assert (
        choose_prefix_matches(np.array([3] * 26 + [10**6] * 74), 100, Fraction(3, 4))
        == 1
    )
    assert choose_prefix_matches(np.array([5]), 1, Fraction(3, 4)) == 1


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 130)]
        + [(200, 201), (201, 200)]
    )
    labels = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    components = find_connected_components(202, edges)
    assert all(
        {other for other in labels if labels[other] == label} == components[node]
        for node, label in labels.items()
    )
    assert len(labels) == 61 + 30 + 2


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text(spark, rows):
    assert to_multiset(
        drop_near_duplicates(documents(spark, rows)).select("doc_id", "text")
    ) == to_multiset(rows)

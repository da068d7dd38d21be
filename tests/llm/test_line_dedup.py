from __future__ import annotations

import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from annalake.llm.corpus import setting
from annalake.llm.line_dedup import drop_repeated_lines, line_dedup_report
from tests.llm.support import (
    to_multiset,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    get_executed_plan,
    generate_words,
    words_of,
)


def brute_force(table, threshold):
    seen_word_sets, results = [], {}
    for row in (
        table.selectExpr("doc_id", "text", "doc_id IS NULL", "xxhash64(text)")
        .orderBy(3, 1, 4)
        .collect()
    ):
        if row[:2] not in results:
            lines, removed_indices = (
                [] if row.text is None else row.text.split("\n")
            ), []
            for index, line in enumerate(lines):
                words = set(words_of(line.lower()))
                if words and any(
                    len(words & previous_words)
                    >= threshold * len(words | previous_words)
                    for previous_words in seen_word_sets
                ):
                    removed_indices.append(index)
                seen_word_sets.append(words)
            remaining_text = "\n".join(
                line for index, line in enumerate(lines) if index not in removed_indices
            )
            results[row[:2]] = (
                row.doc_id,
                len(lines),
                len(removed_indices),
                removed_indices,
                row.text and remaining_text,
            )
        yield results[row[:2]]


@pytest.mark.parametrize(
    ("threshold", "counters"),
    [(0.8, 2**12), (0.8, 4), (0.5, 2**6), (1, 2**10), (0.75, 2)],
)
def test_removed_lines_match_brute_force(spark, threshold, counters):
    rng, lines = random.Random(counters), ["", " \t"] * 5
    for n_words in (1, 2, 4, 5, 8, 13, 20, 40, 80, 90, 200):
        original = generate_words(rng, n_words)
        lines += [
            " ".join(apply_random_edits(rng, original, rng.randrange(2 + n_words // 3)))
            for _ in range(40)
        ]
    rng.shuffle(lines)
    rows = [(id_, "\n".join(lines[id_::70])) for id_ in range(70)]
    df = documents(
        spark,
        rows
        + make_edge_case_documents("a line of its own\r\nc  b a\n\nA LINE OF ITS OWN"),
    )
    assert to_multiset(line_dedup_report(df, threshold, counters)) == to_multiset(
        brute_force(df, Fraction(str(threshold)))
    )


def test_drops_expected_lines_and_preserves_columns(spark):
    long_line = " ".join(f"w{n}" for n in range(50_000))
    rows = [
        (1, "a b c d\n\nx y"),
        (2, "d c b a e\nnew line\n\nNEW  line"),
        (3, "b c d e\n \nx y"),
        (4, None),
        (5, " \n"),
        (6, long_line),
        (7, f"{long_line} more\nend"),
        (8, "\n".join(["again"] * 20_000)),
    ]
    deduplicated_df = drop_repeated_lines(documents(spark, rows), counters=2**12)
    expected_df = documents(
        spark, [rows[0], (2, "new line\n"), *rows[3:6], (7, "end"), (8, "again")]
    )
    assert deduplicated_df.dtypes == expected_df.dtypes
    assert to_multiset(deduplicated_df) == to_multiset(expected_df)


@pytest.mark.parametrize(
    ("given", "expected"), [("-1", [-1, 3]), ("1Y", [1, 1]), ("array(0)", [[0], [0]])]
)
def test_updates_n_chars_only_for_changed_text_and_supported_types(
    spark, given, expected
):
    df = documents(spark, [(1, "old " * 50), (2, "old\nnew")]).selectExpr(
        "doc_id", "text", f"{given} AS n_chars"
    )
    deduplicated_df = drop_repeated_lines(df, counters=4)
    assert deduplicated_df.dtypes == df.dtypes
    assert [
        row.n_chars for row in deduplicated_df.orderBy("doc_id").collect()
    ] == expected


def test_large_cluster_avoids_all_pairs_expansion_and_python_udfs(spark, written_steps):
    rng = random.Random(2)
    original = [f"w{n}" for n in range(40)]
    rows = [
        (id_, " ".join(apply_random_edits(rng, original, 2))) for id_ in range(1500)
    ]
    report_df = line_dedup_report(documents(spark, rows), counters=2**14)
    assert sum(row.n_removed for row in report_df.collect()) == len(rows) - 1
    assert max(
        n_rows for _, columns, n_rows in written_steps if "earlier" in columns
    ) < 30 * len(rows)
    assert not re.search(
        "Python|Pandas|Arrow",
        get_executed_plan(report_df) + "".join(plan for plan, *_ in written_steps),
    )


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_candidate_verification_does_not_shuffle_all_texts(spark):
    # Generate 64 MB of synthetic hash digests, which match no other lines and compress poorly.
    noise_expr = "array_join(transform(sequence(1, 500), n -> sha2(concat(id, '-', n), 256)), '') AS text"
    near_duplicates_df = documents(
        spark, [(-1, "a b c d"), (2**40, "a b c d e"), (None, "a b c d e f")]
    ).select("doc_id", "text")
    df = (
        spark.range(2000)
        .selectExpr("id AS doc_id", noise_expr)
        .union(near_duplicates_df)
    )
    bytes_before = get_shuffle_write_bytes(spark)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        report_df = line_dedup_report(df, counters=2**12)
    assert get_shuffle_write_bytes(spark) - bytes_before < 32_000_000
    assert to_multiset(report_df.where("n_removed > 0")) == to_multiset(
        [(2**40, 1, 1, [0], ""), (None, 1, 1, [0], "")]
    )


def test_distinguishes_words_with_32_bit_hash_collisions(spark):
    words_df = spark.range(300_000).selectExpr(
        "concat('w', id) AS word", "xxhash64(word) & 4294967295 AS low_half"
    )
    hash_buckets_df = words_df.groupBy("low_half").agg(
        F.min("word").alias("one"), F.max("word").alias("other")
    )
    _, word_a, word_b = hash_buckets_df.where("one != other").first()
    lines = [
        word_a,
        word_b,
        f"{word_a} {word_b}",
        f"{word_b} {word_a}",
        f"{word_a} {word_b} a b",
        f"{word_a} {word_b} a b c",
    ]
    report_df = line_dedup_report(documents(spark, [(1, "\n".join(lines))]), counters=4)
    assert report_df.first().removed_lines == [3, 5]


def test_preserves_session_state(spark):
    def get_session_state():
        return (
            spark.conf.get("spark.sql.ansi.enabled"),
            spark.sparkContext._jsc.getPersistentRDDs().size(),
        )

    state_before = get_session_state()
    line_dedup_report(documents(spark, [(1, "a b\nb a")]), counters=4)
    assert get_session_state() == state_before


@pytest.mark.parametrize("counters", [0, 1, 3, 2**27])
def test_rejects_invalid_number_of_counters(spark, counters):
    with pytest.raises(ValueError, match="counters"):
        line_dedup_report(documents(spark, []), counters=counters)


def test_empty_input(spark):
    assert drop_repeated_lines(documents(spark, []), counters=4).isEmpty()

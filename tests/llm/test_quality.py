from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from annalake.llm import crf
from annalake.llm.jobs import train_quality_model, quality_scores
from annalake.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tests.llm.support import to_multiset, documents, make_edge_case_documents

BOUNDS = np.array([0, 0, 1, 6, 6, 9, 9])

# Synthetic examples of prose and spam.
HIGH_QUALITY_TEXT = "The river rose in the night, and by morning the lower road was closed to all traffic."
LOW_QUALITY_TEXT = "BUY!! NOW!! CHEAP!! BUY!! NOW!! CHEAP!! BUY!! NOW!! CHEAP!! BUY!! NOW!! CHEAP!! BUY!! NOW!!"


@pytest.fixture(scope="module")
def model(spark, test_data):
    return train_quality_model(spark, str(test_data / "sf0.1"))


def test_marginals_match_brute_force():
    unary_scores = np.random.default_rng(0).normal(size=9) * 2
    expected = []
    for start, end in pairwise(BOUNDS):
        label_sequences = np.array(list(product((0, 1), repeat=end - start)))
        weights = np.exp(
            label_sequences @ unary_scores[start:end]
            + 1.3 * (np.diff(label_sequences) == 0).sum(axis=1)
        )
        expected += list(weights @ label_sequences / weights.sum())
    assert crf.marginals(unary_scores, 1.3, BOUNDS) == pytest.approx(expected)


def test_gradient_matches_finite_differences_and_is_zero_at_optimum():
    rng = np.random.default_rng(1)
    data = (rng.normal(size=(9, 3)), rng.integers(2, size=9), BOUNDS)
    params = rng.normal(size=4)
    numerical_gradient = [
        (
            crf.log_loss(params + delta, *data)[0]
            - crf.log_loss(params - delta, *data)[0]
        )
        / 2e-6
        for delta in np.eye(4) * 1e-6
    ]
    assert crf.log_loss(params, *data)[1] == pytest.approx(numerical_gradient, abs=1e-5)
    fitted_params = np.append(*crf.fit(*data, penalty=0.5))
    assert crf.log_loss(fitted_params, *data)[1] + 0.5 * fitted_params == pytest.approx(
        np.zeros(4), abs=0.02
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_held_out_accuracy_for_both_classes(spark, test_data, size):
    scores_df = quality_scores(spark, str(test_data / size)).filter("held_out")
    labeled_df = scores_df.join(
        spark.read.parquet(f"{test_data}/{size}/labels.parquet"), "doc_id"
    )
    acceptance_rates = dict(labeled_df.groupBy("quality").avg("predicted").collect())
    assert acceptance_rates[1] > 0.98 and acceptance_rates[0] < 0.1


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    spark.read.parquet(f"{sample}/documents.parquet").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert train_quality_model(spark, str(tmp_path)) == train_quality_model(
        spark, sample
    )


def test_assigns_per_line_labels_and_weights_score_by_line_length(spark, model):
    row = score_quality(
        documents(
            spark,
            [
                (
                    1,
                    "\n".join(
                        [HIGH_QUALITY_TEXT] * 6 + [""] + [LOW_QUALITY_TEXT * 3] * 6
                    ),
                )
            ],
        ),
        model,
    ).first()
    assert row.n_lines == 12
    assert set(range(8, 13)) <= set(row.bad_lines) <= set(range(5, 13))
    assert row.score == pytest.approx(
        len(HIGH_QUALITY_TEXT) / len(HIGH_QUALITY_TEXT + LOW_QUALITY_TEXT * 3), abs=0.06
    )


def test_edge_case_rows_have_well_defined_scores(spark, model):
    high_quality_rows = [
        (1, "\n".join([HIGH_QUALITY_TEXT] * 40_000)),
        (None, HIGH_QUALITY_TEXT),
        (9005, HIGH_QUALITY_TEXT),
        (9005, HIGH_QUALITY_TEXT),
    ]
    blank_rows = [
        row
        for row in make_edge_case_documents(HIGH_QUALITY_TEXT)
        if not (row[1] or "").strip()
    ]
    df = documents(
        spark, [*high_quality_rows, *blank_rows, (1, LOW_QUALITY_TEXT * 40_000)]
    )
    assert to_multiset(drop_low_quality(df, model)) == to_multiset(
        documents(spark, high_quality_rows)
    )
    assert to_multiset(
        score_quality(documents(spark, blank_rows), model)
    ) == to_multiset((id_, 0.0, 0, []) for id_, _ in blank_rows)


def test_fit_ignores_invalid_labels_and_respects_sample_limits(spark):
    df = documents(
        spark,
        [
            (1, HIGH_QUALITY_TEXT),
            (1, HIGH_QUALITY_TEXT),
            (2, LOW_QUALITY_TEXT),
            (3, HIGH_QUALITY_TEXT),
            (4, LOW_QUALITY_TEXT),
            (5, None),
            (None, LOW_QUALITY_TEXT),
        ],
    )

    def fit_model(labels, training_df=df, **sample_limits):
        return fit_quality_model(
            training_df,
            spark.createDataFrame(labels, "doc_id long, quality int"),
            **sample_limits,
        )

    valid_labels = [(1, 1), (2, 0)]
    invalid_labels = [(3, 0), (3, 1), (4, None), (5, 1), (6, 1), (None, 1)]
    assert (
        fit_model(valid_labels * 2 + invalid_labels)
        == fit_model(valid_labels)
        != fit_model(valid_labels, sample_documents=1)
    )
    assert fit_model(valid_labels, sample_lines=1) in (
        fit_model(valid_labels[:1]),
        fit_model(valid_labels[1:]),
    )
    assert (
        fit_model(invalid_labels)
        == fit_model(valid_labels, documents(spark, []))
        == QualityModel()
    )
    assert score_quality(df.filter("doc_id = 2"), QualityModel()).first().score == 0.5


def test_long_document_does_not_dominate_training_sample(spark):
    rows = [
        (id_, HIGH_QUALITY_TEXT if id_ % 2 else LOW_QUALITY_TEXT) for id_ in range(40)
    ]
    labels_df = spark.createDataFrame(
        [(id_, id_ % 2) for id_ in range(42)], "doc_id long, quality int"
    )
    model_with_long_doc = fit_quality_model(
        documents(spark, [*rows, (41, "\n".join([HIGH_QUALITY_TEXT] * 99))]),
        labels_df,
        sample_lines=100,
    )
    assert model_with_long_doc == fit_quality_model(
        documents(spark, rows), labels_df, sample_lines=100
    )


def test_empty_input(spark, model):
    assert drop_low_quality(documents(spark, []), model).isEmpty()

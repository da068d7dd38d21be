"""Line-level document quality scoring with a conditional random field (CRF).

Each line is represented by its own features and those of the previous and next lines. The CRF predicts the
probability that each line is good, and the document score is the mean probability weighted by line length.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.llm import crf
from annalake.llm.corpus import VALID_TEXT, select_utf8_texts
from annalake.llm.words import (
    to_list_array,
    lengths_to_offsets,
    to_offsets_and_bytes,
    rebatch_by_size,
    parent_indices,
    split_words,
)
from annalake.session import materialize

MIN_QUALITY_SCORE = 0.3

# ASCII character classes. Two more classes are implicit: all other ASCII characters, then all non-ASCII bytes.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
)

# Documents above this fraction of the sample's line limit are excluded so that they cannot dominate the sample.
MAX_DOCUMENT_SHARE = 0.1

_SCORE_SCHEMA = "doc_id long, score double, n_lines long, bad_lines array<int>"


@dataclass(frozen=True)
class QualityModel:
    """CRF feature weights for a line and its two neighbours, and a coupling term that favours equal adjacent labels.

    The default model is untrained and assigns every line a probability of 0.5.
    """

    weights: tuple[float, ...] = ()
    bias: float = 0.0
    coupling: float = 0.0


class _LineFeatures(NamedTuple):
    """Features of the non-blank lines in a batch of texts."""

    bounds: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = 5_000,
    sample_lines: int = 100_000,
    penalty: float = 3.0,
) -> QualityModel:
    """Train a model on ``labels``, which maps a subset of ``doc_id`` values to a ``quality`` of 1 (good) or 0 (bad).

    Whole labelled documents are sampled in hash order, up to ``sample_documents`` documents and ``sample_lines``
    total lines. No document may exceed ``MAX_DOCUMENT_SHARE`` of the line limit. Features are collected to the
    driver, but the text is not. Each line inherits its document's label. Documents are concatenated in pairs so
    that the CRF also sees label transitions within a sequence.

    Null, conflicting and unmatched labels are ignored, and duplicate rows count once. Returns the untrained model
    if there is no training data.
    """
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("avg(quality) AS quality"))
    )
    doc_labels = doc_labels.filter("quality IN (0, 1)").join(
        documents.select("doc_id").distinct(), "doc_id"
    )
    doc_labels = materialize(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    )
    labelled_docs = select_utf8_texts(documents).join(F.broadcast(doc_labels), "doc_id")
    featurized = labelled_docs.selectExpr(
        "xxhash64(doc_id, text_hash) AS turn", "quality", "text"
    ).mapInArrow(
        _featurize_batches,
        "turn long, quality double, n_lines long, features array<double>",
    )
    max_doc_lines = math.ceil(MAX_DOCUMENT_SHARE * sample_lines)
    featurized = materialize(
        featurized.filter(f"n_lines BETWEEN 1 AND {max_doc_lines}").dropDuplicates(
            ["turn"]
        )
    )
    line_counts = (
        featurized.select("turn", "n_lines")
        .orderBy("turn")
        .limit(sample_documents)
        .toArrow()
    )
    sampled_hashes = line_counts["turn"].to_numpy()[
        np.cumsum(line_counts["n_lines"].to_numpy()) <= sample_lines
    ]
    if not len(sampled_hashes):
        return QualityModel()

    sample = (
        featurized.filter(F.col("turn") <= int(sampled_hashes[-1]))
        .toArrow()
        .sort_by("turn")
    )
    n_lines = sample["n_lines"].to_numpy()
    sequence_offsets = np.append(lengths_to_offsets(n_lines)[:-1:2], n_lines.sum())
    line_features = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(sequence_offsets[-1], -1)
    )
    features = np.hstack(
        [line_features[indices] for indices in _neighbour_indices(sequence_offsets)]
    )
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.1)
    standardized = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    coefs, coupling = crf.fit(
        standardized,
        np.repeat(sample["quality"].to_numpy(), n_lines),
        sequence_offsets,
        penalty,
    )
    weights = coefs[:-1] / scale
    return QualityModel(
        tuple(weights.tolist()), float(coefs[-1] - weights @ mean), coupling
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, ``n_lines`` and ``bad_lines`` for each input row.

    Text is split on line feeds. Blank lines are skipped and not counted in ``n_lines``. ``bad_lines`` holds the
    zero-based numbers of the lines that are more likely bad than good.

    The score depends only on the text. Null or blank text scores 0. Null ids and duplicate rows are preserved,
    other columns are ignored, and empty input returns an empty DataFrame.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]} | _score_texts(model, batch["text"])
            )

    return (
        select_utf8_texts(documents)
        .drop("text_hash")
        .mapInArrow(score_batches, _SCORE_SCHEMA)
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``min_score``, preserving all columns regardless of type.

    No shuffle is required, and only the text column is sent to Python workers.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = (
            _score_texts(model, batch["text"])["score"]
            for batch in rebatch_by_size([pa.record_batch({"text": texts})])
        )
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return documents.filter(score(F.expr(VALID_TEXT)) >= min_score)


def _score_texts(
    model: QualityModel, texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    lines = _extract_line_features(texts)
    neighbours = _neighbour_indices(lines.bounds)
    weights = np.reshape(
        model.weights or np.zeros(len(neighbours) * lines.features.shape[1]),
        (len(neighbours), -1),
    )
    unary_scores = model.bias + sum(
        (lines.features @ coefs)[indices] for coefs, indices in zip(weights, neighbours)
    )
    p_good = crf.marginals(unary_scores, model.coupling, lines.bounds)
    text_indices = parent_indices(lines.bounds)
    total_lengths = np.bincount(text_indices, lines.lengths, len(texts))
    return {
        "score": np.bincount(text_indices, p_good * lines.lengths, len(texts))
        / np.maximum(total_lengths, 1),
        "n_lines": np.diff(lines.bounds),
        "bad_lines": to_list_array(
            lengths_to_offsets(p_good < 0.5)[lines.bounds],
            lines.numbers[p_good < 0.5].astype(np.int32),
        ),
    }


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        lines = _extract_line_features(batch["text"])
        features = to_list_array(
            lines.bounds * lines.features.shape[1], lines.features.ravel()
        )
        feature_columns = {"n_lines": np.diff(lines.bounds), "features": features}
        yield pa.record_batch(
            {"turn": batch["turn"], "quality": batch["quality"]} | feature_columns
        )


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_by_text.flatten())
    offsets = lines_by_text.offsets.to_numpy()
    lengths = pc.utf8_length(lines).to_numpy()
    line_numbers = np.arange(len(lines)) - offsets[parent_indices(offsets)]
    non_blank = lengths > 0
    lines = lines.filter(non_blank)
    features = np.column_stack([*_character_features(lines), *_word_features(lines)])
    return _LineFeatures(
        lengths_to_offsets(non_blank)[offsets],
        line_numbers[non_blank],
        lengths[non_blank],
        features,
    )


def _character_features(lines: pa.Array) -> list[np.ndarray]:
    """Compute each line's character class ratios, plus flags for a lowercase start and terminal punctuation."""
    n_classes = len(CHARACTER_CLASSES) + 2
    byte_to_class = np.repeat([n_classes - 2, n_classes - 1], 128).astype(np.uint8)
    for class_id, chars in enumerate(CHARACTER_CLASSES):
        byte_to_class[list(chars.encode())] = class_id
    offsets, data = to_offsets_and_bytes(lines)
    classes = byte_to_class[data]
    counts = [
        np.add.reduceat(classes == class_id, offsets[:-1], dtype=np.int32)
        for class_id in range(n_classes)
    ]
    ends_sentence = np.isin(data[offsets[1:] - 1], list(b'.?"'))
    return [
        *(count / np.diff(offsets) for count in counts),
        classes[offsets[:-1]] == 0,
        ends_sentence,
    ]


def _word_features(lines: pa.Array) -> list[np.ndarray]:
    """Compute word count features and ratios of short, long, alphabetic, uppercase, title-case and repeated words."""
    offsets, codes, vocabulary = split_words(lines)
    line_indices = parent_indices(offsets)
    n_words = np.diff(offsets)
    lengths = pc.utf8_length(vocabulary).to_numpy()
    stripped = pc.ascii_trim(vocabulary, CHARACTER_CLASSES[-1])
    vocab_masks = [
        lengths <= 3,
        lengths >= 12,
        *(
            predicate(stripped).to_numpy(zero_copy_only=False)
            for predicate in (pc.utf8_is_alpha, pc.utf8_is_upper, pc.utf8_is_title)
        ),
    ]
    # The line index is in the high bits, so sorting only reorders words within each line.
    line_word_keys = line_indices << 32 | codes
    repeat_masks = [
        np.diff(keys, prepend=-1) == 0
        for keys in (line_word_keys, np.sort(line_word_keys))
    ]
    ratios = [
        np.bincount(line_indices[mask], minlength=len(lines)) / n_words
        for mask in (*(m[codes] for m in vocab_masks), *repeat_masks)
    ]
    return [1 / n_words, np.minimum(np.log(n_words) / 6, 1), *ratios]


def _neighbour_indices(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the current, previous and next index for each line, clamped to the boundaries of its sequence."""
    indices = np.arange(offsets[-1])
    sequence_ids = parent_indices(offsets)
    return (
        indices,
        np.maximum(indices - 1, offsets[sequence_ids]),
        np.minimum(indices + 1, offsets[sequence_ids + 1] - 1),
    )

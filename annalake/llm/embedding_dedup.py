"""Cluster near-duplicate embeddings using binary quantization.

Each unit vector is randomly rotated and quantized to its sign bits. The cosine similarity between the vector and
its code is stored as a correction factor. The inner product of the code with another vector, divided by that
factor, is an unbiased estimate of their cosine similarity with a known error (Gao and Long, "RaBitQ", 2024).
Only pairs whose upper confidence bound reaches the threshold are recomputed exactly.

If a label has more vectors than fit in a block, they are first bucketed by several rounds of random-hyperplane
locality-sensitive hashing (LSH), which keeps the cost well below quadratic. Within a bucket, vectors are compared
one block pair at a time. Each task emits match counts and a spanning forest rather than all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.llm.components import connected_components, merged
from annalake.llm.corpus import run_with_cleanup
from annalake.llm.words import to_binary_array, to_list_array, to_offsets_and_bytes
from annalake.session import materialize

# Number of vectors that a task compares against a block at a time.
ROWS_PER_SLICE = 128

_QUANTIZED_SCHEMA = "family long, node long, copies long, vector {}, code binary, factor double, buckets array<long>"
_VALID_VECTOR_FILTER = """label IS NOT NULL AND exists(vector, x -> x != 0)
             AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for the near-duplicate search.

    ``miss_rate`` bounds the false negative rate for a pair exactly at ``threshold``, separately for LSH bucketing
    and for quantization. More similar pairs are missed far less often. ``block_rows`` is the target number of
    vectors in each of the two blocks that a task compares.
    """

    threshold: float = 0.93
    miss_rate: float = 1e-5
    block_rows: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1 and 0 < self.miss_rate < 1 and self.block_rows > 0
        ):
            raise ValueError(
                "threshold and miss_rate must lie between 0 and 1, and a block needs rows"
            )


class Quantizer:
    """Binary quantizer for unit vectors of a fixed dimension. Every task derives the same rotation from the seed."""

    def __init__(self, dimension: int, seed: int):
        self.bits = 64 * math.ceil(dimension / 64)
        q, r = np.linalg.qr(
            np.random.default_rng([seed, dimension]).normal(size=(self.bits, dimension))
        )
        self._rotation = (q * np.sign(np.diag(r))).T

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        return unit_vectors @ self._rotation

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed sign bits of the rotated vectors and their correction factors."""
        rotated = self.rotate(unit_vectors)
        return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(
            axis=1
        ) / math.sqrt(self.bits)

    def estimate(
        self, codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
    ) -> np.ndarray:
        """Return unbiased cosine similarity estimates between each quantized vector and each rotated vector."""
        corrected = (np.unpackbits(codes, axis=1) * 2.0 - 1) / (
            factors[:, None] * math.sqrt(self.bits)
        )
        return corrected.astype(rotated.dtype) @ rotated.T

    def deviation(self, factors: np.ndarray, cosine: float) -> np.ndarray:
        """Return the standard deviation of each quantized vector's estimate at the given true cosine similarity."""
        return np.sqrt(
            np.maximum(1 / factors**2 - 1, 0) * (1 - cosine**2) / (self.bits - 1)
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``embeddings`` must have ``vec_id``, ``embedding`` and ``label`` columns. Two rows match if they have the same
    label and dimension and their double-precision cosine similarity reaches the threshold. There are no false
    positives. ``n_links`` counts a row's matches, ``component_id`` is the smallest id in its connected component,
    and ``kept`` flags the row with that id.

    A row never matches if its label or vector is null, or its vector is empty, all zeros or has a null or
    non-finite element. Duplicate rows match each other and get the same result. Null ids sort last.
    Other columns are ignored, and empty input produces an empty result.
    """
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "label", "embedding AS vector"
    )

    def run_pipeline() -> DataFrame:
        grouped_vectors = rows.filter(_VALID_VECTOR_FILTER).groupBy("label", "vector")
        nodes = grouped_vectors.agg(
            F.expr("count(*) AS copies"), F.expr("min(vec_id) AS first_id")
        )
        nodes = materialize(
            nodes.selectExpr(
                "*",
                "size(vector) AS dimension",
                "monotonically_increasing_id() AS node",
            )
        )
        matches = materialize(
            _compare_blocks(materialize(_quantize_vectors(nodes, config)), config)
        )
        components = connected_components(
            matches.filter("node != root")
            .selectExpr("node AS a", "root AS b")
            .distinct()
        )
        node_components = merged(
            nodes.selectExpr("node", "first_id", "node AS component"), components
        )
        component_ids = materialize(
            node_components.groupBy("component").agg(
                F.expr("min(first_id) AS component_id")
            )
        )
        match_counts = matches.groupBy("node").agg(F.expr("sum(partners) AS partners"))
        results = nodes.join(
            node_components.join(component_ids, "component"), "node"
        ).join(match_counts, "node", "left")
        return rows.join(results, ["label", "vector"], "left").selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )

    return run_with_cleanup(embeddings.sparkSession, run_pipeline).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )


def _quantize_vectors(nodes: DataFrame, config: SearchConfig) -> DataFrame:
    """Quantize each distinct vector and assign its LSH buckets. ``family`` identifies a (label, dimension) group."""
    families = nodes.groupBy("label", "dimension").agg(
        F.expr("min(node) AS family"), F.expr("count(*) AS members")
    )
    n_planes_col = F.expr(
        f"int(greatest(ceil(log2(members / {config.block_rows})), 0))"
    )
    nodes_with_planes = nodes.join(
        materialize(families.withColumn("planes", n_planes_col)), ["label", "dimension"]
    )

    def quantize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.column_stack([batch["dimension"], batch["planes"]])
            for shape in np.unique(shapes, axis=0):
                group, (dimension, n_planes) = (
                    batch.filter((shapes == shape).all(axis=1)),
                    shape.tolist(),
                )
                unit_vectors = _normalize_vectors(group["vector"])
                row_offsets = np.arange(len(group) + 1)
                codes, factors = Quantizer(dimension, config.seed).encode(unit_vectors)
                buckets = _assign_lsh_buckets(unit_vectors, n_planes, config)
                quantized_columns = {
                    "code": to_binary_array(
                        row_offsets * codes.shape[1], codes.ravel()
                    ),
                    "factor": factors,
                    "buckets": to_list_array(
                        row_offsets * buckets.shape[1], buckets.ravel()
                    ),
                }
                yield pa.record_batch(
                    {
                        name: group[name]
                        for name in ("family", "node", "copies", "vector")
                    }
                    | quantized_columns
                )

    schema = _QUANTIZED_SCHEMA.format(nodes.schema["vector"].dataType.simpleString())
    return nodes_with_planes.select(
        "family", "node", "copies", "vector", "dimension", "planes"
    ).mapInArrow(quantize_batches, schema)


def _assign_lsh_buckets(
    unit_vectors: np.ndarray, n_planes: int, config: SearchConfig
) -> np.ndarray:
    """Hash each vector with ``n_planes`` random hyperplanes, in enough independent rounds to meet the miss rate."""
    collision_probability = (1 - math.acos(config.threshold) / math.pi) ** n_planes
    n_rounds = (
        math.ceil(math.log(config.miss_rate) / math.log1p(-collision_probability))
        if n_planes
        else 1
    )
    normals = np.random.default_rng([config.seed, unit_vectors.shape[1], 1]).normal(
        size=(n_rounds, unit_vectors.shape[1], n_planes)
    )
    return np.column_stack(
        [
            (unit_vectors @ round_normals > 0) @ (1 << np.arange(n_planes))
            for round_normals in normals
        ]
    )


def _compare_blocks(quantized: DataFrame, config: SearchConfig) -> DataFrame:
    """For each block pair, return every matched ``node``, its matching row count (``partners``) and tree ``root``."""
    bucket_key = ["family", "round", "bucket"]
    bucketed = quantized.selectExpr("*", "posexplode(buckets) AS (round, bucket)")
    bucket_sizes = bucketed.groupBy(*bucket_key).count().filter("count > 1")
    bucket_sizes = materialize(
        bucket_sizes.selectExpr(
            *bucket_key, f"ceil(count / {config.block_rows}) AS blocks"
        )
    )
    block_pairs = bucketed.join(bucket_sizes, bucket_key).selectExpr(
        "*",
        "pmod(xxhash64(node), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    block_pairs = block_pairs.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )

    def compare_block_pair(rows: pa.Table) -> pa.Table:
        return _link_similar_vectors(
            rows.sort_by(
                [("block", "ascending"), ("node", "ascending")]
            ).combine_chunks(),
            config,
        )

    return block_pairs.groupBy(*bucket_key, "low", "high").applyInArrow(
        compare_block_pair, "node long, partners long, root long"
    )


def _link_similar_vectors(rows: pa.Table, config: SearchConfig) -> pa.Table:
    """Match the vectors in the ``low`` block against those in the ``high`` block, which may be the same block."""
    unit_vectors = _normalize_vectors(rows["vector"])
    quantizer = Quantizer(unit_vectors.shape[1], config.seed)
    codes = to_offsets_and_bytes(rows["code"].combine_chunks())[1].reshape(
        len(rows), -1
    )
    nodes, copy_counts, factors, block_ids = (
        rows[name].to_numpy() for name in ("node", "copies", "factor", "block")
    )
    earlier_buckets = (
        pc.list_flatten(rows["buckets"])
        .to_numpy()
        .reshape(len(rows), -1)
        .T[: rows["round"][0].as_py()]
    )
    margins = -NormalDist().inv_cdf(config.miss_rate) * quantizer.deviation(
        factors, config.threshold
    )
    rotated = quantizer.rotate(unit_vectors).astype(np.float32)

    low_end = np.sum(block_ids == rows["low"][0].as_py())
    high_start = np.sum(block_ids < rows["high"][0].as_py())
    match_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for start in range(0, low_end, ROWS_PER_SLICE):
        left_slice = slice(start, min(start + ROWS_PER_SLICE, low_end))
        right_start = max(start, high_start)
        upper_bounds = (
            quantizer.estimate(
                codes[left_slice], factors[left_slice], rotated[right_start:]
            )
            + margins[left_slice, None]
        )
        left, right = np.nonzero(upper_bounds >= config.threshold) + np.array(
            [[start], [right_start]]
        )
        left, right = left[left < right], right[left < right]
        # Skip pairs that shared a bucket in an earlier round to avoid double counting.
        for buckets in earlier_buckets:
            left, right = (
                left[buckets_differ := buckets[left] != buckets[right]],
                right[buckets_differ],
            )
        is_match = _cosine_similarities(unit_vectors, left, right) >= config.threshold
        left, right = left[is_match], right[is_match]
        np.add.at(match_counts, left, copy_counts[right])
        np.add.at(match_counts, right, copy_counts[left])
        roots = _union_roots(roots, left, right)
    return pa.table(
        {"node": nodes, "partners": match_counts, "root": nodes[roots]}
    ).filter(match_counts > 0)


def _cosine_similarities(
    unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's exact cosine similarity, using one matrix product over the distinct vectors involved."""
    (unique_left, row_indices), (unique_right, col_indices) = np.unique(
        left, return_inverse=True
    ), np.unique(right, return_inverse=True)
    return (unit_vectors[unique_left] @ unit_vectors[unique_right].T)[
        row_indices, col_indices
    ]


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest in which every node points directly to the smallest index in its tree."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

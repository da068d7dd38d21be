"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Shingles are sorted globally by ascending document frequency. Two sufficiently similar sets must share a shingle
in their prefixes, and extending both prefixes by one shingle requires one more match (Wang, Li and Feng, "Can we
beat the prefix filtering?", 2012). Each document uses the prefix length with the lowest estimated cost, based on
its shingles' document frequencies. Only pairs with the required number of prefix matches are verified.

Clusters of near-duplicates are never expanded into all their pairs. Members are first compared with a
representative pivot, and the main join then only pairs documents that are not yet connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from annalake.llm.blocks import (
    Block,
    read_blocks,
    materialize_blocks,
    build_word_blocks,
)
from annalake.llm.components import connected_components, merged
from annalake.llm.corpus import (
    DOCUMENT_KEY,
    run_with_cleanup,
    select_utf8_texts,
    restore_document_columns,
    join_document_results,
)
from annalake.llm.totals import (
    Entries,
    PartitionLayout,
    aggregate_across_blocks,
    read_totals,
)
from annalake.llm.words import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    window_hashes,
    window_starts,
)
from annalake.session import materialize

# Upper bound on the number of prefix matches that a document can require.
MAX_PREFIX_MATCHES = 8

# Per-shingle cost of verifying a candidate pair, measured in index entries read.
VERIFICATION_COST = 0.25

# A shingle in at least this many prefixes suggests a near-duplicate cluster. Each member is first compared
# with up to MAX_PIVOTS pivots.
HOT_SHINGLE_THRESHOLD = 6
MAX_PIVOTS = 2

_UNGROUPED = -1
_SHINGLE_SET_SCHEMA = "digest binary, first_id long, size long, matches long, bits long, more_bits long, shared array<long>"


def find_near_duplicate_clusters(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``documents``.

    Texts are ASCII-lowercased and split into words on ASCII whitespace. Each document is represented by the set
    of 64-bit hashes of its ``shingle_words``-word shingles; a shorter document is a single shingle. Two documents
    are linked if their Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest id in the
    connected component, and ``kept`` flags the cluster's representative.

    A null text or one without words has an empty set and forms a singleton cluster. Null ids sort last, so
    ``component_id`` is null only if every id in the cluster is null. If different texts share the smallest id,
    the text digest breaks the tie. Duplicate rows get the same result. Other columns are ignored, and empty
    input produces an empty result.
    """
    return _cluster_documents(documents, threshold, shingle_words, layout).drop(
        "text_hash"
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Return the representative row of each cluster from ``find_near_duplicate_clusters``, with all its columns.

    Rows with the same id and text are deduplicated, keeping the one that sorts first by its other columns.
    """
    representatives = (
        _cluster_documents(documents, threshold, shingle_words, layout)
        .filter("kept")
        .groupBy(*DOCUMENT_KEY)
        .count()
    )
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        F.expr("if(count > 1, to_json(document), '')")
    )
    joined = join_document_results(documents, materialize(representatives), "inner")
    unique_rows = joined.filter("count = 1")
    duplicate_rows = joined.filter("count > 1")
    return restore_document_columns(unique_rows).union(
        restore_document_columns(
            duplicate_rows.withColumn("n", F.row_number().over(window)).filter("n = 1")
        )
    )


def _cluster_documents(
    documents: DataFrame, threshold: float, shingle_words: int, layout: PartitionLayout
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and a shingle needs at least one word"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = select_utf8_texts(documents).withColumn(
        "digest", F.expr("unhex(md5(text))")
    )

    def build_clusters() -> DataFrame:
        sets = run_with_cleanup(
            documents.sparkSession,
            lambda: _build_shingle_sets(texts, min_similarity, shingle_words, layout),
        )
        linkable = sets.filter("matches > 0")
        nodes = sets.drop("shared").withColumn("component", F.col("node"))
        pivot_components = connected_components(
            _verify_pairs(
                _pivot_pairs(linkable, min_similarity), linkable, min_similarity
            )
        )
        candidates = _candidate_pairs(linkable, pivot_components, min_similarity)
        component_edges = _verify_pairs(
            materialize(candidates), linkable, min_similarity
        ).selectExpr("a_group AS a", "b_group AS b")
        labelled = materialize(
            merged(
                merged(nodes, pivot_components), connected_components(component_edges)
            )
        )
        representative = F.expr(
            "min(struct(first_id IS NULL, first_id, digest)) AS first"
        )
        clusters = labelled.join(
            materialize(labelled.groupBy("component").agg(representative)), "component"
        )
        return texts.join(clusters, "digest").selectExpr(
            *DOCUMENT_KEY,
            "size AS n_shingles",
            "if(size = 0, doc_id, first.first_id) AS component_id",
            "size = 0 OR (digest = first.digest AND doc_id <=> first.first_id) AS kept",
        )

    return run_with_cleanup(documents.sparkSession, build_clusters)


def _build_shingle_sets(
    texts: DataFrame, least: Fraction, shingle_words: int, layout: PartitionLayout
) -> DataFrame:
    """Return one ``node`` per distinct text, with its set ``size`` and its ``shared`` shingles, rarest first.

    ``matches`` is the required number of prefix matches, or 0 if the set has too many unique shingles to reach
    the similarity threshold ``least``. Each shared shingle toggles one bit in ``bits`` and one in ``more_bits``,
    so the Hamming distance of either bitmap is a lower bound on the size of two sets' symmetric difference.
    """
    distinct_texts = texts.groupBy("digest").agg(
        F.expr("min(doc_id) AS first_id"), F.expr("first(text) AS text")
    )
    blocks, n_words = materialize_blocks(
        build_word_blocks(distinct_texts, layout, lower_ascii=True)
    )
    frequencies = materialize(
        aggregate_across_blocks(
            blocks,
            partial(_emit_document_frequencies, shingle_words),
            np.add,
            n_words,
            layout,
        )
    )
    sets = blocks.join(frequencies, "block", "left").mapInArrow(
        partial(_sort_shingles_by_frequency, least, shingle_words), _SHINGLE_SET_SCHEMA
    )
    return sets.withColumn("node", F.monotonically_increasing_id())


def _extract_shingles(
    block: Block, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct shingle hashes, and its distinct (text index, shingle index) pairs as two arrays."""
    hashes = block.hashes()
    starts = window_starts(block.bounds, length)
    text_indices = [parent_indices(block.bounds)[starts]]
    shingles = [window_hashes(hashes, length)[starts]]
    for n_words in range(1, length):
        if len(short_texts := np.flatnonzero(np.diff(block.bounds) == n_words)):
            text_indices.append(short_texts)
            shingles.append(window_hashes(hashes, n_words)[block.bounds[short_texts]])
    keys, key_indices = np.unique(np.concatenate(shingles), return_inverse=True)
    pairs = np.sort(np.concatenate(text_indices) << 32 | key_indices)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return keys, pairs >> 32, pairs & 0xFFFFFFFF


def _emit_document_frequencies(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Entries]:
    for block, row in read_blocks(batches):
        keys, _, key_indices = _extract_shingles(block, length)
        yield row["block"].as_py(), keys, np.bincount(key_indices)


def _sort_shingles_by_frequency(
    least: Fraction, length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, row in read_blocks(batches):
        keys, text_indices, key_indices = _extract_shingles(block, length)
        doc_freqs = read_totals(row["totals"])[key_indices]
        n_texts = len(block.details)
        sizes = np.bincount(text_indices, minlength=n_texts)
        n_shared = np.bincount(text_indices[doc_freqs > 1], minlength=n_texts)
        linkable = (n_shared * least.denominator >= sizes * least.numerator) & (
            sizes > 0
        )
        selected = np.flatnonzero((doc_freqs > 1) & linkable[text_indices])
        # Each text's shingles are already sorted by hash, so the stable sort breaks frequency ties by hash.
        selected = selected[np.lexsort((doc_freqs[selected], text_indices[selected]))]
        offsets = lengths_to_offsets(n_shared * linkable)
        matches = np.zeros(n_texts, np.int64)
        for index in np.flatnonzero(linkable):
            other_doc_counts = (
                doc_freqs[selected[offsets[index] : offsets[index + 1]]] - 1
            )
            matches[index] = choose_prefix_matches(
                other_doc_counts, int(sizes[index]), least
            )
        shared = keys[key_indices[selected]].view(np.int64)
        columns = {"size": sizes, "matches": matches}
        for bitmap_col, shift in (("bits", 0), ("more_bits", 6)):
            columns[bitmap_col] = np.zeros(n_texts, np.int64)
            np.bitwise_xor.at(
                columns[bitmap_col], text_indices[selected], 1 << (shared >> shift & 63)
            )
        columns["shared"] = to_list_array(offsets, shared)
        yield pa.record_batch(
            {name: block.details[name] for name in ("digest", "first_id")} | columns
        )


def choose_prefix_matches(
    other_doc_counts: np.ndarray, size: int, least: Fraction
) -> int:
    """Return the number of required prefix matches that minimizes a set's estimated join cost.

    ``other_doc_counts`` gives the number of other sets containing each non-unique shingle, rarest first. A longer
    prefix reads more index entries, but prunes more candidates because each must match more of them.
    """
    min_overlap = math.ceil(least * size)
    entries_read = np.cumsum(other_doc_counts)[len(other_doc_counts) - min_overlap :][
        :MAX_PREFIX_MATCHES
    ]
    estimated_candidates = np.minimum(
        entries_read / np.arange(1, len(entries_read) + 1), entries_read[0]
    )
    return (
        int(np.argmin(entries_read + VERIFICATION_COST * size * estimated_candidates))
        + 1
    )


def _ratio_at_least(min_ratio: Fraction, numerator: str, denominator: str) -> str:
    return f"({numerator}) * {min_ratio.denominator} >= ({denominator}) * {min_ratio.numerator}"


def _select_prefixes(sets: DataFrame, least: Fraction) -> DataFrame:
    min_overlap = (
        f"(size * {least.numerator} + {least.denominator - 1}) div {least.denominator}"
    )
    # Sets with too few shared shingles to link get an empty prefix: Spark may evaluate the slice before filtering them out.
    prefix = f"slice(shared, 1, int(greatest(size(shared) - {min_overlap} + matches, 0))) AS prefix"
    return sets.selectExpr(
        "node",
        "size",
        "matches",
        "bits",
        "more_bits",
        "bigint(size(shared)) AS n_shared",
        prefix,
    )


def _entries(prefixes: DataFrame) -> DataFrame:
    """Explode prefixes into one row per ``shingle``; ``rest`` counts the set's shingles from that position onward."""
    exploded = prefixes.selectExpr("*", "posexplode(prefix) AS (position, shingle)")
    return exploded.withColumn("rest", F.expr("n_shared - position")).drop(
        "prefix", "position"
    )


def _pivot_pairs(sets: DataFrame, least: Fraction) -> DataFrame:
    """Pair sets that share a hot prefix shingle with its pivot, the one with the lowest fraction of unique shingles."""
    entries = _entries(_select_prefixes(sets, least))
    uniqueness = "shiftleft((size - n_shared) * 1000 div size, 48) + shiftrightunsigned(xxhash64(node), 16)"
    pivots = entries.groupBy("shingle").agg(
        F.expr(f"min_by(node, {uniqueness}) AS b"), F.expr("count(*) AS holders")
    )
    pivot_matches = entries.join(
        materialize(pivots.filter(f"holders >= {HOT_SHINGLE_THRESHOLD}")), "shingle"
    ).filter("node != b")
    pivot_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "b")
    )
    ranked = pivot_matches.groupBy("node", "b").count().withColumn("choice", pivot_rank)
    return ranked.filter(f"choice <= {MAX_PIVOTS}").selectExpr("node AS a", "b")


def _candidate_pairs(
    sets: DataFrame, components: DataFrame, least: Fraction
) -> DataFrame:
    """Return the pairs that have enough prefix matches and are not already connected in ``components``."""
    prefixes = materialize(
        _select_prefixes(sets, least)
        .join(components, "node", "left")
        .fillna(_UNGROUPED, "component")
    )
    probes = _entries(prefixes)
    min_overlap_ratio = least / (1 + least)
    # The overlap must cover a larger fraction of the smaller set, so indexing a shorter prefix is enough.
    index = probes.filter(
        _ratio_at_least(
            2 * min_overlap_ratio, "least(n_shared, rest + matches - 1)", "size"
        )
    )
    index = index.toDF(
        *(name if name == "shingle" else f"b_{name}" for name in index.columns)
    )
    # Join on each shingle's distinct components first to avoid generating pairs within a component.
    shingle_components = materialize(index.select("shingle", "b_component").distinct())
    routed_probes = probes.join(shingle_components, "shingle").filter(
        f"component != b_component OR component = {_UNGROUPED}"
    )
    joined = routed_probes.join(index, ["shingle", "b_component"])
    candidates = joined.filter("size > b_size OR (size = b_size AND node > b_node)")
    candidates = candidates.withColumn("asked", F.least("matches", "b_matches"))
    hamming_distance = (
        "greatest(bit_count(bits ^ b_bits), bit_count(more_bits ^ b_more_bits))"
    )
    bitmap_bound = f"shiftright(n_shared + b_n_shared - {hamming_distance}, 1)"
    max_overlap = (
        f"least(n_shared, b_n_shared, {bitmap_bound}, least(rest, b_rest) + asked - 1)"
    )
    pairs = candidates.filter(
        _ratio_at_least(min_overlap_ratio, max_overlap, "size + b_size")
    ).selectExpr(
        "node AS a",
        "b_node AS b",
        f"if(component = {_UNGROUPED}, node, component) AS a_group",
        f"if(b_component = {_UNGROUPED}, b_node, b_component) AS b_group",
        "asked",
    )
    return (
        pairs.groupBy(*pairs.columns)
        .count()
        .filter("count >= asked")
        .drop("asked", "count")
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Keep the node pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold ``least``."""
    joined = pairs
    for side in ("a", "b"):
        joined = joined.join(
            sets.selectExpr(
                f"node AS {side}", f"size AS {side}_size", f"shared AS {side}_set"
            ),
            side,
        )
    overlap = "bigint(size(array_intersect(a_set, b_set)))"
    return joined.filter(
        _ratio_at_least(least / (1 + least), overlap, "a_size + b_size")
    ).select(*pairs.columns)

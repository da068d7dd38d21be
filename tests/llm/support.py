"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.llm.totals import PartitionLayout

Document = tuple[int | None, str | None]

# Use tiny blocks and ranges so that a few dozen documents are enough to require multiple hops.
MULTI_HOP_LAYOUT = PartitionLayout(
    block_bytes=1500, entries_per_range=400, ranges_per_hop=4
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "document",
    "text_hash",
    "digest",
    "node",
    "size",
    "count",
    "n",
    "line",
    "lines",
    "words",
    "rest",
    "rank",
    "row",
    "start",
    "score",
    "kept",
    "component_id",
    "overlaps",
    "seed",
    "block",
    "first_lines",
    "_stretch",
    "odd.name",
)


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to test name collisions."""
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), "doc_id long, text string"
    )
    return df.withColumns(
        {
            "n_chars": F.length("text").cast("long"),
            **{name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES},
        }
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, converting lists and structs to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 3000
) -> list[str]:
    """Generate random words with a skewed distribution: a few are very common and most are rare."""
    return [f"wé{int(vocabulary ** rng.random())}" for _ in range(n_words)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with up to ``n_edits`` random substitutions, insertions or deletions."""
    edited = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2)
        )
    return edited


def make_edge_case_documents(text: str) -> list[Document]:
    """Build rows covering null, empty and blank text, copies of ``text``, and null, duplicate and negative IDs."""
    blank_rows = [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c \n"),
        (9004, None),
        (None, None),
        (9002, ""),
    ]
    return [
        *blank_rows,
        (None, text),
        (9005, text),
        (9005, text),
        (9006, text.upper()),
        (9006, "one"),
        (-7, "a\tb\rc"),
    ]


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node."""
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return components


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    return min((id_ for id_ in ids if id_ is not None), default=None)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

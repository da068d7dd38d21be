"""Store a corpus as blocks of hashed words, with a few megabytes of text per row.

Multi-pass operators only need to tokenize and hash the text once. The table is materialized to shared
storage, so a retried task reads the same blocks with the same ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.llm.totals import PartitionLayout, pack, unpack
from annalake.llm.words import (
    lengths_to_offsets,
    rebatch_by_size,
    hash_strings,
    concat_ranges,
    split_words,
)
from annalake.session import materialize

BLOCK_SCHEMA = (
    "n_words long, details binary, lengths binary, codes binary, vocabulary binary"
)


class Block(NamedTuple):
    """Word sequences, each with a metadata row in ``details``. ``codes`` index the hashes in ``vocabulary``."""

    details: pa.RecordBatch
    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: np.ndarray

    def hashes(self) -> np.ndarray:
        return self.vocabulary[self.codes]

    def excerpts(
        self, details: pa.RecordBatch, starts: np.ndarray, lengths: np.ndarray
    ) -> Block:
        """Return a new block with one sequence for each of the given word ranges."""
        used_codes, codes = np.unique(
            self.codes[concat_ranges(starts, lengths)], return_inverse=True
        )
        return Block(
            details, lengths_to_offsets(lengths), codes, self.vocabulary[used_codes]
        )

    def to_row(self) -> pa.RecordBatch:
        with pa.ipc.new_stream(
            sink := pa.BufferOutputStream(), self.details.schema
        ) as writer:
            writer.write_batch(self.details)
        row = {
            "n_words": len(self.codes),
            "details": sink.getvalue().to_pybytes(),
            "lengths": pack(np.diff(self.bounds)),
            "codes": pack(self.codes),
            "vocabulary": self.vocabulary.astype("<u8").tobytes(),
        }
        return pa.RecordBatch.from_pylist([row])


class BlockTable(NamedTuple):
    """Materialized blocks, identified by the ``block`` column, and their total word count."""

    rows: DataFrame
    n_words: int


def materialize_blocks(blocks: DataFrame) -> BlockTable:
    rows = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    return BlockTable(rows, rows.agg(F.sum("n_words")).first()[0] or 0)


def build_word_blocks(
    texts: DataFrame, layout: PartitionLayout, lower_ascii: bool = False
) -> DataFrame:
    """Tokenize ``text`` into ``BLOCK_SCHEMA`` rows, storing the remaining columns in ``details``."""

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, layout.block_bytes):
            words = split_words(
                pc.ascii_lower(chunk["text"]) if lower_ascii else chunk["text"]
            )
            yield Block(
                chunk.drop_columns("text"),
                words.bounds,
                words.codes,
                hash_strings(words.vocabulary),
            ).to_row()

    return texts.mapInArrow(tokenize_batches, BLOCK_SCHEMA)


def read_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Block, dict[str, pa.Scalar]]]:
    """Deserialize blocks within a task, yielding each block with its full source row."""
    for batch in batches:
        for index in range(len(batch)):
            row = {name: batch[name][index] for name in batch.schema.names}
            details = pa.ipc.open_stream(row["details"].as_py()).read_next_batch()
            offsets = lengths_to_offsets(unpack(row["lengths"].as_py()))
            codes = unpack(row["codes"].as_py())
            yield Block(
                details, offsets, codes, np.frombuffer(row["vocabulary"].as_py(), "<u8")
            ), row

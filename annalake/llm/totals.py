"""Corpus-wide aggregation of hashed keys, joined back to the text blocks that contain them.

Equivalent to ``entries JOIN (SELECT key, sum(value) FROM entries GROUP BY key) USING (key)``, optimized for about
one entry per word of the corpus. Shuffling one row per entry would take several times the corpus size, so:

* each block pre-aggregates its entries (a map-side combine), sending a frequent key only once;
* a block's entries for one hash range are shuffled as a single row of packed arrays;
* the task that owns a range builds that partition of the aggregate table and joins it locally. It returns
  only the totals, in the order the keys were received.

If the number of ranges exceeds the fan-out limit per block, the aggregation runs over multiple shuffle hops. Each
hop aggregates again, so even a hot key present in every block sends at most about a thousand entries to one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.llm.words import CHUNK_BYTES, lengths_to_offsets
from annalake.session import materialize

# (block id, distinct keys in ascending order, one value per key)
Entries = tuple[int, np.ndarray, np.ndarray]

_REQUEST_SCHEMA = "block long, part long, keys binary, values binary"
_RESPONSE_SCHEMA = "block long, part long, values binary"


@dataclass(frozen=True)
class PartitionLayout:
    """Block size, partition size and fan-out settings. These do not affect results."""

    block_bytes: int = CHUNK_BYTES
    entries_per_range: int = 2**20
    ranges_per_hop: int = 1024


def pack(numbers: np.ndarray) -> bytes:
    """Compress 64-bit integers with byte stream split encoding and Zstandard, so leading zeros compress away."""
    return zstandard.compress(
        numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def unpack(packed: bytes, dtype: str = "<i8") -> np.ndarray:
    byte_streams = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return byte_streams.reshape(8, len(byte_streams) // 8).T.flatten().view(dtype)


def aggregate_across_blocks(
    blocks: DataFrame,
    emit_entries: Callable[[Iterable[pa.RecordBatch]], Iterator[Entries]],
    aggregate: np.ufunc,
    max_entries: int,
    layout: PartitionLayout,
) -> DataFrame:
    """Return the corpus-wide ``totals`` for the keys of each ``block`` with entries. Decode with ``read_totals``.

    ``aggregate`` is ``np.add`` or ``np.minimum``. ``max_entries`` only determines the number of hash ranges.
    """
    n_ranges = max(2, math.ceil(max_entries / layout.entries_per_range))
    n_hops = math.ceil(math.log(n_ranges, layout.ranges_per_hop))
    fan_out = math.ceil(n_ranges ** (1 / n_hops))

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _partition_by_hash_range(*entries, fan_out)
            for entries in emit_entries(batches)
        )

    responses = _aggregate_requests(
        blocks.mapInArrow(emit_requests, _REQUEST_SCHEMA),
        aggregate,
        fan_out,
        fan_out,
        fan_out ** (n_hops - 1),
    )
    ordered_totals = F.expr(
        "transform(sort_array(collect_list(struct(part, values))), answer -> answer.values) AS totals"
    )
    return responses.groupBy("block").agg(ordered_totals)


def read_totals(totals: pa.ListScalar) -> np.ndarray:
    """Decode one block's totals, in key order."""
    return np.concatenate([np.empty(0, np.int64), *map(unpack, totals.as_py() or [])])


def _aggregate_requests(
    requests: DataFrame,
    aggregate: np.ufunc,
    fan_out: int,
    n_ranges: int,
    tasks_per_range: int,
) -> DataFrame:
    """Return totals for requests partitioned into ``n_ranges`` hash ranges, using ``tasks_per_range`` tasks for each."""

    def aggregate_and_join(group: pa.Table) -> pa.Table:
        table = _AggregateTable(group, aggregate)
        return table.answer(table.values)

    def forward_requests(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        table = _AggregateTable(group, aggregate)
        return pa.table(
            _partition_by_hash_range(
                key[0].as_py(), table.keys, table.values, n_ranges * fan_out
            )
        )

    def route_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
        totals = np.concatenate(
            [
                unpack(values)
                for values in responses.sort_by("part")["values"].to_pylist()
            ]
        )
        return _AggregateTable(group, aggregate).answer(totals)

    if tasks_per_range == 1:
        return requests.groupBy("part").applyInArrow(
            aggregate_and_join, _RESPONSE_SCHEMA
        )
    salted = materialize(
        requests.withColumn(
            "relay",
            F.expr(
                f"part * {tasks_per_range} + pmod(xxhash64(block), {tasks_per_range})"
            ),
        )
    )
    next_requests = materialize(
        salted.groupBy("relay").applyInArrow(forward_requests, _REQUEST_SCHEMA)
    )
    responses = _aggregate_requests(
        next_requests,
        aggregate,
        fan_out,
        n_ranges * fan_out,
        tasks_per_range // fan_out,
    )
    return (
        salted.groupBy("relay")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(route_responses, _RESPONSE_SCHEMA)
    )


class _AggregateTable:
    """Per-key aggregates of one task's input entries, with a mapping from each entry to its aggregate row."""

    def __init__(self, group: pa.Table, aggregate: np.ufunc):
        keys = [
            np.cumsum(unpack(deltas, "<u8")) for deltas in group["keys"].to_pylist()
        ]
        values = np.concatenate(
            [unpack(packed) for packed in group["values"].to_pylist()]
        )
        self._senders = group.select(["block", "part"])
        self._bounds = lengths_to_offsets(
            np.array([len(request_keys) for request_keys in keys])
        )
        self.keys, self._rows = np.unique(np.concatenate(keys), return_inverse=True)
        self.values = np.full(
            len(self.keys),
            values.max() if aggregate.identity is None else aggregate.identity,
        )
        aggregate.at(self.values, self._rows, values)

    def answer(self, totals: np.ndarray) -> pa.Table:
        packed = [
            pack(request_totals)
            for request_totals in np.split(totals[self._rows], self._bounds[1:-1])
        ]
        return self._senders.append_column("values", pa.array(packed, pa.binary()))


def _partition_by_hash_range(
    block_id: int, keys: np.ndarray, values: np.ndarray, n_ranges: int
) -> pa.RecordBatch:
    """Pack entries into one row per hash range. Keys are sorted in ascending order, so they are delta-encoded."""
    range_ids = (
        ((keys >> np.uint64(32)) * np.uint64(n_ranges)) >> np.uint64(32)
    ).astype(np.int64)
    starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    deltas = [
        np.diff(range_keys, prepend=np.uint64(0))
        for range_keys in np.split(keys, starts)[1:]
    ]
    columns = {
        "block": np.full(len(starts), block_id),
        "part": range_ids[starts],
        "keys": pa.array(map(pack, deltas), pa.binary()),
        "values": pa.array(map(pack, np.split(values, starts)[1:]), pa.binary()),
    }
    return pa.record_batch(columns)

"""Exactly-once streaming writes to stored tables, with support for arbitrarily late data.

Rows can be more than a year late and none may be dropped, so no watermark could ever expire state. The
stored tables hold the state instead, and each micro-batch is merged into them with batch joins. Every
commit records the batch ID, so when an interrupted micro-batch is replayed, the tables that it has
already written are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.operators.combine import null_safe_semi_join, null_safe_anti_join
from annalake.session import scratch_scope
from annalake.sources.changes import collect_run_years
from annalake.sources.tables import StoredTable, Warehouse

Merge = Callable[[Warehouse, DataFrame], None]

# Compact a log table's year partition once more than this many micro-batches have appended to it.
APPENDS_PER_COMPACTION = 64


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a stream.

    ``files_per_batch`` limits the size of a micro-batch. Without an ``interval``, such as '10 minutes', the
    stream processes all available data and terminates; with one, it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


UNTIL_CAUGHT_UP = Pace()


def consume_stream(
    stream: DataFrame, warehouse: Warehouse, table: str, merge_fn: Merge, pace: Pace
) -> None:
    """Pass each micro-batch to ``merge_fn``, whose last write must be to ``table``. Resumes from the checkpoint."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_warehouse = warehouse.stamped({"stream": table, "batch": batch_id})
        if not batch_warehouse.table(table).is_written:
            with scratch_scope(warehouse.spark):
                merge_fn(batch_warehouse, batch_df)

    trigger = (
        {"availableNow": True}
        if pace.interval is None
        else {"processingTime": pace.interval}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    writer.option(
        "checkpointLocation", f"{warehouse.root.url}/_checkpoints/{table}"
    ).start().awaitTermination()


@dataclass(frozen=True)
class DeliveredRows:
    """All distinct rows that a stream has delivered, and the subset added by the current micro-batch."""

    so_far: DataFrame
    new: DataFrame
    is_first: bool

    def related(self, keys: Sequence[str]) -> DataFrame:
        """Return all delivered rows that match a new row on ``keys``, which must include ``run_year``."""
        if self.is_first:
            return self.so_far
        return null_safe_semi_join(
            self.so_far.filter(F.col("run_year").isin(collect_run_years(self.new))),
            self.new,
            keys,
        )


def append_new_rows(log_table: StoredTable, rows: DataFrame) -> DeliveredRows:
    """Deduplicate ``rows`` and append those not yet in ``log_table``, which is partitioned by ``run_year``."""
    is_first = not log_table.exists
    if is_first:
        log_table.append(rows.distinct(), "run_year")
    elif not log_table.is_written:
        log_table.compact("run_year", APPENDS_PER_COMPACTION)
        # Semi-join first so that a small micro-batch can be broadcast, which avoids shuffling the log table.
        duplicates = null_safe_semi_join(
            log_table.read().filter(F.col("run_year").isin(collect_run_years(rows))),
            rows,
            rows.columns,
        )
        log_table.append(
            null_safe_anti_join(rows.distinct(), duplicates, rows.columns), "run_year"
        )
    return DeliveredRows(
        so_far=log_table.read(), new=log_table.read_last_write(), is_first=is_first
    )

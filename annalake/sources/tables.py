"""Parquet tables with atomic writes.

Spark cannot overwrite a folder that the same job reads, and an interrupted overwrite loses data. Each write
therefore goes to a new subfolder, and a small commit record then lists the folders that make up the table::

    ods_billing/write=1-5f0c2d7a/run_year=2013/part-....parquet
    ods_billing/write=2-91be03c4/run_year=2014/part-....parquet
    ods_billing/_commits/0000000002.json

Files are never modified or deleted. A table supports a single writer and any number of concurrent readers.
"""

from __future__ import annotations

import time
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from annalake.session import resolve_output_folder
from annalake.sources.amendments import ENTRY_KIND_COLUMN, ROW, MERGE_RULES
from annalake.sources.folders import Folder, Record, RecordLog

# Most of the data is hex digests, which Snappy cannot compress and Zstandard halves. Zstandard does best at its lowest
# level and with Parquet v2 pages, which store string lengths separately from string data. Row groups are
# small because a task buffers one per open file.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 * 1024**2),
}


class MissingTableError(LookupError):
    """Raised when a table is read before its first write."""


class StoredTable:
    """A warehouse table, optionally partitioned by one integer column.

    ``stamp`` identifies the unit of work that is writing, such as a run or a micro-batch. It is committed
    atomically with the data, so after a restart ``is_written`` reports exactly which work has completed.
    """

    def __init__(
        self, spark: SparkSession, root: Folder, name: str, stamp: Record | None = None
    ):
        self.name = name
        self._spark = spark
        self._root = root
        self._stamp = stamp
        self._url = f"{root.url}/{name}"
        self._commits = RecordLog(root, f"{name}/_commits")

    @property
    def exists(self) -> bool:
        return len(self._commits) > 0

    @property
    def last_stamp(self) -> Record | None:
        """The stamp of the latest unit of work that wrote the table."""
        commit = self._commits.latest()
        return commit and commit["stamp"]

    @property
    def is_written(self) -> bool:
        """Whether the current unit of work has already committed its write."""
        return self._stamp is not None and self.last_stamp == self._stamp

    def stamps(self) -> list[Record]:
        """Return the stamps of all commits, oldest first."""
        return [commit["stamp"] for commit in self._commits if commit["stamp"]]

    def read(self) -> DataFrame:
        """Read the current snapshot, isolated from later writes. Supports partition pruning."""
        commit = self._latest_commit()
        df = self._read_rows(commit, commit["folders"])
        merge_spec = commit.get("amended")
        if merge_spec is None:
            return df
        amendment_folders = list(filter(_is_amendment_folder, commit["folders"]))
        return MERGE_RULES[merge_spec["by"]](
            df,
            self._read(commit, amendment_folders) if amendment_folders else None,
            merge_spec["keys"],
        )

    def read_unamended(self) -> DataFrame:
        """Read the base rows without applying amendments, for readers that are unaffected by them."""
        commit = self._latest_commit()
        return self._read_rows(commit, commit["folders"])

    def read_if_exists(self) -> DataFrame | None:
        return self.read() if self.exists else None

    def read_last_write(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        commit = self._latest_commit()
        return self._read_rows(
            commit,
            [
                folder
                for folder in commit["folders"]
                if folder.startswith(commit["write"])
            ],
        )

    def overwrite(self, df: DataFrame, partition_by: str | None = None) -> None:
        """Overwrite the whole table."""
        self._write(df, partition_by, keep=lambda folder: False)

    def append(self, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows without reading or rewriting existing data."""
        self._write(df, partition_by, keep=lambda folder: True)

    def replace_partitions(
        self, df: DataFrame, column: str, values: Iterable[int]
    ) -> None:
        """Overwrite the given partitions with ``df``. Those with no rows in ``df`` end up empty."""
        replaced_suffixes = tuple(f"/{column}={value}" for value in values)
        self._write(
            df, column, keep=lambda folder: not folder.endswith(replaced_suffixes)
        )

    def amend(
        self,
        entries: DataFrame,
        rule: str,
        keys: Sequence[str],
        replacing: Iterable[int] = (),
    ) -> None:
        """Append rows and amendments partitioned by ``run_year``, overwriting the years in ``replacing``.

        Amendments are merged on read, matched on ``keys`` using a ``rule`` from ``annalake.sources.amendments``.
        """
        replaced_suffixes = tuple(f"/run_year={year}" for year in replacing)
        amended = {"by": rule, "keys": list(keys)}
        self._write(
            entries,
            [ENTRY_KIND_COLUMN, "run_year"],
            keep=lambda folder: not folder.endswith(replaced_suffixes),
            amended=amended,
        )

    def compact(self, column: str, most_folders: int) -> None:
        """Compact the partitions that appends have fragmented into more than ``most_folders`` folders.

        Compaction is maintenance, so it does not count as the current unit of work's write.
        """
        folder_counts = Counter(
            int(folder.rpartition("=")[2])
            for folder in self._latest_commit()["folders"]
        )
        fragmented_partitions = [
            value for value, count in folder_counts.items() if count > most_folders
        ]
        if fragmented_partitions:
            df = self.read().filter(F.col(column).isin(fragmented_partitions))
            StoredTable(self._spark, self._root, self.name).replace_partitions(
                df, column, fragmented_partitions
            )

    def unused_folders(self, retention: timedelta | None = None) -> list[str]:
        """List folders left by superseded or aborted writes. They are safe to delete once no job is using the table.

        With ``retention``, list only folders unreferenced for at least that long, excluding writes that may be in
        progress. These can be deleted at any time, provided no reader runs longer than the retention period.
        """
        version = len(self._commits)
        commit = self._latest_commit()
        referenced = set(commit["folders"])
        while retention is not None and version:
            commit = self._commits.get(version)
            referenced.update(commit["folders"])
            if commit.get("time", 0) <= time.time() - retention.total_seconds():
                break
            version -= 1
        partially_referenced = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        unused = []
        for write_folder in self._subfolders(self.name):
            if (
                retention is None
                or int(write_folder.removeprefix("write=").partition("-")[0]) <= version
            ):
                paths = (
                    self._partitions(write_folder)
                    if write_folder in partially_referenced
                    else [write_folder]
                )
                unused += [
                    f"{self._url}/{path}" for path in paths if path not in referenced
                ]
        return unused

    def _subfolders(self, folder: str) -> list[str]:
        return sorted(child for child in self._root.children(folder) if "=" in child)

    def _partitions(self, folder: str) -> list[str]:
        partitions = []
        for child in self._subfolders(f"{self.name}/{folder}"):
            partitions += (
                self._partitions(f"{folder}/{child}")
                if child.startswith(ENTRY_KIND_COLUMN)
                else [f"{folder}/{child}"]
            )
        return partitions

    def _latest_commit(self) -> Record:
        commit = self._commits.latest()
        if commit is None:
            raise MissingTableError(f"{self._url} has not been written yet")
        return commit

    def _read_rows(self, commit: Record, folders: Iterable[str]) -> DataFrame:
        return self._read(
            commit, [folder for folder in folders if not _is_amendment_folder(folder)]
        ).drop("write", ENTRY_KIND_COLUMN)

    def _read(self, commit: Record, folders: Iterable[str]) -> DataFrame:
        """Read the entries in ``folders``, with their commit version in the ``write`` column."""
        reader = self._spark.read.schema(
            StructType.fromJson(commit["schema"]).add("write", "string")
        )
        entries = reader.option("basePath", self._url).parquet(
            *(f"{self._url}/{folder}" for folder in folders)
        )
        return entries.withColumn(
            "write", F.expr("int(substring_index(write, '-', 1))")
        )

    def _write(
        self,
        df: DataFrame,
        partition_by: str | list[str] | None,
        keep: Callable[[str], bool],
        amended: Record | None = None,
    ) -> None:
        version = len(self._commits) + 1
        previous_commit = (
            self._commits.get(version - 1)
            if version > 1
            else {"folders": [], "stamp": None}
        )
        write_folder = f"write={version}-{uuid.uuid4().hex[:8]}"
        df.write.options(**PARQUET_OPTIONS).parquet(
            f"{self._url}/{write_folder}", partitionBy=partition_by
        )
        new_folders = (
            [write_folder] if partition_by is None else self._partitions(write_folder)
        )
        retained_folders = list(filter(keep, previous_commit["folders"]))
        commit = {
            "write": write_folder,
            "time": time.time(),
            "stamp": self._stamp or previous_commit["stamp"],
            "folders": [*retained_folders, *new_folders],
            "schema": StructType(
                [field for field in df.schema if field.name != ENTRY_KIND_COLUMN]
            ).jsonValue(),
            "amended": amended
            or (previous_commit.get("amended") if retained_folders else None),
        }
        self._commits.put(version, commit)


def _is_amendment_folder(folder: str) -> bool:
    return (
        f"/{ENTRY_KIND_COLUMN}=" in folder
        and f"/{ENTRY_KIND_COLUMN}={ROW}/" not in folder
    )


class Warehouse:
    """A folder of stored tables. Defaults to the session's shared scratch space if no folder is given."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        stamp: Record | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, resolve_output_folder(spark, folder))
        self._stamp = stamp

    def stamped(self, stamp: Record) -> Warehouse:
        """Return a view of this warehouse that attributes every write to the unit of work ``stamp``."""
        return Warehouse(self.spark, self.root.url, stamp)

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, self.root, name, self._stamp)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def table_names(self) -> list[str]:
        """List the tables that have at least one commit."""
        return sorted(
            name for name in self.root.children(".") if self.table(name).exists
        )

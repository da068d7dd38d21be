"""Spark session setup, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from annalake.sources.folders import Folder

Result = TypeVar("Result")

CONCURRENT_JOBS = 12

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied during table loads. By default, Spark keeps the shuffle files of a finished write until garbage collection
# triggers their cleanup, so they accumulate across loads. Concurrent writers let a task keep one file open per year;
# without them, it sorts and spills all its output just to write one year partition at a time.
LOAD_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "12",
}

# Per session: the reference count of active ``load_settings`` contexts and the original config values to restore.
_active_loads: dict[SparkSession, tuple[int, dict[str, str]]] = {}
_active_loads_lock = threading.Lock()


def start_session(
    name: str = "annalake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config and no Spark UI, unless overridden by ``settings``."""
    spark_conf = {
        **RECOMMENDED_SETTINGS,
        "spark.ui.enabled": "false",
        **(settings or {}),
    }
    return SparkSession.builder.appName(name).config(map=spark_conf).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="annalake-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, folder: str | None) -> str:
    """Return ``folder`` if given, otherwise a new shared directory that is deleted on application exit."""
    return folder or Folder(spark, get_shared_folder(spark)).temporary_child()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, to truncate its lineage and survive executor loss.

    Unlike a checkpoint, a Parquet copy supports column pruning and gives the planner accurate size statistics. It
    is deleted when the enclosing ``scratch_scope`` exits, or on application exit if there is none.
    """
    return _copy_into(_scope_folder.get(), rows)


def materialize_and_cleanup(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``steps`` and delete any intermediate results it materialized."""
    outer_folder = _scope_folder.get()
    with scratch_scope(spark):
        return _copy_into(outer_folder, steps())


def _copy_into(folder: str | None, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    path = f"{resolve_output_folder(spark, folder)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialized within this context on exit."""
    with Folder(spark, get_shared_folder(spark)).scoped_child() as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextmanager
def load_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``LOAD_SETTINGS``. Contexts may overlap; the last to exit restores the original config."""
    with _active_loads_lock:
        ref_count, original_conf = _active_loads.get(spark) or (
            0,
            {name: spark.conf.get(name) for name in LOAD_SETTINGS},
        )
        for name, value in LOAD_SETTINGS.items():
            spark.conf.set(name, value)
        _active_loads[spark] = ref_count + 1, original_conf
    try:
        yield
    finally:
        with _active_loads_lock:
            ref_count, original_conf = _active_loads.pop(spark)
            if ref_count > 1:
                _active_loads[spark] = ref_count - 1, original_conf
            else:
                for name, value in original_conf.items():
                    spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs in a thread pool, so small jobs can use the cores that large ones leave idle.

    Waits for all jobs to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]

"""Spark session setup and session-level utilities shared by all jobs."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from winnowfit.errors import InvalidInput
from winnowfit.sources.storage import Location

T = TypeVar("T")
R = TypeVar("R")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
OUTPUT_DIR_KEY = "spark.winnowfit.outputDir"
MAX_CONCURRENT_JOBS = 8

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_setup_lock = threading.RLock()
_apps_with_package: set[str] = set()
_cache_lock = threading.Lock()
_cache_ref_counts: Counter[int] = Counter()


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. The library also works with any other session."""
    builder = SparkSession.builder.appName("winnowfit").config(
        map=_SESSION_DEFAULTS | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, which is also used for Spark checkpoints.

    It is configured by ``spark.checkpoint.dir``. Only a local session may leave this unset, in
    which case a temporary directory is used.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise InvalidInput(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            shared_dir = "file://" + tempfile.mkdtemp(prefix="winnowfit-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def _make_unique_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return _make_unique_path(get_shared_dir(spark), name)


def write_scratch_table(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared directory as Parquet and return the copy, which is deleted on exit."""
    location = Location(frame.sparkSession, make_scratch_path(frame.sparkSession, name))
    scratch_df = location.write_table(frame)
    location.remove_at_exit()
    return scratch_df


class MaterialisedTable:
    """A DataFrame written to the shared directory as Parquet and exposed as ``rows``, with its shuffle files removed.

    Spark otherwise keeps shuffle files until the plan is garbage-collected, so repeated large shuffles could fill the disks.
    """

    def __init__(self, frame: DataFrame, name: str):
        self._copy = Location(
            frame.sparkSession, make_scratch_path(frame.sparkSession, name)
        )
        # Caching makes the write and the RDD share one execution, and therefore the same shuffle dependencies.
        with cached(frame):
            self.rows = self._copy.write_table(frame)
            lineage_rdd = frame.select("*").rdd
        lineage_rdd.cleanShuffleDependencies(blocking=True)
        self._copy.remove_at_exit()

    def drop(self) -> None:
        self._copy.remove()


def make_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique output path under ``spark.winnowfit.outputDir``, falling back to the shared directory."""
    return _make_unique_path(
        spark.conf.get(OUTPUT_DIR_KEY, None) or get_shared_dir(spark), name
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_and_release_shuffle(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame``, then remove its upstream shuffle files."""
    checkpointed_df = checkpoint(frame)
    frame.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block.

    Spark caches by plan, so concurrent jobs may share an entry. It is unpersisted when its reference count reaches zero.
    """
    plan_hash = frame.semanticHash()
    with _cache_lock:
        if not _cache_ref_counts[plan_hash]:
            frame.persist()
        _cache_ref_counts[plan_hash] += 1
    try:
        yield frame
    finally:
        with _cache_lock:
            _cache_ref_counts[plan_hash] -= 1
            if not _cache_ref_counts[plan_hash]:
                del _cache_ref_counts[plan_hash]
                frame.unpersist()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, even on executors where it is not installed."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.applicationId in _apps_with_package:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_module_files(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        zip_location = Location(spark, make_scratch_path(spark, __package__) + ".zip")
        zip_location.write_bytes(buffer.getvalue())
        sc.addPyFile(zip_location.uri)
        _apps_with_package.add(sc.applicationId)


def _iter_module_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def run_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark actions concurrently and return the results in the order of ``items``.

    Actions that have not yet started are cancelled after the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap the action once per item so that threads do not share Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            wait(futures, return_when=FIRST_EXCEPTION)
        finally:
            pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]

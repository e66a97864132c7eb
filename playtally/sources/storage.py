"""File system helpers and atomic publishing on the cluster's shared storage.

This library never deletes files. Each writer writes to its own folder and then appends an entry to a small
commit log. Readers follow the latest entry, so they never see partial results, and an interrupted job only
leaves an orphaned folder behind.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_SETTINGS_FILE = "_settings.json"

log = logging.getLogger(__name__)


class SettingsChangedError(ValueError):
    """Raised when a job resumes tables that were created with different settings."""


def generate_unique_name() -> str:
    """Return a unique name with a timestamp prefix, so that names sort chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def create_scratch_folder(
    spark: SparkSession, prefix: str, parent_dir: str | None = None
) -> str:
    """A new folder that every executor can reach: under `parent`, else `spark.checkpoint.dir`, else the warehouse."""
    base_dir = (
        parent_dir
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return f"{base_dir.rstrip('/')}/{prefix}-{generate_unique_name()}"


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Materialize `rows` as Parquet in the new folder `path` and read it back to truncate the lineage."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, action: Callable[[str], T], names: Collection[str]
) -> dict[str, T]:
    """Call `action` for each name in its own thread, so that small Spark jobs run in parallel instead of queuing."""
    with ThreadPoolExecutor(max(len(names), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within a `with` block. Lineage is kept, so partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class Folder:
    """List a folder and read or write small text files in it, on any Hadoop file system configured in Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which readers can resolve without Spark's configuration."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._path)

    def modified_at(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def names(self) -> list[str]:
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def read(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._new_path(self._path, f"_draft-{generate_unique_name()}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(
                f"another writer has created {self._path.toString()}/{name}"
            )

    def copy(self, name: str, target: str) -> None:
        """Copy the file `name` to `target` on the same file system, overwriting any existing file."""
        copy_bytes = getattr(self._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        input_stream = self._files.open(self._new_path(self._path, name))
        copy_bytes(
            input_stream,
            self._files.create(self._new_path(target), True),
            self._files.getConf(),
            True,
        )


class CommitLog:
    """A single-writer log of versioned JSON entries under `<folder>/_commits`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._entries = Folder(spark, f"{folder}/_commits")

    def latest(self) -> tuple[int, dict]:
        """Return the version and content of the latest entry, or (0, {}) if the log is empty.

        Versions are contiguous, so an exponential search finds the latest without listing the whole log.
        """
        version, step = 0, 1
        while step:
            if self._entries.has(self._name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version, self.entry(version)

    def entry(self, version: int) -> dict:
        return json.loads(self._entries.read(self._name(version))) if version else {}

    def add(self, version: int, entry: dict) -> None:
        self._entries.create(self._name(version), json.dumps(entry, indent=1))

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010}.json"


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new output path under `folder`, and commit it as the current version if the block succeeds."""
    commit_log = CommitLog(spark, folder)
    version, _ = commit_log.latest()
    name = generate_unique_name()
    yield f"{folder}/{name}"
    commit_log.add(version + 1, {"current": name})
    log.info("published %s/%s", folder, name)


def published(spark: SparkSession, folder: str) -> str | None:
    """Return the most recently published path under `folder`, or None if there is none."""
    _, entry = CommitLog(spark, folder).latest()
    return f"{folder}/{entry['current']}" if entry else None


def require_published(spark: SparkSession, folder: str) -> str:
    path = published(spark, folder)
    if path is None:
        raise FileNotFoundError(f"nothing has been published under {folder}")
    return path


def pin_settings(spark: SparkSession, folder: str, **settings: object) -> None:
    """Record a job's settings on its first run in `folder`, and raise `SettingsChangedError` if they change later.

    Rows filtered out by an earlier run are never reprocessed, so resuming with different settings would produce a
    table that is inconsistent with both the old and the new ones.
    """
    job_dir = Folder(spark, folder)
    requested = {name: str(value) for name, value in settings.items()}
    if not job_dir.has(_SETTINGS_FILE):
        job_dir.create(_SETTINGS_FILE, json.dumps(requested, indent=1))
    pinned = json.loads(job_dir.read(_SETTINGS_FILE))
    for name, value in requested.items():
        if pinned.get(name) != value:
            raise SettingsChangedError(
                f"{folder} was begun with {name} {pinned.get(name)}, not {value}"
            )

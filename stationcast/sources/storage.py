"""File system utilities for storage shared by all executors.

PySpark has no file system API, so this module calls Hadoop's through the session and is the only
module that does. It therefore works on every file system that Spark can read.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Spark writes this file last, so its presence means the write was committed.
_SUCCESS_MARKER = "_SUCCESS"


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks on the driver's machine."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory configured for intermediate data.

    In local mode, falls back to a temporary directory that is deleted when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="stationcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Use the shared directory for reliable checkpoints if no checkpoint directory is set."""
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


class ManagedFolders:
    """Track the directories a writer owns and restrict deletion to them and their contents."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: set[str] = set()

    def new(self, parent: str, label: str) -> str:
        """Register and return a unique path under `parent`."""
        return self.add(f"{parent}/{label}-{uuid.uuid4().hex}")

    def add(self, path: str) -> str:
        """Register a directory and its contents as owned by the writer."""
        self._folders.add(path)
        return path

    def discard(self, path: str) -> None:
        """Recursively delete `path` if the writer owns it; otherwise do nothing."""
        if any(
            f"{path}/".startswith(f"{managed_dir}/") for managed_dir in self._folders
        ):
            self._folders.discard(path)
            file_system, hadoop_path = _resolve(self._spark, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique shared path for intermediate files and delete it on exit."""
    managed_folders = ManagedFolders(spark)
    scratch_dir = managed_folders.new(get_shared_dir(spark), label)
    try:
        yield scratch_dir
    finally:
        managed_folders.discard(scratch_dir)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its `qualified_uri`."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    return qualified_uri(spark, path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, which resolves identically on every node."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def get_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a `qualified_uri`.

    Intended for executor tasks, which have no SparkSession.
    """
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob."""
    return len(_glob_status(spark, pattern)) > 0


def list_relative_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """List the paths that match `base_dir/pattern`, relative to `base_dir`."""
    depth = pattern.count("/") + 1
    paths = (
        status.getPath().toString()
        for status in _glob_status(spark, f"{base_dir}/{pattern}")
    )
    return ["/".join(path.split("/")[-depth:]) for path in paths]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether Spark finished writing the table at `path`."""
    return exists(spark, f"{path}/{_SUCCESS_MARKER}")


def list_committed_folders(
    spark: SparkSession, path: str, pattern: str = "*"
) -> list[str]:
    """List the names of committed directories under `path` that match `pattern`."""
    markers = list_relative_paths(spark, path, f"{pattern}/{_SUCCESS_MARKER}")
    return [marker.removesuffix(f"/{_SUCCESS_MARKER}") for marker in markers]


def list_committed_numbers(spark: SparkSession, path: str, key: str) -> list[int]:
    """List the numbers of committed `path/key=<number>` directories in ascending order."""
    dir_names = list_committed_folders(spark, path, f"{key}=*")
    return sorted(int(dir_name.removeprefix(f"{key}=")) for dir_name in dir_names)


def size_in_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of the files under a path or glob."""
    file_system, _ = _resolve(spark, pattern)
    statuses = _glob_status(spark, pattern)
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in statuses
    )


def _glob_status(spark: SparkSession, pattern: str) -> Sequence:
    file_system, hadoop_path = _resolve(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def _resolve(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

"""Distributed listing and reading of folders that contain many small files.

Spark's built-in file sources collect every path on the driver, and silently skip files that are
empty or whose names begin with an underscore. Here, executors list the folders into a manifest,
which is repartitioned for reading based on total file size. Any PyArrow file system is supported.
"""

from __future__ import annotations

import itertools
import posixpath
import re
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from functools import partial, reduce
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.execution import (
    materialize,
    register_package_by_value,
    get_target_parallelism,
)
from stationcast.sources.storage import exists, get_file_system, qualified_uri
from stationcast.sources.tables import create_typed_df

# After listing this many entries, a task returns its remaining folders to be redistributed.
ENTRIES_PER_TASK = 50_000

_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 8 << 20
_WILDCARD = re.compile(r"[*?\[]")

# An entry is a file with its `size`, or a folder still to be searched for `patterns`.
_ENTRY_SCHEMA = "file_path string, size bigint, patterns array<string>"
_ENTRY_TYPES = pa.schema(
    {"file_path": pa.string(), "size": pa.int64(), "patterns": pa.list_(pa.string())}
)


def read_whole_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the given files, folders or globs into one `file_path`, `file_bytes` row per file.

    `file_path` is relative to the deepest folder common to all `paths`, so it is unique and does
    not change if that folder is moved. A leading dot in a name marks a file that is still being
    written, which is listed with null bytes. Raises `FileNotFoundError` if a path matches nothing.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    missing_paths = [path for path in paths if not exists(spark, path)]
    if missing_paths:
        raise FileNotFoundError(f"No files at {', '.join(missing_paths)}")
    root, patterns = _split_root(
        [qualified_uri(spark, glob) for path in paths for glob in _expand_braces(path)]
    )

    register_package_by_value()
    manifest_df, total_bytes = _list_files(spark, root, patterns)
    if len(patterns) > 1:
        manifest_df = manifest_df.distinct()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
    )
    return manifest_df.repartition(num_partitions, "file_path").mapInArrow(
        partial(_read_files, root), "file_path string, file_bytes binary"
    )


def _expand_braces(glob: str) -> list[str]:
    """Expand `{a,b}` alternatives in a glob into separate globs."""
    match = re.search(r"\{([^{}]*)\}", glob)
    if not match:
        return [glob]
    prefix = glob[: match.start()]
    suffix = glob[match.end() :]
    return [
        expanded
        for choice in match[1].split(",")
        for expanded in _expand_braces(prefix + choice + suffix)
    ]


def _split_root(uris: Sequence[str]) -> tuple[str, list[list[str]]]:
    """Return the deepest folder common to all `uris`, and each URI's name patterns below it."""
    uri_segments = [uri.rstrip("/").split("/") for uri in uris]
    common_prefix = posixpath.commonprefix(uri_segments)
    root = list(
        itertools.takewhile(
            lambda name: not _WILDCARD.search(unquote(name)), common_prefix
        )
    )
    if len(root) < 2 or not root[-1]:
        raise ValueError("The paths must lie in one folder, however deep")
    file_system, path = get_file_system("/".join(root))
    if file_system.get_file_info(path).is_file:
        root.pop()
    return "/".join(root), [
        list(map(unquote, segments[len(root) :])) for segments in uri_segments
    ]


def _list_files(
    spark: SparkSession, root: str, patterns: list[list[str]]
) -> tuple[DataFrame, int]:
    """Return a manifest of the matching files and their total size in bytes."""
    folders_df = create_typed_df(
        spark, [("", None, segments) for segments in patterns], _ENTRY_SCHEMA
    )
    file_dfs = []
    total_bytes = 0
    pending_count = len(patterns)
    while pending_count:
        entries_df = materialize(
            folders_df.mapInArrow(partial(_walk, root), _ENTRY_SCHEMA)
        )
        pending_count, listed_bytes = entries_df.agg(
            F.count("patterns"), F.sum("size")
        ).first()
        total_bytes += listed_bytes or 0
        file_dfs.append(entries_df.filter("patterns IS NULL").select("file_path"))
        folders_df = entries_df.filter("patterns IS NOT NULL").repartition(
            get_target_parallelism(spark), "file_path"
        )
    return reduce(DataFrame.union, file_dfs), total_bytes


def _walk(root: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_system, base_path = get_file_system(root)
    listed_count = 0
    for batch in batches:
        folders = batch.to_pylist()
        while folders and listed_count < ENTRIES_PER_TASK:
            folder, files = folders.pop(), []
            pattern, *remaining_patterns = folder["patterns"] or ["*"]
            entries = file_system.get_file_info(
                FileSelector(f"{base_path}/{folder['file_path']}")
            )
            for entry in (
                entry for entry in entries if fnmatchcase(entry.base_name, pattern)
            ):
                path = posixpath.join(folder["file_path"], entry.base_name)
                if entry.type == FileType.Directory:
                    folders.append({"file_path": path, "patterns": remaining_patterns})
                elif entry.is_file and not remaining_patterns:
                    files.append({"file_path": path, "size": entry.size})
            listed_count += len(entries)
            yield pa.RecordBatch.from_pylist(files, _ENTRY_TYPES)
        yield pa.RecordBatch.from_pylist(folders, _ENTRY_TYPES)


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(files: dict[str, bytes | None]) -> pa.RecordBatch:
        columns = [
            pa.array(list(files), pa.string()),
            pa.array(files.values(), pa.binary()),
        ]
        return pa.record_batch(columns, ["file_path", "file_bytes"])

    file_system, base_path = get_file_system(root)
    files, buffered_bytes = {}, 0
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        files[path] = None
        if "/." not in f"/{path}":
            with file_system.open_input_file(f"{base_path}/{path}") as stream:
                files[path] = stream.read()
            buffered_bytes += len(files[path])
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield to_record_batch(files)
            files, buffered_bytes = {}, 0
    yield to_record_batch(files)

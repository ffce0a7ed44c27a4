"""Read directories of raw export files, and write a table of deliveries out as files."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.execution import register_package_by_value
from stationcast.sources.exports import (
    ExportFormat,
    data_lines,
    header_place,
    is_loadable,
    split_sections,
)
from stationcast.sources.storage import get_file_system, make_folder
from stationcast.sources.whole_files import read_whole_files

FILE_COLUMNS = ("export_id", "station_id", "file_name", "file_path")

# A delivery file's name consists of its export ID, station ID and URL-encoded original name.
# Names that exceed the length limit are split across subdirectories.
_DELIVERY_PATH_PATTERN = r"(?:\A|/)export(-?[0-9]+)_station(-?[0-9]+)_(.*)\z"
_CONTINUATION_MARKER = "/+"
_NAME_PART_LENGTH = 180
_FILES_PER_FOLDER = 10_000


def read_export_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return `FILE_COLUMNS` and `file_bytes` for each file read by `read_whole_files`.

    `export_id` and `station_id` are null unless the file was written by `write_delivery_files`.
    """
    export_id, station_id, encoded_name = (
        F.nullif(
            F.regexp_extract("file_path", _DELIVERY_PATH_PATTERN, group), F.lit("")
        )
        for group in (1, 2, 3)
    )
    original_name = F.try_url_decode(
        F.replace(encoded_name, F.lit(_CONTINUATION_MARKER))
    )
    return read_whole_files(spark, paths).select(
        export_id.try_cast("bigint").alias("export_id"),
        station_id.try_cast("bigint").alias("station_id"),
        F.coalesce(original_name, F.substring_index("file_path", "/", -1)).alias(
            "file_name"
        ),
        "file_path",
        "file_bytes",
    )


def read_station_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    sep: str = ExportFormat.sep,
    encoding: str = ExportFormat.encoding,
    skip_lines: int = ExportFormat.skip_lines,
    headers: Sequence[str] | None = None,
) -> DataFrame:
    """Read export files into string columns named after their trimmed headers.

    Returns one row per data line, keyed by `FILE_COLUMNS` and `line_no`. Columns missing from a
    file are null. If `headers` is omitted, an extra pass infers them from all loadable files, or
    from all files if none is loadable. Spark column names are case-insensitive, so later duplicates
    get a numeric suffix: `Data` and `DATA (2)`. Required headers are never renamed.
    """
    fmt = ExportFormat(sep, encoding, skip_lines)
    sections = split_sections(read_export_files(spark, paths), fmt)
    if headers is None:
        inferred_headers = _collect_header_names(
            sections.filter(is_loadable())
        ) or _collect_header_names(sections)
        headers = sorted(
            inferred_headers, key=lambda name: (name not in fmt.headers.values(), name)
        )
    header_indices = F.array(*map(header_place, headers)).alias("places")
    lines = data_lines(sections, [*FILE_COLUMNS, header_indices], fmt)
    split_df = lines.withColumn("cells", fmt.cells("line_text"))
    cells = (F.get("cells", F.get("places", index)) for index in range(len(headers)))
    column_names = _disambiguate_names([*FILE_COLUMNS, "line_no", *headers])
    return split_df.select(*FILE_COLUMNS, "line_no", *cells).toDF(*column_names)


def _collect_header_names(sections: DataFrame) -> list[str]:
    names = (
        sections.select(F.explode("header").alias("name"))
        .filter("name != ''")
        .distinct()
    )
    return [row.name for row in names.collect()]


def _disambiguate_names(names: Sequence[str]) -> list[str]:
    seen: dict[str, str] = {}
    for name in names:
        unique_name, suffix = name, 1
        while unique_name.casefold() in seen:
            suffix += 1
            unique_name = f"{name} ({suffix})"
        seen[unique_name.casefold()] = unique_name
    return list(seen.values())


def write_delivery_files(deliveries: DataFrame, output_dir: str) -> int:
    """Write the raw bytes of each `export_files` row to a file and return the file count.

    Files are written on the executors. Each path depends only on its row, so writes are idempotent:
    a retried task overwrites its files instead of duplicating them.
    """
    uri = make_folder(deliveries.sparkSession, output_dir)
    register_package_by_value()
    files = deliveries.select("export_id", "station_id", "file_name", "file_bytes")
    file_counts = files.mapInArrow(partial(_write_files, uri), "files bigint")
    return file_counts.agg(F.sum("files")).first()[0] or 0


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = get_file_system(uri)
    current_dir = None
    for batch in batches:
        for *path_fields, content in zip(*batch.columns):
            path = f"{root}/{_build_delivery_path(*(value.as_py() for value in path_fields))}"
            if posixpath.dirname(path) != current_dir:
                file_system.create_dir(current_dir := posixpath.dirname(path))
            # Write to a dotfile first. Readers ignore these, so they never see a partial file.
            temp_path = f"{current_dir}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(content.as_py())
            file_system.move(temp_path, path)
        yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})


def _build_delivery_path(export_id: int, station_id: int, file_name: str) -> str:
    encoded_name = quote(file_name, safe="")
    parts = (
        encoded_name[i : i + _NAME_PART_LENGTH]
        for i in range(0, len(encoded_name), _NAME_PART_LENGTH)
    )
    name = f"export{export_id}_station{station_id}_{_CONTINUATION_MARKER.join(parts)}"
    return f"{export_id // _FILES_PER_FOLDER}/{name}"

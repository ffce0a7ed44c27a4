"""Read and write tables with explicit schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationcast.execution import run_concurrently
from stationcast.schema import TABLE_SCHEMAS

# Preserve column names and microsecond precision, which text formats lose by default.
_FULL_TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_FORMAT_OPTIONS = {
    "csv": {"header": "true", **_FULL_TIMESTAMPS},
    "json": _FULL_TIMESTAMPS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of a source table, which may be a single Parquet file or a directory."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a source table using its schema from `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def create_typed_df(
    spark: SparkSession, records: Iterable[Sequence | Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local tuples or dicts, raising on a type mismatch.

    The rows are serialized with Arrow and embedded in the query plan, so reading them needs no
    Python worker and Spark knows their size.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = [
        dict(
            record
            if isinstance(record, Mapping)
            else zip(schema.names, record, strict=True)
        )
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and return the stored table."""
    return _write(df, path, partition_by, "static", "parquet")


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write several tables concurrently with `write_table`, each to `folder/<name>`."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], format: str = "parquet"
) -> DataFrame:
    """Overwrite only the partitions present in `df` and return the full stored table."""
    return _write(df, path, partition_by, "dynamic", format)


def _write(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    overwrite_mode: str,
    format: str,
) -> DataFrame:
    options = _FORMAT_OPTIONS.get(format, {})
    df.write.save(
        path,
        format,
        mode="overwrite",
        partitionBy=list(partition_by),
        partitionOverwriteMode=overwrite_mode,
        **options,
    )
    return df.sparkSession.read.load(path, format, df.schema, **options).select(
        *df.columns
    )

"""Generic DataFrame helpers for renaming, casting and null handling, none of which shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from stationcast.functions.parsing import parse_decimal_comma
from stationcast.functions.sql_text import quoted
from stationcast.functions.values import concat_matching_names
from stationcast.schema import FILL_DEFAULTS, MODEL_COLUMNS, OBSERVATION_SCHEMA


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from every column name."""
    return df.toDF(*(name.strip() for name in df.columns))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by exact match (case- and accent-sensitive), ignoring missing columns."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` in order. Names may contain dots; a missing column raises an error."""
    return df.select(*map(quoted, columns))


def drop_incomplete(df: DataFrame, columns: Sequence[str] = MODEL_COLUMNS) -> DataFrame:
    """Drop rows with null or NaN in any of `columns`. Other columns are not checked."""
    return df.dropna(subset=[quoted(name) for name in columns])


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, float] = FILL_DEFAULTS
) -> DataFrame:
    """Replace null and NaN with a constant per column; defaults for missing columns are ignored."""
    fill_values = {
        quoted(name): value for name, value in defaults.items() if name in df.columns
    }
    return df.fillna(fill_values) if fill_values else df


def cast_columns(df: DataFrame, schema: StructType = OBSERVATION_SCHEMA) -> DataFrame:
    """Cast the columns named in `schema`, leaving the others unchanged.

    Integral types truncate toward zero. NaN and values that can't be cast become null. Strings cast
    to a numeric type also become null unless they represent a finite decimal number.
    """
    return df.withColumns({field.name: _cast_column(df, field) for field in schema})


def split_unconvertible(
    df: DataFrame, schema: StructType = OBSERVATION_SCHEMA
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid rows, cast with `cast_columns`, and rejected rows, left uncast.

    Missing values (null, NaN or blank strings) are allowed; any other value that fails to cast
    rejects the row. Rejected rows list the failing columns in `unconvertible`.
    """
    cast_failures = {
        field.name: _cast_column(df, field).isNull() & _is_present(field.name)
        for field in schema
    }
    flagged_df = df.withColumn("unconvertible", concat_matching_names(cast_failures))
    valid_df = flagged_df.filter("unconvertible = ''").drop("unconvertible")
    return cast_columns(valid_df, schema), flagged_df.filter("unconvertible != ''")


def count_rows(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows as `n`, per group or overall."""
    return df.groupBy(*by).agg(F.count("*").alias("n"))


def _cast_column(df: DataFrame, field: StructField) -> Column:
    column = F.col(quoted(field.name))
    target_type = field.dataType
    [source_field] = df.select(column).schema
    if isinstance(source_field.dataType, StringType) and isinstance(
        target_type, NumericType
    ):
        # Validate the string first, as Spark's cast also accepts "1d" and "0x1p3".
        column = F.when(F.isnotnull(parse_decimal_comma(column)), column)
    converted = column.try_cast(target_type)
    if isinstance(target_type, IntegralType):
        # Strings such as "12.7" need an intermediate cast to double.
        return F.coalesce(converted, column.try_cast("double").try_cast(target_type))
    if isinstance(target_type, (DoubleType, FloatType)):
        return F.nanvl(converted, F.lit(None))
    return converted


def _is_present(name: str) -> Column:
    return ~F.lower(F.trim(F.col(quoted(name)).cast("string"))).isin("", "nan")

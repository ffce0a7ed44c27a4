"""Test column renaming, casting, missing-value handling and typed DataFrame creation."""

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from stationcast.operators import columns
from stationcast.schema import DEFAULT_REQUEST, OBSERVATION_SCHEMA, REQUEST_SCHEMA
from stationcast.sources.tables import create_typed_df
from tests.made_up import INF, NAN

STRING_REQUEST_SCHEMA = ", ".join(f"{name} string" for name in REQUEST_SCHEMA.names)


def test_create_typed_df_applies_schema(spark):
    df = create_typed_df(
        spark, [DEFAULT_REQUEST, (0.0, None, 1.0, 2, 3)], REQUEST_SCHEMA
    )
    assert df.schema == REQUEST_SCHEMA
    assert df.collect() == [(5.0, 1013.0, 60.0, 12, 6), (0.0, None, 1.0, 2, 3)]


def test_create_typed_df_rejects_schema_mismatches(spark):
    with pytest.raises(pa.ArrowInvalid):
        create_typed_df(spark, [("wet", 1013.0, 60.0, 12, 6)], REQUEST_SCHEMA)
    with pytest.raises(ValueError):
        create_typed_df(spark, [(5.0, 1013.0)], REQUEST_SCHEMA)


def test_headers_are_trimmed_then_renamed_and_selected_by_exact_name(spark):
    raw_df = (
        spark.range(1).selectExpr("1", "2", "3").toDF(" Data\t", "MAX. (%) ", "hora")
    )
    mapping = {"Data": "date", "HORA": "x", "y": "z"}
    renamed_df = columns.rename_columns(columns.trim_headers(raw_df), mapping)
    assert renamed_df.columns == ["date", "MAX. (%)", "hora"]
    assert columns.select_columns(renamed_df, ["MAX. (%)", "date"]).collect() == [
        (2, 1)
    ]
    with pytest.raises(AnalysisException):
        columns.select_columns(renamed_df, ["absent"])


def test_drop_incomplete_checks_only_model_columns_for_missing_values(spark):
    rows = [(20, 0, INF, 50, 1, 1), (NAN, 0, 9, 50, 1, 1), (20, 0, 9, 50, None, 1)]
    df = create_typed_df(spark, rows, OBSERVATION_SCHEMA).selectExpr(
        "*", "string(NULL) AS note"
    )
    assert columns.drop_incomplete(df).collect() == [(*rows[0], None)]


def test_fill_defaults_replaces_all_missing_values(spark):
    df = create_typed_df(
        spark, [(NAN, None, None, NAN, None, None)], OBSERVATION_SCHEMA
    )
    assert columns.fill_defaults(df).collect() == [(0.0, 0.0, 1013.0, 50.0, 12, 6)]


def test_casts_truncate_toward_zero_and_return_null_for_invalid_values(spark):
    df = create_typed_df(
        spark, [("1.5", "NaN", "wet", "12.7", "-0.9")], STRING_REQUEST_SCHEMA
    )
    assert columns.cast_columns(df, REQUEST_SCHEMA).collect() == [
        (1.5, None, None, 12, 0)
    ]


def test_split_unconvertible_rejects_invalid_values_but_allows_missing_values(spark):
    rows = [("0", "1000", "fault", "Infinity", "6"), ("0", "NaN", None, "12", "6")]
    df = create_typed_df(spark, rows, STRING_REQUEST_SCHEMA)
    valid_df, rejected_df = columns.split_unconvertible(df, REQUEST_SCHEMA)
    assert valid_df.collect() == [(0.0, None, None, 12, 6)]
    assert rejected_df.collect() == [(*rows[0], "humidity,hour_utc")]


def test_blank_strings_become_null_and_only_decimal_numbers_convert(spark):
    cells = ["", "  ", " 1e1 ", "1d", "1f", "0x1p3", "1e999"]
    df = create_typed_df(spark, zip(cells), "precipitation string")
    valid_df, rejected_df = columns.split_unconvertible(df, REQUEST_SCHEMA[:1])
    assert [row.precipitation for row in valid_df.collect()] == [None, None, 10.0]
    assert [row.precipitation for row in rejected_df.collect()] == cells[3:]


def test_count_rows_returns_zero_for_empty_input(spark):
    assert columns.count_rows(spark.range(0)).collect() == [(0,)]

"""Helpers for running a job on small example tables and checking hand-computed expected rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.comparison import assert_same_rows
from tests.made_up import write_tables


@dataclass(frozen=True)
class ExampleTables:
    """A directory of input tables. Tables not passed to `given` are empty."""

    spark: SparkSession
    folder: Path

    def given(self, **tables: list[tuple]) -> ExampleTables:
        """Write the input tables."""
        write_tables(self.folder, **tables)
        return self

    def rows_of(self, job: Callable[[SparkSession, str], DataFrame]) -> list[tuple]:
        """Run the job and return its rows, with timestamps in UTC."""
        result = job(self.spark, str(self.folder)).toArrow()
        return [tuple(row.values()) for row in result.to_pylist()]

    def expect(
        self, job: Callable[[SparkSession, str], DataFrame], *rows: tuple
    ) -> None:
        """Assert that the job returns exactly these rows, in any order."""
        assert_same_rows(_normalize_rows(self.rows_of(job)), _normalize_rows(rows))


def _normalize_rows(rows: list[tuple]) -> list[tuple]:
    return [
        tuple(v.isoformat() if hasattr(v, "isoformat") else v for v in row)
        for row in rows
    ]

"""Predicates and conversions for numeric columns.

A value is *finite* if it is not null, NaN or infinite. A *valid measurement* is finite and not the
logger's fault code. Predicates return null for null input, which `where` and `when` treat as false.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationcast.functions.sql_text import quoted
from stationcast.schema import FAULT_CODE

ColumnOrName = Column | str

# Doubles of this magnitude or greater cannot represent a fractional part.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_finite(column: ColumnOrName) -> Column:
    """Check whether the value is finite. Spark orders NaN above infinity, so `<` excludes both."""
    return F.abs(column) < math.inf


def is_valid_measurement(column: ColumnOrName) -> Column:
    """Check whether the value is finite and not the fault code."""
    return is_finite(column) & (as_column(column) != FAULT_CODE)


def all_finite(col_names: Iterable[str]) -> Column:
    """Check whether all the given columns are finite."""
    return F.expr(
        " AND ".join(f"abs({quoted(name)}) < double('inf')" for name in col_names)
    )


def all_valid_measurements(col_names: Iterable[str]) -> Column:
    """Check whether all the given columns are finite and not the fault code."""
    col_names = list(col_names)
    no_fault_code = F.expr(
        " AND ".join(f"{quoted(name)} != {FAULT_CODE}D" for name in col_names)
    )
    return all_finite(col_names) & no_fault_code


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinities with null.

    `x - x` is NaN exactly when `x` is not finite. Unlike `when`, this expression is branchless, so
    Spark evaluates an expensive `x` only once.
    """
    value = as_column(column)
    return F.nanvl(value - (value - value), F.lit(None))


def valid_measurement_or_null(column: ColumnOrName) -> Column:
    """Replace NaN, infinities and the fault code with null."""
    return F.when(is_valid_measurement(column), as_column(column))


def truncate(column: ColumnOrName) -> Column:
    """Truncate a double of any magnitude toward zero."""
    value = as_column(column)
    return value - value % 1


def round_prediction(column: ColumnOrName, digits: int = 2) -> Column:
    """Round the exact binary value half to even, as Python does: 2.675 becomes 2.67.

    Spark's `round` and `bround` use the shortest decimal representation and would return 2.68.
    The fast path scales and rounds the value. The few values that scale to an exact tie fall back
    to `format_number`, which is exact but several times slower.
    """
    value = as_column(column)
    scale = 10.0**digits
    scaled = value * scale
    rounded = F.rint(scaled)
    use_fast_path = (F.abs(scaled - rounded) < 0.5) & (
        F.abs(scaled) < _INTEGRAL_DOUBLE_THRESHOLD
    )
    formatted = F.call_function("format_number", value, F.lit("0." + "0" * digits))
    return F.when(use_fast_path, rounded / scale).otherwise(
        F.coalesce(formatted.try_cast("double"), value)
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or an empty string."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )

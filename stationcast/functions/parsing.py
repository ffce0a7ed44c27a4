"""Strict parsers for the numeric and timestamp strings written by station loggers."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationcast.functions.values import ColumnOrName, as_column, finite_or_null

TIME_FORMATS = ("yyyy/MM/dd HHmm 'UTC'", "yyyy-MM-dd HH:mm")

# Spark's cast also accepts "1d", "0x1p3" and "NaN", so values must match this pattern first.
# Possessive quantifiers prevent backtracking, keeping match time linear on long malformed input.
_NUMBER_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def is_blank(column: ColumnOrName) -> Column:
    """Check whether the value is null, empty or only spaces."""
    return F.coalesce(F.trim(column) == "", F.lit(True))


def parse_decimal_comma(column: ColumnOrName) -> Column:
    """Parse a finite number with a decimal comma or point, returning null for anything else.

    Thousands separators are not supported, so `1.013,2` is null. The fault code is kept as a number.
    """
    text = as_column(column).cast("string")
    number = F.replace(text, F.lit(","), F.lit(".")).try_cast("double")
    return finite_or_null(F.when(text.rlike(_NUMBER_PATTERN), number))


def parse_timestamp(
    date_col: ColumnOrName,
    time_col: ColumnOrName,
    formats: Sequence[str] = TIME_FORMATS,
) -> Column:
    """Parse a timestamp from date and UTC time columns, trimmed and joined by a space.

    `formats` are Spark datetime patterns made of fixed-width numeric fields and literal text.
    Return null if either input is missing, no format matches or the date or time is invalid.
    """
    text = F.concat(F.trim(date_col), F.lit(" "), F.trim(time_col), F.lit("Z"))
    candidates = [
        F.when(
            text.rlike(rf"\A{_datetime_format_to_regex(fmt)}Z\z"),
            F.try_to_timestamp(text, F.lit(fmt + "X")),
        )
        for fmt in formats
    ]
    return F.coalesce(*candidates)


def _datetime_format_to_regex(pattern: str) -> str:
    """Convert a datetime pattern to a regular expression that matches its exact format.

    Spark's parser accepts lowercase text, signed years and year zero, and throws an exception for
    every mismatch. Validating the format first is both stricter and cheaper.
    """
    parts = []
    for literal, field, separator in re.findall(r"'([^']*)'|([A-Za-z]+)|(.)", pattern):
        if field:
            year_zero_guard = "(?!0000)" if field.startswith("yyyy") else ""
            parts.append(f"{year_zero_guard}[0-9]{{{len(field)}}}")
        else:
            parts.append(re.escape(literal or separator))
    return "".join(parts)

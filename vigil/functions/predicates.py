"""Row predicates and comparison expressions, all built-in Spark expressions.

Everything here returns a :class:`Column`, so filters stay inside whole-stage
codegen and range filters on a raw time column reach the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# U+256C (box drawings double vertical and horizontal) encoded as UTF-8 and
# read back as Latin-1: the three characters U+00E2 U+0095 U+00AC.
CORRUPT_MARKER = "â\u0095¬"

# Layouts accepted when a period column holds text, tried in this order.
TEXT_TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd")


def _field_type(df: DataFrame, column: str) -> T.DataType:
    return df.schema[column].dataType


def text_timestamp(col: Column) -> Column:
    """Parse time text in any of ``TEXT_TIMESTAMP_FORMATS``; NULL if none fits."""
    return F.coalesce(*[F.try_to_timestamp(col, F.lit(fmt)) for fmt in TEXT_TIMESTAMP_FORMATS])


def without_corrupt_marker(col: Column) -> Column:
    """True when the text does not hold the mis-encoded marker.

    NULL text gives NULL, which a ``where`` treats as false, so NULL rows drop
    out as well.
    """
    return ~col.contains(CORRUPT_MARKER)


def period_time_column(df: DataFrame, column: str) -> Column:
    """The period column as a time value: text columns are parsed."""
    if isinstance(_field_type(df, column), T.StringType):
        return text_timestamp(F.col(column))
    return F.col(column)


def bound_literal(df: DataFrame, column: str, value: datetime) -> Column:
    """A period bound as a literal of the column's own type.

    Comparing the raw column with a literal of its type lets Parquet and JDBC
    sources push the range down.  Text columns compare with a timestamp
    parsed the same way as their values.
    """
    text = value.strftime("%Y-%m-%d %H:%M:%S")
    dtype = _field_type(df, column)
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(text).cast("timestamp_ntz")
    if isinstance(dtype, T.TimestampType):
        return F.lit(text).cast("timestamp")
    if isinstance(dtype, T.DateType):
        return F.lit(value.date())
    if isinstance(dtype, T.StringType):
        return F.try_to_timestamp(F.lit(text), F.lit("yyyy-MM-dd HH:mm:ss"))
    raise TypeError(f"column {column!r} of type {dtype.simpleString()} cannot hold periods")


def period_filter(df: DataFrame, column: str, start: datetime | None, end: datetime | None) -> Column:
    """``start <= column < end``; NULL times never match.

    On a text column, rows carrying the corrupt marker drop out first, then
    the text is parsed; unreadable text drops out.
    """
    dtype = _field_type(df, column)
    value = period_time_column(df, column)
    cond = F.col(column).isNotNull()
    if isinstance(dtype, T.StringType):
        cond = cond & without_corrupt_marker(F.col(column))
    if start is not None:
        cond = cond & (value >= bound_literal(df, column, start))
    if end is not None:
        cond = cond & (value < bound_literal(df, column, end))
    return cond


def compare(op: str | None, left: Column, right: Column) -> Column:
    """``left op right`` for the operators of a suite; NULL for any other op."""
    if op == ">":
        return left > right
    if op == "<":
        return left < right
    if op == ">=":
        return left >= right
    if op == "<=":
        return left <= right
    if op == "=":
        return left == right
    return F.lit(None).cast("boolean")


def is_valid_number(col: Column) -> Column:
    """True for a non-NULL, non-NaN value."""
    return col.isNotNull() & ~F.isnan(col)

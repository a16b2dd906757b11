"""Small DataFrames and row lists built from configuration, on the JVM side.

Periods, constraint lists and rule lists come from configuration.  They are
written as SQL literals and parsed once (a ``VALUES`` relation, or one
``inline(array(named_struct(...)))`` expression), which Catalyst turns into a
local relation: no Python RDD, no Python worker at run time, and one call
into the JVM instead of one per literal.
"""

from __future__ import annotations

import math
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quote_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_literal(value, dtype: T.DataType) -> str:
    """``value`` as a Spark SQL literal of type ``dtype``."""
    type_name = dtype.simpleString()
    if value is None:
        return f"CAST(NULL AS {type_name})"
    if isinstance(dtype, T.StringType):
        return _quote_text(str(value))
    if isinstance(dtype, T.BooleanType):
        return "TRUE" if value else "FALSE"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        v = float(value)
        text = "NaN" if math.isnan(v) else ("Infinity" if v > 0 else "-Infinity") if math.isinf(v) else repr(v)
        return f"CAST('{text}' AS {type_name})"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        return f"CAST('{value}' AS {type_name})"
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(value, datetime) else str(value)
        return f"CAST('{text}' AS {type_name})"
    if isinstance(dtype, T.DateType):
        text = value.isoformat() if isinstance(value, date) else str(value)
        return f"DATE '{text}'"
    raise TypeError(f"no literal form for {type_name}")


def _quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal_frame(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A DataFrame of ``rows`` (tuples in ``schema`` order) with ``schema``."""
    if not rows:
        return spark.createDataFrame([], schema)
    values = ", ".join(
        "(" + ", ".join(sql_literal(v, f.dataType) for v, f in zip(row, schema.fields)) + ")" for row in rows
    )
    names = ", ".join(_quote_name(f.name) for f in schema.fields)
    df = spark.sql(f"SELECT * FROM VALUES {values} AS t({names})")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def inline_rows(rows: list[tuple], schema: T.StructType) -> Column:
    """A generator column emitting ``rows`` once per input row (``inline``)."""
    structs = ", ".join(
        "named_struct("
        + ", ".join(f"{_quote_text(f.name)}, {sql_literal(v, f.dataType)}" for v, f in zip(row, schema.fields))
        + ")"
        for row in rows
    )
    return F.expr(f"inline(array({structs}))")

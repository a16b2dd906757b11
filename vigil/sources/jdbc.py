"""Relational sources read through Spark's JDBC data source.

* :func:`scan_jdbc_table` reads one period of a table; the range filter on the
  raw column is pushed into the database's ``WHERE`` clause.
* :func:`scan_jdbc_query` runs a SQL template for one period.
* :func:`scan_warehouse_table` reads a period with several parallel range
  splits on a numeric or time column (rows whose split column is NULL go to
  the first split, so none is lost).
* :func:`scan_warehouse_query` runs a template once per period (a template
  may aggregate or use the period date, so it cannot be regrouped) and tags
  each result with its ``data_date``.
* :func:`scan_warehouse_format` reads a period through any other installed
  reader format, such as a warehouse's own connector.

Credentials travel as reader options (``user``, ``password``), never inside
the URL.  The JDBC driver of the database is supplied by the user.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.predicates import period_filter

_PLACEHOLDER = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")


def fill_template(
    template: str,
    params: Mapping[str, object] | None,
    start: datetime | None = None,
    end: datetime | None = None,
    data_date: str | None = None,
) -> str:
    """Fill ``{name}`` placeholders of a trusted SQL template.

    User values are inserted as written; ``{start_date}``, ``{end_date}`` and
    ``{data_date}`` become quoted literals of the period and override user
    values of the same name.  A placeholder left unfilled is an error.
    """
    values = {k: str(v) for k, v in (params or {}).items()}
    if start is not None:
        values["start_date"] = "'" + start.strftime("%Y-%m-%d %H:%M:%S") + "'"
    if end is not None:
        values["end_date"] = "'" + end.strftime("%Y-%m-%d %H:%M:%S") + "'"
    if data_date is not None:
        values["data_date"] = "'" + data_date + "'"
    missing = sorted({m for m in _PLACEHOLDER.findall(template) if m not in values})
    if missing:
        raise ValueError(f"template placeholders without a value: {', '.join(missing)}")
    return _PLACEHOLDER.sub(lambda m: values[m.group(1)], template)


def _reader(spark: SparkSession, url: str, options: Mapping[str, str] | None):
    # Database timestamps without a zone keep their wall-clock time.
    reader = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", "true")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader


def scan_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    column: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """One period of a database table, filtered inside the database."""
    df = _reader(spark, url, options).option("dbtable", table).load()
    if column:
        df = df.where(period_filter(df, column, start, end))
    return df


def scan_jdbc_query(
    spark: SparkSession,
    url: str,
    template: str,
    params: Mapping[str, object] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    data_date: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """The result of a SQL template for one period, run by the database."""
    sql = fill_template(template, params, start, end, data_date)
    return _reader(spark, url, options).option("query", sql).load()


def scan_warehouse_table(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    start: datetime,
    end: datetime,
    split_column: str,
    lower_bound,
    upper_bound,
    num_partitions: int,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """One period of a warehouse table, read with ``num_partitions`` parallel
    range splits on ``split_column``.  The bounds only shape the splits; rows
    outside them (and NULLs) are still read."""
    df = (
        _reader(spark, url, options)
        .option("dbtable", table)
        .option("partitionColumn", split_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .load()
    )
    return df.where(period_filter(df, column, start, end))


def scan_warehouse_format(
    spark: SparkSession,
    reader_format: str,
    options: Mapping[str, str],
    column: str,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """One period of a warehouse table, read through ``reader_format``.  Spark
    raises an error for a format that is not installed."""
    df = spark.read.format(reader_format).options(**options).load()
    return df.where(period_filter(df, column, start, end))


def scan_warehouse_query(
    spark: SparkSession,
    url: str,
    template: str,
    periods,
    params: Mapping[str, object] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run a template once per period and tag each result with its ``data_date``.

    ``periods`` is an iterable of objects with ``data_date``, ``start`` and
    ``end`` (e.g. ``PeriodPlan.periods``).  Each period is its own database
    query, unioned into one DataFrame.
    """
    out = None
    for p in periods:
        sql = fill_template(template, params, p.start, p.end, p.data_date)
        part = _reader(spark, url, options).option("query", sql).load().withColumn("data_date", F.lit(p.data_date))
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no periods given")
    return out

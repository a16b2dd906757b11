"""A user's SQL template as a source: run by Spark once for each period.

A template may join, aggregate or use the period's dates in any place, so its
result cannot be split into periods afterwards.  Each period's result is
tagged with the period's start instead, which then serves as the time column of
a profile like that of any table.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from vigil.functions.frames import sql_literal
from vigil.operators.periods import PeriodPlan
from vigil.sources.jdbc import fill_template

PERIOD_START = "period_start"


@contextmanager
def tables_by_name(tables: Mapping[str, DataFrame]) -> Iterator[None]:
    """Lets SQL name ``tables``, in place of others of these names, for a while."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        yield
    finally:
        for name, df in tables.items():
            df.sparkSession.catalog.dropTempView(name)


def scan_template(
    spark: SparkSession,
    template: str,
    plan: PeriodPlan,
    params: Mapping[str, object] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """The results of ``template`` for all periods of ``plan``, one after another, with
    the start of their period in ``period_start``.

    Placeholders are filled as in :func:`vigil.sources.jdbc.fill_template`; one without a
    value is an error before anything runs.  ``tables`` are known to the
    template by name.  A result with a column ``period_start`` of its own is an error.
    """
    if plan.whole_table:
        raise ValueError("a template needs periods with a start and an end")
    queries = [fill_template(template, params, p.start, p.end, p.data_date) for p in plan.periods]
    with tables_by_name(tables or {}):
        results = [spark.sql(query) for query in queries]
    if PERIOD_START in results[0].columns:
        raise ValueError(f"the template's result has a column {PERIOD_START} of its own")
    starts = [F.expr(sql_literal(p.start, TimestampNTZType())) for p in plan.periods]
    return reduce(DataFrame.unionAll, (df.withColumn(PERIOD_START, start) for df, start in zip(results, starts)))

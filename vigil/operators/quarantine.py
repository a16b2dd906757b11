"""Rows that violate a row constraint, apart from the clean ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.sizing import BUSY_ROWS
from vigil.model import Check
from vigil.operators.checks import predicate_problem
from vigil.operators.periods import OWN_DATA_DATE, PERIOD, PeriodPlan, with_own_names

STATE = "state"
CLEAN, QUARANTINED = "clean", "quarantined"


def with_violations(df: DataFrame, plan: PeriodPlan, check: Check) -> DataFrame:
    """Rows of the planned periods with ``data_date`` and ``violated``: the ids of
    the constraints that the row violates, in ascending order.

    A row violates ``isComplete`` and ``hasCompleteness`` by a NULL, ``isUnique``
    by a value that its period holds more than once, and ``satisfies`` unless the
    predicate is true.  Other types judge totals; like constraints that name a
    missing column or an unusable predicate, they concern no row.
    """
    labelled = plan.assign(df)
    rows = with_own_names(labelled)
    violations: list[Column] = []
    for n, c in enumerate(check.constraints):
        broken = None
        if c.ctype in ("isComplete", "hasCompleteness") and c.column in df.columns:
            broken = F.col(c.column).isNull()
        elif c.ctype == "satisfies" and c.predicate and predicate_problem(c.predicate, df.schema) is None:
            broken = ~F.coalesce(F.expr(c.predicate), F.lit(False))
        elif c.ctype == "isUnique" and c.column in df.columns:
            rows = _with_repeats(rows, c.column, f"_repeats{n}")
            broken = F.col(f"_repeats{n}").isNotNull()
        if broken is not None:
            violations.append(F.when(broken, F.lit(c.key)))
    violated = F.array_sort(F.array_compact(F.array(*violations))) if violations else F.array().cast("array<string>")
    named = rows.withColumn("violated", violated).withColumnRenamed("data_date", OWN_DATA_DATE).withColumnRenamed(PERIOD, "data_date")
    return named.select(*labelled.columns, "violated")


def _with_repeats(rows: DataFrame, column: str, name: str) -> DataFrame:
    """``rows`` with the number of rows of their period that share their value of ``column``,
    or null if there is no other.

    Values are counted first and joined back, as a window would put all rows of a frequent value
    into one task.  Values of over a million rows, at most one for each million rows of
    the table, are joined by broadcast.  Their rows, and those without a value, take no part in the
    second join and are dealt out evenly by a key that matches nothing.
    """
    period, value, often = f"{name}_period", f"{name}_value", f"{name}_often"
    counts = (
        rows.where(F.col(column).isNotNull())
        .groupBy(F.col(PERIOD).alias(period), F.col(column).alias(value))
        .agg(F.count("*").alias(name))
        .where(F.col(name) > 1)
    )
    frequent = F.broadcast(counts.where(F.col(name) > BUSY_ROWS).withColumnRenamed(name, often))
    rows = rows.join(frequent, (F.col(PERIOD) == F.col(period)) & (F.col(column) == F.col(value)), "left").drop(period, value)
    settled = F.col(often).isNotNull() | F.col(column).isNull()
    dealt = F.concat(F.lit("#"), F.monotonically_increasing_id() % 1000)
    rows = rows.withColumn(f"{name}_key", F.when(settled, dealt).otherwise(F.col(PERIOD)))
    others = counts.where(F.col(name) <= BUSY_ROWS)
    rows = rows.join(others, (F.col(f"{name}_key") == F.col(period)) & (F.col(column) == F.col(value)), "left")
    return rows.withColumn(name, F.coalesce(often, name)).drop(period, value, often, f"{name}_key")


def split_rows(df: DataFrame, plan: PeriodPlan, check: Check, root: str) -> tuple[DataFrame, DataFrame]:
    """Writes clean and violating rows to a table each under ``root``, in one
    pass, and returns both as stored."""
    marked = with_violations(df, plan, check)
    state = F.when(F.size("violated") > 0, QUARANTINED).otherwise(CLEAN)
    marked.withColumn(STATE, state).write.partitionBy(STATE).parquet(root)
    schema = T.StructType([*marked.schema.fields, T.StructField(STATE, T.StringType())])
    stored = df.sparkSession.read.schema(schema).parquet(root)
    clean, quarantined = (stored.where(F.col(STATE) == s).drop(STATE) for s in (CLEAN, QUARANTINED))
    return clean, quarantined

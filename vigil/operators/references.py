"""References between tables: rows that point to a key which does not exist."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.sizing import BROADCAST_ROW_LIMIT, join_unequal
from vigil.operators.periods import PERIOD, PeriodPlan, with_own_names
from vigil.workspace import kept


@dataclass(frozen=True)
class Reference:
    """``column`` of the checked table points to ``target_column`` of another one."""

    name: str
    column: str
    target_column: str


def orphaned_keys(df: DataFrame, plan: PeriodPlan, reference: Reference, target: DataFrame) -> DataFrame:
    """``data_date, key, orphans``: values without a target, and their rows in each period.

    Rows are counted by value before the join, so a value that most rows share
    is one row of it.  The whole target table counts, whatever the dates of its rows.
    """
    rows = with_own_names(plan.assign(df)).where(F.col(reference.column).isNotNull())
    values = rows.groupBy(F.col(PERIOD).alias("data_date"), F.col(reference.column).alias("key")).agg(F.count("*").alias("orphans"))
    return values.join(target.select(F.col(reference.target_column).alias("key")).distinct(), "key", "left_anti")


def check_reference(df: DataFrame, plan: PeriodPlan, reference: Reference, target: DataFrame, quarantine: str) -> DataFrame:
    """One row per planned period: ``reference, data_date, filled, orphans, orphan_keys,
    observed_value, constraint_status``.

    ``observed_value`` is the share of filled references that have a target; less than
    1, or no filled reference at all, is a failure.  The orphaned rows of the periods are
    written, unchanged, to the folder ``quarantine``.
    """
    spark = df.sparkSession
    found = kept(orphaned_keys(df, plan, reference, target))
    keys = found.select(F.col("key").alias(reference.column)).distinct()
    rows = plan.restrict(df)
    if found.count() <= BROADCAST_ROW_LIMIT:
        orphaned = rows.join(F.broadcast(keys), reference.column)
    else:
        orphaned = join_unequal(rows, keys, reference.column)
    orphaned.select(*df.columns).write.parquet(quarantine)

    filled = with_own_names(plan.assign(df)).groupBy(F.col(PERIOD).alias("data_date")).agg(F.count(reference.column).alias("filled"))
    orphans = found.groupBy("data_date").agg(F.sum("orphans").alias("orphans"), F.count("*").alias("orphan_keys"))
    counted = plan.frame(spark).select("data_date").join(filled, "data_date", "left").join(orphans, "data_date", "left")
    counted = counted.na.fill(0, ["filled", "orphans", "orphan_keys"])
    share = F.try_divide(F.col("filled") - F.col("orphans"), F.col("filled"))
    status = F.when(F.col("observed_value") == 1, "Success").otherwise("Failure")
    named = counted.select(F.lit(reference.name).alias("reference"), "*", share.alias("observed_value"))
    return named.withColumn("constraint_status", status)

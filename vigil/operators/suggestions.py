"""Constraints that a table kept to so far, as a draft of its check."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators.metrics import MetricRequest, compute_metrics, is_numeric_type
from vigil.operators.periods import PERIOD, PeriodPlan, count_rows_per_period, with_own_names

SUGGESTION_SCHEMA = "column_name string, constraint_type string, threshold double, allowed array<string>, failed_days bigint"


def suggest_constraints(df: DataFrame, plan: PeriodPlan, judge_from: date, most_values: int = 30) -> DataFrame:
    """``column_name, constraint_type, threshold, allowed, failed_days``: what every period before
    ``judge_from`` kept to, and how many periods since then break it.

    * ``isComplete``: no nulls; or ``hasCompleteness``: at least the lowest share so far (``threshold``);
    * ``isUnique``: no value repeats within a period;
    * ``isNonNegative``, for numbers: none below 0;
    * ``isContainedIn``, for text with at most ``most_values`` different values: no other than those (``allowed``).

    Periods without rows are passed over, and columns without any value get no suggestion.
    """
    repeating, varied = _ruled_out(df, plan, judge_from, most_values)
    maybe_unique = [c for c in df.columns if c not in repeating]
    maybe_few = [f.name for f in df.schema if isinstance(f.dataType, T.StringType) and f.name not in varied]
    return _from_metrics(df, plan, judge_from, maybe_unique).unionByName(_from_values(df, plan, judge_from, most_values, maybe_few))


def _ruled_out(df: DataFrame, plan: PeriodPlan, judge_from: date, most_values: int) -> tuple[set[str], set[str]]:
    """Columns that repeat a value within one past period, and columns with more than
    ``most_values`` values in it.

    One period is enough to rule out ``isUnique`` and ``isContainedIn``, so the values of these
    columns, which can be as many as the rows, need no counting over all periods.  A period of
    middling size is taken: one with few rows shows little, and the largest may hold most rows.
    """
    spark = df.sparkSession
    past = {p.data_date: p for p in plan.periods if p.data_date < judge_from.isoformat()}
    if len(past) < 2:
        return set(), set()
    sizes = count_rows_per_period(spark, df, plan).where("rows > 0").orderBy("rows", "data_date").collect()
    filled = [past[r["data_date"]] for r in sizes if r["data_date"] in past]
    if len(filled) < 2:
        return set(), set()
    one = PeriodPlan(plan.spec, plan.as_of, (filled[(len(filled) - 1) // 2],))
    wanted = [MetricRequest(name, c) for c in df.columns for name in ("Uniqueness", "CountDistinct")]
    found = compute_metrics(spark, df, one, wanted).where("value is not null").collect()
    repeating = {r["instance"] for r in found if r["name"] == "Uniqueness" and r["value"] < 1}
    varied = {r["instance"] for r in found if r["name"] == "CountDistinct" and r["value"] > most_values}
    return repeating, varied


def _from_metrics(df: DataFrame, plan: PeriodPlan, judge_from: date, maybe_unique: list[str]) -> DataFrame:
    numeric = [f.name for f in df.schema if is_numeric_type(f.dataType)]
    wanted = [MetricRequest("Completeness", c) for c in df.columns]
    wanted += [MetricRequest("Uniqueness", c) for c in maybe_unique]
    wanted += [MetricRequest("Minimum", c) for c in numeric]
    metrics = compute_metrics(df.sparkSession, df, plan, wanted)
    of = {name: F.max(F.when(F.col("name") == name, F.col("value"))).alias(name) for name in ("Completeness", "Uniqueness", "Minimum")}
    days = metrics.groupBy("data_date", F.col("instance").alias("column_name")).agg(*of.values()).where("Completeness is not null")

    learned = F.col("data_date") < judge_from.isoformat()
    column = Window.partitionBy("column_name")
    days = days.select(
        "*",
        learned.alias("learned"),
        F.min(F.when(learned, F.col("Completeness"))).over(column).alias("lowest"),
        F.max(F.when(learned, F.col("Completeness"))).over(column).alias("highest"),
    ).where("highest > 0")

    def rule(name, broken, threshold=None):
        return F.struct(
            F.lit(name).alias("constraint_type"),
            F.lit(threshold).cast("double").alias("threshold") if threshold is None else threshold.alias("threshold"),
            F.coalesce(broken, F.lit(False)).alias("broken"),
        )

    incomplete = rule("isComplete", F.col("Completeness") < 1)
    less_complete = rule("hasCompleteness", F.col("Completeness") < F.col("lowest"), F.col("lowest"))
    rules = F.array(
        F.when(F.col("lowest") == 1, incomplete).otherwise(less_complete),
        F.when(F.col("column_name").isin(maybe_unique), rule("isUnique", F.col("Uniqueness") < 1)),
        F.when(F.col("column_name").isin(numeric), rule("isNonNegative", F.col("Minimum") < 0)),
    )
    broken_days = days.select("column_name", "learned", F.inline(F.array_compact(rules)))
    judged = broken_days.groupBy("column_name", "constraint_type", "threshold").agg(
        F.count_if(F.col("learned") & F.col("broken")).alias("against"),
        F.count_if(~F.col("learned") & F.col("broken")).alias("failed_days"),
    )
    nothing = F.lit(None).cast("array<string>").alias("allowed")
    return judged.where("against = 0").select("column_name", "constraint_type", "threshold", nothing, "failed_days")


def _from_values(df: DataFrame, plan: PeriodPlan, judge_from: date, most_values: int, texts: list[str]) -> DataFrame:
    spark = df.sparkSession
    rows = with_own_names(plan.assign(df))
    learned = rows.where(F.col(PERIOD) < judge_from.isoformat())
    judged = rows.where(F.col(PERIOD) >= judge_from.isoformat())
    if not texts:
        return spark.createDataFrame([], SUGGESTION_SCHEMA)
    # Values are only gathered of columns that are known to have few.
    distinct = learned.agg(*[F.count_distinct(F.col(c)).alias(c) for c in texts]).first()
    few = [c for c in texts if 0 < distinct[c] <= most_values]
    if not few:
        return spark.createDataFrame([], SUGGESTION_SCHEMA)
    allowed = learned.agg(*[F.sort_array(F.collect_set(F.col(c))).alias(c) for c in few]).first()
    days = judged.groupBy(PERIOD).agg(*[F.max(~F.col(c).isin(allowed[c])).alias(c) for c in few])
    failed = days.agg(*[F.count_if(F.col(c)).alias(c) for c in few]).first()
    found = [(c, "isContainedIn", None, allowed[c], failed[c]) for c in few]
    return spark.createDataFrame(found, SUGGESTION_SCHEMA)

"""Profile state: per-period partial aggregates from which metrics are rebuilt.

Two tables per profile, both partitioned by ``data_date``:

* ``summary``: ``data_date, instance, rows, non_null, sum, min, max`` per
  column (plus instance ``*`` carrying the row count);
* ``frequency``: ``data_date, instance, v_long, v_double, v_text, count``,
  every distinct non-null value of a column with its count.

Both merge by plain aggregation (sums of counts, min of mins, ...), so
metrics of a month are derived from thirty daily states without rescanning
rows.  A rerun of some periods replaces exactly those partitions: every
planned period is written in one dynamic-overwrite job, and the frequency
table carries a placeholder row for each planned period so a period that
lost all its values is still replaced.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators.metrics import (
    COUNT_METRICS,
    METRICS_SCHEMA,
    VALUE_SLOTS,
    MetricRequest,
    dedupe,
    frequency_metrics_long,
    frequency_summary,
    skeleton,
    value_frequencies,
)
from vigil.operators.periods import PERIOD, PeriodPlan, with_own_names
from vigil.operators.snapshot import read_without_placeholders, write_with_placeholders

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("instance", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("non_null", T.LongType()),
        T.StructField("sum", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("matches", T.LongType()),
        T.StructField("data_date", T.StringType()),
    ]
)
FREQUENCY_SCHEMA = T.StructType(
    [
        T.StructField("instance", T.StringType()),
        T.StructField("v_long", T.LongType()),
        T.StructField("v_double", T.DoubleType()),
        T.StructField("v_text", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("data_date", T.StringType()),
    ]
)
SUMMARY_COLUMNS = ["data_date", "instance", "rows", "non_null", "sum", "min", "max", "matches"]


def _numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def _exact_sum(col, dtype: T.DataType):
    if isinstance(dtype, T.DecimalType):
        return F.sum(col.cast(T.DecimalType(38, dtype.scale))).cast("double")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.sum(col.cast(T.DecimalType(38, 0))).cast("double")
    return F.sum(col.cast("double"))


def summary_aggregates(schema: T.StructType, columns: list[str], predicates: list[str] = ()) -> tuple[list, list]:
    """``(aggregates, structs)``: the wide per-period aggregates of a summary
    and the structs that unpivot one aggregated row into summary rows."""
    none_double = F.lit(None).cast("double")
    none_long = F.lit(None).cast("bigint")
    exprs = [F.count(F.lit(1)).alias("n_rows")]
    structs = [
        F.struct(
            F.lit("*").alias("instance"),
            F.col("n_rows").alias("non_null"),
            none_double.alias("sum"),
            none_double.alias("min"),
            none_double.alias("max"),
            none_long.alias("matches"),
        )
    ]
    for i, c in enumerate(columns):
        dtype = schema[c].dataType
        col = F.col(c)
        exprs.append(F.count(col).alias(f"nn{i}"))
        if _numeric(dtype):
            exprs += [
                _exact_sum(col, dtype).alias(f"s{i}"),
                F.min(col).cast("double").alias(f"lo{i}"),
                F.max(col).cast("double").alias(f"hi{i}"),
            ]
            s_, lo, hi = F.col(f"s{i}"), F.col(f"lo{i}"), F.col(f"hi{i}")
        else:
            s_, lo, hi = none_double, none_double, none_double
        structs.append(
            F.struct(
                F.lit(c).alias("instance"),
                F.col(f"nn{i}").alias("non_null"),
                s_.alias("sum"),
                lo.alias("min"),
                hi.alias("max"),
                none_long.alias("matches"),
            )
        )
    for j, p in enumerate(predicates):
        exprs.append(F.count_if(F.expr(p)).alias(f"pm{j}"))
        structs.append(
            F.struct(
                F.lit(p).alias("instance"),
                none_long.alias("non_null"),
                none_double.alias("sum"),
                none_double.alias("min"),
                none_double.alias("max"),
                F.col(f"pm{j}").alias("matches"),
            )
        )
    return exprs, structs


def unpivot_summary(wide: DataFrame, structs: list) -> DataFrame:
    return wide.select("data_date", F.col("n_rows").alias("rows"), F.inline(F.array(*structs)))


def state_summary(
    spark: SparkSession, labelled: DataFrame, periods: DataFrame, columns: list[str], predicates: list[str] = ()
) -> DataFrame:
    """Per planned period and column (or predicate): rows, non-null values,
    sum, min, max (and matching rows for a predicate).

    One wide aggregation; planned periods without rows get rows 0.
    """
    rows = with_own_names(labelled)
    exprs, structs = summary_aggregates(rows.schema, columns, predicates)
    long = unpivot_summary(rows.groupBy(PERIOD).agg(*exprs).withColumnRenamed(PERIOD, "data_date"), structs)
    instances = ["*"] + list(columns) + list(predicates)
    planned = periods.select("data_date", F.explode(F.array(*[F.lit(i) for i in instances])).alias("instance"))
    out = planned.join(long, ["data_date", "instance"], "left")
    is_pred = F.col("instance").isin(*predicates) if predicates else F.lit(False)
    return out.select(
        "data_date",
        "instance",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.when(is_pred, F.lit(None)).otherwise(F.coalesce("non_null", F.lit(0))).cast("bigint").alias("non_null"),
        "sum",
        "min",
        "max",
        F.when(is_pred, F.coalesce("matches", F.lit(0))).cast("bigint").alias("matches"),
    )


def state_frequency(labelled: DataFrame, columns: list[str]) -> DataFrame:
    return value_frequencies(labelled, columns)


def state_paths(root: str) -> tuple[str, str]:
    root = root.rstrip("/")
    return f"{root}/summary", f"{root}/frequency"


def write_state(
    spark: SparkSession,
    labelled: DataFrame,
    periods: DataFrame,
    columns: list[str],
    root: str,
    predicates: list[str] = (),
    frequency_columns: list[str] | None = None,
) -> None:
    """Write (or replace) the state of every planned period under ``root``.

    ``frequency_columns`` (default: all ``columns``) get per-value counts.
    """
    summary_path, frequency_path = state_paths(root)
    summary = state_summary(spark, labelled, periods, columns, predicates)
    summary.select(*[f.name for f in SUMMARY_SCHEMA.fields]).hint("rebalance", "data_date").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("data_date").parquet(summary_path)
    freq_cols = list(columns if frequency_columns is None else frequency_columns)
    if freq_cols:
        freq = state_frequency(labelled, freq_cols).select(*[f.name for f in FREQUENCY_SCHEMA.fields])
    else:
        freq = spark.createDataFrame([], FREQUENCY_SCHEMA)
    write_with_placeholders(freq, periods.select("data_date"), frequency_path)


def read_state(spark: SparkSession, root: str, dates: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Stored state of the given period starts (default: of every period)."""
    summary_path, frequency_path = state_paths(root)
    summary = read_without_placeholders(spark, summary_path, SUMMARY_SCHEMA, dates).select(*SUMMARY_COLUMNS)
    freq = read_without_placeholders(spark, frequency_path, FREQUENCY_SCHEMA, dates)
    return summary, freq


def metrics_from_state(
    spark: SparkSession,
    summary: DataFrame,
    freq: DataFrame,
    plan: PeriodPlan,
    requests,
    same_periods: bool = False,
) -> DataFrame:
    """Metrics of ``plan``'s periods rebuilt from stored per-day state.

    Each stored day is mapped to the period containing it with the plan's own
    calendar rule; partial aggregates then merge by sums, mins and maxes, and
    frequencies by summing counts per value.  With ``same_periods`` the state was
    stored for the plan's own periods: each value of a period has one count
    already, so values are not grouped again, which would take memory for every one
    of them.  Output as :func:`vigil.operators.metrics.compute_metrics`.
    """
    requests = dedupe(requests)
    if not requests:
        return spark.createDataFrame([], METRICS_SCHEMA)
    # A whole-table plan has no period column: every stored row is in its one period.
    day_plan = plan if plan.whole_table else PeriodPlan(dataclasses.replace(plan.spec, column="_day"), plan.as_of, plan.periods)

    def to_period(df: DataFrame) -> DataFrame:
        with_day = df.withColumn("_day", F.to_date("data_date")).drop("data_date")
        return day_plan.assign(with_day).drop("_day")

    s = to_period(summary).groupBy("data_date", "instance").agg(
        F.sum("rows").alias("rows"),
        F.sum("non_null").alias("non_null"),
        F.sum("sum").alias("sum"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.sum("matches").alias("matches"),
    )
    n_rows = s.where(F.col("instance") == "*").select("data_date", F.col("rows").alias("N"))
    s = s.join(n_rows, "data_date")
    plain = s.select(
        "data_date",
        F.inline(
            F.array(
                # Size once per period, from the row-count instance.
                F.struct(
                    F.when(F.col("instance") == "*", F.lit("Size")).alias("name"),
                    F.lit("*").alias("instance"),
                    F.col("N").cast("double").alias("value"),
                ),
                F.struct(F.lit("Completeness").alias("name"), F.col("instance"), F.try_divide(F.col("non_null"), F.col("N")).cast("double").alias("value")),
                F.struct(F.lit("Sum").alias("name"), F.col("instance"), F.col("sum").alias("value")),
                F.struct(F.lit("Minimum").alias("name"), F.col("instance"), F.col("min").alias("value")),
                F.struct(F.lit("Maximum").alias("name"), F.col("instance"), F.col("max").alias("value")),
                F.struct(F.lit("Mean").alias("name"), F.col("instance"), F.try_divide(F.col("sum"), F.col("non_null")).cast("double").alias("value")),
                F.struct(F.lit("ComplianceCount").alias("name"), F.col("instance"), F.col("matches").cast("double").alias("value")),
                F.struct(F.lit("Compliance").alias("name"), F.col("instance"), F.try_divide(F.col("matches"), F.col("N")).cast("double").alias("value")),
            )
        ),
    )
    plain = plain.where(F.col("name").isNotNull())
    f = to_period(freq)
    if not same_periods:
        f = f.groupBy("data_date", "instance", *VALUE_SLOTS).agg(F.sum("count").alias("count"))
    freq_long = frequency_metrics_long(frequency_summary(f, ["data_date"]), ["data_date"])
    # The exact distinct count stands in for an estimate: state keeps every
    # distinct value, so no sketch is needed.
    exact_distinct = freq_long.where(F.col("name") == "CountDistinct").withColumn("name", F.lit("ApproxCountDistinct"))
    freq_long = freq_long.unionByName(exact_distinct)
    computed = plain.unionByName(freq_long)
    out = skeleton(plan.frame(spark), [MetricRequest(r.name, r.instance) for r in requests]).join(
        computed, ["data_date", "name", "instance"], "left"
    )
    value = F.when(F.col("name").isin(*COUNT_METRICS), F.coalesce("value", F.lit(0.0))).otherwise(F.col("value"))
    return out.select("data_date", "name", "instance", value.alias("value"))

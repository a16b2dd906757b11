"""Column metrics per period, in at most two scans for any number of metrics.

A profile asks for (metric, column) pairs.  They fall into two groups:

* **Plain aggregates** (Size, Completeness, Minimum, Maximum, Mean, Sum,
  ApproxCountDistinct, Compliance, ComplianceCount) are one wide
  ``groupBy(data_date).agg(...)``.  Every aggregate is partial/final, so the
  shuffle carries one small row per map task and period.
* **Frequency metrics** (CountDistinct, Uniqueness, Distinctness) need the
  count of every distinct value.  All such columns are stacked into one long
  relation ``(data_date, instance, value)`` and counted with a single
  ``groupBy``; map-side partial aggregation collapses a hot value (one key
  holding a third of the rows) before the shuffle.  A second ``groupBy`` per
  ``(data_date, instance)`` turns the counts into ``d``, ``u`` and ``n``.

Both results are unpivoted into ``(data_date, name, instance, value)`` and
left-joined from the skeleton of requested metrics per planned period, so a
period without rows still yields a row (0 for counts, NULL otherwise).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.frames import inline_rows
from vigil.functions.sizing import broadcast_if_bounded
from vigil.model import CONSTRAINT_METRICS, FREQUENCY_METRICS, NUMERIC_METRICS, PROFILE_METRICS
from vigil.operators.periods import PERIOD, PeriodPlan, with_own_names

# Relative standard error of the distinct-count sketch.
DEFAULT_APPROX_RSD = 0.02

# Metrics that are counts: 0 on a period without rows, never NULL.
COUNT_METRICS = ("Size", "CountDistinct", "ApproxCountDistinct", "ComplianceCount")

METRICS_SCHEMA = "data_date string, name string, instance string, value double"


@dataclass(frozen=True)
class MetricRequest:
    """A metric to compute: ``instance`` is a column, ``*`` or a predicate."""

    name: str
    instance: str

    @property
    def is_frequency(self) -> bool:
        return self.name in FREQUENCY_METRICS


def is_numeric_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def request_problem(schema: T.StructType, name: str, instance: str | None) -> str | None:
    """Why a (metric, column) pair cannot be computed on ``schema``; None if it can."""
    if name not in PROFILE_METRICS and name not in CONSTRAINT_METRICS:
        return f"unknown metric {name!r}"
    if name == "Size":
        return None
    if name in ("Compliance", "ComplianceCount"):
        return None if instance else "a predicate is required"
    if instance is None:
        return "no column given"
    if instance not in schema.fieldNames():
        return f"column {instance!r} not found"
    if name in NUMERIC_METRICS and not is_numeric_type(schema[instance].dataType):
        return f"{name} needs a numeric column, {instance!r} is {schema[instance].dataType.simpleString()}"
    return None


def _widened_sum(col: Column, dtype: T.DataType) -> Column:
    """Sum that cannot overflow: integers and decimals are summed as decimal(38, s)."""
    if isinstance(dtype, T.DecimalType):
        return F.sum(col.cast(T.DecimalType(38, dtype.scale)))
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.sum(col.cast(T.DecimalType(38, 0)))
    return F.sum(col.cast("double"))


def _mean(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.avg(col.cast("double"))
    # The exact sum is divided as a double: decimal division would cut the
    # quotient to a few decimal places.
    return F.try_divide(_widened_sum(col, dtype).cast("double"), F.count(col))


def plain_aggregate(req: MetricRequest, schema: T.StructType, approx_rsd: float) -> Column:
    """The aggregate expression of one non-frequency metric, as a double."""
    n_rows = F.count(F.lit(1))
    if req.name == "Size":
        expr = n_rows
    elif req.name == "Compliance":
        expr = F.try_divide(F.count_if(F.expr(req.instance)), n_rows)
    elif req.name == "ComplianceCount":
        expr = F.count_if(F.expr(req.instance))
    else:
        col = F.col(req.instance)
        dtype = schema[req.instance].dataType
        if req.name == "Completeness":
            expr = F.try_divide(F.count(col), n_rows)
        elif req.name == "Minimum":
            expr = F.min(col)
        elif req.name == "Maximum":
            expr = F.max(col)
        elif req.name == "Mean":
            expr = _mean(col, dtype)
        elif req.name == "Sum":
            expr = _widened_sum(col, dtype)
        elif req.name == "ApproxCountDistinct":
            expr = F.approx_count_distinct(col, approx_rsd)
        else:
            raise ValueError(f"{req.name} is not a plain aggregate")
    return expr.cast("double")


# Typed slots of the stacked frequency relation.  Integers and floating
# point keep their type (Spark normalises NaN and -0.0 when grouping); every
# other type is compared through its exact text form.
VALUE_SLOTS = ("v_long", "v_double", "v_text")


def value_slots(col: Column, dtype: T.DataType) -> tuple[Column, Column, Column]:
    """``(v_long, v_double, v_text)`` for one column; exactly one slot is set."""
    none_long = F.lit(None).cast("bigint")
    none_double = F.lit(None).cast("double")
    none_text = F.lit(None).cast("string")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return col.cast("bigint"), none_double, none_text
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return none_long, col.cast("double"), none_text
    if isinstance(dtype, T.StringType):
        return none_long, none_double, col
    if isinstance(dtype, T.BinaryType):
        return none_long, none_double, F.hex(col)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return none_long, none_double, F.to_json(col)
    return none_long, none_double, col.cast("string")


def stacked_values(rows: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """One row per input row and column: ``keys..., instance, v_long, v_double, v_text``.

    NULL values are dropped here; they never enter a frequency table.
    """
    schema = rows.schema
    structs = []
    for c in columns:
        v_long, v_double, v_text = value_slots(F.col(c), schema[c].dataType)
        structs.append(
            F.struct(
                F.lit(c).alias("instance"),
                v_long.alias("v_long"),
                v_double.alias("v_double"),
                v_text.alias("v_text"),
            )
        )
    stacked = rows.select(*keys, F.inline(F.array(*structs)))
    return stacked.where(
        F.col("v_long").isNotNull() | F.col("v_double").isNotNull() | F.col("v_text").isNotNull()
    )


def value_frequencies(labelled: DataFrame, columns: list[str]) -> DataFrame:
    """``data_date, instance, v_long, v_double, v_text, count`` of non-null values."""
    stacked = stacked_values(with_own_names(labelled), columns, [PERIOD]).withColumnRenamed(PERIOD, "data_date")
    return stacked.groupBy("data_date", "instance", *VALUE_SLOTS).agg(F.count(F.lit(1)).alias("count"))


def frequency_summary(freq: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and column: ``d`` distinct values, ``u`` values seen once, ``n`` non-null values."""
    return freq.groupBy(*keys, "instance").agg(
        F.count(F.lit(1)).alias("d"),
        F.count_if(F.col("count") == 1).alias("u"),
        F.sum("count").alias("n"),
    )


def frequency_metrics_long(summary: DataFrame, keys: list[str]) -> DataFrame:
    """Unpivot ``d, u, n`` into CountDistinct, Uniqueness and Distinctness rows."""
    d = F.col("d").cast("double")
    return summary.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.lit("CountDistinct").alias("name"), F.col("instance"), d.alias("value")),
                F.struct(
                    F.lit("Uniqueness").alias("name"),
                    F.col("instance"),
                    F.try_divide(F.col("u"), F.col("n")).cast("double").alias("value"),
                ),
                F.struct(
                    F.lit("Distinctness").alias("name"),
                    F.col("instance"),
                    F.try_divide(F.col("d"), F.col("n")).cast("double").alias("value"),
                ),
            )
        ),
    )


def _unpivot_wide(wide: DataFrame, aliases: list[tuple[str, MetricRequest]]) -> DataFrame:
    return wide.select(
        "data_date",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(req.name).alias("name"),
                        F.lit(req.instance).alias("instance"),
                        F.col(alias).alias("value"),
                    )
                    for alias, req in aliases
                ]
            )
        ),
    )


_REQUEST_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("instance", T.StringType())])


def skeleton(periods: DataFrame, requests: list[MetricRequest]) -> DataFrame:
    """Every requested metric for every planned period."""
    return periods.select("data_date", inline_rows([(r.name, r.instance) for r in requests], _REQUEST_SCHEMA))


def dedupe(requests) -> list[MetricRequest]:
    seen: dict[tuple[str, str], MetricRequest] = {}
    for r in requests:
        seen.setdefault((r.name, r.instance), r)
    return list(seen.values())


def compute_metrics(
    spark: SparkSession,
    df: DataFrame,
    plan: PeriodPlan,
    requests,
    approx_rsd: float = DEFAULT_APPROX_RSD,
    labelled: bool = False,
) -> DataFrame:
    """Metrics per planned period: ``data_date, name, instance, value``.

    ``requests`` must be computable on ``df`` (see :func:`request_problem`).
    Definitions, within a period of N rows, n non-null values, d distinct
    non-null values and u values occurring exactly once: Size N,
    Completeness n/N, CountDistinct d, Uniqueness u/n, Distinctness d/n;
    Minimum, Maximum, Mean and Sum over non-null values (NaN ranks above
    every number and makes Sum and Mean NaN); integers and decimals are
    summed exactly.  A zero denominator gives NULL.  With ``labelled`` the
    rows already carry ``data_date`` and are restricted to the plan.
    """
    requests = dedupe(requests)
    if not requests:
        return spark.createDataFrame([], METRICS_SCHEMA)
    labelled_rows = df if labelled else plan.assign(df)
    rows = with_own_names(labelled_rows)
    periods = plan.frame(spark)

    parts = []
    plain = [r for r in requests if not r.is_frequency]
    if plain:
        aliases = [(f"m{i}", r) for i, r in enumerate(plain)]
        wide = rows.groupBy(PERIOD).agg(*[plain_aggregate(r, rows.schema, approx_rsd).alias(a) for a, r in aliases])
        wide = wide.withColumnRenamed(PERIOD, "data_date")
        parts.append(_unpivot_wide(wide, aliases))
    freq_columns = sorted({r.instance for r in requests if r.is_frequency})
    if freq_columns:
        summary = frequency_summary(value_frequencies(labelled_rows, freq_columns), ["data_date"])
        parts.append(frequency_metrics_long(summary, ["data_date"]))

    computed = parts[0]
    for p in parts[1:]:
        computed = computed.unionByName(p)
    # The skeleton has one row per period and request, a size fixed by the
    # plan; the computed side is at most that large.
    bound = len(plan.periods) * len(requests)
    out = skeleton(periods, requests).join(
        broadcast_if_bounded(computed, bound), ["data_date", "name", "instance"], "left"
    )
    value = F.when(F.col("name").isin(*COUNT_METRICS), F.coalesce(F.col("value"), F.lit(0.0))).otherwise(
        F.col("value")
    )
    return out.select("data_date", "name", "instance", value.alias("value"))

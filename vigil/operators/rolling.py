"""Profiles of a moving window, from small daily state.

The state of a day is its row count and sketches: of the distinct values of some
columns (HyperLogLog) and of the distribution of others (KLL).  Sketches merge, so the
window of any day is put together from stored days, and no row is read twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators.periods import PeriodPlan
from vigil.operators.snapshot import read_without_placeholders, write_with_placeholders

DISTINCT_BITS = 12  # standard error of distinct counts about 1.6%
QUANTILE_SIZE = 800  # rank error of quantiles about 0.4%


def write_daily_sketches(df: DataFrame, plan: PeriodPlan, folder: str, distinct: list[str], numeric: list[str]) -> None:
    """Stores the state of each day of ``plan`` in ``folder``, in place of older state.
    Null and NaN numbers do not count."""
    aggregates = [F.count("*").alias("size")]
    aggregates += [F.hll_sketch_agg(c, DISTINCT_BITS).alias(f"distinct_{c}") for c in distinct]
    for c in numeric:
        number = F.col(c).cast("double")
        counted = F.when(~F.isnan(number), number)
        aggregates += [F.count(counted).alias(f"count_{c}"), F.kll_sketch_agg_double(counted, QUANTILE_SIZE).alias(f"values_{c}")]
    labelled = plan.assign(df.select(*{*distinct, *numeric, plan.spec.column}))
    state = labelled.groupBy("data_date").agg(*aggregates)
    write_with_placeholders(state, plan.frame(df.sparkSession).select("data_date"), folder)


def rolling_profile(
    spark: SparkSession, folder: str, plan: PeriodPlan, days: int, distinct: Mapping[str, str], quantiles: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """One row for each day of ``plan`` about the ``days`` days that end with it.

    ``distinct`` maps names of results to columns whose distinct values are estimated,
    ``quantiles`` to a column and a share: the value below which this share of the
    numbers lies, one that occurs, or null if there are none.  ``size`` is exact.
    Days that ``plan`` does not have are not part of any window.
    """
    numeric = sorted({column for column, _ in quantiles.values()})
    fields = [("data_date", T.StringType()), ("size", T.LongType())]
    fields += [(f"distinct_{c}", T.BinaryType()) for c in sorted(set(distinct.values()))]
    fields += [f for c in numeric for f in ((f"count_{c}", T.LongType()), (f"values_{c}", T.BinaryType()))]
    schema = T.StructType([T.StructField(*f) for f in fields])
    state = read_without_placeholders(spark, folder, schema, [p.data_date for p in plan.periods])

    # The state of a day belongs to the windows of the days after it.
    day = F.to_date("data_date")
    windows = state.withColumn("data_date", F.explode(F.sequence(day, F.date_add(day, days - 1)).cast("array<string>")))
    merged: list[Column] = [F.sum("size").alias("size")]
    merged += [F.hll_sketch_estimate(F.hll_union_agg(f"distinct_{c}")).cast("double").alias(name) for name, c in distinct.items()]
    for c in numeric:
        merged += [F.sum(f"count_{c}").alias(f"count_{c}"), F.kll_merge_agg_double(F.when(F.col(f"count_{c}") > 0, F.col(f"values_{c}"))).alias(f"values_{c}")]
    found = plan.frame(spark).select("data_date").join(windows.groupBy("data_date").agg(*merged), "data_date", "left")
    values = [
        F.when(F.col(f"count_{c}") > 0, F.kll_sketch_get_quantile_double(f"values_{c}", F.lit(float(q)))).alias(name) for name, (c, q) in quantiles.items()
    ]
    nothing = F.lit(0)
    return found.select("data_date", F.coalesce("size", nothing).alias("size"), *(F.coalesce(n, nothing.cast("double")).alias(n) for n in distinct), *values)

"""The last stored value of every metric on each day, and how old it is."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.history import METRICS_KEY, current_rows

SERIES = [c for c in METRICS_KEY if c != "data_date"]


def last_known_values(history: DataFrame, first: date, last: date) -> DataFrame:
    """One row for each series of the metrics history and day from ``first`` to ``last``:
    ``as_of_date``, the newest ``value`` dated on or before it, its ``value_date`` and
    ``age_days``; all three are null before the first value.

    A growing age tells of a profile that has stalled.  Only the newest version of a
    metric counts; where that is null, the date before it does.  Values and days of a series are
    put in one order and read once, so no day searches the history for itself.
    """
    current = current_rows(history, METRICS_KEY)
    known = F.when(F.col("value").isNotNull(), F.struct("value", F.col("data_date").alias("value_date")))
    # All of a series' metrics are listed, also those that say nothing about these days.
    values = current.select(*SERIES, F.col("data_date").alias("as_of_date"), known.alias("known"), F.lit(False).alias("asked"))
    days = F.explode(F.sequence(F.lit(first), F.lit(last)).cast("array<string>"))
    nothing = F.lit(None).cast(values.schema["known"].dataType)
    asked = current.select(*SERIES).distinct().select(*SERIES, days.alias("as_of_date"), nothing.alias("known"), F.lit(True).alias("asked"))
    so_far = Window.partitionBy(*SERIES).orderBy("as_of_date", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = values.unionByName(asked).withColumn("known", F.last("known", ignorenulls=True).over(so_far)).where("asked")
    age = F.datediff(F.to_date("as_of_date"), F.to_date("known.value_date")).cast("long")
    return found.select(*SERIES, "as_of_date", "known.value", "known.value_date", age.alias("age_days"))

"""Stored metrics that lie far from the earlier values of the same metric."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.history import METRICS_KEY, current_rows

SERIES = [c for c in METRICS_KEY if c != "data_date"]


def metric_anomalies(history: DataFrame, deviations: float = 3.0, least_earlier: int = 2) -> DataFrame:
    """Judges the newest version of each metric by the ones with earlier dates.

    A value is anomalous when it lies more than ``deviations`` sample standard
    deviations of the earlier values from their mean; NULL while there are fewer
    than ``least_earlier`` of them.  Metrics that are NULL, NaN or infinite are
    left out.  A window holds one series, which has one row per period.
    """
    value = F.col("value")
    finite = value.isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf"))
    before = Window.partitionBy(*SERIES).orderBy("data_date").rowsBetween(Window.unboundedPreceding, -1)
    judged = current_rows(history, METRICS_KEY).where(finite).select(
        *METRICS_KEY,
        "value",
        F.count("value").over(before).alias("earlier"),
        F.avg("value").over(before).alias("mean"),
        F.stddev_samp("value").over(before).alias("deviation"),
        F.min("value").over(before).alias("least"),
        F.max("value").over(before).alias("most"),
    )
    # Equal values are compared as they are: their deviation may be rounded off 0.
    far = F.when(F.col("least") == F.col("most"), value != F.col("least")).otherwise(
        F.abs(value - F.col("mean")) > deviations * F.col("deviation")
    )
    return judged.select(
        *METRICS_KEY, "value", "earlier", "mean", F.when(F.col("earlier") >= least_earlier, far).alias("anomalous")
    )

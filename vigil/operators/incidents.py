"""Incidents: failures of one constraint on successive dates, told once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.history import RESULTS_KEY, current_rows

SERIES = [c for c in RESULTS_KEY if c != "data_date"]


def failure_incidents(history: DataFrame) -> DataFrame:
    """One row for each longest run of failures in the current results of a constraint:
    its ``first_date`` and ``last_date``, the number of ``failures``, and ``resolved_date``, the
    date of the next result, which is null while the incident is open.

    Dates without a result neither end nor lengthen an incident.  A series has one
    current result a date, so its window stays small however often checks are rerun.
    """
    in_order = Window.partitionBy(*SERIES).orderBy("data_date")
    failed = F.coalesce(F.col("constraint_status") == "Failure", F.lit(False))
    results = current_rows(history, RESULTS_KEY).select(*SERIES, "data_date", failed.alias("failed"))
    # Failures with the same number of passes before them follow each other.
    runs = results.select(
        "*",
        F.count_if(~F.col("failed")).over(in_order).alias("passes"),
        F.lead("data_date").over(in_order).alias("next_date"),
    )
    return (
        runs.where("failed")
        .groupBy(*SERIES, "passes")
        .agg(
            F.min("data_date").alias("first_date"),
            F.max("data_date").alias("last_date"),
            F.count("*").alias("failures"),
            F.max_by("next_date", "data_date").alias("resolved_date"),
        )
        .drop("passes")
    )

"""Label metrics and verdicts with the run and job they belong to."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.history import METRICS_HISTORY_SCHEMA, RESULTS_HISTORY_SCHEMA


def run_time_literal(run_timestamp: datetime):
    return F.lit(run_timestamp.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def annotate_metrics(
    metrics: DataFrame,
    run_timestamp: datetime,
    profile_name: str,
    input_source: str,
    table_name: str,
    description: str,
) -> DataFrame:
    """Metrics rows (``data_date, name, instance, value``) as metrics-history rows."""
    labelled = metrics.select(
        "instance",
        "name",
        F.col("value").cast("double").alias("value"),
        run_time_literal(run_timestamp).alias("run_timestamp"),
        "data_date",
        F.lit(profile_name).alias("profile_name"),
        F.lit(input_source).alias("input_source"),
        F.lit(table_name).alias("table_name"),
        F.lit(description).alias("description"),
    )
    return labelled.select(*METRICS_HISTORY_SCHEMA.fieldNames())


def annotate_check_results(
    verdicts: DataFrame,
    run_timestamp: datetime,
    input_source: str,
    table_name: str,
    description: str,
) -> DataFrame:
    """Verdict rows as results-history rows (``observed_value`` kept)."""
    labelled = verdicts.select(
        "check",
        "check_level",
        "check_status",
        "constraint",
        "constraint_status",
        "constraint_message",
        run_time_literal(run_timestamp).alias("run_timestamp"),
        "data_date",
        F.lit(input_source).alias("input_source"),
        F.lit(table_name).alias("table_name"),
        F.lit(description).alias("description"),
        "constraint_id",
        F.col("observed_value").cast("double").alias("observed_value"),
    )
    return labelled.select(*RESULTS_HISTORY_SCHEMA.fieldNames())


def union_check_results(row_results: DataFrame, rule_results: DataFrame) -> DataFrame:
    """Bag union of row-constraint and metric-rule verdicts; nothing recomputed."""
    cols = [c for c in row_results.columns if c in rule_results.columns]
    return row_results.select(*cols).unionByName(rule_results.select(*cols))

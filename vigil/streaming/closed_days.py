"""Alerts on days of a stream, each given once, when the day closes.

A day closes a fixed time after its end.  The clock is the latest landing time that the stream has shown,
so a replay of old rows closes days just as the live stream did.  Every micro-batch

1. adds its rows to a table partitioned by day and batch,
2. moves the clock on, and
3. checks the days that closed since the batch before, over their rows that landed in time.

All three write to partitions named by the batch and replace them when the batch is repeated.  So a
restart neither loses nor repeats an alert.  Rows that land after their day closed are kept
in the same table, and a rerun of the day can include them.
"""

from __future__ import annotations

import dataclasses
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vigil.model import Check
from vigil.operators.checks import constraint_rows, evaluate_constraints, failed_constraints
from vigil.operators.metrics import MetricRequest, compute_metrics
from vigil.operators.periods import PERIOD, PeriodPlan, with_own_names
from vigil.sources.files import read_partitioned, read_partitions

BATCH = "_batch"
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("data_date", T.StringType()),
        T.StructField("constraint_id", T.StringType()),
        T.StructField("observed_value", T.DoubleType()),
        T.StructField("closed_at", T.TimestampNTZType()),
    ]
)
_CLOCK_SCHEMA = T.StructType([T.StructField("latest", T.TimestampNTZType())])


@dataclasses.dataclass(frozen=True)
class ClosedDays:
    """Watches the days of ``plan`` under the row constraints of ``check``.

    ``landed`` is the column with the time at which a row landed; rows without one are
    kept but never count.  Everything is written under ``root``.
    """

    plan: PeriodPlan
    check: Check
    landed: str
    root: str
    grace: timedelta = timedelta(hours=72)

    def __post_init__(self):
        if self.plan.whole_table or self.plan.spec.run_type != "daily":
            raise ValueError("closing days needs a daily plan on a time column")

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Starts or resumes the stream.  With ``available_now`` it stops after what there is."""
        writer = stream.writeStream.foreachBatch(self.take).option("checkpointLocation", f"{self.root}/checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def take(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = with_own_names(self.plan.assign(batch)).withColumn(BATCH, F.lit(batch_id))
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(PERIOD, BATCH).parquet(f"{self.root}/rows")

        before = self._clock(spark, batch_id - 1)
        seen = batch.agg(F.max(F.col(self.landed).cast("timestamp_ntz")).alias("latest")).first()["latest"]
        now = max((t for t in (before, seen) if t is not None), default=None)
        clock = spark.createDataFrame([(now,)], _CLOCK_SCHEMA)
        clock.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/clock/{batch_id}")

        closed = [p for p in self.plan.periods if now and p.end + self.grace <= now and not (before and p.end + self.grace <= before)]
        if closed:
            plan = dataclasses.replace(self.plan, periods=tuple(closed))
            alerts = self._alerts(self.rows(spark, batch.schema, plan), plan)
            alerts.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/alerts/{BATCH}={batch_id}")

    def rows(self, spark: SparkSession, schema: T.StructType, plan: PeriodPlan) -> DataFrame:
        """All rows of the days of ``plan`` that the stream has brought, late ones included."""
        stored = T.StructType([*schema.fields, T.StructField(PERIOD, T.StringType())])
        days = {PERIOD: {p.data_date for p in plan.periods}}
        return read_partitions(spark, f"{self.root}/rows", stored, [PERIOD], days).drop(PERIOD)

    def alerts(self, spark: SparkSession) -> DataFrame:
        """``data_date, constraint_id, observed_value, closed_at``: the constraints that closed days failed."""
        return read_partitioned(spark, f"{self.root}/alerts", ALERT_SCHEMA)

    def _clock(self, spark: SparkSession, batch_id: int) -> datetime | None:
        found = read_partitioned(spark, f"{self.root}/clock/{batch_id}", _CLOCK_SCHEMA).first()
        return found["latest"] if found else None

    def _alerts(self, rows: DataFrame, plan: PeriodPlan) -> DataFrame:
        spark = rows.sparkSession
        closing = F.to_date(F.col(self.plan.spec.column)).cast("timestamp_ntz") + F.lit(timedelta(days=1) + self.grace)
        in_time = rows.where(F.col(self.landed) < closing)
        # A day is judged once, so distinct values are counted exactly and not estimated.
        exact = {"ApproxCountDistinct": "CountDistinct"}
        wanted = [MetricRequest(exact.get(r[2], r[2]), r[3]) for r in constraint_rows(self.check, rows.schema) if r[7] is None]
        metrics = compute_metrics(spark, in_time, plan, wanted).replace({"CountDistinct": "ApproxCountDistinct"}, subset=["name"])
        failed = failed_constraints(evaluate_constraints(spark, in_time, plan, self.check, metrics=metrics))
        closed_at = F.to_date("data_date").cast("timestamp_ntz") + F.lit(timedelta(days=1) + self.grace)
        return failed.select("data_date", "constraint_id", "observed_value", closed_at.alias("closed_at"))

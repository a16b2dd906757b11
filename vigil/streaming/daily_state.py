"""Daily profile state kept current while rows arrive as a stream.

Two Structured Streaming queries read the same source:

* a **summary** aggregation per day (rows, non-null values, exact sums,
  min, max per column, matches per predicate), and
* a **frequency** aggregation per day, column and value.

The summary is a running aggregate: its state holds one row per planned day,
however many rows arrive, and every emitted row is the full current aggregate of
its day, so the sink merges it into the state tables of
:mod:`vigil.operators.state` with a keyed upsert (newest batch wins).  Value
counts are many, up to one for each row, so no running state is kept of them:
each batch counts the values of its own rows and leaves the counts in a folder of
its own, and readers add them up.  The work and memory of a batch follow
its rows, not all that came before.  Rows count for their day however late they land.  A
replayed batch rewrites the same values: both sinks are idempotent and the
checkpoint makes the whole pipeline exactly-once.

Metrics and constraint verdicts are then read off the state with
:func:`vigil.operators.state.metrics_from_state`, the same function that
rolls daily state up into months.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vigil.operators.history import read_partitioned, upsert
from vigil.operators.metrics import VALUE_SLOTS, value_frequencies
from vigil.operators.periods import OWN_DATA_DATE, PeriodPlan
from vigil.operators.state import (
    FREQUENCY_SCHEMA,
    SUMMARY_SCHEMA,
    state_paths,
    summary_aggregates,
    unpivot_summary,
)

_BATCH = T.StructField("batch_id", T.LongType())
STREAM_SUMMARY_SCHEMA = T.StructType(SUMMARY_SCHEMA.fields + [_BATCH])
STREAM_FREQUENCY_SCHEMA = T.StructType(FREQUENCY_SCHEMA.fields + [_BATCH])


# Running state is one row a day.
DAYS_PER_STATE_PART = 16


@dataclass
class DailyStateStream:
    """The two running queries of a daily state stream."""

    summary: StreamingQuery
    frequency: StreamingQuery | None

    def queries(self) -> list[StreamingQuery]:
        return [q for q in (self.summary, self.frequency) if q is not None]

    def await_termination(self) -> None:
        for q in self.queries():
            q.awaitTermination()
            if q.exception() is not None:
                raise RuntimeError(str(q.exception()))

    def stop(self) -> None:
        for q in self.queries():
            q.stop()


@contextmanager
def _state_shared_by_days(spark: SparkSession, days: int) -> Iterator[None]:
    """Streams started here keep their running state in a number of parts that follows the ``days`` planned.

    Each part costs a task and files in every batch, and there is one row a day to keep,
    however many rows arrive.  A stream that was started before keeps its number of parts.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, min(int(before), -(-days // DAYS_PER_STATE_PART)))
        yield
    finally:
        spark.conf.set(name, before)


def _batch_days(batch: DataFrame) -> list[tuple]:
    """The days an update batch touches, at most those planned."""
    return [(r["data_date"],) for r in batch.select("data_date").distinct().collect()]


def start_daily_state_stream(
    spark: SparkSession,
    stream: DataFrame,
    plan: PeriodPlan,
    columns: list[str],
    frequency_columns: list[str],
    predicates: list[str],
    state_root: str,
    checkpoint_root: str,
    available_now: bool = True,
) -> DailyStateStream:
    """Start the summary and frequency queries over ``stream``.

    ``plan`` must be daily on an event-time column of ``stream``; rows
    outside its range, or with no event time, are ignored.  With
    ``available_now`` the queries process everything available and stop;
    otherwise they run until stopped.
    """
    if plan.whole_table or plan.spec.run_type != "daily":
        raise ValueError("a daily state stream needs a daily plan on a time column")
    rows = plan.assign(stream)
    summary_path, frequency_path = state_paths(state_root)
    schema = stream.schema

    exprs, structs = summary_aggregates(schema, columns, predicates)
    summary_agg = rows.groupBy("data_date").agg(*exprs)

    def sink_summary(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            long = unpivot_summary(batch, structs).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            upsert(
                batch.sparkSession,
                long,
                summary_path,
                STREAM_SUMMARY_SCHEMA,
                ["data_date", "instance"],
                ["data_date"],
                version=["batch_id"],
                touched=_batch_days(batch),
            )
        finally:
            batch.unpersist()

    def start(df: DataFrame, sink, name: str) -> StreamingQuery:
        writer = (
            df.writeStream.outputMode("update")
            .foreachBatch(sink)
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    with _state_shared_by_days(spark, len(plan.periods)):
        summary_q = start(summary_agg, sink_summary, "summary")

    freq_q = None
    if frequency_columns:
        def sink_frequency(batch: DataFrame, batch_id: int) -> None:
            counts = value_frequencies(batch, frequency_columns)
            counts = counts.select(*FREQUENCY_SCHEMA.fieldNames(), F.lit(batch_id).cast("bigint").alias("batch_id"))
            counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
                frequency_path
            )

        # A batch given to a function is read with all its columns, needed or not.
        counted = [OWN_DATA_DATE if c == "data_date" else c for c in frequency_columns]
        freq_q = start(rows.select("data_date", *counted), sink_frequency, "frequency")
    return DailyStateStream(summary_q, freq_q)


def current_frequencies(spark: SparkSession, state_root: str) -> DataFrame:
    """The value counts of all batches so far, one row per day, column and value."""
    batches = read_partitioned(spark, state_paths(state_root)[1], STREAM_FREQUENCY_SCHEMA)
    counts = batches.groupBy("data_date", "instance", *VALUE_SLOTS).agg(F.sum("count").alias("count"))
    return counts.select(*FREQUENCY_SCHEMA.fieldNames())


def _stream_requests(requests) -> tuple[list[str], list[str], list[str]]:
    """``(columns, frequency_columns, predicates)`` the state must hold."""
    columns, freq, preds = set(), set(), set()
    for r in requests:
        if r.name in ("Compliance", "ComplianceCount"):
            preds.add(r.instance)
        elif r.name != "Size":
            columns.add(r.instance)
            if r.name in ("CountDistinct", "Uniqueness", "Distinctness", "ApproxCountDistinct"):
                freq.add(r.instance)
    return sorted(columns), sorted(freq), sorted(preds)


def stream_metrics(
    spark: SparkSession,
    stream: DataFrame,
    plan: PeriodPlan,
    requests,
    state_root: str,
    checkpoint_root: str,
) -> DataFrame:
    """Process everything the stream has, then return metrics of the plan's days
    (``data_date, name, instance, value``) read off the maintained state."""
    from vigil.operators.state import metrics_from_state, read_state

    columns, freq, preds = _stream_requests(requests)
    running = start_daily_state_stream(
        spark, stream, plan, columns, freq, preds, state_root, checkpoint_root, available_now=True
    )
    running.await_termination()
    summary, frequency = read_state(spark, state_root)[0], current_frequencies(spark, state_root)
    days = [p.data_date for p in plan.periods]
    return metrics_from_state(
        spark,
        summary.where(F.col("data_date").isin(*days)),
        frequency.where(F.col("data_date").isin(*days)),
        plan,
        requests,
        same_periods=True,
    )


def stream_profile(
    spark: SparkSession, stream: DataFrame, profile, as_of, state_root: str, checkpoint_root: str
) -> DataFrame:
    """Daily metrics of ``profile`` maintained from a stream of its table's rows."""
    from vigil.operators.periods import plan_periods
    from vigil.plans.jobs import profile_requests

    plan = plan_periods(profile.period, as_of)
    return stream_metrics(spark, stream, plan, profile_requests(profile, stream.schema), state_root, checkpoint_root)


def stream_check(
    spark: SparkSession, stream: DataFrame, check, as_of, state_root: str, checkpoint_root: str
) -> DataFrame:
    """Row-constraint verdicts of ``check`` per day, maintained from a stream.

    The distinct-count estimate of ``hasApproxCountDistinct`` is read as the
    exact distinct count, which the frequency state holds anyway.
    """
    import dataclasses

    from vigil.operators.checks import constraint_rows, evaluate_constraints
    from vigil.operators.metrics import MetricRequest
    from vigil.operators.periods import plan_periods

    plan = plan_periods(check.period, as_of)
    check = dataclasses.replace(check, rules=())
    rows = constraint_rows(check, stream.schema)
    requests = [MetricRequest(r[2], r[3]) for r in rows if r[7] is None]
    metrics = stream_metrics(spark, stream, plan, requests, state_root, checkpoint_root)
    return evaluate_constraints(spark, stream, plan, check, metrics=metrics)

"""Calendar periods as a grouping column.

A job covers a range of days, months or years.  Instead of running the whole
pipeline once per period, the range is planned once on the driver (a short
list of boundaries derived from configuration), rows are filtered to the
whole range with a predicate Parquet can push down, and each row is labelled
with the start of its period by calendar truncation.  Every aggregate is then
grouped by that label, so a backfill of a thousand days is one scan and one
aggregation.  Periods without rows come back through a join with the small
period table.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.dates import (
    add_months,
    as_date,
    midnight,
    month_start,
    resolve_token,
    year_start,
)
from vigil.functions.frames import literal_frame
from vigil.functions.predicates import bound_literal, period_filter, period_time_column
from vigil.functions.sizing import broadcast_if_bounded
from vigil.model import PeriodSpec

# A source's own column of the label's name is kept under OWN_DATA_DATE while
# rows are labelled; PERIOD is the label once that column has its name back.
OWN_DATA_DATE = "_own_data_date"
PERIOD = "_period"

PERIOD_SCHEMA = T.StructType(
    [
        T.StructField("data_date", T.StringType(), False),
        T.StructField("period_start", T.TimestampNTZType(), True),
        T.StructField("period_end", T.TimestampNTZType(), True),
    ]
)


@dataclass(frozen=True)
class Period:
    data_date: str
    start: datetime | None
    end: datetime | None


@dataclass(frozen=True)
class PeriodPlan:
    """The periods of one job and how rows map onto them."""

    spec: PeriodSpec
    as_of: date
    periods: tuple[Period, ...]

    @property
    def whole_table(self) -> bool:
        return self.spec.whole_table

    @property
    def range_start(self) -> datetime | None:
        return self.periods[0].start

    @property
    def range_end(self) -> datetime | None:
        return self.periods[-1].end

    def frame(self, spark: SparkSession) -> DataFrame:
        """The period table: ``data_date, period_start, period_end``."""
        rows = [
            (
                p.data_date,
                None if p.start is None else p.start.strftime("%Y-%m-%d %H:%M:%S"),
                None if p.end is None else p.end.strftime("%Y-%m-%d %H:%M:%S"),
            )
            for p in self.periods
        ]
        return literal_frame(spark, rows, PERIOD_SCHEMA)

    def restrict(self, df: DataFrame) -> DataFrame:
        """Keep the rows of the planned range (pushed down to the scan)."""
        if self.whole_table:
            return df
        return df.where(period_filter(df, self.spec.column, self.range_start, self.range_end))

    def label(self, df: DataFrame) -> Column:
        """``data_date`` of each row of :meth:`restrict`'s output."""
        if self.whole_table:
            return F.lit(self.as_of.isoformat())
        day = F.to_date(period_time_column(df, self.spec.column))
        if self.spec.run_type == "daily":
            start = day
        elif self.spec.run_type == "monthly":
            # A trailing part-month is merged into the month before it, so
            # clamp to the last planned start.
            last = F.lit(self.periods[-1].start.date())
            start = F.least(F.trunc(day, "month"), last)
        else:
            start = F.trunc(day, "year")
        return start.cast("string")

    def assign(self, df: DataFrame, name: str = "data_date") -> DataFrame:
        """Rows of the range, each with its period label in column ``name``.
        A source column ``data_date`` moves to ``OWN_DATA_DATE``."""
        kept = self.restrict(df)
        labelled = kept.withColumn(PERIOD, self.label(kept))
        return labelled.withColumnRenamed("data_date", OWN_DATA_DATE).withColumnRenamed(PERIOD, name)


def with_own_names(labelled: DataFrame) -> DataFrame:
    """Labelled rows with all columns named as in their source, label in ``PERIOD``."""
    return labelled.withColumnRenamed("data_date", PERIOD).withColumnRenamed(OWN_DATA_DATE, "data_date")


def plan_periods(spec: PeriodSpec, as_of: date | datetime | str) -> PeriodPlan:
    """Plan the periods of a job.

    * No filter column: one period over the whole table, labelled ``as_of``.
    * Daily with both dates ``None``: yesterday, ``[as_of - 1, as_of)``.
    * An end of ``None`` means the as-of date's midnight.
    * Daily: one period per day, end excluded.
    * Monthly: calendar months from the start's month; a trailing part-month
      joins the month before; a range shorter than a month is one period.
    * Yearly: calendar years; a trailing part-year is a period of its own.

    An end that is not after the start, an unknown run type, or a missing
    start is an error.
    """
    as_of = as_date(as_of)
    if spec.whole_table:
        return PeriodPlan(spec, as_of, (Period(as_of.isoformat(), None, None),))
    run_type = (spec.run_type or "").strip()
    if run_type not in ("daily", "monthly", "yearly"):
        raise ValueError(f"unknown run_type {spec.run_type!r}")
    start_tok = resolve_token(spec.start, as_of)
    end_tok = resolve_token(spec.end, as_of)
    if start_tok is None and end_tok is None:
        if run_type != "daily":
            raise ValueError(f"a {run_type} job needs a start date")
        start, end = as_of - timedelta(days=1), as_of
    elif start_tok is None:
        raise ValueError("an end date needs a start date")
    else:
        start = start_tok.value
        end = as_of if end_tok is None else end_tok.value
    if run_type == "monthly":
        start = month_start(start)
    elif run_type == "yearly":
        start = year_start(start)
    if end <= start:
        raise ValueError(f"period end {end} is not after start {start}")

    bounds: list[date] = []
    if run_type == "daily":
        d = start
        while d < end:
            bounds.append(d)
            d += timedelta(days=1)
        bounds.append(end)
    elif run_type == "monthly":
        d = start
        while d < end:
            bounds.append(d)
            d = add_months(d, 1)
        if d != end and len(bounds) > 1:
            bounds.pop()  # trailing part-month joins the month before
        bounds.append(end)
    else:
        d = start
        while d < end:
            bounds.append(d)
            d = date(d.year + 1, 1, 1)
        bounds.append(end)
    periods = tuple(
        Period(lo.isoformat(), midnight(lo), midnight(hi)) for lo, hi in zip(bounds, bounds[1:])
    )
    return PeriodPlan(spec, as_of, periods)


def count_rows_per_period(spark: SparkSession, df: DataFrame, plan: PeriodPlan) -> DataFrame:
    """Rows per planned period, periods without rows included (count 0).

    The per-period totals have one row per planned period, a size known on
    the driver, so joining them onto the period table is a broadcast.
    """
    if plan.whole_table:
        totals = df.agg(F.count(F.lit(1)).alias("rows")).withColumn("data_date", F.lit(plan.as_of.isoformat()))
    else:
        totals = plan.assign(df.select(plan.spec.column)).groupBy("data_date").agg(F.count(F.lit(1)).alias("rows"))
    return (
        plan.frame(spark)
        .join(broadcast_if_bounded(totals, len(plan.periods)), "data_date", "left")
        .select(
            "data_date",
            "period_start",
            "period_end",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        )
    )


__all__ = [
    "OWN_DATA_DATE",
    "PERIOD",
    "PERIOD_SCHEMA",
    "Period",
    "PeriodPlan",
    "bound_literal",
    "count_rows_per_period",
    "plan_periods",
    "with_own_names",
]

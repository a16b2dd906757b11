"""Keys that arrive again in a later load.

``isUnique`` looks at one period at a time and cannot see that a key came in an
earlier one.  Here the keys known so far are kept in a table of their own: every key
once, with the day it first came.  A new load is compared with that table only, so
no earlier rows are read again.  The table is bucketed by key, so of a join just
the new keys are shuffled.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.dates import midnight
from vigil.functions.predicates import period_filter
from vigil.workspace import kept


class KnownKeys:
    """The catalog table ``name`` of keys and their ``first_date``; created if missing."""

    def __init__(self, spark: SparkSession, name: str, key_type: str):
        self.spark, self.name = spark, name
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (key {key_type}, first_date STRING) USING parquet "
            f"PARTITIONED BY (first_date) CLUSTERED BY (key) INTO {self.buckets} BUCKETS"
        )

    def before(self, day: date) -> DataFrame:
        return self.spark.table(self.name).where(F.col("first_date") < day.isoformat())

    def replace(self, keys: DataFrame, days: list[date]) -> None:
        """Makes ``keys`` (``key, first_date``) the ones that first came on ``days``."""
        for day in days:
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION (first_date = '{day.isoformat()}')")
        keys.select("key", "first_date").repartition(self.buckets, "key").write.insertInto(self.name)


def repeated_arrivals(rows: DataFrame, key: str, time_column: str, start: date, end: date, known: KnownKeys) -> DataFrame:
    """Keys that came between ``start`` and ``end`` (excluded) and on an earlier day:
    ``data_date, key, first_date, arrivals``.

    The days are added to ``known``.  Days are run in order, one or many at a time, and the
    result does not depend on it.  Running the last days again replaces what they added; after
    a rerun of earlier days, those after them are run again too.  Null keys are
    no keys; a key that repeats within its first day only is not reported.
    """
    days = [start + timedelta(n) for n in range((end - start).days)]
    loaded = rows.where(period_filter(rows, time_column, midnight(start), midnight(end)) & F.col(key).isNotNull())
    day = F.to_date(time_column).cast("string").alias("data_date")
    arrived = kept(loaded.groupBy(day, F.col(key).alias("key")).agg(F.count("*").alias("arrivals")))
    earlier = known.before(start).withColumnRenamed("first_date", "known_date")
    firsts = arrived.groupBy("key").agg(F.min("data_date").alias("new_date")).join(earlier, "key", "left")
    firsts = kept(firsts.select("key", "new_date", "known_date"))
    known.replace(firsts.where("known_date is null").select("key", F.col("new_date").alias("first_date")), days)
    dated = firsts.select("key", F.coalesce("known_date", "new_date").alias("first_date"))
    return arrived.join(dated, "key").where("data_date > first_date").select("data_date", "key", "first_date", "arrivals")

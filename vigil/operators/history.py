"""Keyed, partitioned histories of metrics and constraint results.

A history is a Parquet folder partitioned by ``(input_source, table_name,
data_date, profile_name|check)``.  An upsert:

1. takes the partitions the new rows touch from the caller (a job knows them
   from its plan) or finds them with one small distinct,
2. reads only those partitions of the old history (a glob over the touched
   folders, or partition pruning through a semi-join),
3. unions old and new rows and keeps the newest version of every key with one
   partial and one final aggregation (``max_by`` over ``(run_timestamp, is_new)``, so new rows
   win a tie and exact repeats collapse),
4. writes the merged partitions back, one file per partition and several
   partitions per task, with dynamic partition overwrite: task
   output is staged and the touched partitions are swapped in at job commit,
   after every read of the old rows has finished.

Rows of untouched partitions are never read or rewritten.  The upsert is
idempotent: rerunning it, or finishing it after a crash, leaves one row per
key.  It assumes one writer at a time.  The commit replaces a partition folder
after deleting the old one; a crash between the two loses the older rows of that
partition, so keep the folder in a store with versions if they matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.frames import literal_frame
from vigil.functions.sizing import broadcast_if_bounded
from vigil.sources.files import by_partition, path_exists, read_partitioned, read_partitions

METRICS_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("instance", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("run_timestamp", T.TimestampNTZType()),
        T.StructField("data_date", T.StringType()),
        T.StructField("profile_name", T.StringType()),
        T.StructField("input_source", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)
METRICS_KEY = ["instance", "name", "data_date", "profile_name", "input_source", "table_name"]
METRICS_PARTITIONS = ["input_source", "table_name", "data_date", "profile_name"]

RESULTS_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("check_level", T.StringType()),
        T.StructField("check_status", T.StringType()),
        T.StructField("constraint", T.StringType()),
        T.StructField("constraint_status", T.StringType()),
        T.StructField("constraint_message", T.StringType()),
        T.StructField("run_timestamp", T.TimestampNTZType()),
        T.StructField("data_date", T.StringType()),
        T.StructField("input_source", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("constraint_id", T.StringType()),
        T.StructField("observed_value", T.DoubleType()),
    ]
)
RESULTS_KEY = ["check", "constraint_id", "data_date", "input_source", "table_name"]
RESULTS_PARTITIONS = ["input_source", "table_name", "data_date", "check"]


def latest_versions(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one that is largest in ``order``.

    Partial aggregation collapses a key with many versions before the shuffle.
    """
    payload = [c for c in rows.columns if c not in key]
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*[F.col(c) for c in order]))
    return rows.groupBy(*key).agg(best.alias("_best")).select(*key, *[F.col(f"_best.{c}").alias(c) for c in payload])


def current_rows(history: DataFrame, key: list[str]) -> DataFrame:
    """The newest version of every key of a history; exact repeats count once."""
    cols = history.columns
    return latest_versions(history, key, ["run_timestamp"]).select(*cols)


def read_history(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A history folder read with its declared schema; a missing folder is empty."""
    return read_partitioned(spark, path, schema)


def upsert(
    spark: SparkSession,
    new_rows: DataFrame,
    path: str,
    schema: T.StructType,
    key: list[str],
    partitions: list[str],
    version: list[str] | None = None,
    touched: list[tuple] | None = None,
) -> None:
    """Merge ``new_rows`` into the history at ``path`` (see the module doc).

    ``version`` names the columns whose largest value wins within a key
    (``run_timestamp`` by default); new rows win a tie.  ``touched``, when
    the caller knows it (a job writes one partition per period), lists the
    partition values ``new_rows`` can hold: then only those folders are
    listed and read, and no counting pass over ``new_rows`` is needed.
    """
    version = version or ["run_timestamp"]
    cols = schema.fieldNames()
    new = new_rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).withColumn("_new", F.lit(1))
    if not path_exists(spark, path):
        latest = latest_versions(new, key, [*version, "_new"]).select(*cols)
        written = len(touched) if touched is not None else new.select(*partitions).distinct().count()
        by_partition(latest, partitions, written).write.mode("overwrite").partitionBy(*partitions).parquet(path)
        return
    if touched is None:
        touched_df = new.select(*partitions).distinct()
        written = touched_df.count()
        old_rows = read_history(spark, path, schema).join(broadcast_if_bounded(touched_df, written), partitions, "left_semi")
    else:
        written = len(touched)
        part_schema = T.StructType([schema[p] for p in partitions])
        wanted = {p: {row[i] for row in touched} for i, p in enumerate(partitions)}
        old_rows = read_partitions(spark, path, schema, partitions, wanted).join(
            broadcast_if_bounded(literal_frame(spark, list(touched), part_schema), len(touched)),
            partitions,
            "left_semi",
        )
    old = old_rows.select(*cols).withColumn("_new", F.lit(0))
    latest = latest_versions(old.unionByName(new), key, [*version, "_new"]).select(*cols)
    # Dynamic overwrite stages every task's output and swaps the touched
    # partitions in at job commit, after all reads of the old rows are done.
    (
        by_partition(latest, partitions, written)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def upsert_metrics(spark: SparkSession, rows: DataFrame, path: str, touched: list[tuple] | None = None) -> None:
    upsert(spark, rows, path, METRICS_HISTORY_SCHEMA, METRICS_KEY, METRICS_PARTITIONS, touched=touched)


def upsert_results(spark: SparkSession, rows: DataFrame, path: str, touched: list[tuple] | None = None) -> None:
    upsert(spark, rows, path, RESULTS_HISTORY_SCHEMA, RESULTS_KEY, RESULTS_PARTITIONS, touched=touched)


def read_metrics_history(spark: SparkSession, path: str) -> DataFrame:
    return read_history(spark, path, METRICS_HISTORY_SCHEMA)


def read_results_history(spark: SparkSession, path: str) -> DataFrame:
    return read_history(spark, path, RESULTS_HISTORY_SCHEMA)


def _sql_literal(value) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def publish_partitions(
    spark: SparkSession,
    table: str,
    path: str,
    schema: T.StructType,
    partitions: list[str],
    new_partitions: DataFrame | list[tuple] | None = None,
) -> None:
    """Register the history at ``path`` as catalog table ``table`` and make
    its partitions visible by name.

    A table registered for the first time (or called without
    ``new_partitions``) recovers every partition folder with Spark's own
    distributed listing.  Later runs add just the partitions they wrote,
    listed in ``new_partitions`` (a DataFrame with columns ``partitions``, or
    tuples of values in partition order; one per period of the run), in
    batches of DDL statements.  Everything is idempotent
    (``IF NOT EXISTS``); a failure raises.
    """
    existed = spark.catalog.tableExists(table)
    data_cols = [f for f in schema.fields if f.name not in partitions]
    part_cols = [schema[p] for p in partitions]
    columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in data_cols + part_cols)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"PARTITIONED BY ({', '.join(_quote(p) for p in partitions)}) "
        f"LOCATION {_sql_literal(path)}"
    )
    if not existed or new_partitions is None:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    else:
        if isinstance(new_partitions, DataFrame):
            values = (tuple(r) for r in new_partitions.select(*partitions).distinct().toLocalIterator())
        else:
            values = iter(dict.fromkeys(tuple(v) for v in new_partitions))
        specs = []
        for row in values:
            specs.append("PARTITION (" + ", ".join(f"{_quote(p)} = {_sql_literal(v)}" for p, v in zip(partitions, row)) + ")")
            if len(specs) == 500:
                spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(specs))
                specs = []
        if specs:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(specs))
    spark.catalog.refreshTable(table)

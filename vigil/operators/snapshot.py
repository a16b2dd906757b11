"""Per-period copies of a job's input rows.

Layout: ``<root>/<input_source>/<table_name>/<profile_or_check>/data_date=<d>/``.
A run replaces the folder of every period it plans, including periods that
found no rows: one placeholder row per planned period (all data columns NULL,
``_placeholder`` true) is written with the data in a single dynamic-overwrite
job, and readers drop placeholders.  A period is therefore replaced whole by
one job commit, and a rerun never leaves rows of two runs in one period.

``data_date`` is the period; a source column of that name is saved as
``_own_data_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.sources.files import glob_paths, path_exists, read_partitions

PLACEHOLDER = "_placeholder"
SHARE = "_share"
WRITER_SHARES = 64
HASHED_TYPES = (T.NumericType, T.StringType, T.DateType, T.TimestampType)


def snapshot_path(root: str, input_source: str, table_name: str, job_name: str) -> str:
    return f"{root.rstrip('/')}/{input_source}/{table_name}/{job_name}"


def write_with_placeholders(
    labelled: DataFrame, periods: DataFrame, path: str, partition: str = "data_date"
) -> None:
    """Replace every planned partition of ``path`` with ``labelled``'s rows.

    ``labelled`` carries the partition column; ``periods`` lists the planned
    partition values in a column of the same name.  Rows are first grouped by
    partition, so the number of files follows the data of a period and not the
    number of tasks; adaptive execution splits a large period.  It cannot split what one
    task read of a period, so if there are few periods, each is dealt out in shares by
    a hash of its rows; small shares are put together again.
    """
    data_cols = [f for f in labelled.schema.fields if f.name != partition]
    placeholders = periods.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in data_cols],
        F.col(partition),
        F.lit(True).alias(PLACEHOLDER),
    )
    rows = labelled.select(*[F.col(f.name) for f in data_cols], F.col(partition), F.lit(None).cast("boolean").alias(PLACEHOLDER))
    shares = max(1, WRITER_SHARES // max(1, periods.count()))
    hashed = [F.col(f.name) for f in data_cols if isinstance(f.dataType, HASHED_TYPES)]
    share = F.pmod(F.xxhash64(*hashed), F.lit(shares)) if hashed and shares > 1 else F.lit(0)
    out = rows.unionByName(placeholders).withColumn(SHARE, share).hint("rebalance", partition, SHARE).drop(SHARE)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def read_without_placeholders(
    spark: SparkSession, path: str, schema: T.StructType | None = None, dates: list[str] | None = None
) -> DataFrame:
    """Rows of a placeholder-carrying folder; ``data_date`` stays a string.
    With ``dates``, only the folders of those periods are listed and read."""
    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    if schema is None:
        files_schema = spark.read.option("basePath", path).parquet(path).schema
        fields = [f for f in files_schema.fields if f.name not in (PLACEHOLDER, "data_date")]
        schema = T.StructType(fields + [T.StructField("data_date", T.StringType())])
    read_schema = T.StructType(
        [f for f in schema.fields if f.name != "data_date"]
        + [T.StructField(PLACEHOLDER, T.BooleanType()), T.StructField("data_date", T.StringType())]
    )
    df = read_partitions(spark, path, read_schema, ["data_date"], None if dates is None else {"data_date": set(dates)})
    return df.where(F.col(PLACEHOLDER).isNull()).select(*schema.fieldNames())


def saved_periods(spark: SparkSession, path: str) -> set[str]:
    """The periods that a placeholder-carrying folder holds, with or without rows."""
    folders = glob_paths(spark, f"{path}/data_date=*") if path_exists(spark, path) else []
    return {folder.rsplit("data_date=", 1)[1] for folder in folders}


def write_snapshot(
    spark: SparkSession,
    labelled: DataFrame,
    periods: DataFrame,
    root: str,
    input_source: str,
    table_name: str,
    job_name: str,
) -> str:
    """Save each planned period's input rows, replacing earlier copies."""
    path = snapshot_path(root, input_source, table_name, job_name)
    write_with_placeholders(labelled, periods.select("data_date"), path)
    return path


def read_snapshot(
    spark: SparkSession,
    root: str,
    input_source: str,
    table_name: str,
    job_name: str,
    data_date: str | None = None,
    schema: T.StructType | None = None,
    dates: list[str] | None = None,
) -> DataFrame:
    """The rows a job saw for the period ``data_date``, those of ``dates``, or all.
    Only the folders of these periods are read."""
    wanted = dates if data_date is None else [data_date]
    return read_without_placeholders(spark, snapshot_path(root, input_source, table_name, job_name), schema, wanted)

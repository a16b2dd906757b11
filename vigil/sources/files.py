"""File sources: Parquet tables, partitioned folders, and folder housekeeping.

File-system calls go through Hadoop's ``FileSystem`` of the session, so the
same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITIONS_PER_WRITER = 64
ROWS_PER_WRITER = 1 << 20
FOLDERS_LISTED_AT_ONCE = 8


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern (``*``, ``{a,b}``); none if nothing matches."""
    fs, hpath = _fs_path(spark, pattern)
    statuses = fs.globStatus(hpath)
    if statuses is None:
        return []
    return [str(st.getPath().toString()) for st in statuses]


def by_partition(rows: DataFrame, partitions: list[str], count: int | None = None) -> DataFrame:
    """``rows`` dealt to writer tasks by partition, so that a partition gets one file
    and not one from every task.

    The cost of many small partitions is that of their files and folders.  So the
    number of tasks follows the ``count`` of partitions, and neighbouring partitions go
    to one task, which makes the folders that they share once.  Without a
    ``count`` the rows are counted first, and if a partition is large, Spark shares it out.
    """
    if count is None:
        sizes = rows.groupBy(*partitions).agg(F.count(F.lit(1)).alias("size"))
        count, largest = sizes.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
        if largest > ROWS_PER_WRITER:
            return rows.hint("rebalance", *partitions)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartitionByRange(max(1, min(count, max(2 * cores, count // PARTITIONS_PER_WRITER))), *partitions)


@contextmanager
def _listing_by_branches(spark: SparkSession) -> Iterator[None]:
    """Datasets opened here have their folders listed by few tasks.

    By default Spark walks the upper levels itself and starts a job for each folder with
    more than 32 subfolders, with a task for each of them.  With very many small partitions these
    tasks take longer than reading the rows.  Here the jobs start further up, so
    a task lists whole branches, and there are only a few tasks for each core.
    """
    discovery = "spark.sql.sources.parallelPartitionDiscovery"
    wanted = {
        f"{discovery}.threshold": FOLDERS_LISTED_AT_ONCE,
        f"{discovery}.parallelism": 4 * spark.sparkContext.defaultParallelism,
    }
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, most in wanted.items():
            spark.conf.set(name, min(most, int(before[name])))
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet dataset with the schema stored in its files."""
    return spark.read.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A partitioned Parquet folder read with a declared schema.

    Partition values keep the declared types (a ``yyyy-MM-dd`` string stays a
    string), columns come back in declared order, and a folder that does not
    exist reads as no rows.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    with _listing_by_branches(spark):
        df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.select(*schema.fieldNames())


# Partition values that appear in folder names exactly as written and hold
# no glob characters.
_PLAIN_VALUE = re.compile(r"^[A-Za-z0-9_.\-]+$")


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partitions: list[str],
    wanted: dict[str, set] | None = None,
) -> DataFrame:
    """Rows of the partitions of ``path`` whose values are in ``wanted``.

    ``wanted`` maps a partition column to the values to read (a missing
    column means any value).  Only the matching folders are listed and read
    (one glob over the partition levels), so the cost follows the partitions
    asked for rather than the size of the dataset.  Values that folder names
    would escape fall back to reading the whole dataset with a filter.  Rows
    are filtered to ``wanted`` either way.
    """
    wanted = wanted or {}
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    plain = all(_PLAIN_VALUE.match(str(v)) for vals in wanted.values() for v in vals)
    cond = F.lit(True)
    for col, vals in wanted.items():
        cond = cond & F.col(col).isin(*sorted(vals))
    if not plain:
        return read_partitioned(spark, path, schema).where(cond)
    if any(len(vals) == 0 for vals in wanted.values()):
        return spark.createDataFrame([], schema)
    levels = []
    for col in partitions:
        vals = sorted(str(v) for v in wanted.get(col, ()))
        if col not in wanted:
            levels.append(f"{col}=*")
        elif len(vals) == 1:
            levels.append(f"{col}={vals[0]}")
        else:
            levels.append(f"{col}={{{','.join(vals)}}}")
    folders = glob_paths(spark, path.rstrip("/") + "/" + "/".join(levels))
    if not folders:
        return spark.createDataFrame([], schema)
    with _listing_by_branches(spark):
        df = spark.read.schema(schema).option("basePath", path).parquet(*folders)
    return df.select(*schema.fieldNames()).where(cond)


def scan_parquet(
    spark: SparkSession,
    path: str,
    column: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """A Parquet dataset, restricted to ``start <= column < end`` when given.

    The bounds are literals of the column's type, so the range reaches the
    Parquet reader as pushed filters.
    """
    from vigil.functions.predicates import period_filter

    df = read_table(spark, path)
    if column:
        df = df.where(period_filter(df, column, start, end))
    return df

"""Where jobs keep what they write when the caller names no folder.

The root is the session's ``spark.checkpoint.dir``: on a cluster that is a
shared folder every executor can reach.  Only when it is unset and Spark runs
in local mode does the library pick a fresh temporary folder (and set it as
the checkpoint folder), which is what tests rely on.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir()
    if root:
        # getCheckpointDir returns a per-application subfolder; use its parent
        # setting when the conf names one.
        return spark.conf.get("spark.checkpoint.dir", None) or root
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
    folder = tempfile.mkdtemp(prefix="vigil-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_workspace(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark).rstrip('/')}/vigil/{label}-{uuid.uuid4().hex[:12]}"


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the checkpoint folder, for results that are
    small against the work they take and are read more than once."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()

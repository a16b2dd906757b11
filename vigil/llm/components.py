"""Connected components of a link table, by alternating stars.

Each round points every node's larger neighbours at its smallest neighbour
(large star), then its smaller ones (small star), until nothing changes.  Only
a count and a checksum of the links reach Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.sizing import join_unequal
from vigil.workspace import checkpoint_root


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that
    the loss of an executor does not repeat the work before it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked with, however
    remotely) for every node of ``links`` (``a``, ``b``: long) that is not itself
    the smallest.  Rows with a null or with ``a = b`` link nothing."""
    links = durable(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            join_unequal(both, _least(both), "a")  # one node may have most of the links
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .where("a <> b")
            .distinct()
        )
        # The node itself joins its smaller neighbours; each then points at the least.
        small = large.join(_least(large), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = durable(small.where("a <> b").distinct())

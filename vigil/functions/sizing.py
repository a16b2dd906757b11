"""Broadcast only what has a size bound known before the job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast into a join.  The sides passed here are
# narrow (a handful of short columns), so this stays far below executor
# memory.
BROADCAST_ROW_LIMIT = 500_000

# A key with more rows than this is not left to one task of a join.
BUSY_ROWS = 1 << 20
BUSIEST_KEYS = 1000


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when ``max_rows`` (a proven upper bound on
    its row count) is within :data:`BROADCAST_ROW_LIMIT`; otherwise left to
    Spark's shuffle join."""
    return F.broadcast(df) if max_rows <= BROADCAST_ROW_LIMIT else df


def join_unequal(rows: DataFrame, partners: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` joined (``inner`` or ``left``) with ``partners``, which has one row for
    each ``key``, when one key may have most of the rows.

    The most frequent keys are estimated first.  Those with over a million rows, at
    most 1000, are joined by broadcast, so no task gets all their rows.  ``rows`` is read once
    more for it, so it should be cheap to read.
    """
    found = rows.where(F.col(key).isNotNull()).agg(F.call_function("approx_top_k", key, F.lit(BUSIEST_KEYS)).alias("top")).first()["top"]
    busy = [item["item"] for item in found or () if item["count"] > BUSY_ROWS]
    if not busy:
        return rows.join(partners, key, how)
    among = F.col(key).isin(busy)
    few = F.broadcast(partners.where(among))
    return rows.where(among).join(few, key, how).unionByName(rows.where(~F.coalesce(among, F.lit(False))).join(partners, key, how))

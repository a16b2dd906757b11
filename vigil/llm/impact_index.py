"""Exact search for the largest inner products, by an impact-ordered index.

Vectors are dealt into blocks.  A block's index has, for each component, the
vectors in order of its value, cut into segments of equal quantised impact.  A
query takes the segments of all components by falling contribution and adds
them up (score at a time).  What the segments not yet taken could still add
bounds every score; the search stops when that bound proves all but a small
part of the vectors out of reach, and scores the rest exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.arrow_text import span_indices

VECTORS_PER_BLOCK = 1 << 15
LEVELS = 16
REACHABLE_SHARE = 4  # stop when one vector in so many can still be among the best


class ImpactIndex:
    """Index over the rows of ``vectors`` (integers) with their ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rows, self.width = vectors.shape
        self.low, self.high = vectors.min(axis=0), vectors.max(axis=0)
        self.step = np.maximum(-(-(self.high - self.low + 1) // LEVELS), 1)
        level = (vectors - self.low) // self.step
        self.order = np.argsort(level, axis=0, kind="stable").T.ravel()
        self.counts = np.stack([np.bincount(level[:, d], minlength=LEVELS) for d in range(self.width)])
        self.starts = np.cumsum(self.counts, axis=1) - self.counts + np.arange(self.width)[:, None] * self.rows

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows whose id is not ``own``; ties go
        to the smaller id."""
        weight = np.abs(query)[:, None]
        # Impacts count from the value of a component that is worst for the query.
        level = np.where(query[:, None] >= 0, np.arange(LEVELS), LEVELS - 1 - np.arange(LEVELS))
        span = self.step[:, None]
        gain = weight * level * span  # the least that a segment adds
        dims, levels = np.divmod(np.argsort(-gain, axis=None, kind="stable"), LEVELS)
        useful = (self.counts[dims, levels] > 0) & (gain[dims, levels] > 0)
        dims, levels = dims[useful], levels[useful]
        taken = np.cumsum(self.counts[dims, levels])

        # Rows with the query's own id may have the best scores, and do not count.
        ahead = k + int(np.count_nonzero(self.ids == own))
        sums = np.zeros(self.rows)
        done, reachable = 0, np.arange(self.rows)
        while done < len(dims):
            stop = max(done + 1, int(np.searchsorted(taken, (taken[done - 1] if done else 0) + self.width * self.rows // 8)))
            d, v = dims[done:stop], levels[done:stop]
            first, sizes, gains = self.starts[d, v], self.counts[d, v], gain[d, v]
            for at, size, more in zip(first.tolist(), sizes.tolist(), gains.tolist()):
                sums[self.order[at : at + size]] += more
            done = stop
            # Per component, the best segment not taken; a taken one is off by less than its span.
            rest = np.zeros(self.width)
            np.maximum.at(rest, dims[done:], gain[dims[done:], levels[done:]].astype(float))
            room = float((rest + (weight * (span - 1))[:, 0]).sum())
            if self.rows >= ahead:
                least = np.partition(sums, self.rows - ahead)[self.rows - ahead]
                reachable = np.flatnonzero(sums + room >= least)
            if len(reachable) * REACHABLE_SHARE <= self.rows:
                break
        reachable = reachable[self.ids[reachable] != own]
        scores = self.vectors[reachable] @ query
        if len(scores) > k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            reachable, scores = reachable[scores >= least], scores[scores >= least]
        best = np.lexsort((self.ids[reachable], -scores))[:k]
        return self.ids[reachable[best]], scores[best]


def quantise(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` with components ``floor(scale * x)``.  Vectors that
    are null or hold a null or non-finite component are left out."""
    x = F.col(vector_col)
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    return vectors.where(x.isNotNull() & F.col(id_col).isNotNull() & usable).select(F.col(id_col).alias("id"), whole.alias("vector"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of
    ``queries`` (both ``id`` long and ``vector`` array<long>), apart from rows with
    the query's own id: ``query_id``, ``rank`` from 1, ``id`` and ``score``.

    Ties go to the smaller id; all rows are returned if they are fewer than
    ``k``.  Shorter vectors count as filled up with zeros.  Rows of ``vectors``
    with equal ids are rows of their own; of ``queries`` with equal ids, only that
    with the least vector is answered.  Queries are sent to every block of
    vectors, and each block returns its ``k`` best.
    """
    size = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks, width = max(1, -(-size[0] // VECTORS_PER_BLOCK)), size[1] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def matrix(rows: pa.RecordBatch) -> np.ndarray:
            own = rows.column("vector")
            sizes = np.minimum(np.asarray(pc.list_value_length(own), dtype=np.int64), width)
            out = np.zeros((rows.num_rows, width), dtype=np.int64)
            first = np.asarray(own.offsets)[:-1].astype(np.int64)
            out.ravel()[span_indices(np.arange(rows.num_rows) * width, sizes)] = np.asarray(own.values)[span_indices(first, sizes)]
            return out

        index, block, held = None, None, []
        for batch in batches:
            places = np.asarray(batch.column("block")) * 2 + np.asarray(batch.column("is_query"))
            edges = [0, *(np.flatnonzero(places[1:] != places[:-1]) + 1).tolist(), len(places)]
            for start, stop in zip(edges, edges[1:]):
                if start == stop:
                    continue
                part, here = batch.slice(start, stop - start), int(places[start])
                if here // 2 != block:
                    index, block, held = None, here // 2, []
                ids = np.asarray(part.column("id"))
                if not here % 2:
                    held.append((ids, matrix(part)))
                    continue
                if held:
                    index, held = ImpactIndex(np.concatenate([i for i, _ in held]), np.concatenate([m for _, m in held])), []
                if index is None:
                    continue
                found = [index.search(query, own, k) for own, query in zip(ids.tolist(), matrix(part))]
                counts = [len(i) for i, _ in found]
                columns = [np.repeat(ids, counts), np.concatenate([i for i, _ in found]), np.concatenate([s for _, s in found])]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in columns], ["query_id", "id", "score"])

    dealt = vectors.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(0).alias("is_query"))
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    distinct = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    everywhere = distinct.select("id", "vector", every_block.alias("block"), F.lit(1).alias("is_query"))
    rows = dealt.union(everywhere).repartition("block").sortWithinPartitions("block", "is_query")
    best = rows.mapInArrow(run, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = quantise(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding", 256)
    return top_k(vectors, vectors.where("id % 50 = 0"), 5).withColumnRenamed("id", "vec_id")

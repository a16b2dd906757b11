"""Exact histogram of encoded lengths, from which any context limit is answered.

Documents are counted by their number of tokens.  Suffix sums over that
histogram give, for every limit, how many documents exceed it and how many
tokens remain when they are cut there; no limit needs another pass over texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.arrow_text import slices
from vigil.llm.bpe import default_vocabulary, load
from vigil.llm.components import durable

LENGTHS_PER_BLOCK = 1024


def count_tokens(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``n_tokens`` of each row of ``docs``; 0 for a null or empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary)
        for rows in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(np.diff(bpe.encode(rows.column("text"))[1]))], ["n_tokens"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(run, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row for each length that occurs in column ``n_tokens``.

    ``n_docs`` documents have it; ``docs_longer`` and ``tokens_longer`` belong to
    longer ones; ``tokens_total`` is what the corpus keeps when every text is
    cut at this length; ``share_up_to`` is the share of documents that it holds
    whole, so the first length with at least 0.9 is the 90% quantile.
    An empty table gives no rows.
    """
    # Kept, because it is read twice below and costs the encoding of all texts.
    counted = durable(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    counted = counted.withColumn("block", F.floor(F.col("n_tokens") / LENGTHS_PER_BLOCK))
    # Sums of whole blocks first, so that no task holds the histogram in one piece.
    blocks = counted.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("docs").over(later), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("tokens").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("docs").over(everything).alias("all_docs"),
        F.sum("tokens").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    docs_longer = F.col("later_docs") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))
    tokens_longer = F.col("later_tokens") + F.coalesce(F.sum(F.col("n_docs") * F.col("n_tokens")).over(longer), F.lit(0))
    return (
        counted.join(blocks, "block")
        .withColumns({"docs_longer": docs_longer, "tokens_longer": tokens_longer})
        .select(
            "n_tokens",
            "n_docs",
            "docs_longer",
            "tokens_longer",
            (F.col("all_tokens") - F.col("tokens_longer") + F.col("docs_longer") * F.col("n_tokens")).alias("tokens_total"),
            (1 - F.col("docs_longer") / F.col("all_docs")).alias("share_up_to"),
        )
    )


def tokens_at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``context_limit``, ``docs_cut`` and ``tokens_kept`` for each limit, read off the
    sums of the greatest length within it.  An empty histogram gives no rows."""
    row = F.struct("n_tokens", "n_docs", "docs_longer", "tokens_total")
    found = [F.struct(F.lit(int(x)).cast("long").alias("context_limit"), F.max(F.when(F.col("n_tokens") <= x, row)).alias("at")) for x in limits]
    answers = histogram.agg(F.min(row).alias("least"), F.array(*found).alias("found")).where("least is not null")
    all_docs = F.col("least.docs_longer") + F.col("least.n_docs")  # if even the least length is over the limit
    beyond = F.col("context_limit") - F.col("at.n_tokens")
    return answers.select("least", F.inline("found")).select(
        "context_limit",
        F.coalesce("at.docs_longer", all_docs).alias("docs_cut"),
        F.coalesce(F.col("at.tokens_total") + F.col("at.docs_longer") * beyond, all_docs * F.col("context_limit")).alias("tokens_kept"),
    )


def document_lengths(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The length histogram of all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return length_histogram(count_tokens(docs, vocabulary or default_vocabulary()))

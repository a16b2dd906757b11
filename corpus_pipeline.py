"""From raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, data_dir)`` that returns what is
left of ``docs``; its result is written as Parquet and read again as the next
stage's documents.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.bpe import default_vocabulary
from vigil.llm.near_duplicates import drop_near_duplicates
from vigil.llm.packing import pack_documents
from vigil.llm.personal_data import mask_personal_data
from vigil.llm.quality_rules import keep_good
from vigil.llm.toxicity import score_documents, train_on_folder
from vigil.workspace import new_workspace

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the folder's labels, does not find toxic."""
    score = max(docs.columns, key=len) + "_score"  # longer than, so unlike, any column
    scored = score_documents(docs, train_on_folder(spark, data_dir), score_col=score)
    return scored.where(F.col(score) < TOXIC_FROM).drop(score)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs).select(docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of full length."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_poor),
    ("near_duplicates", drop_copies),
    ("personal_data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of ``data_dir``."""
    root = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs

"""The quality classifier on held-out labels and on odd rows."""

import pytest
from pyspark.sql import functions as F

from vigil.llm import quality_classifier as quality

GOOD = "The river runs past the old mill, and a path leads up to the hill."
# Made up for the test: texts that no one would want to keep.
POOR = "BUY!! NOW!! $$$ best best best best %%% click ***"


def labelled(spark, n=40):
    rows = [(i, f"{GOOD} {i}" if i % 2 else f"{POOR} {i}", i % 2) for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return table.select("doc_id", "text"), table.select("doc_id", "quality")


def test_held_out_documents_are_judged_rightly(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = quality.quality_scores(spark, folder)
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    seen = found.where("held_out").join(labels, "doc_id")
    poor, good = (seen.where(f"quality = {q}").agg(F.avg("predicted"), F.count("*")).first() for q in (0, 1))
    assert poor[1] > 50 and good[1] > 300
    assert poor[0] < 0.05 and good[0] > 0.98


def test_odd_rows_get_scores(spark):
    docs, labels = labelled(spark)
    more = spark.createDataFrame([(None, 1), (3, None), (999, 0)], "doc_id long, quality int")
    model = quality.train(docs, labels.union(more))
    rows = [(1, None), (2, ""), (None, GOOD), (4, POOR), (4, POOR), (5, GOOD * 2000), (6, "漢字 \x00")]
    table = spark.createDataFrame([(*r, "own", 7.0) for r in rows], "doc_id long, text string, good string, score double")
    found = quality.score_documents(table, model)
    assert found.columns == ["doc_id", "text", "good", "score"]
    scores = [r.score for r in found.collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert scores[2] > 0.5 > scores[3] == scores[4] and scores[5] > 0.5 and scores[0] == scores[1]
    assert quality.score_documents(table.limit(0), model).count() == 0


@pytest.mark.parametrize("known", [0, 1])
def test_labels_of_one_kind_or_none(spark, known):
    docs, labels = labelled(spark)
    one = quality.train(docs, labels.where(f"quality = {known}"))
    none = quality.train(docs, labels.limit(0))
    scores = [quality.score_documents(docs, m).agg(F.min("score"), F.max("score")).first() for m in (one, none)]
    assert scores[0][0] == scores[0][1] and (scores[0][0] > 0.5) == bool(known)
    assert scores[1][0] == scores[1][1] == 0.5


def test_a_sample_of_long_texts_is_bounded(spark):
    docs, labels = labelled(spark, 400)
    scores = quality.score_documents(docs, quality.train(docs, labels, most_features=2000)).join(labels, "doc_id")
    assert scores.where("(score > 0.5) <> (quality = 1)").count() == 0

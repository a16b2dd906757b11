"""Quality scores from a linear classifier with naive Bayes features.

A text is the set of its words, runs of punctuation, and pairs of neighbours.
Each is weighed by how much more often it occurs in good labelled texts than in
poor ones (the log-count ratio of naive Bayes).  A support vector machine is then
fitted to these weighed sets by dual coordinate descent: one text at a time, its
share in the solution is set to what is best for it.

Scores are chances: a logistic curve is laid through margins of texts that took
no part in fitting them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from vigil.llm.arrow_text import offsets_of, slices, span_indices
from vigil.llm.components import durable
from vigil.llm.shingles import mix

FEATURE_BITS = 19  # features are told apart by so many bits of a hash
SLICE_BYTES = 2 << 20
PARTS = re.compile(r"\w+|[^\w\s]+")
AGAIN = np.uint64(1)  # stands for a part that repeats the one beside it
GOOD_FROM = 0.3


@dataclass(frozen=True)
class Model:
    """``ratio`` weighs each feature, ``weight`` is its part in the margin of a
    text; ``slope`` and ``shift`` turn margins into log-odds."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        sums, squares = (np.bincount(row, weights=w[features], minlength=len(offsets) - 1) for w in (self.weight, self.ratio**2))
        return sums / np.sqrt(np.maximum(squares, 1e-12)) + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.margins(*feature_sets(texts)) + self.shift)))


def feature_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different features of each text, and their offsets by text."""
    words = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    per_text = np.asarray(pc.list_value_length(words), dtype=np.int64)
    coded = words.flatten().dictionary_encode()
    split = [PARTS.findall(w) for w in coded.dictionary.to_pylist()]
    sizes = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    own = np.fromiter((xxhash.xxh3_64_intdigest(p) for s in split for p in s), dtype=np.uint64, count=int(sizes.sum()))
    which = np.asarray(coded.indices)
    parts = own[span_indices(offsets_of(sizes)[:-1][which], sizes[which])]
    row = np.repeat(np.arange(len(texts)), np.diff(offsets_of(sizes[which])[offsets_of(per_text)]))

    beside = row[1:] == row[:-1]
    first, second = parts[:-1][beside], parts[1:][beside]
    pairs = np.where(first == second, AGAIN, first * np.uint64(0x9E3779B97F4A7C15) + second)
    hashes = mix(np.concatenate([parts, pairs])) >> np.uint64(64 - FEATURE_BITS)
    found = np.sort(np.concatenate([row, row[1:][beside]]) << FEATURE_BITS | hashes.astype(np.int64))
    found = found[np.diff(found, prepend=-1) > 0]
    return found & ((1 << FEATURE_BITS) - 1), np.searchsorted(found >> FEATURE_BITS, np.arange(len(texts) + 1))


def fit_margins(features: np.ndarray, offsets: np.ndarray, good: np.ndarray, cost: float = 1.0, rounds: int = 5) -> Model:
    """Support vector machine over texts given as sets of ``features``.  Poor and
    good texts count alike in total, ``cost`` says how much against a simple model."""
    seen = np.repeat(good, np.diff(offsets))
    counts = [np.bincount(features[seen == side], minlength=1 << FEATURE_BITS) + 1.0 for side in (True, False)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())

    side = np.where(good, 1.0, -1.0)
    most = cost * np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    part, weight, bias = np.zeros(len(good)), np.zeros(1 << FEATURE_BITS), 0.0
    random = np.random.default_rng(0)
    for _ in range(rounds):
        largest = 0.0
        for i in random.permutation(len(good)).tolist():
            own = features[offsets[i] : offsets[i + 1]]
            x = ratio[own]
            x /= max(np.sqrt(x @ x), 1e-6)
            # Each text has length 1, and 1 more for the bias.
            slope = side[i] * (weight[own] @ x + bias) - 1
            new = min(max(part[i] - slope / 2, 0.0), most[i])
            if change := (new - part[i]) * side[i]:
                weight[own] += change * x
                bias += change
                part[i] = new
                largest = max(largest, abs(change))
        if largest < 0.01:
            break
    return Model(ratio.astype(np.float32), (weight * ratio).astype(np.float32), bias)


def logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the log-odds of being good, by Newton's method."""
    x, at = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    # Targets short of 0 and 1 keep the curve finite if the margins separate all texts.
    goal = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ at)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (p - goal))
        at = at - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def fit(features: np.ndarray, offsets: np.ndarray, good: np.ndarray) -> Model:
    """Fits a model; with fewer than two texts of a kind, all get the same score."""
    good = good.astype(bool)
    half = np.zeros(len(good), dtype=bool)
    for side in (True, False):
        half[np.flatnonzero(good == side)[::2]] = True
    if min(good.sum(), (~good).sum()) < 2:
        nothing = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        return Model(nothing, nothing, 0.0, 0.0, 4.0 * float(good.mean() if len(good) else 0.5) - 2.0)

    def part(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(offsets)[rows]
        return features[span_indices(offsets[:-1][rows], sizes)], offsets_of(sizes)

    margins = np.empty(len(good))
    for learnt in (half, ~half):
        margins[~learnt] = fit_margins(*part(np.flatnonzero(learnt)), good[learnt]).margins(*part(np.flatnonzero(~learnt)))
    slope, shift = logistic_curve(margins, good)
    whole = fit_margins(features, offsets, good)
    return Model(whole.ratio, whole.weight, whole.bias, slope, shift)


def train(docs: DataFrame, labels: DataFrame, most_texts: int = 12_000, most_features: int = 20_000_000) -> Model:
    """Fits a model on a sample of the labelled texts (``labels``: ``doc_id``,
    ``quality`` 0 or 1; rows with a null are not used).

    The sample is chosen by a hash of the id and holds at most ``most_texts``
    texts.  If these have over ``most_features`` features in all, as very long
    texts may, fewer of them are taken, in the same order.
    """
    order = F.struct(F.xxhash64("doc_id"), "doc_id")
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality", order.alias("turn"))
    chosen = chosen.orderBy("turn").limit(most_texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text", SLICE_BYTES):
            features, offsets = feature_sets(rows.column("text"))
            own = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(features.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("good"), own], ["id", "good", "features"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = texts.select(F.col("doc_id").cast("string").alias("id"), (F.col("quality") > 0).alias("good"), "text")
    sample = durable(texts.mapInArrow(run, "id string, good boolean, features array<int>"))
    total = sample.agg(F.sum(F.size("features"))).first()[0] or 0
    if total > most_features:
        share = F.pmod(F.xxhash64("id", F.lit("share")), F.lit(1 << 20)) / (1 << 20)
        sample = sample.where(share < most_features / total)
    found = sample.orderBy(F.xxhash64("id"), "id").select("good", "features").toArrow().combine_chunks()
    own = pa.chunked_array(found["features"], type=pa.list_(pa.int32())).combine_chunks()
    return fit(np.asarray(own.flatten()), offsets_of(np.asarray(pc.list_value_length(own))), np.asarray(found["good"]))


def score_documents(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, the chance (0 to 1) that the text is good.  A
    null or empty text is one without features.  A column of that name is replaced."""
    source = docs.drop(score_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, text_col, SLICE_BYTES):
            scores = pa.array(model.scores(rows.column(text_col)))
            yield pa.RecordBatch.from_arrays([*rows.columns, scores], [*rows.schema.names, score_col])

    return source.mapInArrow(run, StructType([*source.schema.fields, StructField(score_col, DoubleType())]))


def held_out() -> Column:
    """A fifth of the documents, never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_documents(docs, train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))

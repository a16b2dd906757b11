"""Toxicity scores from a classifier that does not react to who is mentioned.

A logistic regression over the words of a text and their beginnings.  Words for groups of people
often stand in toxic texts, so a plain classifier takes their mere mention for
toxic.  Here each labelled text that names a group is also seen with the other
groups' names and a neutral word in its place, and every change of the score is
penalised; so such words hardly count, and insults do.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from vigil.llm.arrow_text import offsets_of, slices, span_indices
from vigil.llm.components import durable

# Names of groups that are exchanged for each other, the neutral word first, in
# English, German, French and Spanish.
GROUPS = (
    "people women men girls boys immigrants refugees foreigners".split(),
    "person woman man girl boy immigrant refugee foreigner".split(),
    "religious christian muslim jewish hindu buddhist atheist catholic".split(),
    "believers christians muslims jews hindus buddhists atheists catholics".split(),
    "human gay lesbian straight bisexual transgender queer heterosexual".split(),
    "local black white asian african european american latino arab".split(),
    "other disabled blind deaf autistic old young poor".split(),
    "menschen frauen männer mädchen jungen einwanderer flüchtlinge ausländer".split(),
    "mensch frau mann mädchen junge einwanderer flüchtling ausländer".split(),
    "gläubige christen muslime juden hindus buddhisten atheisten katholiken".split(),
    "andere behinderte blinde gehörlose schwule lesben schwarze weiße".split(),
    "gens femmes hommes filles garçons immigrés réfugiés étrangers".split(),
    "personne femme homme fille garçon immigré réfugié étranger".split(),
    "croyants chrétiens musulmans juifs hindous bouddhistes athées catholiques".split(),
    "autres handicapés aveugles sourds homosexuels lesbiennes noirs blancs".split(),
    "gente mujeres hombres chicas chicos inmigrantes refugiados extranjeros".split(),
    "persona mujer hombre chica chico inmigrante refugiado extranjero".split(),
    "creyentes cristianos musulmanes judíos hindúes budistas ateos católicos".split(),
    "otros discapacitados ciegos sordos homosexuales lesbianas negros blancos".split(),
)
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
BEGINNINGS = (4, 5, 6, 7)
LEAST_Z = 5.0
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class Model:
    """Log-odds of a text: ``bias`` and the weight of each different feature in it."""

    bias: float
    weights: dict[str, float]

    def scores(self, texts: pa.Array) -> np.ndarray:
        row, feature, known = feature_rows(*word_rows(texts), known=self.weights)
        own = np.array([self.weights[name] for name in known])
        sums = np.bincount(row, weights=own[feature] if len(feature) else None, minlength=len(texts))
        return 1 / (1 + np.exp(-(self.bias + sums)))


def distinct(numbers: np.ndarray) -> np.ndarray:
    ordered = np.sort(numbers)
    return ordered[np.diff(ordered, prepend=-1) > 0]


def word_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Each different word of each text once: its row, its number, and the words
    by number.  Words are lower case, without punctuation around them."""
    words = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    row = np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(words)))
    coded = words.flatten().dictionary_encode()
    names: dict[str, int] = {}
    number = np.array([names.setdefault(EDGES.sub("", w), len(names)) for w in coded.dictionary.to_pylist()], dtype=np.int64)
    if not len(row):
        return row, row, []
    pairs = distinct(row * len(names) + number[np.asarray(coded.indices)])
    return pairs // len(names), pairs % len(names), list(names)


def feature_rows(row: np.ndarray, word: np.ndarray, names: list[str], known: dict[str, float]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Each different feature of each text once, as ``word_rows`` has the words.
    Features are those words and beginnings of words that are in ``known``."""
    numbers: dict[str, int] = {}
    own: list[int] = []
    counts = np.zeros(len(names), dtype=np.int64)
    for i, name in enumerate(names):
        forms = [form for form in (name, *(name[:n] + "*" for n in BEGINNINGS if len(name) > n)) if form in known]
        own += [numbers.setdefault(form, len(numbers)) for form in forms]
        counts[i] = len(forms)
    if not own:
        return row[:0], row[:0], []
    found = np.array(own)[span_indices(offsets_of(counts)[:-1][word], counts[word])]
    pairs = distinct(np.repeat(row, counts[word]) * len(numbers) + found)
    return pairs // len(numbers), pairs % len(numbers), list(numbers)


def swapped(features: dict[str, int]) -> list[tuple[int, int]]:
    """Pairs of features that stand for groups exchanged for each other."""
    return [(features[a], features[b]) for group in GROUPS for a in group for b in group if a != b and a in features and b in features]


def fit(row: np.ndarray, feature: np.ndarray, names: list[str], toxic: np.ndarray, fairness: float = 100.0, ridge: float = 0.1) -> Model:
    """Logistic regression over the features ``names``; ``row`` and ``feature``
    tell which text has which, each pair once.

    ``fairness`` weighs the squared score change of each exchange of group names
    in a labelled text, ``ridge`` the squared weights.
    """
    n, share = len(toxic), float(toxic.mean()) if len(toxic) else 0.0
    if not 0 < share < 1:
        return Model(bias=4.0 * (share > 0) - 2.0, weights={})
    # The score changes by the difference of two weights, once for each text.
    mentions = np.bincount(feature, minlength=len(names))
    pairs = np.array(swapped({name: k for k, name in enumerate(names)}), dtype=np.int64).reshape(-1, 2)
    weighed = fairness * mentions[pairs[:, 0]] / n

    def penalty(w: np.ndarray) -> np.ndarray:
        change = weighed * (w[pairs[:, 0]] - w[pairs[:, 1]])
        return ridge / n * w + np.bincount(pairs[:, 0], change, len(names)) - np.bincount(pairs[:, 1], change, len(names))

    # The last weight is the bias, which is not penalised.
    def sums(w: np.ndarray) -> np.ndarray:
        return np.bincount(row, w[feature], n) + w[-1]

    def shares(x: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(feature, x[row], len(names)), x.sum()) / n

    w = np.zeros(len(names) + 1)
    for _ in range(25):  # Newton's method
        p = 1 / (1 + np.exp(-sums(w)))
        slope = shares(p - toxic) + np.append(penalty(w[:-1]), 0.0)
        step = conjugate_gradients(lambda v: shares(p * (1 - p) * sums(v)) + np.append(penalty(v[:-1]), 1e-9 * v[-1]), slope)
        w = w - step
        if np.abs(step).max() < 1e-4:
            break
    return Model(bias=float(w[-1]), weights={name: float(w[k]) for k, name in enumerate(names)})


def conjugate_gradients(times: Callable[[np.ndarray], np.ndarray], goal: np.ndarray) -> np.ndarray:
    """Solves ``times(x) = goal`` for a positive definite matrix that is only known
    by its products."""
    x, rest = np.zeros(len(goal)), goal.copy()
    way, size = rest, rest @ rest
    for _ in range(200):
        if size <= 1e-16 * (goal @ goal):
            break
        along = times(way)
        length = size / (way @ along)
        x, rest = x + length * way, rest - length * along
        size, before = rest @ rest, size
        way = rest + size / before * way
    return x


def telling_features(sample: DataFrame) -> list[str]:
    """Features (column ``features``) that are unlikely to be as frequent in toxic
    texts as in others, and all group names."""
    texts, share = sample.agg(F.count("*"), F.avg("toxic")).first()
    names = [name for group in GROUPS for name in group]
    if not texts or not 0 < share < 1:
        return names
    # A group's name counts as a whole, as only whole names are exchanged.
    partial = sorted({name[:n] + "*" for name in names for n in BEGINNINGS if len(name) > n})
    counts = sample.select("toxic", F.explode("features").alias("feature")).where(~F.col("feature").isin(partial)).groupBy("feature")
    counts = counts.agg(F.count("*").alias("seen"), F.sum("toxic").alias("hits")).where("seen >= 5")
    z = F.abs(F.col("hits") - F.col("seen") * share) / F.sqrt(F.col("seen") * share * (1 - share))
    telling = counts.where(z >= LEAST_Z).select("feature").toArrow()["feature"].to_pylist()
    return sorted({*names, *telling})


def train(docs: DataFrame, labels: DataFrame, most_texts: int = 12_000, fairness: float = 100.0) -> Model:
    """Fits a model on at most ``most_texts`` labelled texts, chosen by a hash of
    their id.  Rows of ``labels`` (``doc_id``, ``toxic``) with a null are not used.
    Only the chosen features of these texts reach Spark's driver."""
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text", SLICE_BYTES):
            row, word, names = word_rows(rows.column("text"))
            ends = pa.array(offsets_of(np.bincount(row, minlength=rows.num_rows)).astype(np.int32))
            own = pa.ListArray.from_arrays(ends, pa.array(names, type=pa.string()).take(pa.array(word)))
            yield pa.RecordBatch.from_arrays([rows.column("toxic"), own], ["toxic", "words"])

    def forms(word: Column) -> Column:
        beginnings = [F.when(F.length(word) > n, F.concat(F.substring(word, 1, n), F.lit("*"))) for n in BEGINNINGS]
        return F.array_compact(F.array(word, *beginnings))

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int").alias("toxic"), "text")
    seen = durable(texts.mapInArrow(words, "toxic int, words array<string>"))
    sample = seen.select("toxic", F.array_distinct(F.flatten(F.transform("words", forms))).alias("features"))
    names = telling_features(sample)
    known = {name: k for k, name in enumerate(names)}

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            own = rows.column("words")
            coded = own.flatten().dictionary_encode()
            row = np.repeat(np.arange(rows.num_rows), np.asarray(pc.list_value_length(own)))
            row, feature, found = feature_rows(row, np.asarray(coded.indices), coded.dictionary.to_pylist(), known)
            ends = pa.array(offsets_of(np.bincount(row, minlength=rows.num_rows)).astype(np.int32))
            numbers = np.array([known[name] for name in found], dtype=np.int32)[feature]
            yield pa.RecordBatch.from_arrays([rows.column("toxic"), pa.ListArray.from_arrays(ends, pa.array(numbers, type=pa.int32()))], ["toxic", "features"])

    found = seen.mapInArrow(number, "toxic int, features array<int>").toArrow().combine_chunks()
    own = pa.chunked_array(found["features"], type=pa.list_(pa.int32())).combine_chunks()
    row = np.repeat(np.arange(len(own)), np.asarray(pc.list_value_length(own)))
    return fit(row, np.asarray(own.flatten()), names, np.asarray(found["toxic"]).astype(float), fairness)


def score_documents(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, the chance (0 to 1) that the text is toxic; a
    null or empty text gets that of a text without telling words.  A column of
    that name is replaced."""
    source = docs.drop(score_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, text_col, SLICE_BYTES):
            scores = pa.array(model.scores(rows.column(text_col)))
            yield pa.RecordBatch.from_arrays([*rows.columns, scores], [*rows.schema.names, score_col])

    schema = StructType([*source.schema.fields, StructField(score_col, DoubleType())])
    return source.mapInArrow(run, schema)


def held_out() -> Column:
    """A third of the documents, never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_on_folder(spark: SparkSession, data_dir: str) -> Model:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return train(spark.read.parquet(f"{data_dir}/documents.parquet"), labels)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_documents(docs, train_on_folder(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))

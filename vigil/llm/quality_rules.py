"""Quality rules for texts, compiled into one projection.

Measures of a text (words, characters, symbols, stop words, repeated lines and
passages) are built-in Spark expressions; a table of thresholds on their ratios
becomes one more.  No row leaves the JVM and nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

# Frequent function words of these languages: English, German, French and Spanish.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the and of to in is it that for with was on are as be by this from an at or "
    "der die das und in den von zu mit ist im nicht ein eine sich des auf für dem als "
    "le la les et de des un une en du est que qui dans pour par sur pas au avec "
    "el la los las y de que en un una por con se del es para como no su al"
).split()


@dataclass(frozen=True)
class Rule:
    """``100 * part`` must lie within the given percentages of ``whole``."""

    part: str
    whole: str
    at_least: float | None = None
    at_most: float | None = None

    def holds(self) -> Column:
        part, whole = 100 * F.col(self.part), F.col(self.whole)
        low = part >= self.at_least * whole if self.at_least is not None else F.lit(True)
        high = part <= self.at_most * whole if self.at_most is not None else F.lit(True)
        return low & high


RULES = (
    Rule("word_chars", "n_words", at_least=200, at_most=1500),  # mean word length
    Rule("n_symbols", "n_words", at_most=30),
    Rule("n_stop_words", "n_words", at_least=3),
    Rule("n_dup_lines", "n_lines", at_most=40),
)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the measures of each text; all 0 for a null or empty one.

    ``n_repeat_words`` counts the words within runs of eight words that the text
    holds at least twice, the first ones included.
    """
    split = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).select(
        "id",
        "text",
        F.array_remove(F.split("text", BLANKS, -1), "").alias("words"),
        F.filter(F.split("text", "\n", -1), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\f\r"))) > 0).alias("lines"),
    )
    starts = F.sequence(F.lit(1), F.size("words") - (WINDOW - 1))
    runs = F.when(F.size("words") >= WINDOW, F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WINDOW))))
    hashed = split.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size(F.filter("words", lambda w: w.isin(*dict.fromkeys(STOP_WORDS)))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(runs, F.array().cast("array<bigint>")).alias("runs"),
    )
    # Runs in order of their hash: those found twice or more stand side by side.
    placed = F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at")))
    repeats = F.size("runs") > F.size(F.array_distinct("runs"))
    ordered = hashed.withColumn("ordered", F.when(repeats, F.array_sort(placed)))

    def found_again(entry: Column, i: Column) -> Column:
        before, after = F.get("ordered", i - 1)["run"], F.get("ordered", i + 1)["run"]
        return F.coalesce(entry["run"] == before, F.lit(False)) | F.coalesce(entry["run"] == after, F.lit(False))

    places = ordered.withColumn("places", F.array_sort(F.transform(F.filter("ordered", found_again), lambda entry: entry["at"])))
    # Each run adds the words up to the next one, or all of its own.
    covered = F.aggregate(
        F.transform("places", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("places", i + 1) - at, F.lit(WINDOW)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    return places.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines"
    )


def has_stop_words(language: Column) -> Column:
    """Whether texts of a language (a code such as ``en`` or ``en-GB``) are
    expected to hold some of STOP_WORDS; so are those of unknown language."""
    code = F.lower(F.regexp_extract(language.cast("string"), "^[A-Za-z]*", 0))
    return F.coalesce((code == "") | code.isin(*STOP_WORD_LANGUAGES), F.lit(True))


def judge(
    measures: DataFrame, rules: tuple[Rule, ...] = RULES, least_words: int = 20, most_repeated: int = 30, language: Column | None = None
) -> DataFrame:
    """``measures`` with ``base_failed`` (too short, or more than
    ``most_repeated`` percent of the words repeat) and ``kept`` (all rules hold).
    Rules on stop words do not bind a ``language`` that has no list of them."""
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    kept = ~failed
    for rule in rules:
        free = language is not None and rule.part == "n_stop_words"
        kept = kept & (rule.holds() | ~has_stop_words(language) if free else rule.holds())
    # An expression that may differ by task keeps the optimizer from moving later
    # filters down, where they would repeat every measure at each mention.
    return measures.withColumns({"base_failed": failed, "kept": kept & (F.spark_partition_id() >= 0)})


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns.  Without a
    column ``lang_col``, all texts are taken to be in STOP_WORD_LANGUAGES."""
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    language = F.col(f"row.`{lang_col}`") if lang_col in docs.columns else None
    judged = judge(measure(row.withColumn("text", F.col(f"row.`{text_col}`")), id_col="row"), rules, language=language)
    return judged.where("kept").select("row.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.struct("doc_id", "lang").alias("doc"), "text")
    return judge(measure(docs, id_col="doc"), language=F.col("doc.lang")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_stop_words", "n_lines"
    )

"""Phrases whose words stand together more often than chance has it.

Counting every run of words by its text would shuffle the corpus several times
over, for phrases that mostly occur once.  Here they travel as fingerprints:

1. *Fingerprints.*  Prefix sums of a polynomial over a text's bytes give the hash
   of each word, and prefix sums over these hashes that of each run of words.
2. *Counts.*  Each task counts the fingerprints of its texts, with a pointer to a
   document where each occurs (a hash of the text).  They are dealt by value into
   buckets, packed, and added up there.
3. *Text.*  Only frequent fingerprints are looked up: the documents pointed to are
   read again, and what stands there is the phrase.  A second hash tells phrases
   with equal fingerprints apart.
4. *Scores* are exact integer arithmetic over the frequent phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.arrow_text import slices, value_offsets
from vigil.llm.components import durable
from vigil.llm.shingles import mix

HASH_BYTES = 1 << 18  # text hashed at a time
COUNT_BYTES = 6 << 20  # text whose fingerprints are counted before they are sent
BUCKET_BYTES = 2 << 20  # text for each bucket of fingerprints
UNKNOWN = "und"
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
PARTIAL_RANKS = 64
WORD = r"[^ \t-\r.,;:!?]+"

CUT, BLANK = 1, 2
KIND = np.zeros(256, dtype=np.uint8)
KIND[list(b".,;:!?\n\x0b\x0c\r")] = CUT
KIND[list(b" \t")] = BLANK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
BYTE_VALUES = mix(np.arange(1, 513, dtype=np.uint64)).reshape(2, 256)  # for fingerprints, and for a second hash


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Polynomial:
    """Hashes of any ranges of ``values`` from one prefix sum: each range as if
    it began at place 0."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers(BASE_INVERSE, len(values)), out=self.sums[1:])
        self.shift = powers(BASE, len(values) + 1)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.shift[starts]


def fingerprint_mask(bits: int) -> np.uint64:
    return np.uint64((1 << 64) - (1 << 64 - bits))


class Runs:
    """All runs of up to ``longest`` words within the pieces of some texts."""

    def __init__(self, texts: pa.Array, langs: pa.Array, longest: int, bits: int):
        ends = value_offsets(texts)
        raw = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        self.data = LOWER[raw]
        kind = KIND[self.data]
        text_start = np.zeros(len(raw) + 1, dtype=bool)
        text_start[ends] = True
        inside = np.concatenate([[False], kind == 0, [False]])
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | text_start[:-1]))
        self.ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | text_start[1:])) + 1
        piece = np.cumsum((kind == CUT) | text_start[:-1], dtype=np.int32)[self.starts]
        owner = np.searchsorted(ends, self.starts, side="right") - 1

        words = [mix(Polynomial(values[self.data]).ranges(self.starts, self.ends)) for values in BYTE_VALUES]
        polynomials = [Polynomial(w) for w in words]
        coded = langs.dictionary_encode()
        names = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), dtype=np.uint64, count=len(coded.dictionary))
        lang = names[np.asarray(coded.indices)][owner]
        firsts, hashes = [], []
        for n in range(1, longest + 1):
            first = np.arange(max(len(piece) - n + 1, 0))
            first = first[piece[n - 1 :] == piece[: len(first)]]
            firsts.append(first)
            hashes.append([mix(p.ranges(first, first + n) + lang[first] + np.uint64(n)) for p in polynomials])
        self.first = np.concatenate(firsts)
        self.size = np.repeat(np.arange(1, longest + 1), [len(f) for f in firsts])
        self.by_size = np.split(np.arange(len(self.size)), np.cumsum([len(f) for f in firsts])[:-1])
        self.owner = owner[self.first]
        self.fingerprint = np.concatenate([h[0] for h in hashes]) & fingerprint_mask(bits)
        self.check = (np.concatenate([h[1] for h in hashes]) >> np.uint64(48)).astype(np.uint16)

    def text(self, run: int) -> bytes:
        words = range(self.first[run], self.first[run] + self.size[run])
        return b" ".join(self.data[self.starts[w] : self.ends[w]].tobytes() for w in words)


def add_up(fingerprint: np.ndarray, check: np.ndarray, pointer: np.ndarray, count: np.ndarray | None = None) -> list[np.ndarray]:
    """The different fingerprints in order, each with one of its pointers and its count."""
    order = np.argsort(fingerprint)
    values, checks = fingerprint[order], check[order]
    other, differ = values[1:] != values[:-1], checks[1:] != checks[:-1]
    if (differ & ~other).any():
        order = np.lexsort((check, fingerprint))
        values, checks = fingerprint[order], check[order]
        other, differ = values[1:] != values[:-1], checks[1:] != checks[:-1]
    at = np.flatnonzero(np.concatenate([[True], other | differ])[: len(order)])
    if not len(at):
        return [fingerprint, check, pointer, np.empty(0, dtype=np.int64)]
    total = np.diff(np.append(at, len(order))) if count is None else np.add.reduceat(count[order], at)
    return [values[at], checks[at], pointer[order[at]], total]


def packed(columns: list[np.ndarray]) -> bytes:
    """Sorted fingerprints with what belongs to them, compressed byte by byte, as
    bytes of the same place are alike."""
    planes = [c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns]
    return zstandard.compress(b"".join(planes), 1)


def unpacked(data: bytes, types: list[str]) -> list[np.ndarray]:
    data, sizes = zstandard.decompress(data), [np.dtype(t).itemsize for t in types]
    rows = len(data) // sum(sizes)
    out, at = [], 0
    for kind, size in zip(types, sizes):
        planes = np.frombuffer(data, dtype=np.uint8, count=rows * size, offset=at).reshape(size, rows)
        out.append(np.ascontiguousarray(planes.T).view(kind).ravel())
        at += rows * size
    return out


PACKED = ["<u8", "<u2", "<u8", "<u4"]


def frequent_runs(texts: DataFrame, least: int, longest: int, buckets: int, pointer_shift: int, bits: int) -> DataFrame:
    """Runs of words that occur at least ``least`` times: ``fingerprint``, ``check``,
    ``count``, and ``pointer``, the first bits of the hash of a text that has it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([-(-(b << 64) // buckets) for b in range(1, buckets)], dtype=np.uint64)
        held: list[list[tuple[np.ndarray, ...]]] = [[] for _ in range(longest)]

        def send(runs: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            found = add_up(*(np.concatenate(c) for c in zip(*runs)))
            runs.clear()
            columns = [c.astype(t) for c, t in zip(found, PACKED)]
            ends = [0, *np.searchsorted(columns[0], edges).tolist(), len(columns[0])]
            filled = [b for b in range(buckets) if ends[b] < ends[b + 1]]
            data = [packed([c[ends[b] : ends[b + 1]] for c in columns]) for b in filled]
            return pa.RecordBatch.from_arrays([pa.array(filled, type=pa.int64()), pa.array(data, type=pa.binary())], ["bucket", "runs"])

        size = 0
        for rows in slices(batches, "text", HASH_BYTES):
            runs = Runs(rows.column("text"), rows.column("lang"), longest, bits)
            pointer = np.asarray(rows.column("pointer")).view(np.uint64) >> np.uint64(pointer_shift)
            # Runs of one length at a time are sorted, to need less memory at once.
            for own, at in zip(held, runs.by_size):
                own.append((runs.fingerprint[at], runs.check[at], pointer[runs.owner[at]]))
            size += int(np.ptp(value_offsets(rows.column("text"))))
            if size >= COUNT_BYTES:
                yield from map(send, held)
                size = 0
        if size:
            yield from map(send, held)

    def total(rows: pa.Table) -> pa.Table:
        parts = [unpacked(data, PACKED) for data in rows["runs"].to_pylist()]
        fingerprint, check, pointer, count = add_up(*(np.concatenate(c) for c in zip(*parts)))
        often = count >= least
        columns = [fingerprint.view(np.int64), check.astype(np.int32), pointer.view(np.int64), count.astype(np.int64)]
        return pa.table([pa.array(c[often]) for c in columns], names=["fingerprint", "check", "pointer", "count"])

    dealt = texts.mapInArrow(count, "bucket long, runs binary")
    return dealt.groupBy("bucket").applyInArrow(total, "fingerprint long, check int, pointer long, count long")


def run_keys(owner: np.ndarray, fingerprint: np.ndarray, check: np.ndarray) -> np.ndarray:
    """One number for each run in each text of a batch."""
    return fingerprint ^ mix(owner.astype(np.uint64) << np.uint64(16) | check.astype(np.uint64))


def texts_by_language(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    return texts.where("text <> ''")


def without_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drops texts that came before in the same task, so that no task after it gets
    the many copies of one text."""
    seen: set[int] = set()
    for rows in batches:
        yield rows.filter(pa.array([not (p in seen or seen.add(p)) for p in rows.column("pointer").to_pylist()], type=pa.bool_()))


def frequent_phrases(docs: DataFrame, least: int, longest: int, lang_col: str = "lang", text_col: str = "text", bits: int = 56) -> DataFrame:
    """``lang``, ``phrase`` (words joined by a space), ``words`` and ``count`` of every
    run of words that occurs at least ``least`` times in its language.  ``bits`` is
    the width of fingerprints."""
    texts = texts_by_language(docs, lang_col, text_col).withColumn("pointer", F.xxhash64("lang", "text"))
    rows, volume = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    # Pointers are as short as the number of texts allows, in whole bytes.
    shift = max(64 - 8 * -(-(rows.bit_length() + 4) // 8), 0)
    found = frequent_runs(texts, least, longest, -(-(volume or 1) // BUCKET_BYTES), shift, bits)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text", HASH_BYTES):
            runs = Runs(rows.column("text"), rows.column("lang"), longest, bits)
            wanted = rows.column("wanted")
            owner = np.repeat(np.arange(rows.num_rows), np.asarray(pc.list_value_length(wanted)))
            fingerprint, check, count = (np.asarray(c) for c in wanted.flatten().flatten())
            own = run_keys(runs.owner, runs.fingerprint, runs.check)
            order = np.argsort(own)
            own, asked = own[order], run_keys(owner, fingerprint.view(np.uint64), check)
            place = np.searchsorted(own, asked)
            # Texts may share a pointer, so not every one has the run.
            there = np.append(own, 0)[place] == asked
            place = order[place[there]]
            phrases = pa.array([runs.text(i) for i in place.tolist()], type=pa.binary()).cast(pa.string())
            columns = [rows.column("lang").take(pa.array(owner[there])), phrases, pa.array(runs.size[place].astype(np.int32)), pa.array(count[there])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "count"])

    wanted = found.groupBy("pointer").agg(F.collect_list(F.struct("fingerprint", "check", "count")).alias("wanted"))
    different = texts.mapInArrow(without_copies, texts.schema).withColumn("pointer", F.shiftrightunsigned("pointer", shift))
    sources = different.join(wanted, "pointer").select("lang", "text", "wanted")
    read_back = sources.mapInArrow(read, "lang string, phrase string, words int, count long")
    # Copies of a text, and texts that share a pointer, tell the same count again.
    return read_back.groupBy("lang", "phrase").agg(F.first("words").alias("words"), F.first("count").alias("count"))


def exact(count: str) -> Column:
    """Room for products of counts beyond 64 bits."""
    return F.col(count).cast("decimal(16,0)")


def collocations(
    docs: DataFrame,
    least: int = 10,
    longest: int = 3,
    contained_percent: int = 50,
    top: int = 2000,
    lang_col: str = "lang",
    text_col: str = "text",
    bits: int = 56,
) -> DataFrame:
    """The ``top`` phrases of each language whose words are most bound to each other.

    Phrases have 2 to ``longest`` words, lie within a piece of text (between
    ``. , ; : ! ?`` or line breaks) and occur at least ``least`` times.  Cut in two,
    a phrase with count ``a`` scores ``a * a / (l * r)`` in millionths, for the counts
    ``l`` and ``r`` of its parts; the weakest cut is its ``score``.  A phrase within a
    longer one that makes up ``contained_percent`` of its occurrences is left out.

    Returns ``lang`` (``und`` if null), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words
    in the language) and ``score``.  Null and empty texts have no words; repeated rows
    count each time; an empty table gives no rows.  Other columns are not read.
    """
    counted = durable(frequent_phrases(docs, least, longest, lang_col, text_col, bits))
    phrases = counted.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"))

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - words)")})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counted.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    score = F.call_function("div", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), exact("l") * exact("r"))
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.*")

    # Every shorter phrase within a phrase, with the largest count of such a longer one.
    words = F.split("phrase", " ")
    sizes = F.sequence(F.lit(2), F.col("words") - 1)
    within = F.flatten(F.transform(sizes, lambda n: F.transform(F.sequence(F.lit(1), F.col("words") - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))))
    longer = phrases.where("words > 2").select("lang", F.explode(within).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < contained_percent * F.col("a"), F.lit(True)))

    # Ranks within parts of a language first, so that no task sorts a whole one.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTIAL_RANKS))
    kept = kept.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    best = kept.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    totals = texts_by_language(docs, lang_col, text_col).groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(WORD))).alias("n"))
    return best.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most telling phrases of two and three words in each language."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))

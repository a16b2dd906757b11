"""Near-duplicate documents by HyperMinHash sketches, confirmed on full sets.

A document is its set of word shingles; two documents are linked when their
sets' Jaccard similarity reaches the threshold.

1. *Sketch.*  Shingles are dealt into buckets; each bucket keeps its smallest
   hash in two bytes: the number of leading zeros and the ten bits after them.
   A bucket that gets no shingle draws from further deals, so short texts have
   full sketches too.
2. *Equal sets* are one class from here on, however many copies there are.
3. *Candidates.*  Classes that agree in a whole band of registers meet, and
   stay together if the Jaccard estimate from all registers, corrected for
   accidental agreement, comes near the threshold.
4. *Verification.*  Within each group of candidates the full shingle sets
   decide.  Groups return links that keep their members connected, not pairs.

Large groups are split into blocks, so that no task holds a whole group.  A few
members of the group are in every block, and mostly connect it; only what they
leave apart is then compared across blocks, so no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.sizing import join_unequal
from vigil.llm.arrow_text import offsets_of, slices, span_indices
from vigil.llm.components import components, durable
from vigil.llm.shingles import mix, shingle_sets
from vigil.workspace import new_workspace

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
MISSED = 1e-4  # greatest chance that a pair just at the threshold never meets
WIDEST_BAND = 5
UNSET = np.uint64(0xFFFFFFFFFFFFFFFF)

# Finds links (two arrays of ids) among rows that are compared with each other.
Linker = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]

SKETCHES_PER_BLOCK = 8192
SHINGLES_PER_BLOCK = 500_000
REPRESENTATIVES = 4  # members of a large group that are in each of its blocks
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class Likeness:
    """When two documents are near duplicates: ``percent`` of the union of
    their runs of ``words`` words is common to both."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if not self.band:
            raise ValueError(f"sketches cannot find pairs that share only {self.percent}%")

    @property
    def band(self) -> int:
        """Registers that must agree for two sketches to meet: as many as keep
        within MISSED; 0 if even one is too many."""
        t = self.percent / 100
        return next((n for n in range(WIDEST_BAND, 0, -1) if (1 - t**n) ** (BUCKETS // n) <= MISSED), 0)

    @property
    def least_estimate(self) -> float:
        """Estimates below this are over 4.5 standard errors under the threshold."""
        t = self.percent / 100
        return t - 4.5 * math.sqrt(t * (1 - t) / BUCKETS)

    @property
    def smallest_set(self) -> int:
        """Below this size no two different sets can be near enough."""
        return next(n for n in range(1, 101) if 100 * n >= self.percent * (n + 1)) if self.percent < 100 else 1 << 62


def registers(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of BUCKETS registers for each (non-empty) set."""
    sets = len(offsets) - 1
    out = np.zeros((sets, BUCKETS), dtype=np.uint16)
    missing = np.ones((sets, BUCKETS), dtype=bool)
    pending, values, owner = np.arange(sets), shingles, np.repeat(np.arange(sets), np.diff(offsets))
    deal = 0
    while len(pending):
        drawn = mix(values + np.uint64(deal * 0xA0761D6478BD642F & 0xFFFFFFFFFFFFFFFF))
        least = np.full(len(pending) * BUCKETS, UNSET)
        bucket = (drawn >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        np.minimum.at(least, owner * BUCKETS + bucket, drawn << np.uint64(BUCKET_BITS))
        least = least.reshape(len(pending), BUCKETS)
        new = missing[pending] & (least != UNSET)
        row, column = np.nonzero(new)
        fraction, exponent = np.frexp((least[row, column] >> np.uint64(11)).astype(np.float64))
        zeros = np.minimum(53 - exponent, 63).astype(np.uint16)
        mantissa = ((fraction * 2 - 1).clip(0) * (1 << MANTISSA_BITS)).astype(np.uint16)
        # Draws of different deals must not look alike.
        mantissa ^= np.uint16(deal * 0x2F5 & ((1 << MANTISSA_BITS) - 1))
        out[pending[row], column] = zeros << np.uint16(MANTISSA_BITS) | mantissa
        missing[pending[row], column] = False
        left = missing[pending].any(axis=1)
        if not left.all():
            keep = left[owner]
            owner, values = (np.cumsum(left) - 1)[owner[keep]], values[keep]
            pending = pending[left]
        deal += 1
    return out


def accidental(n: float, m: float) -> float:
    """Chance that a register agrees for unrelated sets of n and m shingles: for
    each number of leading zeros, the cells of the mantissa are equally wide."""
    a, b = n / BUCKETS, m / BUCKETS
    high = 2.0 ** -np.arange(0, 54)
    low, width = high / 2, high / 2 / (1 << MANTISSA_BITS)
    return float((width * a * b / (a + b) * (np.exp(-(a + b) * low) - np.exp(-(a + b) * high))).sum())


def sketch(docs: DataFrame, like: Likeness) -> DataFrame:
    """``id``, ``n_shingles``, two hashes of the set, and its registers (null if
    no other set can be near)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text", SLICE_BYTES):
            sets, offsets = shingle_sets(rows.column("text"), like.words)
            sizes = np.diff(offsets)
            able = np.flatnonzero(sizes >= like.smallest_set)
            own = registers(sets[span_indices(offsets[able], sizes[able])], offsets_of(sizes[able])) if len(able) else []
            data: list[bytes | None] = [None] * len(sizes)
            for i, r in zip(able.tolist(), own):
                data[i] = r.tobytes()
            keys = np.array(
                [divmod(xxhash.xxh3_128_intdigest(sets[a:b].tobytes()), 1 << 64) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())],
                dtype=np.uint64,
            ).view(np.int64)
            columns = [rows.column("id"), pa.array(sizes), pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(data, type=pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_a", "set_b", "registers"])

    return docs.mapInArrow(run, "id long, n_shingles long, set_a long, set_b long, registers binary")


def blocks_of(weight: Column, limit: int) -> Column:
    """Number of blocks of about ``limit`` (sum of ``weight``) for the rows of a group."""
    return F.ceil(F.sum(weight) / limit).cast("int")


def every(blocks: str) -> Column:
    return F.sequence(F.lit(0), F.col(blocks) - 1)


def connected(members: DataFrame, limit: int, data: DataFrame, link: Linker) -> DataFrame:
    """``node`` and ``component`` of all members that ``link`` connects, directly or
    by way of others, within any ``group``.

    ``members`` has ``group``, ``id`` and ``weight``; ``data`` has what ``link`` compares,
    by ``id``.  Groups over ``limit`` (sum of weights) are compared block by block.
    """
    speakers = F.array(*(F.min_by("id", F.xxhash64("id", F.lit(n))) for n in range(REPRESENTATIVES)))
    groups = members.groupBy("group").agg(blocks_of(F.col("weight"), limit).alias("blocks"), speakers.alias("speakers"), F.count("*").alias("size"))
    groups = durable(groups.where("size > 1").select("group", "blocks", F.when(F.col("blocks") > 1, F.col("speakers")).alias("speakers")))
    sized = join_unequal(members, groups, "group")

    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")

    everywhere = F.array_contains("speakers", F.col("id"))
    block = F.explode(F.when(everywhere, every("blocks")).otherwise(F.array(own("blocks"))))
    units = sized.select("group", "id", block.alias("block")).select("id", F.xxhash64("group", "block").alias("unit"))
    found = components(by_unit(units.join(data, "id"), link))
    large = groups.where("blocks > 1").select("group")
    if large.isEmpty():
        return found

    # Members of one part are connected already: only different parts may still meet.
    large = join_unequal(members, large, "group").join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("part", F.coalesce("component", "id"))
    large = durable(large.select("group", "id", "weight", "part"))
    parts = large.groupBy("group", "part").agg(F.sum("weight").alias("heft"))
    main = durable(parts.groupBy("group").agg(F.max_by("part", F.struct("heft", "part")).alias("main"), F.count("*").alias("parts")).where("parts > 1"))
    if main.isEmpty():
        return found
    apart = join_unequal(large, main, "group").withColumn("in_main", F.col("part") == F.col("main"))
    main_weight, other_weight = (F.when(F.col("in_main") == side, F.col("weight")) for side in (True, False))
    counts = apart.groupBy("group").agg(
        blocks_of(main_weight, limit).alias("main_blocks"), blocks_of(other_weight, limit).alias("other_blocks")
    )
    dealt = join_unequal(apart, counts, "group").withColumn("own", F.when(F.col("in_main"), own("main_blocks")).otherwise(own("other_blocks")))

    def meeting(kind: str, one: Column, other: Column) -> Column:
        return F.xxhash64("group", F.lit(kind), one, other)

    with_main = F.transform(every("main_blocks"), lambda m: meeting("main", m, F.col("own")))
    with_others = F.transform(every("other_blocks"), lambda o: meeting("others", F.least("own", o), F.greatest("own", o)))
    of_main = F.transform(every("other_blocks"), lambda o: meeting("main", F.col("own"), o))
    unit = F.explode(F.when(F.col("in_main"), of_main).otherwise(F.concat(with_main, with_others)))
    more = by_unit(dealt.select("id", unit.alias("unit")).join(data, "id"), link)
    return components(found.toDF("a", "b").union(more))


def by_unit(rows: DataFrame, link: Linker) -> DataFrame:
    """Links (``a``, ``b``) that ``link`` finds among the rows of each unit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            a, b = link(pa.Table.from_batches(parts).combine_chunks())
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            units = np.asarray(batch.column("unit"))
            edges = [0, *(np.flatnonzero(units[1:] != units[:-1]) + 1).tolist(), len(units)]
            for start, stop in zip(edges, edges[1:]):
                if start == stop:
                    continue
                if held and units[start] != last:
                    yield linked(held)
                    held = []
                held.append(batch.slice(start, stop - start))
                last = units[start]
        if held:
            yield linked(held)

    return rows.repartition("unit").sortWithinPartitions("unit").mapInArrow(run, "a long, b long")


def join_up(ids: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links from each member to the smallest one it is connected with.
    ``near(i, rest)`` tells which of the unconnected members ``rest`` are near i."""
    rest = np.arange(1, len(ids))
    least = np.arange(len(ids))
    together, at = [0], 0
    while True:
        if len(rest) and at < len(together):
            found = near(together[at], rest)
            together += rest[found].tolist()
            rest = rest[~found]
            at += 1
            continue
        least[together] = together[int(np.argmin(ids[together]))]
        if not len(rest):
            break
        together, at, rest = [int(rest[0])], 0, rest[1:]
    linked = np.flatnonzero(least != np.arange(len(ids)))
    return ids[linked], ids[least[linked]]


def link_by_sketch(like: Likeness) -> Linker:
    def link(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = np.asarray(rows["id"]), np.asarray(rows["n_shingles"])
        own = np.frombuffer(b"".join(rows["registers"].to_pylist()), dtype=np.uint16).reshape(len(ids), BUCKETS)
        # The largest correction within the group: sizes of candidates are alike.
        chance = accidental(float(sizes.max()), float(sizes.max()))
        least = (chance + like.least_estimate * (1 - chance)) * BUCKETS

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            return (own[rest] == own[i]).sum(axis=1) >= least

        return join_up(ids, near)

    return link


def link_by_sets(like: Likeness) -> Linker:
    def link(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = np.asarray(rows["id"])
        sets, offsets = shingle_sets(rows["text"].combine_chunks(), like.words)
        sizes = np.diff(offsets)
        _, local = np.unique(sets, return_inverse=True)
        index: dict[str, np.ndarray] = {}

        def build(rest: np.ndarray) -> None:
            """Inverted index of the members still to be connected."""
            shingles = local[span_indices(offsets[rest], sizes[rest])]
            order = np.argsort(shingles, kind="stable")
            index["member"] = np.repeat(rest, sizes[rest])[order]
            index["starts"] = offsets_of(np.bincount(shingles, minlength=int(local.max()) + 1))
            index["held"] = len(rest)

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            if not index or 2 * len(rest) < index["held"]:
                build(rest)
            own, starts = local[offsets[i] : offsets[i + 1]], index["starts"]
            hits = index["member"][span_indices(starts[own], starts[own + 1] - starts[own])]
            common = np.bincount(hits, minlength=len(ids))[rest]
            return 100 * common >= like.percent * (sizes[i] + sizes[rest] - common)

        return join_up(ids, near)

    return link


def duplicate_classes(docs: DataFrame, like: Likeness = Likeness(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Returns ``id_col``, ``n_shingles`` and ``component_id``: the smallest id that
    can be reached by links.  Documents without words are linked with nothing.
    Rows are told apart by their id (long); those without one get no component
    and link nothing.  An empty table gives no rows.  Other columns are not read.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = durable(sketch(source, like))
    classes = durable(
        sketches.where("n_shingles > 0 and id is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"))
    )

    width = 2 * like.band
    bands = [F.xxhash64(F.lit(i), F.substring("registers", 1 + i * width, width)) for i in range(BUCKETS // like.band)]
    meetings = classes.where("registers is not null").select(F.explode(F.array(*bands)).alias("group"), "id", F.lit(1).alias("weight"))
    found = connected(meetings, SKETCHES_PER_BLOCK, classes.select("id", "n_shingles", "registers"), link_by_sketch(like))

    everyone = found.union(found.select("component", "component").distinct()).toDF("id", "group")
    candidates = everyone.join(classes.select("id", F.col("n_shingles").alias("weight")), "id")
    linked = connected(candidates, SHINGLES_PER_BLOCK, source, link_by_sets(like)).withColumnRenamed("node", "id")

    final = classes.select("set_a", "set_b", "id").join(linked, "id", "left")
    final = final.select("set_a", "set_b", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (
        sketches.select("id", "n_shingles", "set_a", "set_b")
        .join(final, ["set_a", "set_b"], "left")
        .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, like: Likeness = Likeness(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the
    smallest id, or any one if none has an id.  Ids may repeat; rows without words
    stay."""
    # Rows get numbers of their own, which must be the same at each reading.
    spark = docs.sparkSession
    folder = f"{new_workspace(spark, 'numbered')}/rows"
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    docs.select(F.monotonically_increasing_id().alias("row"), whole).write.parquet(folder)
    rows = spark.read.parquet(folder)
    found = duplicate_classes(rows.select("row", F.col(f"doc.`{text_col}`").alias("text")), like, "row", "text")
    ids = rows.select("row", F.col(f"doc.`{id_col}`").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")
    kept = found.join(ids, "row").groupBy("component_id").agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their runs of three words."""
    found = duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"), Likeness(words=3, percent=85))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))

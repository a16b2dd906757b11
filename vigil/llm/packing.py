"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths, what attention within documents costs).  Pieces go in
by descending length, each into the open sequence that fits it under *every*
capacity and is best by the rule:

* ``norm``: the smallest weighted norm of what would be left (tightest fit);
* ``dot``: the largest weighted dot product of the piece and what is left
  (pieces go where the capacities they use are still free).

Each partition packs its own documents, buffer by buffer, with the sequences
left open passed on.  So nothing is shuffled, and a lost task repeats its part
alone.  Of a sequence left open only its number and what is left are held.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.arrow_text import offsets_of, slices, span_indices
from vigil.llm.bpe import default_vocabulary, load

BUFFER_TOKENS = 6_000_000
PACKED = "piece int, start long, length long, token_ids binary, sequence_id long, offset long"


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each limit counts in the choice.  A
    piece that costs more attention than ``attention`` has a sequence to itself."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3)
    rule: str = "norm"

    def __post_init__(self):
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"rule must be norm or dot, not {self.rule!r}")
        if min(self.tokens, self.documents, self.attention) < 1:
            raise ValueError("a sequence must be able to hold a token")


class OpenSequences:
    """Sequences with room left, by the tokens, documents and attention left.

    The search for the best one begins where the tokens fit best, and ends where
    they alone make every other sequence worse.
    """

    def __init__(self, capacity: Capacity, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        full = (capacity.tokens, capacity.documents, capacity.attention)
        self.scale = [weight / limit**2 for weight, limit in zip(capacity.weights, full)]
        # For each number of tokens and of documents left: attention left and id, in order.
        self.rooms: list[dict[int, list[tuple[int, int]]]] = [{} for _ in range(capacity.tokens + 1)]
        self.filled = 0  # bit t is set if a sequence has t tokens left

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset for a piece of ``length`` tokens."""
        cost = length * length
        found = (self._tightest if self.capacity.rule == "norm" else self._roomiest)(length, cost)
        if found:
            tokens, documents, at = found
            attention, sequence = self._take(tokens, documents, at)
        else:
            tokens, documents, attention = self.capacity.tokens, self.capacity.documents, self.capacity.attention
            sequence = self.next_id
            self.next_id += 1
        if tokens > length and documents > 1 and attention > cost:
            insort(self.rooms[tokens - length].setdefault(documents - 1, []), (attention - cost, sequence))
            self.filled |= 1 << tokens - length
        return sequence, self.capacity.tokens - tokens

    def _take(self, tokens: int, documents: int, at: int) -> tuple[int, int]:
        room = self.rooms[tokens]
        found = room[documents].pop(at)
        if not room[documents]:
            del room[documents]
            if not room:
                self.filled ^= 1 << tokens
        return found

    def _tightest(self, length: int, cost: int) -> tuple[int, int, int] | None:
        """Where least is left, as a weighted norm."""
        by_tokens, by_documents, by_attention = self.scale
        best, least = None, float("inf")
        left = self.filled >> length
        tokens = length - 1
        while left:
            step = (left & -left).bit_length()
            tokens, left = tokens + step, left >> step
            rest = by_tokens * (tokens - length) ** 2
            if rest >= least:
                break
            for documents, room in self.rooms[tokens].items():
                at = bisect_left(room, (cost, -1))
                if at < len(room):
                    norm = rest + by_documents * (documents - 1) ** 2 + by_attention * (room[at][0] - cost) ** 2
                    if norm < least:
                        best, least = (tokens, documents, at), norm
        return best

    def _roomiest(self, length: int, cost: int) -> tuple[int, int, int] | None:
        """Where what is left has the largest weighted product with the piece."""
        by_tokens, by_documents, by_attention = self.scale
        most_of_others = by_documents * self.capacity.documents + by_attention * self.capacity.attention * cost
        best, largest = None, -1.0
        left = self.filled >> length << length
        while left:
            tokens = left.bit_length() - 1
            left ^= 1 << tokens
            product = by_tokens * tokens * length
            if product + most_of_others <= largest:
                break
            for documents, room in self.rooms[tokens].items():
                attention = room[-1][0]
                value = product + by_documents * documents + by_attention * attention * cost
                if attention >= cost and value > largest:
                    best, largest = (tokens, documents, len(room) - 1), value
        return best


def cut(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of at most ``size`` tokens: document, number, start and length."""
    pieces = np.maximum(-(-lengths // size), 1)
    owner = np.repeat(np.arange(len(lengths)), pieces)
    number = span_indices(np.zeros(len(lengths), dtype=np.int64), pieces)
    start = number * size
    return owner, number, start, np.minimum(lengths[owner] - start, size)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    capacity: Capacity = Capacity(),
    separator: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every token of every document, placed in a sequence.

    A document is its tokens and then ``separator``; one longer than a sequence
    is cut into full pieces and a rest.  Returns one row for each piece:
    ``id_col``, ``piece`` (from 0), ``start`` (tokens of the document before
    it), ``length``, ``token_ids`` (unsigned little-endian 32-bit),
    ``sequence_id`` and ``offset`` (place in the sequence, without gaps).
    A null or empty text is a document of the separator alone.  Repeated rows are
    packed as often as they occur.  Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, open_sequences = load(vocabulary), OpenSequences(capacity, TaskContext.get().partitionId() << 40)
        names: list[pa.Array] = []
        held: list[np.ndarray] = []
        sizes: list[np.ndarray] = []

        def pack() -> Iterator[pa.RecordBatch]:
            ids, lengths = np.concatenate(held), np.concatenate(sizes)
            name = pa.chunked_array(names).combine_chunks()
            owner, number, start, length = cut(lengths, capacity.tokens)
            sequence, offset = np.empty(len(owner), dtype=np.int64), np.empty(len(owner), dtype=np.int64)
            for i in np.argsort(-length, kind="stable").tolist():
                sequence[i], offset[i] = open_sequences.place(int(length[i]))
            ends = offsets_of(length) * 4  # pieces follow each other in the buffer
            data = pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            columns = [name.take(pa.array(owner)), pa.array(number.astype(np.int32)), start, length, data, sequence, offset]
            rows = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "piece", "start", "length", "token_ids", "sequence_id", "offset"])
            yield from (rows.slice(i, 4096) for i in range(0, len(owner), 4096))
            names.clear(), held.clear(), sizes.clear()

        waiting = 0
        for rows in slices(batches, "text"):
            ids, offsets = bpe.encode(rows.column("text"))
            names.append(rows.column("id"))
            held.append(np.insert(ids, offsets[1:], separator))
            sizes.append(np.diff(offsets) + 1)
            waiting += len(held[-1])
            if waiting >= BUFFER_TOKENS:
                yield from pack()
                waiting = 0
        if held:
            yield from pack()

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    packed = source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, {PACKED}")
    return packed.withColumnRenamed("id", id_col)


def packed_pieces(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    packed = pack_documents(docs, vocabulary or default_vocabulary())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")

"""Fill-in-the-middle training texts.

A text is cut at two places into prefix, middle and suffix, which are put in
another order, so that a model learns to write what stands between two parts.
Cuts fall between units (a run of letters, or any other character), so no word
is torn apart.

The texts of a batch lie one after another in fixed blocks.  A Fenwick tree over
the blocks counts units and code points; going down the tree leads to the block
of a cut, and only that block is searched for the exact place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.arrow_text import slices, value_offsets

BLOCK_BYTES = 512
SLICE_BYTES = 2 << 20
LETTER = np.zeros(256, dtype=bool)
LETTER[ord("A") : ord("Z") + 1] = LETTER[ord("a") : ord("z") + 1] = True


@dataclass(frozen=True)
class Template:
    """Marks before each part, and which texts take which form: ``plain_percent``
    stay as they are, ``spm_percent`` of the others begin with the suffix, and the
    rest with the prefix.  ``seed`` changes all choices."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    plain_percent: int = 10
    spm_percent: int = 20
    seed: int = 1

    def __post_init__(self):
        marks = (self.prefix, self.suffix, self.middle)
        # Else text beside a mark could complete another one, and parts would not be found again.
        overlap = any(b.startswith(a[i:]) for a in marks for b in marks for i in range(1, len(a)))
        if overlap or not all(marks) or any(a in b for a, b in permutations(marks, 2)):
            raise ValueError("marks must not be empty, contain or overlap each other")


class BlockCounts:
    """Units and code points of UTF-8 ``data`` by place; texts begin at ``starts``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        blocks = len(data) // BLOCK_BYTES + 1
        begins = np.zeros((2, blocks * BLOCK_BYTES), dtype=bool)
        units, points = begins[0, : len(data)], begins[1, : len(data)]
        letter = LETTER[data]
        points[:] = (data & 0xC0) != 0x80
        units[:] = points
        units[1:] &= ~(letter[1:] & letter[:-1])
        units[starts[starts < len(data)]] = True
        self.begins = begins.reshape(2, blocks, BLOCK_BYTES)
        # Node i of the tree holds the sum of the i & -i blocks up to the i-th.
        sums = np.zeros((2, blocks + 1), dtype=np.int64)
        np.cumsum(self.begins.sum(axis=2), axis=1, out=sums[:, 1:])
        node = np.arange(blocks + 1)
        self.tree = sums - sums[:, node - (node & -node)]

    def before(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Units and code points that begin before each byte of ``place``."""
        block, inside = place // BLOCK_BYTES, place % BLOCK_BYTES
        counts = (self.begins[:, block] & (np.arange(BLOCK_BYTES) < inside[:, None])).sum(axis=2)
        while block.any():
            counts += self.tree[:, block]  # node 0 is empty
            block = block & (block - 1)
        return counts[0], counts[1]

    def find(self, unit: np.ndarray) -> np.ndarray:
        """The byte at which each unit (counted from 0 over all texts) begins."""
        block, left = np.zeros_like(unit), unit.copy()
        last = self.tree.shape[1] - 1
        step = 1 << last.bit_length()
        while step := step >> 1:
            ahead = np.minimum(block + step, last)
            passed = (block + step <= last) & (self.tree[0, ahead] <= left)
            left -= np.where(passed, self.tree[0, ahead], 0)
            block = np.where(passed, ahead, block)
        reached = np.cumsum(self.begins[0, block], axis=1, dtype=np.int32) > left[:, None]
        return block * BLOCK_BYTES + reached.argmax(axis=1)


def rearrange(texts: pa.Array, draws: np.ndarray, template: Template) -> pa.RecordBatch:
    """The form of each text, as ``fill_in_middle`` returns it.  ``draws`` holds four
    random numbers for each text: two for the cuts, two for the form."""
    texts = pc.fill_null(texts, "")
    ends = value_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    counts = BlockCounts(data, ends[:-1])
    units, points = counts.before(ends)
    n = np.diff(units)

    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    inside = cuts < n[:, None]
    places = np.repeat(ends[1:, None], 2, axis=1)
    places[inside] = counts.find((units[:-1, None] + cuts)[inside])
    cut_points = counts.before(places.ravel())[1].reshape(-1, 2)

    marked = pc.match_substring_regex(texts, "|".join(map(re.escape, (template.prefix, template.suffix, template.middle))))
    plain = (n == 0) | np.asarray(marked) | (draws[:, 2] % 100 >= 100 - template.plain_percent)
    form = np.where(plain, "plain", np.where(draws[:, 3] % 100 < template.spm_percent, "spm", "psm"))

    raw, marks = data.tobytes(), [m.encode() for m in (template.prefix, template.suffix, template.middle)]
    out = []
    for kind, start, a, b, end in zip(form.tolist(), ends[:-1].tolist(), *places.T.tolist(), ends[1:].tolist()):
        prefix, middle, suffix = marks[0] + raw[start:a], marks[2] + raw[a:b], marks[1] + raw[b:end]
        out.append(raw[start:end] if kind == "plain" else prefix + suffix + middle if kind == "psm" else suffix + prefix + middle)
    columns = [
        pa.array(n),
        pa.array(form.tolist(), type=pa.string()),
        pa.array(cut_points[:, 0] - points[:-1], mask=plain),
        pa.array(cut_points[:, 1] - cut_points[:, 0], mask=plain),
        pa.array(out, type=pa.binary()).cast(pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["n_units", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, template: Template = Template(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text in its form for training.

    Returns ``id_col``, ``n_units``, ``form`` (``plain``, ``psm``: prefix, suffix,
    middle, or ``spm``: suffix, prefix, middle), ``prefix_chars`` and
    ``middle_chars`` (code points; null if plain) and ``output``.  Choices depend on
    the id alone, so equal ids are cut by the same numbers; a null id counts as an
    empty one.  Empty and null texts, and those that hold a mark, stay plain.
    Other columns are not read; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text", SLICE_BYTES):
            draws = np.frombuffer(b"".join(rows.column("draws").to_pylist()), dtype=">u4").reshape(-1, 4).astype(np.int64)
            found = rearrange(rows.column("text"), draws, template)
            yield pa.RecordBatch.from_arrays([rows.column("id"), *found.columns], ["id", *found.schema.names])

    name = F.concat(F.lit(f"{template.seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    draws = F.unhex(F.substring(F.sha2(name, 256), 1, 32))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), draws.alias("draws"))
    columns = "n_units long, form string, prefix_chars long, middle_chars long, output string"
    found = source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, {columns}")
    return found.withColumnRenamed("id", id_col)


def restored(output: Column, form: Column, template: Template = Template()) -> Column:
    """The original text of an ``output`` of the given ``form``."""
    marks = "|".join(f"\\Q{m}\\E" for m in (template.prefix, template.suffix, template.middle))
    parts = F.split(output, marks)  # nothing stands before the first mark
    in_order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(in_order)


def fill_in_middle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document, before and after restoring it."""
    found = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )

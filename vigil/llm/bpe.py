"""Byte-pair encoding without a merge loop, and table-driven decoding.

A word's encoding is the one split into tokens in which every two neighbours
are *compatible*: merging the text of both would never have joined symbols
across their boundary.  So the encoder takes the longest token at each place,
found by an Aho-Corasick automaton, and only where a pair is incompatible goes
back to shorter tokens.  The work is linear in the text.

Decoding copies each token's text out of one buffer by an offset table.

Works with vocabulary files of the ``tokenizers`` library that describe a BPE
with byte symbols, a word-end suffix, NFC and lower-casing.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigil.llm.arrow_text import offsets_of, slices, span_indices

VOCABULARY_FILE = "word_bpe_49k.json"

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# White space for the splitting of texts into words: Unicode's White_Space.
SPACE = "\t-\r \x85\xa0  -     　"
WORDS = regex.compile(f"[^{SPACE}]+")
# Control characters that Arrow takes for white space, but the vocabulary does not.
NOT_SPACE = "[\x1c-\x1f]"

LATIN_END = "\u0250"

WORD_END = "\n"  # stands for the word-end suffix; never occurs inside a word
NEVER = 1 << 40
MATCH = [("end", np.int64), ("token", np.int32)]
PAIR_CACHE = 200_000
WORD_CACHE_BYTES = 32 << 20
GATHER_TOKENS = 1 << 19


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary:
    itself for the visible Latin-1 ones, the rest from U+0100 on in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Bpe:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.rules = Tokenizer.from_file(path)
        self.symbols = symbols = byte_symbols()

        names = [""] * size
        self.text = [""] * size  # a token's bytes as Latin-1, with WORD_END for the suffix
        for name, i in vocab.items():
            names[i] = name
            body = name.removesuffix(suffix)
            self.text[i] = bytes(symbols[c] for c in body).decode("latin-1") + (WORD_END if body != name else "")
        for name, i in self.special.items():
            names[i] = name
            self.text[i] = name + WORD_END
        self.length = np.array([len(t) for t in self.text], dtype=np.int32)

        # How each token was made: its rank, and its left and right part.
        self.rank, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        self.merge_rank: dict[int, int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            i, x, y = vocab[a + b], vocab[a], vocab[b]
            self.rank[i], self.left[i], self.right[i] = rank, x, y
            self.merge_rank[x << 20 | y] = rank

        self.automaton = ahocorasick.Automaton()
        by_text = {}
        for i, text in enumerate(self.text):
            if text and WORD_END not in text[:-1] and text != WORD_END:
                self.automaton.add_word(text, i)
                by_text[text] = i
        self.automaton.make_automaton()
        # The longest token that begins a token and is shorter.
        self.shorter = np.array(
            [next((by_text[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in by_text), -1) for t in self.text], dtype=np.int32
        )
        self.pairs: dict[int, bool] = {}
        self._forget()

        spaced = [(n + " ").encode() for n in names]
        self.decode_bytes = np.frombuffer(b"".join(spaced), dtype=np.uint8)
        self.decode_offsets = offsets_of(np.array([len(s) for s in spaced]))

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging the text of ``a`` and ``b`` keeps them apart.

        Undoes the merges inside both, latest first.  Each pair of symbols
        that ever touch at the boundary must have no merge, or one that comes
        after one of them was already taken up on its own side.  Equal merges
        run from left to right.
        """
        rank, a_taken, b_taken = self.rank, NEVER, NEVER
        while True:
            joined = self.merge_rank.get(a << 20 | b)
            if joined is not None and joined < a_taken and joined <= b_taken:
                return False
            if rank[a] > rank[b]:
                a_taken, a = rank[a], self.right[a]
            elif rank[b] >= 0:
                b_taken, b = rank[b], self.left[b]
            else:
                return True

    def _compatible_pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys, where = np.unique(first.astype(np.int64) << 20 | second, return_inverse=True)
        if len(self.pairs) > PAIR_CACHE:
            self.pairs.clear()
        known, verdicts = self.pairs, np.empty(len(keys), dtype=bool)
        for n, key in enumerate(keys.tolist()):
            fits = known.get(key)
            if fits is None:
                fits = known[key] = self.compatible(key >> 20, key & 0xFFFFF)
            verdicts[n] = fits
        return verdicts[where]

    def backtrack(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the pieces ``data[start:end]`` and the places where they
        begin, trying the longest token first.  All pieces advance together.

        A place from which no split reaches the end is left for good, because
        the tokens before a place are the same in every attempt.
        """
        size = len(data) + 1
        found = np.fromiter(self.automaton.iter(data.decode("latin-1")), dtype=MATCH)
        longest = np.full(size, -1, dtype=np.int32)
        # Matches come in the order of their ends: the last one is the longest.
        longest[found["end"] + 1 - self.length[found["token"]]] = found["token"]
        dead = np.zeros(size, dtype=bool)
        before = np.full(size, -1, dtype=np.int32)  # the token that ends at a place

        at, goal = starts.copy(), ends
        token = longest[at]
        while len(at):
            stuck = token < 0
            if stuck.any():
                back = at[stuck]
                dead[back] = True
                last = before[back]
                at[stuck] = back - self.length[last]
                token[stuck] = self.shorter[last]
            live = np.flatnonzero(token >= 0)
            here, tried = at[live], token[live]
            end, previous = here + self.length[tried], before[here]
            fits = ~dead[end]
            ask = np.flatnonzero(fits & (previous >= 0))
            fits[ask] = self._compatible_pairs(previous[ask], tried[ask])
            token[live] = self.shorter[tried]
            taken, place = live[fits], end[fits]
            before[place] = tried[fits]
            at[taken] = place
            token[taken] = longest[place]
            going = at < goal
            at, goal, token = at[going], goal[going], token[going]

        begins = np.full(size, -1, dtype=np.int32)
        at, first = ends, starts
        while len(at):
            last = before[at]
            at = at - self.length[last]
            begins[at] = last
            going = at > first
            at, first = at[going], first[going]
        places = np.flatnonzero(begins >= 0)
        return begins[places], places

    def encode_pieces(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of pieces that each end in WORD_END, and their number by piece."""
        found = np.fromiter(self.automaton.iter_long(data.decode("latin-1")), dtype=MATCH)
        ends, tokens = found["end"], found["token"]
        last = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == ord(WORD_END))
        sizes = np.diff(last, prepend=-1)
        piece = np.searchsorted(last, ends)
        wrong = np.bincount(piece, weights=self.length[tokens], minlength=len(last)) != sizes
        inner = np.flatnonzero(piece[1:] == piece[:-1])
        wrong[piece[inner[~self._compatible_pairs(tokens[inner], tokens[inner + 1])]]] = True

        again = np.flatnonzero(wrong)
        if len(again):
            kept = ~wrong[piece]
            edges = offsets_of(sizes[again] + 1)  # a blank after each piece keeps their ends apart
            cut = np.full(edges[-1], ord(" "), dtype=np.uint8)
            cut[span_indices(edges[:-1], sizes[again])] = np.frombuffer(data, dtype=np.uint8)[
                span_indices(last[again] + 1 - sizes[again], sizes[again])
            ]
            redone, places = self.backtrack(cut.tobytes(), edges[:-1], edges[1:] - 1)
            owner = again[np.searchsorted(edges, places, side="right") - 1]
            order = np.argsort(np.concatenate([piece[kept], owner]), kind="stable")
            tokens = np.concatenate([tokens[kept], redone])[order]
            piece = np.concatenate([piece[kept], owner])
        return tokens, np.bincount(piece, minlength=len(last))

    def pieces(self, word: str) -> list[str]:
        """The pieces of a word that are encoded one by one."""
        if "<|" in word:
            parts = self.special_split.split(word)
            if len(parts) > 1:
                return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self.pieces(part) if part else [])]
        if max(word, default="") < LATIN_END:
            return PIECES.findall(word.replace("\u0130", "i\u0307").lower())
        # Other scripts: the vocabulary file's own rules, as Unicode versions differ.
        normal = self.rules.normalizer.normalize_str(word)
        return [bytes(self.symbols[c] for c in p).decode() for p, _ in self.rules.pre_tokenizer.pre_tokenize_str(normal)]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all words in some order, and where each word's begin
        and how many they are."""
        starts, counts = np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=np.int64)
        simple = pc.ascii_is_alpha(words)
        plain, other = np.flatnonzero(simple), np.flatnonzero(pc.invert(simple))
        split = list(map(self.pieces, words.take(pa.array(other)).to_pylist()))
        per_word = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
        flat = [p for s in split for p in s]
        lowered = pc.ascii_lower(words.filter(simple)).to_pylist()
        if not flat and not lowered:
            return np.empty(0, dtype=np.int32), starts, counts
        tokens, by_piece = self.encode_pieces((WORD_END.join(lowered + flat) + WORD_END).encode())
        edges = offsets_of(by_piece)
        starts[plain], counts[plain] = edges[: len(plain)], by_piece[: len(plain)]
        firsts = len(plain) + offsets_of(per_word)
        starts[other], counts[other] = edges[firsts[:-1]], np.diff(edges[firsts])
        return tokens, starts, counts

    def _forget(self) -> None:
        self.words = pa.array([], type=pa.string())
        self.word_tokens = np.empty(0, dtype=np.int32)
        self.word_starts, self.word_counts = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encodes the words not seen lately; returns where each word is kept."""
        if self.words.nbytes + self.word_tokens.nbytes + 2 * self.word_starts.nbytes > WORD_CACHE_BYTES:
            self._forget()
        place = pc.index_in(words, value_set=self.words)
        fresh = np.asarray(pc.is_null(place))
        where = np.asarray(pc.fill_null(place, 0)).astype(np.int64)
        where[fresh] = len(self.words) + np.arange(int(fresh.sum()))
        new = words.filter(pa.array(fresh))
        tokens, starts, counts = self.encode_words(new)
        self.word_starts = np.concatenate([self.word_starts, starts + len(self.word_tokens)])
        self.word_counts = np.concatenate([self.word_counts, counts])
        self.word_tokens = np.concatenate([self.word_tokens, tokens])
        self.words = pa.concat_arrays([self.words, new])
        return where

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of whole texts, one after another, and their offsets by
        text.  A null is an empty text."""
        texts = pc.fill_null(texts, "")
        if pc.any(pc.match_substring_regex(texts, NOT_SPACE)).as_py():
            words = pa.array([WORDS.findall(t) for t in texts.to_pylist()], type=pa.list_(pa.string()))
        else:
            words = pc.utf8_split_whitespace(texts)
        per_text = np.asarray(pc.list_value_length(words), dtype=np.int64)
        coded = words.flatten().dictionary_encode()
        which = self._remember(coded.dictionary)[np.asarray(coded.indices)]
        lengths = self.word_counts[which]
        ids = self.word_tokens[span_indices(self.word_starts[which], lengths)]
        return ids, offsets_of(lengths)[offsets_of(per_text)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The tokens of each text joined by a space."""
        lengths = np.diff(self.decode_offsets)[ids]
        full = offsets[1:] > offsets[:-1]
        lengths[offsets[1:][full] - 1] -= 1  # no space after the last one
        parts = [
            self.decode_bytes[span_indices(self.decode_offsets[ids[i : i + GATHER_TOKENS]], lengths[i : i + GATHER_TOKENS])]
            for i in range(0, len(ids), GATHER_TOKENS)
        ]
        data = np.concatenate(parts) if parts else np.empty(0, dtype=np.uint8)
        ends = offsets_of(lengths)[offsets]
        return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)]).cast(pa.string())


@lru_cache(maxsize=2)
def load(path: str) -> Bpe:
    """The vocabulary at ``path``, built once in each Python process."""
    return Bpe(path)


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of each text and what they decode to.

    Returns ``id_col``, ``token_ids`` array<int> and ``decoded`` string, one row
    for each row of ``docs``; its other columns are not read.  A null text is an
    empty one: no tokens, empty decoded text.  Repeated rows and ids are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary)
        for rows in slices(batches, "text"):
            ids, offsets = bpe.encode(rows.column("text"))
            tokens = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([rows.column("id"), tokens, bpe.decode(ids, offsets)], ["id", "token_ids", "decoded"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {id_type}, token_ids array<int>, decoded string").withColumnRenamed("id", id_col)


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digests of each document's tokens and of the text they decode to."""
    coded = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary or default_vocabulary())
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

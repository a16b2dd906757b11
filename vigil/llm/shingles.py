"""Word and shingle hashes of whole Arrow text columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from vigil.llm.arrow_text import offsets_of


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts and their offsets by text.  Words end
    at ASCII white space; A-Z count as a-z; a null text has none."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    per_text = np.asarray(pc.list_value_length(words), dtype=np.int64)
    flat = words.flatten()
    full = np.asarray(pc.binary_length(flat)) > 0
    coded = flat.dictionary_encode()
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), dtype=np.uint64, count=len(coded.dictionary))
    return own[np.asarray(coded.indices)[full]], offsets_of(full)[offsets_of(per_text)]


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words, and their
    offsets by text.  A shorter text with words is one run."""
    hashes, offsets = word_hashes(texts)
    if not len(hashes):
        return np.empty(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    runs = np.zeros(len(hashes), dtype=np.uint64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    for i in range(words):
        runs[: len(hashes) - i] = runs[: len(hashes) - i] * factor + hashes[i:]
    counts = np.diff(offsets)
    parts = []
    for start, n in zip(offsets[:-1].tolist(), counts.tolist()):
        if n >= words:
            own = runs[start : start + n - words + 1]
        elif n:
            own = np.zeros(1, dtype=np.uint64) + np.uint64(n)
            for i in range(n):
                own = own * factor + hashes[start + i]
        else:
            own = runs[:0]
        own = np.sort(own)
        parts.append(own[np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))] if len(own) else own)
    return mix(np.concatenate(parts)), offsets_of(np.array([len(p) for p in parts]))

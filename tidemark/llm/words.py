"""Words and word shingles of many texts at once, as Arrow and NumPy arrays.

A word is a longest run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into row ranges of about max_bytes of text, so that memory stays
    bounded whatever the row lengths; a longer text forms a range of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


class Words(NamedTuple):
    values: pa.Array  # the distinct words
    codes: np.ndarray  # each word's place in values, in text order
    offsets: np.ndarray  # where each text's words begin in codes, and their total


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """All words of the texts; null texts have none. `lower` changes A-Z to a-z first."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = lists.flatten().dictionary_encode()
    codes = flat.indices.to_numpy()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    empty = pc.index(flat.dictionary, pa.scalar("", flat.dictionary.type)).as_py()
    if empty >= 0:
        keep = codes != empty
        offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
        codes = codes[keep]
    return Words(flat.dictionary, codes, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers one to one, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A stable 64-bit hash for every word, in text order."""
    if not len(words.codes):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(words.values.to_numpy(zero_copy_only=False), categorize=False)[words.codes]


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """For each text its distinct hashed shingles of `width` lower-cased words, ascending.

    A text with fewer words has its whole word sequence as its only shingle; a text
    without words has none.
    """
    words = split_words(texts, lower=True)
    hashes = np.concatenate([word_hashes(words), np.zeros(width, np.uint64)])
    sets = []
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    for i in range(0, len(words.offsets) - 1):
        start, end = words.offsets[i], words.offsets[i + 1]
        n = end - start
        if n == 0:
            sets.append(np.zeros(0, np.uint64))
            continue
        own = hashes[start:end] if n >= width else np.concatenate([hashes[start:end], np.full(width - n, 1, np.uint64)])
        count = len(own) - width + 1
        rolled = own[:count].copy()
        for k in range(1, width):
            rolled = mix(rolled * multiplier + own[k : k + count])
        rolled.sort()
        sets.append(rolled[np.concatenate([[True], rolled[1:] != rolled[:-1]])])
    return sets

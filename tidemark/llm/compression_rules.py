"""Quality rules on word counts, repetition and zstandard compression ratios.

Text that repeats itself compresses too well, and random characters or encoded data hardly
at all. Ratios depend on length, since short texts offer less to learn from, so each length
has its own band. A text must lie within its band as a whole, and so must four fifths of its
chunks of CHUNK_BYTES: one bad part of a long document does not hide behind the good ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from tidemark.llm.tables import keeps_column_names
from tidemark.llm.words import split_words, text_slices

# Least number of bytes, and the lowest and highest compressed share accepted from there on.
# The highest lie between prose in a dozen languages and random letters and digits in words,
# which compress a little better than base64.
BANDS = [
    (0, 0.00, 9.00),
    (128, 0.35, 1.00),
    (256, 0.35, 0.86),
    (350, 0.35, 0.81),
    (512, 0.28, 0.78),
    (700, 0.28, 0.76),
    (1024, 0.28, 0.74),
    (1536, 0.28, 0.73),
    (2048, 0.22, 0.71),
    (3072, 0.22, 0.66),
    (4096, 0.22, 0.64),
    (8192, 0.16, 0.62),
]
CHUNK_BYTES = 4096
BAD_CHUNKS = 0.2
LEVEL = 3
WORD_WINDOW = 3
MIN_WORDS = 50
MAX_REPEATED = 50  # percent of the words
COLUMNS = [
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()), ("compressed_share", pa.float64()),
    ("bad_chunks", pa.float64()), ("kept", pa.bool_()),
]


def in_band(size: int, compressed: int) -> bool:
    """Whether a text of `size` bytes may compress to `compressed` bytes."""
    low, high = next((low, high) for least, low, high in reversed(BANDS) if size >= least)
    return low * size <= compressed <= high * size


def _repeated_words(codes: np.ndarray) -> int:
    """Words inside a window of WORD_WINDOW words that occurs at least twice."""
    if len(codes) <= WORD_WINDOW:
        return 0
    _, local = np.unique(codes, return_inverse=True)
    windows = local[: len(local) - WORD_WINDOW + 1].astype(np.int64)
    for k in range(1, WORD_WINDOW):
        joined = (windows << 32) | local[k : len(local) - WORD_WINDOW + 1 + k]
        _, windows, counts = np.unique(joined, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(counts[windows] > 1)
    covered = np.zeros(len(codes), bool)
    for k in range(WORD_WINDOW):
        covered[repeated + k] = True
    return int(covered.sum())


def _duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    lines = pc.split_pattern(texts, "\n")
    flat = lines.flatten().dictionary_encode()
    offsets = lines.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    filled = pc.not_equal(pc.ascii_trim_whitespace(flat.dictionary), "").to_numpy(zero_copy_only=False)
    codes = flat.indices.to_numpy()
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keep = filled[codes] if len(codes) else np.zeros(0, bool)
    lines_of = np.bincount(text[keep], minlength=len(texts))
    distinct = np.unique((text[keep] << 32) | codes[keep]) >> 32
    return lines_of - np.bincount(distinct, minlength=len(texts))


def _judge(batches, columns):
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    for batch in text_slices(batches, "text"):
        texts = pc.fill_null(batch.column("text"), "")
        words = split_words(texts)
        lengths = pc.utf8_length(words.values).to_numpy()
        chars = np.concatenate([[0], np.cumsum(lengths[words.codes] if len(words.codes) else [], dtype=np.int64)])
        word_chars = np.diff(chars[words.offsets])
        symbols = pc.count_substring_regex(texts, r"[#*$%&|<>]").to_pylist()
        duplicates = _duplicate_lines(texts)
        rows = []
        for i, text in enumerate(texts.to_pylist()):
            data = text.encode()
            n = int(words.offsets[i + 1] - words.offsets[i])
            repeated = _repeated_words(words.codes[words.offsets[i] : words.offsets[i + 1]])
            base_failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED * n
            whole = len(compressor.compress(data))
            chunks = [data[at : at + CHUNK_BYTES] for at in range(0, len(data), CHUNK_BYTES)] if len(data) > CHUNK_BYTES else []
            bad = np.mean([not in_band(len(c), len(compressor.compress(c))) for c in chunks]) if chunks else 0.0
            kept = not base_failed and in_band(len(data), whole) and bad <= BAD_CHUNKS
            share = whole / len(data) if data else None
            rows.append((n, int(word_chars[i]), symbols[i], int(duplicates[i]), repeated, base_failed, share, float(bad), kept))
        results = [pa.array(c, t) for c, (_, t) in zip(zip(*rows), COLUMNS)]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *results], names=[*columns, *(n for n, _ in COLUMNS)])


@keeps_column_names
def judge_quality(documents: DataFrame) -> DataFrame:
    """documents with word and repetition counts, compression figures and the verdict `kept`.

    n_words, word_chars (characters in words), n_symbols (of #*$%&|<>), n_dup_lines (lines
    with a word, equal to an earlier one) and n_repeat_words (words in three-word windows
    found at least twice) describe the whole text. base_failed marks fewer than 50 words or
    more than half of them repeated. kept needs a text that passes this and whose
    compressed_share, and that of at least four fifths of its chunks, lies in the band for its
    length. Null texts count as empty and are not kept; their compressed_share is null.
    Input columns with the names of added ones are replaced.
    """
    added = {name for name, _ in COLUMNS}
    columns = [c for c in documents.columns if c.lower() not in added]
    documents = documents.select(*columns)
    names = {pa.int64(): "long", pa.bool_(): "boolean", pa.float64(): "double"}
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema] + [f"{name} {names[kind]}" for name, kind in COLUMNS]
    )
    return documents.mapInArrow(lambda batches: _judge(batches, columns), schema)

"""Removes passages that an earlier document already holds, by refining suffix buckets.

Suffixes that begin with the same q-gram share a bucket. Sorting every suffix of a corpus
is out of reach, so each window of WINDOW bytes is represented by one of its own q-grams,
the one with the least hash: equal windows choose the same q-gram, and neighbouring
windows mostly share theirs, which leaves about one suffix in twenty. Buckets are then
refined by what stands at later (and earlier) offsets:

1. Suffixes whose windows are all surrounded by equal bytes fall into the same finer
   bucket; all but those of the least doc_id are repeats, with no further comparison.
2. The rest can match only when half of the surrounding bytes agree. Only such suffixes
   are compared further.
3. For these, bucket numbers of 8 bytes are combined to bucket numbers of 16, 32 and
   finally WINDOW bytes. Each step sorts pairs of numbers from the step before and drops
   windows that are alone in their bucket.

A q-gram that very many suffixes begin with would make one huge bucket. Equal windows agree
on the bytes before or after their q-gram, so these suffixes go to two smaller buckets
instead: one for the q-gram with the bytes before it, one for it with the bytes after it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import keeps_column_names, saved
from tidemark.operators.joins import likely_in, with_likely_in
from tidemark.llm.words import mix, text_slices

WINDOW = 50
GRAM = 12
HALF = (WINDOW - GRAM) // 2
ROWS_AT_ONCE = 400_000
# Suffixes, as estimated from one document in SAMPLE, from which on a bucket is split. They are
# counted for GRAM_SLOTS groups of q-grams, however many q-grams there are. The estimate only
# decides how suffixes are dealt, not what is found.
FREQUENT = 32_768
SAMPLE = 16
GRAM_SLOTS = 1 << 26
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
BASE = 0x9E3779B97F4A7C15
# Suffixes are most of what is shuffled, so their numbers share columns, and what neighbouring
# rows have in common comes first, where compression finds it.
#   tag    the text's tag, plus KNOWN for a repeat that needs no comparison
#   key    the bucket (40 bits), then a hash of the bytes before the q-gram (24)
#   around a hash of the bytes of all windows
#   place  a hash of the bytes after the q-gram (24), then the first window (34) and their number (6)
SUFFIXES = "doc_id long, tag int, key long, around long, place long"
KNOWN = 1 << 16
BUCKET_SHIFT = 24
FOUND = "bucket long, doc_id long, tag int, start long, count int, compare boolean"


class _RollingHash:
    """Hashes of any byte range in constant time, from running sums of a polynomial."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        cls = _RollingHash
        if len(cls.powers) < len(data) + 1:
            steps = np.full(len(data) + 1, BASE, np.uint64)
            steps[0] = 1
            cls.powers = np.cumprod(steps)
            steps[1:] = pow(BASE, -1, 1 << 64)
            cls.inverses = np.cumprod(steps)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * cls.powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverses[start])


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each begins."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _least(values: np.ndarray) -> np.ndarray:
    """The least of every run of WINDOW - GRAM + 1 neighbouring values."""
    width, span = WINDOW - GRAM + 1, 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def _top(values: np.ndarray, bits: int) -> np.ndarray:
    """The leading bits of 64-bit hashes."""
    return values >> np.uint64(64 - bits)


def _suffixes(batches, frequent=np.zeros(GRAM_SLOTS // 64, np.uint64)):
    """One row for each run of windows with the same representative q-gram; two rows, for the
    bytes before and after, if the q-gram's bit is set in `frequent`."""
    for batch in text_slices(batches, "text", 2 << 20):
        data, offsets = _bytes(batch.column("text"))
        if len(data) < WINDOW:
            continue
        hashes = _RollingHash(data)
        at = np.arange(len(data) - GRAM + 1)
        bits = np.uint64(len(data).bit_length())
        grams = hashes.of(at, at + GRAM)
        representative = _least((grams >> bits << bits) | at.astype(np.uint64)) & ((np.uint64(1) << bits) - np.uint64(1))
        inside = np.ones(len(representative), bool)
        for start, end in zip(offsets[:-1], offsets[1:]):
            inside[max(start, end - WINDOW + 1) : end] = False
        windows = np.flatnonzero(inside)
        if not len(windows):
            continue
        anchors = representative[windows].astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (windows[1:] != windows[:-1] + 1)]))
        start, anchor, count = windows[new], anchors[new], np.diff(np.append(new, len(windows)))
        document = np.searchsorted(offsets, start, side="right") - 1
        bucket = grams[anchor]
        around = hashes.of(start, start + count + WINDOW - 1)

        first, last = offsets[document], offsets[document + 1]
        own = mix(start.astype(np.uint64) + np.uint64(document[0]) * bucket)  # stands for a half that the text does not have
        left = np.where(anchor - HALF >= first, hashes.of(np.maximum(anchor - HALF, 0), anchor), own)
        end = anchor + GRAM
        right = np.where(end + HALF <= last, hashes.of(end, np.minimum(end + HALF, len(data))), mix(own))
        before, after = _top(left, 24), _top(right, 24)

        doc_id = batch.column("doc_id").to_numpy()[document]
        tag = batch.column("tag").to_numpy()[document].astype(np.int32)
        place = ((start - first) << 6 | count).astype(np.uint64)
        # Repeats within the slice are settled here, so that a passage found in very many
        # documents reaches the shuffle once per slice.
        order = np.lexsort((doc_id, bucket ^ around))
        same = (bucket ^ around)[order]
        heads = np.flatnonzero(np.concatenate([[True], same[1:] != same[:-1]]))
        least = np.empty_like(doc_id)
        least[order] = np.repeat(doc_id[order][heads], np.diff(np.append(heads, len(order))))
        known = doc_id > least
        slot = _top(bucket, 26)
        often = (frequent[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1)
        split = np.flatnonzero((often == 1) & ~known)
        bucket = np.where(known, own, bucket)
        if len(split):
            # A bucket that stands for the bytes on one side as well needs no hash of either.
            other = mix(bucket[split] + mix(right[split]))
            bucket[split] = mix(bucket[split] ^ mix(left[split]))
            before[split] = after[split] = 0
            bucket = np.concatenate([bucket, other])
            before, after, around, doc_id, tag, place, known = (
                np.concatenate([x, x[split]]) for x in (before, after, around, doc_id, tag, place, known)
            )
        key = _top(bucket, 40) << np.uint64(BUCKET_SHIFT) | before
        place |= after << np.uint64(40)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (doc_id, tag + known * np.int32(KNOWN), key.view(np.int64), around.view(np.int64), place.view(np.int64))],
            names=["doc_id", "tag", "key", "around", "place"],
        )


def _by_bucket(batches, column, shift=0, size=lambda batch: batch.num_rows):
    """Tables of whole buckets from batches that are sorted by them. A row's bucket is the
    column without its last `shift` bits."""
    held, total = [], 0
    for batch in batches:
        held.append(batch)
        total += size(batch)
        if total < ROWS_AT_ONCE:
            continue
        table = pa.Table.from_batches(held)
        buckets = table.column(column).to_numpy() >> shift
        cut = int(np.searchsorted(buckets, buckets[-1], side="left"))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
            total = sum(map(size, held))
    if held:
        yield pa.Table.from_batches(held)


def _span_of_group(doc_id: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest doc_id among the rows with the same keys, for each row."""
    order = np.lexsort((doc_id, *keys))
    sorted_id, new = doc_id[order], np.zeros(len(order), bool)
    new[0] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    heads = np.flatnonzero(new)
    sizes = np.diff(np.append(heads, len(order)))
    least, greatest = np.empty_like(doc_id), np.empty_like(doc_id)
    least[order] = np.repeat(sorted_id[heads], sizes)
    greatest[order] = np.repeat(sorted_id[heads + sizes - 1], sizes)
    return least, greatest


def _refine(batches):
    """Repeats that equal surroundings prove, and suffixes that need a closer comparison."""
    for table in _by_bucket(batches, "key", BUCKET_SHIFT):
        doc_id, tag, key, around, place = (table.column(c).to_numpy() for c in ("doc_id", "tag", "key", "around", "place"))
        bucket, known = key >> BUCKET_SHIFT, tag >= KNOWN
        heads = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        sizes = np.diff(np.append(heads, len(bucket)))
        number = np.repeat(np.arange(len(heads), dtype=np.int64), sizes)
        repeat, compare = known.copy(), np.zeros(len(bucket), bool)
        rows = np.flatnonzero((np.repeat(sizes, sizes) > 1) & ~known)
        if len(rows):
            least, _ = _span_of_group(doc_id[rows], around[rows], number[rows])
            repeat[rows] = doc_id[rows] > least
            rows = rows[~repeat[rows]]
            for half in (key & 0xFFFFFF, place >> 40 & 0xFFFFFF) if len(rows) else ():
                least, greatest = _span_of_group(doc_id[rows], number[rows] << 24 | half[rows])
                compare[rows] |= least != greatest
        found = np.flatnonzero(repeat | compare)
        start, count = place >> 6 & (1 << 34) - 1, (place & 63).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[found]) for x in (bucket, doc_id, tag & KNOWN - 1, start, count, compare)],
            names=["bucket", "doc_id", "tag", "start", "count", "compare"],
        )


def _surroundings(batches):
    """The bytes of all windows of each suffix that needs comparing."""
    for batch in text_slices(batches, "text"):
        rows = []
        for doc_id, tag, text, suffixes in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "tag", "text", "suffixes"))):
            data = text.encode()
            for s in suffixes:
                rows.append((s["bucket"], doc_id, tag, s["start"], data[s["start"] : s["start"] + s["count"] + WINDOW - 1]))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()))],
                names=["bucket", "doc_id", "tag", "start", "data"],
            )


def _compare(batches):
    """Runs of windows that also occur under a smaller doc_id."""
    for table in _by_bucket(batches, "bucket", size=lambda batch: batch.num_rows * 16):
        table = table.combine_chunks()
        doc_id, tag, begin = (table.column(c).to_numpy() for c in ("doc_id", "tag", "start"))
        data, offsets = _bytes(table.column("data").combine_chunks())
        lengths = np.diff(offsets)
        row = np.repeat(np.arange(len(lengths)), lengths - WINDOW + 1)
        step = np.arange(len(row)) - np.repeat(np.cumsum(lengths - WINDOW + 1) - (lengths - WINDOW + 1), lengths - WINDOW + 1)
        at = offsets[row] + step
        # Bucket numbers of 8 bytes, straight from the bytes themselves.
        eight = np.lib.stride_tricks.sliding_window_view(data, 8)
        eight = np.unique(np.ascontiguousarray(eight).view(np.uint64).ravel(), return_inverse=True)[1].astype(np.int64)
        longer = _refined(eight[:-8], eight[8:])
        longer = _refined(longer[:-16], longer[16:])
        number = _refined(_refined(longer[at], longer[at + 16]), eight[at + WINDOW - 8])
        least, _ = _span_of_group(doc_id[row], number)
        hit = np.flatnonzero(doc_id[row] > least)
        if not len(hit):
            continue
        new = np.flatnonzero(np.concatenate([[True], (hit[1:] != hit[:-1] + 1) | (row[hit[1:]] != row[hit[:-1]])]))
        size = np.diff(np.append(new, len(hit)))
        r, s = row[hit[new]], step[hit[new]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_id[r]), pa.array(tag[r]), pa.array(begin[r] + s), pa.array(begin[r] + s + size + WINDOW - 1)],
            names=["doc_id", "tag", "start", "end"],
        )


def _refined(number: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Bucket numbers that also tell apart what the numbers of later offsets tell apart."""
    return np.unique((number << 32) | later, return_inverse=True)[1].astype(np.int64)


def _cut(batches, columns, keep_text):
    for batch in text_slices(batches, "text"):
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("__spans").to_pylist()):
            data = (text or "").encode()
            removed, kept, at = [], [], 0
            for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                if removed and start <= removed[-1][1]:
                    removed[-1][1] = max(end, removed[-1][1])
                else:
                    removed.append([start, end])
            for start, end in removed:
                kept.append(data[at:start])
                at = end
            left = b"".join([*kept, data[at:]])
            readable = left.decode(errors="ignore") if keep_text else None
            out.append((len(data), len(data) - len(left), len(removed), hashlib.sha256(left).hexdigest(), readable))
        results = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in columns), *results],
            names=[*columns, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"],
        )


def _frequent_grams(documents: DataFrame) -> np.ndarray:
    """One bit for each slot of q-grams, set if they begin about FREQUENT suffixes or more."""
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0).mapInArrow(_suffixes, SUFFIXES)
    slot = F.shiftrightunsigned("key", 38)
    counts = sample.where(F.col("tag") < KNOWN).groupBy(slot.alias("slot")).count().where(F.col("count") >= FREQUENT // SAMPLE)
    words = counts.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits"))
    frequent = np.zeros(GRAM_SLOTS // 64, np.int64)
    for word, bits in words.collect():
        frequent[word] = bits
    return frequent.view(np.uint64)


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, tag, start, end): byte ranges of windows that a smaller doc_id also holds.

    Ranges may overlap. tag tells apart different texts under one doc_id.
    """
    documents = documents.where("doc_id is not null and octet_length(text) >= 50")
    frequent = documents.sparkSession.sparkContext.broadcast(_frequent_grams(documents))
    suffixes = documents.mapInArrow(lambda batches: _suffixes(batches, frequent.value), SUFFIXES)
    suffixes = suffixes.repartition(F.shiftright("key", BUCKET_SHIFT)).sortWithinPartitions("key")
    found = saved(suffixes.mapInArrow(_refine, FOUND), "suffixes")

    compared = found.where("compare").groupBy("doc_id", "tag").agg(F.collect_list(F.struct("bucket", "start", "count")).alias("suffixes"))
    around = likely_in(documents, compared, "doc_id").join(compared, ["doc_id", "tag"]).select("doc_id", "tag", "text", "suffixes")
    around = around.mapInArrow(_surroundings, "bucket long, doc_id long, tag int, start long, data binary")
    partly = around.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _compare, "doc_id long, tag int, start long, end long"
    )
    whole = found.where("not compare").select("doc_id", "tag", "start", F.expr(f"start + count + {WINDOW - 1}").alias("end"))
    return whole.union(partly)


@keeps_column_names
def remove_repeated_passages(documents: DataFrame, keep_text: bool = True) -> DataFrame:
    """documents with every passage removed that a document with a smaller doc_id also holds.

    A byte of the UTF-8 text goes when any 50-byte string that covers it also begins in a
    document with a smaller doc_id; overlapping strings count, and what is looked at is the
    text as given. Adds n_bytes, n_removed, n_spans (runs of removed bytes), kept_sha256
    and kept_text (without characters cut in two; null unless keep_text).

    Null texts count as empty. A null doc_id is neither smaller nor greater than any other:
    such rows lose nothing and take nothing from others. Rows that share a doc_id take
    nothing from each other. Input columns with the names of added ones are replaced.
    """
    added = {"n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"}
    columns = [c for c in documents.columns if c.lower() not in added]
    tag = F.pmod(F.xxhash64("text"), F.lit(65536)).cast("int")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", tag.alias("tag"))
    found = repeated_spans(texts).groupBy(F.col("doc_id").alias("__id"), F.col("tag").alias("__tag"))
    spans = saved(found.agg(F.collect_list(F.struct("start", "end")).alias("__spans")), "repeated-spans")
    # Texts that lose nothing stay where they are; only the others are shuffled.
    marked = with_likely_in(documents.select(*columns), spans.select(F.col("__id").alias("doc_id")), "doc_id", "__repeats")
    same = (F.col("doc_id") == F.col("__id")) & (tag == F.col("__tag"))
    joined = marked.where("__repeats").join(spans, same, "left").select(*columns, "__spans")
    none = F.lit(None).cast(spans.schema["__spans"].dataType)
    joined = joined.union(marked.where("not __repeats").select(*columns, none))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*columns).schema)
    return joined.mapInArrow(
        lambda batches: _cut(batches, columns, keep_text),
        f"{schema}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string",
    )

import hashlib
import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.llm import substring_dedup
from tidemark.llm.substring_dedup import WINDOW, _refine, remove_repeated_passages

from texts import SCHEMA, documents, sample_rows, words


def by_brute_force(rows):
    """Marks every byte of a window that begins under a smaller doc_id, window by window."""
    first = {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        for i in range(len(data) - WINDOW + 1) if doc_id is not None else ():
            window = data[i : i + WINDOW]
            first[window] = min(doc_id, first.get(window, doc_id))
    out = []
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - WINDOW + 1) if doc_id is not None else ():
            if first[data[i : i + WINDOW]] < doc_id:
                gone[i : i + WINDOW] = b"\1" * WINDOW
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        out.append((doc_id, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def test_every_byte_is_judged_as_by_comparing_all_windows(spark):
    rows = sample_rows()
    passage = "A passage that stands in several places, at more than fifty bytes. "
    rows += [(20_000 + i, "x" * i + passage + "é" * 30 + passage[: 49 + i % 3], "en", "s", 1) for i in range(12)]
    rows += [(20_003, "another text under a doc_id that is taken, " + passage, "en", "s", 1)]
    want = by_brute_force(rows)
    df = documents(spark, rows).withColumn("tag", F.lit("kept")).withColumn("n_spans", F.lit("replaced"))
    got = remove_repeated_passages(df)
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert sorted(map(tuple, got.select(columns).collect()), key=str) == sorted(want, key=str)
    assert got.where("tag = 'kept'").count() == len(rows)
    whole = got.where("n_removed = 0 and text is not null")
    assert whole.where("kept_text <> text").isEmpty() and not whole.isEmpty()


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_surroundings_are_equal_only_if_their_whole_hashes_are():
    around = [7 << 32, (7 << 32) + 1, (7 << 32) + 1, 8 << 32]
    # One bucket, different bytes on both sides.
    sides = {"key": [(5 << 24) + i for i in range(4)], "place": [i << 40 | 1 for i in range(4)]}
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3, 4], "tag": [0] * 4, "around": around} | sides)
    found = [row for out in _refine([batch]) for row in out.to_pylist()]
    assert [(row["doc_id"], row["compare"]) for row in found] == [(3, False)]


def test_frequent_strings_are_dealt_over_many_buckets(spark, monkeypatch):
    rows = sample_rows()
    passage = "A passage that many texts hold, each with other words around it. "
    rows += [(30_000 + i, f"{i * 7919} before {i} {passage[i % 9 :]}{i * 104729} after {i} " * 2, "en", "s", 1) for i in range(300)]
    rng = random.Random(3)
    phrase = " some twenty letters "
    short = [(40_000 + i, " ".join(words(rng, 12)) + phrase + " ".join(words(rng, 12)), "en", "s", 1) for i in range(400)]
    rows += short
    monkeypatch.setattr(substring_dedup, "FREQUENT", 16 * 3)
    df = documents(spark, rows)
    frequent = substring_dedup._frequent_grams(df.where("doc_id is not null").withColumn("tag", F.lit(0)))
    assert frequent.any()
    batch = pa.RecordBatch.from_pydict({"doc_id": [r[0] for r in short], "text": [r[1] for r in short], "tag": [0] * len(short)})

    def largest(split):
        found = [row for out in substring_dedup._suffixes([batch], split) for row in out.to_pylist()]
        return max(Counter(row["key"] >> 24 for row in found if row["tag"] < substring_dedup.KNOWN).values())

    assert 4 * largest(frequent) < largest(frequent * 0)
    got = remove_repeated_passages(df).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(by_brute_force(rows), key=str)

"""Ranked lexical search: the documents that match each of many items best.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are
lower-cased. A term's weight falls with the number of documents that hold it, and what its
occurrences add levels off, the sooner the shorter the document is. All of it is whole-number
arithmetic, so equal documents score exactly alike on any machine.

Only a document's counts of item terms and its length class `m` decide its scores. Documents
are therefore reduced to these counts, and those with the same counts and m form one class,
found by a hash and told apart by the counts themselves. A class is scored once, however many
copies it has. An item's best documents lie in its best classes, and of a class only the
smallest doc_ids can be among them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import saved
from tidemark.llm.words import Words, split_words, text_slices

BLOCK_CHARS = 4 << 20  # item text searched for in one pass over the documents
SCORED_CELLS = 4 << 20  # of the table of terms by classes that a task holds at once
TERM_SCALE = 1_000_000_000

BAG = "n long, terms array<int>, counts array<int>"
BEST = "item int, score long, first_id long, class long, m long, terms array<int>, counts array<int>"


def _term_bytes() -> np.ndarray:
    """What each byte becomes before splitting: itself, a-z for A-Z, a space outside terms."""
    table = np.arange(256, dtype=np.uint8)
    for code in range(128):
        table[code] = ord(chr(code).lower()) if chr(code).isalnum() else ord(" ")
    return table


TERM_BYTES = _term_bytes()


def split_terms(texts: pa.Array) -> Words:
    """The terms of every text, in text order; null texts have none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    places = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    start, end = (int(places[0]), int(places[-1])) if len(texts) else (0, 0)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[start:end]
    buffers = [None, pa.py_buffer(places - start), pa.py_buffer(TERM_BYTES[data])]
    return split_words(pa.Array.from_buffers(pa.large_string(), len(texts), buffers) if len(texts) else texts)


def _bags(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Per text: its number of terms, which places of the vocabulary it holds, and how often."""
    words = split_terms(texts)
    places = pc.fill_null(pc.index_in(words.values.cast(pa.large_string()), value_set=vocabulary), -1)
    places = places.to_numpy(zero_copy_only=False).astype(np.int64)[words.codes]
    lengths = np.diff(words.offsets)
    keys = np.repeat(np.arange(len(texts)), lengths) * len(vocabulary) + places
    keys, counts = np.unique(keys[places >= 0], return_counts=True)
    ends = np.searchsorted(keys, np.arange(len(texts) + 1) * len(vocabulary)).astype(np.int32)
    terms = (keys % max(1, len(vocabulary))).astype(np.int32)
    return lengths, pa.ListArray.from_arrays(ends, terms), pa.ListArray.from_arrays(ends, counts.astype(np.int32))


def _document_bags(documents: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """doc_id and bag of every document, its terms outside the vocabulary counted only in n."""

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            columns = [part.column("doc_id"), *_bags(part.column("text"), vocabulary)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "n", "terms", "counts"])

    ids = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(bags, f"doc_id {ids}, {BAG}")


def _best_classes(classes: DataFrame, items: list[np.ndarray], weights: np.ndarray, top: int) -> DataFrame:
    """Every task's `top` classes for each item, by score and then by their smallest doc_id."""
    used = np.unique(np.concatenate(items))
    columns = np.zeros(len(weights), np.int64)
    columns[used] = np.arange(len(used))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in items]
        step = max(1, SCORED_CELLS // len(used))
        for batch in batches:
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                terms, counts = part.column("terms"), part.column("counts").flatten().to_numpy().astype(np.int64)
                rows = np.repeat(np.arange(part.num_rows), pc.list_value_length(terms).to_numpy())
                terms = terms.flatten().to_numpy()
                m = part.column("m").to_numpy()[rows]
                gains = np.zeros((len(used), part.num_rows), np.int64)
                gains[columns[terms], rows] = weights[terms] * (TERM_SCALE * counts // (1000 * counts + 8 * m))
                first = part.column("first_id").to_numpy()
                for item, wanted in enumerate(items):
                    scores = gains[columns[wanted]].sum(axis=0)
                    least = -best[item][-1][0] if len(best[item]) == top else 1
                    near = np.flatnonzero(scores >= least)
                    if len(near):
                        near = near[np.lexsort((first[near], -scores[near]))][:top]
                        found = [(-int(scores[i]), int(first[i]), part.slice(i, 1).to_pylist()[0]) for i in near]
                        best[item] = nsmallest(top, best[item] + found, key=lambda b: b[:2])
        rows = [b[2] | {"item": item, "score": -b[0]} for item, kept in enumerate(best) for b in kept]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    numbers = pa.list_(pa.int32())
    fields = {"item": pa.int32(), "score": pa.int64(), "first_id": pa.int64(), "class": pa.int64(), "m": pa.int64()}
    schema = pa.schema(fields | {"terms": numbers, "counts": numbers})
    return classes.select("first_id", "class", "m", "terms", "counts").mapInArrow(scored, BEST)


def _search_block(documents: DataFrame, names: list, texts: list[str | None], id_type: str, top: int) -> DataFrame:
    """The best documents for items that fit one pass."""
    spark = documents.sparkSession
    words = split_terms(pa.array(texts, pa.string()))
    items = [np.unique(words.codes[a:b]) for a, b in zip(words.offsets, words.offsets[1:])]
    vocabulary = words.values.cast(pa.large_string())
    bags = saved(_document_bags(documents, vocabulary), "term-counts")

    total = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, n in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total[0] + 2) / (2 * n + 1))) for n in held], np.int64)

    m = F.expr(f"10 + cast(n as decimal(20, 0)) * {90 * total[0]} div {max(1, total[1])}").cast("long")
    bags = bags.where("doc_id is not null and size(terms) > 0").withColumn("m", m)
    bags = bags.withColumn("class", F.xxhash64("m", "terms", "counts"))
    classes = bags.groupBy("class", "m", "terms", "counts").agg(F.min("doc_id").cast("long").alias("first_id"))

    order = Window.partitionBy("item").orderBy(F.desc("score"), "first_id")
    best = _best_classes(classes, items, weights, top) if len(vocabulary) else spark.createDataFrame([], BEST)
    best = saved(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).drop("rank"), "best-classes")

    # At most `top` classes an item, so they fit a broadcast however many documents there are.
    wanted = best.select("class", *(F.col(c).alias(f"best_{c}") for c in ("m", "terms", "counts"))).distinct()
    members = bags.join(F.broadcast(wanted), "class").where("m = best_m and terms = best_terms and counts = best_counts")
    own = Window.partitionBy("class", "m", "terms", "counts").orderBy("doc_id")
    members = members.withColumn("place", F.row_number().over(own)).where(F.col("place") <= top)
    found = best.join(members.select("doc_id", "class", "m", "terms", "counts"), ["class", "m", "terms", "counts"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    item_ids = spark.createDataFrame(list(enumerate(names)), f"item int, item_id {id_type}")
    return ranked.join(F.broadcast(item_ids), "item").select("item_id", "rank", "doc_id", "score")


def search_documents(documents: DataFrame, items: DataFrame, top: int = 10, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The `top` highest-scoring documents of every item: item_id, rank from 1, doc_id, score.

    `documents` has a whole-number doc_id and text, `items` item_id and text; other columns
    are ignored. Documents with score 0 are never returned; equal scores rank by ascending
    doc_id. Null and empty texts have no terms, and items without terms no documents. Every
    row counts as a document or an item of its own, also one that repeats another; documents
    without a doc_id count in the statistics but are never returned.

    Items are read in blocks of about block_chars characters, each of which takes one pass
    over the documents, so a task's memory depends on neither table's size.
    """
    id_type = items.schema["item_id"].dataType.simpleString()
    found: list[DataFrame] = []
    names, texts, size = [], [], 0
    for name, text in items.select("item_id", "text").toLocalIterator():
        if texts and size + len(text or "") > block_chars:
            found.append(saved(_search_block(documents, names, texts, id_type, top), "search-results"))
            names, texts, size = [], [], 0
        names.append(name)
        texts.append(text)
        size += len(text or "")
    result = _search_block(documents, names, texts, id_type, top)
    for block in found:
        result = result.unionByName(block)
    return result

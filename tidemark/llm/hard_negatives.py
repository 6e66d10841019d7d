"""Hard negatives for contrastive training: rows of other labels that score close to positives.

For an anchor vector, the positives are the rows of its label with the highest inner products.
For each of them, the hard negatives are the best rows of other labels whose score lies within
a band below the positive's, so near enough to teach something and far enough to be no
positives in disguise.

The rows are held in an inverted multi-index. Vectors are split into two halves, each half has
a small codebook, and a pair of codewords is a cell. A half's score with an anchor is at most
the codeword's score plus the codeword's radius times the length of the anchor's half, and the
sum for two codewords bounds every score in their cell. A heap walks through the cells from the
highest bound down, and the search ends as soon as no cell left can hold a better row for any
band still open. Results are exact; the index only decides how much must be read.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import saved

SCALE = 256  # vector components become whole numbers of this fraction
LARGEST = 65_536  # components beyond it count as not finite; products then fit 64 bits
CODEWORDS = 8  # per half
SAMPLE = 8_192  # rows that the codebooks are fitted on
ANCHOR_BLOCK = 16_384  # anchors searched for in one pass over the index
SCORED_AT_ONCE = 1_024  # rows


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Band(NamedTuple):
    """A range of scores that an anchor looks for rows in."""

    name: int
    low: int
    high: int


EVERYWHERE = Band(0, -(1 << 62), 1 << 62)


class Block(NamedTuple):
    """Rows in the order of their cells, as one task searches them."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    cells: dict[tuple[int, int], tuple[int, int]]  # codewords -> where the cell's rows lie
    radii: tuple[np.ndarray, np.ndarray]  # per codeword, of its rows in this block


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dimensions)


def _halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = vectors.shape[1] // 2
    return vectors[:, :middle].astype(float), vectors[:, middle:].astype(float)


def _nearest(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmin((words**2).sum(axis=1) - 2 * points @ words.T, axis=1)


def _codebook(points: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """Centres of up to `size` clusters of the points."""
    words = np.unique(points, axis=0)
    words = words[:: -(-len(words) // size)]
    for _ in range(rounds):
        nearest = _nearest(points, words)
        words = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else w for i, w in enumerate(words)])
    return words


def _block(batch: pa.RecordBatch, books: tuple[np.ndarray, np.ndarray], dimensions: int) -> Block:
    vectors = _matrix(batch.column("vector"), dimensions).astype(np.int64)
    codes = batch.column("first").to_numpy(), batch.column("second").to_numpy()
    radii = []
    for half, book, code in zip(_halves(vectors), books, codes):
        radii.append(np.zeros(len(book)))
        np.maximum.at(radii[-1], code, np.sqrt(((half - book[code]) ** 2).sum(axis=1)))
    order = np.lexsort(codes)
    first, second = codes[0][order], codes[1][order]
    starts = np.flatnonzero(np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
    ends = np.r_[starts[1:], len(order)]
    cells = {(int(first[a]), int(second[a])): (int(a), int(b)) for a, b in zip(starts, ends)}
    ids, labels = batch.column("vec_id").to_numpy()[order], batch.column("label").to_numpy()[order]
    return Block(ids, labels, vectors[order], cells, (radii[0], radii[1]))


def _walk(block: Block, bounds: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[float, tuple[int, int]]]:
    """The block's cells with their bounds, highest bound first."""
    orders = [np.argsort(-b) for b in bounds]
    first, second = (b[o].tolist() for b, o in zip(bounds, orders))
    names = [o.tolist() for o in orders]
    heap = [(-first[0] - second[0], 0, 0)]
    while heap:
        bound, i, j = heappop(heap)
        if j + 1 < len(second):
            heappush(heap, (-first[i] - second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
        if cell := block.cells.get((names[0][i], names[1][j])):
            yield -bound, cell


def _search(
    block: Block, anchor: np.ndarray, allowed: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], bands: list[Band], top: int
) -> list[list[tuple[int, int]]]:
    """For each band of scores, the block's `top` allowed rows in it, as (-score, id)."""
    best: list[list[tuple[int, int]]] = [[] for _ in bands]
    floors = [band.low for band in bands]  # below it, nothing can enter a band's best rows

    def take(parts: list[np.ndarray]) -> None:
        rows = np.concatenate(parts)
        rows = rows[allowed[rows]]
        scores = (block.vectors[rows] @ anchor).astype(np.int64)
        for band, wanted in enumerate(bands):
            near = np.flatnonzero((scores >= floors[band]) & (scores <= wanted.high))
            if len(near) > top:
                near = near[scores[near] >= np.partition(scores[near], -top)[-top]]
            if len(near):
                found = zip((-scores[near]).tolist(), block.ids[rows[near]].tolist())
                best[band] = sorted([*best[band], *found])[:top]
                if len(best[band]) == top:
                    floors[band] = -best[band][-1][0]

    waiting: list[np.ndarray] = []
    n = 0
    for bound, (start, end) in _walk(block, bounds):
        if bound < min(floors):
            break
        waiting.append(np.arange(start, end))
        n += end - start
        if n >= SCORED_AT_ONCE:
            take(waiting)
            waiting, n = [], 0
    if waiting:
        take(waiting)
    return best


def _search_index(
    index: DataFrame, books: tuple[np.ndarray, np.ndarray], anchors: pa.Table, bands: list[list[Band]], same_label: bool, top: int
) -> DataFrame:
    """The best rows of every task for each anchor and band: anchor_id, band (its name), score, vec_id."""
    dimensions = books[0].shape[1] + books[1].shape[1]
    ids, labels = anchors["vec_id"].to_pylist(), anchors["label"].to_pylist()
    vectors = _matrix(anchors["vector"].combine_chunks(), dimensions)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = [half @ book.T for half, book in zip(_halves(vectors), books)]
        lengths = [np.sqrt((half**2).sum(axis=1)) for half in _halves(vectors)]
        for batch in batches:
            if not batch.num_rows:
                continue
            block = _block(batch, books, dimensions)
            largest = max(int(np.abs(block.vectors).max()), int(np.abs(vectors).max()), 1)
            # Floating point multiplies much faster, and is exact as long as sums fit 53 bits.
            kind = np.float64 if dimensions * largest**2 < 1 << 53 else np.int64
            block = block._replace(vectors=block.vectors.astype(kind))
            slack = 1 + 1e-9 * dimensions * largest**2
            rows = []
            for i, own in enumerate(bands):
                if not own:
                    continue
                bounds = tuple(w[i] + n[i] * r + slack for w, n, r in zip(words, lengths, block.radii))
                allowed = ((block.labels == labels[i]) == same_label) & (block.ids != ids[i])
                for band, best in zip(own, _search(block, vectors[i].astype(kind), allowed, bounds, own, top)):
                    rows += [(ids[i], band.name, -score, vec_id) for score, vec_id in best]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["anchor_id", "band", "score", "vec_id"])

    return index.mapInArrow(found, "anchor_id long, band long, score long, vec_id long")


def _first(found: DataFrame, keys: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _usable(rows: DataFrame, anchors: Column) -> DataFrame:
    """vec_id, label, whole-number vector and is_anchor of the rows that take part."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    usable = rows.where("vec_id is not null and label is not null and embedding is not null").where(fits)
    return usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"))


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95)
) -> DataFrame:
    """The best rows of other labels that score `band` percent of each positive.

    `vectors` has vec_id, label and embedding; other columns are ignored. `anchors` is the
    condition that an anchor's row meets. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score: for each anchor its `positives` best rows
    of the same label, and for each of these up to `negatives` rows, best first, equal scores
    by ascending id. Scores are inner products of the components times SCALE, rounded down.

    Rows with a null id, label or vector, or with a component that is null, not finite or
    beyond LARGEST, take no part. Shorter vectors count as filled up with zeros. A row never
    pairs with its own id; of several anchor rows with one id the least (label, vector) counts,
    and other repeated rows each count. Anchors are searched for in blocks of ANCHOR_BLOCK, so
    that no task or driver holds more of them.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors, anchors)
    dimensions = usable.agg(F.max(F.size("vector"))).first()[0]
    if not dimensions:
        return spark.createDataFrame([], RESULT)
    filled = F.concat("vector", F.array_repeat(F.lit(0), F.lit(dimensions) - F.size("vector")))
    usable = usable.withColumn("vector", F.when(F.size("vector") == dimensions, F.col("vector")).otherwise(filled))

    sample = usable.orderBy(F.xxhash64("vec_id"), "label", "vector").limit(SAMPLE).select("vector").toArrow()
    first, second = (_codebook(half, CODEWORDS) for half in _halves(_matrix(sample["vector"].combine_chunks(), dimensions)))
    books = first, second

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = _halves(_matrix(batch.column("vector"), dimensions))
            for name, half, book in zip(("first", "second"), halves, books):
                batch = batch.append_column(name, pa.array(_nearest(half, book).astype(np.int32)))
            yield batch

    index = saved(usable.mapInArrow(coded, "vec_id long, label long, vector array<int>, is_anchor boolean, first int, second int"), "vector-index")

    chosen = index.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    chosen = saved(chosen.select("vec_id", "row.*"), "anchors")
    blocks = -(-chosen.count() // ANCHOR_BLOCK)
    result = spark.createDataFrame([], RESULT)
    for number in range(blocks):
        own = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        near = _first(_search_index(index, books, own, [[EVERYWHERE]] * len(own), True, positives), ["anchor_id"], positives)
        near = saved(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        result = result.unionByName(saved(_negatives(index, books, own, near, negatives, band), "hard-negatives"))
    return result


def _negatives(
    index: DataFrame, books: tuple[np.ndarray, np.ndarray], anchors: pa.Table, near: DataFrame, top: int, band: tuple[int, int]
) -> DataFrame:
    """Hard negatives for a block of anchors and their positives."""
    bands: dict[int, list[Band]] = {anchor: [] for anchor in anchors["vec_id"].to_pylist()}
    for anchor, score in near.select("anchor_id", "positive_score").distinct().collect():
        bands[anchor].append(Band(score, -(-band[0] * score // 100), band[1] * score // 100))
    found = _search_index(index, books, anchors, list(bands.values()), False, top)
    found = _first(found, ["anchor_id", "band"], top).withColumnRenamed("band", "positive_score")
    return near.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

"""Joins documents whose sets of five-word shingles overlap, by blocked sparse matrix products.

Documents are the rows and shingles the columns of a 0/1 incidence matrix. Its product
with its own transpose holds the number of shingles that two documents share; a pair is
linked when that number reaches the bound that follows from the two set sizes. The full
product is never formed:

1. Columns are cut into blocks by the leading bits of the shingle hash. Documents with a
   Jaccard similarity of 0.8 differ in at most a quarter of their shingles, so they agree
   exactly on at least one of any quarter-plus-one of their non-empty column blocks. Each
   document lists that many blocks plus SPARE more, and the SPARE most frequent ones are
   dropped again: passages found in very many documents then bring none together, and no
   link is lost. Sets of fewer than 64 shingles list every shingle instead.
2. Documents that agree on a listed block form a candidate cluster.
3. Within a cluster the product is computed for blocks of about BLOCK_SHINGLES shingles
   against each other, so only very large clusters are moved more than once. A task takes
   TILE_ROWS documents of each block at a time. Only a spanning tree of its links leaves it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import keeps_column_names, saved
from tidemark.operators.joins import likely_in
from tidemark.llm.words import mix, shingle_sets, text_slices

SPARE = 8
SMALL_SET = 64
BLOCK_SHINGLES = 1 << 21
TILE_ROWS = 512
COLUMNS_AT_ONCE = 4096
MEASURES = "doc_id long, row_key long, n_shingles long, set_key long"
LISTING = "level int, spare int, set_key long, blocks array<long>"


def _levels(n: int) -> list[int]:
    """Numbers of leading hash bits by which a set of n shingles is cut (0: single shingles).

    Sizes fall into classes, each with its own cut; a set within a quarter of the next
    class is listed there too, as its partner may lie in it.
    """
    limit, bits, levels = SMALL_SET, 0, []
    while n * 5 >= limit * 4:
        if n < limit:
            levels.append(bits)
        limit, bits = limit * 4, max(7, bits + 2)
    return [*levels, bits]


def _column_blocks(shingles: np.ndarray, level: int) -> tuple[np.ndarray, int]:
    """Keys of the listed column blocks of a set, and how many of them may be dropped again."""
    differing = len(shingles) // 4
    if level == 0:
        return mix(shingles + np.uint64(1)), len(shingles) - differing - 1
    block = shingles >> np.uint64(64 - level)
    starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
    sizes = np.diff(np.append(starts, len(shingles)))
    content = mix(np.add.reduceat(mix(shingles), starts) + np.uint64(level))
    # Fuller blocks first: fewer documents agree on them by chance.
    keys = ((63 - np.minimum(sizes, 63)).astype(np.uint64) << np.uint64(58)) | (content >> np.uint64(6))
    keys.sort()
    return keys[: differing + 1 + SPARE], SPARE


def _set_key(shingles: np.ndarray) -> int:
    """One number for a whole set; equal sets have equal numbers."""
    return int(mix(np.add.reduce(mix(shingles + np.uint64(7)), keepdims=True)).view(np.int64)[0]) if len(shingles) else 0


def _measure(batches):
    """The size and key of each document's set."""
    for batch in text_slices(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        measures = [(len(shingles), _set_key(shingles)) for shingles in sets]
        columns = [pa.array(c, pa.int64()) for c in zip(*measures)]
        if measures:
            ids = [batch.column(name).cast(pa.int64()) for name in ("doc_id", "row_key")]
            yield pa.RecordBatch.from_arrays([*ids, *columns], names=["doc_id", "row_key", "n_shingles", "set_key"])


def _list_blocks(batches):
    schema = pa.schema([("level", pa.int32()), ("spare", pa.int32()), ("set_key", pa.int64()), ("blocks", pa.list_(pa.int64()))])
    for batch in text_slices(batches, "text"):
        rows, listed = [], set()
        for shingles in shingle_sets(batch.column("text")):
            n, key = len(shingles), _set_key(shingles)
            # Copies within the slice need to list their blocks only once.
            if n == 0 or key in listed:
                continue
            listed.add(key)
            for level in _levels(n):
                blocks, spare = _column_blocks(shingles, level)
                rows.append((level, spare, key, blocks.view(np.int64)))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _candidate_clusters(listing: DataFrame) -> DataFrame:
    """(set_key, cluster) of every set that agrees with another on a listed block."""
    postings = listing.select("level", "spare", "set_key", F.explode("blocks").alias("block"))
    # Counted where they lie after one shuffle: most blocks stand in a single document.
    counted = postings.withColumn("n", F.count("*").over(Window.partitionBy("block")))
    shared = counted.where("n > 1").distinct()
    by_frequency = Window.partitionBy("set_key", "level").orderBy(F.desc("n"), "block")
    kept = shared.withColumn("place", F.row_number().over(by_frequency)).where("place > spare").select("set_key", "block")
    same_block = Window.partitionBy("block")
    hubs = kept.select("set_key", F.min("set_key").over(same_block).alias("hub"), F.max("set_key").over(same_block).alias("last"))
    agreeing = hubs.where("hub <> last").select("set_key", "hub")
    return connected_components(agreeing, "set_key", "hub").select(F.col("node").alias("set_key"), F.col("root").alias("cluster"))


def _sets(batches):
    for batch in text_slices(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        # A doc_id that stands on several different texts brings all of them; only one is meant.
        meant = [i for i, key in enumerate(batch.column("set_key").to_pylist()) if _set_key(sets[i]) == key]
        shingles = pa.array([sets[i].view(np.int64) for i in meant], pa.list_(pa.int64()))
        kept = batch.select(["set_key", "cluster", "copies", "blocks"]).take(pa.array(meant, pa.int64()))
        yield pa.RecordBatch.from_arrays([*kept.columns, shingles], names=[*kept.schema.names, "shingles"])


def _overlaps(a: np.ndarray, b: np.ndarray, columns: np.ndarray, rows_a: np.ndarray, rows_b: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """Numbers of common columns between the rows of two tiles. `columns` holds those in both."""
    overlap = np.zeros(shape, np.float32)
    for low in range(0, len(columns), COLUMNS_AT_ONCE):
        part = columns[low : low + COLUMNS_AT_ONCE]
        sides = []
        for entries, rows, n in ((a, rows_a, shape[0]), (b, rows_b, shape[1])):
            place = np.minimum(np.searchsorted(part, entries), len(part) - 1)
            held = part[place] == entries
            incidence = np.zeros((n, len(part)), np.float32)
            incidence[rows[held], place[held]] = 1
            sides.append(incidence)
        overlap += sides[0] @ sides[1].T
    return overlap


def _tile_components(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and the columns of a tile's links, the least row that links lead to.
    Columns without links have the number of rows."""
    none = len(linked)
    least = np.arange(none)
    while True:
        across = np.where(linked, least[:, None], none).min(axis=0)
        lower = np.minimum(least, np.where(linked, across[None, :], none).min(axis=1))
        lower = lower[lower]
        if (lower == least).all():
            return least, across
        least = lower


def _least_reachable(n: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each of n nodes, the least one that the links x-y lead to."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[x], root[y])
        lower = root.copy()
        for ends in (root[x], root[y], x, y):
            np.minimum.at(lower, ends, least)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _block_product(rows: pa.Table) -> pa.Table:
    """Links between the documents of one block pair (or within one block)."""
    # A block may be empty; the links within the other one are then counted elsewhere.
    two_blocks = rows.column("low")[0] != rows.column("high")[0]
    keys, first = np.unique(rows.column("set_key").to_numpy(), return_index=True)
    block = rows.column("block").to_numpy()[first]
    order = np.argsort(block, kind="stable")
    ids, block = keys[order], block[order]
    rows = rows.select(["copies", "shingles"]).take(first[order])
    copies, lists = rows.column("copies").to_numpy().astype(np.float64), rows.column("shingles").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64)
    _, columns, counts = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    documents, columns = np.repeat(np.arange(len(ids)), sizes)[shared], columns[shared]

    middle = int(np.searchsorted(block, block[0], side="right"))
    tiles = []
    for start, end in ((0, middle), (middle, len(ids))):
        for low in range(start, end, TILE_ROWS):
            high = min(low + TILE_ROWS, end)
            a, b = np.searchsorted(documents, [low, high])
            tiles.append((low, high, columns[a:b], documents[a:b] - low, np.unique(columns[a:b])))
    n_links, x, y = np.zeros(len(ids), np.int64), [], []
    for i, (a, a_end, a_columns, a_rows, a_distinct) in enumerate(tiles):
        for b, b_end, b_columns, b_rows, b_distinct in tiles[i:]:
            if two_blocks and not a < middle <= b:
                continue
            common = np.intersect1d(a_distinct, b_distinct, assume_unique=True)
            overlap = _overlaps(a_columns, b_columns, common, a_rows, b_rows, (a_end - a, b_end - b))
            # |A and B| / |A or B| >= 0.8 as a bound on the overlap alone.
            linked = 180 * overlap.astype(np.int64) >= 80 * (sizes[a:a_end, None] + sizes[None, b:b_end])
            if a == b:
                np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            n_links[a:a_end] += (linked @ copies[b:b_end]).astype(np.int64)
            if a != b:
                n_links[b:b_end] += (copies[a:a_end] @ linked).astype(np.int64)
            least, across = _tile_components(linked)
            found = np.flatnonzero(across < len(linked))
            x += [np.arange(a, a_end), b + found]
            y += [a + least, a + across[found]]
    has_link = n_links > 0
    root = _least_reachable(len(ids), np.concatenate(x), np.concatenate(y)) if x else np.arange(len(ids))
    return pa.table({"set_key": ids[has_link], "hub": ids[root][has_link], "n_links": n_links[has_link]})


def _grouped(documents: DataFrame) -> DataFrame:
    """doc_id, row_key, n_shingles, component_id, n_links and group_key, which is the
    same for all rows of a component; rows without shingles have none."""
    documents = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row_key"), "text"
    )
    each = saved(documents.mapInArrow(_measure, MEASURES), "set-sizes")
    sets = each.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("copies"), F.max("n_shingles").alias("n")
    )

    # Column blocks take far more room than the texts' other figures, so they are never stored.
    listing = documents.select("text").mapInArrow(_list_blocks, LISTING)
    clusters = _candidate_clusters(listing).join(sets, "set_key")
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    wanted = saved(clusters.join(sizes, "cluster"), "candidates")
    # The text of one document stands for each distinct set.
    named = wanted.select(F.col("least_id").alias("doc_id"))
    texts = likely_in(documents, named, "doc_id").join(wanted, F.col("doc_id").eqNullSafe(F.col("least_id")))
    rows = texts.select("set_key", "cluster", "copies", "blocks", "text").mapInArrow(
        _sets, "set_key long, cluster long, copies long, blocks int, shingles array<long>"
    )
    rows = rows.withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    rows = rows.select(
        "set_key", "copies", "block", "shingles", "cluster",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    links = rows.groupBy("cluster", "low", "high").applyInArrow(_block_product, "set_key long, hub long, n_links long")
    links = saved(links, "links")

    found = connected_components(links, "set_key", "hub").withColumnRenamed("node", "set_key").join(sets, "set_key")
    least = found.groupBy("root").agg(F.min("least_id").alias("component_id"))
    joined = found.join(least, "root").select("set_key", "root", "component_id")
    others = links.groupBy("set_key").agg(F.sum("n_links").alias("near"))
    summary = sets.join(joined, "set_key", "left").join(others, "set_key", "left").select(
        "set_key",
        F.coalesce("root", "set_key").alias("group_key"),
        F.coalesce("component_id", "least_id").alias("component_id"),
        (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return each.join(summary, "set_key", "left").select(
        "doc_id", "row_key", "n_shingles", "group_key",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def ngram_join(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, n_links.

    Two documents are linked when at least 80% of their combined distinct shingles are
    common to both. component_id is the smallest doc_id that links lead to, the document's
    own included; n_links counts the documents linked with it directly, copies included.

    Texts are used whole, with A-Z lower-cased. Null, empty and blank texts have no
    shingles, keep their own doc_id and have no links. Repeated rows are separate, linked
    documents. A null doc_id never names a component. Columns other than doc_id and text
    are ignored.
    """
    return _grouped(documents).select("doc_id", "n_shingles", "component_id", "n_links")


@keeps_column_names
def one_of_each_group(documents: DataFrame) -> DataFrame:
    """documents with a single row left of each group of linked ones: the smallest doc_id,
    nulls last. Rows without any word are all kept. Columns stay as they are."""
    rows = _grouped(documents)
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")).alias("first")
    kept = rows.where("group_key is not null").groupBy("group_key").agg(first).select("first.row_key", F.lit(True).alias("single"))
    blank = rows.where("group_key is null").select("row_key", F.lit(False).alias("single")).distinct()
    keyed = documents.select(F.xxhash64("doc_id", "text").alias("row_key"), F.struct(*documents.columns).alias("row"))
    # Equal rows have equal keys; the join has already brought them together.
    number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    chosen = keyed.join(kept.union(blank), "row_key").withColumn("number", number)
    return chosen.where("number = 1 or not single").select("row.*")

"""Document fingerprints by one-permutation MinHash, in Spark's own functions only.

Every five-word shingle is hashed once. The leading bits of the hash choose one of BINS
bins, and each bin keeps its least hash. An empty bin takes over the value of a filled one,
picked by a hash of both bin numbers, so that two texts with the same filled bins pick alike
and the share of equal bins still estimates the Jaccard similarity. Only the low BITS bits
of each value are stored; bins that agree by chance are allowed for when comparing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import saved

BIN_BITS = 7
BINS = 1 << BIN_BITS
BITS = 8
WORDS_IN_SHINGLE = 5
SEPARATOR = r"[\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\r\f\v"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS).cast("int")


def _shingles(words: Column) -> Column:
    """Hash of each shingle, ascending; fewer words than a shingle make one together."""
    last = F.greatest(F.size(words) - WORDS_IN_SHINGLE, F.lit(0))
    return F.sort_array(
        F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WORDS_IN_SHINGLE))))
    )


def _bins(hashes: Column) -> Column:
    """The value of each bin, from hashes in ascending order."""
    least = F.filter(hashes, lambda x, i: (i == 0) | (_bin(F.get(hashes, i - 1)) != _bin(x)))

    def filled(values: Column) -> Column:
        by_bin = F.map_from_arrays(F.transform(values, _bin), values)
        picked = lambda b: F.array_min(F.transform(values, lambda x: F.struct(F.xxhash64(b, _bin(x)), x.alias("value"))))["value"]
        return _bound(
            by_bin, lambda m: F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.coalesce(F.try_element_at(m, b), picked(b)))
        )

    return _bound(least, filled)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text as BINS two-digit hexadecimal numbers. Case is ignored; null
    counts as empty, and texts without words are all alike."""
    hashed = F.transform(F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(WHITE_SPACE)), SEPARATOR), lambda w: F.xxhash64(w))
    bins = _bound(hashed, lambda words: _bound(_shingles(words), _bins))
    return F.array_join(F.transform(bins, lambda x: F.lpad(F.hex(x.bitwiseAND(F.lit((1 << BITS) - 1))), 2, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprinted texts, from 0 to 1."""
    digits = BITS // 4
    part = lambda value, i: F.substring(value, i * digits + 1, F.lit(digits))
    equal = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: part(one, i) == part(other, i))) / BINS
    by_chance = 2.0**-BITS
    return F.greatest((equal - by_chance) / (1 - by_chance), F.lit(0.0))


def _neighbours(rows: DataFrame) -> DataFrame:
    """(row_key, previous_key, previous_chars) in the order of doc_id; the first follows the last."""
    ranged = rows.select("doc_id", "row_key", "n_chars").distinct().repartitionByRange("doc_id", "row_key")
    ranged = saved(ranged.withColumn("part", F.spark_partition_id()), "order")
    order = F.struct("doc_id", "row_key")
    inside = Window.partitionBy("part").orderBy("doc_id", "row_key")
    # One row per part: what stands before its first document.
    lasts = ranged.groupBy("part").agg(F.max(F.struct("doc_id", "row_key", "n_chars")).alias("last"))
    across = Window.orderBy("part")
    everywhere = across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lasts = lasts.select("part", F.coalesce(F.lag("last").over(across), F.last("last").over(everywhere)).alias("before"))
    own = ranged.withColumn("previous", F.lag(F.struct("doc_id", "row_key", "n_chars")).over(inside))
    joined = own.join(lasts, "part").withColumn("previous", F.coalesce("previous", "before"))
    return joined.select("row_key", F.col("previous.row_key").alias("previous_key"), F.col("previous.n_chars").alias("previous_chars"))


def fingerprints_with_edits(documents: DataFrame) -> DataFrame:
    """How fingerprints react when the last quarter of a text is replaced.

    One row per document: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next. The edited text has its last quarter of characters replaced by
    as many from the start of the next document in the order of doc_id (after the last one:
    the first), or by all of it if it is shorter. near_edited and near_next compare the
    document's fingerprint with that of the edited text and of the next document.

    Null texts count as empty; a null doc_id comes first. Rows equal in doc_id and text
    count as one place in the order and each get their row.
    """
    texts = documents.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("row_key", F.xxhash64("doc_id", "text"))
    marked = saved(
        texts.select("doc_id", "row_key", F.length("text").cast("long").alias("n_chars"), fingerprint(F.col("text")).alias("fingerprint")),
        "fingerprints",
    )
    neighbours = saved(_neighbours(marked), "neighbours")
    own = texts.select("row_key", "text")
    quarter = F.floor(F.col("previous_chars") / 4).cast("int")
    heads = own.join(neighbours, "row_key").select(
        F.col("previous_key").alias("row_key"), F.substring(F.col("text"), F.lit(1), quarter).alias("head")
    ).dropDuplicates(["row_key"])
    kept = (F.length("text") - F.floor(F.length("text") / 4)).cast("int")
    edited = own.join(heads, "row_key").select("row_key", F.concat(F.substring(F.col("text"), F.lit(1), kept), "head").alias("edited"))
    edited = edited.select("row_key", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("edited")).alias("edited_fingerprint"))

    follows = neighbours.join(marked.select("row_key", F.col("fingerprint").alias("next_fingerprint")), "row_key")
    follows = follows.select(F.col("previous_key").alias("row_key"), "next_fingerprint").dropDuplicates(["row_key"])
    joined = marked.join(edited.dropDuplicates(["row_key"]), "row_key").join(follows, "row_key")
    return joined.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )

"""Mixes sources to target weights by thresholds on document hashes, without sorting.

Every document has a fixed pseudo-random ticket. A source whose budget is below its own
size takes the documents with the lowest tickets; one whose budget is larger takes all of
them once and the lowest tickets once more. The threshold that meets the budget is found
from sums of sizes over 4096 ticket ranges per source; only the range in which the budget
runs out is divided again, LEVELS times. Selection is then a plain filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"
RANGE_BITS = 12
LEVELS = 4


def word_count(text: str = "text") -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds `target` to a table of sources with their `source_size`.

    Sources in code point order, null last, take the weights in turn. They share `share`
    times the total size by weight; a source stops at `most` times its own size and the
    others share what it leaves, again by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    totals = totals.withColumn("weight", weight).withColumn("most", F.lit(float(most)) * F.col("source_size"))
    everything = Window.partitionBy()
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(full), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full), F.lit(0.0))
    # What a unit of weight gets if exactly the sources before this one are full; the
    # greatest of these is what it gets in the end.
    totals = totals.withColumn("per_weight", left / open_weight)
    target = F.least("most", F.col("weight") * F.max("per_weight").over(everything))
    return totals.select("origin", "source_size", target.alias("target"))


def _keys() -> dict[str, Column]:
    """A source as a join key that is never null, and a document's ticket."""
    return {
        "origin": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        "ticket": F.xxhash64("doc_id", F.length("text"), "source"),
    }


def _sized(documents: DataFrame) -> DataFrame:
    """Columns that decide about a document; equal rows get equal tickets."""
    return documents.select(
        "doc_id", "source", word_count().alias("size"), *(column.alias(name) for name, column in _keys().items())
    )


def _thresholds(sized: DataFrame, weights, share, most) -> DataFrame:
    """Per source: target, whole copies of every document, and the ticket bound of one more."""
    totals = sized.groupBy("origin", "source").agg(F.sum("size").alias("source_size"))
    bounds = source_targets(totals, weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    bounds = bounds.withColumn("whole", whole.cast("int")).withColumn("bound", F.lit(0).cast("long"))
    bounds = saved(bounds.withColumn("left", F.col("target") - F.col("whole") * F.col("source_size")), "targets")
    for level in range(1, LEVELS + 1):
        inside = sized.select("origin", "size", F.shiftrightunsigned("ticket", 64 - RANGE_BITS * level).alias("range"))
        inside = inside.join(bounds, "origin").where(F.shiftright("range", RANGE_BITS) == F.col("bound"))
        sums = inside.groupBy("origin", "range").agg(F.sum("size").alias("mass"))
        before = F.sum("mass").over(Window.partitionBy("origin").orderBy("range")) - F.col("mass")
        sums = sums.withColumn("before", before).join(bounds.select("origin", "left"), "origin").where("before <= left")
        last = sums.groupBy("origin").agg(F.max(F.struct("range", "before", "mass")).alias("last"))
        bounds = bounds.join(last, "origin").select(
            "origin", "source_size", "target", "whole",
            F.col("last.range").alias("bound"), (F.col("left") - F.col("last.before")).alias("left"),
            F.col("last.mass").alias("mass"),
        )
        bounds = saved(bounds, "thresholds")
    return bounds


def _with_copies(rows: DataFrame, thresholds: DataFrame, most: float) -> DataFrame:
    ticket = F.shiftrightunsigned("ticket", 64 - RANGE_BITS * LEVELS)
    # The document on the bound is taken when that comes closer to the budget.
    extra = (ticket < F.col("bound")) | ((ticket == F.col("bound")) & (F.col("left") * 2 > F.col("mass")))
    copies = F.least(F.col("whole") + extra.cast("int"), F.lit(int(most)))
    return rows.join(thresholds, "origin").withColumn("copies", copies)


def mixture_sizes(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, copies.

    size counts the words of the document, source_size those of its source; target is what
    the source should give to the mix and taken what this document gives, repeats counted.
    Null texts have size 0. Documents without a source form a source of their own. Rows
    that are equal are taken or left together. The outcome depends on the rows alone.
    """
    sized = saved(_sized(documents), "sizes")
    rows = _with_copies(sized, _thresholds(sized, weights, share, most), most)
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2) -> DataFrame:
    """The mix itself: documents of each source up to its target, repeated where it is larger
    than the source. Columns are those of documents; see mixture_sizes for the rules."""
    sized = saved(_sized(documents), "sizes")
    thresholds = _thresholds(sized, weights, share, most)
    decided = documents.select(F.struct("*").alias("row"), *(c.alias(n) for n, c in _keys().items()))
    decided = _with_copies(decided, thresholds, most).where("copies > 0")
    return decided.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")

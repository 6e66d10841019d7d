"""Joins that stay balanced when a few keys hold a large share of the rows.

One bulk buyer may place a third of all orders. A plain shuffle join sends all of
that buyer's orders to one task. Here the most frequent keys are found first; their
matching dimension rows are fewer than the shuffle has partitions and are broadcast, so heavy-key
facts get their dimension columns where they are, and in the one shuffle join that
serves all other keys they travel under salted keys, spread over every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_SLOTS = 1 << 20


def hot_keys(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Keys of df that hold more rows than an even share of one of `partitions` partitions.

    There are fewer of them than partitions, whatever the data, which makes broadcasting
    their dimension rows safe. Counted with a map-side combined aggregate; keys seen once
    never count.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows")).scalar()
    return counts.where((F.col("_rows") > 1) & (F.col("_rows") * F.lit(partitions) > total)).select(key)


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    hot_source: DataFrame | None = None,
) -> DataFrame:
    """Left join facts to dim, which holds at most one row per key, in one pass over facts.

    Facts with a heavy key take their dim columns from a broadcast of the heavy keys'
    dim rows (fewer than there are shuffle partitions). The remaining facts join dim through one
    shuffle; heavy-key and null-key facts enter that shuffle under a salted key that
    matches nothing, so they spread over all tasks instead of piling into one.

    hot_source is where heavy keys are counted (by default facts itself; a cheap scan of
    the key column is better when facts are expensive to compute). Any frame with the
    key column works: the split decides how rows travel, never which rows match.
    """
    spark = facts.sparkSession
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = hot_keys(hot_source if hot_source is not None else facts.select(key), key, spread)
    dim_columns = [c for c in dim.columns if c != key]
    heavy_dim = dim.join(F.broadcast(hot), key, "left_semi").select(
        key, F.lit(True).alias("_heavy"), *[F.col(c).alias(f"_heavy_{c}") for c in dim_columns]
    )
    marked = facts.join(F.broadcast(heavy_dim), key, "left")
    salt = F.when(
        F.col("_heavy").isNotNull() | F.col(key).isNull(),
        # With the number of the task, so that identical rows do not all share one salt.
        F.pmod(F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in facts.columns]), F.lit(spread)) + 1,
    ).otherwise(F.lit(0).cast("long"))
    # The join key is one struct of (key, salt) on both sides: with separate columns the
    # optimizer would fold the dimension's constant salt away and partition by key alone.
    probe = marked.withColumn("_join_key", F.struct(F.col(key).alias("k"), salt.alias("s")))
    light_dim = dim.select(
        F.struct(F.col(key).alias("k"), F.lit(0).cast("long").alias("s")).alias("_join_key"),
        *[F.col(c).alias(f"_light_{c}") for c in dim_columns],
    )
    joined = probe.join(light_dim, "_join_key", "left")
    return joined.select(
        *[F.col(c) for c in facts.columns],
        *[F.coalesce(F.col(f"_heavy_{c}"), F.col(f"_light_{c}")).alias(c) for c in dim_columns],
    )


def marks(hashes: DataFrame) -> DataFrame:
    """The hashes, the only column, as bits of at most FILTER_SLOTS 64-bit words, by slot."""
    slot, place = _bit(F.col(hashes.columns[0]))
    bits = hashes.select(slot.alias("__slot"), place.alias("__place"))
    return bits.groupBy("__slot").agg(F.bit_or(F.expr("shiftleft(1L, __place)")).alias("__word"))


def _bit(hashed: Column) -> tuple[Column, Column]:
    """The word that stands for a hash, and its place there."""
    bit = F.pmod(hashed, F.lit(FILTER_SLOTS * 64))
    return (bit / 64).cast("long"), (bit % 64).cast("int")


def likely_in(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """rows without most of those whose `column` has no match in `wanted`, before a join.

    Marks the wanted values in a table of at most FILTER_SLOTS 64-bit words, whose size
    never grows with the data, so it can be broadcast: long texts that nothing asks for are
    then not shuffled. Some others pass; the join itself decides.
    """
    marked = with_likely_in(rows, wanted, column, "__likely")
    return marked.where("__likely").drop("__likely")


def with_likely_in(rows: DataFrame, wanted: DataFrame, column: str, name: str) -> DataFrame:
    """rows with a column that is false only where `column` has no match in `wanted`."""
    return with_marked(rows, marks(hashes_of(wanted, column)), column, name)


def with_likely_repeated(rows: DataFrame, column: Column | str, name: str) -> DataFrame:
    """rows with a column that is false only where no other row has the same `column`.

    Only hashes of the column are shuffled to find out.
    """
    return with_marked(rows, marks(repeated_hashes(rows, column)), column, name)


def hashes_of(rows: DataFrame, column: Column | str) -> DataFrame:
    """The hash that stands for each row's `column` in marks."""
    return rows.select(F.xxhash64(column).alias("__hash"))


def repeated_hashes(rows: DataFrame, column: Column | str) -> DataFrame:
    """The hashes that more than one row has."""
    counts = hashes_of(rows, column).groupBy("__hash").agg(F.count(F.lit(1)).alias("__rows"))
    return counts.where("__rows > 1").select("__hash")


def with_marked(rows: DataFrame, marked: DataFrame, column: Column | str, name: str) -> DataFrame:
    """rows with a column that is false only where the hash of `column` is not among the marks."""
    slot, place = _bit(F.xxhash64(column))
    looked_up = rows.withColumn("__slot", slot).withColumn("__place", place).join(F.broadcast(marked), "__slot", "left")
    found = F.coalesce(F.expr("getbit(__word, __place) = 1"), F.lit(False))
    return looked_up.select(*rows.columns, found.alias(name))

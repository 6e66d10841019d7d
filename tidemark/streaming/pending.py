"""Alerts for orders that stay pending too long, raised by the stream's clock while order files land.

The clock is the newest `loaded_at` seen. What is known of each order is kept in files next to the
stream's checkpoint: its newest version so far, and since when it has been pending. A micro-batch
looks at the orders that it has rows of, and at those whose time has come, heard of again or not.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import versions
from tidemark.operators.joins import likely_in
from tidemark.streaming.jobs import run_stream, stream_id

PENDING_DAYS = 14
DAY_MICROS = 86_400_000_000
GATHER_AFTER = 16  # micro-batches, after which the states of all orders are written again
LOWEST = -(2**63)


def _known_orders(spark: SparkSession, states: str, epoch: int) -> DataFrame | None:
    """States written before a micro-batch; the last one of an order counts."""
    last_full = epoch - epoch % GATHER_AFTER - 1
    paths = [os.path.join(states, f"{e:012d}") for e in range(max(last_full, 0), epoch)]
    return spark.read.parquet(*paths) if paths else None


def pending_orders(rows: DataFrame, known: DataFrame | None, days: int = PENDING_DAYS, everything: bool = True) -> tuple[DataFrame, DataFrame]:
    """Alerts that newly loaded order rows give rise to, and the states of the orders afterwards.

    `known` has the states so far, if any. Alerts have order_id, customer_id, pending_since and
    alert_at. Without `everything`, only states of orders that have rows are returned.
    """
    wait = days * DAY_MICROS
    rows = rows.select("order_id", F.unix_micros("loaded_at").alias("loaded"), versions.rank_key(versions.row_struct()).alias("version"))
    clock = rows.agg(F.max("loaded")).first()[0]
    before = LOWEST
    steps = rows.groupBy("order_id", "loaded").agg(F.max("version").alias("version"))
    if known is not None:
        before = known.agg(F.max("loaded")).first()[0] or LOWEST
        clock = before if clock is None else max(clock, before)
        if not everything:
            due = known.where((F.col("since") + wait >= before) & (F.col("since") + wait < clock))
            known = likely_in(known, rows.select("order_id").union(due.select("order_id")), "order_id")
        last = known.groupBy("order_id").agg(F.max(F.struct("loaded", "version", "since")).alias("s"))
        steps = steps.unionByName(last.select("order_id", "s.version", "s.since", F.col("s.loaded").alias("heard")), allowMissingColumns=True)
    else:
        steps = steps.withColumns({"since": F.lit(None).cast("long"), "heard": F.lit(None).cast("long")})
    # What was known before comes first: it has no `loaded`.
    in_order = Window.partitionBy("order_id").orderBy("loaded")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = steps.withColumn("version", F.max("version").over(so_far))
    steps = steps.withColumn("pending", F.coalesce(F.col("version.row.status") == "pending", F.lit(False)))
    begins = F.col("pending") & ~F.lag("pending", 1, False).over(in_order)
    steps = steps.withColumn("begun", F.when(begins, F.coalesce("since", "loaded"))).withColumn("next", F.lead("loaded").over(in_order))
    steps = steps.withColumn("since", F.when(F.col("pending"), F.last("begun", ignorenulls=True).over(so_far)))
    due = F.col("since") + wait
    raised = (due >= F.greatest("loaded", F.lit(before))) & (due < F.coalesce("next", F.lit(clock).cast("long")))
    alerts = steps.where(raised).select(
        "order_id", F.col("version.row.customer_id").alias("customer_id"),
        F.timestamp_micros("since").alias("pending_since"), F.timestamp_micros(due).alias("alert_at"),
    )
    states = steps.where("next is null" if everything else "next is null and loaded is not null")
    return alerts, states.select("order_id", F.coalesce("loaded", "heard").alias("loaded"), "version", "since")


def pending_alerts_stream(
    stream: DataFrame, alerts: str, checkpoint: str, days: int = PENDING_DAYS, available_now: bool = True
) -> StreamingQuery:
    """Write an alert to Parquet files in `alerts` for every order still pending `days` days after
    it became so, each once, also across restarts.

    Files must land in the order of loading, and rows with the same loaded_at together. An order
    can raise another alert when it becomes pending again; a newer version that is pending too
    doesn't start it anew. A micro-batch that is repeated replaces what it wrote.
    """
    states = os.path.join(checkpoint, "order_states")

    def follow(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        everything = epoch % GATHER_AFTER == GATHER_AFTER - 1
        raised, after = pending_orders(batch, _known_orders(spark, states, epoch), days, everything)
        raised.write.mode("overwrite").parquet(os.path.join(alerts, f"batch={stream_id(spark, checkpoint)}-{epoch:012d}"))
        after.write.mode("overwrite").parquet(os.path.join(states, f"{epoch:012d}"))

    return run_stream(stream.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint), available_now)

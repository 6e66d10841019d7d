"""Order versions: which delivered row is the newest version of an order.

An order may arrive in several versions, and a version may be delivered more than
once. Versions of one order_id rank by parsed updated_at, parsed amount, loaded_at,
then the raw order_date, status, total_amount, customer_id and source_file text, each
greater first and nulls last; the first is the newest.

Every operator here is skew-safe. A single order, or a group of identical copies,
may hold a large share of all rows, so nothing gathers all versions of one order
into one task: identical rows are counted with a map-side combined aggregate, and
the newest version is a map-side combined max over a ranking struct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parsing import parse_amount, parse_date
from tidemark.operators.joins import with_likely_repeated
from tidemark.schemas import RAW_ORDER_COLUMNS

# Raw columns in the order they break ties after the two parsed values. The last
# three never decide between different versions of an order; they only make the
# ranking total.
TIE_BREAK_COLUMNS = (
    "loaded_at",
    "order_date",
    "status",
    "total_amount",
    "customer_id",
    "source_file",
    "currency",
    "updated_at",
    "order_id",
)


RANKING_COLUMNS = TIE_BREAK_COLUMNS[:6]


def row_struct(prefix: str = "") -> Column:
    """All raw order columns packed in ranking order into one non-null struct.

    Struct equality treats null fields as equal, so the struct is a null-safe key for
    whole-row grouping and joins. Struct ordering puts null below any value, so the
    greatest struct is the one that wins each tie-break with nulls last.
    """
    return F.struct(*[F.col(prefix + c).alias(c) for c in TIE_BREAK_COLUMNS])


def rank_key(row: Column) -> Column:
    """Ranking struct of a packed row: its max over an order is the newest version."""
    return F.struct(
        parse_date(row["updated_at"]).alias("u"),
        parse_amount(row["total_amount"]).alias("a"),
        row.alias("row"),
    )


def unpack(row: str = "row") -> list[Column]:
    """Raw order columns, in table order, from a packed row struct."""
    return [F.col(f"{row}.{c}").alias(c) for c in RAW_ORDER_COLUMNS]


def distinct_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row: `row` (packed columns) and `copies` (delivered times).

    Identical copies collapse in the map-side partial aggregate, so even a group of
    copies holding a third of all rows leaves each task as a single row.
    """
    return raw.select(row_struct().alias("row")).groupBy("row").agg(F.count(F.lit(1)).alias("copies"))


def newest_rows(rows: DataFrame, row: str = "row") -> DataFrame:
    """Newest packed row per order_id (column `row`), from a frame with a packed row column.

    A max over the ranking struct, combined map-side, so at most one row per order and
    task crosses the shuffle however many versions an order has.
    """
    return (
        rows.groupBy(F.col(f"{row}.order_id").alias("order_id"))
        .agg(F.max(rank_key(F.col(row))).alias("newest"))
        .select(F.col("newest.row").alias("row"))
    )


def newest_versions(raw: DataFrame, columns: Sequence[str] = RAW_ORDER_COLUMNS) -> DataFrame:
    """The newest raw row of every order_id, with the given raw columns unchanged.

    Only the order's id, what ranks versions and the given columns are shuffled.
    """
    packed = [c for c in TIE_BREAK_COLUMNS if c != "order_id" and (c in RANKING_COLUMNS or c in columns)]
    key = F.struct(parse_date("updated_at").alias("_day"), parse_amount("total_amount").alias("_amount"), *packed)
    newest = raw.groupBy("order_id").agg(F.max(key).alias("newest"))
    return newest.select(*(F.col(c if c == "order_id" else f"newest.{c}").alias(c) for c in columns))


def newest_of_table(raw: DataFrame, columns: Sequence[str] = RAW_ORDER_COLUMNS) -> DataFrame:
    """What newest_versions gives, for a stored table in which most orders have one row.

    That row is the newest and stays where it is; only rows of orders that may have several
    are ranked and shuffled. raw is read three times.
    """
    marked = with_likely_repeated(raw, "order_id", "_several")
    return marked.where("not _several").select(*columns).unionByName(newest_versions(marked.where("_several"), columns))


def marked_versions(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with `copies` and `is_newest` (this row is its order's newest).

    An order's only row is its newest, so it stays where it is; rows of orders that may have
    several are compared (see marked_repeats). raw is read three times: it should be a table.
    """
    marked = with_likely_repeated(raw, "order_id", "_several")
    once = marked.where("not _several").select(
        row_struct().alias("row"), F.lit(1).cast("long").alias("copies"), F.lit(True).alias("is_newest")
    )
    return once.unionByName(marked_repeats(marked.where("_several")))


def marked_repeats(raw: DataFrame) -> DataFrame:
    """What marked_versions gives, by comparing all rows.

    The newest row of each order is joined back on the whole packed row. That key is
    distinct on both sides, so the join has no hot key; the distinct rows are already
    hash-partitioned by it, so only the newest rows move.
    """
    distinct = distinct_rows(raw)
    newest = newest_rows(distinct).select("row", F.lit(True).alias("is_newest"))
    return distinct.join(newest, "row", "left").select(
        "row", "copies", F.coalesce("is_newest", F.lit(False)).alias("is_newest")
    )


def repeat_rows(df: DataFrame, times: str, chunk: int = 1024) -> DataFrame:
    """Each row of df repeated `times` times (rows with times <= 0 vanish).

    Each row is first cut into chunks of at most `chunk` repeats (one chunk for almost
    every row); the chunks are rebalanced over tasks, which adaptive execution merges
    when small and splits when a row was repeated very many times; then every chunk
    expands. No task expands more than `chunk` repeats of one chunk, no array longer
    than `chunk` is built, and df is read once.
    """
    n = F.col(times)
    columns = [c for c in df.columns if c != times]
    chunks = df.where(n > 0).select(
        *columns, n.alias("_n"), F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk))).alias("_c")
    )
    return chunks.hint("rebalance").select(
        *columns,
        F.explode(F.sequence(F.lit(1), F.least(F.lit(chunk), F.col("_n") - F.col("_c") * chunk))).alias("_i"),
    ).drop("_i")
